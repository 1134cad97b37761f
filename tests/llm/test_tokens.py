"""Packing and token counts against the libraries that define the tokens."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ticketscope.llm import packing, token_count
from ticketscope.llm.text import tokenizer_file

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    alphabet = list("  \n\té🙂ab,.!1\x1f中▁")
    fixed = ["", " ", "a  b \n c", "<|endoftext|> a<|endoftext|>", "<s> </s>", "don't we'll", "x\x00y", "  lead", "end  "]
    return fixed + ["".join(rng.choices(alphabet, k=rng.randint(1, 50))) for _ in range(2000)]


def test_ids_equal_the_tokenizer(texts):
    encoder = packing.Encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    wanted = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == [w.ids for w in wanted]


def test_counts_equal_the_tokenizer(texts):
    counter = token_count.TokenCounter(tokenizer_file("piece_bpe_32k.model"))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert [counter.count(t) for t in texts] == [len(ids) for ids in model.encode(texts, num_threads=1)]


def test_packing_keeps_every_id_once(spark, odd_docs, no_docs):
    pieces = packing.pack(odd_docs).collect()
    encoder = packing.Encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    wanted = sorted(encoder.encode(r["text"] or "") + bytes(4) for r in odd_docs.collect())
    documents, sequences = {}, {}
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"])
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    for p in sorted(pieces, key=lambda p: p["start"]):
        if p["doc_id"] not in (1, None):  # ids that name one document
            documents[p["doc_id"]] = documents.get(p["doc_id"], b"") + p["ids"]
    assert set(documents.values()) <= set(wanted)
    assert sum(p["length"] for p in pieces) * 4 == sum(map(len, wanted))
    assert packing.pack(no_docs).count() == 0


def test_little_padding():
    packer = packing.Packer(1024, 0)
    rng, tokens, sequences = random.Random(1), 0, set()
    for _ in range(5000):
        total = int(rng.lognormvariate(6, 1)) + 1
        tokens += total
        for length in packing.cuts(total):
            sequences.update(p[3] for p in packer.add((0, 0, length)))
    sequences.update(p[3] for p in packer.finish())
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) * 1024 < 1.02 * tokens


def test_counts_of_odd_rows(odd_docs, no_docs):
    counted = odd_docs.select("doc_id", token_count.token_count(odd_docs).alias("n")).collect()
    assert [r["n"] for r in counted if r["doc_id"] in (2, 3)] == [0, 0] and len(counted) == odd_docs.count()
    assert no_docs.select(token_count.token_count(no_docs)).count() == 0
