import random
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from ticketscope.llm import simhash as s


def brute_groups(values, radius):
    """Least value connected with each value."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_by_definition():
    text = "One two  THREE\nfour É two"
    words = ["one", "two", "three", "four", "É", "two"]
    hashes = [xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert s.fingerprint(text.encode()) == want
    assert s.fingerprint(b" \n") == 0
    assert s.fingerprint(b"Two words") == xxh64_intdigest("two words", 42)


def test_groups_equal_brute_force(spark, monkeypatch):
    """Chains, copies and a bucket larger than a block."""
    monkeypatch.setattr(s, "BLOCK", 8)
    rng = random.Random(2)
    values = [0, 2**64 - 1]
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.append(v)
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    centre = rng.getrandbits(64)
    values += [centre ^ (1 << b) for b in range(40)]
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in set(values)]
    prints = spark.createDataFrame(signed, "fingerprint long")
    roots = {r["node"]: r["root"] for r in s.components(s.links(prints)).collect()}
    groups = Counter(roots.get(v, v) for (v,) in signed)
    assert sorted(groups.values()) == sorted(Counter(brute_groups(sorted(set(values)), 2).values()).values())


def test_odd_rows(spark, odd_docs, no_docs):
    rows = s.with_component_id(s.group(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in rows}
    assert by_id[2] == by_id[3] == by_id[4] == 2 and by_id[5] == 5
    kept = s.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {1: 1, 2: 1, None: 2, 5: 1, 6: 1}
    assert s.keep_one(no_docs).count() == 0
