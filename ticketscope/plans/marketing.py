"""Products for deciding on campaigns and promotions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope.operators.running import previous_value


# --------------------------------------------------------------------------
# Credit by removal
# --------------------------------------------------------------------------
CREDIT = T.StructType(
    [
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("removal_effect", T.DoubleType()),
        T.StructField("credited_purchases", T.DoubleType()),
    ]
)


def removal_effects(starts: np.ndarray, steps: np.ndarray, bought: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """Share of purchases that would be lost without each campaign.

    Arguments count the paths' steps: into each campaign at the start, from
    campaign to campaign (row to column), and from each campaign to the end.
    Whoever steps into a removed campaign is lost, so its effect is the
    chance of meeting it and buying after that, by the chance of buying.
    """
    left = steps.sum(axis=1) + bought + lost
    visits = np.linalg.inv(np.eye(len(starts)) - steps / left[:, None])
    buys = visits @ (bought / left)
    first = starts / starts.sum()
    meets = first @ visits / np.diag(visits)
    chance = first @ buys
    return meets * buys / chance if chance > 0 else np.zeros(len(starts))


def campaign_removal_credit(clicks: DataFrame) -> DataFrame:
    """Purchases shared among all campaigns that sessions met, by how many
    would be lost without each (``removal_effect``).

    A session's path is its campaign tags by time up to its first purchase,
    equal neighbours merged.  Paths are reduced to counts of steps between
    campaigns by Spark; only these are solved as a Markov chain, which fits
    any number of campaigns up to some thousands.
    """
    named = clicks.where(F.col("session_id").isNotNull())
    purchases = named.where(F.col("event_type") == "purchase").groupBy("session_id").agg(F.min("timestamp_ts").alias("bought_at"))
    tags = named.where(F.col("utm_campaign").isNotNull()).select("session_id", "timestamp_ts", "utm_campaign").distinct()
    touches = tags.join(purchases, "session_id", "left").where("bought_at IS NULL OR timestamp_ts <= bought_at")
    walked = previous_value(touches, ["session_id"], "timestamp_ts", "utm_campaign", "before")
    steps = walked.where("before IS NULL OR before != utm_campaign").groupBy("before", "utm_campaign").count()
    ends = touches.groupBy("session_id").agg(
        F.max(F.struct("timestamp_ts", "utm_campaign"))["utm_campaign"].alias("utm_campaign"),
        F.max(F.col("bought_at").isNotNull()).alias("bought"),
    )
    ends = ends.groupBy("utm_campaign", "bought").count()
    met = touches.select("session_id", "utm_campaign").distinct().groupBy("utm_campaign").count()

    sessions = {r["utm_campaign"]: r["count"] for r in met.collect()}
    place = {tag: k for k, tag in enumerate(sorted(sessions))}
    starts, between, end = np.zeros(len(place)), np.zeros((len(place), len(place))), np.zeros((2, len(place)))
    for r in steps.collect():
        if r["before"] is None:
            starts[place[r["utm_campaign"]]] = r["count"]
        else:
            between[place[r["before"]], place[r["utm_campaign"]]] = r["count"]
    for r in ends.collect():
        end[int(r["bought"]), place[r["utm_campaign"]]] = r["count"]
    effects = removal_effects(starts, between, end[1], end[0]) if place else starts
    credit = end[1].sum() * effects / (effects.sum() or 1.0)
    rows = [(tag, sessions[tag], float(effects[k]), float(credit[k])) for tag, k in place.items()]
    return clicks.sparkSession.createDataFrame(rows, CREDIT)


# --------------------------------------------------------------------------
# Misspelt campaign tags
# --------------------------------------------------------------------------
#: Most characters changed between a misspelt tag and the known one.
MOST_EDITS = 2


def plain_tag(tag: Column) -> Column:
    """The tag in lower case, without white space of any script at its ends."""
    return F.lower(F.regexp_replace(tag, r"(?U)^\s+|\s+$", ""))


def _pieces(length: Column) -> Column:
    """A text of this length cut into one piece more than edits are allowed:
    structs ``piece``, ``start`` and ``size``.  Edits leave one piece whole."""
    size = F.floor(length / (MOST_EDITS + 1)).cast("int")
    last = F.lit(MOST_EDITS)
    return F.array(
        *[
            F.struct(
                F.lit(k).alias("piece"),
                (size * k).alias("start"),
                F.when(last == k, length - size * k).otherwise(size).alias("size"),
            )
            for k in range(MOST_EDITS + 1)
        ]
    )


def near_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """All ``text`` of ``left`` and ``other`` of ``right`` that differ by at
    most MOST_EDITS characters, with the number of ``edits``.

    Pieces of the right-hand texts are an index that the left-hand ones look
    up at every place to which edits can have moved a piece, so only texts
    that share one are compared.
    """
    index = right.select("other", F.length("other").alias("length"), F.inline(_pieces(F.length("other"))))
    index = index.select("other", "length", "piece", F.expr("substring(other, start + 1, size)").alias("part"))
    around = F.explode(F.sequence(F.greatest(F.length("text") - MOST_EDITS, F.lit(0)), F.length("text") + MOST_EDITS))
    moved = F.sequence(F.col("start") - MOST_EDITS, F.col("start") + MOST_EDITS)
    probes = (
        left.select("text", around.alias("length"))
        .select("text", "length", F.inline(_pieces(F.col("length"))))
        .select("text", "length", "piece", "size", F.explode(moved).alias("start"))
        .where("start >= 0 AND start + size <= length(text)")
        .select("text", "length", "piece", F.expr("substring(text, start + 1, size)").alias("part"))
        .distinct()
    )
    pairs = probes.join(index, ["length", "piece", "part"]).select("text", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("text", "other", MOST_EDITS)).where("edits >= 0")


def campaign_tag_repair(unknown: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Adds ``suggested_campaign`` and ``edits`` to campaign tags that match no
    campaign: the known tag with the fewest changed characters, at most two.

    Case and outer white space do not count.  Nothing is suggested if several
    known tags are equally near, or if the tag is blank.
    """
    known = campaigns.groupBy(plain_tag(F.col("utm_campaign")).alias("other")).agg(
        F.count(F.lit(1)).alias("n"), F.min("utm_campaign").alias("tag")
    )
    asked = unknown.withColumn("text", plain_tag(F.col("utm_campaign")))
    near = near_texts(asked.where("text != ''").select("text").distinct(), known.select("other")).join(known, "other")
    by_edits = near.groupBy("text", "edits").agg(F.sum("n").alias("n"), F.min("tag").alias("tag"))
    nearest = by_edits.groupBy("text").agg(F.min(F.struct("edits", "n", "tag")).alias("best")).where("best.n = 1")
    return asked.join(nearest, "text", "left").select(
        "utm_campaign", "rows", "sessions", F.col("best.tag").alias("suggested_campaign"), F.col("best.edits").alias("edits")
    )


# --------------------------------------------------------------------------
# Shows viewed together
# --------------------------------------------------------------------------
def shows_viewed_together(clicks: DataFrame) -> DataFrame:
    """Pairs of shows that the same sessions viewed, with the sessions viewing
    each and both, and the lift: how many times more often than by chance.

    Sessions that viewed the same shows are counted together first, so each
    set of shows makes its pairs once.  The pairs of a large set are made by
    as many tasks as it has shows.
    """
    views = clicks.where(
        (F.col("event_type") == "view_event_detail") & F.col("session_id").isNotNull() & F.col("event_id").isNotNull()
    )
    baskets = views.groupBy("session_id").agg(F.array_sort(F.collect_set("event_id")).alias("shows"))
    sets = baskets.groupBy("shows").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("n", "shows", F.posexplode("shows").alias("at", "event_id_a"))
    rest = F.slice("shows", F.col("at") + 2, F.size("shows"))
    spread = firsts.select("event_id_a", "n", rest.alias("rest")).repartition("event_id_a", "rest")
    both = spread.select("event_id_a", F.explode("rest").alias("event_id_b"), "n").groupBy("event_id_a", "event_id_b").agg(
        F.sum("n").alias("sessions_both")
    )
    each = firsts.groupBy(F.col("event_id_a").alias("event_id")).agg(F.sum("n").alias("sessions"))
    total = sets.agg(F.sum("n")).scalar()
    a = each.select(F.col("event_id").alias("event_id_a"), F.col("sessions").alias("sessions_a"))
    b = each.select(F.col("event_id").alias("event_id_b"), F.col("sessions").alias("sessions_b"))
    lift = F.col("sessions_both") * total / (F.col("sessions_a") * F.col("sessions_b"))
    joined = both.join(a, "event_id_a").join(b, "event_id_b")
    return joined.select("event_id_a", "event_id_b", "sessions_a", "sessions_b", "sessions_both", lift.alias("lift"))
