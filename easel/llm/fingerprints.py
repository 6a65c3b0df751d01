"""SimHash fingerprints of documents, and the search for those that differ in few bits.

Every run of three words is a term. Its hash votes on each bit of the fingerprint, once for each
time it occurs, so frequent terms weigh more; a bit is set where most votes are for it. Similar texts
so get fingerprints with few different bits. All of it is built-in SQL functions. Three bits of a
hash are counted at once in one long number, 21 bits apart, which cuts the sums to a third.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 63
_LANES, _LANE_BITS = 3, 21
_SPREAD = sum(1 << (_LANE_BITS * k) for k in range(_LANES))
#: A text's terms are counted in parts of so many, so that no lane overflows.
_PART_TERMS = 1 << 20
SPACES = "[ \\t-\\r]+"


def simhash(texts: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``texts`` with ``fingerprint``, a long of 63 bits.

    Rows are told apart by the other columns; where these repeat, a row's terms add up. Equal texts
    have equal fingerprints. A text with fewer than three words is one term; one without words, or
    null, has the fingerprint 0.
    """
    keys = [c for c in texts.columns if c != text]
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
    n = F.greatest(F.size("_words"), F.lit(1))
    terms = F.arrays_zip(
        F.col("_words").alias("a"), F.slice("_words", F.lit(2), n).alias("b"), F.slice("_words", F.lit(3), n).alias("c")
    )
    exploded = texts.select(*keys, words.alias("_words")).select(
        *keys, (F.size("_words") < 3).alias("_short"), F.posexplode_outer(terms).alias("_at", "_term")
    )
    whole = F.col("_term.c").isNotNull() | (F.col("_short") & (F.col("_at") == 0))
    votes = exploded.select(
        *keys, F.floor(F.col("_at") / _PART_TERMS).alias("_part"),
        F.when(whole, F.xxhash64("_term.a", "_term.b", "_term.c")).alias("_hash"),
    )
    lanes = [F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(F.lit(_SPREAD))).alias(f"_v{k}") for k in range(_LANE_BITS)]
    parts = votes.groupBy(*keys, "_part").agg(*lanes, F.count("_hash").alias("_n"))
    counts = [
        F.sum(F.shiftrightunsigned(f"_v{bit % _LANE_BITS}", bit // _LANE_BITS * _LANE_BITS).bitwiseAND(F.lit((1 << _LANE_BITS) - 1))).alias(f"_b{bit}")
        for bit in range(BITS)
    ]
    counted = parts.groupBy(*keys).agg(*counts, F.sum("_n").alias("_n"))
    bits = [F.when(2 * F.col(f"_b{bit}") > F.col("_n"), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit in range(BITS)]
    return counted.select(*keys, sum(bits[1:], bits[0]).alias("fingerprint"))


def likeness(a, b):
    """The share of bits that two fingerprints have in common."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(float(BITS))


def near_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    The bits are cut into twice as many blocks as the radius. Differences touch at most half of them,
    so for each choice of half the blocks a table keyed by those blocks finds the pairs that agree
    there. Equal fingerprints are one value here; nulls are ignored.
    """
    blocks = 2 * max(radius, 1)
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(masks)])
    rows = fingerprints.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", F.inline(tables))
    other = rows.select("table", "key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= radius
    return (
        rows.join(other, ["table", "key"]).where((F.col("fingerprint") < F.col("b")) & near)
        .select(F.col("fingerprint").alias("a"), "b").distinct()
    )


def near_counts(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprint, n_near``: how many other rows have a fingerprint within the radius, itself included."""
    sizes = fingerprints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = near_fingerprints(sizes, radius)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.join(sizes.withColumnRenamed("fingerprint", "b"), "b").groupBy("a").agg(F.sum("_rows").alias("_around"))
    return sizes.join(around, sizes["fingerprint"] == around["a"], "left").select(
        "fingerprint", (F.col("_rows") - 1 + F.coalesce("_around", F.lit(0))).alias("n_near")
    )
