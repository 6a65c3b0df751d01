"""How filters of a corpus interact: what each removes, in every order in which they can be applied.

Which of the filters a document fails is one small number, its mask. Documents are counted by part and
mask once, and every order of the filters is read off these counts, so orders cost nothing per document.

Whether an earlier document has the same text is the costly filter. Hashes of all texts first go into a
counting Bloom filter, which tasks count up on their own and add together. A text with a cell that only
it has used is certainly unique. Only the others travel through a shuffle, to find the smallest
``doc_id`` of each text by the whole text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
FILTERS = "ABCDE"
#: Cells of the Bloom filter for each document, and cells that one text uses.
CELLS_PER_TEXT = 16
CELLS_USED = 2
#: The filter never has more cells, so that it takes 32 MB at most. Beyond 16 million documents, more
#: and more unique texts share their cells with others and are compared too; results stay the same.
MOST_CELLS = 1 << 28
#: Bits in one of Spark's bitmaps.
BITMAP_BITS = 1 << 15


def text_failures(text: Column) -> Column:
    """The filters from A to D that ``text`` fails, as bits 1, 2, 4 and 8.

    A: fewer than 50 words. B: fewer than 65 different words in a hundred. C: more than five in a
    hundred characters are capitals from A to Z. D: one of the characters ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))


def _cells(digest: Column, cells: int) -> list[Column]:
    return [F.shiftrightunsigned(digest, 32 * k).bitwiseAND(F.lit(cells - 1)) for k in range(CELLS_USED)]


def repeated_cells(digests: DataFrame, cells: int) -> np.ndarray:
    """The cells of a counting Bloom filter over ``digest`` that were used more than once, as packed bits."""
    used = digests.select(F.explode(F.array(*_cells(F.col("digest"), cells))).alias("cell"))
    counted = used.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    maps = counted.groupBy(F.expr("bitmap_bucket_number(cell + 1)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(cell + 1))").alias("bits")
    )
    out = np.zeros((max(cells // BITMAP_BITS, 1), BITMAP_BITS // 8), dtype=np.uint8)
    for bucket, bits in maps.toLocalIterator():
        out[bucket - 1] = np.frombuffer(bits, dtype=np.uint8)
    return out.reshape(-1)


def maybe_repeated(digests: DataFrame, documents: int):
    """A function of a ``digest`` column: false only for texts that no other row of ``digests`` has."""
    cells = 1 << min(max(documents * CELLS_PER_TEXT - 1, BITMAP_BITS - 1).bit_length(), MOST_CELLS.bit_length() - 1)
    repeated = digests.sparkSession.sparkContext.broadcast(repeated_cells(digests, cells))

    @F.pandas_udf("boolean")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for digest in batches:
            found = np.ones(len(digest), dtype=bool)
            for k in range(CELLS_USED):
                cell = (digest.to_numpy().astype(np.uint64) >> np.uint64(32 * k)) & np.uint64(cells - 1)
                found &= (repeated.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
            yield pd.Series(found)

    return look_up


def failure_masks(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id, text, source``) as ``doc_id, part, mask``.

    Bits 1 to 8 are those of ``text_failures``; 16 says that a smaller ``doc_id`` has the same text
    anywhere in the table. A null text or source is an empty one, and a null ``doc_id`` is above all
    others. Rows that repeat with their ``doc_id`` all count as the first. Other columns are ignored.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_key"), "doc_id",
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part"),
    ).withColumn("digest", F.xxhash64("text"))
    flags = cut_lineage(rows.select("_key", "doc_id", "part", "digest", text_failures(F.col("text")).alias("mask")))
    look_up = maybe_repeated(flags.select("digest"), flags.count())
    first = (
        rows.select("_key", "text", "digest").where(look_up("digest"))
        .groupBy("text").agg(F.min("_key").alias("_key"))
        .select("_key", F.xxhash64("text").alias("digest"), F.lit(True).alias("_first")).distinct()
    )
    again = look_up("digest").alias("_again")
    return flags.select("*", again).join(first, ["_key", "digest"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(F.col("_again") & F.col("_first").isNull(), 16).otherwise(0)).alias("mask")
    )


def _outcomes(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """What a filter does to each mask after each set of earlier ones, and where orders meet these cases."""
    n = len(FILTERS)
    cases, orders = [], []
    for k in range(n):
        for before in (s for s in range(1 << n) if not s >> k & 1):
            size = before.bit_count()
            weight = factorial(size) * factorial(n - 1 - size)
            for mask in range(1 << n):
                fails, earlier = bool(mask >> k & 1), bool(mask & before)
                kept, removed = not fails and not earlier, fails and not earlier
                cases.append((mask, k, before, weight, kept, removed, fails and earlier, mask == 1 << k))
    for order in permutations(range(n)):
        before = 0
        for step, k in enumerate(order, 1):
            orders.append(("".join(FILTERS[i] for i in order), step, k, before))
            before |= 1 << k
    # 2560 and 600 rows, always.
    return (
        spark.createDataFrame(cases, "mask int, _k int, _before int, _weight long, _kept boolean, _removed boolean, _redundant boolean, _unique boolean"),
        spark.createDataFrame(orders, "filter_order string, step int, _k int, _before int"),
    )


def filter_interactions(masks: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter does there.

    ``masks`` has a row per document with ``part``, ``mask``, ``good`` and ``toxic``. ``kept`` and
    ``removed`` count documents after and at this step, ``redundant`` those that fail the filter but
    went before, ``unique_fails`` those that fail no other, ``good_lost`` and ``toxic_lost`` removed
    ones with these labels, and ``shapley`` all that the filter removes in any order, summed.
    Without rows there is no part.
    """
    cases, orders = _outcomes(masks.sparkSession)
    counts = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("good"), 1)).alias("good"), F.count(F.when(F.col("toxic"), 1)).alias("toxic")
    )

    def total(when: str, what: str = "n") -> Column:
        return F.sum(F.when(F.col(when), F.col(what)).otherwise(0))

    steps = counts.join(F.broadcast(cases), "mask").groupBy("part", "_k", "_before", "_weight").agg(
        total("_kept").alias("kept"), total("_removed").alias("removed"), total("_redundant").alias("redundant"),
        total("_unique").alias("unique_fails"), total("_removed", "good").alias("good_lost"), total("_removed", "toxic").alias("toxic_lost"),
    )
    everywhere = F.sum(F.col("removed") * F.col("_weight")).over(Window.partitionBy("part", "_k"))
    return steps.withColumn("shapley", everywhere).join(F.broadcast(orders), ["_k", "_before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents, one part for each source."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")
    )
    masks = failure_masks(spark.read.parquet(f"{tables}/documents.parquet"))
    return filter_interactions(masks.join(labels, "doc_id", "left"))
