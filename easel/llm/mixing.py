"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but no more than it can give in
``max_epochs`` passes. What is over that is shared among the others by weight, until no source is
above its cap. A source is then taken in whole passes plus a part of one: its documents stand in a
seeded random order, and the part takes those at the front up to the word where the target is met.
Everything is DataFrame expressions. The plan is made from sizes alone; only making the mix moves texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and passes over a source at most.
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
#: A source's random order is summed in so many slices, so that a large source is many tasks.
ORDER_SLICES = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=MIX_SHARE, max_epochs=MAX_EPOCHS) -> DataFrame:
    """The words to take from each source: ``source, source_size, target``.

    ``sizes`` has ``source, size``. With the sources in order of the level at which they reach
    their cap, each position gives the level if exactly those before it were full; taking too few
    or too many as full makes that level too low, so the highest is the true one.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    below = filling.rowsBetween(Window.unboundedPreceding, -1)
    at_or_above = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        totals.withColumn("_weight", weight.cast("double"))
        .withColumn("_full_at", cap / F.col("_weight"))
        .withColumn("_mix", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "_level",
            (F.col("_mix") - F.coalesce(F.sum(cap).over(below), F.lit(0.0))) / F.sum("_weight").over(at_or_above),
        )
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source", "source_size",
            F.least(cap, F.col("_level") * F.col("_weight")).alias("target"),
        )
    )


def mix_plan(docs: DataFrame, seed: int = 0, **mix) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, size, source_size, target, taken``.

    ``size`` counts the words of a text (null: none), ``taken`` the words taken with repeats. A
    null source is a source of its own. Rows with equal ``doc_id`` and size are taken alike up to
    one word's place in the order, an empty table gives no rows, and other columns are ignored.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).withColumn("_place", F.xxhash64(F.lit(seed), "doc_id"))
    sized = sized.withColumn("_slice", F.pmod("_place", F.lit(ORDER_SLICES)))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("_source"), F.col("_slice").alias("_at"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"),
    )
    targets = source_targets(sized.select("source", "size"), **mix).withColumnRenamed("source", "_source")
    bounds = slices.join(targets, slices["_source"].eqNullSafe(targets["_source"])).drop(targets["_source"])
    inside = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = sized.withColumn("_end", F.sum("size").over(inside))
    placed = ends.join(bounds, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at")))
    passes = F.floor(F.col("target") / F.col("source_size"))
    part = F.round(F.col("target") - passes * F.col("source_size"))
    front = F.greatest(F.lit(0), F.least(F.col("size"), part - (F.col("_before") + F.col("_end") - F.col("size"))))
    taken = F.when(F.col("size") == 0, 0).otherwise(passes * F.col("size") + front)
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0, **mix) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as ``mix_plan`` takes it.

    All columns stay. A document of which only a part is taken in the last pass ends after so many
    words, joined by single spaces. Documents without words or ``doc_id`` are not in the mix. Rows
    that repeat a ``doc_id`` are each taken as often as one of them.
    """
    plan = mix_plan(docs, seed, **mix).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken")
    ).dropDuplicates(["_id"])
    whole = F.floor(F.col("_taken") / F.col("_size")).cast("int")
    part = (F.col("_taken") % F.col("_size")).cast("int")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.greatest(part, F.lit(1))), " ")
    words = F.when(F.col("_part") > 0, cut).otherwise(F.col("text"))
    columns = [words.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    copies = F.concat(
        F.when(whole > 0, F.array_repeat(F.lit(0), whole)).otherwise(F.array().cast("array<int>")),
        F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")),
    )
    return (
        docs.join(plan, docs["doc_id"] == plan["_id"])
        .withColumn("_part", F.explode(copies))
        .select(columns)
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes."""
    return mix_plan(spark.read.parquet(f"{tables}/documents.parquet"))
