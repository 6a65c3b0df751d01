"""The genre-to-tags dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.operators.sequence import broadcast_if_small


def _keyed(tag_rows: DataFrame) -> DataFrame:
    return tag_rows.select(
        "row_no",
        F.coalesce("genre", F.lit("")).alias("genre"),
        F.coalesce("tags", F.lit("")).alias("tags"),
    )


def tag_lookup(tag_rows: DataFrame) -> DataFrame:
    """One ``tags`` string per exact genre; the row with the highest ``row_no`` wins.

    Null genres and tags count as ''. Partial aggregation keeps a repeated genre cheap.
    """
    return _keyed(tag_rows).groupBy("genre").agg(F.max_by("tags", "row_no").alias("tags"))


def tag_conflicts(tag_rows: DataFrame) -> DataFrame:
    """Genres defined with at least two distinct tag strings, and which definition wins."""
    return (
        _keyed(tag_rows)
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("tags").alias("variants"),
            F.max_by("tags", "row_no").alias("winner"),
        )
        .where(F.col("variants") >= 2)
    )


def genre_tags(products: DataFrame, tag_rows: DataFrame, type_col: str = "type") -> DataFrame:
    """Add ``tags`` looked up by the whole ``type`` cell; a miss gives ''.

    The dictionary is a fixed-size table, broadcast after a row-count check.
    """
    lookup = broadcast_if_small(tag_lookup(tag_rows).withColumnRenamed("genre", "_tag_genre"))
    return (
        products.join(lookup, F.col(type_col) == F.col("_tag_genre"), "left")
        .withColumn("tags", F.coalesce("tags", F.lit("")))
        .drop("_tag_genre")
    )
