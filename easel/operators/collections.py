"""Store collections derived from product types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.functions.text import title_case


def collection_names(products: DataFrame) -> DataFrame:
    """Distinct title-cased non-empty product types, deduplicated after casing, with counts."""
    return (
        products.where(F.col("type") != "")
        .select(title_case(F.col("type")).alias("title"))
        .groupBy("title").agg(F.count(F.lit(1)).alias("products"))
    )


def missing_collections(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Wanted collection titles that no existing collection has exactly."""
    return collection_names(products).select("title").join(listings.select("title"), "title", "left_anti")


def collection_scope(listings: DataFrame, custom: DataFrame) -> DataFrame:
    """Each listed collection with the published scope of its detail record, if any."""
    return listings.select("id", "title").join(custom.select("id", "published_scope"), "id", "left")
