"""The shop as a whole after a sync: complete product records, and what of them the store doesn't have yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.text import title_case
from easel.operators.sequence import broadcast_if_small
from easel.operators.sync import UPDATE_FIELDS, store_snapshot
from easel.sources.tables import STORE_COLUMNS

NO_IMAGES = "array<struct<position:int,filename:string>>"


def last_listed(products: DataFrame) -> DataFrame:
    """``sheet, handle, number`` of each handle in the last sheet, by name, that has it."""
    last = F.max_by(F.struct("sheet", "number"), "sheet").alias("_last")
    return products.groupBy("handle").agg(last).select("_last.sheet", "handle", "_last.number")


def image_lists(images: DataFrame) -> DataFrame:
    """One row for each handle with its ``images`` in order of position; repeated rows count once."""
    rows = images.select("handle", F.struct(F.col("image_position").alias("position"), "filename").alias("_image")).distinct()
    return rows.groupBy("handle").agg(F.sort_array(F.collect_list("_image")).alias("images"))


def _or_none(images: Column) -> Column:
    return F.coalesce(images, F.array().cast(NO_IMAGES))


def shop_feed(store: DataFrame, images: DataFrame, collections: DataFrame) -> DataFrame:
    """Each product of the ``store`` snapshot with its images and the id of its collection.

    A product belongs to the collection whose title is its type in title case, the one with the greatest
    id where titles repeat. Images of handles without a product are left out.
    """
    ids = broadcast_if_small(collections.groupBy(F.col("title").alias("_title")).agg(F.max("id").alias("collection_id")))
    wanted = F.when(F.col("product_type") != "", title_case(F.col("product_type")))
    return (
        store.join(image_lists(images), "handle", "left").withColumn("_type", wanted).join(ids, F.col("_type") == F.col("_title"), "left")
        .select(*STORE_COLUMNS, _or_none(F.col("images")).alias("images"), "collection_id")
    )


def store_delta(feed: DataFrame, store_products: DataFrame, store_images: DataFrame) -> DataFrame:
    """The products of ``feed`` that are new to the store or differ from it, and in what.

    ``fields`` names the fields that differ, in a fixed order (null for new products), and ``photos`` says
    whether the file names do, in order; other positions make no difference.
    """
    old = store_snapshot(store_products).select(
        "handle", F.col("id").alias("_id"), F.lit(True).alias("_known"), *[F.col(f).alias("_" + f) for f in UPDATE_FIELDS]
    )
    before = image_lists(store_images).select("handle", F.col("images").alias("_images"))
    changed = F.concat_ws(",", *[F.when(~F.col(f).eqNullSafe(F.col("_" + f)), F.lit(f)) for f in UPDATE_FIELDS])
    known = F.col("_known").isNotNull()
    photos = F.when(known, F.col("images.filename") != _or_none(F.col("_images"))["filename"]).otherwise(F.size("images") > 0)
    return (
        feed.join(old, "handle", "left").join(before, "handle", "left")
        .select(
            "handle", F.col("_id").alias("id"), F.when(known, "update").otherwise("create").alias("action"),
            F.when(known, changed).alias("fields"), photos.alias("photos"),
        )
        .where((F.col("action") == "create") | (F.col("fields") != "") | F.col("photos"))
    )
