"""Synchronising products with the store: plan, upsert, diff, payload and image replacement.

The store is a snapshot table keyed by ``handle``. Nothing is updated in place: an upsert is a
full outer join that yields the next snapshot, which callers write to a new path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.text import transliterate
from easel.operators.sequence import rank_within
from easel.operators.tree import distinct_nodes
from easel.sources.tables import STORE_COLUMNS

UPDATE_FIELDS = {"body_html": "body", "product_type": "type", "tags": "tags", "vendor": "vendor", "price": "price"}


def store_snapshot(store_products: DataFrame) -> DataFrame:
    """Store products with repeated export rows collapsed (one row per id and handle).

    Repeats collapse in a partial aggregation before the shuffle, and the shuffle is keyed by
    ``(id, handle)``, so a handle repeated over a large share of the rows still spreads by id;
    adaptive skew handling splits such a handle again in the joins by handle that follow.
    """
    return store_products.dropDuplicates(["id", "handle"])


def store_handle_index(store_products: DataFrame) -> DataFrame:
    """One row per handle: the greatest id, the number of rows and of distinct ids."""
    return store_products.groupBy("handle").agg(
        F.max("id").alias("id"), F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")
    )


def _store_ids(store_products: DataFrame) -> DataFrame:
    return store_products.groupBy("handle").agg(F.max("id").alias("store_id"))


def sync_plan(products: DataFrame, folders: DataFrame, store_products: DataFrame) -> DataFrame:
    """Per product: ``create`` or ``update`` (with the store id), tags, price and photo count.

    ``folders`` counts the files of each lot folder (``rootfolder, foldername, files``) as the image listing
    has them, so the photos are those that the product's images are taken from. Both lookups are unique per
    key, so every product keeps exactly one row.
    """
    photos = folders.select(F.col("rootfolder").alias("sheet"), F.col("foldername").alias("number"), F.col("files").alias("photos"))
    return (
        products.join(photos, ["sheet", "number"], "left")
        .join(_store_ids(store_products), "handle", "left")
        .select(
            "sheet", "handle",
            F.when(F.col("store_id").isNotNull(), F.lit("update")).otherwise(F.lit("create")).alias("action"),
            "store_id", "tags", "price",
            F.coalesce("photos", F.lit(0)).cast("long").alias("photos"),
        )
    )


def catalog_upsert(incoming: DataFrame, store_products: DataFrame) -> DataFrame:
    """Next store snapshot after upserting ``incoming`` products (unique handles) by handle.

    Matched products keep id and title and take body, type, tags, vendor and price, even when
    empty; new handles get a null id and their own title; other products are unchanged.
    """
    store = store_snapshot(store_products).select(*STORE_COLUMNS)
    new = incoming.select(
        "handle", F.col("title").alias("_title"),
        *[F.col(src).alias("_" + dst) for dst, src in UPDATE_FIELDS.items()],
        F.lit(True).alias("_incoming"),
    )
    joined = store.join(new, "handle", "full")
    hit = F.col("_incoming").isNotNull()
    return joined.select(
        "id", "handle",
        F.coalesce("title", "_title").alias("title"),
        *[F.when(hit, F.col("_" + dst)).otherwise(F.col(dst)).alias(dst) for dst in UPDATE_FIELDS],
    )


def upsert_counts(incoming: DataFrame, store_products: DataFrame) -> DataFrame:
    """How many products an upsert creates and updates: ``action, products``."""
    action = F.when(F.col("store_id").isNull(), F.lit("create")).otherwise(F.lit("update")).alias("action")
    return (
        incoming.select("handle").join(_store_ids(store_products), "handle", "left")
        .groupBy(action).agg(F.count(F.lit(1)).alias("products"))
    )


def catalog_diff(incoming: DataFrame, store_products: DataFrame) -> DataFrame:
    """Field-by-field changes the upsert would make on existing products."""
    store = store_snapshot(store_products)
    joined = store.join(incoming.select("handle", *[F.col(s).alias("_" + d) for d, s in UPDATE_FIELDS.items()]), "handle")
    changes = F.array(*[
        F.struct(F.lit(d).alias("field"), F.col(d).alias("old_value"), F.col("_" + d).alias("new_value"))
        for d in UPDATE_FIELDS
    ])
    return (
        joined.select("handle", "id", F.explode(changes).alias("c"))
        .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select("handle", "id", "c.field", "c.old_value", "c.new_value")
    )


def title_drift(incoming: DataFrame, store_products: DataFrame) -> DataFrame:
    """Existing products whose stored title differs from the sheet's title."""
    store = store_snapshot(store_products).select("handle", "id", F.col("title").alias("store_title"))
    return (
        store.join(incoming.select("handle", F.col("title").alias("sheet_title")), "handle")
        .where(F.col("store_title") != F.col("sheet_title"))
        .select("handle", "id", "store_title", "sheet_title")
    )


def product_payload(incoming: DataFrame, store_products: DataFrame) -> DataFrame:
    """The store record per product: mapped fields, vendor, one price-only variant, and the
    title only when the handle is new."""
    known = store_products.select("handle").distinct()
    flagged = incoming.join(known.withColumn("_known", F.lit(True)), "handle", "left")
    return flagged.select(
        "handle",
        F.when(F.col("_known").isNull(), F.col("title")).alias("title"),
        F.col("body").alias("body_html"),
        F.col("type").alias("product_type"),
        "tags", "vendor",
        F.array(F.struct(F.col("price").alias("price"))).alias("variants"),
    )


def stale_store_products(store_products: DataFrame, products: DataFrame) -> DataFrame:
    """Store products that no product of any sheet would update."""
    return (
        store_snapshot(store_products)
        .join(products.select("handle"), "handle", "left_anti")
        .select("id", "handle", "title", "updated_at")
    )


def handle_collisions(products: DataFrame) -> DataFrame:
    """Handles produced by two or more sheets, with the first and last sheet by name."""
    return (
        products.groupBy("handle")
        .agg(F.count_distinct("sheet").alias("sheets"), F.min("sheet").alias("first_sheet"), F.max("sheet").alias("last_sheet"))
        .where(F.col("sheets") >= 2)
    )


def merge_sheets(products: DataFrame, sheet_order: Sequence[str] | None = None) -> DataFrame:
    """One incoming row per handle across sheets: the title from the earliest sheet, every other
    field from the latest. Order is ``sheet_order`` when given, else sheet name."""
    if sheet_order is None:
        ranked = products.withColumn("_order", F.col("sheet"))
    else:
        order = products.sparkSession.createDataFrame(list(enumerate(sheet_order)), "_order int, sheet string")
        ranked = products.join(F.broadcast(order), "sheet")
    fields = ["body", "type", "tags", "vendor", "price"]
    return ranked.groupBy("handle").agg(
        F.min_by("title", "_order").alias("title"),
        F.max_by(F.struct(*fields), "_order").alias("_last"),
    ).select("handle", "title", *[F.col("_last")[f].alias(f) for f in fields])


def multi_sheet_sync(products: DataFrame, store_products: DataFrame, sheet_order: Sequence[str] | None = None) -> DataFrame:
    """Upsert several sheets at once; equal to upserting them one by one in order."""
    return catalog_upsert(merge_sheets(products, sheet_order), store_products)


def replacement_images(incoming: DataFrame, nodes: DataFrame, with_fileid: bool = False) -> DataFrame:
    """New image lists for ``incoming`` products (``sheet, handle, number``).

    The root is the folder named like the sheet and the lot folder the child named like the
    number, the greatest id winning when names repeat. Files directly in the lot folder are
    numbered by ``(name, id)`` (``rank_within``: a folder holding a large share of all photos is
    numbered over many tasks); file names are transliterated to Latin.
    """
    unique = distinct_nodes(nodes)
    folders = unique.where(F.col("is_folder")).select("id", "parent_id", "name")
    sheets = incoming.select(F.col("sheet").alias("name")).distinct()
    roots = (
        folders.join(sheets, "name", "left_semi")
        .groupBy(F.col("name").alias("sheet")).agg(F.max("id").alias("root_id"))
    )
    lots = (
        folders.join(roots.select(F.col("root_id").alias("parent_id")), "parent_id", "left_semi")
        .groupBy(F.col("parent_id").alias("root_id"), F.col("name").alias("number"))
        .agg(F.max("id").alias("lot_id"))
    )
    files = unique.where(~F.col("is_folder")).select(F.col("parent_id").alias("lot_id"), "name", "id")
    matched = (
        incoming.select("sheet", "handle", "number")
        .join(roots, "sheet").join(lots, ["root_id", "number"]).join(files, "lot_id")
    )
    numbered = rank_within(matched.select("sheet", "handle", "name", "id"), ["sheet", "handle"], ["name", "id"], "_pos")
    return numbered.select(
        "handle",
        F.col("_pos").cast("int").alias("image_position"),
        transliterate(F.col("name")).alias("filename"),
        *([F.col("id").alias("fileid")] if with_fileid else []),
    )


def image_replace(incoming: DataFrame, nodes: DataFrame, store_images: DataFrame) -> DataFrame:
    """Next image snapshot: synced handles get their new lists (possibly empty); every other
    handle keeps its rows, repeated rows collapsed."""
    synced = incoming.select("handle").distinct()
    kept = store_images.join(synced, "handle", "left_anti").dropDuplicates(["handle", "image_position", "filename"])
    return kept.select("handle", "image_position", "filename").unionByName(replacement_images(incoming, nodes))


def sync_outcomes(incoming: DataFrame, store_products: DataFrame, images: DataFrame, missing: DataFrame) -> DataFrame:
    """Per product: action, store id, image count and images without bytes."""
    counts = images.groupBy("handle").agg(F.count(F.lit(1)).alias("images"))
    gaps = missing.groupBy("handle").agg(F.count(F.lit(1)).alias("missing_bytes"))
    return (
        incoming.select("handle")
        .join(_store_ids(store_products), "handle", "left")
        .join(counts, "handle", "left")
        .join(gaps, "handle", "left")
        .select(
            "handle",
            F.when(F.col("store_id").isNotNull(), F.lit("update")).otherwise(F.lit("create")).alias("action"),
            F.col("store_id").alias("product_id"),
            F.coalesce("images", F.lit(0)).cast("long").alias("images"),
            F.coalesce("missing_bytes", F.lit(0)).cast("long").alias("missing_bytes"),
        )
    )


def sheet_products(products: DataFrame, sheet: str | Column) -> DataFrame:
    """Products of one sheet."""
    return products.where(F.col("sheet") == (F.lit(sheet) if isinstance(sheet, str) else sheet))
