"""Fixed schemas and readers for the tables the catalog jobs consume.

Schemas are stated, never inferred: a root folder named ``0609`` must stay a string, and a fixed
schema lets the Parquet reader prune columns and push filters without a schema-merging pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()

SCHEMAS: dict[str, StructType] = {
    # one row per sheet row below the header, already bound to the five lot fields
    "lot_rows": _schema(
        ("sheet", S), ("row_no", L), ("lot_number", S), ("lot_title", S),
        ("lot_description", S), ("reserve", S), ("genres", S),
    ),
    # raw tabs: header row included, first eleven cells
    "sheet_cells": _schema(
        ("sheet", S), ("row_no", L), *[(f"cell_{i:02d}", S) for i in range(1, 12)]
    ),
    "tag_rows": _schema(("row_no", L), ("genre", S), ("tags", S)),
    "folder_nodes": _schema(
        ("id", S), ("parent_id", S), ("name", S), ("is_folder", BooleanType()),
        ("modified_at", TimestampType()), ("size_bytes", L),
    ),
    "image_index": _schema(
        ("rootfolder", S), ("foldername", S), ("folderid", S), ("filename", S), ("fileid", S)
    ),
    "file_contents": _schema(("fileid", S), ("content", BinaryType())),
    "store_products": _schema(
        ("id", L), ("handle", S), ("title", S), ("body_html", S), ("product_type", S),
        ("tags", S), ("vendor", S), ("price", S), ("updated_at", TimestampType()),
    ),
    "store_images": _schema(("handle", S), ("image_position", IntegerType()), ("filename", S)),
    "collection_listings": _schema(("id", L), ("title", S)),
    "custom_collections": _schema(("id", L), ("published_scope", S)),
}

IMAGE_COLUMNS = ["rootfolder", "foldername", "folderid", "filename", "fileid"]
STORE_COLUMNS = ["id", "handle", "title", "body_html", "product_type", "tags", "vendor", "price"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_store_products(spark: SparkSession, snapshot: str) -> DataFrame:
    """Existing store products as ``id, handle`` from a store snapshot folder or file."""
    return spark.read.schema(SCHEMAS["store_products"]).parquet(snapshot).select("id", "handle")


def read_collections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Existing collections as ``id, title`` from a collection-listing snapshot."""
    return spark.read.schema(SCHEMAS["collection_listings"]).parquet(snapshot).select("id", "title")
