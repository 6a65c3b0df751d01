"""The shop's own bulk export, read back into one record per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.operators.sequence import broadcast_if_small
from easel.session import cut_lineage
from easel.sources.sheets import read_sheet_csv

#: The export's columns by their headers, and the fields they hold.
EXPORT_FIELDS = {
    "Handle": "handle", "Title": "title", "Body (HTML)": "body_html", "Type": "product_type", "Tags": "tags", "Vendor": "vendor",
    "Variant Price": "price", "Image Src": "_source", "Image Position": "_position",
}
#: Columns of the widest file.
MOST_COLUMNS = 64


def read_store_export(spark: SparkSession, path: str, columns: int = MOST_COLUMNS) -> DataFrame:
    """The products in the CSV files below ``path``: their fields, and ``images`` in order of position.

    A product has a row with its fields and first image, and one for each further image. These rows may
    lie in any order and in different files. Each file's columns are found by its own header, others are
    ignored, and a file that lacks one fails the read. Empty cells are '', and texts are as written;
    only where a file's own lines end in ``\\r\\n`` do such line ends within texts become ``\\n``.
    """
    rows = cut_lineage(read_sheet_csv(spark, path, columns).withColumnRenamed("sheet", "_file"))
    cells = F.array(*[F.coalesce(c, F.lit("")) for c in rows.columns if c.startswith("cell_")])
    lacks = F.raise_error(F.concat(F.col("_file"), F.lit(" lacks one of the columns " + ", ".join(EXPORT_FIELDS)))).cast("int")
    places = [F.array_position(cells, F.lit(name)).cast("int") for name in EXPORT_FIELDS]
    header = rows.where("row_no = 1").select(
        "_file", *[F.when(at > 0, at).otherwise(lacks).alias("_at" + f) for at, f in zip(places, EXPORT_FIELDS.values(), strict=True)]
    )
    bound = rows.where("row_no > 1").join(broadcast_if_small(header), "_file").select(
        *[F.element_at(cells, F.col("_at" + f)).alias(f) for f in EXPORT_FIELDS.values()]
    )
    image = F.struct(F.col("_position").try_cast("int").alias("position"), F.col("_source").alias("filename"))
    fields = [f for f in EXPORT_FIELDS.values() if f != "handle" and not f.startswith("_")]
    # Only one of a product's rows has its fields, so the greatest text is the one written.
    return bound.groupBy("handle").agg(
        *[F.max(f).alias(f) for f in fields], F.sort_array(F.collect_list(F.when(F.col("_position") != "", image))).alias("images")
    )
