"""Writers. Everything is written to a new path: where something is already, the write fails and leaves
it as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.sources.tables import IMAGE_COLUMNS, SCHEMAS


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back with the same schema."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, column: str, *within: str) -> DataFrame:
    """Range-partition ``df`` by ``column`` and then ``within``, ready for a partitioned write.

    Each task holds a contiguous key range, so it writes into few folders, and a value holding a
    large share of the rows is split over several tasks by the ``within`` columns instead of
    landing in one writer.
    """
    return df.repartitionByRange(column, *within)


def write_partitioned(df: DataFrame, path: str, column: str, *within: str) -> DataFrame:
    """Write ``df`` partitioned by ``column`` (one folder per value) and read it back.

    Rows are range-clustered by ``column`` and ``within`` first (see ``clustered``).
    """
    clustered(df, column, *within).write.partitionBy(column).parquet(path)
    back = df.sparkSession.read.schema(df.schema).option("basePath", path).parquet(path)
    return back.select(*df.columns)


def refreshed_index(index: DataFrame, fresh: DataFrame, roots: DataFrame) -> DataFrame:
    """``index`` with the rows of ``roots`` (a ``name`` frame) replaced by those in ``fresh``.

    A root without fresh rows is no longer in the index.
    """
    others = index.join(roots.select(F.col("name").alias("rootfolder")), "rootfolder", "left_anti")
    return others.select(*IMAGE_COLUMNS).unionByName(fresh.select(*IMAGE_COLUMNS))


def write_index(listing: DataFrame, path: str) -> DataFrame:
    """Write image-index rows partitioned by ``rootfolder`` and return them as stored."""
    clustered(listing.select(*IMAGE_COLUMNS), "rootfolder", "fileid").write.partitionBy("rootfolder").parquet(path)
    return read_index(listing.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The image index that ``write_index`` stored at ``path``."""
    return spark.read.schema(SCHEMAS["image_index"]).option("basePath", path).parquet(path).select(*IMAGE_COLUMNS)


def write_import_sheets(rows: DataFrame, path: str) -> None:
    """Write import rows as CSV, one folder per sheet: the header row, then the rows in order.

    Rows are range-partitioned by sheet and row, so a large sheet is written by several tasks;
    its import sheet is its part files concatenated in name order, the first holding the header.
    CSV options keep values exactly: no trimming, quotes escaped by doubling, '' written empty.
    """
    from easel.operators.export import import_header

    header_cells = import_header()
    sheets = rows.select("sheet").distinct()
    header = sheets.select(
        "sheet", F.lit(-1).cast("long").alias("row_no"), F.lit(0).cast("long").alias("image_order"),
        *[F.lit(h).alias(f"c{i:02d}") for i, h in enumerate(header_cells, start=1)],
    )
    out = rows.select(header.columns).unionByName(header)
    (
        clustered(out, "sheet", "row_no", "image_order").sortWithinPartitions("sheet", "row_no", "image_order")
        .drop("row_no", "image_order")
        .write.partitionBy("sheet")
        .option("header", "false").option("escape", '"').option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )


def export_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Dump a frame for inspection as Parquet or as CSV with a header (values kept exactly)."""
    writer = df.write
    if fmt == "csv":
        (
            writer.option("header", "true").option("escape", '"').option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    else:
        writer.parquet(path)
