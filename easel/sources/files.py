"""Image files stored under ``folder/sheet/lot/filename``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read staged image files as ``path, rootfolder, foldername, filename, content, length``.

    ``binaryFile`` silently skips names starting with ``_`` or ``.``; callers that need every
    listed file should left-join from their listing, which keeps unread files with null content.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    return files.select(
        "path",
        F.element_at(parts, n - 2).alias("rootfolder"),
        F.element_at(parts, n - 1).alias("foldername"),
        F.element_at(parts, n).alias("filename"),
        "content",
        F.col("length").cast("long").alias("length"),
    )
