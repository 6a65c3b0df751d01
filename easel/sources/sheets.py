"""Raw sheet exports as CSV files, one file per tab.

A sheet keeps its meaning in row order, so every row gets ``row_no``: the header is row 1 and data
starts at row 2, as in the spreadsheet. Cells are never trimmed or parsed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CELL_COUNT = 11

_CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _sheet_name(file_name):
    """Decode the percent-encoded file name (keeping a literal '+') and drop ``.csv``."""
    decoded = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"(?i)\.csv$", "")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each sheet, the first column, from 1; a sheet's rows come one after another."""
    last, so_far = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pa.compute.run_end_encode(batch.column(0))
        ends = runs.run_ends.to_numpy()
        starts = np.concatenate([[0], ends[:-1]])
        sheets = runs.values.to_pylist()
        before = np.zeros(len(ends), dtype=np.int64)
        before[0] = so_far if sheets[0] == last else 0
        numbers = np.arange(1, batch.num_rows + 1) + np.repeat(before - starts, ends - starts)
        last, so_far = sheets[-1], int(numbers[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(numbers), *batch.columns[1:]], names=["sheet", "row_no", *batch.schema.names[1:]]
        )


def read_sheet_csv(spark: SparkSession, path: str, cells: int = CELL_COUNT) -> DataFrame:
    """Read every ``<sheet>.csv`` below ``path`` into ``sheet, row_no, cell_01..cell_NN``.

    A multi-line CSV file is read by one task from its first row to its last, so rows are numbered as they
    pass, without a shuffle. The sheet name is the decoded file name without ``.csv``.
    """
    schema = StructType([StructField(f"cell_{i:02d}", StringType(), True) for i in range(1, cells + 1)])
    raw = (
        spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)
        .select(_sheet_name(F.col("_metadata.file_name")).alias("sheet"), *schema.fieldNames())
    )
    return raw.mapInArrow(_numbered, "sheet string, row_no long, " + ", ".join(f"{c} string" for c in schema.fieldNames()))


def read_tag_csv(spark: SparkSession, path: str) -> DataFrame:
    """The genre dictionary from a sheet export: column 1 is the genre, column 2 the tags.

    Binding is by position, as the dictionary has no fixed header; row 1 is skipped.
    """
    cells = read_sheet_csv(spark, path, cells=2)
    return cells.where(F.col("row_no") >= 2).select(
        "row_no", F.col("cell_01").alias("genre"), F.col("cell_02").alias("tags")
    )
