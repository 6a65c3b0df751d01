"""Binding raw sheet columns to the five lot fields by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.operators.sequence import broadcast_if_small
from easel.session import cut_lineage

# Header names the inventory columns are bound by, in field order.
REQUIRED_HEADERS = ("Lot Number", "Lot Title", "Lot Description", "Reserve", "Genres")
FIELD_COLUMNS = ("lot_number", "lot_title", "lot_description", "reserve", "genres")


def _cell_columns(df: DataFrame) -> list[str]:
    return sorted(c for c in df.columns if c.startswith("cell_"))


def header_bindings(cells: DataFrame) -> DataFrame:
    """Per sheet: for each required name, the highest cell position whose header equals it
    exactly (null if none) and how many header cells equal it. Row 1 is the header row; a
    sheet without one has no headers."""
    names = _cell_columns(cells)
    header = F.array(*[F.col(c) for c in names])
    width = len(names)
    headers = cells.where(F.col("row_no") == 1).groupBy("sheet").agg(F.first(header).alias("header"))
    per_sheet = cells.select("sheet").distinct().join(headers, "sheet", "left")
    entries = []
    for field in REQUIRED_HEADERS:
        from_right = F.coalesce(F.array_position(F.reverse("header"), F.lit(field)), F.lit(0))
        position = F.when(from_right > 0, F.lit(width + 1) - from_right)
        matches = F.when(F.col("header").isNull(), F.lit(0)).otherwise(
            F.size(F.filter("header", lambda h: h == F.lit(field)))
        )
        entries.append(F.struct(
            F.lit(field).alias("field"), position.cast("int").alias("position"), matches.cast("int").alias("matches")
        ))
    return per_sheet.select("sheet", F.explode(F.array(*entries)).alias("b")).select("sheet", "b.*")


def binding_report(cells: DataFrame) -> DataFrame:
    """``sheet, field, position, matches`` for every sheet and required field."""
    return header_bindings(cells)


def sheet_layouts(cells: DataFrame) -> DataFrame:
    """One row per sheet: the bound position of each field and the missing names, in field order."""
    b = header_bindings(cells)
    positions = b.groupBy("sheet").agg(
        *[F.max(F.when(F.col("field") == name, F.col("position"))).alias(col)
          for name, col in zip(REQUIRED_HEADERS, FIELD_COLUMNS)]
    )
    missing = F.array_compact(F.array(*[
        F.when(F.col(col).isNull(), F.lit(name)) for name, col in zip(REQUIRED_HEADERS, FIELD_COLUMNS)
    ]))
    return positions.withColumn("missing", missing)


def bind_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inventory rows of every sheet that has all five headers, and the quarantined sheets.

    Data rows (``row_no >= 2``) keep their values untouched, blank rows included. The
    per-sheet layout, one short row per tab, is stored once and sent to the rows.
    """
    layouts = cut_lineage(sheet_layouts(cells))
    good = layouts.where(F.size("missing") == 0).drop("missing")
    quarantined = layouts.where(F.size("missing") > 0).select("sheet", F.array_join("missing", ",").alias("missing"))
    names = _cell_columns(cells)
    row = F.array(*[F.col(c) for c in names])
    rows = cells.where(F.col("row_no") >= 2).select("sheet", "row_no", row.alias("_cells")).join(
        broadcast_if_small(good.select("sheet", *[F.col(c).alias("_p_" + c) for c in FIELD_COLUMNS])), "sheet"
    )
    bound = rows.select("sheet", "row_no", *[F.element_at("_cells", F.col("_p_" + c)).alias(c) for c in FIELD_COLUMNS])
    return bound, quarantined
