"""From inventory rows to catalog products.

Inventory rows are ``sheet, row_no, lot_number, lot_title, lot_description, reserve, genres``;
``row_no`` carries the sheet order. Per sheet, ``L`` is the last row with a title and ``D`` the
last row with a description (blank means null or ''). Rows up to ``L`` get handles. A row up to
``min(L, D)`` whose description lacks one of the five labels is rejected, as is any non-blank row
below ``L``. The rest are the products. Handles and ordinals are assigned before rejects are
dropped, so repairing one row never renames another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.text import DEFAULT_HEADING, LABELS, body_html, description_field, restored_label, slug
from easel.operators.sequence import broadcast_if_small, number_within
from easel.operators.tags import genre_tags
from easel.session import cut_lineage

DEFAULT_VENDOR = "Vintage Gallery"
PAST_LAST_TITLE = "PAST_LAST_TITLE"
FIELD_COLUMNS = ("title_field", "size_field", "medium_field", "hand_painted_field", "condition_field")
LOT_FIELDS = ("lot_number", "lot_title", "lot_description", "reserve", "genres")

PRODUCT_COLUMNS = [
    "sheet", "row_no", "handle", "number", "title", "body", "type", "tags", "price", "ordinal", "vendor",
]


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def sheet_extents(inventory: DataFrame) -> DataFrame:
    """Per sheet: the last row with a title and the last row with a description.

    One partial aggregation; a sheet holding most rows costs no more than any other.
    """
    return inventory.groupBy("sheet").agg(
        F.max(F.when(_filled("lot_title"), F.col("row_no"))).alias("last_title"),
        F.max(F.when(_filled("lot_description"), F.col("row_no"))).alias("last_description"),
    )


def missing_labels(description: Column) -> Column:
    """The labels absent from ``description`` (null counts as ''), in label order."""
    desc = F.coalesce(description, F.lit(""))
    return F.array_compact(F.array(*[F.when(F.instr(desc, lbl) == 0, F.lit(lbl)) for lbl in LABELS]))


def classify_lots(inventory: DataFrame) -> DataFrame:
    """Every inventory row with its sheet extents, ``titled`` flag and rejection ``reasons``.

    ``reasons`` is null for rows that are kept. The extents, one short row per sheet, are stored once
    and sent to the rows, so that the inventory itself isn't shuffled for them.
    """
    rows = inventory.join(broadcast_if_small(cut_lineage(sheet_extents(inventory))), "sheet")
    last_title = F.coalesce("last_title", F.lit(0))
    last_desc = F.coalesce("last_description", F.lit(0))
    missing = missing_labels(F.col("lot_description"))
    any_filled = F.greatest(*[_filled(c) for c in LOT_FIELDS])
    reasons = (
        F.when((F.col("row_no") <= F.least(last_title, last_desc)) & (F.size(missing) > 0),
               F.array_join(missing, ","))
        .when((F.col("row_no") > last_title) & any_filled, F.lit(PAST_LAST_TITLE))
    )
    return rows.withColumns({"titled": F.col("row_no") <= last_title, "reasons": reasons})


def assign_handles(titled: DataFrame, inventory: DataFrame | None = None) -> DataFrame:
    """Add ``slug`` and ``handle``: the n-th row of a slug in a sheet gets ``slug(n)``.

    A slug never contains parentheses, so a numbered handle cannot collide with a plain one.
    When the sheet's full ``inventory`` is given, the per-bucket counts come from it directly:
    rows below the last title all follow every titled row, so counting them changes no number.
    """
    with_slug = titled.withColumn("slug", slug("lot_title"))
    count_from = None
    if inventory is not None:
        count_from = inventory.select("sheet", "row_no", slug("lot_title").alias("slug"))
    numbered = number_within(with_slug, ["sheet", "slug"], "row_no", "slug_no", count_from=count_from)
    return numbered.withColumn(
        "handle",
        F.when(F.col("slug_no") == 1, F.col("slug"))
        .otherwise(F.concat(F.col("slug"), F.lit("("), F.col("slug_no").cast("string"), F.lit(")"))),
    ).drop("slug_no")


def lot_handles(inventory: DataFrame) -> DataFrame:
    """Rows up to each sheet's last title, rejected ones included, with slug and handle."""
    return assign_handles(classify_lots(inventory).where("titled"), inventory)


def rejected_lots(inventory: DataFrame) -> DataFrame:
    """Rows that cannot become products, with the reasons."""
    return classify_lots(inventory).where(F.col("reasons").isNotNull()).select("sheet", "row_no", "reasons")


def lot_repairs(inventory: DataFrame) -> DataFrame:
    """Mended descriptions of rows that are rejected for missing labels: ``sheet, row_no, lot_description, missing``.

    Labels typed in other letter case are put into capitals, and a missing title is taken from ``lot_title``.
    ``missing`` has the labels that the seller must still add, '' where the row is whole again.
    """
    rejected = classify_lots(inventory).where(F.col("reasons") != PAST_LAST_TITLE)
    text = F.coalesce("lot_description", F.lit(""))
    for label in LABELS:
        text = F.when(F.instr(text, label) == 0, restored_label(text, label)).otherwise(text)
    mended = rejected.select("sheet", "row_no", "lot_title", text.alias("_text"))
    untitled = (F.instr("_text", "TITLE") == 0) & _filled("lot_title")
    line = F.concat(F.lit("TITLE: "), "lot_title", F.when(F.col("_text") != "", "\n").otherwise(""), "_text")
    mended = mended.select("sheet", "row_no", F.when(untitled, line).otherwise(F.col("_text")).alias("lot_description"))
    return mended.withColumn("missing", F.array_join(missing_labels(F.col("lot_description")), ","))


def with_repairs(inventory: DataFrame, repairs: DataFrame) -> DataFrame:
    """``inventory`` with the descriptions that ``lot_repairs`` mended."""
    new = repairs.select("sheet", "row_no", F.col("lot_description").alias("_mended"))
    text = F.coalesce("_mended", "lot_description").alias("lot_description")
    return inventory.join(new, ["sheet", "row_no"], "left").select(*[text if c == "lot_description" else c for c in inventory.columns])


def description_fields(inventory: DataFrame) -> DataFrame:
    """The five labelled fields of each non-null description."""
    return inventory.where(F.col("lot_description").isNotNull()).select(
        "sheet", "row_no",
        *[description_field(F.col("lot_description"), lbl).alias(name) for lbl, name in zip(LABELS, FIELD_COLUMNS)],
    )


def product_frame(
    inventory: DataFrame,
    tag_rows: DataFrame,
    vendor: str = DEFAULT_VENDOR,
    heading: str = DEFAULT_HEADING,
    footer: str = "",
    keep: tuple[str, ...] = (),
    strict: bool = False,
) -> DataFrame:
    """Accepted products of every sheet: ``sheet, row_no, handle, number, title, body, type, tags,
    price, ordinal, vendor`` (plus any ``keep`` columns such as ``slug``).

    ``ordinal`` is the row's number among the sheet's data rows: ``row_no`` is the row's position
    in the tab and the header is row 1, so it is ``row_no - 1``, with no shuffle and unaffected by
    rows missing from the table. ``body`` and ``ordinal`` are '' for rows below the last
    description. Text fields are passed through unchanged with null as ''. With ``strict``, a row that
    lacks labels fails the job, naming the row and the labels, instead of being left out.
    """
    accepted = F.col("reasons").isNull()
    if strict:
        message = F.format_string("sheet %s, row %d: the description lacks %s", "sheet", "row_no", "reasons")
        accepted = F.when(accepted, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    accepted = assign_handles(classify_lots(inventory).where("titled"), inventory).where(accepted)
    described = F.col("row_no") <= F.coalesce("last_description", F.lit(0))
    fields = [description_field(F.col("lot_description"), lbl) for lbl in LABELS]
    products = accepted.select(
        "sheet", "row_no", "handle", *keep,
        F.coalesce("lot_number", F.lit("")).alias("number"),
        F.coalesce("lot_title", F.lit("")).alias("title"),
        F.when(described, body_html(fields, heading, footer)).otherwise(F.lit("")).alias("body"),
        F.coalesce("genres", F.lit("")).alias("type"),
        F.coalesce("reserve", F.lit("")).alias("price"),
        F.when(described, (F.col("row_no") - 1).cast("string")).otherwise(F.lit("")).alias("ordinal"),
        F.lit(vendor).alias("vendor"),
    )
    return genre_tags(products, tag_rows).select(*PRODUCT_COLUMNS, *keep)


def sheet_catalog(inventory: DataFrame) -> DataFrame:
    """Sheets of the workbook with their row counts and titled-row counts."""
    return inventory.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_filled("lot_title"), F.lit(1))).alias("titled"),
    )
