"""The bulk-import layout: one sheet of products and their image rows.

Import columns are fixed by the store's import format: 19 named fields at fixed positions among
29 columns; the other positions have neither a header nor a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.operators.sequence import rank_within

# Import columns by 1-based position; positions not listed stay blank.
IMPORT_COLUMNS = {
    1: "Handle", 2: "Title", 3: "Body (HTML)", 4: "Vendor", 5: "Type", 6: "Tags", 7: "Published",
    8: "Option1 Name", 9: "Option1 Value", 15: "Variant Grams", 17: "Variant Inventory Qty",
    18: "Variant Inventory Policy", 19: "Variant Fulfillment Service", 20: "Variant Price",
    22: "Variant Requires Shipping", 24: "Variant Taxable", 26: "Image Src", 27: "Image Position",
    29: "Gift Card",
}
IMPORT_WIDTH = 29

# Import fields that hold a product's own values, and the columns those are in.
PRODUCT_FIELDS = {
    "Handle": "handle", "Title": "title", "Body (HTML)": "body", "Vendor": "vendor", "Type": "type",
    "Tags": "tags", "Variant Price": "price", "Image Src": "image_src", "Image Position": "image_position",
}
# Import fields that are the same for every product (text, as the import file holds them).
CONSTANT_FIELDS = {
    "Published": "TRUE", "Option1 Name": "Title", "Option1 Value": "Default Title", "Variant Grams": "0.0",
    "Variant Inventory Qty": "1", "Variant Inventory Policy": "deny", "Variant Fulfillment Service": "manual",
    "Variant Requires Shipping": "TRUE", "Variant Taxable": "TRUE", "Gift Card": "FALSE",
}


def export_preview(products: DataFrame, n: int) -> DataFrame:
    """The first ``n`` products of each sheet by ``row_no``, ranked 1..n.

    ``row_number() <= n`` lets the optimizer keep only ``n`` rows per sheet in each task before
    the shuffle, so a large sheet sends at most ``n`` rows per task.
    """
    by_row = Window.partitionBy("sheet").orderBy("row_no")
    return (
        products.withColumn("rank", F.row_number().over(by_row).cast("int"))
        .where(F.col("rank") <= n)
        .select("sheet", "rank", "row_no", "handle", "title", "price")
    )


def image_rows(products: DataFrame, listing: DataFrame, key: str = "number", repeat_handle: bool = True) -> DataFrame:
    """Products with their images, one row per image (at least one per product).

    Images match on sheet and ``key`` (``number`` or ``ordinal``) and are positioned by
    ``(filename, fileid)``. The first image shares the product's row; later rows carry only the
    handle (unless ``repeat_handle`` is false), the image source and its position. A product
    without images keeps one row with both blank.
    """
    images = listing.select(
        F.col("rootfolder").alias("sheet"), F.col("foldername").alias(key), "filename", "fileid"
    )
    # Images are numbered with their products' keys alone; texts join the first image only.
    matched = products.select("sheet", key, "row_no", "handle").join(images, ["sheet", key]).drop(key)
    numbered = rank_within(matched, ["sheet", "handle"], ["filename", "fileid"], "_pos")
    first = numbered.where("_pos = 1").select("sheet", "handle", "filename", "_pos")
    later = numbered.where("_pos > 1").withColumns(
        {c: F.lit("") for c in ("title", "body", "vendor", "type", "tags", "price")}
    )
    if not repeat_handle:
        later = later.withColumn("handle", F.lit(""))
    rows = products.join(first, ["sheet", "handle"], "left").unionByName(later.drop("fileid"), allowMissingColumns=True)
    return rows.withColumns({
        "image_src": F.coalesce("filename", F.lit("")),
        "image_position": F.coalesce(F.col("_pos").cast("string"), F.lit("")),
        "image_order": F.coalesce("_pos", F.lit(1)),
    })


def import_layout(rows: DataFrame) -> DataFrame:
    """29 text columns ``c01..c29`` in import order; constant fields are blank on image rows."""
    later = F.col("image_order") > 1
    cols = []
    for pos in range(1, IMPORT_WIDTH + 1):
        name = IMPORT_COLUMNS.get(pos)
        if name is None:
            value = F.lit("")
        elif name in PRODUCT_FIELDS:
            value = F.coalesce(F.col(PRODUCT_FIELDS[name]).cast("string"), F.lit(""))
        else:
            value = F.when(later, F.lit("")).otherwise(F.lit(CONSTANT_FIELDS[name]))
        cols.append(value.alias(f"c{pos:02d}"))
    return rows.select("sheet", "row_no", "image_order", *cols)


def import_header() -> list[str]:
    """Header cells of the import sheet, blank where no field is placed."""
    return [IMPORT_COLUMNS.get(pos, "") for pos in range(1, IMPORT_WIDTH + 1)]
