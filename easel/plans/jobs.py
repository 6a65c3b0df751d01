"""Catalog jobs over a folder of tables (``<tables>/<name>.parquet``).

Each public function takes ``(spark, tables)`` plus keyword parameters with working defaults,
reads only the tables it needs and returns a DataFrame. Jobs that produce a new snapshot or
index write it below a fresh run folder in the shared checkpoint folder (or ``output`` when
given) and return what they wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.functions.text import DEFAULT_HEADING, typed_price
from easel.operators import collections as coll
from easel.operators import export, feed, headers, images, products, related, relink, sync, tags, tree
from easel.operators.products import DEFAULT_VENDOR
from easel.session import cut_lineage, run_folder
from easel.sinks.files import create_collections
from easel.sinks.writers import refreshed_index, write_import_sheets, write_index, write_partitioned, write_snapshot
from easel.sources.tables import read_table

DEFAULT_SHEET = "Stock"


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _products(spark: SparkSession, tables: str, vendor: str = DEFAULT_VENDOR, **how) -> DataFrame:
    return products.product_frame(_t(spark, tables, "lot_rows"), _t(spark, tables, "tag_rows"), vendor, **how)


def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return tree.image_listing(_t(spark, tables, "folder_nodes"))


# ---- inventory and products ----------------------------------------------------------------

def product_frame(
    spark: SparkSession, tables: str, vendor: str = DEFAULT_VENDOR, heading: str = DEFAULT_HEADING, footer: str = "",
    strict: bool = False,
) -> DataFrame:
    """Accepted products of every sheet, their bodies between ``heading`` and ``footer``.

    With ``strict``, a description that lacks a label fails the job.
    """
    return _products(spark, tables, vendor, heading=heading, footer=footer, strict=strict)


def sheet_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Sheets of the workbook with row and titled-row counts."""
    return products.sheet_catalog(_t(spark, tables, "lot_rows"))


def unique_handles(spark: SparkSession, tables: str) -> DataFrame:
    """Handles of every row up to each sheet's last title."""
    return products.lot_handles(_t(spark, tables, "lot_rows")).select("sheet", "row_no", "slug", "handle")


def description_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The five labelled fields of each description."""
    return products.description_fields(_t(spark, tables, "lot_rows"))


def rejected_lots(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that cannot become products, with reasons."""
    return products.rejected_lots(_t(spark, tables, "lot_rows"))


def lot_repairs(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Mended descriptions of rejected rows, and the labels they still lack.

    The whole inventory with these descriptions is written to a new path, ``output``.
    """
    inventory = _t(spark, tables, "lot_rows")
    repairs = cut_lineage(products.lot_repairs(inventory))
    write_snapshot(products.with_repairs(inventory, repairs), output or run_folder(spark, "lot_rows"))
    return repairs


def price_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Asking prices as amounts of money, and the prices that need correcting."""
    amount, problem = typed_price("price")
    return _products(spark, tables).select("sheet", "handle", "price", amount.alias("amount"), problem.alias("problem"))


def tag_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """One tag string per genre."""
    return tags.tag_lookup(_t(spark, tables, "tag_rows"))


def tag_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Genres defined with differing tags."""
    return tags.tag_conflicts(_t(spark, tables, "tag_rows"))


def untagged_genres(spark: SparkSession, tables: str) -> DataFrame:
    """Product types that get no tags, with the products and sheets they affect."""
    return (
        _products(spark, tables).where(F.col("tags") == "")
        .groupBy("type").agg(F.count(F.lit(1)).alias("products"), F.count_distinct("sheet").alias("sheets"))
    )


def duplicate_lot_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Lot numbers entered on several rows of one sheet."""
    inv = _t(spark, tables, "lot_rows")
    return (
        inv.where(F.col("lot_number").isNotNull() & (F.col("lot_number") != ""))
        .groupBy("sheet", "lot_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no"))
        .where(F.col("rows") >= 2)
    )


def stock_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Products per sheet and type, priced and photographed."""
    prods = _products(spark, tables)
    matched = images.product_images(prods, _listing(spark, tables))
    photographed = matched.where(F.col("fileid").isNotNull()).select("sheet", "handle").distinct().withColumn("_photo", F.lit(1))
    return (
        prods.join(photographed, ["sheet", "handle"], "left")
        .groupBy("sheet", "type")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count(F.when(F.col("price") != "", F.lit(1))).alias("priced"),
            F.count("_photo").alias("photographed"),
        )
    )


def frequent_titles(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The most frequent title slugs among products (a top-k report)."""
    counted = (
        _products(spark, tables, keep=("slug",))
        .groupBy("slug").agg(F.count(F.lit(1)).alias("products"), F.count_distinct("sheet").alias("sheets"))
    )
    ranked = counted.orderBy(F.col("products").desc(), F.col("slug")).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("products").desc(), F.col("slug"))).cast("int").alias("rank"),
        "slug", "products", "sheets",
    )


def handle_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Handles produced by more than one sheet."""
    return sync.handle_collisions(_products(spark, tables))


def export_preview(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """The first ``n`` products of each sheet."""
    return export.export_preview(_products(spark, tables), n)


def import_sheet(spark: SparkSession, tables: str, match_by: str = "number", output: str | None = None) -> DataFrame:
    """Bulk-import rows of every sheet (products and their image rows), written as one CSV
    file set per sheet when ``output`` is given."""
    prods = _products(spark, tables)
    listing = _listing(spark, tables)
    rows = export.import_layout(export.image_rows(prods, listing, key=match_by))
    if output:
        write_import_sheets(rows, output)
    return rows


# ---- sheets and headers --------------------------------------------------------------------

def header_binding_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which column each required field binds to, per raw tab."""
    return headers.binding_report(_t(spark, tables, "sheet_cells"))


def sheet_ingest(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Bind raw tabs by header name into inventory rows; tabs missing a header are quarantined.

    Writes ``rows`` partitioned by sheet and ``quarantine`` (sheet, missing names) below
    ``output`` and returns the written rows.
    """
    bound, quarantined = headers.bind_rows(_t(spark, tables, "sheet_cells"))
    out = output or run_folder(spark, "sheet_ingest")
    write_snapshot(quarantined, f"{out}/quarantine")
    return write_partitioned(bound, f"{out}/rows", "sheet", "row_no")


def ingest_csv_sheets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bind raw tabs exported as ``<sheet>.csv`` files (one per tab) into inventory rows.

    Same rules as ``sheet_ingest``: a tab missing a required header is quarantined.
    """
    from easel.sources.sheets import read_sheet_csv
    bound, quarantined = headers.bind_rows(read_sheet_csv(spark, folder))
    out = output or run_folder(spark, "sheet_ingest")
    write_snapshot(quarantined, f"{out}/quarantine")
    return write_partitioned(bound, f"{out}/rows", "sheet", "row_no")


def intake_products(spark: SparkSession, tables: str, vendor: str = DEFAULT_VENDOR, output: str | None = None) -> DataFrame:
    """Products of raw intake tabs: header binding, then the product rules per tab.

    Writes quarantined tabs, rejected rows and products (partitioned by sheet) below ``output``.
    """
    out = output or run_folder(spark, "intake_products")
    bound, quarantined = headers.bind_rows(_t(spark, tables, "sheet_cells"))
    write_snapshot(quarantined, f"{out}/quarantine")
    inventory = write_partitioned(bound, f"{out}/rows", "sheet", "row_no")
    write_snapshot(products.rejected_lots(inventory), f"{out}/rejected")
    frame = products.product_frame(inventory, _t(spark, tables, "tag_rows"), vendor)
    return write_partitioned(frame, f"{out}/products", "sheet", "row_no")


# ---- folder tree and images ----------------------------------------------------------------

def image_listing(spark: SparkSession, tables: str, roots: Sequence[str] | None = None) -> DataFrame:
    """Flat listing of the named ``roots`` (default: every root directly under the top folder)."""
    return _listing(spark, tables) if roots is None else tree.image_listing(_t(spark, tables, "folder_nodes"), roots)


def resolve_root(spark: SparkSession, tables: str, names: Sequence[str] | None = None) -> DataFrame:
    """Folder id per requested root name (default: every sheet name plus one unknown name)."""
    nodes = _t(spark, tables, "folder_nodes")
    if names is None:
        wanted = _t(spark, tables, "lot_rows").select(F.col("sheet").alias("name")).unionByName(
            spark.createDataFrame([("Nowhere",)], "name string"))
    else:
        wanted = names
    return tree.resolve_root(nodes, wanted)


def folder_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Full path of every node reachable from a top folder."""
    return tree.folder_paths(_t(spark, tables, "folder_nodes"))


def root_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Files, folders and bytes below each root."""
    return tree.root_sizes(_t(spark, tables, "folder_nodes"))


def changed_roots(spark: SparkSession, tables: str, since: str = "2022-06-30 00:00:00") -> DataFrame:
    """Roots with changes after ``since``, read as a UTC time whatever the session time zone."""
    import datetime as dt
    instant = dt.datetime.fromisoformat(since).replace(tzinfo=dt.timezone.utc)
    return tree.changed_roots(_t(spark, tables, "folder_nodes"), F.lit(instant))


def duplicate_folder_names(spark: SparkSession, tables: str) -> DataFrame:
    """Folders sharing a name under one parent."""
    return tree.duplicate_folder_names(_t(spark, tables, "folder_nodes"))


def unmatched_roots(spark: SparkSession, tables: str) -> DataFrame:
    """Sheets without a root folder and root folders without a sheet."""
    nodes = _t(spark, tables, "folder_nodes")
    return images.unmatched_roots(_t(spark, tables, "lot_rows"), tree.top_level_names(tree.distinct_nodes(nodes)))


def image_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Lot folders holding images, with file counts."""
    return images.image_folders(_listing(spark, tables))


def image_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Per lot folder: common directory and relative names."""
    return images.image_manifest(_listing(spark, tables))


def image_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Every listed image with its bytes."""
    return images.image_bytes(_listing(spark, tables), _t(spark, tables, "file_contents"))


def unreadable_images(spark: SparkSession, tables: str) -> DataFrame:
    """Listed images with missing or empty bytes."""
    return images.unreadable_images(_listing(spark, tables), _t(spark, tables, "file_contents"))


def duplicate_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Files with byte-identical content."""
    return images.duplicate_photos(_t(spark, tables, "file_contents"))


def latin_filenames(spark: SparkSession, tables: str) -> DataFrame:
    """File names transliterated to Latin."""
    return images.latin_filenames(tree.distinct_nodes(_t(spark, tables, "folder_nodes")))


def product_images(spark: SparkSession, tables: str) -> DataFrame:
    """Products with their matched images."""
    return images.product_images(_products(spark, tables), _listing(spark, tables))


def lots_without_images(spark: SparkSession, tables: str) -> DataFrame:
    """Products without any matched image."""
    return images.lots_without_images(_products(spark, tables), _listing(spark, tables))


def orphan_image_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Image folders matching no lot number of their sheet."""
    return images.orphan_image_folders(_listing(spark, tables), _t(spark, tables, "lot_rows"))


def near_miss_image_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Orphan folders paired with loosely matching lots."""
    inv = _t(spark, tables, "lot_rows")
    orphans = images.orphan_image_folders(_listing(spark, tables), inv)
    return images.near_miss_image_folders(orphans, inv)


def _roots_like(spark: SparkSession, tables: str, exact: Sequence[str], prefixes: Sequence[str]) -> DataFrame:
    """Root names given exactly or by prefix, drawn from the index and the top-level folders."""
    index_names = _t(spark, tables, "image_index").select(F.col("rootfolder").alias("name"))
    folder_names = tree.top_level_names(tree.distinct_nodes(_t(spark, tables, "folder_nodes")))
    given = spark.createDataFrame([(n,) for n in exact], "name string")
    pool = index_names.unionByName(folder_names).unionByName(given).distinct()
    cond = F.col("name").isin(list(exact))
    for p in prefixes:
        cond = cond | F.col("name").startswith(p)
    return pool.where(cond)


def image_index_refresh(
    spark: SparkSession, tables: str, roots: Sequence[str] = (DEFAULT_SHEET,), root_prefixes: Sequence[str] = ("Auction",),
    output: str | None = None,
) -> DataFrame:
    """Replace the chosen roots' rows of the saved index with a fresh listing.

    The new index is written to a path of its own, partitioned by ``rootfolder``; refreshed roots that
    became empty are not in it.
    """
    nodes = _t(spark, tables, "folder_nodes")
    chosen = _roots_like(spark, tables, roots, root_prefixes)
    fresh = tree.image_listing(nodes, chosen)
    out = output or run_folder(spark, "image_index")
    return write_index(refreshed_index(_t(spark, tables, "image_index"), fresh, chosen), out)


def image_index_read(
    spark: SparkSession, tables: str, roots: Sequence[str] = (DEFAULT_SHEET,), root_prefixes: Sequence[str] = ("Лист",),
    force: bool = False, output: str | None = None,
) -> DataFrame:
    """Index rows for chosen roots, relisting roots missing from the index (or all, if forced);
    relisted roots are saved back to a copy of the index."""
    nodes = _t(spark, tables, "folder_nodes")
    index = _t(spark, tables, "image_index")
    chosen = _roots_like(spark, tables, roots, root_prefixes)
    rows, relisted = images.read_index(index, nodes, chosen, force)
    out = output or run_folder(spark, "image_index")
    fresh = rows.join(relisted.select(F.col("name").alias("rootfolder")), "rootfolder", "left_semi")
    saved = write_index(refreshed_index(index, fresh, relisted), out)
    return saved.join(chosen.select(F.col("name").alias("rootfolder")), "rootfolder", "left_semi")


def index_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Files added, removed or changed since the index was saved."""
    return images.index_drift(_t(spark, tables, "image_index"), _t(spark, tables, "folder_nodes"))


# ---- store ---------------------------------------------------------------------------------

def store_handle_index(spark: SparkSession, tables: str) -> DataFrame:
    """One id per store handle, with repeat counts."""
    return sync.store_handle_index(_t(spark, tables, "store_products"))


def sync_plan(spark: SparkSession, tables: str, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Create-or-update plan of every product."""
    folders = images.image_folders(_listing(spark, tables))
    return sync.sync_plan(_products(spark, tables, vendor), folders, _t(spark, tables, "store_products"))


def sync_summary_by_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """One status line per sheet.

    All counts of products come from the plan in one aggregation per sheet (partial aggregation first,
    so a huge sheet is never one task).
    """
    inv = _t(spark, tables, "lot_rows")
    plan = sync_plan(spark, tables)
    one = F.lit(1)
    parts = [
        inv.groupBy("sheet").agg(F.count(one).alias("rows")),
        products.rejected_lots(inv).groupBy("sheet").agg(F.count(one).alias("rejected")),
        plan.groupBy("sheet").agg(
            F.count(one).alias("accepted"),
            F.count(F.when(F.col("action") == "create", one)).alias("creates"),
            F.count(F.when(F.col("action") == "update", one)).alias("updates"),
            F.count(F.when(F.col("photos") == 0, one)).alias("without_images"),
            F.count(F.when(F.col("tags") == "", one)).alias("without_tags"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "sheet", "left")
    cols = ["rows", "rejected", "accepted", "creates", "updates", "without_images", "without_tags"]
    return out.select("sheet", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def _sheet_products(spark, tables, sheet, vendor, **how):
    rows = _t(spark, tables, "lot_rows").where(F.col("sheet") == sheet)
    return sync.sheet_products(products.product_frame(rows, _t(spark, tables, "tag_rows"), vendor, **how), sheet)


def catalog_upsert(
    spark: SparkSession, tables: str, sheet: str = DEFAULT_SHEET, vendor: str = DEFAULT_VENDOR, output: str | None = None,
    heading: str = DEFAULT_HEADING, footer: str = "", strict: bool = False,
) -> DataFrame:
    """Upsert one sheet into the store snapshot; the new snapshot is written to a new path.

    How many products are created and updated is written beside it, to ``<output>-counts``
    (``action, products``).
    """
    out = output or run_folder(spark, "store_products")
    incoming = _sheet_products(spark, tables, sheet, vendor, heading=heading, footer=footer, strict=strict)
    store = _t(spark, tables, "store_products")
    snapshot = write_snapshot(sync.catalog_upsert(incoming, store), out)
    write_snapshot(sync.upsert_counts(incoming, store), f"{out}-counts")
    return snapshot


def catalog_diff(spark: SparkSession, tables: str, sheet: str = DEFAULT_SHEET, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Field-level changes the upsert of one sheet would make."""
    return sync.catalog_diff(_sheet_products(spark, tables, sheet, vendor), _t(spark, tables, "store_products"))


def title_drift(spark: SparkSession, tables: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Existing products whose stored title differs from the sheet's."""
    return sync.title_drift(_sheet_products(spark, tables, sheet, DEFAULT_VENDOR), _t(spark, tables, "store_products"))


def product_payload(spark: SparkSession, tables: str, sheet: str = DEFAULT_SHEET, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Store records of one sheet's products."""
    return sync.product_payload(_sheet_products(spark, tables, sheet, vendor), _t(spark, tables, "store_products"))


def stale_store_products(spark: SparkSession, tables: str) -> DataFrame:
    """Store products no sheet would update."""
    return sync.stale_store_products(_t(spark, tables, "store_products"), _products(spark, tables))


def multi_sheet_sync(
    spark: SparkSession, tables: str, sheets: Sequence[str] | None = None, vendor: str = DEFAULT_VENDOR,
    output: str | None = None,
) -> DataFrame:
    """Upsert several sheets in order (default: all, by name); written to a new path."""
    prods = _products(spark, tables, vendor)
    if sheets is not None:
        prods = prods.where(F.col("sheet").isin(list(sheets)))
    nxt = sync.multi_sheet_sync(prods, _t(spark, tables, "store_products"), sheets)
    return write_snapshot(nxt, output or run_folder(spark, "store_products"))


def image_replace(spark: SparkSession, tables: str, sheet: str = DEFAULT_SHEET, output: str | None = None) -> DataFrame:
    """New image snapshot after replacing one sheet's product images; written to a new path."""
    incoming = _sheet_products(spark, tables, sheet, DEFAULT_VENDOR)
    nxt = sync.image_replace(incoming, _t(spark, tables, "folder_nodes"), _t(spark, tables, "store_images"))
    return write_snapshot(nxt, output or run_folder(spark, "store_images"))


def shop_feed(spark: SparkSession, tables: str, vendor: str = DEFAULT_VENDOR, output: str | None = None) -> DataFrame:
    """The whole shop after syncing all sheets: one record per product, with photos and collection.

    The new product and image snapshots are written to ``products`` and ``images`` below ``output``.
    """
    out = output or run_folder(spark, "shop_feed")
    frame = cut_lineage(_products(spark, tables, vendor))
    store = write_snapshot(sync.multi_sheet_sync(frame, _t(spark, tables, "store_products")), f"{out}/products")
    # Each handle gets the photos of the last sheet that has it, as if the sheets were synced one by one.
    photos = sync.image_replace(feed.last_listed(frame), _t(spark, tables, "folder_nodes"), _t(spark, tables, "store_images"))
    return feed.shop_feed(store, write_snapshot(photos, f"{out}/images"), _t(spark, tables, "collection_listings"))


def relink_products(spark: SparkSession, tables: str) -> DataFrame:
    """Lots that were published under another handle, with the store product to update instead."""
    frame = cut_lineage(_products(spark, tables))
    photos = sync.replacement_images(feed.last_listed(frame), _t(spark, tables, "folder_nodes"))
    store = cut_lineage(sync.store_snapshot(_t(spark, tables, "store_products")))
    return relink.relinked(sync.merge_sheets(frame), photos, store, _t(spark, tables, "store_images"))


def related_products(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """For every product of the shop after syncing all sheets, the ``k`` others most like it."""
    return related.related_products(sync.multi_sheet_sync(_products(spark, tables), _t(spark, tables, "store_products")), k)


def orphan_store_images(spark: SparkSession, tables: str) -> DataFrame:
    """Store image rows whose handle belongs to no store product."""
    return (
        _t(spark, tables, "store_images")
        .join(_t(spark, tables, "store_products").select("handle"), "handle", "left_anti")
        .select("handle", "image_position", "filename").distinct()
    )


# ---- collections ---------------------------------------------------------------------------

def collection_names(spark: SparkSession, tables: str) -> DataFrame:
    """Collections the catalog should have."""
    return coll.collection_names(_products(spark, tables))


def missing_collections(spark: SparkSession, tables: str, writer=None, output: str | None = None) -> DataFrame:
    """Collections the store lacks.

    With a ``writer``, each is created by its ``put_collection(title)``, and the outcomes (``title, status,
    error``) are written to ``output`` and returned; one that fails doesn't stop the others.
    """
    missing = coll.missing_collections(_products(spark, tables), _t(spark, tables, "collection_listings"))
    if writer is None:
        return missing
    created = missing.mapInPandas(create_collections(writer), "title string, status string, error string")
    return write_snapshot(created, output or run_folder(spark, "collections"))


def collection_scope(spark: SparkSession, tables: str) -> DataFrame:
    """Collections with their published scope."""
    return coll.collection_scope(_t(spark, tables, "collection_listings"), _t(spark, tables, "custom_collections"))


# ---- analytics -----------------------------------------------------------------------------

def double_listed_paintings(spark: SparkSession, tables: str) -> DataFrame:
    """Products linked through byte-identical photos, as connected groups."""
    from easel.operators import analytics
    matches = images.product_images(_products(spark, tables), _listing(spark, tables))
    hashes = images.content_hashes(_t(spark, tables, "file_contents"))
    return analytics.double_listed_paintings(matches, hashes)


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-sheet estimated distinct titles, genres and photos."""
    from easel.operators import analytics
    prods = _products(spark, tables, keep=("slug",))
    matches = images.product_images(prods, _listing(spark, tables))
    return analytics.approx_distinct_counts(prods, matches)


def photo_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th-percentile photo size per root."""
    from easel.operators import analytics
    nodes = _t(spark, tables, "folder_nodes")
    return analytics.photo_size_quantiles(tree.image_listing(nodes), nodes)


def similar_lot_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate title pairs within a sheet."""
    from easel.operators import analytics
    return analytics.similar_lot_titles(_products(spark, tables, keep=("slug",)))


def genre_suggestion(spark: SparkSession, tables: str) -> DataFrame:
    """Dictionary genre suggestions for products with a blank or unknown genre."""
    from easel.operators import analytics
    dictionary = tags.tag_lookup(_t(spark, tables, "tag_rows"))
    return analytics.genre_suggestion(_products(spark, tables), dictionary)
