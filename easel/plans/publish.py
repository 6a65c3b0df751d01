"""Jobs with effects outside Spark tables: staging photo files, publishing to a store, and
the end-to-end sync of one sheet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.operators import feed, images, products, sync, tree
from easel.operators.products import DEFAULT_VENDOR
from easel.operators.sequence import broadcast_if_small
from easel.plans import jobs
from easel.session import cut_lineage, path_exists, run_folder, unused_path
from easel.sinks.files import FolderStoreWriter, publish_images, publish_products, stage_batches
from easel.sinks.writers import read_index, refreshed_index, write_index, write_snapshot
from easel.sources.tables import read_table

DEFAULT_SHEET = "Stock"
# Rows per Arrow batch while moving image bytes to Python, so a batch of photos stays small.
BYTES_BATCH_ROWS = 64


def _finished(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Where a step's result is stored: ``path``, to which ``write`` stores it unless it is there already.

    What an attempt that was cut off has left stays untouched; the next one writes to ``path-1`` and so on.
    """
    at, attempt = path, 0
    while path_exists(spark, at):
        if path_exists(spark, f"{at}/_SUCCESS"):
            return at
        attempt += 1
        at = f"{path}-{attempt}"
    write(at)
    return at


def _with_small_batches(spark: SparkSession, action):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(BYTES_BATCH_ROWS))
    try:
        return action()
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def with_bytes(files: DataFrame, contents: DataFrame) -> DataFrame:
    """``files`` with the ``content`` of their ``fileid``, null where there is none.

    The files are stored and, if their bytes are few, sent to the contents, so that photos aren't shuffled.
    """
    files = cut_lineage(files)
    found = contents.select("fileid", "content").join(broadcast_if_small(files), "fileid").select(*files.columns, "content")
    absent = files.join(contents.select("fileid"), "fileid", "left_anti")
    return found.unionByName(absent, allowMissingColumns=True)


def staged_files(spark: SparkSession, base: str, target: str) -> DataFrame:
    """``path, length`` of the files below ``base/target``, with paths relative to ``base``.

    A photo gets its name only once it is whole, so all of these are finished. Names that start with ``_``
    or ``.`` are not listed.
    """
    folder = f"{base.rstrip('/')}/{target}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "path string, length long")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    whole = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.expr(f"substring(path, {len(whole.rstrip('/')) + 2})").alias("path"), "length")


def stage_images(
    listing: DataFrame, contents: DataFrame, base: str, target: str, report: str, resume: bool = False
) -> DataFrame:
    """Copy each listed image's bytes to ``base/target/rootfolder/foldername/filename`` and
    write the per-file report (``path, fileid, length, sha256``) to ``report``.

    Where several files map to one path, the greatest fileid wins. Files without bytes are
    reported with nulls and not written. With ``resume``, files of the right length that an earlier
    attempt has written stay and are only reported.
    """
    spark = listing.sparkSession
    paths = images.staged_paths(listing, target)
    rows = with_bytes(paths.select("path", "fileid"), contents)
    finished = cut_lineage(staged_files(spark, base, target)) if resume else None
    there = None
    if finished is not None and not finished.isEmpty():
        length = F.octet_length("content").cast("long").alias("length")
        there = rows.select("path", "fileid", length, F.sha2("content", 256).alias("sha256")).join(finished, ["path", "length"], "left_semi")
        rows = rows.select("*", length).join(finished, ["path", "length"], "left_anti").drop("length")
    staged = rows.select("path", "fileid", "content").mapInPandas(
        stage_batches(base), "path string, fileid string, length long, sha256 string"
    )
    if there is not None:
        staged = staged.unionByName(there)
    return _with_small_batches(spark, lambda: write_snapshot(staged, report))


def image_stage(
    spark: SparkSession, tables: str, target: str = "stage", base: str | None = None, roots: list[str] | None = None
) -> DataFrame:
    """Stage every listed photo of the named ``roots`` (default: all under the top folder) below ``base``."""
    base = base or run_folder(spark, "image_stage")
    wanted = spark.createDataFrame([(r,) for r in roots], "name string") if roots is not None else None
    listing = tree.image_listing(read_table(spark, tables, "folder_nodes"), wanted)
    contents = read_table(spark, tables, "file_contents")
    return stage_images(listing, contents, base, target, unused_path(spark, f"{base}/_report"))


def send_products(payload: DataFrame, photos: DataFrame, contents: DataFrame, writer, out: str) -> DataFrame:
    """Send product records and photos through ``writer``; what became of each product.

    ``photos`` has ``handle, image_position, filename, fileid``. The outcomes (``handle, status, images_sent,
    images_failed, error``) are stored below ``out``. A failed product or photo is reported and the rest go on.
    """
    spark = payload.sparkSession
    products_sent = write_snapshot(
        payload.mapInPandas(publish_products(writer), "handle string, status string, error string"),
        unused_path(spark, f"{out}/product_outcomes"),
    )
    photos = with_bytes(photos, contents)
    photos_sent = _with_small_batches(spark, lambda: write_snapshot(
        photos.select("handle", "image_position", "filename", "content").mapInPandas(
            publish_images(writer), "handle string, image_position int, status string, error string"
        ),
        unused_path(spark, f"{out}/image_outcomes"),
    ))
    per_product = photos_sent.groupBy("handle").agg(
        F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("images_sent"),
        F.count(F.when(F.col("status") != "ok", F.lit(1))).alias("images_failed"),
        F.first("error", ignorenulls=True).alias("image_error"),
    )
    return products_sent.join(per_product, "handle", "left").select(
        "handle", "status",
        F.coalesce("images_sent", F.lit(0)).cast("long").alias("images_sent"),
        F.coalesce("images_failed", F.lit(0)).cast("long").alias("images_failed"),
        F.coalesce("error", "image_error").alias("error"),
    )


def catalog_publish(
    spark: SparkSession, tables: str, sheet: str = DEFAULT_SHEET, vendor: str = DEFAULT_VENDOR,
    writer=None, output: str | None = None,
) -> DataFrame:
    """Send one sheet's products and their photos through ``writer`` (default: a folder store
    below the run folder) and return ``handle, action, status, images_sent, images_failed,
    error`` per product. A failed product or image is reported and the rest go on."""
    out = output or run_folder(spark, "catalog_publish")
    rows = read_table(spark, tables, "lot_rows").where(F.col("sheet") == sheet)
    frame = products.product_frame(rows, read_table(spark, tables, "tag_rows"), vendor)
    incoming = sync.sheet_products(frame, sheet)
    store = read_table(spark, tables, "store_products")
    payload = sync.product_payload(incoming, store).select(
        "handle", "title", "body_html", "product_type", "tags", "vendor", F.col("variants")[0]["price"].alias("price")
    )
    photos = sync.replacement_images(incoming, read_table(spark, tables, "folder_nodes"), with_fileid=True)
    sent = send_products(payload, photos, read_table(spark, tables, "file_contents"), writer or FolderStoreWriter(f"{out}/store"), out)
    known = store.select("handle").distinct().withColumn("_known", F.lit(True))
    action = F.when(F.col("_known").isNull(), F.lit("create")).otherwise(F.lit("update")).alias("action")
    return sent.join(known, "handle", "left").select("handle", action, "status", "images_sent", "images_failed", "error")


def delta_sync(
    spark: SparkSession, tables: str, vendor: str = DEFAULT_VENDOR, writer=None, output: str | None = None
) -> DataFrame:
    """Sync all sheets by what differs: the products that are new to the store or not as it has them.

    With a ``writer``, only these are sent, each with its new list of photos if that changed and then the
    photos' bytes. What became of them is written to ``outcomes`` below ``output``; a product that fails
    doesn't stop the others and differs again next time.
    """
    out = output or run_folder(spark, "delta_sync")
    shop = jobs.shop_feed(spark, tables, vendor, output=f"{out}/shop")
    store = read_table(spark, tables, "store_products")
    delta = write_snapshot(feed.store_delta(shop, store, read_table(spark, tables, "store_images")), f"{out}/delta")
    if writer is not None:
        changed = shop.join(delta.select("handle", "action", "photos"), "handle")
        payload = changed.select(
            "handle", F.when(F.col("action") == "create", F.col("title")).alias("title"), "body_html", "product_type", "tags",
            "vendor", "price", F.when(F.col("photos"), F.to_json("images")).alias("images"),
        )
        frame = jobs.product_frame(spark, tables, vendor)
        lots = feed.last_listed(frame).join(delta.where("photos").select("handle"), "handle", "left_semi")
        photos = sync.replacement_images(lots, read_table(spark, tables, "folder_nodes"), with_fileid=True)
        write_snapshot(send_products(payload, photos, read_table(spark, tables, "file_contents"), writer, out), f"{out}/outcomes")
    return delta


def full_sync(
    spark: SparkSession, tables: str, sheet: str = DEFAULT_SHEET, vendor: str = DEFAULT_VENDOR,
    output: str | None = None,
) -> DataFrame:
    """End-to-end sync of one sheet, which goes on where an earlier run with the same ``output`` stopped.

    Steps, each written below ``output`` and skipped on a rerun once it has finished (of the photos, those
    already staged are skipped, too): refresh
    the sheet's root in a copy of the image index, stage its photos under
    ``stage/sheet/lot/filename``, write the product frame and image table, write the new store
    product and image snapshots, and write one outcome per product (``handle, action,
    product_id, images, missing_bytes``), which is returned.
    """
    out = output or run_folder(spark, "full_sync")
    nodes = read_table(spark, tables, "folder_nodes")
    contents = read_table(spark, tables, "file_contents")
    store = read_table(spark, tables, "store_products")
    root = spark.createDataFrame([(sheet,)], "name string")

    def new_index(at: str) -> None:
        write_index(refreshed_index(read_table(spark, tables, "image_index"), tree.image_listing(nodes, root), root), at)

    index = read_index(spark, _finished(spark, f"{out}/image_index", new_index))
    sheet_listing = index.where(F.col("rootfolder") == sheet)
    _finished(spark, f"{out}/stage_report", lambda at: stage_images(sheet_listing, contents, out, "stage", at, resume=True))

    def new_products(at: str) -> None:
        rows = read_table(spark, tables, "lot_rows").where(F.col("sheet") == sheet)
        frame = products.product_frame(rows, read_table(spark, tables, "tag_rows"), vendor)
        write_snapshot(sync.sheet_products(frame, sheet), at)

    incoming = spark.read.parquet(_finished(spark, f"{out}/product_frame", new_products))
    _finished(spark, f"{out}/image_table", lambda at: write_snapshot(sheet_listing, at))
    _finished(spark, f"{out}/store_products", lambda at: write_snapshot(sync.catalog_upsert(incoming, store), at))
    _finished(spark, f"{out}/store_images", lambda at: write_snapshot(
        sync.image_replace(incoming, nodes, read_table(spark, tables, "store_images")), at
    ))

    def new_outcomes(at: str) -> None:
        new_images = sync.replacement_images(incoming, nodes, with_fileid=True)
        lengths = contents.select("fileid", F.octet_length("content").alias("_len"))
        missing = new_images.join(lengths, "fileid", "left").where(F.coalesce("_len", F.lit(0)) == 0)
        write_snapshot(sync.sync_outcomes(incoming, store, new_images, missing), at)

    return spark.read.parquet(_finished(spark, f"{out}/outcomes", new_outcomes))
