"""Photos: matching to products, folder summaries, manifests, bytes, duplicates and the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.functions.paths import first_folder, image_path, strip_prefix
from easel.functions.text import transliterate
from easel.operators.tree import image_listing
from easel.session import cut_lineage
from easel.sources.tables import IMAGE_COLUMNS


def product_images(products: DataFrame, listing: DataFrame) -> DataFrame:
    """Each product with every image of the folder named like its number under the root named
    like its sheet (exact names); a product without one keeps a row with null file columns."""
    images = listing.select("rootfolder", "foldername", "fileid", "filename")
    return products.join(
        images,
        (products["sheet"] == images["rootfolder"]) & (products["number"] == images["foldername"]),
        "left",
    ).select("sheet", "handle", "number", "fileid", "filename")


def lots_without_images(products: DataFrame, listing: DataFrame) -> DataFrame:
    """Products with no matching image: ``sheet, row_no, handle, number``."""
    images = listing.select(F.col("rootfolder").alias("sheet"), F.col("foldername").alias("number"))
    return products.join(images, ["sheet", "number"], "left_anti").select("sheet", "row_no", "handle", "number")


def image_folders(listing: DataFrame) -> DataFrame:
    """Distinct lot folders holding images, per root, with their file counts."""
    return listing.groupBy("rootfolder", "foldername").agg(F.count(F.lit(1)).alias("files"))


def image_manifest(listing: DataFrame) -> DataFrame:
    """Per lot folder: the first image path's directory and the ';'-joined relative names.

    Paths are ``rootfolder/foldername/filename`` ordered by ``(filename, fileid)``; every path
    loses as many leading characters as the directory has, as a length cut, not a prefix match.
    """
    files = listing.select(
        "rootfolder", "foldername",
        F.struct("filename", "fileid", image_path("rootfolder", "foldername", "filename").alias("path")).alias("f"),
    )
    grouped = files.groupBy("rootfolder", "foldername").agg(F.sort_array(F.collect_list("f")).alias("fs"))
    folder = first_folder(F.col("fs")[0]["path"])
    return grouped.select(
        "rootfolder", "foldername", folder.alias("folder"),
        F.array_join(F.transform("fs", lambda f: strip_prefix(f["path"], folder)), ";").alias("srcs"),
    )


def image_bytes(listing: DataFrame, contents: DataFrame) -> DataFrame:
    """Every listed image with its downloaded bytes and byte count; null when not downloaded."""
    found = contents.select("fileid", "content", F.octet_length("content").cast("long").alias("length"))
    base = listing.select("fileid", "rootfolder", "foldername", "filename")
    present = base.join(found, "fileid")
    missing = base.join(contents.select("fileid"), "fileid", "left_anti").select(
        "*", F.lit(None).cast("binary").alias("content"), F.lit(None).cast("long").alias("length")
    )
    return present.unionByName(missing)


def unreadable_images(listing: DataFrame, contents: DataFrame) -> DataFrame:
    """Listed images whose bytes are missing or empty. Only byte counts travel, not the bytes."""
    lengths = contents.select("fileid", F.octet_length("content").cast("long").alias("length"))
    base = listing.select("fileid", "rootfolder", "foldername", "filename")
    empty = base.join(lengths.where(F.col("length") == 0), "fileid").select(
        "fileid", "rootfolder", "foldername", "filename", F.lit("empty").alias("problem")
    )
    missing = base.join(lengths.select("fileid"), "fileid", "left_anti").select(
        "fileid", "rootfolder", "foldername", "filename", F.lit("missing").alias("problem")
    )
    return empty.unionByName(missing)


def content_hashes(contents: DataFrame, materialize: bool = True) -> DataFrame:
    """``fileid, sha256, length`` for every non-empty content, hashed in one pass over the bytes.

    The small result is materialised so later joins and counts never read the bytes again.
    """
    hashed = contents.where(F.octet_length("content") > 0).select(
        "fileid", F.sha2("content", 256).alias("sha256"), F.octet_length("content").cast("long").alias("length")
    )
    return cut_lineage(hashed) if materialize else hashed


def duplicate_photos(contents: DataFrame) -> DataFrame:
    """Files whose non-empty bytes are identical, one row per member of a group of two or more.

    Group sizes come from a partial aggregation and are joined back, so a picture copied into a
    third of all files never lands in one task.
    """
    hashed = content_hashes(contents)
    sizes = hashed.groupBy("sha256").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return hashed.join(sizes, "sha256").select("sha256", "fileid", "group_size")


def latin_filenames(nodes: DataFrame) -> DataFrame:
    """Distinct file names with their Latin transliteration."""
    names = nodes.where(~F.col("is_folder")).select("name").distinct()
    return names.select("name", transliterate(F.col("name")).alias("latin"))


def read_index(
    index: DataFrame, nodes: DataFrame, roots: DataFrame, force: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Index rows for the requested roots, and the roots that were relisted: a root absent from
    the index (or every root, when forced) is listed afresh from the folder tree."""
    wanted = roots.select("name").distinct()
    if force:
        relist = wanted
        cached = index.limit(0)
    else:
        have = index.select(F.col("rootfolder").alias("name")).distinct()
        relist = wanted.join(have, "name", "left_anti")
        cached = index.join(wanted.select(F.col("name").alias("rootfolder")), "rootfolder", "left_semi")
    fresh = image_listing(nodes, relist)
    return cached.select(*IMAGE_COLUMNS).unionByName(fresh.select(*IMAGE_COLUMNS)), relist


def index_drift(index: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per file id: added to, removed from or changed in the tree since the index was saved."""
    roots = index.select(F.col("rootfolder").alias("name")).distinct()
    fresh = image_listing(nodes, roots)
    old = index.select(*[F.col(c).alias("old_" + c) for c in IMAGE_COLUMNS])
    both = fresh.join(old, fresh["fileid"] == old["old_fileid"], "full")
    changed = F.greatest(*[~F.col(c).eqNullSafe(F.col("old_" + c)) for c in IMAGE_COLUMNS[:-1]])
    status = (
        F.when(F.col("old_fileid").isNull(), F.lit("added"))
        .when(F.col("fileid").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return both.select(
        F.coalesce("fileid", "old_fileid").alias("fileid"),
        status.alias("status"),
        *[F.when(F.col("fileid").isNotNull(), F.col(c)).otherwise(F.col("old_" + c)).alias(c)
          for c in ("rootfolder", "foldername", "filename")],
    ).where(F.col("status").isNotNull())


def orphan_image_folders(listing: DataFrame, inventory: DataFrame) -> DataFrame:
    """Image folders whose name matches no lot number of the sheet named like their root."""
    lots = inventory.select(F.col("sheet").alias("rootfolder"), F.col("lot_number").alias("foldername"))
    return image_folders(listing).join(lots, ["rootfolder", "foldername"], "left_anti")


def near_miss_image_folders(orphans: DataFrame, inventory: DataFrame) -> DataFrame:
    """Orphan folders paired with lots they match once case, surrounding white space and
    leading zeros are ignored."""
    def n(c):
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    def m(c):
        stripped = F.regexp_replace(n(c), r"^0+", "")
        return F.when(stripped == "", F.lit("0")).otherwise(stripped)

    lots = (
        inventory.where(F.col("lot_number").isNotNull()).select("sheet", "lot_number").distinct()
        .select("sheet", "lot_number", n(F.col("sheet")).alias("_ns"), m(F.col("lot_number")).alias("_ml"))
    )
    keyed = orphans.select("rootfolder", "foldername", n(F.col("rootfolder")).alias("_ns"), m(F.col("foldername")).alias("_ml"))
    return keyed.join(lots, ["_ns", "_ml"]).select("rootfolder", "foldername", "sheet", "lot_number")


def unmatched_roots(inventory: DataFrame, roots: DataFrame) -> DataFrame:
    """Sheets with no root folder of their name and root folders with no sheet of their name."""
    sheets = inventory.select(F.col("sheet").alias("name")).distinct()
    names = roots.select("name").distinct()
    return (
        sheets.join(names, "name", "left_anti").select("name", F.lit("sheet_without_root").alias("side"))
        .unionByName(names.join(sheets, "name", "left_anti").select("name", F.lit("root_without_sheet").alias("side")))
    )


def staged_paths(listing: DataFrame, target: str) -> DataFrame:
    """``path = target/rootfolder/foldername/filename`` per listed image; when several files map
    to one path, the greatest fileid wins, as a later overwrite would."""
    return (
        listing.select(image_path(F.lit(target), "rootfolder", "foldername", "filename").alias("path"), "fileid")
        .groupBy("path").agg(F.max("fileid").alias("fileid"))
    )
