"""The photo folder tree: roots, descendants at any depth, paths and sizes.

The tree arrives as a flat node listing (``id, parent_id, name, is_folder, modified_at,
size_bytes``) in which a node may be listed twice. Walking it is a breadth-first expansion
written as one join per level: each level joins the frontier to the nodes that have children,
so the work is proportional to the tree's depth times the number of folders, and files are
attached once at the end. Every level is materialised in the shared checkpoint folder before
the next one starts, which bounds the plan size and lets a lost executor cost only one level.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.session import cut_lineage

TOP_FOLDER = "Paintings"


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id; a listing may return the same node twice as identical rows."""
    return nodes.dropDuplicates(["id"])


def stored_nodes(nodes: DataFrame, *columns: str) -> DataFrame:
    """One row per node id with ``columns`` (default: all), stored so that every later step reads it as it is."""
    return cut_lineage(distinct_nodes(nodes.select(*columns) if columns else nodes))


def as_names(names_or_frame, like: DataFrame) -> DataFrame:
    """A one-column ``name`` frame from a list of names or a frame that has a ``name`` column."""
    if isinstance(names_or_frame, DataFrame):
        return names_or_frame.select("name").distinct()
    names = list(dict.fromkeys(names_or_frame))
    return like.sparkSession.createDataFrame([(n,) for n in names], "name string")


def top_level_folders(nodes: DataFrame, top: str = TOP_FOLDER) -> DataFrame:
    """Folders directly under the top folder (the folder named ``top`` with no parent)."""
    tops = nodes.where(F.col("parent_id").isNull() & (F.col("name") == top) & F.col("is_folder"))
    return nodes.where(F.col("is_folder")).join(
        tops.select(F.col("id").alias("parent_id")), "parent_id", "left_semi"
    )


def top_level_names(nodes: DataFrame, top: str = TOP_FOLDER) -> DataFrame:
    """Distinct names of the folders directly under the top folder."""
    return top_level_folders(nodes, top).select("name").distinct()


def resolve_root(nodes: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """For each requested name equal to some folder's name: the greatest such folder id and the
    number of such folders. Files never match; unknown names give no row."""
    return _folders_named(distinct_nodes(nodes), as_names(names, nodes))


def _folders_named(unique: DataFrame, wanted: DataFrame) -> DataFrame:
    folders = unique.where(F.col("is_folder")).select("id", "name")
    return folders.join(wanted, "name", "left_semi").groupBy("name").agg(
        F.max("id").alias("id"), F.count(F.lit(1)).alias("matches")
    )


def descendants(nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every node at any depth below each seed.

    ``nodes`` must hold one row per id; ``seeds`` has ``seed_id, seed_name``. Returns the node's
    columns plus ``seed_id, seed_name, depth`` (1 for a seed's children), ``path`` (names from the
    seed down, joined by ``/``), ``branch`` (name of the depth-1 ancestor or the node itself at
    depth 1), and the parent's ``parent_name, parent_depth``. A node that leads back to its own
    seed through a cycle is not followed again.
    """
    parents = nodes.select(F.col("parent_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    internal = cut_lineage(nodes.join(parents, "id", "left_semi").select("id", "parent_id", "name"))
    frontier = seeds.select(
        "seed_id", "seed_name", F.col("seed_id").alias("id"), F.col("seed_name").alias("name"),
        F.col("seed_name").alias("path"), F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("branch"),
    )
    containers = frontier
    while True:
        c, p = internal.alias("c"), frontier.alias("p")
        level = cut_lineage(
            c.join(p, F.col("c.parent_id") == F.col("p.id"))
            .where(F.col("c.id") != F.col("p.seed_id"))
            .select(
                "p.seed_id", "p.seed_name", "c.id", "c.name",
                F.concat_ws("/", "p.path", "c.name").alias("path"),
                (F.col("p.depth") + 1).alias("depth"),
                F.coalesce("p.branch", "c.name").alias("branch"),
            )
        )
        if level.isEmpty():
            break
        containers = containers.unionByName(level)
        frontier = level
    parent_side = containers.select(
        "seed_id", "seed_name",
        F.col("id").alias("parent_id"), F.col("name").alias("parent_name"),
        F.col("path").alias("parent_path"), F.col("depth").alias("parent_depth"),
        F.col("branch").alias("parent_branch"),
    )
    return (
        nodes.join(parent_side, "parent_id")
        .where(F.col("id") != F.col("seed_id"))
        .withColumns({
            "depth": F.col("parent_depth") + 1,
            "path": F.concat_ws("/", "parent_path", "name"),
            "branch": F.coalesce("parent_branch", "name"),
        })
        .drop("parent_path", "parent_branch")
    )


def image_listing(nodes: DataFrame, roots: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """One row per file at any depth below each root, except files directly in the root.

    A root is the folder with the requested name (the greatest id when several share it).
    ``rootfolder`` is the root's name, ``foldername, folderid`` the file's immediate parent.
    Files are not filtered by extension; empty folders give nothing. Default roots: every
    folder directly under the top folder.
    """
    unique = stored_nodes(nodes, "id", "parent_id", "name", "is_folder")
    names = top_level_names(unique) if roots is None else as_names(roots, nodes)
    chosen = _folders_named(unique, names).select(F.col("id").alias("seed_id"), F.col("name").alias("seed_name"))
    below = descendants(unique, chosen)
    return below.where(~F.col("is_folder") & (F.col("parent_depth") >= 1)).select(
        F.col("seed_name").alias("rootfolder"),
        F.col("parent_name").alias("foldername"),
        F.col("parent_id").alias("folderid"),
        F.col("name").alias("filename"),
        F.col("id").alias("fileid"),
    )


def folder_paths(nodes: DataFrame) -> DataFrame:
    """Full path of every node whose parent chain reaches a top folder (a node with no parent)."""
    unique = stored_nodes(nodes, "id", "parent_id", "name", "is_folder")
    tops = unique.where(F.col("parent_id").isNull())
    seeds = tops.select(F.col("id").alias("seed_id"), F.col("name").alias("seed_name"))
    below = descendants(unique, seeds).select(
        "id", "path", F.col("depth").cast("int").alias("depth"), F.col("branch").alias("root_name"), "is_folder"
    )
    top_rows = tops.select(
        "id", F.col("name").alias("path"), F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("root_name"), "is_folder",
    )
    return top_rows.unionByName(below)


def _root_seeds(unique: DataFrame, top: str) -> DataFrame:
    return top_level_folders(unique, top).select(
        F.col("id").alias("seed_id"), F.col("name").alias("seed_name"), "modified_at"
    )


def root_sizes(nodes: DataFrame, top: str = TOP_FOLDER) -> DataFrame:
    """Files, sub-folders and bytes at any depth below each folder directly under the top folder."""
    unique = stored_nodes(nodes)
    seeds = _root_seeds(unique, top)
    below = descendants(unique, seeds.drop("modified_at"))
    sizes = below.groupBy("seed_id").agg(
        F.count(F.when(~F.col("is_folder"), F.lit(1))).alias("files"),
        F.count(F.when(F.col("is_folder"), F.lit(1))).alias("folders"),
        F.sum(F.when(~F.col("is_folder"), F.coalesce("size_bytes", F.lit(0)))).alias("bytes"),
    )
    return seeds.join(sizes, "seed_id", "left").select(
        F.col("seed_id").alias("id"), F.col("seed_name").alias("name"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "folders", "bytes")],
    )


def changed_roots(nodes: DataFrame, since: Column | str, top: str = TOP_FOLDER) -> DataFrame:
    """Roots (folders directly under the top folder) with any node, the root itself included,
    modified strictly after ``since``: the number of such nodes and the latest change."""
    since_col = F.lit(since).cast("timestamp") if isinstance(since, str) else since
    unique = stored_nodes(nodes)
    seeds = _root_seeds(unique, top)
    below = descendants(unique, seeds.drop("modified_at")).select("seed_id", "seed_name", "id", "modified_at")
    selves = seeds.select("seed_id", "seed_name", F.col("seed_id").alias("id"), "modified_at")
    return (
        selves.unionByName(below)
        .where(F.col("modified_at") > since_col)
        .groupBy("seed_id", "seed_name")
        .agg(F.count_distinct("id").alias("changed"), F.max("modified_at").alias("latest"))
        .select(F.col("seed_id").alias("id"), F.col("seed_name").alias("name"), "changed", "latest")
    )


def duplicate_folder_names(nodes: DataFrame) -> DataFrame:
    """Folders sharing a name under one parent; only the greatest id is used by name lookups."""
    return (
        distinct_nodes(nodes).where(F.col("is_folder"))
        .groupBy("parent_id", "name")
        .agg(F.count(F.lit(1)).alias("folders"), F.max("id").alias("kept_id"))
        .where(F.col("folders") >= 2)
    )
