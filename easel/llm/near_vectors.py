"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors of cosine c are sqrt(2 - 2c) apart. After a fixed rotation the vectors are split
into blocks; the squared distance is the sum over blocks, so in at least one block it is within an
equal share of the budget. Each block is a range join: its space is divided into cells around pivots,
and a vector visits only the cells that its share of the budget can reach. All candidates are verified on
the whole vectors. A pair counts in the block where it is closest, so that links are added up without a
row for each. A crowded cell is cut into parts, and each part of its
probes meets each part of its vectors in a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.textarrays import mix
from easel.operators.components import connected_components
from easel.operators.sequence import broadcast_if_small
from easel.session import cut_lineage

BLOCK_DIMENSIONS = 16
#: Vectors, taken by a hash of their ids, around which cells form. They decide only who meets where.
PIVOTS = 128
#: What a row does in a cell: it lives there, looks for others that do, or comes from another cell to look.
HOME, RESIDENT, VISITOR = range(3)
#: Probes that are compared with all vectors of a cell at once.
PROBES_AT_ONCE = 256
#: Vectors of a cell, about, that one task holds at once.
PART_VECTORS = 8192


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads a vector's length evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """By vector length, the rotated unit vectors whose blocks are the middles of the cells."""
    sample = vectors.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow().column(0).combine_chunks()
    lengths = np.asarray(sample.value_lengths())
    return {d: unit_vectors(sample.filter(pa.array(lengths == d))) @ rotation(d) for d in np.unique(lengths).tolist()}


def cells_in_reach(x: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each row of ``x``, its nearest pivot, and which cells may hold points within ``reach``.

    A point of another cell is on the other side of the plane midway between both pivots.
    """
    squares = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * x @ pivots.T
    home = squares.argmin(axis=1)
    between = np.sqrt(((pivots[:, None] - pivots[None, :]) ** 2).sum(axis=2))
    return home, squares - squares.min(axis=1)[:, None] <= 2 * reach * between[home] + 1e-12


def _cells(vectors: DataFrame, threshold: float, pivots: dict[int, np.ndarray], probes: bool = True) -> DataFrame:
    """Every block of every vector at home in its own cell, and as a probe there and in later cells within reach.

    Of two vectors in different cells, only the one of the earlier cell visits the other.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                lengths = np.asarray(part.column(3).value_lengths())
                for d in np.unique(lengths).tolist():
                    rows = part.filter(pa.array(lengths == d))
                    x = unit_vectors(rows.column(3)) @ rotation(d)
                    labels = rows.column(1).to_numpy().astype(np.int64)
                    blocks, middles = block_dimensions(d), pivots.get(d, np.zeros((1, d)))
                    reach = np.sqrt((2 - 2 * threshold) / len(blocks)) * (1 + 1e-6) + 1e-9
                    for b, dims in enumerate(blocks):
                        own = mix((labels * 65_537 + d).astype(np.uint64) * np.uint64(1_000_003) + np.uint64(b))
                        home, near = cells_in_reach(x[:, dims], middles[:, dims], reach)
                        every = np.arange(len(rows))
                        visits = [(every, home, HOME)]
                        if probes:
                            away = np.nonzero(near & (np.arange(len(middles)) > home[:, None]))
                            visits += [(every, home, RESIDENT), (*away, VISITOR)]
                        for who, cell, role in visits:
                            key, n = mix(own[who] * np.uint64(31) + cell.astype(np.uint64)), len(who)
                            some = rows.take(pa.array(who))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(key.view(np.int64)), pa.array(np.full(n, b, dtype=np.int32)), pa.array(np.full(n, role, dtype=np.int32)),
                                 some.column(0), some.column(2), some.column(3)],
                                names=["cell", "block", "role", "id", "copies", "embedding"],
                            )

    kind = dict(vectors.dtypes)["embedding"]
    return vectors.select("vec_id", "label", "copies", "embedding").mapInArrow(
        place, f"cell long, block int, role int, id long, copies long, embedding {kind}"
    )


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    x = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def block_dimensions(dimensions: int) -> list[np.ndarray]:
    """The coordinates of each block."""
    return np.array_split(np.arange(dimensions), max(1, dimensions // BLOCK_DIMENSIONS))


def _parted_cells(vectors: DataFrame, threshold: float, part_vectors: int) -> DataFrame:
    """The rows of ``_cells`` with ``home_part, probe_part``, in which every probe of a cell meets every vector once."""
    pivots = _pivots(vectors)
    crowded = cut_lineage(
        _cells(vectors, threshold, pivots, probes=False).groupBy("cell").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > part_vectors).select("cell", F.ceil(F.col("_n") / part_vectors).alias("_parts"))
    )
    parts = F.coalesce("_parts", F.lit(1))
    rows = _cells(vectors, threshold, pivots).join(broadcast_if_small(crowded), "cell", "left")
    own = F.pmod(F.xxhash64("id"), parts)
    return rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(
        "cell", F.when(F.col("role") != HOME, F.col("_other")).otherwise(F.col("_own")).alias("home_part"),
        F.when(F.col("role") != HOME, F.col("_own")).otherwise(F.col("_other")).alias("probe_part"),
        "block", "role", "id", "copies", "embedding",
    )


def cell_links(vectors: DataFrame, threshold: float, part_vectors: int = PART_VECTORS) -> DataFrame:
    """Links by part of a cell: ``id, others`` linked there, and ``least``, the least id they connect it with."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        role = table.column("role").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        x = unit_vectors(table.column("embedding").combine_chunks())
        blocks, own = block_dimensions(x.shape[1]), table.column("block")[0].as_py()
        turned, homes, probes = x @ rotation(x.shape[1]), np.flatnonzero(role == HOME), np.flatnonzero(role != HOME)
        found = [(homes[:0], homes[:0])]
        for at in range(0, len(probes), PROBES_AT_ONCE):
            some = probes[at : at + PROBES_AT_ONCE]
            a, b = np.nonzero(x[some] @ x[homes].T >= threshold - 1e-9)
            a, b = some[a], homes[b]
            close = (ids[a] != ids[b]) & (np.einsum("nd,nd->n", x[a], x[b]) >= threshold)
            a, b = a[close], b[close]
            apart = np.stack([((turned[a][:, dims] - turned[b][:, dims]) ** 2).sum(axis=1) for dims in blocks])
            # Rounded, so that vectors that differ by rounding alone are closest in the same block everywhere.
            here = apart.round(12).argmin(axis=0) == own
            found.append((a[here], b[here]))
        a, b = (np.concatenate(f) for f in zip(*found, strict=True))
        names, of = np.unique(ids, return_inverse=True)
        a_id, b_id = of[a], of[b]
        away = role[a] == VISITOR
        others = np.bincount(a_id, copies[b], len(names)) + np.bincount(b_id[away], copies[a[away]], len(names))
        least, before = np.arange(len(names)), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a_id, before[b_id])
            np.minimum.at(least, b_id, before[a_id])
            least = least[least]
        linked = np.flatnonzero((others > 0) | (least < np.arange(len(names))))
        return pa.table([pa.array(names[linked]), pa.array(others[linked].astype(np.int64)), pa.array(names[least[linked]])], names=["id", "others", "least"])

    parts = _parted_cells(vectors, threshold, part_vectors)
    return parts.groupBy("cell", "home_part", "probe_part").applyInArrow(compare, "id long, others long, least long")


def near_vectors(vectors: DataFrame, threshold: float = 0.98, part_vectors: int = PART_VECTORS) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id, embedding, label``) by cosine within a label.

    Returns ``vec_id, n_links, component_id, kept``: how many other rows a vector is linked with
    directly, the smallest ``vec_id`` reachable by links, and whether that is its own. Rows with a
    null id, label, vector or component, with components that are not finite, or of length zero are
    linked with nothing, and vectors of different lengths are never linked. Rows that repeat count
    as vectors of their own. Other columns are ignored. A task compares about ``part_vectors`` vectors
    at once.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"
    )
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.withColumn("_key", F.when(F.coalesce(usable, F.lit(False)), F.sha2(F.concat_ws(",", F.col("embedding").cast("array<string>")), 256)))
    distinct = cut_lineage(
        rows.where("_key is not null").groupBy("label", "_key")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    )
    links = cut_lineage(cell_links(distinct, threshold, part_vectors))
    others = links.groupBy("id").agg(F.sum("others").alias("_others"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    classes = (
        distinct.join(others, distinct["vec_id"] == others["id"], "left").join(groups, distinct["vec_id"] == groups["node"], "left")
        .select("label", "_key", (F.coalesce("_others", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "vec_id").alias("_group"))
    )
    return (
        rows.select("vec_id", "label", "_key").join(classes, ["label", "_key"], "left")
        .select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_group", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups among all embeddings, from a cosine of 0.98 on."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
