"""Numbering rows inside groups without putting a hot group into a single task.

A plain ``row_number().over(Window.partitionBy(k).orderBy(o))`` sends every row of a key to one
task. When one sheet or one slug holds a large share of all rows, that task becomes the whole
job. Here the order column is cut into fixed-width buckets; rows are numbered inside
``(key, bucket)`` and shifted by the number of rows of the same key in earlier buckets, which
comes from a small per-bucket count table. No window partition ever holds more than one
bucket's worth of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16
# Upper bound on the bytes of a lookup table that may be broadcast to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    count_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``keys``, ordered by numeric ``order_col``.

    Key columns must not be null. Ties in ``order_col`` are numbered in an arbitrary order.
    ``count_from`` may supply the rows to count instead of ``df``: a superset whose extra rows
    all come after every row of ``df`` in their group, so they never shift a number. It lets a
    caller count from a narrow scan instead of recomputing ``df``'s filters.
    """
    bucket = "_seq_bucket"
    offset = "_seq_offset"
    to_bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    with_bucket = df.withColumn(bucket, to_bucket)
    source = with_bucket if count_from is None else count_from.withColumn(bucket, to_bucket)
    counts = source.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_seq_n"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, bucket, F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias(offset)
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(order_col)
    return (
        with_bucket.join(offsets, [*keys, bucket])
        .withColumn(out, (F.row_number().over(inside) + F.col(offset)).cast("long"))
        .drop(bucket, offset)
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` (numbers and text) for broadcast only after checking that it has at most ``max_bytes``.

    Beyond the bound the frame is returned unmarked and the join falls back to a shuffle join,
    which adaptive execution may still turn into a broadcast once it has measured the data.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row_bytes = sum(texts, F.lit(8 * len(df.columns)).cast("long"))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def order_key(df: DataFrame, order_cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = the row's 0-based position in the global order of ``order_cols``.

    The rows are range-partitioned and sorted (the sampled range bounds split any run of equal
    leading values over many tasks) and each row takes its index inside its partition. The
    sorted rows are checkpointed so every later read sees the same partitioning; then the row
    count of each partition (one number per partition, not per row) gives the partition's
    offset, applied as a literal map. ``order_cols`` should identify a row, so the order has no
    ties.
    """
    from easel.session import cut_lineage

    sorted_rows = cut_lineage(
        df.orderBy(*order_cols).select(
            "*",
            F.spark_partition_id().alias("_ok_part"),
            F.monotonically_increasing_id().alias("_ok_mid"),
        )
    )
    counts = sorted(
        (r[0], r[1]) for r in sorted_rows.groupBy("_ok_part").agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets += [F.lit(part), F.lit(running)]
        running += n
    offset = F.element_at(F.create_map(*offsets), F.col("_ok_part")) if offsets else F.lit(0)
    local = F.col("_ok_mid") - F.shiftleft(F.col("_ok_part").cast("long"), 33)
    return sorted_rows.withColumn(out, (offset + local).cast("long")).drop("_ok_part", "_ok_mid")


# Groups with more rows than this are numbered without a single-task window.
HOT_GROUP_ROWS = 1 << 20


def rank_within(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], out: str, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``keys``, ordered by ``order_cols``.

    The input is checkpointed once, so the size check and the numbering read the same stored
    rows. Group sizes come from one partial aggregation. Groups up to ``hot_rows`` rows are numbered
    by an ordinary window; larger groups (at most ``rows / hot_rows`` of them, so their keys
    can be broadcast) get an exact global order key and bucketed numbering, spreading one group
    over many tasks. When no group is that large, only the ordinary window runs.
    """
    from easel.session import cut_lineage

    df = cut_lineage(df)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rw_n"))
    hot = sizes.where(F.col("_rw_n") > hot_rows).select(*keys)
    by_order = Window.partitionBy(*keys).orderBy(*order_cols)
    if hot.isEmpty():
        return df.withColumn(out, F.row_number().over(by_order).cast("long"))
    hot_keys = F.broadcast(hot)
    cool = df.join(hot_keys, list(keys), "left_anti").withColumn(out, F.row_number().over(by_order).cast("long"))
    keyed = order_key(df.join(hot_keys, list(keys), "left_semi"), [*keys, *order_cols], "_rw_order")
    heavy = number_within(keyed, keys, "_rw_order", out).drop("_rw_order")
    return cool.unionByName(heavy)
