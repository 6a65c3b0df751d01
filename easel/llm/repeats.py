"""Finding windows of text that also occur elsewhere, without shuffling every window.

Some places of a text are anchors, chosen by the content around them alone: equal windows hold equal
anchors at equal offsets, and every window holds at least one. Only anchors are counted over the
whole corpus. A window can occur twice only if all anchors in it do; such windows go, as stretches
of text, to the bucket of their rarest anchor, where equal windows meet. So what travels is about a
tenth of the positions and the text around true repeats, and very frequent lines don't gather
stretches that a rarer anchor tells apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.llm.textarrays import byte_values, mix, rolling_hashes, text_slices, words_of
from easel.session import cut_lineage

#: Rows of a bucket are handled in blocks of whole anchors with at least so many bytes.
BLOCK_BYTES = 1 << 18
#: What a row of a bucket takes besides its text.
ROW_BYTES = 32
#: Anchors that a task gathers before it counts them.
ANCHORS_HELD = 1 << 17
#: Anchors count as equally common from so many places on. Who sees that many at once knows the count
#: and sends one sum instead of every place to the anchor's task.
COMMON = 128
#: Stretches that a task remembers in order to send the text of equal ones once.
STRETCHES_SEEN = 200_000


class Unit(NamedTuple):
    """What a window counts: bytes, or words joined by single spaces."""

    words: bool
    window: int
    #: An anchor's length, and the length of the parts whose least hash must lie at one of its ends.
    anchor: int
    part: int


def _items(texts, unit: Unit):
    """Hashes of all items, each row's first item, and each item's place in the bytes."""
    if not unit.words:
        return byte_values(texts.data), texts.offsets, None
    words = words_of(texts)
    return words.hashes, words.offsets, words


def _anchors(items: np.ndarray, offsets: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors inside rows."""
    n = len(items) - unit.anchor + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    parts = rolling_hashes(items, unit.part)
    span = unit.anchor - unit.part + 1
    least, width = parts, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    at = np.flatnonzero((least[:n] == parts[:n]) | (least[:n] == parts[span - 1 : span - 1 + n]))
    at = at[offsets[np.searchsorted(offsets, at, side="right")] >= at + unit.anchor]
    return at, rolling_hashes(items, unit.anchor)[at]


def _anchor_counts(texts: DataFrame, unit: Unit) -> DataFrame:
    """The anchors that stand in several places: ``doc_id, at, n``, with ``n`` up to ``COMMON``."""

    def count(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, docs, at = (np.concatenate(x) for x in zip(*found, strict=True))
        anchors, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        common = counts[which] >= COMMON
        sums = np.flatnonzero(counts >= COMMON)
        # Places whose count is known need no company, so their own place spreads them.
        keys = np.where(common, mix(hashes + mix(docs.view(np.uint64)) + at.astype(np.uint64)), hashes)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([keys, anchors[sums]]).view(np.int64)),
                pa.concat_arrays([pa.array(docs), pa.nulls(len(sums), pa.int64())]),
                pa.array(np.concatenate([at, np.zeros(len(sums), dtype=np.int32)])),
                pa.array(np.concatenate([np.where(common, COMMON, 1), counts[sums]]).astype(np.int32)),
            ],
            names=["anchor", "doc_id", "at", "places"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                items, offsets, _ = _items(part, unit)
                at, hashes = _anchors(items, offsets, unit)
                rows = np.searchsorted(offsets, at, side="right") - 1
                found.append((hashes, ids[part.first + rows], (at - offsets[rows]).astype(np.int32)))
                size += len(at)
                if size >= ANCHORS_HELD:
                    yield count(found)
                    found, size = [], 0
        if found:
            yield count(found)

    total = F.sum("places").over(Window.partitionBy("anchor"))
    return (
        texts.mapInArrow(find, "anchor long, doc_id long, at int, places int")
        .withColumn("n", F.least(total, F.lit(COMMON)))
        .where("n > 1 and doc_id is not null").select("doc_id", "at", "n")
    )


def _stretches(texts: DataFrame, unit: Unit) -> DataFrame:
    """Per run of windows with one rarest anchor: its text, the first window's place, and their number.

    A stretch that a smaller document in the same task has too goes without its text.
    """
    inside = unit.window - unit.anchor

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, bytes], int] = {}
        for batch in batches:
            ids, marks = batch.column(0).to_pylist(), batch.column(batch.num_columns - 1)
            out: list[list] = [[], [], [], [], []]
            for texts in text_slices(batch.column(1)):
                items, offsets, words = _items(texts, unit)
                places, hashes = _anchors(items, offsets, unit)
                bounds = np.searchsorted(places, offsets)
                for row in range(len(texts)):
                    found = marks[texts.first + row].values
                    known = np.array(found.field("at")), np.array(found.field("n"))
                    order = np.argsort(known[0])
                    at = places[bounds[row] : bounds[row + 1]] - offsets[row]
                    own = hashes[bounds[row] : bounds[row + 1]]
                    count = np.ones(len(at), dtype=np.int64)
                    count[np.searchsorted(at, known[0][order])] = known[1][order]
                    windows = int(offsets[row + 1] - offsets[row]) - unit.window + 1
                    if windows <= 0:
                        continue
                    owner = np.full(windows, -1)
                    # The rarest comes last and so owns the windows it shares; a unique one frees them.
                    for k in np.lexsort((at, own, -count)).tolist():
                        p = int(at[k])
                        owner[max(p - inside, 0) : p + 1] = k if count[k] > 1 else -1
                    edges = np.flatnonzero(np.diff(owner, prepend=-2, append=-2))
                    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                        if owner[a] < 0:
                            continue
                        first, last = int(offsets[row]) + a, int(offsets[row]) + b + unit.window - 2
                        if unit.words:
                            span = zip(words.starts[first : last + 1].tolist(), words.ends[first : last + 1].tolist(), strict=True)
                            content = b" ".join([texts.data[s:e].tobytes() for s, e in span])
                        else:
                            content = texts.data[first : last + 1].tobytes()
                        anchor, doc = int(own[owner[a]].view(np.int64)), ids[texts.first + row]
                        if len(seen) > STRETCHES_SEEN:
                            seen.clear()
                        if seen.setdefault((anchor, content), doc) < doc:
                            content = b""
                        for column, value in zip(out, (anchor, doc, a, b - a, content), strict=True):
                            column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, types, strict=True)], names=["anchor", "doc_id", "start", "windows", "content"]
            )

    return texts.mapInArrow(cut, "anchor long, doc_id long, start long, windows long, content binary")


def first_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of rows whose whole text a row with a smaller id has too."""
    digests = docs.select("doc_id", F.sha2("text", 256).alias("_digest"))
    first = digests.groupBy("_digest").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return digests.join(first, "_digest").where("doc_id > _first").select("doc_id").distinct()


Judge = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def repeated_spans(texts: DataFrame, unit: Unit, judge: Judge) -> DataFrame:
    """Windows that ``judge`` marks as repeats: ``doc_id, spans``, an array of first and last window.

    ``texts`` begins with ``doc_id, text``, neither null, and has no two equal texts. ``judge`` gets
    stretches with all others of their anchors (``anchor, doc_id, start, windows, content``) and
    returns, for all their windows in order, the row and whether the window goes.
    """
    counted = _anchor_counts(texts, unit).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("_marks"))
    stretches = _stretches(texts.join(counted, "doc_id").select(*texts.columns, "_marks"), unit)

    def sort_out(table: pa.Table) -> Iterator[pa.RecordBatch]:
        whole = pc.equal(pc.binary_length(table.column("content")), 0)
        known = table.filter(whole)
        first, count = known.column("start"), known.column("windows")
        names = ["doc_id", "first", "last"]
        yield from pa.table([known.column("doc_id"), first, pc.subtract(pc.add(first, count), 1)], names=names).to_batches()
        # With 64-bit offsets, stretches of any total length stay in one batch and meet all others.
        others = table.filter(pc.invert(whole))
        others = others.set_column(4, "content", others.column("content").cast(pa.large_binary()))
        for batch in others.combine_chunks().to_batches():
            rows, goes = judge(batch)
            counts = batch.column(3).to_numpy()
            window = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows] + batch.column(2).to_numpy()[rows]
            at = np.flatnonzero(goes)
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(rows[at]) > 0)
            last = np.roll(new, -1)
            spans = batch.column(1).to_numpy()[rows[at[new]]], window[at[new]], window[at[last]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in spans], names=names)

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(0).to_numpy()
            changes = np.flatnonzero(np.diff(anchors)) + 1
            if held and held[-1].column(0)[-1].as_py() != anchors[0]:
                changes = np.concatenate([[0], changes])
            lengths = pc.binary_length(batch.column(4)).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths + ROW_BYTES, dtype=np.int64)])
            start = 0
            while (k := int(np.searchsorted(ends[changes], ends[start] + BLOCK_BYTES - size))) < len(changes):
                cut = int(changes[k])
                yield from sort_out(pa.Table.from_batches([*held, batch.slice(start, cut - start)]))
                held, size, start = [], 0, cut
            held.append(batch.slice(start))
            size += int(ends[-1] - ends[start])
        if held:
            yield from sort_out(pa.Table.from_batches(held))

    # Stretches without their text are known repeats; they need not meet others, so documents spread them.
    spread = F.when(F.octet_length("content") == 0, F.col("doc_id"))
    return (
        stretches.repartition("anchor", spread).sortWithinPartitions("anchor")
        .mapInArrow(by_bucket, "doc_id long, first long, last long")
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )


def with_repeats(docs: DataFrame, unit: Unit, judge: Judge) -> DataFrame:
    """``docs``, ``doc_id`` and ``text`` first, with ``_copy`` and ``_spans``.

    ``_copy`` is true where a row with a smaller id has the same whole text, else null; ``_spans`` are
    the other rows' repeated windows. All steps use the same columns and rows of ``docs``, so that
    one shuffle of the texts serves them all.
    """
    kinds = dict(docs.dtypes)
    # A cast that changes nothing would still keep Spark from seeing that the shuffles are the same.
    first = [c if kinds[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in (("doc_id", "bigint"), ("text", "string"))]
    docs = docs.select(*first, *[c for c in docs.columns if c not in ("doc_id", "text")])
    usable = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    texts = docs.where(usable)
    copies = cut_lineage(first_copies(texts)).withColumn("_copy", F.lit(True))
    spans = repeated_spans(texts.join(copies.select("doc_id"), "doc_id", "left_anti"), unit, judge)
    found = texts.join(copies, "doc_id", "left").join(spans.withColumnRenamed("spans", "_spans"), "doc_id", "left")
    return found.unionByName(docs.where(~usable), allowMissingColumns=True)


def removed_items(spans, length: int, window: int) -> np.ndarray:
    """Which of ``length`` items lie in a window of the ``spans`` (pairs of first and last window)."""
    change = np.zeros(length + 1, dtype=np.int64)
    for first, last in spans:
        change[first] += 1
        change[last + window] -= 1
    return np.cumsum(change[:-1]) > 0
