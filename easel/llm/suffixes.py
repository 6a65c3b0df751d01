"""Removing long repeated byte strings by sorting suffixes blockwise with a difference cover.

A byte goes when a string of 100 bytes over it also starts earlier in the corpus. Suffixes that may
be equal so far come together in buckets, and one block of buckets at a time is sorted. Ranks of the
suffixes at a difference cover's places are found first, by doubling. Any two suffixes have a
distance below the cover's period at which both reach such a place; beyond it, a tie is settled by
comparing those ranks, so that no suffix is ever read or held at length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.repeats import Unit, removed_items, with_repeats

REPEAT_BYTES = 100
#: Every difference modulo 7 is one of two members of the cover.
PERIOD, COVER = 7, (0, 1, 3)
BYTES = Unit(words=False, window=REPEAT_BYTES, anchor=54, part=8)


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows, sorted by the first key and then the next ones."""
    rank = None
    for key in keys:
        own = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        rank = own if rank is None else np.unique((rank << np.uint64(32)) | own, return_inverse=True)[1].astype(np.uint64)
    return rank


def cover_ranks(text: np.ndarray, heads: np.ndarray, length: int) -> np.ndarray:
    """Ranks, by their first ``length`` bytes, of the suffixes at the cover's places; 0 elsewhere.

    ``length`` is a multiple of the period. ``heads`` packs the period's bytes from each place on.
    """
    places = np.flatnonzero(np.isin(np.arange(len(text)) % PERIOD, COVER))
    out = np.zeros(len(text) + length, dtype=np.uint64)
    out[places] = ranks(heads[places])
    known = PERIOD
    while known < length:
        step = min(known, length - known)
        pair = (out[places] << np.uint64(32)) | out[places + step]
        out[places] = np.unique(pair, return_inverse=True)[1]
        known += step
    return out


def earliest_equal(text: np.ndarray, starts: np.ndarray, order: np.ndarray, size: int = REPEAT_BYTES) -> np.ndarray:
    """For each start, the least ``order`` among starts of the same ``size`` bytes."""
    padded = np.concatenate([text, np.zeros(size + PERIOD, dtype=np.uint8)])
    heads = np.zeros(len(padded) - PERIOD, dtype=np.uint64)
    for k in range(PERIOD):
        heads = (heads << np.uint64(8)) | padded[k : len(heads) + k]
    # The cover's string starts up to PERIOD - 1 bytes late; the bytes around it are compared as such.
    length = (size - PERIOD + 1) // PERIOD * PERIOD
    cover = cover_ranks(text, heads, length)
    around = [*range(PERIOD), *range(length, size)]
    words = []
    for k in range(0, len(around), 8):
        word = np.zeros(len(starts), dtype=np.uint64)
        for at in around[k : k + 8]:
            word = (word << np.uint64(8)) | padded[starts + at]
        words.append(word)
    edges = ranks(*words) << np.uint64(32)
    least = order.copy()
    for distance in range(PERIOD):
        have = np.flatnonzero(np.isin((starts + distance) % PERIOD, COVER))
        if not len(have):
            continue
        key = edges[have] | cover[starts[have] + distance]
        by_suffix = np.argsort(key)
        new = np.ones(len(have), dtype=bool)
        new[1:] = np.diff(key[by_suffix]) != 0
        at = have[by_suffix]
        first = np.minimum.reduceat(order[at], np.flatnonzero(new))
        least[at] = np.minimum(least[at], first[np.cumsum(new) - 1])
    return least


def _repeats(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint8)
    docs, first, counts = (batch.column(k).to_numpy() for k in (1, 2, 3))
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    sizes = counts + REPEAT_BYTES - 1
    starts = (np.cumsum(sizes) - sizes)[rows] + within
    # Documents are numbered by id; no text reaches 2 ** 32 bytes.
    order = (np.unique(docs, return_inverse=True)[1] << 32)[rows] + first[rows] + within
    return rows, earliest_equal(text, starts, order) < order


def _kept(text: bytes, copy: bool, spans) -> tuple[bytes, int]:
    """What is left of a text's bytes, and how many runs were removed."""
    if copy:
        return (b"", 1) if len(text) >= REPEAT_BYTES else (text, 0)
    if spans is None:
        return text, 0
    goes = removed_items(((s["first"], s["last"]) for s in spans), len(text), REPEAT_BYTES)
    runs = int(goes[0]) + int((goes[1:] & ~goes[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~goes].tobytes(), runs


def repeat_report(docs: DataFrame) -> DataFrame:
    """What removing repeats does to each row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``. Earlier means a smaller ``doc_id``,
    or an earlier start in the same text; strings are judged on the input and never cross texts. A
    null text counts as empty. Rows without ``doc_id`` lose nothing and count as no one's earlier
    place; rows that repeat one ``doc_id`` count as one text. Other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copy, spans in zip(*batch.columns[1:], strict=True):
                data = (text.as_py() or "").encode()
                kept, runs = _kept(data, copy.as_py(), spans.as_py())
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    found = with_repeats(docs.select("doc_id", "text"), BYTES, _repeats)
    return found.mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated bytes; a character that loses some of its bytes goes whole.

    Rows whose text had something in it and has nothing left are dropped.
    """

    @F.pandas_udf("string")
    def rest(text: pd.Series, copy: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            None if t is None else _kept(t.encode(), bool(c), s)[0].decode("utf-8", "ignore")
            for t, c, s in zip(text, copy, spans, strict=True)
        ], dtype=object)

    changed = F.col("_copy").isNotNull() | F.col("_spans").isNotNull()
    # Texts that stay as they are don't travel to Python.
    left = rest(F.when(changed, F.col("text")), F.coalesce("_copy", F.lit(False)), "_spans")
    cut = with_repeats(docs, BYTES, _repeats).withColumn("_rest", left)
    columns = [F.coalesce("_rest", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return cut.where((F.col("text") == "") | (F.coalesce("_rest", F.lit("-")) != "")).select(columns)


def suffix_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all documents without repeats of 100 bytes."""
    return repeat_report(spark.read.parquet(f"{tables}/documents.parquet"))
