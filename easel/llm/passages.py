"""Removing passages that earlier documents have, by fixed-block anchors.

A word goes when 50 consecutive words over it also stand in a document with a smaller id. Reference
texts are indexed by non-overlapping blocks of 25 words, half the length of a passage, so that every
passage contains a whole block. All rolling runs of 25 words probe that index. Each hit is extended to
both sides, as far as an earlier document that holds the block agrees; what reaches 50 words is a
repeat, and the repeats found from neighbouring blocks join to maximal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from easel.llm.repeats import Unit, removed_items, with_repeats
from easel.llm.textarrays import rolling_hashes, text_slices, words_of

PASSAGE_WORDS = 50
BLOCK_WORDS = PASSAGE_WORDS // 2
WORDS = Unit(words=True, window=PASSAGE_WORDS, anchor=26, part=2)


def least_of_equal(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the least value of each."""
    order = np.lexsort((values, keys))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return keys[order[new]], values[order[new]]


def reference_blocks(places: np.ndarray, fits: np.ndarray) -> np.ndarray:
    """Where the indexed blocks begin: runs that fit into their row, at every 25th word of a document."""
    return np.flatnonzero(fits & (places[: len(fits)] % BLOCK_WORDS == 0))


def earlier_passages(words: np.ndarray, offsets: np.ndarray, docs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each passage inside a row, whether a row of a smaller document has it.

    ``words`` are hashes, ``offsets`` each row's first word; ``first`` is that word's place in its
    document, so that a document's blocks are the same wherever a row begins.
    """
    rows = np.repeat(np.arange(len(docs)), np.diff(offsets))
    ends = offsets[rows + 1]
    runs, passages = rolling_hashes(words, BLOCK_WORDS), rolling_hashes(words, PASSAGE_WORDS)
    fits = np.arange(len(runs)) + BLOCK_WORDS <= ends[: len(runs)]
    blocks = reference_blocks(np.arange(len(words)) - offsets[rows] + first[rows], fits)
    repeated = np.zeros(len(words), dtype=bool)
    if len(blocks):
        index, owner = least_of_equal(runs[blocks], docs[rows[blocks]])
        at = np.minimum(np.searchsorted(index, runs), len(index) - 1)
        hits = np.flatnonzero(fits & (index[at] == runs))
        hits = hits[owner[at[hits]] < docs[rows[hits]]]
        blocks = blocks[np.isin(runs[blocks], runs[hits])]
        # The first whole block of a passage begins after fewer words than a block has.
        for left in range(BLOCK_WORDS):
            known, found = (
                at[(at - left >= offsets[rows[at]]) & (at - left + PASSAGE_WORDS <= ends[at])] - left for at in (blocks, hits)
            )
            if len(known) and len(found):
                extended, holder = least_of_equal(passages[known], docs[rows[known]])
                at = np.minimum(np.searchsorted(extended, passages[found]), len(extended) - 1)
                repeated[found[(extended[at] == passages[found]) & (holder[at] < docs[rows[found]])]] = True
    return repeated[np.arange(len(words)) + PASSAGE_WORDS <= ends]


def _repeats(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    # Hashing slice by slice takes memory for the words only, not for every byte of a common passage.
    parts = [(words.hashes, np.diff(words.offsets)) for words in map(words_of, text_slices(batch.column(4)))]
    hashes, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    docs, first, counts = (batch.column(k).to_numpy() for k in (1, 2, 3))
    return np.repeat(np.arange(len(counts)), counts), earlier_passages(hashes, np.concatenate([[0], np.cumsum(sizes)]), docs, first)


def passage_report(docs: DataFrame) -> DataFrame:
    """What removing earlier documents' passages does to each row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_words, n_removed, kept_sha256``, the digest of the kept words joined by one
    space. Passages are judged on the input; repeats within one document stay. A null text has no
    words. Rows without ``doc_id`` lose nothing and are earlier than none; rows that repeat one
    ``doc_id`` count as one document. Other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], []]
            copies, spans = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for texts in text_slices(batch.column(1)):
                words, data = words_of(texts), texts.data.tobytes()
                for k in range(len(texts)):
                    a, b = int(words.offsets[k]), int(words.offsets[k + 1])
                    row = texts.first + k
                    goes = np.zeros(b - a, dtype=bool)
                    if copies[row]:
                        goes[:] = b - a >= PASSAGE_WORDS
                    elif spans[row]:
                        goes = removed_items(((s["first"], s["last"]) for s in spans[row]), b - a, PASSAGE_WORDS)
                    stay = np.flatnonzero(~goes) + a
                    kept = zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)
                    out[0].append(b - a)
                    out[1].append(int(goes.sum()))
                    out[2].append(hashlib.sha256(b" ".join([data[s:e] for s, e in kept])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    found = with_repeats(docs.select("doc_id", "text"), WORDS, _repeats)
    return found.mapInArrow(
        report, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def passage_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all documents without passages that earlier ones have."""
    return passage_report(spark.read.parquet(f"{tables}/documents.parquet"))
