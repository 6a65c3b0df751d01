"""Phrases whose words go together more often than their parts would let expect.

Every phrase of up to five words is counted by the suffixes of the corpus, cut after five words. A first
pass counts words and pairs of words. A suffix ends where its next pair is too rare for any phrase, so most
have no or few words left. The suffixes are then dealt by their prefixes to groups of bounded size; a
prefix that is too common for one group is split by the words after it. Each group is sorted by itself,
which makes it a subtree of the corpus's suffix tree, and the counts of all its phrases are sums of leaves.

Words are compared by 64-bit hashes that depend on the language too, so languages never mix.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.llm.textarrays import Texts, byte_values, mix, span_hashes, text_slices
from easel.session import cut_lineage

MOST_WORDS = 5
LEAST_COUNT = 100
TOP_PHRASES = 2000
#: Words, and pairs, that a task gathers before it sends their sums on.
FLUSH_WORDS = 1 << 21
FLUSH_PAIRS = 1 << 22
#: Suffixes that a group is meant to hold; a pair with an eighth of that is split by the next words.
GROUP_SUFFIXES = 1 << 18
#: Bits of the set of common pairs, which goes to every task: 32 MB at most. With more pairs it lets more rare
#: ones through, which costs time but changes no count.
MOST_BITS = 1 << 28
BITS_PER_PAIR = 32

_SPACE, _MARK = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _MARK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _words(texts: Texts, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, their hashes, and how many words of their piece follow each."""
    kind, row = _KIND[texts.data], texts.offsets
    edge = np.zeros(len(kind) + 1, dtype=bool)
    edge[row] = True
    inside = kind == 0
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    hashes = span_hashes(byte_values(_LOWER[texts.data]), starts, ends)
    doc = np.searchsorted(row, starts, side="right") - 1
    hashes = mix(hashes ^ langs[texts.first : texts.first + len(texts)][doc])
    # A piece ends at a mark or with its text.
    marks = np.concatenate([[0], np.cumsum(kind == _MARK)])[starts] + doc
    last = np.searchsorted(marks, marks, side="right") - 1
    return starts, ends, hashes, last - np.arange(len(starts))


def _lang_seeds(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    seeds = [zlib.crc32(x.encode()) << 32 | len(x) for x in coded.dictionary.to_pylist()]
    return mix(np.array([*seeds, 0], dtype=np.uint64))[coded.indices.to_numpy(zero_copy_only=False)]


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash for each word and the next one."""
    return mix(hashes[:-1] + np.uint64(3) * mix(hashes[1:]))


def _counted(values: list[np.ndarray]) -> pa.RecordBatch:
    key, n = np.unique(np.concatenate(values), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: ``key`` (its hash), ``lang``, ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, seeds = batch.column(1).to_pylist(), _lang_seeds(batch.column(1))
            for texts in text_slices(batch.column(0), slice_bytes=4 << 20):
                starts, ends, hashes, _ = _words(texts, seeds)
                key, at, n = np.unique(hashes, return_index=True, return_counts=True)
                doc = np.searchsorted(texts.offsets, starts[at], side="right") - 1 + texts.first
                data = _LOWER[texts.data].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)), pa.array([langs[d] for d in doc.tolist()], pa.string()),
                        pa.array([data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], pa.binary()).cast(pa.string()),
                        pa.array(n),
                    ],
                    names=["key", "lang", "word", "n"],
                )

    return docs.mapInArrow(count, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame) -> DataFrame:
    """How often each pair of words follows another in one piece: ``key`` (its hash), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            seeds = _lang_seeds(batch.column(1))
            for texts in text_slices(batch.column(0)):
                _, _, hashes, after = _words(texts, seeds)
                held.append(_pairs(hashes)[after[:-1] > 0])
                if sum(map(len, held)) >= FLUSH_PAIRS:
                    yield _counted(held)
                    held = []
        if held:
            yield _counted(held)

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _bit_set(keys: DataFrame, count: int) -> np.ndarray:
    """A set of hashes as one bit each, packed; other hashes may share these bits."""
    bits = 1 << min(max(count * BITS_PER_PAIR, 1 << 15).bit_length(), MOST_BITS.bit_length() - 1)
    maps = keys.select((F.col("key").bitwiseAND(F.lit(bits - 1)) + 1).alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))")
    )
    out = np.zeros((bits >> 15, 1 << 12), dtype=np.uint8)
    for bucket, part in maps.toLocalIterator():
        out[bucket - 1] = np.frombuffer(part, dtype=np.uint8)
    return out.reshape(-1)


def _distinct_suffixes(hashes: list[np.ndarray], at: list[np.ndarray], depth: list[np.ndarray], heavy: np.ndarray) -> pa.RecordBatch:
    """The different suffixes of some words with their counts, and the prefix by which each is dealt."""
    words, first, length = np.concatenate(hashes), np.concatenate(at), np.concatenate(depth)
    known, code = np.unique(words, return_inverse=True)
    # Codes take 21 bits, so five fit into two numbers; 0 is the end of a suffix.
    columns = [np.where(length > k, code[np.minimum(first + k, len(code) - 1)] + 1, 0).astype(np.uint64) for k in range(MOST_WORDS)]
    front = columns[0] << np.uint64(42) | columns[1] << np.uint64(21) | columns[2]
    back = columns[3] << np.uint64(21) | columns[4]
    order = np.lexsort((back, front))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(front[order]) != 0) | (np.diff(back[order]) != 0)
    begin = np.flatnonzero(new)
    which = order[begin]
    length = length[which]
    rows = np.stack([known[np.maximum(c[which].astype(np.int64), 1) - 1] for c in columns], axis=1)
    pair = mix(rows[:, 0] + np.uint64(3) * mix(rows[:, 1]))
    whole = pair.copy()
    for k in range(2, MOST_WORDS):
        whole = np.where(length > k, mix(whole + np.uint64(3) * mix(rows[:, k])), whole)
    split = np.isin(pair, heavy)
    inside = np.arange(MOST_WORDS) < length[:, None]
    data = rows.astype(">u8")[inside]
    offsets = np.concatenate([[0], np.cumsum(8 * length)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.where(split, whole, pair).view(np.int64)), pa.array(split),
            pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
            pa.array(np.diff(np.append(begin, len(order)))),
        ],
        names=["prefix", "split", "words", "n"],
    )


def suffixes(docs: DataFrame, common: np.ndarray, heavy: np.ndarray) -> DataFrame:
    """Suffixes of two to five words in which all pairs are ``common``: ``prefix, split, words, n``.

    ``words`` holds the hashes, eight bytes each. Suffixes are dealt by ``prefix``: their first pair or,
    where that is ``heavy``, all their words (``split``).
    """
    sets = docs.sparkSession.sparkContext.broadcast((common, heavy))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, heavy = sets.value
        bits = np.uint64(8 * len(common) - 1)
        hashes: list[np.ndarray] = []
        at: list[np.ndarray] = []
        depth: list[np.ndarray] = []
        held = 0
        for batch in batches:
            seeds = _lang_seeds(batch.column(1))
            for texts in text_slices(batch.column(0)):
                _, _, words, after = _words(texts, seeds)
                bit = _pairs(words) & bits
                joined = (common[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                joined = np.concatenate([joined & (after[:-1] > 0), np.zeros(min(len(words), MOST_WORDS), dtype=bool)])
                length = np.ones(len(words), dtype=np.int64)
                open_ = np.ones(len(words), dtype=bool)
                for k in range(MOST_WORDS - 1):
                    open_ &= joined[k : k + len(words)]
                    length += open_
                first = np.flatnonzero(length > 1)
                # A text of more words than codes can tell apart is taken in several steps.
                for lo in range(0, len(words), FLUSH_WORDS // 2):
                    hi = min(lo + FLUSH_WORDS // 2, len(words))
                    part = words[lo : hi + MOST_WORDS]
                    if held + len(part) >= FLUSH_WORDS:
                        yield _distinct_suffixes(hashes, at, depth, heavy)
                        hashes, at, depth, held = [], [], [], 0
                    own = first[np.searchsorted(first, lo) : np.searchsorted(first, hi)]
                    hashes.append(part)
                    at.append(own - lo + held)
                    depth.append(length[own])
                    held += len(part)
        if held:
            yield _distinct_suffixes(hashes, at, depth, heavy)

    return docs.mapInArrow(cut, "prefix long, split boolean, words binary, n long")


def phrase_counts(found: DataFrame, groups: int, least: int) -> DataFrame:
    """The phrases of two or more words with at least ``least`` occurrences: ``words``, ``n``.

    Each group of ``suffixes`` is sorted, so that the leaves of a phrase stand together, and read batch by
    batch. A phrase that goes on beyond its batch or group has a sum in each.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split, n = batch.column(1).to_numpy(zero_copy_only=False), batch.column(3).to_numpy()
            column = batch.column(2)
            offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
            data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
            depth = np.diff(offsets) // 8
            path = np.zeros((len(depth), MOST_WORDS), dtype=np.uint64)
            path[np.arange(MOST_WORDS) < depth[:, None]] = data[offsets[0] : offsets[-1]].view(">u8")
            new = np.concatenate([[True], path[1:, 0] != path[:-1, 0]])
            for k in range(1, MOST_WORDS):
                new[1:] |= path[1:, k] != path[:-1, k]
                # Rows that end before this depth part the phrases around them, too.
                new[1:] |= (depth[1:] > k) != (depth[:-1] > k)
                begin = np.flatnonzero(new)
                total = np.add.reduceat(n, begin)
                whole = ~np.logical_or.reduceat(split, begin)
                whole[[0, -1]] = False
                keep = (depth[begin] > k) & ((total >= least) | ~whole)
                rows = path[begin[keep], : k + 1].astype(">u8")
                ends = np.arange(len(rows) + 1, dtype=np.int32) * (8 * (k + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())]), pa.array(total[keep])],
                    names=["words", "n"],
                )

    dealt = found.repartition(groups, "prefix").sortWithinPartitions("words")
    return dealt.mapInArrow(read, "words binary, n long").groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text, lang``), best first.

    Texts are lower-cased from A to Z; phrases lie between the marks ``.,;:!?`` and line ends. With ``a``
    occurrences of a phrase, ``l`` and ``r`` of its parts and ``n`` words in all, a cut scores
    ``1000 a n / (l r)``, rounded down, and the lowest cut counts (the first of equal ones). A phrase that
    only occurs within one longer phrase is left out. A null language is ``und``, a null text is empty,
    rows that repeat all count, and other columns are ignored. Returns ``lang, rank, phrase, a, l, r, n,
    score``; languages without such phrases have no rows.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = cut_lineage(word_counts(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("_all"))
    pairs = cut_lineage(pair_counts(docs).where(F.col("n") >= least))
    size = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    # At most eight of these for each group.
    heavy = pairs.where(F.col("n") > GROUP_SUFFIXES // 8).select("key").toPandas().key.to_numpy().astype(np.int64).view(np.uint64)
    found = suffixes(docs, _bit_set(pairs, size.pairs), heavy)
    phrases = cut_lineage(phrase_counts(found, size.n // GROUP_SUFFIXES + 1, least))

    common = words.where(F.col("n") >= least)
    single = common.select(F.unhex(F.lpad(F.hex("key"), 16, "0")).alias("words"), "n")
    parts = phrases.unionByName(single)
    length = F.octet_length("words")

    def inner(drop_first: bool):
        at = F.lit(9 if drop_first else 1)
        return phrases.where(length > 16).select(F.substring("words", at, length - 8).alias("words"), "n")

    # A phrase within a longer one of equal count also lies in one that is longer by one word.
    free = phrases.join(inner(True).unionByName(inner(False)).distinct(), ["words", "n"], "left_anti")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.expr("octet_length(words) div 8 - 1")))).select(
        "words", F.col("n").alias("a"), "k",
        F.substring("words", F.lit(1), 8 * F.col("k")).alias("_left"), F.substring("words", 8 * F.col("k") + 1, length).alias("_right"),
    )
    cuts = cuts.join(parts.select(F.col("words").alias("_left"), F.col("n").alias("l")), "_left")
    cuts = cuts.join(parts.select(F.col("words").alias("_right"), F.col("n").alias("r")), "_right")
    spelled = free.select("words", F.posexplode(F.expr("transform(sequence(0, octet_length(words) div 8 - 1), i -> substring(words, 8 * i + 1, 8))")).alias("_at", "_word"))
    spelled = spelled.join(common.select(F.unhex(F.lpad(F.hex("key"), 16, "0")).alias("_word"), "word", "lang"), "_word").groupBy("words").agg(
        F.first("lang").alias("lang"), F.array_join(F.sort_array(F.collect_list(F.struct("_at", "word")))["word"], " ").alias("phrase")
    )
    big = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({big('1000')} * a * _all) div ({big('l')} * r)")
    scored = cuts.join(spelled, "words").join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("words", "lang", "phrase", "a", F.col("_all").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (
        best.select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score").withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def phrase_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
