"""Packing documents into training sequences of bounded length with little padding.

Every input partition is packed on its own, in table order and without a shuffle. Documents are
tokenized, ended by an end-of-document id and laid end to end; then dynamic programming chooses
where to cut. A cut costs nothing at the end of a document, a little at the end of a sentence and
more elsewhere, and every sequence shorter than the limit costs its padding. The best predecessor
of a cut is the minimum over a sliding window, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SEQUENCE_TOKENS = 1024
#: Cost, in tokens of padding, of ending a sequence at a sentence's end or in mid-sentence.
SENTENCE_CUT = 4
HARD_CUT = 20
#: Without a sentence end for so many tokens, mid-sentence cuts are offered at this spacing.
HARD_CUT_EVERY = 32
#: Tokens that one run of the dynamic programming holds; only its last sequence may be short.
BLOCK_TOKENS = 1 << 22
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _byte_of_character() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteTokenizer:
    """The ids of a byte-level BPE vocabulary; ``path`` names a ``tokenizers`` JSON file.

    The strings of the file's added tokens get those tokens' ids wherever they stand in a text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = spec.get("added_tokens", [])
        if any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
        special = {t["content"]: t["id"] for t in added}
        byte = _byte_of_character()
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: merges are not in the order of their ids")
        ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items()}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self.ends_sentence = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=bool)
        self.ends_sentence[[i for t, i in ranks.items() if t[-1:] in (b".", b"!", b"?", b"\n")]] = True

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()


_tokenizers: dict[str, ByteTokenizer] = {}


def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of ``path``, loaded once for each Python process."""
    if path not in _tokenizers:
        _tokenizers[path] = ByteTokenizer(path)
    return _tokenizers[path]


def choose_cuts(places: np.ndarray, costs: np.ndarray, limit: int) -> np.ndarray:
    """Of the allowed ``places`` to cut (ascending, the last is the end), the cheapest choice.

    Minimises the sum of each chosen place's cost and of ``limit`` minus each sequence's length,
    with no sequence longer than ``limit``; no gap between places may exceed ``limit``.
    """
    at, cost = [0, *places.tolist()], [0, *costs.tolist()]
    best, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - limit:
            queue.popleft()
        least, came[j] = queue[0]
        best[j] = least + cost[j] + limit - here
        key = best[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = came[j]
    return np.array(chosen[::-1], dtype=np.int64)


def _places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    soft = np.union1d(sentence, doc_ends)
    gaps = np.diff(soft, prepend=0)
    wide = np.flatnonzero(gaps > HARD_CUT_EVERY)
    n = (gaps[wide] - 1) // HARD_CUT_EVERY
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
    hard = np.repeat(soft[wide] - gaps[wide], n) + step * HARD_CUT_EVERY
    places = np.concatenate([soft, hard])
    costs = np.where(np.isin(soft, doc_ends, assume_unique=True), 0, SENTENCE_CUT)
    costs = np.concatenate([costs, np.full(len(hard), HARD_CUT)])
    order = np.argsort(places, kind="stable")
    return places[order], costs[order]


def _pack_block(keys: list, parts: list[bytes], ends_sentence: np.ndarray, limit: int, sequence: int) -> pa.RecordBatch:
    data = b"".join(parts)
    doc_ends = np.cumsum([len(p) // 4 for p in parts])
    places, costs = _places(np.frombuffer(data, dtype="<u4"), doc_ends, ends_sentence)
    cuts = choose_cuts(places, costs, limit)
    ends = np.union1d(cuts, doc_ends)
    starts = np.concatenate([[0], ends[:-1]])
    doc, seq = np.searchsorted(doc_ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
    doc_starts, seq_starts = np.concatenate([[0], doc_ends]), np.concatenate([[0], cuts])
    view = memoryview(data)
    crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([keys[d] for d in doc.tolist()], pa.int64()),
            pa.array(starts - doc_starts[doc]),
            pa.array(ends - starts),
            pa.array(crc, pa.int64()),
            pa.array(np.diff(doc_starts)[doc]),
            pa.array(sequence + seq),
            pa.array(starts - seq_starts[seq]),
        ],
        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id, text``) into sequences of at most ``limit`` tokens.

    Returns one row per piece of a document: the ids before it in the document (``start``), its
    ``length``, the CRC-32 of its ids, the document's number of ids with the closing ``end_id``,
    the sequence it lies in and its ``offset`` there. Sequences have no gaps, and every id lies in
    exactly one piece. A null or empty text is the end id alone, a null ``doc_id`` stays null, rows
    that repeat are packed each time, other columns are ignored, and an empty table gives no rows.
    ``tokenizer_path`` must be readable on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        sequence, held = TaskContext.get().partitionId() << 40, 0
        keys: list = []
        parts: list[bytes] = []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                parts.append(encoder.ids(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield (out := _pack_block(keys, parts, encoder.ends_sentence, limit, sequence))
                    sequence, held, keys, parts = out.column(5)[-1].as_py() + 1, 0, [], []
        if keys:
            yield _pack_block(keys, parts, encoder.ends_sentence, limit, sequence)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), path)
