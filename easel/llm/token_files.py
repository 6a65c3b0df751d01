"""Token ids of whole corpora in compact binary files, and reading them back.

A file holds segments of whole documents. The ids of a segment are cut into blocks of 128. Each block
stores its smallest id once and the differences to it, packed at the width that nine tenths of them
need; what wider ones have above that width goes to a list of exceptions, and decoding patches it in.
An index names the byte at which each block starts, so that any range of ids is read by itself.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.session import run_folder

BLOCK_IDS = 128
#: The differences that fit the packed width of their block, as a share; the others are exceptions.
WIDTH_PERCENTILE = 0.9
#: A segment is closed once it has so many ids, and a file after so many segments (about 64 MB).
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 32
#: Pieces of text whose ids a Python process remembers, about 100 MB; longer pieces are not kept.
KNOWN_PIECES = 1 << 19
KNOWN_LENGTH = 64

_MAGIC = b"PFOR"
# Magic, bytes in the segment, shard, documents, blocks, ids of the shard before this segment, ids in it.
_HEAD = struct.Struct("<4sQIIIQQ")
_DOC = np.dtype([("known", "u1"), ("doc_id", "<i8"), ("length", "<u8")])
_BLOCK = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])


# ---- blocks --------------------------------------------------------------------------------

def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values of ``width`` bits each as rows of ``16 * width`` bytes."""
    words = np.zeros((2 * width, len(values)), dtype="<u8")
    for i, column in enumerate(values.T.astype(np.uint64)):
        word, shift = divmod(i * width, 64)
        words[word] |= column << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_pack`` packed."""
    words = np.ascontiguousarray(np.ascontiguousarray(packed).view("<u8").T)
    values = np.empty((BLOCK_IDS, packed.shape[0]), dtype=np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(BLOCK_IDS):
        word, shift = divmod(i * width, 64)
        column = words[word] >> np.uint64(shift)
        if shift + width > 64:
            column = column | (words[word + 1] << np.uint64(64 - shift))
        values[i] = column & mask
    return values.T


def _of_width(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each packed width above 0: the blocks that have it, and the bytes they are packed in."""
    for width in np.unique(blocks["width"]).tolist():
        if width:
            which = np.flatnonzero(blocks["width"] == width)
            yield width, which, blocks["start"][which].astype(np.int64)[:, None] + np.arange(16 * width)


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block index and the packed bytes of unsigned 32-bit ``ids``."""
    n = -len(ids) % BLOCK_IDS
    rows = np.concatenate([ids, np.repeat(ids[-1:], n)]).astype(np.uint32).reshape(-1, BLOCK_IDS)
    blocks = np.zeros(len(rows), dtype=_BLOCK)
    if not len(rows):
        return blocks, np.zeros(0, dtype=np.uint8)
    blocks["least"] = rows.min(axis=1)
    above = rows - blocks["least"][:, None]
    bits = np.frexp(above.astype(np.float64))[1].astype(np.uint8)
    enough = int(np.ceil(WIDTH_PERCENTILE * BLOCK_IDS)) - 1
    blocks["width"] = np.partition(bits, enough, axis=1)[:, enough]
    block, place = np.nonzero(bits > blocks["width"][:, None])
    blocks["exceptions"] = np.bincount(block, minlength=len(rows))
    sizes = 16 * blocks["width"].astype(np.int64) + 5 * blocks["exceptions"]
    blocks["start"] = np.cumsum(sizes) - sizes
    body = np.zeros(sizes.sum(), dtype=np.uint8)
    for width, which, at in _of_width(blocks):
        body[at] = _pack(above[which] & np.uint32((1 << width) - 1), width)
    at, rank, n = _exceptions(blocks, block)
    body[at + rank] = place
    high = (above[block, place] >> blocks["width"][block].astype(np.uint32)).astype("<u4")
    body[(at + n + 4 * rank)[:, None] + np.arange(4)] = high.view(np.uint8).reshape(-1, 4)
    return blocks, body


def _exceptions(blocks: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of exceptions that lie in ``block`` (ascending): where their list starts, their rank, its length."""
    counts = blocks["exceptions"].astype(np.int64)
    rank = np.arange(len(block)) - (np.cumsum(counts) - counts)[block]
    return (blocks["start"] + 16 * blocks["width"].astype(np.int64))[block], rank, counts[block]


def decode_blocks(blocks: np.ndarray, body: np.ndarray) -> np.ndarray:
    """All ids of ``blocks``, 128 for each; ``body`` has the packed bytes that their starts refer to."""
    rows = np.zeros((len(blocks), BLOCK_IDS), dtype=np.uint32)
    for width, which, at in _of_width(blocks):
        rows[which] = _unpack(body[at], width)
    block = np.repeat(np.arange(len(blocks)), blocks["exceptions"])
    at, rank, n = _exceptions(blocks, block)
    high = body[(at + n + 4 * rank)[:, None] + np.arange(4)].view("<u4").reshape(-1)
    rows[block, body[at + rank]] |= high << blocks["width"][block].astype(np.uint32)
    return (rows + blocks["least"][:, None]).reshape(-1)


# ---- segments ------------------------------------------------------------------------------

class Segment:
    """One stored segment: its documents and random access to its ids."""

    def __init__(self, data: bytes, at: int = 0):
        magic, self.size, self.shard, docs, blocks, self.before, self.ids = _HEAD.unpack_from(data, at)
        if magic != _MAGIC or at + self.size > len(data):
            raise ValueError(f"no whole segment at byte {at}")
        start = at + _HEAD.size
        self.docs = np.frombuffer(data, dtype=_DOC, count=docs, offset=start)
        start += self.docs.nbytes
        self.blocks = np.frombuffer(data, dtype=_BLOCK, count=blocks, offset=start)
        self._body = np.frombuffer(data, dtype=np.uint8, offset=start + self.blocks.nbytes)[: at + self.size - start - self.blocks.nbytes]

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end`` in the segment; only their blocks are decoded."""
        first = start // BLOCK_IDS
        return decode_blocks(self.blocks[first : -(-end // BLOCK_IDS)], self._body)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]


def encode_segment(keys: list[int | None], ids: list[bytes], shard: int, before: int) -> bytes:
    """A segment of documents with their ``ids``, each as little-endian unsigned 32-bit numbers."""
    docs = np.zeros(len(keys), dtype=_DOC)
    docs["known"] = [k is not None for k in keys]
    docs["doc_id"] = [k or 0 for k in keys]
    docs["length"] = [len(x) // 4 for x in ids]
    blocks, body = encode_blocks(np.frombuffer(b"".join(ids), dtype="<u4"))
    size = _HEAD.size + docs.nbytes + blocks.nbytes + body.nbytes
    head = _HEAD.pack(_MAGIC, size, shard, len(docs), len(blocks), before, int(docs["length"].sum()))
    return b"".join([head, docs.tobytes(), blocks.tobytes(), body.tobytes()])


# ---- tokens --------------------------------------------------------------------------------

# Letters and other printable characters of ASCII; the apostrophe belongs to neither, as "'s" is one token.
_LETTERS, _MARKS = "[A-Za-z]+", r"[!-&(-@\[-`{-~]+"
_GLUE = r"[^ \n!-&(-~]+"
_PIECE = re.compile(f"(?:{_LETTERS}|{_MARKS})(?:{_GLUE}(?:{_LETTERS}|{_MARKS})?)*|(?:{_GLUE}(?:{_LETTERS}|{_MARKS})?)+")


class WordTokenizer(dict):
    """The ids of a vocabulary of lower-case tokens that end with words and leave out white space.

    Such a vocabulary never joins letters to the marks beside them, so a text is cut at spaces and then
    there, and the ids of each different piece are asked for once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._older: dict[str, bytes] = {}
        self._encode = Tokenizer.from_file(path).encode
        with open(path, encoding="utf-8") as f:
            self._added = [t["content"] for t in json.load(f).get("added_tokens", [])]
        probe = "It's one LINE, (two) parts.\nAnd 3 more!"
        if self.ids(probe) != self._whole(probe):
            raise ValueError(f"{path}: the ids of words depend on the text around them")

    def _whole(self, text: str) -> bytes:
        ids = self._encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if (ids := self._older.get(piece)) is not None:
            pass
        elif piece.isascii() and (lower := piece.lower()) != piece:
            ids = self[lower]
        else:
            parts = _PIECE.findall(piece)
            ids = self._whole(piece) if len(parts) == 1 else b"".join(map(self.__getitem__, parts))
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(t in text for t in self._added):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once for each Python process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


# ---- files ---------------------------------------------------------------------------------

def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Write the ids of ``docs`` (``doc_id, text``) to new files in ``path``, in the order of ``doc_id``.

    ``end_id`` closes each document. A null text is that id alone. Documents without ``doc_id`` come
    first, and rows that repeat are all written. Other columns are ignored. Each task writes a shard of
    its own, so files hold contiguous ranges of ``doc_id``. ``tokenizer_path`` must be readable on every
    executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        shard, before, held = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        parts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([encode_segment(keys, parts, shard, before)])], names=["segment"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                parts.append(encoder.ids(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= segment_ids:
                    yield closed()
                    before, held, keys, parts = before + held, 0, [], []
        if keys:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    segments = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, "segment binary")
    # The text writer stores a string's bytes as they are, whatever they mean, and a line feed after each.
    segments.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def _segments(data: bytes) -> Iterator[Segment]:
    at = 0
    while at < len(data):
        yield (segment := Segment(data, at))
        at += segment.size + 1


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored in ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, and ``ids`` has the document's own as
    little-endian unsigned 32-bit numbers. Without documents, there are no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = [(s.shard, s.ids) for s in _segments(content.as_py())]
                yield pa.RecordBatch.from_pylist([{"shard": s, "ids": n} for s, n in found], pa.schema([("shard", pa.int32()), ("ids", pa.int64())]))

    # One row for each task that wrote.
    shards = sorted(files.mapInArrow(lengths, "shard int, ids long").groupBy("shard").agg(F.sum("ids")).collect())
    begins, total = {}, 0
    for shard, ids in shards:
        begins[shard], total = total, total + ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for segment in _segments(content.as_py()):
                    ends = np.cumsum(segment.docs["length"]).astype(np.int64)
                    starts = ends - segment.docs["length"].astype(np.int64)
                    ids = segment.read(0, segment.ids).astype("<u4")
                    offsets = np.append(0, 4 * ends)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(segment.docs["doc_id"], mask=segment.docs["known"] == 0),
                            pa.array(starts + segment.before + begins[segment.shard]),
                            pa.array(ends - starts),
                            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back and describe what each document has there."""
    path = run_folder(spark, "token-files")
    vocabulary = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, vocabulary, end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
