"""Repeat removal against scans of every window; the texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from easel.llm import passages, repeats
from easel.llm.passages import earlier_passages, passage_report
from easel.llm.suffixes import earliest_equal, repeat_report, without_repeats


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeéinrst", k=rng.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(10, 120))) for _ in range(8)]
    out = []
    for k in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(3)]
        out.append((k * 3, rng.choice(["\n", "  "]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]])))
    out += [(200, out[4][1]), (201, None), (202, ""), (203, "ab" * 400), (204, "short"), (205, "short")]
    return out


def marked(units, size, earlier):
    goes = np.zeros(len(units), dtype=bool)
    for k in range(len(units) - size + 1):
        if earlier(tuple(units[k : k + size]), k):
            goes[k : k + size] = True
    return goes


def test_bytes(spark, rows):
    seen, expected = set(), {}
    for key, text in rows:
        data = (text or "").encode()

        def earlier(window, _):
            found = window in seen
            seen.add(window)
            return found

        goes = marked(data, 100, earlier)
        kept = bytes(b for b, g in zip(data, goes, strict=True) if not g)
        expected[key] = (len(data), int(goes.sum()), int((np.diff(goes.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame([(*r, "x", 1, "m") for r in rows], "doc_id long, text string, spans string, start long, marks string")
    assert {r[0]: tuple(r)[1:] for r in repeat_report(docs).collect()} == expected
    rest = without_repeats(docs)
    assert rest.columns == docs.columns
    left = {r.doc_id: r.text for r in rest.collect()}
    assert 200 not in left and left[204] == left[205] == "short" and left[201] is None and left[202] == ""


def test_words(spark, rows):
    first, expected = {}, {}
    for key, text in rows:
        words = (text or "").split()
        goes = marked(words, 50, lambda w, _, key=key: first.setdefault(w, key) < key)
        kept = " ".join(w for w, g in zip(words, goes, strict=True) if not g)
        expected[key] = (len(words), int(goes.sum()), hashlib.sha256(kept.encode()).hexdigest())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in passage_report(docs).collect()} == expected


def test_early_counts_and_small_blocks_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(map(tuple, repeat_report(docs).collect())), sorted(map(tuple, passage_report(docs).collect()))
    for name, value in (("COMMON", 3), ("ANCHORS_HELD", 100), ("BLOCK_BYTES", 500)):
        monkeypatch.setattr(repeats, name, value)
    assert (sorted(map(tuple, repeat_report(docs).collect())), sorted(map(tuple, passage_report(docs).collect()))) == expected


def test_no_rows_and_no_ids(spark):
    schema = "doc_id long, text string"
    assert repeat_report(spark.createDataFrame([], schema)).count() == 0
    nameless = spark.createDataFrame([(None, "ab" * 300), (None, "ab" * 300)], schema)
    assert [r.n_removed for r in repeat_report(nameless).collect()] == [0, 0]


def test_equal_suffixes_of_any_alignment():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 600).astype(np.uint8)
    text[300:450] = text[17:167]
    starts = np.arange(480)
    got = earliest_equal(text, starts, starts, size=20)
    first: dict = {}
    assert got.tolist() == [first.setdefault(text[s : s + 20].tobytes(), int(s)) for s in starts]


def test_passages_are_found_from_blocks_at_any_distance(monkeypatch):
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 60, 4000).astype(np.uint64)
    offsets = np.array([0, 900, 1700, 1740, 3000, 4000])
    docs, first = np.array([5, 2, 9, 7, 7]), np.array([0, 13, 4, 0, 1300])
    for source, target, length in ((20, 1000, 50), (333, 1200, 49), (950, 1800, 51), (1100, 2000, 240), (500, 3100, 74), (1900, 3300, 60)):
        words[target : target + length] = words[source : source + length]
    for start, end in ((600, 800), (1500, 1690), (3500, 3900)):
        words[start:end] = 1
    holder: dict = {}
    spans = [(row, k) for row in range(5) for k in range(offsets[row], offsets[row + 1] - 49)]
    for row, k in spans:
        key = words[k : k + 50].tobytes()
        holder[key] = min(holder.get(key, 99), docs[row])
    expected = [bool(holder[words[k : k + 50].tobytes()] < docs[row]) for row, k in spans]
    assert earlier_passages(words, offsets, docs, first).tolist() == expected and 300 < sum(expected) < 900
    monkeypatch.setattr(passages, "reference_blocks", lambda places, fits: np.zeros(0, dtype=np.int64))
    assert not earlier_passages(words, offsets, docs, first).any()
