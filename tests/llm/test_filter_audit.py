import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from easel.llm.filter_audit import failure_masks, filter_interactions, maybe_repeated

# Texts made up for the tests.
WORDS = " ".join(f"w{k}" for k in range(60))
TEXTS = ["", None, "one two", WORDS, WORDS + " #", WORDS.upper(), "same " * 70, "Word word WORD x " * 20, WORDS, "one two", "a\tb\nc|" * 30]
ROWS = [(k, TEXTS[k * 5 % len(TEXTS)], [None, "", "x", "y"][k % 4], "extra") for k in range(40)]
ODD = [(None, "one two", "x", "extra"), (None, "nowhere else", "x", "extra"), (5, ROWS[5][1], ROWS[5][2], "extra")]


def failures(rows):
    out = []
    for key, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        ids = [float("inf") if k is None else k for k, t, _, _ in rows if (t or "") == text]
        fails = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), min(ids) < (float("inf") if key is None else key),
        ]
        out.append(sum(f << k for k, f in enumerate(fails)))
    return out


def test_masks_equal_a_scan(spark):
    rows = ROWS + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string").repartition(5)
    got = Counter((r.doc_id, r.part, r["mask"]) for r in failure_masks(docs).collect())
    assert got == Counter((r[0], r[2] or "", m) for r, m in zip(rows, failures(rows), strict=True))


def test_only_unique_texts_are_cleared(spark):
    digests = spark.range(3000).select(F.xxhash64(F.when(F.col("id") < 100, F.col("id") % 50).otherwise(F.col("id"))).alias("digest"), "id")
    found = digests.where(maybe_repeated(digests, 3000)("digest")).toPandas().id
    assert set(range(100)) <= set(found) and len(found) < 300


def test_interactions_equal_every_order_applied(spark):
    masks = [(r[2] or "", m, k % 3 == 0, None if k % 5 else True) for k, (r, m) in enumerate(zip(ROWS, failures(ROWS), strict=True))]
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(spark.createDataFrame(masks, "part string, mask int, good boolean, toxic boolean")).collect()}
    want, shapley = {}, Counter()
    for part in {m[0] for m in masks}:
        for order in permutations("ABCDE"):
            left = [m for m in masks if m[0] == part]
            for step, name in enumerate(order, 1):
                bit = 1 << "ABCDE".index(name)
                gone = [m for m in left if m[1] & bit]
                left = [m for m in left if not m[1] & bit]
                fails = [m for m in masks if m[0] == part and m[1] & bit]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(fails) - len(gone), sum(m[1] == bit for m in fails), sum(m[2] for m in gone), sum(m[3] or False for m in gone)
                )
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


@pytest.mark.parametrize("size", [0, 1])
def test_small_tables(spark, size):
    docs = spark.createDataFrame(ROWS[:size], "doc_id long, text string, source string, mask string")
    assert failure_masks(docs).count() == size
