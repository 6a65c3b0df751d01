"""Related products against a comparison of all pairs; the products are made up for the tests."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from easel.operators import related

PRODUCT = "handle string, title string, product_type string, body_html string"


def likeness(rows):
    """The score of every pair, by a look at each."""
    words = {r[0]: set(re.findall(r"[^\W_]+", " ".join(t or "" for t in r[1:]).lower())) for r in rows}
    n = Counter(w for ws in words.values() for w in ws)

    def weight(some):
        return sum(math.log(len(rows) / n[w]) for w in some)

    return {a: {b: weight(wa & wb) / (weight(wa | wb) or 1) for b, wb in words.items() if b != a} for a, wa in words.items()}


def check(found, exact, k):
    """The share of places with the best possible score; scores, ranks and pairs must be right everywhere."""
    by_handle = {}
    for r in sorted(found, key=lambda r: r.rank):
        assert abs(r.score - exact[r.handle][r.related_handle]) < 1e-9
        by_handle.setdefault(r.handle, []).append(r)
    places = hits = 0
    for handle, others in exact.items():
        best = sorted((s for s in others.values() if s > 1e-12), reverse=True)[:k]
        got = by_handle.get(handle, [])
        assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len({r.related_handle for r in got}) == len(got) <= len(best)
        places += len(best)
        hits += sum(abs(r.score - s) < 1e-9 for r, s in zip(got, best, strict=False))
    return hits / places


def test_equals_a_scan_of_all(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{int(k ** 1.5)}" for k in range(200)]
    rows = [(f"p{k}", " ".join(rng.choices(vocabulary, k=4)), rng.choice(["river", "Forest", None]),
             "<p>" + " ".join(rng.choices(vocabulary[:40], k=6)) + "</p>") for k in range(400)]
    # Same words in another order, case and number; no words; and only a word that all but one have.
    rows += [(f"same{k}", "Old Mill mill", "river", "<p>mill OLD</p>"[k % 2 * 3 :]) for k in range(30)]
    rows += [("blank", None, None, None), ("signs", "!", "", "--"), ("unique", "nowhere-else", None, None)]
    products = spark.createDataFrame(rows, PRODUCT)
    exact = likeness(rows)
    assert check(related.related_products(products, 5).collect(), exact, 5) > 0.99
    monkeypatch.setattr(related, "BLOCK", 40)
    monkeypatch.setattr(related, "WORDS_AT_ONCE", 7)
    assert check(related.related_products(products, 3).collect(), exact, 3) > 0.9


def test_few_products(spark):
    assert related.related_products(spark.createDataFrame([], PRODUCT)).count() == 0
    assert related.related_products(spark.createDataFrame([("a", "Old Mill", None, None)], PRODUCT)).count() == 0


def test_more_products_make_more_tasks_not_larger_ones(spark, monkeypatch):
    """Products with the same heaviest words, made up for the test, must not all meet in one task."""
    monkeypatch.setattr(related, "TASK_WORDS", 20_000)
    word = F.struct(F.lit(1).cast("long").alias("id"), F.lit(2.0).alias("weight"))
    sets = spark.range(2000).select(F.col("id").cast("string").alias("set"), F.lit(8.0).alias("total"), F.array(word).alias("words"))
    tasks = [r["count"] for r in related._partners(sets, 3).groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) < sum(tasks) / 12
