"""Lots that got another title or place are found again in the store."""

import random

import pytest
from pyspark.sql import functions as F

from easel.operators import relink
from easel.operators.relink import alike, one_to_one, relinked
from easel.plans import jobs

LOT = "handle string, title string, body string, type string, price string"
STORED = "id long, handle string, title string, body_html string, product_type string, price string"
PHOTO = "handle string, filename string"


def test_renamed_and_moved_lots(spark):
    # Made-up lots: two changed places, one got a new title, one is new, one only has a new text.
    lots = [
        ("oak", "Oak", "<p>oil, river and boats</p>", "landscape", "10"), ("oak(2)", "Oak", "<p>ink, church at dusk</p>", "landscape", "25"),
        ("golden-birch", "Golden Birch", "<p>pastel, snow on hills</p>", "landscape", "70"), ("fresh", "Fresh", "<p>never seen so far</p>", "still-life", "5"),
        ("elm", "Elm", "<p>text was written anew</p>", "portrait", "33"),
    ]
    store = [
        (1, "oak", "Oak", "<p>ink, church at dusk</p>", "landscape", "25"), (2, "oak(2)", "Oak", "<p>oil, river and boats</p>", "landscape", "10"),
        (3, "birch", "Birch", "<p>pastel, snow on hills</p>", "landscape", "70"), (4, "elm", "Elm", "<p>before</p>", "portrait", "33"),
        (5, "gone", "Gone", "<p>harbour with cranes</p>", "seascape", "90"),
    ]
    photos = spark.createDataFrame([("golden-birch", "b1.jpg"), ("fresh", "f.jpg"), ("elm", "e.jpg")], PHOTO)
    stored = spark.createDataFrame([("birch", "b1.jpg"), ("elm", "e.jpg"), ("nobody", "f.jpg")], PHOTO)
    rows = relinked(spark.createDataFrame(lots, LOT), photos, spark.createDataFrame(store, STORED), stored).collect()
    assert {(r.handle, r.store_id, r.store_handle) for r in rows} == {("oak", 2, "oak(2)"), ("oak(2)", 1, "oak"), ("golden-birch", 3, "birch")}


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_pairs_equal_a_scan_of_all(spark, least):
    import math

    rng = random.Random(4)
    sides = [{f"{side}{k}": {f"t{int(rng.random() ** 2 * 30)}" for _ in range(rng.randint(1, 8))} for k in range(60)} for side in "ab"]
    frames = [spark.createDataFrame([(k, t) for k, ts in s.items() for t in ts], "key string, token string") for s in sides]
    both = [*sides[0].values(), *sides[1].values()]
    known = set.union(*sides[0].values()) & set.union(*sides[1].values())
    weight = {t: math.log(len(both) / sum(t in s for s in both)) for t in known}
    want = {}
    for a, x in sides[0].items():
        for b, y in sides[1].items():
            common, every = (sum(weight[t] for t in s & known) for s in (x & y, x | y))
            if every and common / every >= least:
                want[a, b] = common / every
    got = {(r.a, r.b): r.score for r in alike(*frames, least=least).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_only_pairs_that_agree_leave_a_common_token(spark, monkeypatch):
    """All keys share their rarest token, but each has one match only; made-up keys in several cells and blocks."""
    monkeypatch.setattr(relink, "CELL", 50)
    monkeypatch.setattr(relink, "BLOCK", 20)
    rows = [(side == "a", f"{side}{k}", 7.0, [1, 10 + k], [2.0, 5.0], "t") for side in "ab" for k in range(120)]
    probes = spark.createDataFrame(rows, "_left boolean, key string, weight double, ids array<long>, weights array<double>, token string")
    assert sorted((r.a, r.b) for r in relink._sharing(probes, 0.5).collect()) == sorted((f"a{k}", f"b{k}") for k in range(120))


def test_nothing_is_matched_twice(spark):
    rng = random.Random(5)
    pairs = {(rng.randrange(40), rng.randrange(40)): rng.randrange(5) / 5 for _ in range(300)}
    df = spark.createDataFrame([(str(a), str(b), s) for (a, b), s in pairs.items()], "a string, b string, score double")
    got = [(r.a, r.b) for r in one_to_one(df).collect()]
    order = sorted(((s, a == b, str(a), str(b)) for (a, b), s in pairs.items()), reverse=True)
    want, used = [], set()
    for _, _, a, b in order:
        if ("a", a) not in used and ("b", b) not in used:
            want.append((a, b))
            used |= {("a", a), ("b", b)}
    assert sorted(got) == sorted(want)


def test_renamed_lots_of_a_whole_inventory(spark, sf001):
    """Of products stored as they are but under other handles, nearly all are found."""
    frame = jobs.product_frame(spark, sf001).where(F.length("body") > 0).dropDuplicates(["handle"]).cache()
    renamed = F.concat(F.lit("old-"), "handle")
    store = frame.select(
        F.xxhash64("handle").alias("id"), renamed.alias("handle"), "title", F.col("body").alias("body_html"), F.col("type").alias("product_type"), "price"
    )
    none = spark.createDataFrame([], PHOTO)
    links = relinked(frame, none, store, none).cache()
    right = links.where(F.col("store_handle") == renamed).count()
    assert links.select("store_handle").distinct().count() == links.count()
    assert right > 0.95 * frame.count()
