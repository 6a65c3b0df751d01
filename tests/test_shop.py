"""Prices, repairs, the whole shop after a sync, and syncing only what differs."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from easel.functions.text import typed_price
from easel.operators import feed, products, sync
from easel.plans import jobs, publish
from easel.sinks.files import FolderStoreWriter
from easel.sources.tables import SCHEMAS, read_table
from tests.oracle import spark_rows


def test_typed_prices(spark):
    cases = {
        "150": "150.00", " 150 ": "150.00", "$150": "150.00", "150.00": "150.00", "1 500": "1500.00", "150,5": "150.50", "$ 1 500\n": "1500.00",
        "9" * 18 + ".99": "9" * 18 + ".99", "1,500": "unreadable", "-5": "unreadable", "$": "unreadable", "$$5": "unreadable", "5$": "unreadable",
        "9" * 19: "unreadable", "free": "unreadable", "1.": "unreadable", ".5": "unreadable", "١": "unreadable", "": "missing", "  \t": "missing", None: "missing",
    }
    df = spark.createDataFrame([(c,) for c in cases], "price string")
    amount, problem = typed_price("price")
    for r in df.select("price", amount.alias("amount"), problem.alias("problem")).collect():
        want = cases[r.price]
        assert (r.problem == want and r.amount is None) or (r.problem is None and r.amount == Decimal(want)), r


def test_repairs(spark):
    rest = "\nSIZE: s\nMEDIUM: m\nHAND PAINTED: y\nCONDITION: c"
    cases = [
        ("t", "Title : a" + rest, "TITLE : a" + rest, ""),
        ("t", "SubTitle: a title: b Title: c" + rest, "SubTitle: a TITLE: b Title: c" + rest, ""),
        ("t", "a title without a colon" + rest, "TITLE: t\na title without a colon" + rest, ""),
        ("", "none" + rest, "none" + rest, "TITLE"),
        ("Oak", None, "TITLE: Oak", "SIZE,MEDIUM,HAND PAINTED,CONDITION"),
        ("t", "\U0001f600\r\nTITLE: a size- 5 hand painted: y Éhand: x", "\U0001f600\r\nTITLE: a SIZE- 5 HAND PAINTED: y Éhand: x", "MEDIUM,CONDITION"),
    ]
    whole = ("S", 99, "", "z", "TITLE" + rest, "", "")
    inventory = spark.createDataFrame([("S", k + 2, "", t, d, "", "") for k, (t, d, _, _) in enumerate(cases)] + [whole], SCHEMAS["lot_rows"])
    got = {r.row_no: (r.lot_description, r.missing) for r in products.lot_repairs(inventory).collect()}
    assert got == {k + 2: (text, missing) for k, (_, _, text, missing) in enumerate(cases)}


def test_repaired_rows_are_rejected_only_for_what_is_missing(spark, odd, scratch):
    repairs = jobs.lot_repairs(spark, odd, output=f"{scratch}/rows").collect()
    before, mended = read_table(spark, odd, "lot_rows"), spark.read.parquet(f"{scratch}/rows")
    again = products.rejected_lots(mended).where(F.col("reasons") != products.PAST_LAST_TITLE)
    assert repairs and {tuple(r) for r in again.collect()} == {(r.sheet, r.row_no, r.missing) for r in repairs if r.missing}
    handles = [spark_rows(products.lot_handles(rows).select("sheet", "row_no", "handle")) for rows in (before, mended)]
    assert handles[0] == handles[1] and mended.count() == before.count()


def test_feed_equals_syncing_sheet_by_sheet(spark, sf001):
    got = {r.handle: r for r in jobs.shop_feed(spark, sf001).collect()}
    frame = jobs.product_frame(spark, sf001).cache()
    photos, nodes = read_table(spark, sf001, "store_images"), read_table(spark, sf001, "folder_nodes")
    shared = [r.sheet for r in frame.join(sync.handle_collisions(frame), "handle").groupBy("sheet").count().orderBy(F.desc("count")).limit(3).collect()]
    handles = {r.handle for r in frame.where(F.col("sheet").isin(shared)).collect()}
    later = {r.handle for r in frame.where(~F.col("sheet").isin(shared)).collect()}
    for sheet in sorted(shared):
        photos = spark.createDataFrame(sync.image_replace(frame.where(F.col("sheet") == sheet), nodes, photos).collect(), SCHEMAS["store_images"])
    want = {r.handle: r.images for r in feed.image_lists(photos).collect()}
    assert len(handles - later) > 50
    assert all(got[h].images == want.get(h, []) for h in handles - later)
    titles = {r.title: r.id for r in read_table(spark, sf001, "collection_listings").orderBy("id").collect()}
    assert {r.collection_id for r in got.values() if r.product_type == "landscape"} == {titles.get("Landscape")}


@pytest.fixture()
def shop(spark, tmp_path):
    """A store that lacks one product, has another price for one and other photos for two."""
    full = "TITLE: t\nSIZE: s\nMEDIUM: m\nHAND PAINTED: yes\nCONDITION: c"
    rows = {
        "lot_rows": [("S", k + 2, str(k), title, full, "5", "") for k, title in enumerate(["new", "same", "price", "photo", "bare"])],
        "tag_rows": [(2, "", "")],
        "folder_nodes": [("top", None, "Paintings", True, None, None), ("r", "top", "S", True, None, None)]
        + [(f"d{k}", "r", str(k), True, None, None) for k in range(4)] + [(f"f{k}", f"d{k}", f"p{k}.jpg", False, None, 3) for k in range(4)],
        "file_contents": [(f"f{k}", b"abc") for k in range(4)],
        "collection_listings": [(1, "X")],
        "store_images": [("same", 3, "p1.jpg"), ("same", 3, "p1.jpg"), ("price", 1, "p2.jpg"), ("photo", 1, "old.jpg"), ("bare", 1, "gone.jpg"), ("other", 1, "o")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    body = jobs.product_frame(spark, str(tmp_path), "V").first().body
    store = [(k, h, "Kept", body, "", "", "V", "6" if h == "price" else "5", None) for k, h in enumerate(["same", "price", "photo", "bare"])]
    store += [store[0], (9, "other", "O", None, None, None, None, None, None)]
    spark.createDataFrame(store, SCHEMAS["store_products"]).write.parquet(f"{tmp_path}/store_products.parquet")
    return str(tmp_path)


def test_only_what_differs_is_sent(spark, shop, scratch):
    delta = publish.delta_sync(spark, shop, "V", FolderStoreWriter(f"{scratch}/store"), f"{scratch}/run")
    assert {tuple(r) for r in delta.collect()} == {
        ("new", None, "create", None, True), ("price", 1, "update", "price", False), ("photo", 2, "update", "", True), ("bare", 3, "update", "", True),
    }
    sent = {}
    for name in os.listdir(f"{scratch}/store/products"):
        with open(f"{scratch}/store/products/{name}", encoding="utf-8") as f:
            record = json.load(f)
        sent[record["handle"]] = (record.get("title"), record.get("images"))
    assert sent == {
        "new": ("new", [{"position": 1, "filename": "p0.jpg"}]), "price": (None, None), "photo": (None, [{"position": 1, "filename": "p3.jpg"}]), "bare": (None, []),
    }
    outcomes = {r.handle: (r.status, r.images_sent) for r in spark.read.parquet(f"{scratch}/run/outcomes").collect()}
    assert outcomes == {"new": ("ok", 1), "price": ("ok", 0), "photo": ("ok", 1), "bare": ("ok", 0)}


def test_nothing_differs_after_a_sync(spark, sf001):
    shop = jobs.shop_feed(spark, sf001).cache()
    first = feed.store_delta(shop, read_table(spark, sf001, "store_products"), read_table(spark, sf001, "store_images"))
    assert first.where("action = 'create'").count() > 0 and first.where("action = 'update'").count() > 0
    store = shop.withColumn("id", F.coalesce("id", F.xxhash64("handle"))).withColumn("updated_at", F.lit(None).cast("timestamp"))
    photos = shop.select("handle", F.inline("images")).select("handle", F.col("position").alias("image_position"), "filename")
    assert feed.store_delta(shop, store, photos).count() == 0
