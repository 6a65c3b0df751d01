"""Photos of products where names repeat or numbers mislead, the saved index, and numbering of sheet rows."""

import csv
import os
import re

import pytest

from easel.operators import export
from easel.plans import jobs, publish
from easel.sources.sheets import read_sheet_csv
from easel.sources.tables import SCHEMAS

FULL = "TITLE: t\nSIZE: s\nMEDIUM: m\nHAND PAINTED: yes\nCONDITION: c"


def folder(key, parent, name):
    return (key, parent, name, True, None, None)


def photo(key, parent, name):
    return (key, parent, name, False, None, 5)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two root folders named Stock, of which the one with the greater id counts."""
    at = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "lot_rows": [("Stock", 2, "7", "Oak", FULL, "1", ""), ("Stock", 3, "1", "Elm", FULL, "1", ""), ("Old", 2, "7", "Ash", FULL, "1", "")],
        "tag_rows": [(2, "", "")],
        "folder_nodes": [
            folder("top", None, "Paintings"), folder("r1", "top", "Stock"), folder("r2", "top", "Stock"), folder("r3", "top", "Old"),
            folder("a", "r1", "7"), folder("b", "r2", "7"), folder("c", "b", "7"), folder("d", "r3", "7"),
            photo("1", "a", "x"), photo("2", "a", "y"), photo("3", "a", "z"), photo("4", "b", "x"), photo("4", "b", "x"), photo("5", "c", "y"), photo("6", "d", "q"),
        ],
        "image_index": [("Stock", "7", "a", "x", "1"), ("Other", "1", "o", "w", "9")],
        "store_products": [(1, "oak", "Oak", "", "", "", "", "", None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{at}/{name}.parquet")
    return at


def test_plan_counts_the_photos_that_products_get(spark, tables):
    plan = {(r.sheet, r.handle): (r.action, r.photos) for r in jobs.sync_plan(spark, tables).collect()}
    assert plan == {("Stock", "oak"): ("update", 2), ("Stock", "elm"): ("create", 0), ("Old", "ash"): ("create", 1)}
    for r in jobs.product_images(spark, tables).where("fileid is not null").groupBy("sheet", "handle").count().collect():
        assert plan[r.sheet, r.handle][1] == r["count"]


@pytest.mark.parametrize("force,stock", [(False, ["1"]), (True, ["4", "5"])])
def test_index_is_read_unless_a_root_is_new_or_forced(spark, tables, scratch, force, stock):
    rows = jobs.image_index_read(spark, tables, roots=["Stock", "Old"], root_prefixes=[], force=force, output=f"{scratch}/index").collect()
    assert sorted(r.fileid for r in rows) == sorted([*stock, "6"])
    saved = spark.read.parquet(f"{scratch}/index").collect()
    assert sorted(r.fileid for r in saved) == sorted([*stock, "6", "9"])


def test_images_by_number_or_by_ordinal(spark, tables):
    found = {}
    for key in ("number", "ordinal"):
        products = jobs.product_frame(spark, tables).where("sheet = 'Stock'").withColumn("number", products_number())
        listing = spark.createDataFrame([("Stock", "1", "d", "first", "1"), ("Stock", "2", "e", "second", "2")], SCHEMAS["image_index"])
        found[key] = {r.handle: r.image_src for r in export.image_rows(products, listing, key=key).collect()}
    assert found == {"number": {"oak": "second", "elm": "first"}, "ordinal": {"oak": "first", "elm": "second"}}


def products_number():
    """Lot numbers in the opposite order of the rows."""
    from pyspark.sql import functions as F

    return F.when(F.col("handle") == "oak", "2").otherwise("1")


def test_photo_bytes_are_not_shuffled(spark, tables):
    files = spark.createDataFrame([("1", "p"), ("8", "q")], "fileid string, path string")
    contents = spark.createDataFrame([("1", b"x"), ("2", b"y")], "fileid string, content binary")
    joined = publish.with_bytes(files, contents)
    assert {(r.path, r.content and bytes(r.content)) for r in joined.collect()} == {("p", b"x"), ("q", None)}
    plan = joined._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [part for part in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", part)]
    assert not any("content" in part for part in shuffles)


def test_sheet_rows_are_numbered_without_a_shuffle(spark, scratch):
    os.makedirs(f"{scratch}/tabs")
    sizes = {"A": 25, "B": 1, "C": 0, "D": 40}
    for name, size in sizes.items():
        with open(f"{scratch}/tabs/{name}.csv", "w", encoding="utf-8", newline="") as f:
            csv.writer(f).writerows([[f"{name}{k}", "two\nlines"] for k in range(1, size + 1)])
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = read_sheet_csv(spark, f"{scratch}/tabs", cells=2)
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.sheet, r.row_no, r.cell_01) for r in df.collect()) == sorted(
            (name, k, f"{name}{k}") for name, size in sizes.items() for k in range(1, size + 1)
        )
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_staging_goes_on_where_it_stopped(spark, scratch):
    names = ["a 1%20.jpg", "б.jpg", "_c.jpg", "changed.jpg", "new.jpg", "none.jpg"]
    listing = spark.createDataFrame([("S #1", "7", "d", name, str(k)) for k, name in enumerate(names)], SCHEMAS["image_index"])
    contents = spark.createDataFrame([(str(k), bytearray(f"photo {k}".encode())) for k in range(5)], SCHEMAS["file_contents"])
    publish.stage_images(listing.where("fileid < 4"), contents, scratch, "stage", f"{scratch}/first")
    folder = f"{scratch}/stage/S #1/7"
    with open(f"{folder}/changed.jpg", "ab") as f:
        f.write(b"more")
    before = {name: os.stat(f"{folder}/{name}").st_ino for name in names[:2]}
    report = publish.stage_images(listing, contents, scratch, "stage", f"{scratch}/second", resume=True)
    assert {name: os.stat(f"{folder}/{name}").st_ino for name in names[:2]} == before
    full = publish.stage_images(listing, contents, f"{scratch}/other", "stage", f"{scratch}/third")
    assert sorted(map(repr, report.collect())) == sorted(map(repr, full.collect()))
    for k, name in enumerate(names[:5]):
        with open(f"{folder}/{name}", "rb") as f:
            assert f.read() == f"photo {k}".encode()
