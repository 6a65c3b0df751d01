"""Readers and writers: sheet CSV round trips, the partitioned index, staged photo files."""

import csv
import hashlib
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from easel.sinks.files import stage_batches
from easel.plans import jobs, publish
from easel.sinks.writers import export_snapshot, refreshed_index, write_index, write_snapshot
from easel.sources.sheets import read_sheet_csv, read_tag_csv
from easel.sources.tables import read_table


def test_sheet_csv_keeps_order_newlines_and_cyrillic(spark, scratch):
    folder = os.path.join(scratch, "sheets")
    os.makedirs(folder)
    with open(os.path.join(folder, "Лист 1.csv"), "w", encoding="utf-8") as fh:
        fh.write('Lot Number,Lot Title,Lot Description\n7," Winter ""Forest"" ","TITLE: a\nSIZE: b"\n,,\n8,Зима,x\n')
    rows = read_sheet_csv(spark, folder).orderBy("row_no").collect()
    assert [r.sheet for r in rows] == ["Лист 1"] * 4
    assert [r.row_no for r in rows] == [1, 2, 3, 4]
    assert rows[1].cell_02 == ' Winter "Forest" ' and rows[1].cell_03 == "TITLE: a\nSIZE: b"
    assert rows[3].cell_02 == "Зима"
    with open(os.path.join(folder, "tags.csv"), "w", encoding="utf-8") as fh:
        fh.write("Genre,Tags\nlandscape,a\nlandscape,b\n")
    tags = read_tag_csv(spark, os.path.join(folder, "tags.csv")).collect()
    assert [(t.row_no, t.genre, t.tags) for t in tags] == [(2, "landscape", "a"), (3, "landscape", "b")]


def test_index_refresh_replaces_only_chosen_roots(spark, scratch):
    schema = "rootfolder string, foldername string, folderid string, filename string, fileid string"
    index = spark.createDataFrame([("A", "1", "d", "a", "1"), ("B #1", "1", "d", "b", "2"), ("0609", "1", "d", "c", "3")], schema)
    index = write_index(index, os.path.join(scratch, "index"))
    roots = spark.createDataFrame([("A",), ("B #1",)], "name string")
    fresh = spark.createDataFrame([("A", "2", "e", "z", "9")], schema)
    new = write_index(refreshed_index(index, fresh, roots), os.path.join(scratch, "once"))
    once = sorted(tuple(r) for r in new.collect())
    new = write_index(refreshed_index(new, fresh, roots), os.path.join(scratch, "twice"))
    twice = sorted(tuple(r) for r in new.collect())
    expect = [("0609", "1", "d", "c", "3"), ("A", "2", "e", "z", "9")]
    assert once == expect and twice == expect


def test_stage_writes_identical_bytes_on_rerun(spark, sf001, scratch):
    report = publish.image_stage(spark, sf001, target="stage", base=scratch)
    rows = report.collect()
    again = publish.image_stage(spark, sf001, target="stage", base=scratch).collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in again)
    contents = {r.fileid: bytes(r.content) for r in read_table(spark, sf001, "file_contents").collect()}
    for r in rows[:200]:
        if r.fileid in contents:
            with open(os.path.join(scratch, r.path), "rb") as fh:
                data = fh.read()
            assert data == contents[r.fileid]
            assert r.sha256 == hashlib.sha256(data).hexdigest() and r.length == len(data)
        else:
            assert r.length is None and r.sha256 is None


def test_publish_reports_every_product(spark, sf001, scratch):
    out = publish.catalog_publish(spark, sf001, output=scratch)
    rows = out.collect()
    assert rows and all(r.status == "ok" for r in rows)
    assert len({r.handle for r in rows}) == len(rows)
    assert len(os.listdir(os.path.join(scratch, "store", "products"))) == len(rows)


def test_full_sync_resumes(spark, sf001, scratch):
    first = publish.full_sync(spark, sf001, output=scratch)
    rows = sorted(tuple(r) for r in first.collect())
    again = sorted(tuple(r) for r in publish.full_sync(spark, sf001, output=scratch).collect())
    assert rows == again
    assert {r[1] for r in rows} <= {"create", "update"}
    upserted = spark.read.parquet(os.path.join(scratch, "store_products"))
    assert upserted.where(F.col("id").isNull()).count() == sum(1 for r in rows if r[1] == "create")


def test_full_sync_goes_on_after_a_step_was_cut_off(spark, sf001, scratch):
    whole = sorted(tuple(r) for r in publish.full_sync(spark, sf001).collect())
    left = os.path.join(scratch, "product_frame", "part-0.parquet")
    os.makedirs(os.path.dirname(left))
    with open(left, "w") as f:  # made up: what a stopped write may leave
        f.write("half a file")
    assert sorted(tuple(r) for r in publish.full_sync(spark, sf001, output=scratch).collect()) == whole
    with open(left) as f:
        assert f.read() == "half a file"
    images = spark.read.parquet(os.path.join(scratch, "store_images"))
    assert sorted(map(str, images.collect())) == sorted(map(str, jobs.image_replace(spark, sf001).collect()))


def test_writers_leave_existing_folders_alone(spark, scratch):
    kept = os.path.join(scratch, "notes.txt")
    with open(kept, "w") as f:
        f.write("mine")
    rows = spark.range(3)
    for write in (write_snapshot, export_snapshot):
        with pytest.raises(AnalysisException):
            write(rows, scratch)
    assert os.listdir(scratch) == ["notes.txt"]


def test_import_sheet_csv_round_trip(spark, sf001, scratch):
    from easel.operators.export import import_header
    from easel.plans import jobs
    out = os.path.join(scratch, "import")
    rows = jobs.import_sheet(spark, sf001, output=out)
    stock = os.path.join(out, [d for d in os.listdir(out) if d.startswith("sheet=Stock")][0])
    back = []
    for part in sorted(f for f in os.listdir(stock) if f.startswith("part-")):
        with open(os.path.join(stock, part), newline="", encoding="utf-8") as fh:
            back.extend(csv.reader(fh))
    assert back[0] == import_header()
    cells = [f"c{i:02d}" for i in range(1, 30)]
    expected = [list(r) for r in rows.where("sheet = 'Stock'").orderBy("row_no", "image_order").select(cells).collect()]
    assert back[1:] == expected
    handles = [r[0] for r in back[1:]]
    assert handles[0] != "" and "" not in handles


def test_csv_sheets_bind_by_header(spark, scratch):
    from easel.plans import jobs
    folder = os.path.join(scratch, "tabs")
    os.makedirs(folder)
    with open(os.path.join(folder, "Good.csv"), "w", encoding="utf-8") as fh:
        fh.write("Notes,Lot Number,Lot Title,Lot Description,Reserve,Genres\nx,1,A,\"TITLE: a\nSIZE: b\",10,g\n")
    with open(os.path.join(folder, "Bad.csv"), "w", encoding="utf-8") as fh:
        fh.write("Lot Number,Lot Title,Lot Description,Reserve ,Genres\n1,A,d,10,g\n")
    rows = jobs.ingest_csv_sheets(spark, folder, output=os.path.join(scratch, "out")).collect()
    assert [(r.sheet, r.row_no, r.lot_number, r.lot_description) for r in rows] == [("Good", 2, "1", "TITLE: a\nSIZE: b")]


def test_snapshot_readers_return_keys_of_written_snapshots(spark, scratch):
    from easel.sources.tables import SCHEMAS, read_collections, read_store_products
    products = spark.createDataFrame(
        [(7, "a-b", "A B", "", "Oil", "x", "V", "10", None), (3, "картина", "Картина", None, "", "", "V", "", None)],
        SCHEMAS["store_products"],
    )
    listings = spark.createDataFrame([(1, "Oil"), (2, "Oil"), (5, "")], SCHEMAS["collection_listings"])
    write_snapshot(products, os.path.join(scratch, "store"))
    write_snapshot(listings, os.path.join(scratch, "collections"))
    got = read_store_products(spark, os.path.join(scratch, "store"))
    assert got.columns == ["id", "handle"]
    assert sorted(tuple(r) for r in got.collect()) == [(3, "картина"), (7, "a-b")]
    back = read_collections(spark, os.path.join(scratch, "collections"))
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Oil"), (2, "Oil"), (5, "")]


def test_csv_snapshot_export_keeps_values_exactly(spark, scratch):
    values = ['say "hi"', "two\nlines", "  padded  ", "", "Лист 1", "a,b"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value string")
    out = os.path.join(scratch, "dump")
    export_snapshot(df, out, fmt="csv")
    rows = []
    for part in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, part), newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["n", "value"]
            rows.extend(reader)
    assert sorted((int(n), v) for n, v in rows) == list(enumerate(values))
    export_snapshot(df, os.path.join(scratch, "dump_parquet"))
    again = spark.read.parquet(os.path.join(scratch, "dump_parquet"))
    assert sorted(tuple(r) for r in again.collect()) == list(enumerate(values))


def test_files_that_cannot_be_written_are_reported(spark, scratch):
    # File names made up for the test.
    rows = [("a/" + "я" * 120 + ".jpg", "1", b"x"), ("a/../../out.jpg", "2", b"y"), ("a/" + "z" * 300, "3", b"z"), ("a/b", "4", None)]
    df = spark.createDataFrame(rows, "path string, fileid string, content binary")
    report = df.mapInPandas(stage_batches(f"file:{scratch}"), "path string, fileid string, length long, sha256 string")
    assert {r.fileid: (r.length, r.sha256 is not None) for r in report.collect()} == {
        "1": (1, True), "2": (1, False), "3": (1, False), "4": (None, False),
    }


def test_collections_are_created_and_failures_reported(spark, sf001, scratch):
    class Writer:
        def put_collection(self, title):
            if title.startswith("A"):
                raise ValueError("refused")

    wanted = {r.title for r in jobs.missing_collections(spark, sf001).collect()}
    outcomes = jobs.missing_collections(spark, sf001, Writer(), os.path.join(scratch, "collections"))
    assert {(r.title, r.status) for r in outcomes.collect()} == {(t, "failed" if t.startswith("A") else "ok") for t in wanted}


def test_upsert_reports_its_counts(spark, sf001, scratch):
    out = os.path.join(scratch, "store")
    snapshot = jobs.catalog_upsert(spark, sf001, output=out)
    plan = jobs.sync_plan(spark, sf001).where("sheet = 'Stock'").groupBy("action").count()
    assert {tuple(r) for r in spark.read.parquet(f"{out}-counts").collect()} == {tuple(r) for r in plan.collect()}
    assert snapshot.where("id is null").count() == plan.where("action = 'create'").first()["count"]
