"""Hand-derived cases for handles, descriptions, tags, upserts, folder trees and export rows."""

import pytest
from pyspark.sql import functions as F

from easel.functions.text import title_case, transliterate
from easel.operators import collections, export, headers, images, products, sync, tags, tree

INV = "sheet string, row_no long, lot_number string, lot_title string, lot_description string, reserve string, genres string"
FULL = "TITLE: t\nSIZE: s\nMEDIUM: m\nHAND PAINTED: yes\nCONDITION: c"
NODES = "id string, parent_id string, name string, is_folder boolean, modified_at timestamp, size_bytes long"


def _inv(spark, rows):
    return spark.createDataFrame(rows, INV)


def test_handles(spark):
    titles = [
        "Winter Forest, 1975!", "winter forest 1975", "Winter Forest 1975 (2)", "WINTER-FOREST-1975",
        "Зимний ЛЕС", "Artist's still_life", "50×70 m²", "!!!", "???",
    ]
    rows = [("A", i + 2, str(i), t, FULL, "1", "g") for i, t in enumerate(titles)]
    rows.append(("B", 2, "1", "Winter Forest, 1975!", FULL, "1", "g"))
    got = {(r.sheet, r.row_no): r.handle for r in products.lot_handles(_inv(spark, rows)).collect()}
    assert [got[("A", i + 2)] for i in range(len(titles))] == [
        "winter-forest-1975", "winter-forest-1975(2)", "winter-forest-1975-2", "winter-forest-1975(3)",
        "зимний-лес", "artist-s-still_life", "50-70-m²", "", "(2)",
    ]
    assert got[("B", 2)] == "winter-forest-1975"


def test_handle_numbering_crosses_buckets(spark):
    rows = [("A", 2 + i * 7, str(i), "Same", FULL, "", "") for i in range(50)]
    df = products.assign_handles(products.classify_lots(_inv(spark, rows)).where("titled"))
    numbered = products.number_within(df.drop("handle"), ["sheet", "slug"], "row_no", "n", bucket_width=16)
    got = sorted((r.row_no, r.n) for r in numbered.collect())
    assert [n for _, n in got] == list(range(1, 51))


def test_description_fields_and_body(spark):
    desc = "Intro\nSIZE: 50x70\nTITLE: Birches\nMEDIUM: oil & card\nHAND PAINTED: yes\nCONDITION: good"
    frame = products.product_frame(_inv(spark, [("A", 2, "1", "Birches", desc, "5", "")]),
                                   spark.createDataFrame([], "row_no long, genre string, tags string"))
    body = frame.collect()[0].body
    assert body == ("<p>*** ABOUT THIS PAINTING ***<br> * TITLE: Birches<br> * SIZE: 50x70<br> * MEDIUM: oil & card"
                    "<br> * HAND PAINTED: yes<br> * CONDITION: good</p>")
    with_footer = products.product_frame(_inv(spark, [("A", 2, "1", "B", desc, "5", "")]),
                                         spark.createDataFrame([], "row_no long, genre string, tags string"),
                                         footer="Thanks").collect()[0].body
    assert with_footer.endswith("CONDITION: good</p> <p>Thanks</p>")


def test_description_variations(spark):
    rows = [
        ("A", 2, "1", "a", "SUBTITLE: a\nTITLE: b", None, None),
        ("A", 3, "2", "b", "TITLE: a\r\nSIZE: x", None, None),
        ("A", 4, "3", "c", "TITLE: a SIZE: b", None, None),
    ]
    got = {r.row_no: r for r in products.description_fields(_inv(spark, rows)).collect()}
    assert got[2].title_field == "TITLE: a"
    assert got[3].title_field == "TITLE: a\r"
    assert got[4].title_field == "TITLE: a SIZE: b" and got[4].size_field == "SIZE: b"
    assert got[2].medium_field is None


def test_rejects_and_padding(spark):
    medium_lower = FULL.replace("MEDIUM", "Medium")
    rows = [
        ("A", 2, "1", "One", FULL, "1", ""),
        ("A", 3, "2", "Two", medium_lower, "1", ""),
        ("A", 4, None, None, None, None, None),
        ("A", 5, "4", "Four", FULL, "1", ""),
        ("A", 6, "5", "Five", "", "1", ""),
        ("A", 7, None, None, "stray", None, None),
        ("A", 8, None, None, None, None, None),
    ]
    inv = _inv(spark, rows)
    rejected = {r.row_no: r.reasons for r in products.rejected_lots(inv).collect()}
    every_label = "TITLE,SIZE,MEDIUM,HAND PAINTED,CONDITION"
    # row 6 lies above the stray description of row 7, so its empty description is checked
    assert rejected == {3: "MEDIUM", 4: every_label, 6: every_label, 7: "PAST_LAST_TITLE"}
    frame = {r.row_no: r for r in products.product_frame(inv, spark.createDataFrame([], "row_no long, genre string, tags string")).collect()}
    assert sorted(frame) == [2, 5]
    assert frame[5].ordinal == "4" and frame[5].body.startswith("<p>")
    rows_short = [r for r in rows if r[1] <= 6]
    short = {r.row_no: r for r in products.product_frame(_inv(spark, rows_short), spark.createDataFrame([], "row_no long, genre string, tags string")).collect()}
    assert short[6].body == "" and short[6].ordinal == ""


def test_tags_last_row_wins_and_exact_match(spark):
    tag_rows = spark.createDataFrame([(2, "landscape", "a"), (3, "landscape", "b"), (4, None, "blank")],
                                     "row_no long, genre string, tags string")
    lookup = {r.genre: r.tags for r in tags.tag_lookup(tag_rows).collect()}
    assert lookup == {"landscape": "b", "": "blank"}
    prods = spark.createDataFrame([("landscape",), ("Landscape",), ("landscape, portrait",)], "type string")
    got = {r.type: r.tags for r in tags.genre_tags(prods, tag_rows).collect()}
    assert got == {"landscape": "b", "Landscape": "", "landscape, portrait": ""}


def test_header_binding(spark):
    cells = [("T", 1, "Lot Number", "Lot Title", "Reserve", "Lot Description", "x", "y", "Reserve", "Genres", None, None, None),
             ("T", 2, "1", "A", "10", FULL, None, None, "20", "g", None, None, None),
             ("U", 1, "Lot Number", "Lot Title", "Lot Description", "Reserve ", "Genres", None, None, None, None, None, None),
             ("U", 2, "1", "A", FULL, "10", "g", None, None, None, None, None, None)]
    schema = "sheet string, row_no long, " + ", ".join(f"cell_{i:02d} string" for i in range(1, 12))
    df = spark.createDataFrame(cells, schema)
    bound, quarantined = headers.bind_rows(df)
    rows = bound.collect()
    assert len(rows) == 1 and rows[0].reserve == "20" and rows[0].sheet == "T"
    assert quarantined.collect()[0].asDict() == {"sheet": "U", "missing": "Reserve"}
    report = {(r.sheet, r.field): (r.position, r.matches) for r in headers.binding_report(df).collect()}
    assert report[("T", "Reserve")] == (7, 2) and report[("U", "Reserve")] == (None, 0)


def _nodes(spark, rows):
    return spark.createDataFrame([(i, p, n, f, None, None) for i, p, n, f in rows], NODES)


def test_folder_tree_listing(spark):
    nodes = _nodes(spark, [
        ("top", None, "Paintings", True), ("A", "top", "A", True), ("A1", "A", "1", True),
        ("a", "A1", "a.jpg", False), ("n", "A1", "notes.txt", False), ("cover", "A", "cover.jpg", False),
        ("D", "A1", "detail", True), ("b", "D", "b.jpg", False), ("A2", "A", "2", True),
        ("A7", "A", "007", True), ("c", "A7", "c.jpg", False), ("a", "A1", "a.jpg", False),
    ])
    got = sorted((r.rootfolder, r.foldername, r.filename) for r in tree.image_listing(nodes).collect())
    assert got == [("A", "007", "c.jpg"), ("A", "1", "a.jpg"), ("A", "1", "notes.txt"), ("A", "detail", "b.jpg")]
    paths = {r.id: (r.path, r.depth, r.root_name) for r in tree.folder_paths(nodes).collect()}
    assert paths["b"] == ("Paintings/A/1/detail/b.jpg", 4, "A") and paths["top"] == ("Paintings", 0, None)


def test_cycle_does_not_loop(spark):
    nodes = _nodes(spark, [
        ("top", None, "Paintings", True), ("A", "top", "A", True), ("x", "y", "x", True), ("y", "x", "y", True),
        ("f", "x", "f.jpg", False),
    ])
    assert {r.id for r in tree.folder_paths(nodes).collect()} == {"top", "A"}


def test_upsert_cases(spark):
    store = spark.createDataFrame(
        [(1, "oak", "Old oak", "b", "t", "x", "v", "5", None), (2, "ash", "Ash", "b", "t", "y", "v", "3", None)],
        "id long, handle string, title string, body_html string, product_type string, tags string, vendor string, "
        "price string, updated_at timestamp")
    incoming = spark.createDataFrame(
        [("A", "oak", "Oak", "B", "T", "", "V", "9"), ("A", "elm", "Elm", "B", "T", "", "V", "7"),
         ("A", "fir", "Fir", "B", "T", "", "V", "1"), ("B", "fir", "FIR!", "B", "T", "", "V", "2")],
        "sheet string, handle string, title string, body string, type string, tags string, vendor string, price string")
    one = {r.handle: r for r in sync.catalog_upsert(incoming.where("sheet = 'A'"), store).collect()}
    assert (one["oak"].id, one["oak"].title, one["oak"].tags, one["oak"].price) == (1, "Old oak", "", "9")
    assert (one["elm"].id, one["elm"].title) == (None, "Elm")
    assert one["ash"].tags == "y"
    many = {r.handle: r for r in sync.multi_sheet_sync(incoming, store).collect()}
    assert (many["fir"].id, many["fir"].title, many["fir"].price) == (None, "Fir", "2")


def test_upsert_is_idempotent_and_equals_sheet_by_sheet(spark, sf001):
    from easel.sources.tables import read_table
    from tests.oracle import spark_rows
    frame = products.product_frame(read_table(spark, sf001, "lot_rows"), read_table(spark, sf001, "tag_rows"))
    store = read_table(spark, sf001, "store_products")
    once = sync.catalog_upsert(sync.sheet_products(frame, "Stock"), store)
    again = sync.catalog_upsert(sync.sheet_products(frame, "Stock"), once.withColumn("updated_at", F.lit(None).cast("timestamp")))
    assert spark_rows(once) == spark_rows(again)
    sheets = sorted(r.sheet for r in frame.select("sheet").distinct().collect())
    step = store
    for s in sheets:
        step = sync.catalog_upsert(sync.sheet_products(frame, s), step).withColumn("updated_at", F.lit(None).cast("timestamp"))
    assert spark_rows(step.drop("updated_at")) == spark_rows(sync.multi_sheet_sync(frame, store))


def test_export_rows(spark):
    prods = spark.createDataFrame(
        [("S", 2, "oak", "1", "Oak", "b", "t", "", "1", "1", "V"), ("S", 3, "elm", "2", "Elm", "b", "t", "", "1", "2", "V"),
         ("S", 4, "ash", "3", "Ash", "b", "t", "", "1", "3", "V")],
        "sheet string, row_no long, handle string, number string, title string, body string, type string, "
        "tags string, price string, ordinal string, vendor string")
    listing = spark.createDataFrame(
        [("S", "1", "d1", "c.jpg", "f3"), ("S", "1", "d1", "a.jpg", "f1"), ("S", "1", "d1", "b.jpg", "f2"),
         ("S", "2", "d2", "d.jpg", "f4")],
        "rootfolder string, foldername string, folderid string, filename string, fileid string")
    rows = export.image_rows(prods, listing).orderBy("row_no", "image_order").collect()
    assert [(r.handle, r.title, r.image_src, r.image_position) for r in rows] == [
        ("oak", "Oak", "a.jpg", "1"), ("oak", "", "b.jpg", "2"), ("oak", "", "c.jpg", "3"),
        ("elm", "Elm", "d.jpg", "1"), ("ash", "Ash", "", ""),
    ]
    layout = export.import_layout(export.image_rows(prods, listing))
    assert len(layout.columns) == 3 + 29


def test_manifest_cut_is_by_length(spark):
    listing = spark.createDataFrame([("x", "1", "d", "a.jpg", "1"), ("x", "1", "d", "b.jpg", "2")],
                                    "rootfolder string, foldername string, folderid string, filename string, fileid string")
    row = images.image_manifest(listing).collect()[0]
    assert (row.folder, row.srcs) == ("x/1/", "a.jpg;b.jpg")


def test_collections_title_case(spark):
    prods = spark.createDataFrame([("still-life",), ("20th century",), ("small",), ("SMALL",), ("",)], "type string")
    names = {r.title: r.products for r in collections.collection_names(prods).collect()}
    assert names == {"Still-Life": 1, "20Th Century": 1, "Small": 2}
    listings = spark.createDataFrame([(1, "Small")], "id long, title string")
    assert {r.title for r in collections.missing_collections(prods, listings).collect()} == {"Still-Life", "20Th Century"}
    assert spark.range(1).select(title_case(F.lit("пейзаж-море"))).first()[0] == "Пейзаж-Море"


def test_transliteration(spark):
    got = spark.createDataFrame([("фото_1.jpg",), ("Щука.JPG",), ("a.jpg",), ("їжак",)], "n string") \
        .select(transliterate(F.col("n")).alias("l")).collect()
    assert [r.l for r in got] == ["foto_1.jpg", "Schuka.JPG", "a.jpg", "їzhak"]


def test_header_report_for_tab_without_header_row(spark):
    schema = "sheet string, row_no long, " + ", ".join(f"cell_{i:02d} string" for i in range(1, 12))
    df = spark.createDataFrame([("NoHeader", 2, "1", "A", None, None, None, None, None, None, None, None, None)], schema)
    report = headers.binding_report(df).collect()
    assert len(report) == 5 and all(r.position is None and r.matches == 0 for r in report)
    bound, quarantined = headers.bind_rows(df)
    assert bound.count() == 0
    assert quarantined.collect()[0].missing == "Lot Number,Lot Title,Lot Description,Reserve,Genres"


def test_strict_products_name_the_bad_row(spark):
    inv = _inv(spark, [("S", 2, "1", "A", "TITLE: a", "", "")])
    tag_rows = spark.createDataFrame([], "row_no long, genre string, tags string")
    assert products.product_frame(inv, tag_rows).count() == 0
    with pytest.raises(Exception, match="sheet S, row 2: the description lacks SIZE"):
        products.product_frame(inv, tag_rows, strict=True).collect()
