"""Analytics jobs checked against brute-force answers, sketch error bounds and held-out accuracy."""

import itertools
import math
import re

from pyspark.sql import functions as F

from easel.operators import analytics, images, products, tree
from easel.plans import jobs
from easel.sources.tables import read_table


def _words(title):
    return {w for w in re.findall(r"[^\W_]+", (title or "").lower())}


def test_similar_titles_equal_brute_force(spark, sf001):
    frame = products.product_frame(read_table(spark, sf001, "lot_rows"), read_table(spark, sf001, "tag_rows"),
                                   keep=("slug",))
    rows = frame.select("sheet", "handle", "slug", "title").collect()
    expected = set()
    by_sheet = {}
    for r in rows:
        by_sheet.setdefault(r.sheet, []).append(r)
    for sheet, members in by_sheet.items():
        for a, b in itertools.combinations(members, 2):
            wa, wb = _words(a.title), _words(b.title)
            if a.slug == b.slug or not wa or not wb:
                continue
            if 10 * len(wa & wb) >= 7 * len(wa | wb):
                expected.add((sheet, min(a.handle, b.handle), max(a.handle, b.handle)))
    got = analytics.similar_lot_titles(frame).collect()
    assert {(r.sheet, r.handle_a, r.handle_b) for r in got} == expected
    assert len(got) == len(expected)


def test_similar_titles_small_rows(spark):
    prods = spark.createDataFrame(
        [("S", "a", "white-meadow-varenka", "White Meadow, Varenka"),
         ("S", "b", "meadow-white-varenka", "Meadow White Varenka"),
         ("S", "c", "white-meadow-varenka", "WHITE MEADOW VARENKA"),
         ("S", "d", "old-sky", "Old Sky"),
         ("T", "e", "meadow-white-varenka", "Meadow white varenka"),
         ("S", "f", "", "!!!")],
        "sheet string, handle string, slug string, title string")
    got = {(r.sheet, r.handle_a, r.handle_b, r.jaccard) for r in analytics.similar_lot_titles(prods).collect()}
    assert got == {("S", "a", "b", 1.0), ("S", "b", "c", 1.0)}


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return [g for g in groups.values() if len(g) >= 2]


def test_double_listed_equals_union_find(spark, sf001):
    result = jobs.double_listed_paintings(spark, sf001).collect()
    frame = products.product_frame(read_table(spark, sf001, "lot_rows"), read_table(spark, sf001, "tag_rows"))
    matches = images.product_images(frame, tree.image_listing(read_table(spark, sf001, "folder_nodes")))
    hashes = images.content_hashes(read_table(spark, sf001, "file_contents"), materialize=False)
    edges = matches.where("fileid is not null").join(hashes, "fileid").select("sheet", "handle", "sha256").collect()
    by_hash = {}
    for e in edges:
        by_hash.setdefault(e.sha256, []).append((e.sheet, e.handle))
    pairs = [(m[0], other) for m in by_hash.values() for other in m]
    expected = {}
    for g in _components(pairs):
        leader = min(g)
        for member in g:
            expected[member] = (leader, len(g))
    got = {(r.sheet, r.handle): ((r.group_sheet, r.group_handle), r.size) for r in result}
    assert got == expected


def test_components_on_a_chain(spark):
    edges = spark.createDataFrame([(f"p{i}", f"h{i}") for i in range(6)] + [(f"p{i + 1}", f"h{i}") for i in range(5)],
                                  "node string, item string")
    labels = {r.node: r.label for r in analytics.min_label_components(edges, "node", "item").collect()}
    assert set(labels.values()) == {"p0"}


def test_approx_counts_within_five_percent(spark, sf001):
    approx = {r.sheet: r for r in jobs.approx_distinct_counts(spark, sf001).collect()}
    frame = products.product_frame(read_table(spark, sf001, "lot_rows"), read_table(spark, sf001, "tag_rows"),
                                   keep=("slug",))
    matches = images.product_images(frame, tree.image_listing(read_table(spark, sf001, "folder_nodes")))
    exact = {r.sheet: r for r in frame.groupBy("sheet").agg(
        F.count_distinct("slug").alias("t"), F.count_distinct("type").alias("g")).collect()}
    photos = {r.sheet: r.p for r in matches.groupBy("sheet").agg(F.count_distinct("fileid").alias("p")).collect()}
    assert set(approx) == set(exact)
    for s, e in exact.items():
        for est, tgt in ((approx[s].titles, e.t), (approx[s].genres, e.g), (approx[s].photos, photos.get(s, 0))):
            assert est >= 0 and abs(est - tgt) <= 0.05 * tgt


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.rootfolder: r for r in jobs.photo_size_quantiles(spark, sf001).collect()}
    nodes = read_table(spark, sf001, "folder_nodes").dropDuplicates(["id"])
    listing = tree.image_listing(nodes)
    sizes = {}
    for r in listing.join(nodes.select(F.col("id").alias("fileid"), "size_bytes"), "fileid").collect():
        sizes.setdefault(r.rootfolder, [])
        if r.size_bytes is not None:
            sizes[r.rootfolder].append(r.size_bytes)
    assert set(got) == set(sizes)
    for root, vals in sizes.items():
        vals.sort()
        n = len(vals)
        assert got[root].files == n
        for q, est in ((0.5, got[root].p50), (0.9, got[root].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_genre_suggestion_held_out(spark):
    # made-up lots: each genre has its own vocabulary, plus shared noise words
    vocab = {"seascape": ["wave", "ship", "harbor"], "portrait": ["lady", "man", "face"], "landscape": ["hill", "field", "tree"]}
    rows, held = [], []
    for i in range(240):
        genre = list(vocab)[i % 3]
        words = vocab[genre]
        title = f"{words[i % 3]} {words[(i + 1) % 3]} varenka"
        if i % 5 == 0:
            held.append((f"h{i}", genre))
            rows.append(("S", f"h{i}", title, "", "mystery"))
        else:
            rows.append(("S", f"h{i}", title, "", genre))
    rows.append(("S", "x1", "some title", "", "Seascape "))
    prods = spark.createDataFrame(rows, "sheet string, handle string, title string, body string, type string")
    genres = spark.createDataFrame([(g,) for g in vocab], "genre string")
    got = {r.handle: r for r in analytics.genre_suggestion(prods, genres).collect()}
    correct = sum(1 for h, g in held if got[h].suggested_genre == g)
    assert correct / len(held) >= 0.9
    assert got["x1"].suggested_genre == "seascape" and got["x1"].rule == "normalized"
