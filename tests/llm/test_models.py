"""Archive round trip, and models on made-up texts they have not seen."""

import hashlib
import random

import pytest

from easel.llm.quality import quality_selection, select_documents
from easel.llm.toxicity import toxicity_scores, train
from easel.llm.web_archive import archived_pages, read_archive, write_archive


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "u", "é" * 70_000), (2, None, None), (3, "u\r\nx", "WARC/1.1\r\n\r\n" * 20), (4, "u", "é" * 70_000), (5, "u", "s"), (6, "u", "s")]
    df = spark.createDataFrame([(*p, 7) for p in pages], "page_id long, url string, html string, total long")
    write_archive(df, str(tmp_path / "a"), segment_bytes=10_001)
    got = {r.record_id: r for r in read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(pages)
    for key, _, html in pages:
        record = got[f"<urn:page:{key}>"]
        if key == 4:
            assert record.record_type == "revisit" and record.refers_to == "<urn:page:1>" and record.payload is None
        else:
            assert record.record_type == "response" and bytes(record.payload) == (html or "").encode()


def test_repeated_and_very_long_pages(spark, tmp_path):
    pages = [(1, "u", "é" * 70_000), (1, "u", "é" * 70_000), (2, "u", "short"), (2, "u", "short"), (3, "u", "0123456789" * 2_000_000)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = sorted((r.record_id, r.payload) for r in read_archive(spark, str(tmp_path / "a")).collect())
    assert [key for key, _ in got] == ["<urn:page:1>", "<urn:page:2>", "<urn:page:2>", "<urn:page:3>"]
    assert [bytes(p) for _, p in got] == [pages[0][2].encode(), b"short", b"short", pages[4][2].encode()]


def test_archived_pages_equal_a_scan(spark, tmp_path):
    html = ["x" * 100, "x" * 99, None, "", "é" * 50, "x" * 100, "x" * 99, "é" * 50, "y" * 70_000, "y" * 70_000]
    pages = [(20 - k, "u", h) for k, h in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    want = set()
    for key, _, h in pages:
        data = (h or "").encode()
        first = min(k for k, _, other in pages if (other or "").encode() == data) if len(data) >= 100 else key
        want.add((key, len(data), hashlib.sha256(data).hexdigest(), "response" if first == key else "revisit", None if first == key else first))
    assert {tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()} == want


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    folder = str(tmp_path_factory.mktemp("tables"))
    docs, labels = [], []
    for k in range(400):
        words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 6))) for _ in range(60)]
        good, toxic = k % 5 > 0, k % 4 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grumpf", "zorkle"])  # stand-ins for insults
        docs.append((k, " ".join(words) if good else "### ".join(words)))
        labels.append((k, int(good), int(toxic)))
    docs += [(900, None), (901, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_quality(spark, tables):
    kept = {r.doc_id for r in quality_selection(spark, tables).where("kept").collect()}
    assert kept - {900, 901} == {k for k in range(400) if k % 5 > 0}
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.selectExpr("*", "'own' draw", "'own' log_weight", "doc_id score")
    rows = select_documents(docs, labels).collect()
    assert {r.doc_id for r in rows} == kept and {(r.draw, r.log_weight, r.doc_id - r.score) for r in rows} == {("own", "own", 0)}
    assert select_documents(docs, labels.limit(0)).count() == docs.count()


def test_toxicity_on_held_out_texts(spark, tables):
    rows = toxicity_scores(spark, tables).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    right = sum(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert len(rows) == 402 and right >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in rows) and not any(r.predicted for r in rows if r.doc_id >= 900)


def test_training_needs_both_labels():
    import numpy as np

    net = train(["some words", "more words"], np.array([0, 0]))
    assert net.p["level"].shape == (1,)
