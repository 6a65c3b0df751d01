"""The stages of the corpus pipeline, one after the other, on made-up documents."""

import random

import pytest

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def tables(spark, tmp_path):
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choices("aeinrst", k=rng.randint(3, 7))) for _ in range(n)]

    texts = {k: words(80) for k in range(300)}
    texts[201] = [*texts[200][:-1], "changed"]
    texts[203] = [*texts[203], *texts[202][:40]]
    rows = [(k, ("### " if k % 5 == 4 else " ").join(t), "en", "ab"[k % 2], 0) for k, t in texts.items()]
    rows += [(900, None, None, None, None), (901, "", "en", None, 0), (902, "", "en", "a", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(k, int(k % 5 != 4)) for k in texts if k < 200], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return tmp_path


def test_each_stage_works_on_what_the_one_before_kept(spark, tables):
    docs = spark.read.parquet(str(tables / "documents.parquet"))
    text = {r.doc_id: r.text for r in docs.collect()}
    after = {}
    for name, stage in STAGES:
        stage(spark, docs, str(tables)).write.parquet(str(tables / name))
        docs = spark.read.parquet(str(tables / name))
        after[name] = docs.collect()
        if name != "pack sequences":
            assert docs.schema.simpleString() == spark.createDataFrame([], COLUMNS).schema.simpleString()
    good = {k for k in range(300) if k % 5 != 4}
    assert {r.doc_id for r in after["select quality"]} - {900, 901, 902} == good
    assert {r.doc_id for r in after["drop near copies"]} - {900, 901, 902} == good - {201}
    left = {r.doc_id: r.text for r in after["drop repeated text"]}
    passage = " ".join(text[202].split()[:40])
    assert left[202] == text[202] and passage in text[203] and passage not in left[203]
    assert left[203].split()[:79] == text[203].split()[:79]
    assert all(left[k] == text[k] for k in good - {201, 203})
    mixed = after["mix sources"]
    assert {r.doc_id for r in mixed} <= good and all(r.n_chars == len(r.text) > 0 for r in mixed)
    filled = {}
    for piece in after["pack sequences"]:
        filled[piece.sequence_id] = filled.get(piece.sequence_id, 0) + piece.length
    assert {p.doc_id for p in after["pack sequences"]} == {r.doc_id for r in mixed} and max(filled.values()) <= 1024


def test_no_documents(spark, tables):
    empty = tables / "none"
    spark.createDataFrame([], COLUMNS).write.parquet(str(empty / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(empty / "labels.parquet"))
    assert run(spark, str(empty)).count() == 0
