import re

import pytest
from pyspark.sql import functions as F

from easel.llm.mixing import mix_plan, mixed_documents, source_targets


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, cap=2.0):
    """Hand out the mix by weight, cap, and hand out the excess again until nothing is over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > cap * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = cap * sizes[s]
            left -= out[s]
        open_ -= full


def test_targets_equal_repeated_redistribution(spark):
    sizes = {"b": 1000, "a": 10, "Z": 300, "é": 70, None: 500, "c": 4000}
    df = spark.createDataFrame([(s, n // 2) for s, n in sizes.items()] * 2, "source string, size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(brute_targets(sizes))


def test_plan_and_mix(spark):
    rows = [(k, " ".join(["w"] * (k % 37)), ["a", "b", None][k % 3], "x") for k in range(300)]
    rows += [(1000, None, "a", None), (1001, "", "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    plan = mix_plan(docs)
    assert sorted(plan.collect()) == sorted(mix_plan(docs.repartition(5)).collect())
    assert plan.count() == len(rows)
    assert plan.where("taken > 2 * size or taken < 0").isEmpty()
    for r in plan.groupBy("source_size", "target").agg(F.sum("taken").alias("n")).collect():
        assert abs(r.n - r.target) <= 1
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    taken = {r.doc_id: r.taken for r in plan.collect() if r.taken}
    found = {}
    for r in mix.collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len(re.findall(r"\S+", r.text))
    assert found == taken


def test_no_rows_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mix_plan(spark.createDataFrame([], schema)).count() == 0
    rows = mix_plan(spark.createDataFrame([(1, None, None), (1, "", "a")], schema)).collect()
    assert [r.taken for r in rows] == [0, 0]
    assert mixed_documents(spark.createDataFrame([(1, "", "a")], schema)).count() == 0
