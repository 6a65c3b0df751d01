"""Skew-safe numbering equals plain ranking, for any bucket width and any data."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from easel.operators.sequence import broadcast_if_small, number_within, order_key

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "Ж", ""]), st.integers(min_value=-50, max_value=10_000)),
    min_size=0, max_size=60, unique_by=lambda r: r[1],
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 16, 1 << 16]))
def test_number_within_equals_rank(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, o long")
    got = {(r.k, r.o): r.n for r in number_within(df, ["k"], "o", "n", bucket_width=width).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        for i, o in enumerate(sorted(o for k, o in rows if k == key)):
            expected[(key, o)] = i + 1
    assert got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "IMG_1.jpg"]), st.text(min_size=1, max_size=4)),
                     min_size=1, max_size=40, unique=True))
def test_order_key_is_global_position(spark, rows):
    df = spark.createDataFrame(rows, "name string, id string").repartition(5)
    got = {(r.name, r.id): r.pos for r in order_key(df, ["name", "id"], "pos").collect()}
    ordered = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1].encode("utf-8")))
    assert got == {r: i for i, r in enumerate(ordered)}


def test_broadcast_only_below_bound(spark):
    small = spark.range(5)
    assert "broadcast" in str(broadcast_if_small(small, 1000)._jdf.queryExecution().logical()).lower()
    assert broadcast_if_small(small, 3) is small


def test_rank_within_hot_and_cool_groups(spark):
    from easel.operators.sequence import rank_within
    rows = [("hot", f"n{i % 7}", i) for i in range(40)] + [("cool", "a", 1), ("cool", "b", 0)]
    df = spark.createDataFrame(rows, "k string, name string, id long")
    got = {(r.k, r.id): r.pos for r in rank_within(df, ["k"], ["name", "id"], "pos", hot_rows=5).collect()}
    hot_sorted = sorted((name, i) for k, name, i in rows if k == "hot")
    assert {("hot", i): p + 1 for p, (_, i) in enumerate(hot_sorted)}.items() <= got.items()
    assert got[("cool", 1)] == 1 and got[("cool", 0)] == 2
