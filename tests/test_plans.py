"""Plan shape: built-in expressions only, no Cartesian products, filters reach the scan."""

import pytest

from easel.operators import headers
from easel.plans import jobs
from easel.sources.tables import read_table

PLAIN_JOBS = [
    "product_frame", "sync_plan", "image_listing", "catalog_upsert", "multi_sheet_sync", "image_replace",
    "product_images", "stock_by_genre", "similar_lot_titles", "image_manifest", "duplicate_photos",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_udfs_or_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.catalog_diff(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text or "PartitionFilters" in text
    tags = jobs.tag_lookup(spark, sf001)
    assert "ReadSchema: struct<row_no:bigint,genre:string,tags:string>" in tags._jdf.queryExecution().executedPlan().toString()


def test_windows_are_partitioned(spark, sf001):
    for name in ("product_frame", "image_replace", "export_preview"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "SinglePartition" not in plan, name


def test_inventory_is_not_shuffled_by_sheet(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bound, _ = headers.bind_rows(read_table(spark, sf001, "sheet_cells"))
        for df in (jobs.rejected_lots(spark, sf001), bound):
            assert "hashpartitioning(sheet" not in _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
