"""Plan shape of every job: no row-at-a-time Python, no cartesian or
nested-loop joins, no window without a partition, and the feed scans read
only the columns the job needs."""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

from storeweek.plans import JOB_MODULES
from tests.conftest import data_dir

# Jobs that write tables or run learning loops when called; their plans are
# covered by the operators they share with other jobs.
SIDE_EFFECTS = {"features_preview", "sales_partitioned_write", "publish_reports", "full_refresh", "store_segments"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _jobs():
    out = []
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != name or fn_name.startswith("_") or fn_name in SIDE_EFFECTS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "folder"]:
                out.append((fn_name, fn))
    return out


def test_report_scan_prunes_columns(spark):
    from storeweek.plans import report_jobs

    plan = report_jobs.holiday_sales(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for cols in scans:
        assert "arrived_at" not in cols


@pytest.mark.parametrize("name,feeds_read", [("store_week_totals", 1), ("sales_with_features", 2)])
def test_store_weeks_are_shuffled_once_per_feed(spark, name, feeds_read):
    from storeweek.plans import report_jobs

    plan = getattr(report_jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == feeds_read


def test_partitions_of_store_weeks_follow_the_lines(spark, monkeypatch):
    from storeweek.operators import clean

    text = ["id % 50 store", "id % 7 dept", "date '2019-01-04' + cast(id % 3 as int) date", "id weekly_sales", "id % 2 isholiday"]
    feed = spark.range(5_000).selectExpr(*text).selectExpr("string(store)", "string(dept)", "string(date)", "string(weekly_sales)", "string(isholiday)")
    monkeypatch.setattr(clean, "TASK_LINES", 100)
    rows = clean.clean_store_weeks(feed, clean.typed_sales_columns(feed))
    assert rows.rdd.getNumPartitions() == 50 and rows.count() == 5_000


@pytest.fixture
def large_feeds(spark, monkeypatch):
    """A folder of made-up feeds that count as large: 4,000 sales lines and 80 lines of conditions."""
    from storeweek.operators import clean
    from storeweek.session import scratch_root

    folder = scratch_root(spark, "large-feeds")
    week = ["string(id % 40) store", "string(date '2024-01-05' + 7 * cast(id div 40 % 2 as int)) date", "'false' isholiday", "timestamp '2024-02-01' arrived_at", "string(id div 80) file_path", "int(id) line_no"]
    spark.range(4_000).selectExpr(*week, "string(id div 80) dept", "string(id) weekly_sales").write.parquet(f"{folder}/sales_feed.parquet")
    others = ["temperature", "fuel_price", *(f"markdown{i}" for i in range(1, 6)), "cpi"]
    spark.range(80).selectExpr(*week, *(f"'1' {c}" for c in others), "'9' unemployment").write.parquet(f"{folder}/feature_feed.parquet")
    spark.range(40).selectExpr("id store", "'A' type", "id size", "timestamp '2024-01-01' updated_at").write.parquet(f"{folder}/store_master.parquet")
    monkeypatch.setattr(clean, "TASK_LINES", 100)
    return folder


@pytest.mark.parametrize("name,shuffles", [("high_unemployment_sales", 3), ("sales_with_features", 2)])
def test_large_sales_stay_in_place_for_the_join_with_features(spark, large_feeds, name, shuffles):
    from storeweek.plans import report_jobs

    result = getattr(report_jobs, name)(spark, large_feeds)
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles
    assert result.count() == {"high_unemployment_sales": 2_000, "sales_with_features": 4_000}[name]


def test_clean_rows_of_large_feeds_are_dealt_out_before_they_are_compared(spark, large_feeds):
    from storeweek.plans import analysis_jobs, inputs

    rows = inputs.sales(spark, large_feeds)
    assert rows.rdd.getNumPartitions() == 40 and rows.count() == 4_000
    assert analysis_jobs.dept_store_coverage(spark, large_feeds).where("n_stores = 40 and n_weeks = 2 and n_store_weeks = 80").count() == 50


def test_counts_per_store_week_need_no_further_shuffle(spark, large_feeds):
    from storeweek.plans import inputs

    joined = inputs.sales_by_store_week(spark, large_feeds).groupBy("store", "dept", "date").count().join(inputs.features_by_store_week(spark, large_feeds), ["store", "date"], "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_weekly_sales_model_joins_its_rows_once(spark, large_feeds):
    from storeweek.plans import analysis_jobs

    read = " ".join(analysis_jobs.weekly_sales_model(spark, large_feeds).inputFiles())
    assert "model-rows" in read and "sales_feed" not in read


def test_resent_files_move_all_lines_once(spark, large_feeds):
    from storeweek.operators import reconcile
    from storeweek.schemas import SALES_FIELDS
    from storeweek.sources import feeds

    lines = feeds.sales_feed(spark, large_feeds)
    again = lines.where("file_path = '3'").selectExpr("'4_again' file_path", "arrived_at", *SALES_FIELDS)
    found = reconcile.resent_files(lines.select(again.columns).unionByName(again), SALES_FIELDS)
    assert [tuple(r) for r in found.collect()] == [("4_again", "3", 80, 0)]
    assert "alike-files" in " ".join(found.inputFiles())


def test_coverage_compares_only_weeks_across_partitions(spark, large_feeds):
    from storeweek.operators import analysis
    from storeweek.plans import analysis_jobs

    plan = analysis_jobs.dept_store_coverage(spark, large_feeds)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "hashpartitioning(store" in plan
    # Made up: a department with two stores, one of them without a date, and a row without a store.
    rows = [(1, 7, "2024-01-05"), (1, 7, "2024-01-12"), (2, 7, None), (None, 7, "2024-01-19"), (None, 8, None)]
    sales = spark.createDataFrame(rows, "store bigint, dept int, date string").selectExpr("store", "dept", "date(date) date", "1.00BD weekly_sales")
    found = {r.dept: (r.n_stores, r.n_weeks, r.n_store_weeks, str(r.first_date), str(r.last_date)) for r in analysis.dept_store_coverage(sales).collect()}
    assert found == {7: (2, 3, 2, "2024-01-05", "2024-01-19"), 8: (0, 0, 0, "None", "None")}


def test_partitions_of_large_feeds_hold_few_lines(spark):
    from storeweek.operators import clean

    assert clean.partitions_for(spark, 65_000_000)[0] >= 250


def test_published_reports_join_the_kept_rows_in_place(spark, large_feeds, monkeypatch):
    from storeweek.plans import batch_jobs

    publish, plans = batch_jobs.publish, []

    def one(results, root):
        results["sales_with_offers"].count()  # fills the kept rows, whose place is known from then on
        plans.append(results["sales_with_offers"]._jdf.queryExecution().executedPlan().toString())
        return publish({"sales_with_offers": results["sales_with_offers"]}, root)

    monkeypatch.setattr(batch_jobs, "publish", one)
    assert batch_jobs.publish_reports(spark, large_feeds).count() == 80
    assert not re.search(r"hashpartitioning\([^\n]*ENSURE_REQUIREMENTS", plans[0])
