"""Landing listing and gathering, warehouse writes, and streaming jobs on
small landed lines built by the test (made-up rows, including odd ones)."""

from __future__ import annotations

import json
import os
import datetime as dt
import decimal
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from storeweek.operators import clean, deliveries
from storeweek.plans.warehouse_jobs import write_sales_by_year
from storeweek.sources import landing, warehouse
from tests.conftest import assert_same_bag, spark_rows

T0 = dt.datetime(2024, 1, 6, 8, 0, 0)

LINES = [
    # file_path, line_no, store, dept, date, weekly_sales, isholiday, arrived_at
    ("landing/sales/2024/a.csv", 2, "1", "7", "05/01/2024", "100.00", "False", T0),
    ("landing/sales/2024/a.csv", 3, "1", "8", "05/01/2024", "NA", "False", T0),
    ("landing/sales/2024/a.csv", 4, " 2", "7", "5/1/2024", "55.5", "TRUE", T0),
    ("landing/sales/2024/a.csv", 5, "x", "7", "05/01/2024", "1.00", "1", T0),
    ("landing/sales/2024/b.csv", 2, "1", "7", "12/01/2024", "1,000.00", "false", T0 + dt.timedelta(days=7)),
    ("landing/sales/2024/b.csv", 3, "2", "7", "12/01/2024", "80.00", None, T0 + dt.timedelta(days=7)),
    # re-sent copy of a.csv line 2 under another path, weeks later
    ("landing/sales/resent/a.csv", 2, "1", "7", "2024-01-05", "100", "0", T0 + dt.timedelta(days=40)),
    # a correction of store 2, dept 7, week 2024-01-12
    ("landing/sales/corrections/c.csv", 2, "2", "7", "12/01/2024", "90.00", "False", T0 + dt.timedelta(days=50)),
    # broken text spanning lines
    ("landing/sales/2024/b.csv", 4, "3", "7", '12/01/2024\n3,7,"x', "5.00", "False", T0 + dt.timedelta(days=7)),
]
SCHEMA = "file_path string, line_no int, store string, dept string, date string, weekly_sales string, isholiday string, arrived_at timestamp"


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_landing_gathers_only_csv_files(spark, lines):
    listing = spark.createDataFrame(
        [
            ("landing/sales/2024/a.csv", 10, T0, "e1"),
            ("landing/sales/2024/b.csv", 10, T0, "e2"),
            ("landing/sales/resent/a.csv", 10, T0, "e3"),
            ("landing/sales/corrections/c.csv", 10, T0, "e4"),
            ("landing/sales/2024/empty.csv", 10, T0, "e5"),
            ("landing/sales/2024/a.csv.tmp", 10, T0, "e6"),
            ("landing/sales/2024/a.CSV", 10, T0, "e7"),
            ("landing/sales/_SUCCESS", 0, T0, "e8"),
            ("landing/features/f.csv", 10, T0, "e9"),
        ],
        "path string, size_bytes bigint, modified_at timestamp, etag string",
    )
    gathered = landing.gather_landed_lines(listing, lines)
    assert gathered.count() == len(LINES)
    assert gathered.where(F.col("file_path") == "landing/sales/resent/a.csv").count() == 1
    manifest = {r["path"]: r["n_lines"] for r in landing.landing_manifest(listing, lines).collect()}
    assert manifest["landing/sales/2024/empty.csv"] == 0
    assert manifest["landing/sales/2024/a.csv"] == 4
    assert "landing/sales/2024/a.csv.tmp" not in manifest and "landing/sales/2024/a.CSV" not in manifest
    assert "landing/features/f.csv" in manifest


def test_warehouse_create_refuses_existing_table(spark):
    db = "retail_test_create"
    warehouse.ensure_database(spark, db)
    df = spark.createDataFrame([(1, "A")], "store bigint, type string")
    warehouse.create_table(df, db, "stores_copy")
    with pytest.raises(Exception):
        warehouse.create_table(df, db, "stores_copy")
    warehouse.create_table(df.union(df), db, "stores_copy", mode="overwrite")
    assert warehouse.read_table(spark, db, "stores_copy").count() == 2


def test_partitioned_sales_write_rerun_gives_same_rows(spark, lines):
    sales = clean.clean_sales(lines)
    first = spark_rows(write_sales_by_year(spark, sales, "retail_test_part"))
    second = spark_rows(write_sales_by_year(spark, sales, "retail_test_part"))
    assert_same_bag(first, second)
    assert len(first) == sales.count()
    # the broken multi-line date types to null and lands in the null-year partition
    assert {r[5] for r in first} == {2024, None}


def test_merge_latest_is_order_free_and_replay_safe(spark, lines):
    typed = clean.type_sales_lines(lines, keep=("file_path", "line_no", "arrived_at"))
    late = typed.where(F.col("arrived_at") > T0 + dt.timedelta(days=30))
    early = typed.where(F.col("arrived_at") <= T0 + dt.timedelta(days=30))
    a = deliveries.merge_latest(deliveries.latest_sales(late), early)
    b = deliveries.merge_latest(deliveries.merge_latest(deliveries.latest_sales(early), late), late)
    assert_same_bag(spark_rows(a), spark_rows(b))
    assert_same_bag(spark_rows(a), spark_rows(deliveries.latest_sales(typed)))


def test_merge_delivery_versions_and_replays(spark, lines):
    from storeweek.plans.delivery_jobs import merge_delivery

    root = tempfile.mkdtemp(prefix="storeweek-current-")
    early = lines.where(F.col("arrived_at") <= T0 + dt.timedelta(days=30))
    late = lines.where(F.col("arrived_at") > T0 + dt.timedelta(days=30))
    merge_delivery(spark, late, f"{root}/current")
    merge_delivery(spark, early, f"{root}/current")
    got = merge_delivery(spark, late, f"{root}/current")
    typed = clean.type_sales_lines(lines, keep=("file_path", "line_no", "arrived_at"))
    assert_same_bag(spark_rows(got), spark_rows(deliveries.current_view(deliveries.latest_sales(typed))))


def test_first_arrivals_compare_with_rows_that_stayed(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    row = (1, 7, dt.date(2024, 1, 5), decimal.Decimal("10.00"), 0)
    empty = (None, None, None, None, None)
    schema = "store bigint, dept int, date date, weekly_sales decimal(18,2), isholiday int, arrived_at timestamp"
    # The row of day 12 is within a week of day 6, but that one is a copy itself.
    new = [row + (day(n),) for n in (0, 0, 6, 12, 30, 45)] + [empty + (None,), empty + (None,)]
    kept = [row + (day(33),), (2,) + row[1:] + (day(0),)]
    got = deliveries.first_arrivals(spark.createDataFrame(new, schema), spark.createDataFrame(kept, schema), dt.timedelta(days=7))
    stayed = [r["arrived_at"] for r in got.where("store = 1").orderBy("arrived_at").collect()]
    assert stayed == [day(0), day(12), day(45)]
    assert got.where("store is null").count() == 1 and got.count() == 4


def test_first_arrivals_compare_only_rows_that_came_again(spark):
    schema = "store bigint, dept int, date date, weekly_sales decimal(18,2), isholiday int, arrived_at timestamp"
    once = spark.createDataFrame([(1, 7, dt.date(2024, 1, 5), decimal.Decimal("10.00"), 0, T0)], schema)
    got = deliveries.first_arrivals(once, once.limit(0), dt.timedelta(days=7))
    assert [row.arrived_at for row in got.collect()] == [T0]
    # The comparison is the last resort of a condition, not the way of every row.
    assert "ELSE aggregate(" in got._jdf.queryExecution().optimizedPlan().toString()


def test_landing_files_ingest_and_manifest(spark):
    import os

    from storeweek.sources.landing import file_manifest, ingest_landing_files

    root = tempfile.mkdtemp(prefix="storeweek-tree-")
    files = {
        "2024/w1/a.csv": "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,7,05/01/2024,10.00,False\n2,7,05/01/2024,5.00,False\n",
        "resent/w1/a.csv": "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,7,05/01/2024,10.00,False\n",
        "2024/w2/empty.csv": "Store,Dept,Date,Weekly_Sales,IsHoliday\n",
        "2024/w2/b.csv.tmp": "Store,Dept\n1,",
        "manifest.json": "{}",
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)) or root, exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(text)
    gathered = ingest_landing_files(spark, f"{root}", f"{tempfile.mkdtemp(prefix='storeweek-gathered-')}/lines")
    assert gathered.count() == 3
    assert gathered.select("file_path").distinct().count() == 2
    manifest = {os.path.relpath(r["path"].replace("file:", ""), root): r["n_lines"] for r in file_manifest(spark, root).collect()}
    assert manifest == {"2024/w1/a.csv": 2, "resent/w1/a.csv": 1, "2024/w2/empty.csv": 0}
