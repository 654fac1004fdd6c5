"""Versions of figures, the store-week mart, load checks and weekly refreshes, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from storeweek.operators import clean, deliveries, history, mart, reconcile
from storeweek.plans import delivery_jobs, inputs
from storeweek.plans.warehouse_jobs import run_database
from storeweek.schemas import FEATURE_FIELDS, SALES_FIELDS
from storeweek.sources import feeds, warehouse
from tests.conftest import assert_same_bag, spark_rows

LINES = "file_path string, line_no int, arrived_at timestamp, store bigint, dept int, date date, weekly_sales decimal(18,2), isholiday int"
WEEK = dt.date(2024, 5, 3)


def day(n):
    return dt.datetime(2024, 5, n, 12)


def line(arrived, amount, path="f", number=2, store=1, dept=1, date=WEEK, flag=0):
    return path, number, arrived, store, dept, date, None if amount is None else Decimal(amount), flag


def test_history_keeps_every_version(spark):
    rows = [
        line(day(1), 10),
        line(day(2), 10, "again"),
        line(day(3), 12),
        line(day(3), 11, "a"),  # same time, smaller path: doesn't count
        line(day(4), 10),  # the first amount returns
        line(day(5), 10, flag=1),
        line(day(6), None),
        line(day(1), 5, store=2),
        line(day(1), 7, number=3, store=2),
    ]
    random.Random(1).shuffle(rows)
    found = sorted(map(tuple, history.sales_history(spark.createDataFrame(rows, LINES).repartition(3)).select("store", "version", "weekly_sales", "isholiday", "valid_from", "valid_to").collect()))
    assert found == [
        (1, 1, 10, 0, day(1), day(3)),
        (1, 2, 12, 0, day(3), day(4)),
        (1, 3, 10, 0, day(4), day(5)),
        (1, 4, 10, 1, day(5), None),
        (2, 1, 7, 0, day(1), None),
    ]


def test_sales_as_of_a_day_are_what_was_current_then(spark, small_dir):
    lines = inputs.typed_sales_lines(spark, small_dir)
    versions = history.sales_history(lines).persist()
    for moment in (dt.datetime(2021, 3, 1), dt.datetime(2024, 1, 1), dt.datetime(2030, 1, 1)):
        then = deliveries.latest_sales(lines.where(lines.arrived_at <= moment)).select(*SALES_FIELDS)
        assert_same_bag(spark_rows(history.sales_as_of(versions, moment).select(*SALES_FIELDS)), spark_rows(then))
    versions.unpersist()


def test_a_conversion_changes_no_earlier_year(spark):
    weeks = spark.createDataFrame([(1, dt.date(y, 6, 7), Decimal(y)) for y in (2020, 2021, 2022)] + [(9, WEEK, Decimal(1))], "store bigint, date date, total_sales decimal(28,2)")
    rows = [(1, " a", dt.datetime(2020, 12, 1)), (1, "", dt.datetime(2021, 1, 1)), (2, "B", dt.datetime(2019, 1, 1))]
    later = [(1, "C", dt.datetime(2022, 6, 7)), (1, "B", dt.datetime(2022, 6, 7))]  # midnight of the week itself counts
    table = lambda r: spark.createDataFrame(r, "store bigint, type string, updated_at timestamp")
    types = lambda r: {(x.year, x.type): x.total_sales for x in history.sales_by_format_at_the_time(weeks, table(r)).collect()}
    assert types(rows) == {(2020, "A"): 2020, (2021, "A"): 2021, (2022, "A"): 2022, (2024, None): 1}
    assert types(rows + later) == {(2020, "A"): 2020, (2021, "A"): 2021, (2022, "C"): 2022, (2024, None): 1}


def mart_rows(rng, stores=6, weeks=30):
    for store in range(stores):
        for week in range(weeks):
            m = [rng.choice([None, 0, rng.randint(-50, 900) / 4]) for _ in range(4)]
            total = 1000 * store + 300 * (week % 7 == 0) + 2 * (m[0] or 0) - (m[1] or 0) + rng.randint(-40, 40)
            # The fifth markdown is a constant of the store.
            yield store, dt.date(2024, 1, 5) + dt.timedelta(7 * week), total, int(week % 7 == 0), *m, float(store), day(1)
    yield 1, WEEK, None, 0, 1.0, 1.0, 1.0, 1.0, 1.0, day(1)
    yield 1, WEEK, 5.0, 0, 1.0, 1.0, 1.0, 1.0, 1.0, None


def test_markdown_effects_equal_a_dense_solution(spark):
    rows = list(mart_rows(random.Random(2)))
    money = lambda x: None if x is None else Decimal(str(x))
    schema = "store bigint, date date, total_sales decimal(28,2), isholiday int, " + ", ".join(f"markdown{k} decimal(18,2)" for k in range(1, 6)) + ", features_at timestamp"
    frame = lambda factor: spark.createDataFrame([(s, d, money(t and t * factor), h, *map(money, m[:-1]), m[-1]) for s, d, t, h, *m in rows], schema)
    used = [r for r in rows if r[2] is not None and r[-1] is not None]
    x = np.array([[*(r[0] == s for s in range(6)), r[3], *(v or 0 for v in r[4:8])] for r in used], float)
    expected = np.linalg.lstsq(x, np.array([r[2] for r in used], float), rcond=None)[0][7:]
    found = mart.markdown_effects(frame(1)).orderBy("markdown").collect()
    assert [r.effect for r in found[:4]] == pytest.approx(list(expected)) and found[4].effect is None
    assert [r.n_weeks for r in found] == [sum(bool(r[3 + k]) for r in used) for k in range(1, 6)]
    assert [float(r.total_markdown) for r in found] == pytest.approx([sum(r[3 + k] or 0 for r in used) for k in range(1, 6)])
    assert [r.effect for r in mart.markdown_effects(frame(2)).orderBy("markdown").collect()[:4]] == pytest.approx(list(2 * expected))
    none = mart.markdown_effects(frame(1).where("false")).collect()
    assert [(r.n_weeks, r.total_markdown, r.effect) for r in none] == [(0, 0, None)] * 5


def test_files_with_the_same_lines_are_found_whatever_their_order(spark):
    def file(path, arrived, amounts):
        return [(path, i + 2, "1", "1", "03/05/2024", a, None if i % 2 else "", day(arrived)) for i, a in enumerate(amounts)]

    rows = file("b", 1, ["1", "2", "3"]) + file("a", 2, ["3", "2", "1", "2"]) + file("c", 1, ["1", "2"]) + file("d", 3, ["1", "2", "3 "])
    schema = "file_path string, line_no int, store string, dept string, date string, weekly_sales string, isholiday string, arrived_at timestamp"
    lines = spark.createDataFrame(rows, schema).repartition(3)
    found = reconcile.resent_files(lines, SALES_FIELDS)
    assert [tuple(r) for r in found.collect()] == [("a", "b", 4, 1)]


@pytest.mark.parametrize("feed", ["sales", "features"])
def test_leaving_out_resent_files_changes_no_clean_row(spark, small_dir, feed):
    if feed == "sales":
        lines, fields, cleaned = feeds.sales_feed(spark, small_dir), SALES_FIELDS, clean.clean_sales
    else:
        lines, fields, cleaned = feeds.feature_feed(spark, small_dir), FEATURE_FIELDS, clean.clean_features
    copy = lines.where(lines.file_path == lines.agg({"file_path": "max"}).first()[0])
    lines = lines.unionByName(copy.selectExpr("* except (file_path)", "'resent under another name' as file_path"))
    files = reconcile.resent_files(lines, fields).persist()
    rest = reconcile.without_files(lines, files)
    assert files.count() >= 1 and rest.count() < lines.count()
    assert_same_bag(spark_rows(cleaned(rest)), spark_rows(cleaned(lines)))
    files.unpersist()


def test_lost_and_doubled_rows_show_in_the_reconciliation(spark):
    lines = spark.createDataFrame([line(day(1), 10), line(day(2), 10), line(day(1), 4, dept=2), line(day(1), None, dept=3), line(day(1), 3, date=None)], LINES)
    stored = clean.clean_sales(lines)
    balance = lambda table: {r.date: tuple(r)[2:] for r in reconcile.reconcile_load("sales", lines, table).collect()}
    sound = balance(stored)
    assert sound == {WEEK: (4, 1, 3, 24, 14), None: (1, 0, 1, 3, 3)}
    assert all(n == copies + rows for n, copies, rows, *_ in sound.values())
    assert balance(stored.where("dept != 2"))[WEEK] == (4, 1, 2, 24, 10)
    assert balance(stored.unionByName(stored.where("dept = 2")))[WEEK] == (4, 1, 4, 24, 18)
    extra = stored.unionByName(stored.where("dept = 2").withColumn("date", stored.date + 7))
    assert balance(extra)[WEEK + dt.timedelta(7)] == (0, 0, 1, 0, 4)


def test_only_changed_weeks_are_written(spark):
    database, table = run_database(spark, "weeks"), "current_sales"
    load = lambda rows: sorted(tuple(r) for r in delivery_jobs.load_changed_weeks(spark, spark.createDataFrame(rows, LINES), database, table).collect())
    stored = lambda: warehouse.read_table(spark, database, table)

    def files():
        found = defaultdict(set)
        for r in stored().select("date", "_metadata.file_path").distinct().collect():
            found[r.date].add(r.file_path)
        return found

    other = WEEK + dt.timedelta(7)
    first = [line(day(1), 10), line(day(1), 20, dept=2), line(day(1), 5, date=other)]
    assert load(first) == [(WEEK, 2, 0, 0, 30), (other, 1, 0, 0, 5)]
    before = files()
    assert load(first) == [] and files() == before
    second = [line(day(2), 11), line(day(2), 5, "copy", date=other), line(day(2), 1, dept=3)]
    assert load(second) == [(WEEK, 1, 1, 30, 32)]
    after = files()
    assert after[other] == before[other] and not after[WEEK] & before[WEEK]
    assert sorted((r.dept, r.weekly_sales) for r in stored().where(stored().date == WEEK).collect()) == [(1, 11), (2, 20), (3, 1)]
    # A job that fails while it writes leaves the table as it was.
    broken = stored().selectExpr("* except (weekly_sales)", "if(dept = 3, raise_error('lost'), weekly_sales) as weekly_sales")
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_partitions(broken, database, table, "date")
    assert files() == after and stored().count() == 4


def write_feed_file(spark, folder, fields, rows):
    """One CSV file with the feed's own header."""
    spark.createDataFrame(rows, ", ".join(f"`{f}` string" for f in fields)).coalesce(1).write.mode("append").option("header", True).csv(folder)
