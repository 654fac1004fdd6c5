"""The whole flow, and the parsers against a plain-Python statement of the
same rules on generated dirty text."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeweek.functions import normalize_flag, parse_amount, parse_date, parse_int, parse_measure
from storeweek.operators import quality
from storeweek.plans import batch_jobs, inputs, quality_jobs
from storeweek.sources import feeds
from tests.conftest import assert_same_bag, data_dir, spark_rows


def test_full_refresh_publishes_every_report(spark):
    folder = data_dir("sf0.001")
    published = {r["report"]: r["n"] for r in batch_jobs.full_refresh(spark, folder).groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    s, f, t = inputs.sales(spark, folder), inputs.features(spark, folder), inputs.stores(spark, folder)
    direct = {**batch_jobs.weekly_report(s, f, t), **batch_jobs.business_questions(s, f, t)}
    for name, df in direct.items():
        assert published.get(name, 0) == df.count(), name
    assert published["data_quality_report"] == 20


# Plain-Python statement of the typing rules.
def py_int(text, bits=64):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    try:
        if m:
            return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None
    return None


def py_amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{0,2})?", t):
        return None
    v = decimal.Decimal(t.rstrip(".") if t.endswith(".") else t).quantize(decimal.Decimal("0.01"))
    return v if abs(v) < decimal.Decimal(10) ** 16 else None


def py_measure(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]*)?", t) else None


def py_flag(text):
    return 1 if text is not None and text.strip(" ").lower() in ("true", "1") else 0


pieces = st.sampled_from(
    ["", " ", "0", "1", "7", "12", "31", "29", "02", "13", "2020", "2021", "1900", "/", "-", ".", ",", "NA", "NaN",
     "True", "TRUE", "false", "x", "00", "100", "5"]
)
dirty = st.one_of(st.none(), st.lists(pieces, max_size=7).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(dirty, min_size=1, max_size=40))
def test_parsers_match_plain_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t",
        parse_int(F.col("t")).alias("i"),
        parse_date(F.col("t")).alias("d"),
        parse_amount(F.col("t")).alias("a"),
        parse_measure(F.col("t")).alias("m"),
        normalize_flag(F.col("t")).alias("f"),
    ).collect()
    for r in got:
        t = r["t"]
        assert r["i"] == py_int(t), t
        assert r["d"] == py_date(t), t
        assert r["a"] == py_amount(t), t
        assert r["m"] == py_measure(t), t
        assert r["f"] == py_flag(t), t


def test_time_rules_do_not_depend_on_session_time_zone(spark):
    from storeweek.plans import quality_jobs
    from tests.conftest import assert_same_bag, spark_rows

    folder = data_dir("sf0.01")
    utc = {n: spark_rows(getattr(quality_jobs, n)(spark, folder)) for n in ("late_arrivals", "file_load_audit")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n, rows in utc.items():
            elsewhere = spark_rows(getattr(quality_jobs, n)(spark, folder))
            if n == "file_load_audit":
                # timestamps come back as local wall-clock values; compare the other columns
                rows = [r[:1] + r[2:] for r in rows]
                elsewhere = [r[:1] + r[2:] for r in elsewhere]
            assert_same_bag(elsewhere, rows, n)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clean_tables_as_sql_views(spark):
    names = inputs.register_views(spark, data_dir("sf0.001"), prefix="t_")
    assert names == ["t_sales_data", "t_features_data", "t_store_data"]
    n = spark.sql(
        "SELECT COUNT(*) FROM t_sales_data s JOIN t_store_data t ON s.store = t.store WHERE t.type = 'B'"
    ).first()[0]
    assert n >= 0
    assert spark.sql("SELECT COUNT(*) FROM t_sales_data").first()[0] == inputs.sales(spark, data_dir("sf0.001")).count()


def test_report_batch_and_published_reports_hold_every_result(spark):
    folder = data_dir("sf0.001")
    s, f, t = inputs.sales(spark, folder), inputs.features(spark, folder), inputs.stores(spark, folder)
    weekly = {name: df.count() for name, df in batch_jobs.weekly_report(s, f, t).items()}
    questions = {name: df.count() for name, df in batch_jobs.business_questions(s, f, t).items()}

    def counts(df):
        return {r["report"]: r["n"] for r in df.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}

    spark.catalog.clearCache()
    batch = counts(batch_jobs.retail_report_batch(spark, folder))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()  # the batch releases its inputs
    assert {k: batch.get(k, 0) for k in weekly} == weekly
    assert set(batch) <= set(weekly)
    published = counts(batch_jobs.publish_reports(spark, folder))
    expected = {**weekly, **questions}
    assert {k: published.get(k, 0) for k in expected} == expected
    spark.catalog.clearCache()


def test_bad_lines_are_stored_in_quarantine(spark):
    folder = data_dir("sf0.001")
    first, second = quality_jobs.validate_sales_rows(spark, folder), quality_jobs.validate_sales_rows(spark, folder)
    assert first.inputFiles() and not set(first.inputFiles()) & set(second.inputFiles())
    stored = spark_rows(spark.read.parquet(*first.inputFiles()))
    assert stored
    assert_same_bag(stored, spark_rows(quality.validate_sales_rows(feeds.sales_feed(spark, folder))))
    assert_same_bag(stored, spark_rows(second))


def test_day_first_dates_are_read_without_a_date_format(spark):
    dates = {"5/1/2024": dt.date(2024, 1, 5), " 29/02/2024 ": dt.date(2024, 2, 29), "31/02/2024": None, "1/13/2024": None, "0/1/2024": None, "2024-1-5": None}
    read = spark.createDataFrame([(text,) for text in dates], "t string").select("t", parse_date(F.col("t")).alias("d"))
    assert dict(read.collect()) == dates
    assert "d/M/yyyy" not in read._jdf.queryExecution().optimizedPlan().toString()
