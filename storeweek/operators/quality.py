"""Data quality: line validation with quarantine reasons, warehouse checks,
delivery audits and consistency between the feeds.

Counting checks run as conditional aggregates in one pass per table.
Existence checks compare key sets that are first reduced to distinct keys
(flags from left joins in the quality report, anti-joins in the listings),
so each join sees as few rows as it can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeweek.functions import (
    is_missing_text,
    parse_amount,
    parse_date,
    parse_int,
    parse_measure,
    total_markdown,
    whole_days_between,
)
from storeweek.operators import reports
from storeweek.operators.clean import normalize_type, typed_sales_columns
from storeweek.schemas import FEATURE_MEASURES, SALES_FIELDS


def _not_null(*names: str):
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


# ---------------------------------------------------------------- line validation
def _first_failing_check(store: Column, dept: Column, date: Column, amount: Column, amount_text: Column) -> Column:
    return (
        F.when(store.isNull(), F.lit("bad_store"))
        .when(dept.isNull(), F.lit("bad_dept"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(amount.isNull() & ~is_missing_text(amount_text, "NA"), F.lit("bad_amount"))
    )


def sales_reject_reason() -> Column:
    """The first failing check of a landed sales line, or null for a good line.

    A missing amount (null, empty or ``NA``) is not an error; unreadable text is.
    """
    amount = F.col("weekly_sales")
    return _first_failing_check(parse_int(F.col("store")), parse_int(F.col("dept"), "int"), parse_date(F.col("date")), parse_amount(amount), amount)


def _raw_line(prefix: str = "") -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(f"{prefix}{c}"), F.lit("")) for c in SALES_FIELDS])


def validate_sales_rows(lines: DataFrame) -> DataFrame:
    """One row per bad landed sales line (repeated lines each kept), with its reason
    and the five original fields joined by commas."""
    return (
        lines.select("file_path", "line_no", sales_reject_reason().alias("reason"), _raw_line().alias("raw_line"))
        .where(F.col("reason").isNotNull())
    )


def typed_and_checked_sales(lines: DataFrame) -> DataFrame:
    """Every landed sales line typed as cleaning does, with the columns of ``validate_sales_rows`` beside it, null for a good line.

    Each field is parsed once for both.
    """
    typed = lines.select("file_path", "line_no", F.struct(*SALES_FIELDS).alias("text"), *typed_sales_columns(lines))
    reason = _first_failing_check(*[F.col(c) for c in SALES_FIELDS[:4]], F.col("text.weekly_sales"))
    bad = F.col("reason").isNotNull()
    found = {"file_path": F.col("file_path"), "line_no": F.col("line_no"), "raw_line": _raw_line("text.")}
    return typed.withColumn("reason", reason).select(*SALES_FIELDS, "reason", *[F.when(bad, c).alias(name) for name, c in found.items()])


def split_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good lines, quarantined lines): good lines go on to cleaning."""
    return lines.where(sales_reject_reason().isNull()), validate_sales_rows(lines)


def features_reject_reason():
    bad_number = reduce(
        lambda a, b: a | b,
        [
            parse_amount(F.col(m)).isNull() & ~is_missing_text(F.col(m), "NA", "NaN")
            if m.startswith("markdown")
            else parse_measure(F.col(m)).isNull() & ~is_missing_text(F.col(m), "NA", "NaN")
            for m in FEATURE_MEASURES
        ],
    )
    return (
        F.when(parse_int(F.col("store")).isNull(), F.lit("bad_store"))
        .when(parse_date(F.col("date")).isNull(), F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )


def validate_features_rows(lines: DataFrame) -> DataFrame:
    """One row per bad landed feature line, with the first failing check."""
    return lines.select("file_path", "line_no", features_reject_reason().alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- warehouse checks
def _unpivot(table: str, counts: DataFrame) -> DataFrame:
    names = counts.columns
    stack = F.expr(
        f"stack({len(names)}, "
        + ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in names)
        + ") AS (check_name, n_rows)"
    )
    return counts.select(F.lit(table).alias("table_name"), stack)


def data_quality_report(sales: DataFrame, features: DataFrame, stores: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """One count per (table, check), every check present even at 0.

    Each table is checked in one pass. Sales are counted per (store, dept, week),
    then rolled up to store-weeks; the distinct store keys and features keys
    are joined on as flags (left joins on distinct keys, so no row multiplies),
    and every check is a conditional sum of one final aggregate. Features are
    counted per store-week the same way.
    """
    known = stores.select("store").distinct().withColumn("_known", F.lit(True))
    fk = features.groupBy("store", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("fuel_price").isNull()).alias("n_null_fuel"),
        F.count_if(F.col("cpi").isNull() | (F.col("cpi") == 0)).alias("n_null_cpi"),
        F.count_if(F.col("unemployment").isNull()).alias("n_null_unemployment"),
        F.count_if(total_markdown() < 0).alias("n_negative_markdown"),
    )
    feature_keys = fk.where(_not_null("store", "date")).select("store", "date", F.lit(True).alias("_has_f"))

    per_key = sales.groupBy("store", "dept", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weekly_sales").isNull()).alias("n_null_amount"),
        F.count_if(F.col("weekly_sales") < 0).alias("n_negative"),
    )
    per_week = per_key.groupBy("store", "date").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("dept").isNull(), F.col("n"))).alias("n_null_dept"),
        F.sum(F.when(F.col("dept").isNotNull() & (F.col("n") >= 2), F.col("n"))).alias("n_dup"),
        F.sum("n_null_amount").alias("n_null_amount"),
        F.sum("n_negative").alias("n_negative"),
    )
    s = per_week.join(feature_keys, ["store", "date"], "left").join(known, "store", "left")
    has_store = F.col("store").isNotNull()
    s_counts = s.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~has_store, F.col("n"))).alias("null_store"),
        F.sum("n_null_dept").alias("null_dept"),
        F.sum(F.when(F.col("date").isNull(), F.col("n"))).alias("null_date"),
        F.sum("n_null_amount").alias("null_weekly_sales"),
        F.sum(F.when(_not_null("store", "date"), F.col("n_dup"))).alias("duplicate_key"),
        F.sum(F.when(has_store & F.col("_known").isNull(), F.col("n"))).alias("orphan_store"),
        F.sum("n_negative").alias("negative_sales"),
        F.sum(F.when(_not_null("store", "date") & F.col("_has_f").isNull(), F.col("n"))).alias("no_features"),
    )
    f = fk.join(known, "store", "left")
    f_counts = f.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("date").isNull(), F.col("n"))).alias("null_date"),
        F.sum("n_null_fuel").alias("null_fuel_price"),
        F.sum("n_null_cpi").alias("null_or_zero_cpi"),
        F.sum("n_null_unemployment").alias("null_unemployment"),
        F.sum(F.when(_not_null("store", "date") & (F.col("n") >= 2), F.col("n"))).alias("duplicate_key"),
        F.sum(F.when(has_store & F.col("_known").isNull(), F.col("n"))).alias("orphan_store"),
        F.sum("n_negative_markdown").alias("negative_markdown"),
    )
    t_counts = stores.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("type").isNull()).alias("null_type"))
    t_raw = raw_stores.agg(F.count(F.lit(1)).alias("raw_rows"))
    parts = [
        _unpivot("sales", s_counts),
        _unpivot("features", f_counts),
        _unpivot("stores", t_counts),
        _unpivot("stores", t_raw),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- delivery audits
def file_load_audit(lines: DataFrame) -> DataFrame:
    """Per landed sales file: lines, rejected lines and the weeks it covers."""
    d = parse_date(F.col("date"))
    return lines.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(sales_reject_reason().isNotNull()).alias("n_rejected"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(d).alias("n_weeks"),
    )


def late_arrivals(lines: DataFrame, max_days: int = 14) -> DataFrame:
    """Per week, the lines that arrived more than ``max_days`` after it, and the worst delay."""
    typed = lines.select("file_path", parse_date(F.col("date")).alias("date"), "arrived_at").where(F.col("date").isNotNull())
    late = typed.withColumn("delay_days", whole_days_between(F.col("date"), F.col("arrived_at"))).where(
        F.col("delay_days") > max_days
    )
    return late.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_late_lines"),
        F.count_distinct("file_path").alias("n_late_files"),
        F.max("delay_days").alias("max_delay_days"),
    )


# ---------------------------------------------------------------- keys and consistency
def duplicate_sales_keys(sales: DataFrame) -> DataFrame:
    """Store-department-weeks reported more than once, with the spread of their amounts."""
    return (
        sales.where(_not_null("store", "dept", "date"))
        .groupBy("store", "dept", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("weekly_sales").alias("n_amounts"),
            F.min("weekly_sales").alias("min_amount"),
            F.max("weekly_sales").alias("max_amount"),
        )
        .where(F.col("n_rows") >= 2)
    )


def orphan_sales_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with sales but no row in the store dimension (aggregated before the anti-join)."""
    per_store = (
        sales.where(F.col("store").isNotNull())
        .groupBy("store")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("weekly_sales").alias("total_sales"),
        )
    )
    return per_store.join(stores.select("store").distinct(), "store", "left_anti")


def missing_feature_weeks(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Store-weeks with sales but no features row."""
    per_week = (
        sales.where(_not_null("store", "date"))
        .groupBy("store", "date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("weekly_sales").alias("total_sales"))
    )
    keys = features.where(_not_null("store", "date")).select("store", "date").distinct()
    return per_week.join(keys, ["store", "date"], "left_anti")


def offer_week_labels(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Label each store-week with sales and features: offer, none or negative."""
    counts = (
        sales.where(_not_null("store", "date")).groupBy("store", "date").agg(F.count(F.lit(1)).alias("n_sales_rows"))
    )
    f = features.where(_not_null("store", "date")).select("store", "date", total_markdown().alias("total_markdown")).distinct()
    label = (
        F.when(F.col("total_markdown") > 0, "offer").when(F.col("total_markdown") == 0, "none").otherwise("negative")
    )
    return f.join(counts, ["store", "date"]).select("store", "date", "total_markdown", label.alias("label"), "n_sales_rows")


def store_type_changes(raw_stores: DataFrame) -> DataFrame:
    """Stores whose format changed over time, with first and current type."""
    t = raw_stores.select(
        F.col("store").cast("bigint").alias("store"), normalize_type(F.col("type")).alias("type"), "updated_at"
    ).where(F.col("type").isNotNull())
    g = t.groupBy("store").agg(
        F.count_distinct("type").alias("n_types"),
        F.min(F.struct("updated_at", "type")).alias("_first"),
        F.max(F.struct("updated_at", "type")).alias("_last"),
    )
    return g.where(F.col("n_types") >= 2).select(
        "store", "n_types", F.col("_first.type").alias("first_type"), F.col("_last.type").alias("last_type")
    )


def holiday_flag_mismatch(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Store-weeks where the sales and feature feeds disagree on the holiday flag."""
    w = reports.store_week_totals(sales).select("store", "date", F.col("isholiday").alias("sales_flag"))
    f = features.where(_not_null("store", "date")).groupBy("store", "date").agg(F.max("isholiday").alias("features_flag"))
    return w.join(f, ["store", "date"]).where(F.col("sales_flag") != F.col("features_flag"))
