"""The weekly business report and the shared store-week bases.

Inputs are clean tables: ``sales`` (store, dept, date, weekly_sales,
isholiday), ``features`` (store, date, measures, markdowns, isholiday) and
``stores`` (store, type, size, updated_at). Money sums stay exact decimals;
means of money are the exact sum divided by the count, as a double. Every
result ends its sort with its group keys, so the order is deterministic.

Joins are plain equi-joins: adaptive execution broadcasts a side only after
measuring it small at runtime and otherwise keeps a sort-merge join, splitting
skewed partitions. Where a report only needs store-week totals, sales are
aggregated to that grain before the join (partial aggregation runs map-side),
which shrinks the shuffled data by the number of departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.functions import is_leap_year, money_mean, ratio_or_zero, safe_ratio, total_markdown

STORE_WEEK = ["store", "date"]


# ---------------------------------------------------------------- store-week bases
def store_week_totals(sales: DataFrame) -> DataFrame:
    """Total sales, line count, distinct departments and holiday flag per store-week."""
    return (
        sales.where(F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy("store", "date")
        .agg(
            F.sum("weekly_sales").alias("total_sales"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("dept").alias("n_depts"),
            F.max("isholiday").alias("isholiday"),
        )
    )


def sales_with_features(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Department-week sales joined with that store-week's conditions (inner).

    A sales row meeting two features rows appears twice; the sales flag is kept.
    """
    f = features.drop("isholiday")
    return sales.join(f, STORE_WEEK, "inner").select(
        "store",
        "dept",
        "date",
        "weekly_sales",
        "isholiday",
        "temperature",
        "fuel_price",
        "markdown1",
        "markdown2",
        "markdown3",
        "markdown4",
        "markdown5",
        "cpi",
        "unemployment",
    )


# ---------------------------------------------------------------- the weekly report
def customer_visits(sales: DataFrame, features: DataFrame, stores: DataFrame, store_type: str = "B", month: int = 4) -> DataFrame:
    """Mean of weekly_sales / cpi per store of one type in one calendar month.

    A null or zero CPI counts as 0 visits and stays in the mean; department
    rows are averaged. The month filter is applied to both sides before the join.
    """
    in_month = F.month("date") == month
    s = sales.where(in_month).select("store", "date", "weekly_sales")
    f = features.where(in_month).select("store", "date", "cpi")
    t = stores.where(F.col("type") == store_type).select("store")
    visits = ratio_or_zero(F.col("weekly_sales"), F.col("cpi"))
    return (
        s.join(f, STORE_WEEK).join(t, "store")
        .groupBy("store")
        .agg(F.avg(visits).alias("avg_customer_visits"))
        .orderBy(F.desc("avg_customer_visits"), F.asc("store"))
    )


def holiday_sales(sales: DataFrame) -> DataFrame:
    """Mean department-week sales in holiday weeks per store (sales flag)."""
    return (
        sales.where(F.col("isholiday") == 1)
        .groupBy("store")
        .agg(money_mean(F.col("weekly_sales")).alias("avg_sales"))
        .orderBy(F.desc("avg_sales"), F.asc("store"))
    )


def leap_year_sales(sales: DataFrame) -> DataFrame:
    """Total sales per store over all leap years together."""
    return (
        sales.where(is_leap_year(F.col("date")))
        .groupBy("store")
        .agg(F.sum("weekly_sales").alias("total_sales"))
        .orderBy(F.asc("total_sales"), F.asc("store"))
    )


def high_unemployment_sales(sales: DataFrame, features: DataFrame, at_least: float = 8.0) -> DataFrame:
    """Mean sales per store, department and exact unemployment value >= ``at_least``."""
    f = features.where(F.col("unemployment") >= at_least).select("store", "date", "unemployment")
    return (
        sales.select("store", "dept", "date", "weekly_sales")
        .join(f, STORE_WEEK)
        .groupBy("store", "dept", "unemployment")
        .agg(money_mean(F.col("weekly_sales")).alias("avg_weekly_sales"))
        .select("unemployment", "store", "dept", "avg_weekly_sales")
        .orderBy(F.desc("unemployment"), F.asc("store"), F.asc("dept"))
    )


def monthly_dept_sales(sales: DataFrame) -> DataFrame:
    """Total per department and month number, pooling years and stores."""
    return (
        sales.groupBy("dept", F.month("date").alias("month"))
        .agg(F.sum("weekly_sales").alias("total_sales"))
        .orderBy("dept", "month")
    )


def weekly_top_store(sales: DataFrame) -> DataFrame:
    """Each week's store with the highest total (null totals lowest, ties to the lowest store).

    The winner is a max over (has total, total, -store) per date: an aggregate,
    not a window, so it is combined map-side and never gathers a week's stores
    into one sorted partition.
    """
    return _weekly_winners(store_week_totals(sales)).orderBy("date")


def _weekly_winners(week_totals: DataFrame) -> DataFrame:
    best = week_totals.groupBy("date").agg(
        F.max(F.struct(F.col("total_sales").isNotNull().alias("has"), "total_sales", (-F.col("store")).alias("neg_store"))).alias("b")
    )
    return best.select("date", (-F.col("b.neg_store")).alias("top_store"), F.col("b.total_sales").alias("total_sales"))


def weeks_as_top_store(sales: DataFrame) -> DataFrame:
    """Number of weeks each store had the highest total; stores that never win are absent."""
    return (
        _weekly_winners(store_week_totals(sales))
        .groupBy("top_store")
        .agg(F.count(F.lit(1)).alias("weeks_as_top_store"))
        .orderBy(F.desc("weeks_as_top_store"), F.asc("top_store"))
    )


def store_dept_sales(sales: DataFrame) -> DataFrame:
    """All-time total per store and department; unknown stores stay."""
    return (
        sales.groupBy("store", "dept")
        .agg(F.sum("weekly_sales").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("store"), F.asc("dept"))
    )


def min_fuel_price(features: DataFrame) -> DataFrame:
    """Minimum fuel price per (store, date), the features table's own grain."""
    return (
        features.groupBy("store", "date")
        .agg(F.min("fuel_price").alias("min_fuel_price"))
        .orderBy(F.asc_nulls_first("min_fuel_price"), F.asc("store"), F.asc("date"))
    )


def yearly_store_sales(sales: DataFrame) -> DataFrame:
    """Total per store and calendar year."""
    return (
        sales.groupBy("store", F.year("date").alias("year"))
        .agg(F.sum("weekly_sales").alias("total_sales"))
        .orderBy(F.asc("year"), F.desc("total_sales"), F.asc("store"))
    )


def _offer_weeks(sales: DataFrame, features: DataFrame, keep) -> DataFrame:
    """Store-week sales over the pairs of sales rows with kept features rows.

    Summing weekly_sales over (sales row, features row) pairs equals the
    store-week sales total times the number of kept features rows, so both
    sides are aggregated to store-week grain before the join.
    """
    f = (
        features.where(F.col("store").isNotNull() & F.col("date").isNotNull())
        .select("store", "date", total_markdown().alias("tm"))
        .where(keep(F.col("tm")))
        .groupBy("store", "date")
        .agg(F.count(F.lit(1)).alias("k"), F.max("tm").alias("total_markdown"))
    )
    s = (
        sales.where(F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy("store", "date")
        .agg(F.sum("weekly_sales").alias("s"))
    )
    total = (F.col("s") * F.col("k")).cast("decimal(28,2)")
    return s.join(f, STORE_WEEK).select("store", "date", total.alias("total"), "total_markdown")


def sales_with_offers(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Store-week totals where total markdown is above 0."""
    return (
        _offer_weeks(sales, features, lambda tm: tm > 0)
        .withColumnRenamed("total", "total_sales_with_offers")
        .orderBy(F.desc("total_sales_with_offers"), F.asc("store"), F.asc("date"))
    )


def sales_without_offers(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Store-week totals where total markdown is exactly 0 (all null, zero or cancelling)."""
    return (
        _offer_weeks(sales, features, lambda tm: tm == 0)
        .withColumnRenamed("total", "total_sales_without_offers")
        .orderBy(F.desc("total_sales_without_offers"), F.asc("store"), F.asc("date"))
    )


# ---------------------------------------------------------------- questions the report asks
def holiday_sales_by_type(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Mean holiday department-week sales per store type, plus an ``ALL`` row."""
    pairs = sales.where(F.col("isholiday") == 1).select("store", "weekly_sales").join(stores.select("store", "type"), "store")
    rolled = pairs.rollup("type").agg(money_mean(F.col("weekly_sales")).alias("avg_sales"), F.grouping("type").alias("g"))
    return rolled.select(
        F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("type")).alias("type"), "avg_sales", "g"
    ).orderBy(F.asc("g"), F.asc_nulls_first("type")).drop("g")


def worst_leap_year_store(sales: DataFrame) -> DataFrame:
    """The store with the lowest total over all leap years (ties to the lowest store)."""
    return (
        leap_year_sales(sales)
        .where(F.col("store").isNotNull() & F.col("total_sales").isNotNull())
        .orderBy(F.asc("total_sales"), F.asc("store"))
        .limit(1)
    )


def unemployment_forecast(sales: DataFrame, features: DataFrame, above: float = 8.0, at: float = 9.0) -> DataFrame:
    """Least-squares line of sales on unemployment per store and department,
    over weeks with unemployment above ``above``, evaluated at ``at``.

    When a group's unemployment values are all equal the line is undefined:
    slope and intercept are null and the forecast is the mean of its sales.
    """
    f = features.where(F.col("unemployment") > above).select("store", "date", "unemployment")
    pairs = (
        sales.where(F.col("weekly_sales").isNotNull() & F.col("store").isNotNull() & F.col("dept").isNotNull())
        .select("store", "dept", "date", F.col("weekly_sales").cast("double").alias("y"))
        .join(f, STORE_WEEK)
    )
    fit = pairs.groupBy("store", "dept").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "unemployment").alias("slope"),
        F.regr_intercept("y", "unemployment").alias("intercept"),
        F.avg("y").alias("mean_y"),
    )
    return fit.select(
        "store",
        "dept",
        "n",
        "slope",
        "intercept",
        F.coalesce(F.col("intercept") + F.col("slope") * F.lit(at), F.col("mean_y")).alias("forecast"),
    )


def weekly_cheapest_fuel_store(features: DataFrame) -> DataFrame:
    """For each week the store or stores reporting the lowest fuel price (ties kept)."""
    f = features.where(F.col("store").isNotNull() & F.col("date").isNotNull() & F.col("fuel_price").isNotNull()).select(
        "date", "store", "fuel_price"
    )
    lowest = f.groupBy("date").agg(F.min("fuel_price").alias("fuel_price"))
    return f.join(lowest, ["date", "fuel_price"]).select("date", "store", "fuel_price").distinct().orderBy("date", "store")


def offer_comparison(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Weeks and mean store-week sales with and without offers, and the lift, per store.

    One join of store-week sales totals with per-store-week counts of offer
    and no-offer features rows gives both sides at once; a store-week's total
    over its pairs is its sales total times the number of such rows.
    """
    tm = total_markdown()
    f = (
        features.where(F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy("store", "date")
        .agg(F.count_if(tm > 0).alias("k_with"), F.count_if(tm == 0).alias("k_without"))
        .where((F.col("k_with") > 0) | (F.col("k_without") > 0))
    )
    s = (
        sales.where(F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy("store", "date")
        .agg(F.sum("weekly_sales").alias("s"))
    )
    j = s.join(f, STORE_WEEK)
    total_with = F.when(F.col("k_with") > 0, (F.col("s") * F.col("k_with")).cast("decimal(28,2)"))
    total_without = F.when(F.col("k_without") > 0, (F.col("s") * F.col("k_without")).cast("decimal(28,2)"))
    out = j.groupBy("store").agg(
        F.count_if(F.col("k_with") > 0).alias("weeks_with"),
        F.count_if(F.col("k_without") > 0).alias("weeks_without"),
        money_mean(total_with).alias("avg_with"),
        money_mean(total_without).alias("avg_without"),
    )
    return out.withColumn("lift", safe_ratio(F.col("avg_with"), F.col("avg_without")) - 1)


def dept_sales_by_year_month(sales: DataFrame) -> DataFrame:
    """Total per department for each calendar month of each year."""
    return (
        sales.groupBy("dept", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("weekly_sales").alias("total_sales"))
        .orderBy("dept", "year", "month")
    )


def dept_performance(sales: DataFrame) -> DataFrame:
    """Total, number of distinct weeks and average per week of each department."""
    out = sales.groupBy("dept").agg(F.sum("weekly_sales").alias("total_sales"), F.count_distinct("date").alias("weeks"))
    return out.withColumn("avg_per_week", safe_ratio(F.col("total_sales"), F.col("weeks"))).orderBy(
        F.desc("total_sales"), F.asc("dept")
    )
