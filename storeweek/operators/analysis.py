"""Analyses built on the clean tables and on the report bases.

Windows are only taken over series that are already aggregated to one row
per store (or store-department) and week, so a window partition holds at most
one row per calendar week, however skewed the raw lines are. Range frames
work on day numbers, so missing weeks are never filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.functions import money_mean, safe_ratio, total_markdown, unix_day
from storeweek.functions.money import MARKDOWNS
from storeweek.operators import clean, reports
from storeweek.operators.ranking import rank_desc


def _not_null(*names: str):
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def yearly_base(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store", F.year("date").alias("year")).agg(F.sum("weekly_sales").alias("total_sales"))


def store_dept_base(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store", "dept").agg(F.sum("weekly_sales").alias("total_sales"))


def yoy_store_growth(sales: DataFrame) -> DataFrame:
    """Each store's yearly total against its total of the year before."""
    y = yearly_base(sales).where(_not_null("store", "year"))
    prev = Window.partitionBy("store").orderBy("year").rangeBetween(-1, -1)
    out = y.withColumn("prev_total", F.max("total_sales").over(prev))
    return out.withColumn("growth", safe_ratio(F.col("total_sales"), F.col("prev_total")) - 1)


def rolling_sales_4w(sales: DataFrame) -> DataFrame:
    """Four-week moving average of each store-department's weekly totals.

    The frame covers the dates from 21 days before up to the row's date.
    """
    weekly = (
        sales.where(_not_null("store", "dept", "date", "weekly_sales"))
        .groupBy("store", "dept", "date")
        .agg(F.sum("weekly_sales").alias("weekly_total"))
    )
    frame = Window.partitionBy("store", "dept").orderBy(unix_day(F.col("date"))).rangeBetween(-21, 0)
    return weekly.select(
        "store",
        "dept",
        "date",
        "weekly_total",
        F.count(F.lit(1)).over(frame).cast("int").alias("n_weeks"),
        (F.sum("weekly_total").over(frame).cast("double") / F.count(F.lit(1)).over(frame)).alias("rolling_avg"),
    )


def week_over_week_change(sales: DataFrame) -> DataFrame:
    """Each store-week total against the same store's total seven days before."""
    w = reports.store_week_totals(sales).select("store", "date", "total_sales")
    prev = Window.partitionBy("store").orderBy(unix_day(F.col("date"))).rangeBetween(-7, -7)
    out = w.withColumn("prev_total", F.max("total_sales").over(prev))
    return out.withColumn("delta", F.col("total_sales") - F.col("prev_total"))


def feature_gap_fill(features: DataFrame) -> DataFrame:
    """Fuel price, CPI and unemployment carried forward from the store's latest
    earlier report when a store-week has none (a CPI of 0 counts as missing)."""
    cpi = F.when(F.col("cpi") != 0, F.col("cpi"))
    reported = (
        features.where(_not_null("store", "date"))
        .groupBy("store", "date")
        .agg(F.max("fuel_price").alias("fp"), F.max(cpi).alias("cp"), F.max("unemployment").alias("un"))
    )
    upto = Window.partitionBy("store").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = reported.select(
        "store",
        "date",
        F.last("fp", ignorenulls=True).over(upto).alias("fuel_price"),
        F.last("cp", ignorenulls=True).over(upto).alias("cpi"),
        F.last("un", ignorenulls=True).over(upto).alias("unemployment"),
        "fp",
        "cp",
        "un",
    )
    taken = sum(
        (F.col(r).isNull() & F.col(v).isNotNull()).cast("int")
        for r, v in (("fp", "fuel_price"), ("cp", "cpi"), ("un", "unemployment"))
    )
    return filled.select("store", "date", "fuel_price", "cpi", "unemployment", taken.alias("filled"))


def cpi_adjusted_sales(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Store-week sales deflated by the store-week's CPI (largest non-zero one)."""
    w = reports.store_week_totals(sales).select("store", "date", "total_sales")
    c = (
        features.where(_not_null("store", "date") & (F.col("cpi") != 0))
        .groupBy("store", "date")
        .agg(F.max("cpi").alias("cpi"))
    )
    out = w.join(c, ["store", "date"], "left")
    return out.withColumn("real_sales", F.col("total_sales").cast("double") * 100 / F.col("cpi"))


def fuel_price_weekly_stats(features: DataFrame) -> DataFrame:
    """Reporting stores and lowest, mean and highest fuel price per week."""
    t = features.where(_not_null("store", "date", "fuel_price")).select("store", "date", "fuel_price").distinct()
    return t.groupBy("date").agg(
        F.count_distinct("store").alias("n_stores"),
        F.min("fuel_price").alias("min_price"),
        F.avg("fuel_price").alias("avg_price"),
        F.max("fuel_price").alias("max_price"),
    )


def unemployment_band_sales(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Mean department-week sales per whole-percent unemployment band."""
    f = features.where(F.col("unemployment").isNotNull()).select("store", "date", "unemployment")
    pairs = sales.where(F.col("weekly_sales").isNotNull()).select("store", "date", "weekly_sales").join(f, ["store", "date"])
    return pairs.groupBy(F.floor("unemployment").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"), money_mean(F.col("weekly_sales")).alias("avg_weekly_sales")
    )


def store_rank_by_year(sales: DataFrame) -> DataFrame:
    """Competition rank of every store by total sales within each year."""
    y = yearly_base(sales).where(_not_null("store", "year", "total_sales"))
    ranked = rank_desc(y, "year", "total_sales", out="sales_rank")
    return ranked.select("year", "store", "total_sales", "sales_rank", F.col("group_size").alias("n_stores"))


def dept_store_coverage(sales: DataFrame, lines: int = 0) -> DataFrame:
    """How widely each department is carried: stores, weeks and store-weeks with sales.

    The rows of a store meet in one partition, so its departments are counted there and only weeks are compared across
    partitions. Rows without a store are dealt out by date. ``lines`` is the size of the feed, as in ``clean.distinct_rows``.
    """
    apart = F.when(F.col("store").isNull(), F.col("date"))
    s = sales.where(_not_null("dept", "weekly_sales")).select("dept", "store", "date", apart.alias("apart"))
    by_store = s.repartition(*clean.partitions_for(sales.sparkSession, lines), "store", "apart")
    carried = by_store.groupBy("dept", "store", "apart").agg(F.collect_set("date").alias("dates"))
    weeks = carried.select("dept", "store", F.posexplode_outer("dates").alias("place", "date"))
    return weeks.groupBy("dept").agg(
        F.count_if(F.col("store").isNotNull() & (F.coalesce("place", F.lit(0)) == 0)).alias("n_stores"),
        F.count_distinct("date").alias("n_weeks"),
        F.count_if(_not_null("store", "date")).alias("n_store_weeks"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def sales_rollup_type_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Total sales at store, store-type and chain level.

    Sales are totalled per store before joining the store dimension, so the
    join and the rollup see one row per store.
    """
    per_store = sales.where(F.col("store").isNotNull()).groupBy("store").agg(F.sum("weekly_sales").alias("t"))
    d = per_store.join(stores.select("store", "type"), "store")
    rolled = d.rollup("type", "store").agg(
        F.sum("t").cast("decimal(38,2)").alias("total_sales"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "store").when(F.col("gid") == 1, "type").otherwise("all")
    return rolled.select(level.alias("level"), "type", "store", "total_sales")


def sales_per_square_foot(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly sales per square foot of floor area per store."""
    y = yearly_base(sales).where(_not_null("store", "year"))
    out = y.join(stores.select("store", "type", "size"), "store")
    return out.select(
        "store", "year", "type", "size", "total_sales", safe_ratio(F.col("total_sales"), F.col("size")).alias("per_sqft")
    )


def top_store_depts(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` store-department pairs with the highest all-time sales.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a merge
    of n rows per partition. The kept rows (at most ``n``) are then numbered by
    sorting them as one array on a key that encodes the same order: total
    descending with nulls last, then store and dept ascending with nulls first.
    """
    order = [F.desc_nulls_last("total_sales"), F.asc_nulls_first("store"), F.asc_nulls_first("dept")]
    top = store_dept_base(sales).orderBy(*order).limit(n)
    key = F.struct(
        F.col("total_sales").isNull().alias("k0"),
        (-F.col("total_sales")).alias("k1"),
        F.col("store").alias("k2"),
        F.col("dept").alias("k3"),
        F.col("total_sales").alias("total"),
    )
    ranked = top.agg(F.sort_array(F.collect_list(key)).alias("rows")).select(F.posexplode("rows").alias("i", "r"))
    return ranked.select(
        F.col("r.k2").alias("store"),
        F.col("r.k3").alias("dept"),
        F.col("r.total").alias("total_sales"),
        (F.col("i") + 1).cast("int").alias("position"),
    )


def markdown_monthly_totals(features: DataFrame) -> DataFrame:
    """Markdown spending per calendar month, per kind and in total."""
    f = features.where(F.col("date").isNotNull()).withColumn("_tm", total_markdown())
    aggs = [F.sum(m).alias(f"md{i}_total") for i, m in enumerate(MARKDOWNS, start=1)]
    return f.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *aggs, F.sum("_tm").alias("total_markdown"), F.count_if(F.col("_tm") > 0).alias("offer_rows")
    )


def store_dept_week_gaps(sales: DataFrame) -> DataFrame:
    """First and last week of each store-department series and the weeks missing between.

    All dates of a series lie whole weeks apart exactly when they share their
    day number modulo 7, which one aggregation can check.
    """
    s = sales.where(_not_null("store", "dept", "date"))
    residue = F.pmod(unix_day(F.col("date")), F.lit(7))
    g = s.groupBy("store", "dept").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_weeks"),
        F.min(residue).alias("_rmin"),
        F.max(residue).alias("_rmax"),
    )
    missing = F.when(
        F.col("_rmin") == F.col("_rmax"),
        (F.datediff("last_date", "first_date") / 7 + 1).cast("bigint") - F.col("n_weeks"),
    )
    return g.select("store", "dept", "first_date", "last_date", "n_weeks", missing.alias("n_missing"))


def sales_anomaly_weeks(sales: DataFrame, min_weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Store-weeks more than ``threshold`` sample standard deviations from the store's mean."""
    w = reports.store_week_totals(sales).where(F.col("total_sales").isNotNull()).select("store", "date", "total_sales")
    per_store = Window.partitionBy("store")
    x = F.col("total_sales").cast("double")
    stats = w.select(
        "store",
        "date",
        "total_sales",
        F.count(F.lit(1)).over(per_store).alias("_n"),
        F.avg(x).over(per_store).alias("_mean"),
        F.stddev_samp(x).over(per_store).alias("_sd"),
    )
    z = (F.col("total_sales").cast("double") - F.col("_mean")) / F.col("_sd")
    return (
        stats.where((F.col("_n") >= min_weeks) & (F.col("_sd") > 0))
        .select("store", "date", "total_sales", z.alias("z"))
        .where(F.abs("z") > threshold)
    )


def holiday_lift_by_store(sales: DataFrame) -> DataFrame:
    """Mean store-week sales in holiday weeks against other weeks, per store."""
    w = reports.store_week_totals(sales).where(F.col("total_sales").isNotNull())
    hol = F.col("isholiday") == 1
    other = F.col("isholiday") == 0
    out = w.groupBy("store").agg(
        F.count_if(hol).alias("holiday_weeks"),
        F.count_if(other).alias("other_weeks"),
        money_mean(F.when(hol, F.col("total_sales"))).alias("avg_holiday"),
        money_mean(F.when(other, F.col("total_sales"))).alias("avg_other"),
    )
    return out.withColumn("lift", safe_ratio(F.col("avg_holiday"), F.col("avg_other")) - 1)


def store_type_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Reporting stores, total sales and mean store-week sales per store type."""
    w = reports.store_week_totals(sales).select("store", "total_sales")
    pairs = w.join(stores.select("store", "type"), "store")
    return pairs.groupBy("type").agg(
        F.count_distinct("store").alias("n_stores"),
        F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
        money_mean(F.col("total_sales")).alias("avg_store_week"),
    )


def dept_share_of_store(sales: DataFrame) -> DataFrame:
    """Each department's share of its store's all-time sales (one row per store-dept,
    so a store's window holds one row per department)."""
    d = store_dept_base(sales).where(_not_null("store", "dept"))
    out = d.withColumn("store_total", F.sum("total_sales").over(Window.partitionBy("store")).cast("decimal(38,2)"))
    return out.withColumn("share", safe_ratio(F.col("total_sales"), F.col("store_total")))


def dept_seasonal_index(sales: DataFrame) -> DataFrame:
    """Mean department-week total per ISO week of year against the department's overall mean."""
    dw = (
        sales.where(_not_null("dept", "date", "weekly_sales"))
        .groupBy("dept", "date")
        .agg(F.sum("weekly_sales").alias("t"))
    )
    per_week = dw.groupBy("dept", F.weekofyear("date").alias("week_of_year")).agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sum("t").alias("_s")
    )
    dept = Window.partitionBy("dept")
    dept_mean = F.sum("_s").over(dept).cast("double") / F.sum("n_weeks").over(dept)
    return per_week.select(
        "dept",
        "week_of_year",
        "n_weeks",
        (F.col("_s").cast("double") / F.col("n_weeks")).alias("avg_total"),
        safe_ratio(F.col("_s").cast("double") / F.col("n_weeks"), dept_mean).alias("seasonal_index"),
    )


def dept_offer_lift(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Per department: mean department-week sales in store-weeks with promotional
    markdowns (total above 0) against store-weeks without (total exactly 0), over
    the pairs of sales rows with features rows, and the lift between them.

    Pair sums are exact: a department-week's amount counts once per matching
    features row, so sales are totalled per (store, date, dept) and features
    counted per (store, date) and label before the join.
    """
    tm = total_markdown()
    f = (
        features.where(_not_null("store", "date"))
        .select("store", "date", tm.alias("tm"))
        .groupBy("store", "date")
        .agg(F.count_if(F.col("tm") > 0).alias("k_with"), F.count_if(F.col("tm") == 0).alias("k_without"))
    )
    s = (
        sales.where(_not_null("store", "date", "dept"))
        .groupBy("store", "date", "dept")
        .agg(F.sum("weekly_sales").alias("s"), F.count("weekly_sales").alias("c"))
    )
    pairs = s.join(f, ["store", "date"])
    out = pairs.groupBy("dept").agg(
        F.sum(F.col("c") * F.col("k_with")).alias("rows_with"),
        F.sum(F.col("c") * F.col("k_without")).alias("rows_without"),
        F.sum(F.col("s") * F.col("k_with")).alias("_sw"),
        F.sum(F.col("s") * F.col("k_without")).alias("_so"),
    )
    return out.select(
        "dept",
        "rows_with",
        "rows_without",
        safe_ratio(F.col("_sw"), F.col("rows_with")).alias("avg_with"),
        safe_ratio(F.col("_so"), F.col("rows_without")).alias("avg_without"),
    ).withColumn("lift", safe_ratio(F.col("avg_with"), F.col("avg_without")) - 1)


def fuel_sales_correlation(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Per store: Pearson correlation between its store-week sales totals and the
    week's fuel price (mean of its reported prices), over weeks having both.

    Null when either series is constant or fewer than two weeks remain.
    """
    w = reports.store_week_totals(sales).where(F.col("total_sales").isNotNull()).select(
        "store", "date", F.col("total_sales").cast("double").alias("y")
    )
    fp = (
        features.where(_not_null("store", "date", "fuel_price"))
        .groupBy("store", "date")
        .agg(F.avg("fuel_price").alias("x"))
    )
    g = w.join(fp, ["store", "date"]).groupBy("store").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.covar_pop("x", "y").alias("_cov"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
    )
    corr = F.when((F.col("n_weeks") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return g.select("store", "n_weeks", corr.alias("correlation"))


def dept_yoy_growth(sales: DataFrame) -> DataFrame:
    """Each department's chain-wide yearly total against the year before."""
    y = (
        sales.where(_not_null("dept", "date"))
        .groupBy("dept", F.year("date").alias("year"))
        .agg(F.sum("weekly_sales").alias("total_sales"))
    )
    prev = Window.partitionBy("dept").orderBy("year").rangeBetween(-1, -1)
    out = y.withColumn("prev_total", F.max("total_sales").over(prev))
    return out.withColumn("growth", safe_ratio(F.col("total_sales"), F.col("prev_total")) - 1)


def holiday_week_calendar(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Per week: how many stores report it, and the share of stores whose sales
    rows and whose features rows flag it a holiday week (a store flags a week
    when any of its rows does)."""
    s = (
        sales.where(_not_null("store", "date"))
        .groupBy("date", "store")
        .agg(F.max("isholiday").alias("flag"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("sales_stores"), F.sum("flag").alias("_sf"))
    )
    f = (
        features.where(_not_null("store", "date"))
        .groupBy("date", "store")
        .agg(F.max("isholiday").alias("flag"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("feature_stores"), F.sum("flag").alias("_ff"))
    )
    out = s.join(f, "date", "full")
    return out.select(
        "date",
        F.coalesce("sales_stores", F.lit(0)).alias("sales_stores"),
        F.coalesce("feature_stores", F.lit(0)).alias("feature_stores"),
        safe_ratio(F.col("_sf"), F.col("sales_stores")).alias("sales_holiday_share"),
        safe_ratio(F.col("_ff"), F.col("feature_stores")).alias("features_holiday_share"),
    )
