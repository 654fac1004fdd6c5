"""Planning from past sales: forecasts and their training table, missing departments, control stores.

What a forecast may know is decided by arrival: a figure counts from the moment its file landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.functions import safe_ratio, unix_day
from storeweek.functions.calendar import MICROS_PER_DAY
from storeweek.operators.deliveries import KEY, ORDER, latest_sales, usable
from storeweek.operators.history import sales_history

LAGS = {"sales_1w": 7, "sales_2w": 14, "sales_4w": 28, "sales_52w": 364}  # days before the week
CONDITIONS = ["fuel_price", "cpi", "unemployment"]
YEAR = 364  # days after which the same weekday of the season returns
FRIDAY = 4
RECENT_DAYS = 182  # the time over which a series' present level is taken
BLOCK_STORES = 512  # stores that are compared with as many others at once


def forecast_training_table(sales_lines: DataFrame, feature_lines: DataFrame) -> DataFrame:
    """The latest figure of each store, department and week with what was known when that week's date began (UTC).

    Both inputs are typed lines with lineage. ``sales_1w`` to ``sales_52w`` are the figures of earlier weeks as they stood
    then; the conditions are those of the store's last week that had been reported by then. Unknown values are null.

    The sales lines are shuffled once, by store and department: their versions, and the weeks for which a version is an
    earlier figure, all lie in that series.
    """
    versions = sales_history(usable(sales_lines).repartition("store", "dept"))
    day = unix_day("date")
    uses = F.explode(F.array(*(F.lit(days) for days in (0, *LAGS.values())))).alias("lag")
    used = versions.select("store", "dept", day.alias("_day"), "weekly_sales", "isholiday", "valid_from", "valid_to", uses).withColumn("_day", F.col("_day") + F.col("lag"))
    begins = F.col("_day") * F.lit(MICROS_PER_DAY)
    current = (F.col("lag") == 0) & F.col("valid_to").isNull()
    in_force = (F.unix_micros("valid_from") < begins) & (F.col("valid_to").isNull() | (F.unix_micros("valid_to") >= begins))
    weeks = used.where(current | ((F.col("lag") > 0) & in_force)).groupBy("store", "dept", "_day").agg(
        F.count_if(F.col("lag") == 0).alias("_own"),
        *(F.max(F.when(F.col("lag") == days, F.col("weekly_sales"))).alias(name) for name, days in {"weekly_sales": 0, **LAGS}.items()),
        F.max(F.when(F.col("lag") == 0, F.col("isholiday"))).alias("isholiday"),
    )
    rows = weeks.where("_own > 0").withColumn("date", F.date_from_unix_date("_day"))
    known = known_conditions(usable(sales_lines).select("store", "date").distinct(), feature_lines)
    return rows.join(known, ["store", "date"], "left").select(*KEY, "weekly_sales", "isholiday", *LAGS, "conditions_date", *CONDITIONS)


def known_conditions(store_weeks: DataFrame, feature_lines: DataFrame) -> DataFrame:
    """For each (``store``, ``date``), the conditions of the last earlier week that had landed when the date began (UTC).

    A line is known once it has landed and its own date has begun. Along a store's lines and dates in that order, the
    greatest line so far is the answer, so no date meets more than one line.
    """
    begins = unix_day("date") * F.lit(MICROS_PER_DAY)
    line = F.struct("date", *ORDER, *CONDITIONS)
    lines = feature_lines.where("store is not null and date is not null").select(
        "store", F.lit(None).cast("date").alias("date"), F.greatest(begins, F.unix_micros("arrived_at")).alias("_known"), line.alias("_line")
    )
    asked = store_weeks.select("store", "date", begins.alias("_known"))
    before = Window.partitionBy("store").orderBy("_known").rangeBetween(Window.unboundedPreceding, -1)
    found = lines.unionByName(asked, allowMissingColumns=True).withColumn("_last", F.max("_line").over(before))
    return found.where("date is not null").select("store", "date", F.col("_last.date").alias("conditions_date"), *(f"_last.{c}" for c in CONDITIONS))


def demand_forecast(sales_lines: DataFrame, as_of: dt.datetime, weeks: int = 13) -> DataFrame:
    """Expected sales of every active store and department in the ``weeks`` weeks (Fridays) after ``as_of``, with a range for 80 percent of cases.

    Only lines that landed before ``as_of`` (UTC) count. A series is active if it has a figure in the calendar month up to then.

    forecast = the series' present level x the department's usual share of its level in that week of the year. The season
    comes from all stores and years; the level from the last half year, freed of the season. The range is that of the
    department's past figures around the same product.
    """
    today = as_of.date()
    first = today + dt.timedelta((FRIDAY - today.weekday()) % 7)
    landed = F.unix_micros("arrived_at") < F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
    series = ["store", "dept"]
    ago = F.datediff(F.lit(first), F.col("date"))
    known = latest_sales(usable(sales_lines).where(landed).where(F.col("date") < F.lit(first)).repartition(*series)).select(
        *series, "date", F.col("weekly_sales").cast("double").alias("amount"), ago.alias("ago"), F.pmod(-ago, F.lit(YEAR)).alias("season")
    )
    year = Window.partitionBy(*series, F.floor((F.col("ago") - 1) / YEAR))
    levelled = known.withColumn("level", F.avg("amount").over(year))
    seasons = levelled.groupBy("dept", "season").agg(safe_ratio(F.sum("amount"), F.sum("level")).alias("share")).where("share > 0")
    rows = known.where(F.col("ago") <= YEAR).join(seasons, ["dept", "season"], "left").withColumn("share", F.coalesce("share", F.lit(1.0)))
    recent = F.col("ago") <= RECENT_DAYS
    month = (F.col("date") >= F.add_months(F.lit(today), -1)) & (F.col("date") < F.lit(today))
    whole = Window.partitionBy(*series)
    level = F.sum(F.when(recent, F.col("amount"))).over(whole) / F.sum(F.when(recent, F.col("share"))).over(whole)
    fitted = rows.withColumn("level", level).withColumn("active", F.max(month).over(whole)).where("active")
    ranges = fitted.where("level * share != 0").groupBy("dept").agg(F.percentile_approx(F.col("amount") / (F.col("level") * F.col("share")), [0.1, 0.9], 1000).alias("range"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week")
    targets = fitted.groupBy(*series).agg(F.first("level").alias("level")).select("*", ahead).withColumn("season", F.col("week") * 7 % YEAR)
    found = targets.join(seasons, ["dept", "season"], "left").join(ranges, "dept", "left")
    forecast = F.col("level") * F.coalesce("share", F.lit(1.0))
    edges = [forecast * F.coalesce(F.col("range")[k], F.lit(1.0)) for k in (0, 1)]
    return found.select(
        *series, F.date_add(F.lit(first), F.col("week") * 7).alias("date"), forecast.alias("forecast"), F.least(forecast, *edges).alias("low"), F.greatest(forecast, *edges).alias("high")
    )


def assortment_gaps(latest: DataFrame, stores: DataFrame) -> DataFrame:
    """Departments that a store lacks although others of its format carry them, with the weekly sales to expect.

    ``latest`` holds one figure per store, department and week, ``stores`` the clean stores; those without a format take no part. ``share`` is
    the department's part of its carriers' sales in the weeks in which they had it.
    """
    week = Window.partitionBy("store", "date")
    sales = latest.select(*KEY, "weekly_sales").repartition("store", "date").select(
        *KEY, "weekly_sales", F.sum("weekly_sales").over(week).alias("all_depts"), (F.row_number().over(week.orderBy("dept")) == 1).alias("new_week")
    )
    carried = sales.groupBy("store", "dept").agg(F.sum("weekly_sales").alias("amount"), F.sum("all_depts").alias("beside"), F.count_if("new_week").alias("weeks"))
    carried = carried.join(stores.where("type is not null").select("store", "type"), "store")
    present = carried.groupBy("type", "store").agg(F.sum("amount").alias("total"), F.sum("weeks").alias("weeks"), F.collect_set("dept").alias("depts"))
    peers = present.groupBy("type").agg((F.count("*") - 1).alias("n_peers"))
    offered = carried.groupBy("type", "dept").agg(F.count("*").alias("n_carriers"), safe_ratio(F.sum("amount"), F.sum("beside")).alias("share"))
    # A format has as many rows here as departments, and every store takes only those that it lacks.
    formats = offered.groupBy("type").agg(F.collect_list(F.struct("dept", "n_carriers", "share")).alias("offered")).join(peers, "type")
    lacking = F.filter("offered", lambda d: ~F.array_contains("depts", d["dept"]))
    gaps = present.join(formats, "type").select("store", "type", "n_peers", "total", "weeks", F.explode(lacking).alias("gap"))
    return gaps.select(
        "store", "gap.dept", "type", "n_peers", "gap.n_carriers", "gap.share", (F.col("gap.share") * F.col("total").cast("double") / F.col("weeks")).alias("expected_sales")
    )


def control_stores(store_weeks: DataFrame, n_stores: int, matches: int = 5, least_weeks: int = 52) -> DataFrame:
    """For every store, the ``matches`` others whose weekly totals are most correlated with its own.

    ``store_weeks`` holds ``store``, ``date`` and ``total_sales``; ``n_stores`` is about the number of stores and only decides how they are
    dealt. Two stores are compared over the weeks that both have, at least ``least_weeks``; a store whose totals don't vary there matches none.
    Correlations equal to 9 decimals are tied, and the smaller store number goes first.

    A store is one row with its whole series. Stores are dealt into blocks, and each task compares two blocks by products of
    matrices and passes on the best matches alone.
    """
    blocks = -(-max(n_stores, 1) // BLOCK_STORES)
    series = store_weeks.groupBy("store").agg(F.collect_list(F.struct(unix_day("date").alias("day"), F.col("total_sales").cast("double").alias("total"))).alias("w"))
    dealt = series.select("store", F.col("w.day").alias("days"), F.col("w.total").alias("totals"), F.pmod(F.xxhash64("store"), F.lit(blocks)).cast("int").alias("part"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compared(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[rows["part"] == k].reset_index(drop=True) for k in block)
        found = list(_best_matches(low, high, matches, least_weeks))
        if block[0] != block[1]:
            found += _best_matches(high, low, matches, least_weeks)
        return pd.DataFrame(found, columns=["store", "control_store", "n_weeks", "correlation", "rounded"])

    best = met.groupBy("low", "high").applyInPandas(compared, "store long, control_store long, n_weeks long, correlation double, rounded double")
    order = Window.partitionBy("store").orderBy(F.desc("rounded"), "control_store")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= matches).select("store", "rank", "control_store", "n_weeks", "correlation")


def _best_matches(asked: pd.DataFrame, others: pd.DataFrame, matches: int, least_weeks: int) -> Iterator[tuple]:
    if asked.empty or others.empty:
        return
    days = np.unique(np.concatenate([*asked["days"], *others["days"]]))
    x, has_x = _matrix(asked, days)
    y, has_y = _matrix(others, days)
    n = has_x @ has_y.T
    with np.errstate(all="ignore"):
        mean_x, mean_y = x @ has_y.T / n, has_x @ y.T / n
        var_x, var_y = (x * x) @ has_y.T / n - mean_x**2, has_x @ (y * y).T / n - mean_y**2
        r = (x @ y.T / n - mean_x * mean_y) / np.sqrt(var_x * var_y)
    numbers = others["store"].to_numpy()
    enough = (n >= least_weeks) & (asked["store"].to_numpy()[:, None] != numbers)
    # Where little of a series' variation lies in the shared weeks, the sums lose digits; those pairs are done one by one.
    for i, j in np.argwhere(enough & ~(np.minimum(var_x, var_y) > 1e-3)):
        both = (has_x[i] > 0) & (has_y[j] > 0)
        r[i, j] = _correlation(x[i, both], y[j, both])
    r[~enough] = np.nan
    for store, weeks, row in zip(asked["store"], n, np.clip(r, -1, 1)):
        at = np.flatnonzero(~np.isnan(row))
        rounded = np.round(row[at], 9)
        for k in np.lexsort((numbers[at], -rounded))[:matches]:
            yield store, numbers[at[k]], int(weeks[at[k]]), row[at[k]], rounded[k]


def _matrix(stores: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each store's totals, with mean 0 and variance 1, by day, and 1 where it has one."""
    values, has = np.zeros((len(stores), len(days))), np.zeros((len(stores), len(days)))
    for i, (when, totals) in enumerate(zip(stores["days"], stores["totals"])):
        at = np.searchsorted(days, when)
        values[i, at] = (totals - totals.mean()) / (totals.std() if np.ptp(totals) else 1)
        has[i, at] = 1
    return values, has


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson correlation; NaN where either side is the same throughout."""
    if not np.ptp(x) or not np.ptp(y):
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))
