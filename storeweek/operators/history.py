"""What was known when: versions of sales figures, and store formats over time.

Both keep the time from which a value held, so that a report of an earlier day can be made
again, and a later change leaves earlier weeks as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.functions import unix_day
from storeweek.functions.calendar import MICROS_PER_DAY
from storeweek.operators.clean import normalize_type
from storeweek.operators.deliveries import KEY, ORDER, usable


def sales_history(typed_lines: DataFrame) -> DataFrame:
    """Every version of each (store, dept, date) figure with the time it was in force.

    ``typed_lines`` are typed sales lines with lineage. Of lines delivered at the same time, the last in
    delivery order counts. An unbroken run of equal amounts and flags is one version, from the arrival
    of its first line (``valid_from``) to that of the next version (``valid_to``, null for the current one); a
    figure that returns is a new version. The order in which files are read changes nothing.

    All steps look along the same sorted series, so the lines are shuffled and sorted once.
    """
    series = Window.partitionBy(*KEY).orderBy(*ORDER)
    lines = usable(typed_lines).withColumn("_next", F.lead("arrived_at").over(series))
    counting = lines.where(~F.col("_next").eqNullSafe(F.col("arrived_at")))
    figure = F.struct("weekly_sales", "isholiday")
    starts = counting.withColumn("_before", F.lag(figure).over(series)).where(~F.col("_before").eqNullSafe(figure))
    return starts.select(
        *KEY,
        F.row_number().over(series).alias("version"),
        "weekly_sales",
        "isholiday",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(series).alias("valid_to"),
    )


def sales_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The figures as they stood at ``moment``: what the latest-delivery table held then."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *KEY, "weekly_sales", "isholiday"
    )


def format_periods(store_rows: DataFrame) -> DataFrame:
    """``store``, ``type`` and the period, in microseconds since 1970 (UTC), in which the store had that format.

    ``store_rows`` are exported rows of the store table. The first known format also holds for the time before it.
    Rows without a format are ignored; of several with one time, the greatest format counts.
    """
    rows = store_rows.select(F.col("store").cast("bigint").alias("store"), normalize_type(F.col("type")).alias("type"), F.unix_micros("updated_at").alias("since"))
    rows = rows.where("type is not null").groupBy("store", "since").agg(F.max("type").alias("type"))
    series = Window.partitionBy("store").orderBy("since")
    earliest, latest = F.lit(-(2**63)), F.lit(2**63 - 1)
    return rows.select(
        "store",
        "type",
        F.when(F.row_number().over(series) == 1, earliest).otherwise(F.col("since")).alias("since"),
        F.coalesce(F.lead("since").over(series), latest).alias("until"),
    )


def sales_by_format_at_the_time(store_weeks: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Sales per year and store format, each week counted under the format its store had when the week's date began (UTC).

    ``store_weeks`` are store-week totals. Stores without a known format form rows of their own, with a null type.
    """
    weeks = store_weeks.where("total_sales is not null").select("store", "date", "total_sales", (unix_day("date") * F.lit(MICROS_PER_DAY)).alias("begins"))
    periods = format_periods(store_rows)
    # A store's periods follow each other without overlap, so each week meets one row at most.
    found = weeks.join(periods, (weeks.store == periods.store) & (weeks.begins >= periods.since) & (weeks.begins < periods.until), "left").select(
        F.year("date").alias("year"), "type", weeks.store, "total_sales"
    )
    per_store = found.groupBy("year", "type", "store").agg(F.count("*").alias("weeks"), F.sum("total_sales").alias("total"))
    total = F.sum("total").cast("decimal(28,2)")
    return per_store.groupBy("year", "type").agg(
        F.count("*").alias("n_stores"),
        F.sum("weeks").alias("n_store_weeks"),
        total.alias("total_sales"),
        (total.cast("double") / F.sum("weeks")).alias("avg_store_week"),
    )
