"""Deliveries over time: restated figures and the current-amount table.

The delivery order of a line is (arrived_at, file_path, line_no). The latest
(or first) delivery per key is a max (or min) over a struct led by that order,
an aggregate that Spark combines on each partition before the shuffle, so a
key delivered many times never gathers in one task and the result does not
depend on the order in which files are processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.schemas import SALES_FIELDS

KEY = ["store", "dept", "date"]
ORDER = ["arrived_at", "file_path", "line_no"]


def usable(typed_lines: DataFrame) -> DataFrame:
    """The lines that state a figure: store, department, date and amount can all be read."""
    return typed_lines.where(
        F.col("store").isNotNull() & F.col("dept").isNotNull() & F.col("date").isNotNull() & F.col("weekly_sales").isNotNull()
    )


def latest_sales(typed_lines: DataFrame) -> DataFrame:
    """One row per (store, dept, date): the most recently delivered line wins.

    Input: typed sales lines with lineage (see ``clean.type_sales_lines``).
    Output keeps the winner's lineage as ``loaded_at``, ``source_file`` and
    ``source_line`` so that later merges can apply the same rule.
    """
    best = usable(typed_lines).groupBy(*KEY).agg(
        F.max(F.struct(*ORDER, "weekly_sales", "isholiday")).alias("w")
    )
    return best.select(
        *KEY,
        F.col("w.weekly_sales").alias("weekly_sales"),
        F.col("w.isholiday").alias("isholiday"),
        F.col("w.arrived_at").alias("loaded_at"),
        F.col("w.file_path").alias("source_file"),
        F.col("w.line_no").alias("source_line"),
    )


def merge_latest(current: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Merge a batch of typed lines into a current table built by ``latest_sales``.

    Changed keys are updated, new keys inserted and none deleted; replaying a
    batch, or merging batches in any order, gives the same table.
    """
    incoming = usable(batch_lines).select(*KEY, "weekly_sales", "isholiday", *ORDER)
    return latest_sales(_as_lines(current).unionByName(incoming))


def latest_of(tables: DataFrame) -> DataFrame:
    """The current table of the rows of several tables built by ``latest_sales``."""
    return latest_sales(_as_lines(tables))


def _as_lines(current: DataFrame) -> DataFrame:
    return current.select(
        *KEY,
        "weekly_sales",
        "isholiday",
        F.col("loaded_at").alias("arrived_at"),
        F.col("source_file").alias("file_path"),
        F.col("source_line").alias("line_no"),
    )


def changed_figures(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows of ``incoming`` that are new to ``current`` or replace another amount or flag, with the earlier amount as ``before``.

    Both are tables built by ``latest_sales``. A later delivery of the figure that already holds changes nothing.
    """
    order = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in ("loaded_at", "source_file", "source_line")))
    figure = lambda side: F.struct(F.col(f"{side}.weekly_sales"), F.col(f"{side}.isholiday"))
    same_key = [F.col(f"new.{k}") == F.col(f"old.{k}") for k in KEY]
    both = incoming.alias("new").join(current.alias("old"), same_key, "left")
    changed = F.col("old.store").isNull() | ((order("new") > order("old")) & (figure("new") != figure("old")))
    return both.where(changed).select("new.*", F.col("old.weekly_sales").alias("before"))


def current_view(latest: DataFrame) -> DataFrame:
    """The published columns of the current table (lineage dropped)."""
    return latest.select(*KEY, "weekly_sales", "isholiday", "loaded_at")


def sales_corrections(typed_lines: DataFrame) -> DataFrame:
    """Figures restated after first delivery, with first and latest amount."""
    g = usable(typed_lines).groupBy(*KEY).agg(
        F.count_distinct("weekly_sales").alias("n_amounts"),
        F.min(F.struct(*ORDER, "weekly_sales")).alias("_first"),
        F.max(F.struct(*ORDER, "weekly_sales")).alias("_last"),
    )
    return g.where(F.col("n_amounts") >= 2).select(
        *KEY,
        "n_amounts",
        F.col("_first.weekly_sales").alias("first_amount"),
        F.col("_last.weekly_sales").alias("last_amount"),
        (F.col("_last.weekly_sales") - F.col("_first.weekly_sales")).alias("delta"),
    )


def first_arrivals(new: DataFrame, kept: DataFrame, delay: dt.timedelta) -> DataFrame:
    """The clean rows of ``new`` that are no copies: none equal to them arrived within ``delay`` and stayed.

    Both frames hold clean sales rows with ``arrived_at``; ``kept`` are rows that stayed earlier. Equal rows of ``new``
    are taken in order of arrival, and those that arrived together are one. A row without an arrival time counts as arrived in 1970.
    """
    reach = delay // dt.timedelta(microseconds=1)
    arrived, never = F.coalesce(F.unix_micros("arrived_at"), F.lit(0)), F.lit(None).cast("bigint")
    times = new.select(*SALES_FIELDS, arrived.alias("came"), never.alias("held")).unionByName(
        kept.select(*SALES_FIELDS, never.alias("came"), arrived.alias("held"))
    )
    # Copies shrink to their distinct arrival times before the shuffle, so a row sent again and again stays small.
    rows = times.groupBy(*SALES_FIELDS).agg(F.array_sort(F.collect_set("came")).alias("came"), F.collect_set("held").alias("held"))

    def add(stayed, time):
        is_copy = F.exists(F.concat(stayed, F.col("held")), lambda other: F.abs(time - other) <= reach)
        return F.when(is_copy, stayed).otherwise(F.array_append(stayed, time))

    # Most rows came once and need no comparison.
    alone = (F.size("came") <= 1) & (F.size("held") == 0)
    stayed = F.when(alone, F.col("came")).otherwise(F.aggregate("came", F.array().cast("array<bigint>"), add))
    return rows.select(*SALES_FIELDS, F.explode(stayed).alias("time")).select(*SALES_FIELDS, F.timestamp_micros("time").alias("arrived_at"))
