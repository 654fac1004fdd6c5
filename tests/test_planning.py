"""Forecasts, their training table, missing departments and control stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeweek.operators import deliveries, planning, sql
from storeweek.plans import inputs

LINES = "file_path string, line_no int, arrived_at timestamp, store bigint, dept int, date date, weekly_sales decimal(18,2), isholiday int"


def test_a_later_file_changes_only_later_inputs(spark, small_dir):
    """A correction of every figure, landing mid 2022, leaves what was known before as it was."""
    lines, features = inputs.typed_sales_lines(spark, small_dir), inputs.typed_feature_lines(spark, small_dir)
    landed = dt.datetime(2022, 6, 1, 12)
    again = lines.withColumns({"arrived_at": F.lit(landed), "file_path": F.lit("late"), "weekly_sales": (F.col("weekly_sales") + 1).cast("decimal(18,2)")})
    known = lambda l: {tuple(r) for r in planning.forecast_training_table(l, features).where("date < '2022-06-02'").select(*deliveries.KEY, *planning.LAGS).collect()}
    assert known(lines) == known(lines.unionByName(again))


def test_forecast_beats_last_year_and_its_range_holds(spark, mid_dir):
    as_of = dt.datetime(2023, 10, 1)
    lines = inputs.typed_sales_lines(spark, mid_dir)
    rows = {(r.store, r.dept, r.date): r for r in planning.demand_forecast(lines, as_of).collect()}
    figures = lambda l: {(r.store, r.dept, r.date): float(r.weekly_sales) for r in deliveries.latest_sales(l).collect()}
    actual, known = figures(lines), figures(lines.where(lines.arrived_at < as_of))
    active = {k[:2] for k in known if (k[2].year, k[2].month) == (2023, 9)}
    fridays = [dt.date(2023, 10, 6) + dt.timedelta(7 * k) for k in range(13)]
    assert set(rows) == {(*s, d) for s in active for d in fridays}
    assert all(r.low <= r.forecast <= r.high for r in rows.values())
    last = {}
    for (store, dept, date), amount in sorted(known.items()):
        last[store, dept] = amount
    judged = [k for k in rows if k in actual]
    before = lambda k: known.get((k[0], k[1], k[2] - dt.timedelta(364)), last[k[:2]])
    error = np.mean([abs(rows[k].forecast - actual[k]) for k in judged])
    naive = np.mean([abs(before(k) - actual[k]) for k in judged])
    within = np.mean([rows[k].low <= actual[k] <= rows[k].high for k in judged])
    assert error < naive, (error, naive)
    assert 0.7 <= within <= 0.9, within


def made_up_weeks(stores):
    day = dt.date(2022, 1, 7)
    return [(s, day + dt.timedelta(7 * k), Decimal(int(v))) for s, values in stores.items() for k, v in enumerate(values) if v is not None]


def test_control_stores_in_several_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    season = rng.integers(100, 900, 80)
    stores = {s: season * (s + 1) + rng.integers(0, 40 * (s + 1) * (s + 1), 80) for s in range(12)}
    stores[20] = [5] * 80  # never varies
    stores[21] = [None] * 40 + list(season[40:])  # too few weeks
    stores[22] = [7] * 79 + [10**9]  # varies in one week alone
    stores[23] = [*season[:79], None]  # lacks that week
    schema = "store bigint, date date, total_sales decimal(28,2)"
    found = []
    for size in (1000, 4):
        monkeypatch.setattr(planning, "BLOCK_STORES", size)
        found.append({(r.store, r.rank): (r.control_store, r.n_weeks, round(r.correlation, 9)) for r in planning.control_stores(spark.createDataFrame(made_up_weeks(stores), schema), len(stores)).collect()})
    assert found[0] == found[1]
    matched = {s for s, _ in found[0]} | {c for c, _, _ in found[0].values()}
    assert not matched & {20, 21} and (22, 1) in found[0]
    assert 22 not in {found[0][23, k][0] for k in range(1, 6)}
    for a in (0, 5):
        expected = sorted((-round(np.corrcoef(stores[a], stores[b])[0, 1], 9), b) for b in range(12) if b != a)
        others = [found[0][a, k][0] for k in range(1, 6) if found[0][a, k][0] != 23]
        assert others == [b for _, b in expected][: len(others)]
