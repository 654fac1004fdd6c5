"""The store-week mart and the analyses that read it.

The mart holds one row per store and week: the latest delivered figures of both feeds and
the store's current format. Restated figures replace earlier ones, so sums never count a week twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.functions import safe_ratio, unix_day
from storeweek.functions.money import MARKDOWNS
from storeweek.operators.deliveries import ORDER, latest_sales, usable
from storeweek.schemas import FEATURE_MEASURES

STORE_WEEK = ["store", "date"]
WEEKS_APART = 364  # days between a week and the same weekday 52 weeks before


def latest_conditions(typed_lines: DataFrame) -> DataFrame:
    """The most recently delivered feature line of each store and week, whole with its nulls, and its arrival as ``features_at``."""
    known = typed_lines.where("store is not null and date is not null")
    best = known.groupBy(*STORE_WEEK).agg(F.max(F.struct(*ORDER, *FEATURE_MEASURES, "isholiday")).alias("w"))
    return best.select(*STORE_WEEK, *(f"w.{m}" for m in FEATURE_MEASURES), F.col("w.isholiday").alias("isholiday"), F.col("w.arrived_at").alias("features_at"))


def store_week_figures(typed_lines: DataFrame) -> DataFrame:
    """Total, number of departments and holiday flag of each store and week, from the latest delivered amounts."""
    # Dealt by store and week from the start: choosing the latest lines and adding them up need no other shuffle.
    dealt = usable(typed_lines).repartition(*STORE_WEEK)
    return latest_sales(dealt).groupBy(*STORE_WEEK).agg(
        F.sum("weekly_sales").alias("total_sales"), F.count("*").alias("n_depts"), F.max("isholiday").alias("isholiday")
    )


def store_week_mart(sales_lines: DataFrame, feature_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per store and week found in either feed.

    ``sales_lines`` and ``feature_lines`` are typed lines with lineage, ``stores`` the clean stores. Weeks without sales have no
    total and no departments, weeks without conditions no measures. The holiday flag is that of the sales where there are any.
    """
    sales = store_week_figures(sales_lines)
    conditions = latest_conditions(feature_lines).withColumnRenamed("isholiday", "_flag")
    weeks = sales.join(conditions, STORE_WEEK, "full").join(stores.select("store", "type", "size"), "store", "left")
    return weeks.select(
        *STORE_WEEK,
        "total_sales",
        F.coalesce("n_depts", F.lit(0)).alias("n_depts"),
        F.coalesce("isholiday", "_flag").alias("isholiday"),
        *FEATURE_MEASURES,
        "features_at",
        "type",
        "size",
    )


def comparable_store_growth(store_weeks: DataFrame) -> DataFrame:
    """Growth of weekly sales against 52 weeks before, over the stores that reported in both weeks.

    ``store_weeks`` are rows of ``store_week_figures``. Weeks without a comparable store are left out.
    """
    before = Window.partitionBy("store").orderBy(unix_day("date")).rangeBetween(-WEEKS_APART, -WEEKS_APART)
    rows = store_weeks.select("date", "total_sales", F.count("*").over(before).alias("same"), F.sum("total_sales").over(before).alias("prior"))
    both = F.col("same") > 0
    weeks = rows.groupBy("date").agg(
        F.count_if(both).alias("n_stores"),
        F.count_if(~both).alias("n_left_out"),
        F.sum(F.when(both, F.col("total_sales"))).cast("decimal(28,2)").alias("sales"),
        F.sum("prior").cast("decimal(28,2)").alias("prior_sales"),
    )
    return weeks.where("n_stores > 0").withColumn("growth", safe_ratio(F.col("sales"), F.col("prior_sales")) - 1)


def markdown_effects(mart: DataFrame) -> DataFrame:
    """How much a store's weekly sales rise per unit of each kind of markdown.

    Least squares over the mart rows with sales and conditions: sales are explained by a constant for each store, the holiday flag and the
    five markdowns, null markdowns counting as 0. ``effect`` is null for a kind whose effect the data leave open, for
    example one that never varies within a store. Always five rows, with ``n_weeks`` in which the kind was given and its total.

    A store's constant drops out when its own means are taken off. What is left are sums of products, exact in cents;
    they are added up over the stores with equally many weeks, and the few sums that remain are solved as fractions.
    Whether an effect is determined is thus never a matter of rounding.
    """
    cents = lambda c: (F.coalesce(F.col(c), F.lit(0)) * 100).cast("decimal(38,0)")
    rows = mart.where("total_sales is not null and features_at is not null")
    names = ["isholiday", *MARKDOWNS, "total_sales"]
    values = rows.select("store", *(cents(c).alias(c) for c in names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    number = lambda c: F.col(c).cast("decimal(38,0)")
    per_store = values.groupBy("store").agg(
        F.count("*").alias("n"),
        *(F.sum(c).alias(c) for c in names),
        *(F.sum(number(a) * number(b)).alias(f"{a}_{b}") for a, b in pairs),
        *(F.count_if(F.col(m) != 0).alias(f"{m}_weeks") for m in MARKDOWNS),
    )
    products = [F.sum(F.col("n") * F.col(f"{a}_{b}") - number(a) * number(b)).alias(f"{a}_{b}") for a, b in pairs]
    given = [F.sum(f"{m}_weeks").alias(f"{m}_weeks") for m in MARKDOWNS]
    # One row for each number of weeks that a store can have.
    sums = per_store.groupBy("n").agg(*products, *given, *(F.sum(m).alias(m) for m in MARKDOWNS)).collect()
    between = {(a, b): sum((Fraction(int(r[f"{a}_{b}"]), r.n) for r in sums), Fraction(0)) for a, b in pairs}
    effects = solved([[between.get((a, b)) or between.get((b, a), Fraction(0)) for b in names] for a in names[:-1]])
    out = []
    for k, m in enumerate(MARKDOWNS, 1):
        total = sum(int(r[m]) for r in sums)
        out.append((k, sum(r[f"{m}_weeks"] for r in sums), total, None if effects[k] is None else float(effects[k])))
    found = mart.sparkSession.createDataFrame(out, "markdown int, n_weeks bigint, total bigint, effect double")
    return found.select("markdown", "n_weeks", (F.col("total").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("total_markdown"), "effect")


def solved(equations: Sequence[Sequence[Fraction]]) -> list[Fraction | None]:
    """The unknowns of linear equations (coefficients, then the right side); None for those left open."""
    rows, pivots = [list(r) for r in equations], []
    width = len(rows[0]) - 1
    for column in range(width):
        at = next((i for i in range(len(pivots), len(rows)) if rows[i][column]), None)
        if at is None:
            continue
        top = len(pivots)
        rows[top], rows[at] = rows[at], rows[top]
        rows[top] = [x / rows[top][column] for x in rows[top]]
        for i, row in enumerate(rows):
            if i != top and row[column]:
                rows[i] = [x - row[column] * y for x, y in zip(row, rows[top])]
        pivots.append(column)
    free = [c for c in range(width) if c not in pivots]
    out: list[Fraction | None] = [None] * width
    for row, column in zip(rows, pivots):
        if not any(row[c] for c in free):
            out[column] = row[-1]
    return out
