"""Learned answers: store segments and a weekly sales model.

Both learn from aggregates (one row per store, per store-department, per
department-week of year), so the training sets are small however many sales
lines there are, and scoring is a join of the rows to score with those small
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.operators import reports


# ---------------------------------------------------------------- store segments
def store_segment_features(sales: DataFrame, min_weeks: int = 13) -> DataFrame:
    """Per store with enough positive weeks: x1 = log10 of its mean weekly total and
    x2 = coefficient of variation, both standardised across stores (population sd)."""
    w = reports.store_week_totals(sales).where(F.col("total_sales") > 0)
    x = F.col("total_sales").cast("double")
    per_store = (
        w.groupBy("store")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("m"), F.stddev_samp(x).alias("sd"))
        .where(F.col("n") >= min_weeks)
        .select("store", F.log10("m").alias("r1"), (F.col("sd") / F.col("m")).alias("r2"))
    )
    # Four scalars: the standardisation constants.
    st = per_store.agg(
        F.avg("r1").alias("a1"), F.stddev_pop("r1").alias("s1"), F.avg("r2").alias("a2"), F.stddev_pop("r2").alias("s2")
    ).first()
    s1 = st["s1"] or 1.0
    s2 = st["s2"] or 1.0
    return per_store.select(
        "store",
        ((F.col("r1") - F.lit(st["a1"] or 0.0)) / F.lit(s1)).alias("x1"),
        ((F.col("r2") - F.lit(st["a2"] or 0.0)) / F.lit(s2)).alias("x2"),
    )


def store_segments(sales: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """Stores grouped into ``k`` segments by standardised sales level and volatility.

    Lloyd's k-means (Spark MLlib) is run to a fixed point (tolerance 0), so every
    centre is the mean of its stores and every store is nearest its own centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = store_segment_features(sales).persist()
    n = feats.count()
    if n == 0:
        feats.unpersist()
        return feats.withColumn("segment", F.lit(None).cast("int"))
    kk = max(1, min(k, n))
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(feats)
    if kk == 1:
        return feats.withColumn("segment", F.lit(0))
    for attempt in range(5):
        model = KMeans(k=kk, seed=seed + attempt, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="p").fit(vec)
        out = model.transform(vec).select("store", "x1", "x2", F.col("p").cast("int").alias("segment"))
        if is_fixed_point(out, kk):
            return out
    raise RuntimeError("k-means found no fixed point: some store is nearer to another segment's centre than to its own")


def is_fixed_point(segments: DataFrame, k: int, tol: float = 1e-9) -> bool:
    """All ``k`` segments are non-empty and every store is no farther from its
    segment's mean than from any other segment's mean (within ``tol``)."""
    centres = segments.groupBy("segment").agg(F.avg("x1").alias("c1"), F.avg("x2").alias("c2")).collect()
    if len(centres) != k:
        return False
    own = segments.join(
        segments.sparkSession.createDataFrame([(r["segment"], r["c1"], r["c2"]) for r in centres], "segment int, c1 double, c2 double"),
        "segment",
    )
    dist = lambda c1, c2: F.sqrt((F.col("x1") - F.lit(c1)) ** 2 + (F.col("x2") - F.lit(c2)) ** 2)
    nearest = F.least(*[dist(r["c1"], r["c2"]) for r in centres])
    own_dist = F.sqrt((F.col("x1") - F.col("c1")) ** 2 + (F.col("x2") - F.col("c2")) ** 2)
    return own.where(own_dist > nearest + F.lit(tol)).limit(1).count() == 0


# ---------------------------------------------------------------- weekly sales model
def model_rows(sales_features: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows with a known amount, with store type and size and the ISO week of year."""
    return (
        sales_features.where(F.col("weekly_sales").isNotNull())
        .join(stores.select("store", "type", "size"), "store", "left")
        .withColumn("y", F.col("weekly_sales").cast("double"))
        .withColumn("woy", F.weekofyear("date"))
        .withColumn("yr", F.year("date"))
    )


def fit_weekly_sales_model(train: DataFrame):
    """A multiplicative model: store-department level x department seasonal ratio
    by ISO week (which also carries the holiday weeks) x store growth in the
    latest training year. Returns the small fitted tables.

    Further factors on the residual (department x holiday flag, department x
    promotion week, store type x week) were tried and raised the held-out
    error, so the model keeps to these three."""
    global_mean = train.agg(F.avg("y")).first()[0] or 0.0
    level_sd = train.groupBy("store", "dept").agg(F.avg("y").alias("l_sd"))
    level_d = train.groupBy("dept").agg(F.avg("y").alias("l_d"))
    base = F.coalesce(F.col("l_sd"), F.col("l_d"), F.lit(global_mean))
    with_base = train.join(level_sd, ["store", "dept"], "left").join(level_d, "dept", "left").withColumn("b", base)
    seasonal = with_base.groupBy("dept", "woy").agg(
        F.try_divide(F.sum("y"), F.sum("b")).alias("season")
    )
    last_year = train.agg(F.max("yr")).first()[0]
    growth = (
        with_base.where(F.col("yr") == last_year)
        .groupBy("store")
        .agg(F.try_divide(F.sum("y"), F.sum("b")).alias("growth"))
    )
    return {"global_mean": global_mean, "level_sd": level_sd, "level_d": level_d, "seasonal": seasonal, "growth": growth}


def predict_weekly_sales(model: dict, rows: DataFrame) -> DataFrame:
    base = F.coalesce(F.col("l_sd"), F.col("l_d"), F.lit(model["global_mean"]))
    scored = (
        rows.join(model["level_sd"], ["store", "dept"], "left")
        .join(model["level_d"], "dept", "left")
        .join(model["seasonal"], ["dept", "woy"], "left")
        .join(model["growth"], "store", "left")
    )
    pred = base * F.coalesce(F.col("season"), F.lit(1.0)) * F.coalesce(F.col("growth"), F.lit(1.0))
    return scored.select("store", "dept", "date", F.col("y").alias("actual"), pred.alias("predicted"))


def weekly_sales_model(sales_features: DataFrame, stores: DataFrame, test_year: int = 2024) -> DataFrame:
    """Learn weekly department sales on the weeks before ``test_year`` and predict
    every row of that year (the held-out year)."""
    rows = model_rows(sales_features, stores)
    train = rows.where(F.col("yr") < test_year)
    test = rows.where(F.col("yr") == test_year)
    return predict_weekly_sales(fit_weekly_sales_model(train), test)
