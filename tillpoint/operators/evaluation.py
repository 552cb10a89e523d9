"""Forecast evaluation and post-processing: metrics, walk-forward folds,
blends, the ramp scale, cost from margin ratios and feature drift.

Metrics are single-pass aggregates per key. The Kolmogorov-Smirnov
statistic is computed without collecting samples: values are counted per
(feature, value) and sample, and the two empirical distribution functions
are running sums over the distinct values of each feature, computed across
range partitions so that no feature has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import ks_p_value
from ..session import cut_lineage
from .covariates import horizon_dates
from .sql_common import DAILY


def metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted", keys=("store_id",)) -> DataFrame:
    """n, MAE, RMSE and R2 per key over rows with both values; R2 null for a constant actual."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    d = df.where(a.isNotNull() & p.isNotNull())
    g = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(a - p)).alias("mae"),
                             F.sqrt(F.avg((a - p) * (a - p))).alias("rmse"),
                             F.sum((a - p) * (a - p)).alias("sse"), F.var_pop(a).alias("vp"))
    r2 = F.when(F.col("vp") > 0, 1 - F.col("sse") / (F.col("vp") * F.col("n")))
    return g.select(*keys, "n", "mae", "rmse", r2.alias("r2"))


def naive_forecast(daily: DataFrame, lag: int = 7, keys=("store_id",), y: str = "revenue") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date")
    return daily.select(*keys, "date", F.col(y).cast("double").alias("actual"),
                        F.lag(F.col(y).cast("double"), lag).over(w).alias("predicted"))


def forecast_metrics(daily: DataFrame, lag: int = 7) -> DataFrame:
    return metrics(naive_forecast(daily, lag))


FORECAST_METRICS_SQL = "WITH " + DAILY + """,
p AS (SELECT store_id, CAST(revenue AS DOUBLE) AS a, CAST(lag(revenue, 7) OVER (PARTITION BY store_id ORDER BY date) AS DOUBLE) AS p FROM daily),
g AS (SELECT store_id, count(*) AS n, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
             sum((a - p) * (a - p)) AS sse, var_pop(a) AS vp FROM p WHERE p IS NOT NULL GROUP BY 1)
SELECT store_id, n, mae, rmse, CASE WHEN vp > 0 THEN 1 - sse / (vp * n) END AS r2 FROM g"""


def complete_dates(matrix: DataFrame, required) -> DataFrame:
    """Dates on which every series' row has all ``required`` columns non-null."""
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return matrix.groupBy("date").agg(F.min(ok.cast("int")).alias("ok")).where(F.col("ok") == 1).select("date")


def walk_forward_splits(dates: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds over complete dates; fold i validates the i-th of k equal tail blocks."""
    pos = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("position"))
    n = pos.agg(F.count(F.lit(1)).alias("n"))
    s = F.floor(F.col("n") / (k + 1))
    p = pos.crossJoin(F.broadcast(n)).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start = F.col("n") - (k - F.col("fold") + 1) * s
    end = F.col("n") - (k - F.col("fold")) * s
    role = F.when(F.col("position") < start, "train").when(F.col("position") < end, "valid")
    return (p.withColumn("role", role).where(F.col("role").isNotNull())
            .select(F.col("fold").cast("int"), "date", "position", "role"))


def ensemble_blend(a: DataFrame, b: DataFrame, w: float = 0.7, keys=("store_id",)) -> DataFrame:
    """w * a + (1 - w) * b, matched on keys and date."""
    j = a.select(*keys, "date", F.col("forecast").alias("a")).join(
        b.select(*keys, "date", F.col("forecast").alias("b")), [*keys, "date"])
    j = j.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return j.select(*keys, "date", "a", "b", (F.lit(w) * F.col("a") + F.lit(1 - w) * F.col("b")).alias("blend"))


ENSEMBLE_BLEND_SQL = "WITH " + DAILY + """,
p AS (SELECT store_id, date, CAST(lag(revenue, 7) OVER w AS DOUBLE) AS a, CAST(lag(revenue, 364) OVER w AS DOUBLE) AS b
      FROM daily WINDOW w AS (PARTITION BY store_id ORDER BY date))
SELECT store_id, date, a, b, 0.7 * a + 0.3 * b AS blend FROM p WHERE a IS NOT NULL AND b IS NOT NULL"""


def lagged_forecast(daily: DataFrame, lag: int, keys=("store_id",), y: str = "revenue") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date")
    return daily.select(*keys, "date", F.lag(F.col(y).cast("double"), lag).over(w).alias("forecast"))


def ramp(date_col, t0, t1, s0: float, s1: float):
    """s0 + (s1 - s0) * clamp((date - t0) / (t1 - t0), 0, 1)."""
    frac = F.datediff(date_col, t0) / F.greatest(F.datediff(t1, t0), F.lit(1))
    frac = F.least(F.lit(1.0), F.greatest(F.lit(0.0), frac))
    return F.lit(s0) + F.lit(s1 - s0) * frac


def seasonal_naive_horizon(daily: DataFrame, days: int = 548, keys=("store_id",)) -> DataFrame:
    """Horizon rows per series with base = the series' value ``days`` days earlier."""
    hz = daily.select(*keys).distinct().crossJoin(F.broadcast(horizon_dates(daily, days)))
    past = daily.select(*keys, F.date_add("date", days).alias("date"), F.col("revenue").cast("double").alias("base"))
    return hz.join(past, [*keys, "date"], "left")


def ramp_scale(forecast: DataFrame, s0: float = 1.4643, s1: float = 1.5057, value: str = "base") -> DataFrame:
    """Multiply a horizon forecast by a linear ramp from its first to its last date."""
    ends = forecast.agg(F.min("date").alias("t0"), F.max("date").alias("t1"))
    f = forecast.crossJoin(F.broadcast(ends)).withColumn("scale", ramp(F.col("date"), F.col("t0"), F.col("t1"), s0, s1))
    return f.select("store_id", "date", F.col(value).alias(value), "scale", (F.col(value) * F.col("scale")).alias("scaled"))


RAMP_SQL = DAILY + """,
L AS (SELECT max(date) AS last FROM daily),
hz AS (SELECT s.store_id, CAST(d AS DATE) AS date FROM (SELECT DISTINCT store_id FROM daily) s,
       (SELECT unnest(generate_series(last + INTERVAL 1 DAY, last + INTERVAL 548 DAY, INTERVAL 1 DAY)) AS d FROM L)),
rs AS (SELECT hz.store_id, hz.date, CAST(d.revenue AS DOUBLE) AS base,
              1.4643 + (1.5057 - 1.4643) * least(1.0, greatest(0.0, datediff('day', L.last + INTERVAL 1 DAY, hz.date) / 547.0)) AS scale
       FROM hz CROSS JOIN L LEFT JOIN daily d ON d.store_id = hz.store_id AND d.date = hz.date - INTERVAL 548 DAY)"""

RAMP_SCALE_SQL = "WITH " + RAMP_SQL + " SELECT store_id, date, base, scale, base * scale AS scaled FROM rs"


def cost_ratios(daily: DataFrame, keys=("store_id",)) -> DataFrame:
    """sum(cogs) / sum(revenue) per key and calendar month; null when revenue sums to 0."""
    return daily.groupBy(*keys, F.month("date").cast("int").alias("month")).agg(
        F.try_divide(F.sum("cogs").cast("double"), F.sum("revenue").cast("double")).alias("ratio"))


def cogs_from_margin(forecast: DataFrame, ratios: DataFrame, value: str = "scaled", keys=("store_id",)) -> DataFrame:
    f = forecast.withColumn("month", F.month("date").cast("int")).join(ratios, [*keys, "month"], "left")
    cogs = F.greatest(F.lit(0.0), F.col(value) * F.col("ratio"))
    return f.select(*keys, "date", F.col(value).alias("revenue"), "ratio", F.when(F.col("ratio").isNotNull(), cogs).alias("cogs"))


COGS_FROM_MARGIN_SQL = "WITH " + RAMP_SQL + """,
r AS (SELECT store_id, CAST(month(date) AS INT) AS month, CAST(sum(cogs) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS ratio
      FROM daily GROUP BY 1, 2)
SELECT rs.store_id, rs.date, base * scale AS revenue, r.ratio, greatest(0.0, base * scale * r.ratio) AS cogs
FROM rs LEFT JOIN r ON r.store_id = rs.store_id AND r.month = month(rs.date)"""


def forecast_summary(scaled: DataFrame) -> DataFrame:
    return scaled.groupBy("store_id", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("base").alias("mean_base"), F.avg("scaled").alias("mean_scaled"),
        F.min("scaled").alias("min_scaled"), F.max("scaled").alias("max_scaled"))


FORECAST_SUMMARY_SQL = "WITH " + RAMP_SQL + """
SELECT store_id, CAST(year(date) AS INT) AS year, count(*) AS n_days, avg(base) AS mean_base, avg(base * scale) AS mean_scaled,
       min(base * scale) AS min_scaled, max(base * scale) AS max_scaled FROM rs GROUP BY 1, 2"""


def _largest_cdf_gap(batches):
    """Per feature in one sorted partition: the largest |F_a - F_b| after each distinct value."""
    state = {}
    for pdf in batches:
        for f, g in pdf.groupby("feature", sort=False):
            st = state.get(f) or [float(g["oa"].iloc[0]), float(g["ob"].iloc[0]), 0.0,
                                  float(g["na"].iloc[0]), float(g["nb"].iloc[0])]
            ca = st[0] + g["a"].to_numpy(dtype="float64").cumsum()
            cb = st[1] + g["b"].to_numpy(dtype="float64").cumsum()
            if st[3] > 0 and st[4] > 0:
                st[2] = max(st[2], float(np.abs(ca / st[3] - cb / st[4]).max()))
            st[0], st[1] = float(ca[-1]), float(cb[-1])
            state[f] = st
    yield pd.DataFrame({"feature": list(state), "d": [v[2] for v in state.values()]}, columns=["feature", "d"])


def ks_statistics(counts: DataFrame) -> DataFrame:
    """KS statistic per feature from (feature, v, a, b) counts of distinct values in two samples.

    The distribution functions are prefix sums in value order. A window per
    feature would put every distinct value of a feature in one task, so the
    counts are range-partitioned on (feature, v), sorted and checkpointed; a
    heavy feature then spans many partitions. Each partition's totals give
    its starting offsets (a table of at most partitions + features rows,
    broadcast), and one pass over the sorted partitions finds the largest
    gap. Returns feature, n_train, n_test, statistic.
    """
    s = cut_lineage(counts.repartitionByRange("feature", "v").sortWithinPartitions("feature", "v")).withColumn(
        "pid", F.spark_partition_id())
    tot = s.groupBy("feature", "pid").agg(F.sum("a").alias("pa"), F.sum("b").alias("pb"))
    before = Window.partitionBy("feature").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    allf = Window.partitionBy("feature")
    off = tot.select("feature", "pid", F.coalesce(F.sum("pa").over(before), F.lit(0)).alias("oa"),
                     F.coalesce(F.sum("pb").over(before), F.lit(0)).alias("ob"),
                     F.sum("pa").over(allf).alias("na"), F.sum("pb").over(allf).alias("nb"))
    joined = s.join(F.broadcast(off), ["feature", "pid"]).sortWithinPartitions("feature", "v")
    gaps = (joined.select("feature", "v", "a", "b", "oa", "ob", "na", "nb")
            .mapInPandas(_largest_cdf_gap, "feature string, d double")
            .groupBy("feature").agg(F.max("d").alias("statistic")))
    sizes = off.groupBy("feature").agg(F.max("na").alias("n_train"), F.max("nb").alias("n_test"))
    return sizes.join(gaps, "feature")


def feature_drift_ks(matrix: DataFrame, features, alpha: float = 0.05, lookback: int = 365) -> DataFrame:
    """Two-sample KS per feature: the year before the last year against the last year."""
    last = matrix.agg(F.max("date").alias("L"))
    m = matrix.crossJoin(F.broadcast(last))
    sample = (F.when(F.col("date") > F.date_sub("L", lookback), F.lit("test"))
              .when(F.col("date") > F.date_sub("L", 2 * lookback), F.lit("train")))
    long = (m.withColumn("sample", sample).where(F.col("sample").isNotNull())
            .select("sample", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                                   for f in features])).alias("p"))
            .select("sample", "p.feature", "p.v").where(F.col("v").isNotNull() & ~F.isnan("v")))
    counts = long.groupBy("feature", "v").agg(F.count_if(F.col("sample") == "train").alias("a"),
                                              F.count_if(F.col("sample") == "test").alias("b"))
    st = ks_statistics(counts).where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    n_eff = F.col("n_train") * F.col("n_test") / (F.col("n_train") + F.col("n_test"))
    st = st.withColumn("p_value", ks_p_value(F.col("statistic"), n_eff.cast("double")))
    return (st.withColumn("drifted", F.col("p_value") < alpha)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("statistic"), "feature")).cast("int"))
            .select("feature", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "statistic", "p_value",
                    "drifted", "rank"))
