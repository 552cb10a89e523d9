"""Decomposition and short-horizon forecasts of monthly return rates per category.

The monthly series per category is bounded by the calendar (about 12 rows a
year), so after the counts are aggregated in Spark everything here is either
a window over one category's months or a grouped map over them.

* Classical stand-in (pure Spark): centred 2x12 moving average as trend and
  mean detrended value per calendar month as the seasonal index.
* Robust STL (Cleveland et al., 1990) and additive Holt-Winters with fitted
  smoothing weights run in NumPy inside ``applyInPandas``.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import first_of_month


def category_return_series(refunds: DataFrame, lines: DataFrame, orders: DataFrame, catalog: DataFrame,
                           min_months: int = 24) -> DataFrame:
    """(category, month, pos, rate): monthly returns over lines, interior gaps filled linearly."""
    cat = catalog.select("product_id", "category")
    r = (refunds.groupBy("product_id", first_of_month("return_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
         .join(cat, "product_id").groupBy("category", "month").agg(F.sum("n").alias("n_returns")))
    ln = (lines.select("order_id", "product_id").join(orders.select("order_id", "order_date"), "order_id")
          .groupBy("product_id", first_of_month("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
          .join(cat, "product_id").groupBy("category", "month").agg(F.sum("n").alias("n_lines")))
    rate = r.join(ln, ["category", "month"]).select("category", "month", (F.col("n_returns") / F.col("n_lines")).alias("raw"))
    span = rate.groupBy("category").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    grid = span.select("category", "m0", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    s = (grid.join(rate, ["category", "month"], "left")
         .withColumn("pos", F.months_between("month", "m0").cast("int")))
    w = Window.partitionBy("category").orderBy("pos")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    pv = F.last("raw", ignorenulls=True).over(before)
    pp = F.last(F.when(F.col("raw").isNotNull(), F.col("pos")), ignorenulls=True).over(before)
    nv = F.first("raw", ignorenulls=True).over(after)
    nposc = F.first(F.when(F.col("raw").isNotNull(), F.col("pos")), ignorenulls=True).over(after)
    s = s.withColumn("pv", pv).withColumn("pp", pp).withColumn("nv", nv).withColumn("np_", nposc)
    filled = F.when(F.col("raw").isNotNull(), F.col("raw")).otherwise(
        F.col("pv") + (F.col("nv") - F.col("pv")) * (F.col("pos") - F.col("pp")) / (F.col("np_") - F.col("pp")))
    s = s.withColumn("rate", filled).withColumn("n_months", F.count(F.lit(1)).over(Window.partitionBy("category")))
    return s.where(F.col("n_months") >= min_months).select("category", "month", "pos", "rate")


def classical_parts(series: DataFrame, period: int = 12) -> DataFrame:
    """Centred 2x12 moving-average trend, seasonal index and residual."""
    half = period // 2
    w = Window.partitionBy("category").orderBy("pos")
    inner = F.sum("rate").over(w.rowsBetween(-(half - 1), half - 1))
    ends = F.lag("rate", half).over(w) + F.lead("rate", half).over(w)
    trend = (inner + 0.5 * ends) / period
    p = series.withColumn("trend", trend).withColumn("cm", F.month("month").cast("int"))
    idx = (p.groupBy("category", "cm").agg(F.avg(F.col("rate") - F.col("trend")).alias("raw_index")))
    idx = idx.withColumn("index", F.col("raw_index") - F.avg("raw_index").over(Window.partitionBy("category")))
    return (p.join(idx.select("category", "cm", "index"), ["category", "cm"], "left")
            .withColumn("resid", F.col("rate") - F.col("trend") - F.col("index")))


def decomposition_summary(parts: DataFrame) -> DataFrame:
    per = parts.select("category", F.col("cm").alias("month"), F.col("index").alias("effect")).distinct()
    trend = parts.groupBy("category").agg((F.regr_slope("trend", F.col("pos").cast("double")) * 12).alias("slope_per_year"))
    cw = Window.partitionBy("category")
    out = (per.join(trend, "category")
           .withColumn("direction", F.when(F.col("slope_per_year") > 0, "up").when(F.col("slope_per_year") < 0, "down")
                       .otherwise("flat"))
           .withColumn("peak_month", F.first("month").over(cw.orderBy(F.desc("effect"), "month")
                                                            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
           .withColumn("trough_month", F.first("month").over(cw.orderBy(F.asc("effect"), "month")
                                                              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
           .withColumn("amplitude", F.max("effect").over(cw) - F.min("effect").over(cw)))
    return out.select("category", F.col("month").cast("int"), "effect", "slope_per_year", "direction",
                      F.col("peak_month").cast("int"), F.col("trough_month").cast("int"), "amplitude")


def residual_anomalies(parts: DataFrame, k: float = 2.0, sigma: DataFrame | None = None) -> DataFrame:
    """Months with |resid| > k * sigma; sigma defaults to the residuals' sample deviation per category."""
    if sigma is None:
        sigma = parts.groupBy("category").agg(F.stddev_samp("resid").alias("sigma"))
    j = parts.where(F.col("resid").isNotNull()).join(sigma, "category")
    return (j.where(F.abs("resid") > k * F.col("sigma"))
            .select("category", "month", "rate", "trend", "resid", "sigma", (F.col("resid") / F.col("sigma")).alias("z")))


def drift_forecast(series: DataFrame, horizon: int = 6) -> DataFrame:
    g = series.groupBy("category").agg(F.regr_slope("rate", F.col("pos").cast("double")).alias("slope"),
                                       F.max_by("rate", "pos").alias("last"), F.max("month").alias("last_month"))
    h = g.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return h.select("category", F.col("h").cast("int"), F.add_months("last_month", F.col("h")).alias("month"),
                    (F.col("last") + F.col("h") * F.col("slope")).alias("forecast"), "slope", "last")


# ---- robust STL -------------------------------------------------------------------------------------------

def _loess(x: np.ndarray, y: np.ndarray, w: np.ndarray, xq: np.ndarray, span: int, degree: int = 1) -> np.ndarray:
    n = len(x)
    q = min(span, n)
    out = np.empty(len(xq))
    for i, x0 in enumerate(xq):
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        if span > n:
            h += (span - n) / 2.0
        h = max(h, 1e-12)
        u = np.clip(d / h, 0, 1)
        k = (1 - u ** 3) ** 3 * w
        if k.sum() <= 0:
            k = (1 - u ** 3) ** 3  # every neighbour down-weighted to 0: fall back to distance weights
        if k.sum() <= 0:
            out[i] = np.nan
            continue
        if degree == 0:
            out[i] = (k * y).sum() / k.sum()
            continue
        xm = (k * x).sum() / k.sum()
        var = (k * (x - xm) ** 2).sum()
        b = (k * (x - xm) * (y - (k * y).sum() / k.sum())).sum() / var if var > 0 else 0.0
        out[i] = (k * y).sum() / k.sum() + b * (x0 - xm)
    return out


def _ma(x: np.ndarray, n: int) -> np.ndarray:
    c = np.convolve(x, np.ones(n) / n, mode="valid")
    return c


def stl(y: np.ndarray, period: int = 12, seasonal: int = 7, trend: int | None = None, low_pass: int | None = None,
        robust: bool = True, inner: int = 2, outer: int = 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seasonal-trend decomposition by loess; returns (trend, seasonal, resid)."""
    n = len(y)
    if trend is None:
        trend = int(np.ceil(1.5 * period / (1 - 1.5 / seasonal)))
        trend += (trend % 2 == 0)
    if low_pass is None:
        low_pass = period + (period % 2 == 0)
    rw = np.ones(n)
    tr = np.zeros(n)
    se = np.zeros(n)
    idx = np.arange(n, dtype=float)
    for it in range(outer if robust else 1):
        for _ in range(inner):
            detr = y - tr
            cyc = np.zeros(n + 2 * period)
            for s in range(period):
                pos = np.arange(s, n, period)
                xs = np.arange(len(pos), dtype=float)
                xq = np.arange(-1, len(pos) + 1, dtype=float)
                sm = _loess(xs, detr[pos], rw[pos], xq, seasonal, degree=1)
                cyc[np.arange(len(xq)) * period + s] = sm
            lp = _ma(_ma(_ma(cyc, period), period), 3)
            lp = _loess(idx, lp, np.ones(n), idx, low_pass, degree=1)
            se = cyc[period:period + n] - lp
            tr = _loess(idx, y - se, rw, idx, trend, degree=1)
        if robust:
            r = np.abs(y - tr - se)
            h = 6 * np.median(r)
            if h <= 1e-12 * (np.abs(y).mean() + 1e-300):
                rw = np.ones(n)  # an exact fit leaves nothing to down-weight
            else:
                rw = (1 - np.clip(r / h, 0, 1) ** 2) ** 2
    return tr, se, y - tr - se


def stl_decompose(series: DataFrame, period: int = 12) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        y = pdf["rate"].to_numpy(float)
        if len(y) < 2 * period:
            return pd.DataFrame(columns=["category", "month", "rate", "trend", "seasonal", "resid"])
        t, s, r = stl(y, period)
        return pd.DataFrame({"category": pdf["category"].to_numpy(), "month": pdf["month"].to_numpy(), "rate": y,
                             "trend": t, "seasonal": s, "resid": r})
    return series.groupBy("category").applyInPandas(
        run, "category string, month date, rate double, trend double, seasonal double, resid double")


# ---- additive Holt-Winters ------------------------------------------------------------------------------

def holt_winters_fit(y: np.ndarray, period: int, alpha: float, beta: float, gamma: float):
    """One-step-ahead errors and final state of additive Holt-Winters."""
    level = y[:period].mean()
    trend = (y[period:2 * period].mean() - y[:period].mean()) / period if len(y) >= 2 * period else 0.0
    season = y[:period] - level
    errs = np.empty(len(y))
    for t in range(len(y)):
        s = season[t % period]
        f = level + trend + s
        errs[t] = y[t] - f
        new_level = alpha * (y[t] - s) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        season[t % period] = gamma * (y[t] - new_level) + (1 - gamma) * s
        level = new_level
    return errs, level, trend, season, len(y)


HW_GRID = tuple(np.round(np.arange(0.05, 1.0, 0.1), 2))


def holt_winters_forecast(series: DataFrame, period: int = 12, horizon: int = 6, z: float = 1.28) -> DataFrame:
    """Grid-fitted additive Holt-Winters per category, with a z * error-deviation band floored at 0."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        y = pdf["rate"].to_numpy(float)
        cols = ["category", "h", "month", "forecast", "lower", "upper", "alpha", "beta", "gamma", "sigma"]
        if len(y) < 2 * period:
            return pd.DataFrame(columns=cols)
        best = None
        for a, b, g in itertools.product(HW_GRID, HW_GRID, HW_GRID):
            errs, *state = holt_winters_fit(y, period, a, b, g)
            sse = float((errs[period:] ** 2).sum())
            if best is None or sse < best[0]:
                best = (sse, a, b, g, errs, state)
        _, a, b, g, errs, (level, trend, season, n) = best
        sigma = float(np.std(errs[period:], ddof=1))
        last = pd.Timestamp(pdf["month"].iloc[-1])
        rows = []
        for h in range(1, horizon + 1):
            f = level + h * trend + season[(n + h - 1) % period]
            rows.append([pdf["category"].iloc[0], h, (last + pd.DateOffset(months=h)).date(), f,
                         max(0.0, f - z * sigma), f + z * sigma, a, b, g, sigma])
        return pd.DataFrame(rows, columns=cols)
    return series.groupBy("category").applyInPandas(
        run, "category string, h int, month date, forecast double, lower double, upper double, alpha double, "
             "beta double, gamma double, sigma double")


def _series_sql():
    from .sql_common import CURRENT_ORDERS, LINES
    return "WITH " + CURRENT_ORDERS + "," + LINES + """,
r AS (SELECT c.category, CAST(date_trunc('month', f.return_date) AS DATE) AS month, count(*) AS n_returns
      FROM refunds f JOIN catalog c USING (product_id) GROUP BY 1, 2),
l AS (SELECT c.category, CAST(date_trunc('month', co.order_date) AS DATE) AS month, count(*) AS n_lines
      FROM ln JOIN co USING (order_id) JOIN catalog c USING (product_id) GROUP BY 1, 2),
rt AS (SELECT category, month, n_returns / n_lines AS raw FROM r JOIN l USING (category, month)),
sp AS (SELECT category, min(month) AS m0, max(month) AS m1 FROM rt GROUP BY 1),
g AS (SELECT category, m0, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM sp),
s AS (SELECT g.category, g.month, CAST(datediff('month', m0, g.month) AS INT) AS pos, raw FROM g LEFT JOIN rt USING (category, month)),
f AS (SELECT *,
        last_value(raw IGNORE NULLS) OVER (PARTITION BY category ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        last_value(CASE WHEN raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY category ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
        first_value(raw IGNORE NULLS) OVER (PARTITION BY category ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
        first_value(CASE WHEN raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY category ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_
      FROM s),
ser AS (SELECT category, month, pos, CASE WHEN raw IS NOT NULL THEN raw ELSE pv + (nv - pv) * (pos - pp) / (np_ - pp) END AS rate,
               count(*) OVER (PARTITION BY category) AS n_months FROM f),
series AS (SELECT category, month, pos, rate FROM ser WHERE n_months >= 24),
p AS (SELECT *, (sum(rate) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) + 0.5 * (lag(rate, 6) OVER w + lead(rate, 6) OVER w)) / 12 AS trend,
             CAST(month(month) AS INT) AS cm FROM series WINDOW w AS (PARTITION BY category ORDER BY pos)),
ix AS (SELECT category, cm, avg(rate - trend) AS raw_index FROM p GROUP BY 1, 2),
ix2 AS (SELECT *, raw_index - avg(raw_index) OVER (PARTITION BY category) AS index FROM ix),
parts AS (SELECT p.*, ix2.index, rate - trend - ix2.index AS resid FROM p LEFT JOIN ix2 USING (category, cm))"""


DECOMPOSITION_SUMMARY_SQL = _series_sql() + """,
e AS (SELECT DISTINCT category, cm AS month, index AS effect FROM parts),
t AS (SELECT category, regr_slope(trend, pos) * 12 AS slope_per_year FROM parts GROUP BY 1)
SELECT category, CAST(month AS INT) AS month, effect, slope_per_year,
       CASE WHEN slope_per_year > 0 THEN 'up' WHEN slope_per_year < 0 THEN 'down' ELSE 'flat' END AS direction,
       CAST(first_value(month) OVER (PARTITION BY category ORDER BY effect DESC, month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS INT) AS peak_month,
       CAST(first_value(month) OVER (PARTITION BY category ORDER BY effect ASC, month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS INT) AS trough_month,
       max(effect) OVER (PARTITION BY category) - min(effect) OVER (PARTITION BY category) AS amplitude
FROM e JOIN t USING (category)"""

RESIDUAL_ANOMALIES_SQL = _series_sql() + """,
sg AS (SELECT category, stddev_samp(resid) AS sigma FROM parts GROUP BY 1)
SELECT category, month, rate, trend, resid, sigma, resid / sigma AS z FROM parts JOIN sg USING (category)
WHERE resid IS NOT NULL AND abs(resid) > 2 * sigma"""

DRIFT_FORECAST_SQL = _series_sql() + """,
dg AS (SELECT category, regr_slope(rate, pos) AS slope, arg_max(rate, pos) AS last, max(month) AS last_month FROM series GROUP BY 1),
h AS (SELECT dg.*, unnest(range(1, 7)) AS h FROM dg)
SELECT category, CAST(h AS INT) AS h, CAST(last_month + to_months(CAST(h AS INT)) AS DATE) AS month, last + h * slope AS forecast, slope, last
FROM h"""
