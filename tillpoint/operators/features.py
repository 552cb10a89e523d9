"""Daily time-series features per storefront.

All lag, rolling and year-over-year columns use one window specification,
``partitionBy(keys).orderBy(date)``, so Spark computes them with a single
shuffle and sort of the (store, day) series; the frames differ, the sort does
not. A store's series is one row per calendar day, so a partition holds at
most a few thousand rows however large the order tables grow. Only the
recursive EWM needs a grouped map, and it receives just (key, date, y).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = (7, 14, 30, 90, 180, 365, 730)
WINDOWS = (7, 14, 30, 90, 180)
SPANS = (7, 30)
YOY_WINDOWS = (7, 30)
YOY_GAP = 364
TARGET = "Revenue"


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """13 calendar columns and 5 business-period flags."""
    d = F.col(date)
    doy = F.dayofyear(d)
    month = F.month(d)
    dom = F.dayofmonth(d)
    return df.withColumns({
        "day_of_week": F.weekday(d).cast("int"),
        "day_of_month": dom.cast("int"),
        "day_of_year": doy.cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "month": month.cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
        "sin_doy": F.sin(2 * math.pi * doy / 365.25),
        "cos_doy": F.cos(2 * math.pi * doy / 365.25),
        "sin_month": F.sin(2 * math.pi * month / 12),
        "cos_month": F.cos(2 * math.pi * month / 12),
        "is_sale_season": month.isin(11, 12).cast("int"),
        "is_spring_peak": month.between(3, 6).cast("int"),
        "is_mid_month": dom.between(13, 17).cast("int"),
        "is_month_start": dom.between(1, 5).cast("int"),
        "is_tet": month.isin(1, 2).cast("int"),
    })


CALENDAR_COLUMNS = ["day_of_week", "day_of_month", "day_of_year", "week_of_year", "month", "quarter", "year",
                    "is_weekend", "is_month_end", "sin_doy", "cos_doy", "sin_month", "cos_month", "is_sale_season",
                    "is_spring_peak", "is_mid_month", "is_month_start", "is_tet"]


def _full_mean(y: Column, w, size: int) -> Column:
    return F.when(F.count(y).over(w) == size, F.avg(y).over(w))


def lag_rolling_columns(y: str, keys=("store_id",), date: str = "date", lags=LAGS, windows=WINDOWS,
                        prefix: str = TARGET) -> dict[str, Column]:
    """Past-only lags and full-frame rolling mean, std and max of ``y``."""
    base = Window.partitionBy(*keys).orderBy(date)
    v = F.col(y).cast("double")
    cols: dict[str, Column] = {}
    for k in lags:
        cols[f"{prefix}_lag_{k}"] = F.lag(v, k).over(base)
    for w in windows:
        frame = base.rowsBetween(-w, -1)
        full = F.count(v).over(frame) == w
        cols[f"{prefix}_roll_mean_{w}"] = F.when(full, F.avg(v).over(frame))
        cols[f"{prefix}_roll_std_{w}"] = F.when(full, F.stddev_samp(v).over(frame))
        cols[f"{prefix}_roll_max_{w}"] = F.when(full, F.max(v).over(frame))
    return cols


def yoy_columns(y: str, keys=("store_id",), date: str = "date", windows=YOY_WINDOWS, gap: int = YOY_GAP
                ) -> dict[str, Column]:
    """Recent w-day mean over the same w days ``gap`` rows earlier (plus 1e-6)."""
    base = Window.partitionBy(*keys).orderBy(date)
    v = F.col(y).cast("double")
    out = {}
    for w in windows:
        recent = _full_mean(v, base.rowsBetween(-w, -1), w)
        last = _full_mean(v, base.rowsBetween(-gap - w, -gap - 1), w)
        out[f"yoy_{w}d_ratio"] = recent / (last + 1e-6)
    return out


def lag_rolling_features(daily: DataFrame, y: str = "revenue", keys=("store_id",)) -> DataFrame:
    return daily.select(*keys, "date", *[c.alias(n) for n, c in lag_rolling_columns(y, keys).items()])


def yoy_features(daily: DataFrame, y: str = "revenue", keys=("store_id",)) -> DataFrame:
    return daily.select(*keys, "date", *[c.alias(n) for n, c in yoy_columns(y, keys).items()])


def ewm_series(x: np.ndarray, span: float) -> np.ndarray:
    """EWM of x with weight renormalization across nulls; e is null before the first value."""
    a = 2.0 / (span + 1.0)
    out = np.full(len(x), np.nan)
    e = np.nan
    k = 0
    for t, v in enumerate(x):
        if np.isnan(v):
            k += 1 if not np.isnan(e) else 0
        elif np.isnan(e):
            e, k = v, 0
        else:
            k += 1
            decay = (1 - a) ** k
            e = (decay * e + a * v) / (decay + a)
            k = 0
        out[t] = e
    return out


def _ewm_group(spans, keys):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["y"].to_numpy(dtype="float64", na_value=np.nan)
        x = np.concatenate([[np.nan], y[:-1]])
        out = pdf[list(keys) + ["date"]].copy()
        for s in spans:
            out[f"{TARGET}_ewm_{s}"] = ewm_series(x, s)
        return out
    return run


def ewm_features(daily: DataFrame, y: str = "revenue", keys=("store_id",), spans=SPANS) -> DataFrame:
    """Recursive EWM of past y per series, in a grouped map over (keys, date, y) only."""
    key_types = ", ".join(f"{k} {daily.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, date date, " + ", ".join(f"{TARGET}_ewm_{s} double" for s in spans)
    src = daily.select(*keys, "date", F.col(y).cast("double").alias("y"))
    return src.groupBy(*keys).applyInPandas(_ewm_group(spans, keys), schema)


def traffic_days(traffic: DataFrame) -> DataFrame:
    """Per store and date with traffic: summed sessions and visitors, mean bounce."""
    return traffic.groupBy("store_id", "date").agg(
        F.sum("sessions").cast("double").alias("sessions"), F.sum("unique_visitors").cast("double").alias("unique_visitors"),
        F.avg("bounce_rate").alias("bounce"))


def web_traffic_features(grid: DataFrame, traffic: DataFrame) -> DataFrame:
    """Previous traffic day's sessions and visitors and a 7-traffic-day bounce mean, left-joined to the grid."""
    t = traffic_days(traffic)
    w = Window.partitionBy("store_id").orderBy("date")
    frame = w.rowsBetween(-6, 0)
    f = t.select("store_id", "date",
                 F.lag("sessions").over(w).alias("session_lag_1"),
                 F.lag("unique_visitors").over(w).alias("unique_visitors_lag_1"),
                 F.when(F.count("bounce").over(frame) == 7, F.avg("bounce").over(frame)).alias("bounce_rate_7d_avg"))
    return grid.select("store_id", "date").join(f, ["store_id", "date"], "left")


def month_means(train: DataFrame, y: str = "revenue", keys=("store_id",)) -> DataFrame:
    """Mean training target per key and calendar month, reused at scoring time."""
    return train.groupBy(*keys, F.month("date").cast("int").alias("month")).agg(
        F.avg(F.col(y).cast("double")).alias(f"{TARGET}_month_mean"))


TREND_ORIGIN = "2020-01-01"


def trend_days(date: str = "date", origin: str = TREND_ORIGIN) -> Column:
    """Days since ``origin``, floored at 0."""
    return F.greatest(F.datediff(date, F.to_date(F.lit(origin))), F.lit(0)).cast("double")


def trend_and_logs(df: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    """Days since origin floored at 0, and log1p(max(x, 0)) of short lags and means."""
    def lg(c):
        return F.log1p(F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)))
    out = df.withColumn("trend_days", trend_days("date", origin))
    for c in (f"{TARGET}_lag_7", f"{TARGET}_lag_30", f"{TARGET}_lag_365", f"{TARGET}_roll_mean_7", f"{TARGET}_roll_mean_30"):
        out = out.withColumn(f"log_{c}", lg(c))
    return out


LAG_ROLL_YOY_COLUMNS = ([f"{TARGET}_lag_{k}" for k in LAGS]
                        + [f"{TARGET}_roll_{s}_{w}" for w in WINDOWS for s in ("mean", "std", "max")]
                        + [f"yoy_{w}d_ratio" for w in YOY_WINDOWS])


def _daily_sql():
    from .sql_common import DAILY
    return DAILY


CALENDAR_FEATURES_SQL = "WITH " + _daily_sql() + """
SELECT store_id, date, CAST(isodow(date) - 1 AS INT) AS day_of_week, CAST(day(date) AS INT) AS day_of_month,
       CAST(dayofyear(date) AS INT) AS day_of_year, CAST(weekofyear(date) AS INT) AS week_of_year, CAST(month(date) AS INT) AS month,
       CAST(quarter(date) AS INT) AS quarter, CAST(year(date) AS INT) AS year, CAST(isodow(date) >= 6 AS INT) AS is_weekend,
       CAST(date = last_day(date) AS INT) AS is_month_end, sin(2 * pi() * dayofyear(date) / 365.25) AS sin_doy,
       cos(2 * pi() * dayofyear(date) / 365.25) AS cos_doy, sin(2 * pi() * month(date) / 12) AS sin_month,
       cos(2 * pi() * month(date) / 12) AS cos_month, CAST(month(date) IN (11, 12) AS INT) AS is_sale_season,
       CAST(month(date) BETWEEN 3 AND 6 AS INT) AS is_spring_peak, CAST(day(date) BETWEEN 13 AND 17 AS INT) AS is_mid_month,
       CAST(day(date) BETWEEN 1 AND 5 AS INT) AS is_month_start, CAST(month(date) IN (1, 2) AS INT) AS is_tet
FROM daily"""


def _lag_sql():
    cols = [f"lag(y, {k}) OVER w AS Revenue_lag_{k}" for k in LAGS]
    for w in WINDOWS:
        fr = f"OVER (w ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        full = f"count(y) {fr} = {w}"
        cols += [f"CASE WHEN {full} THEN avg(y) {fr} END AS Revenue_roll_mean_{w}",
                 f"CASE WHEN {full} THEN stddev_samp(y) {fr} END AS Revenue_roll_std_{w}",
                 f"CASE WHEN {full} THEN max(y) {fr} END AS Revenue_roll_max_{w}"]
    return ("WITH " + _daily_sql() + ", s AS (SELECT store_id, date, CAST(revenue AS DOUBLE) AS y FROM daily)\n"
            "SELECT store_id, date, " + ", ".join(cols) + " FROM s WINDOW w AS (PARTITION BY store_id ORDER BY date)")


LAG_ROLLING_FEATURES_SQL = _lag_sql()


def _yoy_sql():
    cols = []
    for w in YOY_WINDOWS:
        r = f"(w ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        ly = f"(w ROWS BETWEEN {YOY_GAP + w} PRECEDING AND {YOY_GAP + 1} PRECEDING)"
        cols.append(f"(CASE WHEN count(y) OVER {r} = {w} THEN avg(y) OVER {r} END) / "
                    f"((CASE WHEN count(y) OVER {ly} = {w} THEN avg(y) OVER {ly} END) + 0.000001) AS yoy_{w}d_ratio")
    return ("WITH " + _daily_sql() + ", s AS (SELECT store_id, date, CAST(revenue AS DOUBLE) AS y FROM daily)\n"
            "SELECT store_id, date, " + ", ".join(cols) + " FROM s WINDOW w AS (PARTITION BY store_id ORDER BY date)")


YOY_FEATURES_SQL = _yoy_sql()

WEB_TRAFFIC_FEATURES_SQL = "WITH " + _daily_sql() + """,
td AS (SELECT store_id, date, CAST(sum(sessions) AS DOUBLE) AS s, CAST(sum(unique_visitors) AS DOUBLE) AS v, avg(bounce_rate) AS b
       FROM (SELECT DISTINCT * FROM site_traffic) GROUP BY 1, 2),
f AS (SELECT store_id, date, lag(s) OVER w AS session_lag_1, lag(v) OVER w AS unique_visitors_lag_1,
             CASE WHEN count(b) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                  THEN avg(b) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS bounce_rate_7d_avg
      FROM td WINDOW w AS (PARTITION BY store_id ORDER BY date))
SELECT d.store_id, d.date, session_lag_1, unique_visitors_lag_1, bounce_rate_7d_avg FROM daily d LEFT JOIN f USING (store_id, date)"""
