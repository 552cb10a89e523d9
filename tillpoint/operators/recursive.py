"""Recursive multi-day forecast of daily revenue with a saved boosted-tree model.

Each horizon day needs features that depend on the days before it, which for
later days are the model's own earlier predictions. That is sequential within
a series and independent across series, so it runs as one grouped map per
store: Spark groups each store's history (date, revenue) with its horizon
rows, whose covariates (calendar, traffic, promotions, inventory, month
means, seasonal model) were computed beforehand with DataFrame operations.
A store's group holds one row per calendar day, so it stays small however
large the order tables grow; the tree arrays are broadcast once.

Inside the loop lags are calendar-day lookups, rolling frames may be partial
(standard deviation 0 for a single value), and the EWM and year-over-year
features are updated after every prediction. ``MODES`` lists how the model's
output becomes the day's value, which is fed back: it may stand for revenue, or
for its ratio to the revenue a year earlier or to the seasonal model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import features as FT
from .boosting import Forest

LOG_SOURCES = (f"{FT.TARGET}_lag_7", f"{FT.TARGET}_lag_30", f"{FT.TARGET}_lag_365",
               f"{FT.TARGET}_roll_mean_7", f"{FT.TARGET}_roll_mean_30")
EWM_COLUMNS = tuple(f"{FT.TARGET}_ewm_{s}" for s in FT.SPANS)


#: Least ratio that a ratio model may predict, and the boosted model's share in a blend.
LEAST_RATIO, BLEND_SHARE = 0.1, 0.7


def _absolute(g: float, seasonal: float, year_ago: float) -> float:
    return max(g, 0.0)


def _yoy_ratio(g: float, seasonal: float, year_ago: float) -> float:
    return max(g, LEAST_RATIO) * year_ago if year_ago > 0 else 0.0


def _baseline_ratio(g: float, seasonal: float, year_ago: float) -> float:
    return max(g, LEAST_RATIO) * seasonal if seasonal > 0 else max(g, 0.0)


def _blend(g: float, seasonal: float, year_ago: float) -> float:
    return BLEND_SHARE * max(g, 0.0) + (1 - BLEND_SHARE) * max(seasonal, 0.0)


#: Day's value from the model's output, the seasonal fit and the revenue 365 days earlier (NaN if missing).
MODES = {"absolute": _absolute, "yoy_ratio": _yoy_ratio, "baseline_ratio": _baseline_ratio, "blend": _blend}
YEAR = 365


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown forecast mode: {mode}; known are {', '.join(MODES)}")
    return mode


def history_features() -> list[str]:
    """Feature columns that the recursion rebuilds from the series itself."""
    return (list(FT.LAG_ROLL_YOY_COLUMNS) + list(EWM_COLUMNS) + [f"log_{c}" for c in LOG_SOURCES])


def _partial_stats(window: np.ndarray):
    v = window[~np.isnan(window)]
    if len(v) == 0:
        return np.nan, np.nan, np.nan
    std = float(np.std(v, ddof=1)) if len(v) > 1 else 0.0
    return float(v.mean()), std, float(v.max())


def _nanmean(window: np.ndarray) -> float:
    v = window[~np.isnan(window)]
    return float(v.mean()) if len(v) else np.nan


def day_features(series: np.ndarray, i: int, ewm: dict[int, float]) -> dict[str, float]:
    """History-dependent features for position ``i`` of a day-indexed series (NaN = unknown)."""
    out = {}
    for k in FT.LAGS:
        out[f"{FT.TARGET}_lag_{k}"] = series[i - k] if i - k >= 0 else np.nan
    for w in FT.WINDOWS:
        mean, std, mx = _partial_stats(series[max(0, i - w):i])
        out[f"{FT.TARGET}_roll_mean_{w}"] = mean
        out[f"{FT.TARGET}_roll_std_{w}"] = std
        out[f"{FT.TARGET}_roll_max_{w}"] = mx
    for w in FT.YOY_WINDOWS:
        recent = _nanmean(series[max(0, i - w):i])
        lo = i - FT.YOY_GAP - w
        last = _nanmean(series[max(0, lo):max(0, i - FT.YOY_GAP)]) if i - FT.YOY_GAP > 0 else np.nan
        out[f"yoy_{w}d_ratio"] = recent / (last + 1e-6)
    for s in FT.SPANS:
        out[f"{FT.TARGET}_ewm_{s}"] = ewm[s]
    for c in LOG_SOURCES:
        x = out[c]
        out[f"log_{c}"] = np.log1p(max(x, 0.0)) if not np.isnan(x) else np.nan
    return out


def _run_store(forest: Forest, features: list[str], mode: str):
    hist_cols, value_of = set(history_features()), MODES[mode]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        past = pdf[~pdf["is_future"]]
        future = pdf[pdf["is_future"]]
        start = pdf["date"].iloc[0]
        pos = (pd.to_datetime(pdf["date"]) - pd.Timestamp(start)).dt.days.to_numpy()
        series = np.full(int(pos.max()) + 1, np.nan)
        past_pos = pos[~pdf["is_future"].to_numpy()]
        series[past_pos] = past["y"].to_numpy(dtype="float64", na_value=np.nan)
        y_past = series[: int(past_pos.max()) + 1] if len(past_pos) else np.array([])
        ewm = {s: (float(FT.ewm_series(y_past, s)[-1]) if len(y_past) else np.nan) for s in FT.SPANS}
        static = future[[c for c in features if c not in hist_cols]].astype("float64").to_numpy(na_value=np.nan)
        static_idx = [c for c in features if c not in hist_cols]
        fut_pos = pos[pdf["is_future"].to_numpy()]
        seasonal = np.nan_to_num(future["seasonal_fit"].to_numpy(dtype="float64", na_value=np.nan), nan=0.0)
        preds, fed = np.empty(len(future)), np.empty(len(future))
        x = np.empty(len(features))
        where = {c: k for k, c in enumerate(features)}
        for r, i in enumerate(fut_pos):
            feats = day_features(series, int(i), ewm)
            for c in hist_cols:
                if c in where:
                    x[where[c]] = feats[c]
            for k, c in enumerate(static_idx):
                x[where[c]] = static[r, k]
            g = forest.predict_one(x)
            value = value_of(g, seasonal[r], series[i - YEAR] if i >= YEAR else np.nan)
            preds[r], fed[r] = g, value
            series[i] = value
            for s in FT.SPANS:
                a = 2.0 / (s + 1.0)
                ewm[s] = value if np.isnan(ewm[s]) else (1 - a) * ewm[s] + a * value
        return pd.DataFrame({"store_id": future["store_id"].to_numpy(), "date": future["date"].to_numpy(),
                             "prediction": preds, "value": fed})
    return run


def recursive_forecast(spark: SparkSession, nodes: pd.DataFrame, features: list[str], history: DataFrame,
                       future: DataFrame, mode: str = "absolute", y: str = "revenue") -> DataFrame:
    """One row per (store, horizon date): raw model output and the value fed back.

    ``history`` holds (store_id, date, y); ``future`` holds (store_id, date)
    and every feature that does not depend on the series itself, the seasonal
    model's ``yhat`` among them.
    """
    check_mode(mode)
    missing = [c for c in features if c not in set(history_features()) and c not in future.columns]
    if missing:
        raise ValueError(f"horizon rows lack features: {missing}")
    forest = spark.sparkContext.broadcast(Forest(nodes))
    static = [c for c in features if c not in set(history_features())]
    past = history.select("store_id", "date", F.col(y).cast("double").alias("y"), F.lit(False).alias("is_future"),
                          F.lit(None).cast("double").alias("seasonal_fit"),
                          *[F.lit(None).cast("double").alias(c) for c in static])
    ahead = future.select("store_id", "date", F.lit(None).cast("double").alias("y"), F.lit(True).alias("is_future"),
                          F.col("yhat").cast("double").alias("seasonal_fit"),
                          *[F.col(c).cast("double").alias(c) for c in static])
    both = past.unionByName(ahead)

    def run(pdf):
        return _run_store(forest.value, features, mode)(pdf)

    return both.groupBy("store_id").applyInPandas(
        run, "store_id bigint, date date, prediction double, value double")
