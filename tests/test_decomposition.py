import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tillpoint.operators import decompose as D
from tillpoint.plans import decomposition as J

from .compare import assert_same, duck

CASES = [
    (J.decomposition_summary, D.DECOMPOSITION_SUMMARY_SQL, ["category", "month"]),
    (J.residual_anomalies, D.RESIDUAL_ANOMALIES_SQL, ["category", "month"]),
    (J.drift_forecast, D.DRIFT_FORECAST_SQL, ["category", "h"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key)


def _monthly(spark, y, start=dt.date(2015, 1, 1)):
    months = pd.date_range(start, periods=len(y), freq="MS").date
    pdf = pd.DataFrame({"category": "c", "month": months, "pos": np.arange(len(y), dtype="int32"), "rate": y})
    return spark.createDataFrame(pdf, "category string, month date, pos int, rate double")


def test_stl_recovers_trend_and_season(spark):
    n = 96
    t = np.arange(n)
    season = 0.02 * np.sin(2 * np.pi * t / 12)
    y = 0.1 + 0.0005 * t + season
    y[40] += 0.05  # one outlier; the robust fit keeps it in the residual
    got = D.stl_decompose(_monthly(spark, y)).toPandas().sort_values("month")
    assert np.allclose(got.trend + got.seasonal + got.resid, y)
    core = slice(12, n - 12)
    assert np.max(np.abs(got.seasonal.to_numpy()[core] - season[core])) < 0.006
    assert abs(got.resid.to_numpy()[40] - 0.05) < 0.015


def test_holt_winters_forecasts_seasonal_series(spark):
    n = 84
    t = np.arange(n + 6)
    truth = 0.2 + 0.001 * t + 0.03 * np.sin(2 * np.pi * t / 12)
    got = D.holt_winters_forecast(_monthly(spark, truth[:n])).toPandas().sort_values("h")
    assert list(got.h) == [1, 2, 3, 4, 5, 6]
    assert np.max(np.abs(got.forecast.to_numpy() - truth[n:])) < 0.01
    assert (got.lower >= 0).all() and (got.lower <= got.forecast).all() and (got.forecast <= got.upper).all()
