import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillpoint.operators import covariates as X
from tillpoint.operators import evaluation as M
from tillpoint.operators import features as FT
from tillpoint.plans import forecasting as J

from .compare import assert_same, duck

CASES = [
    (J.calendar_features, FT.CALENDAR_FEATURES_SQL, ["store_id", "date"]),
    (J.lag_rolling_features, FT.LAG_ROLLING_FEATURES_SQL, ["store_id", "date"]),
    (J.yoy_features, FT.YOY_FEATURES_SQL, ["store_id", "date"]),
    (J.web_traffic_features, FT.WEB_TRAFFIC_FEATURES_SQL, ["store_id", "date"]),
    (J.project_promotions, X.PROJECT_PROMOTIONS_SQL, ["promo_id"]),
    (J.project_inventory, X.PROJECT_INVENTORY_SQL, ["year", "month"]),
    (J.forecast_metrics, M.FORECAST_METRICS_SQL, ["store_id"]),
    (J.ensemble_blend, M.ENSEMBLE_BLEND_SQL, ["store_id", "date"]),
    (J.ramp_scale, M.RAMP_SCALE_SQL, ["store_id", "date"]),
    (J.cogs_from_margin, M.COGS_FROM_MARGIN_SQL, ["store_id", "date"]),
    (J.forecast_summary, M.FORECAST_SUMMARY_SQL, ["store_id", "year"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key)


def _series(spark, ys, store=1):
    d0 = dt.date(2020, 1, 1)
    rows = [(store, d0 + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "store_id long, date date, revenue double")


def test_rolling_example(spark):
    df = _series(spark, [10, 20, 40, 30, 50, 60])
    rows = FT.lag_rolling_features(df, keys=("store_id",)).orderBy("date").collect()
    cols = FT.lag_rolling_columns("revenue", lags=(), windows=(3,))
    got = df.select("date", *[c.alias(n) for n, c in cols.items()]).orderBy("date").collect()
    means = [r["Revenue_roll_mean_3"] for r in got]
    stds = [r["Revenue_roll_std_3"] for r in got]
    assert means[:3] == [None] * 3 and np.allclose(means[3:], [23.333333, 30, 40])
    assert stds[:3] == [None] * 3 and np.allclose(stds[3:], [15.275252, 10, 10])
    assert len(rows) == 6


def test_ewm_examples(spark):
    got = [r.v for r in FT.ewm_features(_series(spark, [10, 20, 40, 30, 50, 60]), spans=(3,))
           .orderBy("date").select(F.col("Revenue_ewm_3").alias("v")).collect()]
    assert got[0] is None and np.allclose(got[1:], [10, 15, 27.5, 28.75, 39.375])
    got = [r.v for r in FT.ewm_features(_series(spark, [10, None, 40, 0]), spans=(7,))
           .orderBy("date").select(F.col("Revenue_ewm_7").alias("v")).collect()]
    assert got[0] is None and np.allclose(got[1:], [10, 10, 19.230769])


def test_no_lookahead(spark):
    ys = list(np.arange(1, 800, dtype=float) % 37)
    a = _series(spark, ys)
    changed = list(ys)
    changed[500] = 1e6
    b = _series(spark, changed)

    def feats(df):
        x = df.select("store_id", "date", *[c.alias(n) for n, c in {**FT.lag_rolling_columns("revenue"),
                                                                     **FT.yoy_columns("revenue")}.items()])
        x = x.join(FT.ewm_features(df), ["store_id", "date"])
        return x.where(F.col("date") <= dt.date(2020, 1, 1) + dt.timedelta(days=500)).orderBy("date").toPandas()

    pd.testing.assert_frame_equal(feats(a), feats(b))


def test_calendar_example(spark):
    df = spark.createDataFrame([(1, dt.date(2021, 1, 3))], "store_id long, date date")
    r = FT.calendar_features(df).collect()[0]
    assert r.day_of_week == 6 and r.week_of_year == 53 and r.is_weekend == 1


def test_metrics_example(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 5.0), (2, 4.0, 1.0), (2, 4.0, 2.0)],
                               "store_id long, actual double, predicted double")
    r = {x.store_id: x for x in M.metrics(df).collect()}
    assert abs(r[1].mae - 0.666667) < 1e-6 and abs(r[1].rmse - 1.154701) < 1e-6 and abs(r[1].r2 + 1) < 1e-9
    assert r[2].r2 is None


def test_walk_forward_example(spark):
    dates = spark.createDataFrame([(dt.date(2020, 1, 1) + dt.timedelta(days=i),) for i in range(14)], "date date")
    rows = M.walk_forward_splits(dates).collect()
    valid = {f: sorted(r.position for r in rows if r.fold == f and r.role == "valid") for f in range(1, 6)}
    assert valid == {1: [4, 5], 2: [6, 7], 3: [8, 9], 4: [10, 11], 5: [12, 13]}
    assert sorted(r.position for r in rows if r.fold == 1 and r.role == "train") == [0, 1, 2, 3]


def test_ks_example_and_brute_force(spark):
    rows = [(dt.date(2021, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate([1, 2, 3, 4])]
    rows += [(dt.date(2022, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate([3, 4, 5, 6])]
    df = spark.createDataFrame(rows, "date date, f double")
    r = M.feature_drift_ks(df, ["f"]).collect()[0]
    assert r.statistic == 0.5 and r.n_train == 4 and r.n_test == 4
    rng = np.random.default_rng(1)
    a, b = rng.normal(0, 1, 300).round(1), rng.normal(0.3, 1, 300).round(1)
    rows = [(dt.date(2021, 1, 1), float(v)) for v in a] + [(dt.date(2022, 1, 1), float(v)) for v in b]
    r = M.feature_drift_ks(spark.createDataFrame(rows, "date date, f double"), ["f"]).collect()[0]
    grid = np.union1d(a, b)
    brute = max(abs((a <= x).mean() - (b <= x).mean()) for x in grid)
    assert abs(r.statistic - brute) < 1e-12 and r.p_value < 0.05


def test_project_web_traffic_brute_force(spark, small_root):
    from tillpoint.operators.prep import Prepared
    from tillpoint.sources.tables import Tables
    p = Prepared(Tables(spark, small_root))
    hz = X.horizon_dates(p.daily)
    got = X.project_web_traffic(p.traffic, hz).toPandas().set_index(["store_id", "date"]).sort_index()
    actual = X.traffic_by_day(p.traffic).toPandas()
    dates = sorted(r.date for r in hz.collect())
    for store, a in actual.groupby("store_id"):
        known = {d: row for d, row in zip(a["date"], a[list(X.TRAFFIC_VALUES)].to_numpy())}
        mm = a.assign(m=pd.to_datetime(a["date"]).dt.month).groupby("m")[list(X.TRAFFIC_VALUES)].mean()
        for d in dates:
            for back in (365, 364):
                src = d - dt.timedelta(days=back)
                if src in known:
                    v = known[src]
                    break
            else:
                v = mm.loc[d.month].to_numpy()
            known[d] = v
            np.testing.assert_allclose(got.loc[(store, d)][list(X.TRAFFIC_VALUES)].to_numpy(float), v.astype(float))


def test_ks_statistics_across_partitions_equals_brute_force(spark):
    # One heavy feature spread over many range partitions, one small, one with an empty sample.
    rng = np.random.default_rng(3)
    samples = {"heavy": (rng.integers(0, 5000, 20000), rng.integers(200, 5200, 15000)),
               "small": (np.array([1, 2, 2, 3]), np.array([2, 3, 3, 4, 9])),
               "one_sided": (np.array([1, 1, 2]), np.array([], dtype=int))}
    rows = []
    for f, (a, b) in samples.items():
        va, ca = np.unique(a, return_counts=True)
        vb, cb = np.unique(b, return_counts=True)
        for v in np.union1d(va, vb):
            rows.append((f, float(v), int(ca[va == v].sum()), int(cb[vb == v].sum())))
    counts = spark.createDataFrame(rows, "feature string, v double, a bigint, b bigint").repartition(7)
    got = {r.feature: r for r in M.ks_statistics(counts).collect()}
    for f, (a, b) in samples.items():
        assert got[f].n_train == len(a) and got[f].n_test == len(b)
        if len(a) and len(b):
            grid = np.union1d(a, b)
            brute = max(abs((a <= x).mean() - (b <= x).mean()) for x in grid)
            assert abs(got[f].statistic - brute) < 1e-12, f
