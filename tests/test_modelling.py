import datetime as dt
import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillpoint.operators import boosting as B
from tillpoint.operators import features as FT
from tillpoint.operators import recursive as R
from tillpoint.operators import shapley as SH
from tillpoint.plans import modelling as J

# A hand-built tree of depth 3 that splits on feature 0 twice on one path.
# Columns: tree, node, value, gain, cover, left, right, feature, threshold, tree_weight.
TREE = pd.DataFrame([
    (0, 0, 0.0, 5.0, 100.0, 1, 2, 0, 0.5, 1.0),
    (0, 1, 0.0, 3.0, 60.0, 3, 4, 1, 2.0, 1.0),
    (0, 2, 0.0, 2.0, 40.0, 5, 6, 0, 3.0, 1.0),
    (0, 3, 0.0, 1.0, 25.0, 7, 8, 2, -1.0, 1.0),
    (0, 4, 4.0, 0.0, 35.0, -1, -1, None, None, 1.0),
    (0, 5, -2.0, 0.0, 10.0, -1, -1, None, None, 1.0),
    (0, 6, 7.0, 0.0, 30.0, -1, -1, None, None, 1.0),
    (0, 7, 1.5, 0.0, 5.0, -1, -1, None, None, 1.0),
    (0, 8, -3.0, 0.0, 20.0, -1, -1, None, None, 1.0),
    (1, 0, 0.0, 1.0, 100.0, 1, 2, 2, 0.0, 0.5),
    (1, 1, 2.0, 0.0, 45.0, -1, -1, None, None, 0.5),
    (1, 2, -1.0, 0.0, 55.0, -1, -1, None, None, 0.5),
], columns=["tree", "node", "value", "gain", "cover", "left", "right", "feature", "threshold", "tree_weight"])


def _cond_expectation(t, x, S, node=0):
    """E[f(x) | x_S] of one tree, following x on features in S and the cover split elsewhere."""
    row = t.loc[node]
    if row["left"] < 0:
        return row["value"]
    f, left, right = int(row["feature"]), int(row["left"]), int(row["right"])
    if f in S:
        return _cond_expectation(t, x, S, left if x[f] <= row["threshold"] else right)
    c = row["cover"]
    return (t.loc[left, "cover"] / c * _cond_expectation(t, x, S, left)
            + t.loc[right, "cover"] / c * _cond_expectation(t, x, S, right))


def _brute_force_shap(nodes, x, n_features):
    x = B.fill_missing(x)
    trees = [(g.set_index("node"), float(g["tree_weight"].iloc[0])) for _, g in nodes.groupby("tree")]

    def v(S):
        return sum(w * _cond_expectation(t, x, S) for t, w in trees)

    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for k in range(len(others) + 1):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (v(set(S) | {i}) - v(set(S)))
    return phi, v(set())


@pytest.mark.parametrize("x", [[0.2, 1.0, -2.0], [0.2, 3.0, 0.5], [1.0, 0.0, -5.0], [4.0, 9.0, 1.0],
                               [float("nan"), 1.0, -2.0]])
def test_shapley_matches_brute_force(x):
    x = np.array(x)
    want, base = _brute_force_shap(TREE, x, 3)
    ex = SH.ShapleyForest(TREE)
    got = ex.shap_values(x[None, :])[0]
    assert np.allclose(got, want, atol=1e-12)
    assert math.isclose(ex.expected, base, rel_tol=1e-12)
    assert math.isclose(got.sum() + ex.expected, B.Forest(TREE).predict(x[None, :])[0], rel_tol=1e-12)


def _synthetic(spark, n=600, seed=7):
    # Made-up regression rows for the test, with some missing values.
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 4))
    y = 3 * X[:, 0] - 2 * (X[:, 1] > 0.3) + X[:, 2] * X[:, 3] + rng.normal(scale=0.1, size=n)
    X[::17, 1] = np.nan
    pdf = pd.DataFrame(X, columns=["a", "b", "c", "d"]).assign(y=y, id=np.arange(n))
    return spark.createDataFrame(pdf)


def test_forest_and_shapley_agree_with_mllib(spark, tmp_path):
    df = _synthetic(spark)
    feats = ["a", "b", "c", "d"]
    train = B.assemble(df.withColumn("label", F.col("y")), feats)
    model = B.GBTRegressor(featuresCol="features", labelCol="label", maxIter=8, maxDepth=4, seed=42).fit(train)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    nodes = B.node_table(spark, path).toPandas()
    pdf = B.predict(model, df, feats).orderBy("id").toPandas()
    X = pdf[feats].to_numpy(dtype="float64", na_value=np.nan)
    forest = B.Forest(nodes)
    assert np.allclose(forest.predict(X), pdf["prediction"], rtol=1e-12, atol=1e-9)
    assert np.allclose([forest.predict_one(r) for r in X[:50]], pdf["prediction"][:50], rtol=1e-12, atol=1e-9)
    attr = SH.attributions(spark, nodes, df, feats, keys=("id",)).toPandas()
    per_row = attr.groupby("id")["phi"].sum().sort_index().to_numpy()
    expected = SH.expected_value(nodes)
    assert np.allclose(per_row + expected, pdf["prediction"], rtol=1e-6, atol=1e-9)
    ranked = SH.rank_features(SH.attributions(spark, nodes, df, feats, keys=("id",)), feats).toPandas()
    assert sorted(ranked["rank"]) == [1, 2, 3, 4]
    assert ranked.sort_values("rank")["feature"].iloc[0] == "a"


def test_importance_counts_splits(spark):
    nodes = spark.createDataFrame(TREE)
    got = B.feature_importance(nodes, ["f0", "f1", "f2"]).toPandas().set_index("feature")
    assert got.loc["f0", "splits"] == 2 and got.loc["f2", "splits"] == 2 and got.loc["f1", "splits"] == 1
    assert math.isclose(got["gain_share"].sum(), 1.0)
    assert math.isclose(got.loc["f0", "gain_share"], 7.0 / 12.0)


def test_recursive_features_equal_window_features_on_full_history(spark):
    n = 900
    rng = np.random.default_rng(3)
    y = 100 + 10 * np.sin(np.arange(n) / 7) + rng.normal(size=n)
    dates = pd.date_range("2020-01-01", periods=n).date
    daily = spark.createDataFrame(pd.DataFrame({"store_id": 1, "date": dates, "revenue": y}),
                                  "store_id bigint, date date, revenue double")
    cols = {**FT.lag_rolling_columns("revenue"), **FT.yoy_columns("revenue")}
    want = daily.select("date", *[c.alias(k) for k, c in cols.items()]).orderBy("date").toPandas().iloc[-1]
    ewm = {s: float(FT.ewm_series(y[:-1], s)[-1]) for s in FT.SPANS}
    got = R.day_features(np.asarray(y, dtype=float), n - 1, ewm)
    for k in cols:
        if isinstance(want[k], float) and np.isnan(want[k]):
            continue
        assert math.isclose(got[k], want[k], rel_tol=1e-9), k


def test_partial_frames_inside_recursion():
    series = np.array([np.nan] * 5 + [10.0])
    f = R.day_features(series, 6, {7: 1.0, 30: 1.0})
    assert f["Revenue_roll_mean_7"] == 10.0 and f["Revenue_roll_std_7"] == 0.0
    assert np.isnan(f["Revenue_lag_7"])
    assert f["log_Revenue_roll_mean_7"] == math.log1p(10.0)


@pytest.mark.slow
def test_forecast_laws_on_small_tables(spark, small_root, tmp_path):
    out = str(tmp_path / "forecast")
    fc = J.recursive_revenue_forecast(spark, small_root, out).toPandas()
    for _, g in fc.groupby("store_id"):
        d = pd.to_datetime(g["date"]).sort_values()
        assert len(d) == 548 and (d.diff().dropna() == pd.Timedelta(days=1)).all()
    assert (fc["revenue"] >= 0).all() and (fc["cogs"] >= 0).all()
    stores = [p for p in os.listdir(out) if p.startswith("store_id=")]
    assert len(stores) == fc["store_id"].nunique()
    csv = pd.concat(pd.read_csv(os.path.join(out, stores[0], f)) for f in os.listdir(os.path.join(out, stores[0]))
                    if f.endswith(".csv"))
    assert list(csv.columns) == ["Date", "Revenue", "COGS"] and csv["Date"].is_monotonic_increasing
    assert dt.date.fromisoformat(csv["Date"].iloc[0]) == fc["date"].min()


def test_store_accuracy_adds_up_to_the_pooled_accuracy(spark, small_root):
    pooled = {r.target: r for r in J.holdout_metrics(spark, small_root).collect()}
    stores = J.store_holdout_accuracy(spark, small_root).collect()
    assert {r.target for r in stores} == set(pooled)
    for target, whole in pooled.items():
        own = [r for r in stores if r.target == target]
        assert sum(r.n for r in own) == whole.n
        assert sum(r.n * r.mae for r in own) / whole.n == pytest.approx(whole.mae)
        assert sum(r.n * r.naive_mae for r in own) / whole.n == pytest.approx(whole.naive_mae)
        assert all(r.worse_than_naive == (r.mae > r.naive_mae) for r in own)


def test_no_round_is_fitted_again_once_the_best_is_known(spark, monkeypatch):
    # Made-up noise: no round after the first few can help.
    rng = np.random.default_rng(5)
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), *map(float, rng.normal(size=3))) for i in range(400)]
    train = spark.createDataFrame(rows, "store_id int, date date, a double, b double, y double")
    fit, fitted = B._fit, []

    def counted(d, features, p):
        fitted.append((d, p))
        return fit(d, features, p)

    monkeypatch.setattr(B, "_fit", counted)
    model = B.fit_gbt(train, ["a", "b"], "y")
    assert [p["maxIter"] for _, p in fitted] == [B.FIRST_ROUNDS]
    d, p = fitted[0]
    again = fit(d, ["a", "b"], {**p, "maxIter": model.getNumTrees})
    predictions = [[r["prediction"] for r in m.transform(d).select("prediction").collect()] for m in (model, again)]
    assert model.getNumTrees <= B.FIRST_ROUNDS - B.PATIENCE and predictions[0] == predictions[1]


def test_scoring_without_saved_models_reads_the_tables_once(spark, monkeypatch):
    read = []
    monkeypatch.setattr(J, "_inputs", lambda spark, root: read.append(root) or ("tables", "views", "daily", "base"))
    monkeypatch.setattr(J, "ensure_bundle", lambda spark, root, inputs=None: inputs or J._inputs(spark, root))
    monkeypatch.setattr(B, "load_bundle", lambda spark, path: (_ for _ in ()).throw(InterruptedError))
    for job in (J.scoring_frame, J.recursive_revenue_forecast):
        read.clear()
        with pytest.raises(InterruptedError):
            job(spark, "made-up folder")
        assert read == ["made-up folder"]
