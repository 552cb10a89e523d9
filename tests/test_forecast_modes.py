import datetime as dt
import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.operators import backtest as BT
from tillpoint.operators import boosting as B
from tillpoint.operators import recursive as R
from tillpoint.operators import sampling as SA
from tillpoint.operators import training as TR
from tillpoint.plans import modelling as J

#: Few and small trees, as these tests look at the data flow.
QUICK = dict(maxIter=3, maxDepth=3)


def test_mode_rules():
    nan = float("nan")
    cases = {"absolute": [(-5, 9, 9, 0), (4, 9, 9, 4)], "yoy_ratio": [(1.5, 9, 10, 15), (-1, 9, 10, 1), (2, 9, 0, 0), (2, 9, nan, 0)],
             "baseline_ratio": [(1.5, 10, 3, 15), (0, 10, 3, 1), (2, 0, 3, 2), (-2, -1, 3, 0)], "blend": [(10, 20, 3, 13), (-10, 20, 3, 6), (10, -20, 3, 7)]}
    assert set(cases) == set(R.MODES)
    for mode, rows in cases.items():
        for g, seasonal, year_ago, want in rows:
            assert R.MODES[mode](g, seasonal, year_ago) == pytest.approx(want)
    with pytest.raises(ValueError, match="unknown forecast mode"):
        R.check_mode("median")


@pytest.mark.slow
def test_later_data_change_no_backtest(spark, small_root, tmp_path):
    before = J.forecast_mode_backtest(spark, small_root, params=QUICK)
    origin = before.agg(F.min("date")).first()[0]
    # The same tables with tripled quantities and traffic after the origin.
    orders = spark.read.parquet(f"{small_root}/purchases.parquet").groupBy("order_id").agg(F.min("order_date").alias("day"))
    lines = spark.read.parquet(f"{small_root}/basket_lines.parquet")
    late = F.coalesce(F.col("day") >= F.lit(origin), F.lit(False))
    lines.join(orders, "order_id", "left").withColumn("quantity", F.when(late, F.col("quantity") * 3).otherwise(F.col("quantity"))).select(
        lines.columns).write.parquet(str(tmp_path / "basket_lines.parquet"))
    traffic = spark.read.parquet(f"{small_root}/site_traffic.parquet")
    traffic.withColumn("sessions", F.when(F.col("date") >= F.lit(origin), F.col("sessions") * 3).otherwise(F.col("sessions"))).write.parquet(
        str(tmp_path / "site_traffic.parquet"))
    for name in os.listdir(small_root):
        if not (tmp_path / name).exists():
            os.symlink(os.path.join(small_root, name), tmp_path / name)
    after = J.forecast_mode_backtest(spark, str(tmp_path), params=QUICK)
    key = ["store_id", "mode", "date"]
    first, second = (df.toPandas().sort_values(key).reset_index(drop=True) for df in (before, after))
    assert first[key].equals(second[key]) and set(first["mode"]) == set(R.MODES)
    assert (first["prediction"] >= 0).all() and np.allclose(first["prediction"], second["prediction"], rtol=1e-9)
    assert second["actual"].sum() > 1.5 * first["actual"].sum()


def test_known_series_is_cut_from_the_stored_one(spark):
    day = lambda n: dt.date(2020, 1, n)
    frame = lambda name, rows=((1, day(1)),): spark.createDataFrame(list(rows), f"store_id bigint, {name} date")
    tables = SimpleNamespace(purchases=frame("order_date"), campaigns=frame("start_date"))
    # No cleaned order lines: the series is given.
    prepared = SimpleNamespace(traffic=frame("date"), stock=frame("snapshot_date"), orders=frame("order_date", [(1, day(1)), (2, day(4))]))
    daily = frame("date", [(store, day(n)) for store in (1, 2) for n in range(1, 6)])
    known = BT.KnownUntil(tables, prepared, daily, day(3))
    assert sorted(map(tuple, known.daily.collect())) == [(1, day(n)) for n in (1, 2, 3)]


def made_up_series(spark, factor=1.0, lift=1.0):
    """Four years of daily revenue of one store with a weekly pattern; the new year is ``lift`` times as strong."""
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(1461)]
    rows = [(1, d, factor * (1000 + 0.2 * i) * (1.2 if d.weekday() == 5 else 1.0) * (lift if (d.month, d.day) == (1, 1) else 1.0))
            for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "store_id bigint, date date, revenue double")


def test_sample_ignores_partitioning(spark):
    rows = spark.range(5000).selectExpr("id", "id % 5 AS store")
    draw = lambda df, seed=42: {r.id for r in SA.sample_rows(df, 500, ["id"], seed).collect()}
    one = draw(rows.repartition(3))
    assert len(one) == 500 and one == draw(rows.orderBy(F.desc("id")).repartition(11)) and one != draw(rows, 7)
    shares = [sum(i % 5 == s for i in one) for s in range(5)]
    assert min(shares) > 60 and len(draw(rows.limit(20))) == 20


def made_up_training_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 2))
    rows = [(i % 3, dt.date(2020, 1, 1) + dt.timedelta(days=i // 3), float(a), float(b), float(3 * a - b)) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "store_id bigint, date date, a double, b double, revenue double")


def test_partitioning_changes_no_model(spark):
    train = made_up_training_rows(spark)
    nodes = [B.model_nodes(spark, B.fit_gbt(train.repartition(n), ["a", "b"], "revenue", QUICK)).sort_values(["tree", "node"])
             for n in (2, 7)]
    assert np.allclose(*(n[["value", "threshold", "left"]].fillna(0).to_numpy() for n in nodes))


def test_stopped_save_leaves_the_old_model(spark, tmp_path):
    train = made_up_training_rows(spark)
    model = B.fit_gbt(train, ["a", "b"], "revenue", QUICK)
    side = spark.range(1)
    path = str(tmp_path / "models")
    saved = B.save_bundle(spark, path, {"revenue": model}, ["a", "b"], side, side)
    with pytest.raises(AttributeError):
        B.save_bundle(spark, path, {"revenue": model}, ["a", "b"], side, None)
    assert B.latest_bundle(spark, path) == saved
    assert B.load_bundle(spark, saved)[1]["features"] == ["a", "b"]


@pytest.mark.slow
def test_interval_coverage_ignores_holdout_revenue(spark, small_root):
    _, _, daily, base = J._inputs(spark, small_root)
    got = TR.interval_coverage(base, daily, params=QUICK).collect()
    dates = TR.M.complete_dates(base, TR.FT.LAG_ROLL_YOY_COLUMNS).count()
    last = F.date_sub(F.lit(base.agg(F.max("date")).first()[0]), 179)
    tripled = lambda df: df.withColumn("revenue", F.when(F.col("date") >= last, F.col("revenue") * 3).otherwise(F.col("revenue")).cast("decimal(38,2)"))
    changed = TR.interval_coverage(tripled(base), tripled(daily), params=QUICK).collect()
    for a, b in zip(sorted(got), sorted(changed)):
        assert a.n_residuals == 5 * ((dates - 180) // 6) and a.n == 180 and 0 <= a.coverage <= 1
        assert (a.lower_residual, a.upper_residual) == pytest.approx((b.lower_residual, b.upper_residual)) and a.lower_residual <= a.upper_residual
