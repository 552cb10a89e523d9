"""Model training, scoring, holdout and importance jobs over a table root.

Models are saved under the shared checkpoint folder, one bundle per source
root, so scoring jobs load what training saved; a scoring job that finds no
bundle trains the final models first.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import backtest as BT
from ..operators import boosting as B
from ..operators import covariates as X
from ..operators import evaluation as M
from ..operators import recursive as R
from ..operators import shapley as SH
from ..operators import features as FT
from ..operators import inventory as I
from ..operators import matrix as MX
from ..operators import promotions as P
from ..operators import sampling as SA
from ..operators import seasonal as SE
from ..operators import training as TR
from ..session import cut_lineage
from ..sources import storage
from . import context, saved_path
from .forecasting import horizon_covariates


def bundle_path(spark, root: str) -> str:
    return saved_path(spark, root, "models")


def base_matrix(t, p, daily):
    promo_days = P.daily_promo_features(t.dim("campaigns"), P.date_range(t.purchases))
    inv = I.monthly_inventory_features(p.stock)
    return cut_lineage(FT.trend_and_logs(MX.base_features(daily, p.traffic, promo_days, inv)))


def _inputs(spark, root):
    t, p = context(spark, root)
    daily = cut_lineage(p.daily)
    return t, p, daily, base_matrix(t, p, daily)


def forecast_model_training(spark, root):
    _, _, daily, base = _inputs(spark, root)
    metrics, (models, features, means, coefs) = TR.train_folds(base, daily)
    metrics = cut_lineage(metrics)
    B.save_bundle(spark, bundle_path(spark, root), models, features, means, coefs)
    return metrics


def ensure_bundle(spark, root, inputs=None):
    """Folder of the saved models, trained first if there are none. ``inputs`` spares reading the tables again for that."""
    path = bundle_path(spark, root)
    if not B.latest_bundle(spark, path):
        _, _, daily, base = inputs or _inputs(spark, root)
        all_dates = TR.positions(base).select("date").distinct()
        frame, means, coefs = TR.fold_frame(base, daily, all_dates)
        features = MX.feature_columns(frame)
        train = cut_lineage(frame.join(F.broadcast(all_dates), "date", "left_semi"))
        fitted = B.run_concurrently(spark, [lambda tg=tg: B.fit_gbt(train, features, tg) for tg in TR.TARGETS], len(TR.TARGETS))
        models = dict(zip(TR.TARGETS, fitted))
        B.save_bundle(spark, path, models, features, means, coefs)
    return B.latest_bundle(spark, path)


def scoring_frame(spark, root):
    """Complete feature rows with the saved month means and seasonal features."""
    inputs = _inputs(spark, root)
    path = ensure_bundle(spark, root, inputs)
    models, conf, means, coefs = B.load_bundle(spark, path)
    base = inputs[-1]
    comps = SE.seasonal_components(coefs, base.select("store_id", "date"))
    frame = MX.add_seasonal(MX.add_month_mean(base, means), comps)
    complete = frame.join(F.broadcast(TR.positions(base).select("date").distinct()), "date", "left_semi")
    return models, conf, complete, path


def gbt_batch_scoring(spark, root):
    models, conf, rows, _ = scoring_frame(spark, root)
    out = None
    for target, model in sorted(models.items()):
        s = B.predict(model, rows, conf["features"]).select("store_id", "date", F.lit(target).alias("target"),
                                                           F.col("prediction").alias("prediction"))
        out = s if out is None else out.unionByName(s)
    return out


def holdout_metrics(spark, root):
    _, _, daily, base = _inputs(spark, root)
    return TR.holdout(base, daily)


def store_holdout_accuracy(spark, root):
    _, _, daily, base = _inputs(spark, root)
    return TR.store_accuracy(base, daily)


def forecast_interval_coverage(spark, root):
    _, _, daily, base = _inputs(spark, root)
    return TR.interval_coverage(base, daily)


def feature_importance(spark, root):
    path = ensure_bundle(spark, root)
    _, conf, _, _ = B.load_bundle(spark, path)
    return B.feature_importance(B.node_table(spark, os.path.join(path, "revenue")), conf["features"])


def _nodes(spark, path, target="revenue"):
    return B.node_table(spark, os.path.join(path, target)).toPandas()


def forecast_explanations(spark, root, sample_rows: int | None = None):
    """Mean |Shapley value| per feature of the revenue model over complete training rows.

    ``sample_rows`` optionally draws that many rows for a quick look; by default
    every complete row is attributed. Writes phi for every row and feature beside
    the saved models.
    """
    _, conf, rows, path = scoring_frame(spark, root)
    features = conf["features"]
    if sample_rows:
        rows = SA.sample_rows(rows, sample_rows, ("store_id", "date"))
    stored = storage.next_path(spark, saved_path(spark, root, "attributions"))
    SH.attributions(spark, _nodes(spark, path), rows, features).write.parquet(stored)
    return SH.rank_features(spark.read.parquet(stored), features)


def explanation_sample(spark, root, n: int = 500, seed: int = 42):
    """The rows on which predictions are explained when explaining all takes too long."""
    _, _, _, base = _inputs(spark, root)
    rows = base.join(TR.positions(base).select("date").distinct(), "date", "left_semi")
    return SA.sample_rows(rows, n, ("store_id", "date"), seed).select(F.col("store_id").cast("bigint"), "date", "revenue")


def forecast_mode_backtest(spark, root, modes=tuple(R.MODES), params: dict | None = None):
    """Forecasts of the last 548 known days in every mode, made from what was known before them.

    Writes mae, rmse and r2 per store and mode beside the saved models.
    """
    for mode in modes:
        R.check_mode(mode)
    t, p = context(spark, root)
    daily = cut_lineage(p.daily)
    origin = daily.agg(F.date_sub(F.max("date"), X.HORIZON_DAYS)).first()[0]
    known = BT.KnownUntil(t, p, daily, origin)
    past = cut_lineage(known.daily)
    base = base_matrix(known, known, past)
    dates = cut_lineage(TR.positions(base).select("date").distinct())
    frame, means, coefs = TR.fold_frame(base, past, dates)
    features = MX.feature_columns(frame)
    models = BT.fit_labels(cut_lineage(frame.join(F.broadcast(dates), "date", "left_semi")), features, modes, params)
    future = cut_lineage(horizon_frame(known, known, past, means, coefs))
    forests = {label: B.model_nodes(spark, model) for label, model in models.items()}
    as_long = lambda df: df.withColumn("store_id", F.col("store_id").cast("bigint"))
    parts = [R.recursive_forecast(spark, forests[BT.LABELS[mode]], features, as_long(past), as_long(future), mode).select(
        "store_id", F.lit(mode).alias("mode"), "date", F.col("value").alias("prediction")) for mode in modes]
    actual = as_long(daily).select("store_id", "date", F.col("revenue").cast("double").alias("actual"))
    result = cut_lineage(reduce(DataFrame.unionByName, parts).join(actual, ["store_id", "date"]).select(
        "store_id", "mode", "date", "prediction", "actual"))
    M.metrics(result, predicted="prediction", keys=("store_id", "mode")).write.parquet(
        storage.next_path(spark, saved_path(spark, root, "backtests")))
    return result


def horizon_frame(t, p, daily, means, coefs):
    """Horizon rows with every covariate that does not depend on the series itself."""
    grid = X.horizon_grid(daily)
    cov = horizon_covariates(t, p, daily)
    x = FT.calendar_features(cov).withColumn("trend_days", FT.trend_days("date"))
    x = MX.add_month_mean(x, means)
    return MX.add_seasonal(x, SE.seasonal_components(coefs, grid))


def forecast_path(spark, root: str) -> str:
    return saved_path(spark, root, "forecasts")


def recursive_revenue_forecast(spark, root, out: str | None = None):
    """548-day recursive revenue forecast per store, ramp-scaled, with cost from monthly ratios.

    Writes a CSV of Date, Revenue, COGS per store (one folder per store, rows
    in date order) to ``out``, by default beside the saved models.
    """
    t, p, daily, _ = inputs = _inputs(spark, root)
    path = ensure_bundle(spark, root, inputs)
    _, conf, means, coefs = B.load_bundle(spark, path)
    future = horizon_frame(t, p, daily, means, coefs)
    raw = R.recursive_forecast(spark, _nodes(spark, path), conf["features"], daily.select(
        F.col("store_id").cast("bigint").alias("store_id"), "date", "revenue"), future.withColumn(
        "store_id", F.col("store_id").cast("bigint")), mode=conf["mode"])
    scaled = M.ramp_scale(raw, value="value")
    ratios = M.cost_ratios(daily)
    overall = daily.groupBy("store_id").agg(
        F.try_divide(F.sum("cogs").cast("double"), F.sum("revenue").cast("double")).alias("overall"))
    priced = M.cogs_from_margin(scaled, ratios).join(overall, "store_id", "left")
    result = cut_lineage(priced.select(
        F.col("store_id").cast("bigint").alias("store_id"), "date", "revenue",
        F.greatest(F.lit(0.0), F.coalesce("cogs", F.col("revenue") * F.col("overall"), F.lit(0.0))).alias("cogs")))
    write_forecast_csv(result, out or forecast_path(spark, root))
    return result


def write_forecast_csv(forecast, out: str) -> None:
    """One CSV per store with header Date (yyyy-MM-dd), Revenue, COGS, rows in date order."""
    (forecast.select("store_id", F.date_format("date", "yyyy-MM-dd").alias("Date"), F.col("revenue").alias("Revenue"),
                     F.col("cogs").alias("COGS"))
     .repartition("store_id").sortWithinPartitions("store_id", "Date")
     .write.partitionBy("store_id").option("header", True).mode("overwrite").csv(out))
