"""Walk-forward training of the revenue and cost models on the feature matrix.

The history-only part of the matrix is built once and checkpointed; each
fold adds the month means and seasonal features fitted on its own training
dates, so nothing from a validation date reaches fitting or early stopping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import boosting as B
from . import evaluation as M
from . import features as FT
from . import matrix as MX
from . import seasonal as SE
from ..session import cut_lineage

TARGETS = ("revenue", "cogs")


def fold_frame(base: DataFrame, daily: DataFrame, train_dates: DataFrame):
    """Base matrix plus month means and seasonal features fitted on ``train_dates`` only."""
    hist = daily.join(F.broadcast(train_dates), "date", "left_semi")
    means = FT.month_means(hist)
    coefs = SE.fit_seasonal(hist)
    comps = SE.seasonal_components(coefs, base.select("store_id", "date"))
    return MX.add_seasonal(MX.add_month_mean(base, means), comps), means, coefs


def positions(base: DataFrame) -> DataFrame:
    return M.walk_forward_splits(M.complete_dates(base, FT.LAG_ROLL_YOY_COLUMNS))


def fold_metrics(model, frame, features, target, valid_dates) -> DataFrame:
    v = frame.join(F.broadcast(valid_dates), "date", "left_semi")
    pred = B.predict(model, v, features).select(F.col(target).cast("double").alias("actual"),
                                                F.col("prediction").alias("predicted"), "date")
    g = pred.agg(F.min("date").alias("valid_start"), F.max("date").alias("valid_end"))
    return M.metrics(pred.withColumn("k", F.lit(1)), keys=("k",)).drop("k").crossJoin(g)


def train_folds(base: DataFrame, daily: DataFrame, k: int = 5, params: dict | None = None, parallelism: int = 6):
    """Metrics per (target, fold) and the final models fitted on all complete dates (fold 0).

    The folds' training frames are prepared, then the (fold, target) models
    fitted; both are independent across folds and run ``parallelism`` at a time.
    """
    spark = base.sparkSession
    splits = cut_lineage(positions(base))
    all_dates = splits.select("date").distinct()

    def prepare(fold):
        if fold == 0:
            train_dates, valid_dates = all_dates, None
        else:
            train_dates = splits.where((F.col("fold") == fold) & (F.col("role") == "train")).select("date")
            valid_dates = splits.where((F.col("fold") == fold) & (F.col("role") == "valid")).select("date")
        frame, means, coefs = fold_frame(base, daily, train_dates)
        train = cut_lineage(frame.join(F.broadcast(train_dates), "date", "left_semi"))
        return dict(fold=fold, frame=frame, features=MX.feature_columns(frame), train=train,
                    n_train=train.count(), valid_dates=valid_dates, means=means, coefs=coefs)

    folds = B.run_concurrently(spark, [lambda fold=fold: prepare(fold) for fold in range(0, k + 1)], parallelism)
    jobs = [(f, target) for f in folds for target in TARGETS]
    fitted = B.run_concurrently(spark, [lambda f=f, target=target: B.fit_gbt(f["train"], f["features"], target, params)
                                        for f, target in jobs], parallelism)
    results = []
    for (f, target), model in zip(jobs, fitted):
        if f["valid_dates"] is None:
            m = f["train"].sparkSession.createDataFrame(
                [(None, None, None, None, None, None)],
                "n_valid bigint, valid_start date, valid_end date, mae double, rmse double, r2 double")
        else:
            m = fold_metrics(model, f["frame"], f["features"], target, f["valid_dates"]).select(
                F.col("n").alias("n_valid"), "valid_start", "valid_end", "mae", "rmse", "r2")
        results.append(m.select(F.lit(target).alias("target"), F.lit(f["fold"]).cast("int").alias("fold"),
                                F.lit(f["n_train"]).cast("bigint").alias("n_train"), "*"))
    f0 = folds[0]
    final = ({t: m for (f, t), m in zip(jobs, fitted) if f is f0}, f0["features"], f0["means"], f0["coefs"])
    out = reduce(DataFrame.unionByName, results)
    return out, final


def last_dates(dates: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The last ``n`` of ``dates``, and those before them."""
    ranked = dates.withColumn("r", F.row_number().over(Window.orderBy(F.desc("date"))))  # calendar-bounded
    return ranked.where(F.col("r") <= n).select("date"), ranked.where(F.col("r") > n).select("date")


def interval_coverage(base: DataFrame, daily: DataFrame, n_holdout: int = 180, k: int = 5, band=(0.1, 0.9),
                      params: dict | None = None, parallelism: int = 6) -> DataFrame:
    """Share of holdout days on which revenue falls inside the prediction plus a band of earlier residuals, per store.

    The residuals are those of ``k`` walk-forward folds over the complete dates
    before the holdout, each predicted by a model that hadn't seen them.
    """
    hold, before = (cut_lineage(d) for d in last_dates(M.complete_dates(base, FT.LAG_ROLL_YOY_COLUMNS), n_holdout))
    splits = cut_lineage(M.walk_forward_splits(before, k))
    fold = lambda i, role: splits.where((F.col("fold") == i) & (F.col("role") == role)).select("date")
    parts = [(fold(i, "train"), fold(i, "valid")) for i in range(1, k + 1)] + [(before, hold)]

    def predicted(train_dates: DataFrame, test_dates: DataFrame) -> DataFrame:
        frame, _, _ = fold_frame(base, daily, train_dates)
        features = MX.feature_columns(frame)
        model = B.fit_gbt(frame.join(F.broadcast(train_dates), "date", "left_semi"), features, "revenue", params)
        rows = frame.join(F.broadcast(test_dates), "date", "left_semi")
        return cut_lineage(B.predict(model, rows, features).select(
            F.col("store_id").cast("bigint").alias("store_id"), (F.col("revenue").cast("double") - F.col("prediction")).alias("residual")))

    *folds, tested = B.run_concurrently(base.sparkSession, [lambda p=p: predicted(*p) for p in parts], parallelism)
    # A store has one residual a day, so exact percentiles stay small.
    edges = reduce(DataFrame.unionByName, folds).groupBy("store_id").agg(
        F.count("*").alias("n_residuals"), F.percentile("residual", band[0]).alias("lower_residual"),
        F.percentile("residual", band[1]).alias("upper_residual"))
    inside = F.col("residual").between(F.col("lower_residual"), F.col("upper_residual"))
    return tested.join(edges, "store_id").groupBy("store_id", "n_residuals", "lower_residual", "upper_residual").agg(
        F.count("*").alias("n"), F.avg(inside.cast("double")).alias("coverage"))


def _scored_holdout(base: DataFrame, daily: DataFrame, n_holdout: int, params: dict | None) -> dict[str, DataFrame]:
    """Per target (store_id, date, actual, predicted, naive) of the last ``n_holdout`` complete dates, which no fit saw."""
    dates = M.complete_dates(base, FT.LAG_ROLL_YOY_COLUMNS)
    hold, train_dates = last_dates(dates, n_holdout)
    frame, _, _ = fold_frame(base, daily, train_dates)
    features = MX.feature_columns(frame)
    train = cut_lineage(frame.join(F.broadcast(train_dates), "date", "left_semi"))
    w = Window.partitionBy("store_id").orderBy("date")
    naive = daily.select("store_id", "date", F.lag(F.col("revenue").cast("double"), 7).over(w).alias("naive_revenue"),
                         F.lag(F.col("cogs").cast("double"), 7).over(w).alias("naive_cogs"))
    test = frame.join(F.broadcast(hold), "date", "left_semi").join(naive, ["store_id", "date"], "left")
    models = B.run_concurrently(base.sparkSession, [lambda target=target: B.fit_gbt(train, features, target, params) for target in TARGETS],
                        len(TARGETS))
    return {target: B.predict(model, test, features).select(
        "store_id", "date", F.col(target).cast("double").alias("actual"), F.col("prediction").alias("predicted"),
        F.col(f"naive_{target}").alias("naive")) for target, model in zip(TARGETS, models)}


def holdout(base: DataFrame, daily: DataFrame, n_holdout: int = 180, params: dict | None = None) -> DataFrame:
    """Fit on complete dates before the last ``n_holdout``; score those with their true lags."""
    parts = []
    for target, pred in _scored_holdout(base, daily, n_holdout, params).items():
        m = M.metrics(pred.withColumn("k", F.lit(1)), keys=("k",)).drop("k")
        nv = pred.agg(F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        parts.append(m.crossJoin(nv).select(F.lit(target).alias("target"), "n", "first_date", "last_date", "mae",
                                            "rmse", "r2", "naive_mae"))
    return reduce(DataFrame.unionByName, parts)


def store_accuracy(base: DataFrame, daily: DataFrame, n_holdout: int = 180, params: dict | None = None) -> DataFrame:
    """Holdout error of the pooled models beside the lag-7 naive forecast, for every store and target."""
    error = lambda forecast: F.avg(F.abs(F.col("actual") - F.col(forecast)))
    parts = [pred.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), error("predicted").alias("mae"), error("naive").alias("naive_mae"))
             .select("store_id", F.lit(target).alias("target"), "n", "mae", "naive_mae", (F.col("mae") > F.col("naive_mae")).alias("worse_than_naive"))
             for target, pred in _scored_holdout(base, daily, n_holdout, params).items()]
    return reduce(DataFrame.unionByName, parts)
