"""Boosted-tree models of daily revenue and cost, pooled over all series.

Training uses MLlib's ``GBTRegressor`` on the feature matrix. Folds are
walk-forward over complete dates shared by all series; within a fold the
month means and the seasonal model are refitted on the fold's training rows
only, and early stopping uses a tail of the training dates (never
validation rows).

A fitted model is also exported as a node table (tree, node, feature,
threshold, children, value, cover, tree weight) read from the model's own
saved Parquet data. Python code that must score row by row inside a grouped
map (the recursive forecast, Shapley values) walks that table with NumPy;
``tree_predict`` reproduces ``model.transform`` exactly, missing values
included.

MLlib's trees do not accept missing values, so a null or NaN feature is
mapped to ``MISSING``, a value below any real feature value, both when
fitting and when scoring; trees can then send missing values their own way.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark import inheritable_thread_target
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import storage

DEFAULT_PARAMS = dict(maxIter=40, maxDepth=5, stepSize=0.15, subsamplingRate=0.75, featureSubsetStrategy="0.75",
                      minInstancesPerNode=15, maxBins=64, seed=42)
PATIENCE = 10
FIRST_ROUNDS = 15  # enough to see that one of the first five rounds was the best
MISSING = -1.0e30  # stands for a null or NaN feature value in fitting and scoring
ROWS_PER_PARTITION = 200_000  # about 100 MB of 66 double features per fitting partition


def fill_missing(X: np.ndarray) -> np.ndarray:
    X = np.array(X, dtype="float64", copy=True)
    X[np.isnan(X)] = MISSING
    return X


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    cols = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(MISSING)), F.lit(MISSING)).alias(c) for c in features]
    x = df.select(*[c for c in df.columns if c not in features], *cols)
    return VectorAssembler(inputCols=features, outputCol="features").transform(x)


def stopping_flags(train: DataFrame, min_dates: int = 60, share: float = 0.1) -> DataFrame:
    """Marks the last max(min_dates, floor(share * dates)) training dates for early stopping."""
    dates = train.select("date").distinct()
    ranked = dates.withColumn("r", F.row_number().over(Window.orderBy(F.desc("date"))))  # calendar-bounded
    n = dates.agg(F.count(F.lit(1)).alias("n"))
    tail = ranked.crossJoin(F.broadcast(n)).where(
        F.col("r") <= F.greatest(F.lit(min_dates), F.floor(F.col("n") * share))).select("date")
    return train.join(F.broadcast(tail.withColumn("is_stop", F.lit(True))), "date", "left").withColumn(
        "is_stop", F.coalesce("is_stop", F.lit(False)))


def _fit(d: DataFrame, features: list[str], p: dict) -> GBTRegressionModel:
    return GBTRegressor(featuresCol="features", labelCol="label", **p).fit(d)


def staged_sse(spark: SparkSession, nodes: pd.DataFrame, rows: DataFrame, features: list[str], target: str) -> np.ndarray:
    """Sum of squared errors on ``rows`` of the first k trees, for every k, computed per partition."""
    bc = spark.sparkContext.broadcast(nodes)
    n_trees = int(nodes["tree"].nunique())

    def run(batches):
        forest = Forest(bc.value)
        total = np.zeros(n_trees)
        for pdf in batches:
            X = pdf[features].astype("float64").to_numpy()
            y = pdf[target].astype("float64").to_numpy()
            total += ((forest.staged_predict(X) - y[:, None]) ** 2).sum(axis=0)
        yield pd.DataFrame({"k": np.arange(1, n_trees + 1, dtype="int32"), "sse": total})

    src = rows.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias(target))
    out = src.mapInPandas(run, "k int, sse double").groupBy("k").agg(F.sum("sse").alias("sse")).collect()
    sse = np.zeros(n_trees)
    for r in out:
        sse[r.k - 1] = r.sse
    return sse


def best_rounds(sse: np.ndarray, patience: int = PATIENCE) -> int:
    """Rounds at the lowest tail error, stopping after ``patience`` rounds without a new best."""
    best, best_k = np.inf, 1
    for k, e in enumerate(sse, start=1):
        if e < best:
            best, best_k = e, k
        elif k - best_k >= patience:
            break
    return best_k


def first_trees(spark: SparkSession, model: GBTRegressionModel, k: int) -> GBTRegressionModel:
    """The model as it was after ``k`` rounds."""
    fitted = model._java_obj
    if k >= model.getNumTrees:
        return model
    trees = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, k)
    weights = spark.sparkContext._gateway.new_array(spark._jvm.double, k)
    for i, (tree, weight) in enumerate(zip(fitted.trees()[:k], model.treeWeights)):
        trees[i], weights[i] = tree, weight
    cut = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel(fitted.uid(), trees, weights, fitted.numFeatures())
    return GBTRegressionModel(fitted.copyValues(cut, fitted.extractParamMap())).copy({model.maxIter: k})


def fit_gbt(train: DataFrame, features: list[str], target: str, params: dict | None = None,
            weight_decay: float = 0.0, base_year: int = 2012) -> GBTRegressionModel:
    """One pooled model with early stopping on a tail of the training dates.

    The tail rows are held out of fitting, the tail error of every prefix of
    trees is computed, and the best prefix is kept. Each round only adds a tree,
    so fitting anew with that many rounds would give the same model. All
    ``maxIter`` rounds are fitted only if ``FIRST_ROUNDS`` don't settle which is best.
    """
    p = {**DEFAULT_PARAMS, **(params or {})}
    spark = train.sparkSession
    d = stopping_flags(train)
    if weight_decay:
        d = d.withColumn("w", F.exp((F.year("date") - base_year) * weight_decay))
        p["weightCol"] = "w"
    d = fitting_input(assemble(d.withColumn("label", F.col(target).cast("double")), features),
                      ["features", "label", "is_stop", *features] + (["w"] if weight_decay else []))
    fit_rows = d.where(~F.col("is_stop"))
    for rounds in sorted({min(FIRST_ROUNDS, p["maxIter"]), p["maxIter"]}):
        model = _fit(fit_rows, features, {**p, "maxIter": rounds})
        k = best_rounds(staged_sse(spark, model_nodes(spark, model), d.where(F.col("is_stop")), features, "label"))
        if rounds - k >= PATIENCE:
            break
    return first_trees(spark, model, k)


def model_nodes(spark: SparkSession, model: GBTRegressionModel) -> pd.DataFrame:
    """Node table of a fitted model, through a copy in the shared folder."""
    from ..session import checkpoint_dir

    path = os.path.join(checkpoint_dir(spark), "tillpoint", "tmp", uuid.uuid4().hex)
    model.write().save(path)
    return node_table(spark, path).toPandas()


def fitting_input(df: DataFrame, columns: list[str], keys=("store_id", "date")) -> DataFrame:
    """Only the columns fitting reads, checkpointed, in an order that only the rows decide.

    Every boosting round is a handful of passes over this frame, so it is
    materialised once in the shared checkpoint folder: the rounds scan a flat
    table instead of the feature plan, and a lost executor reloads its blocks
    from there. Rows are sampled by their place in a partition, so ``keys`` and
    the number of rows fix that place: the same rows give the same model,
    however the input was partitioned.
    """
    from ..session import cut_lineage

    parts = max(1, math.ceil(df.count() / ROWS_PER_PARTITION))
    return cut_lineage(df.repartition(parts, *keys).sortWithinPartitions(*keys).select(*columns))


def run_concurrently(spark: SparkSession, tasks: list, parallelism: int = 4) -> list:
    """Runs independent Spark work (zero-argument callables) as concurrent jobs, results in task order.

    Each boosting round or fold preparation is a chain of small jobs, so one
    at a time leaves most of the cluster idle between them; submitting
    several from driver threads keeps the executors busy, as a parallel
    cross-validator does.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: inheritable_thread_target(spark)(t)(), tasks))


def predict(model: GBTRegressionModel, df: DataFrame, features: list[str]) -> DataFrame:
    return model.transform(assemble(df, features)).drop("features")


# ---- persistence --------------------------------------------------------------------------------------

def save_bundle(spark: SparkSession, path: str, models: dict[str, GBTRegressionModel], features: list[str],
                month_means: DataFrame, seasonal_coefs: DataFrame, mode: str = "absolute") -> str:
    """Models plus the feature list, month means, mode and seasonal coefficients for scoring jobs.

    Each save makes a new folder under ``path``, whose ``config`` is written
    last. A save that stops halfway is never read, and the one before it stays.
    """
    new = storage.next_path(spark, path)
    for target, m in models.items():
        m.write().save(os.path.join(new, target))
    month_means.write.parquet(os.path.join(new, "month_means"))
    seasonal_coefs.write.parquet(os.path.join(new, "seasonal"))
    conf = json.dumps({"features": features, "mode": mode, "targets": sorted(models)})
    spark.createDataFrame([(conf,)], "config string").coalesce(1).write.parquet(os.path.join(new, "config"))
    return new


def latest_bundle(spark: SparkSession, path: str) -> str | None:
    """Folder of the last complete save under ``path``."""
    saved = (storage.version_path(path, n) for n in reversed(storage.all_version_numbers(spark, path)))
    return next((p for p in saved if storage.committed(spark, os.path.join(p, "config"))), None)


def load_bundle(spark: SparkSession, path: str):
    conf = json.loads(spark.read.parquet(os.path.join(path, "config")).first()["config"])
    models = {t: GBTRegressionModel.load(os.path.join(path, t)) for t in conf["targets"]}
    return (models, conf, spark.read.parquet(os.path.join(path, "month_means")),
            spark.read.parquet(os.path.join(path, "seasonal")))


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """Tree nodes of a saved model with each tree's weight (small: trees x 2^depth rows)."""
    data = spark.read.parquet(os.path.join(model_path, "data"))
    meta = spark.read.parquet(os.path.join(model_path, "treesMetadata"))
    # Tree metadata rows are (tree id, metadata json, tree weight).
    weights = meta.select(F.col(meta.columns[0]).alias("treeID"), F.col(meta.columns[2]).alias("tree_weight"))
    return (data.join(weights, "treeID")
            .select(F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"),
                    F.col("nodeData.prediction").alias("value"), F.col("nodeData.gain").alias("gain"),
                    F.col("nodeData.rawCount").cast("double").alias("cover"),
                    F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
                    F.col("nodeData.split.featureIndex").alias("feature"),
                    F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"), "tree_weight"))


class Forest:
    """Dense arrays of a node table, for NumPy scoring inside grouped maps."""

    def __init__(self, nodes: pd.DataFrame):
        self.trees = []
        self._lists = None
        for tid, t in nodes.groupby("tree"):
            t = t.sort_values("node")
            ids = t["node"].to_numpy()
            pos = {n: i for i, n in enumerate(ids)}
            left = np.array([pos.get(v, -1) for v in t["left"]])
            right = np.array([pos.get(v, -1) for v in t["right"]])
            self.trees.append(dict(
                weight=float(t["tree_weight"].iloc[0]), left=left, right=right,
                feature=t["feature"].fillna(-1).to_numpy(int), threshold=t["threshold"].fillna(0).to_numpy(float),
                value=t["value"].to_numpy(float), cover=t["cover"].to_numpy(float), root=pos[0]))

    def leaf_values(self, t: dict, X: np.ndarray) -> np.ndarray:
        node = np.full(len(X), t["root"])
        active = t["left"][node] >= 0
        while active.any():
            idx = np.where(active)[0]
            nd = node[idx]
            go_left = X[idx, t["feature"][nd]] <= t["threshold"][nd]
            node[idx] = np.where(go_left, t["left"][nd], t["right"][nd])
            active = t["left"][node] >= 0
        return t["value"][node]

    def staged_predict(self, X: np.ndarray) -> np.ndarray:
        """Predictions of the first 1..n trees, one column per prefix."""
        X = fill_missing(np.atleast_2d(X))
        parts = np.column_stack([t["weight"] * self.leaf_values(t, X) for t in self.trees])
        return np.cumsum(parts, axis=1)

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Sum of weighted tree outputs for each row of X (NaN counts as ``MISSING``)."""
        X = fill_missing(np.atleast_2d(X))
        out = np.zeros(len(X))
        for t in self.trees:
            out += t["weight"] * self.leaf_values(t, X)
        return out

    def predict_one(self, x: np.ndarray) -> float:
        """The same sum for a single row, walking plain lists (fast inside per-day loops)."""
        if self._lists is None:
            self._lists = [(t["weight"], t["left"].tolist(), t["right"].tolist(), t["feature"].tolist(),
                            t["threshold"].tolist(), t["value"].tolist(), t["root"]) for t in self.trees]
        xs = fill_missing(x).tolist()
        total = 0.0
        for weight, left, right, feature, threshold, value, node in self._lists:
            while left[node] >= 0:
                node = left[node] if xs[feature[node]] <= threshold[node] else right[node]
            total += weight * value[node]
        return total


def feature_importance(nodes: DataFrame, features: list[str], k: int = 15) -> DataFrame:
    """Split counts and share of split gain per feature over all trees; top k by splits."""
    names = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("feature").cast("int") + 1)
    splits = nodes.where(F.col("left") >= 0).withColumn("name", names)
    g = splits.groupBy("name").agg(F.count(F.lit(1)).alias("splits"), F.sum("gain").alias("gain"))
    g = g.withColumn("gain_share", F.col("gain") / F.sum("gain").over(Window.partitionBy()))
    r = g.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("splits"), "name")).cast("int"))
    return r.where(F.col("rank") <= k).select("rank", F.col("name").alias("feature"), "splits", "gain_share")
