"""Path-dependent tree Shapley values for a saved boosted-tree model.

For one tree, the conditional expectation that path-dependent TreeSHAP uses,
E[f(x) | x_S], is a sum over leaves of the leaf value times, for each feature
j on the root-to-leaf path, either ``o_j`` (1 when x takes every split on j
along the path the leaf's way, else 0) if j is in S, or ``z_j`` (the share of
the training cover that follows the path at the splits on j) if j is not.
Each leaf is therefore a product game over its distinct path features, and
the Shapley value of feature i in it is

    (o_i - z_i) * sum_{S in U - i} |S|! (d - |S| - 1)! / d! * prod_{S} o_j * prod_{U - S - i} z_j

where U is the leaf's set of d path features. Features off the path are
dummies. Since every ``o_j`` is 0 or 1, a leaf's contributions depend only on
its bit pattern of ``o``: the table of 2^d patterns per leaf is built once
(trees x leaves x 2^d entries, a few hundred kilobytes) and broadcast, and
each row only computes its pattern per leaf and looks the values up. This
equals the recursive algorithm exactly, and for every row the values add up
to the prediction minus the expected value.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .boosting import fill_missing


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([factorial(s) * factorial(d - s - 1) / factorial(d) for s in range(d)])


def _leaf_table(o: np.ndarray, z: np.ndarray, value: float) -> np.ndarray:
    """Contribution of each path feature for every pattern row of ``o`` (patterns x d)."""
    n, d = o.shape
    w = _shapley_weights(d)
    out = np.zeros((n, d))
    for i in range(d):
        # Coefficients of prod_{j != i} (z_j + o_j t): coefficient m sums subsets of size m.
        poly = np.zeros((n, d))
        poly[:, 0] = 1.0
        for j in range(d):
            if j == i:
                continue
            shifted = np.zeros_like(poly)
            shifted[:, 1:] = poly[:, :-1] * o[:, j:j + 1]
            poly = poly * z[j] + shifted
        out[:, i] = (o[:, i] - z[i]) * (poly @ w)
    return value * out


class ShapleyForest:
    """Per-leaf path tables of a node table, for vectorized attribution of many rows."""

    def __init__(self, nodes: pd.DataFrame):
        self.leaves = []
        self.expected = 0.0
        for _, t in nodes.groupby("tree"):
            t = t.set_index("node")
            weight = float(t["tree_weight"].iloc[0])
            root_cover = float(t.loc[0, "cover"])
            stack = [(0, [])]
            while stack:
                node, path = stack.pop()
                row = t.loc[node]
                if row["left"] < 0:
                    self._add_leaf(path, weight * float(row["value"]), float(row["cover"]) / root_cover)
                    continue
                f, thr, cover = int(row["feature"]), float(row["threshold"]), float(row["cover"])
                for child, goes_left in ((int(row["left"]), True), (int(row["right"]), False)):
                    share = float(t.loc[child, "cover"]) / cover if cover > 0 else 0.0
                    stack.append((child, path + [(f, thr, goes_left, share)]))

    def _add_leaf(self, path, value: float, reach: float) -> None:
        self.expected += value * reach
        feats = sorted({f for f, _, _, _ in path})
        if not feats:
            return
        slot = {f: k for k, f in enumerate(feats)}
        d = len(feats)
        z = np.ones(d)
        for f, _, _, share in path:
            z[slot[f]] *= share
        patterns = ((np.arange(2 ** d)[:, None] >> np.arange(d)) & 1).astype(float)
        self.leaves.append(dict(
            feats=np.array(feats), slots=np.array([slot[f] for f, _, _, _ in path]),
            split_feature=np.array([f for f, _, _, _ in path]), threshold=np.array([thr for _, thr, _, _ in path]),
            left=np.array([g for _, _, g, _ in path]), table=_leaf_table(patterns, z, value)))

    def shap_values(self, X: np.ndarray) -> np.ndarray:
        """One row of attributions per row of X; NaN counts as a missing value, as in scoring."""
        X = fill_missing(np.atleast_2d(X))
        phi = np.zeros(X.shape)
        powers = {}
        for leaf in self.leaves:
            d = len(leaf["feats"])
            if d not in powers:
                powers[d] = 1 << np.arange(d)
            follows = (X[:, leaf["split_feature"]] <= leaf["threshold"]) == leaf["left"]
            ok = np.ones((len(X), d), dtype=bool)
            for k, s in enumerate(leaf["slots"]):
                ok[:, s] &= follows[:, k]
            code = ok.astype(np.int64) @ powers[d]
            phi[:, leaf["feats"]] += leaf["table"][code]
        return phi


def attributions(spark: SparkSession, nodes: pd.DataFrame, rows: DataFrame, features: list[str],
                 keys=("store_id", "date")) -> DataFrame:
    """Per-row attribution table (keys..., feature, phi), one row per input row and model feature.

    The path tables are built on the driver from the node table (bounded by
    trees x leaves) and broadcast; rows are attributed in Arrow batches where
    they lie, so no row moves.
    """
    explainer = spark.sparkContext.broadcast(ShapleyForest(nodes))
    names = np.array(features, dtype=object)

    def run(batches):
        ex = explainer.value
        for pdf in batches:
            X = pdf[features].astype("float64").to_numpy(na_value=np.nan)
            phi = ex.shap_values(X)
            n = len(pdf)
            out = {k: np.repeat(pdf[k].to_numpy(), len(features)) for k in keys}
            out["feature"] = np.tile(names, n)
            out["phi"] = phi.reshape(-1)
            yield pd.DataFrame(out)

    key_schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    src = rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in features])
    return src.mapInPandas(run, f"{key_schema}, feature string, phi double")


def expected_value(nodes: pd.DataFrame) -> float:
    return ShapleyForest(nodes).expected


def rank_features(attr: DataFrame, features: list[str], top: int = 20) -> DataFrame:
    """Mean |phi| per feature (zero for unused features), ranked; ties by name."""
    names = attr.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    means = attr.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_attribution"))
    r = (names.join(F.broadcast(means), "feature", "left")
         .withColumn("mean_abs_attribution", F.coalesce("mean_abs_attribution", F.lit(0.0)))
         .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_attribution"), "feature")).cast("int")))
    return r.select("feature", "mean_abs_attribution", "rank", (F.col("rank") <= top).alias("top20"))
