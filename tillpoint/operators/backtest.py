"""Replay of the recursive forecast from a past date in every prediction mode.

Everything is fitted and projected as if the tables ended at the origin, so
nothing dated later reaches a prediction. Two modes share the model of revenue;
the ratio modes each have one trained on revenue over its reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import boosting as B
from . import features as FT
from .recursive import YEAR

#: Label that the boosted model of each mode learns.
LABELS = {"absolute": "revenue", "blend": "revenue", "yoy_ratio": "yoy_ratio", "baseline_ratio": "baseline_ratio"}


class KnownUntil:
    """The raw and cleaned tables as far as they are dated on or before ``origin``.

    ``daily`` is the whole daily series. Given as a stored table, it spares
    reading and joining all order lines a second time.
    """

    def __init__(self, tables, prepared, daily, origin):
        until = lambda df, column: df.where(F.col(column) <= F.lit(origin))
        self.purchases = until(tables.purchases, "order_date")
        self.campaigns = until(tables.campaigns, "start_date")
        self.traffic = until(prepared.traffic, "date")
        self.stock = until(prepared.stock, "snapshot_date")
        # Stores that open later have no series yet.
        stores = until(prepared.orders, "order_date").select("store_id").distinct()
        self.daily = until(daily, "date").join(stores, "store_id", "left_semi")

    def dim(self, name: str) -> DataFrame:
        return getattr(self, name)


def with_labels(train: DataFrame) -> DataFrame:
    """Adds revenue over that of a year earlier and over the seasonal fit; null where the reference isn't positive."""
    revenue = F.col("revenue").cast("double")
    ratio = lambda reference: F.when(F.col(reference) > 0, revenue / F.col(reference).cast("double"))
    return train.withColumn("yoy_ratio", ratio(f"{FT.TARGET}_lag_{YEAR}")).withColumn("baseline_ratio", ratio("yhat"))


def fit_labels(train: DataFrame, features: list[str], modes, params: dict | None = None) -> dict:
    """One fitted model for each label that ``modes`` need."""
    labels = sorted({LABELS[mode] for mode in modes})
    rows = with_labels(train)
    fitted = B.run_concurrently(train.sparkSession, [
        lambda label=label: B.fit_gbt(rows.where(F.col(label).isNotNull()), features, label, params) for label in labels], len(labels))
    return dict(zip(labels, fitted))
