"""Merge order change records into a stored current-orders table.

The table keeps, per order, its current record (greatest ``updated_at``) and
the set of distinct ``updated_at`` values seen. Merging is a union of the
stored rows with the new records followed by one grouped aggregate on
``order_id``: a set union and a max, both commutative, associative and
idempotent. So any split of the records into batches, in any order, applied
again after a stop, gives the same table, and an older record never replaces
a newer one. Each merge writes a new numbered snapshot (see
``sources.storage``); readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import norm
from ..sources import storage
from .prep import ORDER_COLUMNS

CURRENT_COLUMNS = ["order_id", *ORDER_COLUMNS, "n_versions", "first_seen_at", "last_updated_at"]


def _as_state(records: DataFrame) -> DataFrame:
    """Change records in the stored shape: one version set per record."""
    return records.select("order_id", *ORDER_COLUMNS, "updated_at",
                          F.array(F.col("updated_at")).alias("versions"))


def merge_state(state: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(c) for c in ORDER_COLUMNS]), F.col("updated_at"))
    g = state.groupBy("order_id").agg(latest.alias("r"), F.max("updated_at").alias("updated_at"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
    return g.select("order_id", *[F.col("r." + c).alias(c) for c in ORDER_COLUMNS], "updated_at", "versions")


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    path = storage.latest_path(spark, table)
    return spark.read.parquet(path) if path else None


def apply_batch(spark: SparkSession, table: str, records: DataFrame) -> str:
    """Merge one batch of change records; returns the new snapshot path."""
    incoming = _as_state(records)
    current = read_current(spark, table)
    state = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    out = storage.next_path(spark, table)
    merge_state(state).write.mode("overwrite").parquet(out)
    return out


def current_orders_view(stored: DataFrame) -> DataFrame:
    """The published shape: status normalized, version count and first and last update."""
    return stored.select(
        "order_id", *[norm(c).alias(c) if c == "order_status" else F.col(c) for c in ORDER_COLUMNS],
        F.size("versions").cast("int").alias("n_versions"), F.array_min("versions").alias("first_seen_at"),
        F.array_max("versions").alias("last_updated_at"))


CURRENT_ORDERS_UPSERT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM purchases),
v AS (SELECT order_id, CAST(count(DISTINCT updated_at) AS INT) AS n_versions, min(updated_at) AS first_seen_at,
             max(updated_at) AS last_updated_at FROM purchases GROUP BY 1)
SELECT r.order_id, customer_id, store_id, zip, order_date, lower(trim(order_status)) AS order_status, payment_method,
       device_type, order_source, n_versions, first_seen_at, last_updated_at
FROM r JOIN v USING (order_id) WHERE rn = 1"""
