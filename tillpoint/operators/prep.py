"""Cleaned views every analysis builds on.

* ``current_orders``: one row per order at its latest record. A grouped
  ``max_by`` combines map-side, so the order-change log is shuffled once
  and never sorted.
* ``distinct_lines``: order lines with exact repeats removed. The rows are
  hash-partitioned by ``order_id`` first; that partitioning satisfies the
  distinct and is reused by the join to orders, so the largest table is
  shuffled exactly once.
* ``order_values``: line revenue per order.
* ``daily_sales``: dense daily revenue and cost per storefront.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, line_revenue, norm

ORDER_COLUMNS = ["customer_id", "store_id", "zip", "order_date", "order_status", "payment_method",
                 "device_type", "order_source"]


#: Lines that one task may hold in its hash tables; a few hundred bytes each.
LINES_PER_TASK = 500_000


def current_orders(purchases: DataFrame, with_history: bool = False) -> DataFrame:
    """Latest record per order_id, status trimmed and lower-cased.

    Records equal in (order_id, updated_at) are identical copies, so the
    choice among them does not matter. With ``with_history`` the number of
    distinct versions and the first and last update times are added.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in ORDER_COLUMNS]), F.col("updated_at"))
    aggs = [latest.alias("r")]
    if with_history:
        aggs += [F.count_distinct("updated_at").cast("int").alias("n_versions"),
                 F.min("updated_at").alias("first_seen_at"),
                 F.max("updated_at").alias("last_updated_at")]
    out = purchases.groupBy("order_id").agg(*aggs)
    cols = [F.col("order_id")] + [F.col("r." + c).alias(c) for c in ORDER_COLUMNS]
    if with_history:
        cols += [F.col("n_versions"), F.col("first_seen_at"), F.col("last_updated_at")]
    return out.select(*cols).withColumn("order_status", norm("order_status"))


def distinct_lines(basket_lines: DataFrame) -> DataFrame:
    """Order lines with exact repeated rows counted once, clustered by order_id.

    A large table gets partitions by its number of lines. Spark would merge them
    by compressed size, and a task's memory would grow with the table.
    """
    spark = basket_lines.sparkSession
    # A count over Parquet reads no column data.
    needed = math.ceil(basket_lines.count() / LINES_PER_TASK)
    if needed <= spark.sparkContext.defaultParallelism:
        return basket_lines.repartition("order_id").distinct()
    return basket_lines.repartition(max(needed, int(spark.conf.get("spark.sql.shuffle.partitions"))), "order_id").distinct()


def distinct_rows(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Exact repeats removed; optionally clustered by a key the next join uses."""
    return (df.repartition(cluster_by) if cluster_by else df).distinct()


def order_values(lines: DataFrame) -> DataFrame:
    """Per order with lines: value before discount, discount, line and unit counts."""
    return (lines.groupBy("order_id")
            .agg(F.sum(line_revenue()).cast(MONEY_SUM).alias("order_value"),
                 F.sum("discount_amount").cast(MONEY_SUM).alias("total_discount"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum("quantity").cast("bigint").alias("n_units")))


def lines_with_orders(lines: DataFrame, orders: DataFrame, order_cols=("store_id", "order_date")) -> DataFrame:
    """Lines inner-joined to their current order (lines of unknown orders drop)."""
    return lines.join(orders.select("order_id", *order_cols), "order_id", "inner")


def daily_sales(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dense daily series per store: revenue and cogs, zero on days without lines.

    Each store present in the current orders gets every date from the earliest
    to the latest order date over all orders. Line cost uses the catalog cogs;
    a line of an unknown product adds 0.
    """
    priced = (lines_with_orders(lines, orders)
              .join(catalog.select("product_id", F.col("cogs").alias("unit_cogs")), "product_id", "left"))
    daily = (priced.groupBy("store_id", F.col("order_date").alias("date"))
             .agg(F.sum(line_revenue()).alias("revenue"),
                  F.sum(F.coalesce(F.col("quantity").cast("decimal(10,0)") * F.col("unit_cogs"),
                                   F.lit(0).cast("decimal(18,2)"))).alias("cogs")))
    bounds = orders.agg(F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    stores = orders.select("store_id").distinct()
    grid = (stores.crossJoin(F.broadcast(bounds))
            .select("store_id", F.explode(F.sequence("d0", "d1")).alias("date")))
    return (grid.join(daily, ["store_id", "date"], "left")
            .select("store_id", "date",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                    F.coalesce(F.col("cogs"), F.lit(0)).cast(MONEY_SUM).alias("cogs")))


class Prepared:
    """Memoized cleaned views over a ``Tables`` catalog, shared within one job."""

    def __init__(self, tables):
        self.t = tables
        self._cache = {}

    def _memo(self, key, fn):
        if key not in self._cache:
            self._cache[key] = fn()
        return self._cache[key]

    @property
    def orders(self) -> DataFrame:
        return self._memo("orders", lambda: current_orders(self.t.purchases))

    @property
    def lines(self) -> DataFrame:
        return self._memo("lines", lambda: distinct_lines(self.t.basket_lines))

    @property
    def order_values(self) -> DataFrame:
        return self._memo("order_values", lambda: order_values(self.lines))

    @property
    def daily(self) -> DataFrame:
        return self._memo("daily", lambda: daily_sales(self.orders, self.lines, self.t.dim("catalog")))

    @property
    def reviews(self) -> DataFrame:
        return self._memo("reviews", lambda: self.t.ratings.dropDuplicates(["review_id"]))

    @property
    def payments(self) -> DataFrame:
        return self._memo("payments", lambda: self.t.order_payments.distinct())

    @property
    def stock(self) -> DataFrame:
        return self._memo("stock", lambda: self.t.stock_snapshots.distinct())

    @property
    def traffic(self) -> DataFrame:
        return self._memo("traffic", lambda: self.t.site_traffic.distinct())
