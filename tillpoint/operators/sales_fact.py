"""The enriched order-line table that sales, customer, region and promotion analyses share.

Lines of unknown orders or products are set aside with their reasons in the same
pass, so every distinct line is in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, line_revenue, unknown
from .sql_common import CURRENT_ORDERS, LINES

LINE_COLUMNS = ["quantity", "unit_price", "discount_amount", "promo_id", "promo_id_2", "ingested_at"]
FACT_COLUMNS = ["order_id", "product_id", "store_id", "customer_id", "order_date", "order_status", "region", "acquisition_channel",
                "category", "segment", *LINE_COLUMNS, "revenue", "cost"]


def checked_lines(lines: DataFrame, orders: DataFrame, catalog: DataFrame, shoppers: DataFrame, zip_regions: DataFrame) -> DataFrame:
    """Every distinct line with what is known of its order, product and customer, and ``reasons`` to reject it."""
    order = orders.join(zip_regions.select("zip", "region"), "zip", "left").join(
        shoppers.select("customer_id", "acquisition_channel"), "customer_id", "left")
    order = order.select("order_id", "store_id", "customer_id", "order_date", "order_status", "region",
                         unknown("acquisition_channel").alias("acquisition_channel"), F.lit(True).alias("has_order"))
    product = catalog.select("product_id", "category", "segment", "cogs", F.lit(True).alias("has_product"))
    reasons = F.array_compact(F.array(F.when(F.col("has_order").isNull(), F.lit("unknown_order")),
                                      F.when(F.col("has_product").isNull(), F.lit("unknown_product"))))
    cost = (F.col("quantity").cast("decimal(10,0)") * F.col("cogs")).cast(MONEY_SUM)
    return lines.join(order, "order_id", "left").join(product, "product_id", "left").withColumns(
        {"revenue": line_revenue(), "cost": cost, "reasons": reasons}).select(*FACT_COLUMNS, "reasons")


def write_sales_fact(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables under ``path`` at once, as ``table=fact`` and ``table=quarantine``, and return them."""
    checked.withColumn("table", F.when(F.size("reasons") == 0, "fact").otherwise("quarantine")).write.partitionBy("table").parquet(path)
    saved = checked.sparkSession.read.schema(checked.schema.add("table", "string")).parquet(path)
    fact = saved.where("table = 'fact'").select(*FACT_COLUMNS)
    return fact, saved.where("table = 'quarantine'").select("order_id", "product_id", *LINE_COLUMNS, "reasons")


SALES_FACT_SQL = "WITH " + CURRENT_ORDERS + "," + LINES + """
SELECT l.order_id, l.product_id, o.store_id, o.customer_id, o.order_date, o.order_status, z.region,
       coalesce(s.acquisition_channel, 'Unknown') AS acquisition_channel, c.category, c.segment, l.quantity, l.unit_price,
       l.discount_amount, l.promo_id, l.promo_id_2, l.ingested_at, CAST(l.quantity * l.unit_price AS DECIMAL(38,2)) AS revenue,
       CAST(l.quantity * c.cogs AS DECIMAL(38,2)) AS cost
FROM ln l JOIN co o USING (order_id) JOIN catalog c USING (product_id)
     LEFT JOIN zip_regions z ON z.zip = o.zip LEFT JOIN shoppers s ON s.customer_id = o.customer_id"""
