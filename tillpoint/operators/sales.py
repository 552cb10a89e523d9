"""Sales KPIs over order lines and the dense daily series.

Revenue is always gross line revenue (quantity * unit price, before
discount) and includes cancelled orders. Money is summed as decimal, so the
totals do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, first_of_month, line_revenue, norm, ratio, weekday0
from .sql_common import CURRENT_ORDERS, DAILY, LINES, ORDER_VALUES

ORDER_VALUES_SQL = "WITH " + ORDER_VALUES + " SELECT * FROM ov"

DAILY_SALES_SQL = "WITH " + DAILY + " SELECT * FROM daily"


def kpi_summary(purchases: DataFrame, orders: DataFrame, lines: DataFrame, order_values: DataFrame,
                catalog: DataFrame, refunds: DataFrame, reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row of headline figures; each part is a one-row aggregate."""
    priced = lines.join(catalog.select("product_id", F.col("cogs").alias("unit_cogs")), "product_id", "left")
    line_part = priced.agg(
        F.sum(line_revenue()).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_cogs")), F.lit(0)).cast(MONEY_SUM).alias("cogs"),
        F.count(F.lit(1)).alias("n_lines"),
        F.avg(F.col("promo_id").isNotNull().cast("double")).alias("promo_share"))
    order_part = purchases.agg(F.count_distinct("order_id").alias("n_orders"),
                               F.count_distinct("customer_id").alias("n_customers"))
    aov = (order_values.join(orders.select("order_id"), "order_id", "left_semi")
           .agg(F.avg(F.col("order_value").cast("double")).alias("mean_order_value")))
    ret = refunds.agg(F.count(F.lit(1)).alias("n_refunds"))
    rev = reviews.agg(F.avg("rating").cast("double").alias("mean_rating"))
    camp = campaigns.agg(F.count(F.lit(1)).alias("n_campaigns"))
    one = line_part.crossJoin(order_part).crossJoin(aov).crossJoin(ret).crossJoin(rev).crossJoin(camp)
    return one.select(
        "revenue", "cogs", (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM).alias("profit"),
        ratio(F.col("revenue") - F.col("cogs"), "revenue").alias("margin"),
        "n_orders", "n_customers", "mean_order_value", ratio("n_refunds", "n_lines").alias("return_rate"),
        "mean_rating", "n_campaigns", "promo_share")


KPI_SUMMARY_SQL = "WITH " + CURRENT_ORDERS + "," + ORDER_VALUES + """,
lp AS (SELECT CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
              CAST(coalesce(sum(l.quantity * c.cogs), 0) AS DECIMAL(38,2)) AS cogs, count(*) AS n_lines,
              avg(CAST(l.promo_id IS NOT NULL AS DOUBLE)) AS promo_share
       FROM ln l LEFT JOIN catalog c USING (product_id)),
op AS (SELECT count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers FROM purchases),
a AS (SELECT avg(CAST(order_value AS DOUBLE)) AS mean_order_value FROM ov WHERE order_id IN (SELECT order_id FROM co)),
r AS (SELECT count(*) AS n_refunds FROM refunds),
rv AS (SELECT avg(rating) AS mean_rating FROM (SELECT DISTINCT ON (review_id) * FROM ratings)),
cp AS (SELECT count(*) AS n_campaigns FROM campaigns)
SELECT revenue, cogs, CAST(revenue - cogs AS DECIMAL(38,2)) AS profit,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin,
       n_orders, n_customers, mean_order_value, n_refunds / n_lines AS return_rate, mean_rating, n_campaigns, promo_share
FROM lp, op, a, r, rv, cp"""


def monthly_pnl(daily: DataFrame) -> DataFrame:
    m = (daily.groupBy("store_id", first_of_month("date").alias("month"))
         .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("cogs").cast(MONEY_SUM).alias("cogs")))
    return (m.withColumn("profit", (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM))
            .withColumn("margin", ratio("profit", "revenue"))
            .withColumn("mean_margin", F.avg("margin").over(Window.partitionBy("store_id"))))


MONTHLY_PNL_SQL = "WITH " + DAILY + """,
m AS (SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs FROM daily GROUP BY 1, 2),
p AS (SELECT *, CAST(revenue - cogs AS DECIMAL(38,2)) AS profit,
             CASE WHEN revenue = 0 THEN NULL ELSE CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin FROM m)
SELECT *, avg(margin) OVER (PARTITION BY store_id) AS mean_margin FROM p"""


def yearly_growth(daily: DataFrame) -> DataFrame:
    y = (daily.groupBy("store_id", F.year("date").cast("int").alias("year"))
         .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("cogs").cast(MONEY_SUM).alias("cogs")))
    w = Window.partitionBy("store_id").orderBy("year")
    return (y.withColumn("profit", (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM))
            .withColumn("margin", ratio("profit", "revenue"))
            .withColumn("growth", ratio("revenue", F.lag("revenue").over(w)) - 1)
            .select("store_id", "year", "revenue", "cogs", "profit", "margin", "growth"))


YEARLY_GROWTH_SQL = "WITH " + DAILY + """,
y AS (SELECT store_id, CAST(year(date) AS INT) AS year, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs FROM daily GROUP BY 1, 2)
SELECT store_id, year, revenue, cogs, CAST(revenue - cogs AS DECIMAL(38,2)) AS profit,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin,
       CAST(revenue AS DOUBLE) / nullif(CAST(lag(revenue) OVER (PARTITION BY store_id ORDER BY year) AS DOUBLE), 0) - 1 AS growth
FROM y"""


def seasonality_profile(daily: DataFrame) -> DataFrame:
    d = daily.select("store_id", F.col("revenue").cast("double").alias("y"),
                     F.explode(F.array(F.struct(F.lit("month").alias("dimension"), F.month("date").alias("value")),
                                       F.struct(F.lit("weekday").alias("dimension"), weekday0("date").alias("value"))
                                       )).alias("g"))
    prof = (d.groupBy("store_id", F.col("g.dimension").alias("dimension"), F.col("g.value").cast("int").alias("value"))
            .agg(F.avg("y").alias("mean_revenue"), F.count(F.lit(1)).alias("n_days")))
    grp = Window.partitionBy("store_id", "dimension")
    store = Window.partitionBy("store_id")
    is_wd = F.col("dimension") == "weekday"
    lift = (F.max(F.when(is_wd, F.col("mean_revenue"))).over(store)
            / F.avg(F.when(is_wd & (F.col("value") <= 4), F.col("mean_revenue"))).over(store) - 1)
    return (prof.withColumn("is_peak", F.row_number().over(grp.orderBy(F.desc("mean_revenue"), "value")) == 1)
            .withColumn("is_low", F.row_number().over(grp.orderBy(F.asc("mean_revenue"), "value")) == 1)
            .withColumn("weekday_lift", lift))


SEASONALITY_PROFILE_SQL = "WITH " + DAILY + """,
d AS (SELECT store_id, 'month' AS dimension, CAST(month(date) AS INT) AS value, CAST(revenue AS DOUBLE) AS y FROM daily
      UNION ALL SELECT store_id, 'weekday', CAST(isodow(date) - 1 AS INT), CAST(revenue AS DOUBLE) FROM daily),
p AS (SELECT store_id, dimension, value, avg(y) AS mean_revenue, count(*) AS n_days FROM d GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (PARTITION BY store_id, dimension ORDER BY mean_revenue DESC, value) = 1 AS is_peak,
       row_number() OVER (PARTITION BY store_id, dimension ORDER BY mean_revenue ASC, value) = 1 AS is_low,
       max(CASE WHEN dimension = 'weekday' THEN mean_revenue END) OVER (PARTITION BY store_id)
       / avg(CASE WHEN dimension = 'weekday' AND value <= 4 THEN mean_revenue END) OVER (PARTITION BY store_id) - 1 AS weekday_lift
FROM p"""


def revenue_mix(lines: DataFrame, catalog: DataFrame, dims=("category", "segment")) -> DataFrame:
    j = lines.join(catalog.select("product_id", *dims), "product_id", "inner")
    d = j.select(line_revenue().alias("rev"),
                 F.explode(F.array(*[F.struct(F.lit(x).alias("dimension"), F.col(x).alias("value")) for x in dims])).alias("g"))
    out = d.groupBy(F.col("g.dimension").alias("dimension"), F.col("g.value").alias("value")).agg(
        F.sum("rev").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
    return out.withColumn("share", ratio("revenue", F.sum("revenue").over(Window.partitionBy("dimension"))))


REVENUE_MIX_SQL = "WITH " + LINES + """,
j AS (SELECT l.quantity * l.unit_price AS rev, c.category, c.segment FROM ln l JOIN catalog c USING (product_id)),
d AS (SELECT 'category' AS dimension, category AS value, rev FROM j UNION ALL SELECT 'segment', segment, rev FROM j)
SELECT dimension, value, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue, count(*) AS n_lines,
       CAST(sum(rev) AS DOUBLE) / CAST(sum(sum(rev)) OVER (PARTITION BY dimension) AS DOUBLE) AS share
FROM d GROUP BY 1, 2"""


def product_margin(catalog: DataFrame, dims=("category", "segment")) -> DataFrame:
    d = catalog.select(ratio(F.col("price") - F.col("cogs"), "price").alias("m"),
                       (F.col("cogs") >= F.col("price")).alias("neg"),
                       F.explode(F.array(*[F.struct(F.lit(x).alias("dimension"), F.col(x).alias("value")) for x in dims])).alias("g"))
    return d.groupBy(F.col("g.dimension").alias("dimension"), F.col("g.value").alias("value")).agg(
        F.avg("m").alias("mean_margin"), F.count(F.lit(1)).alias("n_products"),
        F.count_if("neg").cast("bigint").alias("n_negative"))


PRODUCT_MARGIN_SQL = """
WITH d AS (SELECT 'category' AS dimension, category AS value, price, cogs FROM catalog
           UNION ALL SELECT 'segment', segment, price, cogs FROM catalog)
SELECT dimension, value, avg(CASE WHEN price = 0 THEN NULL ELSE CAST(price - cogs AS DOUBLE) / CAST(price AS DOUBLE) END) AS mean_margin,
       count(*) AS n_products, CAST(count_if(cogs >= price) AS BIGINT) AS n_negative
FROM d GROUP BY 1, 2"""


def revenue_by_region(orders: DataFrame, order_values: DataFrame, zip_regions: DataFrame) -> DataFrame:
    j = (orders.select("order_id", "zip").join(order_values.select("order_id", "order_value"), "order_id")
         .join(zip_regions.select("zip", "region"), "zip"))
    out = j.groupBy("region").agg(F.sum("order_value").cast(MONEY_SUM).alias("revenue"),
                                  F.count(F.lit(1)).alias("n_orders"))
    return out.withColumn("share", ratio("revenue", F.sum("revenue").over(Window.partitionBy())))


REVENUE_BY_REGION_SQL = "WITH " + CURRENT_ORDERS + "," + ORDER_VALUES + """
SELECT z.region, CAST(sum(ov.order_value) AS DECIMAL(38,2)) AS revenue, count(*) AS n_orders,
       CAST(sum(ov.order_value) AS DOUBLE) / CAST(sum(sum(ov.order_value)) OVER () AS DOUBLE) AS share
FROM co JOIN ov USING (order_id) JOIN zip_regions z USING (zip) GROUP BY 1"""


def payment_mix(orders: DataFrame, status: str = "cancelled") -> DataFrame:
    sel = orders.where(F.col("order_status") == norm(F.lit(status)))
    out = sel.groupBy("payment_method").agg(F.count_distinct("order_id").alias("n_orders"))
    return out.withColumn("share", ratio("n_orders", F.sum("n_orders").over(Window.partitionBy())))


PAYMENT_MIX_SQL = "WITH " + CURRENT_ORDERS + """
SELECT payment_method, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER () AS share
FROM co WHERE order_status = 'cancelled' GROUP BY 1"""


def installment_value(payments: DataFrame) -> DataFrame:
    return payments.groupBy("installments").agg(
        F.count(F.lit(1)).alias("n_payments"), F.avg(F.col("payment_value").cast("double")).alias("mean_value"),
        F.sum("payment_value").cast(MONEY_SUM).alias("total_value"))


INSTALLMENT_VALUE_SQL = """
SELECT installments, count(*) AS n_payments, avg(CAST(payment_value AS DOUBLE)) AS mean_value,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1"""


def describe_series(daily: DataFrame, value: str = "revenue") -> DataFrame:
    y = F.col(value).cast("double")
    q = F.percentile(y, [0.25, 0.5, 0.75])
    return (daily.groupBy("store_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
        F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"), F.min(y).alias("min"), q.alias("q"),
        F.max(y).alias("max"))
        .select("store_id", "first_date", "last_date", "n_days", "mean", "std", "min",
                F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max"))


DESCRIBE_SERIES_SQL = "WITH " + DAILY + """
SELECT store_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, avg(CAST(revenue AS DOUBLE)) AS mean,
       stddev_samp(CAST(revenue AS DOUBLE)) AS std, min(CAST(revenue AS DOUBLE)) AS min,
       quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS p75, max(CAST(revenue AS DOUBLE)) AS max
FROM daily GROUP BY 1"""
