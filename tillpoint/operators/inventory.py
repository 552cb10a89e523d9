"""Inventory analytics over month-end stock snapshots.

Snapshots are de-duplicated once and reduced to (year, month) or category
rows, both bounded by the calendar or the catalog, before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio
from ..functions.stats import intercept, pair_count, pearson, slope

STOCK = "WITH st AS (SELECT DISTINCT * FROM stock_snapshots)"


def inventory_health(stock: DataFrame, high: float = 0.3) -> DataFrame:
    m = (stock.groupBy(F.year("snapshot_date").cast("int").alias("year"), F.month("snapshot_date").cast("int").alias("month"))
         .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("fill_rate").alias("fill_rate"),
              F.avg("stockout_flag").alias("stockout_rate"), F.avg("overstock_flag").alias("overstock_rate"),
              F.avg("stockout_days").alias("mean_stockout_days")))
    overall = stock.agg(F.avg("fill_rate").alias("overall_fill_rate"), F.avg("stockout_flag").alias("overall_stockout_rate"))
    return (m.withColumn("high_stockout", F.col("stockout_rate") > high).crossJoin(F.broadcast(overall))
            .select("year", "month", "n_rows", "fill_rate", "stockout_rate", "overstock_rate", "mean_stockout_days",
                    "high_stockout", "overall_fill_rate", "overall_stockout_rate"))


INVENTORY_HEALTH_SQL = STOCK + """,
o AS (SELECT avg(fill_rate) AS overall_fill_rate, avg(stockout_flag) AS overall_stockout_rate FROM st)
SELECT CAST(year(snapshot_date) AS INT) AS year, CAST(month(snapshot_date) AS INT) AS month, count(*) AS n_rows,
       avg(fill_rate) AS fill_rate, avg(stockout_flag) AS stockout_rate, avg(overstock_flag) AS overstock_rate,
       avg(stockout_days) AS mean_stockout_days, avg(stockout_flag) > 0.3 AS high_stockout,
       max(overall_fill_rate) AS overall_fill_rate, max(overall_stockout_rate) AS overall_stockout_rate
FROM st, o GROUP BY 1, 2"""


def stock_flags(stock: DataFrame, by: str = "category") -> DataFrame:
    return (stock.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("stockout_flag").alias("stockout_rate"),
                 F.avg("overstock_flag").alias("overstock_rate")))


STOCK_FLAGS_SQL = STOCK + """
SELECT category, count(*) AS n_rows, avg(stockout_flag) AS stockout_rate, avg(overstock_flag) AS overstock_rate
FROM st WHERE category IS NOT NULL GROUP BY 1"""


def slow_movers(stock: DataFrame, below: float = 0.3, clearance: float = 0.25) -> DataFrame:
    g = (stock.where(F.col("category").isNotNull()).groupBy("category")
         .agg(F.count(F.lit(1)).alias("n_rows"),
              F.count_if(F.col("sell_through_rate") < below).cast("bigint").alias("n_slow"),
              F.coalesce(F.sum(F.when(F.col("overstock_flag") == 1, F.col("stock_on_hand"))), F.lit(0))
              .cast("bigint").alias("overstock_units")))
    return g.select("category", "n_rows", "n_slow", ratio("n_slow", "n_rows").alias("slow_share"), "overstock_units",
                    (F.lit(clearance) * F.col("overstock_units")).alias("clearance_target"))


SLOW_MOVERS_SQL = STOCK + """
SELECT category, count(*) AS n_rows, CAST(count_if(sell_through_rate < 0.3) AS BIGINT) AS n_slow,
       count_if(sell_through_rate < 0.3) / count(*) AS slow_share,
       CAST(coalesce(sum(CASE WHEN overstock_flag = 1 THEN stock_on_hand END), 0) AS BIGINT) AS overstock_units,
       0.25 * coalesce(sum(CASE WHEN overstock_flag = 1 THEN stock_on_hand END), 0) AS clearance_target
FROM st WHERE category IS NOT NULL GROUP BY 1"""


def monthly_inventory_features(stock: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly means of the stock flags and fill rate, and units sold, over all stores or ``by`` given columns."""
    return (stock.groupBy(*by, F.year("snapshot_date").cast("int").alias("year"), F.month("snapshot_date").cast("int").alias("month"))
            .agg(F.avg("fill_rate").alias("avg_fill_rate"), F.avg("stockout_flag").alias("avg_stockout_flag"),
                 F.avg("overstock_flag").alias("avg_overstock_flag"),
                 F.sum("units_sold").cast("bigint").alias("total_units_sold")))


MONTHLY_INVENTORY_SQL = """
inv AS (SELECT CAST(year(snapshot_date) AS INT) AS year, CAST(month(snapshot_date) AS INT) AS month,
               avg(fill_rate) AS avg_fill_rate, avg(stockout_flag) AS avg_stockout_flag, avg(overstock_flag) AS avg_overstock_flag,
               CAST(sum(units_sold) AS BIGINT) AS total_units_sold
        FROM (SELECT DISTINCT * FROM stock_snapshots) GROUP BY 1, 2)"""

STORE_INVENTORY_FEATURES_SQL = """
SELECT store_id, CAST(year(snapshot_date) AS INT) AS year, CAST(month(snapshot_date) AS INT) AS month,
       avg(fill_rate) AS avg_fill_rate, avg(stockout_flag) AS avg_stockout_flag, avg(overstock_flag) AS avg_overstock_flag,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold
FROM (SELECT DISTINCT * FROM stock_snapshots) GROUP BY 1, 2, 3"""

MONTHLY_INVENTORY_FEATURES_SQL = "WITH " + MONTHLY_INVENTORY_SQL + " SELECT * FROM inv"


def stockout_lead_indicator(monthly: DataFrame) -> DataFrame:
    w = Window.orderBy("year", "month")  # one row per calendar month
    m = monthly.withColumn("next_stockout", F.lead("avg_stockout_flag").over(w))
    complete = (F.col("avg_fill_rate").isNotNull() & F.col("avg_stockout_flag").isNotNull()
                & F.col("next_stockout").isNotNull())
    return m.agg(F.count_if(complete).cast("bigint").alias("n_pairs"),
                 pearson("avg_fill_rate", "avg_stockout_flag").alias("r_fill_stockout"),
                 pearson("avg_fill_rate", "next_stockout").alias("r_fill_next"),
                 pearson("avg_stockout_flag", "next_stockout").alias("r_stockout_next"),
                 slope("next_stockout", "avg_fill_rate").alias("slope"),
                 intercept("next_stockout", "avg_fill_rate").alias("intercept"),
                 F.regr_r2("next_stockout", "avg_fill_rate").alias("r2"))


STOCKOUT_LEAD_INDICATOR_SQL = "WITH " + MONTHLY_INVENTORY_SQL + """,
m AS (SELECT *, lead(avg_stockout_flag) OVER (ORDER BY year, month) AS nx FROM inv)
SELECT CAST(count_if(avg_fill_rate IS NOT NULL AND avg_stockout_flag IS NOT NULL AND nx IS NOT NULL) AS BIGINT) AS n_pairs,
       regr_sxy(avg_stockout_flag, avg_fill_rate) / nullif(sqrt(regr_sxx(avg_stockout_flag, avg_fill_rate) * regr_syy(avg_stockout_flag, avg_fill_rate)), 0) AS r_fill_stockout,
       regr_sxy(nx, avg_fill_rate) / nullif(sqrt(regr_sxx(nx, avg_fill_rate) * regr_syy(nx, avg_fill_rate)), 0) AS r_fill_next,
       regr_sxy(nx, avg_stockout_flag) / nullif(sqrt(regr_sxx(nx, avg_stockout_flag) * regr_syy(nx, avg_stockout_flag)), 0) AS r_stockout_next,
       regr_slope(nx, avg_fill_rate) AS slope, regr_intercept(nx, avg_fill_rate) AS intercept, regr_r2(nx, avg_fill_rate) AS r2
FROM m"""


def stockout_loss(stock: DataFrame, catalog: DataFrame) -> DataFrame:
    price = catalog.select("product_id", F.col("price").cast("double").alias("price"))
    j = stock.where(F.col("category").isNotNull()).join(price, "product_id", "left")
    loss = F.when(F.col("stockout_days") > 0,
                  F.coalesce(F.col("units_sold") * F.col("price") / 30 * F.col("stockout_days"), F.lit(0.0))).otherwise(0.0)
    g = (j.groupBy("category")
         .agg(F.sum(loss).alias("total_loss"), F.count_if(F.col("stockout_flag") == 1).cast("bigint").alias("stockout_months"),
              F.count(F.lit(1)).alias("total_months"),
              F.avg(F.when(F.col("stockout_days") > 0, F.col("stockout_days"))).alias("mean_days"))
         .withColumn("stockout_rate", ratio("stockout_months", "total_months")))
    allw = Window.partitionBy()
    hi_l = F.col("total_loss") >= F.percentile("total_loss", 0.5).over(allw)
    hi_r = F.col("stockout_rate") >= F.percentile("stockout_rate", 0.5).over(allw)
    return (g.withColumn("quadrant", F.concat(F.when(hi_l, "high").otherwise("low"), F.lit("_"),
                                              F.when(hi_r, "high").otherwise("low")))
            .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total_loss"), "category")).cast("int"))
            .select("category", "total_loss", "stockout_months", "total_months", "stockout_rate", "mean_days",
                    "quadrant", "rank"))


STOCKOUT_LOSS_SQL = STOCK + """,
j AS (SELECT s.*, CAST(c.price AS DOUBLE) AS price FROM st s LEFT JOIN catalog c USING (product_id) WHERE s.category IS NOT NULL),
g AS (SELECT category, sum(CASE WHEN stockout_days > 0 THEN coalesce(units_sold * price / 30 * stockout_days, 0) ELSE 0 END) AS total_loss,
             CAST(count_if(stockout_flag = 1) AS BIGINT) AS stockout_months, count(*) AS total_months,
             count_if(stockout_flag = 1) / count(*) AS stockout_rate, avg(CASE WHEN stockout_days > 0 THEN stockout_days END) AS mean_days
      FROM j GROUP BY 1),
m AS (SELECT quantile_cont(total_loss, 0.5) AS ml, quantile_cont(stockout_rate, 0.5) AS mr FROM g)
SELECT category, total_loss, stockout_months, total_months, stockout_rate, mean_days,
       (CASE WHEN total_loss >= ml THEN 'high' ELSE 'low' END) || '_' || (CASE WHEN stockout_rate >= mr THEN 'high' ELSE 'low' END) AS quadrant,
       CAST(row_number() OVER (ORDER BY total_loss DESC, category) AS INT) AS rank
FROM g, m"""


def stockout_recovery(loss: DataFrame, years: float = 10, recover: float = 0.10, holding: float = 0.05) -> DataFrame:
    top = loss.where(F.col("rank") <= 3)
    t3 = top.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "category"))), lambda s: s["category"]),
                              ", ").alias("top3_"), F.sum("total_loss").alias("top_loss"))
    tot = loss.agg(F.sum("total_loss").alias("total_loss"))
    j = tot.crossJoin(t3)
    return j.select("total_loss", (F.col("total_loss") / years).alias("annual_loss"),
                    F.nullif(F.col("top3_"), F.lit("")).alias("top3"),
                    F.try_divide(F.col("top_loss"), F.col("total_loss")).alias("top3_share"),
                    (F.lit(recover) * F.col("total_loss") / years).alias("recovery"),
                    (F.lit(holding) * F.col("total_loss") / years).alias("safety_stock_cost"),
                    ((F.lit(recover) - F.lit(holding)) * F.col("total_loss") / years).alias("net_gain"))


STOCKOUT_RECOVERY_SQL = "WITH loss AS (" + STOCKOUT_LOSS_SQL.replace("WITH st AS", "WITH st0 AS", 0) + """)
SELECT sum(total_loss) AS total_loss, sum(total_loss) / 10 AS annual_loss,
       string_agg(CASE WHEN rank <= 3 THEN category END, ', ' ORDER BY rank) AS top3,
       sum(CASE WHEN rank <= 3 THEN total_loss END) / nullif(sum(total_loss), 0) AS top3_share,
       0.10 * sum(total_loss) / 10 AS recovery, 0.05 * sum(total_loss) / 10 AS safety_stock_cost,
       (0.10 - 0.05) * sum(total_loss) / 10 AS net_gain
FROM loss"""


def replenishment_alerts(stock: DataFrame, floor: float = 0.90) -> DataFrame:
    """Unbroken runs of calendar months in which a product's three-month fill rate at a store is below ``floor``.

    ``stock`` holds distinct month-end rows. A month without a trailing rate, as
    after a missing month, ends a run.
    """
    number = F.year("snapshot_date") * 12 + F.month("snapshot_date") - 1
    months = stock.groupBy("store_id", "product_id", number.alias("n")).agg(F.avg("fill_rate").alias("fill"))
    product = Window.partitionBy("store_id", "product_id").orderBy("n")
    three = product.rangeBetween(-2, 0)
    trailing = months.withColumn("trailing", F.when(F.count("fill").over(three) == 3, F.round(F.avg("fill").over(three), 6)))
    # Months of one run keep the same distance to their rank among the low months.
    low = trailing.where(F.col("trailing") < floor).withColumn("run", F.col("n") - F.row_number().over(product))
    runs = low.groupBy("store_id", "product_id", "run").agg(
        F.min("n").alias("first"), F.max("n").alias("last"), F.min("trailing").alias("lowest"))
    latest = stock.agg(F.max(number).alias("latest"))
    day = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1))
    return runs.crossJoin(F.broadcast(latest)).select(
        "store_id", "product_id", day("first").alias("start_month"), day("last").alias("end_month"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("n_months"), "lowest", (F.col("last") == F.col("latest")).alias("is_open"))


REPLENISHMENT_ALERTS_SQL = """WITH st AS (SELECT DISTINCT * FROM stock_snapshots),
m AS (SELECT store_id, product_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, avg(fill_rate) AS fill FROM st GROUP BY 1, 2, 3),
t AS (SELECT a.store_id, a.product_id, a.month, round((a.fill + b.fill + c.fill) / 3, 6) AS rate FROM m a
      JOIN m b ON b.store_id = a.store_id AND b.product_id = a.product_id AND b.month = a.month - INTERVAL 1 MONTH
      JOIN m c ON c.store_id = a.store_id AND c.product_id = a.product_id AND c.month = a.month - INTERVAL 2 MONTH),
low AS (SELECT * FROM t WHERE rate < 0.90),
begins AS (SELECT *, sum(CASE WHEN before = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END) OVER (PARTITION BY store_id, product_id ORDER BY month) AS run
           FROM (SELECT *, lag(month) OVER (PARTITION BY store_id, product_id ORDER BY month) AS before FROM low))
SELECT store_id, product_id, min(month) AS start_month, max(month) AS end_month, CAST(count(*) AS INT) AS n_months, min(rate) AS lowest,
       max(month) = (SELECT max(month) FROM m) AS is_open
FROM begins GROUP BY store_id, product_id, run"""
