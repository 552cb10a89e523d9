"""Future covariates over the forecast horizon.

Everything here is bounded by the calendar: horizon dates (548 by default),
campaign years, months and storefronts. Projection of traffic is a fixed
number of join passes (one per 364-day block), never a per-day loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import traffic_days

HORIZON_DAYS = 548
TRAFFIC_VALUES = ("sessions", "unique_visitors", "page_views", "bounce_rate", "avg_session_duration_sec")


def horizon_dates(daily: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """The ``days`` dates after the last date of the series."""
    return daily.agg(F.max("date").alias("last")).select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days))).alias("date"))


def horizon_grid(daily: DataFrame, keys=("store_id",), days: int = HORIZON_DAYS) -> DataFrame:
    return daily.select(*keys).distinct().crossJoin(F.broadcast(horizon_dates(daily, days)))


def project_promotions(campaigns: DataFrame, horizon: DataFrame, cycle: int = 2) -> DataFrame:
    """Originals plus copies of the latest same-parity earlier year for horizon years without campaigns."""
    years = campaigns.select(F.year("start_date").alias("src")).distinct()
    hy = horizon.select(F.year("date").alias("Y")).distinct().join(
        years.withColumnRenamed("src", "Y"), "Y", "left_anti")
    pick = (hy.crossJoin(F.broadcast(years))
            .where((F.col("src") < F.col("Y")) & (((F.col("Y") - F.col("src")) % cycle) == 0))
            .groupBy("Y").agg(F.max("src").alias("src")))
    copies = (campaigns.withColumn("src", F.year("start_date")).join(F.broadcast(pick), "src")
              .withColumn("shift", (F.col("Y") - F.col("src")) * 12)
              .select(F.concat_ws("-", "promo_id", F.col("Y").cast("string")).alias("promo_id"), "promo_name", "promo_type",
                      "discount_value", F.add_months("start_date", F.col("shift")).alias("start_date"),
                      F.add_months("end_date", F.col("shift")).alias("end_date"), "applicable_category",
                      "promo_channel", "stackable_flag", "min_order_value", F.lit(True).alias("projected"),
                      F.col("promo_id").alias("source_promo_id")))
    originals = campaigns.select("promo_id", "promo_name", "promo_type", "discount_value", "start_date", "end_date",
                                 "applicable_category", "promo_channel", "stackable_flag", "min_order_value",
                                 F.lit(False).alias("projected"), F.lit(None).cast("string").alias("source_promo_id"))
    return originals.unionByName(copies)


def traffic_by_day(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("store_id", "date").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("sessions", "unique_visitors", "page_views")],
        F.avg("bounce_rate").alias("bounce_rate"), F.avg("avg_session_duration_sec").alias("avg_session_duration_sec"))


def project_web_traffic(traffic: DataFrame, horizon: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Copy d-365, else d-364, else the store's month mean; projected days feed later blocks."""
    actual = traffic_by_day(traffic)
    vals = F.struct(*[F.col(c) for c in TRAFFIC_VALUES])
    known = actual.select("store_id", "date", vals.alias("v"))
    mm = (actual.groupBy("store_id", F.month("date").alias("m"))
          .agg(F.struct(*[F.avg(c).alias(c) for c in TRAFFIC_VALUES]).alias("mm")))
    stores = actual.select("store_id").distinct()
    first = horizon.agg(F.min("date").alias("h0"))
    hz = (stores.crossJoin(F.broadcast(horizon.select("date"))).crossJoin(F.broadcast(first))
          .withColumn("block", F.floor(F.datediff("date", "h0") / 364).cast("int")))
    n_blocks = (days + 363) // 364
    projected = None
    for b in range(n_blocks):
        cur = hz.where(F.col("block") == b).select("store_id", "date")
        # Traffic may run past the last sale; its actual days are preferred as sources.
        src = known if projected is None else known.unionByName(projected.join(known, ["store_id", "date"], "left_anti"))
        a365 = src.select("store_id", F.date_add("date", 365).alias("date"), F.col("v").alias("v365"))
        a364 = src.select("store_id", F.date_add("date", 364).alias("date"), F.col("v").alias("v364"))
        p = (cur.join(a365, ["store_id", "date"], "left").join(a364, ["store_id", "date"], "left")
             .withColumn("m", F.month("date")).join(mm, ["store_id", "m"], "left")
             .select("store_id", "date", F.coalesce("v365", "v364", "mm").alias("v")))
        projected = p if projected is None else projected.unionByName(p)
    return projected.select("store_id", "date", F.lit("projected").alias("traffic_source"),
                            *[F.col("v." + c).alias(c) for c in TRAFFIC_VALUES])


def project_inventory(monthly: DataFrame, horizon: DataFrame) -> DataFrame:
    months = horizon.select(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")).distinct()
    full_years = (monthly.groupBy("year").agg(F.count_distinct("month").alias("n")).where(F.col("n") == 12)
                  .agg(F.max("year").alias("base_year")))
    missing = months.join(monthly.select("year", "month"), ["year", "month"], "left_anti")
    base = monthly.join(F.broadcast(full_years), F.col("year") == F.col("base_year")).drop("year", "base_year")
    copies = missing.join(base, "month").withColumn("projected", F.lit(True))
    return (monthly.withColumn("projected", F.lit(False)).unionByName(copies.select(*monthly.columns, "projected")))


def inventory_by_day(grid: DataFrame, inv: DataFrame) -> DataFrame:
    side = inv.select(F.col("year").alias("_iy"), F.col("month").alias("_im"), "avg_fill_rate", "avg_stockout_flag",
                      "avg_overstock_flag", F.col("total_units_sold").cast("double").alias("total_units_sold"))
    return (grid.withColumn("_iy", F.year("date").cast("int")).withColumn("_im", F.month("date").cast("int"))
            .join(F.broadcast(side), ["_iy", "_im"], "left").drop("_iy", "_im"))


TRAFFIC_FEATURES = ("session_lag_1", "unique_visitors_lag_1", "bounce_rate_7d_avg")
INVENTORY_FEATURES = ("avg_fill_rate", "avg_stockout_flag", "avg_overstock_flag", "total_units_sold")


def traffic_features_with_projection(traffic: DataFrame, projected: DataFrame, grid: DataFrame) -> DataFrame:
    actual = traffic_days(traffic)
    proj = projected.select("store_id", "date", "sessions", "unique_visitors", F.col("bounce_rate").alias("bounce"))
    days = actual.unionByName(proj.join(actual.select("store_id", "date"), ["store_id", "date"], "left_anti"))
    w = Window.partitionBy("store_id").orderBy("date")
    frame = w.rowsBetween(-6, 0)
    f = days.select("store_id", "date", F.lag("sessions").over(w).alias("session_lag_1"),
                    F.lag("unique_visitors").over(w).alias("unique_visitors_lag_1"),
                    F.when(F.count("bounce").over(frame) == 7, F.avg("bounce").over(frame)).alias("bounce_rate_7d_avg"))
    return grid.select("store_id", "date").join(f, ["store_id", "date"], "left")


def fill_from_trailing(future: DataFrame, train: DataFrame, cols, n: int = 30, keys=("store_id",)) -> DataFrame:
    """Replace nulls in ``cols`` by the mean of the key's last ``n`` training rows."""
    w = Window.partitionBy(*keys).orderBy(F.desc("date"))
    tail = (train.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .groupBy(*keys).agg(*[F.avg(c).alias("_fill_" + c) for c in cols]))
    out = future.join(tail, list(keys), "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col("_fill_" + c)))
    return out.drop(*["_fill_" + c for c in cols])


def _daily_sql():
    from .sql_common import DAILY
    return DAILY


HORIZON_SQL = _daily_sql() + """,
hz AS (SELECT CAST(unnest(generate_series(max(date) + INTERVAL 1 DAY, max(date) + INTERVAL 548 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM daily)"""

PROJECT_PROMOTIONS_SQL = "WITH " + HORIZON_SQL + """,
yrs AS (SELECT DISTINCT year(start_date) AS src FROM campaigns),
hy AS (SELECT DISTINCT year(date) AS y FROM hz WHERE year(date) NOT IN (SELECT src FROM yrs)),
pick AS (SELECT y, max(src) AS src FROM hy, yrs WHERE src < y AND (y - src) % 2 = 0 GROUP BY 1)
SELECT promo_id, promo_name, promo_type, discount_value, start_date, end_date, applicable_category, promo_channel, stackable_flag,
       min_order_value, false AS projected, NULL::VARCHAR AS source_promo_id FROM campaigns
UNION ALL
SELECT c.promo_id || '-' || CAST(p.y AS VARCHAR), promo_name, promo_type, discount_value,
       CAST(c.start_date + to_years(CAST(p.y - p.src AS INT)) AS DATE), CAST(c.end_date + to_years(CAST(p.y - p.src AS INT)) AS DATE),
       applicable_category, promo_channel, stackable_flag, min_order_value, true, c.promo_id
FROM campaigns c JOIN pick p ON year(c.start_date) = p.src"""


def _inv_sql():
    from .inventory import MONTHLY_INVENTORY_SQL
    return MONTHLY_INVENTORY_SQL


PROJECT_INVENTORY_SQL = "WITH " + HORIZON_SQL + "," + _inv_sql() + """,
hm AS (SELECT DISTINCT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month FROM hz),
byr AS (SELECT max(year) AS base_year FROM (SELECT year FROM inv GROUP BY 1 HAVING count(DISTINCT month) = 12))
SELECT *, false AS projected FROM inv
UNION ALL
SELECT hm.year, hm.month, i.avg_fill_rate, i.avg_stockout_flag, i.avg_overstock_flag, i.total_units_sold, true
FROM hm JOIN byr ON true JOIN inv i ON i.year = byr.base_year AND i.month = hm.month
WHERE NOT EXISTS (SELECT 1 FROM inv j WHERE j.year = hm.year AND j.month = hm.month)"""
