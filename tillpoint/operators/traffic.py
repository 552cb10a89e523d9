"""Web traffic analytics and the session-to-order funnel.

Traffic rows are de-duplicated and summed to (store, date) before they meet
the daily sales series, which is itself one row per store and day.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, first_of_month, norm, ratio
from ..functions.stats import intercept, pearson, r_p_value, slope
from .sql_common import CURRENT_ORDERS, DAILY, ORDER_VALUES

TRAFFIC = "tr AS (SELECT DISTINCT * FROM site_traffic)"
VARIABLES = ("revenue", "sessions", "unique_visitors", "page_views")


def monthly_traffic(traffic: DataFrame) -> DataFrame:
    return (traffic.groupBy("store_id", first_of_month("date").alias("month"))
            .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                 F.sum("unique_visitors").cast("bigint").alias("unique_visitors"),
                 F.sum("page_views").cast("bigint").alias("page_views"), F.avg("bounce_rate").alias("mean_bounce"),
                 F.avg("avg_session_duration_sec").alias("mean_duration"), F.count(F.lit(1)).alias("n_rows")))


MONTHLY_TRAFFIC_SQL = "WITH " + TRAFFIC + """
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(unique_visitors) AS BIGINT) AS unique_visitors, CAST(sum(page_views) AS BIGINT) AS page_views,
       avg(bounce_rate) AS mean_bounce, avg(avg_session_duration_sec) AS mean_duration, count(*) AS n_rows
FROM tr GROUP BY 1, 2"""


def _sources(traffic: DataFrame) -> DataFrame:
    return traffic.withColumn("traffic_source", norm("traffic_source"))


def source_summary(traffic: DataFrame) -> DataFrame:
    g = (_sources(traffic).groupBy("traffic_source")
         .agg(F.sum("sessions").cast("bigint").alias("sessions"),
              F.sum("unique_visitors").cast("bigint").alias("unique_visitors"),
              F.avg("bounce_rate").alias("mean_bounce"), F.avg("avg_session_duration_sec").alias("mean_duration"),
              F.count(F.lit(1)).alias("n_rows")))
    return (g.withColumn("share", ratio("sessions", F.sum("sessions").over(Window.partitionBy())))
            .withColumn("visitor_rate", ratio("unique_visitors", "sessions"))
            .withColumn("is_best", F.row_number().over(Window.orderBy(F.desc("sessions"), "traffic_source")) == 1)
            .withColumn("is_worst", F.row_number().over(Window.orderBy(F.asc("sessions"), "traffic_source")) == 1)
            .select("traffic_source", "sessions", "share", "unique_visitors", "visitor_rate", "mean_bounce",
                    "mean_duration", "n_rows", "is_best", "is_worst"))


SOURCE_SUMMARY_SQL = "WITH " + TRAFFIC + """,
g AS (SELECT lower(trim(traffic_source)) AS traffic_source, CAST(sum(sessions) AS BIGINT) AS sessions,
             CAST(sum(unique_visitors) AS BIGINT) AS unique_visitors, avg(bounce_rate) AS mean_bounce,
             avg(avg_session_duration_sec) AS mean_duration, count(*) AS n_rows FROM tr GROUP BY 1)
SELECT traffic_source, sessions, sessions / sum(sessions) OVER () AS share, unique_visitors,
       unique_visitors / nullif(sessions, 0) AS visitor_rate, mean_bounce, mean_duration, n_rows,
       row_number() OVER (ORDER BY sessions DESC, traffic_source) = 1 AS is_best,
       row_number() OVER (ORDER BY sessions ASC, traffic_source) = 1 AS is_worst
FROM g"""


def daily_traffic(traffic: DataFrame) -> DataFrame:
    """Traffic summed over sources per store and date."""
    return traffic.groupBy("store_id", "date").agg(
        F.sum("sessions").cast("double").alias("sessions"), F.sum("unique_visitors").cast("double").alias("unique_visitors"),
        F.sum("page_views").cast("double").alias("page_views"), F.avg("bounce_rate").alias("bounce"),
        F.avg("avg_session_duration_sec").alias("duration"))


def joined_days(daily: DataFrame, traffic: DataFrame) -> DataFrame:
    return (daily.select("store_id", "date", F.col("revenue").cast("double").alias("revenue"))
            .join(daily_traffic(traffic), ["store_id", "date"]))


JOINED_SQL = DAILY + "," + TRAFFIC + """,
td AS (SELECT store_id, date, CAST(sum(sessions) AS DOUBLE) AS sessions, CAST(sum(unique_visitors) AS DOUBLE) AS unique_visitors,
              CAST(sum(page_views) AS DOUBLE) AS page_views FROM tr GROUP BY 1, 2),
jd AS (SELECT store_id, date, CAST(revenue AS DOUBLE) AS revenue, sessions, unique_visitors, page_views
       FROM daily JOIN td USING (store_id, date))"""


def traffic_correlation(joined: DataFrame, variables=VARIABLES) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    for a, b in product(variables, variables):
        if a == b:
            aggs.append(F.when(F.var_samp(a) > 0, F.lit(1.0)).alias(f"{a}__{b}"))
        elif variables.index(a) < variables.index(b):
            aggs.append(pearson(a, b).alias(f"{a}__{b}"))
    g = joined.groupBy("store_id").agg(*aggs)

    def cell(a, b):
        i, j = variables.index(a), variables.index(b)
        name = f"{a}__{b}" if i <= j else f"{b}__{a}"
        return F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(name).alias("r"))

    pairs = F.explode(F.array(*[cell(a, b) for a, b in product(variables, variables)]))
    return g.select("store_id", "n", pairs.alias("p")).select("store_id", "p.x", "p.y", "n", "p.r")


def _corr_sql(a, b):
    if a == b:
        return f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END"
    return f"regr_sxy({b}, {a}) / nullif(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0)"


TRAFFIC_CORRELATION_SQL = "WITH " + JOINED_SQL + "\n" + " UNION ALL ".join(
    f"SELECT store_id, '{a}' AS x, '{b}' AS y, count(*) AS n, {_corr_sql(*sorted((a, b), key=VARIABLES.index))} AS r FROM jd GROUP BY 1"
    for a, b in product(VARIABLES, VARIABLES))


def lagged_traffic_fit(joined: DataFrame) -> DataFrame:
    w = Window.partitionBy("store_id").orderBy("date")
    d = joined.withColumn("prev_sessions", F.lag("sessions").over(w)).where(F.col("prev_sessions").isNotNull())
    g = d.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), pearson("prev_sessions", "revenue").alias("r"),
        slope("revenue", "prev_sessions").alias("slope"), intercept("revenue", "prev_sessions").alias("intercept"),
        F.regr_sxx("revenue", "prev_sessions").alias("sxx"), F.regr_syy("revenue", "prev_sessions").alias("syy"),
        F.avg("prev_sessions").alias("mean_sessions"))
    stderr = F.sqrt(F.try_divide(F.col("syy") * (1 - F.col("r") * F.col("r")), (F.col("n") - 2) * F.col("sxx")))
    return g.select("store_id", "n", "r", "slope", "intercept", (F.col("r") * F.col("r")).alias("r2"),
                    stderr.alias("stderr"), r_p_value("r", "n").alias("p_value"), "mean_sessions")


def traffic_sensitivity(fit: DataFrame, pcts=(-30, -20, -10, 0, 10, 20, 30, 50), target: float = 1e7) -> DataFrame:
    g = fit.select("store_id", "slope", "intercept", "mean_sessions",
                   F.explode(F.array(*[F.lit(p) for p in pcts])).alias("pct"))
    sess = F.col("mean_sessions") * (1 + F.col("pct") / 100.0)
    rev = F.col("intercept") + F.col("slope") * sess
    base = F.col("intercept") + F.col("slope") * F.col("mean_sessions")
    return g.select("store_id", F.col("pct").cast("int"), sess.alias("sessions"), rev.alias("revenue"),
                    (rev - base).alias("delta"),
                    F.try_divide(F.lit(target) - F.col("intercept"), F.col("slope")).alias("sessions_needed"))


def source_quality(traffic: DataFrame, weights=(0.4, 0.4, 0.2)) -> DataFrame:
    g = (_sources(traffic).groupBy("traffic_source")
         .agg(F.avg("avg_session_duration_sec").alias("dur"), F.avg("bounce_rate").alias("bounce"),
              F.avg("page_views").alias("views")))
    allw = Window.partitionBy()
    score = (weights[0] * F.col("dur") / F.max("dur").over(allw)
             + weights[1] * (1 - F.col("bounce") / F.max("bounce").over(allw))
             + weights[2] * F.col("views") / F.max("views").over(allw))
    s = g.withColumn("score", score)
    return (s.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "traffic_source")).cast("int"))
            .withColumn("gap", F.max("score").over(allw) - F.min("score").over(allw)))


SOURCE_QUALITY_SQL = "WITH " + TRAFFIC + """,
g AS (SELECT lower(trim(traffic_source)) AS traffic_source, avg(avg_session_duration_sec) AS dur, avg(bounce_rate) AS bounce,
             avg(page_views) AS views FROM tr GROUP BY 1),
s AS (SELECT *, 0.4 * dur / max(dur) OVER () + 0.4 * (1 - bounce / max(bounce) OVER ()) + 0.2 * views / max(views) OVER () AS score FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY score DESC, traffic_source) AS INT) AS rank,
       max(score) OVER () - min(score) OVER () AS gap FROM s"""


def conversion_funnel(traffic: DataFrame, purchases: DataFrame, daily: DataFrame, uplift: float = 0.2) -> DataFrame:
    t = traffic.agg(F.sum("sessions").cast("bigint").alias("sessions"),
                    F.sum("unique_visitors").cast("bigint").alias("visitors"))
    o = purchases.agg(F.count_distinct("order_id").alias("orders"))
    r = daily.agg(F.sum(F.col("revenue").cast("double")).alias("revenue"))
    one = t.crossJoin(o).crossJoin(r)
    steps = F.explode(F.array(
        F.struct(F.lit("sessions").alias("step"), F.lit(1).alias("step_no"), F.col("sessions").alias("count"),
                 F.lit(None).cast("bigint").alias("prev")),
        F.struct(F.lit("visitors").alias("step"), F.lit(2).alias("step_no"), F.col("visitors").alias("count"),
                 F.col("sessions").alias("prev")),
        F.struct(F.lit("orders").alias("step"), F.lit(3).alias("step_no"), F.col("orders").alias("count"),
                 F.col("visitors").alias("prev"))))
    s = one.select("*", steps.alias("s"))
    rate = ratio("s.count", "s.prev")
    rpo = ratio("revenue", "orders")
    return s.select(F.col("s.step").alias("step"), F.col("s.step_no").cast("int").alias("step_no"),
                    F.col("s.count").cast("bigint").alias("count"), rate.alias("rate"), (1 - rate).alias("drop_off"),
                    ratio("s.count", "sessions").alias("share"), rpo.alias("revenue_per_order"),
                    (F.lit(uplift) * F.col("orders") * rpo).alias("uplift"))


CONVERSION_FUNNEL_SQL = "WITH " + DAILY + "," + TRAFFIC + """,
a AS (SELECT CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(unique_visitors) AS BIGINT) AS visitors FROM tr),
b AS (SELECT count(DISTINCT order_id) AS orders FROM purchases),
c AS (SELECT sum(CAST(revenue AS DOUBLE)) AS revenue FROM daily),
s AS (SELECT 'sessions' AS step, 1 AS step_no, sessions AS count, NULL::BIGINT AS prev, * FROM a, b, c
      UNION ALL SELECT 'visitors', 2, visitors, sessions, * FROM a, b, c
      UNION ALL SELECT 'orders', 3, orders, visitors, * FROM a, b, c)
SELECT step, CAST(step_no AS INT) AS step_no, CAST(count AS BIGINT) AS count, count / prev AS rate, 1 - count / prev AS drop_off,
       count / sessions AS share, revenue / orders AS revenue_per_order, 0.2 * orders * (revenue / orders) AS uplift FROM s"""


def order_source_revenue(orders: DataFrame, order_values: DataFrame) -> DataFrame:
    j = orders.select("order_id", "order_source").join(order_values.select("order_id", "order_value"), "order_id", "left")
    g = j.groupBy("order_source").agg(F.count_distinct("order_id").alias("n_orders"),
                                      F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    g = g.withColumn("revenue_per_order", ratio("revenue", "n_orders"))
    return g.withColumn("is_best", F.row_number().over(Window.orderBy(F.desc("revenue_per_order"), "order_source")) == 1)


ORDER_SOURCE_REVENUE_SQL = "WITH " + CURRENT_ORDERS + "," + ORDER_VALUES + """,
g AS (SELECT order_source, count(DISTINCT order_id) AS n_orders, CAST(coalesce(sum(order_value), 0) AS DECIMAL(38,2)) AS revenue
      FROM co LEFT JOIN ov USING (order_id) GROUP BY 1)
SELECT *, CAST(revenue AS DOUBLE) / n_orders AS revenue_per_order,
       row_number() OVER (ORDER BY CAST(revenue AS DOUBLE) / n_orders DESC, order_source) = 1 AS is_best FROM g"""


def device_funnel(orders: DataFrame, order_values: DataFrame, traffic: DataFrame) -> DataFrame:
    j = (orders.where(F.col("device_type").isNotNull()).select("order_id", "device_type")
         .join(order_values.select("order_id", "order_value"), "order_id", "left"))
    g = j.groupBy("device_type").agg(F.count(F.lit(1)).alias("n_orders"),
                                     F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    tot = traffic.agg(F.sum("sessions").cast("double").alias("total_sessions"))
    allw = Window.partitionBy()
    d = (g.crossJoin(F.broadcast(tot))
         .withColumn("aov", ratio("revenue", "n_orders"))
         .withColumn("order_share", ratio("n_orders", F.sum("n_orders").over(allw)))
         .withColumn("sessions", F.col("total_sessions") * F.col("order_share"))
         .withColumn("conversion", ratio("n_orders", "sessions"))
         .withColumn("revenue_per_session", ratio("revenue", "sessions")))
    by_conv = Window.orderBy("conversion", "device_type").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best_conv = Window.orderBy(F.desc("conversion"), "device_type").rowsBetween(Window.unboundedPreceding,
                                                                                Window.unboundedFollowing)
    worst = F.first(F.struct("sessions", "conversion", "aov")).over(by_conv)
    best = F.first("conversion").over(best_conv)
    return (d.withColumn("uplift", worst["sessions"] * (best - worst["conversion"]) * worst["aov"])
            .select("device_type", "n_orders", "revenue", "aov", "order_share", "sessions", "conversion",
                    "revenue_per_session", "uplift"))


DEVICE_FUNNEL_SQL = "WITH " + CURRENT_ORDERS + "," + ORDER_VALUES + "," + TRAFFIC + """,
g AS (SELECT device_type, count(*) AS n_orders, CAST(coalesce(sum(order_value), 0) AS DECIMAL(38,2)) AS revenue
      FROM co LEFT JOIN ov USING (order_id) WHERE device_type IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(sum(sessions) AS DOUBLE) AS ts FROM tr),
d AS (SELECT g.*, CAST(revenue AS DOUBLE) / n_orders AS aov, n_orders / sum(n_orders) OVER () AS order_share,
             ts * n_orders / sum(n_orders) OVER () AS sessions FROM g, t),
e AS (SELECT *, n_orders / sessions AS conversion, CAST(revenue AS DOUBLE) / sessions AS revenue_per_session FROM d),
w AS (SELECT sessions AS ws, conversion AS wc, aov AS wa FROM e ORDER BY conversion, device_type LIMIT 1),
b AS (SELECT conversion AS bc FROM e ORDER BY conversion DESC, device_type LIMIT 1)
SELECT device_type, n_orders, revenue, aov, order_share, sessions, conversion, revenue_per_session, ws * (bc - wc) * wa AS uplift
FROM e, w, b"""


LAGGED_FIT_CORE_SQL = "WITH " + JOINED_SQL + """,
lg AS (SELECT *, lag(sessions) OVER (PARTITION BY store_id ORDER BY date) AS prev_sessions FROM jd),
fit AS (SELECT store_id, count(*) AS n,
               regr_sxy(revenue, prev_sessions) / nullif(sqrt(regr_sxx(revenue, prev_sessions) * regr_syy(revenue, prev_sessions)), 0) AS r,
               regr_slope(revenue, prev_sessions) AS slope, regr_intercept(revenue, prev_sessions) AS intercept,
               regr_sxx(revenue, prev_sessions) AS sxx, regr_syy(revenue, prev_sessions) AS syy, avg(prev_sessions) AS mean_sessions
        FROM lg WHERE prev_sessions IS NOT NULL GROUP BY 1)"""

TRAFFIC_SENSITIVITY_SQL = LAGGED_FIT_CORE_SQL + """,
g AS (SELECT fit.*, unnest([-30, -20, -10, 0, 10, 20, 30, 50]) AS pct FROM fit)
SELECT store_id, CAST(pct AS INT) AS pct, mean_sessions * (1 + pct / 100.0) AS sessions,
       intercept + slope * mean_sessions * (1 + pct / 100.0) AS revenue,
       (intercept + slope * mean_sessions * (1 + pct / 100.0)) - (intercept + slope * mean_sessions) AS delta,
       (1e7 - intercept) / nullif(slope, 0) AS sessions_needed
FROM g"""
