"""Review analytics: star mix, ratings by dimension, and ratings against returns,
delays, delivery time, promotions and revenue.

Reviews are first reduced per join key (product, order or customer) to a
count and a rating sum, so the joins to dimensions and facts carry one row
per key. Exact percentiles are only taken over day counts and per-product
values, both bounded by the calendar or the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, first_of_month, line_revenue, ratio, right_closed_bands
from ..functions.stats import intercept, pearson, r_p_value, slope
from .sql_common import CURRENT_ORDERS, LINES

RATING_EDGES = (0, 2, 3, 4, 5.01)
RATING_LABELS = ("(0,2]", "(2,3]", "(3,4]", "(4,5.01]")
DELAY_EDGES = (-1, 3, 7, 14, 30, 90, 365)
DELAY_LABELS = ("(-1,3]", "(3,7]", "(7,14]", "(14,30]", "(30,90]", "(90,365]")
TRANSIT_EDGES = (-1, 1, 3, 5, 7, 10, 15, 60)
TRANSIT_LABELS = ("(-1,1]", "(1,3]", "(3,5]", "(5,7]", "(7,10]", "(10,15]", "(15,60]")
ORDER_DISCOUNT_EDGES = (-1, 0, 50000, 200000, 500000, float("inf"))
ORDER_DISCOUNT_LABELS = ("(-1,0]", "(0,50000]", "(50000,200000]", "(200000,500000]", "(500000,inf)")

REVIEWS = "rv AS (SELECT DISTINCT ON (review_id) * FROM ratings)"


def review_summary(reviews: DataFrame, purchases: DataFrame, extra: float = 0.05) -> DataFrame:
    per = reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    tot = reviews.agg(F.count(F.lit(1)).alias("n_reviews"), F.min("review_date").alias("first_date"),
                      F.max("review_date").alias("last_date"), F.avg("rating").cast("double").alias("mean_rating"))
    order_ids = purchases.select("order_id").distinct()
    n_orders = order_ids.agg(F.count(F.lit(1)).alias("n_orders"))
    covered = (reviews.select("order_id").distinct().join(order_ids, "order_id", "left_semi")
               .agg(F.count(F.lit(1)).alias("covered")))
    one = tot.crossJoin(n_orders).crossJoin(covered)
    return (per.crossJoin(F.broadcast(one))
            .select("rating", "n", ratio("n", "n_reviews").alias("share"), "n_reviews", "first_date", "last_date",
                    "n_orders", ratio("covered", "n_orders").alias("coverage"), "mean_rating",
                    (F.lit(extra) * F.col("n_orders")).alias("extra_reviews")))


REVIEW_SUMMARY_SQL = "WITH " + REVIEWS + """,
t AS (SELECT count(*) AS n_reviews, min(review_date) AS first_date, max(review_date) AS last_date, avg(rating) AS mean_rating FROM rv),
o AS (SELECT count(DISTINCT order_id) AS n_orders FROM purchases),
c AS (SELECT count(DISTINCT order_id) AS covered FROM rv WHERE order_id IN (SELECT order_id FROM purchases))
SELECT rating, count(*) AS n, count(*) / max(n_reviews) AS share, max(n_reviews) AS n_reviews, max(first_date) AS first_date,
       max(last_date) AS last_date, max(n_orders) AS n_orders, max(covered) / max(n_orders) AS coverage,
       max(mean_rating) AS mean_rating, 0.05 * max(n_orders) AS extra_reviews
FROM rv, t, o, c GROUP BY rating"""


def category_ratings(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    j = reviews.select("product_id", "rating").join(catalog.select("product_id", "category"), "product_id")
    g = j.groupBy("category").agg(
        F.avg("rating").cast("double").alias("mean_rating"), F.percentile("rating", 0.5).alias("median_rating"),
        F.count(F.lit(1)).alias("n_reviews"), (F.avg((F.col("rating") == 5).cast("double")) * 100).alias("pct_5"),
        (F.avg((F.col("rating") == 1).cast("double")) * 100).alias("pct_1"))
    return g.withColumn("below_mean", F.col("mean_rating") < F.avg("mean_rating").over(Window.partitionBy()))


CATEGORY_RATINGS_SQL = "WITH " + REVIEWS + """,
g AS (SELECT c.category, avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating, count(*) AS n_reviews,
             avg(CAST(rating = 5 AS DOUBLE)) * 100 AS pct_5, avg(CAST(rating = 1 AS DOUBLE)) * 100 AS pct_1
      FROM rv JOIN catalog c USING (product_id) GROUP BY 1)
SELECT *, mean_rating < avg(mean_rating) OVER () AS below_mean FROM g"""


def _rating_sums(reviews: DataFrame, key: str) -> DataFrame:
    return reviews.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))


def rating_by_dimension(reviews: DataFrame, catalog: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    by_product = _rating_sums(reviews, "product_id")
    by_order = _rating_sums(reviews, "order_id")
    by_customer = _rating_sums(reviews, "customer_id")
    sources = [
        ("segment", by_product.join(catalog.select("product_id", F.col("segment").alias("value")), "product_id")),
        ("device_type", by_order.join(orders.select("order_id", F.col("device_type").alias("value")), "order_id")),
        ("order_source", by_order.join(orders.select("order_id", F.col("order_source").alias("value")), "order_id")),
        ("age_group", by_customer.join(shoppers.select("customer_id", F.col("age_group").alias("value")), "customer_id")),
        ("gender", by_customer.join(shoppers.select("customer_id", F.col("gender").alias("value")), "customer_id")),
    ]
    parts = None
    for dim, j in sources:
        g = (j.where(F.col("value").isNotNull()).groupBy("value")
             .agg(F.sum("s").alias("s"), F.sum("c").cast("bigint").alias("n_reviews"))
             .select(F.lit(dim).alias("dimension"), "value", (F.col("s") / F.col("n_reviews")).alias("mean_rating"),
                     "n_reviews"))
        parts = g if parts is None else parts.unionByName(g)
    dw = Window.partitionBy("dimension")
    return (parts.withColumn("gap", F.max("mean_rating").over(dw) - F.min("mean_rating").over(dw))
            .withColumn("below_mean", F.col("mean_rating") < F.avg("mean_rating").over(dw)))


RATING_BY_DIMENSION_SQL = "WITH " + REVIEWS + "," + CURRENT_ORDERS + """,
u AS (SELECT 'segment' AS dimension, c.segment AS value, rating FROM rv JOIN catalog c USING (product_id)
      UNION ALL SELECT 'device_type', co.device_type, rating FROM rv JOIN co USING (order_id)
      UNION ALL SELECT 'order_source', co.order_source, rating FROM rv JOIN co USING (order_id)
      UNION ALL SELECT 'age_group', s.age_group, rating FROM rv JOIN shoppers s USING (customer_id)
      UNION ALL SELECT 'gender', s.gender, rating FROM rv JOIN shoppers s USING (customer_id)),
g AS (SELECT dimension, value, avg(rating) AS mean_rating, count(*) AS n_reviews FROM u WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT *, max(mean_rating) OVER (PARTITION BY dimension) - min(mean_rating) OVER (PARTITION BY dimension) AS gap,
       mean_rating < avg(mean_rating) OVER (PARTITION BY dimension) AS below_mean FROM g"""


def _fit_columns(x: str, y: str):
    """Pearson r, its p-value and the least-squares line of y on x, as aggregates."""
    return [pearson(x, y).alias("r"), slope(y, x).alias("slope"), intercept(y, x).alias("intercept"),
            F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias("n_fit")]


def rating_vs_returns(reviews: DataFrame, lines: DataFrame, refunds: DataFrame,
                      min_reviews: int = 5, min_lines: int = 10) -> DataFrame:
    pr = reviews.groupBy("product_id").agg(F.avg("rating").cast("double").alias("mean_rating"),
                                           F.count(F.lit(1)).alias("n_reviews"))
    pl = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    pf = refunds.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_refunds"))
    prod = (pr.join(pl, "product_id").join(pf, "product_id", "left")
            .where((F.col("n_reviews") >= min_reviews) & (F.col("n_lines") >= min_lines))
            .withColumn("return_rate", F.coalesce(F.col("n_refunds"), F.lit(0)) / F.col("n_lines")))
    label, idx = right_closed_bands("mean_rating", RATING_EDGES, RATING_LABELS)
    prod = prod.withColumn("band", label).withColumn("band_idx", idx)
    bands = (prod.where(F.col("band_idx").isNotNull()).groupBy("band", "band_idx")
             .agg(F.count(F.lit(1)).alias("n_products"), F.avg("return_rate").alias("mean_return_rate")))
    fit = prod.agg(F.count(F.lit(1)).alias("n"), *_fit_columns("mean_rating", "return_rate"))
    fit = fit.withColumn("p_value", r_p_value("r", "n_fit"))
    ends = Window.orderBy("band_idx").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = bands.crossJoin(F.broadcast(fit)).withColumn(
        "gap", F.first("mean_return_rate").over(ends) - F.last("mean_return_rate").over(ends))
    return out.select("band", F.col("band_idx").cast("int"), "n_products", "mean_return_rate", "n", "r", "p_value",
                      "slope", "intercept", "gap")


def time_to_review(reviews: DataFrame, orders: DataFrame, deliveries: DataFrame, max_days: int = 365) -> DataFrame:
    dl = deliveries.where(F.col("delivery_date").isNotNull()).groupBy("order_id").agg(
        F.max("delivery_date").alias("delivery_date"))
    j = (reviews.select("order_id", "review_date", "rating")
         .join(orders.select("order_id", "order_date"), "order_id")
         .withColumn("days", F.datediff("review_date", "order_date"))
         .where((F.col("days") >= 0) & (F.col("days") <= max_days))
         .join(dl, "order_id", "left")
         .withColumn("from_delivery", F.datediff("review_date", "delivery_date")))
    label, idx = right_closed_bands("days", DELAY_EDGES, DELAY_LABELS)
    j = j.withColumn("band", label).withColumn("band_idx", idx)
    bands = (j.where(F.col("band_idx").isNotNull()).groupBy("band", "band_idx")
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").cast("double").alias("mean_rating")))
    q = F.percentile("days", [0.25, 0.5, 0.75])
    st = j.agg(F.count(F.lit(1)).alias("n"), pearson("days", "rating").alias("r"), q.alias("q"),
               F.avg((F.col("days") <= 7).cast("double")).alias("within_7"),
               F.percentile("from_delivery", 0.5).alias("median_from_delivery"))
    st = st.select("n", "r", r_p_value("r", "n").alias("p_value"), F.col("q")[0].alias("q1"),
                   F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "within_7", "median_from_delivery")
    return (bands.crossJoin(F.broadcast(st))
            .select("band", F.col("band_idx").cast("int"), "n_reviews", "mean_rating", "n", "r", "p_value", "q1",
                    "median", "q3", "within_7", "median_from_delivery"))


def with_transit(reviews: DataFrame, deliveries: DataFrame, max_days: int) -> DataFrame:
    """Reviews of orders delivered within ``max_days`` of shipping, with the days it took."""
    tr = (deliveries.where(F.col("ship_date").isNotNull() & F.col("delivery_date").isNotNull())
          .groupBy("order_id").agg(F.datediff(F.max("delivery_date"), F.min("ship_date")).alias("transit")))
    return (reviews.select("order_id", "rating").join(tr, "order_id")
         .where((F.col("transit") >= 0) & (F.col("transit") <= max_days)))


def delivery_rating_counts(reviews: DataFrame, deliveries: DataFrame, max_days: int = 60, last_bin: int = 30) -> DataFrame:
    """Reviews per delivery time and rating; ``last_bin`` stands for that many days or more."""
    transit = F.least("transit", F.lit(last_bin)).cast("int").alias("transit_days")
    return with_transit(reviews, deliveries, max_days).groupBy(transit, "rating").agg(F.count("*").alias("n_reviews"))


def delivery_impact(reviews: DataFrame, deliveries: DataFrame, max_days: int = 60, late_q: float = 0.9) -> DataFrame:
    j = with_transit(reviews, deliveries, max_days)
    thr = j.agg(F.percentile("transit", late_q).alias("threshold"))
    j = j.crossJoin(F.broadcast(thr)).withColumn("late", F.col("transit") >= F.col("threshold"))
    label, idx = right_closed_bands("transit", TRANSIT_EDGES, TRANSIT_LABELS)
    j = j.withColumn("band", label).withColumn("band_idx", idx)
    bands = (j.where(F.col("band_idx").isNotNull()).groupBy("band", "band_idx")
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").cast("double").alias("mean_rating")))
    st = j.agg(F.max("threshold").alias("threshold"),
               F.avg(F.when(F.col("late"), F.col("rating"))).cast("double").alias("late_mean"),
               F.avg(F.when(~F.col("late"), F.col("rating"))).cast("double").alias("on_time_mean"),
               F.avg(F.col("late").cast("double")).alias("late_share"), F.count(F.lit(1)).alias("n"),
               *_fit_columns("transit", "rating"))
    st = st.withColumn("p_value", r_p_value("r", "n_fit")).withColumn(
        "gain", (F.col("on_time_mean") - F.col("late_mean")) * F.col("late_share"))
    return (bands.crossJoin(F.broadcast(st))
            .select("band", F.col("band_idx").cast("int"), "n_reviews", "mean_rating", "threshold", "late_mean",
                    "on_time_mean", "late_share", "r", "p_value", "slope", "intercept", "gain"))


def promo_satisfaction(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_id").agg(F.bool_or(F.col("promo_id").isNotNull()).alias("has_promo"),
                                             F.sum("discount_amount").cast("double").alias("discount"))
    j = reviews.select("order_id", "rating").join(per_order, "order_id")
    label, _ = right_closed_bands("discount", ORDER_DISCOUNT_EDGES, ORDER_DISCOUNT_LABELS)
    d = j.select("rating", F.explode(F.array(
        F.struct(F.lit("promo").alias("dimension"), F.when(F.col("has_promo"), "yes").otherwise("no").alias("value")),
        F.struct(F.lit("discount_band").alias("dimension"), label.alias("value")))).alias("g"))
    g = (d.where(F.col("g.value").isNotNull()).groupBy(F.col("g.dimension").alias("dimension"), F.col("g.value").alias("value"))
         .agg(F.avg("rating").cast("double").alias("mean_rating"), F.count(F.lit(1)).alias("n_reviews")))
    allw = Window.partitionBy()
    diff = (F.max(F.when((F.col("dimension") == "promo") & (F.col("value") == "yes"), F.col("mean_rating"))).over(allw)
            - F.max(F.when((F.col("dimension") == "promo") & (F.col("value") == "no"), F.col("mean_rating"))).over(allw))
    return g.withColumn("diff", diff)


PROMO_SATISFACTION_SQL = "WITH " + REVIEWS + "," + LINES + """,
po AS (SELECT order_id, bool_or(promo_id IS NOT NULL) AS has_promo, CAST(sum(discount_amount) AS DOUBLE) AS discount FROM ln GROUP BY 1),
j AS (SELECT rating, has_promo, discount FROM rv JOIN po USING (order_id)),
u AS (SELECT 'promo' AS dimension, CASE WHEN has_promo THEN 'yes' ELSE 'no' END AS value, rating FROM j
      UNION ALL SELECT 'discount_band', CASE WHEN discount > -1 AND discount <= 0 THEN '(-1,0]'
        WHEN discount > 0 AND discount <= 50000 THEN '(0,50000]' WHEN discount > 50000 AND discount <= 200000 THEN '(50000,200000]'
        WHEN discount > 200000 AND discount <= 500000 THEN '(200000,500000]' WHEN discount > 500000 THEN '(500000,inf)' END, rating FROM j),
g AS (SELECT dimension, value, avg(rating) AS mean_rating, count(*) AS n_reviews FROM u WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT *, max(CASE WHEN dimension = 'promo' AND value = 'yes' THEN mean_rating END) OVER ()
          - max(CASE WHEN dimension = 'promo' AND value = 'no' THEN mean_rating END) OVER () AS diff FROM g"""


def reputation_risk(reviews: DataFrame, window: int = 6, k: int = 5) -> DataFrame:
    m = (reviews.groupBy(first_of_month("review_date").alias("month"))
         .agg(F.avg("rating").cast("double").alias("mean_rating"), F.count(F.lit(1)).alias("n_reviews"),
              (F.avg((F.col("rating") <= 2).cast("double")) * 100).alias("pct_negative"),
              (F.avg((F.col("rating") >= 4).cast("double")) * 100).alias("pct_positive")))
    order = Window.orderBy("month")  # one row per month of reviews
    trail = order.rowsBetween(-(window - 1), 0)
    allw = Window.partitionBy()
    m = (m.withColumn("i", (F.row_number().over(order) - 1).cast("double"))
         .withColumn("roll_rating", F.avg("mean_rating").over(trail))
         .withColumn("roll_negative", F.avg("pct_negative").over(trail))
         .withColumn("risk", F.col("roll_negative"))
         .withColumn("rating_trend", F.regr_slope("mean_rating", "i").over(allw) * 12)
         .withColumn("negative_trend", F.regr_slope("pct_negative", "i").over(allw) * 12))
    return (m.withColumn("is_top5", F.row_number().over(Window.orderBy(F.desc("risk"), "month")) <= k)
            .select("month", "mean_rating", "n_reviews", "pct_negative", "pct_positive", "roll_rating", "roll_negative",
                    "risk", "rating_trend", "negative_trend", "is_top5"))


REPUTATION_RISK_SQL = "WITH " + REVIEWS + """,
m AS (SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, avg(rating) AS mean_rating, count(*) AS n_reviews,
             avg(CAST(rating <= 2 AS DOUBLE)) * 100 AS pct_negative, avg(CAST(rating >= 4 AS DOUBLE)) * 100 AS pct_positive
      FROM rv GROUP BY 1),
i AS (SELECT *, CAST(row_number() OVER (ORDER BY month) - 1 AS DOUBLE) AS i,
             avg(mean_rating) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS roll_rating,
             avg(pct_negative) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS roll_negative FROM m)
SELECT month, mean_rating, n_reviews, pct_negative, pct_positive, roll_rating, roll_negative, roll_negative AS risk,
       regr_slope(mean_rating, i) OVER () * 12 AS rating_trend, regr_slope(pct_negative, i) OVER () * 12 AS negative_trend,
       row_number() OVER (ORDER BY roll_negative DESC, month) <= 5 AS is_top5
FROM i"""


def returner_ratings(reviews: DataFrame, refunds: DataFrame, orders: DataFrame) -> DataFrame:
    returners = (orders.select("order_id", "customer_id").join(refunds.select("order_id").distinct(), "order_id", "left_semi")
                 .where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
                 .withColumn("is_returner", F.lit(True)))
    r = (reviews.where(F.col("customer_id").isNotNull()).select("customer_id", "rating")
         .join(returners, "customer_id", "left")
         .withColumn("grp", F.when(F.col("is_returner"), "returner").otherwise("other")))
    g = r.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").cast("double").alias("mean_rating"),
        F.percentile("rating", 0.5).alias("median_rating"), F.stddev_samp("rating").alias("std_rating"),
        F.array(*[F.avg((F.col("rating") == s).cast("double")) for s in range(1, 6)]).alias("star_shares"))
    allw = Window.partitionBy()
    gap = (F.max(F.when(F.col("grp") == "returner", F.col("mean_rating"))).over(allw)
           - F.max(F.when(F.col("grp") == "other", F.col("mean_rating"))).over(allw))
    return g.withColumn("gap", gap)


RETURNER_RATINGS_SQL = "WITH " + REVIEWS + "," + CURRENT_ORDERS + """,
rt AS (SELECT DISTINCT customer_id FROM co WHERE order_id IN (SELECT order_id FROM refunds) AND customer_id IS NOT NULL),
r AS (SELECT CASE WHEN customer_id IN (SELECT customer_id FROM rt) THEN 'returner' ELSE 'other' END AS grp, rating
      FROM rv WHERE customer_id IS NOT NULL),
g AS (SELECT grp, count(*) AS n_reviews, avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
             stddev_samp(rating) AS std_rating, [""" + ", ".join(
    f"avg(CAST(rating = {s} AS DOUBLE))" for s in range(1, 6)) + """] AS star_shares FROM r GROUP BY 1)
SELECT *, max(CASE WHEN grp = 'returner' THEN mean_rating END) OVER () - max(CASE WHEN grp = 'other' THEN mean_rating END) OVER () AS gap
FROM g"""


def poor_product_refunds(reviews: DataFrame, refunds: DataFrame, below: float = 3.0, saving: float = 0.3) -> DataFrame:
    poor = reviews.groupBy("product_id").agg(F.avg("rating").alias("m")).where(F.col("m") < below).select("product_id")
    n = poor.agg(F.count(F.lit(1)).alias("n_poor_products"))
    r = refunds.join(poor, "product_id", "left_semi").agg(
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast(MONEY_SUM).alias("poor_refund"),
        F.count(F.lit(1)).alias("n_poor_returns"))
    return n.crossJoin(r).select("n_poor_products", "poor_refund", "n_poor_returns",
                                 (F.lit(saving) * F.col("poor_refund").cast("double")).alias("saving"))


POOR_PRODUCT_REFUNDS_SQL = "WITH " + REVIEWS + """,
p AS (SELECT product_id FROM rv GROUP BY 1 HAVING avg(rating) < 3.0),
r AS (SELECT CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(38,2)) AS poor_refund, count(*) AS n_poor_returns FROM refunds
      WHERE product_id IN (SELECT product_id FROM p))
SELECT (SELECT count(*) FROM p) AS n_poor_products, poor_refund, n_poor_returns, 0.3 * CAST(poor_refund AS DOUBLE) AS saving FROM r"""


def product_revenue_stats(reviews: DataFrame, lines: DataFrame, catalog: DataFrame, min_reviews: int = 5) -> DataFrame:
    pr = reviews.groupBy("product_id").agg(F.avg("rating").cast("double").alias("mean_rating"),
                                           F.count(F.lit(1)).alias("n_reviews"))
    pl = lines.groupBy("product_id").agg(F.sum(line_revenue()).cast(MONEY_SUM).alias("revenue"),
                                         F.count_distinct("order_id").alias("n_orders"))
    prod = (pr.where(F.col("n_reviews") >= min_reviews).join(pl, "product_id")
            .withColumn("rev_per_order", ratio("revenue", "n_orders"))
            .join(catalog.select("product_id", "category"), "product_id", "left"))
    label, idx = right_closed_bands("mean_rating", RATING_EDGES, RATING_LABELS)
    return prod.withColumn("band", label).withColumn("band_idx", idx)


def rating_vs_revenue(stats: DataFrame, cap_q: float = 0.99) -> DataFrame:
    bands = (stats.where(F.col("band_idx").isNotNull()).groupBy("band", "band_idx")
             .agg(F.count(F.lit(1)).alias("n_products"), F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                  F.avg("rev_per_order").alias("mean_rev_per_order")))
    cap = stats.agg(F.percentile("rev_per_order", cap_q).alias("cap"))
    capped = stats.crossJoin(F.broadcast(cap)).withColumn("capped", F.least(F.col("rev_per_order"), F.col("cap")))
    fit = capped.agg(F.max("cap").alias("cap"), F.count(F.lit(1)).alias("n"), *_fit_columns("mean_rating", "capped"))
    fit = fit.withColumn("p_value", r_p_value("r", "n_fit"))
    return (bands.crossJoin(F.broadcast(fit))
            .select("band", F.col("band_idx").cast("int"), "n_products", "total_revenue", "mean_rev_per_order", "cap",
                    "n", "r", "p_value", "slope", "intercept"))


def rating_uplift(stats: DataFrame, below: float = 3.0, years: float = 10, good_band: int = 2) -> DataFrame:
    lvl = stats.agg(F.avg(F.when(F.col("band_idx") == good_band, F.col("rev_per_order"))).alias("band_level"),
                    F.percentile("rev_per_order", 0.5).alias("median_level"))
    lvl = lvl.select(F.coalesce("band_level", "median_level").alias("level"))
    poor = stats.where(F.col("mean_rating") < below).crossJoin(F.broadcast(lvl))
    up = F.greatest(F.lit(0.0), F.col("level") - F.col("rev_per_order")) * F.col("n_orders")
    tot = poor.agg(F.count(F.lit(1)).alias("n_poor"), F.sum(up).alias("total_uplift"))
    cats = (poor.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("revenue").alias("rev"))
            .withColumn("r", F.row_number().over(Window.orderBy(F.desc("rev"), "category"))).where(F.col("r") <= 3)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "category"))), lambda s: s["category"]),
                              ", ").alias("top3_")))
    return (lvl.crossJoin(tot).crossJoin(cats)
            .select("n_poor", "level", F.coalesce("total_uplift", F.lit(0.0)).alias("total_uplift"),
                    (F.coalesce("total_uplift", F.lit(0.0)) / years).alias("annual_uplift"),
                    F.nullif(F.col("top3_"), F.lit("")).alias("top3")))


PRODUCT_STATS_SQL = "WITH " + REVIEWS + "," + LINES + """,
pr AS (SELECT product_id, avg(rating) AS mean_rating, count(*) AS n_reviews FROM rv GROUP BY 1),
pl AS (SELECT product_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS n_orders FROM ln GROUP BY 1),
ps AS (SELECT pr.*, pl.revenue, pl.n_orders, CAST(pl.revenue AS DOUBLE) / pl.n_orders AS rev_per_order, c.category,
              CASE WHEN mean_rating > 0 AND mean_rating <= 2 THEN 0 WHEN mean_rating > 2 AND mean_rating <= 3 THEN 1
                   WHEN mean_rating > 3 AND mean_rating <= 4 THEN 2 WHEN mean_rating > 4 AND mean_rating <= 5.01 THEN 3 END AS band_idx
       FROM pr JOIN pl USING (product_id) LEFT JOIN catalog c USING (product_id) WHERE n_reviews >= 5)"""

RATING_UPLIFT_SQL = PRODUCT_STATS_SQL + """,
lv AS (SELECT coalesce(avg(CASE WHEN band_idx = 2 THEN rev_per_order END), quantile_cont(rev_per_order, 0.5)) AS level FROM ps),
po AS (SELECT ps.*, greatest(0.0, level - rev_per_order) * n_orders AS up FROM ps, lv WHERE mean_rating < 3.0),
tc AS (SELECT string_agg(category, ', ' ORDER BY rev DESC, category) AS top3 FROM
       (SELECT category, sum(revenue) AS rev FROM po WHERE category IS NOT NULL GROUP BY 1 ORDER BY rev DESC, category LIMIT 3))
SELECT (SELECT count(*) FROM po) AS n_poor, level, coalesce((SELECT sum(up) FROM po), 0.0) AS total_uplift,
       coalesce((SELECT sum(up) FROM po), 0.0) / 10 AS annual_uplift, top3 FROM lv, tc"""


# Reference SQL for every column but p_value (DuckDB has no Student-t tail).
RATING_VS_RETURNS_FIT_SQL = "WITH " + REVIEWS + "," + LINES + """,
pr AS (SELECT product_id, avg(rating) AS mean_rating, count(*) AS n_reviews FROM rv GROUP BY 1),
pl AS (SELECT product_id, count(*) AS n_lines FROM ln GROUP BY 1),
pf AS (SELECT product_id, count(*) AS n_refunds FROM refunds GROUP BY 1),
p AS (SELECT pr.mean_rating, coalesce(n_refunds, 0) / n_lines AS return_rate,
             CASE WHEN mean_rating > 0 AND mean_rating <= 2 THEN 0 WHEN mean_rating > 2 AND mean_rating <= 3 THEN 1
                  WHEN mean_rating > 3 AND mean_rating <= 4 THEN 2 WHEN mean_rating > 4 AND mean_rating <= 5.01 THEN 3 END AS band_idx
      FROM pr JOIN pl USING (product_id) LEFT JOIN pf USING (product_id) WHERE n_reviews >= 5 AND n_lines >= 10),
b AS (SELECT ['(0,2]', '(2,3]', '(3,4]', '(4,5.01]'][band_idx + 1] AS band, CAST(band_idx AS INT) AS band_idx, count(*) AS n_products,
             avg(return_rate) AS mean_return_rate FROM p WHERE band_idx IS NOT NULL GROUP BY 1, 2),
f AS (SELECT count(*) AS n, regr_sxy(return_rate, mean_rating) / nullif(sqrt(regr_sxx(return_rate, mean_rating) * regr_syy(return_rate, mean_rating)), 0) AS r,
             regr_slope(return_rate, mean_rating) AS slope, regr_intercept(return_rate, mean_rating) AS intercept FROM p)
SELECT b.*, n, r, slope, intercept,
       first_value(mean_return_rate) OVER (ORDER BY band_idx ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
       - last_value(mean_return_rate) OVER (ORDER BY band_idx ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS gap
FROM b, f"""

TIME_TO_REVIEW_FIT_SQL = "WITH " + REVIEWS + "," + CURRENT_ORDERS + """,
dl AS (SELECT order_id, max(delivery_date) AS delivery_date FROM deliveries WHERE delivery_date IS NOT NULL GROUP BY 1),
j AS (SELECT rv.rating, datediff('day', co.order_date, rv.review_date) AS days,
             datediff('day', dl.delivery_date, rv.review_date) AS from_delivery
      FROM rv JOIN co USING (order_id) LEFT JOIN dl USING (order_id)),
k AS (SELECT *, CASE WHEN days > -1 AND days <= 3 THEN 0 WHEN days > 3 AND days <= 7 THEN 1 WHEN days > 7 AND days <= 14 THEN 2
                     WHEN days > 14 AND days <= 30 THEN 3 WHEN days > 30 AND days <= 90 THEN 4 WHEN days > 90 AND days <= 365 THEN 5 END AS band_idx
      FROM j WHERE days BETWEEN 0 AND 365),
b AS (SELECT ['(-1,3]', '(3,7]', '(7,14]', '(14,30]', '(30,90]', '(90,365]'][band_idx + 1] AS band, CAST(band_idx AS INT) AS band_idx,
             count(*) AS n_reviews, avg(rating) AS mean_rating FROM k WHERE band_idx IS NOT NULL GROUP BY 1, 2),
s AS (SELECT count(*) AS n, regr_sxy(rating, days) / nullif(sqrt(regr_sxx(rating, days) * regr_syy(rating, days)), 0) AS r,
             quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q3,
             avg(CAST(days <= 7 AS DOUBLE)) AS within_7, quantile_cont(from_delivery, 0.5) AS median_from_delivery FROM k)
SELECT * FROM b, s"""

DELIVERY_IMPACT_FIT_SQL = "WITH " + REVIEWS + """,
tr AS (SELECT order_id, datediff('day', min(ship_date), max(delivery_date)) AS transit FROM deliveries
       WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY 1),
j AS (SELECT rating, transit FROM rv JOIN tr USING (order_id) WHERE transit BETWEEN 0 AND 60),
t AS (SELECT quantile_cont(transit, 0.9) AS threshold FROM j),
k AS (SELECT j.*, transit >= threshold AS late, threshold,
             CASE WHEN transit > -1 AND transit <= 1 THEN 0 WHEN transit > 1 AND transit <= 3 THEN 1 WHEN transit > 3 AND transit <= 5 THEN 2
                  WHEN transit > 5 AND transit <= 7 THEN 3 WHEN transit > 7 AND transit <= 10 THEN 4 WHEN transit > 10 AND transit <= 15 THEN 5
                  WHEN transit > 15 AND transit <= 60 THEN 6 END AS band_idx FROM j, t),
b AS (SELECT ['(-1,1]', '(1,3]', '(3,5]', '(5,7]', '(7,10]', '(10,15]', '(15,60]'][band_idx + 1] AS band, CAST(band_idx AS INT) AS band_idx,
             count(*) AS n_reviews, avg(rating) AS mean_rating FROM k WHERE band_idx IS NOT NULL GROUP BY 1, 2),
s AS (SELECT max(threshold) AS threshold, avg(CASE WHEN late THEN rating END) AS late_mean, avg(CASE WHEN NOT late THEN rating END) AS on_time_mean,
             avg(CAST(late AS DOUBLE)) AS late_share,
             regr_sxy(rating, transit) / nullif(sqrt(regr_sxx(rating, transit) * regr_syy(rating, transit)), 0) AS r,
             regr_slope(rating, transit) AS slope, regr_intercept(rating, transit) AS intercept FROM k)
SELECT b.*, threshold, late_mean, on_time_mean, late_share, r, slope, intercept, (on_time_mean - late_mean) * late_share AS gain FROM b, s"""

RATING_VS_REVENUE_FIT_SQL = PRODUCT_STATS_SQL + """,
b AS (SELECT ['(0,2]', '(2,3]', '(3,4]', '(4,5.01]'][band_idx + 1] AS band, CAST(band_idx AS INT) AS band_idx, count(*) AS n_products,
             CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, avg(rev_per_order) AS mean_rev_per_order FROM ps
      WHERE band_idx IS NOT NULL GROUP BY 1, 2),
c AS (SELECT quantile_cont(rev_per_order, 0.99) AS cap FROM ps),
k AS (SELECT mean_rating, least(rev_per_order, cap) AS capped, cap FROM ps, c),
f AS (SELECT max(cap) AS cap, count(*) AS n, regr_sxy(capped, mean_rating) / nullif(sqrt(regr_sxx(capped, mean_rating) * regr_syy(capped, mean_rating)), 0) AS r,
             regr_slope(capped, mean_rating) AS slope, regr_intercept(capped, mean_rating) AS intercept FROM k)
SELECT * FROM b, f"""

DELIVERY_RATING_COUNTS_SQL = "WITH " + REVIEWS + """,
tr AS (SELECT order_id, datediff('day', min(ship_date), max(delivery_date)) AS transit FROM deliveries
       WHERE ship_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY 1)
SELECT CAST(least(transit, 30) AS INT) AS transit_days, rating, count(*) AS n_reviews
FROM rv JOIN tr USING (order_id) WHERE transit BETWEEN 0 AND 60 GROUP BY 1, 2"""
