"""Customer analytics: signups, mix, order frequency, gaps, lifetime value and cohorts.

Per-customer facts are always aggregated before they meet the customer table,
so joins are one row per customer on both sides and a heavy buyer cannot
fan a join out. Cohort matrices are reduced to (cohort, period) cells, which
are bounded by the calendar, before any unpartitioned window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, first_of_month, ratio, unknown
from ..functions.stats import exact_quantile
from ..session import cut_lineage
from .sql_common import CURRENT_ORDERS, ORDER_VALUES

MAX_FREQ = 15


def signups_by_year(shoppers: DataFrame) -> DataFrame:
    total = Window.partitionBy()
    return (shoppers.groupBy(F.year("signup_date").cast("int").alias("signup_year"))
            .agg(F.count(F.lit(1)).alias("n_customers"))
            .withColumn("share", ratio("n_customers", F.sum("n_customers").over(total))))


SIGNUPS_BY_YEAR_SQL = """
SELECT CAST(year(signup_date) AS INT) AS signup_year, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER () AS share
FROM shoppers GROUP BY 1"""


def customer_mix(shoppers: DataFrame, dims=("acquisition_channel", "gender", "age_group")) -> DataFrame:
    """Count and share per value of each dimension, null shown as 'Unknown'."""
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), unknown(d).alias("value")) for d in dims]))
    per_dim = Window.partitionBy("dimension")
    return (shoppers.select(pairs.alias("p")).select("p.*")
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n_customers"))
            .withColumn("share", ratio("n_customers", F.sum("n_customers").over(per_dim))))


CUSTOMER_MIX_SQL = """
WITH m AS (
  SELECT 'acquisition_channel' AS dimension, coalesce(acquisition_channel, 'Unknown') AS value FROM shoppers
  UNION ALL SELECT 'gender', coalesce(gender, 'Unknown') FROM shoppers
  UNION ALL SELECT 'age_group', coalesce(age_group, 'Unknown') FROM shoppers)
SELECT dimension, value, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM m GROUP BY 1, 2"""


def order_counts(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every registered customer with its distinct order count (0 without orders)."""
    counts = (purchases.where(F.col("customer_id").isNotNull())
              .select("customer_id", "order_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders")))
    return (shoppers.join(counts, "customer_id", "left")
            .withColumn("n_orders", F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")))


def _with_all_group(df: DataFrame, by: str) -> DataFrame:
    """Each row once under 'All' and once under its non-null ``by`` value."""
    return df.withColumn("grp", F.explode(F.array(F.lit("All"), F.col(by)))).where(F.col("grp").isNotNull())


def order_frequency(shoppers: DataFrame, purchases: DataFrame, by: str = "age_group") -> DataFrame:
    counts = _with_all_group(order_counts(shoppers, purchases), by)
    capped = F.least(F.col("n_orders"), F.lit(MAX_FREQ))
    return (counts.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("n_orders").alias("mean_orders"),
        F.avg((F.col("n_orders") > 1).cast("double")).alias("repeat_rate"),
        F.avg((F.col("n_orders") == 1).cast("double")).alias("one_time_rate"),
        F.avg((F.col("n_orders") == 0).cast("double")).alias("zero_rate"),
        F.array(*[F.count_if(capped == i).cast("bigint") for i in range(MAX_FREQ + 1)]).alias("distribution")))


ORDER_FREQUENCY_SQL = """
WITH cnt AS (
  SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT customer_id, order_id FROM purchases
  WHERE customer_id IS NOT NULL) GROUP BY 1),
c AS (SELECT s.customer_id, s.age_group, coalesce(cnt.n, 0) AS n FROM shoppers s LEFT JOIN cnt USING (customer_id)),
g AS (SELECT 'All' AS grp, n FROM c UNION ALL SELECT age_group, n FROM c WHERE age_group IS NOT NULL)
SELECT grp, count(*) AS n_customers, avg(n) AS mean_orders, avg(CAST(n > 1 AS DOUBLE)) AS repeat_rate,
       avg(CAST(n = 1 AS DOUBLE)) AS one_time_rate, avg(CAST(n = 0 AS DOUBLE)) AS zero_rate,
       [""" + ", ".join(f"CAST(count_if(least(n, 15) = {i}) AS BIGINT)" for i in range(16)) + """] AS distribution
FROM g GROUP BY grp"""


def repeat_rate(shoppers: DataFrame, purchases: DataFrame, by: str = "acquisition_channel") -> DataFrame:
    counts = order_counts(shoppers, purchases)
    return (counts.groupBy(unknown(by).alias(by))
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count_if(F.col("n_orders") > 1).cast("bigint").alias("n_repeat"))
            .withColumn("repeat_rate", ratio("n_repeat", "n_customers")))


REPEAT_RATE_SQL = """
WITH cnt AS (
  SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT customer_id, order_id FROM purchases
  WHERE customer_id IS NOT NULL) GROUP BY 1)
SELECT coalesce(s.acquisition_channel, 'Unknown') AS acquisition_channel, count(*) AS n_customers,
       CAST(count_if(coalesce(cnt.n, 0) > 1) AS BIGINT) AS n_repeat,
       count_if(coalesce(cnt.n, 0) > 1) / count(*) AS repeat_rate
FROM shoppers s LEFT JOIN cnt USING (customer_id) GROUP BY 1"""


def inter_order_gaps(orders: DataFrame, bins: int = 50, cap: int = 365) -> DataFrame:
    """Pooled gap statistics and an equal-width histogram of capped gaps.

    Orders are first counted per (customer, order day). A day with m orders
    contributes m - 1 zero gaps and one gap to the customer's previous order
    day, so the window runs over distinct order days (bounded by the
    calendar), however many orders one customer places. Gaps are day counts,
    so the weighted exact percentiles hold at most a few thousand distinct
    values.
    """
    w = Window.partitionBy("customer_id").orderBy("order_date")
    days = (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("m"))
            .withColumn("prev", F.lag("order_date").over(w)))
    parts = F.array(F.struct(F.lit(0).alias("gap"), (F.col("m") - 1).alias("w")),
                    F.struct(F.datediff("order_date", "prev").alias("gap"),
                             F.when(F.col("prev").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("w")))
    gaps = (days.select(F.explode(parts).alias("g")).select("g.gap", "g.w").where(F.col("w") > 0)
            .groupBy("gap").agg(F.sum("w").alias("w"))
            .withColumn("capped", F.least(F.col("gap"), F.lit(cap)).cast("double")))
    stats = gaps.agg(F.sum("w").alias("n_gaps"),
                     F.percentile("gap", 0.5, F.col("w")).alias("median"),
                     F.percentile("gap", 0.75, F.col("w")).alias("p75"),
                     F.percentile("gap", 0.9, F.col("w")).alias("p90"),
                     F.min("capped").alias("lo0"), F.max("capped").alias("hi0"))
    width = (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    binned = (gaps.crossJoin(F.broadcast(stats.select("lo0", "hi0")))
              .withColumn("bin", F.when(F.col("hi0") == F.col("lo0"), F.lit(0)).otherwise(
                  F.least(F.floor((F.col("capped") - F.col("lo0")) / width), F.lit(bins - 1))).cast("int"))
              .groupBy("bin").agg(F.sum("w").alias("n_in_bin")))
    spine = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (spine.join(binned, "bin", "left")
            .select("bin", (F.col("lo0") + F.col("bin") * width).alias("lo"),
                    (F.col("lo0") + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce("n_in_bin", F.lit(0)).cast("bigint").alias("n_in_bin"),
                    F.col("n_gaps").cast("bigint").alias("n_gaps"), "median", "p75", "p90"))


INTER_ORDER_GAPS_SQL = "WITH " + CURRENT_ORDERS + """,
g AS (SELECT datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
      FROM co WHERE customer_id IS NOT NULL),
gg AS (SELECT gap, CAST(least(gap, 365) AS DOUBLE) AS capped FROM g WHERE gap IS NOT NULL),
st AS (SELECT count(*) AS n_gaps, quantile_cont(gap, 0.5) AS median, quantile_cont(gap, 0.75) AS p75,
              quantile_cont(gap, 0.9) AS p90, min(capped) AS lo0, max(capped) AS hi0 FROM gg),
b AS (SELECT CAST(CASE WHEN hi0 = lo0 THEN 0 ELSE least(floor((capped - lo0) / ((hi0 - lo0) / 50.0)), 49) END AS INT) AS bin,
             count(*) AS n FROM gg, st GROUP BY 1),
sp AS (SELECT CAST(unnest(range(50)) AS INT) AS bin)
SELECT sp.bin, lo0 + sp.bin * ((hi0 - lo0) / 50.0) AS lo, lo0 + (sp.bin + 1) * ((hi0 - lo0) / 50.0) AS hi,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_in_bin, n_gaps, median, p75, p90
FROM sp CROSS JOIN st LEFT JOIN b USING (bin)"""


def winback_targets(shoppers: DataFrame, orders: DataFrame, order_values: DataFrame) -> DataFrame:
    """Registered customers silent for longer than three quarters of all gaps between orders, with their value."""
    per_customer = (orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
                    .join(order_values.select("order_id", "order_value"), "order_id", "left")
                    .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("n_orders"),
                                                F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY_SUM).alias("lifetime_value")))
    limits = orders.agg(F.max("order_date").alias("as_of")).crossJoin(  # one row each
        inter_order_gaps(orders).agg(F.max("p75").alias("threshold_days")))
    return (shoppers.select("customer_id").join(per_customer, "customer_id").crossJoin(F.broadcast(limits))
            .withColumn("days_since_last_order", F.datediff("as_of", "last_order_date"))
            .where(F.col("days_since_last_order") > F.col("threshold_days"))
            .select("customer_id", "last_order_date", "days_since_last_order", "n_orders", "lifetime_value", "as_of", "threshold_days"))


WINBACK_TARGETS_SQL = "WITH " + CURRENT_ORDERS + "," + ORDER_VALUES + """,
g AS (SELECT datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
      FROM co WHERE customer_id IS NOT NULL),
t AS (SELECT (SELECT max(order_date) FROM co) AS as_of, quantile_cont(gap, 0.75) AS threshold_days FROM g WHERE gap IS NOT NULL),
c AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS n_orders,
             CAST(coalesce(sum(order_value), 0) AS DECIMAL(38,2)) AS lifetime_value
      FROM co LEFT JOIN ov USING (order_id) WHERE customer_id IN (SELECT customer_id FROM shoppers) GROUP BY 1)
SELECT customer_id, last_order_date, CAST(datediff('day', last_order_date, as_of) AS INT) AS days_since_last_order,
       n_orders, lifetime_value, as_of, threshold_days
FROM c, t WHERE datediff('day', last_order_date, as_of) > threshold_days"""


def customer_ltv_values(shoppers: DataFrame, orders: DataFrame, order_values: DataFrame) -> DataFrame:
    """Every registered customer with lifetime order value (0 without lines)."""
    per_customer = (orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
                    .join(order_values.select("order_id", "order_value"), "order_id")
                    .groupBy("customer_id").agg(F.sum("order_value").alias("ltv")))
    return (shoppers.join(per_customer, "customer_id", "left")
            .withColumn("ltv", F.coalesce(F.col("ltv"), F.lit(0)).cast(MONEY_SUM)))


def _top_bottom(df: DataFrame, key: str, val: str, exclude: str | None = None):
    """One-row frame with the keys of the largest and smallest ``val`` (ties by key)."""
    src = df.where(F.col(key) != F.lit(exclude)) if exclude else df
    return src.agg(
        F.min_by(F.col(key), F.struct((-F.col(val)).alias("v"), F.col(key).alias("k"))).alias("top"),
        F.min_by(F.col(key), F.struct(F.col(val).alias("v"), F.col(key).alias("k"))).alias("bottom"))


def customer_ltv(shoppers: DataFrame, orders: DataFrame, order_values: DataFrame, by: str = "age_group",
                 gain_share: float = 0.2) -> DataFrame:
    ltv = _with_all_group(cut_lineage(customer_ltv_values(shoppers, orders, order_values)), by)
    groups = (ltv.groupBy("grp").agg(F.count(F.lit(1)).alias("n_customers"),
                                     F.avg(F.col("ltv").cast("double")).alias("mean_ltv"))
              .join(exact_quantile(ltv, ["grp"], "ltv", 0.5, "median_ltv"), "grp", "left"))
    ends = _top_bottom(groups, "grp", "mean_ltv", exclude="All")
    top = groups.select(F.col("grp").alias("top_group"), F.col("mean_ltv").alias("top_mean"),
                        F.col("n_customers").alias("top_n"))
    bottom = groups.select(F.col("grp").alias("bottom_group"), F.col("mean_ltv").alias("bottom_mean"))
    summary = (ends.join(top, F.col("top") == F.col("top_group"))
               .join(bottom, F.col("bottom") == F.col("bottom_group"))
               .select("top_group", "bottom_group", (F.col("top_mean") - F.col("bottom_mean")).alias("gap"),
                       (F.lit(gain_share) * F.col("bottom_mean") * F.col("top_n")).alias("gain")))
    return groups.crossJoin(F.broadcast(summary))


CUSTOMER_LTV_SQL = "WITH " + CURRENT_ORDERS + "," + ORDER_VALUES + """,
pc AS (SELECT co.customer_id, sum(ov.order_value) AS ltv FROM co JOIN ov USING (order_id)
       WHERE co.customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT s.customer_id, s.age_group, CAST(coalesce(pc.ltv, 0) AS DOUBLE) AS ltv FROM shoppers s LEFT JOIN pc USING (customer_id)),
g AS (SELECT 'All' AS grp, ltv FROM c UNION ALL SELECT age_group, ltv FROM c WHERE age_group IS NOT NULL),
s AS (SELECT grp, count(*) AS n_customers, avg(ltv) AS mean_ltv, quantile_cont(ltv, 0.5) AS median_ltv FROM g GROUP BY grp),
t AS (SELECT grp AS top_group, mean_ltv AS tm, n_customers AS tn FROM s WHERE grp <> 'All' ORDER BY mean_ltv DESC, grp LIMIT 1),
b AS (SELECT grp AS bottom_group, mean_ltv AS bm FROM s WHERE grp <> 'All' ORDER BY mean_ltv ASC, grp LIMIT 1)
SELECT s.*, top_group, bottom_group, tm - bm AS gap, 0.2 * bm * tn AS gain FROM s, t, b"""


def ltv_quantiles_approx(shoppers: DataFrame, orders: DataFrame, order_values: DataFrame, by: str = "age_group",
                         accuracy: int = 1000) -> DataFrame:
    """Mergeable-sketch quantiles of customer value: rank error at most n / accuracy."""
    ltv = _with_all_group(customer_ltv_values(shoppers, orders, order_values), by)
    v = F.col("ltv").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (ltv.groupBy("grp").agg(F.count(F.lit(1)).alias("n_customers"), F.avg(v).alias("mean_ltv"), q.alias("q"))
            .select("grp", "n_customers", "mean_ltv", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def monthly_active_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per store and month; exact order counts."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("store_id", first_of_month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers")))


def _cohort_activity(orders: DataFrame) -> DataFrame:
    """(customer_id, cohort_month, period) for every calendar month in which a customer ordered."""
    active = (orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", first_of_month("order_date").alias("month"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (active.join(first, "customer_id")
            .select("customer_id", "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("period")))


def _with_retention(cells: DataFrame, *cohort: str) -> DataFrame:
    size = Window.partitionBy(*cohort)
    return (cells.withColumn("cohort_size", F.max(F.when(F.col("period") == 0, F.col("n_active"))).over(size))
            .withColumn("retention", ratio("n_active", "cohort_size")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each monthly first-order cohort active in each later calendar month."""
    cells = _cohort_activity(orders).groupBy("cohort_month", "period").agg(F.count(F.lit(1)).alias("n_active"))
    return _with_retention(cells, "cohort_month")


def cohort_channel_retention(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``cohort_retention`` split by acquisition channel; unregistered customers count as 'Unknown'."""
    channel = F.coalesce("acquisition_channel", F.lit("Unknown")).alias("acquisition_channel")
    cells = (_cohort_activity(orders).join(shoppers.select("customer_id", "acquisition_channel"), "customer_id", "left")
             .groupBy(channel, "cohort_month", "period").agg(F.count(F.lit(1)).alias("n_active")))
    return _with_retention(cells, "acquisition_channel", "cohort_month")


def retention_matrix(cells: DataFrame, periods: int = 25) -> DataFrame:
    """Wide cohort-by-period matrix of retention (absent cells stay null)."""
    return (cells.where(F.col("period") < periods).groupBy("cohort_month")
            .pivot("period", list(range(periods))).agg(F.first("retention")))


COHORT_RETENTION_SQL = "WITH " + CURRENT_ORDERS + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM co WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
c AS (SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.month) AS INT) AS period, count(*) AS n_active
      FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, period, n_active,
       max(CASE WHEN period = 0 THEN n_active END) OVER (PARTITION BY cohort_month) AS cohort_size,
       n_active / max(CASE WHEN period = 0 THEN n_active END) OVER (PARTITION BY cohort_month) AS retention
FROM c"""


COHORT_CHANNEL_RETENTION_SQL = "WITH " + CURRENT_ORDERS + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM co WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
c AS (SELECT coalesce(s.acquisition_channel, 'Unknown') AS acquisition_channel, f.cohort_month,
             CAST(datediff('month', f.cohort_month, a.month) AS INT) AS period, count(*) AS n_active
      FROM a JOIN f USING (customer_id) LEFT JOIN shoppers s USING (customer_id) GROUP BY 1, 2, 3)
SELECT c.*, z.n_active AS cohort_size, c.n_active / z.n_active AS retention
FROM c JOIN c z ON z.acquisition_channel = c.acquisition_channel AND z.cohort_month = c.cohort_month AND z.period = 0"""


def retention_curve(cells: DataFrame, periods: int = 25) -> DataFrame:
    curve = (cells.where(F.col("period") < periods).groupBy("period")
             .agg(F.avg("retention").alias("mean_retention"), F.stddev_samp("retention").alias("std_retention"),
                  F.count(F.lit(1)).alias("n_cohorts")))
    order = Window.orderBy("period")  # at most ``periods`` rows
    curve = (curve.withColumn("lower", F.greatest(F.lit(0.0), F.col("mean_retention") - F.col("std_retention")))
             .withColumn("upper", F.col("mean_retention") + F.col("std_retention"))
             .withColumn("step", F.col("mean_retention") - F.lag("mean_retention").over(order)))
    cliff = Window.orderBy(F.desc_nulls_last(F.abs("step")), "period")
    return (curve.withColumn("is_cliff", (F.row_number().over(cliff) == 1) & F.col("step").isNotNull())
            .select("period", "mean_retention", "std_retention", "n_cohorts", "lower", "upper", "step", "is_cliff"))


RETENTION_CURVE_SQL = "WITH " + CURRENT_ORDERS + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM co WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
c AS (SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.month) AS INT) AS period, count(*) AS n_active
      FROM a JOIN f USING (customer_id) GROUP BY 1, 2),
r AS (SELECT period, n_active / max(CASE WHEN period = 0 THEN n_active END) OVER (PARTITION BY cohort_month) AS retention FROM c),
cv AS (SELECT period, avg(retention) AS mean_retention, stddev_samp(retention) AS std_retention, count(*) AS n_cohorts
       FROM r WHERE period < 25 GROUP BY 1),
st AS (SELECT *, greatest(0.0, mean_retention - std_retention) AS lower, mean_retention + std_retention AS upper,
              mean_retention - lag(mean_retention) OVER (ORDER BY period) AS step FROM cv)
SELECT *, coalesce(row_number() OVER (ORDER BY abs(step) DESC NULLS LAST, period) = 1 AND step IS NOT NULL, false) AS is_cliff FROM st"""


def cohort_quality(cells: DataFrame, last: int = 36, periods: int = 25, k: int = 5) -> DataFrame:
    """Next-month and month-12 retention of the last ``last`` cohorts.

    Per cohort: M+1, M+12 and their decay; the mean M+1 of its cohort year;
    whether the latest cohort year beats the first (repeated); the mean
    decay (repeated); five best and worst by M+1; and the periods (< 25) in
    which the cohort has the highest retention among these cohorts.
    """
    cohorts = cells.select("cohort_month", "cohort_size").distinct()
    recent = cohorts.withColumn("rk", F.row_number().over(Window.orderBy(F.desc("cohort_month")))).where(
        F.col("rk") <= last).select("cohort_month", "cohort_size")
    rc = cells.join(recent.select("cohort_month"), "cohort_month", "left_semi")
    wide = (rc.groupBy("cohort_month")
            .agg(F.max(F.when(F.col("period") == 1, F.col("retention"))).alias("m1"),
                 F.max(F.when(F.col("period") == 12, F.col("retention"))).alias("m12")))
    best = (rc.where(F.col("period") < periods)
            .withColumn("r", F.row_number().over(Window.partitionBy("period").orderBy(F.desc("retention"), "cohort_month")))
            .where(F.col("r") == 1).groupBy("cohort_month")
            .agg(F.array_sort(F.collect_list("period")).alias("best_in_periods")))
    out = (recent.join(wide, "cohort_month", "left").join(best, "cohort_month", "left")
           .withColumn("cohort_year", F.year("cohort_month").cast("int"))
           .withColumn("decay", F.col("m1") - F.col("m12"))
           .withColumn("year_mean_m1", F.avg("m1").over(Window.partitionBy("cohort_year")))
           .withColumn("best_in_periods", F.coalesce("best_in_periods", F.array().cast("array<int>"))))
    all_rows = Window.partitionBy()
    yr = Window.orderBy("cohort_year")
    first_year_mean = F.first("year_mean_m1").over(yr.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last_year_mean = F.last("year_mean_m1").over(yr.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rank_best = F.row_number().over(Window.orderBy(F.desc_nulls_last("m1"), "cohort_month"))
    rank_worst = F.row_number().over(Window.orderBy(F.asc_nulls_last("m1"), "cohort_month"))
    return (out.withColumn("improving", last_year_mean > first_year_mean)
            .withColumn("mean_decay", F.avg("decay").over(all_rows))
            .withColumn("is_top5", F.col("m1").isNotNull() & (rank_best <= k))
            .withColumn("is_bottom5", F.col("m1").isNotNull() & (rank_worst <= k))
            .select("cohort_month", "cohort_year", "cohort_size", "m1", "m12", "decay", "year_mean_m1",
                    "improving", "mean_decay", "is_top5", "is_bottom5", "best_in_periods"))


def revenue_at_risk(cells: DataFrame, curve: DataFrame, order_values: DataFrame, last: int = 36) -> DataFrame:
    cliff = curve.where("is_cliff").select(F.col("period").alias("cliff_period"),
                                           F.abs("step").alias("cliff_step"),
                                           F.col("mean_retention").alias("cliff_retention"))
    size = cells.select("cohort_month", "cohort_size").distinct().agg(
        F.avg("cohort_size").alias("mean_cohort_size"))
    aov = order_values.agg(F.avg(F.col("order_value").cast("double")).alias("mean_order_value"))
    cohorts = cells.select("cohort_month").distinct()
    recent = cohorts.withColumn("rk", F.row_number().over(Window.orderBy(F.desc("cohort_month")))).where(
        F.col("rk") <= last)
    with_cliff = (recent.join(cells.select("cohort_month", "period"), "cohort_month")
                  .join(F.broadcast(cliff), F.col("period") == F.col("cliff_period"))
                  .agg(F.count(F.lit(1)).alias("n_recent")))
    one = cliff.crossJoin(size).crossJoin(aov).crossJoin(with_cliff)
    churners = F.col("mean_cohort_size") * F.col("cliff_retention") * F.col("cliff_step")
    return one.select("cliff_period", "cliff_step", "mean_cohort_size", churners.alias("churners"),
                      "mean_order_value", (churners * F.col("mean_order_value")).alias("monthly_at_risk"),
                      "n_recent",
                      (churners * F.col("mean_order_value") * 12 * F.col("n_recent")).alias("annual_at_risk"))


def customer_payment_values(shoppers: DataFrame, orders: DataFrame, payments: DataFrame,
                            purchases: DataFrame) -> DataFrame:
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    per_customer = (orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
                    .join(per_order, "order_id").groupBy("customer_id").agg(F.sum("paid").alias("ltv")))
    counts = order_counts(shoppers, purchases)
    return (counts.join(per_customer, "customer_id", "left")
            .withColumn("ltv", F.coalesce(F.col("ltv"), F.lit(0)).cast(MONEY_SUM)))


def channel_ltv(shoppers: DataFrame, orders: DataFrame, payments: DataFrame, purchases: DataFrame,
                by: str = "acquisition_channel") -> DataFrame:
    c = cut_lineage(customer_payment_values(shoppers, orders, payments, purchases)).withColumn(by, unknown(by))
    v = F.col("ltv").cast("double")
    per = (c.groupBy(by)
           .agg(F.count(F.lit(1)).alias("n_customers"), F.avg(v).alias("mean_ltv"),
                F.sum("ltv").cast(MONEY_SUM).alias("total_ltv"),
                F.avg((F.col("n_orders") > 1).cast("double")).alias("repeat_rate"))
           .join(exact_quantile(c, [by], "ltv", 0.5, "median_ltv"), by, "left"))
    buyers = c.where(F.col("ltv") > 0).agg(F.avg(v).alias("buyer_mean_ltv"))
    allw = Window.partitionBy()
    hi_ltv = F.col("mean_ltv") >= F.percentile("mean_ltv", 0.5).over(allw)
    hi_rep = F.col("repeat_rate") >= F.percentile("repeat_rate", 0.5).over(allw)
    quadrant = F.concat(F.when(hi_ltv, "high").otherwise("low"), F.lit("_"), F.when(hi_rep, "high").otherwise("low"))
    return (per.withColumn("quadrant", quadrant).crossJoin(F.broadcast(buyers))
            .select(by, "n_customers", "mean_ltv", "median_ltv", "total_ltv", "repeat_rate", "quadrant",
                    "buyer_mean_ltv"))


CHANNEL_LTV_SQL = "WITH " + CURRENT_ORDERS + """,
pay AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
pc AS (SELECT co.customer_id, sum(paid) AS ltv FROM co JOIN pay USING (order_id) WHERE co.customer_id IS NOT NULL GROUP BY 1),
cnt AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT customer_id, order_id FROM purchases
        WHERE customer_id IS NOT NULL) GROUP BY 1),
c AS (SELECT coalesce(s.acquisition_channel, 'Unknown') AS ch, coalesce(pc.ltv, 0) AS ltv, coalesce(cnt.n, 0) AS n
      FROM shoppers s LEFT JOIN pc USING (customer_id) LEFT JOIN cnt USING (customer_id)),
p AS (SELECT ch AS acquisition_channel, count(*) AS n_customers, avg(CAST(ltv AS DOUBLE)) AS mean_ltv,
             quantile_cont(CAST(ltv AS DOUBLE), 0.5) AS median_ltv, CAST(sum(ltv) AS DECIMAL(38,2)) AS total_ltv,
             avg(CAST(n > 1 AS DOUBLE)) AS repeat_rate FROM c GROUP BY 1),
m AS (SELECT quantile_cont(mean_ltv, 0.5) AS ml, quantile_cont(repeat_rate, 0.5) AS mr FROM p),
b AS (SELECT avg(CAST(ltv AS DOUBLE)) AS buyer_mean_ltv FROM c WHERE ltv > 0)
SELECT p.*, (CASE WHEN mean_ltv >= ml THEN 'high' ELSE 'low' END) || '_' ||
            (CASE WHEN repeat_rate >= mr THEN 'high' ELSE 'low' END) AS quadrant, buyer_mean_ltv
FROM p, m, b"""


def channel_reallocation(channels: DataFrame, share: float = 0.15, by: str = "acquisition_channel") -> DataFrame:
    ends = _top_bottom(channels, by, "mean_ltv")
    best = channels.select(F.col(by).alias("best_channel"), F.col("mean_ltv").alias("best_mean_ltv"))
    worst = channels.select(F.col(by).alias("worst_channel"), F.col("mean_ltv").alias("worst_mean_ltv"),
                            F.col("n_customers").alias("worst_n"))
    return (ends.join(best, F.col("top") == F.col("best_channel"))
            .join(worst, F.col("bottom") == F.col("worst_channel"))
            .select("best_channel", "worst_channel", "best_mean_ltv", "worst_mean_ltv",
                    (F.col("worst_n") * F.lit(share) * (F.col("best_mean_ltv") - F.col("worst_mean_ltv"))).alias("gain")))
