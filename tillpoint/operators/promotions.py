"""Promotion analytics: campaign calendar features, uplift estimates and discount bands.

Campaign intervals are turned into (campaign, day) rows with
``explode(sequence(start, end))`` and then equi-joined on the date, so no
join ever plans a range condition as a nested loop. The campaign calendar
is a dimension (tens of rows), and the per-day result is bounded by the
calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, line_revenue, ratio, right_closed_bands, weekday0
from ..functions.distributions import t_quantile, t_two_sided_p
from ..functions.stats import t_crit
from .sql_common import CURRENT_ORDERS, DAILY, LINES

DISCOUNT_EDGES = (0, 10, 20, 30, 50, 100)
DISCOUNT_LABELS = ("(0,10]", "(10,20]", "(20,30]", "(30,50]", "(50,100]")


def date_range(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Every date from the earliest to the latest value of ``col``."""
    return df.agg(F.min(col).alias("d0"), F.max(col).alias("d1")).select(
        F.explode(F.sequence("d0", "d1")).alias("date"))


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """One row per campaign and active day; a reversed interval is active on no day."""
    return (campaigns.where(F.col("start_date") <= F.col("end_date"))
            .select("*", F.explode(F.sequence("start_date", "end_date")).alias("date")))


def daily_promo_features(campaigns: DataFrame, dates: DataFrame) -> DataFrame:
    active = (campaign_days(campaigns).join(dates.select("date"), "date", "left_semi")
              .groupBy("date").agg(
                  F.count("discount_value").cast("int").alias("n_active_promos"),
                  F.max((F.col("stackable_flag") == 1).cast("int")).alias("has_stackable_promo"),
                  F.avg(F.col("discount_value").cast("double")).alias("promo_discount_avg")))
    return (dates.select("date").join(active, "date", "left")
            .select("date", F.coalesce("n_active_promos", F.lit(0)).cast("int").alias("n_active_promos"),
                    F.coalesce("has_stackable_promo", F.lit(0)).cast("int").alias("has_stackable_promo"),
                    F.coalesce("promo_discount_avg", F.lit(0.0)).alias("promo_discount_avg")))


PROMO_DAYS_SQL = """
dates AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date FROM purchases),
act AS (SELECT d.date, count(c.discount_value) AS n, max(CAST(c.stackable_flag = 1 AS INT)) AS s,
               avg(CAST(c.discount_value AS DOUBLE)) AS a
        FROM dates d JOIN campaigns c ON d.date BETWEEN c.start_date AND c.end_date GROUP BY 1),
promo AS (SELECT d.date, CAST(coalesce(n, 0) AS INT) AS n_active_promos, CAST(coalesce(s, 0) AS INT) AS has_stackable_promo,
                 coalesce(a, 0.0) AS promo_discount_avg FROM dates d LEFT JOIN act USING (date))"""

DAILY_PROMO_FEATURES_SQL = "WITH " + PROMO_DAYS_SQL + " SELECT * FROM promo"


def promo_profile(campaigns: DataFrame, bins: int = 20) -> DataFrame:
    by_type = campaigns.groupBy(F.col("promo_type").alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("type").alias("kind"), "label", F.lit(-1).alias("bin"), F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"), "n")
    by_cat = (campaigns.where(F.col("applicable_category").isNotNull())
              .groupBy(F.col("applicable_category").alias("label")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("category").alias("kind"), "label", F.lit(-1).alias("bin"),
                      F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "n"))
    v = campaigns.where(F.col("discount_value").isNotNull()).select(
        "promo_type", F.col("discount_value").cast("double").alias("v"))
    rng = v.groupBy("promo_type").agg(F.min("v").alias("v0"), F.max("v").alias("v1"))
    width = (F.col("v1") - F.col("v0")) / F.lit(float(bins))
    counted = (v.join(rng, "promo_type")
               .withColumn("bin", F.when(F.col("v1") == F.col("v0"), F.lit(0)).otherwise(
                   F.least(F.floor((F.col("v") - F.col("v0")) / width), F.lit(bins - 1))).cast("int"))
               .groupBy("promo_type", "bin").agg(F.count(F.lit(1)).alias("n")))
    spine = rng.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    hist = (spine.join(counted, ["promo_type", "bin"], "left")
            .select(F.lit("discount_hist").alias("kind"), F.col("promo_type").alias("label"), "bin",
                    (F.col("v0") + F.col("bin") * width).alias("lo"), (F.col("v0") + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    return by_type.unionByName(by_cat).unionByName(hist).withColumn("bin", F.col("bin").cast("int"))


PROMO_PROFILE_SQL = """
WITH v AS (SELECT promo_type, CAST(discount_value AS DOUBLE) AS v FROM campaigns WHERE discount_value IS NOT NULL),
r AS (SELECT promo_type, min(v) AS v0, max(v) AS v1 FROM v GROUP BY 1),
b AS (SELECT v.promo_type, CAST(CASE WHEN v1 = v0 THEN 0 ELSE least(floor((v - v0) / ((v1 - v0) / 20.0)), 19) END AS INT) AS bin,
             count(*) AS n FROM v JOIN r USING (promo_type) GROUP BY 1, 2),
s AS (SELECT r.*, CAST(unnest(range(20)) AS INT) AS bin FROM r)
SELECT 'type' AS kind, promo_type AS label, -1 AS bin, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, count(*) AS n FROM campaigns GROUP BY 2
UNION ALL SELECT 'category', applicable_category, -1, NULL, NULL, count(*) FROM campaigns WHERE applicable_category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'discount_hist', s.promo_type, s.bin, v0 + s.bin * ((v1 - v0) / 20.0), v0 + (s.bin + 1) * ((v1 - v0) / 20.0),
                 CAST(coalesce(b.n, 0) AS BIGINT) FROM s LEFT JOIN b USING (promo_type, bin)"""


def promo_line_summary(lines: DataFrame) -> DataFrame:
    g = lines.groupBy(F.col("promo_id").isNotNull().alias("has_promo")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("quantity").alias("mean_quantity"),
        F.avg(line_revenue().cast("double")).alias("mean_revenue"),
        F.sum(line_revenue()).cast(MONEY_SUM).alias("gross_revenue"),
        F.sum("discount_amount").cast(MONEY_SUM).alias("total_discount"))
    return (g.withColumn("usage_rate", ratio("n_lines", F.sum("n_lines").over(Window.partitionBy())))
            .withColumn("discount_rate", ratio("total_discount", "gross_revenue")))


PROMO_LINE_SUMMARY_SQL = "WITH " + LINES + """
SELECT promo_id IS NOT NULL AS has_promo, count(*) AS n_lines, avg(quantity) AS mean_quantity,
       avg(CAST(quantity * unit_price AS DOUBLE)) AS mean_revenue, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount, count(*) / sum(count(*)) OVER () AS usage_rate,
       CAST(sum(discount_amount) AS DOUBLE) / nullif(CAST(sum(quantity * unit_price) AS DOUBLE), 0) AS discount_rate
FROM ln GROUP BY 1"""


def top_promo_spend(lines: DataFrame, campaigns: DataFrame, k: int = 10) -> DataFrame:
    spend = (lines.where(F.col("promo_id").isNotNull()).groupBy("promo_id")
             .agg(F.sum("discount_amount").cast(MONEY_SUM).alias("total_discount"), F.count(F.lit(1)).alias("n_lines")))
    names = campaigns.select("promo_id", "promo_name", "promo_type").dropDuplicates(["promo_id"])
    ranked = spend.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total_discount"), "promo_id")))
    return (ranked.where(F.col("rank") <= k).join(names, "promo_id", "left")
            .select(F.col("rank").cast("int"), "promo_id", "promo_name", "promo_type", "total_discount", "n_lines"))


TOP_PROMO_SPEND_SQL = "WITH " + LINES + """,
s AS (SELECT promo_id, CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount, count(*) AS n_lines FROM ln
      WHERE promo_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_discount DESC, promo_id) AS INT) AS rank FROM s)
SELECT rank, promo_id, c.promo_name, c.promo_type, total_discount, n_lines FROM r LEFT JOIN campaigns c USING (promo_id)
WHERE rank <= 10"""


def promo_daily(daily: DataFrame, promo_days: DataFrame) -> DataFrame:
    """Daily series with the day's campaign features and a promotion-day flag."""
    return (daily.join(promo_days, "date", "left")
            .withColumn("n_active_promos", F.coalesce("n_active_promos", F.lit(0)))
            .withColumn("is_promo", F.col("n_active_promos") > 0)
            .withColumn("y", F.col("revenue").cast("double")))


def naive_uplift(pd_daily: DataFrame) -> DataFrame:
    arm = F.when(F.col("is_promo"), "promo").otherwise("other")
    d = pd_daily.select("store_id", arm.alias("arm"), "y")
    q = F.percentile("y", [0.25, 0.5, 0.75])
    st = d.groupBy("store_id", "arm").agg(F.count(F.lit(1)).alias("n_days"), F.avg("y").alias("mean"), q.alias("q"))
    st = st.select("store_id", "arm", "n_days", "mean", F.col("q")[1].alias("median"), F.col("q")[0].alias("q1"),
                   F.col("q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("y") >= lo) & (F.col("y") <= hi)
    box = (d.join(st.select("store_id", "arm", "q1", "q3"), ["store_id", "arm"])
           .groupBy("store_id", "arm").agg(F.min(F.when(inside, F.col("y"))).alias("whisker_low"),
                                           F.max(F.when(inside, F.col("y"))).alias("whisker_high"),
                                           F.count_if(~inside).cast("bigint").alias("n_outliers")))
    store = Window.partitionBy("store_id")
    promo_mean = F.max(F.when(F.col("arm") == "promo", F.col("mean"))).over(store)
    other_mean = F.max(F.when(F.col("arm") == "other", F.col("mean"))).over(store)
    return (st.join(box, ["store_id", "arm"])
            .withColumn("uplift", F.try_divide(promo_mean, other_mean) - 1)
            .select("store_id", "arm", "n_days", "mean", "median", "q1", "q3", "whisker_low", "whisker_high",
                    "n_outliers", "uplift"))


NAIVE_UPLIFT_SQL = "WITH " + DAILY + "," + PROMO_DAYS_SQL + """,
d AS (SELECT store_id, CASE WHEN coalesce(p.n_active_promos, 0) > 0 THEN 'promo' ELSE 'other' END AS arm,
             CAST(revenue AS DOUBLE) AS y FROM daily LEFT JOIN promo p USING (date)),
s AS (SELECT store_id, arm, count(*) AS n_days, avg(y) AS mean, quantile_cont(y, 0.5) AS median,
             quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM d GROUP BY 1, 2),
b AS (SELECT d.store_id, d.arm, min(CASE WHEN y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN y END) AS whisker_low,
             max(CASE WHEN y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN y END) AS whisker_high,
             CAST(count_if(NOT (y BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS BIGINT) AS n_outliers
      FROM d JOIN s USING (store_id, arm) GROUP BY 1, 2)
SELECT s.*, whisker_low, whisker_high, n_outliers,
       max(CASE WHEN arm = 'promo' THEN mean END) OVER (PARTITION BY store_id)
       / nullif(max(CASE WHEN arm = 'other' THEN mean END) OVER (PARTITION BY store_id), 0) - 1 AS uplift
FROM s JOIN b USING (store_id, arm)"""

FE_SCHEMA = ("store_id long, n_days long, coef double, se double, ci_low double, ci_high double, p_value double, "
             "r2 double, uplift double")


def _ols_promo(pdf: pd.DataFrame) -> pd.DataFrame:
    """OLS of revenue on promo, month and weekday dummies and year, for one store."""
    pdf = pdf.dropna(subset=["y"])
    n = len(pdf)
    y = pdf["y"].to_numpy(float)
    cols = [np.ones(n), pdf["promo"].to_numpy(float)]
    for m in range(2, 13):
        cols.append((pdf["month"].to_numpy() == m).astype(float))
    for w in range(1, 7):
        cols.append((pdf["weekday"].to_numpy() == w).astype(float))
    cols.append(pdf["year"].to_numpy(float))
    X = np.column_stack(cols)
    keep = [0, 1] + [j for j in range(2, X.shape[1] - 1) if X[:, j].any()] + [X.shape[1] - 1]
    if np.ptp(X[:, -1]) == 0:
        keep = keep[:-1]  # a single year is absorbed by the intercept
    X = X[:, keep]
    p = X.shape[1]
    store = int(pdf["store_id"].iloc[0])
    nan = float("nan")
    if n <= p or not X[:, 1].any() or X[:, 1].all():
        return pd.DataFrame([[store, n, nan, nan, nan, nan, nan, nan, nan]], columns=FE_SCHEMA_COLS)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sse = float(resid @ resid)
    sst = float(((y - y.mean()) ** 2).sum())
    dof = n - p
    sigma2 = sse / dof
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    se = float(np.sqrt(cov[1, 1]))
    coef = float(beta[1])
    tc = t_quantile(0.975, dof)
    pval = t_two_sided_p(coef / se, dof) if se > 0 else nan
    other = y[pdf["promo"].to_numpy() == 0]
    uplift = coef / other.mean() if len(other) and other.mean() != 0 else nan
    r2 = 1 - sse / sst if sst > 0 else nan
    return pd.DataFrame([[store, n, coef, se, coef - tc * se, coef + tc * se, pval, r2, uplift]],
                        columns=FE_SCHEMA_COLS)


FE_SCHEMA_COLS = [c.split()[0] for c in FE_SCHEMA.split(", ")]


def fixed_effects_uplift(pd_daily: DataFrame) -> DataFrame:
    """Per-store least squares; a store's series is one row per day, so bounded by the calendar."""
    x = pd_daily.select("store_id", "y", F.col("is_promo").cast("int").alias("promo"),
                        F.month("date").alias("month"), weekday0("date").alias("weekday"),
                        F.year("date").alias("year"))
    return x.groupBy("store_id").applyInPandas(_ols_promo, FE_SCHEMA)


def _campaign_effects(days: pd.DataFrame) -> pd.DataFrame:
    """Least squares of daily revenue on one term per campaign, month and weekday dummies and the year."""
    promos = sorted({p for active in days["promos"] for p in active})
    at = {p: i for i, p in enumerate(promos)}
    on = np.zeros((len(days), len(promos)))
    for row, active in enumerate(days["promos"]):
        on[row, [at[p] for p in active]] = 1
    date = pd.to_datetime(days["date"])
    dummies = [date.dt.month == m for m in range(2, 13)] + [date.dt.weekday == w for w in range(1, 7)]
    x = np.column_stack([on, np.ones(len(days)), *dummies, date.dt.year - date.dt.year.mean()]).astype(float)
    effect = np.linalg.lstsq(x, days["revenue"].to_numpy(float), rcond=None)[0]
    # An effect is determined only if no change of the coefficients that leaves the fit alone touches it.
    _, size, directions = np.linalg.svd(np.linalg.qr(x, "r"))
    rank = int((size > size.max() * 1e-10).sum())
    free = np.square(directions[rank:]).sum(axis=0) > 1e-12
    return pd.DataFrame({"promo_id": promos, "n_days": on.sum(axis=0).astype(np.int64),
                         "daily_effect": [None if f else e for e, f in zip(effect[: len(promos)], free)]})


def campaign_roi(campaigns: DataFrame, daily: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue that each campaign added, apart from season and other campaigns, against its discounts.

    The fit sees one row per calendar day, summed over stores, so it stays small at any volume.
    """
    active = campaign_days(campaigns).groupBy("date").agg(F.collect_set("promo_id").alias("promos"))
    days = (daily.groupBy("date").agg(F.sum("revenue").cast("double").alias("revenue")).join(active, "date", "left")
            .withColumn("promos", F.coalesce("promos", F.array().cast("array<string>"))))
    effects = days.groupBy().applyInPandas(_campaign_effects, "promo_id string, n_days long, daily_effect double")
    spent = (lines.where(F.col("promo_id").isNotNull()).groupBy("promo_id")
             .agg(F.sum("discount_amount").alias("total_discount")))
    gain = F.col("extra_revenue") - F.col("total_discount").cast("double")
    return (campaigns.select("promo_id").join(effects, "promo_id", "left").join(spent, "promo_id", "left")
            .select("promo_id", F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"), "daily_effect",
                    (F.col("daily_effect") * F.col("n_days")).alias("extra_revenue"),
                    F.coalesce("total_discount", F.lit(0)).cast(MONEY_SUM).alias("total_discount"))
            .withColumn("roi", F.try_divide(gain, F.col("total_discount").cast("double"))))


def matched_uplift(pd_daily: DataFrame, naive: DataFrame, fixed: DataFrame) -> DataFrame:
    cells = (pd_daily.groupBy("store_id", F.month("date").alias("m"), weekday0("date").alias("w"))
             .agg(F.avg(F.when(F.col("is_promo"), F.col("y"))).alias("pm"),
                  F.avg(F.when(~F.col("is_promo"), F.col("y"))).alias("om"))
             .where(F.col("pm").isNotNull() & F.col("om").isNotNull() & (F.col("om") != 0))
             .withColumn("u", F.col("pm") / F.col("om") - 1))
    s = cells.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_cells"), F.avg("u").alias("mean_uplift"),
                                      F.stddev_samp("u").alias("sd"))
    half = t_crit((F.col("n_cells") - 1).cast("double")) * F.col("sd") / F.sqrt("n_cells")
    s = (s.withColumn("half", F.when(F.col("n_cells") >= 2, half))
         .withColumn("ci_low", F.col("mean_uplift") - F.col("half"))
         .withColumn("ci_high", F.col("mean_uplift") + F.col("half")))
    nv = naive.select("store_id", F.col("uplift").alias("naive")).distinct()
    fe = fixed.select("store_id", F.col("uplift").alias("fe"))
    return (s.join(nv, "store_id", "left").join(fe, "store_id", "left")
            .withColumn("bias", F.col("naive") - (F.col("fe") + F.col("mean_uplift")) / 2)
            .select("store_id", "n_cells", "mean_uplift", "ci_low", "ci_high", "bias"))


def promo_exposure(promo_days: DataFrame) -> DataFrame:
    d = promo_days.select((F.col("n_active_promos") > 0).cast("double").alias("on"),
                          F.explode(F.array(F.struct(F.lit("month").alias("dimension"), F.month("date").alias("value")),
                                            F.struct(F.lit("weekday").alias("dimension"), weekday0("date").alias("value"))
                                            )).alias("g"))
    out = d.groupBy(F.col("g.dimension").alias("dimension"), F.col("g.value").cast("int").alias("value")).agg(
        F.count(F.lit(1)).alias("n_days"), (F.avg("on") * 100).alias("pct_days"))
    w = Window.partitionBy("dimension").orderBy(F.desc("pct_days"), "value")
    return out.withColumn("is_peak", F.row_number().over(w) == 1)


PROMO_EXPOSURE_SQL = "WITH " + PROMO_DAYS_SQL + """,
d AS (SELECT 'month' AS dimension, CAST(month(date) AS INT) AS value, CAST(n_active_promos > 0 AS DOUBLE) AS on_ FROM promo
      UNION ALL SELECT 'weekday', CAST(isodow(date) - 1 AS INT), CAST(n_active_promos > 0 AS DOUBLE) FROM promo),
g AS (SELECT dimension, value, count(*) AS n_days, avg(on_) * 100 AS pct_days FROM d GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY pct_days DESC, value) = 1 AS is_peak FROM g"""


def promo_intensity(pd_daily: DataFrame) -> DataFrame:
    return (pd_daily.groupBy("store_id", F.trunc("date", "month").alias("month"))
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                 F.avg("n_active_promos").cast("double").alias("mean_active"),
                 F.count_if("is_promo").cast("bigint").alias("promo_days")))


PROMO_INTENSITY_SQL = "WITH " + DAILY + "," + PROMO_DAYS_SQL + """
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       avg(coalesce(n_active_promos, 0)) AS mean_active, CAST(count_if(coalesce(n_active_promos, 0) > 0) AS BIGINT) AS promo_days
FROM daily LEFT JOIN promo USING (date) GROUP BY 1, 2"""


def percentage_lines(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Lines of percentage campaigns with the campaign's discount band."""
    pct = campaigns.where(F.col("promo_type") == "percentage").select(
        "promo_id", F.col("discount_value").cast("double").alias("dv"))
    label, idx = right_closed_bands("dv", DISCOUNT_EDGES, DISCOUNT_LABELS)
    return (lines.join(pct, "promo_id").withColumn("band", label).withColumn("band_idx", idx)
            .where(F.col("band_idx").isNotNull()))


def discount_band_roi(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    b = percentage_lines(lines, campaigns)
    roi = line_revenue().cast("double") / (F.col("discount_amount").cast("double") + 1)
    out = b.groupBy("band", "band_idx").agg(F.count(F.lit(1)).alias("n_lines"), F.avg(roi).alias("mean_roi"))
    return (out.withColumn("is_best", F.row_number().over(Window.orderBy(F.desc("mean_roi"), "band_idx")) == 1)
            .select("band", F.col("band_idx").cast("int"), "n_lines", "mean_roi", "is_best"))


BANDS_SQL = LINES + """,
pl AS (SELECT l.*, CASE WHEN dv > 0 AND dv <= 10 THEN 0 WHEN dv > 10 AND dv <= 20 THEN 1 WHEN dv > 20 AND dv <= 30 THEN 2
                   WHEN dv > 30 AND dv <= 50 THEN 3 WHEN dv > 50 AND dv <= 100 THEN 4 END AS band_idx
       FROM ln l JOIN (SELECT promo_id, CAST(discount_value AS DOUBLE) AS dv FROM campaigns WHERE promo_type = 'percentage') c
       USING (promo_id)),
bl AS (SELECT *, ['(0,10]', '(10,20]', '(20,30]', '(30,50]', '(50,100]'][band_idx + 1] AS band FROM pl WHERE band_idx IS NOT NULL)"""

DISCOUNT_BAND_ROI_SQL = "WITH " + BANDS_SQL + """,
g AS (SELECT band, CAST(band_idx AS INT) AS band_idx, count(*) AS n_lines,
             avg(CAST(quantity * unit_price AS DOUBLE) / (CAST(discount_amount AS DOUBLE) + 1)) AS mean_roi FROM bl GROUP BY 1, 2)
SELECT *, row_number() OVER (ORDER BY mean_roi DESC, band_idx) = 1 AS is_best FROM g"""


def discount_band_net(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    b = percentage_lines(lines, campaigns)
    out = b.groupBy("band", "band_idx").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id").alias("n_orders"),
        F.avg(line_revenue().cast("double")).alias("mean_revenue"),
        F.sum(line_revenue()).cast(MONEY_SUM).alias("total_revenue"),
        F.avg(F.col("discount_amount").cast("double")).alias("mean_discount"),
        F.sum("discount_amount").cast(MONEY_SUM).alias("total_discount"))
    out = (out.withColumn("net_revenue", (F.col("total_revenue") - F.col("total_discount")).cast(MONEY_SUM))
           .withColumn("net_margin", ratio("net_revenue", "total_revenue")))
    return (out.withColumn("is_optimum", F.row_number().over(Window.orderBy(F.desc("net_revenue"), "band_idx")) == 1)
            .select("band", F.col("band_idx").cast("int"), "n_lines", "n_orders", "mean_revenue", "total_revenue",
                    "mean_discount", "total_discount", "net_revenue", "net_margin", "is_optimum"))


DISCOUNT_BAND_NET_SQL = "WITH " + BANDS_SQL + """,
g AS (SELECT band, CAST(band_idx AS INT) AS band_idx, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
             avg(CAST(quantity * unit_price AS DOUBLE)) AS mean_revenue, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue,
             avg(CAST(discount_amount AS DOUBLE)) AS mean_discount, CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount
      FROM bl GROUP BY 1, 2),
n AS (SELECT *, CAST(total_revenue - total_discount AS DECIMAL(38,2)) AS net_revenue,
             CAST(total_revenue - total_discount AS DOUBLE) / nullif(CAST(total_revenue AS DOUBLE), 0) AS net_margin FROM g)
SELECT *, row_number() OVER (ORDER BY net_revenue DESC, band_idx) = 1 AS is_optimum FROM n"""


def band_shift_scenario(bands: DataFrame) -> DataFrame:
    tot = bands.agg(F.sum("n_lines").alias("n_lines"), F.sum(F.col("total_revenue").cast("double")).alias("rev"),
                    F.sum(F.col("total_discount").cast("double")).alias("disc"))
    opt = bands.where("is_optimum").select(F.col("band").alias("optimum_band"), "mean_revenue", "mean_discount")
    j = opt.crossJoin(tot)
    up = F.col("n_lines") * F.col("mean_revenue") - F.col("rev")
    save = F.col("disc") - F.col("n_lines") * F.col("mean_discount")
    return j.select("optimum_band", F.col("n_lines").cast("bigint"), up.alias("revenue_uplift"),
                    save.alias("discount_saving"), (up + save).alias("total_gain"))


BAND_SHIFT_SCENARIO_SQL = DISCOUNT_BAND_NET_SQL.replace(
    "SELECT *, row_number() OVER (ORDER BY net_revenue DESC, band_idx) = 1 AS is_optimum FROM n",
    """, o AS (SELECT *, row_number() OVER (ORDER BY net_revenue DESC, band_idx) = 1 AS is_optimum FROM n),
t AS (SELECT sum(n_lines) AS nl, sum(CAST(total_revenue AS DOUBLE)) AS rev, sum(CAST(total_discount AS DOUBLE)) AS disc FROM o)
SELECT band AS optimum_band, CAST(nl AS BIGINT) AS n_lines, nl * mean_revenue - rev AS revenue_uplift,
       disc - nl * mean_discount AS discount_saving, (nl * mean_revenue - rev) + (disc - nl * mean_discount) AS total_gain
FROM o, t WHERE is_optimum""")
