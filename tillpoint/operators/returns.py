"""Returns analytics: rates, reasons, refund hotspots and intervention value.

Reasons are compared trimmed and lower-cased. Refund and line counts are
aggregated per product before the catalog join (a dimension), so a product
on a tenth of all lines costs one row in the join, not a tenth of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_SUM, first_of_month, norm, ratio
from .sql_common import CURRENT_ORDERS, LINES

STANDARD_SIZES = ("S", "M", "L", "XL")

# Intervention cost per return reason, in the local currency; other reasons use DEFAULT_COST.
INTERVENTION_COSTS = {"wrong_size": 500e6, "defective": 300e6, "not_as_described": 400e6,
                      "changed_mind": 200e6, "damaged": 300e6, "wrong_item": 250e6}
DEFAULT_COST = 350e6


def _reasons(refunds: DataFrame) -> DataFrame:
    return refunds.withColumn("return_reason", norm("return_reason"))


def _per_product(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("product_id").agg(F.count(F.lit(1)).alias(name))


def return_rate(refunds: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog.select("product_id", "category", "size")
    r = _per_product(refunds, "r").join(cat, "product_id")
    ln = _per_product(lines, "l").join(cat, "product_id")

    def by(df, col, name):
        return df.groupBy(F.col(col).alias("value")).agg(F.sum(name).alias(name))

    parts = []
    for dim in ("category", "size"):
        j = by(r, dim, "r").join(by(ln, dim, "l"), "value", "full").where(F.col("value").isNotNull())
        if dim == "size":
            j = j.where(F.col("value").isin(*STANDARD_SIZES))
        parts.append(j.select(F.lit(dim).alias("dimension"), "value",
                              F.coalesce("r", F.lit(0)).cast("bigint").alias("n_returns"),
                              F.coalesce("l", F.lit(0)).cast("bigint").alias("n_lines")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("return_rate", ratio("n_returns", "n_lines"))


RETURN_RATE_SQL = "WITH " + LINES + """,
r AS (SELECT c.category, c.size FROM refunds JOIN catalog c USING (product_id)),
l AS (SELECT c.category, c.size FROM ln JOIN catalog c USING (product_id)),
cat AS (SELECT 'category' AS dimension, coalesce(a.v, b.v) AS value, coalesce(a.n, 0) AS n_returns, coalesce(b.n, 0) AS n_lines
        FROM (SELECT category AS v, count(*) AS n FROM r GROUP BY 1) a FULL JOIN (SELECT category AS v, count(*) AS n FROM l GROUP BY 1) b USING (v)),
sz AS (SELECT 'size' AS dimension, coalesce(a.v, b.v) AS value, coalesce(a.n, 0) AS n_returns, coalesce(b.n, 0) AS n_lines
        FROM (SELECT size AS v, count(*) AS n FROM r GROUP BY 1) a FULL JOIN (SELECT size AS v, count(*) AS n FROM l GROUP BY 1) b USING (v)
        WHERE coalesce(a.v, b.v) IN ('S', 'M', 'L', 'XL'))
SELECT dimension, value, CAST(n_returns AS BIGINT) AS n_returns, CAST(n_lines AS BIGINT) AS n_lines,
       n_returns / nullif(n_lines, 0) AS return_rate
FROM (SELECT * FROM cat WHERE value IS NOT NULL UNION ALL SELECT * FROM sz)"""


def return_counts(refunds: DataFrame, catalog: DataFrame, category: str | None = None) -> DataFrame:
    j = _reasons(refunds).join(catalog.select("product_id", "category"), "product_id")
    if category is not None:
        j = j.where(F.col("category") == F.lit(category))
    reason = (j.where(F.col("return_reason").isNotNull()).groupBy(F.col("return_reason").alias("value"))
              .agg(F.count(F.lit(1)).alias("n_returns")).withColumn("dimension", F.lit("reason")))
    cat = (j.groupBy(F.col("category").alias("value")).agg(F.count(F.lit(1)).alias("n_returns"))
           .withColumn("dimension", F.lit("category")))
    out = reason.unionByName(cat)
    return (out.withColumn("share", ratio("n_returns", F.sum("n_returns").over(Window.partitionBy("dimension"))))
            .select("dimension", "value", "n_returns", "share"))


RETURN_COUNTS_SQL = """
WITH j AS (SELECT lower(trim(r.return_reason)) AS reason, c.category FROM refunds r JOIN catalog c USING (product_id)),
u AS (SELECT 'reason' AS dimension, reason AS value, count(*) AS n_returns FROM j WHERE reason IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'category', category, count(*) FROM j GROUP BY 2)
SELECT *, n_returns / sum(n_returns) OVER (PARTITION BY dimension) AS share FROM u"""


def refund_by_reason(refunds: DataFrame, cut: float = 0.2, cost: float = 500e6) -> DataFrame:
    r = _reasons(refunds)
    total = r.agg(F.sum(F.col("refund_amount").cast("double")).alias("all_refunds"))
    g = (r.where(F.col("return_reason").isNotNull()).groupBy("return_reason")
         .agg(F.count(F.lit(1)).alias("n_returns"), F.sum("refund_amount").cast(MONEY_SUM).alias("total_refund"),
              F.avg(F.col("refund_amount").cast("double")).alias("mean_refund")))
    saving = F.lit(cut) * F.col("total_refund").cast("double")
    return (g.crossJoin(F.broadcast(total))
            .select("return_reason", "n_returns", "total_refund", "mean_refund",
                    ratio("total_refund", "all_refunds").alias("share"), saving.alias("saving"),
                    F.try_divide(F.lit(12 * cost), saving).alias("payback_months")))


REFUND_BY_REASON_SQL = """
WITH r AS (SELECT lower(trim(return_reason)) AS return_reason, refund_amount FROM refunds),
t AS (SELECT sum(CAST(refund_amount AS DOUBLE)) AS tot FROM r)
SELECT return_reason, count(*) AS n_returns, CAST(sum(refund_amount) AS DECIMAL(38,2)) AS total_refund,
       avg(CAST(refund_amount AS DOUBLE)) AS mean_refund, CAST(sum(refund_amount) AS DOUBLE) / max(tot) AS share,
       0.2 * CAST(sum(refund_amount) AS DOUBLE) AS saving, 12 * 500e6 / nullif(0.2 * CAST(sum(refund_amount) AS DOUBLE), 0) AS payback_months
FROM r, t WHERE return_reason IS NOT NULL GROUP BY 1"""


def monthly_return_rate(refunds: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    r = refunds.groupBy(first_of_month("return_date").alias("month")).agg(F.count(F.lit(1)).alias("n_returns"))
    ln = (lines.select("order_id").join(orders.select("order_id", "order_date"), "order_id")
          .groupBy(first_of_month("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n_lines")))
    both = r.join(ln, "month", "full")
    spine = both.agg(F.min("month").alias("m0"), F.max("month").alias("m1")).select(
        F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (spine.join(both, "month", "left")
            .select("month", F.col("n_returns").cast("bigint"), F.col("n_lines").cast("bigint"),
                    ratio("n_returns", "n_lines").alias("return_rate")))


MONTHLY_RETURN_RATE_SQL = "WITH " + CURRENT_ORDERS + "," + LINES + """,
r AS (SELECT CAST(date_trunc('month', return_date) AS DATE) AS month, count(*) AS n_returns FROM refunds GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', co.order_date) AS DATE) AS month, count(*) AS n_lines FROM ln JOIN co USING (order_id) GROUP BY 1),
b AS (SELECT coalesce(r.month, l.month) AS month, n_returns, n_lines FROM r FULL JOIN l USING (month)),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT s.month, CAST(n_returns AS BIGINT) AS n_returns, CAST(n_lines AS BIGINT) AS n_lines,
       n_returns / nullif(n_lines, 0) AS return_rate FROM s LEFT JOIN b USING (month)"""


def return_reason_alerts(refunds: DataFrame, lines: DataFrame, orders: DataFrame, months: int = 3, percent: int = 5) -> DataFrame:
    """Months in which a reason's return rate over the last ``months`` rises by more than ``percent``.

    Returns and lines are counted per month before anything else, so windows
    run over one row per calendar month. Rises are compared as whole numbers:
    a rise of exactly ``percent`` is no alert.
    """
    n_lines = (lines.select("order_id").join(orders.select("order_id", "order_date"), "order_id")
               .groupBy(first_of_month("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n_lines")))
    found = (_reasons(refunds).where(F.col("return_reason").isNotNull())
             .groupBy("return_reason", first_of_month("return_date").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    span = n_lines.agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    grid = (found.select("return_reason").distinct().crossJoin(F.broadcast(span))
            .select("return_reason", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    by_month = Window.partitionBy("return_reason").orderBy("month")
    last = by_month.rowsBetween(1 - months, 0)
    rates = (grid.join(n_lines, "month", "left").join(found, ["return_reason", "month"], "left")
             .select("return_reason", "month", F.row_number().over(by_month).alias("nth"),
                     F.coalesce(F.sum("n").over(last), F.lit(0)).alias("n_returns"), F.sum("n_lines").over(last).alias("lines"))
             .withColumn("previous_returns", F.lag("n_returns").over(by_month))
             .withColumn("previous_lines", F.lag("lines").over(by_month)).where(F.col("nth") > months))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    risen = whole("n_returns") * whole("previous_lines") * 100 > whole("previous_returns") * whole("lines") * (100 + percent)
    return (rates.where(risen & (F.col("previous_returns") > 0))
            .select("return_reason", "month", "n_returns", ratio("n_returns", "lines").alias("rate"),
                    ratio("previous_returns", "previous_lines").alias("previous_rate"))
            .withColumn("rise", F.col("rate") / F.col("previous_rate") - 1))


RETURN_REASON_ALERTS_SQL = "WITH " + CURRENT_ORDERS + "," + LINES + """,
l AS (SELECT CAST(date_trunc('month', co.order_date) AS DATE) AS month, count(*) AS n_lines FROM ln JOIN co USING (order_id) GROUP BY 1),
r AS (SELECT lower(trim(return_reason)) AS return_reason, CAST(date_trunc('month', return_date) AS DATE) AS month
      FROM refunds WHERE return_reason IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
c AS (SELECT q.return_reason, m.month,
             (SELECT count(*) FROM r WHERE r.return_reason = q.return_reason AND r.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month) AS n_returns,
             (SELECT sum(n_lines) FROM l WHERE l.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month) AS n_lines
      FROM m, (SELECT DISTINCT return_reason FROM r) q WHERE m.month >= (SELECT min(month) FROM l) + INTERVAL 2 MONTH)
SELECT c.return_reason, c.month, c.n_returns, c.n_returns / c.n_lines AS rate, p.n_returns / p.n_lines AS previous_rate,
       (c.n_returns / c.n_lines) / (p.n_returns / p.n_lines) - 1 AS rise
FROM c JOIN c p ON p.return_reason = c.return_reason AND p.month = c.month - INTERVAL 1 MONTH
WHERE p.n_returns > 0 AND c.n_returns * p.n_lines * 100 > p.n_returns * c.n_lines * 105"""


def reason_size_rates(refunds: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog.where(F.col("size").isNotNull()).select("product_id", "size")
    r = (_reasons(refunds).where(F.col("return_reason").isNotNull())
         .groupBy("product_id", "return_reason").agg(F.count(F.lit(1)).alias("n"))
         .join(cat, "product_id").groupBy("return_reason", "size").agg(F.sum("n").cast("bigint").alias("n_returns")))
    ln = (_per_product(lines, "l").join(cat, "product_id").groupBy("size")
          .agg(F.sum("l").cast("bigint").alias("n_size_lines")))
    out = r.join(ln, "size", "left").withColumn("pct", ratio(F.col("n_returns") * 100, "n_size_lines"))
    w = Window.orderBy(F.desc_nulls_last("pct"), "return_reason", "size")
    return (out.withColumn("is_max", F.row_number().over(w) == 1)
            .select("return_reason", "size", "n_returns", "n_size_lines", "pct", "is_max"))


REASON_SIZE_RATES_SQL = "WITH " + LINES + """,
r AS (SELECT lower(trim(f.return_reason)) AS return_reason, c.size, count(*) AS n_returns FROM refunds f
      JOIN catalog c USING (product_id) WHERE c.size IS NOT NULL AND f.return_reason IS NOT NULL GROUP BY 1, 2),
l AS (SELECT c.size, count(*) AS n_size_lines FROM ln JOIN catalog c USING (product_id) WHERE c.size IS NOT NULL GROUP BY 1),
j AS (SELECT return_reason, size, CAST(n_returns AS BIGINT) AS n_returns, CAST(n_size_lines AS BIGINT) AS n_size_lines,
             100.0 * n_returns / nullif(n_size_lines, 0) AS pct FROM r LEFT JOIN l USING (size))
SELECT *, row_number() OVER (ORDER BY pct DESC NULLS LAST, return_reason, size) = 1 AS is_max FROM j"""


def _standard(refunds: DataFrame, catalog: DataFrame) -> DataFrame:
    return (_reasons(refunds).where(F.col("return_reason").isNotNull())
            .join(catalog.where(F.col("size").isin(*STANDARD_SIZES)).select("product_id", "category", "size"), "product_id"))


def reason_category_share(refunds: DataFrame, catalog: DataFrame) -> DataFrame:
    s = _standard(refunds, catalog)
    counts = s.groupBy("return_reason", "category").agg(F.count(F.lit(1)).alias("n"))
    # Observed reasons by observed categories: both are small label sets.
    grid = counts.select("return_reason").distinct().crossJoin(counts.select("category").distinct())
    out = (grid.join(counts, ["return_reason", "category"], "left")
           .withColumn("n_returns", F.coalesce("n", F.lit(0)).cast("bigint"))
           .withColumn("pct", ratio(F.col("n_returns") * 100, F.sum("n_returns").over(Window.partitionBy("return_reason"))))
           .withColumn("top_pct", F.max("pct").over(Window.partitionBy("return_reason"))))
    best = F.first("return_reason").over(Window.orderBy(F.desc("top_pct"), "return_reason")
                                          .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (out.withColumn("is_most_concentrated", F.col("return_reason") == best)
            .select("return_reason", "category", "n_returns", "pct", "top_pct", "is_most_concentrated"))


REASON_CATEGORY_SHARE_SQL = """
WITH s AS (SELECT lower(trim(f.return_reason)) AS return_reason, c.category FROM refunds f JOIN catalog c USING (product_id)
           WHERE c.size IN ('S', 'M', 'L', 'XL') AND f.return_reason IS NOT NULL),
n AS (SELECT return_reason, category, count(*) AS n FROM s GROUP BY 1, 2),
g AS (SELECT r.return_reason, c.category FROM (SELECT DISTINCT return_reason FROM n) r, (SELECT DISTINCT category FROM n) c),
j AS (SELECT g.*, CAST(coalesce(n.n, 0) AS BIGINT) AS n_returns FROM g LEFT JOIN n USING (return_reason, category)),
p AS (SELECT *, 100.0 * n_returns / sum(n_returns) OVER (PARTITION BY return_reason) AS pct FROM j),
t AS (SELECT *, max(pct) OVER (PARTITION BY return_reason) AS top_pct FROM p)
SELECT *, return_reason = first_value(return_reason) OVER (ORDER BY top_pct DESC, return_reason
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS is_most_concentrated FROM t"""


def refund_hotspots(refunds: DataFrame, catalog: DataFrame, k: int = 10, saving: float = 0.3) -> DataFrame:
    total = refunds.agg(F.sum(F.col("refund_amount").cast("double")).alias("all_refunds"))
    g = (_standard(refunds, catalog).groupBy("category", "size", "return_reason")
         .agg(F.count(F.lit(1)).alias("n_returns"), F.sum("refund_amount").cast(MONEY_SUM).alias("total_refund")))
    w = Window.orderBy(F.desc("total_refund"), "category", "size", "return_reason")
    top = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return (top.crossJoin(F.broadcast(total))
            .select("rank", "category", "size", "return_reason",
                    F.concat_ws(" / ", "category", "size", "return_reason").alias("label"), "n_returns", "total_refund",
                    ratio("total_refund", "all_refunds").alias("share"),
                    (F.lit(saving) * F.col("total_refund").cast("double")).alias("saving")))


REFUND_HOTSPOTS_SQL = """
WITH s AS (SELECT c.category, c.size, lower(trim(f.return_reason)) AS return_reason, f.refund_amount FROM refunds f
           JOIN catalog c USING (product_id) WHERE c.size IN ('S', 'M', 'L', 'XL') AND f.return_reason IS NOT NULL),
g AS (SELECT category, size, return_reason, count(*) AS n_returns, CAST(sum(refund_amount) AS DECIMAL(38,2)) AS total_refund
      FROM s GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_refund DESC, category, size, return_reason) AS INT) AS rank FROM g),
t AS (SELECT sum(CAST(refund_amount AS DOUBLE)) AS tot FROM refunds)
SELECT rank, category, size, return_reason, category || ' / ' || size || ' / ' || return_reason AS label, n_returns, total_refund,
       CAST(total_refund AS DOUBLE) / tot AS share, 0.3 * CAST(total_refund AS DOUBLE) AS saving
FROM r, t WHERE rank <= 10"""


def intervention_roi(refunds: DataFrame, costs: dict | None = None, default: float = DEFAULT_COST,
                     cut: float = 0.25, years: float = 1.0) -> DataFrame:
    costs = INTERVENTION_COSTS if costs is None else costs
    r = _reasons(refunds)
    total = r.agg(F.sum(F.col("refund_amount").cast("double")).alias("all_refunds"))
    g = (r.where(F.col("return_reason").isNotNull()).groupBy("return_reason")
         .agg(F.count(F.lit(1)).alias("n_returns"), F.sum("refund_amount").cast(MONEY_SUM).alias("total_refund"),
              F.avg(F.col("refund_amount").cast("double")).alias("mean_refund")))
    cost_map = F.create_map(*[x for k, v in costs.items() for x in (F.lit(k), F.lit(float(v)))])
    cost = F.coalesce(F.try_element_at(cost_map, F.col("return_reason")), F.lit(float(default)))
    allw = Window.partitionBy()
    hi_n = F.col("n_returns") >= F.percentile("n_returns", 0.5).over(allw)
    hi_m = F.col("mean_refund") >= F.percentile("mean_refund", 0.5).over(allw)
    out = (g.crossJoin(F.broadcast(total))
           .withColumn("share", ratio("total_refund", "all_refunds"))
           .withColumn("cost", cost)
           .withColumn("saving", F.lit(cut) * F.col("total_refund").cast("double") / F.lit(years))
           .withColumn("roi", F.col("saving") / F.col("cost"))
           .withColumn("payback_months", F.try_divide(F.col("cost"), F.col("saving") / 12))
           .withColumn("tier", F.when(F.col("payback_months") <= 12, "fast")
                       .when(F.col("payback_months") <= 24, "medium").otherwise("slow"))
           .withColumn("quadrant", F.concat(F.when(hi_n, "high").otherwise("low"), F.lit("_"),
                                            F.when(hi_m, "high").otherwise("low")))
           .withColumn("is_top2", F.row_number().over(Window.orderBy(F.desc("saving"), "return_reason")) <= 2))
    return out.select("return_reason", "n_returns", "total_refund", "mean_refund", "share", "cost", "saving", "roi",
                      "payback_months", "tier", "quadrant", "is_top2")


INTERVENTION_ROI_SQL = """
WITH r AS (SELECT lower(trim(return_reason)) AS return_reason, refund_amount FROM refunds),
t AS (SELECT sum(CAST(refund_amount AS DOUBLE)) AS tot FROM r),
g AS (SELECT return_reason, count(*) AS n_returns, CAST(sum(refund_amount) AS DECIMAL(38,2)) AS total_refund,
             avg(CAST(refund_amount AS DOUBLE)) AS mean_refund FROM r WHERE return_reason IS NOT NULL GROUP BY 1),
c AS (SELECT g.*, CAST(total_refund AS DOUBLE) / tot AS share,
             CASE return_reason WHEN 'wrong_size' THEN 500e6 WHEN 'defective' THEN 300e6 WHEN 'not_as_described' THEN 400e6
               WHEN 'changed_mind' THEN 200e6 WHEN 'damaged' THEN 300e6 WHEN 'wrong_item' THEN 250e6 ELSE 350e6 END AS cost,
             0.25 * CAST(total_refund AS DOUBLE) / 1.0 AS saving FROM g, t),
m AS (SELECT quantile_cont(n_returns, 0.5) AS mn, quantile_cont(mean_refund, 0.5) AS mm FROM c)
SELECT return_reason, n_returns, total_refund, mean_refund, share, cost, saving, saving / cost AS roi,
       cost / nullif(saving / 12, 0) AS payback_months,
       CASE WHEN cost / nullif(saving / 12, 0) <= 12 THEN 'fast' WHEN cost / nullif(saving / 12, 0) <= 24 THEN 'medium' ELSE 'slow' END AS tier,
       (CASE WHEN n_returns >= mn THEN 'high' ELSE 'low' END) || '_' || (CASE WHEN mean_refund >= mm THEN 'high' ELSE 'low' END) AS quadrant,
       row_number() OVER (ORDER BY saving DESC, return_reason) <= 2 AS is_top2
FROM c, m"""
