"""Data-quality checks: table profiles, date gaps and one findings table.

The audit reads a table once for its nulls, repeated keys and broken rules,
and once more, with only the referring columns, for all its references.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Child column, parent table, parent key, whether a null child is an orphan.
ORPHAN_CHECKS = (
    ("purchases", "customer_id", "shoppers", "customer_id", True),
    ("purchases", "zip", "zip_regions", "zip", True),
    ("basket_lines", "order_id", "purchases", "order_id", True),
    ("order_payments", "order_id", "purchases", "order_id", True),
    ("deliveries", "order_id", "purchases", "order_id", True),
    ("refunds", "order_id", "purchases", "order_id", True),
    ("ratings", "order_id", "purchases", "order_id", True),
    ("basket_lines", "product_id", "catalog", "product_id", True),
    ("refunds", "product_id", "catalog", "product_id", True),
    ("ratings", "product_id", "catalog", "product_id", True),
    ("ratings", "customer_id", "shoppers", "customer_id", True),
    ("basket_lines", "promo_id", "campaigns", "promo_id", False),
)

KEY_CHECKS = (
    ("shoppers", "customer_id"), ("catalog", "product_id"), ("zip_regions", "zip"), ("campaigns", "promo_id"),
    ("refunds", "return_id"), ("order_payments", "order_id"), ("ratings", "review_id"),
)

RULE_CHECKS = (
    ("catalog", "cogs>=price", "cogs >= price"),
    ("basket_lines", "quantity<=0", "quantity <= 0"),
    ("refunds", "refund_amount<=0", "refund_amount <= 0"),
    ("campaigns", "end_date<start_date", "end_date < start_date"),
)

FINDING_COLUMNS = ["check", "table_name", "subject", "n", "pct"]


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column with its position, type and the table's sizes."""
    parts = []
    for name, df in tables.items():
        cols = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                         F.lit(f.dataType.simpleString().lower()).alias("data_type"))
                for i, f in enumerate(df.schema.fields)]
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), F.explode(F.array(*cols)).alias("c"), "n_rows")
                     .select("table_name", "c.column_name", "c.position", "c.data_type", "n_rows",
                             F.lit(len(df.columns)).alias("n_columns")))
    return reduce(DataFrame.unionByName, parts)


def date_gaps(df: DataFrame, date: str = "order_date", keys=("store_id",)) -> DataFrame:
    """Span, row count and every missing day per key; distinct dates per key are calendar-bounded."""
    g = df.groupBy(*keys).agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"),
                              F.count(F.lit(1)).alias("n_rows"), F.collect_set(date).alias("seen"))
    missing = F.array_except(F.sequence("first_date", "last_date"), F.col("seen"))
    return (g.withColumn("missing_dates", F.array_sort(missing))
            .select(*keys, "first_date", "last_date", "n_rows", F.size("seen").cast("bigint").alias("n_dates"),
                    F.size("missing_dates").cast("bigint").alias("n_missing"), "missing_dates"))


DATE_GAPS_SQL = """
WITH g AS (SELECT store_id, min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS n_rows,
                  count(DISTINCT order_date) AS n_dates FROM purchases GROUP BY 1),
d AS (SELECT g.store_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS day FROM g),
m AS (SELECT store_id, list(day ORDER BY day) AS missing_dates, count(*) AS n FROM d
      WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.store_id = d.store_id AND p.order_date = d.day) GROUP BY 1)
SELECT g.*, CAST(coalesce(m.n, 0) AS BIGINT) AS n_missing, coalesce(m.missing_dates, []) AS missing_dates
FROM g LEFT JOIN m USING (store_id)"""


def _findings(name: str, rows: DataFrame, counts: list[tuple]) -> DataFrame:
    """One row per (check, subject, count) of ``counts``, all from one aggregate over ``rows``."""
    one = rows.agg(F.count(F.lit(1)).alias("rows_"), *[n.cast("bigint").alias(f"n{i}") for i, (_, _, n) in enumerate(counts)])
    each = [F.struct(F.lit(check).alias("check"), F.lit(name).alias("table_name"), F.lit(subject).alias("subject"),
                     F.col(f"n{i}").alias("n")) for i, (check, subject, _) in enumerate(counts)]
    return one.select("rows_", F.explode(F.array(*each)).alias("f")).select("f.*", "rows_")


def column_findings(name: str, df: DataFrame, keys=KEY_CHECKS, rules=RULE_CHECKS) -> DataFrame:
    """Nulls of every column, repeated keys and broken rules of one table."""
    counts = [("null", c, F.count_if(F.col(c).isNull())) for c in df.columns]
    counts += [("duplicate", key, F.count(F.lit(1)) - F.count_distinct(key) - F.max(F.col(key).isNull().cast("int")))
               for table, key in keys if table == name]
    counts += [("rule", label, F.count_if(F.expr(cond))) for table, label, cond in rules if table == name]
    return _findings(name, df, counts)


def orphan_findings(tables: Mapping[str, DataFrame], checks=ORPHAN_CHECKS) -> list[DataFrame]:
    """References to missing parents; a child's references are all looked up in one pass over it."""
    out = []
    for child in dict.fromkeys(check[0] for check in checks):
        own = [check[1:] for check in checks if check[0] == child]
        rows, counts = tables[child].select(*[col for col, *_ in own]), []
        for i, (col, parent, key, null_is_orphan) in enumerate(own):
            known = tables[parent].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
            rows = rows.join(known.withColumn(f"known{i}", F.lit(True)), col, "left")
            lost = F.col(f"known{i}").isNull()
            counts.append(("orphan", col, F.count_if(lost if null_is_orphan else lost & F.col(col).isNotNull())))
        out.append(_findings(child, rows, counts))
    return out


def data_quality_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null columns, orphan references, duplicate keys and rule violations as one table."""
    found = reduce(DataFrame.unionByName, [column_findings(n, df) for n, df in tables.items()] + orphan_findings(tables))
    return found.where(F.col("n") > 0).select(
        "check", "table_name", "subject", "n", F.round(F.col("n") * 100.0 / F.col("rows_"), 2).alias("pct"))


def _null_sql(name: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT 'null' AS check, '{name}' AS table_name, '{c}' AS subject, count_if({c} IS NULL) AS n FROM {name}"
        for c in cols)


def data_quality_audit_sql(columns: Mapping[str, list[str]]) -> str:
    """Reference SQL of the audit for the given table columns."""
    parts = [_null_sql(n, cols) for n, cols in columns.items()]
    for child, col, parent, key, null_is_orphan in ORPHAN_CHECKS:
        cond = "" if null_is_orphan else f" AND {col} IS NOT NULL"
        parts.append(f"SELECT 'orphan', '{child}', '{col}', count(*) FROM {child} WHERE ({col} IS NULL OR {col} NOT IN "
                     f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)){cond}")
    for name, key in KEY_CHECKS:
        parts.append(f"SELECT 'duplicate', '{name}', '{key}', count(*) - count(DISTINCT {key}) - "
                     f"max(CAST({key} IS NULL AS INT)) FROM {name}")
    for name, label, cond in RULE_CHECKS:
        parts.append(f"SELECT 'rule', '{name}', '{label}', count_if({cond}) FROM {name}")
    sizes = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows_ FROM {n}" for n in columns)
    return (f"WITH f AS ({' UNION ALL '.join(parts)}), s AS ({sizes}) "
            "SELECT f.check, f.table_name, f.subject, CAST(f.n AS BIGINT) AS n, round(100.0 * f.n / s.rows_, 2) AS pct "
            "FROM f JOIN s USING (table_name) WHERE f.n > 0")
