import os

from pyspark.sql import functions as F

from tillpoint.operators.sales_fact import SALES_FACT_SQL
from tillpoint.plans import sales as J
from tillpoint.plans import saved_path
from tillpoint.sources import storage

from .compare import assert_same, duck


def test_fact_and_quarantine_hold_every_line_once(spark, root, data_dir):
    for tables in (root, os.path.join(data_dir, "odd")):
        fact = J.sales_fact_build(spark, tables)
        assert_same(fact, duck(tables, SALES_FACT_SQL), None)
        path = storage.version_path(table := saved_path(spark, tables, "sales_fact"), storage.all_version_numbers(spark, table)[-1])
        rejected = spark.read.parquet(f"{path}/table=quarantine") if fact.count() < spark.read.parquet(path).count() else None
        lines = spark.read.parquet(f"{tables}/basket_lines.parquet").distinct()
        assert fact.count() + (rejected.count() if rejected else 0) == lines.count()
        if rejected:
            orders, catalog = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("purchases", "catalog"))
            assert rejected.where(F.array_contains("reasons", "unknown_order")).join(orders, "order_id").count() == 0
            assert rejected.where(F.array_contains("reasons", "unknown_product")).join(catalog, "product_id").count() == 0
            assert rejected.where(F.size("reasons") == 0).count() == 0
