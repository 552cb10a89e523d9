"""A task's share of the order lines stays the same when the table grows."""

import pytest
from pyspark.sql import functions as F

from tillpoint.operators import prep
from tillpoint.plans import customers, promotions, reviews, sales
from tillpoint.sources.schemas import SCHEMAS

JOBS = [
    reviews.rating_vs_revenue,
    sales.sales_fact_build,
    sales.order_values,
    reviews.promo_satisfaction,
    reviews.rating_vs_returns,
    promotions.reason_size_rates,
    customers.revenue_at_risk,
]


def test_more_lines_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(prep, "LINES_PER_TASK", 200)
    lines = spark.range(4000).select((F.col("id") % 2000).alias("order_id"), F.lit(1).alias("quantity"))
    for times in (1, 4):
        grown = lines.crossJoin(spark.range(times).withColumnRenamed("id", "copy")).withColumn("order_id", F.expr("order_id + copy * 10000"))
        found = prep.distinct_lines(grown)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 2000 * times
        assert max(sizes) <= 200


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        rows = spark.createDataFrame([], schema)
        if name == "basket_lines":
            rows = spark.range(2000).select([F.lit(1).cast(f.dataType).alias(f.name) if f.name == "quantity" else
                                             (F.col("id") if f.name == "order_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_deal_lines_by_number(spark, tables, monkeypatch, job):
    monkeypatch.setattr(prep, "LINES_PER_TASK", 200)
    monkeypatch.setattr(sales.SF, "write_sales_fact", lambda checked, path: (checked, None))
    assert "REPARTITION_BY_NUM" in job(spark, tables)._jdf.queryExecution().executedPlan().toString()
