import random

import pytest
from pyspark.sql import functions as F

from tillpoint.operators import orders_merge as OM
from tillpoint.operators import quality as Q
from tillpoint.operators import sales as S
from tillpoint.plans import sales as J
from tillpoint.sources.schemas import SCHEMAS

from .compare import assert_same, duck

CASES = [
    (J.kpi_summary, S.KPI_SUMMARY_SQL, None),
    (J.order_values, S.ORDER_VALUES_SQL, ["order_id"]),
    (J.daily_sales_build, S.DAILY_SALES_SQL, ["store_id", "date"]),
    (J.monthly_pnl, S.MONTHLY_PNL_SQL, ["store_id", "month"]),
    (J.yearly_growth, S.YEARLY_GROWTH_SQL, ["store_id", "year"]),
    (J.seasonality_profile, S.SEASONALITY_PROFILE_SQL, ["store_id", "dimension", "value"]),
    (J.revenue_mix, S.REVENUE_MIX_SQL, ["dimension", "value"]),
    (J.product_margin, S.PRODUCT_MARGIN_SQL, ["dimension", "value"]),
    (J.revenue_by_region, S.REVENUE_BY_REGION_SQL, ["region"]),
    (J.payment_mix, S.PAYMENT_MIX_SQL, ["payment_method"]),
    (J.installment_value, S.INSTALLMENT_VALUE_SQL, ["installments"]),
    (J.describe_series, S.DESCRIBE_SERIES_SQL, ["store_id"]),
    (J.date_gaps, Q.DATE_GAPS_SQL, ["store_id"]),
    (J.data_quality_audit, Q.data_quality_audit_sql({n: [f.name for f in s.fields] for n, s in SCHEMAS.items()}),
     ["check", "table_name", "subject"]),
    (J.current_orders_upsert, OM.CURRENT_ORDERS_UPSERT_SQL, ["order_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key)


@pytest.mark.parametrize("data", ["odd"])
def test_odd_tables(spark, data_dir, data):
    import os
    r = os.path.join(data_dir, data)
    for job, sql, key in CASES:
        assert_same(job(spark, r), duck(r, sql), key)


def test_table_profile(spark, root):
    rows = J.table_profile(spark, root).collect()
    assert len(rows) == sum(len(s.fields) for s in SCHEMAS.values())
    by = {(r.table_name, r.column_name): r for r in rows}
    assert by[("purchases", "updated_at")].data_type == "timestamp_ntz"
    assert by[("catalog", "price")].data_type == "decimal(18,2)"
    assert by[("purchases", "order_id")].position == 1


def test_date_gaps_law(spark, root):
    for r in J.date_gaps(spark, root).collect():
        assert r.n_dates + r.n_missing == (r.last_date - r.first_date).days + 1


def test_merge_any_batch_order(spark, small_root, tmp_path):
    from tillpoint.sources.tables import Tables
    t = Tables(spark, small_root)
    purchases = t.purchases.withColumn("b", (F.abs(F.hash("order_id", "updated_at")) % 4))
    expected = duck(small_root, OM.CURRENT_ORDERS_UPSERT_SQL)
    order = [2, 0, 3, 1, 2]  # batch 2 is applied twice
    random.Random(7).shuffle(order)
    table = str(tmp_path / "current")
    for b in order:
        OM.apply_batch(spark, table, purchases.where(F.col("b") == b).drop("b"))
    got = OM.current_orders_view(OM.read_current(spark, table))
    assert_same(got, expected, ["order_id"])


def test_ingest_rebuilds_damaged_copy(spark, small_root, tmp_path):
    from tillpoint.sources.ingest import raw_table_ingest
    cache = str(tmp_path / "cache")
    first = {r.table_name: r for r in raw_table_ingest(spark, small_root, cache, names=("campaigns", "catalog")).collect()}
    assert first["catalog"].rows_read == first["catalog"].rows_written > 0
    # Damage one cached copy: drop its commit marker, as an interrupted write would leave it.
    (tmp_path / "cache" / "catalog.parquet" / "_SUCCESS").unlink()
    again = {r.table_name: r for r in raw_table_ingest(spark, small_root, cache, names=("campaigns", "catalog")).collect()}
    assert again == first
    assert spark.table("catalog").count() == first["catalog"].rows_read
