"""Sales, daily series and data-quality jobs over a table root."""

from __future__ import annotations

from ..operators import orders_merge as OM
from ..operators import quality as Q
from ..operators import sales as S
from ..operators import sales_fact as SF
from ..operators.prep import order_values as order_values_op
from ..sources import storage
from ..sources.ingest import raw_table_ingest as ingest_op
from ..sources.schemas import TABLE_NAMES
from . import context, saved_path


def raw_table_ingest(spark, root):
    return ingest_op(spark, root, saved_path(spark, root, "raw_cache"))


def current_orders_upsert(spark, root):
    t, _ = context(spark, root)
    table = saved_path(spark, root, "current_orders")
    OM.apply_batch(spark, table, t.purchases)
    return OM.current_orders_view(OM.read_current(spark, table))


def daily_sales_build(spark, root):
    """Writes the dense daily series to the shared folder and returns the stored table."""
    _, p = context(spark, root)
    out = saved_path(spark, root, "daily_sales")
    p.daily.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def kpi_summary(spark, root):
    t, p = context(spark, root)
    return S.kpi_summary(t.purchases, p.orders, p.lines, p.order_values, t.dim("catalog"), t.refunds, p.reviews,
                         t.campaigns)


def order_values(spark, root):
    _, p = context(spark, root)
    return order_values_op(p.lines)


def monthly_pnl(spark, root):
    _, p = context(spark, root)
    return S.monthly_pnl(p.daily)


def yearly_growth(spark, root):
    _, p = context(spark, root)
    return S.yearly_growth(p.daily)


def seasonality_profile(spark, root):
    _, p = context(spark, root)
    return S.seasonality_profile(p.daily)


def revenue_mix(spark, root):
    t, p = context(spark, root)
    return S.revenue_mix(p.lines, t.dim("catalog"))


def product_margin(spark, root):
    t, _ = context(spark, root)
    return S.product_margin(t.catalog)


def revenue_by_region(spark, root):
    t, p = context(spark, root)
    return S.revenue_by_region(p.orders, p.order_values, t.dim("zip_regions"))


def payment_mix(spark, root):
    _, p = context(spark, root)
    return S.payment_mix(p.orders)


def installment_value(spark, root):
    _, p = context(spark, root)
    return S.installment_value(p.payments)


def describe_series(spark, root):
    _, p = context(spark, root)
    return S.describe_series(p.daily)


def table_profile(spark, root):
    t, _ = context(spark, root)
    return Q.table_profile({n: t[n] for n in TABLE_NAMES})


def date_gaps(spark, root):
    t, _ = context(spark, root)
    return Q.date_gaps(t.purchases)


def data_quality_audit(spark, root):
    """Writes the findings table to the shared folder and returns the stored rows."""
    t, _ = context(spark, root)
    out = saved_path(spark, root, "data_quality_findings")
    Q.data_quality_audit({n: t[n] for n in TABLE_NAMES}).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sales_fact_build(spark, root):
    """Writes the enriched order lines and, beside them, those of unknown orders or products."""
    t, p = context(spark, root)
    one = lambda df, key: df.dropDuplicates([key])
    checked = SF.checked_lines(p.lines, p.orders, one(t.catalog, "product_id"), one(t.shoppers, "customer_id"), one(t.zip_regions, "zip"))
    return SF.write_sales_fact(checked, storage.next_path(spark, saved_path(spark, root, "sales_fact")))[0]
