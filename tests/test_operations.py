import os

import pytest

from tillpoint.operators import inventory as I
from tillpoint.operators import traffic as V
from tillpoint.plans import operations as J

from .compare import assert_same, duck

CASES = [
    (J.inventory_health, I.INVENTORY_HEALTH_SQL, ["year", "month"]),
    (J.stock_flags, I.STOCK_FLAGS_SQL, ["category"]),
    (J.slow_movers, I.SLOW_MOVERS_SQL, ["category"]),
    (J.monthly_inventory_features, I.MONTHLY_INVENTORY_FEATURES_SQL, ["year", "month"]),
    (J.store_inventory_features, I.STORE_INVENTORY_FEATURES_SQL, ["store_id", "year", "month"]),
    (J.stockout_lead_indicator, I.STOCKOUT_LEAD_INDICATOR_SQL, None),
    (J.stockout_loss, I.STOCKOUT_LOSS_SQL, ["category"]),
    (J.stockout_recovery, I.STOCKOUT_RECOVERY_SQL, None),
    (J.replenishment_alerts, I.REPLENISHMENT_ALERTS_SQL, ["store_id", "product_id", "start_month"]),
    (J.monthly_traffic, V.MONTHLY_TRAFFIC_SQL, ["store_id", "month"]),
    (J.source_summary, V.SOURCE_SUMMARY_SQL, ["traffic_source"]),
    (J.traffic_correlation, V.TRAFFIC_CORRELATION_SQL, ["store_id", "x", "y"]),
    (J.traffic_sensitivity, V.TRAFFIC_SENSITIVITY_SQL, ["store_id", "pct"]),
    (J.source_quality, V.SOURCE_QUALITY_SQL, ["traffic_source"]),
    (J.conversion_funnel, V.CONVERSION_FUNNEL_SQL, ["step"]),
    (J.order_source_revenue, V.ORDER_SOURCE_REVENUE_SQL, ["order_source"]),
    (J.device_funnel, V.DEVICE_FUNNEL_SQL, ["device_type"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key)


def test_odd_tables(spark, data_dir):
    r = os.path.join(data_dir, "odd")
    for job, sql, key in CASES:
        assert_same(job(spark, r), duck(r, sql), key)
