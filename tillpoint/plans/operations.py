"""Inventory and web-traffic jobs over a table root."""

from __future__ import annotations

from ..operators import inventory as I
from ..operators import traffic as V
from . import context


def inventory_health(spark, root):
    _, p = context(spark, root)
    return I.inventory_health(p.stock)


def stock_flags(spark, root):
    _, p = context(spark, root)
    return I.stock_flags(p.stock)


def slow_movers(spark, root):
    _, p = context(spark, root)
    return I.slow_movers(p.stock)


def monthly_inventory_features(spark, root):
    _, p = context(spark, root)
    return I.monthly_inventory_features(p.stock)


def store_inventory_features(spark, root):
    _, p = context(spark, root)
    return I.monthly_inventory_features(p.stock, by=("store_id",))


def stockout_lead_indicator(spark, root):
    _, p = context(spark, root)
    return I.stockout_lead_indicator(I.monthly_inventory_features(p.stock))


def stockout_loss(spark, root):
    t, p = context(spark, root)
    return I.stockout_loss(p.stock, t.dim("catalog"))


def stockout_recovery(spark, root):
    t, p = context(spark, root)
    return I.stockout_recovery(I.stockout_loss(p.stock, t.dim("catalog")))


def replenishment_alerts(spark, root):
    _, p = context(spark, root)
    return I.replenishment_alerts(p.stock)


def monthly_traffic(spark, root):
    _, p = context(spark, root)
    return V.monthly_traffic(p.traffic)


def source_summary(spark, root):
    _, p = context(spark, root)
    return V.source_summary(p.traffic)


def traffic_correlation(spark, root):
    _, p = context(spark, root)
    return V.traffic_correlation(V.joined_days(p.daily, p.traffic))


def lagged_traffic_fit(spark, root):
    _, p = context(spark, root)
    return V.lagged_traffic_fit(V.joined_days(p.daily, p.traffic))


def traffic_sensitivity(spark, root):
    _, p = context(spark, root)
    return V.traffic_sensitivity(V.lagged_traffic_fit(V.joined_days(p.daily, p.traffic)))


def source_quality(spark, root):
    _, p = context(spark, root)
    return V.source_quality(p.traffic)


def conversion_funnel(spark, root):
    t, p = context(spark, root)
    return V.conversion_funnel(p.traffic, t.purchases, p.daily)


def order_source_revenue(spark, root):
    _, p = context(spark, root)
    return V.order_source_revenue(p.orders, p.order_values)


def device_funnel(spark, root):
    _, p = context(spark, root)
    return V.device_funnel(p.orders, p.order_values, p.traffic)
