"""Customer jobs over a table root."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ..operators import churn as CH
from ..operators import customers as C
from ..session import cut_lineage
from ..sources import storage
from . import context, saved_path


def signups_by_year(spark, root):
    t, _ = context(spark, root)
    return C.signups_by_year(t.shoppers)


def customer_mix(spark, root):
    t, _ = context(spark, root)
    return C.customer_mix(t.shoppers)


def order_frequency(spark, root):
    t, _ = context(spark, root)
    return C.order_frequency(t.shoppers, t.purchases)


def repeat_rate(spark, root):
    t, _ = context(spark, root)
    return C.repeat_rate(t.shoppers, t.purchases)


def inter_order_gaps(spark, root):
    _, p = context(spark, root)
    return C.inter_order_gaps(p.orders)


def customer_ltv(spark, root):
    t, p = context(spark, root)
    return C.customer_ltv(t.shoppers, p.orders, p.order_values)


def cohort_retention(spark, root):
    _, p = context(spark, root)
    return C.cohort_retention(p.orders)


def cohort_channel_retention(spark, root):
    t, p = context(spark, root)
    return C.cohort_channel_retention(p.orders, t.shoppers)


def winback_targets(spark, root):
    t, p = context(spark, root)
    return C.winback_targets(t.shoppers, p.orders, p.order_values)


def retention_matrix(spark, root):
    _, p = context(spark, root)
    return C.retention_matrix(C.cohort_retention(p.orders))


def retention_curve(spark, root):
    _, p = context(spark, root)
    return C.retention_curve(C.cohort_retention(p.orders))


def cohort_quality(spark, root):
    _, p = context(spark, root)
    return C.cohort_quality(C.cohort_retention(p.orders))


def revenue_at_risk(spark, root):
    _, p = context(spark, root)
    cells = C.cohort_retention(p.orders)
    return C.revenue_at_risk(cells, C.retention_curve(cells), p.order_values)


def channel_ltv(spark, root):
    t, p = context(spark, root)
    return C.channel_ltv(t.shoppers, p.orders, p.payments, t.purchases)


def channel_reallocation(spark, root):
    t, p = context(spark, root)
    return C.channel_reallocation(C.channel_ltv(t.shoppers, p.orders, p.payments, t.purchases))


def ltv_quantiles_approx(spark, root):
    t, p = context(spark, root)
    return C.ltv_quantiles_approx(t.shoppers, p.orders, p.order_values)


def monthly_active_customers_approx(spark, root):
    _, p = context(spark, root)
    return C.monthly_active_customers_approx(p.orders)


def churn_risk_scores(spark, root):
    """Risk of every buying customer at the last order date, and at a test date whose outcome is known.

    Saves the model beside the others, for later scoring.
    """
    t, p = context(spark, root)
    events = cut_lineage(CH.customer_events(p.orders, p.order_values, t.refunds.distinct()))
    end, gap = events.agg(F.max("order_date")).first()[0], C.inter_order_gaps(p.orders).first()["p75"]
    if end is None or gap is None:
        raise ValueError("churn needs customers who ordered more than once")
    horizon = math.ceil(gap)
    at = lambda steps: CH.state_at(events, t.shoppers, end - dt.timedelta(days=steps * horizon), horizon, known=steps > 0)
    model = CH.fit_churn(at(2))
    model.write().save(storage.next_path(spark, saved_path(spark, root, "churn_models")))
    return CH.score_churn(model, at(1).unionByName(at(0)))
