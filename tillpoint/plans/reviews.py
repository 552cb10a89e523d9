"""Review jobs over a table root."""

from __future__ import annotations

from ..operators import reviews as E
from . import context


def review_summary(spark, root):
    t, p = context(spark, root)
    return E.review_summary(p.reviews, t.purchases)


def category_ratings(spark, root):
    t, p = context(spark, root)
    return E.category_ratings(p.reviews, t.dim("catalog"))


def rating_by_dimension(spark, root):
    t, p = context(spark, root)
    return E.rating_by_dimension(p.reviews, t.dim("catalog"), p.orders, t.shoppers)


def rating_vs_returns(spark, root):
    t, p = context(spark, root)
    return E.rating_vs_returns(p.reviews, p.lines, t.refunds)


def time_to_review(spark, root):
    t, p = context(spark, root)
    return E.time_to_review(p.reviews, p.orders, t.deliveries)


def delivery_impact(spark, root):
    t, p = context(spark, root)
    return E.delivery_impact(p.reviews, t.deliveries)


def delivery_rating_counts(spark, root):
    t, p = context(spark, root)
    return E.delivery_rating_counts(p.reviews, t.deliveries)


def promo_satisfaction(spark, root):
    _, p = context(spark, root)
    return E.promo_satisfaction(p.reviews, p.lines)


def reputation_risk(spark, root):
    _, p = context(spark, root)
    return E.reputation_risk(p.reviews)


def returner_ratings(spark, root):
    t, p = context(spark, root)
    return E.returner_ratings(p.reviews, t.refunds, p.orders)


def poor_product_refunds(spark, root):
    t, p = context(spark, root)
    return E.poor_product_refunds(p.reviews, t.refunds)


def rating_vs_revenue(spark, root):
    t, p = context(spark, root)
    return E.rating_vs_revenue(E.product_revenue_stats(p.reviews, p.lines, t.dim("catalog")))


def rating_uplift(spark, root):
    t, p = context(spark, root)
    return E.rating_uplift(E.product_revenue_stats(p.reviews, p.lines, t.dim("catalog")))
