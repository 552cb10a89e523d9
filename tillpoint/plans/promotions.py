"""Promotion and returns jobs over a table root."""

from __future__ import annotations

from ..operators import promotions as P
from ..operators import returns as R
from . import context


def _promo_days(t):
    return P.daily_promo_features(t.dim("campaigns"), P.date_range(t.purchases))


def _promo_daily(t, p):
    return P.promo_daily(p.daily, _promo_days(t))


def daily_promo_features(spark, root):
    t, _ = context(spark, root)
    return _promo_days(t)


def promo_profile(spark, root):
    t, _ = context(spark, root)
    return P.promo_profile(t.campaigns)


def promo_line_summary(spark, root):
    _, p = context(spark, root)
    return P.promo_line_summary(p.lines)


def top_promo_spend(spark, root):
    t, p = context(spark, root)
    return P.top_promo_spend(p.lines, t.dim("campaigns"))


def naive_uplift(spark, root):
    t, p = context(spark, root)
    return P.naive_uplift(_promo_daily(t, p))


def fixed_effects_uplift(spark, root):
    t, p = context(spark, root)
    return P.fixed_effects_uplift(_promo_daily(t, p))


def matched_uplift(spark, root):
    t, p = context(spark, root)
    d = _promo_daily(t, p)
    return P.matched_uplift(d, P.naive_uplift(d), P.fixed_effects_uplift(d))


def campaign_roi(spark, root):
    t, p = context(spark, root)
    return P.campaign_roi(t.campaigns, p.daily, p.lines)


def promo_exposure(spark, root):
    t, _ = context(spark, root)
    return P.promo_exposure(_promo_days(t))


def promo_intensity(spark, root):
    t, p = context(spark, root)
    return P.promo_intensity(_promo_daily(t, p))


def discount_band_roi(spark, root):
    t, p = context(spark, root)
    return P.discount_band_roi(p.lines, t.dim("campaigns"))


def discount_band_net(spark, root):
    t, p = context(spark, root)
    return P.discount_band_net(p.lines, t.dim("campaigns"))


def band_shift_scenario(spark, root):
    t, p = context(spark, root)
    return P.band_shift_scenario(P.discount_band_net(p.lines, t.dim("campaigns")))


def return_rate(spark, root):
    t, p = context(spark, root)
    return R.return_rate(t.refunds, p.lines, t.dim("catalog"))


def return_counts(spark, root):
    t, _ = context(spark, root)
    return R.return_counts(t.refunds, t.dim("catalog"))


def refund_by_reason(spark, root):
    t, _ = context(spark, root)
    return R.refund_by_reason(t.refunds)


def monthly_return_rate(spark, root):
    t, p = context(spark, root)
    return R.monthly_return_rate(t.refunds, p.lines, p.orders)


def return_reason_alerts(spark, root):
    t, p = context(spark, root)
    return R.return_reason_alerts(t.refunds, p.lines, p.orders)


def reason_size_rates(spark, root):
    t, p = context(spark, root)
    return R.reason_size_rates(t.refunds, p.lines, t.dim("catalog"))


def reason_category_share(spark, root):
    t, _ = context(spark, root)
    return R.reason_category_share(t.refunds, t.dim("catalog"))


def refund_hotspots(spark, root):
    t, _ = context(spark, root)
    return R.refund_hotspots(t.refunds, t.dim("catalog"))


def intervention_roi(spark, root):
    t, _ = context(spark, root)
    return R.intervention_roi(t.refunds)
