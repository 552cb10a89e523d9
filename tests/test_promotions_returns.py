import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tillpoint.operators import promotions as P
from tillpoint.operators import returns as R
from tillpoint.plans import promotions as J

from .compare import assert_same, duck

CASES = [
    (J.daily_promo_features, P.DAILY_PROMO_FEATURES_SQL, ["date"]),
    (J.promo_profile, P.PROMO_PROFILE_SQL, ["kind", "label", "bin"]),
    (J.promo_line_summary, P.PROMO_LINE_SUMMARY_SQL, ["has_promo"]),
    (J.top_promo_spend, P.TOP_PROMO_SPEND_SQL, ["rank"]),
    (J.naive_uplift, P.NAIVE_UPLIFT_SQL, ["store_id", "arm"]),
    (J.promo_exposure, P.PROMO_EXPOSURE_SQL, ["dimension", "value"]),
    (J.promo_intensity, P.PROMO_INTENSITY_SQL, ["store_id", "month"]),
    (J.discount_band_roi, P.DISCOUNT_BAND_ROI_SQL, ["band_idx"]),
    (J.discount_band_net, P.DISCOUNT_BAND_NET_SQL, ["band_idx"]),
    (J.band_shift_scenario, P.BAND_SHIFT_SCENARIO_SQL, None),
    (J.return_rate, R.RETURN_RATE_SQL, ["dimension", "value"]),
    (J.return_counts, R.RETURN_COUNTS_SQL, ["dimension", "value"]),
    (J.refund_by_reason, R.REFUND_BY_REASON_SQL, ["return_reason"]),
    (J.monthly_return_rate, R.MONTHLY_RETURN_RATE_SQL, ["month"]),
    (J.return_reason_alerts, R.RETURN_REASON_ALERTS_SQL, ["return_reason", "month"]),
    (J.reason_size_rates, R.REASON_SIZE_RATES_SQL, ["return_reason", "size"]),
    (J.reason_category_share, R.REASON_CATEGORY_SHARE_SQL, ["return_reason", "category"]),
    (J.refund_hotspots, R.REFUND_HOTSPOTS_SQL, ["rank"]),
    (J.intervention_roi, R.INTERVENTION_ROI_SQL, ["return_reason"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key)


def test_odd_tables(spark, data_dir):
    r = os.path.join(data_dir, "odd")
    for job, sql, key in CASES:
        assert_same(job(spark, r), duck(r, sql), key)


def test_promo_days_example(spark):
    camps = spark.createDataFrame(
        [("A", 10.0, dt.date(2020, 1, 1), dt.date(2020, 1, 3), 1), ("B", 20.0, dt.date(2020, 1, 3), dt.date(2020, 1, 4), 0),
         ("C", 5.0, dt.date(2020, 1, 5), dt.date(2020, 1, 2), 1)],
        "promo_id string, discount_value double, start_date date, end_date date, stackable_flag int")
    dates = spark.createDataFrame([(dt.date(2020, 1, d),) for d in range(1, 6)], "date date")
    rows = sorted(P.daily_promo_features(camps, dates).collect())
    assert [r.n_active_promos for r in rows] == [1, 1, 2, 1, 0]
    assert [r.has_stackable_promo for r in rows] == [1, 1, 1, 0, 0]
    assert [r.promo_discount_avg for r in rows] == [10, 10, 15, 20, 0]


def test_fixed_effects_recovers_planted_effect(spark):
    rng = np.random.default_rng(42)
    days = pd.date_range("2019-01-01", "2021-12-31", freq="D")
    promo = rng.random(len(days)) < 0.3
    y = 1000 + 50 * days.month + 20 * days.weekday + 30 * (days.year - 2019) + 250 * promo + rng.normal(0, 5, len(days))
    pdf = pd.DataFrame({"store_id": 1, "date": days.date, "y": y, "is_promo": promo})
    df = spark.createDataFrame(pdf, "store_id long, date date, y double, is_promo boolean")
    r = P.fixed_effects_uplift(df).collect()[0]
    assert abs(r.coef - 250) < 3 and r.ci_low < 250 < r.ci_high and r.p_value < 1e-6 and r.r2 > 0.9
    m = P.matched_uplift(df, P.naive_uplift(df.withColumn("revenue", df.y)), P.fixed_effects_uplift(df)).collect()[0]
    assert m.n_cells > 50 and m.ci_low < m.mean_uplift < m.ci_high


def test_campaign_effects_are_told_apart(spark):
    # Made-up campaigns: a and b overlap, c and d always run together, e is reversed.
    day = dt.date(2020, 1, 1)
    spans = {"a": (40, 90), "b": (70, 200), "c": (300, 320), "d": (300, 320), "e": (20, 10)}
    effect = {"a": 50.0, "b": -20.0, "c": 5.0, "d": 5.0, "e": 1e6}
    campaigns = spark.createDataFrame([(k, day + dt.timedelta(days=a), day + dt.timedelta(days=b)) for k, (a, b) in spans.items()],
                                      "promo_id string, start_date date, end_date date")
    series = []
    for i in range(800):
        date = day + dt.timedelta(days=i)
        total = 1000 + 7 * date.month + 3 * date.weekday() + 11 * (date.year - 2020)
        series += [(s, date, (total + sum(effect[k] for k, (a, b) in spans.items() if a <= i <= b)) / 2) for s in (1, 2)]
    daily = spark.createDataFrame(series, "store_id long, date date, revenue double")
    lines = spark.createDataFrame([("a", 510.0), ("a", 0.0), (None, 9.0)], "promo_id string, discount_amount double")
    got = {r.promo_id: r for r in P.campaign_roi(campaigns, daily, lines).collect()}
    assert [got[k].n_days for k in "abcde"] == [51, 131, 21, 21, 0]
    assert got["a"].daily_effect == pytest.approx(50) and got["b"].daily_effect == pytest.approx(-20)
    assert got["a"].roi == pytest.approx((50 * 51 - 510) / 510)
    assert got["b"].roi is None
    assert got["c"].daily_effect is None and got["d"].extra_revenue is None and got["e"].daily_effect is None
