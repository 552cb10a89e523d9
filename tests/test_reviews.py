import os

import pytest
from tillpoint.operators import reviews as E
from tillpoint.plans import reviews as J

from .compare import assert_same, duck

CASES = [
    (J.review_summary, E.REVIEW_SUMMARY_SQL, ["rating"]),
    (J.category_ratings, E.CATEGORY_RATINGS_SQL, ["category"]),
    (J.rating_by_dimension, E.RATING_BY_DIMENSION_SQL, ["dimension", "value"]),
    (J.promo_satisfaction, E.PROMO_SATISFACTION_SQL, ["dimension", "value"]),
    (J.delivery_rating_counts, E.DELIVERY_RATING_COUNTS_SQL, ["transit_days", "rating"]),
    (J.reputation_risk, E.REPUTATION_RISK_SQL, ["month"]),
    (J.returner_ratings, E.RETURNER_RATINGS_SQL, ["grp"]),
    (J.poor_product_refunds, E.POOR_PRODUCT_REFUNDS_SQL, None),
    (J.rating_uplift, E.RATING_UPLIFT_SQL, None),
]

FIT_CASES = [
    (J.rating_vs_returns, E.RATING_VS_RETURNS_FIT_SQL, ["band_idx"], "n"),
    (J.time_to_review, E.TIME_TO_REVIEW_FIT_SQL, ["band_idx"], "n"),
    (J.delivery_impact, E.DELIVERY_IMPACT_FIT_SQL, ["band_idx"], None),
    (J.rating_vs_revenue, E.RATING_VS_REVENUE_FIT_SQL, ["band_idx"], "n"),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key)


def test_odd_tables(spark, data_dir):
    r = os.path.join(data_dir, "odd")
    for job, sql, key in CASES:
        assert_same(job(spark, r), duck(r, sql), key)
    for job, sql, key, _ in FIT_CASES:
        assert_same(job(spark, r).drop("p_value"), duck(r, sql), key)
