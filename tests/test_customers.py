import datetime as dt

import pytest

from tillpoint.operators import customers as C
from tillpoint.plans import customers as J

from .compare import assert_same, duck

CASES = [
    (J.signups_by_year, C.SIGNUPS_BY_YEAR_SQL, ["signup_year"]),
    (J.customer_mix, C.CUSTOMER_MIX_SQL, ["dimension", "value"]),
    (J.order_frequency, C.ORDER_FREQUENCY_SQL, ["grp"]),
    (J.repeat_rate, C.REPEAT_RATE_SQL, ["acquisition_channel"]),
    (J.inter_order_gaps, C.INTER_ORDER_GAPS_SQL, ["bin"]),
    (J.customer_ltv, C.CUSTOMER_LTV_SQL, ["grp"]),
    (J.cohort_retention, C.COHORT_RETENTION_SQL, ["cohort_month", "period"]),
    (J.cohort_channel_retention, C.COHORT_CHANNEL_RETENTION_SQL, ["acquisition_channel", "cohort_month", "period"]),
    (J.winback_targets, C.WINBACK_TARGETS_SQL, ["customer_id"]),
    (J.retention_curve, C.RETENTION_CURVE_SQL, ["period"]),
    (J.channel_ltv, C.CHANNEL_LTV_SQL, ["acquisition_channel"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key)


def test_cohort_example(spark):
    orders = spark.createDataFrame(
        [(1, 1, dt.date(2020, 1, 31)), (2, 1, dt.date(2020, 2, 1)), (3, 2, dt.date(2020, 1, 5)),
         (4, 2, dt.date(2020, 4, 5))], "order_id long, customer_id long, order_date date")
    got = {(r.period, r.retention) for r in C.cohort_retention(orders).collect()}
    assert got == {(0, 1.0), (1, 0.5), (3, 0.5)}


def test_order_frequency_zero_one_two(spark):
    shoppers = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "customer_id long, age_group string")
    purchases = spark.createDataFrame([(10, 2), (11, 3), (11, 3), (12, 3), (13, None)],
                                      "order_id long, customer_id long")
    rows = {r.grp: r for r in C.order_frequency(shoppers, purchases).collect()}
    a = rows["All"]
    assert a.n_customers == 3 and abs(a.repeat_rate - 1 / 3) < 1e-12 and abs(a.one_time_rate - 1 / 3) < 1e-12
    assert a.mean_orders == 1.0 and a.distribution[:3] == [1, 1, 1]
    assert rows["a"].n_customers == 2


def test_approx_quantiles_rank_bound(spark, root):
    import numpy as np
    got = {r.grp: r for r in J.ltv_quantiles_approx(spark, root).collect()}
    exact = duck(root, C.CUSTOMER_LTV_SQL.split("s AS (")[0].rstrip().rstrip(",") + " SELECT grp, ltv FROM g")
    for grp, vals in exact.groupby("grp"):
        v = np.sort(vals["ltv"].to_numpy())
        n = len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            x = getattr(got[grp], col)
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert lo < hi, "returned value must be a value of the group"
            target = q * n
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_active_customers_error(spark, root):
    from .compare import duck as d
    from tillpoint.operators.sql_common import CURRENT_ORDERS
    exact = d(root, "WITH " + CURRENT_ORDERS + " SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month,"
              " count(DISTINCT customer_id) AS n FROM co WHERE customer_id IS NOT NULL GROUP BY 1, 2")
    got = {(r.store_id, r.month): r.active_customers for r in J.monthly_active_customers_approx(spark, root).collect()}
    assert len(got) == len(exact)
    for row in exact.itertuples():
        est = got[(row.store_id, row.month.date() if hasattr(row.month, "date") else row.month)]
        assert abs(est - row.n) <= 0.05 * row.n


CELLS = [(dt.date(2020, 1, 1), 10, 0, 1.0), (dt.date(2020, 1, 1), 10, 1, 0.5), (dt.date(2020, 1, 1), 10, 12, 0.2),
         (dt.date(2020, 2, 1), 20, 1, 0.3), (dt.date(2021, 1, 1), 5, 1, 0.6), (dt.date(2021, 1, 1), 5, 12, 0.1)]
CELL_SCHEMA = "cohort_month date, cohort_size long, period int, retention double"


def test_cohort_quality_example(spark):
    rows = C.cohort_quality(spark.createDataFrame(CELLS, CELL_SCHEMA), k=1).orderBy("cohort_month").collect()
    assert [r.m1 for r in rows] == [0.5, 0.3, 0.6] and [r.m12 for r in rows] == [0.2, None, 0.1]
    assert [r.year_mean_m1 for r in rows] == pytest.approx([0.4, 0.4, 0.6])
    assert all(r.improving for r in rows) and rows[0].mean_decay == pytest.approx(0.4)
    assert [r.is_top5 for r in rows] == [False, False, True] and [r.is_bottom5 for r in rows] == [False, True, False]
    assert [r.best_in_periods for r in rows] == [[0, 12], [], [1]]


def test_revenue_at_risk_example(spark):
    curve = spark.createDataFrame([(1, -0.5, 0.5, True), (2, -0.1, 0.4, False)],
                                  "period int, step double, mean_retention double, is_cliff boolean")
    values = spark.createDataFrame([(100.0,), (300.0,)], "order_value double")
    r = C.revenue_at_risk(spark.createDataFrame(CELLS, CELL_SCHEMA), curve, values).first()
    churners = 35 / 3 * 0.5 * 0.5
    assert (r.cliff_period, r.n_recent) == (1, 3) and r.churners == pytest.approx(churners)
    assert r.annual_at_risk == pytest.approx(churners * 200 * 12 * 3)


def test_channel_reallocation_example(spark):
    channels = spark.createDataFrame([("a", 10, 100.0), ("b", 20, 40.0), ("c", 5, 70.0)],
                                     "acquisition_channel string, n_customers long, mean_ltv double")
    r = C.channel_reallocation(channels).first()
    assert (r.best_channel, r.worst_channel) == ("a", "b") and r.gain == pytest.approx(20 * 0.15 * 60)
