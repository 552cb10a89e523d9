import datetime as dt

from pyspark.sql import functions as F

from tillpoint.operators import churn as CH
from tillpoint.plans import customers as J
from tillpoint.plans import saved_path
from tillpoint.sources import storage


def ranking_quality(rows):
    """Share of (churned, staying) pairs in which the churned customer has the higher risk; ties count half."""
    order = sorted(rows, key=lambda r: r.churn_probability)
    ranks, i = {}, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j].churn_probability == order[i].churn_probability:
            j += 1
        ranks.update({order[k].customer_id: (i + j + 1) / 2 for k in range(i, j)})
        i = j
    gone = [ranks[r.customer_id] for r in rows if r.churned]
    return (sum(gone) - len(gone) * (len(gone) + 1) / 2) / (len(gone) * (len(rows) - len(gone)))


def test_scores_rank_churners_higher(spark, root):
    rows = J.churn_risk_scores(spark, root).collect()
    dates = sorted({r.as_of for r in rows})
    assert len(dates) == 2 and len({(r.as_of, r.customer_id) for r in rows}) == len(rows)
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    assert all(r.churned is None for r in rows if r.as_of == dates[1])
    assert ranking_quality([r for r in rows if r.as_of == dates[0]]) > 0.55
    assert storage.all_version_numbers(spark, saved_path(spark, root, "churn_models"))


def test_state_reads_nothing_later(spark):
    # Made-up customers: 1 orders again in time, 2 too late, 3 only afterwards.
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    schema = "customer_id bigint, order_date date, value double, first_return date"
    past = [(1, day(0), 5.0, None), (1, day(50), 7.0, day(60)), (2, day(40), 1.0, day(120))]
    later = [(1, day(130), 900.0, None), (2, day(400), 800.0, None), (3, day(130), 3.0, None)]
    shoppers = spark.createDataFrame([(1, day(-10)), (2, day(200))], "customer_id bigint, signup_date date")
    state = lambda rows: {r.customer_id: r.asDict() for r in CH.state_at(spark.createDataFrame(rows, schema), shoppers, day(100), 60).collect()}
    known, full = state(past), state(past + later)
    assert set(full) == {1, 2} and (full[1]["churned"], full[2]["churned"]) == (False, True)
    assert full[1]["days_since_last_order"] == 50 and full[1]["n_orders"] == 2 and full[1]["refund_share"] == 0.5
    assert full[2]["refund_share"] == 0 and full[2]["log_signup_age"] == 0
    for customer, row in full.items():
        assert {f: row[f] for f in CH.FEATURES} == {f: known[customer][f] for f in CH.FEATURES}
