"""Traffic that runs past the last sale must not repeat horizon days."""

import datetime

from tillpoint.operators.covariates import project_web_traffic, traffic_features_with_projection


def test_traffic_past_the_last_sale_gives_one_row_a_day(spark):
    last_sale = datetime.date(2022, 12, 31)
    day = lambda i: last_sale + datetime.timedelta(days=i)
    rows = [(day(i), 1, "organic", 100 + i, 90, 300, 0.4, 60.0) for i in range(-800, 4)]
    traffic = spark.createDataFrame(rows, "date date, store_id bigint, traffic_source string, sessions bigint, unique_visitors bigint, "
                                          "page_views bigint, bounce_rate double, avg_session_duration_sec double")
    horizon = spark.createDataFrame([(day(i),) for i in range(1, 549)], "date date")
    projected = project_web_traffic(traffic, horizon, 548)
    got = {r["date"]: r["sessions"] for r in projected.collect()}
    assert projected.count() == len(got) == 548
    # Every day is projected from the year before; as a source, an actual day wins over its projection.
    assert [got[day(i)] for i in (1, 3, 366, 368)] == [100 + 1 - 365, 100 + 3 - 365, 101, 103]
    grid = horizon.selectExpr("CAST(1 AS bigint) AS store_id", "date")
    assert traffic_features_with_projection(traffic, projected, grid).count() == 548
