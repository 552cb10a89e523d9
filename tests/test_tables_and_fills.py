"""CSV tables, and features that learn from training rows."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from tillpoint.operators import covariates, features
from tillpoint.sources.schemas import SCHEMAS
from tillpoint.sources.tables import Tables

DAY = dt.date(2019, 12, 31)


def test_csv_fields_that_cannot_be_read_are_null(spark, tmp_path):
    # Made-up returns; the second has a quantity in words and no amount.
    header = ",".join(f.name for f in SCHEMAS["refunds"].fields)
    rows = {"return_id": ("R1", "R2"), "order_id": ("7", "8"), "return_quantity": ("2", "two"), "refund_amount": ("10.50", "")}
    lines = [",".join(rows.get(name, ("", ""))[i] for name in header.split(",")) for i in (0, 1)]
    (tmp_path / "refunds.csv").write_text("\n".join([header, *lines]) + "\n")
    table = Tables(spark, str(tmp_path), fmt="csv").refunds
    assert table.schema.fieldNames() == SCHEMAS["refunds"].fieldNames()
    got = table.orderBy("return_id").select("return_id", "order_id", "return_quantity", "refund_amount").collect()
    assert [tuple(r) for r in got] == [("R1", 7, 2, Decimal("10.50")), ("R2", 8, None, None)]


def test_month_means_use_all_years(spark):
    rows = [(1, dt.date(2020, 1, 1), 10.0), (1, dt.date(2021, 1, 5), 30.0), (1, dt.date(2020, 2, 1), 5.0), (2, dt.date(2020, 1, 1), 1.0)]
    means = features.month_means(spark.createDataFrame(rows, "store_id long, date date, revenue double"))
    assert {(r[0], r[1]): r[2] for r in means.collect()} == {(1, 1): 20.0, (1, 2): 5.0, (2, 1): 1.0}


def test_trend_and_logs_floor_at_zero(spark):
    names = [f"{features.TARGET}_{c}" for c in ("lag_7", "lag_30", "lag_365", "roll_mean_7", "roll_mean_30")]
    rows = [(DAY, *[-5.0] * 5), (DAY + dt.timedelta(11), *[math.e - 1] * 5), (DAY + dt.timedelta(12), *[None] * 5)]
    frame = spark.createDataFrame(rows, "date date, " + ", ".join(f"{n} double" for n in names))
    got = features.trend_and_logs(frame).orderBy("date").collect()
    assert [r["trend_days"] for r in got] == [0.0, 10.0, 11.0]
    for n in names:
        assert [r[f"log_{n}"] for r in got] == [0.0, pytest.approx(1.0), None]


def test_fill_uses_the_last_training_rows_of_the_same_store(spark):
    schema = "store_id long, date date, x double"
    train = [(1, DAY + dt.timedelta(i), x) for i, x in enumerate([100.0, 2.0, None, 4.0])] + [(2, DAY, 9.0)]
    future = [(1, DAY + dt.timedelta(9), None), (1, DAY + dt.timedelta(10), 7.0), (2, DAY + dt.timedelta(9), None), (3, DAY, None)]
    filled = covariates.fill_from_trailing(spark.createDataFrame(future, schema), spark.createDataFrame(train, schema), ["x"], n=3)
    assert [r["x"] for r in filled.orderBy("store_id", "date").collect()] == [3.0, 7.0, 9.0, None]
