"""Churn risk: how likely a buying customer is not to order again in the usual time.

A customer has churned at a date when no order follows within ``horizon`` days,
three quarters of all gaps between orders. The model learns from the customers'
state two horizons before the last order, whose outcome is fully known one
horizon later, so testing it there is free of look-ahead. Features are sums and
extremes per customer over events up to the date, so one shuffle of orders by
customer gives them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (90, 180, 365)
FEATURES = ("log_recency", "log_age", "log_orders", "log_gap", "recency_to_gap", "log_value", "refund_share", "log_signup_age",
            *(f"log_orders_{d}" for d in RECENT_DAYS))


def customer_events(orders: DataFrame, order_values: DataFrame, refunds: DataFrame) -> DataFrame:
    """(customer_id, order_date, value, return_dates) for every order of a known customer.

    ``orders`` are current records; orders without lines have the value 0.
    """
    returns = refunds.groupBy("order_id").agg(F.min("return_date").alias("first_return"))
    return (orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
            .join(order_values.select("order_id", F.col("order_value").cast("double").alias("value")), "order_id", "left")
            .join(returns, "order_id", "left").select("customer_id", "order_date", F.coalesce("value", F.lit(0.0)).alias("value"), "first_return"))


def state_at(events: DataFrame, shoppers: DataFrame, as_of: dt.date, horizon: int, known: bool = True) -> DataFrame:
    """Features and outcome of each customer with an order on or before ``as_of``.

    ``churned`` is null unless the outcome is ``known``, that is, the data reach
    ``horizon`` days further. Features read nothing dated after ``as_of``.
    """
    day = F.lit(as_of)
    before = F.col("order_date") <= day
    count = lambda condition: F.count(F.when(condition, 1))
    sums = events.groupBy("customer_id").agg(
        count(before).alias("n_orders"), F.max(F.when(before, F.col("order_date"))).alias("last"), F.min("order_date").alias("first"),
        F.sum(F.when(before, F.col("value"))).alias("value"), count(before & (F.col("first_return") <= day)).alias("n_returned"),
        count(~before & (F.col("order_date") <= F.date_add(day, horizon))).alias("n_next"),
        *(count(before & (F.col("order_date") > F.date_sub(day, d))).alias(f"n_{d}") for d in RECENT_DAYS)).where("n_orders > 0")
    signups = shoppers.groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
    rows = sums.join(signups, "customer_id", "left")
    recency, age = F.datediff(day, "last"), F.datediff(day, "first")
    gap = F.datediff("last", "first") / F.greatest(F.col("n_orders") - 1, F.lit(1))
    log = lambda c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))
    signed_up = F.when(F.col("signup_date") <= day, F.datediff(day, "signup_date"))
    return rows.select(
        day.alias("as_of"), "customer_id", recency.alias("days_since_last_order"), "n_orders",
        (F.col("n_next") == 0 if known else F.lit(None).cast("boolean")).alias("churned"),
        log(recency).alias("log_recency"), log(age).alias("log_age"), log(F.col("n_orders")).alias("log_orders"), log(gap).alias("log_gap"),
        F.when(F.col("n_orders") > 1, recency / (recency + gap + 1)).otherwise(0.5).alias("recency_to_gap"),
        log(F.col("value")).alias("log_value"), (F.col("n_returned") / F.col("n_orders")).alias("refund_share"),
        log(signed_up).alias("log_signup_age"), *(log(F.col(f"n_{d}")).alias(f"log_orders_{d}") for d in RECENT_DAYS))


def fit_churn(rows: DataFrame) -> PipelineModel:
    """A logistic model of ``churned`` on the features of ``state_at``."""
    label = rows.withColumn("label", F.col("churned").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(regParam=1e-3)]).fit(label)


def score_churn(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows).withColumn("churn_probability", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("as_of", "customer_id", "days_since_last_order", "n_orders", "churned", "churn_probability")
