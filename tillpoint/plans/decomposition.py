"""Return-rate decomposition and short forecast jobs over a table root."""

from __future__ import annotations

from ..operators import decompose as D
from . import context


def _series(spark, root):
    t, p = context(spark, root)
    return D.category_return_series(t.refunds, p.lines, p.orders, t.dim("catalog"))


def stl_decompose(spark, root):
    return D.stl_decompose(_series(spark, root))


def decomposition_summary(spark, root):
    return D.decomposition_summary(D.classical_parts(_series(spark, root)))


def residual_anomalies(spark, root):
    return D.residual_anomalies(D.classical_parts(_series(spark, root)))


def drift_forecast(spark, root):
    return D.drift_forecast(_series(spark, root))


def holt_winters_forecast(spark, root):
    return D.holt_winters_forecast(_series(spark, root))
