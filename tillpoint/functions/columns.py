"""Reusable column expressions: labels, money, ratios and right-closed bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_SUM = T.DecimalType(38, 2)


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased label, so 'Email ' and 'email' are one value."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def money(c: str | Column) -> Column:
    """Cast a money expression to the summed money type decimal(38,2)."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY_SUM)


def line_revenue() -> Column:
    """Gross line revenue, quantity times unit price, before any discount."""
    return (F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("unit_price")).cast(MONEY_SUM)


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b as double; null when b is 0 or null (never raises)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(a.cast("double"), b.cast("double"))


def unknown(c: str) -> Column:
    """Null label shown as 'Unknown'."""
    return F.coalesce(F.col(c), F.lit("Unknown"))


def band_label(lo, hi) -> str:
    def fmt(v):
        if v == float("inf"):
            return "inf"
        return f"{v:g}" if isinstance(v, float) else str(v)
    return f"({fmt(lo)},{fmt(hi)}]"


def right_closed_bands(c: str | Column, edges: Sequence[float], labels: Sequence[str] | None = None
                       ) -> tuple[Column, Column]:
    """Label and 0-based index of the right-closed bin (lo, hi] holding ``c``.

    Values at or below the first edge, above the last, or null get null in both.
    """
    c = F.col(c) if isinstance(c, str) else c
    labels = list(labels) if labels else [band_label(edges[i], edges[i + 1]) for i in range(len(edges) - 1)]
    label = None
    idx = None
    for i in range(len(edges) - 1):
        cond = (c > F.lit(edges[i])) & (c <= F.lit(edges[i + 1])) if edges[i + 1] != float("inf") else (c > F.lit(edges[i]))
        label = F.when(cond, F.lit(labels[i])) if label is None else label.when(cond, F.lit(labels[i]))
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    return label, idx


def first_of_month(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def weekday0(c: str | Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(F.col(c) if isinstance(c, str) else c)
