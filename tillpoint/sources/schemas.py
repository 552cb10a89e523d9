"""Declared schemas of the twelve raw tables of the retailer's source systems.

Money is decimal(18,2) in the local currency, dates are ``date`` and event
times ``timestamp_ntz``. ``DIMENSIONS`` lists the tables whose size is fixed by
the business (products, postal codes, campaigns) rather than by order volume;
only those are ever broadcast, and only after a size check.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "catalog": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("segment", T.StringType()), ("color", T.StringType()), ("size", T.StringType()),
        ("price", MONEY), ("cogs", MONEY)),
    "zip_regions": _schema(("zip", T.LongType()), ("city", T.StringType()), ("region", T.StringType())),
    "campaigns": _schema(
        ("promo_id", T.StringType()), ("promo_name", T.StringType()), ("promo_type", T.StringType()),
        ("discount_value", MONEY), ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("applicable_category", T.StringType()), ("promo_channel", T.StringType()),
        ("stackable_flag", T.IntegerType()), ("min_order_value", MONEY)),
    "shoppers": _schema(
        ("customer_id", T.LongType()), ("signup_date", T.DateType()), ("gender", T.StringType()),
        ("age_group", T.StringType()), ("acquisition_channel", T.StringType())),
    "purchases": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("store_id", T.LongType()),
        ("zip", T.LongType()), ("order_date", T.DateType()), ("order_status", T.StringType()),
        ("payment_method", T.StringType()), ("device_type", T.StringType()),
        ("order_source", T.StringType()), ("updated_at", T.TimestampNTZType())),
    "basket_lines": _schema(
        ("order_id", T.LongType()), ("product_id", T.LongType()), ("quantity", T.IntegerType()),
        ("unit_price", MONEY), ("discount_amount", MONEY), ("promo_id", T.StringType()),
        ("promo_id_2", T.StringType()), ("ingested_at", T.TimestampNTZType())),
    "order_payments": _schema(
        ("order_id", T.LongType()), ("payment_value", MONEY), ("installments", T.IntegerType())),
    "deliveries": _schema(
        ("order_id", T.LongType()), ("ship_date", T.DateType()), ("delivery_date", T.DateType()),
        ("shipping_fee", MONEY)),
    "refunds": _schema(
        ("return_id", T.StringType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("return_date", T.DateType()), ("return_reason", T.StringType()),
        ("return_quantity", T.IntegerType()), ("refund_amount", MONEY)),
    "ratings": _schema(
        ("review_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("customer_id", T.LongType()), ("review_date", T.DateType()), ("rating", T.IntegerType())),
    "stock_snapshots": _schema(
        ("product_id", T.LongType()), ("store_id", T.LongType()), ("snapshot_date", T.DateType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()), ("category", T.StringType()),
        ("stock_on_hand", T.LongType()), ("units_sold", T.LongType()), ("stockout_days", T.IntegerType()),
        ("stockout_flag", T.IntegerType()), ("overstock_flag", T.IntegerType()),
        ("fill_rate", T.DoubleType()), ("sell_through_rate", T.DoubleType())),
    "site_traffic": _schema(
        ("date", T.DateType()), ("store_id", T.LongType()), ("traffic_source", T.StringType()),
        ("sessions", T.LongType()), ("unique_visitors", T.LongType()), ("page_views", T.LongType()),
        ("bounce_rate", T.DoubleType()), ("avg_session_duration_sec", T.DoubleType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables bounded by the business, not by order volume.
DIMENSIONS = frozenset({"catalog", "zip_regions", "campaigns"})
