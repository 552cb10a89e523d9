import os

from pyspark.sql import functions as F

from tillpoint.operators.prep import current_orders
from tillpoint.sources.tables import Tables
from tillpoint.streaming import daily_revenue as S

from .compare import assert_same, duck


def _land(lines, landing, lo, hi, n):
    """Land slices lo..hi-1 of n equal arrival-time slices as separate files."""
    ranked = lines.withColumn("_s", F.ntile(n).over(__import__("pyspark.sql").sql.Window.orderBy("ingested_at")))
    for i in range(lo, hi):
        ranked.where(F.col("_s") == i + 1).drop("_s").coalesce(1).write.parquet(os.path.join(landing, f"slice={i:03d}"))


def test_stream_equals_batch_when_old_files_land_last(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    orders = current_orders(t.purchases)
    # Repeat some lines into a later slice too, so repeats cross batch boundaries.
    lines = t.basket_lines.unionByName(t.basket_lines.where(F.col("order_id") % 7 == 0))
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    _land(lines, landing, 3, 6, 6)
    S.start(spark, os.path.join(landing, "*"), orders, table, ckpt).awaitTermination()
    first = S.read_table(spark, table).count()
    assert first > 0
    # A restart from the same checkpoint picks up only the newly landed files, here the oldest lines.
    _land(lines, landing, 0, 3, 6)
    S.start(spark, os.path.join(landing, "*"), orders, table, ckpt, files_per_batch=2).awaitTermination()
    got = S.read_table(spark, table)
    assert_same(got, duck(small_root, S.STREAMING_DAILY_REVENUE_SQL), ["store_id", "order_date"])
    assert_same(S.daily_revenue_batch(t.basket_lines, orders), duck(small_root, S.STREAMING_DAILY_REVENUE_SQL),
                ["store_id", "order_date"])


def test_replayed_batch_is_idempotent(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    orders = current_orders(t.purchases)
    table = str(tmp_path / "table")
    sink = S.add_batch(table, orders)
    sink(t.basket_lines.where(F.col("order_id") % 2 == 0), 0)
    sink(t.basket_lines, 1)
    sink(t.basket_lines, 1)  # the same batch again, as after a restart
    assert_same(S.read_table(spark, table), duck(small_root, S.STREAMING_DAILY_REVENUE_SQL), ["store_id", "order_date"])
