"""Daily revenue per storefront kept current from a stream of order lines.

Files may land in any order, and a line counts however late it arrives. Exact
repeats count once, even across micro-batches and restarts: accepted lines are
stored by the month of their arrival (``ingested_at``), which repeats share, so
a batch is compared only with the months that it holds itself. No line waits in
streaming state and no watermark can drop one.

Each micro-batch adds its new lines to a stored table of numbered snapshots
(``sources.storage``): batch ``b`` reads the newest committed snapshot older
than ``b`` and writes snapshot ``b + 1``. A replayed batch sees only what earlier
batches accepted and replaces its own lines and its own snapshot, so the sink is
idempotent and the result doesn't depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MONEY_SUM, line_revenue
from ..sources import storage
from ..sources.schemas import SCHEMAS

KEY = ["store_id", "order_date"]


def read_lines_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Order-line files as they land, ``files_per_batch`` to a micro-batch."""
    return (spark.readStream.schema(SCHEMAS["basket_lines"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def day_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and number of lines per (store, order date); lines of unknown orders are left out."""
    return (lines.join(orders.select("order_id", "store_id", "order_date"), "order_id").groupBy(*KEY)
            .agg(F.sum(line_revenue()).cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("n_lines")))


def _snapshot_before(spark: SparkSession, table: str, n: int) -> str | None:
    older = [v for v in storage.versions(spark, table) if v < n]
    return storage.version_path(table, older[-1]) if older else None


def _accepted(spark: SparkSession, folder: str, schema: T.StructType, months: list[str]) -> DataFrame:
    """Accepted lines that arrived in ``months``, with the batch that brought them."""
    paths = [p for m in months if storage.exists(spark, p := f"{folder}/arrival_month={m}")]
    stored = T.StructType([*schema.fields, T.StructField("arrival_month", T.StringType()), T.StructField("batch", T.LongType())])
    if not paths:
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).option("basePath", folder).parquet(*paths)


def add_batch(table: str, orders: DataFrame):
    """foreachBatch sink: store the lines not seen before and add them to the daily totals."""
    folder = f"{table.rstrip('/')}/lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.coalesce(F.date_format("ingested_at", "yyyy-MM"), F.lit("unknown"))
        months = [r[0] for r in batch.select(month).distinct().collect()]
        seen = _accepted(spark, folder, batch.schema, months).where(F.col("batch") < batch_id)
        # EXCEPT removes repeats inside the batch too, and treats nulls as equal.
        new = batch.subtract(seen.select(*batch.columns)).withColumn("arrival_month", month).withColumn("batch", F.lit(batch_id))
        (new.hint("rebalance", "arrival_month").write.partitionBy("arrival_month", "batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(folder))
        totals = day_totals(_accepted(spark, folder, batch.schema, months).where(F.col("batch") == batch_id), orders)
        previous = _snapshot_before(spark, table, batch_id + 1)
        if previous is not None:
            totals = spark.read.parquet(previous).unionByName(totals).groupBy(*KEY).agg(
                F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("n_lines").alias("n_lines"))
        totals.write.mode("overwrite").parquet(storage.version_path(table, batch_id + 1))

    return write


def start(spark: SparkSession, landing: str, orders: DataFrame, table: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    writer = (read_lines_stream(spark, landing, files_per_batch).writeStream.foreachBatch(add_batch(table, orders))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    path = storage.latest_path(spark, table)
    if path is None:
        return spark.createDataFrame([], "store_id bigint, order_date date, revenue decimal(38,2), n_lines bigint")
    return spark.read.parquet(path)


def daily_revenue_batch(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The same result computed in one batch, for checks and backfills."""
    return day_totals(lines.distinct(), orders)


STREAMING_DAILY_REVENUE_SQL = """
WITH co AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM purchases) WHERE rn = 1)
SELECT co.store_id, co.order_date, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue, count(*) AS n_lines
FROM (SELECT DISTINCT * FROM basket_lines) l JOIN co USING (order_id) GROUP BY 1, 2"""
