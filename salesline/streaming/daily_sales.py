"""Daily sales totals kept up to date while sales lines stream in.

The totals are a streaming aggregation: Spark's state store holds, per
sale date, the running count of lines with a net and the running net
total, and its checkpoint makes every line count exactly once across
restarts. There is deliberately no watermark: a line dated years back still
updates its day (state is one small row per day, so it stays bounded by the
calendar, not by the data).

Each micro-batch emits only the days it touched ("update" mode). The sink
rewrites exactly those days' partitions of the stored table with their new
absolute totals, so replaying a batch after a failure writes the same rows
again instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesline.schemas import FLAT_SALES, MONEY_SUM


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines with a net and the net total per sale date (works on batch and streaming frames)."""
    return lines.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.count("net").alias("lines"), F.sum("net").alias("total"))


def _upsert_days(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("total", F.coalesce(F.col("total"), F.lit(0).cast(MONEY_SUM)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sale_date").parquet(table))
    return write


def start_daily_sales(spark: SparkSession, source: str, table: str, checkpoint: str,
                      files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Stream Parquet files of sales lines from ``source`` into the daily totals at ``table``."""
    reader = spark.readStream.schema(FLAT_SALES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = daily_totals(reader.parquet(source))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_days(table)))
    # Without an interval: process what is available and stop; with one, keep running.
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The stored daily totals with the average per line (0 for a day without nets)."""
    stored = spark.read.parquet(table)
    return stored.select(
        F.col("sale_date").cast("date").alias("sale_date"),
        F.col("lines").cast("long").alias("lines"),
        F.col("total").cast(MONEY_SUM).alias("total"),
        F.when(F.col("lines") == 0, F.lit(0.0)).otherwise(
            F.col("total").cast("double") / F.col("lines").cast("double")).alias("average"),
    )
