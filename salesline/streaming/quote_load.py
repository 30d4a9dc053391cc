"""Quote lines loaded into the quote fact table as they arrive.

A (sale, product) pair is judged on all of its lines, whichever batch they
came in: a pair accepted early and contradicted later must disappear. So
every distinct line received is kept in a ``received`` table, and the fact
table and the quarantine are rewritten per key bucket: a batch touches the
buckets of its keys, re-judges every key of those buckets from the received
lines, and replaces those buckets' partitions (dynamic partition overwrite).
Replaying a batch rewrites the same partitions with the same rows.

Missing calendar dates are appended to the time dimension; the append is an
anti-join against the stored calendar, so a replay adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesline.operators import quotes
from salesline.schemas import CALENDAR_COLUMNS, FACT_QUOTE, PROFORMA_LINES
from salesline.session import Scratch, checkpoint_root
from salesline.sources.sinks import materialize
from salesline.streaming.common import path_exists, trigger_options

BUCKET = "key_bucket"


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("sale_id", "product_id"), F.lit(buckets)).cast("int"))


def _overwrite(df: DataFrame, path: str, touched: list[int] | None = None) -> None:
    """Replace the bucket partitions of ``df``; touched buckets left without rows are emptied."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    if touched:
        present = {r[0] for r in df.select(BUCKET).distinct().collect()}
        for b in sorted(set(touched) - present):
            df.drop(BUCKET).limit(0).write.mode("overwrite").parquet(os.path.join(path, f"{BUCKET}={b}"))


def _load_batch(warehouse: str, buckets: int):
    received_path = os.path.join(warehouse, "_received_quotes")
    fact_path = os.path.join(warehouse, "fact_quote")
    quarantine_path = os.path.join(warehouse, "quarantine_quotes")
    time_path = os.path.join(warehouse, "dim_time")

    def run(batch: DataFrame, batch_id: int) -> None:
        with Scratch(batch.sparkSession):
            _load(batch)

    def _load(batch: DataFrame) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        new = materialize(_bucketed(batch.distinct(), buckets), "quote_batch")
        received = new
        if path_exists(spark, received_path):
            touched = new.select(BUCKET).distinct()
            stored = spark.read.parquet(received_path).join(touched, BUCKET, "left_semi")
            received = stored.select(*new.columns).unionByName(new)
        received = materialize(received.distinct(), "quote_received")
        _overwrite(received, received_path)

        # At most ``buckets`` values: the partitions this batch rewrites.
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        kept, rejected = quotes.conform(received.drop(BUCKET))
        _overwrite(_bucketed(kept, buckets), fact_path, touched)
        _overwrite(_bucketed(rejected, buckets), quarantine_path, touched)

        calendar = spark.read.parquet(time_path)
        new_dates = materialize(quotes.missing_dates(calendar, batch).select(*CALENDAR_COLUMNS), "quote_dates")
        new_dates.write.mode("append").parquet(time_path)
    return run



def start_quote_load(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                     files_per_batch: int | None = None, buckets: int = 16,
                     every: str | None = None) -> StreamingQuery:
    """Stream quote-line Parquet files from ``source`` into the quote warehouse at ``warehouse``.

    ``warehouse`` must already hold a ``dim_time`` table.
    """
    reader = spark.readStream.schema(PROFORMA_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_load_batch(warehouse, buckets)).trigger(**trigger_options(every)).start())


def read_quote_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored quote fact table (empty if nothing was loaded yet)."""
    path = os.path.join(warehouse, "fact_quote")
    if not path_exists(spark, path):
        return spark.createDataFrame([], FACT_QUOTE)
    return spark.read.parquet(path).select(*FACT_QUOTE.fieldNames())
