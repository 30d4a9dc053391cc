"""Report workbooks ingested as they arrive, merged into the flat sales table.

The grid rows of each workbook arrive together in one file (the decoder
writes one file per workbook). Each micro-batch flattens its workbooks on
their own — a header never pairs with another workbook's products — and
merges the lines into the stored table by whole-line identity, keeping the
smallest ``ord`` of every copy ever seen.

The stored table is partitioned by sale month. A batch rewrites only the
months its lines fall in (dynamic partition overwrite): it reads those
partitions, unions its own lines, keeps one row per distinct line, stores
the result in the checkpoint folder (so the write does not read what it
overwrites) and replaces those partitions. Replaying a batch, or receiving
a workbook twice, yields the same table. Orphan product rows are written
to a quarantine table partitioned by workbook, also replace-on-replay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesline.operators import reports
from salesline.session import Scratch, checkpoint_root
from salesline.sources.sinks import materialize
from salesline.streaming.common import path_exists, trigger_options

GRID = T.StructType([
    T.StructField("file_no", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])
PART = "sale_month"


NO_MONTH = "none"


def _month(df: DataFrame) -> DataFrame:
    """Partition value: the sale month, or a sentinel for lines without a date (never null)."""
    return df.withColumn(PART, F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit(NO_MONTH)))



def merge_lines(spark: SparkSession, new_lines: DataFrame, table: str) -> None:
    """Merge flattened lines into the month-partitioned flat table at ``table``."""
    checkpoint_root(spark)
    new = _month(new_lines)
    merged = new
    if path_exists(spark, table):
        months = new.select(PART).distinct()
        stored = spark.read.parquet(table).join(months, PART, "left_semi")
        merged = stored.select(*new.columns).unionByName(new)
    merged = materialize(reports.dedupe_lines(merged), "report_merge")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(table))


def _ingest_batch(table: str, quarantine: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with Scratch(spark):
            # A workbook may be delivered twice within one batch.
            grid = materialize(batch.dropDuplicates(["file_no", "row_no"]), "report_batch")
            lines, orphans = reports.flatten_reports(grid, store=lambda df: materialize(df, "report_paired"))
            (orphans.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("file_no").parquet(quarantine))
            merge_lines(spark, lines, table)
    return run



def start_report_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Stream workbook grids (one file per workbook) from ``source`` into the flat table."""
    reader = spark.readStream.schema(GRID)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_ingest_batch(table, quarantine)).trigger(**trigger_options(every)).start())


def read_flat_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged flat sales lines, without the partition column."""
    return spark.read.parquet(table).drop(PART)


def quarantine_path(root: str) -> str:
    return os.path.join(root, "quarantine_orphan_rows")
