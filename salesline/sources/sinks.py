"""Writing tables: Parquet folders for intermediate and warehouse tables, CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Whether Spark removes the shuffle files of a query when it ends, not when the driver's garbage is collected.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
                  compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Reading back cuts the lineage: later stages start from the stored files,
    so a lost executor re-reads them instead of recomputing the whole chain.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def materialize(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Store ``df`` once in a fresh folder under the checkpoint folder and return it read back.

    Used where a result feeds several branches or must not be recomputed
    differently: unlike ``checkpoint()``, the input is computed only once.
    Its shuffle files are removed as soon as it is stored. A ``lasting``
    result stays when the innermost ``Scratch`` scope ends.
    """
    from salesline.session import Scratch, new_work_dir

    spark = df.sparkSession
    path = new_work_dir(spark, name)
    scope = Scratch.active(around=lasting)
    if scope is not None:
        scope.record(path)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return write_parquet(df, path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
