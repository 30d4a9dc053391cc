"""Profiling operators: summaries, null counts, cardinalities and consistency checks.

They are the checks a data team runs before and after each cleaning run.
Every one is a single aggregation (partial on the map side, so a hot key or a
hot value does not concentrate work) or a short chain of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.operators.ordering import column_percentiles
from salesline.sources.sinks import materialize

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")


def exact_mean(x) -> Column:
    """Mean as a double; averaging a decimal would round it to a few more digits than its own."""
    return F.sum(x).cast("double") / F.count(x)


def _stats_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, max of each column, one row per column."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            exact_mean(x).alias(f"{c}__mean"),
            F.stddev_samp(x.cast("double")).alias(f"{c}__std"),
            F.min(x).cast("double").alias(f"{c}__min"),
            F.max(x).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))


_STATS_SCHEMA = ("column_name string, count bigint, mean double, std double, min double, max double")


def describe_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Summary statistics per numeric column.

    Quartiles interpolate between order statistics (1, 2, 3, 10 has median
    2.5). With ``approx`` they come from ``percentile_approx`` (a value of the
    column within about ``count / accuracy`` positions of the exact one), which
    needs one pass and no sort. The exact form reads one summary row
    (five numbers per column) on the driver.
    """
    if approx:
        stats = _stats_row(df, cols)
        arr = F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias("q"))
            for c in cols
        ])
        qs = df.agg(arr.alias("a")).select(F.inline("a")).select(
            "column_name", *[F.col("q")[i].alias(n) for i, n in enumerate(QUARTILE_NAMES)])
    else:
        aggs = []
        for c in cols:
            x = F.col(c)
            aggs += [F.count(x).alias(f"{c}__count"), exact_mean(x).alias(f"{c}__mean"),
                     F.stddev_samp(x.cast("double")).alias(f"{c}__std"), F.min(x).cast("double").alias(f"{c}__min"),
                     F.max(x).cast("double").alias(f"{c}__max")]
        row = df.agg(*aggs).first()
        stats = df.sparkSession.createDataFrame(
            [(c, row[f"{c}__count"], row[f"{c}__mean"],
              row[f"{c}__std"] if row[f"{c}__count"] >= 2 else None, row[f"{c}__min"], row[f"{c}__max"])
             for c in cols], _STATS_SCHEMA)
        qs = column_percentiles(df, cols, QUARTILES, QUARTILE_NAMES)
    # Both sides hold one row per column: a join of two tiny tables.
    return stats.join(F.broadcast(qs), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *QUARTILE_NAMES, "max")


def non_null_counts(df: DataFrame, cols: Sequence[str] | None = None, with_rows: bool = False) -> DataFrame:
    """(column_name, non_null) for every column; with ``with_rows`` also the row count."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in cols], F.count(F.lit(1)).alias("_rows"))
    extra = [F.col("_rows").alias("rows")] if with_rows else []
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null"), *extra)
                    for c in cols])
    return wide.select(F.inline(arr))


def table_shape(df: DataFrame) -> DataFrame:
    """Rows, columns, rows with a null invoiced amount and rows with a zero net."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.count_if(F.col("invoiced").isNull()).alias("null_invoiced_rows"),
        F.count_if(F.col("net") == 0).alias("zero_net_rows"),
    )


def cardinalities(df: DataFrame, cols: Sequence[str], approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct values per column, null counting as one more value when present.

    The exact form counts distinct one-field structs (a null inside a struct
    is a value); Spark plans it as one expand-and-aggregate over all columns.
    The approximate form is a HyperLogLog sketch per column plus a null flag.
    """
    if approx:
        aggs = [(F.approx_count_distinct(F.col(c), rsd)
                 + F.max(F.col(c).isNull().cast("long"))).alias(c) for c in cols]
    else:
        aggs = [F.count_distinct(F.struct(F.col(c))).alias(c) for c in cols]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("distinct_values"))
                    for c in cols])
    return wide.select(F.inline(arr))


def grouped_non_null_counts(df: DataFrame, key: str) -> DataFrame:
    """Per non-null key, the non-null count of every other column, under its own name."""
    others = [c for c in df.columns if c != key]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count(F.col(c)).alias(c) for c in others])


def _first_non_null(col: str, order: str = "line_pos"):
    """First non-null value of ``col`` in ``order`` (null if all are null)."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def partly_missing_lines(df: DataFrame, min_present: int = 2, with_name: bool = False) -> DataFrame:
    """Products whose product line is null on some rows and present on at least ``min_present``."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count("product_line").alias("rows_with_line")]
    if with_name:
        aggs.append(_first_non_null("product_name").alias("product_name"))
    out = df.groupBy("product_id").agg(*aggs).where(
        (F.col("rows_with_line") < F.col("rows")) & (F.col("rows_with_line") >= min_present))
    return out


def missing_line_summary(marked: DataFrame) -> DataFrame:
    """Distinct products and rows still lacking a product line."""
    return marked.where(F.col("product_line").isNull()).agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("lines"),
    )


def group_size_median(df: DataFrame, key: str, counted: str) -> DataFrame:
    """Interpolated median, over the keys, of each key's non-null ``counted`` values.

    Always one row; the median is null when there are no keys.
    """
    sizes = materialize(df.groupBy(key).agg(F.count(counted).alias("n")), "group-sizes")
    med = column_percentiles(sizes, ["n"], [0.5], ["median_lines"])
    return med.agg(F.max("median_lines").alias("median_lines"))
