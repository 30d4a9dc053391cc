"""Row filters, projections, de-duplication and ordered heads over sales lines.

These are narrow (no shuffle) except de-duplication, which is an
aggregation with map-side combining, and ``head_rows``, a top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.functions.products import is_service_code, product_type
from salesline.operators.ordering import global_position


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_equal(col, value) -> Column:
    """``col != value`` where a null counts as different (true), as in pandas."""
    return ~_col(col).eqNullSafe(F.lit(value))


def filter_equals(df: DataFrame, col: str, value, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` equals ``value`` exactly, optionally projected."""
    out = df.where(F.col(col) == F.lit(value))
    return out.select(*keep) if keep else out


def filter_equals_frame(df: DataFrame, col: str, values: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` equals the single value held by the one-row frame ``values``.

    Used when the probe value is itself computed from the data; the one-row
    side is broadcast.
    """
    out = df.join(F.broadcast(values.select(F.col(values.columns[0]).alias("_probe"))),
                  F.col(col) == F.col("_probe")).drop("_probe")
    return out.select(*keep) if keep else out


def filter_below(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows whose ``col`` is below ``bound`` (nulls excluded)."""
    return df.where(F.col(col) < F.lit(bound))


def drop_zero_sales(df: DataFrame) -> DataFrame:
    """Remove lines with a net of exactly zero (donations); null and negative nets stay."""
    return df.where(not_equal("net", 0))


def zero_net_lines(df: DataFrame) -> DataFrame:
    """Lines whose net is exactly zero."""
    return df.where(F.col("net") == 0)


def drop_duplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Rows equal in every column but ``order_col`` become one, keeping the smallest ``order_col``.

    Nulls are equal. This is a group-by with a partial (map-side) minimum,
    so even a line repeated a million times is collapsed before the shuffle.
    """
    data_cols = [c for c in df.columns if c != order_col]
    return df.groupBy(*data_cols).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def head_rows(df: DataFrame, n: int, order_col: str = "line_pos") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a distributed top-k)."""
    return df.orderBy(order_col).limit(n)


def lines_missing_fields(df: DataFrame, cols: Sequence[str] = ("project_id", "invoiced", "client_name", "vendor_id"),
                         key: str = "line_pos") -> DataFrame:
    """One row per (line, field) where the field is null."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(key, F.explode(missing).alias("column_name"))


def ranked_below(df: DataFrame, col: str, bound, key: str = "line_pos") -> DataFrame:
    """Rows with ``col`` below ``bound``, numbered by ``col`` then ``key`` ascending."""
    rows = filter_below(df, col, bound).select(key, "sale_id", col)
    return global_position(rows, [col, key], "position").withColumn(
        "position", F.col("position").cast("int"))


def service_lines(df: DataFrame, code_prefix: str = "Z", name_prefix: str = "SERVICIO") -> DataFrame:
    """Lines that look like services, by product code or by product name."""
    code = F.coalesce(is_service_code("product_id", code_prefix), F.lit(False))
    name = F.coalesce(F.col("product_name").startswith(name_prefix), F.lit(False))
    return df.select("line_pos", "product_id", "product_name",
                     code.alias("code_service"), name.alias("name_service")).where(
        F.col("code_service") | F.col("name_service"))


def unknown_type_lines(df: DataFrame) -> DataFrame:
    """Lines whose product code maps to no known product type."""
    return df.where(product_type("product_id") == "DESCONOCIDO").select(
        "line_pos", "product_id", "product_name")


def distinct_values(df: DataFrame, col: str, predicate: Column | None = None) -> DataFrame:
    """Distinct values of ``col`` (null is one value), optionally over filtered rows."""
    if predicate is not None:
        df = df.where(predicate)
    return df.select(col).distinct()


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` (case-sensitive)."""
    return df.where(F.col(col).startswith(prefix))


def drop_rows(df: DataFrame, keys: DataFrame, on: str = "line_pos") -> DataFrame:
    """Rows whose ``on`` value is not listed in ``keys`` (an anti-join)."""
    return df.join(keys.select(on), on, "left_anti")


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a batch is null there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
