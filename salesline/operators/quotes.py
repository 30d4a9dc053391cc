"""Quote lines: conforming them to the quote fact table, and the calendar they need.

The quote table's rules (declared types, not-null columns, text widths,
one row per (sale, product)) are checked as data: every rejected line is
kept with all its reasons, so a load can quarantine instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.config import DEPARTMENT_NAMES
from salesline.functions.calendar import calendar_rows, parse_date
from salesline.schemas import FACT_QUOTE, MONEY, QUOTE_AMOUNTS, QUOTE_NOT_NULL, QUOTE_TEXT_COLUMNS, QUOTE_TEXT_LIMIT
from salesline.sources.sinks import materialize

QUOTE_KEY = ["sale_id", "product_id"]


def _whole(c: Column) -> Column:
    return c == F.floor(c)


def schema_reasons(limit: int = QUOTE_TEXT_LIMIT) -> Column:
    """Sorted, distinct reasons a quote line breaks the table's types, not-nulls and widths."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in QUOTE_NOT_NULL]
    reasons += [F.when(F.length(c) > limit, F.lit(f"length:{c}")) for c in QUOTE_TEXT_COLUMNS]
    reasons.append(F.when(F.col("vendor_id").isNotNull() & ~_whole(F.col("vendor_id")), F.lit("cast:vendor_id")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))


def schema_violations(lines: DataFrame) -> DataFrame:
    """Every line with at least one schema reason, repeated lines repeated."""
    return lines.withColumn("reasons", schema_reasons()).where(F.size("reasons") > 0)


def key_violations(lines: DataFrame) -> DataFrame:
    """(sale, product) pairs on more than one line, or without a product.

    Two aggregations, both partial on the map side: whole lines first (so
    exact repeats collapse), then pairs.
    """
    whole = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    pairs = whole.groupBy(*QUOTE_KEY).agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    return pairs.where(F.col("product_id").isNull() | (F.col("lines") > 1))


def known_departments() -> Column:
    lo, hi = min(DEPARTMENT_NAMES), max(DEPARTMENT_NAMES)
    return F.col("department_id").between(lo, hi)


def orphans(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quote dates without a calendar row and unknown departments, with their line counts."""
    dates = calendar.select("sale_date").distinct()
    no_date = (
        lines.where(F.col("sale_date").isNotNull()).join(dates, "sale_date", "left_anti")
        .groupBy("sale_date").agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit("sale_date").alias("column_name"),
                F.date_format("sale_date", "yyyy-MM-dd").alias("key_value"), "lines")
    )
    bad_dept = (
        lines.where(F.col("department_id").isNotNull() & ~known_departments())
        .groupBy("department_id").agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit("department_id").alias("column_name"),
                F.col("department_id").cast("string").alias("key_value"), "lines")
    )
    return no_date.unionByName(bad_dept)


def conform(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept lines typed as the quote table, rejected distinct lines with their reasons).

    Equal lines count once. A line is rejected for a schema reason, for an
    unknown department, for a number that its column cannot hold, or because
    its (sale, product) pair is on two or more distinct lines (then every
    line of the pair is rejected).
    """
    typed = {"vendor_id": F.col("vendor_id").try_cast("int"),
             **{c: F.col(c).try_cast(MONEY) for c in QUOTE_AMOUNTS}}
    distinct = lines.distinct()
    pair_lines = distinct.groupBy(*QUOTE_KEY).agg(F.count(F.lit(1)).alias("_pair_lines"))
    checked = _with_pair_counts(distinct, pair_lines)
    reasons = F.array_sort(F.array_compact(F.concat(
        schema_reasons(),
        F.array(F.when(F.col("department_id").isNotNull() & ~known_departments(), F.lit("range:department_id")),
                F.when(F.col("_pair_lines") > 1, F.lit("key:duplicate_pair")),
                *[F.when(F.col(c).isNotNull() & x.isNull(), F.lit(f"range:{c}")) for c, x in typed.items()]),
    )))
    checked = materialize(checked.withColumn("reasons", reasons).drop("_pair_lines"), "checked_quotes")
    rejected = checked.where(F.size("reasons") > 0)
    kept = checked.where(F.size("reasons") == 0).select(*[
        typed.get(c, F.col(c)).alias(c) for c in FACT_QUOTE.fieldNames()])
    return kept, rejected


def _with_pair_counts(distinct: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Attach each line's count of distinct lines sharing its (sale, product) pair, nulls matching."""
    p = pair_lines.select(*[F.col(k).alias(f"_p_{k}") for k in QUOTE_KEY], "_pair_lines")
    cond = None
    for k in QUOTE_KEY:
        c = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
        cond = c if cond is None else cond & c
    return distinct.join(p, cond, "left").drop(*[f"_p_{k}" for k in QUOTE_KEY])


def missing_dates(calendar: DataFrame, *date_sources: DataFrame) -> DataFrame:
    """Calendar rows for the distinct non-null dates of the sources that the calendar lacks."""
    dates = None
    for src in date_sources:
        d = src.select("sale_date").where(F.col("sale_date").isNotNull())
        dates = d if dates is None else dates.unionByName(d)
    new = dates.distinct().join(calendar.select("sale_date"), "sale_date", "left_anti")
    return calendar_rows(new)


def parse_date_texts(texts: DataFrame, col: str = "text") -> DataFrame:
    """Dates from 'Y-M-D' text with optional zero padding; text that is not a date gives no row."""
    return texts.select(parse_date(col).alias("sale_date")).where(F.col("sale_date").isNotNull()).distinct()


def calendar_lookup(calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar rows for the given dates, each once."""
    return calendar.join(dates.distinct(), "sale_date", "left_semi")


def pairs_not_in(kept: DataFrame, table: DataFrame, keys: Sequence[str] = QUOTE_KEY) -> DataFrame:
    """Kept lines whose key pair is not already stored."""
    return kept.join(table.select(*keys), list(keys), "left_anti")


def conversions(quotes: DataFrame, sales: DataFrame, anonymous: Sequence[str]) -> DataFrame:
    """For each quote line the first day, from the quote's on, on which its client bought the product.

    Returns do not count as sales, nor do sales to ``anonymous`` clients. The days on which a client
    bought a product are gathered before the join, so a busy client adds no rows to it.
    """
    bought = sales.where((F.col("net") > 0) & ~F.col("client_id").isin(*anonymous)).groupBy("client_id", "product_id").agg(
        F.collect_set("sale_date").alias("days"))
    found = quotes.join(bought, ["client_id", "product_id"], "left")
    return found.select(
        "sale_id", "product_id", "client_id", F.col("sale_date").alias("quote_date"), F.col("net").alias("quoted_net"),
        F.array_min(F.filter("days", lambda day: day >= F.col("sale_date"))).alias("bought_on"),
    ).withColumn("days_to_sale", F.datediff("bought_on", "quote_date"))
