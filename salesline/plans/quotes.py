"""Quote loading jobs and calendar maintenance.

``load_quote_lines`` is the load: conform the lines, quarantine the
rejected ones with their reasons, add the calendar rows their dates need,
and append the kept lines whose (sale, product) pair is not stored yet.
A warehouse here is a folder with one Parquet folder per table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.config import ENRICHMENT
from salesline.operators import quotes
from salesline.operators.cleaning import clean_sales
from salesline.plans.enrichment import _MONTHS, enrich_ctes
from salesline.schemas import CALENDAR_COLUMNS, FACT_QUOTE, QUOTE_AMOUNTS
from salesline.session import new_work_dir
from salesline.sources.sinks import write_parquet
from salesline.sources.tables import calendar_loaded, flat_sales, proforma_lines

# Dates of a calendar lookup as typed by a person: padded, unpadded, and not a date.
DEFAULT_LOOKUP_DATES = ("2016-05-06", "2016-05-4", "2016-06-05", "2016-13-45")


def quote_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quote lines that break the quote table's types, not-nulls or widths, with every reason."""
    return quotes.schema_violations(proforma_lines(spark, folder))


def quote_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quote (sale, product) pairs on more than one line, or lacking a product."""
    return quotes.key_violations(proforma_lines(spark, folder))


def quote_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Quote dates without a calendar row and unknown departments."""
    return quotes.orphans(proforma_lines(spark, folder), calendar_loaded(spark, folder))


def init_quote_warehouse(spark: SparkSession, target: str, calendar: DataFrame) -> None:
    """Create an empty quote fact table and a time dimension holding ``calendar``."""
    spark.createDataFrame([], FACT_QUOTE).write.mode("overwrite").parquet(os.path.join(target, "fact_quote"))
    calendar.select(*CALENDAR_COLUMNS).write.mode("overwrite").parquet(os.path.join(target, "dim_time"))


def load_quote_lines(lines: DataFrame, target: str) -> DataFrame:
    """Load quote lines into the warehouse at ``target``; return the kept lines."""
    spark = lines.sparkSession
    load_id = uuid.uuid4().hex[:12]
    kept, rejected = quotes.conform(lines)
    rejected.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(
        os.path.join(target, "quarantine_quotes"))
    # The kept lines feed the fact append and the caller: store them once.
    kept = write_parquet(kept, os.path.join(target, "_loads", load_id))

    time_path = os.path.join(target, "dim_time")
    calendar = spark.read.parquet(time_path)
    quotes.missing_dates(calendar, lines).select(*CALENDAR_COLUMNS).write.mode("append").parquet(time_path)

    fact_path = os.path.join(target, "fact_quote")
    stored = spark.read.parquet(fact_path)
    quotes.pairs_not_in(kept, stored).select(*FACT_QUOTE.fieldNames()).write.mode("append").parquet(fact_path)
    return kept


def load_quotes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the quote lines into a warehouse whose calendar is the loaded one; the kept lines."""
    target = target or new_work_dir(spark, "quote_warehouse")
    init_quote_warehouse(spark, target, calendar_loaded(spark, folder))
    return load_quote_lines(proforma_lines(spark, folder), target)


def fact_quote_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The quote fact table after loading the quote lines into an empty warehouse."""
    target = target or new_work_dir(spark, "quote_warehouse")
    init_quote_warehouse(spark, target, calendar_loaded(spark, folder))
    load_quote_lines(proforma_lines(spark, folder), target)
    return spark.read.parquet(os.path.join(target, "fact_quote"))


def insert_missing_dates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The warehouse calendar after adding every sale or quote date it lacked."""
    path = os.path.join(target or new_work_dir(spark, "calendar"), "dim_time")
    calendar = calendar_loaded(spark, folder).select(*CALENDAR_COLUMNS)
    calendar.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    new = quotes.missing_dates(stored, flat_sales(spark, folder), proforma_lines(spark, folder))
    new.select(*CALENDAR_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def calendar_dates_lookup(spark: SparkSession, folder: str, dates=DEFAULT_LOOKUP_DATES) -> DataFrame:
    """Calendar rows of the given dates (text 'Y-M-D', padding optional)."""
    texts = spark.createDataFrame([(t,) for t in dates], "text string")
    return quotes.calendar_lookup(calendar_loaded(spark, folder), quotes.parse_date_texts(texts))


# ---------------------------------------------------------------- SQL forms

_REASON_LIST = ("list_filter(["
            + ", ".join([f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in
                         ("sale_id", "client_id", "client_name", "product_id")]
                        + [f"CASE WHEN length({c}) > 255 THEN 'length:{c}' END" for c in
                           ("client_id", "client_name", "project_id", "product_id")]
                        + ["CASE WHEN vendor_id IS NOT NULL AND vendor_id <> floor(vendor_id) "
                           "THEN 'cast:vendor_id' END"])
            + "], lambda x: x IS NOT NULL)")
_REASONS = f"list_sort(list_distinct({_REASON_LIST}))"

QUOTE_SCHEMA_VIOLATIONS_SQL = f"""
SELECT * FROM (SELECT *, {_REASONS} AS reasons FROM proforma_lines) WHERE len(reasons) > 0
"""

QUOTE_KEY_VIOLATIONS_SQL = """
WITH w AS (SELECT *, count(*) AS n FROM proforma_lines GROUP BY ALL)
SELECT sale_id, product_id, sum(n)::BIGINT AS lines, count(*) AS distinct_lines FROM w
GROUP BY sale_id, product_id HAVING product_id IS NULL OR sum(n) > 1
"""

QUOTE_ORPHANS_SQL = """
SELECT 'sale_date' AS column_name, strftime(sale_date, '%Y-%m-%d') AS key_value, count(*) AS lines
FROM proforma_lines p WHERE sale_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM calendar_loaded c WHERE c.sale_date = p.sale_date) GROUP BY sale_date
UNION ALL
SELECT 'department_id', department_id::VARCHAR, count(*) FROM proforma_lines
WHERE department_id IS NOT NULL AND department_id NOT BETWEEN 1 AND 7 GROUP BY department_id
"""

_KEPT_SELECT = ", ".join(
    "vendor_id::INTEGER AS vendor_id" if c == "vendor_id"
    else f"TRY_CAST({c}::VARCHAR AS DECIMAL(18,4)) AS {c}" if c in QUOTE_AMOUNTS else c
    for c in FACT_QUOTE.fieldNames())

LOAD_QUOTES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM proforma_lines),
pc AS (SELECT sale_id, product_id, count(*) AS n FROM d GROUP BY sale_id, product_id),
dk AS (SELECT *, len({_REASON_LIST}) AS k FROM d),
r AS (SELECT dk.*, pc.n FROM dk JOIN pc
      ON dk.sale_id IS NOT DISTINCT FROM pc.sale_id AND dk.product_id IS NOT DISTINCT FROM pc.product_id)
SELECT {_KEPT_SELECT} FROM r
WHERE k = 0 AND n = 1 AND (department_id IS NULL OR department_id BETWEEN 1 AND 7)
"""

FACT_QUOTE_TABLE_SQL = LOAD_QUOTES_SQL

_CALENDAR_SELECT = (f"sale_date, dayname(sale_date) AS weekday, strftime(sale_date, '%U')::INTEGER AS week, "
                    f"{_MONTHS}[month(sale_date)] AS month_name, month(sale_date)::INTEGER AS month, "
                    f"quarter(sale_date)::INTEGER AS quarter, year(sale_date)::INTEGER AS year")

INSERT_MISSING_DATES_SQL = f"""
SELECT * FROM calendar_loaded
UNION ALL
SELECT {_CALENDAR_SELECT} FROM (
  SELECT DISTINCT sale_date FROM (SELECT sale_date FROM flat_sales UNION ALL SELECT sale_date FROM proforma_lines)
  WHERE sale_date IS NOT NULL AND sale_date NOT IN (SELECT sale_date FROM calendar_loaded))
"""

CALENDAR_DATES_LOOKUP_SQL = f"""
SELECT * FROM calendar_loaded WHERE sale_date IN (
  SELECT TRY_CAST(t AS DATE) FROM (VALUES {', '.join(f"('{d}')" for d in DEFAULT_LOOKUP_DATES)}) v(t)
  WHERE regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'))
"""


def quote_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and when the client of each quote line that a load keeps bought the quoted product."""
    kept, _ = quotes.conform(proforma_lines(spark, folder))
    anonymous = ENRICHMENT.anonymous_client
    return quotes.conversions(kept, clean_sales(flat_sales(spark, folder), impute=False), (anonymous, anonymous.lower()))


QUOTE_CONVERSION_SQL = f"""WITH {enrich_ctes()},
q AS ({LOAD_QUOTES_SQL})
SELECT q.sale_id, q.product_id, q.client_id, q.sale_date AS quote_date, q.net AS quoted_net,
       min(s.sale_date) AS bought_on, date_diff('day', q.sale_date, min(s.sale_date))::INTEGER AS days_to_sale
FROM q LEFT JOIN clean s ON s.client_id = q.client_id AND s.product_id = q.product_id AND s.sale_date >= q.sale_date
                        AND s.net > 0 AND s.client_id NOT IN ('o', 'O')
GROUP BY q.sale_id, q.product_id, q.client_id, q.sale_date, q.net
"""
