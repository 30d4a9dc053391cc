"""Warehouse jobs: each table on its own, the integrity report and the full load.

The full load (``build_sales_warehouse``) runs the chain once, stores the
enriched lines and objectives, builds the eight tables from the stored
copies, checks every key before the first warehouse write, resolves
duplicate and null primary keys (keeping the row whose first line came
first, and recording what was dropped), then drops and recreates the tables
and loads dimensions before facts. Reruns give the same tables.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.operators import enrichment, warehouse as wh
from salesline.operators.cleaning import clean_sales
from salesline.plans.enrichment import _MONTHS, enrich_ctes, enrich_flat_lines, enriched_lines
from salesline.plans.reports import ingest_reports, read_report_workbooks
from salesline.schemas import FLAT_COLUMNS
from salesline.session import new_work_dir
from salesline.sources.sinks import materialize, write_parquet
from salesline.sources.tables import read_table, seller_sheet
from salesline.sources.tables_io import append_or_create, table_exists

log = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """Raised before any warehouse write when a check the load cannot repair fails."""


def _objectives(enriched: DataFrame) -> DataFrame:
    return enrichment.monthly_objectives(enriched).select(
        "year", "month_name", "department_id", "sale_date", "target", "target_min", "target_max", "first_pos")


# Tables that read neither the vendor nor what follows from it.
VENDOR_FREE = ("dim_client", "dim_product", "dim_time")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    enriched = enriched_lines(spark, folder, vendors=name not in VENDOR_FREE)
    if name == "fact_objective":
        return wh.fact_objective(_objectives(enriched)).drop(wh.FIRST)
    builder = getattr(wh, name)
    return builder(enriched).drop(wh.FIRST)


def dim_client_table(spark: SparkSession, folder: str) -> DataFrame:
    """Client dimension: name, tiers, first and last purchase per client."""
    return _table(spark, folder, "dim_client")


def dim_vendor_table(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor dimension: distinct (code, name) pairs of the enriched lines."""
    return _table(spark, folder, "dim_vendor")


def dim_department_table(spark: SparkSession, folder: str) -> DataFrame:
    """Department dimension: distinct (code, name) pairs of the enriched lines."""
    return _table(spark, folder, "dim_department")


def dim_product_table(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: distinct (code, name, line, type) of the enriched lines."""
    return _table(spark, folder, "dim_product")


def dim_project_table(spark: SparkSession, folder: str) -> DataFrame:
    """Project dimension: whole-number net and most frequent location per code."""
    return _table(spark, folder, "dim_project")


def dim_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension: one calendar row per date with sales."""
    return _table(spark, folder, "dim_time")


def fact_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: lines summed per sale, date, project, department, client, vendor, product, flag."""
    return _table(spark, folder, "fact_sales")


def fact_objective_table(spark: SparkSession, folder: str) -> DataFrame:
    """Objective fact: whole-number monthly targets with an identity key."""
    return _table(spark, folder, "fact_objective")


def client_tier_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Clients of the client dimension per (frequency tier, volume tier); null is a tier of its own."""
    return dim_client_table(spark, folder).groupBy("frequency_tier", "volume_tier").agg(
        F.count(F.lit(1)).alias("clients"))


def _staged_tables(spark: SparkSession, folder: str, work: str) -> dict[str, DataFrame]:
    """Write the enriched lines and objectives once; build the tables from the stored copies."""
    return stage_tables(enriched_lines(spark, folder, whole=True), work)


def stage_tables(enriched: DataFrame, work: str) -> dict[str, DataFrame]:
    """Store enriched lines and objectives under ``work``, build the candidate tables and store them too.

    The checks and the load read each candidate several times.
    """
    enriched = write_parquet(enriched, os.path.join(work, "enriched_sales"), compression="zstd")
    objectives = write_parquet(_objectives(enriched), os.path.join(work, "objectives"))
    return {name: write_parquet(df, os.path.join(work, name), compression="zstd")
            for name, df in wh.build_tables(enriched, objectives).items()}


def warehouse_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of the eight tables before they are written."""
    tables = _staged_tables(spark, folder, new_work_dir(spark, "integrity"))
    return wh.integrity_checks(tables)


def resolve_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict]:
    """Check the candidate tables and resolve their primary keys.

    Returns the resolved tables (one row per non-null key, ``first_pos``
    dropped) and the violation counts found. Raises ``IntegrityError`` when
    a foreign key points nowhere or a fact lacks its client or vendor;
    resolving keys never removes a key value, so that check holds after
    resolution too.
    """
    checks = {(r.table_name, r.check_name): r.violations for r in wh.integrity_checks(tables).collect()}
    broken = {k: v for k, v in checks.items() if k[1].startswith("fk:") and v}
    if broken:
        raise IntegrityError(f"foreign keys without a referenced row: {broken}")
    nameless = {k: v for k, v in checks.items() if k[1] in ("notnull:client_id", "notnull:vendor_id") and v}
    if nameless:
        raise IntegrityError(f"facts without a client or vendor: {nameless}")
    # A table without violations has one row per key already.
    resolved = {spec.name: (wh.keep_first_per_key(tables[spec.name], spec.key) if checks[spec.name, "pk"]
                            else tables[spec.name]).drop(wh.FIRST) for spec in wh.WAREHOUSE_TABLES}
    return resolved, checks


def load_warehouse(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Check, resolve keys, reset and load the eight tables under ``target``; return row counts.

    Nothing is written when a check fails.
    """
    spark = next(iter(tables.values())).sparkSession
    resolved, _ = resolve_tables(tables)
    # Every table is dropped and recreated by its overwrite; dimensions are loaded before facts.
    counts = []
    for name in [s.name for s in wh.WAREHOUSE_TABLES]:
        stored = write_parquet(resolved[name], os.path.join(target, name), compression="zstd").count()
        dropped = tables[name].count() - stored
        if dropped:
            log.warning("%s: dropped %d rows that lacked a primary key or shared that of an earlier row", name, dropped)
        counts.append((name, stored, dropped))
    report = spark.createDataFrame(counts, "table_name string, row_count bigint, dropped bigint")
    report.write.mode("overwrite").parquet(os.path.join(target, "_load_report"))
    return spark.read.parquet(os.path.join(target, "_load_report")).select("table_name", "row_count")


def build_sales_warehouse(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the star schema from the sales lines and report each table's size."""
    target = target or new_work_dir(spark, "warehouse")
    return load_warehouse(stage_tables(enriched_lines(spark, folder, whole=True), os.path.join(target, "_staging")), target)


def append_batch(lines: DataFrame, sheet: DataFrame, target: str) -> DataFrame:
    """Add a batch of flat sales lines to the warehouse at ``target``; stored rows stay as they are.

    Tables that do not exist are created. The batch's own tables are checked before the first write;
    as each row they refer to is stored already or appended first, no foreign key can break.
    Returns, per table, the rows stored before, appended and skipped. Repeating a batch appends nothing.
    """
    spark = lines.sparkSession
    resolved, _ = resolve_tables(stage_tables(enrich_flat_lines(lines, sheet, whole=True), new_work_dir(spark, "batch")))
    counts = []
    for name in [s.name for s in wh.WAREHOUSE_TABLES]:
        path, new, before = os.path.join(target, name), materialize(resolved[name], name), 0
        fresh = new
        if table_exists(spark, path):
            stored = spark.read.parquet(path)
            before = stored.count()
            fresh = materialize(wh.rows_to_append(name, new, stored), f"{name}_new")
        appended = fresh.count()
        append_or_create(fresh, path)
        counts.append((name, before, appended, new.count() - appended))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, appended bigint, skipped bigint")


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the net of the enriched lines against the net of the sales fact, and why they differ."""
    return wh.reconcile(enriched_lines(spark, folder))


def workbooks_to_warehouse(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """From workbook files to the star schema, writing the flat, clean and enriched sales on the way."""
    target = target or new_work_dir(spark, "workbook_warehouse")
    grid = read_report_workbooks(spark, folder, os.path.join(target, "_workbooks"))
    manifest = read_table(spark, folder, "workbook_files").select("file_no", "path")
    lines = ingest_reports(manifest, grid, os.path.join(target, "_ingest")).lines
    flat = lines.withColumnRenamed("ord", "line_pos").select(*FLAT_COLUMNS)
    clean = write_parquet(clean_sales(flat), os.path.join(target, "_clean_sales"))
    enriched = enrichment.enrich_sales(clean, seller_sheet(spark, folder))
    return load_warehouse(stage_tables(enriched, os.path.join(target, "_staging")), target)


# ---------------------------------------------------------------- SQL forms

_CAL = (f"dayname(sale_date) AS weekday, strftime(sale_date, '%U')::INTEGER AS week, "
        f"{_MONTHS}[month(sale_date)] AS month_name, month(sale_date)::INTEGER AS month, "
        f"quarter(sale_date)::INTEGER AS quarter, year(sale_date)::INTEGER AS year")


def _first(col: str) -> str:
    return f"arg_min({col}, line_pos) FILTER (WHERE {col} IS NOT NULL)"


def warehouse_ctes() -> str:
    """CTEs for the eight tables (before key resolution) over the enriched lines."""
    keys = ", ".join(wh.FACT_SALES_KEYS)
    return enrich_ctes() + f""",
dim_client AS (SELECT client_id, {_first('client_name')} AS client_name, {_first('volume_tier')} AS volume_tier,
                      {_first('frequency_tier')} AS frequency_tier, min(sale_date) AS first_purchase,
                      max(sale_date) AS last_purchase
               FROM enriched WHERE client_id IS NOT NULL GROUP BY client_id),
dim_vendor AS (SELECT DISTINCT vendor_id, vendor_name FROM enriched),
dim_department AS (SELECT DISTINCT department_id, department_name FROM enriched),
dim_product AS (SELECT DISTINCT product_id, product_name, product_line, product_type FROM enriched),
ploc AS (SELECT project_id, project_location, count(*) AS n FROM enriched
         WHERE project_location IS NOT NULL GROUP BY ALL),
pbest AS (SELECT project_id, project_location FROM (
            SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY n DESC, project_location) AS r
            FROM ploc) WHERE r = 1),
dim_project AS (SELECT p.project_id, any_value(b.project_location) AS project_location,
                       trunc(coalesce(sum(p.net), 0))::BIGINT AS net
                FROM enriched p LEFT JOIN pbest b ON p.project_id IS NOT DISTINCT FROM b.project_id
                GROUP BY p.project_id),
dim_time AS (SELECT sale_date, {_CAL} FROM (SELECT DISTINCT sale_date FROM enriched WHERE sale_date IS NOT NULL)),
fact_sales AS (
  SELECT sale_id, sale_date, coalesce(sum(quantity), 0)::DOUBLE AS quantity, avg(unit_price) AS unit_price,
         coalesce(sum(gross), 0)::DECIMAL(28,4) AS gross, coalesce(sum(discount), 0)::DECIMAL(28,4) AS discount,
         coalesce(sum(invoiced), 0)::DECIMAL(28,4) AS invoiced, coalesce(sum(net), 0)::DECIMAL(28,4) AS net,
         trunc(coalesce(sum(cash), 0))::BIGINT AS cash, coalesce(sum(credit), 0)::DECIMAL(28,4) AS credit,
         is_project, project_id, department_id, client_id, vendor_id, product_id
  FROM enriched WHERE {' AND '.join(f'{k} IS NOT NULL' for k in wh.FACT_SALES_KEYS)}
  GROUP BY {keys}),
objectives AS (
  SELECT year, month_name, department_id, arg_min(sale_date, line_pos) AS sale_date,
         coalesce(sum(net), 0)::DECIMAL(28,4) AS target
  FROM enriched WHERE year IS NOT NULL AND month_name IS NOT NULL AND department_id IS NOT NULL GROUP BY ALL),
fact_objective AS (
  SELECT row_number() OVER (ORDER BY year, month_name, department_id)::BIGINT AS objective_id,
         department_id, sale_date, month_name, trunc(target)::BIGINT AS target,
         trunc(target * 0.6)::BIGINT AS target_min, trunc(target * 1.2)::BIGINT AS target_max
  FROM objectives)"""


def _table_sql(name: str, cols: str = "*") -> str:
    return f"WITH {warehouse_ctes()}\nSELECT {cols} FROM {name}"


DIM_CLIENT_TABLE_SQL = _table_sql("dim_client")
DIM_VENDOR_TABLE_SQL = _table_sql("dim_vendor")
DIM_DEPARTMENT_TABLE_SQL = _table_sql("dim_department")
DIM_PRODUCT_TABLE_SQL = _table_sql("dim_product")
DIM_PROJECT_TABLE_SQL = _table_sql("dim_project")
DIM_TIME_TABLE_SQL = _table_sql("dim_time")
FACT_SALES_TABLE_SQL = _table_sql("fact_sales", ", ".join(wh.FACT_SALES_COLUMNS))
FACT_OBJECTIVE_TABLE_SQL = _table_sql("fact_objective")


def _integrity_sql() -> str:
    parts = []
    for spec in wh.WAREHOUSE_TABLES:
        keys = ", ".join(spec.key)
        null = " OR ".join(f"{k} IS NULL" for k in spec.key)
        parts.append(
            f"SELECT '{spec.name}' AS table_name, 'pk' AS check_name, "
            f"coalesce(sum(n) FILTER (WHERE {null} OR n > 1), 0)::BIGINT AS violations "
            f"FROM (SELECT {keys}, count(*) AS n FROM {spec.name} GROUP BY {keys})")
        for c in spec.not_null:
            parts.append(f"SELECT '{spec.name}', 'notnull:{c}', count_if({c} IS NULL) FROM {spec.name}")
        for c, dim, dk in spec.foreign:
            parts.append(
                f"SELECT '{spec.name}', 'fk:{c}', count(*) FROM {spec.name} t "
                f"WHERE t.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{dk} = t.{c})")
    return f"WITH {warehouse_ctes()}\n" + "\nUNION ALL\n".join(parts)


WAREHOUSE_INTEGRITY_REPORT_SQL = _integrity_sql()

BUILD_SALES_WAREHOUSE_SQL = f"WITH {warehouse_ctes()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM "
    f"(SELECT DISTINCT {', '.join(spec.key)} FROM {spec.name} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in spec.key)})"
    for spec in wh.WAREHOUSE_TABLES)

CLIENT_TIER_MATRIX_SQL = f"""WITH {warehouse_ctes()}
SELECT frequency_tier, volume_tier, count(*) AS clients FROM dim_client GROUP BY frequency_tier, volume_tier
"""

WAREHOUSE_RECONCILIATION_SQL = f"""WITH {warehouse_ctes()},
src AS (SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, count(*) AS lines, sum(net) AS source_net,
               sum(net) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in wh.FACT_SALES_KEYS)}) AS null_key_net
        FROM enriched GROUP BY 1, 2),
ranked AS (SELECT {', '.join(wh.FACT_SALES_KEYS)}, sum(net) AS net,
                  row_number() OVER (PARTITION BY sale_id, product_id ORDER BY min(line_pos)) AS r
           FROM enriched WHERE {' AND '.join(f'{k} IS NOT NULL' for k in wh.FACT_SALES_KEYS)}
           GROUP BY {', '.join(wh.FACT_SALES_KEYS)}),
facts AS (SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, sum(net) FILTER (WHERE r = 1) AS loaded_net,
                 sum(net) FILTER (WHERE r > 1) AS conflict_net FROM ranked GROUP BY 1, 2)
SELECT s.year, s.month, s.lines, coalesce(source_net, 0)::DECIMAL(28,4) AS source_net,
       coalesce(loaded_net, 0)::DECIMAL(28,4) AS loaded_net, coalesce(null_key_net, 0)::DECIMAL(28,4) AS null_key_net,
       coalesce(conflict_net, 0)::DECIMAL(28,4) AS conflict_net
FROM src s LEFT JOIN facts f ON s.year = f.year AND s.month = f.month
"""
