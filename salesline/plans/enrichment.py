"""Enrichment jobs and the reports read from enriched lines.

``enrich_sales_lines`` runs the cleaning chain and the enrichment, writes
the enriched table and returns it read back; the other jobs build on the
same chain. The ``*_SQL`` constants restate each result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salesline.config import ENRICHMENT, MONTH_NAMES, PROJECT_PREFIX_LOCATIONS, WAREHOUSE_NAMES, DEPARTMENT_NAMES
from salesline.functions.calendar import calendar_rows
from salesline.operators import enrichment, profile, sales
from salesline.operators.cleaning import clean_sales
from salesline.operators.ordering import global_position
from salesline.plans.cleaning import _clean_ctes
from salesline.schemas import ENRICHED_COLUMNS, FLAT_COLUMNS
from salesline.session import new_work_dir
from salesline.sources.sinks import materialize, write_parquet
from salesline.sources.tables import flat_sales, seller_sheet
from salesline.sources.workbooks import read_lookup_sheet


def enriched_lines(spark: SparkSession, folder: str, keep_project_code: bool = False,
                   vendors: bool = True, whole: bool = False) -> DataFrame:
    """Clean then enrich the flat sales lines, as one plan that reads only the columns a report asks for.

    ``vendors=False`` leaves missing vendors out, for reports that read neither the vendor nor what
    follows from it (its name, the department and the project's location). ``whole=True`` is for
    callers that store the lines with all their columns.
    """
    return enrich_flat_lines(flat_sales(spark, folder), seller_sheet(spark, folder), keep_project_code, vendors, whole)


def enrich_flat_lines(flat: DataFrame, sheet: DataFrame, keep_project_code: bool = False,
                      vendors: bool = True, whole: bool = False) -> DataFrame:
    """``enriched_lines`` of the given flat lines and vendor sheet."""
    enrich = enrichment.enrich_keep_project_code if keep_project_code else enrichment.enrich_sales
    # Tiers read clients, sale codes and nets only; vendor imputation cannot change them.
    tiers = enrichment.client_tiers(clean_sales(flat, impute=False))
    if whole:
        # Spark can split the lines of a very busy client only if the other side of the join is a stored table.
        tiers = materialize(tiers.select("client_id", "frequency_tier", "volume_tier"), "tiers")
    return enrich(clean_sales(flat, impute=vendors), sheet, tiers=tiers)


def enrich_sales_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The enriched sales table, written and read back."""
    return write_parquet(enriched_lines(spark, folder, whole=True), out or new_work_dir(spark, "enriched_sales"))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of each distinct sale date."""
    dates = flat_sales(spark, folder).select("sale_date").where(F.col("sale_date").isNotNull()).distinct()
    return calendar_rows(dates)


def client_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, mean net and both tiers of each client code of the clean lines."""
    # Tiers read clients, sale codes and nets only; vendor imputation cannot change them.
    return enrichment.client_tiers(clean_sales(flat_sales(spark, folder), impute=False))


def client_cut_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of clients' lines and mean nets, anonymous client excluded."""
    tiers = client_tiers(spark, folder).where(~F.col("client_id").isin("o", "O"))
    return profile.describe_numeric(tiers, ["lines", "avg_net"]).withColumnRenamed("column_name", "measure")


def approx_client_cut_points(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th and 75th percentiles of clients' lines and mean nets (proposed tier edges)."""
    tiers = client_tiers(spark, folder).where(~F.col("client_id").isin("o", "O"))
    arr = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.count(m).alias("count"),
                 F.percentile_approx(F.col(m).cast("double"), [0.5, 0.75], accuracy).alias("q"))
        for m in ("lines", "avg_net")])
    return tiers.agg(arr.alias("a")).select(F.inline("a")).select(
        "measure", "count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p75"))


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per frequency tier and per volume tier, empty tiers as 0."""
    return enrichment.tier_counts(client_tiers(spark, folder))


def clients_by_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Clients numbered from fewest to most lines, with their mean net."""
    tiers = client_tiers(spark, folder).select("client_id", "lines", "avg_net")
    return global_position(tiers, ["lines", "client_id"], "position")


def project_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Project location and flag of each clean line, from its code as cleaned."""
    return enriched_lines(spark, folder, keep_project_code=True).select(
        "line_pos", "project_id", "project_location", "is_project")


def project_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per project code as cleaned (case kept): total net and most frequent location."""
    return enrichment.project_rollup(enriched_lines(spark, folder, keep_project_code=True)).select(
        "project_id", "net", "project_location")


def location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose vendor's department differs from the warehouse's location."""
    return enrichment.location_mismatch(enriched_lines(spark, folder))


def unknown_vendor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines whose vendor has no name in the vendor sheet."""
    return enriched_lines(spark, folder).where(
        F.col("vendor_name") == ENRICHMENT.unknown_vendor_name).select("line_pos", "vendor_id")


def vendor_names(spark: SparkSession, folder: str) -> DataFrame:
    """One name per vendor code of the vendor sheet, the last listing winning."""
    return enrichment.vendor_names(seller_sheet(spark, folder))


def vendor_sheet_from_workbook(spark: SparkSession, path: str, code_label: str = "Código",
                               name_label: str = "Nombre_vendedor") -> DataFrame:
    """The vendor sheet read from a workbook whose first row labels the code and name columns."""
    sheet = read_lookup_sheet(spark, path, {"vendor_id": code_label, "vendor_name": name_label})
    return sheet.select(F.col("vendor_id").try_cast("decimal(38,10)").try_cast("int").alias("vendor_id"),
                        "vendor_name", "row_no")


def sales_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, lines, clients and net per department."""
    return sales.sales_by_department_month(enriched_lines(spark, folder))


def project_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: project net, plain net and the project share."""
    return sales.project_share_by_year(enriched_lines(spark, folder, vendors=False))


def top_vendors_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Best-selling vendors per department and year, ties kept."""
    return sales.top_vendors_with_ties(enriched_lines(spark, folder))


def monthly_objectives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Monthly targets per department with their band, written as the objectives table."""
    targets = enrichment.monthly_objectives(enriched_lines(spark, folder)).select(
        "year", "month_name", "department_id", "sale_date", "target", "target_min", "target_max")
    return write_parquet(targets, out or new_work_dir(spark, "objectives"))


# ---------------------------------------------------------------- SQL forms


def _case_map(expr: str, mapping: dict, quote_keys: bool) -> str:
    whens = " ".join(
        f"WHEN {repr(k) if quote_keys else k} THEN {repr(v)}" for k, v in mapping.items())
    return f"CASE {expr} {whens} END"


_MONTHS = "[" + ", ".join(repr(m) for m in MONTH_NAMES) + "]"
_TYPE = """CASE WHEN ends_with(product_id, 'P') THEN 'PRODUCIDO'
            WHEN ends_with(product_id, 'C') THEN 'COMPRADO'
            WHEN ends_with(product_id, 'E') THEN 'INTERESES'
            WHEN starts_with(product_id, 'Z') THEN 'SERVICIO' ELSE 'DESCONOCIDO' END"""


def _tier_sql(expr: str, tiers) -> str:
    parts = " ".join(f"WHEN {expr} >= {e} THEN '{lab}'"
                     for e, lab in reversed(list(zip(tiers.edges, tiers.labels))))
    return f"CASE {parts} END"


_FLAT_SELECT = ", ".join(f"c.{x}" for x in FLAT_COLUMNS if x not in ("client_id", "project_id"))


def enrich_ctes() -> str:
    """CTEs ``tiers`` and ``pre`` (enriched lines before upper-casing projects) over the clean lines."""
    dept = _case_map("department_id", DEPARTMENT_NAMES, False)
    prefix = _case_map("left(project_id, 2)", PROJECT_PREFIX_LOCATIONS, True)
    return _clean_ctes() + f""",
tiers AS (SELECT client_id, count(sale_id) AS lines, avg(net)::DOUBLE AS avg_net FROM clean
          WHERE client_id IS NOT NULL GROUP BY client_id),
tiered AS (SELECT *, {_tier_sql('lines', ENRICHMENT.frequency_tiers)} AS frequency_tier,
                  {_tier_sql('avg_net', ENRICHMENT.volume_tiers)} AS volume_tier FROM tiers),
vn AS (SELECT vendor_id, arg_max(vendor_name, row_no) AS vendor_name FROM seller_sheet GROUP BY vendor_id),
base AS (
  SELECT c.*, dayname(c.sale_date) AS weekday, strftime(c.sale_date, '%U')::INTEGER AS week,
         month(c.sale_date)::INTEGER AS month, year(c.sale_date)::INTEGER AS year,
         quarter(c.sale_date)::INTEGER AS quarter, {_MONTHS}[month(c.sale_date)] AS month_name,
         CASE WHEN c.quantity = 0 OR c.quantity IS NULL THEN NULL ELSE c.gross::DOUBLE / c.quantity END AS unit_price,
         {_TYPE.replace('product_id', 'c.product_id')} AS product_type,
         CASE WHEN vn.vendor_id IS NULL THEN 'desconocido' ELSE vn.vendor_name END AS vendor_name,
         {_case_map('c.warehouse_id', WAREHOUSE_NAMES, False)} AS warehouse_name,
         trunc(c.vendor_id / 10)::INTEGER AS department_id,
         t.frequency_tier AS tier_f, t.volume_tier AS volume_tier
  FROM clean c LEFT JOIN vn ON c.vendor_id = vn.vendor_id LEFT JOIN tiered t ON c.client_id = t.client_id),
named AS (SELECT *, {dept} AS department_name,
                 CASE client_id WHEN 'o' THEN 'O' WHEN 'p1-006' THEN 'P1-006' ELSE client_id END AS client_fixed
          FROM base),
pre AS (
  SELECT line_pos, sale_id, sale_date, warehouse_id, register_id, fx_rate, client_fixed AS client_id,
         client_name, vendor_id, project_id, product_id, product_name, product_line, quantity, gross,
         discount, invoiced, tax, net, cash, credit, weekday, week, month, year, quarter, month_name,
         unit_price, product_type, vendor_name, warehouse_name, department_id, department_name,
         CASE WHEN client_fixed = 'O' THEN 'OCACIONAL' ELSE tier_f END AS frequency_tier, volume_tier,
         CASE WHEN starts_with(project_id, 'ACB') THEN 'COCHABAMBA'
              ELSE coalesce({prefix}, department_name) END AS project_location,
         CASE WHEN project_id = 'VP' THEN 'F' ELSE 'T' END AS is_project
  FROM named),
enriched AS (SELECT * REPLACE (upper(project_id) AS project_id) FROM pre)"""


ENRICH_SALES_LINES_SQL = f"WITH {enrich_ctes()}\nSELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched"

CALENDAR_ATTRIBUTES_SQL = f"""
SELECT sale_date, dayname(sale_date) AS weekday, strftime(sale_date, '%U')::INTEGER AS week,
       {_MONTHS}[month(sale_date)] AS month_name, month(sale_date)::INTEGER AS month,
       quarter(sale_date)::INTEGER AS quarter, year(sale_date)::INTEGER AS year
FROM (SELECT DISTINCT sale_date FROM flat_sales WHERE sale_date IS NOT NULL)
"""

CLIENT_TIERS_SQL = f"WITH {enrich_ctes()}\nSELECT client_id, lines, avg_net, frequency_tier, volume_tier FROM tiered"

CLIENT_CUT_POINTS_SQL = f"WITH {enrich_ctes()},\nx AS (SELECT * FROM tiers WHERE client_id NOT IN ('o', 'O'))\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{m}' AS measure, count({m}) AS count, avg({m})::DOUBLE AS mean,
       stddev_samp({m}::DOUBLE) AS std, min({m})::DOUBLE AS min,
       quantile_cont({m}::DOUBLE, 0.25) AS q25, quantile_cont({m}::DOUBLE, 0.5) AS q50,
       quantile_cont({m}::DOUBLE, 0.75) AS q75, max({m})::DOUBLE AS max FROM x""" for m in ("lines", "avg_net"))

TIER_COUNTS_SQL = f"WITH {enrich_ctes()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS tier_kind, '{lab}' AS tier, count_if({col} = '{lab}') AS clients FROM tiered"
    for kind, col, tiers in (("frequency", "frequency_tier", ENRICHMENT.frequency_tiers),
                             ("volume", "volume_tier", ENRICHMENT.volume_tiers))
    for lab in tiers.labels)

CLIENTS_BY_PURCHASES_SQL = f"""WITH {enrich_ctes()}
SELECT client_id, lines, avg_net, row_number() OVER (ORDER BY lines, client_id) AS position FROM tiers
"""

PROJECT_ATTRIBUTES_SQL = f"WITH {enrich_ctes()}\nSELECT line_pos, project_id, project_location, is_project FROM pre"

PROJECT_ROLLUP_SQL = f"""WITH {enrich_ctes()},
loc AS (SELECT project_id, project_location, count(*) AS n FROM pre
        WHERE project_location IS NOT NULL GROUP BY ALL),
best AS (SELECT project_id, project_location FROM (
           SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY n DESC, project_location) AS r FROM loc)
         WHERE r = 1)
SELECT p.project_id, coalesce(sum(p.net), 0)::DECIMAL(28,4) AS net, any_value(b.project_location) AS project_location
FROM pre p LEFT JOIN best b ON p.project_id IS NOT DISTINCT FROM b.project_id GROUP BY p.project_id
"""

LOCATION_MISMATCH_SQL = f"""WITH {enrich_ctes()}
SELECT line_pos, vendor_id, department_name, warehouse_name FROM enriched
WHERE coalesce(department_name <> warehouse_name, true)
"""

UNKNOWN_VENDOR_LINES_SQL = f"""WITH {enrich_ctes()}
SELECT line_pos, vendor_id FROM enriched WHERE vendor_name = 'desconocido'
"""

VENDOR_NAMES_SQL = "SELECT vendor_id, arg_max(vendor_name, row_no) AS vendor_name FROM seller_sheet GROUP BY vendor_id"

SALES_BY_DEPARTMENT_MONTH_SQL = f"""WITH {enrich_ctes()}
SELECT year, month, department_id, max(department_name) AS department_name,
       count(DISTINCT sale_id) AS sales, count(*) AS lines, count(DISTINCT client_id) AS clients,
       coalesce(sum(net), 0)::DECIMAL(28,4) AS net
FROM enriched WHERE year IS NOT NULL AND month IS NOT NULL AND department_id IS NOT NULL
GROUP BY year, month, department_id
"""

PROJECT_SHARE_BY_YEAR_SQL = f"""WITH {enrich_ctes()},
y AS (SELECT year, coalesce(sum(net) FILTER (WHERE is_project = 'T'), 0)::DECIMAL(28,4) AS project_net,
             coalesce(sum(net) FILTER (WHERE is_project = 'F'), 0)::DECIMAL(28,4) AS plain_net
      FROM enriched WHERE year IS NOT NULL GROUP BY year)
SELECT year, project_net, plain_net,
       CASE WHEN project_net + plain_net <> 0
            THEN project_net::DOUBLE / (project_net::DOUBLE + plain_net::DOUBLE) END AS project_share
FROM y
"""

TOP_VENDORS_WITH_TIES_SQL = f"""WITH {enrich_ctes()},
t AS (SELECT year, department_id, vendor_id, coalesce(sum(net), 0)::DECIMAL(28,4) AS total FROM enriched
      WHERE year IS NOT NULL AND department_id IS NOT NULL AND vendor_id IS NOT NULL GROUP BY ALL)
SELECT year, department_id, vendor_id, total FROM t
WHERE total = (SELECT max(total) FROM t t2 WHERE t2.year = t.year AND t2.department_id = t.department_id)
"""

MONTHLY_OBJECTIVES_SQL = f"""WITH {enrich_ctes()},
m AS (SELECT year, month_name, department_id, arg_min(sale_date, line_pos) AS sale_date,
             coalesce(sum(net), 0)::DECIMAL(28,4) AS target
      FROM enriched WHERE year IS NOT NULL AND month_name IS NOT NULL AND department_id IS NOT NULL
      GROUP BY ALL)
SELECT year, month_name, department_id, sale_date, target,
       (target * 0.6)::DECIMAL(30,5) AS target_min, (target * 1.2)::DECIMAL(30,5) AS target_max
FROM m
"""


def objective_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's monthly net against the previous year's target band for that month."""
    return enrichment.objective_attainment(enriched_lines(spark, folder))


def product_line_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct products and net per year and product line."""
    return enrichment.product_line_sales_by_year(enriched_lines(spark, folder, vendors=False))


OBJECTIVE_ATTAINMENT_SQL = f"""WITH {enrich_ctes()},
m AS (SELECT year, month_name, department_id, coalesce(sum(net), 0)::DECIMAL(28,4) AS target
      FROM enriched WHERE year IS NOT NULL AND month_name IS NOT NULL AND department_id IS NOT NULL GROUP BY ALL)
SELECT c.year, c.month_name, c.department_id, c.target AS net,
       (p.target * 0.6)::DECIMAL(30,5) AS target_min, (p.target * 1.2)::DECIMAL(30,5) AS target_max,
       CASE WHEN c.target < least(p.target * 0.6, p.target * 1.2) THEN 'below'
            WHEN c.target > greatest(p.target * 0.6, p.target * 1.2) THEN 'above'
            ELSE 'within' END AS status
FROM m c JOIN m p ON p.year + 1 = c.year AND p.month_name = c.month_name AND p.department_id = c.department_id
"""

PRODUCT_LINE_SALES_BY_YEAR_SQL = f"""WITH {enrich_ctes()}
SELECT year, product_line, count(*) AS lines, count(DISTINCT product_id) AS products,
       coalesce(sum(net), 0)::DECIMAL(28,4) AS net
FROM enriched WHERE year IS NOT NULL GROUP BY year, product_line
"""


def vendor_quarterly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and quarter: net, lines, clients and share of the department's net."""
    return sales.vendor_quarterly_performance(enriched_lines(spark, folder))


VENDOR_QUARTERLY_PERFORMANCE_SQL = f"""WITH {enrich_ctes()},
v AS (SELECT year, quarter, vendor_id, department_id, coalesce(sum(net), 0)::DECIMAL(28,4) AS net,
             count(*) AS lines, count(DISTINCT client_id) AS clients
      FROM enriched WHERE year IS NOT NULL AND quarter IS NOT NULL AND vendor_id IS NOT NULL
      GROUP BY year, quarter, vendor_id, department_id)
SELECT year, quarter, vendor_id, department_id, net, lines, clients,
       CASE WHEN sum(net) OVER (PARTITION BY year, quarter, department_id) <> 0
            THEN net::DOUBLE / (sum(net) OVER (PARTITION BY year, quarter, department_id))::DOUBLE END
            AS department_share
FROM v
"""


def stage_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count of every column of the clean and of the enriched lines, and the distribution of the numeric ones.

    Every column is read several times, so both tables are stored first.
    """
    clean = materialize(clean_sales(flat_sales(spark, folder)), "clean_sales")
    tiers = materialize(enrichment.client_tiers(clean), "tiers")
    enriched = materialize(enrichment.enrich_sales(clean, seller_sheet(spark, folder), tiers=tiers), "enriched_sales")
    stages = []
    for stage, lines in (("clean", clean), ("enriched", enriched)):
        numeric = [f.name for f in lines.schema if isinstance(f.dataType, NumericType) and f.name != "line_pos"]
        stats = profile.describe_numeric(lines, numeric).drop("count")
        stages.append(profile.non_null_counts(lines).join(stats, "column_name", "left").select(
            F.lit(stage).alias("stage"), "column_name", "non_null", *stats.columns[1:]))
    return stages[0].union(stages[1])


def _stage_statistics_sql() -> str:
    numeric = {"sale_id", "warehouse_id", "fx_rate", "vendor_id", "quantity", "gross", "discount", "invoiced", "tax", "net",
               "cash", "credit", "week", "month", "year", "quarter", "unit_price", "department_id"}
    parts = []
    for stage, columns in (("clean", FLAT_COLUMNS), ("enriched", ENRICHED_COLUMNS)):
        for c in columns:
            x = f"{c}::DOUBLE" if c in numeric else "NULL::DOUBLE"
            quartiles = ", ".join(f"quantile_cont({x}, {q})" for q in (0.25, 0.5, 0.75))
            parts.append(f"SELECT '{stage}' AS stage, '{c}' AS column_name, count({c}) AS non_null, avg({x}) AS mean, "
                         f"stddev_samp({x}) AS std, min({x}) AS min, {quartiles}, max({x}) AS max FROM {stage}_lines")
    names = "stage, column_name, non_null, mean, std, min, q25, q50, q75, max"
    return (f"WITH {enrich_ctes()}, clean_lines AS MATERIALIZED (SELECT * FROM clean), enriched_lines AS MATERIALIZED "
            f"(SELECT * FROM enriched), stats({names}) AS (" + "\nUNION ALL\n".join(parts) + ")\nSELECT * FROM stats")


STAGE_STATISTICS_SQL = _stage_statistics_sql()


def discontinued_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the discontinued line with their lines, net and last sale date."""
    return sales.discontinued_products(clean_sales(flat_sales(spark, folder), impute=False))


DISCONTINUED_PRODUCTS_SQL = f"""WITH {enrich_ctes()}
SELECT product_id, arg_min(product_name, line_pos) FILTER (WHERE product_name IS NOT NULL) AS product_name,
       count(*) AS lines, coalesce(sum(net), 0)::DECIMAL(28,4) AS net, max(sale_date) AS last_sale
FROM clean WHERE product_line = 'ELIMINADO' GROUP BY product_id
"""


def client_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Client codes that differ from another client's only in case, with the lines of both."""
    return sales.client_alias_candidates(flat_sales(spark, folder))


CLIENT_ALIAS_CANDIDATES_SQL = """
WITH c AS (SELECT client_id, count(*) AS lines, translate(client_id, 'abcdefghijklmnopqrstuvwxyz',
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS merge_into
           FROM flat_sales WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT a.client_id, a.merge_into, a.lines, b.lines AS merge_into_lines
FROM c a JOIN c b ON a.merge_into = b.client_id WHERE a.client_id <> a.merge_into
"""
