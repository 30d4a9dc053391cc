"""Profiling and lookup jobs over the flat sales lines.

Each job takes a session and the folder holding the tables, reads the
whole ``flat_sales`` table and returns a DataFrame. Probe values that a
lookup needs (a sale code, a product line, a year) are parameters; when
omitted they are derived from the data itself (the first line's sale, the
first year) so that the lookup always has something to find.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.functions.products import code_suffix, product_type
from salesline.operators import profile, relational, sales
from salesline.operators.cleaning import fill_defaults, mark_service_lines, repair_fx_rate, zero_small_discounts
from salesline.schemas import FLAT_COLUMNS
from salesline.sources.tables import flat_sales

NUMERIC_COLUMNS = ["sale_id", "warehouse_id", "fx_rate", "vendor_id", "quantity", "gross",
                   "discount", "invoiced", "tax", "net", "cash", "credit"]
CODE_COLUMNS = ["register_id", "client_id", "client_name", "vendor_id", "project_id",
                "product_name", "product_id", "product_line"]
_DATA_COLUMNS = ", ".join(FLAT_COLUMNS[1:])

# ---------------------------------------------------------------- summaries


def sales_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a net amount, total net and average per line, per vendor."""
    return sales.sales_by_vendor(flat_sales(spark, folder))


SALES_BY_VENDOR_SQL = """
SELECT vendor_id, count(net) AS lines, coalesce(sum(net), 0)::DECIMAL(28,4) AS total,
       CASE WHEN count(net) > 0 THEN sum(net)::DOUBLE / count(net) END AS average
FROM flat_sales WHERE vendor_id IS NOT NULL GROUP BY vendor_id
"""


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a net amount, total net and average per line (0 if none), per sale date."""
    return sales.sales_by_day(flat_sales(spark, folder))


SALES_BY_DAY_SQL = """
SELECT sale_date, count(net) AS lines, coalesce(sum(net), 0)::DECIMAL(28,4) AS total,
       CASE WHEN count(net) > 0 THEN sum(net)::DOUBLE / count(net) ELSE 0.0 END AS average
FROM flat_sales WHERE sale_date IS NOT NULL GROUP BY sale_date
"""


def product_suffix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines (with a sale code) per last character of the product code."""
    df = flat_sales(spark, folder)
    return df.groupBy(code_suffix("product_id").alias("suffix")).agg(F.count("sale_id").alias("lines"))


PRODUCT_SUFFIX_COUNTS_SQL = """
SELECT right(product_id, 1) AS suffix, count(sale_id) AS lines FROM flat_sales GROUP BY 1
"""


def type_suffix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per (product type, last character of the code), to check the code-to-type rule."""
    df = flat_sales(spark, folder)
    return df.groupBy(product_type("product_id").alias("product_type"),
                      code_suffix("product_id").alias("suffix")).agg(F.count("sale_id").alias("lines"))


_PRODUCT_TYPE_SQL = """CASE WHEN ends_with(product_id, 'P') THEN 'PRODUCIDO'
            WHEN ends_with(product_id, 'C') THEN 'COMPRADO'
            WHEN ends_with(product_id, 'E') THEN 'INTERESES'
            WHEN starts_with(product_id, 'Z') THEN 'SERVICIO'
            ELSE 'DESCONOCIDO' END"""

TYPE_SUFFIX_COUNTS_SQL = f"""
SELECT {_PRODUCT_TYPE_SQL} AS product_type, right(product_id, 1) AS suffix, count(sale_id) AS lines
FROM flat_sales GROUP BY 1, 2
"""


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of each numeric column."""
    return profile.describe_numeric(flat_sales(spark, folder), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c})::DOUBLE AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM flat_sales"""
    for c in NUMERIC_COLUMNS)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As describe_numeric, with one-pass approximate quartiles for very large inputs."""
    return profile.describe_numeric(flat_sales(spark, folder), NUMERIC_COLUMNS, approx=True)


def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null values of every column."""
    return profile.non_null_counts(flat_sales(spark, folder))


NON_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null FROM flat_sales" for c in FLAT_COLUMNS)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, rows with a null invoiced amount, rows with a zero net."""
    return profile.table_shape(flat_sales(spark, folder))


TABLE_SHAPE_SQL = f"""
SELECT count(*) AS row_count, {len(FLAT_COLUMNS)}::INTEGER AS column_count,
       count_if(invoiced IS NULL) AS null_invoiced_rows, count_if(net = 0) AS zero_net_rows
FROM flat_sales
"""


def column_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per code column, null counting as a value."""
    return profile.cardinalities(flat_sales(spark, folder), CODE_COLUMNS)


COLUMN_CARDINALITIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
FROM flat_sales""" for c in CODE_COLUMNS)


def approx_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values per code column (HyperLogLog), for very large inputs."""
    return profile.cardinalities(flat_sales(spark, folder), CODE_COLUMNS, approx=True)


def project_non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per project code, non-null values of every other column."""
    df = flat_sales(spark, folder)
    out = profile.grouped_non_null_counts(df, "project_id")
    return out.select("project_id", *[c for c in FLAT_COLUMNS if c != "project_id"])


PROJECT_NON_NULL_COUNTS_SQL = (
    "SELECT project_id, "
    + ", ".join(f"count({c}) AS {c}" for c in FLAT_COLUMNS if c != "project_id")
    + " FROM flat_sales WHERE project_id IS NOT NULL GROUP BY project_id")


def median_lines_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated median number of lines (with a sale code) per product code."""
    return profile.group_size_median(flat_sales(spark, folder), "product_id", "sale_id")


MEDIAN_LINES_PER_PRODUCT_SQL = """
SELECT quantile_cont(n::DOUBLE, 0.5) AS median_lines
FROM (SELECT product_id, count(sale_id) AS n FROM flat_sales GROUP BY product_id)
"""


def missing_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products and lines still lacking a product line once service lines are marked."""
    return profile.missing_line_summary(mark_service_lines(flat_sales(spark, folder)))


MISSING_LINE_SUMMARY_SQL = """
SELECT count(DISTINCT product_id) AS products, count(*) AS lines FROM flat_sales
WHERE product_line IS NULL AND NOT coalesce(starts_with(product_id, 'Z'), false)
"""


def partly_missing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose line is missing on some rows but present on more than one."""
    return profile.partly_missing_lines(flat_sales(spark, folder))


PARTLY_MISSING_LINES_SQL = """
SELECT product_id, count(*) AS rows, count(product_line) AS rows_with_line FROM flat_sales
GROUP BY product_id HAVING count(product_line) < count(*) AND count(product_line) > 1
"""


def flagged_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """First non-null name of each product that partly_missing_lines flags, for review."""
    out = profile.partly_missing_lines(flat_sales(spark, folder), with_name=True)
    return out.select("product_id", "product_name")


FLAGGED_PRODUCT_NAMES_SQL = """
SELECT product_id, arg_min(product_name, line_pos) FILTER (WHERE product_name IS NOT NULL) AS product_name
FROM flat_sales GROUP BY product_id
HAVING count(product_line) < count(*) AND count(product_line) > 1
"""

# ------------------------------------------------------------ single repairs


def repair_fx_rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's exchange rate after replacing missing or out-of-band rates."""
    return repair_fx_rate(flat_sales(spark, folder)).select("line_pos", "fx_rate")


REPAIR_FX_RATE_SQL = """
SELECT line_pos, CASE WHEN fx_rate BETWEEN 6.86 AND 6.96 THEN fx_rate ELSE 6.96::DOUBLE END AS fx_rate
FROM flat_sales
"""


def zero_small_discount_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's discount after zeroing those strictly between -1 and 0."""
    return zero_small_discounts(flat_sales(spark, folder)).select("line_pos", "discount")


ZERO_SMALL_DISCOUNTS_SQL = """
SELECT line_pos, CASE WHEN discount > -1 AND discount < 0 THEN 0::DECIMAL(18,4) ELSE discount END AS discount
FROM flat_sales
"""


def fill_default_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's product line, project and invoiced amount after the defaults."""
    return fill_defaults(flat_sales(spark, folder)).select("line_pos", "product_line", "project_id", "invoiced")


FILL_DEFAULTS_SQL = """
SELECT line_pos,
       coalesce(CASE WHEN starts_with(product_id, 'Z') THEN 'SERVICIO' ELSE product_line END,
                'DESCONOCIDO') AS product_line,
       coalesce(project_id, 'VP') AS project_id,
       coalesce(invoiced, 0)::DECIMAL(18,4) AS invoiced
FROM flat_sales
"""


def drop_zero_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All lines but those with a net of exactly zero."""
    return relational.drop_zero_sales(flat_sales(spark, folder))


DROP_ZERO_SALES_SQL = "SELECT * FROM flat_sales WHERE net IS DISTINCT FROM 0"


def drop_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct line, keeping the first copy's position."""
    return relational.drop_duplicate_rows(flat_sales(spark, folder), "line_pos")


DROP_DUPLICATE_LINES_SQL = f"""
SELECT min(line_pos) AS line_pos, {_DATA_COLUMNS} FROM flat_sales GROUP BY {_DATA_COLUMNS}
"""

# ------------------------------------------------------------------ lookups


def _first_value(df: DataFrame, col: str) -> DataFrame:
    """One-row frame: the first non-null ``col`` in line order."""
    return df.agg(F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("line_pos"))).alias(col))


def sale_lines_lookup(spark: SparkSession, folder: str, sale_id: int | None = None) -> DataFrame:
    """All lines of one sale; by default the sale of the first line."""
    df = flat_sales(spark, folder)
    if sale_id is not None:
        return relational.filter_equals(df, "sale_id", sale_id)
    return relational.filter_equals_frame(df, "sale_id", _first_value(df, "sale_id"))


SALE_LINES_LOOKUP_SQL = """
SELECT * FROM flat_sales
WHERE sale_id = (SELECT arg_min(sale_id, line_pos) FILTER (WHERE sale_id IS NOT NULL) FROM flat_sales)
"""


def zero_net_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose net is exactly zero (donations), for review before they are dropped."""
    return relational.zero_net_lines(flat_sales(spark, folder))


ZERO_NET_LINES_SQL = "SELECT * FROM flat_sales WHERE net = 0"


def erroneous_code_lines(spark: SparkSession, folder: str, marker: str = "CODIGO ERRONEO") -> DataFrame:
    """Lines whose product name marks an erroneous code."""
    return relational.filter_equals(flat_sales(spark, folder), "product_name", marker)


ERRONEOUS_CODE_LINES_SQL = "SELECT * FROM flat_sales WHERE product_name = 'CODIGO ERRONEO'"


def product_line_products(spark: SparkSession, folder: str, product_line: str | None = None) -> DataFrame:
    """Codes and names sold under one product line; by default the first line's product line."""
    df = flat_sales(spark, folder)
    keep = ["line_pos", "product_id", "product_name"]
    if product_line is not None:
        return relational.filter_equals(df, "product_line", product_line, keep)
    return relational.filter_equals_frame(df, "product_line", _first_value(df, "product_line"), keep)


PRODUCT_LINE_PRODUCTS_SQL = """
SELECT line_pos, product_id, product_name FROM flat_sales
WHERE product_line = (SELECT arg_min(product_line, line_pos) FILTER (WHERE product_line IS NOT NULL)
                      FROM flat_sales)
"""


def unknown_type_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose product code gives no known product type."""
    return relational.unknown_type_lines(flat_sales(spark, folder))


UNKNOWN_TYPE_LINES_SQL = f"""
SELECT line_pos, product_id, product_name FROM flat_sales WHERE {_PRODUCT_TYPE_SQL} = 'DESCONOCIDO'
"""


def lines_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line and missing project, invoiced amount, client name or vendor."""
    return relational.lines_missing_fields(flat_sales(spark, folder))


LINES_MISSING_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT line_pos, '{c}' AS column_name FROM flat_sales WHERE {c} IS NULL"
    for c in ("project_id", "invoiced", "client_name", "vendor_id"))


def negative_discounts(spark: SparkSession, folder: str, bound: float = -1) -> DataFrame:
    """Lines with a discount below ``bound``, numbered from the most negative."""
    return relational.ranked_below(flat_sales(spark, folder), "discount", bound)


NEGATIVE_DISCOUNTS_SQL = """
SELECT line_pos, sale_id, discount, (row_number() OVER (ORDER BY discount, line_pos))::INTEGER AS position
FROM flat_sales WHERE discount < -1
"""


def service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that look like services by code ('Z…') or by name ('SERVICIO…')."""
    return relational.service_lines(flat_sales(spark, folder))


SERVICE_LINES_SQL = """
SELECT line_pos, product_id, product_name,
       coalesce(starts_with(product_id, 'Z'), false) AS code_service,
       coalesce(starts_with(product_name, 'SERVICIO'), false) AS name_service
FROM flat_sales
WHERE coalesce(starts_with(product_id, 'Z'), false) OR coalesce(starts_with(product_name, 'SERVICIO'), false)
"""


def project_sales_of_year(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Project lines (code not exactly 'VP') of one year; by default the first year of sales."""
    df = flat_sales(spark, folder).withColumn("_year", F.year("sale_date"))
    rows = df.where(relational.not_equal("project_id", "VP"))
    if year is not None:
        rows = rows.where(F.col("_year") == year)
    else:
        rows = relational.filter_equals_frame(rows, "_year", df.agg(F.min("_year")))
    return rows.select("line_pos", "sale_id", "sale_date", "project_id", "net")


PROJECT_SALES_OF_YEAR_SQL = """
SELECT line_pos, sale_id, sale_date, project_id, net FROM flat_sales
WHERE year(sale_date) = (SELECT min(year(sale_date)) FROM flat_sales)
  AND project_id IS DISTINCT FROM 'VP'
"""


def first_lines(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines in file order."""
    return relational.head_rows(flat_sales(spark, folder), n)


FIRST_LINES_SQL = "SELECT * FROM flat_sales ORDER BY line_pos LIMIT 20"


def products_without_line(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product names on lines without a product line."""
    return relational.distinct_values(flat_sales(spark, folder), "product_name",
                                      F.col("product_line").isNull())


PRODUCTS_WITHOUT_LINE_SQL = "SELECT DISTINCT product_name FROM flat_sales WHERE product_line IS NULL"


def plain_sale_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clients of plain sales (project exactly 'VP')."""
    return relational.distinct_values(flat_sales(spark, folder), "client_id", F.col("project_id") == "VP")


PLAIN_SALE_CLIENTS_SQL = "SELECT DISTINCT client_id FROM flat_sales WHERE project_id = 'VP'"


def warehouse_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct warehouse codes on the sales lines."""
    return relational.distinct_values(flat_sales(spark, folder), "warehouse_id")


WAREHOUSE_CODES_SQL = "SELECT DISTINCT warehouse_id FROM flat_sales"
