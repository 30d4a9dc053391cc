"""Declared schemas of the sales tables, the warehouse and the quotes.

Types are declared once here and enforced at ingest, instead of being
inferred on every read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)

# Header fields, then product fields, of one flat sales line.
SALE_LINE_FIELDS = [
    ("sale_id", T.LongType()),
    ("sale_date", T.DateType()),
    ("warehouse_id", T.IntegerType()),
    ("register_id", T.StringType()),
    ("fx_rate", T.DoubleType()),
    ("client_id", T.StringType()),
    ("client_name", T.StringType()),
    ("vendor_id", T.IntegerType()),
    ("project_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("product_line", T.StringType()),
    ("quantity", T.DoubleType()),
    ("gross", MONEY),
    ("discount", MONEY),
    ("invoiced", MONEY),
    ("tax", MONEY),
    ("net", MONEY),
    ("cash", MONEY),
    ("credit", MONEY),
]
SALE_LINE_COLUMNS = [name for name, _ in SALE_LINE_FIELDS]
AMOUNT_COLUMNS = ["gross", "discount", "invoiced", "tax", "net", "cash", "credit"]

# The flat sales table: ``line_pos`` gives the row order of the flat file.
FLAT_SALES = T.StructType(
    [T.StructField("line_pos", T.LongType())]
    + [T.StructField(n, t) for n, t in SALE_LINE_FIELDS]
)
FLAT_COLUMNS = FLAT_SALES.fieldNames()

# Columns the enrichment adds, in output order.
ENRICHED_EXTRA_FIELDS = [
    ("weekday", T.StringType()),
    ("week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("month_name", T.StringType()),
    ("unit_price", T.DoubleType()),
    ("product_type", T.StringType()),
    ("vendor_name", T.StringType()),
    ("warehouse_name", T.StringType()),
    ("department_id", T.IntegerType()),
    ("department_name", T.StringType()),
    ("frequency_tier", T.StringType()),
    ("volume_tier", T.StringType()),
    ("project_location", T.StringType()),
    ("is_project", T.StringType()),
]
ENRICHED_COLUMNS = FLAT_COLUMNS + [n for n, _ in ENRICHED_EXTRA_FIELDS]

CALENDAR_COLUMNS = ["sale_date", "weekday", "week", "month_name", "month", "quarter", "year"]

# Quote lines as they arrive (amounts as entered, vendor as a number).
PROFORMA_LINES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("vendor_id", T.DoubleType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("quoted", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("to_invoice", T.DoubleType()),
    T.StructField("tax", T.DoubleType()),
    T.StructField("net", T.DoubleType()),
    T.StructField("department_id", T.IntegerType()),
])

# The quote fact table as stored.
FACT_QUOTE = T.StructType([
    T.StructField("sale_id", T.LongType(), False),
    T.StructField("sale_date", T.DateType()),
    T.StructField("client_id", T.StringType(), False),
    T.StructField("client_name", T.StringType(), False),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("quoted", MONEY),
    T.StructField("discount", MONEY),
    T.StructField("to_invoice", MONEY),
    T.StructField("tax", MONEY),
    T.StructField("net", MONEY),
    T.StructField("department_id", T.IntegerType()),
])
QUOTE_AMOUNTS = ["quoted", "discount", "to_invoice", "tax", "net"]
# Declared text width of the quote table's text columns.
QUOTE_TEXT_LIMIT = 255
QUOTE_TEXT_COLUMNS = ["client_id", "client_name", "project_id", "product_id"]
QUOTE_NOT_NULL = ["sale_id", "client_id", "client_name", "product_id"]
