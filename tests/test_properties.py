"""Properties that must hold for any input: repartitioning does not change results, de-duplication
is idempotent, imputation never changes a known vendor, enrichment keeps every line, and the sales
fact keeps the net total of the lines it accepts."""

from __future__ import annotations

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesline.operators import imputation, warehouse
from salesline.operators.cleaning import clean_sales
from salesline.operators.enrichment import enrich_sales
from salesline.operators.relational import drop_duplicate_rows
from salesline.schemas import FLAT_SALES

# Small pools so that keys repeat; None everywhere a column may be null.
CLIENTS = st.sampled_from([None, "O", "o", "C-1", "C-2", "p1-006"])
VENDORS = st.sampled_from([None, 11, 12, 21, 61, 91])
DATES = st.sampled_from([None, datetime.date(2016, 1, 3), datetime.date(2016, 12, 31), datetime.date(2017, 6, 1)])
NETS = st.sampled_from([None, Decimal("0"), Decimal("-5.5000"), Decimal("10.2500"), Decimal("1300.0000")])
PROJECTS = st.sampled_from([None, "VP", "vp", "AB-1", "ACB-2", "ab-1"])
PRODUCTS = st.sampled_from(["Z1", "A1P", "A2C", "A3E", "A4X"])

LINE = st.tuples(st.sampled_from([1, 2, 3, None]), DATES, st.sampled_from([111, 165, None]), CLIENTS,
                 st.sampled_from(["Name", None]), VENDORS, PROJECTS, PRODUCTS, NETS)


def _frame(spark, lines):
    rows = []
    for pos, (sale, date, wh, client, name, vendor, project, product, net) in enumerate(lines):
        row = {c: None for c in FLAT_SALES.fieldNames()}
        row.update(line_pos=pos, sale_id=sale, sale_date=date, warehouse_id=wh, client_id=client,
                   client_name=name, vendor_id=vendor, project_id=project, product_id=product, net=net,
                   quantity=2.0, gross=Decimal("20.0000"))
        rows.append(tuple(row[c] for c in FLAT_SALES.fieldNames()))
    return spark.createDataFrame(rows, FLAT_SALES)


def _rows(df):
    return sorted(map(repr, df.collect()))


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25))
def test_dedup_is_idempotent_and_partition_blind(spark, lines):
    df = _frame(spark, lines + lines[:3])
    once = drop_duplicate_rows(df, "line_pos")
    assert _rows(drop_duplicate_rows(once, "line_pos")) == _rows(once)
    assert _rows(drop_duplicate_rows(df.repartition(5), "line_pos")) == _rows(once)


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25))
def test_imputation_keeps_known_vendors(spark, lines):
    df = _frame(spark, lines)
    out = {r.line_pos: r.vendor_id for r in imputation.impute_vendor(df.repartition(3)).collect()}
    kept = {r.line_pos: r.vendor_id for r in df.where(F.col("client_name").isNotNull()).collect()}
    assert out.keys() == kept.keys()
    assert all(out[k] == v for k, v in kept.items() if v is not None)


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=25))
def test_enrichment_keeps_lines_and_fact_keeps_totals(spark, lines):
    df = _frame(spark, lines)
    sheet = spark.createDataFrame([(11, "Ana", 1), (11, "Ana B", 2), (12, None, 3)],
                                  "vendor_id int, vendor_name string, row_no long")
    clean = clean_sales(df)
    enriched = enrich_sales(clean, sheet)
    assert _rows(enriched.select("line_pos")) == _rows(clean.select("line_pos"))
    complete = enriched
    for k in warehouse.FACT_SALES_KEYS:
        complete = complete.where(F.col(k).isNotNull())
    want = complete.agg(F.coalesce(F.sum("net"), F.lit(0))).first()[0]
    got = warehouse.fact_sales(enriched).agg(F.coalesce(F.sum("net"), F.lit(0))).first()[0]
    assert Decimal(got) == Decimal(want)
