"""Quote checks and loads agree with SQL; loading twice adds nothing; calendar inserts are idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesline.plans import quotes as Q
from salesline.sources.tables import calendar_loaded, proforma_lines
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (Q.quote_schema_violations, Q.QUOTE_SCHEMA_VIOLATIONS_SQL),
    (Q.quote_key_violations, Q.QUOTE_KEY_VIOLATIONS_SQL),
    (Q.quote_orphans, Q.QUOTE_ORPHANS_SQL),
    (Q.load_quotes, Q.LOAD_QUOTES_SQL),
    (Q.fact_quote_table, Q.FACT_QUOTE_TABLE_SQL),
    (Q.insert_missing_dates, Q.INSERT_MISSING_DATES_SQL),
    (Q.calendar_dates_lookup, Q.CALENDAR_DATES_LOOKUP_SQL),
    (Q.quote_conversion, Q.QUOTE_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_over(folder), sql)


def test_second_load_changes_nothing(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="quotes-"), "wh")
    Q.init_quote_warehouse(spark, target, calendar_loaded(spark, sf_small))
    lines = proforma_lines(spark, sf_small)
    Q.load_quote_lines(lines, target)
    fact1 = sorted(map(repr, spark.read.parquet(os.path.join(target, "fact_quote")).collect()))
    cal1 = spark.read.parquet(os.path.join(target, "dim_time")).count()
    Q.load_quote_lines(lines, target)
    fact2 = sorted(map(repr, spark.read.parquet(os.path.join(target, "fact_quote")).collect()))
    cal2 = spark.read.parquet(os.path.join(target, "dim_time")).count()
    assert fact1 == fact2 and cal1 == cal2
    dates = spark.read.parquet(os.path.join(target, "dim_time")).groupBy("sale_date").count()
    assert dates.where("count > 1").count() == 0


def test_numbers_that_do_not_fit_are_rejected(spark):
    from salesline.operators.quotes import conform
    from salesline.schemas import PROFORMA_LINES

    row = dict.fromkeys(PROFORMA_LINES.fieldNames()) | {"client_id": "C", "client_name": "N", "product_id": "P"}
    lines = spark.createDataFrame([row | {"sale_id": 1, "vendor_id": 3e9}, row | {"sale_id": 2, "net": 1e15},
                                   row | {"sale_id": 3, "vendor_id": 61.0, "net": 2.00005}], PROFORMA_LINES)
    kept, rejected = conform(lines)
    assert {r.sale_id: r.reasons for r in rejected.collect()} == {1: ["range:vendor_id"], 2: ["range:net"]}
    assert [(r.sale_id, r.vendor_id, str(r.net)) for r in kept.collect()] == [(3, 61, "2.0001")]
