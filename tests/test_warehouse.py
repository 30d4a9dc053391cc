"""Warehouse tables, integrity report and load agree with SQL; reloading does not double rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesline.plans import warehouse as W
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (W.dim_client_table, W.DIM_CLIENT_TABLE_SQL),
    (W.dim_vendor_table, W.DIM_VENDOR_TABLE_SQL),
    (W.dim_department_table, W.DIM_DEPARTMENT_TABLE_SQL),
    (W.dim_product_table, W.DIM_PRODUCT_TABLE_SQL),
    (W.dim_project_table, W.DIM_PROJECT_TABLE_SQL),
    (W.dim_time_table, W.DIM_TIME_TABLE_SQL),
    (W.fact_sales_table, W.FACT_SALES_TABLE_SQL),
    (W.fact_objective_table, W.FACT_OBJECTIVE_TABLE_SQL),
    (W.warehouse_integrity_report, W.WAREHOUSE_INTEGRITY_REPORT_SQL),
    (W.build_sales_warehouse, W.BUILD_SALES_WAREHOUSE_SQL),
    (W.client_tier_matrix, W.CLIENT_TIER_MATRIX_SQL),
    (W.warehouse_reconciliation, W.WAREHOUSE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_over(folder), sql)


def test_reload_gives_the_same_tables(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="wh-"), "warehouse")
    first = sorted(W.build_sales_warehouse(spark, sf_small, target).collect())
    second = sorted(W.build_sales_warehouse(spark, sf_small, target).collect())
    assert first == second
    for name, count in first:
        assert spark.read.parquet(os.path.join(target, name)).count() == count


def test_load_stops_before_writing_when_facts_lack_what_they_refer_to(spark, sf_small):
    work = tempfile.mkdtemp(prefix="wh-")
    tables = W.stage_tables(W.enriched_lines(spark, sf_small), os.path.join(work, "staging"))
    facts = tables["fact_sales"]
    for name, broken in (("fk", facts.withColumn("client_id", F.lit("nobody"))),
                         ("null", facts.withColumn("vendor_id", F.lit(None).cast("int")))):
        target = os.path.join(work, name)
        with pytest.raises(W.IntegrityError):
            W.load_warehouse(tables | {"fact_sales": broken}, target)
        assert not os.path.exists(target)
