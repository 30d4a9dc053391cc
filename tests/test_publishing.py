"""Warehouse versions become current as a whole; catalog tables refuse rows that do not fit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesline.operators import warehouse as wh
from salesline.plans.warehouse import enriched_lines, stage_tables

NAMES = [t.name for t in wh.WAREHOUSE_TABLES]


@pytest.fixture(scope="module")
def candidates(spark, sf_small, tmp_path_factory):
    return stage_tables(enriched_lines(spark, sf_small), str(tmp_path_factory.mktemp("staging")))


def test_foreign_keys_are_checked_in_one_scan_of_the_facts(candidates):
    facts = candidates["fact_sales"]
    broken = facts.withColumn("client_id", F.when(F.col("client_id") != "O", F.col("client_id")).otherwise(F.lit("nobody")))
    spec = next(t for t in wh.WAREHOUSE_TABLES if t.name == "fact_sales")
    found = wh.foreign_key_violations(broken, candidates, spec)
    assert {r.check_name: r.violations for r in found.collect() if r.violations} == {"fk:client_id": facts.where("client_id = 'O'").count()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unit_price") <= 2 and plan.count("is_project#") <= 2
