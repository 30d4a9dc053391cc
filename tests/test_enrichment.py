"""Enrichment jobs agree with their SQL statements; edge cases of the derived columns hold."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from salesline.functions.calendar import sunday_week
from salesline.functions.locations import department_name, project_location, vendor_department
from salesline.functions.products import product_type
from salesline.functions.tiers import tier_label
from salesline.config import FREQUENCY_TIERS, VOLUME_TIERS
from salesline.plans import enrichment as E
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (E.enrich_sales_lines, E.ENRICH_SALES_LINES_SQL),
    (E.calendar_attributes, E.CALENDAR_ATTRIBUTES_SQL),
    (E.client_tiers, E.CLIENT_TIERS_SQL),
    (E.client_cut_points, E.CLIENT_CUT_POINTS_SQL),
    (E.tier_counts, E.TIER_COUNTS_SQL),
    (E.clients_by_purchases, E.CLIENTS_BY_PURCHASES_SQL),
    (E.project_attributes, E.PROJECT_ATTRIBUTES_SQL),
    (E.project_rollup, E.PROJECT_ROLLUP_SQL),
    (E.location_mismatch, E.LOCATION_MISMATCH_SQL),
    (E.unknown_vendor_lines, E.UNKNOWN_VENDOR_LINES_SQL),
    (E.vendor_names, E.VENDOR_NAMES_SQL),
    (E.sales_by_department_month, E.SALES_BY_DEPARTMENT_MONTH_SQL),
    (E.project_share_by_year, E.PROJECT_SHARE_BY_YEAR_SQL),
    (E.top_vendors_with_ties, E.TOP_VENDORS_WITH_TIES_SQL),
    (E.monthly_objectives, E.MONTHLY_OBJECTIVES_SQL),
    (E.objective_attainment, E.OBJECTIVE_ATTAINMENT_SQL),
    (E.product_line_sales_by_year, E.PRODUCT_LINE_SALES_BY_YEAR_SQL),
    (E.vendor_quarterly_performance, E.VENDOR_QUARTERLY_PERFORMANCE_SQL),
    (E.stage_statistics, E.STAGE_STATISTICS_SQL),
    (E.discontinued_products, E.DISCONTINUED_PRODUCTS_SQL),
    (E.client_alias_candidates, E.CLIENT_ALIAS_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_over(folder), sql)


def test_sunday_weeks(spark):
    dates = [datetime.date(2016, 1, 1), datetime.date(2016, 1, 3), datetime.date(2017, 1, 1),
             datetime.date(2017, 12, 31)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    assert [r.w for r in df.select(sunday_week("d").alias("w")).collect()] == [0, 1, 1, 53]


def test_product_types_suffix_beats_prefix(spark):
    codes = ["Z1", "Z1P", "AC", "AE", "Ap"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.t for r in df.select(product_type("c").alias("t")).collect()]
    assert got == ["SERVICIO", "PRODUCIDO", "COMPRADO", "INTERESES", "DESCONOCIDO"]


def test_vendor_departments(spark):
    df = spark.createDataFrame([(61,), (19,), (91,), (None,)], "v int")
    got = [(r.d, r.n) for r in df.select(vendor_department("v").alias("d")).select(
        "d", department_name("d").alias("n")).collect()]
    assert got == [(6, "SANTA_CRUZ"), (1, "COCHABAMBA"), (9, None), (None, None)]


def test_tiers_are_left_closed(spark):
    df = spark.createDataFrame([(4.0,), (5.0,), (10.0,), (11.0,), (-1.0,), (None,)], "x double")
    got = [r.t for r in df.select(tier_label("x", FREQUENCY_TIERS).alias("t")).collect()]
    assert got == ["OCACIONAL", "HABITUAL", "HABITUAL", "FRECUENTE", None, None]
    df = spark.createDataFrame([(-1.0,), (0.0,), (1259.709,), (4928.304,)], "x double")
    got = [r.t for r in df.select(tier_label("x", VOLUME_TIERS).alias("t")).collect()]
    assert got == [None, "PEQUENO", "MEDIANO", "GRANDE"]


def test_project_locations(spark):
    df = spark.createDataFrame([("AC-1",), ("ACB-1",), ("ab-1",), (None,)], "p string")
    got = [r.l for r in df.select(project_location("p", F.lit("ORURO")).alias("l")).collect()]
    assert got == ["CHUQUISACA", "COCHABAMBA", "ORURO", "ORURO"]


def test_parse_date_accepts_unpadded_and_rejects_partial(spark):
    from salesline.functions.calendar import parse_date

    texts = ["2016-05-4", "2016-5-04", "2016-05-06", "2016", "2016-05", "2016-13-01", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r.d is None else r.d.isoformat() for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == ["2016-05-04", "2016-05-04", "2016-05-06", None, None, None, None, None]


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_approx_cut_points_rank_within_one_percent(spark, request, which):
    import bisect

    folder = request.getfixturevalue(which)
    tiers = E.client_tiers(spark, folder).where(~F.col("client_id").isin("o", "O")).toPandas()
    for r in E.approx_client_cut_points(spark, folder).collect():
        values = sorted(float(v) for v in tiers[r.measure].dropna())
        n = len(values)
        assert r["count"] == n
        for p, got in ((0.5, r.p50), (0.75, r.p75)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
            assert lo <= hi and lo - 0.01 * n <= (n - 1) * p <= hi + 0.01 * n, (r.measure, p, got)


def test_whole_lines_join_stored_tiers(spark, sf_small):
    """Spark splits the lines of a busy client only where a stored table is on the other side."""
    lines = E.enriched_lines(spark, sf_small, whole=True)
    assert any("/tiers-" in f for f in lines.inputFiles())
    assert lines.exceptAll(E.enriched_lines(spark, sf_small)).isEmpty()
