"""Profiling and lookup jobs agree with their SQL statements on the sample tables."""

from __future__ import annotations

import pytest

from salesline.plans import profiling as P
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (P.sales_by_vendor, P.SALES_BY_VENDOR_SQL),
    (P.sales_by_day, P.SALES_BY_DAY_SQL),
    (P.product_suffix_counts, P.PRODUCT_SUFFIX_COUNTS_SQL),
    (P.type_suffix_counts, P.TYPE_SUFFIX_COUNTS_SQL),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (P.non_null_counts, P.NON_NULL_COUNTS_SQL),
    (P.table_shape, P.TABLE_SHAPE_SQL),
    (P.column_cardinalities, P.COLUMN_CARDINALITIES_SQL),
    (P.project_non_null_counts, P.PROJECT_NON_NULL_COUNTS_SQL),
    (P.median_lines_per_product, P.MEDIAN_LINES_PER_PRODUCT_SQL),
    (P.missing_line_summary, P.MISSING_LINE_SUMMARY_SQL),
    (P.partly_missing_lines, P.PARTLY_MISSING_LINES_SQL),
    (P.flagged_product_names, P.FLAGGED_PRODUCT_NAMES_SQL),
    (P.repair_fx_rate_lines, P.REPAIR_FX_RATE_SQL),
    (P.zero_small_discount_lines, P.ZERO_SMALL_DISCOUNTS_SQL),
    (P.fill_default_lines, P.FILL_DEFAULTS_SQL),
    (P.drop_zero_sales, P.DROP_ZERO_SALES_SQL),
    (P.drop_duplicate_lines, P.DROP_DUPLICATE_LINES_SQL),
    (P.sale_lines_lookup, P.SALE_LINES_LOOKUP_SQL),
    (P.zero_net_lines, P.ZERO_NET_LINES_SQL),
    (P.erroneous_code_lines, P.ERRONEOUS_CODE_LINES_SQL),
    (P.product_line_products, P.PRODUCT_LINE_PRODUCTS_SQL),
    (P.unknown_type_lines, P.UNKNOWN_TYPE_LINES_SQL),
    (P.lines_missing_fields, P.LINES_MISSING_FIELDS_SQL),
    (P.negative_discounts, P.NEGATIVE_DISCOUNTS_SQL),
    (P.service_lines, P.SERVICE_LINES_SQL),
    (P.project_sales_of_year, P.PROJECT_SALES_OF_YEAR_SQL),
    (P.first_lines, P.FIRST_LINES_SQL),
    (P.products_without_line, P.PRODUCTS_WITHOUT_LINE_SQL),
    (P.plain_sale_clients, P.PLAIN_SALE_CLIENTS_SQL),
    (P.warehouse_codes, P.WAREHOUSE_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_over(folder), sql)


def test_approx_summaries_are_close(spark, sf_medium):
    exact = {r.column_name: r for r in P.describe_numeric(spark, sf_medium).collect()}
    approx = {r.column_name: r for r in P.describe_numeric_approx(spark, sf_medium).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert a["count"] == e["count"]
        for q in ("q25", "q50", "q75"):
            if e[q] is None:
                assert a[q] is None
            else:
                spread = max(abs(e["max"] - e["min"]), 1e-9)
                assert abs(a[q] - e[q]) <= spread * 0.05 + 1e-9


def test_approx_cardinalities_within_five_percent(spark, sf_medium):
    exact = {r.column_name: r.distinct_values for r in P.column_cardinalities(spark, sf_medium).collect()}
    approx = {r.column_name: r.distinct_values for r in P.approx_cardinalities(spark, sf_medium).collect()}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_approx_quartiles_rank_within_one_percent(spark, request, which):
    import bisect

    folder = request.getfixturevalue(which)
    df = P.flat_sales(spark, folder).select(*P.NUMERIC_COLUMNS).toPandas()
    for r in P.describe_numeric_approx(spark, folder).collect():
        values = sorted(float(v) for v in df[r.column_name].dropna())
        n = len(values)
        assert r["count"] == n
        for p, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            if n == 0:
                assert got is None
                continue
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
            target = (n - 1) * p
            # Some position holding the returned value is within 0.01 * n of the exact one.
            assert lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n), (r.column_name, p, got)
