"""Hand-worked edge cases of the operators, on small frames built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

from salesline.functions.products import unit_price
from salesline.operators import enrichment, profile, quotes, warehouse
from salesline.operators.enrichment import enrich_sales
from salesline.schemas import ENRICHED_COLUMNS, FLAT_SALES

D = datetime.date


def _flat(spark, rows):
    full = []
    for r in rows:
        row = {c: None for c in FLAT_SALES.fieldNames()}
        row.update(r)
        full.append(tuple(row[c] for c in FLAT_SALES.fieldNames()))
    return spark.createDataFrame(full, FLAT_SALES)


def _enriched(spark, rows):
    sheet = spark.createDataFrame([(61, "Vendedor", 1)], "vendor_id int, vendor_name string, row_no long")
    return enrich_sales(_flat(spark, rows), sheet)


def test_client_name_is_first_non_null_in_line_order(spark):
    e = _enriched(spark, [
        dict(line_pos=1, client_id="C", client_name=None, product_id="A1P", sale_date=D(2016, 1, 2)),
        dict(line_pos=2, client_id="C", client_name="B", product_id="A1P", sale_date=D(2016, 1, 1)),
        dict(line_pos=3, client_id="C", client_name="A", product_id="A1P", sale_date=D(2016, 1, 3)),
    ])
    row = warehouse.dim_client(e).first()
    assert (row.client_name, row.first_purchase, row.last_purchase) == ("B", D(2016, 1, 1), D(2016, 1, 3))


def test_fact_sales_leaves_out_lines_without_a_date(spark):
    e = _enriched(spark, [
        dict(line_pos=1, sale_id=1, client_id="C", vendor_id=61, project_id="VP", product_id="A1P",
             sale_date=None, net=Decimal("5")),
        dict(line_pos=2, sale_id=1, client_id="C", vendor_id=61, project_id="VP", product_id="A1P",
             sale_date=D(2016, 1, 1), net=Decimal("7"), cash=Decimal("7.9")),
    ])
    rows = warehouse.fact_sales(e).collect()
    assert len(rows) == 1 and rows[0].net == Decimal("7.0000") and rows[0].cash == 7


def test_objective_date_is_first_line_not_earliest_and_amounts_truncate(spark):
    e = _enriched(spark, [
        dict(line_pos=1, vendor_id=61, product_id="A1P", sale_date=D(2016, 3, 20), net=Decimal("60")),
        dict(line_pos=2, vendor_id=61, product_id="A1P", sale_date=D(2016, 3, 3), net=Decimal("40.9")),
    ])
    obj = enrichment.monthly_objectives(e).first()
    assert (obj.sale_date, obj.target, obj.target_min, obj.target_max) == (
        D(2016, 3, 20), Decimal("100.9000"), Decimal("60.54000"), Decimal("121.08000"))
    fact = warehouse.fact_objective(enrichment.monthly_objectives(e)).first()
    assert (fact.objective_id, fact.target, fact.target_min, fact.target_max) == (1, 100, 60, 121)


def test_a_date_offered_twice_is_inserted_once(spark):
    cal = spark.createDataFrame([(D(2016, 1, 1),)], "sale_date date")
    dates = spark.createDataFrame([(D(2016, 6, 5),), (D(2016, 6, 5),), (D(2016, 1, 1),), (None,)], "sale_date date")
    new = quotes.missing_dates(cal, dates).collect()
    assert [(r.sale_date, r.weekday, r.month_name, r.quarter) for r in new] == [(D(2016, 6, 5), "Sunday", "Junio", 2)]


def test_most_frequent_location_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([("P", l, Decimal("1")) for l in ["B", "A", "B", "A", None]],
                               "project_id string, project_location string, net decimal(18,4)")
    assert enrichment.project_rollup(df).first().project_location == "A"


def test_null_names_on_both_sides_count_as_a_mismatch(spark):
    e = _enriched(spark, [dict(line_pos=1, vendor_id=None, warehouse_id=999, product_id="A1P")])
    assert enrichment.location_mismatch(e).count() == 1


def test_lower_case_plain_project_is_flagged_then_upper_cased(spark):
    e = _enriched(spark, [dict(line_pos=1, project_id="vp", product_id="A1P")]).first()
    assert (e.project_id, e.is_project) == ("VP", "T")
    assert len(ENRICHED_COLUMNS) == 37


def test_unit_price_of_zero_quantity_is_null(spark):
    df = spark.createDataFrame([(Decimal("10"), 0.0), (Decimal("10"), None), (Decimal("10"), 4.0)],
                               "gross decimal(18,4), quantity double")
    assert [r.u for r in df.select(unit_price("gross", "quantity").alias("u")).collect()] == [None, None, 2.5]


def test_null_is_one_distinct_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    assert profile.cardinalities(df, ["c"]).first().distinct_values == 2


def test_interpolated_median_of_group_sizes(spark):
    df = spark.createDataFrame([(k, 1) for k, n in (("a", 1), ("b", 2), ("c", 3), ("d", 10)) for _ in range(n)],
                               "product_id string, sale_id int")
    assert profile.group_size_median(df, "product_id", "sale_id").first().median_lines == 2.5


def test_anonymous_client_aliases_merge_after_tiering(spark):
    rows = [dict(line_pos=i, client_id="o", client_name="x", sale_id=i, product_id="A1P", net=Decimal("10"))
            for i in range(12)]
    rows += [dict(line_pos=20, client_id="p1-006", client_name="y", sale_id=20, product_id="A1P", net=Decimal("1"))]
    e = {r.line_pos: r for r in _enriched(spark, rows).collect()}
    assert e[0].client_id == "O" and e[0].frequency_tier == "OCACIONAL" and e[0].volume_tier == "PEQUENO"
    assert e[20].client_id == "P1-006"
