"""Cleaning and vendor imputation agree with their SQL statements, and edge cases hold."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import pytest

from salesline.operators import imputation
from salesline.operators.cleaning import repair_fx_rate, zero_small_discounts
from salesline.schemas import FLAT_SALES


def _line(pos, vendor, client="C1", date=datetime.date(2016, 3, 1), warehouse=111, sale=1,
          name="Client", **kw):
    row = {c: None for c in FLAT_SALES.fieldNames()}
    row.update(line_pos=pos, sale_id=sale, sale_date=date, warehouse_id=warehouse, client_id=client,
               client_name=name, vendor_id=vendor, product_id="A1P", net=Decimal("1.0000"))
    row.update(kw)
    return tuple(row[c] for c in FLAT_SALES.fieldNames())


def test_imputation_weighs_client_and_period(spark):
    # Client C1 sold by [11, 11, 12] in 2017 plus its missing-vendor line in 2016; the
    # 2016 period at warehouse 111 holds [12, 12, 12, 11, null]: 12 scores 42.5 against 35.
    later = datetime.date(2017, 5, 1)
    rows = [
        _line(1, 11, date=later), _line(2, 11, date=later), _line(3, 12, date=later), _line(4, None),
        _line(5, 12, client="C2"), _line(6, 12, client="C2"), _line(7, 12, client="C2"),
        _line(8, 11, client="C3"),
    ]
    df = spark.createDataFrame(rows, FLAT_SALES)
    scores = {(r.vendor_id): (r.score, r["rank"]) for r in imputation.vendor_scores(df).collect()}
    assert scores == {12: (42.5, 1), 11: (35.0, 2)}
    out = {r.line_pos: r.vendor_id for r in imputation.impute_vendor(df).collect()}
    assert out[4] == 12


def test_imputation_ties_go_to_lowest_vendor_and_no_candidate_stays_null(spark):
    rows = [
        _line(1, 12), _line(2, 11), _line(3, None),
        _line(4, None, client="C9", warehouse=999, date=datetime.date(2019, 1, 1)),
        _line(5, None, client=None),
        _line(6, None, name=None),
    ]
    df = spark.createDataFrame(rows, FLAT_SALES)
    out = {r.line_pos: r.vendor_id for r in imputation.impute_vendor(df).collect()}
    assert out == {1: 12, 2: 11, 3: 11, 4: None, 5: None}


def test_the_best_vendor_is_the_first_of_all_ranked_ones(spark):
    pick = random.Random(3)
    rows = [_line(i, pick.choice([None, *range(11, 11 + pick.choice([2, 8]))]), client=f"C{pick.randrange(25)}",
                  date=datetime.date(2016 + pick.randrange(4), 1, 1), warehouse=pick.choice([111, 112, None]),
                  sale=pick.choice([1, 2, None])) for i in range(1500)]
    df = spark.createDataFrame(rows, FLAT_SALES)
    scores = imputation.vendor_scores(df)
    ranked = {(r.client_id, r.year, r.warehouse_id): r.vendor_id for r in scores.where("rank = 1").collect()}
    best = {(r.client_id, r.year, r.warehouse_id): r.vendor_id for r in imputation.best_vendors(df).collect()}
    assert best == ranked and len(best) > 100
    assert imputation.best_vendors(df.limit(0)).count() == 0


def test_fx_rate_band_is_not_a_clamp(spark):
    rows = [_line(i, 11, fx_rate=v) for i, v in enumerate([6.85, 6.86, 6.90, 6.97, None, float("nan")])]
    df = spark.createDataFrame(rows, FLAT_SALES)
    got = [r.fx_rate for r in repair_fx_rate(df).orderBy("line_pos").collect()]
    assert got == [6.96, 6.86, 6.90, 6.96, 6.96, 6.96]


def test_small_discounts(spark):
    vals = [Decimal("-1"), Decimal("-0.99"), Decimal("0"), Decimal("-1.5"), None]
    rows = [_line(i, 11, discount=v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, FLAT_SALES)
    got = [r.discount for r in zero_small_discounts(df).orderBy("line_pos").collect()]
    assert got == [Decimal("-1"), Decimal("0"), Decimal("0"), Decimal("-1.5"), None]
