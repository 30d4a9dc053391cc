"""CSV export round trip: every row comes back exactly, awkward text included."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from salesline.plans.exports import SALES_CSV_ROUND_TRIP_SQL, sales_csv_round_trip
from salesline.schemas import FLAT_SALES
from salesline.sources.csv import read_csv, write_csv
from tests.oracle import assert_same_rows, duckdb_over


def test_round_trip_matches_table(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        assert_same_rows(sales_csv_round_trip(spark, folder), duckdb_over(folder), SALES_CSV_ROUND_TRIP_SQL)


def test_awkward_text_survives(spark):
    names = ['A, "quoted" name', "  padded  ", "", None, "línea\nsegunda", "Ñandú S.R.L.", "\u0001"]
    rows = []
    for i, name in enumerate(names):
        row = {c: None for c in FLAT_SALES.fieldNames()}
        row.update(line_pos=i, product_id="P" * (i + 1), client_name=name, sale_date=datetime.date(2016, 5, 4),
                   fx_rate=6.96, net=Decimal("-12.3450"), quantity=0.1 + 0.2)
        rows.append(tuple(row[c] for c in FLAT_SALES.fieldNames()))
    df = spark.createDataFrame(rows, FLAT_SALES)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, FLAT_SALES)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
