"""Table creation, reset, append-or-create, literal inserts and inferred CSV reads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from salesline.operators import relational
from salesline.sources.csv import read_csv_inferred

CAL = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("month_name", T.StringType()),
                    T.StructField("month", T.IntegerType()), T.StructField("year", T.IntegerType())])


def test_inferred_csv(spark):
    folder = tempfile.mkdtemp(prefix="csvin-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("code,amount,day,name\n1,1.5,2016-05-04,Ana\nNA,NULL,,\"B, C\"\n3,2,2016-05-06,N/A\n")
    df = read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"code": "bigint", "amount": "double", "day": "date", "name": "string"}
    assert sorted(map(repr, df.collect()))[0].startswith("Row(code=1")
    assert df.where("code IS NULL AND amount IS NULL AND day IS NULL").count() == 1


def test_small_filters(spark):
    df = spark.createDataFrame([(1, "ZT1", None), (2, "AB", "x"), (3, "Zq", "y")], "line_pos int, c string, v string")
    assert [r.line_pos for r in relational.filter_null(df, "v").collect()] == [1]
    assert sorted(r.line_pos for r in relational.filter_prefix(df, "c", "Z").collect()) == [1, 3]
    keys = spark.createDataFrame([(1,), (3,)], "line_pos int")
    assert [r.line_pos for r in relational.drop_rows(df, keys).collect()] == [2]
    u = relational.union_batches([df.select("line_pos"), df.select("line_pos", "c")])
    assert u.count() == 6 and u.columns == ["line_pos", "c"]
