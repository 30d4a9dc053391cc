"""CSV exchange of sales tables: header row, RFC 4180 quoting, nulls as empty fields.

Text keeps its leading and trailing blanks, embedded commas, quotes and
line breaks; an empty string is written quoted (``""``) so that it reads
back as an empty string while an unquoted empty field reads back as null.
Reading always uses the declared schema: nothing is inferred.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Records per file: a file with line breaks inside fields is read by one task.
_RECORDS = 1_000_000

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files under ``path``, replacing an earlier copy."""
    df.write.mode("overwrite").options(**_OPTIONS, maxRecordsPerFile=_RECORDS).option("quoteAll", "false").csv(path)


# Text that a CSV from a spreadsheet or pandas export uses for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan", "null", "#N/A")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, inferring types, with the usual missing-value tokens as null.

    Inference is one aggregation over the data (a count of values each type
    rejects); jobs with a declared schema use ``read_csv``.
    """
    raw = spark.read.options(header="true", quote='"', escape='"', multiLine="true").csv(path)
    cleaned = raw.select(*[F.when(F.col(c).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
                           for c in raw.columns])
    return _infer(cleaned)


def _infer(df: DataFrame) -> DataFrame:
    """Cast each text column to the narrowest of long, double, date or string that fits all values."""
    checks = []
    for c in df.columns:
        x = F.col(c)
        checks += [F.count_if(x.isNotNull() & x.try_cast("long").isNull()).alias(f"{c}__long"),
                   F.count_if(x.isNotNull() & x.try_cast("double").isNull()).alias(f"{c}__double"),
                   F.count_if(x.isNotNull() & x.try_cast("date").isNull()).alias(f"{c}__date")]
    bad = df.agg(*checks).first()
    cols = []
    for c in df.columns:
        for kind in ("long", "double", "date"):
            if bad[f"{c}__{kind}"] == 0:
                cols.append(F.col(c).try_cast(kind).alias(c))
                break
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` (or any RFC 4180 file with a header) with ``schema``."""
    # Stands for a quoted empty field, to tell it from an unquoted one (null); no text can be meant by it.
    empty = f"empty-{uuid.uuid4().hex}"
    opts = dict(_OPTIONS, emptyValue=empty, multiLine="true", mode="FAILFAST")
    raw = spark.read.schema(schema).options(**opts).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])
