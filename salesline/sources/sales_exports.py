"""Reading flat sales lines from CSV files that another tool wrote, keeping every record that does not parse.

A task splits each file's text into records, as quoted fields may hold line breaks; which values fit
their columns is then decided with SQL expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, StringType

from salesline.schemas import SALE_LINE_COLUMNS, SALE_LINE_FIELDS

#: Header names of the sales columns, in the order of the flat sales table.
HEADER_NAMES = (
    "Codigo_venta", "Fecha", "Codigo_almacen", "Caja", "T_C", "Codigo_cliente", "Nombre_cliente",
    "Codigo_vendedor", "Codigo_proyecto", "Codigo_producto", "Nombre_producto", "Linea_producto",
    "Cantidad_vendida", "Precio_total", "Total_descuento", "Total_facturado", "Total_impuesto",
    "Total_venta", "Total_contado", "Total_credito")
#: Texts that stand for a missing value.
MISSING = ("", "NA", "N/A", "NULL", "NaN")
#: Records a task hands on at a time.
BATCH = 10_000


def split_records(text: str) -> Iterator[tuple[int, list[str] | None, str]]:
    """Position from 1, sales fields and text of each record below the header.

    The fields are None if the record has more or fewer of them than the header; a column that the
    header lacks is empty throughout.
    """
    csv.field_size_limit(sys.maxsize)
    taken = []

    def lines():
        for line in io.StringIO(text.removeprefix("\ufeff"), newline=""):
            taken.append(line)
            yield line

    header, places, record_no = None, [], 0
    for fields in csv.reader(lines()):
        record = "".join(taken)
        taken.clear()
        if not fields:
            continue
        if header is None:
            header = fields
            places = [header.index(n) if n in header else None for n in HEADER_NAMES]
            continue
        record_no += 1
        whole = len(fields) == len(header)
        yield (record_no, ["" if p is None else fields[p] for p in places] if whole else None,
               record.removesuffix("\n").removesuffix("\r"))


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_no", pa.int64()), ("record_no", pa.int64()), ("fields", pa.list_(pa.string())),
                        ("record", pa.string())])
    for batch in batches:
        for file_no, text in zip(batch.column("file_no").to_pylist(), batch.column("content")):
            records = split_records(text.as_py() or "")
            while rows := [(file_no, *row) for row in islice(records, BATCH)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _typed(text: Column, kind) -> Column:
    """The text as a value of ``kind``, null if it does not fit."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        pattern = r"^\d{4}-\d{2}-\d{2}$"
    elif isinstance(kind, (DecimalType, DoubleType)):
        pattern = r"^[+-]?\d+(\.\d+)?$"
    else:
        pattern, text = r"^[+-]?\d+$", F.regexp_replace(text, r"\.0$", "")
    return F.when(text.rlike(pattern), text.try_cast(kind))


def read_exports(files: DataFrame) -> DataFrame:
    """All records of ``files`` (file_no, content): the sales columns, or the text of one that fails as ``bad_record``."""
    records = files.select("file_no", "content").mapInArrow(
        _split_files, "file_no long, record_no long, fields array<string>, record string")
    texts = {name: F.get("fields", F.lit(i)) for i, name in enumerate(SALE_LINE_COLUMNS)}
    given = {name: F.when(~x.isin(*MISSING), x) for name, x in texts.items()}
    values = {name: _typed(given[name], kind) for name, kind in SALE_LINE_FIELDS}
    bad = F.col("fields").isNull()
    for name in SALE_LINE_COLUMNS:
        bad = bad | (given[name].isNotNull() & values[name].isNull())
    checked = records.select("file_no", "record_no", "record", bad.alias("bad"),
                             *[x.alias(name) for name, x in values.items()])
    return checked.select("file_no", "record_no", *[F.when(~F.col("bad"), F.col(c)).alias(c) for c in SALE_LINE_COLUMNS],
                          F.when(F.col("bad"), F.col("record")).alias("bad_record"))
