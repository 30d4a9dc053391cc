"""CSV exports of another tool: every record is either a sales line or kept as text."""

from __future__ import annotations

import datetime

from salesline.sources.sales_exports import HEADER_NAMES, read_exports


def test_records_and_their_values(spark):
    # Made up for the test: a row-number column, line breaks in names, float noise and values that do not fit.
    good = ["7", "1020000951", "2021-03-08", "164", "4", "6.96", "C-1", '"A ""B"",\r\nC"', "61.0", "NA", "P-1", " x ",
            "NaN", "2.5", "34.811400000000006", "-0.00005", "", "N/A", "NULL", "1", "2"]

    def changed(**values):
        return ",".join(values.get(n, x) for n, x in zip(("", *HEADER_NAMES), good))

    bad = [changed(Codigo_vendedor="61.5"), changed(Fecha="2021-02-30"), changed(Precio_total='"5,5"'),
           changed(Codigo_venta="9" * 20), changed() + ",x", "1,2"]
    text = "\r\n".join([",".join(("", *HEADER_NAMES)), changed(), "", *bad, changed()])
    files = spark.createDataFrame([(3, text), (4, ""), (5, ",".join(HEADER_NAMES))], "file_no long, content string")
    rows = sorted(read_exports(files).collect(), key=lambda r: r.record_no)
    assert [(r.file_no, r.record_no) for r in rows] == [(3, i) for i in range(1, 9)]
    assert [r.bad_record for r in rows] == [None, *bad, None]
    first = rows[0]
    assert (first.sale_id, first.sale_date, first.vendor_id) == (1020000951, datetime.date(2021, 3, 8), 61)
    assert (first.client_name, first.project_id, first.product_name, first.product_line) == ('A "B",\r\nC', None, " x ", None)
    assert (first.quantity, str(first.gross), str(first.discount), first.invoiced) == (2.5, "34.8114", "-0.0001", None)
    assert all(v is None for r in rows[1:7] for v in r[2:-1])
