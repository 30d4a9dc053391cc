"""Order-dependent vendor imputation against a direct row-by-row computation."""

from __future__ import annotations

import pandas as pd

from salesline.operators.imputation import impute_vendor_sequential
from salesline.sources.tables import flat_sales


def brute_force(pdf: pd.DataFrame) -> dict:
    """Scan the table once per missing vendor, in line order, writing each fill back."""
    e = pdf[pdf["client_name"].notna()].copy().sort_values("line_pos").reset_index(drop=True)
    e["year"] = pd.to_datetime(e["sale_date"]).dt.year
    vendor = e["vendor_id"].astype("object").where(e["vendor_id"].notna(), None).tolist()
    for i in range(len(e)):
        if vendor[i] is not None:
            continue
        c, y, w = e.at[i, "client_id"], e.at[i, "year"], e.at[i, "warehouse_id"]
        if pd.isna(c) or pd.isna(y) or pd.isna(w):
            continue
        in_p = (e["year"] == y) & (e["warehouse_id"] == w)
        in_c = e["client_id"] == c
        big_a, big_b = int(in_p.sum()), int(in_c.sum())
        has_sale = e["sale_id"].notna()
        a, b = {}, {}
        for j in range(len(e)):
            v = vendor[j]
            if v is None or not has_sale[j]:
                continue
            if in_p[j]:
                a[v] = a.get(v, 0) + 1
            if in_c[j]:
                b[v] = b.get(v, 0) + 1
        best, best_key = None, None
        for v in set(a) | set(b):
            key = a.get(v, 0) * big_b + b.get(v, 0) * big_a
            if best is None or key > best_key or (key == best_key and v < best):
                best, best_key = v, key
        vendor[i] = best
    return {int(p): (None if v is None else int(v)) for p, v in zip(e["line_pos"], vendor)}


def test_matches_row_by_row(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        df = flat_sales(spark, folder)
        got = {r.line_pos: r.vendor_id for r in impute_vendor_sequential(df).select("line_pos", "vendor_id").collect()}
        want = brute_force(df.toPandas())
        assert got == want
