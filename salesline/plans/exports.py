"""Exporting the sales lines as CSV and reading them back without loss."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesline.schemas import FLAT_SALES
from salesline.session import new_work_dir
from salesline.sources.csv import read_csv, write_csv
from salesline.sources.tables import flat_sales


def sales_csv_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the flat sales lines as CSV and return them read back with their declared schema."""
    path = os.path.join(out or new_work_dir(spark, "sales_csv"), "flat_sales_csv")
    write_csv(flat_sales(spark, folder).select(*FLAT_SALES.fieldNames()), path)
    return read_csv(spark, path, FLAT_SALES)


SALES_CSV_ROUND_TRIP_SQL = "SELECT * FROM flat_sales"
