"""Reading the sales tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The flat sales lines, one row per product line of a sale."""
    return read_table(spark, folder, "flat_sales")


def seller_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor sheet: vendor code, name and sheet row."""
    return read_table(spark, folder, "seller_sheet")


def calendar_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows already in the warehouse's time dimension."""
    return read_table(spark, folder, "calendar_loaded")


def proforma_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quote lines waiting to be loaded."""
    return read_table(spark, folder, "proforma_lines")


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered list of report workbooks a load is asked to read."""
    return read_table(spark, folder, "report_manifest")


def report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row of every readable workbook, as text cells."""
    return read_table(spark, folder, "report_cells")
