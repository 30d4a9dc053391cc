"""Calendar columns of a sale date, as the warehouse's time dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.config import MONTH_NAMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text) -> Column:
    """Text 'Y-M-D' -> date; month and day may lack zero padding ('2016-05-4'); other text -> null.

    The pattern guard matters: a plain cast would also accept '2016' or
    '2016-05' (as 1 January, 1 May) and trailing times.
    """
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), text.try_cast("date"))


def weekday_name(d) -> Column:
    """English day name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def sunday_week(d) -> Column:
    """Week of the year with weeks starting on Sunday (0-53).

    Days before the year's first Sunday are week 0: the value is the number
    of Sundays from 1 January up to and including the date.
    """
    d = _col(d)
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def month_name(month, names=MONTH_NAMES) -> Column:
    """Month number 1..12 -> its label; anything else -> null."""
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), _col(month))


def calendar_columns(d, names=MONTH_NAMES) -> dict[str, Column]:
    """All calendar attributes of a date column, by output column name."""
    d = _col(d)
    return {
        "weekday": weekday_name(d),
        "week": sunday_week(d),
        "month_name": month_name(F.month(d), names),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    }


def calendar_rows(dates: DataFrame, date_col: str = "sale_date", names=MONTH_NAMES) -> DataFrame:
    """One time-dimension row per row of ``dates``, in the warehouse's column order."""
    cols = calendar_columns(date_col, names)
    return dates.select(
        F.col(date_col).alias("sale_date"),
        *[cols[c].alias(c) for c in ("weekday", "week", "month_name", "month", "quarter", "year")],
    )
