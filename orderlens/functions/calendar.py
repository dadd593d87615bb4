"""Calendar columns derived from an order date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(date_col) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(_col(date_col), "yyyy-MM")


def day_of_week(date_col) -> Column:
    """Full English day name (``Monday`` ... ``Sunday``)."""
    return F.date_format(_col(date_col), "EEEE")


def day_number(date_col) -> Column:
    """1 for Monday ... 7 for Sunday."""
    return (F.dayofweek(_col(date_col)) + 5) % 7 + 1


def month_label(year_col, month_col) -> Column:
    """Chart label such as ``Apr 2022``."""
    first = F.make_date(_col(year_col), _col(month_col), F.lit(1))
    return F.date_format(first, "MMM yyyy")
