"""Exact money arithmetic and rounding.

Money is summed as decimals, so totals do not depend on partition order, and
rounded half away from zero before it becomes a double for reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, places: int = 2) -> Column:
    """Round an exact decimal half away from zero, then report it as a double."""
    return F.round(_col(c), places).cast("double")


def ratio_rounded(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``, computed exactly.

    Uses integral division (SQL ``div``, an exact decimal quotient truncated to
    a whole number) on ``2*|num|*10^p + |den|`` over ``2*|den|``, so no
    floating or fixed-scale intermediate quotient can tip a half-way case.
    Null when ``den`` is 0 or null.
    """
    num = _col(num).cast("decimal(38,8)")
    den = _col(den).cast("decimal(38,8)")
    scale = F.lit(10 ** places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    whole = F.call_function("div", two * F.abs(num) * scale + F.abs(den), two * F.abs(den))
    signed = F.when((num < 0) != (den < 0), -whole).otherwise(whole)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10 ** places)))


def safe_divide(num, den) -> Column:
    """Real division that is null for a zero or null divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
