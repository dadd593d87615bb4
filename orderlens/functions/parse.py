"""Tolerant parsing of the feed's text fields.

ANSI mode stays on for the session, so every parse goes through ``try_*``:
unparseable text becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_amount(c) -> Column:
    """A signed decimal number (exponent allowed) as decimal(18,4), else null.

    Casting to decimal rejects ``NaN``, thousands separators and the ``12d``
    style suffixes that a double cast would accept.
    """
    return _col(c).try_cast("decimal(18,4)")


def coerce_quantity(c) -> Column:
    """A number truncated toward zero as bigint; anything else (null too) is 0."""
    return F.coalesce(_col(c).try_cast("decimal(38,18)").try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_order_date(c) -> Column:
    """Parse month-day-two-digit-year text (unpadded parts allowed).

    Two-digit years 69-99 mean 19xx and 00-68 mean 20xx.  Impossible dates and
    any other layout (ISO dates, four-digit years, outer spaces) give null.
    The century is chosen on the text, so each value is parsed only once.
    """
    c = _col(c)
    shaped = c.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$")
    yy = F.substring_index(c, "-", -1)
    century = F.when(yy >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    full = F.concat(F.substring_index(c, "-", 2), F.lit("-"), century, yy)
    return F.when(shaped, F.try_to_date(full, "M-d-yyyy"))


def postal_code_number(c) -> Column:
    """The postal code as a number (``810200.0`` and ``810200`` alike), else null."""
    return _col(c).try_cast("decimal(38,10)").cast("double")


def customer_key(postal_code_number_col) -> Column:
    """Customer id: the postal code as integer text (leading zeros and ``.0``
    dropped); ``<NA>`` when there is no usable postal code."""
    c = _col(postal_code_number_col)
    return F.coalesce(c.try_cast("bigint").cast("string"), F.lit("<NA>"))


def is_cancelled(status) -> Column:
    """True when the status mentions ``cancelled`` in any case; null is False.

    The other spelling ``Canceled`` is not a match.
    """
    return F.coalesce(F.lower(_col(status)).contains("cancelled"), F.lit(False))


def b2b_flag(c) -> Column:
    """``True`` is 1, ``False`` is 0, anything else null."""
    c = _col(c)
    return F.when(c == "True", F.lit(1)).when(c == "False", F.lit(0)).cast("int")
