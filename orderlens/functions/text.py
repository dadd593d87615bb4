"""Text tidying expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import NA_TOKENS

# Every code point Python's ``str.isspace`` treats as whitespace: ASCII
# controls 9-13 and 28-31, space, NEL, no-break space, ogham space mark,
# the U+2000..U+200A spaces, line and paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_na_tokens(c) -> Column:
    """The empty string and the feed's NA tokens become null; other text is kept."""
    c = _col(c)
    return F.when(~c.isin([""] + NA_TOKENS), c)


def strip_text(c, missing: str | None = "nan") -> Column:
    """Strip outer whitespace (the full Unicode set); a null becomes ``missing``."""
    c = _col(c)
    if missing is not None:
        c = F.coalesce(c, F.lit(missing))
    return F.btrim(c, F.lit(WHITESPACE))


def title_case(c) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the rest.

    ``initcap`` starts words only after a space, which is exactly right for
    text of letters and spaces.  Other text (``punjab/mohali``, ``2nd``,
    tabs) gets a space after every non-letter, ``initcap``, and exactly those
    spaces removed again (each non-letter is followed by the one space added
    after it).
    """
    c = _col(c)
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    general = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    return F.when(c.rlike(r"[^\p{L} ]"), general).otherwise(F.initcap(c))


def fold_spaces_lower(c) -> Column:
    """Case- and space-insensitive form: outer whitespace removed, inner runs
    of whitespace made one space, lower-cased."""
    c = _col(c)
    inner = F.regexp_replace(F.btrim(c, F.lit(WHITESPACE)), _WS_CLASS + "+", " ")
    return F.lower(inner)


def default_label(c, default: str) -> Column:
    """A null or empty value shows as ``default``."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
