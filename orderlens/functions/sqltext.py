"""DuckDB text for the exact rounding the reports use, for reference queries."""

from __future__ import annotations


def sql_ratio_rounded(num: str, den: str, places: int = 2) -> str:
    """DuckDB expression: num / den rounded half away from zero, exactly.

    Both sides are scaled to whole numbers (8 decimals are enough for money)
    and divided with integer division, mirroring ``numeric.ratio_rounded``.
    """
    n = f"CAST(({num}) AS DECIMAL(38,8))"
    d = f"CAST(({den}) AS DECIMAL(38,8))"
    n_int = f"CAST(abs({n}) * 100000000 AS HUGEINT)"
    d_int = f"CAST(abs({d}) * 100000000 AS HUGEINT)"
    whole = f"((2 * {n_int} * {10 ** places} + {d_int}) // (2 * {d_int}))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{whole} ELSE {whole} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({signed} AS DOUBLE) / {float(10 ** places)} END)"


def sql_money(expr: str, places: int = 2) -> str:
    """DuckDB expression: an exact decimal rounded half away from zero, as double."""
    return f"CAST(round({expr}, {places}) AS DOUBLE)"
