"""Cleaning the raw feed into transactions, cancelled lines and quarantine.

Order matters: each rule sees only the rows the earlier ones kept.

1. parse amount, quantity and date tolerantly (bad text becomes null / 0);
2. drop rows without an order id, a date or an amount;
3. split off cancelled lines (status mentions ``cancelled`` in any case);
4. keep only positive lines (amount > 0 and qty > 0) on the other side;
5. tidy text on kept lines only; cancelled lines keep their raw text.

Every step is row-local, so cleaning never shuffles: it runs in the scan's
own stage and splits exactly like the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of_week, year_month
from orderlens.functions.parse import (
    b2b_flag, coerce_amount, coerce_quantity, customer_key, is_cancelled,
    parse_order_date, postal_code_number,
)
from orderlens.functions.text import WHITESPACE, strip_text, title_case
from orderlens.schemas import NA_TOKENS, RAW_TEXT_COLUMNS

TRANSACTION_COLUMNS = [
    "row_order", "order_id", "customer_id", "sku", "style", "category", "qty",
    "amount", "total_amount", "date", "year", "month", "year_month",
    "day_of_week", "status", "fulfilment", "ship_city", "ship_state",
    "ship_postal_code", "ship_country", "b2b",
]

CANCELLED_COLUMNS = [
    "row_order", "order_id", "date", "category", "sku", "ship_city",
    "ship_state", "ship_country", "qty", "amount", "status",
]


def parse_feed(raw: DataFrame) -> DataFrame:
    """Add the parsed values next to the raw text.

    ``_amount`` decimal(18,4) or null, ``_qty`` bigint (0 when unusable),
    ``_date`` date or null, ``_cancelled`` boolean (never null).
    """
    return raw.withColumns({
        "_amount": coerce_amount("amount"),
        "_qty": coerce_quantity("qty"),
        "_date": parse_order_date("date"),
        "_cancelled": is_cancelled("status"),
    })


def _usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("order_id").isNotNull() & F.col("_date").isNotNull()
                         & F.col("_amount").isNotNull())


def disposition():
    """Where a parsed row goes: ``kept``, ``cancelled`` or ``quarantined``."""
    usable = F.col("order_id").isNotNull() & F.col("_date").isNotNull() & F.col("_amount").isNotNull()
    return (F.when(~usable, F.lit("quarantined"))
            .when(F.col("_cancelled"), F.lit("cancelled"))
            .when((F.col("_amount") > 0) & (F.col("_qty") > 0), F.lit("kept"))
            .otherwise(F.lit("quarantined")))


def transactions_from(kept: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Tidy and enrich parsed rows already judged ``kept`` into transactions."""
    postal = postal_code_number("ship_postal_code")
    tidy = kept.withColumns({
        "sku": strip_text("sku"),
        "style": strip_text("style"),
        "category": strip_text("category"),
        "fulfilment": strip_text("fulfilment"),
        "ship_city": title_case(strip_text("ship_city")),
        "ship_state": title_case(strip_text("ship_state")),
        "ship_postal_code": postal,
    })
    return tidy.select(
        "row_order", "order_id",
        customer_key(F.col("ship_postal_code")).alias("customer_id"),
        "sku", "style", "category",
        F.col("_qty").alias("qty"),
        F.col("_amount").alias("amount"),
        F.col("_amount").alias("total_amount"),
        F.col("_date").alias("date"),
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        year_month("_date").alias("year_month"),
        day_of_week("_date").alias("day_of_week"),
        "status", "fulfilment", "ship_city", "ship_state", "ship_postal_code",
        "ship_country",
        b2b_flag("b2b").alias("b2b"),
        *(extra_columns or []),
    )


def cancelled_from(cancelled: DataFrame) -> DataFrame:
    """Project parsed rows already judged ``cancelled`` into cancelled_orders."""
    return cancelled.select(
        "row_order", "order_id", F.col("_date").alias("date"), "category", "sku",
        "ship_city", "ship_state", "ship_country",
        F.col("_qty").alias("qty"), F.col("_amount").alias("amount"), "status",
    )


def kept_lines(raw: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Transactions, optionally carrying extra raw columns of the same feed row
    (such as ``promotion_ids`` or ``exported_at``) without a join."""
    parsed = _usable(parse_feed(raw))
    kept = parsed.filter(~F.col("_cancelled") & (F.col("_amount") > 0) & (F.col("_qty") > 0))
    return transactions_from(kept, extra_columns)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The transactions table: valid, non-cancelled, positive, tidied lines.

    Repeated feed rows are kept (the reports count them); a missing postal
    code becomes the customer ``<NA>``; text placeholders ``nan``/``Nan``
    stand for missing product fields and places.
    """
    return kept_lines(raw)


def cancelled_lines(raw: DataFrame) -> DataFrame:
    """The cancelled_orders table: cancelled lines with a usable amount, date
    and order id, with their raw text (no trimming, no case change) and no
    positive-value filter."""
    return cancelled_from(_usable(parse_feed(raw)).filter(F.col("_cancelled")))


def feed_quarantine(raw: DataFrame) -> DataFrame:
    """Every feed row that neither table keeps, with the first reason that applies.

    Together with the two tables it accounts for every input row.
    """
    parsed = parse_feed(raw)
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
        .when(~F.col("_cancelled") & ((F.col("_amount") <= 0) | (F.col("_qty") <= 0)),
              F.lit("not_positive"))
    )
    return (parsed.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("row_order", "order_id", F.col("date").alias("date_text"),
                    F.col("amount").alias("amount_text"), "reason"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning, shared by the report checks.  The
# views it defines (raw_feed, parsed_feed, transactions, cancelled_orders)
# are the starting point of every report's reference query.
# ---------------------------------------------------------------------------

def _sql_na(c: str) -> str:
    tokens = ", ".join("''" if t == "" else "'" + t.replace("'", "''") + "'" for t in [""] + NA_TOKENS)
    return f"CASE WHEN \"{c}\" IN ({tokens}) THEN NULL ELSE \"{c}\" END AS \"{c}\""


_SQL_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def _sql_strip(c: str) -> str:
    return f"trim(coalesce({c}, 'nan'), {_SQL_WS})"


def _sql_title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


FEED_CTES_SQL = f"""
WITH raw_feed AS (
  SELECT "index" AS row_order, {", ".join(_sql_na(c) for c in RAW_TEXT_COLUMNS)}, exported_at
  FROM order_lines
),
parsed_feed AS (
  SELECT *,
    TRY_CAST(amount AS DECIMAL(18,4)) AS _amount,
    COALESCE(CAST(trunc(TRY_CAST(qty AS DECIMAL(38,6))) AS BIGINT), 0) AS _qty,
    CASE WHEN regexp_matches(date, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}$')
         THEN CAST(try_strptime(date, '%m-%d-%y') AS DATE) END AS _date,
    COALESCE(contains(lower(status), 'cancelled'), false) AS _cancelled
  FROM raw_feed
),
usable_feed AS (
  SELECT * FROM parsed_feed
  WHERE order_id IS NOT NULL AND _date IS NOT NULL AND _amount IS NOT NULL
),
kept_feed AS (
  SELECT *, CAST(TRY_CAST(ship_postal_code AS DECIMAL(38,10)) AS DOUBLE) AS _postal
  FROM usable_feed
  WHERE NOT _cancelled AND _amount > 0 AND _qty > 0
),
transactions AS (
  SELECT row_order, order_id,
    COALESCE(CAST(CAST(trunc(_postal) AS BIGINT) AS VARCHAR), '<NA>') AS customer_id,
    {_sql_strip("sku")} AS sku,
    {_sql_strip("style")} AS style,
    {_sql_strip("category")} AS category,
    _qty AS qty, _amount AS amount, _amount AS total_amount, _date AS date,
    CAST(year(_date) AS INTEGER) AS year, CAST(month(_date) AS INTEGER) AS month,
    strftime(_date, '%Y-%m') AS year_month, dayname(_date) AS day_of_week,
    status, {_sql_strip("fulfilment")} AS fulfilment,
    {_sql_title(_sql_strip("ship_city"))} AS ship_city,
    {_sql_title(_sql_strip("ship_state"))} AS ship_state,
    _postal AS ship_postal_code, ship_country,
    CAST(CASE WHEN b2b = 'True' THEN 1 WHEN b2b = 'False' THEN 0 END AS INTEGER) AS b2b,
    promotion_ids, exported_at
  FROM kept_feed
),
cancelled_orders AS (
  SELECT row_order, order_id, _date AS date, category, sku, ship_city, ship_state,
         ship_country, _qty AS qty, _amount AS amount, status
  FROM usable_feed WHERE _cancelled
)"""

_TX_SELECT = ", ".join(TRANSACTION_COLUMNS)

RAW_FEED_INGEST_SQL = FEED_CTES_SQL + "\nSELECT * FROM raw_feed"

CLEAN_TRANSACTIONS_SQL = FEED_CTES_SQL + f"\nSELECT {_TX_SELECT} FROM transactions"

CANCELLED_LINES_SQL = FEED_CTES_SQL + "\nSELECT * FROM cancelled_orders"

FEED_QUARANTINE_SQL = FEED_CTES_SQL + """
SELECT row_order, order_id, date AS date_text, amount AS amount_text,
  CASE WHEN order_id IS NULL THEN 'missing_order_id'
       WHEN _date IS NULL THEN 'bad_date'
       WHEN _amount IS NULL THEN 'bad_amount'
       ELSE 'not_positive' END AS reason
FROM parsed_feed
WHERE order_id IS NULL OR _date IS NULL OR _amount IS NULL
   OR (NOT _cancelled AND (_amount <= 0 OR _qty <= 0))"""
