"""Column layouts of the raw feed and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw order feed after header normalisation, in feed order.
# Every value is read as text; ``row_order`` is the dump's own row number.
RAW_TEXT_COLUMNS = [
    "order_id", "date", "status", "fulfilment", "sales_channel",
    "ship_service_level", "style", "sku", "category", "size", "item_code",
    "courier_status", "qty", "currency", "amount", "ship_city", "ship_state",
    "ship_postal_code", "ship_country", "promotion_ids", "b2b", "fulfilled_by",
]

# Schema of the feed as stored in Parquet (the dump's ``index`` column still
# carries its original name there).
STORED_FEED_SCHEMA = T.StructType(
    [T.StructField("index", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("exported_at", T.TimestampNTZType())]
)

# Columns without which no job can run.
REQUIRED_COLUMNS = [
    "order_id", "date", "amount", "qty", "status", "sku", "style", "category",
    "ship_city", "ship_state", "ship_postal_code", "ship_country",
]

# Text values the feed uses for "missing": the empty string and these tokens
# (the usual spreadsheet / dataframe NA spellings), matched exactly.
NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

STATUS_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("courier_status", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("event_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])
