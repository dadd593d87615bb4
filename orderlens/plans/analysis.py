"""Further analyses of the order feed, listings, postal directory and courier
updates: calendar and channel breakdowns, retention, purchase gaps, data
quality, as-of prices and catalogue checks.

Skew notes: distinct counts go through Spark's two-level distinct plan
(first keyed by the distinct value, then combined map-side), so a hot
category, state or customer never lands whole in one task.  Per-customer
series are first reduced to distinct (customer, day) or (customer, month)
pairs, which bounds a busy customer by the calendar, not by its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_number
from orderlens.functions.numeric import money, ratio_rounded
from orderlens.functions.sqltext import sql_money, sql_ratio_rounded
from orderlens.functions.text import WHITESPACE, fold_spaces_lower, strip_text
from orderlens.operators.cleaning import FEED_CTES_SQL, _SQL_WS
from orderlens.operators.rfm import identified_lines
from orderlens.schemas import RAW_TEXT_COLUMNS


def _spend(df: DataFrame, keys: list, with_lines: bool = False, with_units: bool = False) -> DataFrame:
    aggs = []
    if with_units:
        aggs.append(F.sum("qty").alias("units_sold"))
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    aggs += [F.countDistinct("order_id").alias("orders"),
             money(F.sum("total_amount")).alias("revenue")]
    return df.groupBy(*keys).agg(*aggs)


def weekday_revenue(transactions: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per day of the week, Monday first."""
    return (_spend(transactions, ["day_of_week", day_number("date").cast("int").alias("day_number")],
                   with_lines=True)
            .select("day_of_week", "day_number", "lines", "orders", "revenue")
            .orderBy("day_number"))


def monthly_category_revenue(transactions: DataFrame) -> DataFrame:
    """Units, distinct orders and revenue per (month, cleaned category)."""
    return (_spend(transactions, ["year_month", "category"], with_units=True)
            .orderBy("year_month", "category"))


def fulfilment_mix(transactions: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per (fulfilment, b2b); null b2b is a group."""
    return (_spend(transactions, ["fulfilment", "b2b"], with_lines=True)
            .orderBy("fulfilment", F.asc_nulls_last("b2b")))


def category_cancellation_rate(transactions: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Cancelled share of lines per category key (stripped, null as ``nan``).

    Both sides are tagged and unioned, so one aggregation (combined map-side)
    replaces a join of two aggregates.
    """
    kept = transactions.select(F.col("category").alias("category"),
                               F.lit(1).alias("_k"), F.lit(0).alias("_c"))
    canc = cancelled.select(strip_text("category").alias("category"),
                            F.lit(0).alias("_k"), F.lit(1).alias("_c"))
    agg = (kept.unionByName(canc).groupBy("category")
           .agg(F.sum("_k").cast("bigint").alias("kept_lines"),
                F.sum("_c").cast("bigint").alias("cancelled_lines")))
    return (agg.withColumn("cancel_rate_pct",
                           ratio_rounded(F.col("cancelled_lines") * 100,
                                         F.col("kept_lines") + F.col("cancelled_lines")))
            .orderBy("category"))


def purchase_intervals(transactions: DataFrame) -> DataFrame:
    """Typical and longest gap between a customer's consecutive purchase days."""
    days = identified_lines(transactions).select("customer_id", "date").distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff("date", F.lag("date").over(by_customer)))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("date").alias("_first"), F.max("date").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    return (agg.filter(F.col("purchase_days") >= 2)
            .select("customer_id", "purchase_days",
                    (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).alias("avg_gap_days"),
                    "max_gap_days"))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in every later month."""
    lines = identified_lines(transactions).select("customer_id", F.trunc("date", "month").alias("_m"))
    active_months = lines.distinct()
    cohorts = active_months.groupBy("customer_id").agg(F.min("_m").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("_m", "_cohort").cast("int")
    active = (active_months.join(cohorts, "customer_id")
              .groupBy("_cohort", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    last_month = lines.agg(F.max("_m")).scalar()
    grid = sizes.select(
        "_cohort", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, F.col("_cohort")).cast("int")))
        .alias("month_offset"))
    joined = grid.join(active, ["_cohort", "month_offset"], "left")
    return (joined.select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        ratio_rounded(F.coalesce("active_customers", F.lit(0)) * 100, F.col("cohort_size"))
        .alias("retention_pct"))
        .orderBy("cohort_month", "month_offset"))


def daily_revenue_rolling(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Daily distinct orders and revenue, with a trailing ``days``-day revenue.

    Each day's exact total is sent to the ``days`` dates it contributes to
    and summed there, so no single-partition window is needed.
    """
    daily = transactions.groupBy("date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("total_amount").alias("_revenue"))
    spread_out = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("date"),
        F.col("_revenue").alias("_part"))
    trailing = spread_out.groupBy("date").agg(F.sum("_part").alias("_trailing"))
    return (daily.join(trailing, "date")
            .select("date", "orders", money("_revenue").alias("revenue"),
                    money("_trailing").alias("revenue_7d"))
            .orderBy("date"))


def late_line_report(lines_with_export: DataFrame) -> DataFrame:
    """Lines per month that reached the feed after the month closed.

    ``lines_with_export`` are transactions carrying their feed row's
    ``exported_at``.
    """
    month_end = F.add_months(F.trunc("date", "month"), 1).cast("timestamp_ntz")
    late = F.col("exported_at") >= month_end
    agg = lines_with_export.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(late.cast("long")).alias("late_lines"),
        F.sum(F.when(late, F.col("total_amount")).otherwise(F.lit(0))).alias("_late_rev"))
    return (agg.select("year_month", "lines", F.col("late_lines").cast("bigint").alias("late_lines"),
                       money("_late_rev").alias("late_revenue"),
                       ratio_rounded(F.col("late_lines") * 100, F.col("lines")).alias("late_pct"))
            .orderBy("year_month"))


def state_name_variants(raw: DataFrame) -> DataFrame:
    """Raw state spellings grouped by their case- and space-insensitive form."""
    spellings = (raw.filter(F.col("ship_state").isNotNull())
                 .groupBy(fold_spaces_lower("ship_state").alias("folded"),
                          F.col("ship_state").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("lines")))
    per_form = Window.partitionBy("folded")
    return (spellings.withColumn("variants", F.count(F.lit(1)).over(per_form))
            .orderBy("folded", "spelling"))


def canonical_state_spend(transactions: DataFrame, directory: DataFrame) -> DataFrame:
    """State spend keyed by the postal directory's state for the customer's code.

    The directory has one row per postal code, so the left join keeps every
    line once; a line whose customer has no directory entry (``<NA>`` too)
    falls in the null state.  The directory is broadcast when its measured
    size allows, so the lines (with their busy postal codes) never shuffle
    for the join.
    """
    states = directory.select(F.col("postal_code").alias("customer_id"), F.col("state").alias("_state"))
    joined = transactions.join(states, "customer_id", "left")
    return (joined.groupBy(F.col("_state").alias("state"))
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("customer_id").alias("customers"),
                 money(F.sum("total_amount")).alias("revenue"),
                 F.countDistinct("ship_state").alias("spellings"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("state")))


def unlisted_sku_lines(transactions: DataFrame, listings: DataFrame) -> DataFrame:
    """Sold lines whose cleaned sku matches no listing exactly."""
    listed = listings.select("sku").distinct()
    return (transactions.join(listed, "sku", "left_anti")
            .select("row_order", "order_id", "sku", "amount"))


def price_change_effect(transactions: DataFrame, listings: DataFrame, days: int = 30) -> DataFrame:
    """Each change of a list price with the product's sales in the ``days`` before and after.

    Sales are added up by product and day first, so a product that sells every minute
    joins its price changes with one row a day.  The day of the change counts for neither side.
    """
    history = Window.partitionBy("sku").orderBy("listed_at")
    distinct = listings.select("sku", "listed_at", "list_price").distinct()
    changes = (distinct.withColumn("old_price", F.lag("list_price").over(history))
               .where(F.col("old_price") != F.col("list_price")))
    daily = (transactions.groupBy(F.col("sku").alias("_sku"), "date")
             .agg(F.sum("qty").alias("units"), F.sum("total_amount").alias("revenue")))
    day = F.to_date("listed_at")
    near = F.abs(F.datediff("date", day)).between(1, days)
    joined = changes.join(daily, (F.col("sku") == F.col("_sku")) & near, "left")
    sides = {"before": F.col("date") < day, "after": F.col("date") > day}

    def total(column: str, side: str) -> Column:
        return F.coalesce(F.sum(F.when(sides[side], F.col(column))), F.lit(0))

    return (joined.groupBy("sku", "listed_at", "old_price", F.col("list_price").alias("new_price"))
            .agg(*[total("units", side).cast("long").alias(f"units_{side}") for side in sides],
                 *[money(total("revenue", side)).alias(f"revenue_{side}") for side in sides])
            .orderBy("sku", "listed_at"))


def current_listings(listings: DataFrame) -> DataFrame:
    """The latest listing of every sku, plus how many listings it has had."""
    latest = F.max_by(F.struct("style", "category", "size", "item_code", "list_price",
                               "listed_at", "listing_state"), F.col("listed_at"))
    agg = listings.groupBy("sku").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_listings"))
    return agg.select("sku", "_l.style", "_l.category", "_l.size", "_l.item_code", "_l.list_price",
                      "_l.listed_at", "_l.listing_state", "n_listings")


def price_at_order(transactions: DataFrame, listings: DataFrame) -> DataFrame:
    """Every sold line with the list price in force on its order date.

    A listing holds from its day until the next listing of the sku, so each line
    meets one listing at most in a single join on sku and day.  The listing in
    force wins even when its price is null.
    """
    following = F.lead("listed_at").over(Window.partitionBy("sku").orderBy("listed_at"))
    terms = listings.select("sku", "list_price", F.col("listed_at").alias("_from"), following.alias("_until"))
    day_end = F.date_add("date", 1).cast("timestamp_ntz")
    lines = transactions.select("row_order", "order_id", "sku", "date", "qty", "amount", day_end.alias("_day_end"))
    priced = (lines.join(terms.withColumnRenamed("sku", "_sku"),
                         (F.col("sku") == F.col("_sku")) & (F.col("_from") < F.col("_day_end"))
                         & (F.col("_until").isNull() | (F.col("_until") >= F.col("_day_end"))), "left"))
    implied = F.lit(100.0) * (F.lit(1.0) - F.col("amount").cast("double")
                              / (F.col("qty") * F.col("list_price")))
    discount = F.when(F.col("list_price").isNotNull() & (F.col("list_price") != 0),
                      F.round(implied, 2))
    return priced.select("row_order", "order_id", "sku", "date", "qty", "amount", "list_price",
                         discount.alias("discount_pct"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of feed rows equal in every column but row_order, with 2+ rows.

    Only rows whose hash repeats are compared in full, so the wide text columns
    of all other rows are never shuffled.
    """
    content = [c for c in raw.columns if c != "row_order"]
    hashed = raw.withColumn("_hash", F.xxhash64(*content))
    repeated = hashed.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
    groups = hashed.join(repeated, "_hash", "left_semi").groupBy(*content).agg(
        F.min("row_order").alias("first_row_order"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("row_order").alias("n_row_orders"))
    return (groups.filter(F.col("n_rows") >= 2)
            .select("first_row_order", "order_id", "sku", "n_rows", "n_row_orders")
            .orderBy("first_row_order"))


def promotion_codes(c: str = "promotion_ids"):
    """Distinct, stripped, non-empty codes of a comma-separated promotion list."""
    parts = F.transform(F.split(F.col(c), ","), lambda p: F.btrim(p, F.lit(WHITESPACE)))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def promotion_revenue(lines_with_promotions: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per promotion code."""
    exploded = (lines_with_promotions.filter(F.col("promotion_ids").isNotNull())
                .select(F.explode(promotion_codes()).alias("promotion_id"), "order_id", "total_amount"))
    return (exploded.groupBy("promotion_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 money(F.sum("total_amount")).alias("revenue"))
            .orderBy(F.desc("revenue"), "promotion_id"))


def feed_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every feed column."""
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    long = as_text.unpivot([], raw.columns, "column_name", "value")
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.countDistinct("value").alias("n_distinct"))
    order = F.array_position(F.array(*[F.lit(c) for c in raw.columns]), F.col("column_name"))
    return agg.orderBy(order).select("column_name", "n_rows", "n_null", "n_distinct")


def is_returned(status: str = "status"):
    """The line came back: its status mentions a return or a rejection (any case)."""
    s = F.lower(F.col(status))
    return F.coalesce(s.contains("returned") | s.contains("rejected"), F.lit(False))


def return_rate_by_category(transactions: DataFrame) -> DataFrame:
    """Lines, returned or rejected lines and their share per cleaned category."""
    agg = transactions.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_returned()).alias("returned_lines"),
        F.sum(F.when(is_returned(), F.col("total_amount")).otherwise(F.lit(0))).alias("_ret"))
    return (agg.select("category", "lines", "returned_lines",
                       money("_ret").alias("returned_revenue"),
                       ratio_rounded(F.col("returned_lines") * 100, F.col("lines")).alias("return_rate_pct"))
            .orderBy(F.desc("return_rate_pct"), "category"))


def size_mix(lines_with_size: DataFrame) -> DataFrame:
    """Units, distinct orders and revenue per (cleaned category, size as delivered)."""
    return (_spend(lines_with_size, ["category", "size"], with_units=True)
            .orderBy("category", F.asc_nulls_last("size")))


def update_arrival_lag(updates: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Events, late events, mean and largest arrival lag (hours) per carrier.

    Re-delivered copies share an update_id and are dropped first; the
    de-duplication combines map-side, so even a huge copy group is cheap.
    """
    events = updates.dropDuplicates(["update_id"])
    # Wall-clock difference of the two local timestamps, whatever the
    # session time zone (no daylight-saving shifts).
    lag = F.timestamp_diff("MICROSECOND", F.col("event_at"), F.col("received_at")) / F.lit(3.6e9)
    return (events.withColumn("_lag", lag).groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("_lag") > late_hours).alias("late_events"),
                 F.avg("_lag").alias("avg_lag_hours"),
                 F.max("_lag").alias("max_lag_hours"))
            .orderBy(F.asc_nulls_last("carrier")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

WEEKDAY_REVENUE_SQL = FEED_CTES_SQL + f"""
SELECT day_of_week, CAST(isodow(date) AS INTEGER) AS day_number, count(*) AS lines,
       count(DISTINCT order_id) AS orders, {sql_money("sum(total_amount)")} AS revenue
FROM transactions GROUP BY day_of_week, isodow(date) ORDER BY day_number"""

MONTHLY_CATEGORY_REVENUE_SQL = FEED_CTES_SQL + f"""
SELECT year_month, category, sum(qty) AS units_sold, count(DISTINCT order_id) AS orders,
       {sql_money("sum(total_amount)")} AS revenue
FROM transactions GROUP BY year_month, category ORDER BY year_month, category"""

FULFILMENT_MIX_SQL = FEED_CTES_SQL + f"""
SELECT fulfilment, b2b, count(*) AS lines, count(DISTINCT order_id) AS orders,
       {sql_money("sum(total_amount)")} AS revenue
FROM transactions GROUP BY fulfilment, b2b ORDER BY fulfilment, b2b NULLS LAST"""

CATEGORY_CANCELLATION_RATE_SQL = FEED_CTES_SQL + f"""
SELECT category, CAST(sum(k) AS BIGINT) AS kept_lines, CAST(sum(c) AS BIGINT) AS cancelled_lines,
       {sql_ratio_rounded("sum(c) * 100", "sum(k) + sum(c)")} AS cancel_rate_pct
FROM (SELECT category, 1 AS k, 0 AS c FROM transactions
      UNION ALL
      SELECT trim(coalesce(category, 'nan'), {_SQL_WS}), 0, 1 FROM cancelled_orders)
GROUP BY category ORDER BY category"""

PURCHASE_INTERVALS_SQL = FEED_CTES_SQL + """
SELECT customer_id, count(*) AS purchase_days,
       (max(date) - min(date)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_id, date, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap
      FROM (SELECT DISTINCT customer_id, date FROM transactions WHERE ship_postal_code IS NOT NULL))
GROUP BY customer_id HAVING count(*) >= 2"""

COHORT_RETENTION_SQL = FEED_CTES_SQL + f""",
act AS (SELECT DISTINCT customer_id, date_trunc('month', date) AS m
        FROM transactions WHERE ship_postal_code IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cohort FROM act GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, unnest(range(0, CAST(date_diff('month', cohort,
                (SELECT max(m) FROM act)) AS BIGINT) + 1)) AS month_offset FROM sizes),
active AS (SELECT cohort, date_diff('month', cohort, m) AS month_offset, count(*) AS n
           FROM act JOIN coh USING (customer_id) GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset,
       g.cohort_size, CAST(coalesce(a.n, 0) AS BIGINT) AS active_customers,
       {sql_ratio_rounded("coalesce(a.n, 0) * 100", "g.cohort_size")} AS retention_pct
FROM grid g LEFT JOIN active a ON g.cohort = a.cohort AND g.month_offset = a.month_offset
ORDER BY cohort_month, month_offset"""

DAILY_REVENUE_ROLLING_SQL = FEED_CTES_SQL + f""",
daily AS (SELECT date, count(DISTINCT order_id) AS orders, sum(total_amount) AS rev
          FROM transactions GROUP BY date)
SELECT d.date, d.orders, {sql_money("d.rev")} AS revenue,
       {sql_money("(SELECT sum(x.rev) FROM daily x WHERE x.date BETWEEN d.date - 6 AND d.date)")}
         AS revenue_7d
FROM daily d ORDER BY d.date"""

LATE_LINE_REPORT_SQL = FEED_CTES_SQL + f"""
SELECT year_month, count(*) AS lines, CAST(sum(late) AS BIGINT) AS late_lines,
       {sql_money("sum(CASE WHEN late = 1 THEN total_amount ELSE 0 END)")} AS late_revenue,
       {sql_ratio_rounded("sum(late) * 100", "count(*)")} AS late_pct
FROM (SELECT *, CASE WHEN exported_at >= CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP)
                     THEN 1 ELSE 0 END AS late FROM transactions)
GROUP BY year_month ORDER BY year_month"""

_SQL_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"

STATE_NAME_VARIANTS_SQL = FEED_CTES_SQL + f"""
SELECT folded, spelling, lines, count(*) OVER (PARTITION BY folded) AS variants
FROM (SELECT lower(regexp_replace(trim(ship_state, {_SQL_WS}), '{_SQL_WS_CLASS}+', ' ', 'g')) AS folded,
             ship_state AS spelling, count(*) AS lines
      FROM raw_feed WHERE ship_state IS NOT NULL GROUP BY 1, 2)
ORDER BY folded, spelling"""

CANONICAL_STATE_SPEND_SQL = FEED_CTES_SQL + f"""
SELECT p.state, count(DISTINCT t.order_id) AS orders, count(DISTINCT t.customer_id) AS customers,
       {sql_money("sum(t.total_amount)")} AS revenue, count(DISTINCT t.ship_state) AS spellings
FROM transactions t LEFT JOIN pin_directory p ON p.postal_code = t.customer_id
GROUP BY p.state ORDER BY revenue DESC, p.state NULLS LAST"""

UNLISTED_SKU_LINES_SQL = FEED_CTES_SQL + """
SELECT row_order, order_id, sku, amount FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM sku_listings l WHERE l.sku = t.sku)"""

CURRENT_LISTINGS_SQL = """
SELECT sku, style, category, size, item_code, list_price, listed_at, listing_state, n_listings
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY listed_at DESC) AS rn,
             count(*) OVER (PARTITION BY sku) AS n_listings
      FROM sku_listings)
WHERE rn = 1"""

PRICE_AT_ORDER_SQL = FEED_CTES_SQL + """
SELECT t.row_order, t.order_id, t.sku, t.date, t.qty, t.amount, p.list_price,
       CASE WHEN p.list_price IS NOT NULL AND p.list_price <> 0
            THEN round(100.0 * (1.0 - CAST(t.amount AS DOUBLE) / (t.qty * p.list_price)), 2) END
         AS discount_pct
FROM transactions t LEFT JOIN (
  SELECT sku, date, (SELECT l.list_price FROM sku_listings l
                     WHERE l.sku = d.sku AND l.listed_at < CAST(d.date + 1 AS TIMESTAMP)
                     ORDER BY l.listed_at DESC LIMIT 1) AS list_price
  FROM (SELECT DISTINCT sku, date FROM transactions) d) p
ON t.sku = p.sku AND t.date = p.date"""

_CONTENT_COLUMNS = ", ".join(RAW_TEXT_COLUMNS + ["exported_at"])

DUPLICATE_LINES_SQL = FEED_CTES_SQL + f"""
SELECT min(row_order) AS first_row_order, order_id, sku, count(*) AS n_rows,
       count(DISTINCT row_order) AS n_row_orders
FROM raw_feed
GROUP BY {_CONTENT_COLUMNS}
HAVING count(*) >= 2 ORDER BY first_row_order"""

PROMOTION_REVENUE_SQL = FEED_CTES_SQL + f"""
SELECT code AS promotion_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       {sql_money("sum(total_amount)")} AS revenue
FROM (SELECT order_id, total_amount,
             unnest(list_distinct(list_filter(list_transform(string_split(promotion_ids, ','),
                    lambda p: trim(p, {_SQL_WS})), lambda p: p <> ''))) AS code
      FROM transactions WHERE promotion_ids IS NOT NULL)
GROUP BY code ORDER BY revenue DESC, promotion_id"""

UPDATE_ARRIVAL_LAG_SQL = """
SELECT carrier, count(*) AS events,
       count(*) FILTER (WHERE lag > 24) AS late_events, avg(lag) AS avg_lag_hours,
       max(lag) AS max_lag_hours
FROM (SELECT carrier, (epoch_us(received_at) - epoch_us(event_at)) / 3.6e9 AS lag
      FROM (SELECT DISTINCT ON (update_id) * FROM status_updates))
GROUP BY carrier ORDER BY carrier NULLS LAST"""

_PROFILE_COLUMNS = ["row_order"] + RAW_TEXT_COLUMNS + ["exported_at"]

FEED_PROFILE_SQL = FEED_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct FROM raw_feed" for c in _PROFILE_COLUMNS)

RETURN_RATE_BY_CATEGORY_SQL = FEED_CTES_SQL + f"""
SELECT category, count(*) AS lines, count(*) FILTER (WHERE r) AS returned_lines,
       {sql_money("sum(CASE WHEN r THEN total_amount ELSE 0 END)")} AS returned_revenue,
       {sql_ratio_rounded("count(*) FILTER (WHERE r) * 100", "count(*)")} AS return_rate_pct
FROM (SELECT *, coalesce(contains(lower(status), 'returned') OR contains(lower(status), 'rejected'),
                         false) AS r FROM transactions)
GROUP BY category ORDER BY return_rate_pct DESC, category"""

SIZE_MIX_SQL = FEED_CTES_SQL.replace(
    "    promotion_ids, exported_at\n  FROM kept_feed",
    "    promotion_ids, exported_at, size\n  FROM kept_feed") + f"""
SELECT category, size, sum(qty) AS units_sold, count(DISTINCT order_id) AS orders,
       {sql_money("sum(total_amount)")} AS revenue
FROM transactions GROUP BY category, size ORDER BY category, size NULLS LAST"""

PRICE_CHANGE_EFFECT_SQL = FEED_CTES_SQL + f"""
, changes AS (
  SELECT sku, listed_at, list_price AS new_price, lag(list_price) OVER (PARTITION BY sku ORDER BY listed_at) AS old_price
  FROM (SELECT DISTINCT sku, listed_at, list_price FROM sku_listings))
SELECT c.sku, listed_at, old_price, new_price,
       CAST(coalesce(sum(qty) FILTER (date < listed_at::DATE), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(qty) FILTER (date > listed_at::DATE), 0) AS BIGINT) AS units_after,
       coalesce({sql_money("sum(total_amount) FILTER (date < listed_at::DATE)")}, 0) AS revenue_before,
       coalesce({sql_money("sum(total_amount) FILTER (date > listed_at::DATE)")}, 0) AS revenue_after
FROM changes c LEFT JOIN transactions t ON t.sku = c.sku AND abs(datediff('day', listed_at::DATE, date)) BETWEEN 1 AND 30
WHERE old_price <> new_price GROUP BY ALL"""
