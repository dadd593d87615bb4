"""Exact global ranks, quintile scores and percentiles without a one-task window.

``row_number().over(Window.orderBy(...))`` moves every row into a single task.
Here the rows are range-partitioned on the full ordering (so even a heavily
repeated metric value is split by the tie-breaker), sorted inside each
partition and written once to the shared folder; per-partition row counts become offsets, and a
row's rank is its partition's offset plus its position in the partition.
Only the offsets table -- one row per partition, a bound the job sets itself
-- is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialized

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order_by: list[str], rank_col: str = "rank",
                total_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ascending ``order_by`` order (ties follow the
    later columns; make the last one a unique key for a total order).

    ``total_col``, when given, receives n on every row.  Null ordering values
    sort first, as in an ascending SQL sort.
    """
    staged = (df.repartitionByRange(_partitions(df, num_partitions), *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pos", F.monotonically_increasing_id()))
    # Materialise: the range boundaries are sampled, and positions must be
    # read from exactly the partitions that were counted.
    staged = materialized(staged, "rank")
    staged = staged.withColumns({
        "_pid": F.shiftright("_pos", _POS_BITS),
        "_idx": F.col("_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    ranked = staged.join(F.broadcast(offsets), "_pid")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast("bigint"))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total").cast("bigint"))
    return ranked.drop("_pid", "_idx", "_pos", "_offset", "_total")


def rank_within_groups(df: DataFrame, group_cols: list[str], order_by: list[str],
                       rank_col: str = "rank", size_col: str = "group_size",
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n within each group of ``group_cols`` in ascending
    ``order_by`` order, and ``size_col`` = n of the row's group.

    One global rank over (groups, ordering) does the work; a row's rank in
    its group is its global rank minus the rows of all earlier groups.  A
    group as large as the whole input is still split across partitions.  Meant
    for few groups: their sizes are broadcast, one small row for each.
    """
    if not group_cols:
        return global_rank(df, order_by, rank_col, size_col, num_partitions)
    ranked = global_rank(df, group_cols + order_by, "_grank", None, num_partitions)
    sizes = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(size_col),
                                            F.min("_grank").alias("_first"))
    return (ranked.join(F.broadcast(sizes), group_cols)
            .withColumn(rank_col, (F.col("_grank") - F.col("_first") + 1).cast("bigint"))
            .drop("_grank", "_first"))


def quintile_score(rank: Column | str, n: Column | str, bins: int = 5) -> Column:
    """Bin ranks 1..n into ``bins`` equal-frequency bins at interpolated edges.

    The edges sit at ``1 + k(n-1)/bins`` and each bin includes its right edge,
    which differs from ``ntile`` whenever n is not a multiple of ``bins`` (or
    one more).  A single row gets the middle score.
    """
    rank = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    middle = (bins + 1) // 2
    binned = F.greatest(
        F.lit(1), F.call_function("div", F.lit(bins) * (rank - 1) + n - 2, n - 1).cast("int"))
    return F.when(n == 1, F.lit(middle)).otherwise(binned).cast("int")


def interpolated_percentile(ranked: DataFrame, value_col: str, rank_col: str, total_col: str,
                            numerator: int = 4, denominator: int = 5,
                            group_cols: list[str] | None = None) -> DataFrame:
    """Exact linearly interpolated percentile p = numerator/denominator of
    ``value_col`` from rows that already carry their ascending rank and n
    (within ``group_cols`` when given).

    With h = p(n-1): v[floor h] + frac(h) * (v[ceil h] - v[floor h]), where
    frac(h) = (numerator(n-1) mod denominator) / denominator, so a decimal
    value column gives an exact decimal cutoff.  Returns one row per group
    with the group columns, ``cutoff`` and ``n`` (no row for an empty input).
    """
    group_cols = group_cols or []
    n = F.col(total_col)
    scaled = F.lit(numerator) * (n - 1)
    lo = F.call_function("div", scaled, F.lit(denominator)) + 1
    hi = lo + F.when(scaled % denominator == 0, F.lit(0)).otherwise(F.lit(1))
    frac_num = scaled % denominator
    picked = ranked.filter((F.col(rank_col) == lo) | (F.col(rank_col) == hi))
    agg = picked.groupBy(*group_cols).agg(
        F.max(F.when(F.col(rank_col) == lo, F.col(value_col))).alias("_v_lo"),
        F.max(F.when(F.col(rank_col) == hi, F.col(value_col))).alias("_v_hi"),
        F.max(frac_num).alias("_frac"),
        F.max(n).alias("n"),
    )
    cutoff = F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * F.col("_frac") / F.lit(denominator)
    return agg.filter(F.col("n").isNotNull()).select(*group_cols, cutoff.alias("cutoff"), "n")
