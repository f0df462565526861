"""Generic relational building blocks: slicers, top-k with ranks, shares of a total,
latest row per key and calendar grids."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Input rows for each task of a shuffle by :func:`spread`.
ROWS_A_TASK = 200_000


def spread(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into partitions whose number grows with the rows of ``source``.

    The memory of a task then stays the same however many rows there are. Use it
    before a sum that has little to add up within one input split. Counting the
    rows of Parquet files reads only their footers.
    """
    return df.repartition(source.count() // ROWS_A_TASK + 1, *keys)


def slice_by(df: DataFrame, choices: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Keep rows whose column equals one of the chosen values, for every non-empty choice.

    An empty or missing choice applies no filter (``isin([])`` would match
    nothing); NULL never matches. Values compare exactly, case and spaces
    included. The filters reach the Parquet scan as pushed ``In`` predicates.
    """
    for column, values in choices.items():
        values = list(values or [])
        if values:
            df = df.where(F.col(column).isin(values))
    return df


def top_k(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position (from 1) in ``rank_col``.

    ``order`` must be a total order. A ``row_number`` filter over a global
    ordering is planned as a per-partition top-k (WindowGroupLimit) followed by
    one small final sort, so only ``n`` rows per input partition move.
    """
    w = Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, by: str, tie: str, rank_col: str = "rank", buckets: int = 64, sample_size: int = 4096) -> DataFrame:
    """Number every row (from 1) by ``by`` descending, NULLs last, then ``tie`` ascending.

    No task ever sorts the whole input. A bounded sample of the sort keys (the
    rows whose ``tie`` hashes lowest) gives at most ``buckets - 1`` cut points,
    which become literals, so a row's bucket depends on the row alone and
    re-evaluating the input cannot move it. Rows are numbered within their
    bucket and shifted by the rows of all earlier buckets. ``tie`` must be
    unique and non-null for a reproducible order.
    """
    order = [F.desc_nulls_last(by), F.asc(tie)]
    sample = df.select(by, tie).orderBy(F.xxhash64(tie), tie).limit(sample_size).orderBy(*order).collect()
    step = max(1, -(-len(sample) // buckets))
    cuts = sample[step::step]

    def not_before(cut) -> Column:
        value, key = F.col(by), F.col(tie) >= F.lit(cut[1])
        if cut[0] is None:
            return value.isNull() & key
        return value.isNull() | (value < F.lit(cut[0])) | ((value == F.lit(cut[0])) & key)

    def bucket(low: int, high: int) -> Column:
        # Binary search over the cut points: the number of cuts at or before the row.
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(not_before(cuts[mid]), bucket(mid + 1, high)).otherwise(bucket(low, mid))

    placed = df.withColumn("_bucket", bucket(0, len(cuts)))
    sizes = df.select(bucket(0, len(cuts)).alias("_bucket")).groupBy("_bucket").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        placed.withColumn("_position", position)
        .join(F.broadcast(offsets), "_bucket")  # one row per bucket
        .withColumn(rank_col, (F.col("_offset") + F.col("_position")).cast("int"))
        .drop("_bucket", "_position", "_offset")
    )


def with_share(df: DataFrame, value_col: str, share_col: str = "share") -> DataFrame:
    """Add ``value / total of value over all rows``; NULL when the total is 0 or NULL.

    The total is a one-row aggregate joined to every row, so the rows are never
    gathered into one partition.
    """
    total = df.agg(F.sum(value_col).alias("_share_total"))
    return (
        df.join(F.broadcast(total), how="cross")
        .withColumn(share_col, F.try_divide(F.col(value_col), F.nullif(F.col("_share_total"), F.lit(0))))
        .drop("_share_total")
    )


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Iterable[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row greatest in ``order``.

    A ``max_by`` aggregate combines partially before the shuffle, so a hot key
    costs no more than a cold one.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    packed = F.struct(*[F.col(c) for c in values])
    return (
        df.groupBy(*key)
        .agg(F.max_by(packed, order_key).alias("_latest"))
        .select(*key, "_latest.*")
    )


def calendar_grid(keys: DataFrame, values: DataFrame, value_col: str) -> DataFrame:
    """Every row of ``keys`` paired with every distinct ``value_col`` of ``values``.

    ``values`` must be calendar-bounded (months, years, trading dates): they are
    gathered into one array, whose size is fixed by the calendar span and not by
    the data volume, and exploded next to each key.
    """
    calendar = values.agg(F.sort_array(F.collect_set(value_col)).alias("_calendar"))
    return keys.join(F.broadcast(calendar), how="cross").select(
        *keys.columns, F.explode("_calendar").alias(value_col)
    )


def attach_fund_metadata(
    df: DataFrame, master: DataFrame, key: str = "amfi_code", columns: Sequence[str] = ("scheme_name", "fund_house", "category")
) -> DataFrame:
    """Left-join scheme attributes from the master onto ``df``, whose code column is ``key``.

    The master is reduced to one row per code first, so a repeated master row
    cannot multiply ``df``'s rows. The join strategy is left to the planner,
    which broadcasts the master only when its measured size allows.
    """
    dim = master.groupBy("amfi_code").agg(*[F.first(c).alias(c) for c in columns])
    if key != "amfi_code":
        dim = dim.withColumnRenamed("amfi_code", key)
    return df.join(dim, key, "left")
