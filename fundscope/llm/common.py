"""Shared helpers: reading tables, staging intermediate tables, and splitting a table into key ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.sources.storage import checkpoint_dir, new_run_id

#: Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/fundscope/llm/{new_run_id()}/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return it read back.

    Later steps then start from stored rows: they are neither recomputed nor
    lost with an executor. The folder stays, as the returned table reads it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_cuts(df: DataFrame, key: str, rows_per_range: int, max_ranges: int = 16384) -> list[int]:
    """Ascending cut points that split an integer ``key`` into ranges of about ``rows_per_range`` rows.

    One pass over the key column with a mergeable sketch; at most
    ``max_ranges`` numbers come back.
    """
    n = df.count()
    ranges = max(1, min(max_ranges, -(-n // rows_per_range)))
    if ranges == 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(F.col(key), probs, max(10_000, 4 * ranges)).alias("c")).first()["c"]
    return sorted(set(cuts or []))


def range_of(key: Column, cuts: list[int], step: int = 64) -> Column:
    """The number of ``cuts`` at or below ``key`` (0 for NULL): a pure function of the row.

    Looks through every ``step``-th cut first and then through one stretch of ``step``.
    """
    if not cuts:
        return F.lit(0)

    def literals(values: list[int]) -> Column:
        return F.lit(values).cast("array<bigint>")

    key = key.cast("bigint")
    coarse = cuts[step - 1 :: step]
    skip = F.size(F.filter(literals(coarse), lambda c: c <= key)) * step if coarse else F.lit(0)
    return skip + F.size(F.filter(F.slice(literals(cuts), skip + 1, F.lit(step)), lambda c: c <= key))
