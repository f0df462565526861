"""Benchmark indices beside scheme NAVs and industry flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import month_start, nan_to_null
from fundscope.operators.funds import find_scheme
from fundscope.operators.returns import TRADING_DAYS, enrich_nav, valid_nav


def index_closes(bench: DataFrame) -> DataFrame:
    """One row per (index_name, date) with a non-null close; repeated rows merged."""
    return (
        bench.where(F.col("close_value").isNotNull())
        .groupBy("index_name", "date")
        .agg(F.max("close_value").alias("close_value"))
    )


def monthly_index_close(bench: DataFrame, index_name: str = "NIFTY50") -> DataFrame:
    """Per month with rows of the index: the close of the latest date that has one."""
    rows = bench.where(F.col("index_name") == index_name)
    return rows.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.max_by("close_value", F.when(F.col("close_value").isNotNull(), F.col("date"))).alias("close_value")
    )


def sip_vs_index(sip: DataFrame, bench: DataFrame, index_name: str = "NIFTY50") -> DataFrame:
    """Each month's SIP inflow beside the index's month-end close (NULL when it has no row)."""
    closes = monthly_index_close(bench, index_name)
    return (
        sip.withColumn("month", month_start("month"))
        .join(closes, "month", "left")
        .select("month", "sip_inflow_crore", "close_value")
    )


def select_benchmark(bench: DataFrame, preferred: str = "NIFTY50", fallback: str = "nifty") -> DataFrame:
    """Rows of the preferred index if it has any, else rows of every index containing ``fallback`` in any case.

    A one-row flag decides between the two filters inside the plan.
    """
    flag = bench.agg(F.coalesce(F.bool_or(F.col("index_name") == preferred), F.lit(False)).alias("_has"))
    name = F.col("index_name")
    keep = F.when(F.col("_has"), name == preferred).otherwise(F.lower(name).contains(fallback.lower()))
    return bench.join(F.broadcast(flag), how="cross").where(keep).select(*bench.columns)


def rebase_benchmark(nav: DataFrame, bench: DataFrame, amfi_code: int = 100001) -> DataFrame:
    """A scheme's NAV series beside each selected index rescaled to start at the scheme's first NAV.

    Each series is rebased on its own first observation; the dates need not match.
    """
    scheme = valid_nav(nav.where(F.col("amfi_code") == amfi_code)).select("date", F.col("nav").alias("value"))
    first_nav = scheme.agg(F.min_by("value", "date").alias("_first_nav"))
    closes = index_closes(select_benchmark(bench))
    first_close = closes.groupBy("index_name").agg(F.min_by("close_value", "date").alias("_first_close"))
    rebased = (
        closes.join(first_close, "index_name")
        .join(F.broadcast(first_nav.where(F.col("_first_nav").isNotNull())), how="cross")
        .select(
            F.col("index_name").alias("series"),
            "date",
            (F.col("close_value") * F.col("_first_nav") / F.col("_first_close")).alias("value"),
        )
    )
    return scheme.select(F.lit("scheme").alias("series"), "date", "value").unionByName(rebased)


def benchmark_overlay(
    nav: DataFrame, master: DataFrame, bench: DataFrame, pattern: str = "Flexi Cap", index_name: str = "NIFTY50"
) -> DataFrame:
    """NAV of the first scheme matching ``pattern`` and the unscaled index close as (series, date, value)."""
    chosen = find_scheme(master, pattern).select("amfi_code")
    scheme = valid_nav(nav.join(chosen, "amfi_code", "left_semi")).select(
        F.lit("scheme").alias("series"), "date", F.col("nav").alias("value")
    )
    index = index_closes(bench.where(F.col("index_name") == index_name)).select(
        F.lit(index_name).alias("series"), "date", F.col("close_value").alias("value")
    )
    return scheme.unionByName(index)


def nav_trend(nav: DataFrame, master: DataFrame, first: int = 2022, last: int = 2025) -> DataFrame:
    """NAV rows dated within the inclusive year range, named from the master; repeats kept."""
    rows = nav.where(F.col("date").between(F.lit(f"{first}-01-01").cast("date"), F.lit(f"{last}-12-31").cast("date")))
    return enrich_nav(rows, master).select(
        "amfi_code", "date", nan_to_null("nav").alias("nav"), "scheme_name", "fund_house", "category", "plan"
    )


def benchmark_tracking(nav: DataFrame, master: DataFrame, total_returns: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Per master scheme: annualised tracking error and excess return against its own benchmark's total return series.

    Benchmarks and index names match without regard to case and spaces.
    Returns run between consecutive days on which scheme and index both have a
    finite value above zero. Schemes without an index or NAV stay, with no returns.
    """
    infinite = F.lit(float("inf"))

    def plain(name: str):
        return F.upper(F.replace(F.col(name), F.lit(" "), F.lit("")))

    names = total_returns.groupBy(plain("index_name").alias("_plain")).agg(F.min("index_name").alias("index_name"))
    schemes = master.select("amfi_code", "benchmark", plain("benchmark").alias("_plain")).join(names, "_plain", "left")
    index = (
        total_returns.where((F.col("tri_value") > 0) & (F.col("tri_value") < infinite))  # NaN is above infinity
        .groupBy("index_name", "date")
        .agg(F.max("tri_value").alias("tri_value"))
    )
    values = valid_nav(nav.where((F.col("nav") > 0) & (F.col("nav") < infinite)))
    common = values.join(schemes.select("amfi_code", "index_name"), "amfi_code").join(index, ["index_name", "date"])
    w = Window.partitionBy("amfi_code").orderBy("date")
    active = F.col("nav") / F.lag("nav").over(w) - F.col("tri_value") / F.lag("tri_value").over(w)
    stats = (
        common.select("amfi_code", active.alias("active"))
        .groupBy("amfi_code")
        .agg(
            F.count("active").alias("n_returns"),
            (F.stddev_samp("active") * F.sqrt(F.lit(periods))).alias("tracking_error"),
            (F.avg("active") * periods).alias("excess_return"),
        )
    )
    return schemes.join(stats, "amfi_code", "left").select(
        "amfi_code", "benchmark", "index_name", F.coalesce("n_returns", F.lit(0)).alias("n_returns"), "tracking_error", "excess_return"
    )
