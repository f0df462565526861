"""Tail risk, risk-adjusted return, correlation and concentration.

All statistics are per-scheme aggregates over returns that are already
partitioned by scheme, so each report costs one shuffle by ``amfi_code``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.relational import latest_by, top_k, with_share
from fundscope.operators.returns import TRADING_DAYS, own_returns, panel_returns, usable_nav, valid_nav


def var_cvar(returns: DataFrame, alpha: float = 0.05, key: str = "amfi_code") -> DataFrame:
    """Historical value at risk and expected shortfall per ``key``.

    var_95_pct is the ``alpha`` percentile of ``daily_return``, linearly
    interpolated (exact); cvar_95_pct the mean of returns at or below that
    unrounded VaR; plus mean, sample standard deviation and count. All are
    signed fractions, losses negative.

    The percentile is a window aggregate over the scheme's returns, so the
    shortfall is computed in the same pass without joining the VaR back.
    """
    w = Window.partitionBy(key)
    r = F.col("daily_return")
    with_var = returns.withColumn("_var", F.percentile(r, alpha).over(w))
    return with_var.groupBy(key).agg(
        F.count(r).alias("n_returns"),
        F.first("_var").alias("var_95_pct"),
        F.avg(F.when(r <= F.col("_var"), r)).alias("cvar_95_pct"),
        F.avg(r).alias("mean_daily_return"),
        F.stddev_samp(r).alias("std_daily_return"),
    )


def var_cvar_report(
    nav: DataFrame, master: DataFrame, alpha: float = 0.05, returns: DataFrame | None = None
) -> DataFrame:
    """VaR/CVaR report on the common return panel, one row per master scheme.

    Metrics are NULL for schemes without returns. ``returns`` may pass panel
    returns that were already computed (and written) for the same inputs.
    """
    if returns is None:
        returns = panel_returns(nav, master)
    metrics = var_cvar(returns, alpha)
    return master.select("amfi_code", "scheme_name", "fund_house", "category").join(
        metrics.drop("n_returns"), "amfi_code", "left"
    )


def var_cvar_own(nav: DataFrame, master: DataFrame, alpha: float = 0.05) -> DataFrame:
    """VaR/CVaR from each scheme's own NAV history, one row per master scheme."""
    returns = own_returns(nav.join(master.select("amfi_code"), "amfi_code", "left_semi"))
    metrics = var_cvar(returns, alpha)
    return (
        master.select("amfi_code")
        .join(metrics, "amfi_code", "left")
        .select(
            "amfi_code",
            F.coalesce(F.col("n_returns"), F.lit(0)).alias("n_returns"),
            "var_95_pct",
            "cvar_95_pct",
            "mean_daily_return",
            "std_daily_return",
        )
    )


def var_approx(nav: DataFrame, alpha: float = 0.05, accuracy: int = 10000) -> DataFrame:
    """Approximate VaR and exact shortfall below it, for very many schemes.

    ``percentile_approx`` keeps a bounded sketch per scheme (rank error at most
    n / accuracy), so its memory does not grow with the history length. It
    runs as a window over the scheme's returns, which are already partitioned
    by scheme, so the exact shortfall below it is computed in the same pass.
    """
    r = F.col("daily_return")
    returns = own_returns(nav).withColumn(
        "_var", F.percentile_approx(r, alpha, accuracy).over(Window.partitionBy("amfi_code"))
    )
    return returns.groupBy("amfi_code").agg(
        F.count(r).alias("n_returns"),
        F.first("_var").alias("var_95"),
        F.avg(F.when(r <= F.col("_var"), r)).alias("cvar_95"),
    )


def first_schemes(master: DataFrame, n: int) -> DataFrame:
    """The first ``n`` master rows in file order (smallest ``row_id``)."""
    return top_k(master, n, [F.col("row_id").asc()], "_pos").drop("_pos")


def rolling_sharpe(
    nav: DataFrame,
    master: DataFrame,
    n_funds: int = 5,
    window: int = 90,
    periods: int = TRADING_DAYS,
    returns: DataFrame | None = None,
) -> DataFrame:
    """Rolling annualised Sharpe ratio of the first ``n_funds`` master schemes.

    Returns come from the panel aligned over all master schemes (or
    ``returns``, when already computed); the window is the fund's ``window``
    latest returns. A date is kept only when every chosen fund with returns has
    a full window with non-zero deviation.
    """
    funds = first_schemes(master, n_funds).select("amfi_code", "scheme_name")
    if returns is None:
        returns = panel_returns(nav, master, funds)
    returns = returns.join(funds, "amfi_code")
    w = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(-(window - 1), 0)
    r = F.col("daily_return")
    stats = returns.select(
        "amfi_code",
        "scheme_name",
        "date",
        F.count(r).over(w).alias("_n"),
        F.avg(r).over(w).alias("_mean"),
        F.stddev_samp(r).over(w).alias("_sd"),
    )
    sharpe = F.try_divide(F.col("_mean"), F.nullif(F.col("_sd"), F.lit(0.0))) * F.lit(math.sqrt(periods))
    scored = stats.withColumn("rolling_sharpe", F.when(F.col("_n") == window, sharpe))
    complete = Window.partitionBy("date")
    return (
        scored.withColumn("_all", F.min(F.col("rolling_sharpe").isNotNull()).over(complete))
        .where(F.col("_all"))
        .select("amfi_code", "scheme_name", "date", "rolling_sharpe")
    )


def return_correlation(nav: DataFrame, master: DataFrame, n_funds: int = 10) -> DataFrame:
    """Pearson correlation of daily returns for the first ``n_funds`` master schemes.

    The schemes are chosen first and aligned on a panel of their own. One
    triangle of pairs is computed (a self-join of at most n(n+1)/2 pairs per
    date, ``n_funds`` being a caller's choice) and mirrored. Correlation is
    NULL for a constant series or fewer than two returns.
    """
    funds = first_schemes(master, n_funds).select("amfi_code")
    returns = panel_returns(nav, funds)
    a = returns.select(F.col("amfi_code").alias("scheme_a"), "date", F.col("daily_return").alias("ra"))
    b = returns.select(F.col("amfi_code").alias("scheme_b"), "date", F.col("daily_return").alias("rb"))
    pairs = a.join(b, "date").where(F.col("scheme_a") <= F.col("scheme_b"))
    triangle = pairs.groupBy("scheme_a", "scheme_b").agg(
        F.try_divide(
            F.covar_samp("ra", "rb"),
            F.nullif(F.stddev_samp("ra") * F.stddev_samp("rb"), F.lit(0.0)),
        ).alias("correlation")
    )
    mirror = triangle.where(F.col("scheme_a") != F.col("scheme_b")).select(
        F.col("scheme_b").alias("scheme_a"), F.col("scheme_a").alias("scheme_b"), "correlation"
    )
    # Pairs come from the schemes themselves, as they may have no panel date in common.
    codes = usable_nav(nav).join(funds, "amfi_code", "left_semi").agg(F.collect_set("amfi_code").alias("codes"))
    every = codes.select("codes", F.explode("codes").alias("scheme_a")).select("scheme_a", F.explode("codes").alias("scheme_b"))
    return every.join(triangle.unionByName(mirror), ["scheme_a", "scheme_b"], "left")


def last_line_hhi(holdings: DataFrame, master: DataFrame) -> DataFrame:
    """Concentration score from each fund's single last holding line.

    The line is the one with the latest portfolio_date, then the greatest
    row_id; the score is that line's (weight_pct / 100) squared. Sectors are
    not summed, matching the established HHI report; see :func:`sector_hhi`
    for the true index.
    """
    last = latest_by(holdings, ["amfi_code"], ["portfolio_date", "row_id"], ["weight_pct"])
    hhi = last.select("amfi_code", F.pow(F.col("weight_pct") / 100.0, 2).alias("hhi"))
    return hhi.join(
        master.select("amfi_code", "scheme_name", "fund_house", "category"), "amfi_code", "left"
    ).select("amfi_code", "scheme_name", "fund_house", "category", "hhi")


def latest_holdings(holdings: DataFrame) -> DataFrame:
    """Every line of each fund's most recent portfolio disclosure, repeats included."""
    latest = holdings.groupBy("amfi_code").agg(F.max("portfolio_date").alias("portfolio_date"))
    return holdings.join(latest, ["amfi_code", "portfolio_date"], "left_semi").select(holdings.columns)


def sector_hhi(holdings: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of each fund's latest portfolio over sectors.

    Lines group by sector text as stored (a NULL sector is one group); a
    sector's share is its summed weight_pct / 100, and partial portfolios are
    not rescaled.
    """
    by_sector = (
        latest_holdings(holdings)
        .groupBy("amfi_code", "portfolio_date", "sector")
        .agg(F.sum("weight_pct").alias("_w"))
    )
    return by_sector.groupBy("amfi_code", "portfolio_date").agg(
        F.count("*").alias("n_sectors"),
        F.sum(F.pow(F.col("_w") / 100.0, 2)).alias("hhi"),
    )


def sector_allocation(holdings: DataFrame) -> DataFrame:
    """Unweighted total weight per sector over all funds and dates, with its share."""
    totals = (
        holdings.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.sum("weight_pct").alias("total_weight"))
    )
    return with_share(totals, "total_weight")


def ranked(report: DataFrame, n: int, by: str, descending: bool = True, tie: str = "amfi_code") -> DataFrame:
    """Top ``n`` rows of a per-scheme report by ``by`` (NULLs last), ties by ``tie``."""
    order: Sequence[Column] = [
        F.desc_nulls_last(by) if descending else F.asc_nulls_last(by),
        F.asc(tie),
    ]
    return top_k(report, n, order)


def house_risk_summary(report: DataFrame) -> DataFrame:
    """Per fund house: schemes, schemes with returns, mean VaR and worst CVaR."""
    return report.groupBy("fund_house").agg(
        F.count("*").alias("schemes"),
        F.count("var_95_pct").alias("schemes_with_returns"),
        F.avg("var_95_pct").alias("avg_var_95"),
        F.min("cvar_95_pct").alias("worst_cvar_95"),
    )


def nav_risk_metrics(nav: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Trailing one-year return, annualised volatility and maximum drawdown per scheme.

    return_1yr compares the latest NAV with the latest NAV on or before 365
    days earlier; vol_ann scales the sample deviation of own returns by
    sqrt(periods); max_drawdown is the deepest fall below a running peak.
    """
    by_scheme = Window.partitionBy("amfi_code")
    in_order = by_scheme.orderBy("date")
    observed = valid_nav(nav).select(
        "amfi_code",
        "date",
        "nav",
        F.max("date").over(by_scheme).alias("_asof"),
        F.max("nav").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_peak"),
        (F.try_divide(F.col("nav"), F.lag("nav").over(in_order)) - F.lit(1.0)).alias("_ret"),
    )
    base_cut = F.date_sub(F.col("_asof"), 365)
    return observed.groupBy("amfi_code").agg(
        F.max("_asof").alias("as_of_date"),
        (
            F.try_divide(
                F.max_by("nav", "date"),
                F.max_by("nav", F.when(F.col("date") <= base_cut, F.col("date"))),
            )
            - F.lit(1.0)
        ).alias("return_1yr"),
        (F.stddev_samp("_ret") * F.lit(math.sqrt(periods))).alias("vol_ann"),
        F.min(F.col("nav") / F.col("_peak") - F.lit(1.0)).alias("max_drawdown"),
    )


def drawdown_episodes(nav: DataFrame) -> DataFrame:
    """Every peak-to-trough-to-recovery episode of each scheme's NAV.

    A row is a high when its NAV is at or above every earlier NAV of the
    scheme. An episode is the run of rows below the latest high: it starts at
    that high (peak_date, peak_nav), bottoms at its lowest NAV (the earliest
    such date on a tie), and recovers on the next high (NULL while still
    below). depth = trough_nav / peak_nav - 1. NAV series are one row per
    scheme and day, so each window partition is bounded by the calendar.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    marked = valid_nav(nav).withColumn(
        "_high", F.coalesce(F.col("nav") >= F.max("nav").over(before), F.lit(True))
    ).withColumn(
        "_peak_date", F.last(F.when(F.col("_high"), F.col("date")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    highs = marked.where("_high").select(
        "amfi_code",
        F.col("date").alias("peak_date"),
        F.col("nav").alias("peak_nav"),
        F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date")).alias("recovery_date"),
    )
    troughs = (
        marked.where(~F.col("_high"))
        .groupBy("amfi_code", F.col("_peak_date").alias("peak_date"))
        .agg(F.min_by(F.struct("nav", "date"), F.struct("nav", "date")).alias("_t"))
        .select("amfi_code", "peak_date", F.col("_t.date").alias("trough_date"), F.col("_t.nav").alias("trough_nav"))
    )
    return troughs.join(highs, ["amfi_code", "peak_date"]).select(
        "amfi_code",
        "peak_date",
        "peak_nav",
        "trough_date",
        "trough_nav",
        (F.col("trough_nav") / F.col("peak_nav") - F.lit(1.0)).alias("depth"),
        "recovery_date",
        F.datediff("trough_date", "peak_date").alias("days_to_trough"),
        F.datediff("recovery_date", "peak_date").alias("days_to_recover"),
    )


def rolling_returns(clean_nav: DataFrame, horizons: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """Per scheme and horizon in years: how every holding period of that length turned out, annualised.

    ``clean_nav`` has one row for each calendar day of a scheme's history, so
    the price a horizon earlier is a fixed number of rows back.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    earlier = F.array(*[F.struct(F.lit(y).alias("years"), F.lag("nav", 365 * y).over(w).alias("start")) for y in horizons])
    held = clean_nav.select("amfi_code", "nav", earlier.alias("_earlier")).select("amfi_code", "nav", F.inline("_earlier"))
    annual = F.pow(F.col("nav") / F.col("start"), 1.0 / F.col("years")) - 1
    return (
        held.where("nav > 0 and start > 0")
        .withColumn("_return", annual)
        .groupBy("amfi_code", "years")
        .agg(
            F.count("*").alias("periods"),
            F.min("_return").alias("worst_return"),
            F.percentile("_return", 0.5).alias("median_return"),
            F.avg("_return").alias("mean_return"),
            F.max("_return").alias("best_return"),
            F.avg((F.col("nav") < F.col("start")).cast("double")).alias("loss_share"),
        )
    )
