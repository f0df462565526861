"""Daily returns from NAV history.

Two alignments are offered:

* ``own_returns`` — each scheme against its own previous observation; no
  calendar or cross-scheme alignment.
* ``panel_returns`` — all chosen schemes on one date panel (the union of
  their observed dates), forward-filled, starting where every scheme has a
  return. This is how the risk report lines funds up against each other.

NAV series have at most one row per scheme and date, so windows partitioned
by scheme hold a calendar-bounded number of rows however large the table.
NAV rows are shuffled once, by scheme, before repeated rows are merged; the
merge, the return window and any later per-scheme aggregate or window reuse
that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.relational import calendar_grid

# Trading days a year, to annualise daily figures.
TRADING_DAYS = 252


def usable_nav(nav: DataFrame) -> DataFrame:
    """NAV rows with a usable value: NULL and NaN dropped (repeated rows kept)."""
    return nav.where(F.col("nav").isNotNull() & ~F.isnan("nav"))


def valid_nav(nav: DataFrame) -> DataFrame:
    """One row per (amfi_code, date) with a usable NAV, partitioned by scheme.

    Rows are shuffled by scheme and then merged, so per-scheme windows and
    aggregates downstream need no further shuffle.
    """
    return usable_nav(nav).repartition("amfi_code").groupBy("amfi_code", "date").agg(F.max("nav").alias("nav"))


def _returns_of(observed: DataFrame) -> DataFrame:
    w = Window.partitionBy("amfi_code").orderBy("date")
    return (
        observed.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_nav", F.lag("nav").over(w))
        .where(F.col("prev_date").isNotNull())
        .select(
            "amfi_code",
            "date",
            "prev_date",
            (F.try_divide(F.col("nav"), F.col("prev_nav")) - F.lit(1.0)).alias("daily_return"),
        )
    )


def own_returns(nav: DataFrame) -> DataFrame:
    """Return of each NAV observation against the scheme's previous one.

    Columns: amfi_code, date, prev_date, daily_return. Gaps of any length
    simply span more days; the first observation of a scheme gives no row.
    """
    return _returns_of(valid_nav(nav))


def panel_returns(nav: DataFrame, schemes: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Daily returns of ``schemes`` (a frame with ``amfi_code``) on their common date panel.

    Panel dates are the dates on which at least one chosen scheme has a NAV.
    A scheme's value on a panel date is its NAV, else its latest earlier NAV;
    its return compares that with its value on the previous panel date.
    Only dates after the latest first observation among the schemes are
    kept, so every scheme has a row on every kept date, and a scheme that
    stopped reporting returns 0. With ``chosen``, all ``schemes`` still make the
    panel, but only those chosen get rows.

    With a forward-filled value, a scheme's panel return equals its own
    return on dates it reports and 0 on the others. So the grid of (scheme,
    panel date) is stacked with the own returns and merged per (scheme, date):
    no window runs over the filled grid. NAV rows are shuffled once, by
    scheme; the first dates and the panel dates are small pre-aggregated
    shuffles; the grid inherits the scheme partitioning, so the merge and any
    per-scheme statistic that follows need no further shuffle.
    """
    usable = usable_nav(nav).join(schemes.select("amfi_code"), "amfi_code", "left_semi")
    firsts = usable.groupBy("amfi_code").agg(F.min("date").alias("first_date"))
    start = firsts.agg(F.max("first_date").alias("start_date"))
    dates = (
        usable.select("date")
        .distinct()
        .join(F.broadcast(start), how="cross")
        .where(F.col("date") > F.col("start_date"))
        .select("date")
    )
    # Grid rows carry each scheme's first date (every panel date is after it),
    # which keeps this aggregate identical to the one behind the start date so
    # Spark computes it once and reuses the exchange.
    if chosen is not None:
        firsts, usable = (df.join(chosen.select("amfi_code"), "amfi_code", "left_semi") for df in (firsts, usable))
    grid = calendar_grid(firsts, dates, "date").select(
        "amfi_code",
        "date",
        F.lit(None).cast("double").alias("daily_return"),
        (F.col("date") > F.col("first_date")).alias("_panel"),
    )
    own = _returns_of(valid_nav(usable)).select("amfi_code", "date", "daily_return", F.lit(False).alias("_panel"))
    # Own returns before the common start have no grid row and are dropped.
    return (
        grid.unionByName(own)
        .groupBy("amfi_code", "date")
        .agg(F.coalesce(F.max("daily_return"), F.lit(0.0)).alias("daily_return"), F.max("_panel").alias("_panel"))
        .where(F.col("_panel"))
        .drop("_panel")
    )


def nav_panel(nav: DataFrame, master: DataFrame) -> DataFrame:
    """Every master scheme on every date some master scheme has a NAV row, unfilled.

    Columns: amfi_code, scheme_name, date, nav (NULL where the scheme has no
    usable NAV that day).
    """
    schemes = master.select("amfi_code", "scheme_name")
    rows = nav.join(schemes.select("amfi_code"), "amfi_code", "left_semi")
    grid = calendar_grid(schemes, rows.select("date"), "date")
    return grid.join(valid_nav(rows), ["amfi_code", "date"], "left").select(
        "amfi_code", "scheme_name", "date", "nav"
    )


def enrich_nav(nav: DataFrame, master: DataFrame) -> DataFrame:
    """NAV rows with scheme name, house, category and plan (NULL for codes without a master row)."""
    names = master.select("amfi_code", "scheme_name", "fund_house", "category", "plan")
    return nav.join(names, "amfi_code", "left")


def nav_for_schemes(nav: DataFrame, selected: DataFrame, master: DataFrame) -> DataFrame:
    """NAV rows of the selected schemes only (a frame with ``amfi_code``), named from the master."""
    kept = nav.join(selected.select("amfi_code"), "amfi_code", "left_semi")
    return kept.join(master.select("amfi_code", "scheme_name"), "amfi_code")
