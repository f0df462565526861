"""Investor analytics over the transaction log.

Transactions arrive with text dates and amounts. ``usable_transactions`` keeps
rows whose date is a real ``yyyy-MM-dd`` day and parses the amount (NULL when
not a plain number); labels are matched exactly as stored. Every aggregate
here is a group-by with partial aggregation before the shuffle, so a scheme or
investor that holds a large share of all rows does not stall one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import decimal_text, iso_date
from fundscope.operators.quantiles import exact_quantiles
from fundscope.operators.relational import slice_by, top_k, with_share
from fundscope.operators.returns import valid_nav

AGE_GROUPS = ["18-25", "26-35", "36-45", "46-55", "56+"]
FLOW_TYPES = ["SIP", "Lumpsum", "Redemption"]


def usable_transactions(txn: DataFrame) -> DataFrame:
    """Rows with a real date, plus ``tx_date`` (DATE) and ``amount`` (DOUBLE or NULL)."""
    return (
        txn.withColumn("tx_date", iso_date("transaction_date"))
        .where(F.col("tx_date").isNotNull())
        .withColumn("amount", decimal_text("amount_inr"))
    )


def sip_rows(usable: DataFrame) -> DataFrame:
    """Usable rows typed exactly ``SIP``, whatever the amount."""
    return usable.where(F.col("transaction_type") == "SIP")


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0.0))


def investor_scheme_rollup(usable: DataFrame) -> DataFrame:
    """Per (investor, scheme): the partial figures every per-investor report is built from.

    One scan of the transactions, partially aggregated before the shuffle, so
    a hot investor or scheme arrives as a handful of rows. Counts and sums
    combine exactly in a second aggregation per investor.
    """
    return _rollup(usable, "investor_id", "amfi_code")


def _rollup(usable: DataFrame, *keys: str) -> DataFrame:
    t = F.col("transaction_type")
    a = F.col("amount")
    is_sip = t == "SIP"
    return usable.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.min("tx_date").alias("_first"),
        F.count_if(is_sip).alias("_sips"),
        F.sum(F.when(is_sip, a)).alias("_sip_sum"),
        F.count(F.when(is_sip, a)).alias("_sip_amounts"),
        F.sum(F.when(t == "Lumpsum", a)).alias("_lump_sum"),
        F.sum(F.when(t == "Redemption", a)).alias("_redeem_sum"),
        F.min(F.when(is_sip, F.col("tx_date"))).alias("_first_sip"),
        F.max(F.when(is_sip, F.col("tx_date"))).alias("_last_sip"),
    )


def _favourite_code():
    # Most SIP rows wins, the smallest code on a tie; NULL codes never win.
    ranked = F.when(F.col("amfi_code").isNotNull() & (F.col("_sips") > 0), F.struct(F.col("_sips"), -F.col("amfi_code")))
    return F.max_by("amfi_code", ranked)


def cohort_year(usable: DataFrame) -> DataFrame:
    """Each investor's cohort: the year of their first usable transaction of any type."""
    return usable.groupBy("investor_id").agg(F.year(F.min("tx_date")).alias("cohort_year"))


def sip_profile(usable: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per SIP investor: instalments, mean and total SIP amount, and cohort year."""
    # Without a rollup at hand the figures need no scheme: one shuffle by investor.
    rollup = _rollup(usable, "investor_id") if rollup is None else rollup
    return (
        rollup.groupBy("investor_id")
        .agg(
            F.sum("_sips").alias("sip_count"),
            F.try_divide(F.sum("_sip_sum"), F.sum("_sip_amounts")).alias("avg_sip_amount"),
            _sum0("_sip_sum").alias("total_invested"),
            F.year(F.min("_first")).alias("first_transaction_year"),
        )
        .where(F.col("sip_count") > 0)
    )


def top_fund(usable: DataFrame, master: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Each SIP investor's most frequent SIP scheme; the smallest code wins a tie.

    Codes are counted per (investor, code) first, so the final choice per
    investor reads one row per scheme rather than one per transaction.
    """
    rollup = investor_scheme_rollup(usable) if rollup is None else rollup
    best = (
        rollup.groupBy("investor_id")
        .agg(F.sum("_sips").alias("_n"), _favourite_code().alias("top_fund_code"))
        .where(F.col("_n") > 0)
    )
    names = master.select(F.col("amfi_code").alias("top_fund_code"), F.col("scheme_name").alias("top_fund_name"))
    return best.join(names, "top_fund_code", "left").select("investor_id", "top_fund_code", "top_fund_name")


def cohort_summary(usable: DataFrame, master: DataFrame) -> DataFrame:
    """Per cohort year: investors, mean of average SIP, total invested, mean SIP count, favourite scheme.

    The favourite is the top-fund name held by most investors of the cohort,
    ties to the smallest name.
    """
    rollup = investor_scheme_rollup(usable)
    per_investor = (
        rollup.groupBy("investor_id")
        .agg(
            F.sum("_sips").alias("sip_count"),
            F.try_divide(F.sum("_sip_sum"), F.sum("_sip_amounts")).alias("avg_sip_amount"),
            _sum0("_sip_sum").alias("total_invested"),
            F.year(F.min("_first")).alias("first_transaction_year"),
            _favourite_code().alias("top_fund_code"),
        )
        .where(F.col("sip_count") > 0)
    )
    names = master.select(F.col("amfi_code").alias("top_fund_code"), F.col("scheme_name").alias("top_fund_name"))
    people = per_investor.join(names, "top_fund_code", "left").withColumnRenamed("first_transaction_year", "cohort_year")
    # Partial figures per (cohort, favourite name) give both the cohort means
    # and the most held favourite in one more aggregate, with no second pass.
    by_name = people.groupBy("cohort_year", "top_fund_name").agg(
        F.count("*").alias("_people"),
        F.sum("avg_sip_amount").alias("_avg_sum"),
        F.count("avg_sip_amount").alias("_avg_n"),
        F.sum("total_invested").alias("_invested"),
        F.sum("sip_count").alias("_sips"),
    )
    favourite = F.when(F.col("top_fund_name").isNotNull(), F.struct(-F.col("_people"), F.col("top_fund_name")))
    return by_name.groupBy("cohort_year").agg(
        F.sum("_people").alias("investors"),
        F.try_divide(F.sum("_avg_sum"), F.sum("_avg_n")).alias("avg_sip_amount"),
        F.sum("_invested").alias("total_invested"),
        (F.sum("_sips") / F.sum("_people")).alias("sip_count"),
        F.min_by("top_fund_name", favourite).alias("top_fund_preference"),
    )


def sip_continuity(usable: DataFrame, min_sips: int = 6, max_gap: float = 35.0) -> DataFrame:
    """Investors with at least ``min_sips`` SIPs, their mean gap in days, and whether it exceeds ``max_gap``.

    The mean of consecutive gaps telescopes to (last - first) / (count - 1), so
    one aggregate per investor suffices; no per-investor sort is needed.
    """
    per_investor = sip_rows(usable).groupBy("investor_id").agg(
        F.count("*").alias("sip_count"),
        F.min("tx_date").alias("_first"),
        F.max("tx_date").alias("_last"),
    )
    gap = F.datediff("_last", "_first") / (F.col("sip_count") - 1).cast("double")
    return (
        per_investor.where(F.col("sip_count") >= min_sips)
        .withColumn("avg_gap_days", gap)
        .select("investor_id", "sip_count", "avg_gap_days", (F.col("avg_gap_days") > max_gap).alias("at_risk"))
    )


def sip_continuity_rate(continuity: DataFrame) -> DataFrame:
    """One row: eligible investors and the share of them not at risk (NULL when none)."""
    return continuity.agg(
        F.count("*").alias("investors"),
        F.avg((~F.col("at_risk")).cast("double")).alias("continuity_rate"),
    )


def sip_gaps(usable: DataFrame, chunk: int = 10000) -> DataFrame:
    """Days between each investor's consecutive SIP dates (0 for the same day).

    SIPs are first counted per (investor, day) with partial aggregation; the
    ordered window then runs over distinct days only, which the calendar
    bounds. Each day becomes entries of (gap, how many): its gap to the
    previous day once, and the zeros for further SIPs on the same day in
    pieces of at most ``chunk``. The entries are spread over tasks before they
    are expanded, so even a day holding a large share of all rows never builds
    one large array or loads one task, and the transactions are read once.
    """
    days = sip_rows(usable).groupBy("investor_id", "tx_date").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("investor_id").orderBy("tx_date")
    stepped = days.withColumn("_prev", F.lag("tx_date").over(w))
    # Entry ids: -1 for the gap to the previous day, 0, 1, ... for the pieces of zeros.
    zeros = F.col("_n") - 1
    empty = F.array().cast("array<bigint>")
    ids = F.concat(
        F.when(F.col("_prev").isNotNull(), F.array(F.lit(-1).cast("bigint"))).otherwise(empty),
        F.when(zeros > 0, F.sequence(F.lit(0).cast("bigint"), F.floor((zeros - 1) / chunk))).otherwise(empty),
    )
    piece = F.col("_piece")
    entries = stepped.select("investor_id", "tx_date", "_prev", "_n", F.explode(ids).alias("_piece")).select(
        "investor_id",
        "tx_date",
        "_piece",
        F.when(piece == -1, F.datediff("tx_date", "_prev")).otherwise(F.lit(0)).alias("_gap"),
        F.when(piece == -1, F.lit(1)).otherwise(F.least(F.lit(chunk), zeros - piece * chunk)).cast("int").alias("_times"),
    )
    return entries.repartition("investor_id", "tx_date", "_piece").select(
        "investor_id",
        F.col("tx_date").alias("sip_date"),
        F.explode(F.array_repeat(F.col("_gap"), F.col("_times"))).alias("gap_days"),
    )


def investor_summary(usable: DataFrame, master: DataFrame, min_sips: int = 6, max_gap: float = 35.0) -> DataFrame:
    """One profile row per investor: cohort, activity, gross flows, net investment, top fund, lapse risk.

    One scan rolled up per (investor, scheme) and then per investor gives
    every column, the favourite scheme included; no join is needed.
    """
    base = investor_scheme_rollup(usable).groupBy("investor_id").agg(
        F.year(F.min("_first")).alias("cohort_year"),
        F.sum("_rows").alias("transactions"),
        _sum0("_sip_sum").alias("sip_amount"),
        _sum0("_lump_sum").alias("lumpsum_amount"),
        _sum0("_redeem_sum").alias("redemption_amount"),
        F.sum("_sips").alias("_sips"),
        F.min("_first_sip").alias("_first"),
        F.max("_last_sip").alias("_last"),
        _favourite_code().alias("top_fund_code"),
    )
    gap = F.datediff("_last", "_first") / (F.col("_sips") - 1).cast("double")
    return base.select(
        "investor_id",
        "cohort_year",
        "transactions",
        "sip_amount",
        "lumpsum_amount",
        "redemption_amount",
        (F.col("sip_amount") + F.col("lumpsum_amount") - F.col("redemption_amount")).alias("net_invested"),
        "top_fund_code",
        F.when(F.col("_sips") >= min_sips, gap > max_gap).alias("at_risk"),
    )


def transaction_type_split(usable: DataFrame) -> DataFrame:
    """Gross amount and share per transaction type; redemptions add as positive flow."""
    totals = (
        usable.where(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type")
        .agg(_sum0("amount").alias("amount"))
    )
    return with_share(totals, "amount")


def avg_sip_by_age(usable: DataFrame) -> DataFrame:
    """Mean SIP amount (any sign) per age group."""
    return (
        sip_rows(usable)
        .where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.avg("amount").alias("avg_sip_amount"))
    )


def monthly_transaction_volume(usable: DataFrame) -> DataFrame:
    """Transactions of every type per calendar month; empty months are absent."""
    return usable.groupBy(F.trunc("tx_date", "month").alias("month")).agg(
        F.count("*").alias("transaction_count")
    )


def count_share(rows: DataFrame, column: str, with_share_col: bool = True) -> DataFrame:
    """Rows per non-null value of ``column`` (counting transactions), optionally with shares."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("transaction_count"))
    return with_share(counts, "transaction_count") if with_share_col else counts


def top_states_by_amount(usable: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` states with the largest total amount over all types."""
    totals = usable.where(F.col("state").isNotNull()).groupBy("state").agg(_sum0("amount").alias("amount"))
    return top_k(totals, n, [F.desc("amount"), F.asc("state")]).select("rank", "state", "amount")


def top_states_by_sip(usable: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` states with the largest total positive SIP amount."""
    rows = sip_rows(usable).where((F.col("amount") > 0) & F.col("state").isNotNull())
    totals = rows.groupBy("state").agg(F.sum("amount").alias("sip_amount"))
    return top_k(totals, n, [F.desc("sip_amount"), F.asc("state")]).select("rank", "state", "sip_amount")


def slice_transactions(
    txn: DataFrame, states: Sequence[str] = (), ages: Sequence[str] = (), tiers: Sequence[str] = ()
) -> DataFrame:
    """Raw transactions of the chosen states, age groups and tiers; an empty choice is no filter."""
    return slice_by(txn, {"state": states, "age_group": ages, "city_tier": tiers})


def enrich_transactions(txn: DataFrame, master: DataFrame) -> DataFrame:
    """Every raw transaction with the scheme name of its code (NULL when unknown)."""
    names = master.select("amfi_code", "scheme_name")
    return txn.join(names, "amfi_code", "left").select(*txn.columns, "scheme_name")


def _positive_sips_by_age(usable: DataFrame) -> DataFrame:
    return sip_rows(usable).where((F.col("amount") > 0) & F.col("age_group").isin(AGE_GROUPS))


def sip_amount_distribution(usable: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of positive SIP amounts per age group.

    Quartiles are exact, linearly interpolated percentiles computed by
    :func:`fundscope.operators.quantiles.exact_quantiles`, which never gathers
    an age group's amounts into one task although there are only five groups.
    Whiskers and outliers are a second conditional aggregate against the
    per-group fences (one row per age group, broadcast).
    """
    rows = _positive_sips_by_age(usable)
    q = exact_quantiles(rows, ["age_group"], "amount", [0.25, 0.5, 0.75], ["q1", "median", "q3"], few_groups=True)
    fences = q.select(
        "*",
        (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    a = F.col("amount")
    inside = (a >= F.col("_lo")) & (a <= F.col("_hi"))
    # The quartiles ride along as grouping columns, so they need no join back.
    return (
        rows.join(F.broadcast(fences), "age_group")
        .groupBy("age_group", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, a)).alias("lower_whisker"),
            F.max(F.when(inside, a)).alias("upper_whisker"),
            F.count_if(~inside).alias("outliers"),
        )
    )


def sip_amount_quartiles_approx(usable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of positive SIP amounts per age group with a mergeable sketch.

    Each quartile is an observed amount within n / accuracy ranks of its target.
    """
    rows = _positive_sips_by_age(usable)
    return rows.groupBy("age_group").agg(
        F.count("*").alias("n"),
        F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(
        "age_group", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def state_age_matrix(usable: DataFrame) -> DataFrame:
    """Transactions per state by age group as one column per group, zeros for empty cells."""
    cols = ["age_18_25", "age_26_35", "age_36_45", "age_46_55", "age_56_plus"]
    counts = [F.count_if(F.col("age_group") == g).alias(c) for g, c in zip(AGE_GROUPS, cols)]
    m = usable.where(F.col("state").isNotNull()).groupBy("state").agg(*counts)
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return m.withColumn("total", total)


def scheme_monthly_flows(usable: DataFrame, master: DataFrame) -> DataFrame:
    """Monthly gross SIP, lumpsum and redemption amounts, net flow and row count per scheme."""
    t = F.col("transaction_type")
    a = F.col("amount")
    rows = usable.where(F.col("amfi_code").isNotNull() & t.isin(FLOW_TYPES))
    flows = rows.groupBy("amfi_code", F.trunc("tx_date", "month").alias("month")).agg(
        _sum0(F.when(t == "SIP", a)).alias("sip_amount"),
        _sum0(F.when(t == "Lumpsum", a)).alias("lumpsum_amount"),
        _sum0(F.when(t == "Redemption", a)).alias("redemption_amount"),
        F.count("*").alias("transactions"),
    )
    names = master.select("amfi_code", "scheme_name")
    return flows.join(names, "amfi_code", "left").select(
        "amfi_code",
        "month",
        "scheme_name",
        "sip_amount",
        "lumpsum_amount",
        "redemption_amount",
        (F.col("sip_amount") + F.col("lumpsum_amount") - F.col("redemption_amount")).alias("net_flow"),
        "transactions",
    )


def sip_cohort_retention(usable: DataFrame) -> DataFrame:
    """Share of each SIP cohort still paying in each following month.

    An investor's cohort month is the month of their first SIP. For every
    cohort and months_since k (0 = the cohort month), active_investors counts
    cohort members with at least one SIP in month cohort + k, and retention
    divides that by the cohort's size. Months in which nobody of the cohort
    paid are absent.
    """
    active = sip_rows(usable).select("investor_id", F.trunc("tx_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("investor_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = (
        active.join(cohorts, "investor_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_investors"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_investors",
        (F.col("active_investors") / F.col("cohort_size")).alias("retention"),
    )


def scheme_flow_vs_return(usable: DataFrame, nav: DataFrame, master: DataFrame) -> DataFrame:
    """Per scheme and month with flows: net investor flow beside that month's and the previous month's NAV return.

    A month's NAV return compares the scheme's last usable NAV of the month
    with its last usable NAV of the preceding calendar month (NULL when either
    is missing). Flows are those of :func:`scheme_monthly_flows`. Month-end
    NAVs are one row per scheme and month, and the return window runs over
    each scheme's months on the scheme partitioning NAV already has.
    """
    month_end = valid_nav(nav).groupBy("amfi_code", F.trunc("date", "month").alias("month")).agg(
        F.max_by("nav", "date").alias("_nav")
    )
    index = (F.year("month") * 12 + F.month("month")).cast("int")
    w = Window.partitionBy("amfi_code").orderBy("month")
    stepped = month_end.withColumn("_idx", index).withColumn(
        "monthly_return",
        F.when(
            F.lag("_idx").over(w) == F.col("_idx") - 1,
            F.try_divide(F.col("_nav"), F.lag("_nav").over(w)) - F.lit(1.0),
        ),
    )
    returns = stepped.select("amfi_code", "month", "monthly_return")
    # Joined by calendar month, so that a month without a NAV still has the return of the month before.
    before = returns.select(
        "amfi_code", F.add_months("month", 1).alias("month"), F.col("monthly_return").alias("prev_monthly_return")
    )
    flows = scheme_monthly_flows(usable, master).select("amfi_code", "month", "scheme_name", "net_flow")
    return flows.join(returns, ["amfi_code", "month"], "left").join(before, ["amfi_code", "month"], "left")
