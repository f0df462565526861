"""Industry tables: AUM by fund house, SIP inflows, folios and category flows.

These inputs are small monthly series, but the operators are written like
the large ones: aggregates and one-row scalars joined back, never values
pulled to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import format_amount, month_label, month_start, month_year_label
from fundscope.operators.relational import calendar_grid, top_k


def with_month(df: DataFrame) -> DataFrame:
    """Replace ``yyyy-MM`` month text by the first day of that month."""
    return df.withColumn("month", month_start("month"))


def _year_end(value: str):
    # Non-null value of the latest date that has one.
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col("date"))).alias(value)


def total_aum_latest(aum: DataFrame) -> DataFrame:
    """One row: the table-wide latest date and the AUM summed over houses on it."""
    latest = aum.agg(F.max("date").alias("aum_date"))
    on_date = aum.join(F.broadcast(latest), aum["date"] == latest["aum_date"])
    total = on_date.agg(F.coalesce(F.sum("aum_crore"), F.lit(0.0)).alias("total_aum_crore"))
    return latest.join(total, how="cross").withColumn(
        "total_aum_lakh_crore", F.col("total_aum_crore") / 100000.0
    )


def industry_kpis(aum: DataFrame, sip: DataFrame, folio: DataFrame, master: DataFrame) -> DataFrame:
    """Headline figures in one row, each with its as-of date."""
    sip = with_month(sip)
    folio = with_month(folio)
    latest_sip = sip.agg(
        F.max("month").alias("sip_month"),
        F.max_by(F.struct("sip_inflow_crore", "active_sip_accounts_crore"), "month").alias("_s"),
    ).select("sip_month", "_s.*")
    latest_folio = folio.agg(
        F.max("month").alias("folio_month"), F.max_by("total_folios_crore", "month").alias("total_folios_crore")
    )
    schemes = master.agg(F.count_distinct("amfi_code").alias("scheme_count"))
    return (
        total_aum_latest(aum)
        .join(latest_sip, how="cross")
        .join(latest_folio, how="cross")
        .join(schemes, how="cross")
        .select(
            "aum_date",
            "total_aum_crore",
            "total_aum_lakh_crore",
            "sip_month",
            "sip_inflow_crore",
            "active_sip_accounts_crore",
            "folio_month",
            "total_folios_crore",
            "scheme_count",
        )
    )


def industry_aum_trend(aum: DataFrame) -> DataFrame:
    """Total AUM per snapshot date (0 when every house's value is NULL)."""
    return aum.groupBy("date").agg(F.coalesce(F.sum("aum_crore"), F.lit(0.0)).alias("total_aum_crore"))


def aum_by_house_latest(aum: DataFrame) -> DataFrame:
    """Rows on the table-wide latest date; a house without a row that day is left out."""
    latest = aum.agg(F.max("date").alias("_latest"))
    return (
        aum.join(F.broadcast(latest), aum["date"] == latest["_latest"])
        .select("fund_house", "date", "aum_crore", "aum_lakh_crore")
    )


def year_end_aum(aum: DataFrame) -> DataFrame:
    """Each house's last reported AUM per calendar year; each column picks its own latest non-null date."""
    return aum.groupBy(F.year("date").alias("year"), "fund_house").agg(
        _year_end("aum_crore"), _year_end("aum_lakh_crore")
    )


def top_fund_houses(aum: DataFrame, n: int = 8) -> DataFrame:
    """Houses ranked by the sum of their year-end AUM in crore."""
    totals = year_end_aum(aum).groupBy("fund_house").agg(
        F.coalesce(F.sum("aum_crore"), F.lit(0.0)).alias("total_year_end_aum_crore")
    )
    return top_k(totals, n, [F.desc("total_year_end_aum_crore"), F.asc("fund_house")]).select(
        "rank", "fund_house", "total_year_end_aum_crore"
    )


def aum_growth_matrix(aum: DataFrame, n: int = 8) -> DataFrame:
    """Year-by-house year-end AUM in lakh crore for the ``n`` largest houses, gaps as 0."""
    houses = top_fund_houses(aum, n).select("fund_house")
    years = aum.select(F.year("date").alias("year"))
    grid = calendar_grid(houses, years, "year")
    values = year_end_aum(aum).select("year", "fund_house", "aum_lakh_crore")
    return grid.join(values, ["fund_house", "year"], "left").select(
        "year", "fund_house", F.coalesce(F.col("aum_lakh_crore"), F.lit(0.0)).alias("aum_lakh_crore")
    )


def sip_inflow_trend(sip: DataFrame) -> DataFrame:
    """Monthly SIP inflow with its calendar year."""
    return with_month(sip).select("month", F.year("month").alias("year"), "sip_inflow_crore")


def peak_sip_month(sip: DataFrame) -> DataFrame:
    """The month of highest SIP inflow; the earliest on a tie."""
    return top_k(with_month(sip), 1, [F.desc("sip_inflow_crore"), F.asc("month")], "_pos").select(
        "month", "sip_inflow_crore"
    )


def active_sip_trend(sip: DataFrame) -> DataFrame:
    """Active SIP accounts by month, NULLs kept."""
    return with_month(sip).select("month", "active_sip_accounts_crore")


def folio_growth(folio: DataFrame) -> DataFrame:
    """Folio count by month with the first and last months marked."""
    folio = with_month(folio)
    bounds = folio.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    return folio.join(F.broadcast(bounds), how="cross").select(
        "month",
        "total_folios_crore",
        (F.col("month") == F.col("_first")).alias("is_first"),
        (F.col("month") == F.col("_last")).alias("is_last"),
    )


def category_inflow_matrix(inflows: DataFrame) -> DataFrame:
    """Category-by-month net inflow over every month of the table, gaps as 0, months labelled."""
    inflows = with_month(inflows)
    sums = inflows.where(F.col("category").isNotNull()).groupBy("category", "month").agg(
        F.sum("net_inflow_crore").alias("_v")
    )
    categories = inflows.where(F.col("category").isNotNull()).select("category").distinct()
    grid = calendar_grid(categories, inflows.select("month"), "month")
    return grid.join(sums, ["category", "month"], "left").select(
        "category",
        "month",
        month_label("month").alias("month_label"),
        F.coalesce(F.col("_v"), F.lit(0.0)).alias("net_inflow_crore"),
    )


def top_categories_fiscal_year(inflows: DataFrame, fy: int = 2025, n: int = 5) -> DataFrame:
    """Categories with the largest net inflow in the fiscal year April ``fy-1`` to March ``fy``."""
    inflows = with_month(inflows)
    start, end = f"{fy - 1}-04-01", f"{fy}-03-01"
    in_year = inflows.where(
        F.col("month").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & F.col("category").isNotNull()
    )
    totals = in_year.groupBy("category").agg(
        F.coalesce(F.sum("net_inflow_crore"), F.lit(0.0)).alias("net_inflow_crore")
    )
    return top_k(totals, n, [F.desc("net_inflow_crore"), F.asc("category")]).select(
        "rank", "category", "net_inflow_crore"
    )


def industry_kpi_cards(kpis: DataFrame) -> DataFrame:
    """The four headline cards as display text: (position, card, value_text, as_of).

    Formats: total AUM in lakh crore with one decimal (``₹62.7L Cr``), the
    latest SIP inflow in whole crore with thousands separators
    (``₹31,002 Cr``), folios in crore with two decimals (``26.12 Cr``) and the
    scheme count with thousands separators; as_of is the month the figure
    describes (``May 2025``), NULL for the scheme count.
    """
    def card(position: int, name: str, text, as_of):
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("card"),
            text.alias("value_text"),
            as_of.alias("as_of"),
        )

    cards = F.array(
        card(1, "Total AUM", format_amount(F.col("total_aum_lakh_crore"), 1, "₹", "L Cr"), month_year_label("aum_date")),
        card(2, "Monthly SIP Inflows", format_amount(F.col("sip_inflow_crore"), 0, "₹", " Cr"), month_year_label("sip_month")),
        card(
            3,
            "Total Folios",
            F.concat(F.format_string("%.2f", F.col("total_folios_crore")), F.lit(" Cr")),
            month_year_label("folio_month"),
        ),
        card(4, "Schemes Tracked", format_amount(F.col("scheme_count"), 0), F.lit(None).cast("string")),
    )
    return kpis.select(F.explode(cards).alias("_c")).select("_c.*")


def fund_house_market_share(aum: DataFrame) -> DataFrame:
    """Each house's share of industry AUM at every snapshot date, and its change since the house's previous snapshot.

    share = the house's AUM / the sum of non-null AUM of all houses that date
    (NULL when the house's AUM is NULL or the total is 0); share_change is
    share minus the house's share on its previous snapshot date (NULL for its
    first). Per-date totals are one row per date; the change is a window over
    each house's own dates, bounded by the calendar.
    """
    totals = aum.groupBy("date").agg(F.sum("aum_crore").alias("_total"))
    shares = aum.join(totals, "date").select(
        "date",
        "fund_house",
        "aum_crore",
        F.try_divide(F.col("aum_crore"), F.nullif(F.col("_total"), F.lit(0.0))).alias("share"),
    )
    w = Window.partitionBy("fund_house").orderBy("date")
    return shares.withColumn("share_change", F.col("share") - F.lag("share").over(w))


def category_inflow_rolling(inflows: DataFrame, months: int = 3) -> DataFrame:
    """Per category and month, the net inflow summed over that month and the ``months - 1`` before it.

    Months are calendar months (a missing month contributes nothing, it is not
    skipped over); repeated rows count each time and NULL values add nothing.
    Only months in which the category has a row are listed.
    """
    monthly = (
        with_month(inflows)
        .where(F.col("category").isNotNull())
        .groupBy("category", "month")
        .agg(F.coalesce(F.sum("net_inflow_crore"), F.lit(0.0)).alias("net_inflow_crore"))
    )
    index = (F.year("month") * 12 + F.month("month")).cast("int")
    w = Window.partitionBy("category").orderBy(index).rangeBetween(-(months - 1), 0)
    return monthly.select(
        "category",
        "month",
        "net_inflow_crore",
        F.sum("net_inflow_crore").over(w).alias("rolling_net_inflow_crore"),
    )
