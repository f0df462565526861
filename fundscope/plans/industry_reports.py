"""Industry dashboard tables: AUM, SIP inflows, folios and category flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import industry as ind
from fundscope.sources import read_table


def industry_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Latest total AUM, SIP inflow and accounts, folio count and scheme count in one row."""
    return ind.industry_kpis(
        read_table(spark, root, "aum_by_fund_house"),
        read_table(spark, root, "monthly_sip_inflows"),
        read_table(spark, root, "industry_folio_count"),
        read_table(spark, root, "fund_master"),
    )


def industry_kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The headline industry figures as display cards with their as-of months."""
    return ind.industry_kpi_cards(industry_kpis(spark, root))


def industry_aum_trend(spark: SparkSession, root: str) -> DataFrame:
    """Total industry AUM per snapshot date."""
    return ind.industry_aum_trend(read_table(spark, root, "aum_by_fund_house"))


def aum_by_house_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each fund house's AUM on the latest snapshot date."""
    return ind.aum_by_house_latest(read_table(spark, root, "aum_by_fund_house"))


def year_end_aum(spark: SparkSession, root: str) -> DataFrame:
    """Each fund house's last reported AUM per calendar year."""
    return ind.year_end_aum(read_table(spark, root, "aum_by_fund_house"))


def top_fund_houses(spark: SparkSession, root: str) -> DataFrame:
    """The eight houses with the largest sum of year-end AUM."""
    return ind.top_fund_houses(read_table(spark, root, "aum_by_fund_house"))


def aum_growth_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-house year-end AUM (lakh crore) of the eight largest houses."""
    return ind.aum_growth_matrix(read_table(spark, root, "aum_by_fund_house"))


def sip_inflow_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly industry SIP inflow with its year."""
    return ind.sip_inflow_trend(read_table(spark, root, "monthly_sip_inflows"))


def peak_sip_month(spark: SparkSession, root: str) -> DataFrame:
    """The month of highest SIP inflow."""
    return ind.peak_sip_month(read_table(spark, root, "monthly_sip_inflows"))


def active_sip_trend(spark: SparkSession, root: str) -> DataFrame:
    """Active SIP accounts by month."""
    return ind.active_sip_trend(read_table(spark, root, "monthly_sip_inflows"))


def folio_growth(spark: SparkSession, root: str) -> DataFrame:
    """Industry folio count by month with first and last months marked."""
    return ind.folio_growth(read_table(spark, root, "industry_folio_count"))


def category_inflow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Category-by-month net inflow grid with month labels."""
    return ind.category_inflow_matrix(read_table(spark, root, "category_inflows"))


def top_categories_fiscal_year(spark: SparkSession, root: str, fy: int = 2025, n: int = 5) -> DataFrame:
    """The categories with the largest net inflow in fiscal year ``fy``."""
    return ind.top_categories_fiscal_year(read_table(spark, root, "category_inflows"), fy, n)


def fund_house_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each fund house's share of industry AUM per snapshot date and its change."""
    return ind.fund_house_market_share(read_table(spark, root, "aum_by_fund_house"))


def category_inflow_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Rolling three-month net inflow per category."""
    return ind.category_inflow_rolling(read_table(spark, root, "category_inflows"))


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables registered as views under their names.
# ---------------------------------------------------------------------------

_MONTH = "CAST(strptime({c}, '%Y-%m') AS DATE)"

INDUSTRY_KPIS_SQL = (
    """
WITH a AS (SELECT max(date) AS aum_date FROM aum_by_fund_house),
t AS (SELECT coalesce(sum(aum_crore), 0) AS total_aum_crore FROM aum_by_fund_house
      WHERE date = (SELECT aum_date FROM a)),
s AS (SELECT """
    + _MONTH.format(c="month")
    + """ AS sip_month, sip_inflow_crore, active_sip_accounts_crore
      FROM monthly_sip_inflows ORDER BY month DESC LIMIT 1),
f AS (SELECT """
    + _MONTH.format(c="month")
    + """ AS folio_month, total_folios_crore FROM industry_folio_count ORDER BY month DESC LIMIT 1),
c AS (SELECT count(DISTINCT amfi_code) AS scheme_count FROM fund_master)
SELECT a.aum_date, t.total_aum_crore, t.total_aum_crore / 100000 AS total_aum_lakh_crore,
       s.sip_month, s.sip_inflow_crore, s.active_sip_accounts_crore, f.folio_month, f.total_folios_crore,
       c.scheme_count
FROM a, t, s, f, c"""
)

INDUSTRY_AUM_TREND_SQL = """
SELECT date, coalesce(sum(aum_crore), 0) AS total_aum_crore FROM aum_by_fund_house GROUP BY date
"""

AUM_BY_HOUSE_LATEST_SQL = """
SELECT fund_house, date, aum_crore, aum_lakh_crore FROM aum_by_fund_house
WHERE date = (SELECT max(date) FROM aum_by_fund_house)
"""

_YEAR_END = """
year_end AS (
  SELECT CAST(year(date) AS INTEGER) AS year, fund_house,
         arg_max(aum_crore, date) FILTER (WHERE aum_crore IS NOT NULL) AS aum_crore,
         arg_max(aum_lakh_crore, date) FILTER (WHERE aum_lakh_crore IS NOT NULL) AS aum_lakh_crore
  FROM aum_by_fund_house GROUP BY 1, 2
)"""

YEAR_END_AUM_SQL = "WITH " + _YEAR_END + "\nSELECT * FROM year_end"

_TOP_HOUSES = (
    _YEAR_END
    + """,
houses AS (
  SELECT fund_house, coalesce(sum(aum_crore), 0) AS total_year_end_aum_crore FROM year_end GROUP BY fund_house
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY total_year_end_aum_crore DESC, fund_house) AS INTEGER) AS rank,
         fund_house, total_year_end_aum_crore
  FROM houses ORDER BY total_year_end_aum_crore DESC, fund_house LIMIT 8
)"""
)

TOP_FUND_HOUSES_SQL = "WITH " + _TOP_HOUSES + "\nSELECT * FROM top"

AUM_GROWTH_MATRIX_SQL = (
    "WITH "
    + _TOP_HOUSES
    + """
SELECT y.year, t.fund_house, coalesce(e.aum_lakh_crore, 0) AS aum_lakh_crore
FROM top t CROSS JOIN (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM aum_by_fund_house) y
LEFT JOIN year_end e ON e.fund_house = t.fund_house AND e.year = y.year"""
)

SIP_INFLOW_TREND_SQL = (
    "SELECT "
    + _MONTH.format(c="month")
    + " AS month, CAST(year("
    + _MONTH.format(c="month")
    + ") AS INTEGER) AS year, sip_inflow_crore FROM monthly_sip_inflows"
)

PEAK_SIP_MONTH_SQL = (
    "SELECT "
    + _MONTH.format(c="month")
    + " AS month, sip_inflow_crore FROM monthly_sip_inflows ORDER BY sip_inflow_crore DESC, month LIMIT 1"
)

ACTIVE_SIP_TREND_SQL = (
    "SELECT " + _MONTH.format(c="month") + " AS month, active_sip_accounts_crore FROM monthly_sip_inflows"
)

FOLIO_GROWTH_SQL = (
    "SELECT "
    + _MONTH.format(c="month")
    + """ AS month, total_folios_crore,
       month = (SELECT min(month) FROM industry_folio_count) AS is_first,
       month = (SELECT max(month) FROM industry_folio_count) AS is_last
FROM industry_folio_count"""
)

CATEGORY_INFLOW_MATRIX_SQL = (
    """
WITH c AS (SELECT DISTINCT category FROM category_inflows WHERE category IS NOT NULL),
m AS (SELECT DISTINCT month FROM category_inflows),
s AS (SELECT category, month, sum(net_inflow_crore) AS v FROM category_inflows GROUP BY ALL)
SELECT c.category, """
    + _MONTH.format(c="m.month")
    + " AS month, strftime("
    + _MONTH.format(c="m.month")
    + """, '%b-%y') AS month_label,
       coalesce(s.v, 0) AS net_inflow_crore
FROM c CROSS JOIN m LEFT JOIN s ON s.category = c.category AND s.month = m.month"""
)

TOP_CATEGORIES_FISCAL_YEAR_SQL = """
WITH t AS (
  SELECT category, coalesce(sum(net_inflow_crore), 0) AS net_inflow_crore FROM category_inflows
  WHERE month BETWEEN '2024-04' AND '2025-03' AND category IS NOT NULL GROUP BY category
)
SELECT CAST(row_number() OVER (ORDER BY net_inflow_crore DESC, category) AS INTEGER) AS rank,
       category, net_inflow_crore
FROM t ORDER BY net_inflow_crore DESC, category LIMIT 5
"""

INDUSTRY_KPI_CARDS_SQL = (
    "WITH k AS ("
    + INDUSTRY_KPIS_SQL
    + """)
SELECT 1 AS position, 'Total AUM' AS card, '₹' || format('{:,.1f}', total_aum_lakh_crore) || 'L Cr' AS value_text,
       strftime(aum_date, '%b %Y') AS as_of FROM k
UNION ALL SELECT 2, 'Monthly SIP Inflows', '₹' || format('{:,.0f}', sip_inflow_crore) || ' Cr', strftime(sip_month, '%b %Y') FROM k
UNION ALL SELECT 3, 'Total Folios', format('{:.2f}', total_folios_crore) || ' Cr', strftime(folio_month, '%b %Y') FROM k
UNION ALL SELECT 4, 'Schemes Tracked', format('{:,}', scheme_count), NULL FROM k"""
)

FUND_HOUSE_MARKET_SHARE_SQL = """
WITH s AS (
  SELECT a.date, a.fund_house, a.aum_crore,
         a.aum_crore / nullif(sum(a.aum_crore) OVER (PARTITION BY a.date), 0) AS share
  FROM aum_by_fund_house a
)
SELECT date, fund_house, aum_crore, share,
       share - lag(share) OVER (PARTITION BY fund_house ORDER BY date) AS share_change
FROM s
"""

CATEGORY_INFLOW_ROLLING_SQL = (
    """
WITH m AS (
  SELECT category, """
    + _MONTH.format(c="month")
    + """ AS month, coalesce(sum(net_inflow_crore), 0) AS net_inflow_crore
  FROM category_inflows WHERE category IS NOT NULL GROUP BY ALL
)
SELECT a.category, a.month, a.net_inflow_crore, sum(b.net_inflow_crore) AS rolling_net_inflow_crore
FROM m a JOIN m b ON a.category = b.category AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.category, a.month, a.net_inflow_crore"""
)
