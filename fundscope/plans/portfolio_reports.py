"""Reports on what investors own, what they earned and how long they keep paying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import backtest, goals, portfolio, recommend, sips, style
from fundscope.plans.quality_jobs import CHECKED_CTE, CLEAN_NAV_CTE
from fundscope.sources import read_table


def _txn_nav(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "investor_transactions"), read_table(spark, root, "nav_history")


def investor_portfolio_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Every investor's holding in every scheme: units, money put in, present value and gain."""
    return portfolio.portfolio_valuation(*_txn_nav(spark, root))


def investor_sector_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each investor's money by sector, looking through the schemes held."""
    holdings = read_table(spark, root, "portfolio_holdings")
    txn, nav = _txn_nav(spark, root)
    return portfolio.sector_exposure(portfolio.portfolio_valuation(txn, nav), holdings, txn)


def sip_annual_returns(spark: SparkSession, root: str) -> DataFrame:
    """The yearly money-weighted return (XIRR) of each investor's SIP in a scheme."""
    return portfolio.sip_annual_returns(*_txn_nav(spark, root))


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    """The gain that each redemption realised, first in, first out."""
    return portfolio.realised_gains(*_txn_nav(spark, root))


def investor_tax_lots(spark: SparkSession, root: str) -> DataFrame:
    """Open purchase lots after all redemptions, with the days until each counts as long-term."""
    return portfolio.open_tax_lots(*_txn_nav(spark, root))


def sip_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of each scheme's SIPs that last longer than any number of days."""
    return sips.survival_curve(read_table(spark, root, "investor_transactions"))


def sip_lapse_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each active SIP investor stops paying within 90 days, beside what happened."""
    return sips.lapse_forecast(read_table(spark, root, "investor_transactions"))


def fund_style_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of large-, mid- and small-cap shares, gilts and cash that best follows each scheme's returns."""
    return style.style_mix(read_table(spark, root, "nav_history"), read_table(spark, root, "benchmark_total_returns"))


def sip_goal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What ten years of a monthly SIP could grow to in each scheme, and the chance of a loss."""
    return goals.sip_goal_outcomes(read_table(spark, root, "nav_history"))


def recommender_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Return over the following year of the three best schemes by Sharpe ratio, month end by month end."""
    return backtest.recommender_backtest(read_table(spark, root, "nav_history"))


def investor_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Three schemes to offer each investor next, judged by what holders of the same schemes also hold."""
    return recommend.recommendations(read_table(spark, root, "investor_transactions"), read_table(spark, root, "fund_master"))


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables registered as views under their names.
# ---------------------------------------------------------------------------

_PRICED = (
    "WITH " + CLEAN_NAV_CTE + "," + CHECKED_CTE + """,
priced AS (
  SELECT c.row_id, c.investor_id, c.amfi_code, c.transaction_day, c.transaction_type, c.amount,
         CASE WHEN n.nav > 0 THEN n.nav END AS price
  FROM checked c LEFT JOIN clean_nav n ON n.amfi_code = c.amfi_code AND n.date = c.transaction_day
  WHERE c.is_clean AND c.amfi_code IS NOT NULL
),
latest AS (SELECT amfi_code, max(date) AS end_date, arg_max(nav, date) AS latest_nav FROM clean_nav GROUP BY amfi_code),
valuation AS (
  SELECT investor_id, amfi_code, units, net_invested, latest_nav, units * latest_nav AS value,
         units * latest_nav - net_invested AS gain, unpriced
  FROM (
    SELECT investor_id, amfi_code,
           coalesce(sum(CASE WHEN transaction_type = 'Redemption' THEN -1 ELSE 1 END * amount / price), 0) AS units,
           coalesce(sum(CASE WHEN transaction_type = 'Redemption' THEN -1 ELSE 1 END * amount)
                    FILTER (WHERE price IS NOT NULL), 0) AS net_invested,
           count(*) FILTER (WHERE price IS NULL) AS unpriced
    FROM priced GROUP BY investor_id, amfi_code
  ) LEFT JOIN latest USING (amfi_code)
)"""
)

PRICED_TRANSACTIONS_SQL = _PRICED + "\nSELECT *, amount / price AS units FROM priced"

INVESTOR_PORTFOLIO_VALUATION_SQL = _PRICED + "\nSELECT * FROM valuation"

INVESTOR_SECTOR_EXPOSURE_SQL = _PRICED + """,
lines AS (
  SELECT amfi_code, coalesce(lower(trim(sector)), 'undisclosed') AS sector, weight_pct
  FROM portfolio_holdings h
  WHERE portfolio_date = (SELECT max(portfolio_date) FROM portfolio_holdings g WHERE g.amfi_code = h.amfi_code)
),
shares AS (
  SELECT amfi_code, sector, sum(weight_pct) / sum(sum(weight_pct)) OVER (PARTITION BY amfi_code) AS share
  FROM lines WHERE amfi_code IN (SELECT amfi_code FROM lines GROUP BY amfi_code HAVING sum(weight_pct) > 0)
  GROUP BY amfi_code, sector
),
spread AS (
  SELECT investor_id, coalesce(sector, 'undisclosed') AS sector, sum(value * coalesce(share, 1)) AS exposure
  FROM valuation LEFT JOIN shares USING (amfi_code) WHERE value > 0 GROUP BY ALL
)
SELECT *, exposure / sum(exposure) OVER (PARTITION BY investor_id) AS share FROM spread"""

SIP_SURVIVAL_CURVE_SQL = "WITH " + CHECKED_CTE + """,
sips AS (
  SELECT investor_id, amfi_code, max(transaction_day) AS last_day,
         date_diff('day', min(transaction_day), max(transaction_day)) AS days
  FROM checked WHERE is_clean AND transaction_type = 'SIP' AND amfi_code IS NOT NULL GROUP BY investor_id, amfi_code
),
ends AS (
  SELECT amfi_code, days, count(*) AS ending,
         count(*) FILTER (WHERE date_diff('day', last_day, (SELECT max(last_day) FROM sips)) > 90) AS stopped
  FROM sips GROUP BY amfi_code, days
),
risk AS (
  SELECT *, sum(ending) OVER (PARTITION BY amfi_code ORDER BY days DESC) AS at_risk FROM ends
)
SELECT amfi_code, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, stopped,
       product(1 - stopped / at_risk) OVER (PARTITION BY amfi_code ORDER BY days) AS survival
FROM risk"""


MONTHLY_RETURNS_SQL = "WITH " + CLEAN_NAV_CTE + """,
ends AS (SELECT amfi_code, date, nav FROM clean_nav WHERE date = last_day(date) AND nav > 0)
SELECT a.amfi_code, a.date, a.nav / b.nav - 1 AS monthly_return
FROM ends a JOIN ends b ON b.amfi_code = a.amfi_code AND b.date = date_trunc('month', a.date) - INTERVAL 1 DAY"""


RECOMMENDER_BACKTEST_SQL = """
WITH v AS (SELECT amfi_code, date, max(nav) AS nav FROM nav_history WHERE nav > 0 AND isfinite(nav) GROUP BY ALL),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM v),
days AS (
  SELECT CAST(last_day(m) AS DATE) AS day
  FROM (SELECT unnest(generate_series(date_trunc('month', lo), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM span), span
  WHERE last_day(m) - 365 >= lo AND last_day(m) + 365 <= hi
),
r AS (
  SELECT day, amfi_code, nav / lag(nav) OVER (PARTITION BY day, amfi_code ORDER BY date) - 1 AS ret
  FROM v JOIN days ON date BETWEEN day - 365 AND day
  WHERE amfi_code IN (SELECT amfi_code FROM v GROUP BY amfi_code HAVING min(v.date) <= day - 365 AND max(v.date) >= day)
),
s AS (SELECT day, amfi_code, avg(ret) / stddev_samp(ret) * sqrt(252) AS sharpe_ratio FROM r GROUP BY ALL HAVING stddev_samp(ret) > 0),
p AS (
  SELECT s.*, (SELECT arg_max(nav, date) FROM v WHERE v.amfi_code = s.amfi_code AND date <= day + 365)
            / (SELECT arg_max(nav, date) FROM v WHERE v.amfi_code = s.amfi_code AND date <= day) - 1 AS next_year_return
  FROM s
),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY sharpe_ratio DESC, amfi_code) AS INTEGER) AS rank FROM p)
SELECT day AS decision_day, rank, amfi_code, sharpe_ratio, next_year_return,
       (SELECT avg(next_year_return) FROM k o WHERE o.day = k.day AND o.rank > 3) AS others_return
FROM k WHERE rank <= 3"""


INVESTOR_RECOMMENDATIONS_SQL = "WITH " + CHECKED_CTE + """,
h AS (
  SELECT DISTINCT investor_id, amfi_code FROM checked
  WHERE is_clean AND transaction_type IN ('SIP', 'Lumpsum') AND amfi_code IN (SELECT amfi_code FROM fund_master)
),
n AS (SELECT amfi_code, count(*) AS holders FROM h GROUP BY amfi_code),
l AS (
  SELECT a.amfi_code AS a, b.amfi_code AS b, round(count(*) / sqrt(any_value(x.holders) * any_value(y.holders)), 9) AS likeness
  FROM h a JOIN h b ON a.investor_id = b.investor_id AND a.amfi_code <> b.amfi_code
  JOIN n x ON x.amfi_code = a.amfi_code JOIN n y ON y.amfi_code = b.amfi_code GROUP BY ALL
),
k AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY a ORDER BY likeness DESC, b) <= 10),
s AS (
  SELECT investor_id, k.b AS amfi_code, round(sum(likeness), 9) AS score
  FROM h JOIN k ON k.a = h.amfi_code GROUP BY ALL
)
SELECT investor_id, CAST(row_number() OVER (PARTITION BY investor_id ORDER BY score DESC, amfi_code) AS INTEGER) AS rank,
       amfi_code, scheme_name, score
FROM s ANTI JOIN h USING (investor_id, amfi_code) JOIN fund_master USING (amfi_code)
QUALIFY rank <= 3"""
