"""Risk reports over NAV history and portfolio holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import returns as ret
from fundscope.operators.funds import parsed_performance
from fundscope.operators import quality, risk
from fundscope.operators.relational import rank_all
from fundscope.sources import read_table
from fundscope.sources.storage import publish


def _nav_master(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "nav_history"), read_table(spark, root, "fund_master")


def daily_returns_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of all master schemes on the common, forward-filled date panel."""
    nav, master = _nav_master(spark, root)
    return ret.panel_returns(nav, master)


def daily_returns_own(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of every scheme from its own consecutive NAV observations."""
    return ret.own_returns(read_table(spark, root, "nav_history"))


def nav_panel(spark: SparkSession, root: str) -> DataFrame:
    """All master schemes on the union of their observed NAV dates, unfilled."""
    nav, master = _nav_master(spark, root)
    return ret.nav_panel(nav, master)


def _var_cvar(spark: SparkSession, root: str) -> DataFrame:
    return risk.var_cvar_report(*_nav_master(spark, root))


def var_cvar_report(spark: SparkSession, root: str) -> DataFrame:
    """Write and return historical 95% VaR, expected shortfall, mean and volatility per master scheme (panel returns)."""
    return publish(spark, root, "var_cvar_report", _var_cvar(spark, root))


def var_cvar_own(spark: SparkSession, root: str) -> DataFrame:
    """VaR and expected shortfall per master scheme from its own NAV history."""
    nav, master = _nav_master(spark, root)
    return risk.var_cvar_own(nav, master)


def var_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95% VaR and its exact shortfall per scheme, for very many schemes."""
    return risk.var_approx(read_table(spark, root, "nav_history"))


def rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 90-return annualised Sharpe ratio of the first five master schemes."""
    nav, master = _nav_master(spark, root)
    return risk.rolling_sharpe(nav, master)


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation matrix of daily returns of the first ten master schemes."""
    nav, master = _nav_master(spark, root)
    return risk.return_correlation(nav, master)


def portfolio_hhi(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the established HHI report: each fund's last holding line weight, squared."""
    return publish(spark, root, "portfolio_hhi", _last_line_hhi(spark, root))


def _last_line_hhi(spark: SparkSession, root: str) -> DataFrame:
    return risk.last_line_hhi(read_table(spark, root, "portfolio_holdings"), read_table(spark, root, "fund_master"))


def sector_hhi(spark: SparkSession, root: str) -> DataFrame:
    """True sector HHI of each fund's latest portfolio."""
    return risk.sector_hhi(read_table(spark, root, "portfolio_holdings"))


def latest_holdings(spark: SparkSession, root: str) -> DataFrame:
    """All lines of each fund's most recent portfolio disclosure."""
    return risk.latest_holdings(read_table(spark, root, "portfolio_holdings"))


def sector_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted sector allocation over all funds and dates, with shares."""
    return risk.sector_allocation(read_table(spark, root, "portfolio_holdings"))


def top_funds_by_cvar(spark: SparkSession, root: str, n: int = 10, worst: bool = False) -> DataFrame:
    """Schemes with the highest (least negative) shortfall; ``worst=True`` lists the lowest."""
    report = _var_cvar(spark, root)
    return risk.ranked(report, n, "cvar_95_pct", descending=not worst).select(
        "rank", "amfi_code", "scheme_name", "fund_house", "var_95_pct", "cvar_95_pct"
    )


def top_funds_by_hhi(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Funds with the highest concentration score of the HHI report."""
    return risk.ranked(_last_line_hhi(spark, root), n, "hhi").select(
        "rank", "amfi_code", "scheme_name", "fund_house", "category", "hhi"
    )


def house_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per fund house: scheme counts, mean VaR and worst shortfall."""
    return risk.house_risk_summary(_var_cvar(spark, root))


def nav_risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Trailing one-year return, annualised volatility and maximum drawdown from NAVs."""
    return risk.nav_risk_metrics(read_table(spark, root, "nav_history"))


def fund_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """One ranked row per master scheme: published Sharpe and 5-year return, own-history tail risk, sector HHI."""
    master = read_table(spark, root, "fund_master")
    perf = parsed_performance(read_table(spark, root, "scheme_performance"))
    first_perf = perf.groupBy("amfi_code").agg(
        F.min_by(F.struct("sharpe_ratio", "return_5yr_pct"), "row_id").alias("_p")
    ).select("amfi_code", "_p.*")
    tail = var_cvar_own(spark, root).select("amfi_code", "var_95_pct", "cvar_95_pct")
    hhi = sector_hhi(spark, root).select("amfi_code", "hhi")
    # Only the small published columns take part in the ranking; the computed risk figures join afterwards.
    published = master.select("amfi_code", "scheme_name").join(first_perf, "amfi_code", "left")
    board = rank_all(published, "sharpe_ratio", "amfi_code").join(tail, "amfi_code", "left").join(hhi, "amfi_code", "left")
    return board.select(
        "rank", "amfi_code", "scheme_name", "sharpe_ratio", "return_5yr_pct", "var_95_pct", "cvar_95_pct", "hhi"
    )


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables registered as views under their names.
# ---------------------------------------------------------------------------

# Usable NAV observations of master schemes: NULL/NaN dropped, copies merged.
_MASTER_NAV = """
v AS (
  SELECT amfi_code, date, max(nav) AS nav FROM nav_history
  WHERE nav IS NOT NULL AND NOT isnan(nav) AND amfi_code IN (SELECT amfi_code FROM {schemes})
  GROUP BY amfi_code, date
)"""

# Forward-filled panel returns of the schemes listed in {schemes}.
_PANEL = (
    _MASTER_NAV
    + """,
firsts AS (SELECT amfi_code, min(date) AS first_date FROM v GROUP BY amfi_code),
dates AS (SELECT DISTINCT date FROM v),
grid AS (SELECT f.amfi_code, d.date FROM firsts f CROSS JOIN dates d),
filled AS (
  SELECT g.amfi_code, g.date,
         last_value(v.nav IGNORE NULLS) OVER (PARTITION BY g.amfi_code ORDER BY g.date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS val
  FROM grid g LEFT JOIN v ON v.amfi_code = g.amfi_code AND v.date = g.date
),
stepped AS (
  SELECT amfi_code, date, val / lag(val) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
  FROM filled
),
panel AS (
  SELECT amfi_code, date, daily_return FROM stepped
  WHERE date > (SELECT max(first_date) FROM firsts)
)"""
)

# Own-history returns of every code in nav_history.
_OWN = """
ov AS (
  SELECT amfi_code, date, max(nav) AS nav FROM nav_history
  WHERE nav IS NOT NULL AND NOT isnan(nav) GROUP BY amfi_code, date
),
own AS (
  SELECT * FROM (
    SELECT amfi_code, date,
           lag(date) OVER (PARTITION BY amfi_code ORDER BY date) AS prev_date,
           nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
    FROM ov) WHERE prev_date IS NOT NULL
)"""

DAILY_RETURNS_PANEL_SQL = "WITH " + _PANEL.format(schemes="fund_master") + "\nSELECT * FROM panel"

DAILY_RETURNS_OWN_SQL = "WITH " + _OWN + "\nSELECT amfi_code, date, prev_date, daily_return FROM own"

NAV_PANEL_SQL = """
WITH v AS (
  SELECT amfi_code, date, max(nav) FILTER (WHERE NOT isnan(nav)) AS nav FROM nav_history
  WHERE amfi_code IN (SELECT amfi_code FROM fund_master) GROUP BY amfi_code, date
)
SELECT m.amfi_code, m.scheme_name, d.date, v.nav
FROM fund_master m CROSS JOIN (SELECT DISTINCT date FROM v) d
LEFT JOIN v ON v.amfi_code = m.amfi_code AND v.date = d.date
"""

_VAR_STATS = """
var AS (SELECT amfi_code, quantile_cont(daily_return, 0.05) AS var_95_pct FROM {src} GROUP BY amfi_code),
stats AS (
  SELECT r.amfi_code, count(*) AS n_returns, any_value(var.var_95_pct) AS var_95_pct,
         avg(r.daily_return) FILTER (WHERE r.daily_return <= var.var_95_pct) AS cvar_95_pct,
         avg(r.daily_return) AS mean_daily_return, stddev_samp(r.daily_return) AS std_daily_return
  FROM {src} r JOIN var USING (amfi_code) GROUP BY r.amfi_code
)"""

VAR_CVAR_REPORT_SQL = (
    "WITH "
    + _PANEL.format(schemes="fund_master")
    + ","
    + _VAR_STATS.format(src="panel")
    + """
SELECT m.amfi_code, m.scheme_name, m.fund_house, m.category,
       s.var_95_pct, s.cvar_95_pct, s.mean_daily_return, s.std_daily_return
FROM fund_master m LEFT JOIN stats s USING (amfi_code)"""
)

VAR_CVAR_OWN_SQL = (
    "WITH "
    + _OWN
    + ","
    + _VAR_STATS.format(src="own")
    + """
SELECT m.amfi_code, coalesce(s.n_returns, 0) AS n_returns, s.var_95_pct, s.cvar_95_pct,
       s.mean_daily_return, s.std_daily_return
FROM fund_master m LEFT JOIN stats s USING (amfi_code)"""
)

ROLLING_SHARPE_SQL = (
    "WITH "
    + _PANEL.format(schemes="fund_master")
    + """,
funds AS (SELECT amfi_code, scheme_name FROM fund_master ORDER BY row_id LIMIT 5),
r AS (SELECT p.amfi_code, f.scheme_name, p.date, p.daily_return FROM panel p JOIN funds f USING (amfi_code)),
s AS (
  SELECT amfi_code, scheme_name, date,
         count(daily_return) OVER w AS n, avg(daily_return) OVER w AS m, stddev_samp(daily_return) OVER w AS sd
  FROM r WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
),
scored AS (SELECT *, CASE WHEN n = 90 AND sd <> 0 THEN m / sd * sqrt(252) END AS rolling_sharpe FROM s)
SELECT amfi_code, scheme_name, date, rolling_sharpe FROM scored
WHERE date IN (SELECT date FROM scored GROUP BY date HAVING bool_and(rolling_sharpe IS NOT NULL))"""
)

RETURN_CORRELATION_SQL = (
    "WITH ten AS (SELECT amfi_code FROM fund_master ORDER BY row_id LIMIT 10), "
    + _PANEL.format(schemes="ten")
    + """
SELECT a.amfi_code AS scheme_a, b.amfi_code AS scheme_b,
       covar_samp(a.daily_return, b.daily_return)
         / nullif(stddev_samp(a.daily_return) * stddev_samp(b.daily_return), 0) AS correlation
FROM panel a JOIN panel b USING (date)
GROUP BY a.amfi_code, b.amfi_code"""
)

PORTFOLIO_HHI_SQL = """
WITH last AS (
  SELECT amfi_code, arg_max(weight_pct, (portfolio_date, row_id)) AS w
  FROM portfolio_holdings GROUP BY amfi_code
)
SELECT l.amfi_code, m.scheme_name, m.fund_house, m.category, pow(l.w / 100.0, 2) AS hhi
FROM last l LEFT JOIN fund_master m USING (amfi_code)
"""

_LATEST = """
latest AS (
  SELECT h.* FROM portfolio_holdings h
  WHERE h.portfolio_date = (SELECT max(portfolio_date) FROM portfolio_holdings x WHERE x.amfi_code = h.amfi_code)
)"""

LATEST_HOLDINGS_SQL = "WITH " + _LATEST + "\nSELECT row_id, amfi_code, portfolio_date, sector, weight_pct FROM latest"

SECTOR_HHI_SQL = (
    "WITH "
    + _LATEST
    + """,
s AS (SELECT amfi_code, portfolio_date, sector, sum(weight_pct) AS w FROM latest GROUP BY ALL)
SELECT amfi_code, portfolio_date, count(*) AS n_sectors, sum(pow(w / 100.0, 2)) AS hhi FROM s
GROUP BY amfi_code, portfolio_date"""
)

SECTOR_ALLOCATION_SQL = """
WITH t AS (SELECT sector, sum(weight_pct) AS total_weight FROM portfolio_holdings
           WHERE sector IS NOT NULL GROUP BY sector)
SELECT sector, total_weight, total_weight / nullif(sum(total_weight) OVER (), 0) AS share FROM t
"""

TOP_FUNDS_BY_CVAR_SQL = (
    "WITH report AS ("
    + VAR_CVAR_REPORT_SQL
    + """)
SELECT CAST(row_number() OVER (ORDER BY cvar_95_pct DESC NULLS LAST, amfi_code) AS INTEGER) AS rank,
       amfi_code, scheme_name, fund_house, var_95_pct, cvar_95_pct
FROM report ORDER BY cvar_95_pct DESC NULLS LAST, amfi_code LIMIT 10"""
)

TOP_FUNDS_BY_HHI_SQL = (
    "WITH report AS ("
    + PORTFOLIO_HHI_SQL
    + """)
SELECT CAST(row_number() OVER (ORDER BY hhi DESC NULLS LAST, amfi_code) AS INTEGER) AS rank,
       amfi_code, scheme_name, fund_house, category, hhi
FROM report ORDER BY hhi DESC NULLS LAST, amfi_code LIMIT 10"""
)

HOUSE_RISK_SUMMARY_SQL = (
    "WITH report AS ("
    + VAR_CVAR_REPORT_SQL
    + """)
SELECT fund_house, count(*) AS schemes, count(var_95_pct) AS schemes_with_returns,
       avg(var_95_pct) AS avg_var_95, min(cvar_95_pct) AS worst_cvar_95
FROM report GROUP BY fund_house"""
)

NAV_RISK_METRICS_SQL = (
    "WITH "
    + _OWN
    + """,
latest_obs AS (SELECT amfi_code, max(date) AS as_of_date, arg_max(nav, date) AS last_nav FROM ov GROUP BY amfi_code),
base AS (
  SELECT a.amfi_code, arg_max(o.nav, o.date) AS base_nav
  FROM latest_obs a JOIN ov o ON o.amfi_code = a.amfi_code AND o.date <= a.as_of_date - INTERVAL 365 DAY
  GROUP BY a.amfi_code
),
vol AS (SELECT amfi_code, stddev_samp(daily_return) * sqrt(252) AS vol_ann FROM own GROUP BY amfi_code),
dd AS (
  SELECT amfi_code, min(nav / peak - 1) AS max_drawdown FROM (
    SELECT amfi_code, nav, max(nav) OVER (PARTITION BY amfi_code ORDER BY date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM ov) GROUP BY amfi_code
)
SELECT a.amfi_code, a.as_of_date, a.last_nav / b.base_nav - 1 AS return_1yr, vol.vol_ann, dd.max_drawdown
FROM latest_obs a LEFT JOIN base b USING (amfi_code) LEFT JOIN vol USING (amfi_code) LEFT JOIN dd USING (amfi_code)"""
)

# Published performance text read as plain decimals.
_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"

FUND_LEADERBOARD_SQL = (
    "WITH "
    + _OWN
    + ","
    + _VAR_STATS.format(src="own")
    + ","
    + _LATEST
    + """,
sec AS (SELECT amfi_code, sector, sum(weight_pct) AS w FROM latest GROUP BY ALL),
hhi AS (SELECT amfi_code, sum(pow(w / 100.0, 2)) AS hhi FROM sec GROUP BY amfi_code),
perf AS (
  SELECT amfi_code,
         arg_min_null(""" + _NUM.format(c="sharpe_ratio") + """, row_id) AS sharpe_ratio,
         arg_min_null(""" + _NUM.format(c="return_5yr_pct") + """, row_id) AS return_5yr_pct
  FROM scheme_performance GROUP BY amfi_code
)
SELECT CAST(row_number() OVER (ORDER BY p.sharpe_ratio DESC NULLS LAST, m.amfi_code) AS INTEGER) AS rank,
       m.amfi_code, m.scheme_name, p.sharpe_ratio, p.return_5yr_pct, s.var_95_pct, s.cvar_95_pct, h.hhi
FROM fund_master m LEFT JOIN perf p USING (amfi_code) LEFT JOIN stats s USING (amfi_code)
LEFT JOIN hhi h USING (amfi_code)"""
)


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every peak-to-trough-to-recovery episode of each scheme's NAV."""
    return risk.drawdown_episodes(read_table(spark, root, "nav_history"))


DRAWDOWN_EPISODES_SQL = (
    "WITH "
    + _OWN
    + """,
marked AS (
  SELECT amfi_code, date, nav,
         coalesce(nav >= max(nav) OVER (PARTITION BY amfi_code ORDER BY date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS high
  FROM ov
),
tagged AS (
  SELECT *, max(CASE WHEN high THEN date END) OVER (PARTITION BY amfi_code ORDER BY date
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_date
  FROM marked
),
highs AS (
  SELECT amfi_code, date AS peak_date, nav AS peak_nav,
         lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS recovery_date
  FROM marked WHERE high
),
troughs AS (
  SELECT amfi_code, peak_date, arg_min(date, (nav, date)) AS trough_date, min(nav) AS trough_nav
  FROM tagged WHERE NOT high GROUP BY amfi_code, peak_date
)
SELECT t.amfi_code, t.peak_date, h.peak_nav, t.trough_date, t.trough_nav, t.trough_nav / h.peak_nav - 1 AS depth,
       h.recovery_date, CAST(t.trough_date - t.peak_date AS INTEGER) AS days_to_trough,
       CAST(h.recovery_date - t.peak_date AS INTEGER) AS days_to_recover
FROM troughs t JOIN highs h USING (amfi_code, peak_date)"""
)


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of every possible 1-, 3- and 5-year holding period per scheme."""
    return risk.rolling_returns(quality.clean_nav_history(read_table(spark, root, "nav_history"), by_rows=True))


ROLLING_RETURNS_SQL = """
WITH d AS (SELECT amfi_code, date, max(nav) FILTER (WHERE NOT isnan(nav)) AS nav FROM nav_history GROUP BY ALL),
b AS (SELECT amfi_code, min(date) AS lo, max(date) AS hi FROM d GROUP BY amfi_code),
g AS (SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
prices AS (
  SELECT g.amfi_code, g.date, p.nav
  FROM g ASOF JOIN (SELECT * FROM d WHERE nav IS NOT NULL) p ON p.amfi_code = g.amfi_code AND p.date <= g.date
),
held AS (
  SELECT e.amfi_code, y.years, e.nav, s.nav AS start, pow(e.nav / s.nav, 1.0 / y.years) - 1 AS r
  FROM prices e CROSS JOIN (VALUES (1), (3), (5)) y(years)
  JOIN prices s ON s.amfi_code = e.amfi_code AND s.date = e.date - 365 * y.years
  WHERE e.nav > 0 AND s.nav > 0
)
SELECT amfi_code, years, count(*) AS periods, min(r) AS worst_return, median(r) AS median_return, avg(r) AS mean_return,
       max(r) AS best_return, avg(CASE WHEN nav < start THEN 1.0 ELSE 0.0 END) AS loss_share
FROM held GROUP BY ALL
"""
