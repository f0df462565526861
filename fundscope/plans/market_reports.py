"""Benchmark and NAV trend tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import market
from fundscope.sources import read_table


def monthly_index_close(spark: SparkSession, root: str, index_name: str = "NIFTY50") -> DataFrame:
    """Last available close of an index in each month."""
    return market.monthly_index_close(read_table(spark, root, "benchmark_indices"), index_name)


def sip_vs_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly SIP inflow beside the month's last NIFTY50 close."""
    return market.sip_vs_index(
        read_table(spark, root, "monthly_sip_inflows"), read_table(spark, root, "benchmark_indices")
    )


def select_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """NIFTY50 rows if present, else every NIFTY-named index."""
    return market.select_benchmark(read_table(spark, root, "benchmark_indices"))


def rebase_benchmark(spark: SparkSession, root: str, amfi_code: int = 100001) -> DataFrame:
    """A scheme's NAV beside each selected index rebased to the scheme's first NAV."""
    return market.rebase_benchmark(
        read_table(spark, root, "nav_history"), read_table(spark, root, "benchmark_indices"), amfi_code
    )


def benchmark_overlay(spark: SparkSession, root: str, pattern: str = "Flexi Cap") -> DataFrame:
    """NAV of the scheme found by name pattern beside the unscaled NIFTY50 close."""
    return market.benchmark_overlay(
        read_table(spark, root, "nav_history"),
        read_table(spark, root, "fund_master"),
        read_table(spark, root, "benchmark_indices"),
        pattern,
    )


def nav_trend(spark: SparkSession, root: str, first: int = 2022, last: int = 2025) -> DataFrame:
    """Named NAV rows within an inclusive range of years."""
    return market.nav_trend(read_table(spark, root, "nav_history"), read_table(spark, root, "fund_master"), first, last)


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables registered as views under their names.
# ---------------------------------------------------------------------------

_MONTHLY_CLOSE = """
monthly_close AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
         arg_max(close_value, date) FILTER (WHERE close_value IS NOT NULL) AS close_value
  FROM benchmark_indices WHERE index_name = 'NIFTY50' GROUP BY 1
)"""

MONTHLY_INDEX_CLOSE_SQL = "WITH " + _MONTHLY_CLOSE + "\nSELECT * FROM monthly_close"

SIP_VS_INDEX_SQL = (
    "WITH "
    + _MONTHLY_CLOSE
    + """
SELECT CAST(strptime(s.month, '%Y-%m') AS DATE) AS month, s.sip_inflow_crore, c.close_value
FROM monthly_sip_inflows s LEFT JOIN monthly_close c ON c.month = CAST(strptime(s.month, '%Y-%m') AS DATE)"""
)

_SELECTED = """
selected AS (
  SELECT * FROM benchmark_indices
  WHERE CASE WHEN EXISTS (SELECT 1 FROM benchmark_indices WHERE index_name = 'NIFTY50')
             THEN index_name = 'NIFTY50' ELSE lower(index_name) LIKE '%nifty%' END
)"""

SELECT_BENCHMARK_SQL = "WITH " + _SELECTED + "\nSELECT date, index_name, close_value FROM selected"

REBASE_BENCHMARK_SQL = (
    "WITH "
    + _SELECTED
    + """,
s AS (SELECT DISTINCT date, nav AS value FROM nav_history
      WHERE amfi_code = 100001 AND nav IS NOT NULL AND NOT isnan(nav)),
first_nav AS (SELECT arg_min(value, date) AS v FROM s),
b AS (SELECT DISTINCT index_name, date, close_value FROM selected WHERE close_value IS NOT NULL),
first_close AS (SELECT index_name, arg_min(close_value, date) AS c FROM b GROUP BY index_name)
SELECT 'scheme' AS series, date, value FROM s
UNION ALL
SELECT b.index_name AS series, b.date, b.close_value * f.v / fc.c AS value
FROM b JOIN first_close fc USING (index_name) CROSS JOIN first_nav f WHERE f.v IS NOT NULL"""
)

BENCHMARK_OVERLAY_SQL = """
WITH chosen AS (
  SELECT amfi_code FROM fund_master WHERE regexp_matches(scheme_name, 'Flexi Cap') ORDER BY row_id LIMIT 1
)
SELECT DISTINCT 'scheme' AS series, date, nav AS value FROM nav_history
WHERE amfi_code IN (SELECT amfi_code FROM chosen) AND nav IS NOT NULL AND NOT isnan(nav)
UNION ALL
SELECT DISTINCT 'NIFTY50' AS series, date, close_value AS value FROM benchmark_indices
WHERE index_name = 'NIFTY50' AND close_value IS NOT NULL
"""

NAV_TREND_SQL = """
SELECT n.amfi_code, n.date, CASE WHEN isnan(n.nav) THEN NULL ELSE n.nav END AS nav,
       m.scheme_name, m.fund_house, m.category, m.plan
FROM nav_history n LEFT JOIN fund_master m USING (amfi_code)
WHERE n.date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
"""


def benchmark_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Tracking error and excess return of every scheme against the total return series of its own benchmark."""
    return market.benchmark_tracking(
        read_table(spark, root, "nav_history"),
        read_table(spark, root, "fund_master"),
        read_table(spark, root, "benchmark_total_returns"),
    )


BENCHMARK_TRACKING_SQL = """
WITH names AS (
  SELECT upper(replace(index_name, ' ', '')) AS plain, min(index_name) AS index_name FROM benchmark_total_returns GROUP BY 1
),
s AS (SELECT m.amfi_code, m.benchmark, n.index_name
      FROM fund_master m LEFT JOIN names n ON n.plain = upper(replace(m.benchmark, ' ', ''))),
v AS (SELECT DISTINCT amfi_code, date, nav FROM nav_history WHERE nav > 0 AND isfinite(nav)),
i AS (SELECT DISTINCT index_name, date, tri_value FROM benchmark_total_returns WHERE tri_value > 0 AND isfinite(tri_value)),
r AS (
  SELECT amfi_code, nav / lag(nav) OVER w - tri_value / lag(tri_value) OVER w AS active
  FROM s JOIN v USING (amfi_code) JOIN i USING (index_name, date) WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
)
SELECT s.amfi_code, s.benchmark, s.index_name, count(active) AS n_returns,
       stddev_samp(active) * sqrt(252) AS tracking_error, avg(active) * 252 AS excess_return
FROM s LEFT JOIN r USING (amfi_code) GROUP BY ALL
"""
