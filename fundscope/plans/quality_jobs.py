"""Cleaning jobs and data-quality checks over the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import quality as q
from fundscope.sources import OutputRun, output_root, read_table
from fundscope.sources.storage import publish

log = logging.getLogger(__name__)


def clean_nav_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated, calendar-filled NAV history (one row per scheme and day), log its counts, return it."""
    raw = read_table(spark, root, "nav_history")
    clean = publish(spark, root, "clean_nav_history", q.clean_nav_history(raw, by_rows=True))
    log.info("clean_nav_history: %s", q.nav_metrics(raw, clean).first().asDict())
    return clean


def _write_checked(run: OutputRun, raw: DataFrame) -> DataFrame:
    """Write clean and rejected transactions as two tables; return all of them with ``is_clean``."""
    names = {True: "clean_transactions", False: "rejected_transactions"}
    sides = run.write_split("checked_transactions", q.check_transactions(raw), "is_clean", names)
    return sides[True].withColumn("is_clean", F.lit(True)).unionByName(sides[False].withColumn("is_clean", F.lit(False)))


def clean_investor_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write clean transactions and rejected ones with their reasons, log the counts, return every transaction with its checks."""
    run = OutputRun(spark, output_root(spark, "clean_investor_transactions", root))
    checked = _write_checked(run, read_table(spark, root, "investor_transactions"))
    run.commit()
    log.info("clean_investor_transactions: %s", q.transaction_metrics(checked).first().asDict())
    return checked


def clean_scheme_performance(spark: SparkSession, root: str, named: int = 20) -> DataFrame:
    """Write performance rows with numeric metrics and quality flags, and the return outliers; log both; return the rows.

    The log names the first ``named`` outlier schemes of each return column; the
    written ``return_outliers`` table holds all of them.
    """
    raw = read_table(spark, root, "scheme_performance")
    run = OutputRun(spark, output_root(spark, "clean_scheme_performance", root))
    flagged = run.write("clean_scheme_performance", q.flag_performance(raw))
    outliers = run.write("return_outliers", q.return_outliers(raw))
    run.commit()
    log.info("clean_scheme_performance: %s", q.performance_metrics(raw, flagged).first().asDict())
    for metric in q.RETURN_METRICS:
        schemes = outliers.where(F.col("metric") == metric).select("scheme_name").distinct().orderBy("scheme_name").limit(named)
        log.info("outliers in %s: %s", metric, ", ".join(r["scheme_name"] for r in schemes.collect()) or "none")
    return flagged


def return_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Schemes whose published 1-, 3- or 5-year return is an outlier, with the limits it breaks."""
    return q.return_outliers(read_table(spark, root, "scheme_performance"))


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Scheme codes used by NAV, performance, transaction or holding rows that the master lacks."""
    tables = {
        n: read_table(spark, root, n).select("amfi_code")
        for n in ("nav_history", "scheme_performance", "investor_transactions", "portfolio_holdings")
    }
    return q.orphan_codes(read_table(spark, root, "fund_master"), tables)


def resubmitted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the transactions without those submitted again; return the latter, each with its original."""
    raw = read_table(spark, root, "investor_transactions")
    run = OutputRun(spark, output_root(spark, "resubmitted_transactions", root))
    again = run.write("resubmissions", q.resubmissions(raw))
    run.write("transactions", raw.join(again.select("row_id"), "row_id", "left_anti").select(raw.columns))
    run.commit()
    return again


def run_data_quality(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Clean the three raw tables into ``out_root`` and return the combined quality counts.

    Writes, as one committed run: the cleaned NAV table; transactions split
    into clean rows and quarantined rows with their reasons; the
    flagged performance table; and the summary, also as a CSV report. Counts
    are taken from the written tables, so they describe exactly what was
    written. A rerun writes a new run and replaces every output whole.
    """
    run = OutputRun(spark, out_root)
    raw_nav = read_table(spark, root, "nav_history")
    raw_txn = read_table(spark, root, "investor_transactions")
    raw_perf = read_table(spark, root, "scheme_performance")

    nav = run.write("clean_nav_history", q.clean_nav_history(raw_nav, by_rows=True))
    checked = _write_checked(run, raw_txn)
    perf = run.write("flagged_scheme_performance", q.flag_performance(raw_perf))

    summary = (
        q.as_long_metrics("nav_history", q.nav_metrics(raw_nav, nav))
        .unionByName(q.as_long_metrics("investor_transactions", q.transaction_metrics(checked)))
        .unionByName(q.as_long_metrics("scheme_performance", q.performance_metrics(raw_perf, perf)))
    )
    written = run.write("dq_summary", summary.coalesce(1), csv_report=True)
    run.commit()
    return written


def data_quality_run(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning entry point: writes the cleaned tables under the session's checkpoint folder and returns the counts."""
    return run_data_quality(spark, root, output_root(spark, "data_quality_run", root))


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables registered as views under their names.
# ---------------------------------------------------------------------------

_NUM = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"

CLEAN_NAV_CTE = """
d AS (SELECT amfi_code, date, max(CASE WHEN isnan(nav) THEN NULL ELSE nav END) AS nav FROM nav_history GROUP BY ALL),
b AS (SELECT amfi_code, min(date) AS lo, max(date) AS hi FROM nav_history GROUP BY amfi_code),
g AS (SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
clean_nav AS (
  SELECT g.amfi_code, g.date,
         last_value(d.nav IGNORE NULLS) OVER (PARTITION BY g.amfi_code ORDER BY g.date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav,
         d.nav IS NULL AS is_filled
  FROM g LEFT JOIN d ON d.amfi_code = g.amfi_code AND d.date = g.date
)"""

CLEAN_NAV_HISTORY_SQL = "WITH " + CLEAN_NAV_CTE + "\nSELECT * FROM clean_nav"

CHECKED_CTE = (
    r"""
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(transaction_date AS DATE) END AS transaction_day,
         """
    + _NUM.format(c="amount_inr")
    + """ AS num
  FROM investor_transactions
),
r AS (
  SELECT *, list_filter([
      CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption')
           THEN 'transaction_type' END,
      CASE WHEN transaction_day IS NULL THEN 'transaction_date' END,
      CASE WHEN num IS NULL OR num <= 0 THEN 'amount_inr' END,
      CASE WHEN kyc_status IS NULL OR kyc_status NOT IN ('Pending', 'Rejected', 'Verified')
           THEN 'kyc_status' END], lambda x: x IS NOT NULL) AS reasons
  FROM c
),
checked AS (
  SELECT row_id, investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city_tier,
         age_group, gender, kyc_status, transaction_day, CASE WHEN num > 0 THEN num END AS amount, reasons,
         len(reasons) = 0 AS is_clean
  FROM r
)"""
)

CLEAN_INVESTOR_TRANSACTIONS_SQL = "WITH " + CHECKED_CTE + "\nSELECT * FROM checked"

_FLAGGED = (
    """
p AS (
  SELECT * REPLACE ("""
    + ", ".join(
        _NUM.format(c=c) + f" AS {c}"
        for c in ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "sharpe_ratio", "expense_ratio_pct"]
    )
    + """)
  FROM scheme_performance
),
qs AS (
  SELECT quantile_cont(return_1yr_pct, 0.25) AS a1, quantile_cont(return_1yr_pct, 0.75) AS b1,
         quantile_cont(return_3yr_pct, 0.25) AS a3, quantile_cont(return_3yr_pct, 0.75) AS b3,
         quantile_cont(return_5yr_pct, 0.25) AS a5, quantile_cont(return_5yr_pct, 0.75) AS b5
  FROM p
),
dup AS (SELECT amfi_code, count(*) > 1 AS is_dup FROM p GROUP BY amfi_code),
fl AS (
  SELECT p.*, list_filter([
      CASE WHEN expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5 THEN 'expense_ratio' END,
      CASE WHEN return_1yr_pct < a1 - 1.5 * (b1 - a1) OR return_1yr_pct > b1 + 1.5 * (b1 - a1) THEN 'return_1yr' END,
      CASE WHEN return_3yr_pct < a3 - 1.5 * (b3 - a3) OR return_3yr_pct > b3 + 1.5 * (b3 - a3) THEN 'return_3yr' END,
      CASE WHEN return_5yr_pct < a5 - 1.5 * (b5 - a5) OR return_5yr_pct > b5 + 1.5 * (b5 - a5) THEN 'return_5yr' END,
      CASE WHEN dup.is_dup THEN 'duplicate_code' END], lambda x: x IS NOT NULL) AS flags
  FROM p CROSS JOIN qs LEFT JOIN dup USING (amfi_code)
),
flagged AS (
  SELECT row_id, amfi_code, scheme_name, fund_house, category, plan, return_1yr_pct, return_3yr_pct,
         return_5yr_pct, sharpe_ratio, std_dev_ann_pct, max_drawdown_pct, expense_ratio_pct, aum_crore,
         morningstar_rating, risk_grade, flags, len(flags) > 0 AS is_flagged
  FROM fl
)"""
)

CLEAN_SCHEME_PERFORMANCE_SQL = "WITH " + _FLAGGED + "\nSELECT * FROM flagged"

RETURN_OUTLIERS_SQL = "WITH " + _FLAGGED + "\nSELECT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT 'return_{y}yr_pct' AS metric, row_id, amfi_code, scheme_name, return_{y}yr_pct AS value,
       a{y} - 1.5 * (b{y} - a{y}) AS lower_limit, b{y} + 1.5 * (b{y} - a{y}) AS upper_limit
FROM flagged CROSS JOIN qs WHERE list_contains(flags, 'return_{y}yr')"""
    for y in (1, 3, 5)
) + ")"

ORPHAN_REFERENCE_CHECK_SQL = """
SELECT 'nav_history' AS table_name, amfi_code, count(*) AS row_count FROM nav_history
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM fund_master) GROUP BY amfi_code
UNION ALL
SELECT 'scheme_performance', amfi_code, count(*) FROM scheme_performance
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM fund_master) GROUP BY amfi_code
UNION ALL
SELECT 'investor_transactions', amfi_code, count(*) FROM investor_transactions
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM fund_master) GROUP BY amfi_code
UNION ALL
SELECT 'portfolio_holdings', amfi_code, count(*) FROM portfolio_holdings
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM fund_master) GROUP BY amfi_code
"""

RESUBMITTED_TRANSACTIONS_SQL = """
SELECT row_id, original_row_id, investor_id, amfi_code, transaction_date, transaction_type, amount_inr FROM (
  SELECT *, min(row_id) OVER (PARTITION BY investor_id, transaction_date, amfi_code, transaction_type, amount_inr,
                                           state, city_tier, age_group, gender, kyc_status) AS original_row_id
  FROM investor_transactions
) WHERE row_id > original_row_id"""

_TEXT_FAIL = " + ".join(
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_NUM.format(c=c)}) IS NULL)"
    for c in ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "sharpe_ratio", "expense_ratio_pct"]
)

DATA_QUALITY_RUN_SQL = (
    "WITH "
    + CLEAN_NAV_CTE
    + ","
    + CHECKED_CTE
    + ","
    + _FLAGGED
    + """,
nav_m AS (
  SELECT (SELECT count(*) FROM nav_history) AS rows_loaded,
         (SELECT count(*) FROM nav_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_history)) AS duplicates_removed,
         count(*) FILTER (WHERE is_filled) AS rows_filled, count(*) AS rows_final,
         count(DISTINCT amfi_code) AS schemes
  FROM clean_nav
),
txn_m AS (
  SELECT count(*) AS rows_loaded, count(*) FILTER (WHERE is_clean) AS rows_clean,
         count(*) FILTER (WHERE NOT is_clean) AS rows_rejected,
         count(*) FILTER (WHERE list_contains(reasons, 'transaction_type')) AS rejected_transaction_type,
         count(*) FILTER (WHERE list_contains(reasons, 'transaction_date')) AS rejected_transaction_date,
         count(*) FILTER (WHERE list_contains(reasons, 'amount_inr')) AS rejected_amount_inr,
         count(*) FILTER (WHERE list_contains(reasons, 'kyc_status')) AS rejected_kyc_status
  FROM checked
),
perf_m AS (
  SELECT (SELECT count(*) FROM scheme_performance) AS rows_loaded, count(*) AS rows_final,
         count(*) FILTER (WHERE is_flagged) AS rows_flagged,
         (SELECT """
    + _TEXT_FAIL
    + """ FROM scheme_performance) AS numeric_failures,
         count(*) FILTER (WHERE list_contains(flags, 'expense_ratio')) AS expense_flags,
         count(*) FILTER (WHERE list_contains(flags, 'return_1yr')) AS return_1yr_flags,
         count(*) FILTER (WHERE list_contains(flags, 'return_3yr')) AS return_3yr_flags,
         count(*) FILTER (WHERE list_contains(flags, 'return_5yr')) AS return_5yr_flags,
         count(*) FILTER (WHERE list_contains(flags, 'duplicate_code')) AS duplicate_code_rows
  FROM flagged
)
SELECT 'nav_history' AS table_name, metric, CAST(value AS BIGINT) AS value
FROM (UNPIVOT nav_m ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL
SELECT 'investor_transactions', metric, CAST(value AS BIGINT) FROM (UNPIVOT txn_m ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL
SELECT 'scheme_performance', metric, CAST(value AS BIGINT) FROM (UNPIVOT perf_m ON COLUMNS(*) INTO NAME metric VALUE value)"""
)
