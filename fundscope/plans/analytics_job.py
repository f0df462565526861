"""Batch job for the risk and behaviour analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import investors as inv
from fundscope.operators import returns as ret
from fundscope.operators import risk
from fundscope.plans import fund_reports, industry_reports, investor_reports, market_reports, risk_reports
from fundscope.sources import OutputRun, output_root, read_table

# Reports people read directly also get a CSV copy.
CSV_REPORTS = {"var_cvar_report", "portfolio_hhi"}


def run_advanced_analytics(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Compute and write the VaR/CVaR report, rolling Sharpe, cohort summary, SIP continuity and HHI report.

    Reads the raw tables (never cleaned copies). The panel returns feed two
    outputs, so they are written once as a working table and both read the
    written copy. All outputs form one committed run under ``out_root``; a
    rerun replaces every output whole. Returns (output_name, row_count).
    """
    run = OutputRun(spark, out_root)
    nav = read_table(spark, root, "nav_history")
    master = read_table(spark, root, "fund_master")
    usable = inv.usable_transactions(read_table(spark, root, "investor_transactions"))
    holdings = read_table(spark, root, "portfolio_holdings")

    panel = run.write("_daily_returns_panel", ret.panel_returns(nav, master))
    outputs = {
        "var_cvar_report": risk.var_cvar_report(nav, master, returns=panel),
        "rolling_sharpe": risk.rolling_sharpe(nav, master, returns=panel),
        "cohort_summary": inv.cohort_summary(usable, master),
        "sip_continuity": inv.sip_continuity(usable),
        "portfolio_hhi": risk.last_line_hhi(holdings, master),
    }
    for name, df in outputs.items():
        run.write(name, df, csv_report=name in CSV_REPORTS)
    manifest = run.commit()
    return manifest.where(~manifest["output_name"].startswith("_")).select("output_name", "row_count")


def advanced_analytics_run(spark: SparkSession, root: str) -> DataFrame:
    """Analytics entry point: writes its reports under the session's checkpoint folder and returns their row counts."""
    return run_advanced_analytics(spark, root, output_root(spark, "advanced_analytics_run", root))


# The tables behind the fifteen charts of the exploratory report; one chart marks the peak of another's series.
EXPLORATORY_REPORTS = {
    "nav_trend": market_reports,
    "aum_growth_matrix": industry_reports,
    "sip_inflow_trend": industry_reports,
    "peak_sip_month": industry_reports,
    "category_inflow_matrix": industry_reports,
    "age_group_distribution": investor_reports,
    "sip_amount_distribution": investor_reports,
    "gender_distribution": investor_reports,
    "top_states_by_sip": investor_reports,
    "city_tier_distribution": investor_reports,
    "folio_growth": industry_reports,
    "return_correlation": risk_reports,
    "sector_allocation": risk_reports,
    "benchmark_overlay": market_reports,
    "risk_return_points": fund_reports,
    "active_sip_trend": industry_reports,
}


def run_exploratory_report(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the tables behind all charts of the exploratory report as one committed run; returns (output_name, row_count)."""
    run = OutputRun(spark, out_root)
    for name, module in EXPLORATORY_REPORTS.items():
        run.write(name, getattr(module, name)(spark, root))
    return run.commit().select("output_name", "row_count")


def eda_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Exploratory report entry point: writes its tables under the session's checkpoint folder and returns their row counts."""
    return run_exploratory_report(spark, root, output_root(spark, "eda_report_run", root))


EDA_REPORT_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({getattr(module, name.upper() + '_SQL')})"
    for name, module in EXPLORATORY_REPORTS.items()
)

ADVANCED_ANALYTICS_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("var_cvar_report", risk_reports.VAR_CVAR_REPORT_SQL),
        ("rolling_sharpe", risk_reports.ROLLING_SHARPE_SQL),
        ("cohort_summary", investor_reports.COHORT_SUMMARY_SQL),
        ("sip_continuity", investor_reports.SIP_CONTINUITY_SQL),
        ("portfolio_hhi", risk_reports.PORTFOLIO_HHI_SQL),
    ]
)
