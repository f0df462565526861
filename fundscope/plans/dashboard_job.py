"""Nightly refresh of the tables that the dashboard's pages show on opening."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import funds
from fundscope.plans import fund_reports, industry_reports, investor_reports, market_reports
from fundscope.sources import OutputRun, output_root, read_table
from fundscope.sources.catalog import TABLES
from fundscope.sources.storage import latest_manifest

log = logging.getLogger(__name__)


def opening_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard of all schemes: nothing is sliced when a page opens."""
    return funds.fund_scorecard(read_table(spark, root, "scheme_performance"))


# Each output with its report and the tables that it reads.
OUTPUTS = {
    "industry_kpis": (industry_reports.industry_kpis, ["aum_by_fund_house", "monthly_sip_inflows", "industry_folio_count", "fund_master"]),
    "industry_aum_trend": (industry_reports.industry_aum_trend, ["aum_by_fund_house"]),
    "aum_by_house_latest": (industry_reports.aum_by_house_latest, ["aum_by_fund_house"]),
    "slicer_options": (fund_reports.slicer_options, ["scheme_performance", "investor_transactions"]),
    "fund_scorecard": (opening_scorecard, ["scheme_performance"]),
    "risk_return_points": (fund_reports.risk_return_points, ["scheme_performance"]),
    "top_states_by_amount": (investor_reports.top_states_by_amount, ["investor_transactions"]),
    "transaction_type_split": (investor_reports.transaction_type_split, ["investor_transactions"]),
    "avg_sip_by_age": (investor_reports.avg_sip_by_age, ["investor_transactions"]),
    "monthly_transaction_volume": (investor_reports.monthly_transaction_volume, ["investor_transactions"]),
    "sip_vs_index": (market_reports.sip_vs_index, ["monthly_sip_inflows", "benchmark_indices"]),
    "category_inflow_matrix": (industry_reports.category_inflow_matrix, ["category_inflows"]),
    "top_categories_fiscal_year": (industry_reports.top_categories_fiscal_year, ["category_inflows"]),
}


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """Digest of a table's declared columns: equal rows, in any order and files, give the same version.

    Two independent sums of row hashes and the row count; one pass that shuffles one row per task.
    """
    columns = [c for c, _ in TABLES[name]]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")) for seed in (1, 2)]
    return "-".join(str(v) for v in read_table(spark, root, name).agg(F.count("*"), *hashes).first())


def refresh_dashboard(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Bring all outputs below ``out_root`` up to date and return (output_name, row_count).

    An output is computed again only if a table that it reads has changed since it
    was last written. All outputs, kept and new, are named in one manifest, so a
    stopped refresh leaves those of the run before.
    """
    names = sorted({t for _, tables in OUTPUTS.values() for t in tables})
    versions = {n: table_version(spark, root, n) for n in names}
    committed = spark._jvm.org.apache.hadoop.fs.Path(f"{out_root.rstrip('/')}/_commits")
    before = {}
    if committed.getFileSystem(spark._jsc.hadoopConfiguration()).exists(committed):
        before = {r["output_name"]: r["path"] for r in latest_manifest(spark, out_root).collect()}
    known = {r["table_name"]: r["version"] for r in spark.read.parquet(before["_versions"]).collect()} if before else {}
    run = OutputRun(spark, out_root)
    for name, (report, tables) in OUTPUTS.items():
        if name in before and all(known.get(t) == versions[t] for t in tables):
            run.keep(name, before[name])
        else:
            log.info("dashboard_refresh_run: computing %s", name)
            run.write(name, report(spark, root))
    run.write("_versions", spark.createDataFrame(sorted(versions.items()), "table_name string, version string").coalesce(1))
    return run.commit().where("output_name != '_versions'").select("output_name", "row_count")


def dashboard_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard entry point: refreshes its tables under the session's checkpoint folder and returns their row counts."""
    return refresh_dashboard(spark, root, output_root(spark, "dashboard_refresh_run", root))


_SQL = {
    "industry_kpis": industry_reports.INDUSTRY_KPIS_SQL,
    "industry_aum_trend": industry_reports.INDUSTRY_AUM_TREND_SQL,
    "aum_by_house_latest": industry_reports.AUM_BY_HOUSE_LATEST_SQL,
    "slicer_options": fund_reports.SLICER_OPTIONS_SQL,
    "fund_scorecard": "SELECT * FROM scheme_performance",
    "risk_return_points": fund_reports.RISK_RETURN_POINTS_SQL,
    "top_states_by_amount": investor_reports.TOP_STATES_BY_AMOUNT_SQL,
    "transaction_type_split": investor_reports.TRANSACTION_TYPE_SPLIT_SQL,
    "avg_sip_by_age": investor_reports.AVG_SIP_BY_AGE_SQL,
    "monthly_transaction_volume": investor_reports.MONTHLY_TRANSACTION_VOLUME_SQL,
    "sip_vs_index": market_reports.SIP_VS_INDEX_SQL,
    "category_inflow_matrix": industry_reports.CATEGORY_INFLOW_MATRIX_SQL,
    "top_categories_fiscal_year": industry_reports.TOP_CATEGORIES_FISCAL_YEAR_SQL,
}
DASHBOARD_REFRESH_RUN_SQL = " UNION ALL ".join(f"SELECT '{n}' AS output_name, count(*) AS row_count FROM ({sql})" for n, sql in _SQL.items())
