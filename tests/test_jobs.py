"""Batch jobs: written outputs round-trip, reruns replace outputs whole, the NAV store resumes."""

import datetime as dt

from pyspark.sql import functions as F

from fundscope.plans import analytics_job, catalog_jobs, nav_store, quality_jobs
from fundscope.sources import read_table
from fundscope.sources.storage import OutputRun, latest_manifest, read_output
from tests.compare import data_dir


def test_output_run_round_trip_and_rerun(spark, scratch):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    first = OutputRun(spark, scratch)
    first.write("t", df)
    first.commit()
    second = OutputRun(spark, scratch)
    second.write("t", df.where("id < 2"))
    # An uncommitted run is invisible.
    assert read_output(spark, scratch, "t").count() == 5
    second.commit()
    assert sorted(r.v for r in read_output(spark, scratch, "t").collect()) == [0, 2]
    assert latest_manifest(spark, scratch).first().run_id == second.run_id


def test_data_quality_outputs_add_up(spark, scratch):
    root = data_dir("sf0.001")
    summary = {(r.table_name, r.metric): r.value for r in quality_jobs.run_data_quality(spark, root, scratch).collect()}
    assert len(summary) == 21
    clean = read_output(spark, scratch, "clean_transactions").count()
    rejected = read_output(spark, scratch, "rejected_transactions").count()
    loaded = read_table(spark, root, "investor_transactions").count()
    assert clean + rejected == loaded == summary[("investor_transactions", "rows_loaded")]
    assert summary[("investor_transactions", "rows_clean")] == clean
    assert read_output(spark, scratch, "clean_nav_history").count() == summary[("nav_history", "rows_final")]


def test_cleaning_twice_changes_nothing(spark):
    from fundscope.operators.quality import clean_nav_history

    once = quality_jobs.clean_nav_history(spark, data_dir("sf0.001"))
    twice = clean_nav_history(once.drop("is_filled"))
    key = ["amfi_code", "date", "nav"]
    assert sorted(map(tuple, twice.select(key).collect())) == sorted(map(tuple, once.select(key).collect()))


def test_analytics_run_writes_what_it_reports(spark, scratch):
    root = data_dir("sf0.001")
    counts = {r.output_name: r.row_count for r in analytics_job.run_advanced_analytics(spark, root, scratch).collect()}
    assert set(counts) == {"var_cvar_report", "rolling_sharpe", "cohort_summary", "sip_continuity", "portfolio_hhi"}
    for name, n in counts.items():
        assert read_output(spark, scratch, name).count() == n


def test_catalog_registers_typed_views(spark, scratch):
    root = data_dir("sf0.001")
    sizes = {r.table_name: (r.row_count, r.column_count) for r in catalog_jobs.run_load_catalog(spark, root, scratch).collect()}
    assert len(sizes) == 10
    assert dict(spark.table("monthly_sip_inflows").dtypes)["month"] == "date"
    assert spark.table("nav_history").where(F.isnan("nav")).count() == 0


def test_catalog_fails_on_missing_folder(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        catalog_jobs.run_load_catalog(spark, f"{scratch}/no-such-folder", f"{scratch}/out")


def test_nav_store_resumes_and_reapplies_idempotently(spark, scratch):
    nav = read_table(spark, data_dir("sf0.001"), "nav_history")
    early = nav.where(F.col("date") < "2023-01-01")
    nav_store.run_upsert(spark, early, scratch)
    # Reapplying an already merged month leaves the store unchanged.
    jan = nav.where((F.col("date") >= "2022-01-01") & (F.col("date") < "2022-02-01"))
    before = nav_store.read_store(spark, scratch).count()
    nav_store.merge_batch(spark, scratch, jan)
    assert nav_store.read_store(spark, scratch).count() == before
    # A restart over the full table only merges the months not yet committed.
    store = nav_store.run_upsert(spark, nav, scratch)
    want = nav.where(F.col("nav").isNotNull() & ~F.isnan("nav")).select("amfi_code", "date").distinct().count()
    assert store.count() == want
    assert store.groupBy("amfi_code", "date").count().where("count > 1").count() == 0


def test_nav_store_accepts_corrections_and_skips_only_identical_batches(spark, scratch):
    def nav(*rows):
        return spark.createDataFrame([(c, dt.date.fromisoformat(day), v) for c, day, v in rows], nav_store.STORE_SCHEMA)

    def content():
        return sorted((r.amfi_code, r.date.isoformat(), r.nav) for r in nav_store.read_store(spark, scratch).collect())

    nav_store.run_upsert(spark, nav((1, "2024-01-02", 10.0), (1, "2024-01-03", 11.0)), scratch)
    # A corrected value and a new day in a month already merged, and a month without any usable value.
    later = nav(
        (1, "2024-01-02", 10.5), (1, "2024-01-04", 12.0), (1, "2024-02-01", None), (2, "2024-02-02", float("nan")), (1, "2024-03-01", 13.0)
    )
    nav_store.run_upsert(spark, later, scratch)
    want = [(1, "2024-01-02", 10.5), (1, "2024-01-03", 11.0), (1, "2024-01-04", 12.0), (1, "2024-03-01", 13.0)]
    assert content() == want
    versions = nav_store.current_versions(spark, scratch)
    nav_store.run_upsert(spark, later, scratch)
    assert nav_store.current_versions(spark, scratch) == versions
    nav_store.run_upsert(spark, nav((1, "2024-02-01", 12.5)), scratch)
    assert content() == sorted([*want, (1, "2024-02-01", 12.5)])


def test_catalog_fails_on_missing_table_or_column(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from fundscope.sources import TABLES

    root = f"{scratch}/tables"
    source = data_dir("sf0.001")
    for name in TABLES:
        if name == "industry_folio_count":
            continue  # left out on purpose
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "nav_history":
            df = df.drop("nav")
        df.write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(AnalysisException):
        catalog_jobs.run_load_catalog(spark, root, f"{scratch}/out")
    spark.read.parquet(f"{source}/industry_folio_count.parquet").write.parquet(f"{root}/industry_folio_count.parquet")
    with pytest.raises(AnalysisException):
        catalog_jobs.run_load_catalog(spark, root, f"{scratch}/out2")


def test_command_line_writes_a_report(spark, scratch):
    from fundscope.__main__ import main

    out = f"{scratch}/continuity"
    assert main(["run", "sip_continuity", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["investor_id", "sip_count", "avg_gap_days", "at_risk"]
    from fundscope.plans import investor_reports

    assert written.count() == investor_reports.sip_continuity(spark, data_dir("sf0.001")).count()
