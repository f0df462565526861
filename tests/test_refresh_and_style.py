"""Dashboard refresh, cleaning outputs, style mixes and correlation without a common date, on made-up tables."""

import datetime as dt
import os

import numpy as np
import pytest

from fundscope.operators import risk, style
from fundscope.plans import dashboard_job, quality_jobs
from fundscope.sources import read_output
from fundscope.sources.catalog import TABLES
from fundscope.sources.storage import latest_manifest, output_root
from tests.frames import d, frame, master


@pytest.fixture()
def small(spark, scratch):
    """A copy of the smallest test tables that a test may change."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def paths(spark, out):
    return {r["output_name"]: r["path"] for r in latest_manifest(spark, out).collect()}


def test_refresh_recomputes_only_what_depends_on_a_changed_table(spark, small):
    out = f"{small}/out"
    first = {r[0]: r[1] for r in dashboard_job.refresh_dashboard(spark, small, out).collect()}
    assert set(first) == set(dashboard_job.OUTPUTS)
    before = paths(spark, out)
    row = spark.createDataFrame([("2030-01", 1.5, None)], "month string, sip_inflow_crore double, active_sip_accounts_crore double")
    row.write.mode("append").parquet(f"{small}/monthly_sip_inflows.parquet")
    second = {r[0]: r[1] for r in dashboard_job.refresh_dashboard(spark, small, out).collect()}
    after = paths(spark, out)
    assert {n for n in first if before[n] != after[n]} == {"industry_kpis", "sip_vs_index"}
    assert second["sip_vs_index"] == first["sip_vs_index"] + 1
    assert read_output(spark, out, "sip_vs_index").count() == second["sip_vs_index"]


def test_a_stopped_refresh_leaves_the_outputs_of_the_run_before(spark, small, monkeypatch):
    out = f"{small}/out"
    dashboard_job.refresh_dashboard(spark, small, out)
    before = paths(spark, out)
    spark.createDataFrame([("2030-01", 1.5, None)], "month string, sip_inflow_crore double, active_sip_accounts_crore double").write.mode("append").parquet(
        f"{small}/monthly_sip_inflows.parquet"
    )

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setitem(dashboard_job.OUTPUTS, "sip_vs_index", (stop, ["monthly_sip_inflows", "benchmark_indices"]))
        with pytest.raises(RuntimeError, match="stopped"):
            dashboard_job.refresh_dashboard(spark, small, out)
    assert paths(spark, out) == before
    dashboard_job.refresh_dashboard(spark, small, out)
    assert paths(spark, out)["sip_vs_index"] != before["sip_vs_index"]


def test_clean_and_rejected_transactions_are_tables_of_their_own(spark, small):
    checked = quality_jobs.clean_investor_transactions(spark, small)
    out = output_root(spark, "clean_investor_transactions", small)
    clean, rejected = (read_output(spark, out, n) for n in ("clean_transactions", "rejected_transactions"))
    assert clean.where("size(reasons) > 0").isEmpty() and rejected.where("size(reasons) = 0").isEmpty()
    assert clean.count() + rejected.count() == checked.count() and not rejected.isEmpty()


def test_outlier_schemes_are_logged_by_name(spark, small, caplog):
    with caplog.at_level("INFO"):
        quality_jobs.clean_scheme_performance(spark, small)
    written = read_output(spark, output_root(spark, "clean_scheme_performance", small), "return_outliers")
    names = [r["scheme_name"] for r in written.select("scheme_name").distinct().orderBy("scheme_name").limit(3).collect()]
    assert names and all(n in caplog.text for n in names)


def test_transactions_without_resubmissions_and_these_make_up_the_input(spark, small):
    again = quality_jobs.resubmitted_transactions(spark, small)
    kept = read_output(spark, output_root(spark, "resubmitted_transactions", small), "transactions")
    raw = spark.read.parquet(f"{small}/investor_transactions.parquet")
    assert kept.columns == [c for c, _ in TABLES["investor_transactions"]]
    assert kept.count() + again.count() == raw.count() and kept.join(again, "row_id").isEmpty()


def test_style_mix_recovers_a_made_up_mix(spark):
    draw, days = np.random.default_rng(8), 300
    steps = draw.normal(0, [0.01, 0.012, 0.015, 0.003, 0.0002], (days, 5))
    mixes = {1: [0.5, 0, 0.2, 0.3, 0], 2: [0, 0, 0, 0, 1], 3: [0.2] * 5}
    dates = [d("2024-01-01") + dt.timedelta(days=i) for i in range(days)]
    spellings = ["NIFTY 50 TRI", "Nifty Midcap150 TRI", "nifty smallcap 250 tri", "Gilt Index", "Liquid Debt Index"]
    totals = [(day, name, float(v)) for name, s in zip(spellings, steps.T) for day, v in zip(dates, 100 * np.cumprod(1 + s))]
    totals += [(dates[0], "Other", 5.0), (dates[5], "Gilt Index", None)]
    navs = [{"amfi_code": c, "date": day, "nav": float(v)} for c, m in mixes.items() for day, v in zip(dates, 10 * np.cumprod(1 + steps @ m))]
    nav = frame(spark, "nav_history", [*navs, *navs[:3], {"amfi_code": 9, "date": dates[0], "nav": 1.0}])
    found = style.style_mix(nav, spark.createDataFrame(totals, "date date, index_name string, tri_value double")).collect()
    weights = {c: [next(r["weight"] for r in found if (r["amfi_code"], r["index_name"]) == (c, i)) for i in style.INDICES] for c in mixes}
    assert len(found) == 15
    for code, mix in mixes.items():
        assert weights[code] == pytest.approx(mix, abs=1e-4)
        assert min(weights[code]) >= 0 and sum(weights[code]) == pytest.approx(1)
    assert all(r["residual"] < 1e-7 and r["n_returns"] == days - 1 for r in found)


def test_correlation_of_schemes_without_a_common_date_is_null(spark):
    nav = frame(spark, "nav_history", [{"amfi_code": 1, "date": d("2024-01-01"), "nav": 1.0}, {"amfi_code": 2, "date": d("2024-01-02"), "nav": 1.0}])
    found = risk.return_correlation(nav, master(spark, [1, 2, 3])).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, None), (1, 2, None), (2, 1, None), (2, 2, None)]
