"""Work is dealt out so that the memory of a task does not grow with the table."""

import contextlib
import io
import re

import pytest

from fundscope.operators import portfolio, recommend, relational, sips
from fundscope.operators.quality import check_transactions, clean_nav_history, nav_metrics, resubmissions
from fundscope.plans.catalog_jobs import profile_table
from fundscope.sources.storage import OutputRun
from fundscope.streaming import transactions as txn_streams
from fundscope.streaming.sources import read_arriving
from tests.frames import d, frame, master, txn


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.fixture()
def tables(spark, monkeypatch):
    """Six made-up transactions, two to a task, and two NAVs."""
    monkeypatch.setattr(relational, "ROWS_A_TASK", 2)
    rows = txn(spark, [{"investor_id": f"I{i % 2}", "amfi_code": 1 + i % 3, "transaction_date": "2024-01-02"} for i in range(6)])
    return rows, frame(spark, "nav_history", [{"amfi_code": 1, "date": d(day), "nav": 10.0} for day in ("2024-01-01", "2025-06-01")])


def test_recommendations_sum_offers_in_tasks_that_follow_the_rows(spark, tables):
    assert "hashpartitioning(investor_id" in (plan := _plan(recommend.recommendations(tables[0], master(spark, [1, 2, 3]))))
    assert ", 4), REPARTITION_BY_NUM" in plan


def test_sector_exposure_sums_in_tasks_that_follow_the_rows(spark, tables):
    holdings = frame(spark, "portfolio_holdings", [{"amfi_code": 1, "portfolio_date": d("2024-01-01"), "sector": "IT", "weight_pct": 1.0}])
    assert ", 4), REPARTITION_BY_NUM" in _plan(portfolio.sector_exposure(portfolio.portfolio_valuation(*tables), holdings, tables[0]))


def test_sip_returns_sum_in_tasks_that_follow_the_rows(tables):
    assert ", 4), REPARTITION_BY_NUM" in _plan(portfolio.sip_annual_returns(*tables))


def test_lapse_forecast_tells_instalments_apart_in_tasks_that_follow_the_rows(tables):
    assert "hashpartitioning(investor_id" in (plan := _plan(sips.lapse_forecast(tables[0])))
    assert ", 4), REPARTITION_BY_NUM" in plan


def test_navs_are_cleaned_in_tasks_that_follow_the_rows(tables):
    assert "hashpartitioning(amfi_code" in (plan := _plan(clean_nav_history(tables[1], by_rows=True)))
    assert ", 2), REPARTITION_BY_NUM" in plan


def test_nav_metrics_find_copies_in_tasks_that_follow_the_rows(tables):
    clean = tables[1].selectExpr("*", "false as is_filled")
    assert ", 2), REPARTITION_BY_NUM" in _plan(nav_metrics(tables[1], clean))


def test_realised_gains_reads_the_transactions_once(tables):
    plan = _plan(portfolio.realised_gains(*tables))
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_resubmissions_compare_only_rows_with_a_repeated_digest(spark):
    rows = txn(spark, [{"row_id": i, "investor_id": name, "amfi_code": code} for i, (name, code) in enumerate([("A", None), ("B", 1), ("A", None), ("A", 1)], 1)])
    found = resubmissions(rows)
    assert [(r.row_id, r.original_row_id) for r in found.collect()] == [(3, 1)]
    assert "LeftSemi" in _plan(found)


def test_resubmissions_share_one_shuffle_of_full_rows_and_pass_over_rows_without_an_id(spark):
    ids = [(None, "A"), (1, "A"), (2, "B"), (3, "A"), (None, "C"), (5, "C"), (None, "D"), (None, "D")]
    found = resubmissions(txn(spark, [{"row_id": i, "investor_id": name} for i, name in ids]))
    assert [(r.row_id, r.original_row_id) for r in found.collect()] == [(3, 1)]
    final = _plan(found).split("Initial Plan")[0]
    assert final.count("ReusedExchange") == 2  # of the digests and of the full rows


def test_profile_tells_values_apart_without_a_field_for_every_column(spark):
    schema = "a bigint, b bigint, c double, d string, e string, f date"
    rows = [(1, 7, 0.0, "x", None, None), (1, None, -0.0, "X", None, None), (2, 7, float("nan"), "x ", None, None), (2, 7, float("nan"), "x ", None, None), (3, 7, None, "", None, None)]
    found = profile_table(spark.createDataFrame(rows, schema), "t")
    assert [(r.column_name, r.data_type, r.row_count, r.null_count, r.distinct_count) for r in found.collect()] == [
        ("a", "bigint", 5, 0, 3), ("b", "bigint", 5, 1, 1), ("c", "double", 5, 1, 2), ("d", "string", 5, 0, 4), ("e", "string", 5, 5, 0), ("f", "date", 5, 5, 0)
    ]
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", _plan(found))
    assert max(len(set(re.findall(r"(\w+)#", k))) for k in keys) == 5  # the column's position and a field for each of four types
    none = profile_table(spark.createDataFrame([], schema), "t").collect()
    assert [(r.row_count, r.null_count, r.distinct_count) for r in none] == [(0, 0, 0)] * 6


def test_split_sides_are_written_without_sorting(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("writing by partition sorts all rows of a task"))
    run = OutputRun(spark, scratch)
    rows = check_transactions(txn(spark, [{"investor_id": "A", "transaction_date": day} for day in ("2024-01-02", "bad", "2024-01-03\n")]))
    sides = run.write_split("checked", rows, "is_clean", {True: "clean", False: "rejected"})
    assert [sides[v].count() for v in (True, False)] == [1, 2]


def test_validation_appends_to_two_tables(spark, scratch):
    rows = txn(spark, [{"investor_id": "A", "transaction_date": day} for day in ("2024-01-02", "bad")])  # made-up rows, one of them broken
    rows.write.parquet(f"{scratch}/landing")
    txn_streams.start_validation(read_arriving(spark, f"{scratch}/landing", "investor_transactions"), f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
    assert [spark.read.parquet(f"{scratch}/sink/{side}/changes").count() for side in ("clean", "quarantine")] == [1, 1]
