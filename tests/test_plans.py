"""Plan checks: built-in expressions only, whole-stage code generation, pruned and filtered scans."""

import inspect
import re

import pytest

from fundscope.plans import fund_reports, industry_reports, investor_reports, market_reports, quality_jobs, risk_reports
from tests.compare import data_dir

REPORTS = [
    pytest.param(fn, id=name)
    for module in (fund_reports, industry_reports, investor_reports, market_reports, risk_reports, quality_jobs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith(("_", "run_"))
    and name != "data_quality_run"
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
]

OUTSIDE_CODEGEN = re.compile(r"^[\s:+\-]*(Project|Filter|HashAggregate|BroadcastHashJoin|SortMergeJoin)\b")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_aqe(spark):
    # Adaptive execution wraps the plan until it runs; inspect the static plan.
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", previous)


@pytest.mark.parametrize("fn", REPORTS)
def test_plan_stays_in_the_jvm_and_in_codegen(no_aqe, fn):
    plan = _plan(fn(no_aqe, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert not [line for line in plan.split("\n") if OUTSIDE_CODEGEN.search(line)]


def test_scans_read_only_used_columns(no_aqe):
    plan = _plan(investor_reports.top_states_by_amount(no_aqe, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<transaction_date:string,amount_inr:string,state:string>"]


def test_slicers_reach_the_scan(no_aqe):
    plan = _plan(investor_reports.slice_transactions(no_aqe, data_dir("sf0.001")))
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    assert "In(state, [Karnataka,Maharashtra])" in pushed and "EqualTo(age_group,26-35)" in pushed


def test_scheme_lookup_reaches_the_scan(no_aqe):
    plan = _plan(fund_reports.scheme_nav_series(no_aqe, data_dir("sf0.001")))
    assert "EqualTo(amfi_code,100001)" in plan
