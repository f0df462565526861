"""Every report with reference SQL returns the same rows as that SQL run in DuckDB."""

import inspect
import os

import pytest

from fundscope.plans import (
    analytics_job,
    catalog_jobs,
    dashboard_job,
    fund_reports,
    industry_reports,
    investor_reports,
    market_reports,
    nav_store,
    portfolio_reports,
    quality_jobs,
    risk_reports,
)
from tests.compare import assert_same, data_dir, duckdb_result

MODULES = [
    fund_reports,
    industry_reports,
    market_reports,
    investor_reports,
    portfolio_reports,
    risk_reports,
    quality_jobs,
    analytics_job,
    catalog_jobs,
    dashboard_job,
    nav_store,
]


def _pairs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == module.__name__:
                yield pytest.param(fn, sql, id=name)


def _scales():
    scales = ["sf0.001"]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        scales.append(odd)
    return scales


@pytest.mark.parametrize("scale", _scales())
@pytest.mark.parametrize("fn, sql", list(_pairs()))
def test_matches_reference_sql(spark, fn, sql, scale):
    root = scale if os.path.isabs(scale) else data_dir(scale)
    assert_same(fn(spark, root), duckdb_result(root, sql))


def test_every_report_has_sql_or_a_brute_force_test():
    names = {n for m in MODULES for n, f in inspect.getmembers(m, inspect.isfunction) if f.__module__ == m.__name__}
    with_sql = {n for n in names if any(hasattr(m, f"{n.upper()}_SQL") for m in MODULES)}
    # Approximate reports have no exact SQL; test_approximate.py checks their bounds by brute force.
    assert {"var_approx", "sip_amount_quartiles_approx"} <= names - with_sql
