"""Properties that must hold on any data: ordering of tail measures, shares, symmetry, partition independence."""

import math

import pytest

from fundscope.plans import fund_reports, investor_reports, risk_reports
from tests.compare import data_dir, rows_of


def test_shortfall_is_at_or_below_var(spark):
    for r in risk_reports.var_cvar_report(spark, data_dir("sf0.01")).collect():
        if r.var_95_pct is not None:
            assert r.cvar_95_pct <= r.var_95_pct + 1e-15


@pytest.mark.parametrize(
    "report, share",
    [
        (investor_reports.transaction_type_split, "share"),
        (investor_reports.age_group_distribution, "share"),
        (investor_reports.city_tier_distribution, "share"),
        (risk_reports.sector_allocation, "share"),
    ],
)
def test_shares_sum_to_one(spark, report, share):
    total = sum(r[share] for r in report(spark, data_dir("sf0.01")).collect())
    assert math.isclose(total, 1.0, rel_tol=1e-12)


def test_correlation_is_symmetric_with_unit_diagonal(spark):
    cells = {(r.scheme_a, r.scheme_b): r.correlation for r in risk_reports.return_correlation(spark, data_dir("sf0.01")).collect()}
    for (a, b), c in cells.items():
        assert cells[(b, a)] == c
        if a == b and c is not None:
            assert math.isclose(c, 1.0, rel_tol=1e-9)


@pytest.mark.parametrize(
    "report",
    [
        risk_reports.var_cvar_report,
        risk_reports.rolling_sharpe,
        investor_reports.investor_summary,
        investor_reports.sip_gaps,
        investor_reports.sip_amount_distribution,
        fund_reports.fund_scorecard,
        risk_reports.fund_leaderboard,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, report):
    root = data_dir("sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = report(spark, root).toPandas()
            results.append(rows_of(df, df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    a, b = results
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert x == y
