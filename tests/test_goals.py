"""Outcomes of monthly plans, on made-up prices and against every possible path."""

import itertools

import pytest

from fundscope.operators import goals
from fundscope.plans.portfolio_reports import MONTHLY_RETURNS_SQL, sip_goal_outcomes
from fundscope.sources import read_table
from tests.compare import assert_same, data_dir, duckdb_result
from tests.frames import d, frame


def navs(spark, rows):
    return frame(spark, "nav_history", [{"amfi_code": c, "date": d(day), "nav": v} for c, day, v in rows])


def test_monthly_returns_need_a_price_on_both_month_ends(spark):
    rows = [
        (1, "2024-01-30", 10.0),  # also the price of the 31st
        (1, "2024-02-29", 12.0),
        (1, "2024-02-29", 12.0),
        (1, "2024-03-31", float("nan")),  # February's price again
        (1, "2024-04-30", 0.0),
        (1, "2024-05-31", 9.0),
        (1, "2024-06-29", 18.0),  # the history ends before the month does
        (2, "2024-01-31", None),
        (2, "2024-02-29", 5.0),
    ]
    found = {(r[0], str(r[1])): r[2] for r in goals.monthly_returns(navs(spark, rows)).collect()}
    assert found == {(1, "2024-02-29"): pytest.approx(0.2), (1, "2024-03-31"): 0.0}
    assert goals.sip_goal_outcomes(navs(spark, rows)).count() == 0
    assert goals.sip_goal_outcomes(navs(spark, [])).count() == 0


def test_monthly_returns_match_reference_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(goals.monthly_returns(read_table(spark, folder, "nav_history")), duckdb_result(folder, MONTHLY_RETURNS_SQL))


def test_outcomes_agree_with_all_paths(spark):
    prices = {-7: [100, 130, 91, 95, 133], 8: [50, 50, 50, 50, 50]}
    ends = ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31"]
    nav = navs(spark, [(code, day, float(p)) for code, series in prices.items() for day, p in zip(ends, series)])
    found = {r["amfi_code"]: r for r in goals.sip_goal_outcomes(nav, payments=6, least_months=4).collect()}
    growth = [b / a for a, b in itertools.pairwise(prices[-7])]
    finals = []
    for path in itertools.product(growth, repeat=6):
        worth = 0.0
        for g in path:
            worth = (worth + 1000) * g
        finals.append(worth)
    for column, share in (("low_value", 0.1), ("median_value", 0.5), ("high_value", 0.9)):
        value = found[-7][column]
        assert sum(f < value - 1e-6 for f in finals) / len(finals) <= share + 0.02
        assert sum(f <= value + 1e-6 for f in finals) / len(finals) >= share - 0.02
    assert found[-7]["loss_chance"] == pytest.approx(sum(f < 6000 for f in finals) / len(finals), abs=0.02)
    assert tuple(found[8]) == (8, 4, 6000.0, 6000.0, 6000.0, 0.0)


def test_same_table_gives_same_figures(spark):
    folder = data_dir("sf0.001")
    first = sorted(sip_goal_outcomes(spark, folder).collect())
    again = sorted(sip_goal_outcomes(spark, folder).collect())
    assert first and first == again
    assert all(r["low_value"] <= r["median_value"] <= r["high_value"] for r in first)
