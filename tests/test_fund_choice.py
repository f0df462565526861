"""Hand-worked cases of the reports that compare schemes with each other, their benchmark and their past."""

import datetime as dt

import pytest

from fundscope.operators import funds, market, quality, risk
from fundscope.sources.catalog import MORE_TABLES
from tests.frames import d, frame


def test_plan_cost_gap_pairs_plans_of_one_product(spark):
    names = [
        ("A Regular Savings Fund - Direct Plan - Growth", "Direct"),
        ("A Regular Savings Fund - Regular Plan - Growth (Formerly Direct Fund)", "Regular"),
        ("A Regular Savings Fund - Regular Plan - IDCW", "Regular"),  # unpaired
    ]
    master = frame(spark, "fund_master", [
        {"amfi_code": i, "scheme_name": n, "fund_house": "A", "plan": p, "row_id": i} for i, (n, p) in enumerate(names, 1)
    ])
    perf = frame(spark, "scheme_performance", [
        {"row_id": 1, "amfi_code": 1, "return_1yr_pct": "12.0", "return_3yr_pct": "abc", "expense_ratio_pct": "0.5"},
        {"row_id": 2, "amfi_code": 2, "return_1yr_pct": "11.0", "return_3yr_pct": "9.0", "expense_ratio_pct": "1.75"},
        {"row_id": 3, "amfi_code": 2, "return_1yr_pct": "50.0", "expense_ratio_pct": "2.0"},  # a later row does not count
    ])
    (row,) = funds.plan_cost_gap(master, perf).collect()
    assert row.product == "a regular savings fund growth"
    assert (row.direct_schemes, row.regular_schemes) == (1, 1)
    assert (row.return_1yr_gap, row.return_3yr_gap, row.expense_gap) == (1.0, None, 1.25)


def test_benchmark_tracking_uses_common_days(spark):
    master = frame(spark, "fund_master", [
        {"amfi_code": 1, "benchmark": "NIFTY 50 TRI"}, {"amfi_code": 2, "benchmark": "Other"}, {"amfi_code": 3},
    ])
    days = [d(f"2024-01-0{i}") for i in range(1, 5)]
    nav = frame(spark, "nav_history", [
        {"amfi_code": 1, "date": day, "nav": v} for day, v in zip(days, [100.0, 0.0, 110.0, 121.0])
    ] + [{"amfi_code": 1, "date": days[0], "nav": 100.0}])
    index = spark.createDataFrame(
        [(day, "Nifty50 TRI", v) for day, v in zip(days, [10.0, 10.5, 10.0, 11.0])],
        ", ".join(f"{c} {t}" for c, t in MORE_TABLES["benchmark_total_returns"]),
    )
    one, two, three = market.benchmark_tracking(nav, master, index).orderBy("amfi_code").collect()
    # Active returns: 0.1 - 0 and 0.1 - 0.1.
    assert (one.index_name, one.n_returns) == ("Nifty50 TRI", 2)
    assert one.excess_return == pytest.approx(0.05 * 252)
    assert one.tracking_error == pytest.approx(0.005**0.5 * 252**0.5)
    assert [(r.index_name, r.n_returns, r.excess_return) for r in (two, three)] == [(None, 0, None)] * 2


def test_rolling_returns_look_back_whole_years(spark):
    start = d("2022-01-01")
    nav = frame(spark, "nav_history", [
        {"amfi_code": 1, "date": start + dt.timedelta(days=n), "nav": v} for n, v in [(0, 100.0), (2, 50.0), (365, 120.0), (367, 40.0)]
    ])
    (row,) = risk.rolling_returns(quality.clean_nav_history(nav)).collect()
    # Periods: 100 -> 120, 100 -> 120 (filled day) and 50 -> 40.
    assert (row.years, row.periods) == (1, 3)
    assert (row.worst_return, row.median_return, row.best_return) == pytest.approx((-0.2, 0.2, 0.2))
    assert row.loss_share == pytest.approx(1 / 3)


def test_return_outliers_match_the_flags(spark):
    values = ["1", "2", "3", "4", "5", "100", None, "n/a"]
    perf = frame(spark, "scheme_performance", [
        {"row_id": i, "amfi_code": i, "scheme_name": "S", "return_1yr_pct": v} for i, v in enumerate(values)
    ])
    (row,) = quality.return_outliers(perf).collect()
    # Quartiles 2.25 and 4.75.
    assert (row.metric, row.row_id, row.value, row.lower_limit, row.upper_limit) == ("return_1yr_pct", 5, 100.0, -1.5, 8.5)
    assert [r.row_id for r in quality.flag_performance(perf).where("is_flagged").collect()] == [5]
    assert quality.return_outliers(perf.limit(0)).isEmpty()
    assert quality.flag_performance(perf.where("return_1yr_pct is null")).count() == 1
