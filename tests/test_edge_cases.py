"""Hand-computed cases for the rules that are easy to get wrong.

All input rows are made up for these tests, including the deliberately
malformed dates, amounts and labels.
"""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundscope.operators import funds, industry, investors, market, quality, relational, returns, risk
from tests.frames import d, frame, master, txn


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


# ---------------------------------------------------------------- NAV cleaning


def test_clean_nav_removes_repeats_and_fills_the_weekend(spark):
    nav = frame(
        spark,
        "nav_history",
        [
            {"amfi_code": 1, "date": d("2024-01-05"), "nav": 10.0},
            {"amfi_code": 1, "date": d("2024-01-05"), "nav": 10.0},
            {"amfi_code": 1, "date": d("2024-01-08"), "nav": 11.0},
        ],
    )
    clean = quality.clean_nav_history(nav)
    assert [(r.date.isoformat(), r.nav, r.is_filled) for r in clean.orderBy("date").collect()] == [
        ("2024-01-05", 10.0, False),
        ("2024-01-06", 10.0, True),
        ("2024-01-07", 10.0, True),
        ("2024-01-08", 11.0, False),
    ]
    m = quality.nav_metrics(nav, clean).first()
    assert (m.rows_loaded, m.duplicates_removed, m.rows_filled, m.rows_final, m.schemes) == (3, 1, 2, 4, 1)
    own = returns.own_returns(nav).collect()
    assert len(own) == 1 and math.isclose(own[0].daily_return, 0.1)


def test_clean_nav_keeps_leading_null_and_treats_nan_as_missing(spark):
    nav = frame(
        spark,
        "nav_history",
        [
            {"amfi_code": 2, "date": d("2024-01-01"), "nav": None},
            {"amfi_code": 2, "date": d("2024-01-02"), "nav": float("nan")},
            {"amfi_code": 2, "date": d("2024-01-03"), "nav": 5.0},
        ],
    )
    got = [(r.nav, r.is_filled) for r in quality.clean_nav_history(nav).orderBy("date").collect()]
    assert got == [(None, True), (None, True), (5.0, False)]


# ---------------------------------------------------------------- transactions


def test_transaction_checks_reject_bad_amounts_only(spark):
    t = txn(spark, [{"amount_inr": a, "kyc_status": "Rejected", "transaction_date": "2024-01-02"} for a in ["100", "0", "abc", "NaN"]])
    got = rows(quality.check_transactions(t).select("row_id", "reasons", "is_clean", "amount"), "row_id")
    assert got == [
        (1, [], True, 100.0),
        (2, ["amount_inr"], False, None),
        (3, ["amount_inr"], False, None),
        (4, ["amount_inr"], False, None),
    ]


def test_transaction_checks_cover_each_rule(spark):
    t = txn(
        spark,
        [
            {"transaction_type": "Switch", "transaction_date": "2024-01-02"},
            {"transaction_date": "2024-02-30"},
            {"transaction_date": "05/03/2024"},
            {"transaction_date": "2024-01-02", "kyc_status": "verified"},
            {"transaction_type": None, "transaction_date": "2024-01-02", "amount_inr": "-1"},
            {"transaction_date": "2024-01-02", "amount_inr": " 1,234.00"},
            {"transaction_date": "2024-01-02", "amount_inr": " 250.50 "},
        ],
    )
    got = [r.reasons for r in quality.check_transactions(t).orderBy("row_id").collect()]
    assert got == [
        ["transaction_type"],
        ["transaction_date"],
        ["transaction_date"],
        ["kyc_status"],
        ["transaction_type", "amount_inr"],
        ["amount_inr"],
        [],
    ]


# ---------------------------------------------------------------- performance flags


def test_expense_range_is_closed(spark):
    perf = frame(
        spark,
        "scheme_performance",
        [{"row_id": i, "amfi_code": i, "scheme_name": "x", "expense_ratio_pct": v} for i, v in enumerate(["0.09", "0.1", "2.5", "2.51"])],
    )
    flagged = [r.flags for r in quality.flag_performance(perf).orderBy("row_id").collect()]
    assert flagged == [["expense_ratio"], [], [], ["expense_ratio"]]


def test_iqr_fences_and_box_plot(spark):
    perf = frame(
        spark,
        "scheme_performance",
        [{"row_id": i, "amfi_code": i, "scheme_name": "x", "return_1yr_pct": v} for i, v in enumerate(["10", "11", "12", "13", "100"])],
    )
    flagged = [r.flags for r in quality.flag_performance(perf).orderBy("row_id").collect()]
    assert flagged == [[], [], [], [], ["return_1yr"]]
    t = txn(spark, [{"amount_inr": a, "age_group": "26-35", "transaction_date": "2024-01-02"} for a in ["10", "11", "12", "13", "100"]])
    box = investors.sip_amount_distribution(investors.usable_transactions(t)).first()
    assert (box.n, box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker, box.outliers) == (
        5, 11.0, 12.0, 13.0, 10.0, 13.0, 1
    )


def test_duplicate_codes_flag_both_rows(spark):
    perf = frame(
        spark,
        "scheme_performance",
        [{"row_id": 1, "amfi_code": 7, "scheme_name": "x"}, {"row_id": 2, "amfi_code": 7, "scheme_name": "x"}, {"row_id": 3, "amfi_code": 8, "scheme_name": "y"}],
    )
    got = [r.flags for r in quality.flag_performance(perf).orderBy("row_id").collect()]
    assert got == [["duplicate_code"], ["duplicate_code"], []]


# ---------------------------------------------------------------- returns and risk


def _two_funds(spark):
    nav = frame(
        spark,
        "nav_history",
        [
            {"amfi_code": 1, "date": d("2024-01-01"), "nav": 100.0},
            {"amfi_code": 1, "date": d("2024-01-02"), "nav": 110.0},
            {"amfi_code": 1, "date": d("2024-01-04"), "nav": 121.0},
            {"amfi_code": 2, "date": d("2024-01-02"), "nav": 50.0},
            {"amfi_code": 2, "date": d("2024-01-03"), "nav": 55.0},
            {"amfi_code": 2, "date": d("2024-01-04"), "nav": 55.0},
        ],
    )
    return nav, master(spark, [1, 2])


def test_panel_returns_start_when_every_fund_has_a_return(spark):
    nav, m = _two_funds(spark)
    got = [(r.amfi_code, r.date.day, round(r.daily_return, 12)) for r in returns.panel_returns(nav, m).orderBy("amfi_code", "date").collect()]
    assert got == [(1, 3, 0.0), (1, 4, 0.1), (2, 3, 0.1), (2, 4, 0.0)]
    own = [round(r.daily_return, 12) for r in returns.own_returns(nav).where("amfi_code = 1").orderBy("date").collect()]
    assert own == [0.1, 0.1]


def test_var_cvar_interpolates_and_includes_the_var(spark):
    r = spark.createDataFrame([(1, x) for x in [-0.10, -0.05, 0.0, 0.05, 0.10]], "amfi_code bigint, daily_return double")
    got = risk.var_cvar(r).first()
    assert math.isclose(got.var_95_pct, -0.09)
    assert math.isclose(got.cvar_95_pct, -0.10)
    assert abs(got.mean_daily_return) < 1e-15
    assert math.isclose(got.std_daily_return, 0.0790569415, rel_tol=1e-9)


def test_report_keeps_master_rows_without_nav_and_drops_unknown_codes(spark):
    nav, _ = _two_funds(spark)
    m = master(spark, [1, 2, 3])
    extra = frame(spark, "nav_history", [{"amfi_code": 99, "date": d("2024-01-04"), "nav": 1.0}])
    report = risk.var_cvar_report(nav.unionByName(extra), m)
    got = {r.amfi_code: r.var_95_pct for r in report.collect()}
    assert set(got) == {1, 2, 3} and got[3] is None


def test_top_cvar_order_and_worst(spark):
    report = spark.createDataFrame([(1, -0.01), (2, -0.05), (3, None)], "amfi_code bigint, cvar_95_pct double")
    assert [r.cvar_95_pct for r in risk.ranked(report, 1, "cvar_95_pct").collect()] == [-0.01]
    assert [r.cvar_95_pct for r in risk.ranked(report, 1, "cvar_95_pct", descending=False).collect()] == [-0.05]


def test_rolling_sharpe_window_and_flat_window(spark):
    dates = [d("2024-01-01"), d("2024-01-02"), d("2024-01-03"), d("2024-01-04")]
    navs = [100.0, 101.0, 101.0 * 1.02, 101.0 * 1.02 * 1.03]
    nav = frame(spark, "nav_history", [{"amfi_code": 1, "date": x, "nav": v} for x, v in zip(dates, navs)])
    got = risk.rolling_sharpe(nav, master(spark, [1]), window=3).collect()
    assert len(got) == 1 and math.isclose(got[0].rolling_sharpe, 31.749016, rel_tol=1e-6)
    flat = frame(spark, "nav_history", [{"amfi_code": 1, "date": x, "nav": 100.0} for x in dates])
    assert risk.rolling_sharpe(flat, master(spark, [1]), window=3).count() == 0


def test_correlation_signs_and_constant_series(spark):
    a = [0.01, -0.02, 0.03, 0.005]
    series = {1: a, 2: [2 * x for x in a], 3: [-x for x in a], 4: [0.0] * 4}
    rows_ = []
    for code, rets in series.items():
        level = 100.0
        rows_.append({"amfi_code": code, "date": d("2024-01-01"), "nav": level})
        for i, r in enumerate(rets, start=2):
            level = level * (1 + r)
            rows_.append({"amfi_code": code, "date": d(f"2024-01-0{i}"), "nav": level})
    corr = risk.return_correlation(frame(spark, "nav_history", rows_), master(spark, [1, 2, 3, 4]))
    got = {(r.scheme_a, r.scheme_b): r.correlation for r in corr.collect()}
    assert len(got) == 16
    assert math.isclose(got[(1, 2)], 1.0) and math.isclose(got[(1, 3)], -1.0) and got[(1, 4)] is None
    assert got[(2, 1)] == got[(1, 2)]


def test_hhi_last_line_and_sector(spark):
    h = frame(
        spark,
        "portfolio_holdings",
        [
            {"row_id": 1, "amfi_code": 1, "portfolio_date": d("2024-03-31"), "sector": "Bank", "weight_pct": 50.0},
            {"row_id": 2, "amfi_code": 1, "portfolio_date": d("2024-03-31"), "sector": "Bank", "weight_pct": 30.0},
            {"row_id": 3, "amfi_code": 1, "portfolio_date": d("2024-03-31"), "sector": "IT", "weight_pct": 20.0},
            {"row_id": 4, "amfi_code": 1, "portfolio_date": d("2023-12-31"), "sector": "IT", "weight_pct": 100.0},
        ],
    )
    assert math.isclose(risk.last_line_hhi(h, master(spark, [1])).first().hhi, 0.04)
    s = risk.sector_hhi(h).first()
    assert math.isclose(s.hhi, 0.68) and s.n_sectors == 2


# ---------------------------------------------------------------- investors


def test_cohort_uses_first_transaction_of_any_type(spark):
    t = txn(
        spark,
        [
            {"investor_id": "A", "transaction_type": "Lumpsum", "transaction_date": "2023-05-01"},
            {"investor_id": "A", "transaction_date": "2024-01-01"},
        ],
    )
    assert investors.sip_profile(investors.usable_transactions(t)).first().first_transaction_year == 2023


def test_top_fund_tie_goes_to_smallest_code(spark):
    t = txn(spark, [{"investor_id": "A", "amfi_code": c, "transaction_date": "2024-01-01"} for c in [3, 3, 1, 1, 2]])
    assert investors.top_fund(investors.usable_transactions(t), master(spark, [1, 2, 3])).first().top_fund_code == 1


def test_cohort_summary_is_a_mean_of_means(spark):
    t = txn(
        spark,
        [{"investor_id": "A", "amount_inr": "100", "transaction_date": f"2024-0{i}-01", "amfi_code": 1} for i in (1, 2, 3)]
        + [{"investor_id": "B", "amount_inr": "500", "transaction_date": "2024-01-05", "amfi_code": 1}],
    )
    s = investors.cohort_summary(investors.usable_transactions(t), master(spark, [1])).first()
    assert (s.investors, s.avg_sip_amount, s.total_invested, s.sip_count) == (2, 300.0, 800.0, 2.0)


def _sips(investor, n, gap):
    import datetime as dt

    start = dt.date(2024, 1, 1)
    return [{"investor_id": investor, "transaction_date": (start + dt.timedelta(days=gap * i)).isoformat()} for i in range(n)]


def test_continuity_boundary_and_rate(spark):
    t = txn(spark, _sips("A", 6, 35) + _sips("B", 6, 36) + _sips("C", 5, 10))
    cont = investors.sip_continuity(investors.usable_transactions(t))
    assert rows(cont.select("investor_id", "at_risk"), "investor_id") == [("A", False), ("B", True)]
    rate = investors.sip_continuity_rate(cont).first()
    assert (rate.investors, rate.continuity_rate) == (2, 0.5)


def test_continuity_empty_gives_null_rate(spark):
    t = txn(spark, _sips("C", 5, 10))
    cont = investors.sip_continuity(investors.usable_transactions(t))
    assert cont.count() == 0
    rate = investors.sip_continuity_rate(cont).first()
    assert (rate.investors, rate.continuity_rate) == (0, None)


def test_sip_gaps_same_day_gives_zero(spark):
    t = txn(spark, [{"investor_id": "A", "transaction_date": x} for x in ["2024-01-01", "2024-01-01", "2024-01-31", "2024-01-31", "2024-01-31"]])
    gaps = sorted(r.gap_days for r in investors.sip_gaps(investors.usable_transactions(t)).collect())
    assert gaps == [0, 0, 0, 30]


def test_state_totals_drop_null_states_and_add_redemptions(spark):
    t = txn(
        spark,
        [
            {"state": "S", "amount_inr": "100", "transaction_date": "2024-01-01"},
            {"state": "S", "transaction_type": "Redemption", "amount_inr": "40", "transaction_date": "2024-01-01"},
            {"state": None, "amount_inr": "999", "transaction_date": "2024-01-01"},
        ],
    )
    assert rows(investors.top_states_by_amount(investors.usable_transactions(t))) == [(1, "S", 140.0)]


def test_age_distribution_counts_transactions(spark):
    t = txn(spark, [{"investor_id": "A", "age_group": "26-35", "transaction_date": "2024-01-01"}] * 3)
    got = investors.count_share(investors.usable_transactions(t), "age_group").first()
    assert (got.transaction_count, got.share) == (3, 1.0)


# ---------------------------------------------------------------- industry and market


def test_total_aum_uses_table_wide_latest_date(spark):
    aum = frame(
        spark,
        "aum_by_fund_house",
        [
            {"date": d("2024-01-31"), "fund_house": "X", "aum_crore": 10.0},
            {"date": d("2024-02-29"), "fund_house": "X", "aum_crore": 20.0},
            {"date": d("2024-01-31"), "fund_house": "Y", "aum_crore": 5.0},
        ],
    )
    assert industry.total_aum_latest(aum).first().total_aum_crore == 20.0
    assert [r.fund_house for r in industry.aum_by_house_latest(aum).collect()] == ["X"]


def test_year_end_ranking(spark):
    aum = frame(
        spark,
        "aum_by_fund_house",
        [
            {"date": d("2023-12-31"), "fund_house": "X", "aum_crore": 10.0},
            {"date": d("2024-12-31"), "fund_house": "X", "aum_crore": 30.0},
            {"date": d("2024-06-30"), "fund_house": "Y", "aum_crore": 99.0},
            {"date": d("2023-12-31"), "fund_house": "Y", "aum_crore": 25.0},
            {"date": d("2024-12-31"), "fund_house": "Y", "aum_crore": 20.0},
        ],
    )
    assert rows(industry.top_fund_houses(aum), "rank") == [(1, "Y", 45.0), (2, "X", 40.0)]


def test_month_close_skips_null(spark):
    b = frame(
        spark,
        "benchmark_indices",
        [
            {"date": d("2024-01-02"), "index_name": "NIFTY50", "close_value": 100.0},
            {"date": d("2024-01-03"), "index_name": "NIFTY50", "close_value": 105.0},
            {"date": d("2024-01-04"), "index_name": "NIFTY50", "close_value": None},
        ],
    )
    assert market.monthly_index_close(b).first().close_value == 105.0


def test_rebase_uses_each_series_first_value(spark):
    nav = frame(spark, "nav_history", [{"amfi_code": 100001, "date": d("2024-01-03"), "nav": 50.0}])
    b = frame(
        spark,
        "benchmark_indices",
        [
            {"date": d("2024-01-01"), "index_name": "NIFTY50", "close_value": 20000.0},
            {"date": d("2024-01-02"), "index_name": "NIFTY50", "close_value": 21000.0},
        ],
    )
    got = sorted(r.value for r in market.rebase_benchmark(nav, b).collect())
    assert got == [50.0, 50.0, 52.5]


def test_benchmark_fallback_matches_any_case(spark):
    b = frame(
        spark,
        "benchmark_indices",
        [{"date": d("2024-01-01"), "index_name": n, "close_value": 1.0} for n in ["nifty100", "GILT"]],
    )
    assert [r.index_name for r in market.select_benchmark(b).collect()] == ["nifty100"]


def test_fiscal_year_bounds(spark):
    inflows = frame(
        spark,
        "category_inflows",
        [{"month": m, "category": "C", "net_inflow_crore": 1.0} for m in ["2024-03", "2024-04", "2025-03", "2025-04"]],
    )
    assert industry.top_categories_fiscal_year(inflows).first().net_inflow_crore == 2.0


# ---------------------------------------------------------------- funds


def _perf(spark):
    grades = ["Low", "High", "Very High", "very high", None, "High"]
    return frame(
        spark,
        "scheme_performance",
        [
            {"row_id": i, "amfi_code": i, "scheme_name": f"S{i}", "fund_house": "H", "category": "Equity", "plan": "Direct",
             "risk_grade": g, "sharpe_ratio": s}
            for i, (g, s) in enumerate(zip(grades, ["1.0", "0.5", " 2.0", "9", "9", "n/a"]), start=1)
        ],
    )


def test_recommender_trims_appetite_and_rejects_unknown(spark):
    got = rows(funds.recommend_funds(_perf(spark), " HIGH ").select("rank", "scheme_name"))
    assert got == [(1, "S3"), (2, "S2"), (3, "S6")]
    with pytest.raises(ValueError):
        funds.recommend_funds(_perf(spark), "medium")


def test_empty_slicers_and_fallback_options(spark):
    perf = _perf(spark)
    assert funds.slice_funds(perf).count() == 6
    nothing = funds.slice_funds(perf, houses=["Nobody"])
    assert funds.scheme_options(perf, nothing).count() == 6


def test_benchmark_family(spark):
    m = frame(
        spark,
        "fund_master",
        [{"amfi_code": i, "benchmark": b} for i, b in enumerate(["NIFTY100 TRI", "Gilt Index", None, "   "])],
    )
    got = [r.benchmark_family for r in funds.scheme_benchmark_family(m).orderBy("amfi_code").collect()]
    assert got == ["NIFTY", "GILT", None, None]


def test_share_is_null_for_zero_total(spark):
    df = spark.createDataFrame([("a", 0.0)], "k string, v double")
    assert relational.with_share(df, "v").first().share is None


def test_sip_gaps_many_same_day_repeats_in_pieces(spark):
    t = txn(spark, [{"investor_id": "A", "transaction_date": "2024-01-01"}] * 25 + [{"investor_id": "A", "transaction_date": "2024-01-03"}])
    gaps = sorted(r.gap_days for r in investors.sip_gaps(investors.usable_transactions(t), chunk=7).collect())
    assert gaps == [0] * 24 + [2]


def test_drawdown_episodes(spark):
    navs = [10.0, 12.0, 9.0, 9.0, 12.0, 11.0]
    nav = frame(spark, "nav_history", [{"amfi_code": 1, "date": d(f"2024-01-0{i}"), "nav": v} for i, v in enumerate(navs, start=1)])
    got = [
        (r.peak_date.day, r.peak_nav, r.trough_date.day, r.trough_nav, round(r.depth, 12), r.recovery_date and r.recovery_date.day)
        for r in risk.drawdown_episodes(nav).orderBy("peak_date").collect()
    ]
    assert got == [(2, 12.0, 3, 9.0, -0.25, 5), (5, 12.0, 6, 11.0, round(11 / 12 - 1, 12), None)]


def test_cohort_retention(spark):
    t = txn(
        spark,
        [{"investor_id": "A", "transaction_date": x} for x in ["2024-01-05", "2024-02-05", "2024-02-20", "2024-04-05"]]
        + [{"investor_id": "B", "transaction_date": "2024-01-10"}],
    )
    got = rows(investors.sip_cohort_retention(investors.usable_transactions(t)).select("months_since", "active_investors", "retention"), "months_since")
    assert got == [(0, 2, 1.0), (1, 1, 0.5), (3, 1, 0.5)]


def test_formatting_helpers(spark):
    from fundscope.functions import format_amount, month_year_label, normalize_label, string_match

    df = spark.createDataFrame([(31002.456, "Flexi Cap Fund", " HIGH ")], "v double, name string, appetite string")
    r = df.select(
        format_amount("v", 0, "Rs ", " Cr").alias("a"),
        month_year_label(F.lit("2024-04-01").cast("date")).alias("m"),
        string_match("name", "flexi cap", case_sensitive=False).alias("hit"),
        string_match("name", "flexi cap").alias("miss"),
        normalize_label("appetite").alias("n"),
    ).first()
    assert (r.a, r.m, r.hit, r.miss, r.n) == ("Rs 31,002 Cr", "Apr 2024", True, False, "high")


def test_attach_metadata_does_not_multiply_rows(spark):
    m = master(spark, [1, 1, 2])
    df = spark.createDataFrame([(1, 0.5), (3, 0.1)], "code bigint, hhi double")
    got = rows(relational.attach_fund_metadata(df, m, key="code").select("code", "scheme_name"), "code")
    assert got == [(1, "Scheme 1"), (3, None)]


def test_read_report_optional(spark, scratch):
    from fundscope.sources.storage import read_report

    assert read_report(spark, f"{scratch}/missing", "a int", optional=True) is None
    spark.createDataFrame([(1,)], "a int").write.option("header", True).csv(f"{scratch}/r")
    assert read_report(spark, f"{scratch}/r", "a int").first().a == 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("n", [3, 20_000, 400_000])
def test_rank_all_matches_row_number(spark, scratch, n, adaptive):
    df = spark.range(0, n, numPartitions=7).select(
        F.col("id").alias("k"),
        F.when(F.col("id") % 10 < 7, (F.col("id") * 7919 % 1000) / 10).alias("v"),  # many ties, 30% NULL
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("name"),
    )
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        relational.rank_all(df, "v", "k").write.parquet(f"{scratch}/ranked")
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    ranked = spark.read.parquet(f"{scratch}/ranked")
    plain = df.select("k", F.row_number().over(Window.orderBy(F.desc_nulls_last("v"), "k")).alias("want"))
    joined = ranked.join(plain, "k").agg(F.count("*").alias("n"), F.sum((F.col("rank") != F.col("want")).cast("int")).alias("bad"))
    assert tuple(joined.first()) == (n, 0)
    assert ranked.count() == n


def test_kpi_cards_text(spark):
    kpis = spark.createDataFrame(
        [(d("2025-05-31"), 6268123.4, 62.681234, d("2025-05-01"), 31002.4, 8.5, d("2025-04-01"), 26.1234, 1908)],
        "aum_date date, total_aum_crore double, total_aum_lakh_crore double, sip_month date, sip_inflow_crore double, "
        "active_sip_accounts_crore double, folio_month date, total_folios_crore double, scheme_count bigint",
    )
    got = rows(industry.industry_kpi_cards(kpis), "position")
    assert got == [
        (1, "Total AUM", "₹62.7L Cr", "May 2025"),
        (2, "Monthly SIP Inflows", "₹31,002 Cr", "May 2025"),
        (3, "Total Folios", "26.12 Cr", "Apr 2025"),
        (4, "Schemes Tracked", "1,908", None),
    ]


def test_csv_tables_are_read_by_column_name(spark, scratch):
    from fundscope.sources import read_table

    root = f"{scratch}/csv"
    # Columns out of order plus one the catalog does not declare.
    spark.createDataFrame(
        [("2024-01-05", "12.5", "1", "x"), ("2024-01-08", "NaN", "1", "y")], "date string, nav string, amfi_code string, note string"
    ).coalesce(1).write.option("header", True).csv(f"{root}/nav_history.csv")
    nav = read_table(spark, root, "nav_history", fmt="csv")
    assert nav.dtypes == [("amfi_code", "bigint"), ("date", "date"), ("nav", "double")]
    got = [(r.amfi_code, r.date.day) for r in nav.orderBy("date").collect()]
    assert got == [(1, 5), (1, 8)]


def test_command_line_lists_reports(capsys):
    from fundscope.__main__ import main

    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "var_cvar_report:" in out and "data_quality_run:" in out


def test_nav_selection_and_naming(spark):
    nav = frame(
        spark,
        "nav_history",
        [{"amfi_code": c, "date": d("2024-01-02"), "nav": 1.0} for c in (1, 2, 99)],
    )
    m = master(spark, [1, 2])
    chosen = spark.createDataFrame([(2,)], "amfi_code bigint")
    assert rows(returns.nav_for_schemes(nav, chosen, m).select("amfi_code", "scheme_name")) == [(2, "Scheme 2")]
    named = {r.amfi_code: r.scheme_name for r in returns.enrich_nav(nav, m).collect()}
    assert named == {1: "Scheme 1", 2: "Scheme 2", 99: None}


def test_rolling_inflow_counts_calendar_gaps(spark):
    inflows = frame(
        spark,
        "category_inflows",
        [{"month": m, "category": "C", "net_inflow_crore": v} for m, v in [("2024-01", 1.0), ("2024-02", 2.0), ("2024-04", 4.0), ("2024-04", None)]],
    )
    got = [(r.month.month, r.rolling_net_inflow_crore) for r in industry.category_inflow_rolling(inflows).orderBy("month").collect()]
    assert got == [(1, 1.0), (2, 3.0), (4, 6.0)]


def test_market_share_and_change(spark):
    aum = frame(
        spark,
        "aum_by_fund_house",
        [
            {"date": d("2024-01-31"), "fund_house": "X", "aum_crore": 30.0},
            {"date": d("2024-01-31"), "fund_house": "Y", "aum_crore": 10.0},
            {"date": d("2024-02-29"), "fund_house": "X", "aum_crore": 20.0},
            {"date": d("2024-02-29"), "fund_house": "Y", "aum_crore": 20.0},
        ],
    )
    got = rows(industry.fund_house_market_share(aum).select("fund_house", "date", "share", "share_change"), "fund_house", "date")
    assert got == [("X", d("2024-01-31"), 0.75, None), ("X", d("2024-02-29"), 0.5, -0.25), ("Y", d("2024-01-31"), 0.25, None), ("Y", d("2024-02-29"), 0.5, 0.25)]
