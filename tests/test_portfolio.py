"""Valuation, sector exposure, yearly returns, realised gains, survival and lapse forecasts on made-up transactions."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fundscope.operators import portfolio, sips
from fundscope.sources import read_table
from tests.frames import d, frame, txn


def navs(spark, rows):
    return frame(spark, "nav_history", [{"amfi_code": c, "date": d(day), "nav": v} for c, day, v in rows])


def test_valuation_counts_unpriced_rows_and_allows_negative_units(spark):
    nav = navs(spark, [(1, "2024-01-01", 10.0), (1, "2024-01-05", 20.0), (2, "2024-01-01", None)])
    rows = txn(spark, [
        {"investor_id": "A", "amfi_code": 1, "transaction_date": "2024-01-03"},  # at the price of the 1st
        {"investor_id": "A", "amfi_code": 1, "transaction_date": "2024-01-05", "transaction_type": "Redemption", "amount_inr": "300"},
        {"investor_id": "A", "amfi_code": 1, "transaction_date": "2023-12-31"},  # before the first price
        {"investor_id": "A", "amfi_code": 2, "transaction_date": "2024-01-01"},  # never priced
        {"investor_id": "A", "amfi_code": 3, "transaction_date": "2024-01-01"},  # no NAV at all
        {"investor_id": "A", "amfi_code": None, "transaction_date": "2024-01-01"},
        {"investor_id": "B", "amfi_code": 1, "transaction_date": "2024-01-01", "amount_inr": "abc"},
    ])
    found = {r["amfi_code"]: tuple(r)[2:] for r in portfolio.portfolio_valuation(rows, nav).collect()}
    assert found == {1: (-5.0, -200.0, 20.0, -100.0, 100.0, 1), 2: (0.0, 0.0, None, None, None, 1), 3: (0.0, 0.0, None, None, None, 1)}


def test_exposure_conserves_value_with_undisclosed_sectors(spark):
    values = spark.createDataFrame(
        [("A", 1, 100.0), ("A", 2, 50.0), ("A", 3, 30.0), ("B", 1, -5.0), ("C", 4, 8.0)], "investor_id string, amfi_code bigint, value double"
    )
    lines = [(1, "Bank", 30.0), (1, " bank", 30.0), (1, None, 20.0), (3, "Oil", 0.0), (4, "Oil", 0.0), (4, "Bank", 9.0)]
    held = frame(spark, "portfolio_holdings", [
        {"row_id": i, "amfi_code": c, "portfolio_date": d("2024-03-31"), "sector": s, "weight_pct": w} for i, (c, s, w) in enumerate(lines)
    ] + [{"row_id": 99, "amfi_code": 1, "portfolio_date": d("2023-12-31"), "sector": "Old", "weight_pct": 100.0}])
    found = {(r[0], r[1]): (r[2], r[3]) for r in portfolio.sector_exposure(values, held).collect()}
    assert set(found) == {("A", "bank"), ("A", "undisclosed"), ("C", "oil"), ("C", "bank")}
    assert found["A", "bank"] == pytest.approx((75.0, 75 / 180))
    assert found["A", "undisclosed"] == pytest.approx((105.0, 105 / 180))
    assert found["C", "oil"] == (0.0, 0.0)


def test_yearly_returns_solve_their_equation_to_nine_decimals(spark):
    draw = random.Random(4)
    prices = {1: (100.0, 200.0), 2: (100.0, 0.01), 3: (0.01, 900.0), 4: (100.0, 100.0)}  # a gain, a near total loss, a huge gain, none
    nav = navs(spark, [(c, day, v) for c, (v, w) in prices.items() for day, v in (("2022-01-03", v), ("2024-06-28", w))])
    rows = [
        {"investor_id": f"I{i}", "amfi_code": 1 + i % 4, "amount_inr": f"{draw.randint(100, 9999)}.{draw.randint(10, 99)}",
         "transaction_date": str(d("2022-01-03") + dt.timedelta(days=draw.randint(0, 300) if k == 0 else draw.randint(0, 907)))}
        for i in range(40) for k in range(draw.randint(1, 12))
    ]
    plans = defaultdict(list)
    for r in rows:
        age = (d("2024-06-28") - d(r["transaction_date"])).days
        plans[r["investor_id"], r["amfi_code"]].append((age, float(r["amount_inr"]), prices[r["amfi_code"]][age == 0]))
    found = {(r[0], r[1]): r for r in portfolio.sip_annual_returns(txn(spark, rows), nav).collect()}
    assert set(found) == set(plans)
    for key, flows in plans.items():
        value = prices[key[1]][1] * sum(a / p for _, a, p in flows)
        # Sought in the logarithm of the growth factor, from bounds that hold for all plans.
        low, high = -60.0, 60.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (low, middle) if sum(a * 2.718281828459045 ** (middle * t / 365) for t, a, _ in flows) >= value else (middle, high)
        assert found[key]["annual_return"] == pytest.approx(2.718281828459045**low - 1, rel=1e-9, abs=1e-9)
        assert found[key]["instalments"] == len(flows)


def test_a_sip_younger_than_a_year_has_no_yearly_return(spark):
    nav = navs(spark, [(1, "2023-01-01", 10.0), (1, "2024-01-01", 11.0)])
    rows = txn(spark, [{"investor_id": "A", "amfi_code": 1, "transaction_date": "2023-01-01"}, {"investor_id": "B", "amfi_code": 1, "transaction_date": "2023-01-02"}])
    found = portfolio.sip_annual_returns(rows, nav).collect()
    assert [(r["investor_id"], round(r["annual_return"], 9)) for r in found] == [("A", 0.1)]


def ledger(rows, price):
    """First in, first out, one transaction after the other: what each redemption realised, and the units left by purchase."""
    lots, out = defaultdict(list), {}
    half = {"rounding": ROUND_HALF_UP}
    for row_id, investor, code, day, kind, amount in sorted(rows, key=lambda r: (r[3], r[0])):
        p = price.get((code, day))
        if p is None:
            if kind == "Redemption":
                out[row_id] = (None,) * 5
            continue
        units = (Decimal(amount) / p).quantize(Decimal("0.001"), **half)
        if kind != "Redemption":
            lots[investor, code].append([units, p, row_id])
            continue
        left, cost, matched = units, Decimal(0), Decimal(0)
        for lot in lots[investor, code]:
            take = min(left, lot[0])
            lot[0], left, matched, cost = lot[0] - take, left - take, matched + take, cost + take * lot[1]
        cost, proceeds = (x.quantize(Decimal("0.01"), **half) for x in (cost, matched * p))
        out[row_id] = tuple(float(x) for x in (units, matched, cost, proceeds, proceeds - cost))
    left = {i: (float(units), float((units * p).quantize(Decimal("0.01"), **half))) for held in lots.values() for units, p, i in held if units}
    return out, left


def test_realised_gains_and_open_lots_equal_a_ledger(spark):
    draw = random.Random(7)
    days = [str(d("2024-01-01") + dt.timedelta(days=i)) for i in range(30)]
    price = {(c, day): Decimal(draw.randint(90000, 300000)) / 10000 for c in (1, 2) for day in days[3:]}
    nav = navs(spark, [(c, day, float(p)) for (c, day), p in price.items()])
    rows = [
        (i, draw.choice("AB"), draw.choice([1, 2]), draw.choice(days), draw.choices(["SIP", "Lumpsum", "Redemption"], [3, 1, 3])[0], f"{draw.randint(1, 900)}.5")
        for i in range(400)
    ]
    names = ["row_id", "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr"]
    transactions = txn(spark, [dict(zip(names, r)) for r in rows])
    realised, left = ledger(rows, price)
    assert {r["row_id"]: tuple(r)[4:] for r in portfolio.realised_gains(transactions, nav).collect()} == realised
    lots = portfolio.open_tax_lots(transactions, nav, short_term_days=20).collect()
    assert left and {r["row_id"]: (r["open_units"], r["cost"]) for r in lots} == left
    last = {code: float(price[code, days[-1]]) for code in (1, 2)}
    for r in lots:
        assert r["gain"] == pytest.approx(r["open_units"] * last[r["amfi_code"]] - r["cost"], abs=0.01)
        assert r["days_to_long_term"] == max(0, 21 - (d(days[-1]) - r["transaction_day"]).days)


def test_survival_counts_running_sips_as_long_as_they_are_known_to_last(spark):
    spans = [("A", 0, 10), ("B", 0, 10), ("C", 0, 30), ("D", 170, 200), ("E", 0, 50), ("F", 120, 120)]  # D and F still run on day 200
    rows = [{"investor_id": i, "amfi_code": 1, "transaction_date": str(d("2024-01-01") + dt.timedelta(days=n))} for i, *ends in spans for n in ends]
    found = [tuple(r)[1:] for r in sips.survival_curve(txn(spark, rows)).orderBy("days").collect()]
    assert [f[:3] for f in found] == [(0, 6, 0), (10, 5, 2), (30, 3, 1), (50, 1, 1)]
    assert [f[3] for f in found] == pytest.approx([1, 3 / 5, 2 / 5, 0])


def lapse_table(spark, draw, after):
    """Investors who pay monthly and stop at random, rather sooner after a missed month; ``after`` adds rows beyond the cutoff."""
    rows, cutoff = [], d("2025-02-28")
    for i in range(400):
        day, missed = d("2023-04-01") + dt.timedelta(days=draw.randint(0, 400)), 0
        while day <= cutoff and draw.random() > 0.03 + 0.4 * missed:
            missed = draw.random() < 0.15
            rows += [] if missed else [{"investor_id": f"I{i}", "amfi_code": 1, "transaction_date": str(day)}]
            day += dt.timedelta(days=30)
    return txn(spark, rows + [{"investor_id": f"I{i}", "amfi_code": 1, "transaction_date": "2025-03-10"} for i in range(0, 400, after)] if after else rows)


def test_rows_after_the_cutoff_change_no_forecast(spark):
    found = [{r[0]: r[1] for r in sips.lapse_forecast(lapse_table(spark, random.Random(1), after)).collect()} for after in (0, 2, 3)]
    assert found[0] == found[1] == found[2]
    assert len(set(found[0].values())) > 3 and all(0 <= p <= 1 for p in found[0].values())


def test_forecast_puts_most_pairs_in_order(spark):
    rows = sips.lapse_forecast(read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "investor_transactions")).collect()
    lapsed, others = ([r[1] for r in rows if r[2] is x] for x in (True, False))
    ordered = sum((a > b) + (a == b) / 2 for a in lapsed for b in others) / (len(lapsed) * len(others))
    assert ordered >= 0.7
