"""Approximate reports checked against brute-force ranks computed in pandas."""

import numpy as np

from fundscope.plans import investor_reports, risk_reports
from tests.compare import data_dir


def _within(values: np.ndarray, chosen: float, p: float) -> bool:
    """``chosen`` is a value of ``values`` whose 1-based ascending position lies within 0.01n + 1 of p*n."""
    s = np.sort(values)
    n = len(s)
    positions = np.nonzero(s == chosen)[0] + 1
    return positions.size > 0 and bool(np.any(np.abs(positions - p * n) <= 0.01 * n + 1))


def test_var_approx_rank_bound_and_exact_tail(spark):
    root = data_dir("sf0.01")
    own = risk_reports.daily_returns_own(spark, root).toPandas()
    approx = risk_reports.var_approx(spark, root).toPandas()
    assert set(approx.amfi_code) == set(own.amfi_code)
    for row in approx.itertuples():
        r = own.loc[own.amfi_code == row.amfi_code, "daily_return"].to_numpy()
        assert row.n_returns == len(r)
        assert _within(r, row.var_95, 0.05)
        assert np.isclose(row.cvar_95, r[r <= row.var_95].mean(), rtol=1e-12)


def test_quartiles_approx_rank_bound(spark):
    root = data_dir("sf0.01")
    from fundscope.operators.investors import AGE_GROUPS, sip_rows, usable_transactions
    from fundscope.sources import read_table

    usable = usable_transactions(read_table(spark, root, "investor_transactions"))
    amounts = (
        sip_rows(usable).where("amount > 0").where(usable.age_group.isin(AGE_GROUPS)).select("age_group", "amount").toPandas()
    )
    approx = investor_reports.sip_amount_quartiles_approx(spark, root).toPandas()
    assert set(approx.age_group) == set(amounts.age_group)
    for row in approx.itertuples():
        a = amounts.loc[amounts.age_group == row.age_group, "amount"].to_numpy()
        assert row.n == len(a)
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _within(a, v, p)
