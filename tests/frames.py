"""Small hand-built tables with the raw schemas, for edge-case tests.

Every row built here is made up for the tests: investors, schemes and
amounts are invented, and malformed values (``abc``, ``2024-02-30``,
``1,234.00``) are deliberately corrupted input.
"""

from __future__ import annotations

import datetime as dt

from fundscope.sources.catalog import TABLES


def schema(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in TABLES[name])


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` from partial rows; missing columns are NULL."""
    cols = [c for c, _ in TABLES[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema(name))


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def master(spark, codes, names=None):
    names = names or [f"Scheme {c}" for c in codes]
    return frame(
        spark,
        "fund_master",
        [
            {"amfi_code": c, "scheme_name": n, "fund_house": "House", "category": "Equity", "plan": "Direct", "row_id": i}
            for i, (c, n) in enumerate(zip(codes, names), start=1)
        ],
    )


def txn(spark, rows):
    base = {"transaction_type": "SIP", "amount_inr": "100.00", "kyc_status": "Verified", "state": "S"}
    return frame(
        spark,
        "investor_transactions",
        [{**base, "row_id": i, **r} for i, r in enumerate(rows, start=1)],
    )
