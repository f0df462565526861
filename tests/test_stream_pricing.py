"""Live pricing of made-up transactions: late NAVs, corrections, and a restart."""

from fundscope.streaming import pricing
from fundscope.streaming.sources import read_arriving
from tests.frames import d, frame, txn


def test_late_navs_price_and_correct_transactions_and_a_restart_repeats_nothing(spark, scratch):
    def arrive(table, rows):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")

    def navs(*rows):
        arrive("navs", frame(spark, "nav_history", [{"amfi_code": c, "date": d(day), "nav": v} for c, day, v in rows]))

    def run():
        streams = (read_arriving(spark, f"{scratch}/{t}", n, 1) for t, n in (("txn", "investor_transactions"), ("navs", "nav_history")))
        pricing.start_pricing(*streams, f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()
        return {r["row_id"]: (r["price"], r["units"]) for r in pricing.priced_transactions(spark, f"{scratch}/sink").collect()}

    days = ["2024-01-01", "2024-01-03", "2024-01-06", "bad", "2024-01-06"]
    arrive("txn", txn(spark, [{"investor_id": "A", "amfi_code": 1 if i < 4 else None, "transaction_date": day} for i, day in enumerate(days)]))
    navs((2, "2024-01-01", 5.0))
    assert run() == {1: (None, None), 2: (None, None), 3: (None, None)}  # transactions run ahead; the last two aren't usable
    navs((1, "2024-01-01", 10.0), (1, "2024-01-05", 20.0))
    assert run() == {1: (10.0, 10.0), 2: (10.0, 10.0), 3: (None, None)}  # the 6th lies beyond the last NAV
    navs((1, "2024-01-08", 50.0))
    assert run() == {1: (10.0, 10.0), 2: (10.0, 10.0), 3: (20.0, 5.0)}  # and now within
    navs((1, "2024-01-02", 4.0))
    assert run() == {1: (10.0, 10.0), 2: (4.0, 25.0), 3: (20.0, 5.0)}  # a late NAV corrects the 3rd
    again = txn(spark, [{"row_id": 9, "investor_id": "B", "amfi_code": 1, "transaction_date": "2024-01-07"}])
    arrive("txn", again)
    found = run()
    assert found == run() == {1: (10.0, 10.0), 2: (4.0, 25.0), 3: (20.0, 5.0), 9: (20.0, 5.0)}
    assert pricing.priced_transactions(spark, f"{scratch}/sink").count() == 4


def test_a_late_nav_corrects_a_price_without_writing_transactions_again(spark, scratch):
    txn(spark, [{"investor_id": name, "amfi_code": 1, "transaction_date": "2024-01-03"} for name in "AB"]).write.parquet(f"{scratch}/txn")
    for day, nav in (("2024-01-01", 5.0), ("2024-01-04", 20.0), ("2024-01-03", 10.0)):
        frame(spark, "nav_history", [{"amfi_code": 1, "date": d(day), "nav": nav}]).coalesce(1).write.mode("append").parquet(f"{scratch}/navs")
    streams = (read_arriving(spark, f"{scratch}/{t}", n, k) for t, n, k in (("txn", "investor_transactions", None), ("navs", "nav_history", 1)))
    pricing.start_pricing(*streams, f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()
    assert [r["price"] for r in pricing.priced_transactions(spark, f"{scratch}/sink").collect()] == [10.0, 10.0]
    assert spark.read.parquet(f"{scratch}/sink/priced/changes").count() == 2


def test_arrived_rows_are_read_once(spark, scratch):
    copies = [{"row_id": i, "investor_id": "A", "amfi_code": code, "transaction_date": "2024-01-02"} for i, code in ((1, 1), (2, 1), (3, None), (4, 2))]
    txn(spark, copies).coalesce(1).write.parquet(f"{scratch}/txn")
    navs = [(1, "2024-01-01", 5.0), (1, "2024-01-02", None), (1, "2024-01-02", None), (2, "2024-01-02", float("nan"))]
    frame(spark, "nav_history", [{"amfi_code": c, "date": d(day), "nav": v} for c, day, v in navs]).coalesce(1).write.parquet(f"{scratch}/navs")
    streams = (read_arriving(spark, f"{scratch}/{t}", n) for t, n in (("txn", "investor_transactions"), ("navs", "nav_history")))
    query = pricing.start_pricing(*streams, f"{scratch}/sink", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(copies) + len(navs)
    assert {r["row_id"]: r["price"] for r in pricing.priced_transactions(spark, f"{scratch}/sink").collect()} == {1: 5.0, 2: 5.0, 4: None}
