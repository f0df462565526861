"""Streams stopped part way and restarted from their checkpoint neither lose nor repeat rows."""

from pyspark.sql import functions as F

from fundscope.operators.investors import monthly_transaction_volume, sip_rows, usable_transactions
from fundscope.operators.quality import check_transactions
from fundscope.sources import read_table
from fundscope.streaming import nav as nav_streams
from fundscope.streaming import transactions as txn_streams
from fundscope.streaming.sources import read_arriving
from tests.compare import data_dir


def _land(df, landing, lo, hi):
    df.where((F.col("row_id") >= lo) & (F.col("row_id") < hi)).coalesce(1).write.mode("append").parquet(landing)


def _sorted(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_validation_restart_equals_batch(spark, scratch):
    txn = read_table(spark, data_dir("sf0.001"), "investor_transactions")
    hi = txn.agg(F.max("row_id")).first()[0] + 1
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(txn, landing, 0, hi // 3)
    _land(txn, landing, hi // 3, hi // 2)
    txn_streams.start_validation(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    _land(txn, landing, hi // 2, hi)
    txn_streams.start_validation(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    got = txn_streams.read_validated(spark, sink)
    want = check_transactions(txn)
    cols = ["row_id", "is_clean", "amount", "transaction_day"]
    assert got.count() == txn.count()
    assert _sorted(got, *cols) == _sorted(want, *cols)
    assert txn_streams.clean_side(spark, sink).count() + txn_streams.quarantine_side(spark, sink).count() == txn.count()


def test_monthly_volume_restart_counts_late_rows_once(spark, scratch):
    txn = read_table(spark, data_dir("sf0.001"), "investor_transactions")
    hi = txn.agg(F.max("row_id")).first()[0] + 1
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(txn, landing, 0, hi // 2)
    txn_streams.start_monthly_volume(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    # A second run with nothing new must change nothing.
    txn_streams.start_monthly_volume(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    _land(txn, landing, hi // 2, hi)
    txn_streams.start_monthly_volume(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    got = txn_streams.monthly_volume(spark, sink)
    want = monthly_transaction_volume(usable_transactions(txn))
    assert _sorted(got, "month", "transaction_count") == _sorted(want, "month", "transaction_count")


def test_sip_state_restart_counts_every_instalment_once(spark, scratch):
    txn = read_table(spark, data_dir("sf0.001"), "investor_transactions")
    hi = txn.agg(F.max("row_id")).first()[0] + 1
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    for lo, end in ((0, hi // 2), (hi // 2, hi), (hi, hi)):  # the last restart finds no rows
        _land(txn, landing, lo, end)
        txn_streams.start_sip_state(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    want = sip_rows(usable_transactions(txn)).groupBy("investor_id").agg(
        F.count("*").alias("sip_count"),
        F.min("tx_date").alias("first_sip_date"),
        F.max("tx_date").alias("last_sip_date"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_sip_amount"),
    )
    cols = ["investor_id", "sip_count", "first_sip_date", "last_sip_date", F.round("total_sip_amount", 2)]
    assert _sorted(txn_streams.sip_state(spark, sink), *cols) == _sorted(want, *cols)


def test_latest_nav_ignores_late_older_rows(spark, scratch):
    from tests.frames import d, frame

    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    first = frame(spark, "nav_history", [{"amfi_code": 1, "date": d("2024-01-05"), "nav": 12.0}])
    late = frame(
        spark,
        "nav_history",
        [
            {"amfi_code": 1, "date": d("2024-01-04"), "nav": 11.0},
            {"amfi_code": 1, "date": d("2024-01-06"), "nav": float("nan")},
            {"amfi_code": 2, "date": d("2024-01-06"), "nav": None},
        ],
    )
    first.write.mode("append").parquet(landing)
    nav_streams.start_latest_nav(read_arriving(spark, landing, "nav_history", 1), sink, ckpt).awaitTermination()
    late.write.mode("append").parquet(landing)
    nav_streams.start_latest_nav(read_arriving(spark, landing, "nav_history", 1), sink, ckpt).awaitTermination()
    got = [tuple(r) for r in nav_streams.latest_nav(spark, sink).collect()]
    assert got == [(1, d("2024-01-05"), 12.0, 3)]


def test_compacted_state_equals_full_changelog(spark, scratch):
    from fundscope.streaming.changelog import compact
    from fundscope.streaming.transactions import MONTHLY_SCHEMA

    txn = read_table(spark, data_dir("sf0.001"), "investor_transactions")
    hi = txn.agg(F.max("row_id")).first()[0] + 1
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(txn, landing, 0, hi // 2)
    txn_streams.start_monthly_volume(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    assert compact(spark, sink, ["month"], MONTHLY_SCHEMA) is not None
    _land(txn, landing, hi // 2, 3 * hi // 4)
    txn_streams.start_monthly_volume(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    # A second snapshot builds on the first and the changes after it.
    assert compact(spark, sink, ["month"], MONTHLY_SCHEMA) is not None
    _land(txn, landing, 3 * hi // 4, hi)
    txn_streams.start_monthly_volume(read_arriving(spark, landing, "investor_transactions", 1), sink, ckpt).awaitTermination()
    want = monthly_transaction_volume(usable_transactions(txn))
    assert _sorted(txn_streams.monthly_volume(spark, sink), "month", "transaction_count") == _sorted(
        want, "month", "transaction_count"
    )


def test_live_ingest_restart_overwrites_and_inserts(spark, scratch):
    from tests.frames import d, frame

    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    frame(
        spark,
        "nav_history",
        [
            {"amfi_code": 1, "date": d("2024-01-31"), "nav": 10.0},
            {"amfi_code": 1, "date": d("2024-02-01"), "nav": 11.0},
            {"amfi_code": 2, "date": d("2024-02-01"), "nav": None},
        ],
    ).write.mode("append").parquet(landing)
    nav_streams.start_live_ingest(read_arriving(spark, landing, "nav_history", 1), store, ckpt).awaitTermination()
    frame(
        spark,
        "nav_history",
        [
            {"amfi_code": 1, "date": d("2024-02-01"), "nav": 11.5},
            {"amfi_code": 2, "date": d("2024-02-02"), "nav": float("nan")},
            {"amfi_code": 3, "date": d("2024-02-02"), "nav": 7.0},
        ],
    ).write.mode("append").parquet(landing)
    nav_streams.start_live_ingest(read_arriving(spark, landing, "nav_history", 1), store, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in nav_streams.live_store(spark, store).collect())
    assert got == [(1, d("2024-01-31"), 10.0), (1, d("2024-02-01"), 11.5), (3, d("2024-02-02"), 7.0)]
