"""Streaming jobs over arriving investor transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundscope.operators.investors import sip_rows, usable_transactions
from fundscope.operators.quality import check_transactions
from fundscope.streaming.changelog import changelog_writer, committed_rows, read_state
from fundscope.streaming.sources import table_schema

CHECKED_SCHEMA = table_schema("investor_transactions") + ", transaction_day date, amount double, reasons array<string>"
MONTHLY_SCHEMA = "month date, transaction_count bigint"
SIP_STATE_SCHEMA = (
    "investor_id string, sip_count bigint, first_sip_date date, last_sip_date date, total_sip_amount double"
)


def start_validation(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Check every arriving transaction and append it to the clean or the quarantine table of ``sink``.

    The checks are those of the batch cleaner and look at each row alone, so
    no state is kept and nothing waits for late rows. Each table gets its rows
    in a pass of its own: rows go straight to the file, and no task has to sort
    its rows by table first. A micro-batch that is run again replaces its own rows.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        checked = check_transactions(batch)
        changelog_writer(f"{sink}/clean")(checked.where("is_clean").drop("is_clean"), batch_id)
        changelog_writer(f"{sink}/quarantine")(checked.where("not is_clean").drop("is_clean"), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_validated(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the validation stream has committed: clean rows and quarantined rows with reasons."""
    clean = clean_side(spark, sink).withColumn("is_clean", F.lit(True))
    return clean.unionByName(quarantine_side(spark, sink).withColumn("is_clean", F.lit(False)))


def clean_side(spark: SparkSession, sink: str) -> DataFrame:
    """The clean transactions table of a validation sink."""
    return committed_rows(spark, f"{sink}/clean", CHECKED_SCHEMA).drop("batch_id")


def quarantine_side(spark: SparkSession, sink: str) -> DataFrame:
    """The quarantined transactions, with their reasons."""
    return committed_rows(spark, f"{sink}/quarantine", CHECKED_SCHEMA).drop("batch_id")


def _start_changelog(frame: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_monthly_volume(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep transaction counts per calendar month; a late row still counts in its own month.

    The counts are streaming state with no watermark, because a row may
    arrive long after its month; the state holds one counter per month.
    """
    counts = usable_transactions(stream).groupBy(F.trunc("tx_date", "month").alias("month")).agg(
        F.count("*").alias("transaction_count")
    )
    return _start_changelog(counts, sink, checkpoint, available_now)


def monthly_volume(spark: SparkSession, sink: str) -> DataFrame:
    """Current monthly counts of a monthly-volume stream."""
    return read_state(spark, sink, ["month"], MONTHLY_SCHEMA)


def start_sip_state(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-investor SIP state: instalments, first and last date, total amount.

    Only investors touched by a micro-batch are emitted and written, so each
    trigger costs the changed investors, not the whole investor base.
    """
    state = sip_rows(usable_transactions(stream)).groupBy("investor_id").agg(
        F.count("*").alias("sip_count"),
        F.min("tx_date").alias("first_sip_date"),
        F.max("tx_date").alias("last_sip_date"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_sip_amount"),
    )
    return _start_changelog(state, sink, checkpoint, available_now)


def sip_state(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-investor SIP state of a SIP-state stream."""
    return read_state(spark, sink, ["investor_id"], SIP_STATE_SCHEMA)
