"""Streaming jobs over arriving NAV rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundscope.plans.nav_store import merge_batch, read_store
from fundscope.streaming.changelog import changelog_writer, read_state

LATEST_SCHEMA = "amfi_code bigint, latest_date date, nav double, rows_seen bigint"


def start_latest_nav(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each scheme's latest usable NAV and the number of rows seen.

    The latest date only moves forward: a late row with an older date changes
    rows_seen but never the NAV. NULL and NaN NAVs count as seen but never
    become the latest.
    """
    usable = F.col("nav").isNotNull() & ~F.isnan("nav")
    state = stream.groupBy("amfi_code").agg(
        F.max(F.when(usable, F.col("date"))).alias("latest_date"),
        F.max_by(F.when(usable, F.col("nav")), F.when(usable, F.col("date"))).alias("nav"),
        F.count("*").alias("rows_seen"),
    )
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_nav(spark: SparkSession, sink: str) -> DataFrame:
    """Current latest NAV per scheme with at least one usable NAV."""
    return read_state(spark, sink, ["amfi_code"], LATEST_SCHEMA).where(F.col("latest_date").isNotNull())


def start_live_ingest(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving NAV rows into the NAV store by (amfi_code, date).

    Each micro-batch is one merge job that rewrites only the months it
    touches; replaying a micro-batch after a failure merges the same rows
    again and leaves the store unchanged.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, store, batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_store(spark: SparkSession, store: str) -> DataFrame:
    """The NAV store fed by live ingestion."""
    return read_store(spark, store)
