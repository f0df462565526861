"""Prices investor transactions live, from a stream of transactions and a stream of NAVs.

Either stream may run ahead of the other, and rows may arrive in any order. Both
are read by one query, so that one checkpoint covers them. Each micro-batch writes
its new transactions once, with the price known by then, and notes per scheme the
day from which its new NAVs may change earlier prices. :func:`priced_transactions`
prices only the transactions again that such a note is about. A NAV that arrives
after its transactions therefore still prices them, and a late NAV corrects
transactions that had an older price, without writing them again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundscope.operators.quality import check_transactions, clean_nav_history
from fundscope.streaming.changelog import changelog_writer, committed_rows

TRANSACTION_SCHEMA = "row_id bigint, investor_id string, amfi_code bigint, transaction_day date, transaction_type string, amount double"
NAV_SCHEMA = "amfi_code bigint, date date, nav double"
PRICED_SCHEMA = f"{TRANSACTION_SCHEMA}, price double, units double"
TRANSACTION_COLUMNS, NAV_COLUMNS = ([c.split()[0] for c in schema.split(", ")] for schema in (TRANSACTION_SCHEMA, NAV_SCHEMA))
CHANGED_SCHEMA = "amfi_code bigint, since date"


def changed_from(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Per scheme with new NAV rows: ``since``, the first day whose price they may change.

    That is the day after the latest NAV row before them, as a price holds until the next one.
    """
    first = new.groupBy("amfi_code").agg(F.min("date").alias("first"))
    earlier = stored.join(first, "amfi_code").groupBy("amfi_code", "first").agg(F.max(F.when(F.col("date") < F.col("first"), F.col("date"))).alias("before"))
    return earlier.select("amfi_code", F.coalesce(F.date_add("before", 1), F.col("first")).alias("since"))


def price(transactions: DataFrame, navs: DataFrame) -> DataFrame:
    """Transactions with their price and units; both NULL without a NAV above zero for the day."""
    daily = clean_nav_history(navs.join(transactions.select("amfi_code").distinct(), "amfi_code", "left_semi")).where("nav > 0")
    daily = daily.select("amfi_code", F.col("date").alias("transaction_day"), F.col("nav").alias("price"))
    priced = transactions.join(daily, ["amfi_code", "transaction_day"], "left")
    return priced.select(*transactions.columns, "price", (F.col("amount") / F.col("price")).alias("units"))


def start_pricing(transactions: DataFrame, navs: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Price clean transactions that name a scheme as they and the NAVs arrive; :func:`priced_transactions` reads the result.

    A restart with the same ``checkpoint`` goes on after the last finished
    micro-batch; one that is run again replaces its own rows.
    """

    clean = check_transactions(transactions).where("is_clean and amfi_code is not null")
    one = clean.select(*TRANSACTION_COLUMNS, F.lit(False).alias("is_nav"))
    two = navs.select(*NAV_COLUMNS, F.lit(True).alias("is_nav"))

    def update(batch: DataFrame, batch_id: int) -> None:
        # Without a copy each step below would read and check the arrived rows again. On disk it takes no memory.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            new = batch.where("is_nav").select(*NAV_COLUMNS)
            changelog_writer(f"{sink}/navs")(new, batch_id)
            history = committed_rows(batch.sparkSession, f"{sink}/navs", NAV_SCHEMA).drop("batch_id")
            changelog_writer(f"{sink}/changed")(changed_from(new, history), batch_id)
            arrived = batch.where("not is_nav").select(*TRANSACTION_COLUMNS)
            changelog_writer(f"{sink}/priced")(price(arrived, history), batch_id)
        finally:
            batch.unpersist()

    both = one.unionByName(two, allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def priced_transactions(spark: SparkSession, sink: str) -> DataFrame:
    """Every transaction that has arrived, with its latest price."""
    written = committed_rows(spark, f"{sink}/priced", PRICED_SCHEMA)
    changes = committed_rows(spark, f"{sink}/changed", CHANGED_SCHEMA)
    # One row per scheme, with a day for each micro-batch that brought NAVs of it.
    changes = changes.groupBy("amfi_code").agg(F.collect_list(F.struct("batch_id", "since")).alias("changes"))
    outdated = F.exists("changes", lambda c: (c["batch_id"] > F.col("written_in")) & (c["since"] <= F.col("transaction_day")))
    rows = written.withColumnRenamed("batch_id", "written_in").join(F.broadcast(changes), "amfi_code", "left")
    rows = rows.withColumn("outdated", F.coalesce(outdated, F.lit(False)))
    again = price(rows.where("outdated").select(*TRANSACTION_COLUMNS), committed_rows(spark, f"{sink}/navs", NAV_SCHEMA).drop("batch_id"))
    return rows.where("not outdated").select(*again.columns).unionByName(again)
