"""How long SIPs last: survival curves per scheme, and a forecast of which investors stop paying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.quality import check_transactions
from fundscope.operators.relational import spread


def clean_sips(txn: DataFrame) -> DataFrame:
    """Clean transactions of type SIP, with ``transaction_day`` and ``amount``."""
    return check_transactions(txn).where("is_clean and transaction_type = 'SIP'")


def survival_curve(txn: DataFrame, stopped_after: int = 90) -> DataFrame:
    """Per scheme and length in days: SIPs at risk, SIPs that stopped, and the share that lasts longer (Kaplan-Meier).

    A SIP is one investor's instalments in one scheme. It has stopped if its last
    one lies more than ``stopped_after`` days before the table's latest; otherwise
    it is still running and counts only as long as it is known to have lasted.
    """
    sips = clean_sips(txn).where("amfi_code is not null").groupBy("investor_id", "amfi_code").agg(
        F.min("transaction_day").alias("first"), F.max("transaction_day").alias("last")
    )
    lengths = sips.groupBy("amfi_code", F.datediff("last", "first").alias("days"), "last").agg(F.count("*").alias("n"))
    latest = lengths.agg(F.max("last").alias("latest"))  # one row
    stopped = F.datediff("latest", "last") > stopped_after
    ends = lengths.join(F.broadcast(latest), how="cross").groupBy("amfi_code", "days").agg(
        F.sum("n").alias("ending"), F.sum(F.when(stopped, F.col("n")).otherwise(0)).alias("stopped")
    )
    scheme = Window.partitionBy("amfi_code")  # at most one row per day of the calendar
    at_risk = F.sum("ending").over(scheme.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    lasting = 1 - F.col("stopped") / F.col("at_risk")
    return ends.withColumn("at_risk", at_risk).select(
        "amfi_code", "days", "at_risk", "stopped",
        F.product(lasting).over(scheme.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
    )


def lapse_forecast(txn: DataFrame, cutoff: dt.date = dt.date(2025, 2, 28), period: int = 90, weight: int = 20) -> DataFrame:
    """How likely each investor with a SIP in the ``period`` days up to ``cutoff`` pays none in the next, and whether that happened.

    Time is cut into periods that end on the cutoff. What happened after each
    earlier period to investors with as many instalments and as many days since the
    last one gives the forecast; small groups are drawn towards the mean of all, as
    if ``weight`` more investors had behaved like it. Days after the cutoff only
    decide ``lapsed``. Without any earlier period the forecast is 0.5.
    """
    age = F.datediff(F.lit(cutoff), "transaction_day")
    number = F.floor(age / period).cast("int")
    # Shuffled first, as hardly any instalments are alike before: telling them apart there would only fill memory.
    sips = spread(clean_sips(txn).select("investor_id", "amfi_code", "transaction_day"), txn, "investor_id")
    periods = sips.groupBy("investor_id", number.alias("number")).agg(
        F.min(age).alias("age"), F.count_distinct("transaction_day", "amfi_code").alias("n")
    )
    # An investor has one row per period, so the window is bounded by the calendar.
    later = F.lag("number").over(Window.partitionBy("investor_id").orderBy("number"))
    seen = periods.where("number >= -1").select(
        "investor_id",
        "number",
        F.floor((F.col("age") - F.col("number") * period) / 10).alias("quiet"),
        F.least("n", F.lit(9)).alias("instalments"),
        F.coalesce(later != F.col("number") - 1, F.lit(True)).alias("lapsed"),
    )
    past = seen.where("number >= 1").groupBy("quiet", "instalments").agg(F.count_if("lapsed").alias("stopped"), F.count("*").alias("all"))
    mean = past.agg(F.try_divide(F.sum("stopped"), F.sum("all")).alias("mean"))
    likely = (F.coalesce("stopped", F.lit(0)) + weight * F.coalesce("mean", F.lit(0.5))) / (F.coalesce("all", F.lit(0)) + weight)
    now = seen.where("number = 0").join(F.broadcast(past), ["quiet", "instalments"], "left")  # at most 81 rows
    return now.join(F.broadcast(mean), how="cross").select("investor_id", likely.alias("lapse_probability"), "lapsed")
