"""Did the schemes that a Sharpe ranking would have recommended beat the rest afterwards?"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.returns import TRADING_DAYS


def recommender_backtest(nav: DataFrame, best: int = 3, year: int = 365) -> DataFrame:
    """Per month end and rank up to ``best``: the scheme, its Sharpe ratio of the past year and its return in the next.

    A month end counts if the table covers a year before and after it. Candidates
    have a NAV a year earlier or before and one on the day or later. Returns lie
    between consecutive NAVs of the past year. A closed scheme keeps its last price.
    ``others_return`` is the mean return of all candidates ranked lower.
    """
    usable = nav.where((F.col("nav") > 0) & (F.col("nav") < float("inf"))).groupBy("amfi_code", "date").agg(F.max("nav").alias("nav"))
    span = usable.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    months = F.sequence(F.trunc(F.date_add("first", year), "month"), F.greatest("last", F.date_add("first", year)), F.expr("INTERVAL 1 MONTH"))
    ends = F.filter(
        F.transform(months, lambda m: F.last_day(m)),
        lambda d: (F.date_sub(d, year) >= F.col("first")) & (F.date_add(d, year) <= F.col("last")),
    )
    days = span.select(ends.alias("days"))  # one row, a month end an element
    by_scheme = Window.partitionBy("amfi_code").orderBy("date")
    whole = Window.partitionBy("amfi_code")
    steps = usable.withColumns({
        "before": F.lag("nav").over(by_scheme),
        "date_before": F.lag("date").over(by_scheme),
        "until": F.coalesce(F.lead("date").over(by_scheme), F.lit("9999-12-31").cast("date")),
        "opened": F.min("date").over(whole),
        "closed": F.max("date").over(whole),
    }).join(F.broadcast(days), how="cross")
    steps = steps.withColumn("day", F.explode(F.filter("days", lambda d: (F.col("opened") <= F.date_sub(d, year)) & (F.col("closed") >= d))))

    def price(day) -> F.Column:
        return F.max(F.when((F.col("date") <= day) & (day < F.col("until")), F.col("nav")))

    past = (F.col("date_before") >= F.date_sub("day", year)) & (F.col("date") <= F.col("day"))
    daily = F.when(past, F.col("nav") / F.col("before") - 1)
    scored = steps.groupBy("day", "amfi_code").agg(
        F.avg(daily).alias("mean"),
        F.stddev_samp(daily).alias("deviation"),
        (price(F.date_add("day", year)) / price(F.col("day")) - 1).alias("next_year_return"),
    )
    scored = scored.where("deviation > 0").withColumn("sharpe_ratio", F.col("mean") / F.col("deviation") * math.sqrt(TRADING_DAYS))
    order = Window.partitionBy("day").orderBy(F.desc("sharpe_ratio"), "amfi_code")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    others = F.avg(F.when(F.col("rank") > best, F.col("next_year_return"))).over(Window.partitionBy("day"))
    return ranked.withColumn("others_return", others).where(F.col("rank") <= best).select(
        F.col("day").alias("decision_day"), "rank", "amfi_code", "sharpe_ratio", "next_year_return", "others_return"
    )
