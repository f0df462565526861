"""What a monthly plan could grow to in each scheme, by redrawing the scheme's own monthly returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.quality import clean_nav_history


def monthly_returns(nav: DataFrame) -> DataFrame:
    """Per scheme and calendar month: the return from the previous month's last day to this one's.

    Days without a NAV carry the latest earlier one. A month counts if the scheme
    has a finite NAV above zero on both days.
    """
    ends = clean_nav_history(nav).where(F.col("date") == F.last_day("date")).where((F.col("nav") > 0) & (F.col("nav") < float("inf")))
    scheme = Window.partitionBy("amfi_code").orderBy("date")
    before = F.when(F.lag("date").over(scheme) == F.last_day(F.add_months("date", -1)), F.lag("nav").over(scheme))
    return ends.select("amfi_code", "date", (F.col("nav") / before - 1).alias("monthly_return")).where("monthly_return is not null")


def plan_outcomes(returns: np.ndarray, payments: int, amount: float, paths: int, seed: list[int]) -> np.ndarray:
    """What the plan is worth after its last month on each of ``paths`` random paths, in ascending order."""
    draw = np.random.default_rng(seed)
    growth = 1 + np.sort(returns)  # the order in which Spark gathered them doesn't matter
    worth = np.zeros(paths)
    for _ in range(payments):
        worth += amount
        worth *= growth[draw.integers(0, len(growth), paths, np.uint32)]
    return np.sort(worth)


def sip_goal_outcomes(
    nav: DataFrame, payments: int = 120, amount: float = 1000.0, least_months: int = 12, paths: int = 20_000, seed: int = 11
) -> DataFrame:
    """Per scheme with ``least_months`` monthly returns: the plan's 10%, 50% and 90% outcomes and its chance of a loss.

    The plan pays ``amount`` at the start of each of ``payments`` months, and each
    month's return is drawn independently from the scheme's own. A loss is an
    outcome below the sum paid in. With 20,000 paths a chance is off by 0.0035 at
    most as a standard error. The draw depends on ``seed`` and the scheme's code,
    so the same table always gives the same figures.
    """
    # A scheme's array is bounded by the months of the calendar.
    schemes = monthly_returns(nav).groupBy("amfi_code").agg(F.collect_list("monthly_return").alias("returns"))
    schemes = schemes.where(F.size("returns") >= least_months)
    # These rows are few and small but costly, so a stated number of tasks keeps them from being merged into one.
    tasks = int(nav.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def simulate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for code, returns in part.itertuples(index=False):
                final = plan_outcomes(np.asarray(returns), payments, amount, paths, [seed, code % (1 << 64)])
                quantiles = (float(final[int(share * paths)]) for share in (0.1, 0.5, 0.9))
                rows.append((code, len(returns), *quantiles, float(np.searchsorted(final, payments * amount) / paths)))
            yield pd.DataFrame(rows, columns=["amfi_code", "months", "low_value", "median_value", "high_value", "loss_chance"])

    return schemes.repartition(tasks).mapInPandas(
        simulate, "amfi_code bigint, months bigint, low_value double, median_value double, high_value double, loss_chance double"
    )
