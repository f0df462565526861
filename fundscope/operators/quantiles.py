"""Exact percentiles that never gather a group's values into one task.

Spark's exact ``percentile`` merges one counter per distinct value of a group
into a single buffer, which cannot spill; for a few very large groups (five
age groups over every SIP ever paid) that buffer grows with the data.

``exact_quantiles`` gives the same linearly interpolated result in three
distributed steps:

1. A mergeable sketch (``percentile_approx``, rank error at most n/accuracy)
   brackets each target rank between two values ``lo`` and ``hi`` chosen a
   few rank errors below and above it.
2. Rows below ``lo`` are counted and rows inside the bracket are counted per
   distinct value, both with partial aggregation before the shuffle.
3. Only the bracket's distinct values, about ``6n/accuracy`` of them, are
   ranked exactly to find the values at the two ranks around the target.

The bracket is checked: a value is returned only when the bracket provably
holds both target ranks; otherwise the query fails with an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
    few_groups: bool = False,
) -> DataFrame:
    """Per group of ``keys``: n and the linearly interpolated quantile of ``value`` at each of ``probs``.

    Position p(n-1) of the ascending non-null values, counted from 0. Output
    columns: the keys, ``n`` and one column per entry of ``names``. With
    ``few_groups`` (a fixed, small set of groups) the bracket table is
    broadcast, so the rows are never shuffled by group.
    """
    keys = list(keys)
    m = len(probs)
    margin = 3.0 / accuracy
    v = F.col("_v")
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    bounds = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    stats = rows.groupBy(*keys).agg(F.percentile_approx("_v", bounds, accuracy).alias("_b"))
    lo = [F.col("_b")[i] for i in range(m)]
    hi = [F.col("_b")[m + i] for i in range(m)]

    # One pass tags each row, per target, as below the bracket, inside it or
    # above it. Partial aggregation reduces the tags before the shuffle to one
    # row per (group, target) for each outer side, holding its count and its
    # value nearest the bracket (sketch rounding can leave a needed rank one
    # step outside), and one row per distinct value inside the bracket.
    def tag(i, side, inside):
        return F.struct(F.lit(i).alias("_i"), F.lit(side).alias("_side"), inside.alias("_bv"), v.alias("_raw"))

    none = F.lit(None).cast("double")
    tags = F.array(
        *[
            F.when(v < lo[i], tag(i, 0, none)).when(v <= hi[i], tag(i, 1, v)).otherwise(tag(i, 2, none))
            for i in range(m)
        ]
    )
    tagged = rows.join(F.broadcast(stats) if few_groups else stats, keys).select(*keys, F.explode(tags).alias("_t")).select(*keys, "_t.*")
    counts = tagged.groupBy(*keys, "_i", "_side", "_bv").agg(
        F.count("*").alias("_c"), F.max("_raw").alias("_max"), F.min("_raw").alias("_min")
    )
    # Running counts in (side, value) order give every entry its span of
    # 0-based ranks [_upto - _c, _upto) within the whole group.
    w = Window.partitionBy(*keys, "_i").orderBy("_side", "_bv")
    group = Window.partitionBy(*keys, "_i")
    # Every row of a group lands on exactly one side, so the sides' counts add
    # up to n and the targets come from the same partition as the ranks.
    pos = F.array(*[F.lit(float(p)) for p in probs])[F.col("_i")] * (F.col("n") - 1)
    ranked = (
        counts.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("_c").over(group))
        .withColumn("_k", F.floor(pos).cast("bigint"))
        .withColumn("_frac", pos - F.floor(pos))
    )

    first = F.col("_upto") - F.col("_c")
    side = F.col("_side")

    def value_at(rank):
        # Inside the bracket any rank of a value's span is that value; outside
        # it only the rank next to the bracket is known.
        return (
            F.when((side == 1) & (first <= rank) & (rank < F.col("_upto")), F.col("_bv"))
            .when((side == 0) & (rank == F.col("_upto") - 1), F.col("_max"))
            .when((side == 2) & (rank == first), F.col("_min"))
        )

    picks = ranked.groupBy(*keys, "_i", "n", "_frac").agg(
        F.max(value_at(F.col("_k"))).alias("_lower"),
        F.max(value_at(F.col("_k") + 1)).alias("_upper"),
    )
    missed = F.raise_error(F.lit("a quantile lies outside its bracket; raise the accuracy")).cast("double")
    lower = F.coalesce("_lower", missed)
    upper = F.when(F.col("_frac") == 0, lower).otherwise(F.coalesce("_upper", missed))
    per_prob = picks.select(*keys, "n", "_i", (lower + F.col("_frac") * (upper - lower)).alias("_q"))
    return per_prob.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
