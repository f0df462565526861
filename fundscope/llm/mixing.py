"""Mix text sources to target weights by weighted sampling without replacement.

Every source gets a share of all words by its weight. A source takes each of
its documents as many whole times as its target allows (complete epochs); the
rest of the target is filled by a weighted random choice: every document draws
an exponential key divided by its quality weight, documents are taken in
ascending order of that key, and a running sum of their sizes stops at the
budget. The place that is left goes to the document whose size comes nearest.

A source may hold most rows, so its running sum is never computed in one task:
documents fall into buckets by their key, buckets are summed first, and only
the one bucket in which the budget ends is ordered row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.common import WORD, stage

#: Sources up to this number are joined as a broadcast table; more are shuffled.
BROADCAST_SOURCES = 100_000


def letter_share(text: Column) -> Column:
    """A simple quality weight from 0.1 to 1: the share of characters that are neither digits nor symbols."""
    odd = F.length(text) - F.length(F.translate(text, "0123456789|#$%&*!<>{}[]=+_~^@\\/", ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - F.try_divide(odd, F.length(text)), F.lit(1.0)))


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take per source: a row per source with ``source``, ``source_size`` in, ``target`` added.

    ``weights`` go to the sources by code point, NULL last, and repeat. A target
    stops at ``most`` times its source's size, and the excess is shared again by
    weight. That settles where ``target = min(most * size, level * weight)`` for
    one level, which is found by taking sources in order of size over weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sources.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("source_size") / F.col("_w"), F.asc_nulls_last("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    open_weight = F.sum("_w").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    # The level if all sources before this one are full and this one and the rest are not.
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (
        weighed.withColumn("_level", level)
        .withColumn("_place", F.row_number().over(by_ratio))
        .withColumn("_open", F.col("_level") * F.col("_w") <= F.col("source_size") * most)
        .withColumn("_level", F.min_by("_level", F.when(F.col("_open"), F.col("_place"))).over(everything))
        .withColumn(
            "target", F.least(F.col("source_size") * float(most), F.coalesce(F.col("_level") * F.col("_w"), F.lit(0.0)))
        )
        .drop("_w", "_level", "_open", "_place")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 17,
    rows_per_bucket: int = 10_000,
    quality: Column | None = None,
) -> DataFrame:
    """How often each document enters the mix: every row of ``docs`` with the mix's figures.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Columns: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words, of the
    source), ``copies`` and ``taken`` (words taken, ``copies * size``).
    ``quality`` is a positive weight per row (default :func:`letter_share`).
    The draw depends on ``seed``, ``doc_id`` and the text alone, so reruns agree.
    NULL sources are a source of their own; NULL and empty texts have size 0
    and are taken as often as the complete epochs say; repeated rows count
    as separate documents.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / float(1 << 53)
    sized = docs.select(
        "doc_id",
        "source",
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
        (-F.ln(uniform) / (letter_share(text) if quality is None else quality)).alias("_key"),
    )
    sized = stage(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = stage(
        source_targets(sources, weights, most)
        .withColumn("_epochs", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)))
        .withColumn("_budget", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumn("_buckets", F.ceil(F.col("_rows") / rows_per_bucket)),
        "targets",
    )
    few = targets.count() <= BROADCAST_SOURCES

    def with_sources(rows: DataFrame, table: DataFrame) -> DataFrame:
        table = table.withColumnRenamed("source", "_source")
        joined = rows.join(F.broadcast(table) if few else table, F.col("source").eqNullSafe(F.col("_source")), "left")
        return joined.drop("_source")

    # exp(-key) lies between 0 and 1 and falls as the key grows.
    placed = with_sources(sized, targets).withColumn(
        "_bucket", F.floor((1 - F.exp(-F.col("_key"))) * F.col("_buckets")).cast("bigint")
    )
    in_order = Window.partitionBy("source").orderBy("_bucket")
    ends = (
        placed.groupBy("source", "_bucket", "_budget")
        .agg(F.sum("size").alias("_size"))
        .withColumn("_before", F.sum("_size").over(in_order) - F.col("_size"))
        .where(F.col("_before") + F.col("_size") > F.col("_budget"))
        .groupBy("source")
        .agg(F.min(F.struct("_bucket", "_before")).alias("_end"))
        .select("source", F.col("_end._bucket").alias("_last"), F.col("_end._before").alias("_before"))
    )
    placed = with_sources(placed, ends)
    whole = placed.where(F.col("_last").isNull() | (F.col("_bucket") != F.col("_last"))).withColumn(
        "_extra", (F.col("_last").isNull() & (F.col("_budget") > 0)) | F.coalesce(F.col("_bucket") < F.col("_last"), F.lit(False))
    )
    by_key = Window.partitionBy("source").orderBy("_key", "doc_id", "size")
    source = Window.partitionBy("source")
    room = F.col("_budget") - F.col("_before")
    edge = (
        placed.where(F.col("_bucket") == F.col("_last"))
        .withColumn("_sum", F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_extra", F.col("_sum") <= room)
        .withColumn("_gap", room - F.coalesce(F.max(F.when(F.col("_extra"), F.col("_sum"))).over(source), F.lit(0)))
        .withColumn("_miss", F.abs(F.col("_gap") - F.col("size")))
        .withColumn("_turn", F.row_number().over(source.orderBy("_extra", "_miss", "_key", "doc_id", "size")))
        .withColumn("_extra", F.col("_extra") | ((F.col("_turn") == 1) & (F.col("_miss") < F.col("_gap"))))
    )
    columns = ["doc_id", "source", "size", "source_size", "target", "_epochs", "_extra"]
    copies = F.col("_epochs") + (F.col("_extra") & (F.col("size") > 0)).cast("int")
    return (
        whole.select(*columns)
        .unionByName(edge.select(*columns))
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_epochs", "_extra")
    )
