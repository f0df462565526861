"""Quality selection by importance resampling.

Two hashed n-gram models are counted, one over the texts of a labelled target
sample and one over all texts. A document's importance is the ratio of its
probabilities under the two models, per square root of its words. Documents
are drawn without replacement in proportion to their importance: each adds
Gumbel noise to its log ratio, and the top k stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import stage
from fundscope.llm.near_dup import WordHashes

#: Buckets for hashed words and for hashed word pairs.
WORDS, PAIRS = 1 << 19, 1 << 18
#: Counts added to both models: the ratio of a rare word or pair stays near 1.
WORD_PRIOR, PAIR_PRIOR = 2.0, 40.0

_hashes = WordHashes()


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's lower-cased words without outer punctuation, and of its word pairs."""
    words = [w.strip(b".,!?;:") or w for w in (text or b"").lower().split()]
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
    pairs ^= pairs >> np.uint64(31)
    return (codes % np.uint64(WORDS)).astype(np.int64), (pairs % np.uint64(PAIRS)).astype(np.int64) + WORDS


def log_ratios(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target to raw model per bucket.

    A word's ratio counts only below 1/e: many neutral words don't outweigh the few that tell a text apart.
    """
    out = np.zeros(len(everything), np.float32)
    for part, prior in ((slice(0, WORDS), WORD_PRIOR), (slice(WORDS, None), PAIR_PRIOR)):
        expected = everything[part] * (target[part].sum() / max(1, everything[part].sum()))
        out[part] = np.log((target[part] + prior) / (expected + prior))
    words = out[:WORDS]
    words[words > -1] = 0
    return out


def best_cut(weights: np.ndarray, good: np.ndarray, care: float = 2.0) -> float:
    """The weight that best parts good from bad rows, where keeping good ones counts ``care`` times."""
    if not good.any() or good.all():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    kept = 1 - np.cumsum(good[order]) / good.sum()
    caught = np.cumsum(~good[order]) / (~good).sum()
    gain = care * kept + caught
    at = int(gain.argmax())
    return float(weights[order][at]) if gain[at] > care else -np.inf


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 100_000) -> float:
    """The ``k``-th largest value of a column: a sketch narrows the range until ``few`` values are left in it."""
    low, high, above = -np.inf, np.inf, 0
    while True:
        inside = rows.where((F.col(column) >= low) & (F.col(column) < high))
        n = inside.count()
        place = k - above
        if n > few:
            share = [max(0.0, 1 - place / n - 0.001), min(1.0, 1 - place / n + 0.001)]
            a, b = inside.agg(F.percentile_approx(column, share, 10_000)).first()[0]
            more = inside.where(F.col(column) >= b).count()
            held = inside.where((F.col(column) >= a) & (F.col(column) < b)).count()
            if more < place <= more + held < more + n:
                low, high, above = a, b, above + more
                continue
        values = inside.orderBy(F.desc(column)).select(column).limit(place).agg(F.min(column)).first()[0]
        return float(values)


def resample(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, temperature: float = 0.02, seed: int = 29
) -> DataFrame:
    """Every row of ``docs`` with its importance and whether it was drawn.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``good``.
    At most ``labelled_rows`` labelled documents are used, those whose hashed
    ids are lowest: two thirds of them teach the target model, and the rest set
    the weight that best separates good from bad. As many documents are drawn as
    exceed that weight. Columns: ``doc_id``, ``weight`` (log importance), ``kept``.
    ``temperature`` scales the noise. Texts without words, NULL ones included,
    are never kept. Without labels of both kinds all others are. The draw
    depends on ``seed``, ``doc_id`` and the weight alone; repeated rows share it.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    sample = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    sample = sample.orderBy(place, "doc_id").limit(labelled_rows).withColumn("teach", F.pmod(place, F.lit(3)) > 0)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    marked = rows.join(F.broadcast(sample), "doc_id", "left")  # at most labelled_rows rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, WORDS + PAIRS), np.int64)
        for batch in batches:
            for text, target in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.concatenate(features(text))
                np.add.at(sums[0], found, 1)
                if target:
                    np.add.at(sums[1], found, 1)
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(s[used]) for s in sums)], ["bucket", "everything", "target"])

    target = F.coalesce(F.col("good") & F.col("teach"), F.lit(False))
    counted = marked.select("text", target.alias("target")).mapInArrow(count, "bucket bigint, everything bigint, target bigint")
    # At most WORDS + PAIRS rows.
    sums = counted.groupBy("bucket").agg(F.sum("everything").alias("everything"), F.sum("target").alias("target")).toArrow()
    models = np.zeros((2, WORDS + PAIRS))
    for i, name in enumerate(("everything", "target")):
        models[i, sums.column("bucket").to_numpy()] = sums.column(name).to_numpy()
    ratios = log_ratios(*models)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for text in batch.column("text").to_pylist():
                words, pairs = features(text)
                total = float(ratios[words].sum(dtype=np.float64) + ratios[pairs].sum(dtype=np.float64))
                weights.append(total / len(words) ** 0.5 if len(words) else None)
            columns = [batch.column("doc_id"), pa.array(weights, pa.float64()), batch.column("tested")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "weight", "tested"])

    tested = F.when(~F.col("teach"), F.col("good"))
    weighed = marked.select("doc_id", "text", tested.alias("tested")).mapInArrow(
        weigh, "doc_id bigint, weight double, tested boolean"
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "doc_id", "weight"), 11) + F.lit(0.5)) / float(1 << 53)
    weighed = stage(weighed.withColumn("key", F.col("weight") - temperature * F.ln(-F.ln(uniform))), "weights")
    tests = weighed.where("tested is not null and weight is not null").select("weight", "tested").toArrow()
    cut = best_cut(tests.column("weight").to_numpy(), tests.column("tested").to_numpy(zero_copy_only=False).astype(bool))
    k = weighed.where(F.col("weight") > cut).count()
    least = kth_largest(weighed.where("key is not null"), "key", k) if k else np.inf
    return weighed.select("doc_id", "weight", F.coalesce(F.col("key") >= least, F.lit(False)).alias("kept"))
