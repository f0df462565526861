"""An idempotent changelog sink for stateful streaming aggregations.

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys
whose state changed. Each micro-batch is written to its own attempt folder
under ``changes/`` and then recorded under ``_commits``. Spark replays a
micro-batch with the same id and the same rows after a failure, so two
committed attempts of one batch hold the same rows; readers take one of them.
The current state of a key is its row from the latest committed batch.

A long-running stream accumulates many small change folders, so
:func:`compact` writes the current state as a snapshot tagged with the last
batch it covers; readers then start from the newest snapshot and apply only
later changes. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id bigint, attempt string"
SNAPSHOT_SCHEMA = "batch_id bigint, path string"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's changed rows to the changelog at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{path}/changes/batch_id={batch_id}/attempt={attempt}")
        record = batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        record.coalesce(1).write.json(f"{path}/_commits/{batch_id}-{attempt}")

    return write


def _read_json(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def _latest_snapshot(spark: SparkSession, path: str):
    snapshots = _read_json(spark, f"{path}/_snapshots", SNAPSHOT_SCHEMA)
    if snapshots is None:
        return None
    return snapshots.orderBy(F.desc("batch_id")).first()


def _changes(spark: SparkSession, path: str, schema: str, commits: DataFrame) -> DataFrame:
    """The rows of one committed attempt of each micro-batch, with ``batch_id``."""
    changes = spark.read.schema(f"{schema}, batch_id bigint, attempt string").parquet(f"{path}/changes")
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return changes.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def committed_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row of the committed micro-batches, with its ``batch_id``, where rows are only ever added."""
    commits = _read_json(spark, f"{path}/_commits", COMMIT_SCHEMA)
    if commits is None:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return _changes(spark, path, schema, commits)


def _state(spark: SparkSession, path: str, key: Sequence[str], schema: str, commits: DataFrame) -> DataFrame:
    """Newest snapshot plus the committed changes after it, reduced to the latest row per key."""
    committed = _changes(spark, path, schema, commits)
    snapshot = _latest_snapshot(spark, path)
    if snapshot is not None:
        base = spark.read.schema(schema).parquet(snapshot["path"]).withColumn("batch_id", F.lit(snapshot["batch_id"]))
        committed = base.unionByName(committed.where(F.col("batch_id") > snapshot["batch_id"]))
    values = [c for c in committed.columns if c not in (*key, "batch_id")]
    latest = committed.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), "batch_id").alias("_state")
    )
    return latest.select(*key, "_state.*")


def read_state(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> DataFrame:
    """Current state: per key, its row from the latest committed micro-batch (or the newest snapshot).

    ``schema`` is the DDL of the aggregation's output rows.
    """
    commits = _read_json(spark, f"{path}/_commits", COMMIT_SCHEMA)
    if commits is None:
        return spark.createDataFrame([], schema)
    return _state(spark, path, key, schema, commits)


def compact(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> int | None:
    """Write the current state as a snapshot covering every committed batch so far.

    Returns the last batch id covered (None when nothing is committed). Safe
    to run while the stream runs: batches committed later are applied on top
    of the snapshot by :func:`read_state`.
    """
    commits = _read_json(spark, f"{path}/_commits", COMMIT_SCHEMA)
    if commits is None:
        return None
    last = commits.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    state = _state(spark, path, key, schema, commits.where(F.col("batch_id") <= last))
    target = f"{path}/snapshots/{last}-{uuid.uuid4().hex}"
    state.write.parquet(target)
    spark.createDataFrame([(last, target)], SNAPSHOT_SCHEMA).coalesce(1).write.json(f"{path}/_snapshots/{last}-{uuid.uuid4().hex}")
    return last
