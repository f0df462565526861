"""A NAV store kept current by merging batches of NAV rows, safe to restart.

The store is partitioned by month. Merging a batch rewrites only the months
it touches: each touched month's current rows whose (amfi_code, date) the
batch does not carry, plus the batch rows, written in one job as a new
version folder partitioned by month. A commit record per touched month is
appended afterwards; the store is the newest committed version of every
month. A stop between the two leaves an uncommitted folder nobody reads, a
restart resumes after the last committed batch, and reapplying a batch
yields the same rows.

Each commit record also carries a fingerprint of the batch that was merged
(usable rows and a content hash). A later run skips a month only when its
batch is identical to the one merged last; corrected or additional rows for a
month already in the store are merged like new ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.returns import usable_nav
from fundscope.sources import output_root, read_table
from fundscope.sources.storage import new_run_id

COMMIT_SCHEMA = "month date, path string, version string, batch string"
STORE_SCHEMA = "amfi_code bigint, date date, nav double"
KEYS = ["amfi_code", "date"]


def _commits(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).json(f"{store}/_commits")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        # A new store: start an empty commit log.
        spark.createDataFrame([], COMMIT_SCHEMA).write.json(f"{store}/_commits/init")
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).json(f"{store}/_commits")


def _month_paths(spark: SparkSession, store: str) -> DataFrame:
    """Newest committed version folder of each month."""
    return _commits(spark, store).groupBy("month").agg(F.max_by("path", "version").alias("path"))


def _read_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*paths)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's current rows: (amfi_code, date, nav).

    The list of month folders is bounded by the calendar span of the store.
    """
    return _read_paths(spark, [r["path"] for r in _month_paths(spark, store).collect()])


def current_versions(spark: SparkSession, store: str) -> dict:
    """Month -> newest committed version folder; bounded by the calendar span of the store."""
    return {r["month"]: r["path"] for r in _month_paths(spark, store).collect()}


def merged_batches(spark: SparkSession, store: str) -> dict:
    """Month -> fingerprint of the batch merged last; bounded by the calendar span of the store."""
    newest = _commits(spark, store).groupBy("month").agg(F.max_by("batch", "version").alias("batch"))
    return {r["month"]: r["batch"] for r in newest.collect()}


def batch_fingerprints(nav: DataFrame) -> dict:
    """Month -> usable rows and a content hash that does not depend on row order.

    Months whose rows are all NULL or NaN are absent: they have nothing to merge.
    """
    content = F.xxhash64("amfi_code", "date", "nav")
    per_month = (
        usable_nav(nav)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("n"), F.sum(content.cast("decimal(38,0)")).cast("string").alias("h"))
    )
    return {r["month"]: f"{r['n']}:{r['h']}" for r in per_month.collect()}


def merge_batch(
    spark: SparkSession, store: str, batch: DataFrame, versions: dict | None = None, fingerprints: dict | None = None
) -> dict:
    """Merge NAV rows into the store by (amfi_code, date) in one job, then commit the touched months.

    NULL and NaN NAVs are skipped; an existing key is overwritten, a new key
    inserted. A batch without usable rows changes nothing. ``versions`` (month
    -> current folder) and ``fingerprints`` (month -> batch fingerprint) may be
    passed by a caller that already knows them; the updated month -> folder map
    is returned.
    """
    versions = current_versions(spark, store) if versions is None else dict(versions)
    fingerprints = batch_fingerprints(batch) if fingerprints is None else fingerprints
    if not fingerprints:
        return versions
    months = list(fingerprints)
    incoming = (
        usable_nav(batch)
        .groupBy("amfi_code", "date")
        .agg(F.max("nav").alias("nav"))
        .withColumn("month", F.trunc("date", "month"))
    )
    current = _read_paths(spark, [versions[m] for m in months if m in versions])
    kept = current.join(incoming.select(*KEYS), KEYS, "left_anti").withColumn("month", F.trunc("date", "month"))
    merged = kept.unionByName(incoming.select(*KEYS, "nav", "month"))
    version = new_run_id()
    base = f"{store}/data/{version}"
    merged.write.partitionBy("month").parquet(base)
    written = {m: f"{base}/month={m.isoformat()}" for m in months}
    records = spark.createDataFrame([(m, p, version, fingerprints[m]) for m, p in written.items()], COMMIT_SCHEMA)
    records.coalesce(1).write.json(f"{store}/_commits/{version}")
    versions.update(written)
    return versions


def run_upsert(spark: SparkSession, nav: DataFrame, store: str) -> DataFrame:
    """Apply ``nav`` to the store one calendar month per batch, in month order.

    A month is skipped only when its batch equals the one merged last. The
    pending months are first laid out once by month under the store's
    ``_incoming`` folder, so each batch reads only its own month through
    partition pruning instead of scanning the whole input again; a rerun with
    nothing pending stages nothing. The month list is bounded by the calendar,
    so it is the only thing brought to the Spark driver; every merge runs as a
    Spark job.
    """
    versions = current_versions(spark, store)
    known = merged_batches(spark, store)
    batches = batch_fingerprints(nav)
    pending = sorted(m for m, found in batches.items() if known.get(m) != found)
    if pending:
        incoming = f"{store}/_incoming/{new_run_id()}"
        by_month = usable_nav(nav).withColumn("month", F.trunc("date", "month"))
        by_month.where(F.col("month").isin(pending)).write.partitionBy("month").parquet(incoming)
        staged = spark.read.parquet(incoming)
        for month in pending:
            batch = staged.where(F.col("month") == F.lit(month)).drop("month")
            versions = merge_batch(spark, store, batch, versions, {month: batches[month]})
    return _read_paths(spark, list(versions.values()))


def nav_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep a NAV store under the session's checkpoint folder current from monthly batches of ``nav_history``."""
    nav = read_table(spark, root, "nav_history")
    return run_upsert(spark, nav, output_root(spark, "nav_incremental_upsert", root))


NAV_INCREMENTAL_UPSERT_SQL = """
SELECT amfi_code, date, max(nav) AS nav FROM nav_history
WHERE nav IS NOT NULL AND NOT isnan(nav) GROUP BY amfi_code, date
"""
