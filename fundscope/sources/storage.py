"""Where jobs write, and how a run's outputs become visible.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), in a subfolder per job and
input. Every run writes its tables into fresh ``run=<id>`` folders and only
then records a commit manifest under ``_commits``. Readers take the newest
committed run, so a run that stops half way is never seen, a rerun replaces
every output whole, and no job deletes files it did not make.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "output_name string, row_count bigint, path string, part_filter string, run_id string"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def output_root(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder for ``job`` run over the tables at ``source``."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/fundscope/{job}/{tag}"


def new_run_id() -> str:
    """Sortable, unique run identifier."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class OutputRun:
    """One run of a job: tables written to fresh folders, visible only after :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = new_run_id()
        self._written: list[tuple[str, str, str | None, DataFrame]] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/run={self.run_id}"

    def write(self, name: str, df: DataFrame, csv_report: bool = False) -> DataFrame:
        """Write ``df`` as Parquet (and optionally a headed CSV copy) and return it read back.

        Reading the written files back cuts the lineage, so later steps and the
        row counts reuse the result instead of recomputing it.
        """
        path = self.path(name)
        df.write.parquet(path)
        written = self.spark.read.parquet(path)
        if csv_report:
            written.write.option("header", True).csv(f"{self.root}/{name}_csv/run={self.run_id}")
        self._written.append((name, path, None, written))
        return written

    def keep(self, name: str, path: str) -> DataFrame:
        """Make a table that an earlier run wrote at ``path`` part of this run too, and return it."""
        kept = self.spark.read.parquet(path)
        self._written.append((name, path, None, kept))
        return kept

    def write_split(self, name: str, df: DataFrame, flag: str, parts: dict[bool, str]) -> dict[bool, DataFrame]:
        """Write ``df`` split by boolean column ``flag``; register each side under its own name.

        Each side (for example clean and quarantined rows) is written in a pass
        of its own, into the folder of a partition: writing both at once would
        sort all rows of a task by ``flag`` in memory. Each side reads back
        through partition pruning.
        """
        base = self.path(name)
        for value in parts:
            df.where(F.col(flag) == value).drop(flag).write.parquet(f"{base}/{flag}={str(value).lower()}")
        out = {}
        for value, part_name in parts.items():
            cond = f"{flag} = {str(value).lower()}"
            side = self.spark.read.schema(df.schema).parquet(base).where(cond).drop(flag)
            self._written.append((part_name, base, cond, side))
            out[value] = side
        return out

    def commit(self) -> DataFrame:
        """Record the manifest that makes this run's outputs the current ones."""
        rows = [(n, df.count(), p, cond, self.run_id) for n, p, cond, df in self._written]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.json(f"{self.root}/_commits/{self.run_id}")
        return manifest


def publish(spark: SparkSession, source: str, name: str, df: DataFrame) -> DataFrame:
    """Write one report over the tables at ``source`` as a committed run, log its rows and return it read back."""
    run = OutputRun(spark, output_root(spark, name, source))
    written = run.write(name, df)
    log.info("%s: %d rows written", name, run.commit().first()["row_count"])
    return written


def latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest rows of the newest committed run under ``root``."""
    runs = spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", True).json(f"{root.rstrip('/')}/_commits")
    newest = runs.agg(F.max("run_id").alias("run_id"))
    return runs.join(newest, "run_id").select("output_name", "row_count", "path", "part_filter", "run_id")


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the newest committed run under ``root``."""
    row = latest_manifest(spark, root).where(F.col("output_name") == name).select("path", "part_filter").first()
    if row is None:
        raise FileNotFoundError(f"no committed output {name!r} under {root!r}")
    df = spark.read.parquet(row["path"])
    if row["part_filter"]:
        flag = row["part_filter"].split("=")[0].strip()
        df = df.where(row["part_filter"]).drop(flag)
    return df


def read_report(spark: SparkSession, path: str, schema: str, optional: bool = False) -> DataFrame | None:
    """Read a headed CSV report written by a job; with ``optional=True`` a missing report gives None."""
    try:
        return spark.read.schema(schema).option("header", True).csv(path)
    except AnalysisException as err:
        if optional and "PATH_NOT_FOUND" in str(err):
            return None
        raise
