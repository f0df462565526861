"""Streaming reads of arriving table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.sources.catalog import TABLES


def table_schema(name: str) -> str:
    """DDL of a raw table's declared columns."""
    return ", ".join(f"{c} {t}" for c, t in TABLES[name])


def read_arriving(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` that arrive in ``folder``, oldest first.

    ``files_per_batch`` caps how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(table_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
