"""Loading the raw tables into a typed catalog, and profiling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions import month_start, nan_to_null
from fundscope.sources import TABLES, OutputRun, output_root, read_tables
from fundscope.sources.catalog import table_path


def typed_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The ten raw tables read by column name, with ``yyyy-MM`` months as dates and NaN NAVs as NULL.

    Nothing else changes: no row is dropped or deduplicated, and transaction
    dates and amounts stay text for the cleaning job.
    """
    tables = read_tables(spark, root, fmt=fmt)
    for name, df in tables.items():
        if "month" in df.columns:
            tables[name] = df.withColumn("month", month_start("month"))
    tables["nav_history"] = tables["nav_history"].withColumn("nav", nan_to_null("nav"))
    return tables


def run_load_catalog(spark: SparkSession, root: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write typed copies of the ten tables as one run, register each by name, and return their sizes.

    Fails when the folder, a table or a declared column is missing. Each table
    is registered as a temporary view over its written copy.
    """
    run = OutputRun(spark, out_root)
    for name, df in typed_tables(spark, root, fmt).items():
        run.write(name, df).createOrReplaceTempView(name)
    manifest = run.commit()
    sizes = spark.createDataFrame([(n, len(c)) for n, c in TABLES.items()], "table_name string, column_count int")
    return manifest.select(F.col("output_name").alias("table_name"), "row_count").join(sizes, "table_name")


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entry point: typed copies under the session's checkpoint folder, registered as views."""
    return run_load_catalog(spark, root, output_root(spark, "load_catalog", root))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: stored type, rows, NULL cells and exact distinct non-null values (NaN is a value).

    One pass per table. Each cell becomes a row of its own, with its column's
    position and one field per type, so that the values a task has to tell
    apart don't carry a field for every column of the table.
    """
    types = list(dict.fromkeys(t for _, t in df.dtypes))

    def cell(position: int, name: str, dtype: str) -> Column:
        fields = [(F.col(name) if t == dtype else F.lit(None).cast(t)).alias(f"_value{k}") for k, t in enumerate(types)]
        return F.struct(F.lit(position).alias("_column"), *fields)

    cells = df.select(F.explode(F.array(*[cell(i, c, t) for i, (c, t) in enumerate(df.dtypes)])).alias("_cell")).select("_cell.*")
    values = cells.groupBy(*cells.columns).agg(F.count("*").alias("_cells"))

    def cells_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_cells"))), F.lit(0))

    aggs = [cells_where(F.col("_column") == 0).alias("_rows")]
    for i, (c, t) in enumerate(df.dtypes):
        found = (F.col("_column") == i) & F.col(f"_value{types.index(t)}").isNotNull()
        aggs += [cells_where(found).alias(f"_nn_{c}"), F.count_if(found).alias(f"_nd_{c}")]
    stats = values.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t).alias("data_type"),
                (F.col("_rows") - F.col(f"_nn_{c}")).alias("null_count"),
                F.col(f"_nd_{c}").alias("distinct_count"),
            )
            for c, t in df.dtypes
        ]
    )
    return stats.select(F.col("_rows").alias("row_count"), F.explode(entries).alias("_e")).select(
        F.lit(table_name).alias("table_name"),
        "_e.column_name",
        "_e.data_type",
        "row_count",
        "_e.null_count",
        "_e.distinct_count",
    )


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the ten raw tables as stored."""
    parts = [profile_table(spark.read.parquet(table_path(root, name)), name) for name in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count FROM {name}"
    for name, cols in TABLES.items()
)

PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count, "
    f"count(*) - count({col}) AS null_count, count(DISTINCT {col}) AS distinct_count FROM {name}"
    for name, cols in TABLES.items()
    for col, dtype in cols
)
