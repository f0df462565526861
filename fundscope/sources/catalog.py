"""The ten raw fund tables: declared columns, and reading them by name.

Tables are read by column name and cast to the declared type, so a file may
carry extra columns or a different column order. Columns that hold numbers or
dates as text in the source (transaction dates and amounts, published
performance figures, ``yyyy-MM`` months) stay text here; the operators parse
them with :mod:`fundscope.functions.parsing` so that bad cells can be counted
and rejected rather than lost at read time.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each raw table, in the order the tables are delivered.
TABLES: dict[str, list[tuple[str, str]]] = {
    "fund_master": [
        ("amfi_code", "bigint"),
        ("scheme_name", "string"),
        ("fund_house", "string"),
        ("category", "string"),
        ("plan", "string"),
        ("benchmark", "string"),
        ("launch_date", "date"),
        ("row_id", "bigint"),
    ],
    "nav_history": [
        ("amfi_code", "bigint"),
        ("date", "date"),
        ("nav", "double"),
    ],
    "scheme_performance": [
        ("row_id", "bigint"),
        ("amfi_code", "bigint"),
        ("scheme_name", "string"),
        ("fund_house", "string"),
        ("category", "string"),
        ("plan", "string"),
        ("return_1yr_pct", "string"),
        ("return_3yr_pct", "string"),
        ("return_5yr_pct", "string"),
        ("sharpe_ratio", "string"),
        ("std_dev_ann_pct", "double"),
        ("max_drawdown_pct", "double"),
        ("expense_ratio_pct", "string"),
        ("aum_crore", "double"),
        ("morningstar_rating", "int"),
        ("risk_grade", "string"),
    ],
    "investor_transactions": [
        ("row_id", "bigint"),
        ("investor_id", "string"),
        ("transaction_date", "string"),
        ("amfi_code", "bigint"),
        ("transaction_type", "string"),
        ("amount_inr", "string"),
        ("state", "string"),
        ("city_tier", "string"),
        ("age_group", "string"),
        ("gender", "string"),
        ("kyc_status", "string"),
    ],
    "portfolio_holdings": [
        ("row_id", "bigint"),
        ("amfi_code", "bigint"),
        ("portfolio_date", "date"),
        ("sector", "string"),
        ("weight_pct", "double"),
    ],
    "benchmark_indices": [
        ("date", "date"),
        ("index_name", "string"),
        ("close_value", "double"),
    ],
    "aum_by_fund_house": [
        ("date", "date"),
        ("fund_house", "string"),
        ("aum_crore", "double"),
        ("aum_lakh_crore", "double"),
    ],
    "monthly_sip_inflows": [
        ("month", "string"),
        ("sip_inflow_crore", "double"),
        ("active_sip_accounts_crore", "double"),
    ],
    "category_inflows": [
        ("month", "string"),
        ("category", "string"),
        ("net_inflow_crore", "double"),
    ],
    "industry_folio_count": [
        ("month", "string"),
        ("total_folios_crore", "double"),
    ],
}

# Tables that single reports read besides the catalog.
MORE_TABLES: dict[str, list[tuple[str, str]]] = {
    "benchmark_total_returns": [
        ("date", "date"),
        ("index_name", "string"),
        ("tri_value", "double"),
    ],
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table under ``root``: ``<root>/<name>.<fmt>`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table by column name with its declared types.

    ``fmt`` is ``parquet`` or ``csv`` (headed). Extra columns are dropped; a
    missing declared column raises Spark's ``AnalysisException``.
    """
    columns = (TABLES | MORE_TABLES).get(name)
    if columns is None:
        raise KeyError(f"unknown table {name!r}")
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Every column is read as text and cast by name: a reader schema would
        # bind by position, and the delivered column order is not guaranteed.
        df = spark.read.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns])


def read_tables(spark: SparkSession, root: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several raw tables; fails early when the folder is missing on the file system that Spark uses for it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileNotFoundError(f"table folder {root!r} does not exist")
    return {n: read_table(spark, root, n, fmt) for n in (names or TABLES)}
