"""Cleaning and data-quality rules for NAV history, transactions and published performance.

Each cleaner returns one DataFrame that keeps every input row it is about
(flagged or split, never silently dropped), plus a one-row metrics frame
computed from it, so the caller can write both and report the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import decimal_text, iso_date, nan_to_null
from fundscope.operators.funds import TEXT_METRICS, parsed_performance
from fundscope.operators.quantiles import exact_quantiles
from fundscope.operators.relational import spread

VALID_TYPES = ["SIP", "Lumpsum", "Redemption"]
VALID_KYC = ["Pending", "Rejected", "Verified"]
TRANSACTION_CHECKS = ["transaction_type", "transaction_date", "amount_inr", "kyc_status"]
RETURN_METRICS = ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct"]
PERFORMANCE_FLAGS = ["expense_ratio", "return_1yr", "return_3yr", "return_5yr", "duplicate_code"]


def labels_where(*checks: tuple[Column, str]) -> Column:
    """The labels whose condition holds, in the order given, as an array (empty when none).

    Built from ``concat`` of one-element arrays rather than a filter over an
    array, so the expression stays inside whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(label))).otherwise(empty) for cond, label in checks])


def clean_nav_history(nav: DataFrame, by_rows: bool = False) -> DataFrame:
    """Deduplicated NAV with one row per scheme and calendar day between its first and last date.

    nav is that day's non-null NAV, else the latest earlier one, else NULL;
    is_filled marks days without a non-null NAV row. The forward fill runs over
    observed rows only; each observed row then expands into itself and the
    days up to the next observation, so no calendar grid is joined. With
    ``by_rows`` the number of tasks follows the rows of ``nav``, which are
    counted first: quick where it is a table read from files.
    """
    # One shuffle by scheme serves both the merge of repeated rows and the window.
    dealt = spread(nav, nav, "amfi_code") if by_rows else nav.repartition("amfi_code")
    days = dealt.groupBy("amfi_code", "date").agg(F.max(nan_to_null("nav")).alias("_nav"))
    w = Window.partitionBy("amfi_code").orderBy("date")
    stepped = days.select(
        "amfi_code",
        "date",
        "_nav",
        F.last("_nav", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_filled"),
        F.lead("date").over(w).alias("_next"),
    )
    span = F.sequence(
        F.col("date"),
        F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date")),
        F.expr("INTERVAL 1 DAY"),
    )
    return stepped.select(
        "amfi_code",
        F.explode(span).alias("day"),
        "date",
        "_nav",
        "_filled",
    ).select(
        "amfi_code",
        F.col("day").alias("date"),
        F.col("_filled").alias("nav"),
        ((F.col("day") != F.col("date")) | F.col("_nav").isNull()).alias("is_filled"),
    )


def nav_metrics(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row of NAV cleaning counts: loaded, duplicates removed, filled, final, schemes."""
    loaded = raw.agg(F.count("*").alias("rows_loaded"))
    # Copies are told apart where they meet: before the shuffle few do, and looking for them would only fill memory.
    distinct = spread(raw, raw, "amfi_code", "date").distinct().agg(F.count("*").alias("_distinct"))
    out = clean.agg(
        F.count_if("is_filled").alias("rows_filled"),
        F.count("*").alias("rows_final"),
        F.count_distinct("amfi_code").alias("schemes"),
    )
    return (
        loaded.join(distinct, how="cross")
        .join(out, how="cross")
        .select(
            "rows_loaded",
            (F.col("rows_loaded") - F.col("_distinct")).alias("duplicates_removed"),
            "rows_filled",
            "rows_final",
            "schemes",
        )
    )


def check_transactions(txn: DataFrame) -> DataFrame:
    """Every transaction with its parsed day and amount, failing checks in ``reasons`` and ``is_clean``.

    Checks, in order: type is exactly SIP, Lumpsum or Redemption; date is a real
    ``yyyy-MM-dd`` day; amount is a plain decimal above zero; KYC status is
    exactly Pending, Rejected or Verified. Nothing else is checked.
    """
    day = iso_date("transaction_date")
    number = decimal_text("amount_inr")
    type_ok = F.coalesce(F.col("transaction_type").isin(VALID_TYPES), F.lit(False))
    amount_ok = F.coalesce(number > 0, F.lit(False))
    kyc_ok = F.coalesce(F.col("kyc_status").isin(VALID_KYC), F.lit(False))
    reasons = labels_where(
        (~type_ok, "transaction_type"),
        (day.isNull(), "transaction_date"),
        (~amount_ok, "amount_inr"),
        (~kyc_ok, "kyc_status"),
    )
    return txn.select(
        *txn.columns,
        day.alias("transaction_day"),
        F.when(amount_ok, number).alias("amount"),
        reasons.alias("reasons"),
    ).withColumn("is_clean", F.size("reasons") == 0)


def transaction_metrics(checked: DataFrame) -> DataFrame:
    """One row of transaction counts: loaded, clean, rejected and rejections per check."""
    return checked.agg(
        F.count("*").alias("rows_loaded"),
        F.count_if("is_clean").alias("rows_clean"),
        F.count_if(~F.col("is_clean")).alias("rows_rejected"),
        *[F.count_if(F.array_contains("reasons", c)).alias(f"rejected_{c}") for c in TRANSACTION_CHECKS],
    )


def resubmissions(txn: DataFrame) -> DataFrame:
    """Transactions that repeat an earlier one in every column but ``row_id``, with ``original_row_id``; NULL equals NULL.

    Short digests of the rows are counted first, so that only rows whose digest
    repeats are compared in full. Rows without a ``row_id`` have no place in the order.
    """
    columns = [c for c in txn.columns if c != "row_id"]
    # The last condition below drops these on one side of its join only; dropped here, both sides share one shuffle.
    txn = txn.where("row_id is not null")
    digest = F.xxhash64(*columns).alias("_digest")
    again = txn.select(digest).repartition("_digest").groupBy("_digest").agg(F.count("*").alias("_n")).where("_n > 1")
    txn = txn.select("*", digest).join(again, "_digest", "left_semi").drop("_digest")
    repeated = txn.groupBy(*columns).agg(F.min("row_id").alias("original_row_id"), F.count("*").alias("_n")).where("_n > 1")
    same = reduce(Column.__and__, (F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in columns))
    found = txn.alias("t").join(repeated.alias("r"), same).where("t.row_id > original_row_id")
    kept = ["investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr"]
    return found.select("t.row_id", "original_row_id", *(f"t.{c}" for c in kept))


def return_values(parsed: DataFrame) -> DataFrame:
    """One row per published return: metric (its column's name), value and the row it comes from."""
    return parsed.unpivot(["row_id", "amfi_code", "scheme_name"], RETURN_METRICS, "metric", "value").where(
        F.col("value").isNotNull()
    )


def return_limits(values: DataFrame, k: float) -> DataFrame:
    """Per metric with values: the quartile fences q1 - k*iqr and q3 + k*iqr over the whole table."""
    quartiles = exact_quantiles(values, ["metric"], "value", [0.25, 0.75], ["q1", "q3"], few_groups=True)
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "metric", (F.col("q1") - k * iqr).alias("lower_limit"), (F.col("q3") + k * iqr).alias("upper_limit")
    )


def return_outliers(perf: DataFrame, k: float = 1.5) -> DataFrame:
    """Every published return beyond its column's quartile fences, with the fences; repeated schemes once per row."""
    values = return_values(parsed_performance(perf))
    limits = F.broadcast(return_limits(values, k))  # one row per return column
    return (
        values.join(limits, "metric")
        .where((F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit")))
        .select("metric", "row_id", "amfi_code", "scheme_name", "value", "lower_limit", "upper_limit")
    )


def flag_performance(perf: DataFrame, expense_range=(0.1, 2.5), k: float = 1.5) -> DataFrame:
    """Performance rows with text metrics as numbers and quality flags; no row is dropped.

    Flags, in order: expense ratio outside the closed range; 1-, 3- and 5-year
    returns beyond the quartile fences (q1 - k*iqr, q3 + k*iqr) of the whole
    column; a scheme code that appears on more than one row.
    """
    parsed = parsed_performance(perf)
    returns = {"return_1yr": "return_1yr_pct", "return_3yr": "return_3yr_pct", "return_5yr": "return_5yr_pct"}
    limits = F.struct("lower_limit", "upper_limit")
    fences = return_limits(return_values(parsed), k).agg(
        *[F.max(F.when(F.col("metric") == c, limits)).alias(f"_{flag}") for flag, c in returns.items()]
    )
    codes = parsed.groupBy("amfi_code").agg((F.count("*") > 1).alias("_dup"))

    def outside(flag: str, c: str):
        return F.coalesce((F.col(c) < F.col(f"_{flag}.lower_limit")) | (F.col(c) > F.col(f"_{flag}.upper_limit")), F.lit(False))

    lo, hi = expense_range
    expense_bad = F.coalesce(~F.col("expense_ratio_pct").between(lo, hi), F.lit(False))
    flags = labels_where(
        (expense_bad, "expense_ratio"),
        *[(outside(flag, c), flag) for flag, c in returns.items()],
        (F.coalesce(F.col("_dup"), F.lit(False)), "duplicate_code"),
    )
    flagged = (
        parsed.join(F.broadcast(fences), how="cross")
        .join(codes, "amfi_code", "left")
        .withColumn("flags", flags)
    )
    return flagged.select(*perf.columns, "flags", (F.size("flags") > 0).alias("is_flagged"))


def performance_metrics(raw: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row of performance counts: loaded, final, flagged, coercion failures and each flag."""
    failures = sum(
        (F.count_if(F.col(c).isNotNull() & decimal_text(c).isNull()) for c in TEXT_METRICS[1:]),
        F.count_if(F.col(TEXT_METRICS[0]).isNotNull() & decimal_text(TEXT_METRICS[0]).isNull()),
    )
    raw_counts = raw.agg(F.count("*").alias("rows_loaded"), failures.alias("numeric_failures"))
    flag_counts = flagged.agg(
        F.count("*").alias("rows_final"),
        F.count_if("is_flagged").alias("rows_flagged"),
        F.count_if(F.array_contains("flags", "expense_ratio")).alias("expense_flags"),
        F.count_if(F.array_contains("flags", "return_1yr")).alias("return_1yr_flags"),
        F.count_if(F.array_contains("flags", "return_3yr")).alias("return_3yr_flags"),
        F.count_if(F.array_contains("flags", "return_5yr")).alias("return_5yr_flags"),
        F.count_if(F.array_contains("flags", "duplicate_code")).alias("duplicate_code_rows"),
    )
    return raw_counts.join(flag_counts, how="cross").select(
        "rows_loaded",
        "rows_final",
        "rows_flagged",
        "numeric_failures",
        "expense_flags",
        "return_1yr_flags",
        "return_3yr_flags",
        "return_5yr_flags",
        "duplicate_code_rows",
    )


def as_long_metrics(table_name: str, metrics: DataFrame) -> DataFrame:
    """Turn a one-row metrics frame into (table_name, metric, value) rows."""
    cols = metrics.columns
    return metrics.select(*[F.col(c).cast("bigint") for c in cols]).unpivot(
        [], cols, "metric", "value"
    ).select(F.lit(table_name).alias("table_name"), "metric", "value")


def orphan_codes(master: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: non-null scheme codes missing from the master, with their row counts."""
    known = master.select("amfi_code")
    parts = [
        df.where(F.col("amfi_code").isNotNull())
        .join(known, "amfi_code", "left_anti")
        .groupBy("amfi_code")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "amfi_code", "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
