"""Scheme-level dashboard tables: slicers, scorecard, recommender and drill-through."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions import benchmark_family, decimal_text, nan_to_null, short_label
from fundscope.operators.quantiles import exact_quantiles
from fundscope.operators.relational import latest_by, rank_all, slice_by, top_k

# Published performance figures that arrive as text.
TEXT_METRICS = ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "sharpe_ratio", "expense_ratio_pct"]

# Risk grades each stated appetite selects.
APPETITE_GRADES = {
    "low": ["Low"],
    "moderate": ["Moderate"],
    "high": ["High", "Very High"],
}


def parsed_performance(perf: DataFrame) -> DataFrame:
    """The performance table with its text metrics read as doubles (NULL when not a plain number)."""
    return perf.withColumns({c: decimal_text(c) for c in TEXT_METRICS})


def slice_funds(
    perf: DataFrame,
    houses: Sequence[str] = (),
    categories: Sequence[str] = (),
    plans: Sequence[str] = (),
) -> DataFrame:
    """Performance rows of the chosen houses, categories and plans; an empty choice is no filter."""
    return slice_by(perf, {"fund_house": houses, "category": categories, "plan": plans})


def fund_scorecard(
    perf: DataFrame,
    houses: Sequence[str] = (),
    categories: Sequence[str] = (),
    plans: Sequence[str] = (),
) -> DataFrame:
    """Sliced schemes with returns, Sharpe, volatility, rating and grade, ranked by Sharpe."""
    rows = parsed_performance(slice_funds(perf, houses, categories, plans))
    ranked = rank_all(rows, "sharpe_ratio", "row_id")
    return ranked.select(
        "row_id",
        "rank",
        "scheme_name",
        "fund_house",
        "category",
        "return_1yr_pct",
        "return_5yr_pct",
        "sharpe_ratio",
        "std_dev_ann_pct",
        "morningstar_rating",
        "risk_grade",
    )


def recommend_funds(perf: DataFrame, risk_appetite: str, top_n: int = 3) -> DataFrame:
    """The ``top_n`` schemes by Sharpe ratio among the grades a risk appetite allows.

    The appetite is trimmed and lower-cased; ``low``, ``moderate`` and
    ``high`` are accepted, anything else raises ``ValueError``. Grades match
    exactly, so ``very high`` or NULL grades are never recommended.
    """
    appetite = (risk_appetite or "").strip().lower()
    if appetite not in APPETITE_GRADES:
        raise ValueError(f"risk appetite must be low, moderate or high, not {risk_appetite!r}")
    rows = parsed_performance(perf.where(F.col("risk_grade").isin(APPETITE_GRADES[appetite])))
    best = top_k(rows, top_n, [F.desc_nulls_last("sharpe_ratio"), F.asc("row_id")])
    return best.select("rank", "scheme_name", "fund_house", "risk_grade", "sharpe_ratio", "return_5yr_pct")


def slicer_options(perf: DataFrame, txn: DataFrame) -> DataFrame:
    """Distinct non-null values of every dashboard slicer as (slicer, value).

    Each table is read once: its slicer columns are unpivoted into
    (slicer, value) rows and deduplicated together, with partial
    aggregation before the shuffle.
    """

    def options(df: DataFrame, columns: list[str]) -> DataFrame:
        long = df.select(*columns).unpivot([], columns, "slicer", "value")
        return long.where(F.col("value").isNotNull()).distinct()

    return options(perf, ["fund_house", "category", "plan"]).unionByName(
        options(txn, ["state", "age_group", "city_tier"])
    )


def scheme_options(perf: DataFrame, sliced: DataFrame) -> DataFrame:
    """Scheme names of the slice, or every scheme name when the slice is empty.

    Both branches stay in the plan and a one-row flag picks one, so no count is
    pulled to the Spark driver.
    """
    flag = sliced.agg((F.count("*") > 0).alias("_has_rows"))
    in_slice = sliced.select("scheme_name").distinct().join(F.broadcast(flag), how="cross").where("_has_rows")
    everything = (
        perf.where(F.col("scheme_name").isNotNull())
        .select("scheme_name")
        .distinct()
        .join(F.broadcast(flag), how="cross")
        .where(~F.col("_has_rows"))
    )
    return in_slice.unionByName(everything).select("scheme_name")


def scheme_detail(perf: DataFrame, names: DataFrame) -> DataFrame:
    """Headline figures of the first performance row whose name equals one in ``names``."""
    rows = parsed_performance(perf.join(names.select("scheme_name"), "scheme_name", "left_semi"))
    first = top_k(rows, 1, [F.asc("row_id")], "_pos")
    return first.select("row_id", "amfi_code", "return_1yr_pct", "return_5yr_pct", "sharpe_ratio", "max_drawdown_pct")


def risk_return_points(perf: DataFrame, labelled: int = 10) -> DataFrame:
    """Scatter points (volatility against 5-year return, sized by AUM) with labels for the first rows.

    The first ``labelled`` rows by row_id get a 15-character label. Their cut-off
    row_id is found with a top-k and joined back as one value, so the table is
    never gathered into one partition.
    """
    rows = parsed_performance(perf)
    cutoff = top_k(rows.select("row_id"), labelled, [F.asc("row_id")], "_pos").agg(
        F.max("row_id").alias("_cut")
    )
    return rows.join(F.broadcast(cutoff), how="cross").select(
        "row_id",
        "scheme_name",
        "category",
        "std_dev_ann_pct",
        "return_5yr_pct",
        "aum_crore",
        "morningstar_rating",
        (F.col("aum_crore") / 1000.0).alias("size"),
        F.when(F.col("row_id") <= F.col("_cut"), short_label("scheme_name")).alias("label"),
    )


def enrich_performance(perf: DataFrame, master: DataFrame) -> DataFrame:
    """Performance rows with the master's attributes; clashing master columns get ``_fm``."""
    fm = master.select(
        "amfi_code",
        F.col("scheme_name").alias("scheme_name_fm"),
        F.col("fund_house").alias("fund_house_fm"),
        F.col("category").alias("category_fm"),
        F.col("plan").alias("plan_fm"),
        "benchmark",
        "launch_date",
    )
    return perf.select("row_id", "amfi_code", "scheme_name", "fund_house", "category", "plan").join(
        fm, "amfi_code", "left"
    ).select(
        "row_id",
        "amfi_code",
        "scheme_name",
        "fund_house",
        "category",
        "plan",
        "scheme_name_fm",
        "fund_house_fm",
        "category_fm",
        "plan_fm",
        "benchmark",
        "launch_date",
    )


def scheme_benchmark_family(master: DataFrame) -> DataFrame:
    """Each scheme's benchmark and its family (first word, ``100`` removed, upper-cased)."""
    return master.select("amfi_code", "benchmark", benchmark_family("benchmark").alias("benchmark_family"))


def find_scheme(master: DataFrame, pattern: str) -> DataFrame:
    """The first master scheme in file order whose name matches a case-sensitive regex anywhere."""
    hits = master.where(F.col("scheme_name").rlike(pattern))
    return top_k(hits, 1, [F.asc("row_id")], "_pos").select("row_id", "amfi_code", "scheme_name")


def scheme_nav_series(nav: DataFrame, amfi_code: int) -> DataFrame:
    """One scheme's NAV by date; repeated rows once, NaN as NULL, NULL NAVs kept."""
    return (
        nav.where(F.col("amfi_code") == amfi_code)
        .groupBy("date")
        .agg(F.max(nan_to_null("nav")).alias("nav"))
    )


def category_risk_return(perf: DataFrame) -> DataFrame:
    """Per category: scheme rows, median published returns and Sharpe, mean volatility and expense ratio.

    Medians are exact (linearly interpolated) over the non-null values of the
    category; categories match exactly as stored and NULL categories are left out.
    """
    rows = parsed_performance(perf).where(F.col("category").isNotNull())
    medians = {
        "return_1yr_pct": "median_return_1yr",
        "return_3yr_pct": "median_return_3yr",
        "return_5yr_pct": "median_return_5yr",
        "sharpe_ratio": "median_sharpe",
    }
    # A category may hold most schemes, so no task sorts all figures of one.
    figures = rows.unpivot(["category"], list(medians), "metric", "value")
    ranked = exact_quantiles(figures, ["category", "metric"], "value", [0.5], ["median"])
    wide = ranked.groupBy("category").agg(*(F.max(F.when(F.col("metric") == m, F.col("median"))).alias(n) for m, n in medians.items()))
    means = rows.groupBy("category").agg(
        F.count("*").alias("schemes"), F.avg("std_dev_ann_pct").alias("avg_volatility"), F.avg("expense_ratio_pct").alias("avg_expense_ratio")
    )
    return means.join(wide, "category", "left").select("category", "schemes", *medians.values(), "avg_volatility", "avg_expense_ratio")


def product_name(scheme_name: Column) -> Column:
    """A scheme's name without its plan, in lower case: what its Direct and Regular plans have in common.

    Former names in brackets are cut off; of the rest, the last word "direct"
    or "regular" goes, with a word "plan" right after it. Growth and IDCW stay apart.
    """
    words = F.regexp_replace(F.substring_index(F.lower(scheme_name), "(formerly", 1), "[ -]+", " ")
    spaced = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    return F.trim(F.regexp_replace(spaced, r"(?s)^(.*) (?:direct|regular)(?: plan)?(?= )(.*)$", "$1$2"))


def plan_cost_gap(master: DataFrame, perf: DataFrame) -> DataFrame:
    """Per fund house and product sold in both plans: how far the plans' returns and expense ratios lie apart.

    Gaps are means over non-null figures, in percentage points: Direct minus
    Regular for returns, Regular minus Direct for expenses. A scheme's figures
    come from its first performance row.
    """
    metrics = ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "expense_ratio_pct"]
    figures = latest_by(parsed_performance(perf).withColumn("_first", -F.col("row_id")), ["amfi_code"], ["_first"], metrics)
    schemes = master.where(F.col("plan").isin("Direct", "Regular")).select(
        "amfi_code", "fund_house", "plan", product_name(F.col("scheme_name")).alias("product")
    )

    def mean(plan: str, metric: str) -> Column:
        return F.avg(F.when(F.col("plan") == plan, F.col(metric)))

    return (
        schemes.join(figures, "amfi_code", "left")
        .groupBy("fund_house", "product")
        .agg(
            F.count_if(F.col("plan") == "Direct").alias("direct_schemes"),
            F.count_if(F.col("plan") == "Regular").alias("regular_schemes"),
            *[(mean("Direct", f"return_{y}yr_pct") - mean("Regular", f"return_{y}yr_pct")).alias(f"return_{y}yr_gap") for y in (1, 3, 5)],
            (mean("Regular", "expense_ratio_pct") - mean("Direct", "expense_ratio_pct")).alias("expense_gap"),
        )
        .where("direct_schemes > 0 and regular_schemes > 0")
    )
