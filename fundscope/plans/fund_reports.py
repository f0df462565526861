"""Scheme dashboard tables: slicers, scorecard, recommender and drill-through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import funds
from fundscope.sources import read_table


def _perf(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scheme_performance")


def fund_scorecard(
    spark: SparkSession, root: str, houses=(), categories=("Equity",), plans=("Direct",)
) -> DataFrame:
    """Scorecard of the sliced schemes, ranked by Sharpe ratio."""
    return funds.fund_scorecard(_perf(spark, root), houses, categories, plans)


def recommend_funds(spark: SparkSession, root: str, risk_appetite: str = " HIGH ", top_n: int = 3) -> DataFrame:
    """Top schemes by Sharpe ratio for a low, moderate or high risk appetite."""
    return funds.recommend_funds(_perf(spark, root), risk_appetite, top_n)


def slice_funds(
    spark: SparkSession,
    root: str,
    houses=("Aravalli Mutual Fund", "Kaveri Mutual Fund"),
    categories=(),
    plans=("Direct",),
) -> DataFrame:
    """Performance rows of the chosen houses, categories and plans."""
    return funds.slice_funds(_perf(spark, root), houses, categories, plans).select(
        "row_id", "amfi_code", "scheme_name", "fund_house", "category", "plan"
    )


def slicer_options(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of every dashboard slicer."""
    return funds.slicer_options(_perf(spark, root), read_table(spark, root, "investor_transactions"))


def scheme_options(spark: SparkSession, root: str) -> DataFrame:
    """Scheme names of the current slice, or all names when it is empty."""
    return funds.scheme_options(_perf(spark, root), slice_funds(spark, root))


def scheme_detail(spark: SparkSession, root: str, amfi_code: int = 100001) -> DataFrame:
    """Headline figures of the scheme named like master scheme ``amfi_code``."""
    names = read_table(spark, root, "fund_master").where(F.col("amfi_code") == amfi_code).select("scheme_name")
    return funds.scheme_detail(_perf(spark, root), names)


def risk_return_points(spark: SparkSession, root: str) -> DataFrame:
    """Risk-return scatter points for all schemes."""
    return funds.risk_return_points(_perf(spark, root))


def enrich_performance(spark: SparkSession, root: str) -> DataFrame:
    """Performance rows with fund-master attributes."""
    return funds.enrich_performance(_perf(spark, root), read_table(spark, root, "fund_master"))


def scheme_benchmark_family(spark: SparkSession, root: str) -> DataFrame:
    """Each scheme's benchmark family."""
    return funds.scheme_benchmark_family(read_table(spark, root, "fund_master"))


def find_scheme(spark: SparkSession, root: str, pattern: str = "Flexi Cap") -> DataFrame:
    """The first master scheme in file order whose name matches ``pattern``."""
    return funds.find_scheme(read_table(spark, root, "fund_master"), pattern)


def scheme_nav_series(spark: SparkSession, root: str, amfi_code: int = 100001) -> DataFrame:
    """One scheme's NAV history by date."""
    return funds.scheme_nav_series(read_table(spark, root, "nav_history"), amfi_code)


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables registered as views under their names.
# ---------------------------------------------------------------------------

_NUM = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"

# Performance rows with text metrics read as plain decimals.
_PARSED = (
    """
parsed AS (
  SELECT * REPLACE ("""
    + ", ".join(
        _NUM.format(c=c) + f" AS {c}"
        for c in ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "sharpe_ratio", "expense_ratio_pct"]
    )
    + """)
  FROM scheme_performance
)"""
)

FUND_SCORECARD_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT row_id, CAST(row_number() OVER (ORDER BY sharpe_ratio DESC NULLS LAST, row_id) AS INTEGER) AS rank,
       scheme_name, fund_house, category, return_1yr_pct, return_5yr_pct, sharpe_ratio, std_dev_ann_pct,
       morningstar_rating, risk_grade
FROM parsed WHERE category IN ('Equity') AND plan IN ('Direct')"""
)

RECOMMEND_FUNDS_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT CAST(row_number() OVER (ORDER BY sharpe_ratio DESC NULLS LAST, row_id) AS INTEGER) AS rank,
       scheme_name, fund_house, risk_grade, sharpe_ratio, return_5yr_pct
FROM parsed WHERE risk_grade IN ('High', 'Very High')
ORDER BY sharpe_ratio DESC NULLS LAST, row_id LIMIT 3"""
)

SLICE_FUNDS_SQL = """
SELECT row_id, amfi_code, scheme_name, fund_house, category, plan FROM scheme_performance
WHERE fund_house IN ('Aravalli Mutual Fund', 'Kaveri Mutual Fund') AND plan IN ('Direct')
"""

SLICER_OPTIONS_SQL = """
SELECT DISTINCT 'fund_house' AS slicer, fund_house AS value FROM scheme_performance WHERE fund_house IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM scheme_performance WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'plan', plan FROM scheme_performance WHERE plan IS NOT NULL
UNION ALL SELECT DISTINCT 'state', state FROM investor_transactions WHERE state IS NOT NULL
UNION ALL SELECT DISTINCT 'age_group', age_group FROM investor_transactions WHERE age_group IS NOT NULL
UNION ALL SELECT DISTINCT 'city_tier', city_tier FROM investor_transactions WHERE city_tier IS NOT NULL
"""

SCHEME_OPTIONS_SQL = (
    "WITH s AS ("
    + SLICE_FUNDS_SQL
    + """)
SELECT DISTINCT scheme_name FROM s
UNION ALL
SELECT DISTINCT scheme_name FROM scheme_performance
WHERE scheme_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s)"""
)

SCHEME_DETAIL_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT row_id, amfi_code, return_1yr_pct, return_5yr_pct, sharpe_ratio, max_drawdown_pct FROM parsed
WHERE scheme_name = (SELECT scheme_name FROM fund_master WHERE amfi_code = 100001)
ORDER BY row_id LIMIT 1"""
)

RISK_RETURN_POINTS_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT row_id, scheme_name, category, std_dev_ann_pct, return_5yr_pct, aum_crore, morningstar_rating,
       aum_crore / 1000 AS size,
       CASE WHEN row_number() OVER (ORDER BY row_id) <= 10 THEN substring(scheme_name, 1, 15) END AS label
FROM parsed"""
)

ENRICH_PERFORMANCE_SQL = """
SELECT p.row_id, p.amfi_code, p.scheme_name, p.fund_house, p.category, p.plan,
       m.scheme_name AS scheme_name_fm, m.fund_house AS fund_house_fm, m.category AS category_fm,
       m.plan AS plan_fm, m.benchmark, m.launch_date
FROM scheme_performance p LEFT JOIN fund_master m USING (amfi_code)
"""

SCHEME_BENCHMARK_FAMILY_SQL = r"""
SELECT amfi_code, benchmark,
       CASE WHEN regexp_extract(benchmark, '\S+') <> ''
            THEN upper(replace(regexp_extract(benchmark, '\S+'), '100', '')) END AS benchmark_family
FROM fund_master
"""

FIND_SCHEME_SQL = """
SELECT row_id, amfi_code, scheme_name FROM fund_master
WHERE regexp_matches(scheme_name, 'Flexi Cap') ORDER BY row_id LIMIT 1
"""

SCHEME_NAV_SERIES_SQL = """
SELECT DISTINCT date, CASE WHEN isnan(nav) THEN NULL ELSE nav END AS nav FROM nav_history WHERE amfi_code = 100001
"""


def category_risk_return(spark: SparkSession, root: str) -> DataFrame:
    """Per category: median published returns and Sharpe, mean volatility and expense ratio."""
    return funds.category_risk_return(_perf(spark, root))


CATEGORY_RISK_RETURN_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT category, count(*) AS schemes,
       quantile_cont(return_1yr_pct, 0.5) AS median_return_1yr,
       quantile_cont(return_3yr_pct, 0.5) AS median_return_3yr,
       quantile_cont(return_5yr_pct, 0.5) AS median_return_5yr,
       quantile_cont(sharpe_ratio, 0.5) AS median_sharpe,
       avg(std_dev_ann_pct) AS avg_volatility, avg(expense_ratio_pct) AS avg_expense_ratio
FROM parsed WHERE category IS NOT NULL GROUP BY category"""
)


def plan_cost_gap(spark: SparkSession, root: str) -> DataFrame:
    """What the distributor commission costs: gaps between the Direct and Regular plans of one product."""
    return funds.plan_cost_gap(read_table(spark, root, "fund_master"), _perf(spark, root))


PLAN_COST_GAP_SQL = (
    "WITH "
    + _PARSED
    + r""",
figures AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY row_id) = 1),
words AS (
  SELECT amfi_code, fund_house, plan,
         list_filter(regexp_split_to_array(split_part(lower(scheme_name), '(formerly', 1), '[ -]'), lambda x: x <> '') AS w
  FROM fund_master
),
marked AS (
  SELECT *, coalesce(list_max([i FOR i IN range(1, len(w) + 1) IF w[i] IN ('direct', 'regular')]), -1) AS cut FROM words
),
named AS (
  SELECT amfi_code, fund_house, plan,
         array_to_string([w[i] FOR i IN range(1, len(w) + 1) IF i <> cut AND NOT (i = cut + 1 AND w[i] = 'plan')], ' ') AS product
  FROM marked
)
SELECT n.fund_house, n.product,
       count(*) FILTER (WHERE n.plan = 'Direct') AS direct_schemes,
       count(*) FILTER (WHERE n.plan = 'Regular') AS regular_schemes,
       avg(return_1yr_pct) FILTER (WHERE n.plan = 'Direct') - avg(return_1yr_pct) FILTER (WHERE n.plan = 'Regular') AS return_1yr_gap,
       avg(return_3yr_pct) FILTER (WHERE n.plan = 'Direct') - avg(return_3yr_pct) FILTER (WHERE n.plan = 'Regular') AS return_3yr_gap,
       avg(return_5yr_pct) FILTER (WHERE n.plan = 'Direct') - avg(return_5yr_pct) FILTER (WHERE n.plan = 'Regular') AS return_5yr_gap,
       avg(expense_ratio_pct) FILTER (WHERE n.plan = 'Regular') - avg(expense_ratio_pct) FILTER (WHERE n.plan = 'Direct') AS expense_gap
FROM named n LEFT JOIN figures f USING (amfi_code)
GROUP BY n.fund_house, n.product HAVING direct_schemes > 0 AND regular_schemes > 0"""
)
