"""Investor reports over the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import investors as inv
from fundscope.operators.relational import top_k
from fundscope.sources import read_table


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return inv.usable_transactions(read_table(spark, root, "investor_transactions"))


def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fund_master")


def investor_cohort_year(spark: SparkSession, root: str) -> DataFrame:
    """Cohort year of each investor: the year of their first transaction of any type."""
    return inv.cohort_year(_usable(spark, root))


def investor_sip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per SIP investor: instalments, mean and total SIP amount, cohort year."""
    return inv.sip_profile(_usable(spark, root))


def investor_top_fund(spark: SparkSession, root: str) -> DataFrame:
    """Each SIP investor's most frequent SIP scheme and its name."""
    return inv.top_fund(_usable(spark, root), _master(spark, root))


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort year: SIP investors, average SIP, total invested, SIP count, favourite scheme."""
    return inv.cohort_summary(_usable(spark, root), _master(spark, root))


def sip_continuity(spark: SparkSession, root: str) -> DataFrame:
    """SIP investors with six or more instalments and whether their mean gap exceeds 35 days."""
    return inv.sip_continuity(_usable(spark, root))


def sip_continuity_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of eligible SIP investors not at risk of lapsing."""
    return inv.sip_continuity_rate(sip_continuity(spark, root))


def widest_sip_gaps(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The eligible SIP investors with the widest mean gap between instalments."""
    ranked = top_k(sip_continuity(spark, root), n, [F.desc("avg_gap_days"), F.asc("investor_id")])
    return ranked.select("rank", "investor_id", "sip_count", "avg_gap_days", "at_risk")


def sip_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between each investor's consecutive SIP instalments across all schemes."""
    return inv.sip_gaps(_usable(spark, root))


def investor_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per investor: cohort, activity, flows, net investment, top fund, lapse risk."""
    return inv.investor_summary(_usable(spark, root), _master(spark, root))


def transaction_type_split(spark: SparkSession, root: str) -> DataFrame:
    """Gross amount and share per transaction type."""
    return inv.transaction_type_split(_usable(spark, root))


def avg_sip_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Average SIP amount per age group."""
    return inv.avg_sip_by_age(_usable(spark, root))


def monthly_transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per calendar month."""
    return inv.monthly_transaction_volume(_usable(spark, root))


def top_states_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen states with the largest total amount."""
    return inv.top_states_by_amount(_usable(spark, root))


def top_states_by_sip(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen states with the largest positive SIP amount."""
    return inv.top_states_by_sip(_usable(spark, root))


def slice_transactions(
    spark: SparkSession,
    root: str,
    states=("Maharashtra", "Karnataka"),
    ages=("26-35",),
    tiers=(),
) -> DataFrame:
    """Transactions of the chosen states, age groups and tiers."""
    return inv.slice_transactions(read_table(spark, root, "investor_transactions"), states, ages, tiers)


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its scheme name."""
    return inv.enrich_transactions(read_table(spark, root, "investor_transactions"), _master(spark, root))


def age_group_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and share per age group."""
    return inv.count_share(_usable(spark, root), "age_group")


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per gender."""
    return inv.count_share(_usable(spark, root), "gender", with_share_col=False)


def city_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """SIP transactions and share per city tier."""
    return inv.count_share(inv.sip_rows(_usable(spark, root)), "city_tier")


def sip_amount_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of positive SIP amounts per age group."""
    return inv.sip_amount_distribution(_usable(spark, root))


def sip_amount_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of positive SIP amounts per age group."""
    return inv.sip_amount_quartiles_approx(_usable(spark, root))


def state_age_matrix(spark: SparkSession, root: str) -> DataFrame:
    """State-by-age-group transaction counts."""
    return inv.state_age_matrix(_usable(spark, root))


def scheme_monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly SIP, lumpsum and redemption amounts and net flow per scheme."""
    return inv.scheme_monthly_flows(_usable(spark, root), _master(spark, root))


def scheme_flow_vs_return(spark: SparkSession, root: str) -> DataFrame:
    """Per scheme and month: net investor flow beside the month's and the previous month's NAV return."""
    return inv.scheme_flow_vs_return(_usable(spark, root), read_table(spark, root, "nav_history"), _master(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables registered as views under their names.
# ---------------------------------------------------------------------------

# Usable transactions: a real yyyy-MM-dd date; amount read as a plain decimal after trimming.
_USABLE = r"""
u AS (
  SELECT *, try_cast(transaction_date AS DATE) AS tx_date,
         CASE WHEN regexp_full_match(trim(amount_inr), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(trim(amount_inr) AS DOUBLE) END AS amount
  FROM investor_transactions
  WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(transaction_date AS DATE) IS NOT NULL
),
sip AS (SELECT * FROM u WHERE transaction_type = 'SIP')"""

INVESTOR_COHORT_YEAR_SQL = (
    "WITH " + _USABLE + "\nSELECT investor_id, CAST(year(min(tx_date)) AS INTEGER) AS cohort_year FROM u GROUP BY investor_id"
)

_PROFILE = """,
cohort AS (SELECT investor_id, CAST(year(min(tx_date)) AS INTEGER) AS cohort_year FROM u GROUP BY investor_id),
profile AS (
  SELECT s.investor_id, count(*) AS sip_count, avg(s.amount) AS avg_sip_amount,
         coalesce(sum(s.amount), 0) AS total_invested, any_value(c.cohort_year) AS first_transaction_year
  FROM sip s JOIN cohort c USING (investor_id) GROUP BY s.investor_id
)"""

INVESTOR_SIP_PROFILE_SQL = "WITH " + _USABLE + _PROFILE + "\nSELECT * FROM profile"

_TOP_FUND = """,
code_counts AS (
  SELECT investor_id, amfi_code, count(*) AS n FROM sip WHERE amfi_code IS NOT NULL GROUP BY ALL
),
ranked_codes AS (
  SELECT investor_id, amfi_code,
         row_number() OVER (PARTITION BY investor_id ORDER BY n DESC, amfi_code) AS pos
  FROM code_counts
),
top_fund AS (
  SELECT i.investor_id, r.amfi_code AS top_fund_code, m.scheme_name AS top_fund_name
  FROM (SELECT DISTINCT investor_id FROM sip) i
  LEFT JOIN ranked_codes r ON r.investor_id = i.investor_id AND r.pos = 1
  LEFT JOIN fund_master m ON m.amfi_code = r.amfi_code
)"""

INVESTOR_TOP_FUND_SQL = "WITH " + _USABLE + _TOP_FUND + "\nSELECT * FROM top_fund"

COHORT_SUMMARY_SQL = (
    "WITH "
    + _USABLE
    + _PROFILE
    + _TOP_FUND
    + """,
people AS (SELECT * FROM profile p LEFT JOIN top_fund t USING (investor_id)),
votes AS (
  SELECT first_transaction_year AS cohort_year, top_fund_name, count(*) AS n FROM people
  WHERE top_fund_name IS NOT NULL GROUP BY ALL
),
fav AS (
  SELECT cohort_year, top_fund_name AS top_fund_preference FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_year ORDER BY n DESC, top_fund_name) AS pos
    FROM votes) WHERE pos = 1
)
SELECT s.cohort_year, s.investors, s.avg_sip_amount, s.total_invested, s.sip_count, f.top_fund_preference
FROM (
  SELECT first_transaction_year AS cohort_year, count(*) AS investors, avg(avg_sip_amount) AS avg_sip_amount,
         sum(total_invested) AS total_invested, avg(sip_count) AS sip_count
  FROM people GROUP BY first_transaction_year
) s LEFT JOIN fav f USING (cohort_year)"""
)

_CONTINUITY = """,
continuity AS (
  SELECT investor_id, sip_count, avg_gap_days, avg_gap_days > 35 AS at_risk FROM (
    SELECT investor_id, count(*) AS sip_count,
           CAST(max(tx_date) - min(tx_date) AS DOUBLE) / (count(*) - 1) AS avg_gap_days
    FROM sip GROUP BY investor_id HAVING count(*) >= 6)
)"""

SIP_CONTINUITY_SQL = "WITH " + _USABLE + _CONTINUITY + "\nSELECT * FROM continuity"

SIP_CONTINUITY_RATE_SQL = (
    "WITH "
    + _USABLE
    + _CONTINUITY
    + "\nSELECT count(*) AS investors, avg(CASE WHEN at_risk THEN 0.0 ELSE 1.0 END) AS continuity_rate FROM continuity"
)

WIDEST_SIP_GAPS_SQL = (
    "WITH "
    + _USABLE
    + _CONTINUITY
    + """
SELECT CAST(row_number() OVER (ORDER BY avg_gap_days DESC, investor_id) AS INTEGER) AS rank,
       investor_id, sip_count, avg_gap_days, at_risk
FROM continuity ORDER BY avg_gap_days DESC, investor_id LIMIT 5"""
)

SIP_GAPS_SQL = (
    "WITH "
    + _USABLE
    + """
SELECT investor_id, sip_date, gap_days FROM (
  SELECT investor_id, tx_date AS sip_date,
         CAST(tx_date - lag(tx_date) OVER (PARTITION BY investor_id ORDER BY tx_date) AS INTEGER) AS gap_days
  FROM sip) WHERE gap_days IS NOT NULL"""
)

INVESTOR_SUMMARY_SQL = (
    "WITH "
    + _USABLE
    + _TOP_FUND
    + _CONTINUITY
    + """,
flows AS (
  SELECT investor_id, CAST(year(min(tx_date)) AS INTEGER) AS cohort_year, count(*) AS transactions,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'SIP'), 0) AS sip_amount,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Lumpsum'), 0) AS lumpsum_amount,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Redemption'), 0) AS redemption_amount
  FROM u GROUP BY investor_id
)
SELECT f.investor_id, f.cohort_year, f.transactions, f.sip_amount, f.lumpsum_amount, f.redemption_amount,
       f.sip_amount + f.lumpsum_amount - f.redemption_amount AS net_invested, t.top_fund_code, c.at_risk
FROM flows f LEFT JOIN top_fund t USING (investor_id) LEFT JOIN continuity c USING (investor_id)"""
)

TRANSACTION_TYPE_SPLIT_SQL = (
    "WITH "
    + _USABLE
    + """,
t AS (SELECT transaction_type, coalesce(sum(amount), 0) AS amount FROM u
      WHERE transaction_type IS NOT NULL GROUP BY transaction_type)
SELECT transaction_type, amount, amount / nullif(sum(amount) OVER (), 0) AS share FROM t"""
)

AVG_SIP_BY_AGE_SQL = (
    "WITH " + _USABLE + "\nSELECT age_group, avg(amount) AS avg_sip_amount FROM sip WHERE age_group IS NOT NULL GROUP BY age_group"
)

MONTHLY_TRANSACTION_VOLUME_SQL = (
    "WITH "
    + _USABLE
    + "\nSELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, count(*) AS transaction_count FROM u GROUP BY 1"
)

TOP_STATES_BY_AMOUNT_SQL = (
    "WITH "
    + _USABLE
    + """,
t AS (SELECT state, coalesce(sum(amount), 0) AS amount FROM u WHERE state IS NOT NULL GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, state) AS INTEGER) AS rank, state, amount
FROM t ORDER BY amount DESC, state LIMIT 15"""
)

TOP_STATES_BY_SIP_SQL = (
    "WITH "
    + _USABLE
    + """,
t AS (SELECT state, sum(amount) AS sip_amount FROM sip WHERE amount > 0 AND state IS NOT NULL GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY sip_amount DESC, state) AS INTEGER) AS rank, state, sip_amount
FROM t ORDER BY sip_amount DESC, state LIMIT 15"""
)

SLICE_TRANSACTIONS_SQL = """
SELECT * FROM investor_transactions
WHERE state IN ('Maharashtra', 'Karnataka') AND age_group IN ('26-35')
"""

ENRICH_TRANSACTIONS_SQL = """
SELECT t.*, m.scheme_name FROM investor_transactions t LEFT JOIN fund_master m USING (amfi_code)
"""

AGE_GROUP_DISTRIBUTION_SQL = (
    "WITH "
    + _USABLE
    + """,
t AS (SELECT age_group, count(*) AS transaction_count FROM u WHERE age_group IS NOT NULL GROUP BY age_group)
SELECT age_group, transaction_count, transaction_count / sum(transaction_count) OVER () AS share FROM t"""
)

GENDER_DISTRIBUTION_SQL = (
    "WITH " + _USABLE + "\nSELECT gender, count(*) AS transaction_count FROM u WHERE gender IS NOT NULL GROUP BY gender"
)

CITY_TIER_DISTRIBUTION_SQL = (
    "WITH "
    + _USABLE
    + """,
t AS (SELECT city_tier, count(*) AS transaction_count FROM sip WHERE city_tier IS NOT NULL GROUP BY city_tier)
SELECT city_tier, transaction_count, transaction_count / sum(transaction_count) OVER () AS share FROM t"""
)

_POSITIVE_SIPS = """,
p AS (SELECT age_group, amount FROM sip
      WHERE amount > 0 AND age_group IN ('18-25', '26-35', '36-45', '46-55', '56+'))"""

SIP_AMOUNT_DISTRIBUTION_SQL = (
    "WITH "
    + _USABLE
    + _POSITIVE_SIPS
    + """,
q AS (
  SELECT age_group, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
         quantile_cont(amount, 0.75) AS q3
  FROM p GROUP BY age_group
)
SELECT q.age_group, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median, any_value(q.q3) AS q3,
       min(p.amount) FILTER (WHERE p.amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(p.amount) FILTER (WHERE p.amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE p.amount < q.q1 - 1.5 * (q.q3 - q.q1) OR p.amount > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM p JOIN q USING (age_group) GROUP BY q.age_group"""
)

STATE_AGE_MATRIX_SQL = (
    "WITH "
    + _USABLE
    + """
SELECT state,
       count(*) FILTER (WHERE age_group = '18-25') AS age_18_25,
       count(*) FILTER (WHERE age_group = '26-35') AS age_26_35,
       count(*) FILTER (WHERE age_group = '36-45') AS age_36_45,
       count(*) FILTER (WHERE age_group = '46-55') AS age_46_55,
       count(*) FILTER (WHERE age_group = '56+') AS age_56_plus,
       count(*) FILTER (WHERE age_group IN ('18-25', '26-35', '36-45', '46-55', '56+')) AS total
FROM u WHERE state IS NOT NULL GROUP BY state"""
)

SCHEME_MONTHLY_FLOWS_SQL = (
    "WITH "
    + _USABLE
    + """,
f AS (
  SELECT amfi_code, CAST(date_trunc('month', tx_date) AS DATE) AS month,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'SIP'), 0) AS sip_amount,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Lumpsum'), 0) AS lumpsum_amount,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Redemption'), 0) AS redemption_amount,
         count(*) AS transactions
  FROM u WHERE amfi_code IS NOT NULL AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
  GROUP BY 1, 2
)
SELECT f.amfi_code, f.month, m.scheme_name, f.sip_amount, f.lumpsum_amount, f.redemption_amount,
       f.sip_amount + f.lumpsum_amount - f.redemption_amount AS net_flow, f.transactions
FROM f LEFT JOIN fund_master m USING (amfi_code)"""
)


def sip_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-SIP-month cohort still paying in each following month."""
    return inv.sip_cohort_retention(_usable(spark, root))


SIP_COHORT_RETENTION_SQL = (
    "WITH "
    + _USABLE
    + """,
active AS (SELECT DISTINCT investor_id, CAST(date_trunc('month', tx_date) AS DATE) AS month FROM sip),
cohorts AS (SELECT investor_id, min(month) AS cohort_month FROM active GROUP BY investor_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_investors,
       count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN cohorts c USING (investor_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2"""
)

SCHEME_FLOW_VS_RETURN_SQL = (
    "WITH "
    + _USABLE
    + """,
f AS (
  SELECT amfi_code, CAST(date_trunc('month', tx_date) AS DATE) AS month,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'SIP'), 0)
         + coalesce(sum(amount) FILTER (WHERE transaction_type = 'Lumpsum'), 0)
         - coalesce(sum(amount) FILTER (WHERE transaction_type = 'Redemption'), 0) AS net_flow
  FROM u WHERE amfi_code IS NOT NULL AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption') GROUP BY 1, 2
),
me AS (
  SELECT amfi_code, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(nav, date) AS nav
  FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) GROUP BY 1, 2
),
r AS (
  SELECT a.amfi_code, a.month, a.nav / b.nav - 1 AS monthly_return
  FROM me a LEFT JOIN me b ON b.amfi_code = a.amfi_code AND b.month = a.month - INTERVAL 1 MONTH
)
SELECT f.amfi_code, f.month, m.scheme_name, f.net_flow, r.monthly_return, p.monthly_return AS prev_monthly_return
FROM f LEFT JOIN fund_master m USING (amfi_code) LEFT JOIN r ON r.amfi_code = f.amfi_code AND r.month = f.month
LEFT JOIN r p ON p.amfi_code = f.amfi_code AND p.month = f.month - INTERVAL 1 MONTH"""
)
