"""Jobs on how use develops, over a folder of warehouse tables.

Each job takes (spark, tables) and returns a lazy DataFrame. ``*_SQL`` constants
state the same result as plain SQL, for the tests to run in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import trends as T
from meterlake.operators.periods import DEFAULT_AS_OF, day_start
from meterlake.operators.summaries import condensed
from meterlake.plans.daily_use import DailyUse
from meterlake.plans.daily_use import rolling_active_users as active_users
from meterlake.session import configure, scratch_dir
from meterlake.sources.tables import read_table


def usage_gaps(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days on which a component reported nothing, a sign of missing uploads."""
    return T.usage_gaps(read_table(spark, tables, "usage_facts"), as_of)


USAGE_GAPS_SQL = """
WITH seen AS (
  SELECT DISTINCT used_component, CAST(timezone('UTC', use_timestamp) AS DATE) AS day
  FROM usage_facts WHERE use_timestamp < TIMESTAMPTZ '2022-06-15 00:00:00+00'
), wanted AS (
  SELECT used_component, CAST(unnest(generate_series(min(day), DATE '2022-06-14', INTERVAL 1 DAY)) AS DATE) AS day
  FROM seen GROUP BY used_component
), missing AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY used_component ORDER BY day) AS INTEGER) AS run
  FROM (SELECT * FROM wanted EXCEPT SELECT * FROM seen)
)
SELECT used_component, timezone('UTC', CAST(min(day) AS TIMESTAMP)) AS first_day,
       timezone('UTC', CAST(max(day) AS TIMESTAMP)) AS last_day, count(*) AS days
FROM missing GROUP BY used_component, run
"""


def cohort_retention(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many of a month's new users came back in each later month."""
    return T.cohort_retention(read_table(spark, tables, "usage_facts"), as_of)


_MONTHS_SQL = """months AS (
  SELECT *, timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month
  FROM usage_facts WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
)"""

COHORT_RETENTION_SQL = f"""
WITH {_MONTHS_SQL}, active AS (
  SELECT DISTINCT used_component, use_amount_units, use_user, use_month,
         min(use_month) OVER (PARTITION BY used_component, use_amount_units, use_user) AS cohort_month
  FROM months
), counted AS (
  SELECT used_component, use_amount_units, cohort_month, use_month, count(*) AS active_users FROM active GROUP BY ALL
)
SELECT c.used_component, c.use_amount_units, c.cohort_month, c.use_month, s.active_users AS cohort_users, c.active_users
FROM counted c JOIN counted s ON c.used_component = s.used_component AND c.cohort_month = s.cohort_month
  AND c.use_amount_units IS NOT DISTINCT FROM s.use_amount_units AND s.use_month = s.cohort_month
"""


def component_user_overlap(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which services are used together, by the users they share."""
    return T.component_user_overlap(read_table(spark, tables, "usage_facts"), as_of)


COMPONENT_USER_OVERLAP_SQL = f"""
WITH {_MONTHS_SQL}, known AS (
  SELECT DISTINCT use_month, used_component, use_user FROM months WHERE use_user <> 'n/a'
), sizes AS (SELECT use_month, used_component, count(*) AS users FROM known GROUP BY ALL)
SELECT a.use_month, a.used_component AS component_a, b.used_component AS component_b,
       count(*) AS shared_users, any_value(sa.users) AS users_a, any_value(sb.users) AS users_b
FROM known a JOIN known b ON a.use_month = b.use_month AND a.use_user = b.use_user AND a.used_component < b.used_component
JOIN sizes sa ON sa.use_month = a.use_month AND sa.used_component = a.used_component
JOIN sizes sb ON sb.use_month = b.use_month AND sb.used_component = b.used_component
GROUP BY ALL
"""


def extra_field_monthly(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly use by the extra fields that feeds send, such as logins per identity provider."""
    return T.extra_field_monthly(read_table(spark, tables, "usage_facts"), as_of)


def monthly_from_daily_sketches(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated monthly users and clients, from a stored table of daily sketches alone."""
    days = scratch_dir(spark, "daily-sketches")
    T.daily_sketches(read_table(spark, tables, "usage_facts"), as_of).write.parquet(days)
    return T.months_from_sketches(spark.read.parquet(days))


def top_resources_monthly(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The resources used most in each component and month."""
    return T.top_resources(read_table(spark, tables, "usage_facts"), as_of, k)


TOP_RESOURCES_MONTHLY_SQL = f"""
WITH {_MONTHS_SQL}, counted AS (
  SELECT used_component, use_month, used_resource, count(*) AS use_count, count(DISTINCT use_user) AS distinct_users
  FROM months WHERE used_resource <> '' GROUP BY ALL
)
SELECT used_component, use_month, row_number() OVER (PARTITION BY used_component, use_month ORDER BY use_count DESC, used_resource) AS place,
       used_resource, use_count, distinct_users
FROM counted QUALIFY place <= 10
"""


def rolling_active_users(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many users each component had over the last 1, 7 and 30 days, for every day."""
    use = DailyUse(spark, scratch_dir(configure(spark), "daily-use"))
    use.create(condensed(read_table(spark, tables, "usage_facts"), "batch_uuid"))
    return active_users(use.read(), day_start(as_of))


ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (
  SELECT DISTINCT used_component, use_user, CAST(timezone('UTC', use_timestamp) AS DATE) AS day
  FROM usage_facts WHERE use_timestamp < TIMESTAMPTZ '2022-06-15 00:00:00+00'
), spread AS (
  SELECT *, day + CAST(unnest(range(30)) AS INTEGER) AS use_day FROM active
)
SELECT used_component, timezone('UTC', CAST(use_day AS TIMESTAMP)) AS use_day,
       count(DISTINCT use_user) FILTER (use_day = day) AS users_1,
       count(DISTINCT use_user) FILTER (use_day < day + 7) AS users_7, count(DISTINCT use_user) AS users_30
FROM spread WHERE use_day < DATE '2022-06-15' GROUP BY ALL
"""
