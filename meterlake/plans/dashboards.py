"""Dashboard summary jobs over a folder of warehouse tables.

Each job reads ``usage_facts`` from ``tables`` and returns one summary as a lazy
DataFrame. The ``*_SQL`` constants state the same result for the default
parameters as plain SQL over tables registered under their own names; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import summaries as S
from meterlake.operators.periods import DEFAULT_AS_OF
from meterlake.schema import AUTH_COMPONENTS
from meterlake.sources.tables import read_table


def _facts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "usage_facts")


# ------------------------------------------------------------------ monthly


def user_monthly(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly use per component, user and units with the previous active month."""
    return S.user_monthly(_facts(spark, tables), as_of)


USER_MONTHLY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
       use_user, use_amount_units,
       count(*) AS use_count,
       sum(use_amount)::DOUBLE AS use_amount,
       lag(timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))))
         OVER (PARTITION BY used_component, use_user, use_amount_units
               ORDER BY timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp)))) AS previous_use_month
FROM usage_facts
WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
GROUP BY 1, 2, 3, 4
"""


def monthly_totals(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly events, amount and distinct clients per component and units."""
    return S.monthly_totals(_facts(spark, tables), as_of)


MONTHLY_TOTALS_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
       use_amount_units,
       sum(use_amount)::DOUBLE AS use_amount,
       count(*) AS use_count,
       count(DISTINCT use_client) AS distinct_clients
FROM usage_facts
WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
GROUP BY ALL
"""


def monthly_turnover(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly distinct users split into first-time and returning users."""
    return S.monthly_turnover(S.user_monthly(_facts(spark, tables), as_of))


_USER_MONTHS_CTE = """
WITH user_months AS (
  SELECT used_component, use_month, use_user, use_amount_units,
         lag(use_month) OVER (PARTITION BY used_component, use_user, use_amount_units
                              ORDER BY use_month) AS previous_use_month
  FROM (SELECT DISTINCT used_component,
               timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
               use_user, use_amount_units
        FROM usage_facts
        WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00')
)
"""

MONTHLY_TURNOVER_SQL = (
    _USER_MONTHS_CTE
    + """
SELECT used_component, use_month, use_amount_units,
       count(*) AS distinct_users,
       count(*) FILTER (WHERE previous_use_month IS NULL) AS first_time_users,
       count(*) FILTER (WHERE previous_use_month IS NOT NULL) AS returning_users
FROM user_months
GROUP BY ALL
"""
)


def monthly_summary(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The main monthly dashboard: use, amount, clients, users, first-time and returning users."""
    return S.monthly_summary(_facts(spark, tables), as_of)


_MONTHLY_TOTALS_CTE = """
, totals AS (
  SELECT used_component,
         timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
         use_amount_units,
         sum(use_amount)::DOUBLE AS use_amount, count(*) AS use_count,
         count(DISTINCT use_client) AS distinct_clients
  FROM usage_facts
  WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
  GROUP BY ALL
), turnover AS (
  SELECT used_component, use_month, use_amount_units,
         count(*) AS distinct_users,
         count(*) FILTER (WHERE previous_use_month IS NULL) AS first_time_users,
         count(*) FILTER (WHERE previous_use_month IS NOT NULL) AS returning_users,
         count(*) FILTER (WHERE previous_use_month = use_month - INTERVAL 1 MONTH) AS last_month_users
  FROM user_months
  GROUP BY ALL
)
"""

MONTHLY_SUMMARY_SQL = (
    _USER_MONTHS_CTE
    + _MONTHLY_TOTALS_CTE
    + """
SELECT t.used_component, t.use_month, t.use_amount_units, t.use_amount, t.use_count,
       t.distinct_clients, u.distinct_users, u.first_time_users, u.returning_users
FROM totals t JOIN turnover u
  ON t.used_component = u.used_component AND t.use_month = u.use_month
 AND t.use_amount_units IS NOT DISTINCT FROM u.use_amount_units
"""
)


def monthly_retention(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly users also active in the immediately preceding month."""
    return S.monthly_retention(S.user_monthly(_facts(spark, tables), as_of))


MONTHLY_RETENTION_SQL = (
    _USER_MONTHS_CTE
    + """
SELECT used_component, use_month, use_amount_units,
       count(*) FILTER (WHERE previous_use_month = use_month - INTERVAL 1 MONTH) AS last_month_users
FROM user_months
GROUP BY ALL
"""
)


def monthly_summary_retention(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The monthly dashboard row plus users retained from the previous month."""
    return S.monthly_summary(_facts(spark, tables), as_of, retention=True)


MONTHLY_SUMMARY_RETENTION_SQL = (
    _USER_MONTHS_CTE
    + _MONTHLY_TOTALS_CTE
    + """
SELECT t.used_component, t.use_month, t.use_amount_units, t.use_amount, t.use_count,
       t.distinct_clients, u.distinct_users, u.first_time_users, u.returning_users,
       u.last_month_users
FROM totals t JOIN turnover u
  ON t.used_component = u.used_component AND t.use_month = u.use_month
 AND t.use_amount_units IS NOT DISTINCT FROM u.use_amount_units
"""
)


def monthly_distincts(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly events, distinct non-null users and clients, and amount."""
    return S.monthly_distincts(_facts(spark, tables), as_of)


MONTHLY_DISTINCTS_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       count(DISTINCT use_client) AS use_distinct_clients,
       sum(use_amount)::DOUBLE AS use_amount,
       use_amount_units
FROM usage_facts
WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
GROUP BY ALL
"""


def monthly_from_users(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly events, distinct users and amount, rolled up from the per-user summary."""
    return S.monthly_from_users(S.user_monthly(_facts(spark, tables), as_of))


MONTHLY_FROM_USERS_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       sum(use_amount)::DOUBLE AS use_amount,
       use_amount_units
FROM usage_facts
WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
GROUP BY ALL
"""


def user_client_monthly(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    """Monthly use per user and client of the authentication components, with the previous month."""
    return S.user_client_monthly(_facts(spark, tables), as_of, components)


USER_CLIENT_MONTHLY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
       use_user, use_client,
       count(*) AS use_count,
       lag(timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))))
         OVER (PARTITION BY used_component, use_user, use_client
               ORDER BY timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp)))) AS previous_use_month
FROM usage_facts
WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
  AND used_component IN ('org.fedlogin.auth', 'org.authhub.auth')
GROUP BY 1, 2, 3, 4
"""


def monthly_reach(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    """Monthly events, distinct users and clients of the authentication components."""
    return S.monthly_reach(S.user_client_monthly(_facts(spark, tables), as_of, components))


MONTHLY_REACH_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       count(DISTINCT use_client) AS use_distinct_clients
FROM usage_facts
WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
  AND used_component IN ('org.fedlogin.auth', 'org.authhub.auth')
GROUP BY ALL
"""

# ------------------------------------------------------------------ daily


def user_daily(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily use per component, user and units over four closed months, with the previous day."""
    return S.user_daily(_facts(spark, tables), as_of)


USER_DAILY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp))) AS use_day,
       use_user, use_amount_units,
       count(*) AS use_count,
       sum(use_amount)::DOUBLE AS use_amount,
       lag(timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp))))
         OVER (PARTITION BY used_component, use_user, use_amount_units
               ORDER BY timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp)))) AS previous_use_day
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-02-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
GROUP BY 1, 2, 3, 4
"""


def daily_summary(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily events, distinct users and clients, and amount over four closed months."""
    return S.daily_summary(_facts(spark, tables), as_of)


DAILY_SUMMARY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp))) AS use_day,
       use_amount_units,
       count(*) AS use_count,
       count(DISTINCT use_user) AS distinct_users,
       count(DISTINCT use_client) AS distinct_clients,
       sum(use_amount)::DOUBLE AS use_amount
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-02-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
GROUP BY ALL
"""


def daily_from_users(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily events, distinct users and amount, rolled up from the per-user daily summary."""
    return S.daily_from_users(S.user_daily(_facts(spark, tables), as_of))


DAILY_FROM_USERS_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp))) AS use_day,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       sum(use_amount)::DOUBLE AS use_amount,
       use_amount_units
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-02-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
GROUP BY ALL
"""


def user_client_daily(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    """Daily use per user and client of the authentication components, with the previous day."""
    return S.user_client_daily(_facts(spark, tables), as_of, components)


USER_CLIENT_DAILY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp))) AS use_day,
       use_user, use_client,
       count(*) AS use_count,
       lag(timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp))))
         OVER (PARTITION BY used_component, use_user, use_client
               ORDER BY timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp)))) AS previous_use_day
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-02-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
  AND used_component IN ('org.fedlogin.auth', 'org.authhub.auth')
GROUP BY 1, 2, 3, 4
"""


def daily_reach(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    """Daily events, distinct users and clients of the authentication components."""
    return S.daily_reach(S.user_client_daily(_facts(spark, tables), as_of, components))


DAILY_REACH_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('day', timezone('UTC', use_timestamp))) AS use_day,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       count(DISTINCT use_client) AS use_distinct_clients
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-02-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00'
  AND used_component IN ('org.fedlogin.auth', 'org.authhub.auth')
GROUP BY ALL
"""

# ------------------------------------------------------------------ hourly


def hourly_summary(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly events, distinct users and clients, and amount over the recent month."""
    return S.hourly_summary(_facts(spark, tables), as_of)


HOURLY_SUMMARY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('hour', timezone('UTC', use_timestamp))) AS use_hour,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       count(DISTINCT use_client) AS use_distinct_clients,
       sum(use_amount)::DOUBLE AS use_amount,
       use_amount_units
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-05-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-14 00:00:00+00'
GROUP BY ALL
"""


def user_hourly(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly events and amount per component, user and units over the recent month."""
    return S.user_hourly(_facts(spark, tables), as_of)


USER_HOURLY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('hour', timezone('UTC', use_timestamp))) AS use_hour,
       use_user,
       count(*) AS use_count,
       sum(use_amount)::DOUBLE AS use_amount,
       use_amount_units
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-05-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-14 00:00:00+00'
GROUP BY ALL
"""


def hourly_from_users(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly events, distinct users and amount, rolled up from the per-user hourly summary."""
    return S.hourly_from_users(S.user_hourly(_facts(spark, tables), as_of))


HOURLY_FROM_USERS_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('hour', timezone('UTC', use_timestamp))) AS use_hour,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       sum(use_amount)::DOUBLE AS use_amount,
       use_amount_units
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-05-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-14 00:00:00+00'
GROUP BY ALL
"""


def user_client_hourly(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    """Hourly events per user and client of the authentication components."""
    return S.user_client_hourly(_facts(spark, tables), as_of, components)


USER_CLIENT_HOURLY_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('hour', timezone('UTC', use_timestamp))) AS use_hour,
       use_user, use_client,
       count(*) AS use_count
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-05-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-14 00:00:00+00'
  AND used_component IN ('org.fedlogin.auth', 'org.authhub.auth')
GROUP BY ALL
"""


def hourly_reach(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    """Hourly events, distinct users and clients of the authentication components."""
    return S.hourly_reach(S.user_client_hourly(_facts(spark, tables), as_of, components))


HOURLY_REACH_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('hour', timezone('UTC', use_timestamp))) AS use_hour,
       count(*) AS use_count,
       count(DISTINCT use_user) AS use_distinct_users,
       count(DISTINCT use_client) AS use_distinct_clients
FROM usage_facts
WHERE use_timestamp >= TIMESTAMPTZ '2022-05-01 00:00:00+00'
  AND use_timestamp < TIMESTAMPTZ '2022-06-14 00:00:00+00'
  AND used_component IN ('org.fedlogin.auth', 'org.authhub.auth')
GROUP BY ALL
"""
