"""Usage summaries: pure DataFrame -> DataFrame functions over the fact table.

Every summary groups by component and a calendar period (month, day or hour,
truncated in the session time zone, which the engine pins to UTC). Group values
compare exactly: NULL is its own group, distinct from ''. Repeated events all
count, because the fact table has no natural key.

Shapes:

* per user (or per user and client): events and amount, with the previous
  *active* period of the same series. The lag runs after grouping, so the hot
  anonymous user shrinks to one row per period before the window's shuffle.
* direct distincts: events, exact distinct users and clients, amount.
* roll-ups of a per-user summary, and reach (users and clients) of a
  per-user-and-client summary.
* turnover: first-time versus returning users, read from the per-user summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.periods import (
    DEFAULT_AS_OF,
    closed_months,
    only_components,
    recent_hours,
    trailing_months,
)
from meterlake.schema import AUTH_COMPONENTS

PERIOD_COLUMN = {"month": "use_month", "day": "use_day", "hour": "use_hour"}


def period_start(grain: str, ts: str = "use_timestamp") -> Column:
    """Start of the calendar month, day or hour holding ``ts``."""
    return F.date_trunc(grain, F.col(ts))


def with_previous_period(df: DataFrame, keys: list[str], period: str, out: str) -> DataFrame:
    """Add the latest earlier period in which the same series has a row.

    ``df`` must already hold one row per series and period, so gaps are skipped
    and only periods present in ``df`` can be previous.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    return df.withColumn(out, F.lag(period).over(w))


def condensed(facts: DataFrame, *keys: str) -> DataFrame:
    """Facts added up by day, component, user, client and units (and ``keys``), with their number in ``use_count``.

    Monthly and daily summaries give the same result over these rows, which are
    fewer and narrower than facts.
    """
    day = period_start("day").alias("use_timestamp")
    return facts.groupBy("used_component", day, "use_client", "use_user", "use_amount_units", *keys).agg(
        F.sum("use_amount").cast("double").alias("use_amount"), F.count(F.lit(1)).alias("use_count")
    )


def _events(rows: DataFrame) -> Column:
    """The number of events in a group of facts or of condensed facts."""
    return (F.sum("use_count") if "use_count" in rows.columns else F.count(F.lit(1))).alias("use_count")


def _per_series(rows: DataFrame, grain: str, second_key: str, amount: bool, previous: bool) -> DataFrame:
    p = PERIOD_COLUMN[grain]
    aggs = [_events(rows)]
    if amount:
        aggs.append(F.sum("use_amount").cast("double").alias("use_amount"))
    out = rows.groupBy(
        "used_component", period_start(grain).alias(p), "use_user", second_key
    ).agg(*aggs)
    if previous:
        out = with_previous_period(out, ["used_component", "use_user", second_key], p, f"previous_{p}")
    return out


def _direct_distincts(rows: DataFrame, grain: str) -> DataFrame:
    p = PERIOD_COLUMN[grain]
    return rows.groupBy("used_component", period_start(grain).alias(p), "use_amount_units").agg(
        _events(rows),
        F.count_distinct("use_user").alias("distinct_users"),
        F.count_distinct("use_client").alias("distinct_clients"),
        F.sum("use_amount").cast("double").alias("use_amount"),
    )


def _from_users(per_user: DataFrame, grain: str) -> DataFrame:
    p = PERIOD_COLUMN[grain]
    return per_user.groupBy("used_component", p, "use_amount_units").agg(
        F.sum("use_count").cast("long").alias("use_count"),
        F.count_distinct("use_user").alias("use_distinct_users"),
        F.sum("use_amount").cast("double").alias("use_amount"),
    ).select("used_component", p, "use_count", "use_distinct_users", "use_amount", "use_amount_units")


def _reach(per_user_client: DataFrame, grain: str) -> DataFrame:
    p = PERIOD_COLUMN[grain]
    return per_user_client.groupBy("used_component", p).agg(
        F.sum("use_count").cast("long").alias("use_count"),
        F.count_distinct("use_user").alias("use_distinct_users"),
        F.count_distinct("use_client").alias("use_distinct_clients"),
    )


# ---------------------------------------------------------------- monthly (all closed months)


def user_monthly(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per component, month, user and units: events, amount and previous active month."""
    return _per_series(facts.where(closed_months(as_of)), "month", "use_amount_units", True, True)


def monthly_totals(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per component, month and units: amount, events and distinct non-null clients."""
    return (
        facts.where(closed_months(as_of))
        .groupBy("used_component", period_start("month").alias("use_month"), "use_amount_units")
        .agg(
            F.sum("use_amount").cast("double").alias("use_amount"),
            _events(facts),
            F.count_distinct("use_client").alias("distinct_clients"),
        )
    )


def monthly_turnover(user_monthly_df: DataFrame, retention: bool = False) -> DataFrame:
    """Distinct users split into first-time and returning, from the per-user summary.

    A user group counts as returning when its series had an earlier active month.
    With ``retention`` also count the users active in the calendar month just before.
    """
    prev = F.col("previous_use_month")
    aggs = [
        F.count(F.lit(1)).alias("distinct_users"),
        F.count_if(prev.isNull()).alias("first_time_users"),
        F.count_if(prev.isNotNull()).alias("returning_users"),
    ]
    if retention:
        aggs.append(F.count_if(prev == _month_before(F.col("use_month"))).alias("last_month_users"))
    return user_monthly_df.groupBy("used_component", "use_month", "use_amount_units").agg(*aggs)


def _month_before(month: Column) -> Column:
    return month - F.expr("INTERVAL 1 MONTH")


def monthly_retention(user_monthly_df: DataFrame) -> DataFrame:
    """Users also active in the immediately preceding calendar month, per component, month, units."""
    return user_monthly_df.groupBy("used_component", "use_month", "use_amount_units").agg(
        F.count_if(F.col("previous_use_month") == _month_before(F.col("use_month"))).alias("last_month_users")
    )


def join_on_series(totals: DataFrame, turnover: DataFrame) -> DataFrame:
    """One-to-one join on component and month, null-safe on units (NULL units is a real series)."""
    t, u = totals.alias("t"), turnover.alias("u")
    cond = (
        (F.col("t.used_component") == F.col("u.used_component"))
        & (F.col("t.use_month") == F.col("u.use_month"))
        & F.col("t.use_amount_units").eqNullSafe(F.col("u.use_amount_units"))
    )
    extra = [c for c in turnover.columns if c not in ("used_component", "use_month", "use_amount_units")]
    return t.join(u, cond, "inner").select(
        "t.used_component",
        "t.use_month",
        "t.use_amount_units",
        "t.use_amount",
        "t.use_count",
        "t.distinct_clients",
        *[f"u.{c}" for c in extra],
    )


def monthly_summary(facts: DataFrame, as_of=DEFAULT_AS_OF, retention: bool = False) -> DataFrame:
    """The monthly dashboard: totals beside turnover, joined per component, month and units."""
    users = user_monthly(facts, as_of)
    return join_on_series(monthly_totals(facts, as_of), monthly_turnover(users, retention))


def monthly_distincts(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per component, month, units: events, distinct non-null users and clients, amount."""
    out = _direct_distincts(facts.where(closed_months(as_of)), "month")
    return out.select(
        "used_component",
        "use_month",
        "use_count",
        F.col("distinct_users").alias("use_distinct_users"),
        F.col("distinct_clients").alias("use_distinct_clients"),
        "use_amount",
        "use_amount_units",
    )


def monthly_from_users(user_monthly_df: DataFrame) -> DataFrame:
    """Roll the per-user monthly summary up to component, month and units."""
    return _from_users(user_monthly_df, "month")


def user_client_monthly(facts: DataFrame, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    """Per component, month, user and client of the listed components: events and previous active month."""
    rows = facts.where(closed_months(as_of) & only_components(components))
    return _per_series(rows, "month", "use_client", False, True)


def monthly_reach(user_client_monthly_df: DataFrame) -> DataFrame:
    """Per component and month: events, distinct non-null users and clients."""
    return _reach(user_client_monthly_df, "month")


# ---------------------------------------------------------------- daily (trailing closed months)


def user_daily(facts: DataFrame, as_of=DEFAULT_AS_OF, months: int = 4) -> DataFrame:
    """Per component, day, user and units over the trailing months, with the previous active day."""
    return _per_series(facts.where(trailing_months(as_of, months)), "day", "use_amount_units", True, True)


def daily_summary(facts: DataFrame, as_of=DEFAULT_AS_OF, months: int = 4) -> DataFrame:
    """Per component, day and units: events, distinct non-null users and clients, amount."""
    return _direct_distincts(facts.where(trailing_months(as_of, months)), "day")


def daily_from_users(user_daily_df: DataFrame) -> DataFrame:
    return _from_users(user_daily_df, "day")


def user_client_daily(facts: DataFrame, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS, months: int = 4) -> DataFrame:
    rows = facts.where(trailing_months(as_of, months) & only_components(components))
    return _per_series(rows, "day", "use_client", False, True)


def daily_reach(user_client_daily_df: DataFrame) -> DataFrame:
    return _reach(user_client_daily_df, "day")


# ---------------------------------------------------------------- hourly (recent month)


def hourly_summary(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    out = _direct_distincts(facts.where(recent_hours(as_of)), "hour")
    return out.select(
        "used_component",
        "use_hour",
        "use_count",
        F.col("distinct_users").alias("use_distinct_users"),
        F.col("distinct_clients").alias("use_distinct_clients"),
        "use_amount",
        "use_amount_units",
    )


def user_hourly(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    out = _per_series(facts.where(recent_hours(as_of)), "hour", "use_amount_units", True, False)
    return out.select("used_component", "use_hour", "use_user", "use_count", "use_amount", "use_amount_units")


def hourly_from_users(user_hourly_df: DataFrame) -> DataFrame:
    return _from_users(user_hourly_df, "hour")


def user_client_hourly(facts: DataFrame, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS) -> DataFrame:
    rows = facts.where(recent_hours(as_of) & only_components(components))
    return _per_series(rows, "hour", "use_client", False, False)


def hourly_reach(user_client_hourly_df: DataFrame) -> DataFrame:
    return _reach(user_client_hourly_df, "hour")
