"""Every dashboard summary equals its reference SQL, run in DuckDB over the same tables."""

import pytest

from meterlake.plans import dashboards as D
from tests.compare import assert_same_bag, duck, spark_rows

JOBS = [
    "user_monthly", "monthly_totals", "monthly_turnover", "monthly_summary", "monthly_retention",
    "monthly_summary_retention", "monthly_distincts", "monthly_from_users", "user_client_monthly",
    "monthly_reach", "user_daily", "daily_summary", "daily_from_users", "user_client_daily",
    "daily_reach", "hourly_summary", "user_hourly", "hourly_from_users", "user_client_hourly",
    "hourly_reach",
]


@pytest.mark.parametrize("name", JOBS)
def test_summary_matches_sql(spark, sf, name):
    job = getattr(D, name)
    sql = getattr(D, name.upper() + "_SQL")
    assert_same_bag(spark_rows(job(spark, sf)), duck(sf, sql))


def test_turnover_laws(spark, sf):
    rows = D.monthly_summary_retention(spark, sf).collect()
    facts = spark.read.parquet(f"{sf}/usage_facts.parquet")
    before = facts.where("use_timestamp < timestamp'2022-06-01 00:00:00'").count()
    assert sum(r.use_count for r in rows) == before
    for r in rows:
        assert r.first_time_users + r.returning_users == r.distinct_users
        assert r.last_month_users <= r.returning_users
