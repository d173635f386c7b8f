"""Trend jobs against reference SQL, a plain computation, or each other."""

import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.operators import trends as T
from meterlake.plans import operations, trends
from tests.compare import assert_same_bag, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["usage_gaps", "cohort_retention", "component_user_overlap", "top_resources_monthly", "rolling_active_users"])
def test_trend_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same_bag(spark_rows(getattr(trends, name)(spark, tables)), duck(tables, getattr(trends, name.upper() + "_SQL")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extra_fields_match_plain_parsing(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{tables}/usage_facts.parquet").where("use_timestamp < '2022-06-01'")
    want = defaultdict(list)
    for r in rows.select("used_component", F.date_trunc("month", "use_timestamp").alias("month"), "use_user", "other_fields_json").collect():
        try:
            extras = json.loads(r.other_fields_json or "null")
        except ValueError:
            continue
        for field, value in extras.items() if isinstance(extras, dict) else ():
            if isinstance(value, str):
                want[r.used_component, r.month, field, value].append(r.use_user)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in trends.extra_field_monthly(spark, tables).collect()}
    assert got == {k: (len(users), len(set(users) - {None})) for k, users in want.items()}


def test_extra_fields_of_unusual_json(spark):
    # Texts made up for the test, some of them broken on purpose.
    texts = ['{"a":"1","a":"2"}', '{"a":null,"b":3,"c":["x"],"d":{"e":"f"}}', '{"a":"1"} x', '["a"]', '"a"', "", None, '{"":""}', '{ "a" : "\\u0032" }', "{}"]
    facts = spark.createDataFrame([("web", datetime(2022, 5, 1), None, t) for t in texts], "used_component string, use_timestamp timestamp, use_user string, other_fields_json string")
    got = {(r.field, r.value, r.use_count, r.distinct_users) for r in T.extra_field_monthly(facts).collect()}
    assert got == {("a", "2", 2, 0), ("", "", 1, 0)}


def test_months_merged_from_days_agree_with_direct_estimates(spark, sf):
    exact = duck(sf, "SELECT used_component, timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS m, use_amount_units AS u, count(*) AS n, count(DISTINCT use_user) AS users, count(DISTINCT use_client) AS clients FROM usage_facts WHERE use_timestamp < TIMESTAMPTZ '2022-06-01 00:00:00+00' GROUP BY ALL")
    want = {(r.used_component, r.m.to_pydatetime().replace(tzinfo=None), r.u if isinstance(r.u, str) else None): (r.n, r.users, r.clients) for r in exact.itertuples()}
    got = {(r.used_component, r.use_month, r.use_amount_units): r for r in trends.monthly_from_daily_sketches(spark, sf).select("*").collect()}
    assert got.keys() == want.keys()
    for key, (rows, users, clients) in want.items():
        assert got[key].use_count == rows
        assert abs(got[key].users_est - users) <= 0.05 * users and abs(got[key].clients_est - clients) <= 0.05 * clients
    assert operations.approx_monthly_distincts(spark, sf).count() == len(want)


def test_copied_batches_hold_the_same_events(spark):
    columns = "batch_uuid string, used_component string, used_component_version string, used_resource string, use_timestamp timestamp, use_client string, use_user string, use_amount float, use_amount_units string, usage_status string, other_fields_json string"

    def row(batch, user, client=None):
        return (batch, "web", None, None, datetime(2022, 5, 1), client, user, 1.0, None, None, None)

    rows = [row("a", "x"), row("a", "y"), row("b", "y"), row("b", "x"), row("c", "x"), row("c", "x"), row("d", None, "x"), row("e", "x"), row(None, "x"), row("f", "x"), row("f", "y"), row("f", "y")]
    got = sorted(tuple(r) for r in T.copied_batches(spark.createDataFrame(rows, columns)).collect())
    assert got == [("a", "a", 2, 2), ("b", "a", 2, 2)]
