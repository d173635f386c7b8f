"""Operational reports against reference SQL, plus laws for sketches and ids."""

import pytest
from pyspark.sql import functions as F

from meterlake.plans import dashboards as D
from meterlake.plans import operations as O
from tests.compare import assert_same_bag, duck, spark_rows

WITH_SQL = [
    "batch_id", "tag_batch", "match_feed_files", "current_ledger", "changed_files",
    "ledger_reconciliation", "orphan_batches", "duplicate_event_report", "component_units_check",
    "user_first_seen", "feed_monthly_volume", "batch_rows",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql(spark, sf, name):
    assert_same_bag(spark_rows(getattr(O, name)(spark, sf)), duck(sf, getattr(O, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_on_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_bag(spark_rows(getattr(O, name)(spark, odd)), duck(odd, getattr(O, name.upper() + "_SQL")))


def test_batch_id_examples(spark):
    df = spark.createDataFrame([("/data/feed/a.csv.gz",), ("/data/feed/b.csv.gz",)], "path string")
    from meterlake.functions.batch_ids import batch_id

    got = [r[0] for r in df.select(batch_id("path")).collect()]
    assert got == ["60a8c80e-7105-3c9c-8f92-a2a29d0bce20", "ae685a95-eba5-3fa4-8ccd-3a96cebb6694"]


def test_batch_id_equals_python_uuid3(spark, sf):
    import uuid

    rows = O.batch_id(spark, sf).collect()
    assert rows and all(r.batch_uuid == str(uuid.uuid3(uuid.NAMESPACE_URL, r.path)) for r in rows)


@pytest.mark.parametrize("grain,exact", [("monthly", "monthly_distincts"), ("daily", "daily_summary"), ("hourly", "hourly_summary")])
def test_sketches_within_five_percent(spark, sf, grain, exact):
    approx = getattr(O, f"approx_{grain}_distincts")(spark, sf)
    ex = getattr(D, exact)(spark, sf)
    period = approx.columns[1]
    users = "distinct_users" if "distinct_users" in ex.columns else "use_distinct_users"
    clients = "distinct_clients" if "distinct_clients" in ex.columns else "use_distinct_clients"
    keys = ["used_component", period, "use_amount_units"]
    j = approx.alias("a").join(ex.alias("e"), [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys], "full")
    rows = j.select("a.use_count", "e.use_count", "a.users_est", f"e.{users}", "a.clients_est", f"e.{clients}").collect()
    assert rows
    for r in rows:
        assert r[0] == r[1]
        assert abs(r[2] - r[3]) <= 0.05 * r[3]
        assert abs(r[4] - r[5]) <= 0.05 * r[5]


def test_assign_ids_dense_and_contiguous(spark, sf):
    out = O.assign_ids(spark, sf, start=7)
    facts = spark.read.parquet(f"{sf}/usage_facts.parquet")
    n = facts.count()
    stats = out.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id"), F.count("*")).first()
    assert tuple(stats) == (7, 7 + n - 1, n, n)
    per_batch = (
        out.join(facts.select("id", "batch_uuid"), "id")
        .groupBy("batch_uuid")
        .agg(F.min("new_id").alias("lo"), F.max("new_id").alias("hi"), F.count("*").alias("n"))
        .collect()
    )
    assert all(r.hi - r.lo + 1 == r.n for r in per_batch)
