"""Notices of first use equal plain bookkeeping, over restarts too, on small facts made up here."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterlake.streaming.first_use import start_notices
from tests.test_stored_use import use


def plain(rows, portions):
    """For each user and portion what is announced."""
    seen, sent = {}, set()
    for p in range(portions):
        now = {}
        for r in rows:
            if r.portion == p:
                key = (r.used_component, r.use_user, r.use_amount_units)
                now[key] = min(now.get(key, r.use_timestamp), r.use_timestamp)
        for key, first in now.items():
            if key not in seen or first < seen[key]:
                sent.add((*key, p, first, seen.get(key)))
                seen[key] = first
    return sent


def test_notices_equal_plain_bookkeeping(spark, workdir):
    facts = use(spark, 300).withColumn("portion", F.col("id") % 4)
    for p in range(4):
        facts.where(F.col("portion") == p).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        if p:  # the first two arrive together
            start_notices(spark, f"{workdir}/in", facts.schema, f"{workdir}/out", f"{workdir}/state", files_per_batch=1).awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(f"{workdir}/out").collect()]
    assert set(found) == plain(facts.collect(), 4) and len(found) == len(set(found))


def test_state_is_held_for_many_users_together(spark, workdir):
    facts = use(spark, 1).drop("use_user").crossJoin(spark.range(20_000).select(F.concat(F.lit("user-"), "id").alias("use_user"))).withColumn("portion", F.lit(0))
    facts.write.parquet(f"{workdir}/in")
    query = start_notices(spark, f"{workdir}/in", facts.schema, f"{workdir}/out", f"{workdir}/state")
    query.awaitTermination()
    states = [state["numRowsTotal"] for progress in query.recentProgress for state in progress["stateOperators"]]
    assert spark.read.parquet(f"{workdir}/out").count() == 20_000 and 0 < max(states) <= 128


def test_notices_run_until_stopped(spark, workdir):
    facts = use(spark, 5).withColumn("portion", F.lit(0))
    facts.write.parquet(f"{workdir}/in")
    query = start_notices(spark, f"{workdir}/in", facts.schema, f"{workdir}/out", f"{workdir}/state", every="1 second")
    late = datetime.now() + timedelta(seconds=60)
    while query.lastProgress is None and datetime.now() < late:
        query.awaitTermination(1)
    assert query.isActive
    query.stop()
