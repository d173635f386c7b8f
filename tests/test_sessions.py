"""Sessions from a stream equal plain bookkeeping, whatever the order of arrival, on small facts made up here."""

from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F

from meterlake.streaming.sessions import read_sessions, start_sessions
from tests.test_stored_use import use

GAP = timedelta(hours=20)


def plain(rows):
    found = []
    rows = sorted((r for r in rows if r.use_user not in (None, "n/a")), key=lambda r: (r.used_component, r.use_user, r.use_timestamp))
    for user, events in groupby(rows, key=lambda r: (r.used_component, r.use_user)):
        runs = []
        for event in events:
            if not runs or event.use_timestamp - runs[-1][-1].use_timestamp > GAP:
                runs.append([])
            runs[-1].append(event)
        found += [(*user, run[0].use_timestamp, run[-1].use_timestamp, len(run), len({r.use_client for r in run} - {None})) for run in runs]
    return found


def test_sessions_equal_plain_bookkeeping(spark, workdir):
    facts = use(spark, 900).withColumn("portion", F.col("id") % 3)
    for p in range(3):
        facts.where(F.col("portion") == p).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        if p:  # the first two arrive together, the last after a restart
            start_sessions(spark, f"{workdir}/in", facts.schema, f"{workdir}/out", f"{workdir}/state", GAP, files_per_batch=1).awaitTermination()
    found = [tuple(r) for r in read_sessions(spark, f"{workdir}/out", GAP).collect()]
    rows = facts.collect()
    assert sorted(found) == sorted(plain(rows))
    times = sorted((r.used_component, r.use_user, r.use_timestamp) for r in rows if r.use_user)
    assert any(a[:2] == b[:2] and b[2] - a[2] == GAP for a, b in zip(times, times[1:])), "a pause of exactly the gap is among them"


def test_sessions_run_until_stopped(spark, workdir):
    facts = use(spark, 5)
    facts.write.parquet(f"{workdir}/in")
    query = start_sessions(spark, f"{workdir}/in", facts.schema, f"{workdir}/out", f"{workdir}/state", every="1 second")
    late = datetime.now() + timedelta(seconds=60)
    while query.lastProgress is None and datetime.now() < late:
        query.awaitTermination(1)
    assert query.isActive
    query.stop()
