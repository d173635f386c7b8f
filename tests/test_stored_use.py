"""Stored daily use, time ranges and compaction, on small tables made up here."""

import os
import random
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterlake.operators import summaries as S
from meterlake.operators.summaries import condensed
from meterlake.plans import compaction
from meterlake.plans.compaction import batch_files, compact
from meterlake.plans.refresh import LIVE_SUMMARIES, SummaryStore, refresh_summaries
from meterlake.plans.store import FactStore
from meterlake.schema import AUTH_COMPONENTS, FACT_SCHEMA
from tests.compare import assert_same_bag

START = datetime(2022, 1, 30)


def use(spark, rows, seed=1):
    """Random facts of few components, users and clients over some weeks, in batches 'a' to 'e' and none."""
    draw = random.Random(seed)
    pick = draw.choice
    made = []
    for i in range(rows):
        at = START + timedelta(hours=draw.randrange(24 * 100))
        fact = {"id": seed * 100_000 + i, "used_component": pick(["c", "", "C", *AUTH_COMPONENTS]), "use_timestamp": at, "use_client": pick([None, "", "x", "y"]), "use_user": pick([None, "", "n/a", "n/a", "u", "v", "w"]), "use_amount": pick([None, 1.5, 2.0]), "use_amount_units": pick([None, "", "b"]), "batch_uuid": pick([*"abcde", None])}
        made.append(tuple(fact.get(f.name) for f in FACT_SCHEMA))
    return spark.createDataFrame(made, FACT_SCHEMA)


def listed(spark, batches):
    return spark.createDataFrame([(b,) for b in batches], "batch_uuid string")


def same_rows(a, b):
    return a.exceptAll(b.select(a.columns)).count() == b.select(a.columns).exceptAll(a).count() == 0


@pytest.fixture()
def store(spark, workdir):
    facts = FactStore(spark, f"{workdir}/facts")
    facts.create(use(spark, 600))
    return facts


def test_summaries_of_condensed_facts(spark):
    facts = use(spark, 500)
    for summary in (S.monthly_summary, S.user_monthly, S.user_daily, S.daily_summary, S.user_client_monthly, S.user_client_daily):
        assert_same_bag(summary(condensed(facts)).toPandas(), summary(facts).toPandas())


def test_refresh_stores_all_summaries_from_one_scan(spark, store, workdir):
    summaries = SummaryStore(spark, f"{workdir}/summaries")
    counts = {r.summary: r.rows for r in refresh_summaries(store.read(), summaries).collect()}
    assert list(counts) == LIVE_SUMMARIES
    facts = store.read()
    expected = {"monthly_turnover": S.monthly_turnover(S.user_monthly(facts))}
    for name in LIVE_SUMMARIES:
        want = expected.get(name) or getattr(S, name)(facts)
        got = summaries.read(name)
        assert_same_bag(got.select(want.columns).toPandas(), want.toPandas())
        assert counts[name] == want.count()
    refresh_summaries(facts.where("false"), summaries)
    assert summaries.read("user_monthly").count() == 0, "replaced, not added to"


def test_time_range_after_every_change(spark, store):
    cuts = [datetime(2022, 2, 10), datetime(2022, 3, 1, 7), datetime(2022, 3, 9)]

    def right():
        for a, b in [*zip(cuts, cuts[1:]), (cuts[0], cuts[2]), (cuts[1], cuts[0]), (cuts[1], cuts[1])]:
            want = store.read().where((F.col("use_timestamp") >= F.lit(a)) & (F.col("use_timestamp") < F.lit(b)))
            assert same_rows(store.between(a, b), want)

    right()
    late = use(spark, 30, 5).withColumn("use_timestamp", F.lit(datetime(2022, 3, 2))).withColumn("batch_uuid", F.lit("late"))
    store.append(late)
    right()
    assert store.between(cuts[1], cuts[2]).where("batch_uuid = 'late'").count() == 30
    store.replace_batches(late.withColumn("use_timestamp", F.lit(datetime(2021, 3, 2))), listed(spark, ["late", "a"]))
    right()
    store.delete_batch("b")
    right()
    assert {r.batch_uuid for r in store.ranges.read().collect()} == {"late", "c", "d", "e", None}
    store.ranges.forget()
    right()
    store.append(late)
    right()


def test_batches_outside_the_range_stay_closed(spark, workdir):
    store = FactStore(spark, f"{workdir}/facts")
    rows = use(spark, 60).withColumn("batch_uuid", F.date_format("use_timestamp", "yyyy-MM"))
    store.create(rows)
    wanted = os.path.basename(store.folder("2022-03"))
    for name in os.listdir(store.path):
        if name != wanted and name.startswith("batch"):
            for file in os.listdir(f"{store.path}/{name}"):
                if file.startswith("part"):
                    open(f"{store.path}/{name}/{file}", "wb").write(b"not a table: it must not be opened")
    found = store.between(datetime(2022, 3, 5), datetime(2022, 3, 20))
    assert found.count() == rows.where("use_timestamp >= '2022-03-05' and use_timestamp < '2022-03-20'").count() > 0


def test_log_of_ranges_stays_short(spark, store):
    store.ranges.longest = 4
    for _ in range(4):
        store.replace_batches(use(spark, 5), listed(spark, "a"))
    assert len(store.ranges._log().inputFiles()) <= 5 and len(store.ranges.read().collect()) == 6


def crowd(store, rows, loads=6):
    store.create(rows.where("id % 10 = 0"))
    for k in range(loads):
        store.append(rows.where(f"id % 10 > 0 and id % {loads} = {k}"))


def test_compaction_keeps_rows_and_needs_no_second_run(spark, store):
    rows = use(spark, 600)
    crowd(store, rows)
    before = {r.batch_uuid: r.rows for r in batch_files(store).collect()}
    assert compact(store) == 6 and same_rows(store.read(), rows)
    assert {r.batch_uuid: (r.rows, r.files) for r in batch_files(store).collect()} == {b: (n, 1) for b, n in before.items()}
    assert compact(store) == 0
    crowd(store, rows)
    sizes = {r.batch_uuid: r.bytes for r in batch_files(store).collect()}
    target = min(sizes.values()) // 2 + 1
    assert compact(store, target) == 6 and same_rows(store.read(), rows)
    found = batch_files(store).collect()
    assert all(r.files <= -(-sizes[r.batch_uuid] // target) for r in found) and sum(r.files for r in found) > 6


@pytest.mark.parametrize("lost", [[], ["a", None]])
def test_interrupted_compaction_is_made_good(spark, store, monkeypatch, lost):
    rows = use(spark, 600)
    crowd(store, rows)

    def stop(store, copy):
        for batch in lost:  # removed, but not replaced yet
            shutil.rmtree(store.folder(batch))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(compaction, "put_in_place", stop)
        compact(store)
    more = use(spark, 20, 9).withColumn("batch_uuid", F.lit("c"))
    store.append(more)
    compact(store)
    assert same_rows(store.read(), rows.union(more)) and all(r.files == 1 for r in batch_files(store).collect())
    assert compact(store) == 0


def test_copied_files_are_put_in_place_without_a_shuffle(spark, store, workdir, monkeypatch):
    rows, plans = use(spark, 600), []
    store.create(rows)
    store.write_folders(store.stored().repartition(5), copy := f"{workdir}/copy")
    size, write = spark.conf.get("spark.sql.files.maxPartitionBytes"), store.write_folders
    monkeypatch.setattr(store, "write_folders", lambda rows, *rest: (plans.append(rows._jdf.queryExecution().toString()), write(rows, *rest)))
    compaction.put_in_place(store, copy)
    assert "Exchange" not in plans[0] and "Repartition" not in plans[0]
    assert same_rows(store.read(), rows) and len(store.read().inputFiles()) == len(store.stored(copy).inputFiles())
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == size


def many_batches(spark, number):
    rows = spark.range(number).select("id", F.lit("c").alias("used_component"), F.lit(START).alias("use_timestamp"), F.concat(F.lit("batch-"), "id").alias("batch_uuid"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA])


def test_files_do_not_grow_with_the_number_of_batches(spark, workdir):
    store, rows = FactStore(spark, f"{workdir}/facts"), many_batches(spark, 2000)
    store.create(rows)
    store.replace_batches(rows.where("id < 500"), rows.where("id < 1000").select("batch_uuid"))
    assert same_rows(store.read(), rows.where("id < 500 or id >= 1000"))
    assert len(store.read().inputFiles()) <= 300


def test_a_small_load_of_many_batches_opens_few_files(spark, workdir):
    rows = use(spark, 600).withColumn("batch_uuid", F.col("id").cast("string"))
    FactStore(spark, f"{workdir}/facts").append(rows)
    assert len(spark.read.parquet(f"{workdir}/facts").inputFiles()) <= 64


def test_other_batches_of_a_folder_outlive_an_interrupted_replacement(spark, workdir, monkeypatch):
    store, rows = FactStore(spark, f"{workdir}/facts"), many_batches(spark, 1000)
    store.create(rows)

    def stop(store, copy):
        shutil.rmtree(store.folder("batch-7"))  # removed, but not replaced yet
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(compaction, "put_in_place", stop)
        store.delete_batch("batch-7")
    store.append(rows.where("id = 7"))
    assert same_rows(store.read(), rows)
