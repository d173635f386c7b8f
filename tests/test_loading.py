"""Loading CSV files, the stores and the streams, on small files made up here."""

import gzip
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.functions.batch_ids import batch_id
from meterlake.functions.globs import matches_glob
from meterlake.operators.legacy import json_object_ok
from meterlake.operators.steps import Step, apply_steps, keep_records, replace_cells, upper_case_names
from meterlake.operators.summaries import monthly_summary
from meterlake.plans import ingest
from meterlake.plans.backfill import backfill_legacy
from meterlake.plans.export import export_csv, export_parquet
from meterlake.plans.ingest import load_records
from meterlake.plans.refresh import SummaryStore
from meterlake.plans.replay import replay_quarantine
from meterlake.plans.store import FactStore, Quarantine
from meterlake.plans.sync import FeedSettings, FileDigests, Ledger, load_batch, load_files, rebuild_facts, sync_feeds
from meterlake.schema import FACT_SCHEMA
from meterlake.sources.feeds import Feed, discover_files
from meterlake.sources.usage_csv import probe_headers, read_usage_csv

HEADER = "USED_COMPONENT,USE_TIMESTAMP,USE_CLIENT,note"
LONG = "|" + "a,||" * 4000 + "|"
ROW = "c1,2022-01-02T03:04:05Z,me,x"


def put(folder, name, *lines, packed=False):
    os.makedirs(folder, exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode()
    with open(f"{folder}/{name}", "wb") as out:
        out.write(gzip.compress(data) if packed else data)
    return f"{folder}/{name}"


def facts(spark, *rows):
    """Fact rows (id, component, batch)."""
    values = [{"id": i, "used_component": c, "use_timestamp": datetime(2022, 1, 1), "batch_uuid": b} for i, c, b in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in FACT_SCHEMA) for v in values], FACT_SCHEMA)


def test_every_file_name_and_long_cells_are_read(spark, workdir):
    names = {"_a.csv": False, ".b.csv": False, "c.csv.gz": True, "d.tmp": True, "_e.gz": True, "f g+h%20.csv": False}
    paths = [put(workdir, name, HEADER, f"c,t,{LONG},1", f"short,{LONG}", f"c,t,u,{LONG},more", packed=p) for name, p in names.items()]
    files = spark.createDataFrame([(p,) for p in [*paths, put(workdir, "empty.csv")]], "path string")
    probe_headers(files).write.parquet(f"{workdir}/headers")
    found = read_usage_csv(spark, spark.read.parquet(f"{workdir}/headers")).collect()
    cell = "a,|" * 4000
    expected = [["c", "t", cell, "1"], ["short", cell], ["c", "t", "u", cell, "more"]]
    assert sorted((r.path, r.cells) for r in found) == sorted((p, cells) for p in paths for cells in expected)


def test_files_of_equal_width_are_scanned_together(spark, workdir):
    paths = [put(workdir, f"{name}.csv", f"USED_COMPONENT,{name}", f"{name},1") for name in "abcdef"]
    paths += [put(workdir, "one.csv", "only", "x"), put(workdir, "blank.csv", "", "y")]
    probe_headers(spark.createDataFrame([(p,) for p in paths], "path string")).write.parquet(f"{workdir}/headers")
    headers = spark.read.parquet(f"{workdir}/headers")
    found = read_usage_csv(spark, headers)
    assert sorted(r.cells for r in found.collect()) == [*([name, "1"] for name in "abcdef"), ["x"]]
    assert found._jdf.queryExecution().optimizedPlan().toString().count(" csv") == 2
    assert ["y"] in [r.cells for r in read_usage_csv(spark, headers, blank_first_line=True).collect()]


def test_loading_one_file(spark, workdir):
    store = FactStore(spark, f"{workdir}/facts")
    store.create(facts(spark, (1, "old", "other")))
    good, bad = put(f"{workdir}/in", "good.csv", HEADER, ROW, ROW), put(f"{workdir}/in", "bad.csv", HEADER, "c1,no time,me,x")
    assert load_batch(spark, store, good).rows_loaded == 2
    again = load_batch(spark, store, good)
    assert (again.rows_before, again.rows_deleted, again.rows_loaded) == (2, 2, 2)
    assert load_batch(spark, store, good, reload=False).rows_loaded == 2
    failed = load_batch(spark, store, bad)
    assert (failed.status, failed.reason) == (1, "rejected records")
    assert store.read().count() == 5
    put(f"{workdir}/in", "good.csv")
    assert load_batch(spark, store, good).status == 0
    assert store.read().count() == 1
    assert store.delete_batch("other") == 1 and store.delete_batch("other") == 0


def test_sync_skips_what_it_loaded(spark, workdir):
    store, ledger = FactStore(spark, f"{workdir}/facts"), Ledger(spark, f"{workdir}/ledger")
    store.create(facts(spark, (1, "old", "other")))
    put(f"{workdir}/in/feed", "a.csv", HEADER, ROW)
    put(f"{workdir}/in/feed", "_b.csv", HEADER, ROW)
    put(f"{workdir}/in/feed", "c.csv", HEADER, "c1,never,me,x")
    feeds = [Feed("feed", "/feed/", "*.csv", True)]
    first = sync_feeds(spark, feeds, store, ledger, root=f"{workdir}/in").feeds.first()
    second = sync_feeds(spark, feeds, store, ledger, root=f"{workdir}/in").feeds.first()
    assert (first.files_processed, first.files_skipped, first.files_failed) == (2, 0, 1)
    assert (second.files_processed, second.files_skipped, second.files_failed) == (0, 2, 1)
    assert store.read().count() == 3
    assert [r.row_count for r in ledger.read().where("status = 0").collect()] == [1, 1]


def test_good_records_load_while_bad_ones_are_set_aside(spark, workdir):
    store, ledger, quarantine = FactStore(spark, f"{workdir}/facts"), Ledger(spark, f"{workdir}/ledger"), Quarantine(spark, f"{workdir}/quarantine")
    store.create(facts(spark, (1, "old", "other")))
    feeds = [Feed("feed", "/feed/", "*.csv", True)]

    def load(*lines):
        put(f"{workdir}/in/feed", "a.csv", *lines)
        found = sync_feeds(spark, feeds, store, ledger, root=f"{workdir}/in", quarantine=quarantine).outcomes
        result = {r.path: (r.status, r.rows_loaded, r.rows_quarantined) for r in found.collect()}
        return result, store.read().count(), sorted((r.path, r.record_no, r.cells, r.reasons) for r in quarantine.read().collect())

    put(f"{workdir}/in/feed", "b.csv", "NAME", "x")
    late, short = "c1,never,me,x", "c1,2022-01-02T03:04:05Z"
    result, held, rejects = load(HEADER, ROW, late, ROW, short)
    assert result == {"/feed/a.csv": (0, 2, 2), "/feed/b.csv": (1, 0, 0)} and held == 3
    assert rejects == [("/feed/a.csv", 2, late.split(","), ["bad timestamp"]), ("/feed/a.csv", 4, short.split(","), ["short row"])]
    result, held, rejects = load(HEADER, late)
    assert result["/feed/a.csv"] == (0, 0, 1) and held == 1 and [r[1] for r in rejects] == [1]
    assert load(HEADER, ROW, ROW)[1:] == (3, [])


def test_create_replaces_an_older_table(spark, workdir):
    store = FactStore(spark, f"{workdir}/facts")
    store.create(facts(spark, (1, "x", "a")))
    store.create(facts(spark, (2, "y", "b")))
    assert [r.id for r in store.read().collect()] == [2]


def test_interrupted_summary_is_passed_over(spark, workdir):
    store = SummaryStore(spark, workdir)
    store.write("totals", spark.createDataFrame([("a", 1)], "k string, n int"))
    os.makedirs(f"{workdir}/totals/v99991231/_temporary")
    assert store.read("totals").first().n == 1


def test_short_summary_gets_one_file(spark, workdir):
    store = SummaryStore(spark, workdir)
    store.write("totals", spark.range(100).selectExpr("id % 10 AS k", "id AS n"))
    stored = store.read("totals")
    assert len(stored.inputFiles()) == 1 and [tuple(r) for r in stored.collect()] == sorted((n % 10, n) for n in range(100))


def test_exports_hold_all_facts(spark, sf, workdir):
    table = spark.read.parquet(f"{sf}/usage_facts.parquet")
    export_parquet(table, f"{workdir}/parquet")
    export_csv(table, f"{workdir}/csv")
    stored = spark.read.parquet(f"{workdir}/parquet").select(table.columns)
    assert stored.exceptAll(table).count() == table.exceptAll(stored).count() == 0
    # The loader reads the CSV back; there '' stands for null text, and '{}' for no extra fields.
    files = spark.createDataFrame([(f"{workdir}/csv/{n}",) for n in os.listdir(f"{workdir}/csv") if n.endswith(".gz")], "path string")
    _, loaded, _ = load_files(spark, files, "", f"{workdir}/load")
    columns = ["used_component", "use_timestamp", "use_client", "use_amount", "usage_status"]
    kept = table.select(columns).fillna("", ["use_client", "usage_status"])
    assert loaded.select(columns).exceptAll(kept).count() == kept.exceptAll(loaded.select(columns)).count() == 0


def test_large_exports_are_read_back_by_many_tasks(spark, workdir):
    export_csv(facts(spark, *[(i, "x", "a") for i in range(5)]).coalesce(1), f"{workdir}/csv", rows_per_file=2)
    files = spark.createDataFrame([(f"{workdir}/csv/{n}",) for n in os.listdir(f"{workdir}/csv") if n.endswith(".gz")], "path string")
    _, loaded, _ = load_files(spark, files, "", f"{workdir}/load")
    assert files.count() == 3 and loaded.count() == 5


def test_rebuild_takes_every_good_file_and_tells_of_the_others(spark, workdir):
    store = FactStore(spark, f"{workdir}/facts")
    store.create(facts(spark, (1, "old", "other")))
    put(f"{workdir}/in/feed", "a.csv", HEADER, ROW, ROW)
    put(f"{workdir}/in/feed", "b.csv", HEADER, "c1,never,me,x")
    feeds = [Feed("feed", "/feed/", "*.csv", True), Feed("none", "/none/", "*", True)]
    rebuild_facts(spark, feeds, store, f"{workdir}/in", f"{workdir}/run")
    assert store.read().count() == 2
    assert {(r.path, r.status, r.reason) for r in spark.read.parquet(f"{workdir}/run/outcome").collect()} == {("/feed/a.csv", 0, None), ("/feed/b.csv", 1, "rejected records")}


def test_feeds_without_a_file_are_reported(spark, workdir, caplog):
    put(f"{workdir}/feed", "a.csv", HEADER)
    found, unmatched = discover_files(spark, [Feed("feed", "/feed/", "*.csv"), Feed("none", "/none/", "*")], workdir)
    assert found.count() == 1 and unmatched == ["none"] and "feed none has no matching file" in caplog.text


def test_rejected_records_and_rows_are_kept(spark, sf, workdir):
    ingest.clean_usage_records(spark, sf, workdir)
    rejects = ingest.split_rejects(spark, sf)
    assert Quarantine(spark, f"{workdir}/quarantine").read().count() == rejects.count() > 0
    failed = spark.read.parquet(f"{workdir}/failed_files")
    assert failed.exceptAll(ingest.check_headers(spark, sf).where("not ok").select("path", "reason")).count() == 0 < failed.count()
    ingest.upgrade_legacy_tables(spark, sf, f"{workdir}/legacy")
    assert spark.read.parquet(f"{workdir}/legacy").count() == ingest.legacy_rejects(spark, sf).count() > 0


def test_feeds_bring_steps_and_timestamp_forms(spark, workdir):
    store, ledger = FactStore(spark, f"{workdir}/facts"), Ledger(spark, f"{workdir}/ledger")
    for name in "ab":
        put(f"{workdir}/in/{name}", "x.csv", HEADER.lower(), "c1,20220102,me,x", "c1,2022-01-02,me,y")
    feeds = [Feed(name, f"/{name}/", "*.csv") for name in "ab"]
    settings = {"a": FeedSettings({2: keep_records("NOTE", ["x"]), 1: upper_case_names()}, ["yyyyMMdd"])}
    result = sync_feeds(spark, feeds, store, ledger, f"{workdir}/in", settings=settings)
    assert {r.path: r.reason for r in result.outcomes.collect()} == {"/a/x.csv": None, "/b/x.csv": "missing required"}
    assert [(r.use_timestamp, r.other_fields_json) for r in store.read().collect()] == [(datetime(2022, 1, 2), '{"note":"x"}')]


def test_a_renamed_file_is_known_by_its_bytes(spark, workdir):
    store, ledger, digests = FactStore(spark, f"{workdir}/facts"), Ledger(spark, f"{workdir}/ledger"), FileDigests(spark, f"{workdir}/digests")
    feeds, folder = [Feed("feed", "/feed/", "*.csv")], f"{workdir}/in/feed"

    def sync():
        result = sync_feeds(spark, feeds, store, ledger, f"{workdir}/in", digests=digests)
        return sorted(r.path for r in result.outcomes.collect()), sorted(tuple(r) for r in result.copies.collect()), store.read().count()

    for name, line in {"a": ROW, "same": ROW, "bad": "c1,never,me,x"}.items():
        put(folder, f"{name}.csv", HEADER, line)
    assert sync() == (["/feed/a.csv", "/feed/bad.csv", "/feed/same.csv"], [], 2), "equal files of one sync all load"
    os.rename(f"{folder}/a.csv", f"{folder}/moved.csv")
    os.rename(f"{folder}/bad.csv", f"{folder}/moved-bad.csv")
    put(folder, "near.csv", HEADER, ROW[:-1] + "y")
    assert sync() == (["/feed/moved-bad.csv", "/feed/near.csv"], [("/feed/moved.csv", "/feed/a.csv")], 3)


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"a":1}', True), ('{"a":1,"a":2}', True), (' {"a":{"b":[1]}} ', True), ("{}", True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ("[1]", False), ("", False), ('{"a":', False), ('"x"', False)],
)
def test_json_objects(spark, text, valid):
    assert bool(spark.createDataFrame([(text,)], "t string").select(json_object_ok(F.col("t"))).first()[0]) == valid


def test_backfill_adds_each_legacy_row_once(spark, sf, workdir):
    legacy = spark.read.parquet(f"{sf}/legacy_usage.parquet")
    store = FactStore(spark, f"{workdir}/facts")
    added = FactStore(spark, f"{workdir}/other")
    store.create(facts(spark, (1, "x", "a")))
    rows, rejects = backfill_legacy(store, legacy)
    kept = legacy.select("generation", "id").distinct().count() - rejects.count()
    assert rows.count() == kept and store.read().select("id").distinct().count() == kept + 1
    assert backfill_legacy(store, legacy)[0].count() == 0
    # Facts that look like legacy rows don't stand in for them.
    added.create(rows.withColumn("id", F.abs("id")))
    assert backfill_legacy(added, legacy)[0].count() == kept


def test_globs_match_whole_names(spark):
    names = spark.createDataFrame([("a.csv",), ("a.csv\n",), ("a\nb.csv",)], "n string")
    assert [r[0] for r in names.select(matches_glob(F.col("n"), "*.csv")).collect()] == [True, False, True]


RECORDS = "path string, line_no long, cells array<string>"


def test_rows_of_a_repeated_run_are_added_once(spark, workdir):
    store = FactStore(spark, f"{workdir}/facts")
    store.append_once(facts(spark, (1, "x", "a"), (1, "x", "a")), "id")
    store.append_once(facts(spark, (1, "x", "a"), (2, "x", "a"), (1, "x", "b")), "id")
    assert sorted((r.id, r.batch_uuid) for r in store.read().collect()) == [(1, "a"), (1, "a"), (1, "b"), (2, "a")]


def test_only_folders_of_listed_batches_are_read(spark, workdir):
    store = FactStore(spark, f"{workdir}/facts")
    store.create(facts(spark, (1, "x", "a"), (2, "x", "b")))
    spark.createDataFrame([("a",)], "batch_uuid string").write.parquet(f"{workdir}/batches")
    found = store.of_batches(spark.read.parquet(f"{workdir}/batches"))
    assert "dynamicpruning" in found._jdf.queryExecution().toString().lower()
    assert [r.id for r in found.collect()] == [1]


def test_replay_loads_what_a_feed_format_explains(spark, workdir):
    store, quarantine = FactStore(spark, f"{workdir}/facts"), Quarantine(spark, f"{workdir}/bad")
    header = ["USED_COMPONENT", "USE_TIMESTAMP", "USE_CLIENT", "USE_AMOUNT"]
    files = spark.createDataFrame([("p1", "f", header), ("p2", "g", header)], "path string, feed string, header array<string>")
    times = ["2022-01-02", "20220102", "20220230", "20220102 ", "120220102", "1/2/2022 03:04", "01/02/2022 03:04", "01/02/2022 24:00"]
    rows = [("p1", i, ["c", t, "me", "1"]) for i, t in enumerate(times, 2)]
    rows += [("p1", 20, ["c", "20220102", "me", "x"]), ("p1", 21, ["c", "20220102"]), ("p2", 2, ["c", "20220102", "me", ""])]
    failed = load_records(files, spark.createDataFrame(rows, RECORDS), store, quarantine)
    assert failed.count() == 0 and store.read().count() == 1 and quarantine.read().count() == 10
    assert replay_quarantine(store, quarantine, files, {}).where("loaded").count() == 0
    formats = {"f": ["yyyyMMdd", "MM/dd/yyyy HH:mm"]}
    found = {(r.path, r.record_no): (r.use_timestamp, r.reasons) for r in replay_quarantine(store, quarantine, files, formats).collect()}
    assert {k for k, (_, reasons) in found.items() if not reasons} == {("p1", 2), ("p1", 7)}
    assert found["p1", 19][1] == ["bad amount"] and found["p1", 20][1] == ["short row"]
    assert store.read().count() == 3 and quarantine.read().count() == 8
    assert replay_quarantine(store, quarantine, files, formats).where("loaded").count() == 0 and store.read().count() == 3


def test_steps_run_in_numeric_order_and_see_the_batch(spark):
    files = spark.createDataFrame([("p", ["a"])], "path string, header array<string>")
    records = spark.createDataFrame([("p", 2, ["x"]), ("p", 3, ["y"]), ("p", 4, [])], RECORDS)
    steps = {10: keep_records("A", ["z"]), 2: replace_cells("A", ["x"], "z"), 1: upper_case_names(), 11: Step(header=lambda names, batch: F.concat(names, F.array(batch)))}
    files, records = apply_steps(files, records, steps)
    assert files.first().header == ["A", files.select(batch_id("path")).first()[0]]
    assert sorted(r.cells for r in records.collect()) == [[], ["z"]]
