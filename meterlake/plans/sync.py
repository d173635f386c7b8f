"""Incremental loading of feed folders into the fact table.

One sync run lists every feed folder, skips files whose latest successful load
saw the same size and modification time, and reloads the rest in one Spark job:
headers are probed, files of equally many columns are scanned together, records go
through the cleaning chain, and every good file replaces its batch. A file whose
header fails or that has any rejected record fails alone and keeps its old batch;
given a quarantine, a file's good records load and only its rejected ones go there.
Only then is one ledger attempt per processed file appended, so a run that dies
after writing batches is simply replayed: reloading a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.batch_ids import batch_id
from meterlake.operators import cleaning as C
from meterlake.operators.ledger import changed_files, latest_attempts
from meterlake.operators.steps import Step, apply_steps
from meterlake.plans.replay import feed_timestamp
from meterlake.plans.store import FactStore, Quarantine
from meterlake.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, LOADED_FACT_COLUMNS
from meterlake.session import configure, scratch_dir
from meterlake.sources.feeds import Feed, discover_files, picked_by_feed
from meterlake.sources.usage_csv import digest_files, number_records, probe_headers, read_usage_csv


@dataclass
class SyncResult:
    """What a sync run did: per-file outcomes and per-feed counts."""

    outcomes: DataFrame  # path, feed, size, mtime, batch_uuid, status, rows_before, rows_loaded, rows_quarantined, reason
    feeds: DataFrame  # feed, files_matched, files_processed, files_skipped, files_failed
    unmatched_feeds: list[str]
    copies: DataFrame  # path, copy_of: files skipped because their bytes were loaded from another path


class Ledger:
    """Load attempts, append-only Parquet at ``path`` (a seed table may precede it)."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark, self.path, self.seed = spark, path.rstrip("/"), seed

    def read(self) -> DataFrame:
        parts = [self.seed.select(*LEDGER_COLUMNS)] if self.seed is not None else []
        try:
            parts.append(self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, attempts: DataFrame) -> None:
        attempts.select(*LEDGER_COLUMNS).write.mode("append").parquet(self.path)


class FileDigests:
    """A digest of every listed file's bytes, beside the ledger: path, size, mtime, digest."""

    schema = "path string, size long, mtime timestamp, digest string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def add(self, files: DataFrame, root: str) -> None:
        """Digest the files that are new or changed since they were digested."""
        new = files.select("path", "size", "mtime").join(self.read(), ["path", "size", "mtime"], "left_anti")
        new.join(digest_files(new, root), "path").write.mode("append").parquet(self.path)

    def find_copies(self, files: DataFrame, history: DataFrame, root: str) -> DataFrame:
        """Which of ``files`` have the bytes of a file whose last load went well, and that file's path."""
        loaded = latest_attempts(history).where("status = 0").select("path", "size", "mtime")
        known = self.read().join(loaded, ["path", "size", "mtime"]).groupBy("size", "digest").agg(F.min("path").alias("copy_of"))
        # Only files of a size that was loaded before can be copies.
        alike = files.select("path", "size").join(known, "size", "left_semi")
        return alike.join(digest_files(alike, root), "path").join(known, ["size", "digest"]).select("path", "copy_of")


@dataclass(frozen=True)
class FeedSettings:
    """What a feed's files need before they are checked: numbered steps, and timestamp forms besides ISO 8601."""

    steps: Mapping[int, Step] = field(default_factory=dict)
    formats: Sequence[str] = ()


def _after_steps(files: DataFrame, headers: DataFrame, records: DataFrame, settings: Mapping[str, FeedSettings], workdir: str) -> tuple[DataFrame, DataFrame]:
    """Headers and records, each feed's by its own steps. Records are stored by feed, so files are scanned once."""
    feeds = files.select("path", "feed")
    headers, schema = headers.join(feeds, "path"), records.schema.add("feed", "string")
    records.join(feeds, "path").write.partitionBy("feed").parquet(f"{workdir}/raw")
    records = files.sparkSession.read.schema(schema).parquet(f"{workdir}/raw")
    stepped = [feed for feed, own in settings.items() if own.steps]
    rest = ~F.coalesce(F.col("feed").isin(stepped), F.lit(False))
    parts = [apply_steps(headers.where(rest), records.where(rest), {})]
    parts += [apply_steps(headers.where(F.col("feed") == feed), records.where(F.col("feed") == feed), settings[feed].steps) for feed in stepped]
    headers, records = (reduce(DataFrame.unionByName, side) for side in zip(*parts, strict=True))
    return headers, records.drop("feed")


def load_files(
    spark: SparkSession, files: DataFrame, root: str, workdir: str, set_aside: bool = False, settings: Mapping[str, FeedSettings] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Probe, scan and clean ``files`` (path, ...): (per-file outcome, accepted rows, rejected records).

    A rejected record fails its file, unless such records are ``set_aside``. With
    ``settings`` by feed, ``files`` has a column ``feed`` too.
    The cleaned records are written once to ``workdir`` so the outcome and the
    rows read the scan's result instead of scanning the files again.
    """
    probe_headers(files.select("path"), root).write.mode("overwrite").parquet(f"{workdir}/headers")
    headers = spark.read.parquet(f"{workdir}/headers")
    records = read_usage_csv(spark, headers, root)
    named, instant = headers.where(F.col("header").isNotNull()).select("path", "header"), None
    if settings:
        named, records = _after_steps(files, named, records, settings, workdir)
        instant = feed_timestamp({feed: own.formats for feed, own in settings.items()})
    binding = C.file_binding(named)
    cleaned = C.clean_bound(C.bind_records(records, binding), ["path", "at", "cells"], instant)
    # Accepted records need no raw cells any more.
    cleaned = cleaned.withColumn("cells", F.when(F.size("reasons") > 0, F.col("cells")))
    cleaned.write.mode("overwrite").parquet(f"{workdir}/cleaned")
    cleaned = spark.read.parquet(f"{workdir}/cleaned")
    per_file = cleaned.groupBy("path").agg(
        F.count_if(F.size("reasons") == 0).alias("accepted"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
    )
    outcome = (
        headers.join(binding.select("path", F.col("reason").alias("header_reason")), "path", "left")
        .join(per_file, "path", "left")
        .fillna({"accepted": 0, "rejected": 0})
        .withColumn(
            "reason",
            F.coalesce(
                F.when(F.col("error").isNotNull(), F.lit("unreadable")),
                F.col("header_reason"),
                F.when((F.col("rejected") > 0) & F.lit(not set_aside), F.lit("rejected records")),
            ),
        )
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("int"))
        .withColumn("rows_loaded", F.when(F.col("status") == 0, F.col("accepted")).otherwise(F.lit(0)).cast("long"))
        .withColumn("rows_quarantined", F.when(F.col("status") == 0, F.col("rejected")).otherwise(F.lit(0)).cast("long"))
        .select("path", "status", "rows_loaded", "rows_quarantined", "reason")
    )
    good = outcome.where("status = 0").select("path")
    rows = C.accepted_facts(cleaned.join(good, "path", "left_semi"))
    rejects = number_records(cleaned.select("path", "at", "cells", "reasons", "batch_uuid")).where(F.size("reasons") > 0)
    return outcome, rows, rejects


def sync_feeds(
    spark: SparkSession,
    feeds: list[Feed],
    store: FactStore,
    ledger: Ledger,
    root: str = "",
    run_id: int | None = None,
    workdir: str | None = None,
    inventory: DataFrame | None = None,
    quarantine: Quarantine | None = None,
    settings: Mapping[str, FeedSettings] | None = None,
    digests: FileDigests | None = None,
) -> SyncResult:
    """Run one incremental sync of ``feeds`` into ``store``, recording attempts in ``ledger``.

    Files are found by listing the feed folders below ``root``, or taken from
    ``inventory`` (feed, path, size, mtime), for example a storage inventory
    report, which avoids listing millions of objects; the feed globs still apply,
    and of repeated entries the latest counts.
    With a ``quarantine`` rejected records don't fail their file: they go there, in
    place of those of the file's last load. ``settings`` by feed hold steps and
    timestamp forms. With ``digests`` a file under a new path is skipped if an earlier
    sync loaded the same bytes from another.
    """
    configure(spark)
    workdir = workdir or scratch_dir(spark, "sync")
    run_id = run_id if run_id is not None else int(datetime.now(timezone.utc).timestamp() * 1000)
    if inventory is None:
        listing, unmatched = discover_files(spark, feeds, root)
    else:
        latest = F.max_by(F.struct("size", "mtime"), "mtime").alias("latest")
        listing = inventory.where(picked_by_feed(feeds, F.col("feed"), F.col("path"))).groupBy("feed", "path").agg(latest).select("feed", "path", "latest.*")
        found = {r.feed for r in listing.select("feed").distinct().collect()}
        unmatched = [f.feed for f in feeds if f.feed not in found]
    listing = listing.persist()
    history = ledger.read()
    todo = changed_files(listing, history)
    copies = spark.createDataFrame([], "path string, copy_of string")
    if digests is not None:
        copies = digests.find_copies(todo.where("reason = 'new'"), history, root)
        copies.write.parquet(f"{workdir}/copies")
        copies = spark.read.parquet(f"{workdir}/copies")
        digests.add(listing, root)
        todo = todo.join(copies, "path", "left_anti")
    todo = todo.select("path", "feed", "size", "mtime")
    todo.write.mode("overwrite").parquet(f"{workdir}/todo")
    todo = spark.read.parquet(f"{workdir}/todo").withColumn("batch_uuid", batch_id("path"))

    before = store.batch_counts(todo.select("batch_uuid")).withColumnRenamed("rows", "rows_before")
    before.write.mode("overwrite").parquet(f"{workdir}/before")
    outcome, rows, rejects = load_files(spark, todo.select("path", "feed"), root, workdir, quarantine is not None, settings)
    outcome.write.mode("overwrite").parquet(f"{workdir}/outcome")
    outcome = spark.read.parquet(f"{workdir}/outcome")

    good = todo.join(outcome.where("status = 0"), "path", "left_semi").select("batch_uuid")
    store.replace_batches(rows, good)
    if quarantine is not None:
        quarantine.replace_batches(rejects, good)

    finished = datetime.now(timezone.utc)
    outcomes = (
        todo.join(outcome, "path", "left")
        .join(spark.read.parquet(f"{workdir}/before"), "batch_uuid", "left")
        .select(
            "path", "feed", "size", "mtime", "batch_uuid",
            F.coalesce("status", F.lit(1)).cast("int").alias("status"),
            F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
            F.coalesce("rows_quarantined", F.lit(0)).cast("long").alias("rows_quarantined"),
            "reason",
        )
    )
    outcomes.write.mode("overwrite").parquet(f"{workdir}/outcomes")
    outcomes = spark.read.parquet(f"{workdir}/outcomes")
    attempts = outcomes.select(
        "path", "size", "mtime", "batch_uuid",
        F.when(F.col("status") == 0, F.col("rows_loaded")).alias("row_count"),
        "status",
        F.lit(finished).alias("finished_at"),
        F.lit(run_id).cast("long").alias("run_id"),
    )
    ledger.append(attempts)

    per_feed = listing.groupBy("feed").agg(F.count(F.lit(1)).alias("files_matched"))
    done = outcomes.groupBy("feed").agg(
        F.count_if(F.col("status") == 0).alias("files_processed"),
        F.count_if(F.col("status") != 0).alias("files_failed"),
    )
    all_feeds = spark.createDataFrame([(f.feed,) for f in feeds], "feed string")
    report = (
        all_feeds.join(per_feed, "feed", "left")
        .join(done, "feed", "left")
        .fillna(0)
        .select(
            "feed",
            F.col("files_matched").cast("long").alias("files_matched"),
            F.col("files_processed").cast("long").alias("files_processed"),
            (F.col("files_matched") - F.col("files_processed") - F.col("files_failed")).cast("long").alias("files_skipped"),
            F.col("files_failed").cast("long").alias("files_failed"),
        )
    )
    listing.unpersist()
    return SyncResult(outcomes, report, unmatched, copies)


def rebuild_facts(spark: SparkSession, feeds: list[Feed], store: FactStore, root: str = "", workdir: str | None = None) -> DataFrame:
    """Rebuild the fact table from every matching file, ignoring any ledger.

    Returns the per-file outcome, which is also stored in ``workdir``; failing files
    contribute nothing.
    """
    configure(spark)
    workdir = workdir or scratch_dir(spark, "rebuild")
    listing, _ = discover_files(spark, feeds, root)
    outcome, rows, _ = load_files(spark, listing.select("path"), root, workdir)
    store.create(rows.select(*LOADED_FACT_COLUMNS))
    outcome.write.mode("overwrite").parquet(f"{workdir}/outcome")
    return spark.read.parquet(f"{workdir}/outcome")


@dataclass
class LoadReport:
    batch_uuid: str
    status: int
    reason: str | None
    rows_before: int
    rows_deleted: int
    rows_loaded: int


def load_batch(spark: SparkSession, store: FactStore, path: str, root: str = "", reload: bool = True, workdir: str | None = None) -> LoadReport:
    """Load one usage file as its batch: replace the batch (``reload``) or add to it.

    The file is validated first: if its header fails or any record is rejected,
    nothing changes and the report says why.
    """
    configure(spark)
    workdir = workdir or scratch_dir(spark, "load")
    files = spark.createDataFrame([(path,)], "path string")
    batch = files.select(batch_id("path").alias("b")).first().b
    before = store.batch_counts(spark.createDataFrame([(batch,)], "batch_uuid string")).first().rows
    outcome, rows, _ = load_files(spark, files, root, workdir)
    o = outcome.first()
    if o is None or o.status != 0:
        return LoadReport(batch, 1, None if o is None else o.reason, before, 0, 0)
    if reload:
        store.replace_batches(rows, spark.createDataFrame([(batch,)], "batch_uuid string"))
        return LoadReport(batch, 0, None, before, before, o.rows_loaded)
    store.append(rows)
    return LoadReport(batch, 0, None, before, 0, o.rows_loaded)
