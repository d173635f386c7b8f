"""Stored summaries: full refresh of the live set and incremental upkeep.

Summaries are small next to the facts, so each store replaces a summary whole by
writing a new version folder and reading the newest one; a reader never sees a
half-written summary and a failed refresh leaves the previous version in place.
A store removes versions that it wrote itself once two newer ones are there.
Rows are stored clustered by component and period (range-partitioned and
sorted), so readers filtering on either get tight Parquet statistics.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import summaries as S
from meterlake.operators.periods import DEFAULT_AS_OF
from meterlake.plans.daily_use import DailyUse
from meterlake.plans.store import FactStore
from meterlake.schema import AUTH_COMPONENTS
from meterlake.session import configure, scratch_dir

LIVE_SUMMARIES = [
    "user_monthly",
    "monthly_totals",
    "monthly_turnover",
    "monthly_summary",
    "user_daily",
    "daily_summary",
    "user_client_monthly",
    "user_client_daily",
]


def _folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


class SummaryStore:
    """Versioned Parquet folders, one per summary name, below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._written: dict[str, list[str]] = {}

    def _versions(self, name: str) -> list[str]:
        fs, inner = _folder(f"{self.path}/{name}")
        if fs.get_file_info(inner).type != pafs.FileType.Directory:
            return []
        entries = fs.get_file_info(pafs.FileSelector(inner, recursive=False))
        names = [e.base_name for e in entries if e.type == pafs.FileType.Directory and e.base_name.startswith("v")]
        # A version counts once its write is committed; an interrupted one is passed over.
        done = fs.get_file_info([f"{inner}/{name}/_SUCCESS" for name in names])
        return sorted(name for name, mark in zip(names, done, strict=True) if mark.type == pafs.FileType.File)

    def write(self, name: str, df: DataFrame, cluster_by: list[str] | None = None) -> str:
        """Store ``df`` as the newest version of ``name``; returns its folder."""
        keys = cluster_by or [c for c in df.columns[:2]]
        version = "v" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
        target = f"{self.path}/{name}/{version}"
        # No number of parts is given, so Spark merges small ones: a short summary gets one file.
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(target)
        own = self._written.setdefault(name, [])
        own.append(target)
        while len(own) > 2:  # the last but one may still have readers
            fs, folder = _folder(own.pop(0))
            fs.delete_dir(folder)
        return target

    def drop_older(self) -> None:
        """Remove all versions written by this store but the newest of each summary."""
        for own in self._written.values():
            while len(own) > 1:
                fs, folder = _folder(own.pop(0))
                fs.delete_dir(folder)

    def has(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str) -> DataFrame:
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"no stored summary {name} below {self.path}")
        return self.spark.read.parquet(f"{self.path}/{name}/{versions[-1]}")


def refresh_summaries(
    facts: DataFrame, store: SummaryStore, as_of=DEFAULT_AS_OF, components=AUTH_COMPONENTS
) -> DataFrame:
    """Recompute and store the eight live summaries for one ``as_of``.

    The facts are scanned once, to add them up by day; all summaries read that. Turnover is computed from the stored per-user summary and the dashboard from
    the stored totals and turnover, as a dashboard database would. Returns one
    row per summary with the number of rows stored.
    """
    spark = facts.sparkSession
    counts = []

    def keep(name, df):
        store.write(name, df)
        stored = store.read(name)
        counts.append((name, stored.count()))
        return stored

    S.condensed(facts).write.parquet(daily := scratch_dir(spark, "daily-use"))
    facts = spark.read.parquet(daily)
    users = keep("user_monthly", S.user_monthly(facts, as_of))
    totals = keep("monthly_totals", S.monthly_totals(facts, as_of))
    turnover = keep("monthly_turnover", S.monthly_turnover(users))
    keep("monthly_summary", S.join_on_series(totals, turnover))
    keep("user_daily", S.user_daily(facts, as_of))
    keep("daily_summary", S.daily_summary(facts, as_of))
    keep("user_client_monthly", S.user_client_monthly(facts, as_of, components))
    keep("user_client_daily", S.user_client_daily(facts, as_of, components))
    return spark.createDataFrame(counts, "summary string, rows long")


def touched_since(rows: DataFrame, *keys: str) -> DataFrame:
    """The first month that ``rows`` touch, per component (and ``keys``): ``used_component``, ``since``."""
    return rows.groupBy("used_component", *keys).agg(F.date_trunc("month", F.min("use_timestamp")).alias("since"))


def update_monthly_summary(store: SummaryStore, facts: DataFrame, touched: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring the stored monthly summary up to date after rows came, changed or went.

    ``facts`` may be stored daily use. ``touched`` (``used_component``, ``since``) lists the components of those rows and
    their first months. Each is recomputed from that month on, because a late row
    also changes who is a first-time user later; all other rows are kept. Groups
    that vanished go. Earlier facts of a component are read only for its users.
    """
    touched = touched.groupBy("used_component").agg(F.min("since").alias("since"))
    rows = facts.join(touched, "used_component")
    totals = S.monthly_totals(rows.where("use_timestamp >= since"), as_of)
    fresh = S.join_on_series(totals, S.monthly_turnover(S.user_monthly(rows, as_of)))
    old = store.read("monthly_summary")
    kept = old.join(touched, "used_component", "left").where("since is null or use_month < since")
    store.write("monthly_summary", kept.select(old.columns).unionByName(fresh.select(old.columns)))
    return store.read("monthly_summary")


def keep_summary_current(store: SummaryStore, use: DailyUse, facts: FactStore, batches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring stored daily use and the monthly summary up to date after ``batches`` (``batch_uuid``) changed.

    Of the facts only these batches are read; who used a component earlier is known
    from the stored use. What a batch touched before and after is written down first,
    so an update that was interrupted is made good by the next one.
    """
    def touched() -> DataFrame:
        return touched_since(use.of_batches(batches))

    before = touched()
    if store.has("touched"):
        before = before.unionByName(store.read("touched"))
    store.write("touched", before)
    use.update(facts, batches)
    found = update_monthly_summary(store, use.read(), store.read("touched").unionByName(touched()), as_of)
    store.write("touched", before.where("false"))
    return found
