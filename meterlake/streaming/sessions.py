"""Sessions of use, kept while facts stream in.

A session is a longest run of one user's events on one component in which each comes
at most ``gap`` after the one before. Each micro-batch stores the sessions of its own
rows. Reading joins those that overlap or lie within the gap, so a late event may
extend a session or join two, and the order of arrival doesn't matter. Anonymous and
null users have no sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlake.schema import ANONYMOUS_USER
from meterlake.streaming.rollups import read_parts, start_epochs

GAP = timedelta(minutes=30)
_USER = ["used_component", "use_user"]


def _joined(parts: DataFrame, gap: timedelta) -> DataFrame:
    """Give each part (``session_start``, ``session_end``) the start of the session that it belongs to."""
    ordered = Window.partitionBy(*_USER).orderBy("session_start", "session_end")
    before = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = parts.withColumn("opens", before.isNull() | (F.col("session_start") > before + F.lit(gap)))
    start = F.max(F.when(F.col("opens"), F.col("session_start"))).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("start", start).drop("opens", "session_start").withColumnRenamed("start", "session_start")


def session_parts(facts: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """The sessions of these facts, a row for each client in them."""
    named = facts.where(F.col("use_user") != ANONYMOUS_USER)
    events = named.groupBy(*_USER, "use_client", F.col("use_timestamp").alias("session_start")).agg(F.count(F.lit(1)).alias("events"))
    joined = _joined(events.withColumn("session_end", F.col("session_start")), gap)
    return joined.groupBy(*_USER, "session_start", "use_client").agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"))


def merge_sessions(parts: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Whole sessions from the parts of any number of portions of the facts."""
    figures = F.max("session_end").alias("session_end"), F.sum("events").alias("events"), F.count_distinct("use_client").alias("distinct_clients")
    return _joined(parts, gap).groupBy(*_USER, "session_start").agg(*figures)


def start_sessions(
    spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str, gap: timedelta = GAP, files_per_batch: int = 1000, every: str | None = None
) -> StreamingQuery:
    """Keep the sessions of facts that arrive as Parquet files in ``source``.

    The stream ends with the files present, or looks for new ones in the interval
    ``every``, such as '1 minute', until it is stopped. Read with the same ``gap``.
    """
    return start_epochs(spark, source, schema, out, checkpoint, lambda batch: {"sessions": session_parts(batch, gap)}, files_per_batch, every)


def read_sessions(spark: SparkSession, out: str, gap: timedelta = GAP) -> DataFrame:
    """All sessions as of the last committed micro-batch."""
    return merge_sessions(read_parts(spark, f"{out}/sessions"), gap)
