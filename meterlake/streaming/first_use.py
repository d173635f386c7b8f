"""Notices of each user's first use of a component, sent while facts stream in.

The stream keeps the earliest use of every user in its state, so a notice goes out
once: when the first use arrives, and again as a correction if an earlier one turns
up late. Spark keeps state and progress in the checkpoint; a restart neither repeats
nor loses a notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from meterlake.session import configure

KEYS = ["used_component", "use_user", "use_amount_units"]
NOTICE = "used_component string, use_user string, use_amount_units string, portion long, first_use timestamp, corrects timestamp"
_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


BUCKETS = 128
_NONE = 2**63 - 1


class _FirstUse(StatefulProcessor):
    """Holds the earliest use, in microseconds, of all users in one bucket, as an Arrow table.

    They are compared together: a call and a state of its own for each user would take most of the time.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("held", "uses binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        uses = pd.concat(list(rows))[[*KEYS, "portion", "first"]].assign(new=True)
        if self.held.exists():
            known = pa.ipc.open_stream(bytes(self.held.get()[0])).read_pandas()
            uses = pd.concat([known.assign(portion=0, new=False), uses])
        uses = uses.groupby([*KEYS, "new", "portion"], as_index=False)["first"].min()  # sorted, known uses first
        least = uses.groupby(KEYS)["first"].cummin()
        before = least.groupby([uses[name] for name in KEYS]).shift(fill_value=_NONE)
        sent = uses["new"] & (uses["first"] < before)
        if sent.any():
            earliest = pa.Table.from_pandas(uses.groupby(KEYS, as_index=False)["first"].min(), preserve_index=False)
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, earliest.schema) as writer:
                writer.write_table(earliest)
            self.held.update((out.getvalue().to_pybytes(),))
            notices = uses[sent].assign(corrects=before[sent].astype("Int64").mask(before[sent] == _NONE))
            for name in KEYS:
                notices[name] = [text[1:] if text else None for text in notices[name]]
            yield notices[[*KEYS, "portion", "first", "corrects"]]

    def close(self) -> None:
        pass


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest use of each user in a task's rows, so a user with very many rows is few to the state."""
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by([*KEYS, "portion"]).aggregate([("first", "min")])
        yield from found.rename_columns([*KEYS, "portion", "first"]).select([*KEYS, "portion", "first"]).combine_chunks().to_batches()


def first_use_notices(facts: DataFrame) -> DataFrame:
    """A stream of notices from a stream of facts.

    Facts have a whole number ``portion`` that says with which delivery they came; a
    user gets at most one notice for each. ``corrects`` is the time that the
    notice before had named, null in the first one. A null user, or null units, is
    one value of its own.
    """
    # A letter in front keeps null apart from ''.
    keys = [F.concat(F.lit("="), F.col(name)).alias(name) for name in KEYS]
    times = facts.select(*keys, F.col("portion").cast("long").alias("portion"), F.unix_micros("use_timestamp").alias("first"))
    reduced = times.mapInArrow(_earliest, times.schema).select(*[F.coalesce(name, F.lit("")).alias(name) for name in KEYS], "portion", "first")
    schema = T._parse_datatype_string(NOTICE.replace("first_use timestamp, corrects timestamp", "first long, corrects long"))
    dealt = reduced.withColumn("bucket", F.pmod(F.xxhash64(*KEYS), F.lit(BUCKETS)))
    sent = dealt.groupBy("bucket").transformWithStateInPandas(_FirstUse(), schema, outputMode="Append", timeMode="None")
    return sent.select(*KEYS, "portion", F.timestamp_micros("first").alias("first_use"), F.timestamp_micros("corrects").alias("corrects"))


def start_notices(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str, files_per_batch: int = 1000, every: str | None = None) -> StreamingQuery:
    """Write notices for facts that arrive as Parquet files in ``source`` to the folder ``out``.

    The stream ends with the files present, or looks for new ones in the interval
    ``every``, such as '1 minute', until it is stopped. Read ``out`` with Spark: files
    of an interrupted write don't count there.
    """
    configure(spark).conf.set("spark.sql.streaming.stateStore.providerClass", _STORE)
    facts = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return first_use_notices(facts).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(**trigger).start()
