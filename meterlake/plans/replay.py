"""Loading quarantined records again once more timestamp forms of their feeds are known."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.parsing import timestamp_of_form, timestamp_value
from meterlake.operators import cleaning as C
from meterlake.plans.store import FactStore, Quarantine, repeatable_id
from meterlake.schema import LOADED_FACT_COLUMNS
from meterlake.session import scratch_dir


def feed_timestamp(formats: Mapping[str, Sequence[str]]) -> Column:
    """The instant of ``raw_use_timestamp``, which may also have one of the patterns of its ``feed``."""
    text = F.col("raw_use_timestamp")
    own = [F.when(F.col("feed") == feed, timestamp_of_form(text, p)) for feed, patterns in formats.items() for p in patterns]
    return F.coalesce(timestamp_value(text), *own)


def replay_quarantine(facts: FactStore, quarantine: Quarantine, files: DataFrame, formats: Mapping[str, Sequence[str]]) -> DataFrame:
    """Judge all quarantined records again: (path, record_no, loaded, use_timestamp, reasons).

    ``files`` has ``path``, ``feed`` and ``header``; ``formats`` lists datetime patterns by
    feed. Records without a reason left are added to their batch, the others stay
    with the reasons that still apply. Facts are written first and only once, so
    an interrupted run can be repeated. Records of unknown files stay as they are.
    """
    held = quarantine.read().select("path", "record_no", "cells")
    bound = C.bind_records(held, C.file_binding(files.select("path", "feed", "header")))
    staged = scratch_dir(facts.spark, "replay")
    C.clean_bound(bound, ["path", "record_no", "cells"], feed_timestamp(formats)).write.parquet(staged)
    judged = facts.spark.read.parquet(staged)
    loaded = F.size("reasons") == 0
    added = judged.where(loaded).select(repeatable_id(F.lit("replay"), "path", "record_no").alias("id"), *LOADED_FACT_COLUMNS)
    facts.append_once(added, "id")
    quarantine.replace_batches(judged.where(~loaded), judged)
    return judged.select("path", "record_no", loaded.alias("loaded"), F.when(loaded, F.col("use_timestamp")).alias("use_timestamp"), "reasons")
