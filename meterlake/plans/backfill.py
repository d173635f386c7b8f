"""Adding upgraded rows of the older table layouts to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.legacy import legacy_rejects, upgrade_legacy
from meterlake.plans.store import FactStore
from meterlake.schema import LOADED_FACT_COLUMNS
from meterlake.session import scratch_dir


def backfill_legacy(store: FactStore, legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append upgraded legacy rows that the table does not hold yet; returns (added, rejects).

    A legacy row gets a negative id made of its layout's year and its old id, so
    ids stay unique and the table itself tells which legacy rows it holds. A
    second run adds nothing, and a legacy row that equals another fact is kept.
    Only appends happen, so no existing batch loses a row. Both results are stored.
    """
    old_id = -(F.col("legacy_id") * 10_000 + F.col("generation"))
    upgraded = upgrade_legacy(legacy).select(old_id.alias("id"), *LOADED_FACT_COLUMNS)
    added = upgraded.join(store.read().where("id < 0").select("id"), "id", "left_anti")
    staged = scratch_dir(store.spark, "backfill")
    added.write.mode("errorifexists").parquet(staged)
    store.append(store.spark.read.parquet(staged))
    legacy_rejects(legacy).write.mode("errorifexists").parquet(f"{staged}-quarantine")
    return store.spark.read.parquet(staged), store.spark.read.parquet(f"{staged}-quarantine")
