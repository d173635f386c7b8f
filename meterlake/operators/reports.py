"""Operational reports over the fact table and the load ledger.

They answer the questions an operator of the warehouse asks: how big is each
batch, which batches disagree with the ledger or lost their file, where are
repeated events, which components mix units, how much does each feed bring in.
Every report aggregates the facts before any join, so joins see one row per
batch (or per batch and month), never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.batch_ids import batch_id
from meterlake.operators.ledger import latest_attempts
from meterlake.operators.periods import DEFAULT_AS_OF, closed_months, recent_hours, trailing_months
from meterlake.operators.summaries import PERIOD_COLUMN, period_start
from meterlake.sources.feeds import Feed, feed_of_folder

# Columns that make two fact rows the same event (all but id and batch_uuid).
EVENT_COLUMNS = [
    "used_component",
    "used_component_version",
    "used_resource",
    "use_timestamp",
    "use_client",
    "use_user",
    "use_amount",
    "use_amount_units",
    "usage_status",
    "other_fields_json",
]


def batch_rows(facts: DataFrame) -> DataFrame:
    """Rows and time range per batch, including the NULL batch."""
    return facts.groupBy("batch_uuid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("use_timestamp").alias("first_use"),
        F.max("use_timestamp").alias("last_use"),
    )


def ledger_reconciliation(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Successful latest loads whose recorded row count differs from the rows the batch holds."""
    ok = latest_attempts(ledger).where(F.col("status") == 0).select("path", "batch_uuid", F.col("row_count").alias("ledger_rows"))
    held = facts.where(F.col("batch_uuid").isNotNull()).groupBy("batch_uuid").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = ok.join(held, "batch_uuid", "left").withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)).cast("long"))
    return out.where(F.col("ledger_rows").isNull() | (F.col("ledger_rows") != F.col("fact_rows"))).select(
        "path", "batch_uuid", "ledger_rows", "fact_rows"
    )


def orphan_batches(listed_files: DataFrame, ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Batches whose source file is no longer listed, with size, time range and last known path."""
    listed = listed_files.select(batch_id("path").alias("batch_uuid")).distinct()
    held = batch_rows(facts.where(F.col("batch_uuid").isNotNull()))
    known = ledger.groupBy("batch_uuid").agg(F.min("path").alias("path"))
    return held.join(listed, "batch_uuid", "left_anti").join(known, "batch_uuid", "left").select(
        "batch_uuid", "rows", "first_use", "last_use", "path"
    )


def duplicate_event_report(facts: DataFrame) -> DataFrame:
    """Sets of identical events (ignoring id and batch) per component and month."""
    copies = facts.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return copies.groupBy("used_component", period_start("month").alias("use_month")).agg(
        F.count(F.lit(1)).alias("copy_groups"),
        F.sum(F.col("n") - 1).cast("long").alias("extra_rows"),
    )


def component_units_check(facts: DataFrame) -> DataFrame:
    """Components reported with two or more units values (NULL and '' both count)."""
    units = F.col("use_amount_units")
    out = facts.groupBy("used_component").agg(
        (F.count_distinct(units) + F.max(units.isNull().cast("long"))).alias("units_values"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where(F.col("units_values") >= 2)


def user_first_seen(facts: DataFrame) -> DataFrame:
    """First and last use, active months and events per component and user."""
    return facts.groupBy("used_component", "use_user").agg(
        F.min("use_timestamp").alias("first_use"),
        F.max("use_timestamp").alias("last_use"),
        F.count_distinct(period_start("month")).alias("months_active"),
        F.count(F.lit(1)).alias("events"),
    )


def feed_monthly_volume(feeds: list[Feed], ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Events and batches per feed and month, tracing batches to feeds through the ledger."""
    per_batch = facts.groupBy("batch_uuid", period_start("month").alias("use_month")).agg(
        F.count(F.lit(1)).alias("events")
    )
    batch_feed = ledger.groupBy("batch_uuid").agg(F.min("path").alias("path")).select(
        "batch_uuid", feed_of_folder(feeds, F.col("path")).alias("feed")
    )
    traced = per_batch.join(batch_feed, "batch_uuid", "left")
    return traced.groupBy("feed", "use_month").agg(
        F.sum("events").cast("long").alias("events"),
        F.count_distinct("batch_uuid").alias("batches"),
    )


# ---------------------------------------------------------------- approximate distincts

# Distinct users and clients are estimated with mergeable HLL sketches of 2^14
# buckets (about 0.8% relative error when large). Small groups stay in the sketch's
# coupon list, which counts them practically exactly, so every estimate stays well
# within 5% of the exact count. Sketches of days can be unioned into months.
SKETCH_LG_K = 14


def _approx(rows: DataFrame, grain: str, lg_k: int) -> DataFrame:
    p = PERIOD_COLUMN[grain]

    def estimate(c: str):
        # The sketch skips empty strings, but '' is a real user or client: prefix every
        # value with one constant character (NULL stays NULL and is not counted).
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col(c)), lg_k)).cast("double")

    return rows.groupBy("used_component", period_start(grain).alias(p), "use_amount_units").agg(
        F.count(F.lit(1)).alias("use_count"),
        estimate("use_user").alias("users_est"),
        estimate("use_client").alias("clients_est"),
    )


def approx_monthly_distincts(facts: DataFrame, as_of=DEFAULT_AS_OF, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return _approx(facts.where(closed_months(as_of)), "month", lg_k)


def approx_daily_distincts(facts: DataFrame, as_of=DEFAULT_AS_OF, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return _approx(facts.where(trailing_months(as_of, 4)), "day", lg_k)


def approx_hourly_distincts(facts: DataFrame, as_of=DEFAULT_AS_OF, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return _approx(facts.where(recent_hours(as_of)), "hour", lg_k)
