"""Removing the names of users who have long been inactive, as data protection asks.

Their events stay, as those of anonymous users, so counts and amounts of use don't
change. Stored daily use is rewritten before the facts, because the facts tell who is
inactive: a run that was interrupted is finished by the next one. Only folders that
hold such names are written anew.

Source files, quarantined records, and what earlier runs left behind (older versions of
summaries, copies of an interrupted compaction) keep their names until you remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.periods import DEFAULT_AS_OF, add_months, month_start
from meterlake.plans.compaction import replace_folders, restore_lost_folders
from meterlake.plans.daily_use import DailyUse
from meterlake.plans.refresh import SummaryStore, refresh_summaries
from meterlake.plans.store import FOLDER, BatchStore, FactStore
from meterlake.schema import ANONYMOUS_USER


def inactive_users(facts: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Users (``use_user``) without any event since the start of the month ``months`` before that of ``as_of``.

    Names compare exactly, and '' is one. Null and anonymous users are left out.
    """
    limit = add_months(month_start(as_of), -months)
    named = facts.where(F.col("use_user") != ANONYMOUS_USER)
    return named.groupBy("use_user").agg(F.max("use_timestamp").alias("last")).where(F.col("last") < F.lit(limit)).select("use_user")


def remove_names(store: BatchStore, names: DataFrame) -> None:
    """Make the users listed in ``names`` (``use_user``) anonymous in a stored table."""
    restore_lost_folders(store)
    held = [r[0] for r in store.stored().join(names, "use_user", "left_semi").select(FOLDER).distinct().collect()]
    if not held:
        return
    rows = store.stored().where(F.col(FOLDER).isin(held))
    # Anonymous rows match nothing; a number each keeps them from meeting in one task.
    part = F.when(F.col("use_user") != ANONYMOUS_USER, 0).otherwise(1 + F.pmod(F.xxhash64("use_timestamp", "use_client"), F.lit(1000)))
    listed = names.select("use_user", F.lit(0).cast("long").alias("part"), F.lit(True).alias("listed"))
    marked = rows.withColumn("part", part.cast("long")).join(listed, ["use_user", "part"], "left")
    user = F.when(F.col("listed"), ANONYMOUS_USER).otherwise(F.col("use_user"))
    replace_folders(store, store.gathered(marked.withColumn("use_user", user)))


def anonymise_inactive_users(facts: FactStore, summaries: SummaryStore, use: DailyUse | None = None, as_of=DEFAULT_AS_OF, months: int = 12) -> None:
    """Make users without recent events anonymous in the facts, in stored daily use and in all live summaries.

    Nothing else may write to these tables meanwhile. A second run changes nothing.
    """
    restore_lost_folders(facts)
    names = inactive_users(facts.read(), as_of, months).persist()  # found once for all steps
    try:
        for store in (use, facts):
            if store is not None:
                remove_names(store, names)
    finally:
        names.unpersist()
    refresh_summaries(facts.read(), summaries, as_of)
    summaries.drop_older()
