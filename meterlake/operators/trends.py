"""How use develops: gaps in reporting, returning cohorts, shared users, extra fields.

Every function groups the facts first, so the windows, pairs and joins that follow
see rows per day, user set or batch and never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.legacy import json_object_ok
from meterlake.operators.periods import DEFAULT_AS_OF, closed_months, day_start
from meterlake.operators.reports import EVENT_COLUMNS, SKETCH_LG_K
from meterlake.operators.summaries import period_start
from meterlake.schema import ANONYMOUS_USER


def usage_gaps(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs of days without any row of a component, from its first day to the day before ``as_of``."""
    today = F.lit(day_start(as_of))
    days = facts.where(F.col("use_timestamp") < today).select("used_component", period_start("day").alias("day")).distinct()
    following = F.coalesce(F.lead("day").over(Window.partitionBy("used_component").orderBy("day")), today)
    gaps = days.withColumn("next", following).withColumn("days", F.datediff("next", "day").cast("long") - 1).where("days > 0")
    one = F.expr("INTERVAL 1 DAY")
    return gaps.select("used_component", (F.col("day") + one).alias("first_day"), (F.col("next") - one).alias("last_day"), "days")


def cohort_retention(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users of each month's newcomers who are active in that month and in later ones."""
    series = ["used_component", "use_amount_units"]
    month = period_start("month")
    users = facts.where(closed_months(as_of)).groupBy(*series, "use_user").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    active = users.select(*series, "cohort_month", F.explode("months").alias("use_month")).groupBy(*series, "cohort_month", "use_month").agg(F.count(F.lit(1)).alias("active_users"))
    # All of a cohort are active in its first month.
    size = F.max(F.when(F.col("use_month") == F.col("cohort_month"), F.col("active_users"))).over(Window.partitionBy(*series, "cohort_month"))
    return active.select(*series, "cohort_month", "use_month", size.alias("cohort_users"), "active_users")


def component_user_overlap(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Known users whom two components share in a month.

    Users of the same components count as one row before pairs are formed.
    """
    known = facts.where(closed_months(as_of) & (F.col("use_user") != ANONYMOUS_USER))
    per_user = known.groupBy(period_start("month").alias("use_month"), "use_user").agg(F.sort_array(F.collect_set("used_component")).alias("used"))
    sets = per_user.groupBy("use_month", "used").agg(F.count(F.lit(1)).alias("users"))
    first = sets.select("use_month", "used", "users", F.posexplode("used").alias("at", "component_a"))
    pairs = first.select("use_month", "users", "component_a", F.explode(F.slice("used", F.col("at") + 1, F.size("used"))).alias("component_b"))
    shared = pairs.groupBy("use_month", "component_a", "component_b").agg(F.sum("users").alias("shared_users"))
    # A component paired with itself tells its own number of users.
    own = shared.where("component_a = component_b")
    users_a = own.select("use_month", "component_a", F.col("shared_users").alias("users_a"))
    users_b = own.select("use_month", "component_b", F.col("shared_users").alias("users_b"))
    found = shared.where("component_a <> component_b").join(users_a, ["use_month", "component_a"]).join(users_b, ["use_month", "component_b"])
    return found.select("use_month", "component_a", "component_b", "shared_users", "users_a", "users_b")


def extra_field_monthly(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly rows and users per extra text field and its value.

    Only rows with one valid JSON object count; of a repeated name the last member does.
    """
    text = F.col("other_fields_json")
    rows = facts.where(closed_months(as_of) & json_object_ok(text)).select("used_component", period_start("month").alias("use_month"), "use_user", F.try_parse_json(text).alias("extras"))
    members = rows.lateralJoin(facts.sparkSession.tvf.variant_explode(F.col("extras").outer()))
    fields = members.where(F.schema_of_variant("value") == "STRING").withColumns({"field": F.col("key"), "value": F.variant_get("value", "$", "string")})
    return fields.groupBy("used_component", "use_month", "field", "value").agg(F.count(F.lit(1)).alias("use_count"), F.count_distinct("use_user").alias("distinct_users"))


def daily_sketches(facts: DataFrame, as_of=DEFAULT_AS_OF, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Rows and mergeable sketches of users and clients per component, day and units."""

    def sketch(name: str):
        # The sketch skips empty strings; the prefix makes '' a value like any other.
        return F.hll_sketch_agg(F.concat(F.lit("#"), F.col(name)), lg_k).alias(name.replace("use_", "") + "_sketch")

    keys = ["used_component", period_start("day").alias("use_day"), "use_amount_units"]
    return facts.where(closed_months(as_of)).groupBy(*keys).agg(F.count(F.lit(1)).alias("use_count"), sketch("use_user"), sketch("use_client"))


def months_from_sketches(days: DataFrame) -> DataFrame:
    """Monthly rows and estimated distinct users and clients, merged from ``daily_sketches``."""

    def estimate(name: str):
        return F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).cast("double").alias(f"{name}s_est")

    keys = ["used_component", period_start("month", "use_day").alias("use_month"), "use_amount_units"]
    return days.groupBy(*keys).agg(F.sum("use_count").alias("use_count"), estimate("user"), estimate("client"))


def copied_batches(facts: DataFrame) -> DataFrame:
    """Batches that hold the same events equally often, as a renamed file leaves them.

    Batches are compared by row count and two sums of 64-bit row fingerprints.
    """
    # Hashing passes over nulls, so which columns are null is hashed as well.
    event = [*EVENT_COLUMNS, *[F.isnull(c) for c in EVENT_COLUMNS]]
    prints = {f"print_{seed}": F.xxhash64(F.lit(seed), *event).cast("decimal(20,0)") for seed in (1, 2)}
    held = facts.where("batch_uuid is not null").select("batch_uuid", *[p.alias(n) for n, p in prints.items()])
    batches = held.groupBy("batch_uuid").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(n).alias(n) for n in prints])
    same = ["rows", *prints]
    groups = batches.groupBy(*same).agg(F.min("batch_uuid").alias("first_batch"), F.count(F.lit(1)).alias("batches")).where("batches > 1")
    return batches.join(groups, same).select("batch_uuid", "first_batch", "batches", "rows")


def top_resources(facts: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` resources used most in each component and closed month, with exact distinct users."""
    used = facts.where(closed_months(as_of) & (F.col("used_resource") != ""))
    keys = ["used_component", "use_month"]
    counts = used.groupBy("used_component", period_start("month").alias("use_month"), "used_resource").agg(
        F.count(F.lit(1)).alias("use_count"), F.count_distinct("use_user").alias("distinct_users")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("use_count"), "used_resource")).cast("long")
    return counts.withColumn("place", place).where(F.col("place") <= k).select(*keys, "place", "used_resource", "use_count", "distinct_users")


def restated(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the monthly summary that differ between two states, with the figures of both.

    A side without the row has nulls. Amounts differ if only one is null or they are
    more than a billionth of the greater apart.
    """
    keys = ["used_component", "use_month", "use_amount_units"]
    figures = [c for c in before.columns if c not in keys]
    old = before.select(*keys, F.struct(*figures).alias("before"))
    new = after.select(*keys, F.struct(*figures).alias("after"))
    # Grouping takes null units for a value of their own, as the summary does.
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*keys).agg(F.first("before", True).alias("before"), F.first("after", True).alias("after"))
    a, b = F.col("before.use_amount"), F.col("after.use_amount")
    apart = F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b))
    changed = ~a.eqNullSafe(b) & (a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b) | apart)
    for name in figures:
        if name != "use_amount":
            changed |= ~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))
    sides = [F.col(f"{side}.{name}").alias(f"{name}_{side}") for name in figures for side in ("before", "after")]
    return both.where(changed | F.col("before").isNull() | F.col("after").isNull()).select(*keys, *sides)
