"""Bringing rows of the two older table layouts to the current fact schema.

The 2020 layout kept a load label (``source_tag``) instead of a batch id; the
2021 layout kept the batch id. Both stored the amount as text and allowed wider
text and free-form JSON. Upgrading de-duplicates copies of a legacy row (same
generation and id), cuts text to today's widths, parses the amount, and rejects
rows whose amount or JSON cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.batch_ids import batch_id
from meterlake.functions.parsing import amount_value
from meterlake.operators.cleaning import BAD_AMOUNT, cut
from meterlake.schema import FACT_WIDTHS, LOADED_FACT_COLUMNS

BAD_JSON = "bad json"


def json_object_ok(text: Column) -> Column:
    """True when ``text`` is one valid JSON object; keys may repeat.

    The parser ignores what follows a value, so the text is also parsed as the
    only element of a list and as the only field of an object.
    """
    alone = [F.concat(F.lit(before), text, F.lit(after)) for before, after in (("[", "]"), ('{"w":', "}"))]
    return F.try_parse_json(alone[0]).isNotNull() & F.try_parse_json(alone[1]).isNotNull() & F.json_object_keys(text).isNotNull()


def _checked(legacy: DataFrame) -> DataFrame:
    rows = legacy.dropDuplicates(["generation", "id"])
    amount = F.col("use_amount")
    bad_amount = amount.isNotNull() & (amount != "") & amount_value(amount).isNull()
    bad_json = F.col("other_fields_json").isNotNull() & ~json_object_ok(F.col("other_fields_json"))
    reasons = F.array_compact(F.array(F.when(bad_amount, F.lit(BAD_AMOUNT)), F.when(bad_json, F.lit(BAD_JSON))))
    return rows.withColumn("reasons", reasons)


def legacy_rejects(legacy: DataFrame) -> DataFrame:
    """Legacy rows that cannot be upgraded, with sorted reasons."""
    return _checked(legacy).where(F.size("reasons") > 0).select("generation", "id", "reasons")


def upgrade_legacy(legacy: DataFrame) -> DataFrame:
    """Kept legacy rows in the current layout, with their generation and legacy id."""
    rows = _checked(legacy).where(F.size("reasons") == 0)
    amount = F.col("use_amount")
    batch = F.when(F.col("generation") == 2020, batch_id(F.col("source_tag"))).otherwise(F.col("batch_uuid"))
    cols = {name: cut(name, F.col(name)) for name in FACT_WIDTHS}
    cols["use_timestamp"] = F.col("use_timestamp")
    cols["use_amount"] = F.when(amount != "", amount_value(amount))
    cols["other_fields_json"] = F.col("other_fields_json")
    cols["batch_uuid"] = F.when(F.col("source_tag").isNotNull() | (F.col("generation") != 2020), batch)
    return rows.select(
        F.col("generation").cast("int").alias("generation"),
        F.col("id").alias("legacy_id"),
        *[cols[c].alias(c) for c in LOADED_FACT_COLUMNS],
    )
