"""The loader's cleaning chain, from raw CSV records to fact rows.

Input is two DataFrames:

* files: one row per file, with ``path`` and ``header`` (the file's first CSV
  line split into names, in file order);
* records: one row per data record, with ``path`` and ``cells`` (the record's
  cells in file order) plus any identifying columns (``line_no`` or ``record_no``).

The header decides everything about a file, so it is checked and turned into a
*binding* once per file: for each fact column the position of the header name
equal to it ignoring case, and the positions and lower-cased names of unknown
columns. Records join that small table on ``path`` and then only do array
lookups, so the whole chain is column expressions in generated code: no Python
per row and no shuffle beyond that join (which AQE broadcasts when the file table
is small, and splits when one file holds most records).

Rules, in order: a header fails for a blank first line, a missing required name
(exact upper case), or a column collision; a record is short when it has fewer
cells than header names; text is cut to the column width in characters; the
user becomes 'n/a' when absent, '' or exactly 'local:anonymous'; amount and
timestamp text must parse. Empty cells other than the user stay ''; absent
columns are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.batch_ids import batch_id
from meterlake.functions.parsing import amount_valid, amount_value, timestamp_value
from meterlake.schema import (
    ANONYMOUS_ALIASES,
    ANONYMOUS_USER,
    FACT_COLUMNS,
    FACT_WIDTHS,
    LOADED_FACT_COLUMNS,
    REQUIRED_HEADERS,
    TEXT_INPUT_COLUMNS,
)

BLANK_FIRST_LINE = "blank first line"
MISSING_REQUIRED = "missing required"
COLUMN_COLLISION = "column collision"
SHORT_ROW = "short row"
BAD_TIMESTAMP = "bad timestamp"
BAD_AMOUNT = "bad amount"

# Columns a header name can bind to by name; the rest of the header is "extras".
_BOUND = TEXT_INPUT_COLUMNS + ["other_fields_json", "id"]


def header_reason(header: Column) -> Column:
    """Why a header fails, by the first rule that applies; NULL when it passes.

    An empty header (a zero-byte file) passes: the file loads with no rows.
    """
    lower = F.transform(header, lambda x: F.lower(x))
    missing = None
    for name in REQUIRED_HEADERS:
        cond = ~F.array_contains(header, name)
        missing = cond if missing is None else (missing | cond)
    unknown = F.exists(lower, lambda x: ~x.isin(*FACT_COLUMNS))
    collision = (
        (F.size(F.array_distinct(lower)) < F.size(lower))
        | F.array_contains(lower, "batch_uuid")
        | (F.array_contains(lower, "other_fields_json") & unknown)
    )
    return (
        F.when(F.size(header) == 0, F.lit(None))
        .when((F.size(header) == 1) & (F.element_at(header, 1) == ""), F.lit(BLANK_FIRST_LINE))
        .when(missing, F.lit(MISSING_REQUIRED))
        .when(collision, F.lit(COLUMN_COLLISION))
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Each file with ``ok`` and ``reason`` (NULL when ok)."""
    return files.withColumn("reason", header_reason(F.col("header"))).withColumn("ok", F.col("reason").isNull())


def file_binding(files: DataFrame) -> DataFrame:
    """Per file: header check and the positions that bind cells to fact columns.

    Positions are 1-based; 0 means the header does not name the column.
    """
    lower = F.transform(F.col("header"), lambda x: F.lower(x))
    positions = F.sequence(F.lit(1), F.greatest(F.size("header"), F.lit(1)))
    extra_pos = F.filter(
        positions, lambda i: (i <= F.size("header")) & ~F.element_at(lower, i).isin(*FACT_COLUMNS)
    )
    cols = [
        F.col("path"),
        F.col("header"),
        batch_id(F.col("path")).alias("file_batch_uuid"),
        header_reason(F.col("header")).alias("reason"),
        F.size("header").alias("n_names"),
        extra_pos.alias("extra_pos"),
        F.transform(extra_pos, lambda i: F.lower(F.element_at(F.col("header"), i))).alias("extra_names"),
    ]
    cols += [F.array_position(lower, name).cast("int").alias(f"pos_{name}") for name in _BOUND]
    extra = [c for c in files.columns if c not in ("path", "header")]
    return files.select(*cols, *extra).withColumn("ok", F.col("reason").isNull())


def bind_records(records: DataFrame, binding: DataFrame) -> DataFrame:
    """Records of passing files, with the cell text of each bound column (``raw_*``).

    Adds ``short`` (fewer cells than header names). Records of failing files are
    dropped; use ``check_headers`` to report those files.
    """
    joined = records.join(binding.where("ok").drop("ok", "reason"), "path", "inner")
    out = joined.withColumn("short", F.size("cells") < F.col("n_names"))
    for name in _BOUND:
        pos = F.col(f"pos_{name}")
        out = out.withColumn(f"raw_{name}", F.when(pos > 0, F.try_element_at(F.col("cells"), pos)))
    return out


def packed_extras(bound: DataFrame) -> Column:
    """Unknown columns as a JSON object of strings keyed by lower-cased name; NULL if none."""
    values = F.transform(F.col("extra_pos"), lambda i: F.try_element_at(F.col("cells"), i))
    return F.when(F.size("extra_pos") > 0, F.to_json(F.map_from_arrays(F.col("extra_names"), values)))


def cut(name: str, text: Column) -> Column:
    """Text cut to the column's width in characters."""
    width = FACT_WIDTHS.get(name)
    return text if width is None else F.substring(text, 1, width)


def user_or_anonymous(raw_user: Column) -> Column:
    """The user cut to width; 'n/a' when absent, '' or exactly an anonymous alias."""
    return F.when(
        raw_user.isNull() | (raw_user == "") | raw_user.isin(*ANONYMOUS_ALIASES), F.lit(ANONYMOUS_USER)
    ).otherwise(cut("use_user", raw_user))


def reject_reasons(instant: Column) -> Column:
    """Sorted reject codes of a bound record; empty when the record is accepted.

    ``instant`` is the value of its timestamp text, NULL if that is invalid.
    """
    amount = F.col("raw_use_amount")
    bad_ts = instant.isNull()
    bad_amount = amount.isNotNull() & ~amount_valid(amount)
    checks = F.array_compact(
        F.array(F.when(bad_amount, F.lit(BAD_AMOUNT)), F.when(bad_ts, F.lit(BAD_TIMESTAMP)))
    )
    return F.when(F.col("short"), F.array(F.lit(SHORT_ROW))).otherwise(checks)


def clean_bound(bound: DataFrame, keep: list[str] | None = None, instant: Column | None = None) -> DataFrame:
    """Fact-shaped columns and ``reasons`` for every bound record.

    ``instant`` reads ``raw_use_timestamp`` in place of the usual rules.
    """
    keep = keep or []
    instant = timestamp_value(F.col("raw_use_timestamp")) if instant is None else instant
    text = {name: cut(name, F.col(f"raw_{name}")) for name in FACT_WIDTHS}
    extras = packed_extras(bound)
    other_json = F.coalesce(extras, F.col("raw_other_fields_json"))
    amount = F.col("raw_use_amount")
    return bound.select(
        *keep,
        text["used_component"].alias("used_component"),
        text["used_component_version"].alias("used_component_version"),
        text["used_resource"].alias("used_resource"),
        instant.alias("use_timestamp"),
        text["use_client"].alias("use_client"),
        user_or_anonymous(F.col("raw_use_user")).alias("use_user"),
        F.when(amount != "", amount_value(amount)).alias("use_amount"),
        text["use_amount_units"].alias("use_amount_units"),
        text["usage_status"].alias("usage_status"),
        other_json.alias("other_fields_json"),
        F.col("file_batch_uuid").alias("batch_uuid"),
        reject_reasons(instant).alias("reasons"),
    )


def split_rejects(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted fact rows, rejected rows with reasons)."""
    accepted = cleaned.where(F.size("reasons") == 0)
    rejected = cleaned.where(F.size("reasons") > 0)
    return accepted, rejected


def clean_records(records: DataFrame, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bind and clean records against their files' headers (see module docs)."""
    return clean_bound(bind_records(records, file_binding(files)), keep=["path"] + [k for k in (keep or []) if k != "path"])


def accepted_facts(cleaned: DataFrame) -> DataFrame:
    """The accepted rows in the loaded fact layout."""
    return cleaned.where(F.size("reasons") == 0).select(*LOADED_FACT_COLUMNS)


def truncations(bound: DataFrame, keep: list[str]) -> DataFrame:
    """One row per cell longer than its column width: column, original length, kept text."""
    cuts = F.array(
        *[
            F.when(
                F.length(F.col(f"raw_{name}")) > width,
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.length(F.col(f"raw_{name}")).cast("int").alias("original_length"),
                    F.substring(F.col(f"raw_{name}"), 1, width).alias("kept"),
                ),
            )
            for name, width in FACT_WIDTHS.items()
        ]
    )
    return (
        bound.select(*keep, F.explode(F.array_compact(cuts)).alias("c"))
        .select(*keep, "c.column_name", "c.original_length", "c.kept")
    )


def union_inputs(bound: DataFrame) -> DataFrame:
    """Rows per file in the bag union of all non-short records of passing files."""
    return bound.where(~F.col("short")).groupBy("path", "header").agg(F.count(F.lit(1)).alias("rows"))

