"""Cleaning-chain jobs over the raw-record tables of a folder.

``feed_files`` holds one row per listed file with its header, and
``usage_records`` one row per CSV record with its cells. These jobs run the
loader's cleaning rules over them without touching any file, which is how a
data team audits what a load would do before running it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.batch_ids import batch_id
from meterlake.functions.parsing import amount_valid, amount_value, timestamp_value
from meterlake.operators import cleaning as C
from meterlake.operators.steps import Step, apply_steps, keep_records, replace_cells, upper_case_names
from meterlake.plans.store import FactStore, Quarantine
from meterlake.schema import LOADED_FACT_COLUMNS, TEXT_INPUT_COLUMNS
from meterlake.session import configure, scratch_dir
from meterlake.sources.tables import read_table


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_files").select("path", "feed", "header")


def _bound(spark: SparkSession, tables: str) -> DataFrame:
    records = read_table(spark, tables, "usage_records").select("path", "line_no", "cells")
    return C.bind_records(records, C.file_binding(_files(spark, tables)))


def check_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each listed file's header passes, and why not."""
    return C.check_headers(_files(spark, tables)).select("path", "ok", "reason")


def map_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Raw cells bound to the nine text fact columns by header name, any order or case."""
    bound = _bound(spark, tables).where(~F.col("short"))
    cols = [
        (F.coalesce(F.col("raw_use_user"), F.lit("n/a")) if c == "use_user" else F.col(f"raw_{c}")).alias(c)
        for c in TEXT_INPUT_COLUMNS
    ]
    return bound.select("path", "line_no", *cols)


def pack_extras(spark: SparkSession, tables: str) -> DataFrame:
    """Unknown columns of each record packed into one JSON object."""
    bound = _bound(spark, tables).where(~F.col("short"))
    return bound.select("path", "line_no", C.packed_extras(bound).alias("other_fields_json"))


def truncate_to_width(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell longer than its fact column's width, with the text kept."""
    return C.truncations(_bound(spark, tables).where(~F.col("short")), ["path", "line_no"])


def fill_anonymous(spark: SparkSession, tables: str) -> DataFrame:
    """The stored user of every record: missing and anonymous users become 'n/a'."""
    bound = _bound(spark, tables).where(~F.col("short"))
    return bound.select("path", "line_no", C.user_or_anonymous(F.col("raw_use_user")).alias("use_user"))


def parse_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Amount text to a 32-bit number, with validity."""
    bound = _bound(spark, tables).where(~F.col("short") & (F.col("pos_use_amount") > 0))
    text = F.col("raw_use_amount")
    return bound.select(
        "path",
        "line_no",
        text.alias("amount_text"),
        F.when(text != "", amount_value(text)).alias("use_amount"),
        amount_valid(text).alias("valid"),
    )


def parse_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Timestamp text to an instant, with validity."""
    bound = _bound(spark, tables).where(~F.col("short"))
    text = F.col("raw_use_timestamp")
    value = timestamp_value(text)
    return bound.select("path", "line_no", text.alias("ts_text"), value.alias("use_timestamp"), value.isNotNull().alias("valid"))


def split_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Records of passing files that cannot enter the fact table, with sorted reasons."""
    cleaned = C.clean_bound(_bound(spark, tables), keep=["path", "line_no"])
    return C.split_rejects(cleaned)[1].select("path", "line_no", "reasons")


def union_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Records per file in the bag union of all files bound by name."""
    return C.union_inputs(_bound(spark, tables))


def clean_usage_records(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Accepted fact rows of every listed file whose header passes.

    They are loaded into a new table below ``work``, which also gets the folders
    ``quarantine`` (rejected records with their reasons) and ``failed_files``.
    """
    return load_with_user_steps(spark, tables, {}, work)


def load_records(files: DataFrame, records: DataFrame, facts: FactStore, quarantine: Quarantine, steps: Mapping[int, Step] | None = None) -> DataFrame:
    """Load ``records`` (path, line_no, cells) of ``files`` (path, header); returns the files that fail and why.

    The user's ``steps`` run first. Each file whose header then passes replaces its
    batch with its accepted records, and its rejected ones are set aside.
    """
    files, records = apply_steps(files, records.withColumn("record_no", (F.col("line_no") - 1).cast("long")), steps or {})
    staged = scratch_dir(facts.spark, "records")
    C.clean_bound(C.bind_records(records, C.file_binding(files)), keep=["path", "record_no", "cells"]).write.parquet(staged)
    cleaned = facts.spark.read.parquet(staged)
    checked = C.check_headers(files)
    batches = checked.where("ok").select(batch_id("path").alias("batch_uuid"))
    facts.replace_batches(C.accepted_facts(cleaned), batches)
    quarantine.replace_batches(cleaned.where(F.size("reasons") > 0), batches)
    return checked.where("not ok").select("path", "reason")


# Only successful uses count, whichever way a feed says so.
SUCCESSFUL_USES = {
    1: upper_case_names(),
    2: replace_cells("USAGE_STATUS", ["200", "OK"], "success"),
    10: keep_records("USAGE_STATUS", ["success"]),
}


def load_with_user_steps(spark: SparkSession, tables: str, steps: Mapping[int, Step] = SUCCESSFUL_USES, work: str | None = None) -> DataFrame:
    """The facts of all listed files, loaded into a new table after the user's ``steps``.

    Rejected records and failed files are kept beside it, in ``work``.
    """
    work = work or scratch_dir(configure(spark), "steps")
    facts, quarantine = FactStore(spark, f"{work}/facts"), Quarantine(spark, f"{work}/quarantine")
    records = read_table(spark, tables, "usage_records").select("path", "line_no", "cells")
    load_records(_files(spark, tables), records, facts, quarantine, steps).write.parquet(f"{work}/failed_files")
    return facts.read().select(*LOADED_FACT_COLUMNS)


def reject_report(spark: SparkSession, tables: str) -> DataFrame:
    """Failed files and rejected records per feed and reason."""
    files = _files(spark, tables)
    records = read_table(spark, tables, "usage_records").select("path", "line_no", "cells")
    per_file = records.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    failed = (
        C.check_headers(files)
        .where(~F.col("ok"))
        .join(per_file, "path", "left")
        .groupBy("feed", "reason")
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records"))
    )
    cleaned = C.clean_bound(C.bind_records(records, C.file_binding(files)), keep=["feed"])
    rejected = (
        cleaned.select("feed", F.explode("reasons").alias("reason"))
        .groupBy("feed", "reason")
        .agg(F.lit(0).cast("long").alias("files"), F.count(F.lit(1)).alias("records"))
    )
    return failed.unionByName(rejected)


def truncation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Cells cut to width per feed and column, with the longest original length."""
    cuts = C.truncations(_bound(spark, tables).where(~F.col("short")), ["feed"])
    return cuts.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("cells_cut"), F.max("original_length").alias("max_length")
    )


# ---------------------------------------------------------------- reference SQL
# The same rules written once more as plain SQL over feed_files and usage_records.

_FACT_NAMES_SQL = (
    "'used_component', 'used_component_version', 'used_resource', 'use_timestamp', 'use_client', "
    "'use_user', 'use_amount', 'use_amount_units', 'usage_status', 'other_fields_json', 'id', 'batch_uuid'"
)

_TS_SQL = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]{1,6})?))?"
    "(Z|UTC|[+-][0-9]{2}(?::[0-9]{2})?)?"
)

_BOUND_SQL = f"""
WITH files AS (
  SELECT path, feed, header, lh,
         CASE WHEN len(header) = 0 THEN NULL
              WHEN header = [''] THEN 'blank first line'
              WHEN NOT (list_contains(header, 'USED_COMPONENT') AND list_contains(header, 'USE_TIMESTAMP')
                        AND list_contains(header, 'USE_CLIENT')) THEN 'missing required'
              WHEN len(list_distinct(lh)) < len(lh) OR list_contains(lh, 'batch_uuid')
                   OR (list_contains(lh, 'other_fields_json')
                       AND len(list_filter(lh, lambda x: x NOT IN ({_FACT_NAMES_SQL}))) > 0)
                THEN 'column collision' END AS reason
  FROM (SELECT *, list_transform(header, lambda x: lower(x)) AS lh FROM feed_files)
), bound AS (
  SELECT r.path, r.line_no, r.cells, f.feed, f.header, f.lh,
         len(r.cells) < len(f.header) AS short,
         r.cells[list_position(f.lh, 'used_component')] AS raw_used_component,
         r.cells[list_position(f.lh, 'used_component_version')] AS raw_used_component_version,
         r.cells[list_position(f.lh, 'used_resource')] AS raw_used_resource,
         r.cells[list_position(f.lh, 'use_timestamp')] AS raw_use_timestamp,
         r.cells[list_position(f.lh, 'use_client')] AS raw_use_client,
         r.cells[list_position(f.lh, 'use_user')] AS raw_use_user,
         r.cells[list_position(f.lh, 'use_amount')] AS raw_use_amount,
         r.cells[list_position(f.lh, 'use_amount_units')] AS raw_use_amount_units,
         r.cells[list_position(f.lh, 'usage_status')] AS raw_usage_status,
         r.cells[list_position(f.lh, 'other_fields_json')] AS raw_other_fields_json
  FROM usage_records r JOIN files f ON r.path = f.path
  WHERE f.reason IS NULL
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(raw_use_amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND NOT isinf(TRY_CAST(raw_use_amount AS FLOAT))
               AND NOT (TRY_CAST(raw_use_amount AS FLOAT) = 0
                        AND regexp_matches(regexp_extract(raw_use_amount, '^[^eE]*'), '[1-9]'))
              THEN TRY_CAST(raw_use_amount AS FLOAT) END AS amount_value,
         CASE WHEN regexp_full_match(raw_use_timestamp, '{_TS_SQL}')
              THEN TRY_CAST(
                regexp_extract(raw_use_timestamp, '^{_TS_SQL}$', 1) || ' '
                || coalesce(nullif(regexp_extract(raw_use_timestamp, '^{_TS_SQL}$', 2), ''), '00:00:00')
                || CASE WHEN regexp_extract(raw_use_timestamp, '^{_TS_SQL}$', 3) IN ('', 'Z', 'UTC') THEN '+00:00'
                        WHEN length(regexp_extract(raw_use_timestamp, '^{_TS_SQL}$', 3)) = 3
                          THEN regexp_extract(raw_use_timestamp, '^{_TS_SQL}$', 3) || ':00'
                        ELSE regexp_extract(raw_use_timestamp, '^{_TS_SQL}$', 3) END
                AS TIMESTAMPTZ) END AS ts_value
  FROM bound
)
"""

CHECK_HEADERS_SQL = _BOUND_SQL + """
SELECT path, reason IS NULL AS ok, reason FROM files
"""

MAP_COLUMNS_SQL = _BOUND_SQL + """
SELECT path, line_no, raw_used_component AS used_component, raw_used_component_version AS used_component_version,
       raw_used_resource AS used_resource, raw_use_timestamp AS use_timestamp, raw_use_client AS use_client,
       coalesce(raw_use_user, 'n/a') AS use_user, raw_use_amount AS use_amount,
       raw_use_amount_units AS use_amount_units, raw_usage_status AS usage_status
FROM bound WHERE NOT short
"""

FILL_ANONYMOUS_SQL = _BOUND_SQL + """
SELECT path, line_no,
       CASE WHEN raw_use_user IS NULL OR raw_use_user IN ('', 'local:anonymous') THEN 'n/a'
            ELSE substr(raw_use_user, 1, 512) END AS use_user
FROM bound WHERE NOT short
"""

PARSE_AMOUNT_SQL = _BOUND_SQL + """
SELECT path, line_no, raw_use_amount AS amount_text, amount_value AS use_amount,
       raw_use_amount = '' OR amount_value IS NOT NULL AS valid
FROM parsed WHERE NOT short AND list_position(lh, 'use_amount') IS NOT NULL
"""

PARSE_TIMESTAMP_SQL = _BOUND_SQL + """
SELECT path, line_no, raw_use_timestamp AS ts_text, ts_value AS use_timestamp, ts_value IS NOT NULL AS valid
FROM parsed WHERE NOT short
"""

SPLIT_REJECTS_SQL = _BOUND_SQL + """
, reasons AS (
  SELECT path, line_no,
         CASE WHEN short THEN ['short row']
              ELSE list_filter([CASE WHEN raw_use_amount IS NOT NULL AND raw_use_amount <> '' AND amount_value IS NULL
                                     THEN 'bad amount' END,
                                CASE WHEN ts_value IS NULL THEN 'bad timestamp' END], lambda x: x IS NOT NULL) END AS reasons
  FROM parsed
)
SELECT path, line_no, reasons FROM reasons WHERE len(reasons) > 0
"""

UNION_INPUTS_SQL = _BOUND_SQL + """
SELECT path, header, count(*) AS rows FROM bound WHERE NOT short GROUP BY path, header
"""

TRUNCATE_TO_WIDTH_SQL = _BOUND_SQL + """
, cuts AS (
  SELECT path, line_no, 'used_component' AS column_name, raw_used_component AS v, 64 AS w FROM bound WHERE NOT short
  UNION ALL SELECT path, line_no, 'used_component_version', raw_used_component_version, 16 FROM bound WHERE NOT short
  UNION ALL SELECT path, line_no, 'used_resource', raw_used_resource, 8198 FROM bound WHERE NOT short
  UNION ALL SELECT path, line_no, 'use_client', raw_use_client, 126 FROM bound WHERE NOT short
  UNION ALL SELECT path, line_no, 'use_user', raw_use_user, 512 FROM bound WHERE NOT short
  UNION ALL SELECT path, line_no, 'use_amount_units', raw_use_amount_units, 16 FROM bound WHERE NOT short
  UNION ALL SELECT path, line_no, 'usage_status', raw_usage_status, 126 FROM bound WHERE NOT short
)
SELECT path, line_no, column_name, length(v)::INTEGER AS original_length, substr(v, 1, w) AS kept
FROM cuts WHERE length(v) > w
"""

TRUNCATION_REPORT_SQL = TRUNCATE_TO_WIDTH_SQL.replace(
    """SELECT path, line_no, column_name, length(v)::INTEGER AS original_length, substr(v, 1, w) AS kept
FROM cuts WHERE length(v) > w""",
    """SELECT b.feed, c.column_name, count(*) AS cells_cut, max(length(c.v))::INTEGER AS max_length
FROM cuts c JOIN (SELECT DISTINCT path, feed FROM bound) b ON c.path = b.path
WHERE length(c.v) > c.w GROUP BY ALL""",
)

_EXTRAS_JSON_SQL = f"""CASE WHEN len(list_filter(lh, lambda x: x NOT IN ({_FACT_NAMES_SQL}))) > 0
            THEN to_json(map_from_entries(list_transform(
                   list_filter(range(1, len(lh) + 1), lambda i: lh[i] NOT IN ({_FACT_NAMES_SQL})),
                   lambda i: struct_pack(k := lh[i], v := cells[i])))) END"""

PACK_EXTRAS_SQL = _BOUND_SQL + f"""
SELECT path, line_no, {_EXTRAS_JSON_SQL} AS other_fields_json
FROM bound WHERE NOT short
"""

CLEAN_USAGE_RECORDS_SQL = _BOUND_SQL + f"""
SELECT substr(raw_used_component, 1, 64) AS used_component,
       substr(raw_used_component_version, 1, 16) AS used_component_version,
       substr(raw_used_resource, 1, 8198) AS used_resource,
       ts_value AS use_timestamp,
       substr(raw_use_client, 1, 126) AS use_client,
       CASE WHEN raw_use_user IS NULL OR raw_use_user IN ('', 'local:anonymous') THEN 'n/a'
            ELSE substr(raw_use_user, 1, 512) END AS use_user,
       CASE WHEN raw_use_amount <> '' THEN amount_value END AS use_amount,
       substr(raw_use_amount_units, 1, 16) AS use_amount_units,
       substr(raw_usage_status, 1, 126) AS usage_status,
       coalesce({_EXTRAS_JSON_SQL}, raw_other_fields_json) AS other_fields_json,
       substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-3' || substr(d, 14, 3) || '-'
         || substr('89ab', (strpos('0123456789abcdef', substr(d, 17, 1)) - 1) % 4 + 1, 1)
         || substr(d, 18, 3) || '-' || substr(d, 21, 12) AS batch_uuid
FROM (SELECT *, md5(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(path)) AS d FROM parsed)
WHERE NOT short AND ts_value IS NOT NULL
  AND (raw_use_amount IS NULL OR raw_use_amount = '' OR amount_value IS NOT NULL)
"""

_STATUS_SQL = "coalesce(list_position(f.header, 'USAGE_STATUS'), 0)"

LOAD_WITH_USER_STEPS_SQL = f"""
WITH stepped_files AS (
  SELECT path, feed, list_transform(header, lambda x: translate(x, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS header
  FROM feed_files
), stepped_records AS (
  SELECT r.path, r.line_no,
         list_transform(r.cells, lambda x, i: CASE WHEN i = {_STATUS_SQL} AND x IN ('200', 'OK') THEN 'success' ELSE x END) AS cells
  FROM usage_records r JOIN stepped_files f ON r.path = f.path
  WHERE {_STATUS_SQL} = 0 OR len(r.cells) < {_STATUS_SQL} OR r.cells[{_STATUS_SQL}] IN ('200', 'OK', 'success')
), """ + CLEAN_USAGE_RECORDS_SQL.replace("WITH ", "", 1).replace("FROM feed_files", "FROM stepped_files").replace("FROM usage_records", "FROM stepped_records")

REJECT_REPORT_SQL = SPLIT_REJECTS_SQL.replace(
    "SELECT path, line_no, reasons FROM reasons WHERE len(reasons) > 0",
    """, record_counts AS (SELECT path, count(*) AS n FROM usage_records GROUP BY ALL)
SELECT f.feed, f.reason, count(*) AS files, coalesce(sum(c.n), 0)::BIGINT AS records
FROM files f LEFT JOIN record_counts c ON f.path = c.path
WHERE f.reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT b.feed, u.reason, 0::BIGINT AS files, count(*) AS records
FROM (SELECT path, unnest(reasons) AS reason FROM reasons) u
JOIN (SELECT DISTINCT path, feed FROM bound) b ON u.path = b.path
GROUP BY ALL""",
)


# ---------------------------------------------------------------- older table layouts


def legacy_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the older layouts that cannot be upgraded, with reasons."""
    from meterlake.operators.legacy import legacy_rejects as rejects

    return rejects(read_table(spark, tables, "legacy_usage"))


def upgrade_legacy_tables(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Rows of the older layouts in the current fact schema; the others go to the folder ``quarantine`` with their reasons."""
    from meterlake.operators.legacy import upgrade_legacy

    legacy_rejects(spark, tables).write.parquet(quarantine or scratch_dir(configure(spark), "legacy-quarantine"))
    return upgrade_legacy(read_table(spark, tables, "legacy_usage"))


_LEGACY_CHECKED_SQL = """
WITH rows AS (SELECT DISTINCT ON (generation, id) * FROM legacy_usage),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(use_amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND NOT isinf(TRY_CAST(use_amount AS FLOAT))
               AND NOT (TRY_CAST(use_amount AS FLOAT) = 0
                        AND regexp_matches(regexp_extract(use_amount, '^[^eE]*'), '[1-9]'))
              THEN TRY_CAST(use_amount AS FLOAT) END AS amount_value,
         list_filter([CASE WHEN use_amount IS NOT NULL AND use_amount <> ''
                            AND NOT coalesce(regexp_full_match(use_amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                             AND NOT isinf(TRY_CAST(use_amount AS FLOAT))
                                             AND NOT (TRY_CAST(use_amount AS FLOAT) = 0
                                                      AND regexp_matches(regexp_extract(use_amount, '^[^eE]*'), '[1-9]')), false)
                           THEN 'bad amount' END,
                      CASE WHEN other_fields_json IS NOT NULL
                            AND NOT CASE WHEN json_valid(other_fields_json) THEN json_type(other_fields_json) = 'OBJECT' ELSE false END
                           THEN 'bad json' END], lambda x: x IS NOT NULL) AS reasons
  FROM rows
)
"""

LEGACY_REJECTS_SQL = _LEGACY_CHECKED_SQL + """
SELECT generation, id, reasons FROM checked WHERE len(reasons) > 0
"""

UPGRADE_LEGACY_TABLES_SQL = _LEGACY_CHECKED_SQL + """
SELECT generation, id AS legacy_id,
       substr(used_component, 1, 64) AS used_component,
       substr(used_component_version, 1, 16) AS used_component_version,
       substr(used_resource, 1, 8198) AS used_resource,
       use_timestamp,
       substr(use_client, 1, 126) AS use_client,
       substr(use_user, 1, 512) AS use_user,
       CASE WHEN use_amount <> '' THEN amount_value END AS use_amount,
       substr(use_amount_units, 1, 16) AS use_amount_units,
       substr(usage_status, 1, 126) AS usage_status,
       other_fields_json,
       CASE WHEN generation = 2020 THEN
              CASE WHEN source_tag IS NOT NULL THEN
                substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-3' || substr(d, 14, 3) || '-'
                || substr('89ab', (strpos('0123456789abcdef', substr(d, 17, 1)) - 1) % 4 + 1, 1)
                || substr(d, 18, 3) || '-' || substr(d, 21, 12) END
            ELSE batch_uuid END AS batch_uuid
FROM (SELECT *, md5(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(source_tag)) AS d FROM checked)
WHERE len(reasons) = 0
"""
