"""Operational report jobs over a folder of warehouse tables.

Each job takes (spark, tables) and returns a lazy DataFrame. ``*_SQL`` constants
state the same result as plain SQL over the tables registered under their own
names, for the tests to run in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.batch_ids import batch_id as batch_id_of
from meterlake.operators import ledger as L
from meterlake.operators import reports as R
from meterlake.operators.ids import assign_ids as assign_ids_to
from meterlake.operators.periods import DEFAULT_AS_OF
from meterlake.sources.feeds import load_feeds, match_feed_files as match_files
from meterlake.sources.tables import read_table

# The batch id of a path as SQL: the version-3 URL-namespace UUID.
_UUID3_SQL = """substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-3' || substr(d, 14, 3) || '-'
       || substr('89ab', (strpos('0123456789abcdef', substr(d, 17, 1)) - 1) % 4 + 1, 1)
       || substr(d, 18, 3) || '-' || substr(d, 21, 12)"""


def batch_id(spark: SparkSession, tables: str) -> DataFrame:
    """The stable batch id of every listed file."""
    files = read_table(spark, tables, "feed_files")
    return files.select("path", batch_id_of("path").alias("batch_uuid"))


BATCH_ID_SQL = f"""
SELECT path, {_UUID3_SQL} AS batch_uuid
FROM (SELECT path, md5(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(path)) AS d FROM feed_files)
"""


def tag_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw record stamped with the batch id of its file."""
    records = read_table(spark, tables, "usage_records")
    return records.select("path", "line_no", batch_id_of("path").alias("batch_uuid"))


TAG_BATCH_SQL = f"""
SELECT path, line_no, {_UUID3_SQL} AS batch_uuid
FROM (SELECT path, line_no, md5(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(path)) AS d FROM usage_records)
"""


def match_feed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each listed file would be picked up by its feed."""
    feeds = load_feeds(read_table(spark, tables, "feeds"))
    return match_files(read_table(spark, tables, "feed_files"), feeds)


MATCH_FEED_FILES_SQL = """
SELECT f.path, f.feed, regexp_extract(f.path, '([^/]*)$', 1) AS file_name,
       coalesce(regexp_extract(f.path, '^(.*/)', 1) = c.source_dir
                AND regexp_extract(f.path, '([^/]*)$', 1) GLOB c.source_glob, false) AS matched
FROM feed_files f LEFT JOIN feeds c ON f.feed = c.feed
"""


def current_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The latest load attempt per file path."""
    return L.latest_attempts(read_table(spark, tables, "load_ledger"))


CURRENT_LEDGER_SQL = """
SELECT path, size, mtime, batch_uuid, row_count, status, finished_at, run_id
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY finished_at DESC, run_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM load_ledger))
WHERE rn = 1
"""


def changed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Listed files a sync must load, with why: new, failed or changed."""
    feeds = load_feeds(read_table(spark, tables, "feeds"))
    files = read_table(spark, tables, "feed_files")
    candidates = files.join(match_files(files, feeds).where("matched").select("path"), "path", "left_semi")
    out = L.changed_files(candidates.select("path", "feed", "size", "mtime"), read_table(spark, tables, "load_ledger"))
    return out.select("path", "feed", "reason")


CHANGED_FILES_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY finished_at DESC, run_id DESC) AS rn
                 FROM load_ledger) WHERE rn = 1
), candidates AS (
  SELECT f.* FROM feed_files f JOIN feeds c ON f.feed = c.feed
  WHERE regexp_extract(f.path, '^(.*/)', 1) = c.source_dir
    AND regexp_extract(f.path, '([^/]*)$', 1) GLOB c.source_glob
)
SELECT c.path, c.feed,
       CASE WHEN l.path IS NULL THEN 'new'
            WHEN l.status IS NULL OR l.status <> 0 THEN 'failed'
            ELSE 'changed' END AS reason
FROM candidates c LEFT JOIN latest l ON c.path = l.path
WHERE l.path IS NULL OR l.status IS NULL OR l.status <> 0 OR l.size <> c.size OR l.mtime <> c.mtime
"""


def ledger_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Latest successful loads whose recorded row count disagrees with the batch's rows."""
    return R.ledger_reconciliation(read_table(spark, tables, "load_ledger"), read_table(spark, tables, "usage_facts"))


LEDGER_RECONCILIATION_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY finished_at DESC, run_id DESC) AS rn
                 FROM load_ledger) WHERE rn = 1 AND status = 0
), held AS (
  SELECT batch_uuid, count(*) AS n FROM usage_facts WHERE batch_uuid IS NOT NULL GROUP BY ALL
)
SELECT l.path, l.batch_uuid, l.row_count AS ledger_rows, coalesce(h.n, 0)::BIGINT AS fact_rows
FROM latest l LEFT JOIN held h ON l.batch_uuid = h.batch_uuid
WHERE l.row_count IS NULL OR l.row_count <> coalesce(h.n, 0)
"""


def orphan_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Fact batches whose source file is no longer listed in any feed folder."""
    return R.orphan_batches(
        read_table(spark, tables, "feed_files"), read_table(spark, tables, "load_ledger"), read_table(spark, tables, "usage_facts")
    )


ORPHAN_BATCHES_SQL = f"""
WITH listed AS (
  SELECT {_UUID3_SQL} AS batch_uuid
  FROM (SELECT md5(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(path)) AS d FROM feed_files)
), held AS (
  SELECT batch_uuid, count(*) AS rows, min(use_timestamp) AS first_use, max(use_timestamp) AS last_use
  FROM usage_facts WHERE batch_uuid IS NOT NULL GROUP BY ALL
), known AS (
  SELECT batch_uuid, min(path) AS path FROM load_ledger GROUP BY ALL
)
SELECT h.batch_uuid, h.rows, h.first_use, h.last_use, k.path
FROM held h LEFT JOIN known k ON h.batch_uuid = k.batch_uuid
WHERE h.batch_uuid NOT IN (SELECT batch_uuid FROM listed)
"""


def duplicate_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated identical events per component and month."""
    return R.duplicate_event_report(read_table(spark, tables, "usage_facts"))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT used_component,
       timezone('UTC', date_trunc('month', timezone('UTC', use_timestamp))) AS use_month,
       count(*) AS copy_groups, sum(n - 1)::BIGINT AS extra_rows
FROM (SELECT used_component, used_component_version, used_resource, use_timestamp, use_client,
             use_user, use_amount, use_amount_units, usage_status, other_fields_json, count(*) AS n
      FROM usage_facts GROUP BY ALL HAVING count(*) >= 2)
GROUP BY ALL
"""


def component_units_check(spark: SparkSession, tables: str) -> DataFrame:
    """Components reported with more than one units value."""
    return R.component_units_check(read_table(spark, tables, "usage_facts"))


COMPONENT_UNITS_CHECK_SQL = """
SELECT used_component,
       (count(DISTINCT use_amount_units) + max(CASE WHEN use_amount_units IS NULL THEN 1 ELSE 0 END))::BIGINT AS units_values,
       count(*) AS rows
FROM usage_facts GROUP BY ALL
HAVING count(DISTINCT use_amount_units) + max(CASE WHEN use_amount_units IS NULL THEN 1 ELSE 0 END) >= 2
"""


def user_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """First and last use, active months and events per component and user."""
    return R.user_first_seen(read_table(spark, tables, "usage_facts"))


USER_FIRST_SEEN_SQL = """
SELECT used_component, use_user, min(use_timestamp) AS first_use, max(use_timestamp) AS last_use,
       count(DISTINCT date_trunc('month', timezone('UTC', use_timestamp))) AS months_active,
       count(*) AS events
FROM usage_facts GROUP BY ALL
"""


def feed_monthly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly events and batches per feed, traced through the ledger."""
    feeds = load_feeds(read_table(spark, tables, "feeds"))
    return R.feed_monthly_volume(feeds, read_table(spark, tables, "load_ledger"), read_table(spark, tables, "usage_facts"))


FEED_MONTHLY_VOLUME_SQL = """
WITH batch_path AS (SELECT batch_uuid, min(path) AS path FROM load_ledger GROUP BY ALL),
batch_feed AS (
  SELECT b.batch_uuid, c.feed FROM batch_path b
  LEFT JOIN feeds c ON regexp_extract(b.path, '^(.*/)', 1) = c.source_dir
)
SELECT bf.feed,
       timezone('UTC', date_trunc('month', timezone('UTC', f.use_timestamp))) AS use_month,
       count(*) AS events, count(DISTINCT f.batch_uuid) AS batches
FROM usage_facts f LEFT JOIN batch_feed bf ON f.batch_uuid = bf.batch_uuid
GROUP BY ALL
"""


def batch_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and time range held by each batch, the unit of reload and delete."""
    return R.batch_rows(read_table(spark, tables, "usage_facts"))


BATCH_ROWS_SQL = """
SELECT batch_uuid, count(*) AS rows, min(use_timestamp) AS first_use, max(use_timestamp) AS last_use
FROM usage_facts GROUP BY ALL
"""


def assign_ids(spark: SparkSession, tables: str, start: int = 1) -> DataFrame:
    """A new dense 64-bit id for every fact row, contiguous within each batch."""
    return assign_ids_to(read_table(spark, tables, "usage_facts").select("id", "batch_uuid"), start).select("id", "new_id")


def approx_monthly_distincts(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly events with sketched distinct users and clients."""
    return R.approx_monthly_distincts(read_table(spark, tables, "usage_facts"), as_of)


def approx_daily_distincts(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily events over four closed months with sketched distinct users and clients."""
    return R.approx_daily_distincts(read_table(spark, tables, "usage_facts"), as_of)


def approx_hourly_distincts(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly events over the recent month with sketched distinct users and clients."""
    return R.approx_hourly_distincts(read_table(spark, tables, "usage_facts"), as_of)

