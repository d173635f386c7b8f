"""Table layouts of the usage warehouse.

The fact table holds one row per usage event. Text columns have a maximum width
in characters; the loader cuts longer cells to that width, so the widths are kept
here next to the schema (and in each field's metadata for readers of the table).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Maximum width, in characters, of each text column of the fact table.
FACT_WIDTHS = {
    "used_component": 64,
    "used_component_version": 16,
    "used_resource": 8198,
    "use_client": 126,
    "use_user": 512,
    "use_amount_units": 16,
    "usage_status": 126,
}

# Every column name of the fact table, as the loader matches header names against it.
FACT_COLUMNS = [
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
    "id",
    "batch_uuid",
]

# The nine fact columns that a CSV cell can fill as text.
TEXT_INPUT_COLUMNS = [
    "used_component",
    "used_component_version",
    "used_resource",
    "use_timestamp",
    "use_client",
    "use_user",
    "use_amount",
    "use_amount_units",
    "usage_status",
]

# Header names a usage file must carry, in exactly this (upper) case.
REQUIRED_HEADERS = ["USED_COMPONENT", "USE_TIMESTAMP", "USE_CLIENT"]

# Value stored for an anonymous or missing user, and the texts that mean "anonymous".
ANONYMOUS_USER = "n/a"
ANONYMOUS_ALIASES = ["local:anonymous"]

# Components whose per-user-and-client summaries are published by default.
AUTH_COMPONENTS = ["org.fedlogin.auth", "org.authhub.auth"]


def _text(name: str, nullable: bool = True) -> T.StructField:
    width = FACT_WIDTHS.get(name)
    meta = {"max_width": width} if width else {}
    return T.StructField(name, T.StringType(), nullable, metadata=meta)


# Cleaned fact rows as the loader produces them (no id: ids are assigned on demand).
LOADED_FACT_SCHEMA = T.StructType(
    [
        _text("used_component", False),
        _text("used_component_version"),
        _text("used_resource"),
        T.StructField("use_timestamp", T.TimestampType(), False),
        _text("use_client"),
        _text("use_user"),
        T.StructField("use_amount", T.FloatType()),
        _text("use_amount_units"),
        _text("usage_status"),
        T.StructField("other_fields_json", T.StringType()),
        T.StructField("batch_uuid", T.StringType()),
    ]
)

LOADED_FACT_COLUMNS = [f.name for f in LOADED_FACT_SCHEMA.fields]

# The stored fact table: loaded rows plus a 64-bit id.
FACT_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + LOADED_FACT_SCHEMA.fields)

# One load attempt of one file.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("mtime", T.TimestampType(), False),
        T.StructField("batch_uuid", T.StringType(), False),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("finished_at", T.TimestampType(), False),
        T.StructField("run_id", T.LongType(), False),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# A rejected record set aside for repair; record_no counts a file's records from 1.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("batch_uuid", T.StringType()),
    ]
)

# A configured feed: a folder, a shell glob over file names, and the load mode.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType(), False),
        T.StructField("source_dir", T.StringType(), False),
        T.StructField("source_glob", T.StringType(), False),
        T.StructField("reload", T.BooleanType(), False),
    ]
)

# One listed file of a feed folder.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("mtime", T.TimestampType(), False),
    ]
)
