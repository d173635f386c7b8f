"""Snapshots of the fact table: lossless Parquet, or gzip CSV the loader can read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.schema import LOADED_FACT_COLUMNS


def export_parquet(facts: DataFrame, path: str) -> None:
    """Write every fact row, all columns, nulls and '' kept apart."""
    facts.write.mode("errorifexists").parquet(path)


def export_csv(facts: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write gzip CSV in the loader's dialect: comma, pipe quote, upper-case header.

    ``id`` and ``batch_uuid`` are left out (a reload derives the batch from the
    file path). CSV cannot tell NULL from '', so NULL text reads back as '', and a
    NULL JSON object is written as '{}'. A gzip file is read by one task, so none
    gets more than ``rows_per_file`` rows.
    """
    cols = [c for c in LOADED_FACT_COLUMNS if c != "batch_uuid"]
    out = facts.select(
        *[
            (F.coalesce(F.col(c), F.lit("{}")) if c == "other_fields_json" else F.col(c)).alias(c.upper())
            for c in cols
        ]
    ).withColumn("USE_TIMESTAMP", F.date_format("USE_TIMESTAMP", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    out = out.withColumn("USE_AMOUNT", F.col("USE_AMOUNT").cast("string"))
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", "|")
        .option("escape", "|")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )
