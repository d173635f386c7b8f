"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterlake.session import scratch_dir


def small_batches(spark: SparkSession) -> None:
    """Hand Python tasks whole texts in batches of a few megabytes, not in tens of thousands of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The lineage ends there: what follows reads the files, also after executors
    are lost. The files stay until the folder is cleaned.
    """
    small_batches(df.sparkSession)
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def summed(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], block: int = 4096) -> np.ndarray:
    """Add up the whole-number vectors, all of one fixed length, that ``count`` makes of each task's rows.

    Vectors travel in blocks, each of which is added up in one task as it arrives.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count(batches)
        parts = [total[at : at + block].tolist() for at in range(0, len(total), block)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.list_(pa.int64()))], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                sums[at] = sums.get(at, 0) + counts.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))], ["block", "counts"])

    schema = "block int, counts array<long>"
    found = rows.mapInArrow(vectors, schema).repartition("block").mapInArrow(add, schema).collect()
    return np.concatenate([row.counts for row in sorted(found, key=lambda row: row.block)])
