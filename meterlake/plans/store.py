"""Stored tables of replaceable batches: Parquet in a fixed number of folders.

A batch (the rows of one source file) is the unit of load, reload and delete. Most
batches are small and there may be millions, so many share a folder, which a hash
of ``batch_uuid`` tells: listing, opening and writing files takes time by the size of the
table, not by its number of batches. Replacing a batch rewrites its folder by way of a
copy, so that the other batches there outlive a crash. A folder left without rows would
keep its old ones, so every replaced batch also gets one marker row, which readers pass
over. All writes go through Spark's commit protocol, so a lost executor only retries its task.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.plans.compaction import replace_folders, restore_lost_folders
from meterlake.schema import FACT_SCHEMA, QUARANTINE_SCHEMA
from meterlake.session import configure


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


FOLDER = "batch_folder"
# Every write opens a file for each folder that it touches, so more folders make small writes slow.
# Stored rows are found by this number: a table written with another one must be created anew.
FOLDERS = 64


def with_folder(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of the folder that holds their ``batch_uuid``."""
    return rows.withColumn(FOLDER, F.pmod(F.xxhash64("batch_uuid"), F.lit(FOLDERS)).cast("int"))


class BatchStore:
    """A table at ``path``, read and written only through this class."""

    schema: T.StructType
    required: str  # a column that is null in marker rows only

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path.rstrip("/")

    def stored(self, path: str | None = None) -> DataFrame:
        """All rows with their folder, marker rows included, of the table or of a copy at ``path``."""
        schema = T.StructType([*self.schema, T.StructField(FOLDER, T.IntegerType())])
        df = _read(self.spark, path or self.path, schema)
        return self.spark.createDataFrame([], schema) if df is None else df

    def _rows(self) -> DataFrame:
        return self.stored().where(F.col(self.required).isNotNull())

    def read(self) -> DataFrame:
        """All rows; none if nothing was written yet."""
        return self._rows().select(*self.schema.names)

    def folder(self, batch: str | None) -> str:
        """The folder that holds the rows of ``batch``, among others."""
        one = self.spark.createDataFrame([(batch,)], "batch_uuid string")
        return f"{self.path}/{FOLDER}={with_folder(one).first()[FOLDER]}"

    def batch_counts(self, batches: DataFrame) -> DataFrame:
        """Rows held now by each batch listed in ``batches`` (column ``batch_uuid``)."""
        held = self.of_batches(batches).groupBy("batch_uuid").agg(F.count(F.lit(1)).alias("rows"))
        return batches.join(held, "batch_uuid", "left").fillna({"rows": 0})

    def of_batches(self, batches: DataFrame) -> DataFrame:
        """Rows of the batches listed in ``batches``; the comparison makes Spark read only their folders."""
        return self._of_batches(self._rows(), batches)

    def _of_batches(self, rows: DataFrame, batches: DataFrame) -> DataFrame:
        listed = with_folder(batches.select("batch_uuid").where("batch_uuid >= ''").distinct())
        return rows.join(listed, [FOLDER, "batch_uuid"], "left_semi").select(*self.schema.names)

    def _shaped(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema])

    def write_folders(self, rows: DataFrame, path: str, mode: str = "errorifexists", overwrite: str = "dynamic") -> None:
        """Write ``rows``, as they are dealt out to tasks, to their folders below ``path``.

        They are sorted, for facts by time, so a filter on that reads few pages of a file.
        """
        placed = with_folder(rows.select(*self.schema.names)).sortWithinPartitions(FOLDER, self.required)
        placed.write.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy(FOLDER).parquet(path)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out so that a folder gets few files; a large one is still written by many tasks."""
        return with_folder(self._shaped(rows)).hint("rebalance", FOLDER)

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table, replacing any earlier content."""
        restore_lost_folders(self)
        self.write_folders(self.gathered(rows), self.path, "overwrite", "static")

    def append(self, rows: DataFrame) -> None:
        """Add rows; a batch loaded twice this way holds its rows twice."""
        restore_lost_folders(self)
        self.write_folders(self.gathered(rows), self.path, "append")

    def append_once(self, rows: DataFrame, key: str) -> None:
        """Add rows, but for those whose batch already held a row of the same ``key``.

        A run that died halfway can so be repeated. ``rows`` is read twice: store it first.
        """
        restore_lost_folders(self)
        held = self.of_batches(rows).select("batch_uuid", key)
        self.append(rows.join(held, ["batch_uuid", key], "left_anti"))

    def replace_batches(self, rows: DataFrame, batches: DataFrame) -> None:
        """Make each batch listed in ``batches`` hold exactly its rows in ``rows`` (possibly none)."""
        restore_lost_folders(self)
        listed = batches.select("batch_uuid").distinct()
        folders = [r[0] for r in with_folder(listed).select(FOLDER).distinct().collect()]
        if not folders:
            return
        new = rows.join(listed, "batch_uuid", "left_semi")
        gone = listed.withColumnRenamed("batch_uuid", "gone")
        others = self._rows().where(F.col(FOLDER).isin(folders)).join(gone, F.col("batch_uuid").eqNullSafe(F.col("gone")), "left_anti")
        replace_folders(self, self.gathered(self._shaped(others).unionByName(self._shaped(new)).unionByName(self._shaped(listed))))

    def delete_batch(self, batch: str) -> int:
        """Remove one batch; returns the number of rows it held."""
        restore_lost_folders(self)
        one = self.spark.createDataFrame([(batch,)], "batch_uuid string")
        n = self.of_batches(one).count()
        if n:
            self.replace_batches(self.spark.createDataFrame([], self.schema), one)
        return n


def repeatable_id(*origin: Column | str) -> Column:
    """An id for a fact by where it comes from, the same whenever its load is repeated.

    These ids lie below -2^62, apart from all others.
    """
    half = 1 << 62
    return F.lit(-half) - F.xxhash64(*origin).bitwiseAND(F.lit(half - 1))


class TimeRanges:
    """First and last use of every batch, kept as a log of changes in a folder of its own.

    A batch's range is widened before rows are added and narrowed after others
    are gone, so at any moment it covers all of its rows, also after a crash. The log
    counts once it holds a whole table's ranges; a missing or unfinished one rules
    out no batch.
    """

    schema = "op long, whole boolean, fresh boolean, batch_uuid string, first timestamp, last timestamp"

    def __init__(self, spark: SparkSession, path: str, longest: int = 200):
        self.spark, self.path, self.longest = spark, path, longest

    def _log(self) -> DataFrame | None:
        return _read(self.spark, self.path, T._parse_datatype_string(self.schema))

    def _write(self, ranges: DataFrame, fresh: bool, mode: str = "append") -> None:
        now = F.lit(time.time_ns())
        rows = ranges.select(now.alias("op"), F.lit(False).alias("whole"), F.lit(fresh).alias("fresh"), "batch_uuid", "first", "last")
        if mode == "overwrite":
            rows = rows.union(self.spark.range(1).select(now, F.lit(True), F.lit(True), *[F.lit(None)] * 3))
        rows.coalesce(1).write.mode(mode).parquet(self.path)

    def start(self, ranges: DataFrame) -> None:
        """Begin the log anew with the ranges of the whole table."""
        self._write(ranges, True, "overwrite")

    def forget(self) -> None:
        """Rule out no batch until the next start."""
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.path)

    def widen(self, ranges: DataFrame) -> None:
        self._write(ranges, False)

    def narrow(self, ranges: DataFrame) -> None:
        self._write(ranges, True)
        if len(self._log().inputFiles()) > self.longest:
            current = self.spark.createDataFrame(self.read().toArrow())  # a row per batch, read before its files go
            self.start(current)

    def read(self) -> DataFrame | None:
        """``batch_uuid``, ``first`` and ``last`` of all batches with rows; None if they are not known."""
        log = self._log()
        if log is None or not log.where("whole").head(1):
            return None
        since = F.max(F.when(F.col("fresh"), F.col("op"))).over(Window.partitionBy("batch_uuid"))
        valid = log.where("not whole").withColumn("since", since).where("since is null or op >= since")
        return valid.groupBy("batch_uuid").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first is not null")


def _ranges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_uuid").agg(F.min("use_timestamp").alias("first"), F.max("use_timestamp").alias("last"))


class FactStore(BatchStore):
    """The fact table. It knows each batch's first and last use, so a time range opens few folders or pages.

    Rows are read twice when written, first for their times: store costly ones before.
    """

    schema = FACT_SCHEMA
    required = "use_timestamp"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ranges = TimeRanges(self.spark, f"{self.path}-time-ranges")

    def create(self, rows: DataFrame) -> None:
        self.ranges.forget()
        super().create(rows)
        self.ranges.start(_ranges(self.read()))

    def append(self, rows: DataFrame) -> None:
        self.ranges.widen(_ranges(rows))
        super().append(rows)

    def replace_batches(self, rows: DataFrame, batches: DataFrame) -> None:
        listed = batches.select("batch_uuid").distinct()
        ranges = listed.join(_ranges(rows), "batch_uuid", "left")
        self.ranges.widen(ranges)
        super().replace_batches(rows, batches)
        self.ranges.narrow(listed.join(_ranges(self.of_batches(listed)), "batch_uuid", "left"))

    def between(self, start, end) -> DataFrame:
        """All facts with ``start`` <= ``use_timestamp`` < ``end``; folders without a batch that can hold any stay closed."""
        rows = self._rows().where((F.col("use_timestamp") >= F.lit(start)) & (F.col("use_timestamp") < F.lit(end)))
        ranges = self.ranges.read()
        if ranges is None:
            return rows.select(*self.schema.names)
        near = ranges.where((F.col("last") >= F.lit(start)) & (F.col("first") < F.lit(end)))
        without = self.spark.createDataFrame([(None,)], "batch_uuid string")
        unnamed = rows.where("batch_uuid is null").where(F.col(FOLDER) == with_folder(without).first()[FOLDER])
        return self._of_batches(rows, near).unionByName(unnamed.select(*self.schema.names))


class Quarantine(BatchStore):
    """Rejected records of loaded files, with their cells and the reasons, for repair."""

    schema = QUARANTINE_SCHEMA
    required = "path"
