"""Rewriting folders of a stored table, and merging the small files that streams and repeated loads leave there.

Folders are never rewritten in place. Their rows are first copied to a folder beside the
table and then put in place. If that stops midway, a folder may be gone whose copy is
complete; the next write puts it back before it does anything else.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from meterlake.plans.store import BatchStore


def _folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path.removeprefix("file:"))


def batch_files(store: BatchStore) -> DataFrame:
    """Each batch's number of rows, of stored files with rows of it, and its share of their bytes."""
    return _batch_files(store).select("batch_uuid", "rows", "files", "bytes")


def _batch_files(store: BatchStore) -> DataFrame:
    rows = F.count(F.when(F.col(store.required).isNotNull(), 1))
    file = ["batch_folder", F.col("_metadata.file_path").alias("file")]
    per_file = store.stored().groupBy("batch_uuid", *file).agg(rows.alias("rows"), F.count(F.lit(1)).alias("all"), F.max("_metadata.file_size").alias("size"))
    per_file = per_file.withColumn("in_file", F.sum("all").over(Window.partitionBy("file")))
    share = F.ceil(F.sum(F.col("size") * F.col("all") / F.col("in_file"))).alias("bytes")
    return per_file.groupBy("batch_folder", "batch_uuid").agg(F.sum("rows").alias("rows"), F.count_if(F.col("rows") > 0).alias("files"), share)


def _copies(store: BatchStore) -> dict[str, bool]:
    """Folders of earlier and present runs, and whether their copies were all put in place."""
    fs, folder = _folder(f"{store.path}-compaction")
    found = {e.base_name for e in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True)) if e.type == pafs.FileType.Directory}
    written = [name for name in sorted(found) if name.startswith("run-") and fs.get_file_info(f"{folder}/{name}/_SUCCESS").type == pafs.FileType.File]
    return {name: f"done-{name}" in found for name in written}


def restore_lost_folders(store: BatchStore) -> None:
    """Put back folders that an interrupted run had removed but not yet replaced."""
    for name, done in _copies(store).items():
        if done:
            continue
        held = [r[0] for r in store.stored().select("batch_folder").distinct().collect()]
        lost = store.stored(f"{store.path}-compaction/{name}").where(~F.col("batch_folder").isin(held))
        store.write_folders(lost, store.path, "append")
        _folder(store.path)[0].create_dir(_folder(f"{store.path}-compaction/done-{name}")[1])


def compact(store: BatchStore, target_size: int = 128 << 20) -> int:
    """Merge the files of batches that lie in more files of ``target_size`` than they need; returns their number.

    Batches that share a folder with them are written anew as well. Rows stay as they are.
    A batch that fits one file gets one, others at most twice as many as needed. A second
    run finds nothing to do. Nothing else may write to the table meanwhile.
    """
    restore_lost_folders(store)
    needed = F.ceil(F.col("bytes") / target_size)
    _batch_files(store).withColumn("needed", needed).write.parquet(chosen := f"{store.path}-compaction/chosen-{time.time_ns()}")
    batches = store.spark.read.parquet(chosen)
    crowded = batches.where((F.col("files") > 2 * F.col("needed")) | ((F.col("files") > 1) & (F.col("needed") == 1)))
    if n := crowded.count():
        sizes = batches.join(crowded.select("batch_folder").distinct(), "batch_folder", "left_semi").groupBy("batch_folder").agg(needed_files(target_size).alias("places"))
        split = batches.where("needed > 1").select(F.col("batch_uuid").alias("large"), "needed")
        rows = store.stored().join(F.broadcast(sizes), "batch_folder").join(split, F.col("batch_uuid").eqNullSafe(F.col("large")), "left")
        # A batch keeps to one place of its folder; a large one takes as many as it needs.
        part = F.when(F.col("needed").isNull(), 0).otherwise(F.pmod(F.xxhash64(*store.schema.names), "needed"))
        place = F.pmod(F.pmod(F.xxhash64("batch_uuid", F.lit(1)), F.col("places")) + part, F.col("places"))
        files = sizes.agg(F.sum("places")).first()[0]
        replace_folders(store, rows.withColumn("place", place).repartition(files, "batch_folder", "place"))
    return n


def needed_files(target_size: int) -> Column:
    """How many files of ``target_size`` the batches of a folder need together."""
    return F.greatest(F.ceil(F.sum("bytes") / target_size), F.max("needed"))


def replace_folders(store: BatchStore, rows: DataFrame) -> None:
    """Put ``rows``, at least one, in the place of all that their folders held; they may come from the table itself.

    If this stops midway, ``restore_lost_folders`` makes it good.
    """
    name = f"run-{time.time_ns()}"
    copy = f"{store.path}-compaction/{name}"
    store.write_folders(rows, copy)
    put_in_place(store, copy)
    fs, folder = _folder(copy)
    fs.create_dir(f"{folder.removesuffix(name)}done-{name}")
    fs.delete_dir(folder)


def put_in_place(store: BatchStore, copy: str) -> None:
    """Replace the copied folders, each file of the copy by one of the table."""
    with one_file_per_task(store.spark):
        store.write_folders(store.stored(copy), store.path, "overwrite")


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Let each task of a read have one whole file, so that files can be rewritten without a shuffle."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "1t")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
