"""Dense 64-bit row ids without a single-task bottleneck.

Rows are range-partitioned on (batch_uuid, id), so even a batch holding a third
of the table is spread over many tasks, and sorted inside each partition. The
sorted table is checkpointed to the shared checkpoint folder, which fixes the
partitioning, cuts lineage and survives lost executors. Each partition's row
count (one number per partition) gives its offset, and a row's new id is
``start + offset(partition) + position in partition``. Rows of one batch are
contiguous in that order, so each batch receives a contiguous range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import checkpoint_root


def assign_ids(facts: DataFrame, start: int = 1, order: tuple[str, ...] = ("batch_uuid", "id"), rows_per_task: int = 4_000_000) -> DataFrame:
    """Add ``new_id``: the integers start .. start + N - 1, each used once, in the given order.

    ``facts`` is read three times (to count it, to sample the order and to sort it),
    so store a costly one first.
    """
    spark = facts.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), facts.count() // rows_per_task)
    ordered = facts.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    counts = {r.p: r.n for r in ordered.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets = [(p, before) for p, before in zip(sorted(counts), accumulate((counts[p] for p in sorted(counts)), initial=start))]
    table = F.broadcast(spark.createDataFrame(offsets, "sorted_part int, offset long"))  # a row per partition
    # monotonically_increasing_id = (partition << 33) + position within the partition.
    placed = ordered.withColumns({"sorted_part": F.spark_partition_id(), "place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    return placed.join(table, "sorted_part").withColumn("new_id", F.col("offset") + F.col("place")).select(*facts.columns, "new_id")
