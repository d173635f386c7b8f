"""Dealing records into shards of near-equal size by sampled splitters.

A sample of keys, drawn with odds in proportion to record size, gives quantile
boundaries. They cut the records into many ranges of similar size; exact totals
show which ranges are overfull, and those are divided again by record. Running
totals within each range then place every record, so shards differ by about one
record or one small group of equal keys, whatever the sample was. Larger groups are
placed first, each whole in the emptiest shard, and the ranges fill what is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored

ADDED = ("shard", "slot")


def _splitters(records: DataFrame, ranges: int, per_range: int = 16) -> np.ndarray:
    """Keys at which ranges begin. A key that fills a range gets one for itself."""
    chance = (F.pmod(F.xxhash64("key", "doc_id", F.lit(1)), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    sample = records.select("key", (-F.ln(chance) / F.col("size")).alias("turn")).orderBy("turn", "key").limit(ranges * per_range).toPandas()
    keys = np.sort(sample["key"].to_numpy(np.int64))
    cuts = keys[np.arange(1, ranges) * len(keys) // ranges] if len(keys) else keys
    heavy = cuts[1:][cuts[1:] == cuts[:-1]]
    return np.unique(np.concatenate((cuts, heavy[heavy < np.iinfo(np.int64).max] + 1)))


def _place_groups(sizes: list[int], shards: int, total: int) -> tuple[list[int], np.ndarray]:
    """The shard of each group (largest first), and where in the run of all other records each shard ends."""
    loads, placed = [(0, shard) for shard in range(shards)], []
    for size in sizes:
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        placed.append(shard)
    load = np.zeros(shards)
    load[[shard for _, shard in loads]] = [size for size, _ in loads]
    # Fill the emptiest shards up to one level.
    ordered = np.sort(load)
    levels = (total - load.sum() + np.cumsum(ordered)) / np.arange(1, shards + 1)
    level = levels[int(np.argmax(np.append(ordered[1:], np.inf) >= levels))]
    return placed, np.cumsum(np.maximum(level - load, 0))


def shard_records(records: DataFrame, shards: int = 40, range_bytes: int = 256 << 20) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``records`` has ``doc_id``, ``size`` (above 0) and ``key`` (an integer, not
    null); its other columns are kept, but for any named like those added. Records
    of one key stay together unless they exceed a shard. With fewer
    records than shards some shards stay empty. The result is a stored table.
    """
    records, everything = records.drop(*ADDED), records.drop(*ADDED)
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Groups of a hundredth of a shard to a whole one: at most a hundred for each shard.
    groups = records.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows"))
    groups = groups.where((100 * shards * F.col("bytes") > total) & (shards * F.col("bytes") <= total)).toPandas().sort_values(["bytes", "key"], ascending=False)
    groups["shard"], ends = _place_groups(groups["bytes"].tolist(), shards, total)
    groups["before"] = groups.groupby("shard")["rows"].cumsum() - groups["rows"]
    spark = records.sparkSession
    large = F.broadcast(spark.createDataFrame(groups[["key", "shard", "before"]], "key long, shard int, before long"))
    records = records.join(large, "key", "left_anti")
    total -= int(groups["bytes"].sum())
    splitters = _splitters(records, max(4 * shards, total // range_bytes))

    @F.pandas_udf("int")
    def range_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    placed = records.select(F.struct("*").alias("record"), range_of("key").alias("range"), "key", "doc_id", "size")
    # Divide overfull ranges by record. What comes to the driver is a few numbers per range.
    totals = placed.groupBy("range").agg(F.sum("size").alias("bytes")).toPandas()
    most = 2 * max(total // (len(splitters) + 1), 1)
    parts = np.ones(len(splitters) + 1, np.int64)
    parts[totals["range"]] = np.ceil(totals["bytes"] / most)
    split = spark.createDataFrame(pd.DataFrame({"range": np.flatnonzero(parts > 1), "parts": parts[parts > 1]}), "range int, parts long")
    placed = placed.join(F.broadcast(split), "range", "left").withColumn("part", F.pmod(F.xxhash64("doc_id", "key"), F.coalesce("parts", F.lit(1))))
    sums = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows")).toPandas().sort_values(["range", "part"])
    before = sums[["range", "part"]].assign(bytes_before=sums["bytes"].cumsum() - sums["bytes"], rows_before=sums["rows"].cumsum() - sums["rows"])
    before = spark.createDataFrame(before, "range int, part long, bytes_before long, rows_before long")

    order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    group = Window.partitionBy("range", "part", "key")
    running = placed.join(F.broadcast(before), ["range", "part"]).select(
        "record", "range", "part", "key", "doc_id", "size",
        (F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("start"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("row"),
    )
    whole = F.sum("size").over(group) <= F.lit(int(groups["bytes"].sum()) + total) / (100 * shards)
    middle = F.when(whole, F.min("start").over(group) + F.sum("size").over(group) / 2).otherwise(F.col("start") + F.col("size") / 2)

    @F.pandas_udf("int")
    def shard_at(places: pd.Series) -> pd.Series:
        return pd.Series(np.minimum(np.searchsorted(ends, places.to_numpy(), "right"), shards - 1).astype(np.int32))

    dealt = stored(running.select("record", middle.alias("middle"), "row").select("record.*", shard_at("middle").alias("shard"), F.col("row").alias("slot")), "shards")
    firsts = dealt.groupBy("shard").agg(F.min("slot").alias("first"), F.count("slot").alias("light"))
    columns = everything.columns
    others = dealt.join(F.broadcast(firsts), "shard").select(*columns, "shard", (F.col("slot") - F.col("first")).alias("slot"))
    # Large groups come after the other records of their shard.
    turn = F.row_number().over(Window.partitionBy("key").orderBy("doc_id")) - 1
    grouped = everything.join(large, "key").join(F.broadcast(firsts), "shard", "left").select(*columns, "shard", (F.coalesce("light", F.lit(0)) + F.col("before") + turn).alias("slot"))
    return others.unionByName(grouped)
