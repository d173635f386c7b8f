"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among
all rates that give every source its target of words, entropy balancing takes
those that stray least from one copy each. They have the form exp(tilt * lean),
with one tilt per source: the solution of a convex dual, found by Newton steps,
each one aggregation over all documents. Long documents lean more than short
ones, so the many short texts keep about one copy each.

Rates are then rounded to whole copies along a running total, which keeps the
number of copies right in any stretch of similar documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored

ADDED = ("source_size", "target", "copies")
_UNIT = 1 << 20  # a rate of 1
_PHASES = 64


def source_targets(sizes: dict, weights: tuple = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict:
    """Words to take from each source: ``share`` of all words, dealt by repeating ``weights`` in order of the names, null last.

    No source gives more than ``most`` times its size; what is above is dealt to the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, open_names, left = {}, set(names), share * sum(sizes.values())
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        full = {n for n in open_names if weight[n] * unit >= most * sizes[n]}
        targets |= {n: most * sizes[n] if n in full else weight[n] * unit for n in full or open_names}
        left -= sum(most * sizes[n] for n in full)
        open_names = open_names - full if full else set()
    return targets


def _lookup(values: dict, docs: DataFrame, columns: str) -> DataFrame:
    """Add each source's values; there is one small row per source."""
    table = docs.sparkSession.createDataFrame([(name, *row) for name, row in values.items()], f"of_source string, {columns}")
    return docs.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def _solve_tilts(docs: DataFrame, stats: dict, targets: dict, lean: Column, most: float) -> dict:
    """The tilt with which each source meets its target; infinite where every document is taken ``most`` times."""
    tilts = {n: math.inf if targets[n] >= most * stats[n][0] * (1 - 1e-9) else 0.0 for n in stats}
    bounds = {n: [-math.inf, math.inf] for n, tilt in tilts.items() if tilt == 0}
    for _ in range(60):
        if not bounds:
            break
        rate = F.exp(F.col("tilt") * lean)
        tilted = _lookup({n: (tilts[n], stats[n][1]) for n in bounds}, docs, "tilt double, mean double")
        sums = tilted.groupBy("source").agg(F.sum(F.col("size") * F.least(rate, F.lit(most))), F.sum(F.when(rate < most, F.col("size") * lean * rate).otherwise(0.0))).collect()
        for name, taken, slope in sums:
            miss = taken - targets[name]
            if abs(miss) <= 1e-6 * targets[name]:
                del bounds[name]
                continue
            bounds[name][miss > 0] = tilts[name]
            low, high = bounds[name]
            step = tilts[name] - miss / slope if slope > 0 else math.nan
            if not low < step < high:  # also where the slope says nothing
                step = (low + high) / 2 if math.isfinite(low + high) else tilts[name] * 2 + (1 if miss < 0 else -1)
            tilts[name] = step
    return tilts


def mix_sources(docs: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, most: int = 2, stratum: int = 5_000) -> DataFrame:
    """Add ``source_size`` and ``target`` (words, of the document's source) and ``copies``, 0 to ``most``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words, not null); its other
    columns are kept, but for any named like those added. Null is a source of its
    own. Documents without words count for nothing and get one copy. The same
    documents give the same copies in every run. The result reads a stored table.
    """
    docs = docs.drop(*ADDED)
    stats = {r[0]: (r[1], max(r[1] / r[2], 1.0), r[2]) for r in docs.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()}
    targets = source_targets({n: s[0] for n, s in stats.items()}, weights, share, most)
    lean = F.col("size") / (F.col("size") + F.col("mean"))
    tilts = _solve_tilts(docs.select("source", "size"), stats, targets, lean, most)

    values = {n: (s[0], float(targets[n]), tilts[n], s[1], s[2] // stratum + 1) for n, s in stats.items()}
    tilted = _lookup(values, docs.select(F.struct("*").alias("record"), "source", "size", "doc_id"), "source_size long, target double, tilt double, mean double, strata long")
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("tilt") == math.inf, float(most)).otherwise(F.least(F.exp(F.col("tilt") * lean), F.lit(float(most))))
    # A large source is rounded in strata, each a fair part of it.
    order = Window.partitionBy("source", F.pmod(F.xxhash64("doc_id", "size"), "strata")).orderBy(F.desc("size"), "doc_id", F.xxhash64("record"))
    rated = tilted.withColumn("rate", F.round(rate * _UNIT).cast("long"))
    running = stored(rated.select("record", "source", "size", "source_size", "target", "rate", F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total")), "rates")

    def copies(phase: Column) -> Column:
        return F.shiftright(F.col("total") + phase, 20) - F.shiftright(F.col("total") - F.col("rate") + phase, 20)

    # Of several starts of the running total, take the one that meets the source's target best.
    starts = [i * _UNIT // _PHASES for i in range(_PHASES)]
    taken = running.groupBy("source").agg(*[F.sum(F.col("size") * copies(F.lit(s))) for s in starts]).collect()
    best = {r[0]: (min(range(_PHASES), key=lambda i, r=r: abs(r[i + 1] - targets[r[0]])) * _UNIT // _PHASES,) for r in taken}
    return _lookup(best, running, "phase long").select("record.*", "source_size", "target", copies(F.col("phase")).cast("int").alias("copies"))
