"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles. One hash function orders all
shingles, and the k smallest of a set are its sketch. Documents that share a
retained value meet in that value's inverted list; there the k smallest values
of both sketches together estimate how similar the two sets are. What passes is
compared exactly on the full sets.

Copies and common passages would make lists in which all pairs are compared:

* Equal sets are one class from the start.
* A similar pair shares most of its sketch, so it also meets in the lists of
  each sketch's rarest values. Only those are kept, which leaves out the lists of
  common passages.
* Lists and clusters are compared in blocks of bounded size, and a block gives
  links between sets that are not yet connected, never all its pairs. The work
  on a large group of near copies grows with its size, not with its pairs.

The estimate misses a pair at the threshold about once in a million; the exact
comparison then covers all pairs within a cluster of estimated links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.membership import is_likely
from meterlake.llm.tables import stored
from meterlake.llm.words import LOWER, NOT_SPACE, find_words, mix, per_text, span_fingerprints, text_pieces, windows, word_fingerprints

SKETCH = 32
_PAD = np.iinfo(np.int64).max
_MISS = 1e-6


def _needed(size: int, percent: int) -> int:
    """Values that two sketches of ``size`` share at least, but for one similar pair in a million."""
    p, total = percent / 100, 0.0
    for shared in range(size + 1):
        total += math.comb(size, shared) * p**shared * (1 - p) ** (size - shared)
        if total > _MISS:
            return max(shared, 1)
    return size


def _shingles(piece, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each text's start."""
    data = LOWER[piece.data]
    words = find_words(data, piece.offsets, NOT_SPACE)
    codes, first, rows = word_fingerprints(data, words), windows(words, length), words.rows
    n = np.diff(words.offsets)
    short = np.flatnonzero((n > 0) & (n < length))
    start = np.concatenate((first, words.offsets[short]))
    rows = np.concatenate((rows[first], short))
    values = span_fingerprints(codes, start, start + np.minimum(length, n[rows])).view(np.int64)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(piece.offsets)))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def sketch_documents(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, the set's size, two fingerprints of the whole set and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            values, offsets = _shingles(piece, length)
            sizes = np.diff(offsets)
            mixed = mix(values.view(np.uint64))
            prints = [per_text(x, offsets).view(np.int64) for x in (mixed, mix(mixed ^ np.uint64(0x5BD1E995)))]
            kept = np.arange(len(values)) - np.repeat(offsets[:-1], sizes) < SKETCH
            ends = np.concatenate(([0], np.cumsum(np.minimum(sizes, SKETCH))))
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *map(pa.array, prints), _lists(values[kept], ends)],
                ["doc_id", "n_shingles", "print_a", "print_b", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>")


class _Forest:
    """Rows joined so far; those of one label are joined from the start."""

    def __init__(self, labels: np.ndarray):
        _, first, same = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = first[same].tolist()

    def root(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = node = self.parent[self.parent[node]]
        return node

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[b] = a
        return a != b


def _estimated_links(sketches: pa.ListArray, starts: np.ndarray, labels: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs whose sketches may belong to similar sets, enough to connect them; groups lie in a row."""
    offsets = sketches.offsets.to_numpy()
    n = np.diff(offsets)
    table = np.full((len(n), SKETCH), _PAD)
    table[np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(offsets[:-1] - offsets[0], n)] = sketches.flatten().to_numpy()
    needed = np.array([_needed(k, percent) for k in range(SKETCH + 1)])
    forest, group = _Forest(labels), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for apart in range(1, int(np.diff(starts).max(initial=0))):
        pairs = np.flatnonzero((group[:-apart] == group[apart:]) & (labels[:-apart] != labels[apart:]))
        for part in np.array_split(pairs, len(pairs) // 50_000 + 1):
            both = np.sort(np.concatenate((table[part], table[part + apart]), axis=1), axis=1)
            same = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _PAD)
            # The union's sketch: its smallest values, as many as the smaller sketch has.
            rank = np.arange(1, 2 * SKETCH) - np.cumsum(same, axis=1) + 1
            size = np.minimum(n[part], n[part + apart])
            shared = (same & (rank <= size[:, None])).sum(axis=1)
            for i in part[shared >= needed[size]].tolist():
                if forest.join(i, i + apart):
                    yield i, i + apart
        if len(pairs) and (apart < 8 or apart % 16 == 0):
            labels = np.array([forest.root(i) for i in range(len(n))])
            if not ((group[1:] == group[:-1]) & (labels[1:] != labels[:-1])).any():
                break  # every group is connected


def _exact_links(sets: pa.ListArray, starts: np.ndarray, labels: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, enough to connect them; groups lie in a row."""
    offsets = sets.offsets.to_numpy().astype(np.int64)
    values = sets.flatten().to_numpy()
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        bounds = offsets[a : b + 1] - offsets[0]
        distinct, flat = np.unique(values[bounds[0] : bounds[-1]], return_inverse=True)
        bounds -= bounds[0]
        sizes, known, marked = np.diff(bounds), labels[a:b].copy(), np.zeros(len(distinct), bool)
        for i in range(b - a - 1):
            # Only sets that are not connected with this one yet.
            others = i + 1 + np.flatnonzero(known[i + 1 :] != known[i])
            if not len(others):
                continue
            ends = np.cumsum(sizes[others])
            begins = ends - sizes[others]
            own = flat[bounds[i] : bounds[i + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[flat[np.arange(ends[-1]) + np.repeat(bounds[others] - begins, sizes[others])]], begins, dtype=np.int64)
            marked[own] = False
            similar = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
            joined, first = np.unique(known[similar], return_index=True)
            known[np.isin(known, joined)] = known[i]
            for j in similar[first].tolist():
                yield a + i, a + j


def _compare(placed: DataFrame, links: Callable) -> DataFrame:
    """Links (``a``, ``b``) that connect what ``links`` finds among the rows of each place; a row has ``node``, ``label``, ``places`` and ``values``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            place = rows.column("place").to_numpy()
            starts = np.concatenate((np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))), [len(place)]))
            nodes = rows.column("node").to_numpy()
            forest = _Forest(nodes)
            for i, j in links(rows.column("values").combine_chunks(), starts, rows.column("label").to_numpy()):
                forest.join(i, j)
            # Each node's link to the smallest it reaches: short paths need few passes later.
            roots = np.array([forest.root(i) for i in range(len(nodes))])
            least = nodes.copy()
            np.minimum.at(least, roots, nodes)
            least = least[roots]
            return pa.RecordBatch.from_arrays([pa.array(nodes[nodes != least]), pa.array(least[nodes != least])], ["a", "b"])

        rest: list[pa.RecordBatch] = []
        for batch in batches:  # a group may go on in the next batch
            if not batch.num_rows:
                continue
            place = batch.column("place").to_numpy()
            if rest and rest[-1].column("place")[-1].as_py() != place[0]:
                yield found(pa.Table.from_batches(rest))
                rest = []
            last = int(np.argmax(place == place[-1]))
            if last:
                yield found(pa.Table.from_batches([*rest, batch.slice(0, last)]))
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield found(pa.Table.from_batches(rest))

    rows = placed.select(F.explode("places").alias("place"), "node", "label", "values")
    compared = rows.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long")
    return stored(compared, "links")  # links are read several times, but compared once


def _join_groups(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Join rows with their group's one row. The rows of a group are dealt to many tasks."""
    part, parts = F.pmod(F.xxhash64("node"), F.lit(64)), F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))
    return rows.withColumn("part", part).join(groups.withColumn("part", F.explode(parts)), ["group", "part"], how).drop("part")


def connect_in_groups(members: DataFrame, add_values: Callable[[DataFrame], DataFrame], block: int, links: Callable) -> DataFrame:
    """Connected components of the links within groups: ``node`` and ``component``, as ``connected_components`` has them.

    ``members`` is a stored table of ``group``, the group's ``size`` and ``node``;
    ``add_values`` adds what ``links`` compares. A group of more than ``block``
    members is dealt into blocks twice, by two hash functions. Where most members
    are alike, the blocks overlap enough to connect them all, at two copies of a
    member however large the group is. Then the members outside the group's
    largest component are compared with all that they aren't connected with.
    """
    blocks = F.ceil(F.col("size") / block)
    deals = [F.xxhash64("group", F.lit(deal), F.pmod(F.xxhash64("node", F.lit(deal)), blocks)) for deal in (0, 1)]
    dealt = members.select("node", F.col("node").alias("label"), F.when(blocks > 1, F.array(*deals)).otherwise(F.array("group")).alias("places"))
    near = connected_components(_compare(add_values(dealt), links))
    large = members.where(F.col("size") > block)
    if large.isEmpty():
        return near

    large = large.join(near, "node", "left").select("group", "size", "node", F.coalesce("component", "node").alias("label"))
    counts = large.groupBy("group", "label").agg(F.count("node").alias("n"))
    most = counts.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("most"), (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
    outside, apart = F.col("label") != F.col("most"), F.ceil(F.col("apart") / block)
    inside = F.ceil((F.col("size") - F.col("apart")) / block)
    own = F.when(outside, F.pmod(F.xxhash64("node"), apart)).otherwise(apart + F.pmod(F.xxhash64("node"), inside))
    met = F.sequence(F.lit(0).cast("long"), F.when(outside, apart + inside).otherwise(apart) - 1)
    left = _join_groups(large, most, "inner").select("group", "node", "label", own.alias("own"), met.alias("met"))
    places = F.transform("met", lambda other: F.xxhash64("group", F.least("own", other), F.greatest("own", other)))
    far = _compare(add_values(left.select("node", "label", places.alias("places"))), links)
    return connected_components(near.toDF("a", "b").union(far))


def find_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, block: int = 1000) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked if their sets of distinct ``length``-word shingles
    share at least ``percent`` per cent of their union. Words end at white space;
    A-Z are lower-cased. A text of fewer words is one shingle. Returns a row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (true for that document). Texts that are null or without
    words are linked with nothing and kept. A document of null id is kept unless
    it copies another, and then has that one's component. Rows of one id are one
    document.
    """
    sketched = stored(sketch_documents(docs, length), "sketches")
    key = ["print_a", "print_b", "n_shingles"]
    classes = stored(sketched.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch")).where("node is not null"), "classes")

    # The inverted lists of each sketch's rarest values.
    retained = classes.select("node", F.size("sketch").alias("kept"), F.explode("sketch").alias("group"))
    often = retained.groupBy("group").agg(F.count("node").alias("size")).where("size > 1")
    shared = retained.join(often, "group").groupBy("node", "kept").agg(F.sort_array(F.collect_list(F.struct("size", "group"))).alias("lists"))
    needed = F.element_at(F.array(*[F.lit(_needed(max(n * percent // 100, 1), percent)) for n in range(1, SKETCH + 1)]), F.col("kept"))
    rarest = F.greatest(F.lit(0), F.size("lists") - needed + 1)  # values in one list only are rarer still
    listed = shared.withColumn("lists", F.slice("lists", 1, rarest)).select("node", F.inline("lists"))
    sketches = classes.select("node", F.col("sketch").alias("values"))
    likely = connect_in_groups(
        stored(listed, "lists"), lambda rows: rows.join(sketches, "node"), block, lambda values, starts, labels: _estimated_links(values, starts, labels, percent)
    )

    # Compare the full sets of each cluster of likely links.
    clusters = likely.union(likely.select("component", "component").distinct()).toDF("node", "group")
    large = clusters.groupBy("group").agg(F.count("node").alias("size")).where(F.col("size") > block)
    clusters = stored(_join_groups(clusters, large, "left").fillna(1, "size"), "clusters")

    # Most texts are in no cluster; leave them out before the shuffle.
    compared = docs.where(is_likely(clusters, F.col("doc_id").cast("long"))).select(F.col("doc_id").alias("node"), "text")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            yield pa.RecordBatch.from_arrays([*piece.rows.columns[:3], _lists(*_shingles(piece, length))], ["node", "label", "places", "values"])

    def add_sets(rows: DataFrame) -> DataFrame:
        texts = rows.join(compared, "node").select("node", "label", "places", "text")
        return texts.mapInArrow(full_sets, "node long, label long, places array<long>, values array<long>").where("size(values) > 0")

    linked = connect_in_groups(clusters, add_sets, block, lambda values, starts, labels: _exact_links(values, starts, labels, percent))

    named = classes.join(linked, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    found = sketched.select("doc_id", *key).join(named, key, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
