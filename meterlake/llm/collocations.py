"""Collocations: phrases whose words occur together far more often than apart.

Most n-grams of a corpus are rare, so counting them all would take more room than
the corpus. The first pass only finds which may be frequent. Tasks count the keys
of their n-grams and deal them to partitions of the key space. Each partition keeps
a Misra-Gries summary, which merges what comes in and then takes the same amount
off every counter until few are left. With more counters than the partition's
n-grams divided by the threshold, no n-gram loses as much as the threshold, so every
frequent one survives. The second pass counts exactly what survived, as text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.membership import bit_table, listed
from meterlake.llm.tables import stored
from meterlake.llm.words import LOWER, Texts, find_words, mix, text_pieces, word_fingerprints

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False
_BITS = 1 << 27  # of the table of keys that survive: 16 MB
_SALTS = 16


def _ngrams(piece: Texts, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Lower-cased bytes, where each word starts and ends, and for each length the first words and keys of all n-grams.

    Keys tell languages apart; the rows' ``domain`` stands for the language.
    """
    data = LOWER[piece.data]
    words = find_words(data, piece.offsets, _WORD)
    # Words of one number lie in one text with no break between them.
    apart = np.cumsum(_BREAK[data])[words.starts] + words.rows
    codes = word_fingerprints(data, words)
    first = np.arange(len(codes))
    keys = mix(codes ^ piece.rows.column("domain").to_numpy().view(np.uint64)[words.rows])
    found = [(first, keys)]
    for n in range(2, longest + 1):
        whole = first + n - 1 < len(codes)
        first, keys = first[whole], keys[whole]
        whole = apart[first] == apart[first + n - 1]
        first, keys = first[whole], keys[whole]
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + codes[first + n - 1])
        found.append((first, keys))
    return data, words.starts, words.ends, found


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte: first the lowest byte of all, then the next, as far as the largest needs; small numbers compress well so."""
    size = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([size]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    found = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((found.shape[1], 8), np.uint8)
    out[:, : data[0]] = found.T
    return out.view("<u8").ravel()


def _dealt(keys: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct keys and their counts for each part of ``width`` keys; sorts ``keys`` in place and takes room for one part at a time."""
    if not len(keys):
        return
    keys.sort()
    parts = range(int(keys[0]) // width, int(keys[-1]) // width + 1)
    edges = np.searchsorted(keys, np.array([part * width for part in parts], np.uint64)).tolist()
    for part, a, b in zip(parts, edges, [*edges[1:], len(keys)], strict=True):
        if a < b:
            own = keys[a:b]
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            yield part, own[first], np.diff(first, append=len(own))


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(counts[order], new) if len(keys) else counts


class Summary:
    """A Misra-Gries summary that keeps every key that occurs ``threshold`` times."""

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity = threshold, capacity
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lost = 0  # what any counter lost at most
        self.mass, self.waiting, self.held = 0, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.held += len(keys)
        self.mass += int(counts.sum())
        if self.held > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting, strict=True)
        self.keys, self.counts = _totals(np.concatenate(keys), np.concatenate(counts))
        self.waiting, self.held = [], 0
        self.capacity = max(self.capacity, self.mass // self.threshold + 1)
        if len(self.keys) > self.capacity:
            # Never so much that a frequent key could go; then the summary grows instead.
            least = min(int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]), self.threshold - 1 - self.lost)
            self.counts = self.counts - least
            kept = self.counts > 0
            self.keys, self.counts = self.keys[kept], self.counts[kept]
            self.lost += least

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.threshold]


def likely_frequent(texts: DataFrame, longest: int, threshold: int, part_bytes: int = 32 << 20, chunk: int = 1 << 21) -> tuple[np.ndarray, int]:
    """A table of bits with the keys of all n-grams that occur ``threshold`` times, and few others; and the keys' width in bits."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // part_bytes + 1
    # Wide enough to tell the n-grams apart, and no wider: gaps between sorted keys stay small.
    bits = min(max(size.bit_length() + 10, 32), 63)
    width = -(-(1 << bits) // parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(waiting)
            waiting.clear()
            for part, own, counts in _dealt(keys, width):  # one at a time: a row may have megabytes
                row = [part], [_packed(np.diff(own, prepend=np.uint64(0)))], [_packed(counts)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, row, (pa.int32(), pa.binary(), pa.binary()))), ["part", "keys", "counts"])

        waiting: list[np.ndarray] = []
        for piece in text_pieces(batches):
            waiting += [keys >> np.uint64(64 - bits) for _, keys in _ngrams(piece, longest)[3]]
            if sum(map(len, waiting)) > chunk:
                yield from dealt()
        if waiting:
            yield from dealt()

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word takes two bytes at least, and begins one n-gram of each length.
        summary = Summary(threshold, math.ceil(part_bytes / 4 * longest / threshold))
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts"), strict=True):
                summary.add(np.cumsum(_unpacked(keys.as_py()), dtype=np.uint64), _unpacked(counts.as_py()).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array((summary.frequent() % np.uint64(_BITS)).astype(np.int64))], ["place"])

    counted = texts.select("domain", "text").mapInArrow(count, "part int, keys binary, counts binary")
    table = bit_table(counted.repartitionById(parts, "part").mapInArrow(survivors, "place long"), _BITS)
    return table, bits


def count_phrases(texts: DataFrame, longest: int, threshold: int) -> DataFrame:
    """Each phrase of 1 to ``longest`` words that occurs ``threshold`` times: ``lang``, ``phrase``, ``words``, ``n``.

    A row without ``phrase`` has the number of all words of its language.
    """
    table, bits = likely_frequent(texts, longest, threshold)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            data, starts, ends, found = _ngrams(piece, longest)
            text, row = data.tobytes(), np.searchsorted(piece.offsets, starts, "right") - 1
            words = np.bincount(row, minlength=len(piece.rows))
            rows, phrases, lengths, times = [np.arange(len(words))], [None] * len(words), [np.zeros(len(words), np.int64)], [words]
            for length, (first, keys) in enumerate(found, 1):
                kept = listed(table, ((keys >> np.uint64(64 - bits)) % np.uint64(_BITS)).astype(np.int64))
                _, at, n = np.unique(keys[kept], return_index=True, return_counts=True)
                first = first[kept][at]
                rows.append(row[first])
                phrases += [b" ".join(text[a:b].split()).decode() for a, b in zip(starts[first].tolist(), ends[first + length - 1].tolist(), strict=True)]
                lengths.append(np.full(len(first), length))
                times.append(n)
            langs = piece.rows.column("lang").take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.string()), pa.array(np.concatenate(lengths), pa.int32()), pa.array(np.concatenate(times))], ["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return stored(counted.where(F.col("phrase").isNull() | (F.col("n") >= threshold)), "phrases")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("own", start, length), " ")


def find_collocations(docs: DataFrame, longest: int = 4, threshold: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words in each ``lang``, ranked by how seldom their parts occur apart.

    Words end at blanks and tabs, phrases at ``.,;:!?`` and line breaks; A-Z are
    lower-cased. ``a`` counts a phrase, ``l`` and ``r`` the two parts at its weakest
    cut, ``n`` all words of the language, and ``score`` is 2,000,000 a / (l + r),
    floored. Phrases need ``threshold`` occurrences. One is left out if a longer
    phrase around it occurs ``covered`` per cent as often. Documents without ``lang``
    count as ``und``; null and empty texts hold no phrases; repeated rows all count.
    """
    lang = F.coalesce("lang", F.lit("und"))
    counts = count_phrases(docs.select(lang.alias("lang"), F.xxhash64(lang).alias("domain"), "text"), longest, threshold)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("own"))

    # Both parts at every cut. Single words are parts of many phrases, so each has several rows to meet.
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    sides = [(True, 1, F.col("k")), (False, F.col("k") + 1, F.col("words") - F.col("k"))]
    halves = F.explode(F.array(*[F.struct(F.lit(left).alias("left"), _part(start, size).alias("part"), size.alias("size")) for left, start, size in sides])).alias("half")
    salt = F.when(F.col("half.size") == 1, F.pmod(F.hash("phrase"), F.lit(_SALTS))).otherwise(0).alias("salt")
    parts = phrases.select("*", cut).select("lang", "phrase", "a", "k", halves).select("lang", "phrase", "a", "k", "half.left", "half.part", salt)
    met = counts.where(f"words between 1 and {longest - 1}").select("lang", F.col("phrase").alias("part"), "n", F.explode(F.sequence(F.lit(0), F.when(F.col("words") == 1, _SALTS - 1).otherwise(0))).alias("salt"))
    cuts = parts.join(met, ["lang", "part", "salt"]).groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part(start, size))))
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = weakest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best))).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    sizes = counts.where("phrase is null").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
