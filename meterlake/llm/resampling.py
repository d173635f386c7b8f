"""Importance resampling: draw documents whose words are distributed like those of a target corpus.

Features are single words and pairs of neighbours, hashed into buckets by CRC-32.
Both corpora are counted over all their texts; a document's weight is the mean
log-ratio of its buckets, and Gumbel noise on top turns a ranking into a draw
without replacement.

An Aho-Corasick automaton over delimiter-bounded words reads the texts. Each of
its words carries its CRC and length as payload. Since the CRC of two joined
texts follows from their CRCs and the second length, the payloads of neighbours
give the bucket of the pair, and no pair is ever built as text. Each task grows a
dictionary of its own from the words it meets, up to a fixed size; words beyond it
are read directly, so results don't depend on the dictionary.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, summed
from meterlake.llm.words import ALPHANUMERIC, LOWER, Texts, find_words, per_text, text_pieces
from meterlake.operators.ids import assign_ids

_SPACE = 0x20
_READ = np.where(ALPHANUMERIC[LOWER], LOWER, np.uint8(_SPACE))  # lower case, and one delimiter for all


def _shift_tables(powers: int) -> np.ndarray:
    """For 1, 2, 4, ... zero bytes after a text: what each byte of its CRC adds to the new one."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0))
    single = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [(single >> 8) ^ crc[single & 255]]
    while len(tables) < powers:
        tables.append(_shifted(tables[-1], _shifted(tables[-1], single)))
    return np.array(tables)


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_SHIFTS = _shift_tables(31)


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts, from the CRCs of both and the length of the second."""
    first, power = first.copy(), 0
    while (length >> power).any():
        longer = (length >> power) & 1 == 1
        first[longer] = _shifted(_SHIFTS[power], first[longer])
        power += 1
    return first ^ second


class Dictionary:
    """An automaton of words met so far; each carries its length and CRC."""

    def __init__(self, most: int = 100_000, longest: int = 40):
        self.automaton, self.most, self.longest = ahocorasick.Automaton(), most, longest
        self.waiting: set[bytes] = set()

    def learn(self, words: list[bytes]) -> None:
        """Take in new words once they are many enough to be worth a new automaton."""
        room = self.most - len(self.automaton)
        if not room:
            return
        self.waiting.update(word for word in words if len(word) <= self.longest)
        if len(self.waiting) > len(self.automaton) // 2:
            for word in sorted(self.waiting)[:room]:
                self.automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
            self.automaton.make_automaton()
            self.waiting = set()

    def read(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, CRC and length of all words of ``data``, which lie between single or repeated spaces."""
        known = self.automaton.iter(data.tobytes().decode("latin-1")) if len(self.automaton) else ()
        ends, payload = np.fromiter(chain.from_iterable(known), np.int64).reshape(-1, 2).T
        length = payload >> 32
        start, crc = ends - length, (payload & 0xFFFFFFFF).astype(np.uint32)
        edges = np.zeros(len(data) + 1, np.int8)
        edges[start], edges[ends] = 1, -1
        rest = np.where(np.cumsum(edges[:-1], dtype=np.int8) > 0, np.uint8(_SPACE), data)
        others = find_words(rest, np.array([0, len(rest)]), ALPHANUMERIC)
        if not len(others.starts):
            return start, crc, length
        text = rest.tobytes()
        words = [text[a:b] for a, b in zip(others.starts.tolist(), others.ends.tolist(), strict=True)]
        self.learn(words)
        start = np.concatenate((start, others.starts))
        order = np.argsort(start, kind="stable")
        crc = np.concatenate((crc, np.fromiter(map(zlib.crc32, words), np.uint32, len(words))))
        return start[order], crc[order], np.concatenate((length, others.ends - others.starts))[order]


def _features(piece: Texts, words: Dictionary, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, where each text's features start and end, and each text's number of words."""
    # A delimiter before and after every text.
    n = len(piece.offsets) - 1
    data = np.full(len(piece.data) + n + 1, _SPACE, np.uint8)
    lengths = np.diff(piece.offsets)
    data[np.arange(len(piece.data)) + np.repeat(np.arange(1, n + 1), lengths)] = _READ[piece.data]
    start, crc, length = words.read(data)
    offsets = np.searchsorted(start, piece.offsets + np.arange(n + 1))
    spaced = joined_crc(crc[:-1], np.uint32(zlib.crc32(b" ")), np.ones(max(len(crc) - 1, 0), np.int64))
    both = np.stack((crc, crc), axis=1)
    both[:-1, 1] = joined_crc(spaced, crc[1:], length[1:])
    both %= np.uint32(buckets)
    kept = np.ones(both.shape, bool)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    kept[last, 1] = False  # no pair reaches into the next text
    ends = np.concatenate(([0], np.cumsum(kept.sum(axis=1))))
    return both[kept].astype(np.int64), ends[offsets], np.diff(offsets)


def feature_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        words, total = Dictionary(), np.zeros(buckets, np.int64)
        for piece in text_pieces(batches):
            total += np.bincount(_features(piece, words, buckets)[0], minlength=buckets)
        return total

    return summed(docs.select("text"), count)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Rank documents in a random draw that prefers texts like those of ``target``.

    Words are runs of letters and digits, A-Z lower-cased. Returns a row per
    document: ``doc_id``, ``n_features``, ``weight`` (thousandths), ``score`` and
    ``rank``, which counts from 1 over the ``percent`` of the documents of at least
    ``min_words`` words that are drawn, and is null for all others. The noise
    depends on ``seed`` and ``doc_id`` only, so reruns agree. Ties go to the smaller
    id. Null and empty texts have no features and weight 0. Rows that repeat an id
    share its noise; a null id counts as ''. An empty target leaves noise and the
    commonness of words to decide.
    """
    raw, wanted = feature_counts(docs, buckets), feature_counts(target, buckets)
    all_raw, all_wanted = int(raw.sum()) + buckets, int(wanted.sum()) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_wanted))) for s, t in zip(raw.tolist(), wanted.tolist(), strict=True)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Dictionary()
        for piece in text_pieces(batches):
            found, offsets, n_words = _features(piece, words, buckets)
            n = np.diff(offsets)
            weight = per_text(gains[found], offsets) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id").cast(pa.int64()), *map(pa.array, (n_words, n, weight))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    # Documents that take part come first, the best of them in front.
    turn = scored.withColumns({"short": F.col("n_words") < min_words, "behind": -F.col("score")})
    ranked = assign_ids(stored(turn, "weights"), order=("short", "behind", "doc_id", "n_features", "weight"))
    drawn = percent * ranked.where("not short").count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("new_id") <= drawn, F.col("new_id")).alias("rank"))
