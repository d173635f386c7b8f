"""Benchmark decontamination by multi-pattern search (Wu and Manber).

Every run of ten consecutive words of a benchmark item is a test string; an item
of fewer words is one test string. Documents are searched for all test strings
of one length at once: a table gives, for each block of words, how far the
search may skip because no test string has that block any nearer to its end.
Where the skip is zero, the block's bucket names the test strings that end with
it, and comparing all words confirms an occurrence.

The search runs over word fingerprints, many places of the text abreast. Test
strings are sent to the executors in portions of a fixed size, each searched on
its own, so a large benchmark needs no more memory than a small one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm.words import ALPHANUMERIC, LOWER, PIECE_BYTES, Words, covered, find_words, per_text, text_pieces, windows, word_fingerprints

SCHEMA = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
_TABLE_BITS = 18
_LANE = 64  # window positions that one search place handles


class Patterns(NamedTuple):
    """Test strings of one length, with their tables."""

    words: np.ndarray  # (patterns, length), word fingerprints
    items: np.ndarray  # the item of each
    block: int  # words in a block
    shifts: np.ndarray  # by block: words that can be skipped
    heads: np.ndarray  # by block: the first pattern that ends with it; patterns are sorted by it


def _blocks(words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Table entries of the blocks of ``size`` words that end at ``ends``."""
    code = words[ends]
    for back in range(1, size):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words[ends - back]
    return (code >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def build_patterns(words: np.ndarray, items: np.ndarray) -> Patterns:
    """Shift table and suffix buckets of test strings of equal length."""
    length = words.shape[1]
    block = min(2, length)
    flat, first = words.ravel(), np.arange(len(words)) * length
    shifts = np.full(1 << _TABLE_BITS, length - block + 1, np.uint8 if length < 200 else np.int64)
    for end in range(block - 1, length):
        np.minimum.at(shifts, _blocks(flat, first + end, block), length - 1 - end)
    suffix = _blocks(flat, first + length - 1, block)
    order = np.argsort(suffix, kind="stable")
    heads = np.searchsorted(suffix[order], np.arange((1 << _TABLE_BITS) + 1))
    return Patterns(words[order], items[order], block, shifts, heads)


def search(codes: np.ndarray, words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences: the first word of each and the pattern found there."""
    length = patterns.words.shape[1]
    # Each lane searches up to _LANE consecutive window starts of one text.
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    lanes = -(-counts // _LANE)
    text = np.repeat(np.arange(len(counts)), lanes)
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = words.offsets[text] + nth * _LANE
    stop = np.minimum(at + _LANE, words.offsets[text] + counts[text])
    found_at, found = [], []
    while len(at):
        entry = _blocks(codes, at + length - 1, patterns.block)
        skip = patterns.shifts[entry].astype(np.int64)
        hit = np.flatnonzero(skip == 0)
        if len(hit):
            head, tail = patterns.heads[entry[hit]], patterns.heads[entry[hit] + 1]
            sizes = tail - head
            place = np.repeat(at[hit], sizes)
            which = np.repeat(head - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            for offset in range(length):  # direct comparison, word by word
                same = codes[place + offset] == patterns.words[which, offset]
                place, which = place[same], which[same]
            found_at.append(place)
            found.append(which)
        at = at + np.maximum(skip, 1)
        live = at < stop
        at, stop = at[live], stop[live]
    none = np.zeros(0, np.int64)
    return np.concatenate(found_at or [none]), np.concatenate(found or [none])


def _test_strings(items: DataFrame, window: int, portion_bytes: int) -> Iterator[list[Patterns]]:
    """The items' test strings in portions of about ``portion_bytes`` of text."""

    def tables(ids: list, texts: list[str]) -> list[Patterns]:
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        by_length: dict[int, list] = {}
        at = 0
        for piece in text_pieces(iter([batch])):
            data = LOWER[piece.data]
            words = find_words(data, piece.offsets, ALPHANUMERIC)
            codes = word_fingerprints(data, words)
            for r in range(len(piece.offsets) - 1):
                own = codes[words.offsets[r] : words.offsets[r + 1]]
                if len(own):
                    runs = np.lib.stride_tricks.sliding_window_view(own, min(window, len(own)))
                    by_length.setdefault(runs.shape[1], []).append((runs, np.full(len(runs), at + r)))
            at += len(piece.offsets) - 1
        names = np.array([str(i) for i in ids], object)
        return [build_patterns(np.concatenate([r for r, _ in group]), names[np.concatenate([i for _, i in group])]) for group in by_length.values()]

    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id"), F.col("text")).where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= portion_bytes:
            yield tables(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield tables(ids, texts)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, portion_bytes: int = 4 << 20, keep: str = "doc_id") -> DataFrame:
    """Per document: the column ``keep``, words, words inside any occurrence, and the benchmark items that occur.

    ``items`` has ``item_id`` and ``text``. Words are runs of lower-cased letters,
    digits and non-ASCII characters. A document without words has no hits, and an
    item without words or with null text is never found. A null ``item_id`` reads
    'None'; items of equal id count once. Repeated documents each get a row.
    """
    portions = [docs.sparkSession.sparkContext.broadcast([tuple(patterns) for patterns in p]) for p in _test_strings(items, window, portion_bytes)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, size=PIECE_BYTES):
            data = LOWER[piece.data]
            words = find_words(data, piece.offsets, ALPHANUMERIC)
            codes, rows = word_fingerprints(data, words), words.rows
            hit = np.zeros(len(codes), bool)
            items_of: dict[int, set] = {}
            for portion in portions:
                for patterns in map(Patterns._make, portion.value):
                    at, which = search(codes, words, patterns)
                    if len(at):
                        hit |= covered(at, patterns.words.shape[1], len(codes))
                        for row, item in set(zip(rows[at].tolist(), patterns.items[which].tolist(), strict=True)):
                            items_of.setdefault(row, set()).add(item)
            names = [sorted(items_of.get(r, ())) for r in range(len(piece.offsets) - 1)]
            n_hit = per_text(hit, words.offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.rows.column(0),
                    pa.array(np.diff(words.offsets), pa.int64()),
                    pa.array(n_hit, pa.int64()),
                    pa.array([len(n) for n in names], pa.int64()),
                    pa.array([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names]),
                    pa.array(n_hit > 0),
                ],
                [keep, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
            )

    schema = StructType([docs.schema[keep], *StructType.fromDDL(SCHEMA)])
    return docs.select(keep, "text").mapInArrow(scan, schema)
