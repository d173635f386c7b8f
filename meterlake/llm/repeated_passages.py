"""Removing passages that repeat across documents, found by recompression.

Recompression rewrites every text round by round: a run of one word becomes one
symbol, then neighbouring symbols of two classes become one, with names and
classes that depend on content alone. Equal passages therefore get equal symbols
inside, wherever they stand, and only their borders differ. For each symbol we
know the words that decided it; that stretch of words is an anchor.

1. Anchors are counted over the whole corpus. A window that holds an anchor
   found nowhere else is itself found nowhere else, which settles most of the
   text at a fraction of an entry per word.
2. The remaining windows are compared in full, and the earliest one stays.

Documents are placed in chunks of bounded size. A chunk sends each distinct name
once, packed by bucket, and gets back the names that other chunks have too; so a
passage in very many documents costs one entry per chunk, never per pair. Names
are 64-bit fingerprints: two different windows are taken for equal about once in
10^19 comparisons.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import NOT_SPACE, Texts, Words, covered, find_words, mix, per_text, span_fingerprints, text_pieces, windows, word_fingerprints

_OUTSIDE = 1 << 40  # reaches beyond any window
_ROUNDS = 4


class _Symbols(NamedTuple):
    """A text's symbols in order: name, text, and the words ``low`` to ``high - 1`` that decided each."""

    name: np.ndarray
    row: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _neighbours(s: _Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the next symbol is of the same text, and how far back and on the neighbours were decided."""
    joined = s.row[1:] == s.row[:-1]
    back, on = np.full(len(s.name), -_OUTSIDE), np.full(len(s.name), _OUTSIDE)
    back[1:][joined] = s.low[:-1][joined]
    on[:-1][joined] = s.high[1:][joined]
    return np.append(joined, False), back, on


def _name_runs(s: _Symbols) -> _Symbols:
    """Name each run of one symbol by the symbol and its length."""
    joined, back, on = _neighbours(s)
    first = np.ones(len(s.name), bool)
    first[1:] = ~(joined[:-1] & (s.name[1:] == s.name[:-1]))
    first = np.flatnonzero(first)
    last = np.append(first[1:], len(s.name)) - 1
    length = (last - first + 1).astype(np.uint64)
    return _Symbols(np.where(length > 1, mix(s.name[first] + length), s.name[first]), s.row[first], back[first], on[last])


def _name_pairs(s: _Symbols, number: int) -> _Symbols:
    """Join each symbol of the left class to a following one of the right class; a bit of the name decides the class."""
    joined, back, on = _neighbours(s)
    right = (mix(s.name + np.uint64(number)) >> np.uint64(63)).astype(bool)
    pair = np.append(~right[:-1] & right[1:], False) & joined
    second = np.append(False, pair[:-1])
    # A symbol that stays alone does so because of the neighbour it might have joined.
    low, high = np.where(right & ~second, back, s.low), np.where(right | pair, s.high, on)
    first = np.flatnonzero(~second)
    end = first + pair[first]
    return _Symbols(np.where(pair[first], mix(s.name[first] * np.uint64(3) + s.name[end]), s.name[first]), s.row[first], low[first], high[end])


def find_anchors(codes: np.ndarray, words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every anchor that fits into a window."""
    at = np.arange(len(codes))
    symbols = _name_runs(_Symbols(codes, words.rows, at, at + 1)) if len(codes) else _Symbols(codes, at, at, at)
    for number in range(_ROUNDS):
        if len(symbols.name):
            symbols = _name_pairs(symbols, number)
    fits = symbols.high - symbols.low <= window
    return symbols.low[fits], symbols.high[fits]


class _Chunk:
    """The documents of a chunk in order of their ids, and their words."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("doc_id").combine_chunks()
        pieces = list(text_pieces(iter(table.to_batches()), size=1 << 40))
        self.piece: Texts = pieces[0]
        self.words = find_words(self.piece.data, self.piece.offsets, NOT_SPACE)
        self.codes = word_fingerprints(self.piece.data, self.words)

    def window_names(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        first = windows(self.words, window)
        return first, span_fingerprints(self.codes, first, first + window)


def _packed(chunk: int, buckets: int, names: np.ndarray, docs: np.ndarray) -> pa.Table:
    """One row per bucket with its names and their first documents."""
    bucket = (names % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, docs, bucket = names[order], docs[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist() + [len(bucket)]
    spans = list(zip(cuts[:-1], cuts[1:], strict=True)) if len(bucket) else []
    return pa.table(
        {
            "bucket": pa.array([bucket[a] for a, _ in spans], pa.int64()),
            "chunk": pa.array([chunk] * len(spans), pa.int64()),
            "names": pa.array([names[a:b].tobytes() for a, b in spans], pa.binary()),
            "docs": pa.array([docs[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


_PACKED = "bucket long, chunk long, names binary, docs binary"


def _shared_names(packed: DataFrame, spare_first: bool) -> DataFrame:
    """For each chunk the names that others have too; the chunk of the first document is left out if ``spare_first``."""

    def match(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table.column("names").to_pylist()]
        names, chunks = np.concatenate(parts), np.repeat(table.column("chunk").to_numpy(), [len(p) for p in parts])
        docs = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("docs").to_pylist()]) if spare_first else chunks
        order = np.lexsort((chunks, docs, names))
        names, chunks = names[order], chunks[order]
        equal = names[1:] == names[:-1]
        shared = np.append(False, equal) if spare_first else np.append(False, equal) | np.append(equal, False)
        names, chunks = names[shared], chunks[shared]
        order = np.argsort(chunks, kind="stable")
        names, chunks = names[order], chunks[order]
        cuts = np.flatnonzero(np.diff(chunks, prepend=-1)).tolist() + [len(chunks)]
        spans = list(zip(cuts[:-1], cuts[1:], strict=True)) if len(chunks) else []
        return pa.table({"chunk": pa.array([chunks[a] for a, _ in spans], pa.int64()), "names": pa.array([names[a:b].tobytes() for a, b in spans], pa.binary())})

    return packed.groupBy("bucket").applyInArrow(match, "chunk long, names binary")


def _held(names: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Which names are in the replies."""
    known = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in replies.column("names").to_pylist()] or [np.zeros(0, np.uint64)]))
    if not len(known):
        return np.zeros(len(names), bool)
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def remove_repeats(docs: DataFrame, window: int = 20, chunk_bytes: int = 4 << 20) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which also starts earlier.

    Earlier means in a document of smaller id, or before it in the same document.
    Windows are judged on the input. Returns ``doc_id``, ``n_words``, ``n_removed``
    and ``text``, the words left with one space between them. Null and empty texts
    give an empty text. Null ids come last; rows of equal id come in a fixed order.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = size // chunk_bytes + 1
    placed = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        names = np.unique(span_fingerprints(chunk.codes, *find_anchors(chunk.codes, chunk.words, window)))
        return _packed(key[0].as_py(), chunks, names, np.zeros(len(names), np.int64))

    def open_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return _packed(0, chunks, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        chunk = _Chunk(table)
        low, high = find_anchors(chunk.codes, chunk.words, window)
        names = span_fingerprints(chunk.codes, low, high)
        _, own, times = np.unique(names, return_inverse=True, return_counts=True)
        single = ~(_held(names, replies) | (times[own] > 1))
        low, high = low[single], high[single]
        first, names = chunk.window_names(window)
        if len(low):  # windows around an anchor that occurs once are settled
            at = np.searchsorted(low, first)
            settled = (at < len(low)) & (high[np.minimum(at, len(low) - 1)] <= first + window)
            first, names = first[~settled], names[~settled]
        names, at = np.unique(names, return_index=True)
        ids = chunk.piece.rows.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        return _packed(key[0].as_py(), chunks, names, ids[chunk.words.rows[first[at]]])

    def strip(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
        chunk = _Chunk(table)
        first, names = chunk.window_names(window)
        again = np.ones(len(names), bool)
        again[np.unique(names, return_index=True)[1]] = False
        removed = covered(first[again | _held(names, replies)], window, len(chunk.codes))
        return pa.table(
            {
                "doc_id": chunk.piece.rows.column("doc_id").cast(pa.int64()),
                "n_words": pa.array(np.diff(chunk.words.offsets), pa.int64()),
                "n_removed": pa.array(per_text(removed, chunk.words.offsets), pa.int64()),
                "text": _joined(chunk.piece, chunk.words, ~removed),
            }
        )

    known = _shared_names(placed.groupBy("chunk").applyInArrow(anchors, _PACKED), spare_first=False)
    tested = placed.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(open_windows, _PACKED)
    later = _shared_names(tested, spare_first=True)
    return placed.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(strip, "doc_id long, n_words long, n_removed long, text string")


def _joined(piece: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    rows, ends = words.rows[kept], words.ends[kept]
    edges = np.zeros(len(piece.data) + 1, np.int64)
    edges[words.starts[kept]] += 1
    edges[ends] -= 1
    chosen, data = np.cumsum(edges[:-1]) > 0, piece.data.copy()
    gaps = ends[:-1][rows[1:] == rows[:-1]]  # another kept word follows, so white space does
    data[gaps] = 0x20
    chosen[gaps] = True
    offsets = np.concatenate(([0], np.cumsum(chosen)))[piece.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[chosen]))
