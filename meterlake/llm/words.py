"""Words of whole text columns as NumPy arrays.

Spark hands a task its rows in Arrow batches. These helpers cut a batch into
pieces of a few megabytes of text and find and fingerprint all words of a piece
at once, on its UTF-8 bytes. All separators used here are ASCII, so bytes and
characters give the same words. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_PRIME = 0x9E3779B97F4A7C15
_SECOND_PRIME = 0xD6E8FEB86659FD93

#: Bytes of words that end at white space: all but space, tab, \n, \v, \f and \r.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of lower-cased words of letters and digits: 0-9, a-z and all of non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Texts(NamedTuple):
    """Rows of a batch: the bytes of all texts in a row, and where each text starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of all texts in a row; word ``i`` is ``data[starts[i]:ends[i]]``, text ``r`` has words ``offsets[r]:offsets[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut batches between rows into pieces of about ``size`` bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield Texts(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """The maximal runs of bytes marked in ``letters``, cut where a text ends."""
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def _powers(prime: int, length: int) -> np.ndarray:
    out = np.full(length, prime, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_PRIME)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_SECOND_PRIME)
    return values ^ (values >> np.uint64(32))


def span_fingerprints(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, prime: int = _PRIME) -> np.ndarray:
    """A 64-bit fingerprint of ``codes[start:end]`` for every span: equal sequences give equal values wherever they lie."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(prime, len(codes)), out=sums[1:])
    inverse = _powers(pow(prime, -1, 1 << 64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_fingerprints(data: np.ndarray, words: Words, seed: int = 7) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    return span_fingerprints(_byte_codes(seed)[data], words.starts, words.ends)


def windows(words: Words, length: int) -> np.ndarray:
    """First words of all runs of ``length`` consecutive words of one text."""
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    first = np.repeat(words.offsets[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return first + np.arange(counts.sum())


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[r]:offsets[r + 1]]``."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def covered(starts: np.ndarray, length: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in any of the runs ``start .. start + length - 1``."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def same_before(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an equal key occurs earlier in the same text, and whether one occurs anywhere else in it."""
    own = mix(keys + rows.astype(np.uint64) * np.uint64(_SECOND_PRIME))
    order = np.argsort(own, kind="stable")
    equal = own[order[1:]] == own[order[:-1]]
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = equal
    elsewhere[order[1:]] = equal
    elsewhere[order[:-1]] |= equal
    return earlier, elsewhere
