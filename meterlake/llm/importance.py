"""Quality rules: how much likelier a text is under a trusted domain than under the raw corpus.

Both domains are multinomials over byte n-grams hashed into a fixed number of
buckets. A document's score is the mean log-likelihood ratio of its n-grams, so
long and short texts compare; every document is kept or dropped by the same
threshold. Simple counts of symbols and repetition sort out broken texts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.membership import is_likely
from meterlake.llm.tables import summed
from meterlake.llm.words import NOT_SPACE, Texts, covered, find_words, per_text, same_before, span_fingerprints, text_pieces, windows, word_fingerprints

SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, kept boolean"
BUCKETS = 1 << 16
_GRAM = 3
_PRIOR = 1000  # n-grams of the raw corpus added to the trusted ones
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _gram_buckets(piece: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each n-gram, and where each text's n-grams start and end."""
    data = piece.data.astype(np.uint32)
    if len(data) < _GRAM:
        return np.zeros(0, np.int64), np.zeros(len(piece.offsets), np.int64)
    code = data[: len(data) - _GRAM + 1].copy()
    for i in range(1, _GRAM):
        code |= data[i : len(data) - _GRAM + 1 + i] << np.uint32(8 * i)
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inside = np.ones(len(code) + _GRAM, bool)
    for i in range(1, _GRAM):  # n-grams that reach into the next text
        last = piece.offsets[1:] - i
        inside[last[last >= 0]] = False
    inside = inside[: len(code)]
    kept = np.concatenate(([0], np.cumsum(inside)))
    return code[inside], kept[np.minimum(piece.offsets, len(code))]


def gram_counts(docs: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's n-grams over all documents and over those whose id is in ``trusted`` (unique ids)."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(2 * BUCKETS, np.int64)
        for piece in text_pieces(batches):
            code, offsets = _gram_buckets(piece)
            chosen = np.repeat(piece.rows.column("trusted").to_numpy(zero_copy_only=False), np.diff(offsets))
            total += np.bincount(code + BUCKETS * chosen, minlength=2 * BUCKETS)
        return total

    # Trusted documents come a second time, and only they are shuffled, whatever their number.
    ids = trusted.select("doc_id")
    likely = docs.select("doc_id", "text").where(is_likely(ids.toDF("node"), F.col("doc_id")))
    chosen = likely.join(ids.hint("shuffle_hash"), "doc_id").select("text", F.lit(True).alias("trusted"))
    total = summed(docs.select("text", F.lit(False).alias("trusted")).union(chosen), count)
    return total[:BUCKETS], total[BUCKETS:]


def rate_documents(docs: DataFrame, trusted: DataFrame, threshold: float = -0.05) -> DataFrame:
    """Text counts, the ratio, and whether each document is kept.

    ``trusted`` names good documents by ``doc_id``; the trusted domain is counted
    over all of them, the raw domain over all documents. Null and empty texts have no words,
    ratio 0 and fail; a document also fails with under 50 words or with more than
    half its words in repeated three-word windows. If no document is trusted, all
    ratios are 0 and the threshold decides alike for all.
    """
    weights = np.zeros(BUCKETS)
    raw, good = gram_counts(docs, trusted.select("doc_id").distinct())
    if good.any():
        used = np.flatnonzero(raw)
        share = raw[used] / raw.sum()
        weights[used] = np.log((good[used] + _PRIOR * share) / (good.sum() + _PRIOR) / share)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            data, offsets = piece.data, piece.offsets
            words = find_words(data, offsets, NOT_SPACE)
            n_words = np.diff(words.offsets)
            letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            word_chars = per_text(letters[words.ends] - letters[words.starts], words.offsets)

            breaks = np.flatnonzero(data == 0x0A)
            ends = np.sort(np.concatenate((breaks, offsets[1:])), kind="stable")
            line_offsets = np.concatenate(([0], np.cumsum(np.diff(np.searchsorted(breaks, offsets)) + 1)))
            line_rows = np.repeat(np.arange(len(offsets) - 1), np.diff(line_offsets))
            starts = np.zeros(len(ends), np.int64)
            starts[1:] = ends[:-1] + 1
            starts[line_offsets[:-1]] = offsets[:-1]
            worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
            lines = span_fingerprints(data.astype(np.uint64) + np.uint64(1), starts, ends)
            repeated = np.zeros(len(ends), bool)
            repeated[worded] = same_before(lines[worded], line_rows[worded])[0]

            first = windows(words, 3)
            triples = span_fingerprints(word_fingerprints(data, words), first, first + 3)
            again = first[same_before(triples, words.rows[first])[1]]
            n_repeat = per_text(covered(again, 3, len(words.starts)), words.offsets)

            code, grams = _gram_buckets(piece)
            ratio = per_text(weights[code], grams) / np.maximum(np.diff(grams), 1)
            failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
            columns = [n_words, word_chars, per_text(_SYMBOL[data], offsets), per_text(repeated, line_offsets), n_repeat]
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns), pa.array(failed), pa.array(ratio), pa.array(~failed & (ratio >= threshold))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept"],
            )

    return docs.select("doc_id", "text").mapInArrow(rate, SCHEMA)
