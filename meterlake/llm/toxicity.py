"""Toxicity: learning from confirmed toxic examples and unlabelled text.

Clean examples are never needed. The classifier is linear in the words that a
text contains and the stems that recur in it, and minimises the non-negative positive-unlabelled risk: unlabelled
text counts as clean, minus the part of that loss which toxic text of the known
class prior must cause. Where this difference falls below zero, the model has
begun to learn single examples, and the step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import ALPHANUMERIC, LOWER, Texts, Words, find_words, mix, per_text, same_before, text_pieces, word_fingerprints


STEM_BYTES = 6
STEM_SHARE = 150
TOXIC = 0.3  # score from which a document counts as toxic


class WordModel(NamedTuple):
    """Log-odds: ``bias`` plus the weight of each listed word that a text contains."""

    words: np.ndarray  # fingerprints, ascending
    weights: np.ndarray
    bias: float


def _distinct_words(piece: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's distinct words and recurring stems, and where each text's start.

    A stem is the first bytes of a word; it recurs if it begins one word in
    STEM_SHARE or more, so that a long text does not have every stem.
    """
    data = LOWER[piece.data]
    words = find_words(data, piece.offsets, ALPHANUMERIC)
    rows = words.rows
    codes = word_fingerprints(data, words)
    new = np.flatnonzero(~same_before(codes, rows)[0])
    long = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = word_fingerprints(data, Words(words.starts[long], words.starts[long] + STEM_BYTES, words.offsets), seed=8)
    _, first, times = np.unique(mix(stems + rows[long].astype(np.uint64)), return_index=True, return_counts=True)
    first = first[times * STEM_SHARE >= np.diff(words.offsets)[rows[long[first]]]]
    codes, rows = np.concatenate((codes[new], stems[first])), np.concatenate((rows[new], rows[long[first]]))
    order = np.argsort(rows, kind="stable")
    return codes[order], np.searchsorted(rows[order], np.arange(len(piece.offsets)))


def _word_lists(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a bounded number of documents, on the driver."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            codes, offsets = _distinct_words(piece)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes.view(np.int64)))], ["words"])

    lists = docs.select("text").mapInArrow(listed, "words array<long>").toArrow().column("words").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy().view(np.uint64), np.concatenate(([0], np.cumsum(sizes)))


def fit_positive_unlabelled(positive: tuple, unlabelled: tuple, prior: float, max_words: int = 1000, steps: int = 400, rate: float = 0.05) -> WordModel:
    """Minimise the non-negative risk over the words that set the positive texts apart.

    Each side is the distinct words of its texts in a row and where each text's
    words start.
    """
    n_positive, n_unlabelled = len(positive[1]) - 1, len(unlabelled[1]) - 1
    if not n_positive or not n_unlabelled:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    words, seen = np.unique(positive[0], return_counts=True)
    others, n = np.unique(unlabelled[0], return_counts=True)
    usual = np.zeros(len(words))
    at = np.minimum(np.searchsorted(others, words), max(len(others) - 1, 0))
    if len(others):
        usual = np.where(others[at] == words, n[at], 0) / n_unlabelled
    share = seen / n_positive
    apart = (share - usual) / np.sqrt((share + 1 / n_positive) / n_positive + usual / n_unlabelled)
    chosen = np.argsort(-apart, kind="stable")[:max_words]
    words = np.sort(words[chosen[(apart[chosen] > 3) & (seen[chosen] > 2)]])
    if not len(words):
        return WordModel(words, np.zeros(0), float(np.log(prior / (1 - prior))))

    def matrix(side: tuple) -> tuple[np.ndarray, np.ndarray, int]:
        at = np.minimum(np.searchsorted(words, side[0]), len(words) - 1)
        known = words[at] == side[0]
        rows = np.repeat(np.arange(len(side[1]) - 1), np.diff(side[1]))
        return at[known], rows[known], len(side[1]) - 1

    sides = matrix(positive), matrix(unlabelled)
    weights = np.zeros(len(words) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def slope(side: tuple, by_row: np.ndarray) -> np.ndarray:
        at, rows, size = side
        return np.append(np.bincount(at, by_row[rows], len(words)), by_row.sum()) / size

    for step in range(1, steps + 1):
        odds = [weights[-1] + np.bincount(rows, weights[at], size) for at, rows, size in sides]
        p, u = (1 / (1 + np.exp(-x)) for x in odds)
        clean_risk = np.logaddexp(0, odds[1]).mean() - prior * np.logaddexp(0, odds[0]).mean()
        clean = slope(sides[1], u) - prior * slope(sides[0], p)
        gradient = prior * slope(sides[0], p - 1) + clean if clean_risk >= 0 else -clean
        gradient[:-1] += 1e-4 * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return WordModel(words, weights[:-1], float(weights[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 6_000, max_unlabelled: int = 18_000) -> WordModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and unlabelled ``docs``.

    The class prior is the share of toxic documents among those labelled. At most
    ``max_toxic`` confirmed texts and ``max_unlabelled`` others are used, picked by
    a hash of their id. Without toxic examples every text gets the prior.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (toxic + 1) / (total + 2)
    pick = lambda ids, limit: F.broadcast(ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    confirmed = docs.join(pick(known.where("toxic = 1"), max_toxic), "doc_id", "left_semi")
    others = docs.join(pick(docs, max_unlabelled), "doc_id", "left_semi")
    return fit_positive_unlabelled(_word_lists(confirmed), _word_lists(others), prior)


def toxicity(model: WordModel, text: Column) -> Column:
    """Score of every whole text, 0 to 1, higher: likelier toxic; null and empty texts get the score of no words."""
    known, weights, bias = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for piece in text_pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            codes, offsets = _distinct_words(piece)
            values = np.zeros(len(codes))
            if len(known):
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                values = np.where(known[at] == codes, weights[at], 0)
            scores.append(1 / (1 + np.exp(-bias - per_text(values, offsets))))
        return pa.array(np.concatenate(scores))

    return score(text)
