"""Quality classifier: a generalised additive model with pairwise interactions.

Each numeric feature of a text is cut into bins, and boosting visits the features
in turn, fitting a shallow tree of one feature to what is still unexplained. The
trees of a feature add up to one table with a value per bin; pairs of features
that explain what is left get two-dimensional tables the same way. A document's
score is the sum of the values of its bins, so the model can be read as plots.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import LOWER, NOT_SPACE, covered, find_words, per_text, same_before, span_fingerprints, text_pieces, windows, word_fingerprints

FEATURES = (
    "words", "word_length", "upper", "digits", "symbols", "marks", "bars", "non_ascii", "line_words",
    "distinct_words", "repeated_triples", "symbol_words", "upper_words", "short_words", "long_words",
)


def _bytes_of(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CLASSES = {"upper": _UPPER, "digits": _bytes_of("0123456789"), "symbols": _bytes_of("#*$%&<>=@^~_{}[]\\/+"), "marks": _bytes_of("!?"), "bars": _bytes_of("|"), "non_ascii": np.arange(256) > 127}


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features``, in the order of FEATURES: log of the word count, means and shares. All are 0 for null and empty texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            data, offsets = piece.data, piece.offsets
            words = find_words(data, offsets, NOT_SPACE)
            n_words, n_bytes = np.maximum(np.diff(words.offsets), 1), np.maximum(np.diff(offsets), 1)
            sizes, rows = words.ends - words.starts, words.rows
            codes = word_fingerprints(LOWER[data], words)
            first = windows(words, 3)
            again = first[same_before(span_fingerprints(codes, first, first + 3), rows[first])[1]]
            within = lambda marked: np.diff(np.concatenate(([0], np.cumsum(marked)))[np.stack((words.starts, words.ends))], axis=0)[0]
            of_words = {
                "word_length": sizes,
                "distinct_words": ~same_before(codes, rows)[0],
                "repeated_triples": covered(again, 3, len(codes)),
                "symbol_words": within(_CLASSES["symbols"][data] | _CLASSES["marks"][data]) > 0,
                "upper_words": within(_UPPER[data]) > 1,
                "short_words": sizes <= 3,
                "long_words": sizes > 12,
            }
            found = {name: per_text(x, words.offsets) / n_words for name, x in of_words.items()}
            found |= {name: per_text(marked[data], offsets) / n_bytes for name, marked in _CLASSES.items()}
            found["words"] = np.log1p(np.diff(words.offsets))
            found["line_words"] = np.diff(words.offsets) / (1 + per_text(data == 0x0A, offsets))
            table = np.stack([found[name] for name in FEATURES], axis=1).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * len(FEATURES), pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id").cast(pa.int64()), lists], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, features array<float>")


class AdditiveModel(NamedTuple):
    """Bin edges and value tables; ``start`` is the log-odds before any table."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, features[:, f], "right") for f, edges in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality, for each row of features."""
        bins = self.bins(features)
        total = np.full(len(features), self.start)
        for f, table in enumerate(self.tables):
            total += table[bins[f]]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree of binary cuts along a line of bins: the Newton step of its leaf for each bin."""
    gain = lambda s, w: s * s / (w + 1)
    if depth and len(slope) > 1:
        s, w = np.cumsum(slope), np.cumsum(weight)
        gains = gain(s[:-1], w[:-1]) + gain(s[-1] - s[:-1], w[-1] - w[:-1])
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > gain(s[-1], w[-1]) + 1e-9:
            return np.concatenate((_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)))
    return np.full(len(slope), slope.sum() / (weight.sum() + 1))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts a grid of bins once along the first feature, then each part along the second; and its gain."""
    best, values = -1.0, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        parts = [_tree(slope[part].sum(axis=0), weight[part].sum(axis=0), 1) for part in (slice(cut), slice(cut, None))]
        gain = float(parts[0] @ slope[:cut].sum(axis=0) + parts[1] @ slope[cut:].sum(axis=0))
        if gain > best:
            best, values = gain, np.concatenate((np.tile(parts[0], (cut, 1)), np.tile(parts[1], (len(slope) - cut, 1))))
    return values, best


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 60, pairs: int = 4, pair_rounds: int = 20, rate: float = 0.2) -> AdditiveModel:
    """Boost one table per feature, then tables of the ``pairs`` pairs that explain most of the rest."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    binned, total = model.bins(features), np.full(len(labels), model.start)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            step = rate * _tree(*slopes(binned[f], len(table)), depth=2)
            table += step
            total += step[binned[f]]
    grids = {(a, b): (len(model.tables[a]), len(model.tables[b])) for a, b in combinations(range(len(edges)), 2)}
    cells = lambda a, b: binned[a] * grids[a, b][1] + binned[b]
    tree = lambda a, b: _pair_tree(*(x.reshape(grids[a, b]) for x in slopes(cells(a, b), grids[a, b][0] * grids[a, b][1])))
    for pair in sorted(grids, key=lambda pair: -tree(*pair)[1])[:pairs]:
        model.pairs[pair] = np.zeros(grids[pair])
    for _ in range(pair_rounds):
        for pair, table in model.pairs.items():
            step = rate * tree(*pair)[0]
            table += step
            total += step[binned[pair[0]], binned[pair[1]]]
    return model


def labelled_sample(features: DataFrame, labels: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (``label``, 0 or 1) of at most ``limit`` documents, picked by a hash of the id."""
    known = labels.select("doc_id", "label").where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("features", "label").toPandas()
    return np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy(float)


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of all documents."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(table), pa.float64())], ["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double")
