"""Language identification by rank-order profiles.

A profile lists a text's most frequent letter n-grams by rank. A document gets
the language whose profile is nearest by out-of-place distance: the sum, over the
document's n-grams, of how far their ranks in the two profiles lie apart.
N-grams are of one to three bytes of lower-cased words with their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.words import LOWER, Texts, text_pieces

SCHEMA = "doc_id long, lang_pred string, score double"
UNKNOWN = "und"
GRAMS = 1 << 14
_LETTERS = LOWER.copy()
_LETTERS[[x for x in range(128) if not chr(x).isalpha()]] = 0x20


def _grams(piece: Texts) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that end at each byte, by order (-1: none there), and the bytes of letters."""
    data = _LETTERS[piece.data].astype(np.int64)
    letter = data != 0x20
    start = np.zeros(len(data) + 1, bool)
    start[piece.offsets] = True
    out = np.full((3, len(data)), -1)
    out[0][letter] = data[letter]
    before = np.concatenate(([0x20], data[:-1])) if len(data) else data
    before[start[:-1]] = 0x20
    pair = letter | (before != 0x20)
    out[1][pair] = (((before * 256 + data)[pair] * 40503) & 0xFFFF) % 4032 + 256
    two = np.concatenate(([0x20], before[:-1])) if len(data) else data
    two[start[:-1]] = 0x20
    triple = (before != 0x20) & (letter | (two != 0x20))
    out[2][triple] = ((((two * 256 + before) * 256 + data)[triple] * 0x9E3779B1) & 0xFFFFFFFF) % (GRAMS - 4288) + 4288
    return out, letter


def learn_profiles(docs: DataFrame, size: int = 300) -> DataFrame:
    """The ``size`` most frequent n-grams of each language in ``lang``, ranked from 0; counted over all given documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for piece in text_pieces(batches):
            grams, _ = _grams(piece)
            langs = piece.rows.column("lang").dictionary_encode()
            own = np.repeat(langs.indices.to_numpy(), np.diff(piece.offsets))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                chosen = grams[:, own == i]
                counts[lang] = counts.get(lang, 0) + np.bincount(chosen[chosen >= 0], minlength=GRAMS)
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])], ["lang", "gram", "n"])

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1)
    return ranked.where(F.col("rank") < size).select("lang", "gram", "rank")


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = 300) -> DataFrame:
    """Predict each document's language from its whole text.

    ``profiles`` comes from ``learn_profiles``. The score is 1 for equal profiles
    and 0 where no n-gram is shared. Null texts, texts without a letter, and all
    texts if no language was learnt are 'und' with score 0. Of equally near
    languages the first by name is taken.
    """
    rows = profiles.toPandas()  # `size` rows a language
    langs = sorted(rows["lang"].unique())
    ranks = np.full((len(langs), GRAMS), size, np.int32)
    ranks[np.searchsorted(langs, rows["lang"]) if langs else [], rows["gram"].astype(int)] = rows["rank"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            grams, letter = _grams(piece)
            names, scores = [], []
            for r, (a, b) in enumerate(zip(piece.offsets[:-1], piece.offsets[1:], strict=True)):
                plain = letter[a:b] & (piece.data[a:b] < 128)
                if not langs or not (plain.any() or any(map(str.isalpha, piece.rows.column("text")[r].as_py() or ""))):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                own = grams[:, a:b]
                n = np.bincount(own[own >= 0], minlength=GRAMS)
                used = np.flatnonzero(n)
                top = used[np.argsort(-n[used], kind="stable")[:size]]
                apart = np.abs(ranks[:, top] - np.arange(len(top)))
                apart[ranks[:, top] == size] = size
                distance = apart.sum(axis=1)
                best = int(distance.argmin())
                names.append(langs[best])
                scores.append(1 - distance[best] / (size * len(top)))
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, SCHEMA)
