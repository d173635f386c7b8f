"""The resampling draw against a plain version of it, on small texts made up here."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from meterlake.llm.resampling import Dictionary, joined_crc, resample
from tests.llm.test_operators import ODD, prose


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain_draw(texts, target):
    raw, wanted = (Counter(b for t in some for b in features(t)[1]) for some in (texts.values(), target))
    s, t = raw.total() + 10_000, wanted.total() + 10_000
    found = {}
    for i, text in texts.items():
        n_words, own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((raw[b] + 1) * t))) for b in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        found[i] = (n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    turn = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-found[i][3], i))
    ranks = {i: place for place, i in enumerate(turn[: 25 * len(turn) // 100], 1)}
    return {i: (n, weight, score, ranks.get(i)) for i, (_, n, weight, score) in found.items()}


@pytest.mark.parametrize("parts", [1, 5])
def test_draw_equals_a_plain_one(spark, documents, parts):
    texts = dict(enumerate([*ODD, "Été; l'eau—où? 12 B-c" * 9, "x" * 100_000 + " end", *[prose(i, i) for i in range(120)], *[prose(3, 40)] * 5]))
    target = [prose(i, 50) for i in range(3)] + [None, "", "Z9"]
    found = resample(documents(list(texts.items())).repartition(parts), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == plain_draw(texts, target)


def test_draw_from_nothing_and_of_null_ids(spark, documents):
    none = spark.createDataFrame([], "text string")
    assert resample(documents([]), none).count() == 0
    found = resample(documents([(None, prose(1, 30)), (4, prose(2, 30)), (4, prose(2, 30)), (5, None)]), none).collect()
    assert len(found) == 4 and [r["rank"] for r in found if r.doc_id == 5] == [None]


def test_crc_of_joined_texts():
    texts = [b"", b"a", b"some words", b"\xff" * 300, b"q" * 70_001]
    for first in texts:
        own = np.full(len(texts), zlib.crc32(first), np.uint32)
        found = joined_crc(own, np.array([zlib.crc32(t) for t in texts], np.uint32), np.array([len(t) for t in texts]))
        assert found.tolist() == [zlib.crc32(first + t) for t in texts]


def test_words_are_read_alike_whatever_the_dictionary_holds():
    data = np.frombuffer(b" one two  two one three on e " * 3, np.uint8)
    found = []
    for known in ([], [b"one"], [b"two", b"on", b"three"]):
        words = Dictionary(most=3)
        words.learn(known)
        found += [[x.tolist() for x in words.read(data)] for _ in range(2)]
    assert all(f == found[0] for f in found) and len(found[0][0]) == 21
