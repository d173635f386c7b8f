"""Collocations against plain counting, on small texts made up here."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from meterlake.llm.collocations import Summary, _dealt, _packed, _unpacked, find_collocations
from tests.llm.test_operators import ODD, prose


def plain(rows, threshold, most):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = {}
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= threshold}
        found = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        n = sum(c for p, c in own.items() if len(p) == 1)
        out |= {(lang, i): (p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)}
    return out


@pytest.mark.parametrize("parts", [1, 6])
def test_collocations_equal_plain_counting(spark, parts):
    draw = random.Random(4)
    phrases = ["New York", "as well as", "in order to win", "vis à vis", "of the", "of the sea", "x\x1cy z"]
    texts = ["".join(draw.choice([prose(draw.random(), 2, 40), *phrases]) + draw.choice([" ", "  ", "\t", ". ", ", ", "\n", " \x0b"]) for _ in range(60)) for _ in range(120)]
    rows = [(draw.choice(["en", "fr", None, "und"]), t) for t in [*texts, *ODD, *ODD]]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string").repartition(parts)
    for most in (2000, 7):
        found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in find_collocations(docs, most=most).collect()}
        assert found == plain(rows, 30, most) and len(found) > 20


def test_collocations_of_nothing(documents):
    assert find_collocations(documents([])).count() == 0
    assert find_collocations(documents(ODD[:5])).count() == 0


def test_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(2)
    keys = np.concatenate([np.repeat(np.arange(200), 30), np.repeat(np.arange(200, 400), 29), np.arange(1000, 30_000), np.full(9000, 7)]).astype(np.uint64)
    draw.shuffle(keys)
    summary = Summary(threshold=30, capacity=len(keys) // 30 + 1)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
        assert summary.lost < 30
    assert set(range(200)) <= set(summary.frequent().tolist()) and len(summary.keys) <= summary.capacity


def test_counts_of_keys_take_little_room():
    draw = np.random.default_rng(3)
    keys, width = draw.integers(0, 1 << 39, 1 << 19, dtype=np.uint64), (1 << 39) // 16
    keys[::3] = keys[0]
    expected = dict(zip(*np.unique(keys, return_counts=True), strict=True))
    tracemalloc.start()
    stored = [(part, _packed(np.diff(own, prepend=np.uint64(0))), _packed(counts)) for part, own, counts in _dealt(keys, width)]
    room = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert room < 2 * keys.nbytes and sum(len(k) + len(n) for _, k, n in stored) < 8 * len(expected)
    found = {}
    for part, gaps, counts in stored:
        own = np.cumsum(_unpacked(gaps), dtype=np.uint64)
        assert set((own // np.uint64(width)).tolist()) == {part}
        found |= dict(zip(own, _unpacked(counts), strict=True))
    assert found == expected
