"""Packed sequences give every document back, on small texts made up here."""

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from meterlake.llm.packing import OpenSequences, pack_documents
from meterlake.llm.queries import ids_crc32
from tests.llm.test_operators import ODD, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# White space of all kinds between, before and after words, made up for the test.
SPACES = [" ", "  ", "\t", "\n\n", "\r\n", " ", "  ", "  ", "　　 ", "\x1c ", "\x85", "", "'s ", "…  ", "é ", "語 "]


def spaced(seed):
    draw = random.Random(seed)
    return "".join(draw.choice(["I'm", "naïve", "x9", "<|endoftext|>", "--", "日本", "a", ""]) + draw.choice(SPACES) for _ in range(60))


@pytest.mark.parametrize("parts", [1, 4])
def test_packed_documents_come_back_whole(documents, parts):
    texts = [*ODD, prose(1, 3000), *[prose(i, i % 90) for i in range(300)], *[spaced(i) for i in range(150)]]
    pieces = pack_documents(documents(texts).repartition(parts), VOCABULARY, end=1, length=256).select("*", ids_crc32("ids").alias("digest")).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [t for p in own for t in p.ids] == ids, text
        assert [p.start for p in own] == [sum(len(q.ids) for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert [p.digest for p in own] == [zlib.crc32(b"".join(t.to_bytes(4, "little") for t in p.ids)) for p in own]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + len(p.ids)
    total = sum(sequences.values())
    assert max(sequences.values()) <= 256 and len(sequences) * 256 < 1.08 * total


def test_packing_nothing_and_null_ids(documents):
    assert pack_documents(documents([]), VOCABULARY, end=1).count() == 0
    found = pack_documents(documents([(None, "a b"), (3, "a b"), (3, "a b")]), VOCABULARY, end=1).collect()
    assert sorted(p.doc_id or 0 for p in found) == [0, 3, 3] and len({p.sequence_id for p in found}) == 1


def test_fullest_sequence_closes_when_none_fits():
    opened = OpenSequences(10, 2)
    assert opened.add(6, ("a",)) == [] and opened.add(7, ("b",)) == []
    assert opened.add(4, ("c",)) == [(0, [("a",), ("c",)])], "the least room that holds it"
    assert opened.add(5, ("d",)) == [] and opened.add(8, ("e",)) == [(1, [("b",)])]
    assert [pieces for _, pieces in opened.rest()] == [[("e",)], [("d",)]]
