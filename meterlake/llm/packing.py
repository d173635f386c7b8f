"""Packing tokenized documents into training sequences of fixed length.

Each task packs its documents as they come. It keeps a fixed number of sequences
open; the end of a document, after its full sequences, goes into the open one with
the least room that still holds it. If none does, the fullest is closed and a new
one begins. What is open when a task ends is gathered from all tasks and packed
once more, longest pieces first, so few sequences stay short. No document is cut
but for those longer than a sequence.

Texts are tokenized word by word: byte-level tokenizers never join a word with the
white space or mark after it, so equal words give equal tokens, and a task tokenizes
each distinct word once.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import stored
from meterlake.llm.words import NOT_SPACE, Texts, Words, find_words, text_pieces, word_fingerprints

# How byte-level tokenizers of this kind split a text before they join bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_OTHER = ~_PLAIN
_OTHER[0x80:] = False

PIECE = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"
NAMES = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]


def _spans(piece: Texts) -> Words:
    """Cut all texts where a token always ends: after ASCII letters and digits, and before white space.

    A cut after a character that might be white space beyond ASCII is left out.
    """
    data, offsets = piece.data, piece.offsets
    if not len(data):
        return Words(offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64))
    before, after = data[:-1], data[1:]
    unsure = np.zeros(len(after), bool)
    unsure[1:] |= before[:-1] == 0xC2
    unsure[2:] |= (before[:-2] >= 0xE1) & (before[:-2] <= 0xE3)
    cuts = (_PLAIN[before] & _OTHER[after]) | (NOT_SPACE[before] & ~NOT_SPACE[after] & ~unsure)
    cuts = np.concatenate((cuts, [True]))
    cuts[offsets[offsets > 0] - 1] = True
    ends = np.flatnonzero(cuts) + 1
    starts = np.concatenate(([0], ends[:-1]))
    return Words(starts, ends, np.searchsorted(starts, offsets))


def _tokenizer(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})


class WordTokens:
    """Token ids of words, tokenized when first met and kept up to a fixed number of words."""

    def __init__(self, ranks: str, most: int = 500_000):
        self.tokenizer, self.most = _tokenizer(ranks), most
        self.clear()

    def clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def of(self, piece: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's start and end."""
        spans = _spans(piece)
        keys = word_fingerprints(piece.data, spans)
        order = np.argsort(keys)
        new = np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))[: len(keys)]
        word = np.zeros(len(keys), np.int64)
        word[order] = np.cumsum(new) - 1
        first = order[new]
        keys = keys[first]
        if len(self.keys) > self.most:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        unknown = np.ones(len(keys), bool)
        unknown[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != keys[at < len(self.keys)]
        if unknown.any():
            text, encode = piece.data.tobytes(), self.tokenizer.encode_ordinary
            found = [encode(text[a:b].decode()) for a, b in zip(spans.starts[first[unknown]].tolist(), spans.ends[first[unknown]].tolist(), strict=True)]
            place = len(self.starts) - 1 + np.arange(len(found))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found])))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32)))
            self.keys, self.place = np.insert(self.keys, at[unknown], keys[unknown]), np.insert(self.place, at[unknown], place)
            at = np.searchsorted(self.keys, keys)
        place = self.place[at][word]
        starts = self.starts[place]
        length = self.starts[place + 1] - starts
        ends = np.concatenate(([0], np.cumsum(length)))
        return self.ids[np.repeat(starts - ends[:-1], length) + np.arange(ends[-1])], ends[spans.offsets]


class OpenSequences:
    """A fixed number of sequences with room left, filled best fit."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.rooms: list[tuple[int, int]] = []  # room and name, ascending
        self.pieces: dict[int, list[tuple]] = {}
        self.next = 0

    def add(self, size: int, piece: tuple) -> list[tuple[int, list[tuple]]]:
        """Place a piece; returns the sequences that this closes."""
        closed = []
        at = bisect_left(self.rooms, (size, -1))
        if at < len(self.rooms):
            room, name = self.rooms.pop(at)
        else:
            if len(self.rooms) == self.most:
                closed.append(self._close(self.rooms.pop(0)[1]))
            room, name = self.length, self.next
            self.next += 1
            self.pieces[name] = []
        self.pieces[name].append(piece)
        if room > size:
            insort(self.rooms, (room - size, name))
        else:
            closed.append(self._close(name))
        return closed

    def _close(self, name: int) -> tuple[int, list[tuple]]:
        return name, self.pieces.pop(name)

    def rest(self) -> list[tuple[int, list[tuple]]]:
        return [self._close(name) for _, name in self.rooms]


def _batch(sequences: list[tuple[int, list[tuple]]], first: int) -> pa.RecordBatch:
    """Rows of pieces (doc_id, start, ids, doc_tokens), each with its sequence and its place there."""
    rows = [(*piece, first + name) for name, pieces in sequences for piece in pieces]
    doc_id, start, ids, total, sequence = zip(*rows, strict=True) if rows else ((),) * 5
    sizes = np.array([len(i) for i in ids], np.int64)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    opens = np.cumsum([0, *(len(pieces) for _, pieces in sequences)])
    offset = ends[:-1] - np.repeat(ends[opens[:-1]], np.diff(opens))
    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), tokens, pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset)], NAMES)


def pack_documents(docs: DataFrame, ranks: str, end: int, length: int = 2048, most_open: int = 256) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``length``.

    ``ranks`` is the file of a byte-level tokenizer (a token and its id on each line)
    that all executors can read; ``end`` is an id put after each document. Returns a row per piece of a document:
    ``doc_id``, ``start`` (its document's ids before it), ``ids``, ``doc_tokens`` (of
    the whole document), ``sequence_id`` and ``offset`` (its place in the sequence).
    A null text counts as empty and gives ``end`` alone. Every row is packed, also
    repeated ones and those of null id; no rows give no sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, opened, first = WordTokens(ranks), OpenSequences(length, most_open), TaskContext.get().partitionId() << 32
        for piece in text_pieces(batches):
            ids, offsets = words.of(piece)
            closed = []
            for doc_id, a, b in zip(piece.rows.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.int32(end))
                for start in range(0, len(own), length):
                    closed += opened.add(len(part := own[start : start + length].copy()), (doc_id, start, part, len(own)))
            yield marked(_batch(closed, first), False)
        yield marked(_batch(opened.rest(), first), True)

    def marked(rows: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
        return rows.append_column("open", pa.array(np.full(len(rows), is_open)))

    packed = stored(docs.select("doc_id", "text").mapInArrow(pack, f"{PIECE}, open boolean"), "packed")
    left = packed.where("open").withColumn("size", F.size("ids"))
    # As many tasks as keep all their sequences open until the end.
    tasks = (left.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // (length * 16 * most_open)) + 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, first = OpenSequences(length, 64 * most_open), TaskContext.get().partitionId() << 32 | 1 << 62
        for batch in batches:
            tokens, closed = batch.column("ids"), []
            values, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            for i, (doc_id, start, total) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens")), strict=True)):
                closed += opened.add(offsets[i + 1] - offsets[i], (doc_id, start, values[offsets[i] : offsets[i + 1]].copy(), total))
            yield _batch(closed, first)
        yield _batch(opened.rest(), first)

    dealt = left.repartition(tasks, "sequence_id", "offset").sortWithinPartitions(F.desc("size"), "sequence_id", "offset")
    return packed.where("not open").drop("open").unionByName(dealt.select("doc_id", "start", "ids", "doc_tokens").mapInArrow(merge, PIECE))
