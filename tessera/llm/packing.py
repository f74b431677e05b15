"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. How pieces are
combined depends on their lengths alone, so the plan is made on the number of
pieces of each length: a table no larger than a sequence is long, whatever the
size of the corpus. A sequence starts with the longest piece left, and indexes of
lengths and of the sums of two and three lengths find pieces that fill its gap
exactly. A combination is used for as many sequences as there are pieces for it.
Where nothing fits exactly, the longest piece that fits goes in. Spark numbers the
pieces of each length, and a piece's number tells its place in the plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import byte_letters
from tessera.session import stored

#: Encoded words that a worker keeps for its next texts.
CACHED_WORDS = 500_000

#: Lower-case letters and numbers of Latin text, and the units that its words split into.
_LETTERS, _NUMBERS = "a-zªµºß-öø-ʯ", "0-9²³¹¼-¾"
_UNITS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}\x85\xa0]+")


class WordTokens(dict):
    """Token ids of words, as bytes, under a tokenizer that drops white space and lower-cases.

    Such a tokenizer never joins what ASCII white space parts, so each word is
    encoded once. It splits words into units: runs of letters, single numbers, runs
    of other characters, and endings such as 's. Words share the units that they
    have in common. Only words with special tokens or with characters beyond the
    Latin ones, which may have to be composed first, go through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unit = self._tokenizer.model.tokenize
        self._packed = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size() + 1)]
        self._letters = {b: letter for letter, b in byte_letters().items()}
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = re.compile("|".join(["[^\0-\u0233]", *special])).search

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # of bytes: ASCII letters only
            small = word.lower()
            if small != word:
                found = self[word] = self[small]
                return found
            ids = [t.id for t in self._unit(word.decode())]
        elif word[:-1].isalpha() and word[-1:] in b".,;:!?":
            found = self[word] = self[word[:-1]] + self[word[-1:]]
            return found
        elif self._whole(text := word.decode()):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            units = _UNITS.findall(text.lower())
            if len(units) != 1:
                found = self[word] = b"".join([self[u.encode()] for u in units])
                return found
            ids = [t.id for t in self._unit(units[0].encode().decode("latin-1").translate(self._letters))]
        found = self[word] = b"".join([self._packed[i] for i in ids])
        return found

    def encode(self, text: bytes) -> bytes:
        """Token ids of a whole text, four bytes each, lowest byte first."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _load(path: str) -> WordTokens:
    return WordTokens(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document's tokens end with ``end_id``, so a null or empty text is one piece
    of one token. ``ids_crc32`` is the checksum of the piece's ids as 32-bit numbers.
    Also returns ``part`` and ``place``: the task, and the number of earlier pieces
    of the same length in it.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = _load(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row, piece, start, length, place, crc = [], [], [], [], [], []
            for k, value in enumerate(batch.column(1).cast(pa.large_binary())):
                ids = words.encode(value.as_py() or b"") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at:at + 4 * capacity]
                    size = len(cut) // 4
                    row.append(k), piece.append(n), start.append(at // 4), length.append(size), place.append(seen[size]), crc.append(crc32(cut))
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc)),
                 pa.array([part] * len(row), pa.int32()), pa.array(place, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, place long")


class LengthIndex:
    """Lengths of which pieces are left, and how often each sum of two of them can be made."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.single = self.counts > 0
        self.single[0] = False
        self.pairs = np.zeros(len(counts), np.int64)
        for length in np.flatnonzero(self.single):
            self.pairs[2 * length:][:1] += self.counts[length] > 1
            self.pairs[length + 1:2 * length] += self.single[1:length][:max(len(counts) - length - 1, 0)]

    def take(self, length: int, number: int = 1) -> None:
        """Use up pieces of one length."""
        before = self.counts[length]
        self.counts[length] = after = before - number
        if before > 1 >= after:
            self.pairs[2 * length:][:1] -= 1
        if before > 0 == after:
            self.single[length] = False
            self.pairs[length:] -= self.single[:len(self.single) - length]

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths with this sum, as unequal as can be; none if there are no such pieces."""
        if total < 2 or not self.pairs[total]:
            return ()
        long = np.arange(total - 1, (total - 1) // 2, -1)
        fits = self.single[long] & self.single[total - long]
        if total % 2 == 0 and self.counts[total // 2] < 2:
            fits[-1] = False
        return int(long[np.argmax(fits)]), int(total - long[np.argmax(fits)])

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths of pieces that fill a gap; none if there are no such pieces."""
        if self.single[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = np.arange(gap - 2, 0, -1)
        for length in first[self.single[first] & (self.pairs[gap - first] > 0)].tolist():
            rest = self.pair(gap - length)
            if all(self.counts[x] >= (length, *rest).count(x) for x in rest):
                return (length, *rest)
        return ()

    def longest(self, most: int) -> int:
        """The longest length up to a limit of which a piece is left, or zero."""
        found = np.flatnonzero(self.single[:most + 1])
        return int(found[-1]) if len(found) else 0


def plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, longest first, and the number of such sequences.

    ``counts[n]`` is the number of pieces of length n, up to ``capacity``. Each
    entry uses up a length but for less than one sequence's worth, so the plan's
    size is bounded by the capacity.
    """
    left, found = LengthIndex(counts), []
    while length := left.longest(capacity):
        lengths, gap = [], capacity
        while length:
            lengths.append(length)
            left.take(length)
            gap -= length
            if gap and (fill := left.exact(gap)):
                lengths += fill
                for x in fill:
                    left.take(x)
                gap = 0
            length = left.longest(gap)
        lengths.sort(reverse=True)
        each = {x: len(list(same)) for x, same in groupby(lengths)}
        more = min(int(left.counts[x]) // k for x, k in each.items())
        if more:
            for x, k in each.items():
                left.take(x, more * k)
        found.append((lengths, more + 1))
    return found


def _places(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where runs of pieces go: first piece (numbered by length), pieces per sequence, first sequence, offset.

    Runs are ordered by their first piece.
    """
    taken, sequence, runs = np.cumsum(counts) - counts, 0, []
    for lengths, number in plan(counts, capacity):
        offset = 0
        for length, same in groupby(lengths):
            each = len(list(same))
            runs.append((taken[length], each, sequence, offset))
            taken[length] += each * number
            offset += each * length
        sequence += number
    return np.array(sorted(runs), np.int64).reshape(-1, 4).T


def packed(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place of every piece of every document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the document's tokens before the piece, ``offset`` those before
    it in its sequence; sequences have no gaps. ``tokenizer`` is the path of a
    tokenizer file as :class:`WordTokens` describes it, which every worker can
    open. Repeated rows are packed each time; an empty table has no pieces.
    """
    cut = stored(pieces(docs, tokenizer, capacity, end_id, doc_id, text), "pieces")
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[r.length] = r.pieces
    first, each, sequence, offset = _places(counts, capacity)
    shorter = np.cumsum(counts) - counts
    earlier = F.coalesce(F.sum("pieces").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    numbered = cut.join(sizes.select("length", "part", earlier.alias("earlier")), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("place")).alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(3).to_numpy()
            number = shorter[length] + batch.column(5).to_numpy()
            at = np.searchsorted(first, number, side="right") - 1
            ahead = number - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + ahead // each[at]), pa.array(offset[at] + ahead % each[at] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = numbered.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
