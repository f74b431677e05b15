"""Byte-level BPE encoding and decoding by a prefix-sharing walk over distinct words.

The encoding of a prefix of a word ends in exactly one token that BPE would not
merge with the end of what stands before it. So the last token of every prefix
follows from those of shorter prefixes, and words with a common prefix share
them. The distinct words of a batch, in sorted order, are their trie in
depth-first order: a stack holds the last tokens along the current path, and
each word only adds the states below the prefix it shares with the word before.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: White space as the tokenizer's split pattern knows it.
_SPACE = r"\t-\r \x85\xa0  -     　"
_WHITE, _LETTER, _NUMBER, _OTHER, _WHOLE = range(5)

#: Different words, and pairs of tokens, that a worker keeps for its next batches.
CACHED_WORDS = 1_000_000
_NEVER = 1 << 60


def _kinds() -> np.ndarray:
    """Kind of each character to the split pattern: white space, letter, number or other."""
    every, kinds = "".join(map(chr, range(0x110000))), np.full(0x110000, _OTHER, np.uint8)
    for kind, members in ((_WHITE, f"[{_SPACE}]+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(members, every):
            kinds[found.start():found.end()] = kind
    return kinds


def byte_letters() -> dict[str, int]:
    """The printable letter that the file format writes for each byte, as letter to byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.ids = {bytes(map(letters.__getitem__, t)): i for t, i in vocab.items()}
        self.bytes = {i: t for t, i in self.ids.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # rank, left and right part of a merged token
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocab[left], vocab[right]] = rank
            self.parts.setdefault(vocab[left + right], (rank, vocab[left], vocab[right]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self._kinds = _kinds()
        self._apart: dict[tuple[int, int], bool] = {}
        size = max(self.bytes) + 1
        self._length = np.array([len(self.bytes.get(i, b"")) for i in range(size)])
        self._start = np.cumsum(self._length) - self._length
        self._letters = np.frombuffer(b"".join(self.bytes.get(i, b"") for i in range(size)), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._words = {t.encode(): k for k, t in enumerate(self.special)}  # number of each encoded word
        self._ids = np.array([*self.special.values()], np.int32)  # their tokens, and where each word ends
        self._ends = np.arange(len(self.special) + 1)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are.

        Undoes the merges of both tokens at their common border, latest first.
        Two parts that met there would have merged if their own merge ranks
        before those that used them up; at equal rank the one further left goes
        first.
        """
        left_used = right_used = _NEVER
        while True:
            rank = self.merges.get((left, right), _NEVER)
            if rank < left_used and rank <= right_used and rank < _NEVER:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                left_used, left = a[0], a[2]
            else:
                right_used, right = b[0], b[1]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Token ids of each distinct word."""
        token_of, apart, found = self.ids.get, self._apart, {}
        # Of the first i bytes of the current path: the last token, and where it starts.
        before, last, begin = b"", [-1], [0]
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], begin[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Only one start fits. Mostly the last token grows; else try from the shortest token on.
                start, shorter = begin[-1], end
                while True:
                    token = token_of(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        pair = last[start], token
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self._stay_apart(*pair)
                        if fits:
                            break
                    shorter -= 1
                    start = shorter
                last.append(token)
                begin.append(start)
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end = begin[end]
            found[word] = tuple(tokens[::-1])
            before = word
        if len(apart) > CACHED_WORDS:
            apart.clear()
        return found

    def _starts(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Where the words of some joined texts start, given where each text ends.

        Words are those of the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
        between special tokens, which are words of their own.
        """
        size = len(text)
        code = np.frombuffer(text.encode("utf-32-le") + bytes(8), "<u4")
        kind = self._kinds[code]
        edge = np.zeros(size + 2, bool)  # no word crosses these
        edge[0] = edge[ends] = edge[size:] = True
        for begin, end in zip([0, *ends], ends):
            for found in self._special.finditer(text, begin, end):
                edge[[found.start(), found.end()]] = True
                kind[found.start():found.end()] = _WHOLE
        first = edge.copy()
        first[1:] |= kind[1:] != kind[:-1]
        # The last white space before other text stands alone, or joins that text if it is a plain space.
        white = kind == _WHITE
        last = np.flatnonzero(white[:-1] & ~white[1:] & ~edge[1:])
        first[last] = True
        first[last + 1] = code[last] != ord(" ")
        # Short endings such as 's and 'll are words where the apostrophe starts one.
        mark = np.flatnonzero(first[:-1] & (code[:-1] == ord("'")) & ~edge[1:])
        one, two = code[mark + 1], np.where(edge[mark + 2], 0, code[mark + 2])
        short = np.isin(one, [*map(ord, "stmd")])
        long = np.isin(one, [*map(ord, "rv")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        mark, long = mark[short | long], long[short | long]
        first[mark + 1] = False
        first[mark + 2 + long] = True
        return np.flatnonzero(first[:size])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts, one text after the other, and where each text ends.

        Texts of special tokens become these tokens.
        """
        text, text_ends = "".join(texts), np.cumsum([len(t) for t in texts], dtype=np.int64)
        start, data = self._starts(text, text_ends), text.encode()
        place = start if len(data) == len(text) else np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[start]
        offsets = np.append(place, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        if max(len(self._words), len(self._ids) // 8) > CACHED_WORDS:  # long words count for more
            self._forget()
        edges, letters = words.dictionary.buffers()[1:]
        letters = letters.to_pybytes() if letters else b""
        different = [letters[a:b] for a, b in pairwise(np.frombuffer(edges, np.int32)[:len(words.dictionary) + 1].tolist())]
        fresh = self.encode_words([w for w in different if w not in self._words])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(fresh.values()), np.int32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(t) for t in fresh.values()], dtype=np.int64)])
        self._words.update(zip(fresh, range(len(self._words), len(self._words) + len(fresh))))
        number = np.fromiter(map(self._words.__getitem__, different), np.int64, len(different))[words.indices.to_numpy()]
        begin, size = self._ends[number], np.diff(self._ends)[number]
        ends = np.cumsum(size)
        ids = self._ids[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(start, text_ends)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        size = self._length[ids]
        ends = np.cumsum(size)
        at = np.repeat(self._start[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        return self._letters[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _load(path: str) -> ByteBpe:
    with open(path, encoding="utf-8") as f:
        return ByteBpe(f.read())


def _groups(batch: pa.Array, characters: int = 1 << 20) -> Iterator[list[str]]:
    """Texts of a batch in runs of bounded total length; null is empty."""
    held, size = [], 0
    for value in batch:
        text = value.as_py() or ""
        held.append(text)
        size += len(text)
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def tokenized(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Documents with the ``token_ids`` of a text column, and the ``decoded_text`` that these give back.

    A null or empty text has no tokens and decodes to an empty text. All other
    columns stay; columns of these two names are replaced. ``tokenizer`` is the
    path of a byte-level BPE tokenizer file that every worker can open.
    """
    docs = docs.drop(*({"token_ids", "decoded_text"} - {text}))
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(tokenizer)
        for batch in batches:
            at = 0
            for texts in _groups(batch.column(place)):
                ids, ends = model.encode(texts)
                ends = np.concatenate([[0], ends])
                decoded = pa.array((model.decode(ids[s:e]) for s, e in zip(ends[:-1], ends[1:])), pa.string())
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids)), decoded],
                                                 names=[*part.schema.names, "token_ids", "decoded_text"])
                at += len(texts)

    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())])
    return docs.mapInArrow(run, schema)
