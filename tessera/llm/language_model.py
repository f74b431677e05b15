"""Document scores under a bigram model whose counts lie in a log-frequency Bloom filter.

All words and word pairs are counted over the whole training text. A pair seen c
times is entered once for every level up to about 2 log2(c), so repeated
membership probes, level by level, give back its quantised count. The filter is a
stored table of segments, which also hold the counts of single words; there are as
many as the text needs. Texts are scored in chunks, whose different words and pairs
are sent to their segments and come back with what these know. The probability of
a word mixes its share after the word before with its overall share; what the
filter gives to pairs and what it leaves to single words add up to one, but for
the filter's rare false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.llm.tokens import mix, slices, words

#: Bytes of training text for each segment, and segments at least.
SEGMENT_BYTES = 1 << 23
LEAST_SEGMENTS = 32
CHUNK_BYTES = 1 << 21
#: Bytes of questions that a segment answers at once. Their number grows with chunks times segments, so each must cost little.
ASKED_BYTES = 1 << 22
ENTRY_BITS = 10
PROBES = 5
#: Taken off each pair's count and left to single words.
DISCOUNT = 0.75
_END = np.uint64(0x5DEECE66D1234567)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _level(count: np.ndarray) -> np.ndarray:
    """Level of a count, from 1."""
    return np.maximum(1, np.floor(2 * np.log2(count) + 1e-9).astype(np.int64))


_MEMBERS = np.arange(1, 1 << 12)
#: Mean count of each level; far up, the middle of its range.
COUNTS = np.array([0.0, *(c[_level(c) == k].mean() for c in [_MEMBERS] for k in range(1, 22)), *(2 ** ((k + 0.5) / 2) for k in range(22, 128))])


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some texts with an end after each text, and where each text's tokens end."""
    hashes, _, _, first = words(data, offsets)
    return np.insert(hashes, first[1:], _END), first[1:] + np.arange(1, len(first))


def _before(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Token before each token; a text's first follows an end."""
    before = np.roll(tokens, 1)
    before[np.concatenate([[0], ends[:-1]])] = _END
    return before


def _pairs(before: np.ndarray, tokens: np.ndarray, segments: int) -> np.ndarray:
    """Segment (upper half) and key (lower half) of each pair; the key tells how far the pair lies from the segment of its first word."""
    key, size = mix(before * _ODD + tokens) >> _HALF, np.uint64(segments)
    return (((before >> _HALF) % size + key % size) % size << _HALF) | key


def _split(values: np.ndarray, segment: np.ndarray, segments: int) -> list[bytes]:
    """Bytes of the values of each segment; values are sorted by segment."""
    edges = np.searchsorted(segment, np.arange(segments + 1))
    return [values[a:b].tobytes() for a, b in zip(edges, edges[1:])]


def _by_segment(tokens: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different words in the order of their segments, these segments, each token's place among the words, and how often each occurs."""
    kept, back, times = np.unique(tokens, return_inverse=True, return_counts=True)
    segment = ((kept >> _HALF) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return kept[order], segment[order], place[back], times[order]


def _dealt(segments: int, *columns: list[bytes] | None, chunk: int | None = None) -> pa.RecordBatch:
    """One row for every segment that gets anything, so that rows grow with the entries and not with chunks times segments."""
    used = np.flatnonzero(np.logical_or.reduce([[len(v) > 0 for v in c] for c in columns if c is not None]))
    return _batch(used, *(None if c is None else [c[k] for k in used] for c in columns), chunk=chunk)


def _batch(segment: np.ndarray, *columns: list[bytes] | None, chunk: int | list[int] | None = None) -> pa.RecordBatch:
    size = len(segment)
    chunk = chunk if isinstance(chunk, list) else [chunk] * size
    return pa.RecordBatch.from_arrays([pa.array(segment, pa.int32()), pa.array(chunk, pa.int64()),
                                       *(pa.nulls(size, pa.binary()) if c is None else pa.array(c, pa.binary()) for c in columns)], names=_NAMES)


_NAMES = ["segment", "chunk", "a", "b", "c", "d", "e"]
_ROWS = "segment int, chunk long, a binary, b binary, c binary, d binary, e binary"


def _groups(batches: Iterator[pa.RecordBatch], key: int) -> Iterator[tuple[int, list[tuple]]]:
    """Rows of each value of a column by which they are sorted."""
    held, current = [], None
    for batch in batches:
        for at in range(0, len(batch), 64):
            for row in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                if held and row[key] != current:
                    yield current, held
                    held = []
                current = row[key]
                held.append(row)
    if held:
        yield current, held


def _joined(rows: list[tuple], column: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(r[column] or b"" for r in rows), kind)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, where each first stands, and the sum of its values."""
    kept, first, back = np.unique(keys, return_index=True, return_inverse=True)
    return kept, first, np.bincount(back, values, len(kept))


def _places(keys: np.ndarray, level: np.ndarray | int, size: int) -> np.ndarray:
    """Bits of each pair for one level, in a filter of ``size`` bits."""
    h = mix(mix(keys.astype(np.uint64)) + np.asarray(level).astype(np.uint64) * _ODD)
    return np.stack([((h & _LOW) + np.uint64(k) * ((h >> _HALF) | np.uint64(1))) % np.uint64(size) for k in range(PROBES)])


def filled(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Filter (bytes) with an entry for every level of each pair."""
    bits = np.zeros(max(64, int(levels.sum()) * ENTRY_BITS // 8 + 1), np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at = _places(keys[levels >= level], level, 8 * len(bits))
        np.bitwise_or.at(bits, (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    return bits


def levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each pair, found by probing one level after the other; 0 for pairs without entries."""
    out, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
    while len(left) and level < len(COUNTS):
        at = _places(keys[left], level, 8 * len(bits))
        left = left[(bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)]
        out[left] = level
        level += 1
    return out


def shares(times: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of one count of a pair, and what pairs leave to single words, by the count of the first word and what its pairs take."""
    # Quantised counts can add up to more than the word's own; a twentieth at least stays for single words.
    share = np.minimum(1 / np.maximum(times, 1), 0.95 / np.maximum(mass, 1e-9))
    return share, 1 - share * mass


@dataclass
class Model:
    """Segments as a stored table, and what is known of all words together."""

    table: DataFrame  # per segment: words, their counts, what pairs take of these, filter
    segments: int
    total: int
    distinct: int


def learn(texts: DataFrame, text: str = "text") -> Model:
    """Count the words and word pairs of all texts; null texts are empty, an empty table gives a model without words."""
    texts = texts.select(F.col(text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    segments = max(LEAST_SEGMENTS, -(-size // SEGMENT_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0), CHUNK_BYTES):
                tokens, ends = _tokens(data, offsets)
                word, home, _, times = _by_segment(tokens, segments)
                before = _before(tokens, ends)
                pair, first, n = np.unique(_pairs(before, tokens, segments), return_index=True, return_counts=True)
                deal = lambda values: _split(values, (pair >> _HALF).astype(np.int64), segments)
                yield _dealt(segments, _split(word, home, segments), _split(times.astype(np.int64), home, segments),
                             deal((pair & _LOW).astype(np.uint32)), deal((before[first] & _LOW).astype(np.uint32)), deal(n.astype(np.uint32)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words and filter of each segment, and for the segments of first words what their pairs take."""
        for segment, rows in _groups(batches, 0):
            word, _, times = _summed(_joined(rows, 2, np.uint64), _joined(rows, 3, np.int64))
            key, first, n = _summed(_joined(rows, 4, np.uint32), _joined(rows, 6, np.uint32))
            level = _level(n)
            yield _batch([segment], [word.tobytes()], [times.astype(np.int64).tobytes()], [filled(key, level).tobytes()], None, None)
            home = (segment - (key % segments).astype(np.int64)) % segments
            name, _, given = _summed(home.astype(np.uint64) << _HALF | _joined(rows, 5, np.uint32)[first], COUNTS[level] - DISCOUNT)
            deal = lambda values: _split(values, (name >> _HALF).astype(np.int64), segments)
            yield _dealt(segments, None, None, None, deal((name & _LOW).astype(np.uint32)), deal(given.astype(np.float32)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, rows in _groups(batches, 0):
            own = next(r for r in rows if r[2] is not None)
            name, _, given = _summed(_joined(rows, 5, np.uint32), _joined(rows, 6, np.float32))
            low = (np.frombuffer(own[2], np.uint64) & _LOW).astype(np.uint32)
            mass = given[np.searchsorted(name, low)] if len(low) else np.zeros(0)
            yield _batch([segment], [own[2]], [own[3]], [mass.tobytes()], [own[4]], [np.array([np.frombuffer(own[3], np.int64).sum(), len(low)]).tobytes()])

    dealt = lambda rows: rows.repartition("segment").sortWithinPartitions("segment")
    every = texts.sparkSession.range(segments).select(F.col("id").cast("int").alias("segment"))  # also those that get no entries
    counted = texts.mapInArrow(count, _ROWS).unionByName(every, allowMissingColumns=True)
    table = stored(dealt(dealt(counted).mapInArrow(fill, _ROWS)).mapInArrow(finish, _ROWS), "words-and-pairs", free_shuffles=True)
    sums = [np.frombuffer(r.e, np.int64) for r in table.select("e").collect()]
    return Model(table, segments, *(int(sum(s[k] for s in sums)) for k in (0, 1)))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a segment knows of the words and pairs of each chunk; the segment itself comes before the chunks."""
    own, asked, size = None, [], 0
    for batch in batches:
        for at in range(0, len(batch), 64):
            for segment, chunk, *values in zip(*(x.to_pylist() for x in batch.slice(at, 64).columns[:6])):
                if chunk is None or size >= ASKED_BYTES:
                    if asked:
                        yield _answers(own, asked)
                    asked, size = [], 0
                if chunk is None:
                    own = segment, *(np.frombuffer(v, t) for v, t in zip(values, (np.uint64, np.int64, np.float64, np.uint8)))
                else:
                    asked.append((chunk, values[0], values[1]))
                    size += len(values[0]) + len(values[1])
    if asked:
        yield _answers(own, asked)


def _answers(own: tuple, asked: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    """One row for each chunk: counts of its words, what pairs take of these, and levels of its pairs."""
    segment, word, times, mass, bits = own
    chunks, words_of, pairs_of = zip(*asked)
    words_asked = np.frombuffer(b"".join(words_of), np.uint64)
    place = np.minimum(np.searchsorted(word, words_asked), max(len(word) - 1, 0))
    there = word[place] == words_asked if len(word) else np.zeros(len(words_asked), bool)
    known = lambda values: np.where(there, values[place], 0) if len(word) else np.zeros(len(words_asked), values.dtype)
    found = levels(bits, np.frombuffer(b"".join(pairs_of), np.uint32))

    def cut(values: np.ndarray, parts: tuple[bytes, ...], width: int) -> list[bytes]:
        ends = np.cumsum([len(p) // width for p in parts])
        return [values[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    return _batch(np.full(len(asked), segment), cut(known(times), words_of, 8), cut(known(mass), words_of, 8), cut(found, pairs_of, 4), None, None, chunk=list(chunks))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Chunks of documents with a name made from their texts, and these texts."""
    for batch in batches:
        for row, data, offsets in slices(batch.column(1), CHUNK_BYTES):
            name = xxhash.xxh64_intdigest(data.tobytes() + offsets.tobytes()) - 2**63
            yield name, batch.slice(row, len(offsets) - 1), data, offsets


def scores(model: Model, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probabilities (base 10) of whole texts, one row per input row.

    Returns ``doc_id, n_tokens, n_known`` (tokens met in training),
    ``base_score`` (single words with one added to each count) and ``score``
    (the model's). A null text is an empty one: its end is its only token.
    """
    segments, unit, kind = model.segments, model.total + model.distinct + 1, dict(docs.dtypes)[doc_id]
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, data, offsets in _chunks(batches):
            tokens, ends = _tokens(data, offsets)
            word, home, _, _ = _by_segment(tokens, segments)
            pair = np.unique(_pairs(_before(tokens, ends), tokens, segments))
            yield _dealt(segments, _split(word, home, segments),
                         _split((pair & _LOW).astype(np.uint32), (pair >> _HALF).astype(np.int64), segments), None, None, None, chunk=name)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, part, _, _ in _chunks(batches):
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            yield _batch([-1], [packed.getvalue().to_pybytes()], None, None, None, None, chunk=name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _groups(batches, 1):
            answers = sorted({r[0]: r for r in rows if r[0] >= 0}.items())
            if not answers or all(r[0] >= 0 for r in rows):
                raise ValueError("the documents changed while they were scored; store a shuffled input first")
            times, mass, level = (np.frombuffer(b"".join(r[c] for _, r in answers), t) for c, t in ((2, np.int64), (3, np.float64), (4, np.uint8)))
            for row in (r for r in rows if r[0] < 0):
                part = pa.ipc.open_stream(row[2]).read_next_batch()
                _, data, offsets = next(slices(part.column(1), 1 << 62))
                tokens, ends = _tokens(data, offsets)
                place, before = _by_segment(tokens, segments)[2], _before(tokens, ends)
                last = np.roll(place, 1)
                begin = np.concatenate([[0], ends[:-1]])
                last[begin] = place[ends - 1]
                found = level[np.unique(_pairs(before, tokens, segments), return_inverse=True)[1]]
                share, rest = shares(times, mass)
                base = (times[place] + 1) / unit
                given = np.where((found > 0) & (times[place] > 0), COUNTS[found] - DISCOUNT, 0)
                chance = given * share[last] + rest[last] * base
                add = lambda values: pa.array(np.add.reduceat(values, begin))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ends - begin), add((times[place] > 0).astype(np.int64)),
                                                  add(np.log10(base)), add(np.log10(chance))], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    asked = model.table.unionByName(docs.mapInArrow(ask, _ROWS)).repartition("segment").sortWithinPartitions("segment", F.col("chunk").asc_nulls_first())
    # Stored, so that the questions have left the disk when the texts are shuffled.
    answers = stored(asked.mapInArrow(_look_up, _ROWS), "answers", free_shuffles=True)
    both = answers.unionByName(docs.mapInArrow(keep, _ROWS))
    return both.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
