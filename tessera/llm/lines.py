"""Line de-duplication by a segment-partition edit join.

Two lines within ``EDITS`` edits share at least one of ``EDITS + 1`` segments of
the shorter line, at a place that their lengths narrow down to a few. Each line
is listed under the hashes of its segments and probes the segments of lines of
its length and slightly less. Lines that meet under a hash are verified by a
banded bit-parallel edit distance. Equal lines, and lines linked over others,
form a class, of which only the first occurrence in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.llm.meeting import in_blocks
from tessera.session import stored
from tessera.llm.tokens import mix

EDITS = 2
#: Shorter lines are headings, bullets and the like, which repeat for good reason: cleaning a text leaves them alone.
LEAST_CHARS = 20
#: Lines under this length are repeats only if they are equal.
LEAST_NEAR_CHARS = 30
BLOCK_ROWS = 1 << 13

_BASE = 0xD6E8FEB86659FD93
_BACK = pow(_BASE, -1, 2**64)


def edit_distance_within(a: str, b: str, most: int) -> bool:
    """Whether two texts are at most ``most`` edits apart.

    Reads ``b`` and keeps, for each number of edits, one bit per prefix of
    ``a`` in the band of lengths that can still matter.
    """
    if abs(len(a) - len(b)) > most:
        return False
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    tail = 0
    while tail < end - start and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[start:len(a) - tail], b[start:len(b) - tail]
    band = (1 << 2 * most + 1) - 1
    reach = [((1 << d + 1) - 1) << most for d in range(most + 1)]
    for j, letter in enumerate(b):
        equal = 0
        for k in range(max(0, most - j), min(2 * most + 1, len(a) - j + most)):
            equal |= (a[j + k - most] == letter) << k
        now = [reach[0] & equal]
        for d in range(1, most + 1):
            now.append((reach[d] & equal | reach[d - 1] | reach[d - 1] >> 1 | now[d - 1] << 1) & band)
        reach = now
        if not reach[most]:
            return False
    return bool(reach[most] >> len(a) - len(b) + most & 1)


def _segments(length: np.ndarray, number: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of one of the edits + 1 segments of lines of the given lengths."""
    small, longer = length // (edits + 1), length % (edits + 1)
    late = np.maximum(0, number - (edits + 1 - longer))
    return number * small + late, small + (number >= edits + 1 - longer)


def segment_keys(lines: list[str], edits: int = EDITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line number, key and whether it is one of the line's own segments, for all segments and probes."""
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    begin = np.cumsum(size) - size
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    power = np.full((2, len(letters) + 1), [[_BASE], [_BACK]], np.uint64)
    power[:, 0] = 1
    power = np.multiply.accumulate(power, axis=1)
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(mix(letters + np.uint64(1)) * power[0, :-1], out=total[1:])
    row, keys, home = [], [], []

    def add(chosen: np.ndarray, at: np.ndarray, width: np.ndarray, length: np.ndarray, number: int, own: bool) -> None:
        s = begin[chosen] + at
        key = mix((total[s + width] - total[s]) * power[1, s]) + (length * (edits + 1) + number).astype(np.uint64) * np.uint64(_BASE)
        row.append(chosen)
        keys.append(mix(key))
        home.append(np.full(len(chosen), own))

    every = np.arange(len(lines))
    for less in range(edits + 1):
        length = size - less
        for number in range(edits + 1):
            at, width = _segments(length, number, edits)
            if not less:
                add(every, at, width, length, number, True)
            left, right = edits - number, number
            for move in range(max(-right, less - left), min(right, less + left) + 1):
                fits = np.flatnonzero((at + move >= 0) & (at + move + width <= size))
                add(fits, (at + move)[fits], width[fits], length[fits], number, False)
    return np.concatenate(row), np.concatenate(keys), np.concatenate(home)


def _keys(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, lines = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        hashes, first = np.unique(hashes, return_index=True)
        for at in range(0, len(hashes), 2048):
            row, key, home = segment_keys(lines.take(pa.array(first[at:at + 2048])).to_pylist(), edits)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(home), pa.array(hashes[at:at + 2048][row])],
                                             names=["key", "home", "line"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those of keys under which different lines meet, each once."""
    held = None
    for batch in batches:
        now = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1)).astype(np.int64), np.asarray(batch.column(2))])
        held = now if held is None else np.concatenate([held, now], axis=1)
        edges = np.flatnonzero(np.diff(held[0])) + 1
        if len(edges):
            yield from _meeting(held[:, :edges[-1]])
            held = held[:, edges[-1]:]
        elif held.shape[1] > 1 << 20:
            held = np.unique(held, axis=1)
    if held is not None:
        yield from _meeting(held)


def _meeting(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    begin = np.concatenate([[0], np.flatnonzero(np.diff(rows[0])) + 1])
    if not rows.shape[1]:
        return
    useful = (np.minimum.reduceat(rows[2], begin) != np.maximum.reduceat(rows[2], begin)) & (np.maximum.reduceat(rows[1], begin) > 0)
    kept = rows[:, np.repeat(useful, np.diff(np.append(begin, rows.shape[1])))]
    if kept.shape[1]:
        kept = np.unique(kept, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(kept[0]), pa.array(kept[1].astype(bool)), pa.array(kept[2])], names=["key", "home", "line"])


def _verify(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Links within the blocks of rows sorted by key and block; the last, perhaps unfinished block is held back."""
    held, current = [], None
    for batch in batches:
        links = []
        for key, block, home, line, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, block) != current:
                links += _linked(held, edits)
                held, current = [], (key, block)
            held.append((home, line, text))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links)], names=["a", "b"])
    if links := _linked(held, edits):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links)], names=["a", "b"])


def _letter_counts(texts: list[str]) -> np.ndarray:
    """How often letters of each of 32 classes occur in each text."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32) % 32
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return np.bincount(text * 32 + letters, minlength=32 * len(texts)).reshape(-1, 32)


def _linked(rows: list[tuple[bool, int, str]], edits: int) -> list[tuple[int, int]]:
    """Links that join what the rows of a block connect, without listing every linked pair."""
    homes, others = ([r[1:] for r in rows if r[0] == own] for own in (True, False))
    if not homes or not others:
        return []
    links, names = [], [line for line, _ in others]
    group = {line: k for k, line in enumerate({*names, *(line for line, _ in homes)})}
    of = np.array([group[n] for n in names])
    counts, own_counts = _letter_counts([t for _, t in others]), _letter_counts([t for _, t in homes])
    for (line, text), letters in zip(homes, own_counts):
        # An edit changes the letter counts by two at most.
        for k in np.flatnonzero(np.abs(counts - letters).sum(axis=1) <= 2 * edits):
            if of[k] != group[line] and edit_distance_within(text, others[k][1], edits):
                links.append((line, names[k]))
                old, new = of[k], group[line]
                of[of == old] = new
                group.update((n, new) for n, g in group.items() if g == old)
    return links


def _occurrences(docs: DataFrame, least_chars: int) -> DataFrame:
    """Lines that can be repeats: ``doc_id, text_hash, number, line`` (hash) and ``content``; spaces at the ends don't count."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("number", "content"))
            .withColumn("content", F.trim("content")).filter(F.length("content") >= least_chars)
            .withColumn("line", F.xxhash64("content")))


def near_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Links ``a, b`` that connect the same lines as all pairs within ``edits`` edits do.

    ``lines`` has ``line`` (a hash) and ``content``; equal lines may repeat.
    """
    found = (lines.select("line", "content").mapInArrow(lambda b: _keys(b, edits), "key long, home boolean, line long")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_shared, "key long, home boolean, line long"))
    found = stored(found, "line-keys")
    texts = lines.join(found.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.first("content").alias("content"))
    blocks = in_blocks(found, "key", "line", BLOCK_ROWS).join(texts, "line")
    return (blocks.select("key", "block", "home", "line", "content").repartition("key", "block").sortWithinPartitions("key", "block")
            .mapInArrow(lambda b: _verify(b, edits), "a long, b long"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = EDITS,
                   least_chars: int = LEAST_CHARS, least_near_chars: int = LEAST_NEAR_CHARS) -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id, text_hash, number, first_id, first_number``.

    Lines of fewer than ``least_chars`` characters (20) take no part, and those of
    fewer than ``least_near_chars`` (30) are repeats only if they are equal.

    Lines are ordered by doc_id (null first), hash of the text and line number
    (from 0); ``first_*`` is where the class of the line occurs first.
    ``text_hash`` tells documents apart that share an id; rows with the same id
    and text are one document. Null and empty texts have no lines.
    """
    occurrences = _occurrences(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), least_chars)
    links = near_lines(occurrences.filter(F.length("content") >= least_near_chars), edits)
    places = stored(occurrences.select("doc_id", "text_hash", "number", "line"), "lines")
    rooted = places.join(components(links).withColumnRenamed("node", "line"), "line", "left").withColumn("class", F.coalesce("root", "line"))
    place = F.struct("doc_id", "text_hash", "number")
    first = rooted.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("size")).filter("size > 1").drop("size")
    return (rooted.join(first, "class").filter(place != F.col("first")).select(
        "doc_id", "text_hash", "number", F.col("first.doc_id").alias("first_id"), F.col("first.number").alias("first_number")).distinct())


def without_lines(text: Column, numbers: Column) -> Column:
    """Text without the lines of the given numbers (from 0); the text itself where there are none."""
    kept = F.filter(F.split(text, "\n", -1), lambda _, k: ~F.array_contains(numbers, k))
    return F.when(F.size(numbers) > 0, F.array_join(kept, "\n")).otherwise(text)
