"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits, taken from the XXH64 hashes of a text's word
shingles. Fingerprints that differ in at most three bits differ in at most one
bit within their lower or their upper half. The anchors of a half are the
codewords of the Hamming code on 31 of its bits, which covers every pattern
within one bit. Each fingerprint is copied to every anchor within two bits
(covering radius plus the half's threshold), so of two linked fingerprints one
always meets the other at its own nearest anchor; only there are full
fingerprints compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.llm.meeting import in_blocks
from tessera.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Rows of one anchor that a task compares with as many others.
BLOCK_ROWS = 1 << 14

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_ASCII_LOWER = bytes.maketrans(_UPPER, _LOWER)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().translate(_ASCII_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    ones, count = np.zeros(64, np.int64), len(words) - width + 1
    starts, ends = starts[:count].tolist(), (ends[width - 1:] - 1).tolist()
    for at in range(0, count, 1 << 16):
        hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of 64-bit fingerprints (as signed longs) of a text column."""

    @F.arrow_udf("long")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return scan(text)


def _syndrome(half: np.ndarray) -> np.ndarray:
    """Number of the bit (1 to 31) whose change makes a codeword; 0 for a codeword."""
    out = np.zeros(len(half), np.int64)
    for k in range(5):
        mask = np.uint64(sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1))
        out |= (np.bitwise_count(half & mask).astype(np.int64) & 1) << k
    return out


def _bit(number: np.ndarray) -> np.ndarray:
    """The given bit (counted from 1), or no bit for 0."""
    return np.where(number > 0, np.uint64(1) << np.maximum(number - 1, 0).astype(np.uint64), np.uint64(0))


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and anchor for each anchor within two bits in either half.

    The nearest one of a half comes twice: marked as the row's home, and as one
    of its anchors like the others.
    """
    rows, keys, home = [], [], []
    row = np.arange(len(prints))
    for upper in (0, 1):
        half = (prints >> np.uint64(32 * upper)) & np.uint64(0x7FFFFFFF)
        wrong = _syndrome(half)
        side = np.uint64(upper << 31)
        for nearest in (True, False):
            rows.append(row)
            keys.append(half ^ _bit(wrong) | side)
            home.append(np.full(len(row), nearest))
        for bit in range(1, 32):
            other = bit ^ wrong
            near = (wrong > 0) & (other > bit)
            rows.append(row[near])
            keys.append(half[near] ^ np.uint64(1 << (bit - 1)) ^ _bit(other[near]) | side)
            home.append(np.zeros(near.sum(), bool))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(home)


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(prints), 1 << 15):
            part = prints[at:at + (1 << 15)]
            row, key, home = anchors(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(home), pa.array(part[row].view(np.int64))],
                names=["anchor", "home", "fingerprint"])


def _forest(home: np.ndarray, near: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what the fingerprints at one anchor connect, without listing every linked pair."""
    out = []
    group = np.arange(len(home), dtype=np.int64)  # of each home row
    of = np.full(len(near), -1, np.int64)  # group of each near row reached so far
    for i in range(len(home)):
        linked = np.flatnonzero(np.bitwise_count(near ^ home[i]) <= bits)
        seen = of[linked]
        fresh = linked[seen < 0]
        others, first = np.unique(seen, return_index=True)
        joined = first[(others >= 0) & (others != group[i])]
        chosen = np.concatenate([fresh, linked[joined]])
        out.append((np.full(len(chosen), home[i]), near[chosen]))
        of[fresh] = group[i]
        for old in seen[joined]:
            of[of == old] = group[i]
            group[group == old] = group[i]
    return out


def _edges(rows: np.ndarray) -> np.ndarray:
    """Where a new anchor or block begins in sorted rows, the first row excepted."""
    return np.flatnonzero((rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["block"][1:] != rows["block"][:-1])) + 1


def _compare(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows that arrive sorted by anchor and block; the last, perhaps unfinished block is held back."""
    held = None
    for batch in batches:
        now = np.rec.fromarrays([np.asarray(c) for c in batch.columns], names="anchor,block,home,fingerprint")
        held = now if held is None else np.concatenate([held, now])
        edges = _edges(held)
        if len(edges):
            yield from _links(held[:edges[-1]], edges[:-1], bits)
            held = held[edges[-1]:]
    if held is not None and len(held):
        yield from _links(held, _edges(held), bits)


def _links(rows: np.ndarray, edges: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    prints, home = rows["fingerprint"].view(np.uint64), rows["home"]
    found = []
    for s, e in zip([0, *edges], [*edges, len(rows)]):
        own = home[s:e]
        found += _forest(prints[s:e][own], prints[s:e][~own], bits)
    if found:
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        keep = a != b
        yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])


def near_links(prints: DataFrame, bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a, b`` that connect the same fingerprints as all pairs at ``bits`` or fewer differing bits do.

    ``prints`` has one column of distinct fingerprints; ``bits`` is at most 3,
    what the anchors guarantee. Anchors where nothing can meet are left out;
    a crowded anchor is compared in blocks of at most ``block_rows`` by
    ``block_rows`` fingerprints, each a task's work of its own.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits, not {bits}")
    copies = prints.mapInArrow(_copies, "anchor long, home boolean, fingerprint long")
    return (in_blocks(copies, "anchor", "fingerprint", block_rows).select("anchor", "block", "home", "fingerprint")
            .mapInArrow(lambda batches: _compare(batches, bits), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long),
    ``component_id``, the smallest doc_id that can be reached over links of at
    most ``bits`` differing bits, the document itself included, ``text_hash``,
    which tells documents apart that share an id, and ``root``, a fingerprint
    that names the group. Equal fingerprints are linked, so null, empty and
    blank texts (fingerprint zero) form one group. A group whose doc_ids are
    all null has a null component_id. Other columns are ignored. Tables of
    fingerprints grow with the documents, so they are merged, not broadcast.
    """
    marked = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"),
                                fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(prints.select("fingerprint"), bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least.hint("merge"), "root").select("fingerprint", "component_id", "root")
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash", "root")
