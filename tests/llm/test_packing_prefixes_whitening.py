"""Packing, prefix trees and whitening against plain versions. All conversations and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import packing, prefixes, whitening

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_nodes(conversations):
    """Nodes of the prefix tree by listing every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    out = []
    for p, ids in members.items():
        below = [q for q in members if q[:len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        out.append((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], sum(not children[q] for q in below), saved,
                    hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("container_turns", [1, 12, 5000])
def test_prefix_nodes_match_listed_beginnings(spark, container_turns):
    rng = random.Random(3)
    said = [("user", "hi"), ("user", "hi there  you"), ("assistant", "yes"), ("assistant", None), (None, "yes"), ("", ""), ("user h", "i")]
    rows = [(k - 5, [said[min(int(rng.expovariate(0.7)), 6)] for _ in range(rng.choice([0, 1, 3, 6]))]) for k in range(90)]
    rows += [(100 + k, [said[0]] * 3) for k in range(60)] + [(500, None), rows[3], (7_000_000_000, said * 20)]
    df = spark.createDataFrame([*rows, (None, [said[0]])], "conv_id long, turns array<struct<role:string,text:string>>").withColumn("head", F.lit(1))
    got = prefixes.prefix_nodes(df.repartition(3), container_turns=container_turns)
    assert Counter(map(tuple, got.collect())) == plain_nodes(rows)


def test_prefix_nodes_of_no_conversation(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")).count() == 0


def test_pair_index_follows_what_is_left():
    rng = np.random.default_rng(4)
    for _ in range(60):
        size = int(rng.integers(2, 30))
        index = packing.LengthIndex(np.bincount(rng.integers(1, size + 1, rng.integers(1, 50)), minlength=size + 1))
        while index.longest(size):
            for total in range(size + 1):
                pairs = [(a, total - a) for a in range(1, total // 2 + 1) if index.counts[a] and index.counts[total - a] and (2 * a != total or index.counts[a] > 1)]
                assert index.pairs[total] == len(pairs) and (tuple(sorted(index.pair(total))) in pairs if pairs else not index.pair(total))
                fill = index.exact(total) if total else ()
                assert not fill or sum(fill) == total and all(index.counts[x] >= fill.count(x) for x in fill)
            length = int(rng.choice(np.flatnonzero(index.single)))
            index.take(length, int(rng.integers(1, index.counts[length] + 1)))


def test_plan_fills_sequences():
    rng = np.random.default_rng(5)
    counts = np.bincount(np.clip(rng.lognormal(6.4, 1, 20000).astype(int), 1, 4096), minlength=4097)
    plan = packing.plan(counts, 4096)
    used = Counter()
    for lengths, number in plan:
        assert sum(lengths) <= 4096
        for x in lengths:
            used[x] += number
    assert all(used[k] == c for k, c in enumerate(counts))
    assert sum(n for _, n in plan) <= 1.001 * (counts * np.arange(4097)).sum() / 4096 + 1


def test_latin_words_are_encoded_by_their_units(monkeypatch):
    rng, tokenizer = random.Random(9), Tokenizer.from_file(TOKENIZER)
    parts = [*map(chr, range(1, 0x250)), "'s", "'LL", "don't", "été", "Ÿ", "%%%", "--", "2½", "<|endoftext|>", "<|", "Σ", "e\u0301"]
    texts = [f"{a}{p}{b}" for p in parts for a, b in (("", ""), ("x", "y"), (".", "."))] + ["".join(rng.choices(parts, k=5)) for _ in range(2000)]
    words = packing.WordTokens(TOKENIZER)
    for text in texts:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    text = "L'été, naïve%%% well-known we'll (3,5) http://a.example/x1"
    words = packing.WordTokens(TOKENIZER)
    monkeypatch.setattr(words, "_tokenizer", None)  # the whole tokenizer is too slow for every new word
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_are_packed_whole(spark):
    rng = random.Random(6)
    odd = [None, "", " \n", "Don't 'S it's 4,5", "a\x1cb c\xa0d  e\x85f", "<|endoftext|> b<|startoftext|>", "İ ẞ ΟΔΟΣ é 😀", "x" * 5000, "word. " * 900]
    texts = odd + [" ".join(rng.choice(["one", "Two,", "dogs'", "été", "x1"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("x")).withColumn("part", F.lit(1))
    found = packing.packed(df.repartition(5), TOKENIZER, capacity=64).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows[:-2]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = sorted((n, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for n, at in enumerate(range(0, len(ids), 64)))
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[doc_id]) == sorted(want * (2 if doc_id == 3 else 1))
    assert len(by_doc[None]) == 1
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(by_sequence) <= sum(r.length for r in found) / 64 * 1.01 + 1
    assert packing.packed(df.limit(0), TOKENIZER).count() == 0


def test_whitening_is_exact(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) / 8).astype(np.float32)
    vectors[:, 3] = 0.5  # no variance
    vectors[5, 4] = 1000.25
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] + [0.0] * 11), (903, [float("inf")] + [0.0] * 11), (904, [1.0]), (905, []), (None, vectors[0].tolist())]
    df = spark.createDataFrame([*rows, rows[1], *odd], "vec_id long, embedding array<float>").withColumn("n", F.lit("x")).repartition(3)
    fitted = whitening.fit(df)
    x = np.floor(64 * np.vstack([vectors, vectors[:2]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert fitted.n == n == 702 and fitted.sums == sums.tolist()
    covariance = np.cov(x.T, bias=True)
    np.testing.assert_allclose(fitted.components * fitted.variances @ fitted.components.T, covariance, atol=1e-9 * np.trace(covariance))
    assert fitted.identity_error < 1e-8 and len(fitted.variances) == 11 and (np.diff(fitted.variances) <= 0).all()
    got = whitening.whitened(df, fitted).collect()
    assert len(got) == n and {r.vec_id for r in got} == {*range(700), None}
    assert all(int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums)) for r in got if r.vec_id is not None)
    np.testing.assert_allclose(np.cov(np.array([r.whitened for r in got]).T, bias=True), np.eye(11), atol=1e-8)


def test_cross_products_of_huge_entries_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 5.0])], "vec_id long, embedding array<double>")
    fitted = whitening.fit(df)
    assert fitted.n == 3 and fitted.high[0] == 2**52 + 1_000_000 and whitening.whitened(df, fitted).count() == 3
    assert whitening.fit(df.limit(0)) is None and whitening.whitened(df.limit(0), None).count() == 0
