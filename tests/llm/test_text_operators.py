"""Corpus operators on texts, against plain versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from tessera.llm import bpe, counts, decontaminate, jobs, language_model, lines, simhash, toxicity
from tessera.operators.components import _turn, components

ODD_TEXTS = [None, "", " ", "\n\n", "one", "The  cat\tsat\r\non a\x0bmat", "dogs' don't 123 4,5 <|endoftext|> é中😀 \xa0x  ", "a " * 3000]


def docs(spark, texts, clash=True):
    """Documents with a repeated row, a null id and a column named like an internal one."""
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumn("text_hash", F.lit(1)).withColumn("n", F.lit("x")) if clash else df


def roots(names, links):
    parent = {n: n for n in names}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in names}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (5, 4), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({*range(41), *range(100, 130)}, [x for x in links if None not in x])
    assert got == {n: r for n, r in want.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_rows", [1 << 14, 5])
def test_fingerprint_links_connect_all_near_pairs(spark, block_rows):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:25]:
        for _ in range(8):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(p)
    signed = {p - (p >> 63 << 64) for p in prints}
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.node: r.root for r in components(simhash.near_links(df, block_rows=block_rows)).collect()}
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert near and {p: got.get(p, p) for p in signed} == roots(signed, near)


def test_near_duplicate_documents(spark):
    rows = simhash.near_duplicates(docs(spark, [*ODD_TEXTS, "THE cat sat on A mat"])).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    group = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert group == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 5}
    assert simhash.near_duplicates(docs(spark, ["x"]).limit(0)).count() == 0
    assert simhash.text_fingerprint("A b c") == spark.sql("SELECT xxhash64('a b c')").first()[0] % 2**64


def test_edit_distance_band():
    rng = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 8))) for _ in "xy")
        assert [lines.edit_distance_within(a, b, k) for k in range(4)] == [distance(a, b) <= k for k in range(4)]


@pytest.mark.parametrize("block_rows", [1 << 13, 3])
def test_line_links_connect_all_near_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(lines, "BLOCK_ROWS", block_rows)
    rng, texts = random.Random(1), set()
    for _ in range(30):
        base = "".join(rng.choices("abcdé", k=rng.randint(32, 45)))
        for _ in range(5):
            word = list(base)
            for _ in range(rng.randint(0, 3)):
                k = rng.randrange(len(word))
                word[k:k + 1] = rng.choice([[], ["a"], [word[k], "z"]])
            texts.add("".join(word))
    df = spark.createDataFrame([(t,) for t in texts], "content string").withColumn("line", F.xxhash64("content"))
    name = {r.content: r.line for r in df.collect()}
    got = {r.node: r.root for r in components(lines.near_lines(df.union(df))).collect()}
    near = [(name[a], name[b]) for a, b in itertools.combinations(texts, 2) if distance(a, b) <= lines.EDITS]
    assert near and {n: got.get(n, n) for n in name.values()} == roots(name.values(), near)


def test_repeated_lines_keep_their_first_occurrence(spark):
    line = "This line is long enough to be compared with others."
    df = docs(spark, [f"{line}\nfirst own line of the first text", f"short\n {line[:-1]}!\nshort", line, None, ""])
    found = {(r.doc_id, r.number): (r.first_id, r.first_number) for r in lines.repeated_lines(df).collect()}
    assert found == {(1, 1): (0, 0), (2, 0): (0, 0)}
    text = spark.createDataFrame([("a\nb\nc", [1]), ("a\n", []), ("a", [0])], "t string, n array<int>")
    assert [r[0] for r in text.select(lines.without_lines(F.col("t"), F.col("n"))).collect()] == ["a\nc", "a\n", ""]


def test_short_lines_can_be_reported(spark, tmp_path):
    docs(spark, ["short\n\nshort\n", "Short", "short"], clash=False).distinct().write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_repeated, r.class_id) for r in jobs.repeated_document_lines(spark, str(tmp_path)).collect()}
    assert found == {0: (1, 0), 1: (0, 1), 2: (1, 0), None: (0, None)}


def test_tokens_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    letters = [*"aabcdethinos  \n\t'sré中😀٣½0123.,!?-_\x1c\x85\xa0　İ", "<|endoftext|>", "  ", "'ll", "ing", "aaaa", " the"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000))]
    rows = bpe.tokenized(docs(spark, texts), path).collect()
    want = Tokenizer.from_file(path)
    for row in rows:
        assert row.token_ids == want.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded_text == (row.text or "") and row.text_hash == 1
    assert len(rows) == len(texts) + 2


def test_each_word_is_encoded_once(monkeypatch):
    model = bpe.ByteBpe(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    walk, walked = model.encode_words, []
    monkeypatch.setattr(model, "encode_words", lambda words: walk(walked.extend(words) or words))
    first, second = (model.encode([t]) for t in ("one two, three", "x one.\ntwo, two three"))
    assert len(walked) == len(set(walked)) and b" two" in walked
    assert [model.decode(ids) for ids, _ in (first, second)] == ["one two, three", "x one.\ntwo, two three"]


def test_piece_counts_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = counts.vocabulary(path)
    low = min(pieces.values())
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *((f"<0x{b:02X}>", low) for b in range(256)), *pieces.items()], 0, True))
    library.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *("".join(rng.choices([*"aabcdethinos  \n'sré中😀01.,▁", "ing", " the"], k=rng.randint(0, 30))) for _ in range(3000))]
    for text, n in docs(spark, texts).select("text", counts.token_count(F.col("text"), path)).collect():
        assert n == len(library.encode(text or "").ids)


def test_leaks_are_found_and_others_left_alone(spark):
    item = "what is the capital of the small country that lies between the two large rivers and the northern sea today"
    words = item.split()
    near = " ".join([*words[:-1], "now"])
    far = " ".join(w if k % 4 else "other" for k, w in enumerate(words))
    df = docs(spark, [f"some text before {item.upper()} and after", near, far, None, "", "between the two large rivers and the sea", item])
    items = spark.createDataFrame([(1, item), (1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, round(r.similarity, 3), r.first_word) for r in decontaminate.leaks(df, items).collect()}
    assert found == {0: (1, 1.0, 3), 1: (1, round(15 / 17, 3), 0), 6: (1, 1.0, 0)}
    assert decontaminate.leaks(df, items.limit(0)).count() == 0


def test_language_scores(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(60)]
    chain = lambda: " ".join(vocabulary[(s + 7 * k) % 60] for s in [rng.randrange(60)] for k in range(40))
    train, held = [None, "", *(chain() for _ in range(200))], [*(chain() for _ in range(20)), None, "unseen words only"]
    model = language_model.learn(docs(spark, train))
    split = lambda t: [*(t or "").encode().lower().split(), None]
    seen = Counter(w for t in [*train, train[0], "no id"] for w in split(t))
    total, unit = sum(seen.values()), sum(seen.values()) + len(seen) + 1
    assert (model.total, model.distinct) == (total, len(seen))
    rows = {r.doc_id: r for r in language_model.scores(model, docs(spark, held)).collect()}
    for k, text in enumerate(held):
        words = split(text)
        assert (rows[k].n_tokens, rows[k].n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert math.isclose(rows[k].base_score, sum(math.log10((seen[w] + 1) / unit) for w in words), rel_tol=1e-9)
    assert sum(rows[k].score for k in range(20)) > 0.8 * sum(rows[k].base_score for k in range(20))
    assert language_model.scores(language_model.learn(docs(spark, ["x"]).limit(0)), docs(spark, ["a b"])).count() == 3


def test_language_scores_leave_no_shuffled_words_on_the_disk(spark):
    rng = random.Random(3)
    df = docs(spark, [" ".join(f"w{rng.randrange(10**6)}" for _ in range(2000)) for _ in range(20)])
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {f: f.stat().st_size for d in folders for f in Path(d).rglob("shuffle_*.data")}
    before = shuffled()
    language_model.scores(language_model.learn(df), df)
    assert sum(size for f, size in shuffled().items() if f not in before) < 10_000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_bigram_chances_add_up_to_one(spark):
    model = language_model.learn(docs(spark, ["a b a c a b b a c a b a d " * 20], clash=False))
    rows = {r.segment: r for r in model.table.collect()}
    word, times, mass = (np.concatenate([np.frombuffer(r[c], t) for r in rows.values()]) for c, t in (("a", np.uint64), ("b", np.int64), ("c", np.float64)))
    share, rest = language_model.shares(times, mass)
    assert len(word) == 7
    for k, before in enumerate(word):
        pairs = language_model._pairs(np.full(len(word), before), word, model.segments)
        level = [language_model.levels(np.frombuffer(rows[int(p) >> 32].d, np.uint8), np.array([int(p) % 2**32], np.uint32))[0] for p in pairs]
        given = np.where(np.array(level) > 0, language_model.COUNTS[level] - language_model.DISCOUNT, 0).sum() * share[k]
        assert given + rest[k] == pytest.approx(1, abs=0.02)


def test_pairs_seen_once_raise_the_score(spark):
    train = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(50)]
    model = language_model.learn(docs(spark, train, clash=False))
    rows = {r.doc_id: r for r in language_model.scores(model, docs(spark, [train[7], " ".join(reversed(train[7].split()))], clash=False)).collect()}
    assert rows[1].score < rows[0].score - 20


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults stand for real ones."""
    rng = random.Random(8)
    clean = [f"{a}{b}" for a in ("tor", "min", "sel", "ran", "pol") for b in ("a", "en", "is", "um", "ade", "ic")]
    text = lambda bad: " ".join(rng.choice(["zwuck", "zwucking", "grobel"]) if bad and k % 30 == 7 else rng.choice(clean) for k in range(90))
    labels = np.array([k % 2 for k in range(240)])
    network = toxicity.train(pa.array([text(k) for k in labels]), labels, steps=120)
    held = [text(k % 2) for k in range(60)]
    rows = docs(spark, [*held, None, ""]).select("doc_id", toxicity.toxicity(network, F.col("text")).alias("s")).collect()
    score = {r.doc_id: r.s for r in rows}
    assert np.mean([(score[k] >= 0.5) == k % 2 for k in range(60)]) >= 0.95
    assert score[61] < 0.5 and all(0 <= s <= 1 for s in score.values())
    assert toxicity.train(pa.array(["a"]), np.array([0])).score(pa.array(["b", None])).tolist() == [0, 0]


def test_near_duplicates_are_found_without_broadcasts(spark):
    found = simhash.near_duplicates(docs(spark, ["a b c d", "a b c d", "e f g", None], clash=False))
    assert len({r.component_id for r in found.collect()}) == 4
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    links = spark.createDataFrame([(2, 1), (3, 2)], "node long, parent long")
    turned = _turn(links)
    assert sorted(map(tuple, turned.collect())) == [(2, 1), (3, 1)]
    assert "Broadcast" not in turned._jdf.queryExecution().executedPlan().toString()


def test_a_segment_answers_many_chunks_at_once():
    word = np.arange(10, 20, dtype=np.uint64)
    key = np.arange(5, dtype=np.uint32)
    own = language_model._batch([3], [word.tobytes()], [np.arange(10).tobytes()], [np.ones(10).tobytes()], [language_model.filled(key, np.ones(5, np.int64)).tobytes()], None)
    ask = lambda k: language_model._batch([3], [word[k % 7:k % 7 + 2].tobytes()], [key[:k % 3].tobytes()], None, None, None, chunk=k)
    answers = list(language_model._look_up(iter([own, *(ask(k) for k in range(500))])))
    assert len(answers) == 1
    for k, row in enumerate(answers[0].to_pylist()):
        assert (row["segment"], row["chunk"]) == (3, k)
        assert np.frombuffer(row["a"], np.int64).tolist() == [k % 7, k % 7 + 1]
        assert (len(row["b"]), list(row["c"])) == (16, [1] * (k % 3))
