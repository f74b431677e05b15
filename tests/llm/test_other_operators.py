"""Vectors, pages, archives and the whole pipeline. All pages and damage are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import html, merkle, neighbours

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>A<li>B</ul></nav>
<div class=x>Site of the week</div><article><h1>Head&nbsp;{0}</h1><p><b>One <i>t</i>wo<br>three<p>four &lt;b&gt; 3 < 4
<div id="comments">reader</div><p>quoted by all</article><footer>x</footer>"""


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 8)) * rng.uniform(0.5, 2, (300, 1))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (None, [1.0] * 8), rows[7]]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").withColumn("point", F.lit(1))
    found = neighbours.nearest(df, df.filter("vec_id % 20 = 0").select("vec_id"), k=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        assert r.score == np.float64((vectors[r.query_id] * vectors[r.vec_id]).sum())
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 300, 20):
        score = (vectors * vectors[q]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(300), -score)) if k != q][:10]
        assert len(got[q]) == 10
        hits += len(set(best) & set(got[q]))
    assert hits / 150 >= 0.9
    assert neighbours.nearest(df.limit(0), df.select("vec_id").limit(0)).count() == 0


def test_neighbours_with_one_score_come_by_id(spark):
    """Different vectors that all have the same inner product with the query."""
    rng = np.random.default_rng(3)
    rows = [(k, [1.0, *(rng.integers(-8, 9, 7) / 8.0).tolist()]) for k in rng.permutation(np.arange(1, 1500)).tolist()]
    df = spark.createDataFrame([*rows, (0, [1.0] + [0.0] * 7)], "vec_id long, embedding array<double>").repartition(5)
    found = neighbours.nearest(df, df.filter("vec_id = 0").select("vec_id"), k=20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(k, 1.0) for k in range(1, 21)]


@pytest.mark.parametrize("lengths", ["one outlier", "mixed"])
def test_neighbours_of_vectors_of_different_length(spark, lengths):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if lengths == "mixed":
        vectors *= rng.lognormal(0, 0.5, (6000, 1))
    else:
        vectors[5] *= 3
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.filter("vec_id % 40 = 0").select("vec_id")).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    hits = 0
    for r in found:
        score = vectors @ vectors[r.query_id]
        score[r.query_id] = -np.inf
        hits += len({*np.argsort(-score)[:20].tolist()} & {*r.near})
    assert len(found) == 150 and hits / 3000 >= 0.9


def test_main_text_drops_templates(spark):
    rows = [(k, f"https://a.example.org/{k}", PAGE.format(k)) for k in range(6)] + [(6, "https://b.example.org", PAGE.format(6)), (7, None, None), (8, "x", "")]
    got = {r.page_id: r for r in html.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head {0} One two three four <b> 3 < 4 quoted by all"
    assert got[3].text == text.format(3) and got[3].n_chars == len(got[3].text)
    assert got[6].text == "Site of the week " + text.format(6)  # one page of a host is no template
    assert got[7].text == got[8].text == "" and len(got) == 9


def test_main_text_keeps_copied_articles_and_quotes(spark):
    body = "".join(f"<p>Paragraph {k} of an article that is served under many addresses.</p>" for k in range(4))
    own = lambda k: "".join(f"<p>Page {k} says this in its own paragraph {n}.</p>" for n in range(3))
    rows = [(k, f"https://c.example.org/{k}", f"<body><script>{k}</script><div>Menu {k}</div><div>{body}</div>") for k in range(8)]
    rows += [(k, f"https://d.example.org/{k}", f"<body><div>Site of the week</div><div>{own(k)}{'<p>A quote.</p>' * (k < 16)}</div>") for k in range(10, 210)]
    got = {r.page_id: r.text for r in html.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k].count("Paragraph") == 4 for k in range(8))
    assert got[10].endswith("paragraph 2. A quote.") and not any("week" in got[k] for k in range(10, 210))


def test_audit_finds_every_difference(spark):
    ours = spark.range(4000).select(F.concat(F.lit("f"), (F.col("id") % 2).cast("string")).alias("file"), (F.col("id") * 900).alias("offset"),
                                    F.encode(F.concat(F.lit("record "), "id"), "UTF-8").alias("record"))
    theirs = (ours.filter("offset != 9000").withColumn("record", F.when(F.col("offset") == 1800000, F.lit(b"bad")).otherwise(F.col("record")))
              .union(spark.sql("SELECT 'f7', 5L, cast(NULL AS binary)")))
    found = {(r.file, r.offset): r.state for r in merkle.audit(ours, theirs).collect()}
    assert found == {("f0", 9000): "missing", ("f0", 1800000): "changed", ("f7", 5): "added"}
    assert merkle.audit(ours, ours.repartition(3)).count() == 0
    assert merkle.audit(ours.limit(0), ours.limit(0)).count() == 0


def test_pipeline_runs_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert out.columns[:5] == docs.columns and 0 < out.count() < docs.count()
    assert out.filter(F.size("token_ids") != F.col("n_tokens")).count() == 0


def test_main_text_of_cut_off_pages():
    cut = "<p>Whole text.</p><img src=https://example.org/a/long/path/to/a/file.jpg alt=\"cut off"
    start = time.perf_counter()
    assert html.main_text(cut, set()) == html.main_text(cut + " " * 100_000, set()) == "Whole text."
    assert html.main_text("a < b <!-- never closed", set()) == "a < b"
    assert html.main_text("<a " * 100_000, set()) == ""
    assert time.perf_counter() - start < 2


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><div class="content no-sidebar"><article>{}</article></div><div id="sidebar">x</div>',
    '<div class="with-menu"><div class="main-menu">x</div><div>{}</div></div>',
    '<article class="post comments-open">{}<div class="comment-list"><article class="comment">x</article></div></article>',
    '<div class="sidebar"><main class="search">{}</main></div><div class="site-footer">x</div>',
    '<form id="page"><input><div>{}</div><div class="cookie-banner">x</div></form>',
])
def test_names_of_layouts_do_not_cost_the_article(page):
    text = "This is the text of an article that stays."
    assert html.main_text(page.format(f"<p>{text}</p>"), set()) == text
