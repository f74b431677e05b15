"""Each stage of the cleaning pipeline on its own, on small documents made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COMMON = "This line stands in more than one document of the corpus."
STORY = " ".join(f"word{k} of{k % 7} story{k * k % 11}" for k in range(40))


@pytest.fixture
def docs(spark):
    """Documents with null and empty texts, a repeated row, and columns named like internal ones."""
    def build(*texts):
        rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate([*texts, None, ""])]
        return (spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long")
                .withColumn("text_hash", F.lit("x")).withColumn("root", F.lit(1)))
    return build


def test_line_stage_keeps_documents_and_first_lines(spark, docs, odd_dir):
    out = pipeline.drop_repeated_lines(spark, docs(f"{COMMON}\nOne.", f"Two.\n{COMMON}", COMMON), odd_dir)
    assert sorted((r.doc_id, r.text or "", r.n_chars) for r in out.collect()) == [
        (0, f"{COMMON}\nOne.", len(COMMON) + 5), (0, f"{COMMON}\nOne.", len(COMMON) + 5), (1, "Two.", 4), (2, "", 0), (3, "", 0), (4, "", 0)]


def test_duplicate_stage_keeps_one_of_each(spark, docs, odd_dir):
    out = pipeline.keep_one_of_each(spark, docs(STORY, "Another text altogether, about something else.", STORY.upper()), odd_dir)
    assert sorted(r.doc_id for r in out.collect()) == [0, 1, 3]


def test_leak_stage_drops_documents_with_items(spark, docs, odd_dir):
    item = next(r.text for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect() if len((r.text or "").split()) > 15)
    out = pipeline.drop_leaks(spark, docs(STORY, f"Before it. {item} After it."), odd_dir)
    assert sorted(r.doc_id for r in out.collect()) == [0, 0, 2, 3]


def test_token_stage_gives_the_text_back(spark, docs, odd_dir):
    out = pipeline.tokenize(spark, docs(STORY, "Ünï 😀  <|endoftext|>"), odd_dir).collect()
    assert sorted((r.doc_id, r.text) for r in out) == sorted([(0, STORY), (0, STORY), (1, "Ünï 😀  <|endoftext|>"), (2, ""), (3, "")])
    assert all(r.n_tokens == len(r.token_ids) and bool(r.text) == bool(r.n_tokens) for r in out)


def test_toxicity_stage_treats_equal_rows_alike(spark, docs, medium_dir):
    found = docs(STORY, "A quiet walk along the river in the morning.")
    out = pipeline.drop_toxic(spark, found, medium_dir)
    assert out.columns == found.columns and sum(r.doc_id == 0 for r in out.collect()) in (0, 2)


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, docs, odd_dir, stage):
    none = docs(STORY).limit(0)
    out = stage(spark, none, odd_dir)
    assert out.columns[:7] == none.columns and out.count() == 0


def test_duplicate_stage_broadcasts_no_ids(spark, docs, odd_dir):
    out = pipeline.keep_one_of_each(spark, docs(STORY, STORY, "Another text."), odd_dir)
    assert out.count() == 3
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
