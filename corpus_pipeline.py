"""Clean a text corpus for language-model training.

Five stages, each a function of (spark, docs, table_dir) on what the stage before
it kept: drop toxic documents, drop repeated lines, keep one document of each
near-duplicate group, drop documents that hold benchmark items, and tokenize.
Documents are rows of ``doc_id, text, lang, source, n_chars``; other columns are
carried along. Rows with the same id and text are one document to the stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, lines, simhash, toxicity
from tessera.llm.jobs import fitted_toxicity, table, tokenizer_file
from tessera.session import stored


def _same(docs: DataFrame, other: DataFrame) -> Column:
    """Rows of another table about the same document, by ``doc_id`` and ``text_hash``."""
    return docs["doc_id"].eqNullSafe(other["doc_id"]) & (F.xxhash64(docs["text"]) == other["text_hash"])


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that score under one half.

    A null or empty text scores as an empty one; repeated rows stay or go together.
    """
    return docs.filter(toxicity.toxicity(fitted_toxicity(spark, docs, table_dir), F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one; one that only has such lines stays with an empty text.

    Null texts stay null. Rows with one id and text keep the same lines.
    """
    repeated = lines.repeated_lines(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("number").alias("numbers"))
    text = F.when(repeated["numbers"].isNull(), docs["text"]).otherwise(lines.without_lines(docs["text"], repeated["numbers"]))
    changed = {"text": text.alias("text"), "n_chars": F.when(repeated["numbers"].isNull(), docs["n_chars"]).otherwise(F.length(text)).cast("long").alias("n_chars")}
    return docs.join(repeated, _same(docs, repeated), "left").select(*(changed.get(c, docs[c]) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Null, empty and blank texts are one group. Of repeated rows one stays. The kept ids
    grow with the documents, so they are merged in, not broadcast.
    """
    found = simhash.near_duplicates(docs)
    kept = (found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("kept"))
            .select("kept.doc_id", "kept.text_hash"))
    copy = F.row_number().over(W.partitionBy(kept["doc_id"], kept["text_hash"]).orderBy(kept["text_hash"]))
    row = F.struct(*(docs[c] for c in docs.columns))
    return docs.join(kept.hint("merge"), _same(docs, kept)).select(row.alias("row"), copy.alias("copy")).filter("copy = 1").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without benchmark items.

    Null and empty texts hold none; repeated rows stay or go together.
    """
    leaks = decontaminate.leaks(docs, table(spark, table_dir, "benchmark"))
    return docs.join(leaks, _same(docs, leaks), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents with their byte-level BPE ``token_ids``, and the text that these decode to.

    A null text has no tokens and becomes empty; repeated rows stay.
    """
    coded = bpe.tokenized(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.withColumns({"text": F.col("decoded_text"), "n_tokens": F.size("token_ids")}).drop("decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each keeps is stored in the shared folder."""
    docs = table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
