"""The corpus operators as jobs of (spark, table_dir) with production parameters.

Each job reads whole tables from ``<table_dir>/<table>.parquet`` and returns one
result for all of their rows. Tokenizer files are read by the workers from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, counts, decontaminate, html, language_model, lines, neighbours, packing, simhash, toxicity, whitening


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(doc_id: str, parts: int) -> Column:
    """Part of a document in a fixed random split by id; null ids fall into part 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = table(spark, table_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0").select("vec_id"))


def document_language_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 7) == 2
    model = language_model.learn(docs.filter(~held_out))
    return language_model.scores(model, docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, table_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_document_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: how many lines repeat an earlier one, and the first document that they come from.

    ``class_id`` is the smallest doc_id with the first occurrence of one of the
    document's repeated lines, or its own id if it has none. Short lines count too,
    blank ones don't.
    """
    docs = table(spark, table_dir, "documents")
    repeated = lines.repeated_lines(docs, least_chars=1).groupBy("doc_id", "text_hash").agg(F.count("*").alias("n_repeated"), F.min("first_id").alias("first_id"))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"))
    same = sizes["doc_id"].eqNullSafe(repeated["doc_id"]) & (sizes["text_hash"] == repeated["text_hash"])
    return sizes.join(repeated, same, "left").select(
        sizes["doc_id"], "n_lines", F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("first_id", sizes["doc_id"]).alias("class_id"))


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.leaks(table(spark, table_dir, "documents"), table(spark, table_dir, "benchmark")).drop("text_hash")


def document_bpe_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and the digest of what they decode to."""
    coded = bpe.tokenized(table(spark, table_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        digest(F.col("decoded_text")).alias("decoded_sha256"))


def fitted_toxicity(spark: SparkSession, docs: DataFrame, table_dir: str) -> toxicity.Network:
    """A toxicity model fitted on labelled documents outside the held-out fifth."""
    labels = table(spark, table_dir, "labels").filter(_remainder("doc_id", 5) != 0)
    return toxicity.fit(docs, labels)


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, table_dir, "documents")
    scored = docs.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxicity(fitted_toxicity(spark, docs, table_dir), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_piece_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    return table(spark, table_dir, "documents").select("doc_id", counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))


def page_main_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.main_texts(table(spark, table_dir, "pages"))


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every whole embedding on the 32 directions in which embeddings vary most, scaled to variance one.

    ``deviation`` is null where it exceeds a 64-bit number.
    """
    vectors = table(spark, table_dir, "embeddings")
    fitted = whitening.fit(vectors)
    rows = whitening.whitened(vectors, fitted).select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
                                                      F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained[:32])) if fitted else F.array().cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.packed(table(spark, table_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)
