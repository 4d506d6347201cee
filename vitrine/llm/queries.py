"""The corpus operators applied to the tables of one folder.

Every function takes (spark, root) and returns one DataFrame over the whole
table. Bulky outputs (texts, token ids, spans) are reduced to counts and
digests here; call the operators for the outputs themselves.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (bpe, chat, decontamination, fingerprints, lexical_search, line_dedup, lm_scoring,
                         near_duplicates, nearest, passages, quality, toxicity)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's line counts and a digest of its text without shared lines."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, table(spark, root, "benchmark"))
    n_hit = decontamination.hit_words(F.col("hit_spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))


def labelled_for_training(spark: SparkSession, root: str, folds: int, held_out: int) -> DataFrame:
    """Labels of the documents that a classifier may learn from."""
    return table(spark, root, "labels").where(fold(folds) != held_out)


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of good quality; every fifth fold is held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit(docs, labelled_for_training(spark, root, 5, 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens and digests of token ids and decoded text of each document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, word_tokenizer(tokenizer_dir))
    return encoded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The word-level BPE definition in ``tokenizer_dir``, by default TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Path(folder, "word_bpe_49k.json").read_text(encoding="utf-8")


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training text of every conversation that isn't part of a longer one."""
    return chat.format_conversations(table(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being toxic; every fourth fold is held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    grammar = toxicity.fit(docs, labelled_for_training(spark, root, 4, 2))
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    groups = near_duplicates.near_duplicates(table(spark, root, "documents"), words=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words and more that documents share, and the class of documents that they join."""
    return passages.with_classes(passages.shared_passages(table(spark, root, "documents")))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Each document's likelihood by the attention model and by word counts; one fold in five is held out."""
    held_out = fold(5) == 1
    scored = lm_scoring.score_texts(table(spark, root, "documents"), ~held_out, word_tokenizer())
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    groups = fingerprints.fingerprint_groups(table(spark, root, "documents"), words=3, distance=2)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def documents_like_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most terms with each benchmark item."""
    found = lexical_search.best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"})
