"""From raw documents to a training corpus, stage by stage.

STAGES lists the stages in order. Each takes (spark, docs, root), where root is
the folder with the labels and the benchmark, and returns the documents it
keeps with their columns; the last one returns token ids. ``run`` applies them
to the documents in a folder and stores each stage's result before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, decontamination, line_dedup, near_duplicates, quality, queries
from vitrine.llm.texts import spare_prefix
from vitrine.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit(docs, queries.table(spark, root, "labels"))
    score = spare_prefix(docs) + "quality"
    scored = quality.score_quality(docs, model, out=score)
    return scored.where(F.col(score) >= 0.3).select(*_columns(docs))


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold."""
    return line_dedup.drop_shared_lines(docs, min_docs=10).select(*_columns(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicates, the document with the smallest id.

    Rows with the same id and text are one document, and one of them stays.
    Different texts under one id are judged apart. A document without an id
    only stays if none of its near-duplicates has one.
    """
    key = spare_prefix(docs) + "key"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    named = keyed.groupBy(F.col(key).alias("id")).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    path = work_path(spark, "groups")
    near_duplicates.near_duplicates(keyed, words=5, percent=80, doc_id=key).join(named, "id").write.parquet(path)
    groups = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.id")
    copies = groups.join(first, "id", "left_anti").select(F.col("id").alias(key))
    repeated = groups.where("n > 1").join(first, "id", "left_semi").select(F.col("id").alias(key))
    kept = keyed.join(copies.union(repeated), key, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(*_columns(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.find_benchmark_text(docs, queries.table(spark, root, "benchmark"))
    n_hit = decontamination.hit_words(F.col("hit_spans"))
    return found.where(~decontamination.is_contaminated(F.col("n_words"), n_hit)).select(*_columns(docs))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed token ids of every document."""
    # Workers stay alive between stages, so what they remember counts in every stage.
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), queries.word_tokenizer(), remembered=60_000)
    return encoded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training corpus of one folder."""
    docs = queries.table(spark, root, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
