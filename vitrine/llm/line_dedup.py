"""Dropping lines that many documents share.

Every line is normalised and hashed. A hash found in ``min_docs`` documents or
more is boilerplate, and all its lines go from every document. Only hashes and
positions are shuffled for that; the texts themselves move once, when the
positions to drop meet their document and the rest is joined again in order.

Everything is a Spark expression. A line that a third of all documents hold is
one hash: its count is summed map-side, and the join that finds its positions
has a single row for it on the other side, so Spark can split the rest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import spare_prefix
from vitrine.session import work_path

LINE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line as compared: outer ASCII white space off, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(LINE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus line counts.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; input columns of these
    names are replaced. Lines whose key has fewer than ``min_chars`` code points
    always stay. Each row counts as one document, also when ids repeat or are
    null. A null text counts as one empty line and stays null; a text whose
    lines all go becomes empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    mark = spare_prefix(docs)
    k1, k2, drop, lines, cut, rest = (mark + c for c in ("k1", "k2", "drop", "lines", "cuts", "kept"))
    body = F.col(f"`{text}`")
    # Equal id and text lose equal lines, so these hashes are key enough.
    keys = [F.xxhash64(F.col(f"`{doc_id}`"), body).alias(k1), F.xxhash64(body).alias(k2)]
    key = lambda line: F.when(F.length(line_key(line)) >= min_chars, F.xxhash64(line_key(line)))
    path = work_path(spark, "line-hashes")
    docs.select(*keys, F.transform(F.split(body, "\n"), key).alias("hashes")).write.parquet(path)
    hashed = spark.read.parquet(path)

    shared = (hashed.select(F.explode(F.array_distinct("hashes")).alias("h")).where("h is not null")
              .groupBy("h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select("h"))
    drops = (hashed.dropDuplicates([k1, k2]).select(k1, k2, F.posexplode("hashes").alias("pos", "h"))
             .join(shared, "h").groupBy(k1, k2)
             .agg(F.sort_array(F.collect_list("pos")).alias(drop)))

    lined = (docs.select("*", *keys).join(drops.hint("merge"), [k1, k2], "left")
             .withColumn(lines, F.split(F.coalesce(body, F.lit("")), "\n")))
    # What lies between two dropped positions stays.
    cuts = F.concat(F.array(F.lit(-1)), F.col(drop), F.array(F.size(lines)))
    kept = lined.withColumn(cut, cuts).withColumn(rest, F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(cut) - 1),
        lambda i: F.slice(lines, F.element_at(cut, i) + 2,
                          F.element_at(cut, i + 1) - F.element_at(cut, i) - 1))))
    out = [F.when(F.col(drop).isNull(), body).otherwise(F.array_join(rest, "\n")).alias(c)
           if c == text else F.col(f"`{c}`") for c in docs.columns]
    return kept.select(*out, F.size(lines).cast("long").alias("n_lines"),
                       F.coalesce(F.size(F.when(F.col(drop).isNotNull(), F.col(drop))), F.lit(0))
                       .cast("long").alias("n_dropped"))
