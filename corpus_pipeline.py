"""Preparing a corpus for training: from raw documents to mixed, tokenized text.

Each stage takes the documents its predecessor kept and returns documents in the same columns; the
last returns token ids.  Stages are written to the session's shared folder and read back, so a lost
executor costs no more than the stage that was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm import bpe, lines, mixing, ngram_join, quality
from calendula.llm.storage import stored

# A near copy shares 80% of its five-word runs, so at most about a quarter of its lines differ.
LEAST_LEFT = 0.25


def keep_acceptable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the folder's labels, rejects.

    Null and empty texts are judged like others, repeated rows alike; without labels all are kept.
    """
    return quality.accepted(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has.

    Documents of which less than ``LEAST_LEFT`` of the text is left go as a whole: full copies, and
    near copies, whose few changed lines are no documents of their own.  A text without anything to
    remove stays as it is, null and empty ones included.
    """
    left, removed = "line_dedup_least", "line_dedup_removed"
    sized = docs.withColumn(left, F.length(F.trim("text")) * LEAST_LEFT)
    rows = lines.without_repeats(sized, removed=removed).where((F.col(removed) == 0) | (F.length(F.trim("text")) > F.col(left)))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id and its text become one; a document without an id stays.  Rows with the
    same id and different texts are decided each on its own.  What needs a decision is stored first,
    so Spark knows its size when it chooses the joins.
    """
    ids = ngram_join.joined(docs).where("doc_id is not null").groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("rows"), F.min(F.col("component_id") == F.col("doc_id")).alias("first"))
    decided = stored(ids.where("rows > 1 or not first"), "near-duplicate-ids")
    same = (docs["doc_id"] == decided["doc_id"]) & (F.xxhash64(docs["text"]) == decided["text_hash"])
    several = docs.join(decided.where("first"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(decided, same, "left_anti").unionByName(several).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights.

    A null source is a source of its own; texts without words may stay or go.
    """
    return mixing.mixed(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, number of tokens and packed token ids of each row of the mix; a null or empty text has none."""
    coded = bpe.encode_texts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_acceptable),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.lower().replace(' ', '-')}")
    return docs
