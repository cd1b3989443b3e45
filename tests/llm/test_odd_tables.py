"""Empty tables, null columns, repeated rows and clashing column names, made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from calendula.llm import bpe, fingerprints, language, lines, mixing, nearest, ngram_join, pseudonyms, quality, warc
from calendula.llm.storage import stored
from calendula.sources.tables import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"Sentence {i} tells of thing {i * i} and of place {i * 7}." for i in range(40))
ROWS = [
    (None, None, None, None, None), (None, PROSE, None, None, None), (1, None, "en", "web", 0), (2, "", "en", "web", 0),
    (3, PROSE, "en", "web", len(PROSE)), (3, PROSE, "en", "web", len(PROSE)), (4, PROSE + " End.", "de", None, 1),
    (5, "short", "en", "web", 5), (5, "another text under the same id", None, "books", 5), (6, "word " * 300_000, "en", "books", 1),
]
CLASHING = ["size", "mark", "block", "place", "part", "shards", "removed_chunks", "component_id", "n_shingles", "replaced", "guest",
            "range", "chunk", "keeper", "token_ids", "quality_score", "text_hash", "count", "label", "target"]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)
    return rows.select("*", *[F.lit("kept").alias(c) for c in CLASHING])


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


OPERATORS = {
    "fingerprints": fingerprints.edited_fingerprints,
    "lines": lines.without_repeats,
    "pseudonyms": lambda d: pseudonyms.pseudonymised(d, "key"),
    "near duplicates": ngram_join.joined,
    "tokens": lambda d: bpe.decode_ids(bpe.encode_texts(d, tokenizer()), tokenizer()),
    "mix": lambda d: mixing.draws(mixing.sized_documents(d), 4),
    "quality": lambda d: quality.scored(d, quality.train(d, d.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_once(docs, name):
    found = OPERATORS[name](docs)
    assert len(set(found.columns)) == len(found.columns)
    order = lambda ids: sorted(ids, key=lambda i: (i is not None, i))
    assert order(r.doc_id for r in found.select("doc_id").collect()) == order(r.doc_id for r in docs.select("doc_id").collect())


def test_pages_and_vectors(docs, spark):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"), *CLASHING)
    assert language.identify(pages, *language.train(docs)).count() == docs.count()
    files = warc.write_archives(warc.with_references(pages), new_run_folder(spark, "odd-archives"))
    assert warc.read_archives(files).count() == docs.count()
    prints = fingerprints.merged_fingerprints(fingerprints.edited_fingerprints(docs).withColumn("even", F.col("doc_id") % 2), "even")
    assert prints.count() == (3 if docs.count() else 0)
    vectors = nearest.integer_vectors(docs.select(F.col("doc_id").alias("vec_id"), F.array(F.col("n_chars").cast("double")).alias("embedding"), *CLASHING))
    assert nearest.top_k(vectors.where("vec_id = 3"), vectors).count() == (5 if docs.count() else 0)


def test_stages_keep_columns_and_one_document_of_a_group(docs, spark):
    folder = new_run_folder(spark, "odd-corpus")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stored(stage(spark, rows, folder), "odd-stage")
        assert rows.columns == docs.columns
    tokens = corpus_pipeline.STAGES[-1][1](spark, rows, folder)
    assert tokens.count() == rows.count()
    alone = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    if docs.count():
        assert sorted(r.doc_id for r in alone.where("doc_id is not null").collect()) == [1, 2, 3, 5, 5, 6]


def test_rows_with_one_id_are_decided_by_their_own_text(spark):
    docs = spark.createDataFrame([(1, PROSE), (2, PROSE + " End."), (2, "a text that resembles nothing else in the table")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == [PROSE, "a text that resembles nothing else in the table"]


def test_of_near_copies_one_document_stays_whole(spark):
    """Forty sentences each; copies differ in one, and the stages leave no part of them."""
    sentences = [f"Sentence number {i} tells of thing {i * i} and of a place called {i * 7}." for i in range(40)]
    copies = [" ".join([*sentences[:i], f"This one was written anew for copy {i}, with words of its own that no other has.", *sentences[i + 1:]]) for i in (5, 20, 39)]
    texts = [" ".join(sentences), *copies, "A document of its own, which resembles none of the others in the table."]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = stored(stage(spark, docs, ""), "near-copies")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(0, texts[0]), (4, texts[4])]


def test_the_corpus_loses_repeated_lines_by_spark_alone(spark, capsys):
    corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(ROWS, SCHEMA), "").explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and not any(step in plan for step in ("InArrow", "InPandas", "EvalPython"))


def test_small_sources_come_near_their_targets(spark):
    """Ten documents a source; targets worked out from the weights 5, 2, 1."""
    sizes = {s: [40 + 13 * ((i * 7 + k) % 10) for i in range(10)] for k, s in enumerate("abc")}
    docs = spark.createDataFrame([(100 * k + i, "w " * n, s) for k, (s, ns) in enumerate(sizes.items()) for i, n in enumerate(ns)], "doc_id long, text string, source string")
    total = sum(map(sum, sizes.values()))
    rows = mixing.draws(mixing.sized_documents(docs), 3).groupBy("source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken")).collect()
    assert all(abs(r.taken / (total * {"a": 5, "b": 2, "c": 1}[r.source] / 8) - 1) < 0.04 for r in rows) and len(rows) == 3
