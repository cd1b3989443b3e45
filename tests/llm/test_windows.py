"""Removal of repeated word windows, against a brute-force version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from calendula.llm import windows

SCHEMA = "doc_id long, text string, slice string, place int"


def brute_force(rows, width):
    """Kept words and number of removed ones, one row at a time."""
    cut = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict = {}
    for i, words in cut:
        for k in range(len(words) - width + 1):
            key = tuple(words[k:k + width])
            first[key] = min(first.get(key, float("inf")), float("inf") if i is None else i)
    found = []
    for i, words in cut:
        gone = {k + j for k in range(len(words) - width + 1) for j in range(width)
                if first[tuple(words[k:k + width])] < (float("inf") if i is None else i)}
        found.append((-1 if i is None else i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(found)


def texts():
    rng = random.Random(5)
    vocabulary = ["Aa", "aa", "é", "日本", "a.", " ", "x" * 300, *map(str, range(40))]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, longer = prose(9), prose(400)
    found = [None, "", " \n\t", "one", " ".join(shared), "\r\n".join(shared)]
    for i in range(60):
        own = prose(rng.randrange(40))
        at = rng.randrange(len(longer) - 30)
        found.append("  ".join([*own, *(shared if i % 3 else longer[at:at + rng.randrange(5, 30)]), *prose(rng.randrange(12))]))
    return found + ["a " * 500, "a " * 700, " ".join(longer), " ".join(longer)]


@pytest.mark.parametrize("width", [1, 7, 8])
def test_equals_brute_force(spark, width):
    rows = list(enumerate(texts())) + [(3, "one"), (9, texts()[8]), (None, " ".join(texts()[-1].split()[:20])), (None, texts()[-1])]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(5)
    found = windows.without_repeated_windows(docs, width).withColumn("gone", F.expr("aggregate(removed, 0, (n, s) -> n + s.last - s.first + 1)"))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.gone, r.kept) for r in found.collect()) == brute_force(rows, width)


def test_intervals_are_maximal(spark):
    rows = [(1, "a b c d e f g h"), (2, "x a b c d y e f g h z"), (3, "b c d e f")]
    found = {r.doc_id: [(s.first, s.last) for s in r.removed] for r in windows.without_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()}
    assert found == {1: [], 2: [(1, 4), (6, 9)], 3: [(0, 4)]}


def test_empty_table_and_whole_query(spark, sf001):
    assert windows.without_repeated_windows(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(map(tuple, windows.repeated_substrings(spark, sf001).collect()))
    assert found == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in brute_force(rows, 50)]


def test_hashes_survive_packing():
    values = np.sort(np.random.default_rng(0).integers(0, 2 ** 64, 1000, np.uint64))
    assert (windows.unpacked(windows.packed(values)) == values).all()
    words = np.arange(20, dtype=np.uint64)
    for width in (1, 3, 6, 7, 20):
        assert len(windows.rolled(words, width, np.uint64(5))) == 21 - width
