"""Training-data operators on small rows made up for the test, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from calendula.llm import bpe, fingerprints, language, lines, mixing, nearest, ngram_join, pseudonyms, quality, warc
from calendula.llm.shingles import shingle_hashes
from calendula.sources.tables import work_root

WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:120])
TEXTS = [None, "", " \n", "one", "One", BASE, BASE, BASE.replace("w60 ", "other "), " ".join(WORDS[100:300]),
         "a b c d e", " ".join(WORDS[:60]), "x" * 200_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts=TEXTS):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    sets = [set(shingle_hashes(t).tolist()) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.joined(table(spark)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.joined(table(spark).limit(0)).count() == 0


def test_links_cross_the_dividing_size():
    for divide in (0, 30, 50, 10_000):
        for size in range(4, 80, 3):
            a = np.sort(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(97))
            for drop in range(len(a) // 5 + 1):
                b = a[drop:]
                if 100 * len(b) >= 80 * len(a) and drop:
                    assert np.intersect1d(ngram_join.keys(a, divide, []), ngram_join.keys(b, divide, [])).size


def test_fingerprints_merge_and_estimate(spark):
    a, b = fingerprints.sketch(BASE), fingerprints.sketch(" ".join(WORDS[:80]))
    assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all()
    assert fingerprints.resemblance(a, b) == pytest.approx(76 / 116) and fingerprints.containment(b, a) == 1
    assert fingerprints.distinct_shingles(fingerprints.sketch(" ".join(map(str, range(20_004))))) == pytest.approx(20_000, rel=0.3)
    rows = sorted(fingerprints.edited_fingerprints(table(spark)).collect(), key=lambda r: r.doc_id)
    for i, row in enumerate(rows):
        text, following = TEXTS[i] or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert rows[5].fingerprint == rows[6].fingerprint and rows[5].near_next == 1


def test_repeated_passages_stay_in_one_document(spark):
    shared = " ".join(f"This is shared sentence number {i} of the passage." for i in range(12))
    docs = table(spark, [f"Own start {i}. {shared} Own end {i}." for i in range(3)] + [None, "", shared[:30]])
    rows = {r.doc_id: r for r in lines.without_repeats(docs).collect()}
    assert rows[0].text.count("shared") == 12 and rows[0].removed_chunks == 0 and len(rows) == 6
    assert all(rows[i].text == f"Own start {i}. Own end {i}." and rows[i].removed_chunks == 12 for i in (1, 2))
    assert rows[3].text is None and rows[4].text == "" and rows[5].text == shared[:30]
    assert "".join(lines.lines_of(shared + "\n\n")) == shared + "\n\n"


def test_shared_passages_of_any_place_and_length_go_whole(spark):
    passages = ["One single sentence of more than sixty characters that stands in two of the documents.",
                "Short. " * 3 + "Then comes a sentence of more than sixty characters, which is followed by two. Of. Them.",
                "A. B. C. D. E. F. G. H. I. J. K. L. M. N. O. P. Q. R. S. T. U. V. W. X."]
    for passage in passages:
        rows = {r.doc_id: r.text for r in lines.without_repeats(table(spark, [f"{passage} Mine.", f"Begin here. {passage} End there.", f"Other.\n{passage}"])).collect()}
        assert rows == {0: f"{passage} Mine.", 1: "Begin here. End there.", 2: "Other.\n"}


def test_full_copies_become_empty(spark):
    texts = ["Yes.", "A first sentence that is longer than sixty characters stands at the beginning. No. Well.\n\nSo be it.", "Yes. But no."]
    rows = {r.doc_id: r.text for r in lines.without_repeats(table(spark, texts + texts[:2])).collect()}
    assert [rows[i] for i in range(5)] == texts + ["", ""]


def test_texts_with_a_noncharacter_are_cut_like_others(spark):
    shared = " ".join(f"This is shared sentence number {i} of the passage." for i in range(4))
    rows = {r.doc_id: r.text for r in lines.without_repeats(table(spark, [f"{shared} Mine.", f"Own \uffff start. {shared} Own end."])).collect()}
    assert rows[1] == "Own \uffff start. Own end."


def test_repeated_passages_equal_brute_force(spark):
    """Texts of short and long lines drawn anew from a few, so that windows of one to many lines recur."""
    drawn = np.random.default_rng(7)
    pool = ["A.", "Bé!", "", " Who?", "Six words stand in this line.", "This line alone has more than sixty characters, as it goes on and on.", "\U0001f600 smiles."]
    texts = ["".join(pool[k] + drawn.choice([" ", "\n"]) for k in drawn.integers(0, len(pool), drawn.integers(1, 30))) for _ in range(60)]
    cut = [lines.lines_of(t) for t in texts]
    bare = [tuple(line.strip(" \n") for line in c) for c in cut]

    def windows(b):
        long = lambda a, z: len(" ".join(b[a:z])) >= 60
        spans = [(a, z) for a in range(len(b)) for z in range(a + 1, len(b) + 1) if long(a, z) and (z == a + 1 or not (long(a, z - 1) and long(a + 1, z)))]
        return spans or [(0, len(b))] * any(b)

    seen, expected = set(), {}
    for i, b in enumerate(bare):
        gone = {k for a, z in windows(b) if b[a:z] in seen for k in range(a, z)}
        expected[i] = ("".join(line for k, line in enumerate(cut[i]) if k not in gone), len(gone))
        seen |= {b[a:z] for a, z in windows(b)}
    assert {r.doc_id: (r.text, r.removed_chunks) for r in lines.without_repeats(table(spark, texts)).collect()} == expected


def test_repeated_passages_are_removed_by_spark_alone(spark, capsys):
    docs = table(spark, ["One line of a text.", "Another line of a text."])
    lines.line_windows(docs.select("doc_id", "text"), 60).explain()
    lines.without_repeats(docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and not any(step in plans for step in ("InArrow", "InPandas", "EvalPython"))


def test_pseudonyms_are_valid_linked_and_reversible_in_number(spark):
    docs = table(spark, ["Card 4111 1111 1111 1111.", "again 4111111111111111", "not 4111111111111112", "on 2021-02-30", "on 2021-02-28", None])
    rows = [r.text for r in sorted(pseudonyms.pseudonymised(docs, "key").collect(), key=lambda r: r.doc_id)]
    card = rows[0][5:-1].replace(" ", "")
    assert rows[1] == f"again {card}" and card != "4111111111111111" and rows[2:4] == ["not 4111111111111112", "on 2021-02-30"]
    assert spark.range(1).select(pseudonyms.luhn(F.lit(card))).first()[0] == 0 and rows[4] != "on 2021-02-28" and rows[5] is None
    assert spark.range(17 * 43).select(pseudonyms.permuted(F.col("id"), 17, 43, "key", "test")).distinct().count() == 17 * 43


def test_the_session_names_the_key_of_pseudonyms(spark):
    folder = f"{work_root(spark)}/tests/key-{uuid.uuid4().hex}"
    table(spark, ["on 2021-02-28, card 4111111111111111"]).write.parquet(f"{folder}/documents.parquet")
    text = lambda *key: pseudonyms.pseudonymised_documents(spark, folder, *key).first().text
    public = text()
    spark.conf.set("calendula.pseudonym_key", "made up for the test")
    try:
        assert text() == text("made up for the test") != public
    finally:
        spark.conf.unset("calendula.pseudonym_key")


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "Don't STOP<|endoftext|>now", "ΑΣ ²½ İ é 日本語😀 \x1c a", "unbelievably " * 50]
    rows = sorted(bpe.decode_ids(bpe.encode_texts(table(spark, texts), path), path).collect(), key=lambda r: r.doc_id)
    for text, row in zip(texts, rows):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.decoded == known.decode(ids, skip_special_tokens=False)


def test_archives_round_trip_over_small_ranges(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", p) for i, p in enumerate([None, "", "é" * 700, "é" * 700, "a", "a"])] + [(None, None, "z" * 9000)], "page_id long, url string, html string")
    folder = f"{work_root(spark)}/tests/warc-{uuid.uuid4().hex}"
    files = warc.write_archives(warc.with_references(pages), folder, most_bytes=600)
    found = sorted((r.page_id or -1, r.record_type, r.payload_bytes, r.refers_to) for r in warc.read_archives(files, 97).collect())
    assert found == [(-1, "response", 0, None), (-1, "response", 9000, None), (1, "response", 0, None), (2, "revisit", 1400, 3),
                     (3, "response", 1400, None), (4, "response", 1, None), (5, "response", 1, None)]


def test_foreign_members_and_damage_are_passed_over(spark, tmp_path):
    """An archive with members made up for the test: text, other record types, odd headers, stray bytes."""
    other = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x>\r\n%sContent-Length: 3\r\n\r\nabc\r\n\r\n"
    page = lambda i: warc.record(i, "http://x", b"body", hashlib.sha1(b"body").hexdigest(), 4, None)
    pack = lambda data: gzip.compress(data)
    parts = [pack(page(1)), pack(b"not a record"), pack(page(2)), pack(other % (b"warcinfo", b"")), pack(b""), b"\x1f\x8b\x08stray",
             pack(other % (b"resource", b"WARC-Page-ID: x7\r\nWARC-Payload-Digest: md5:00\r\n")), pack(page(3))[:-9], pack(page(4))]
    path = tmp_path / "foreign.warc.gz"
    path.write_bytes(b"".join(parts))
    for step in (40, 1 << 20):
        rows = warc.read_archives(spark.createDataFrame([(str(path), path.stat().st_size)], "path string, size long"), step).collect()
        assert sorted((r.record_type, r.page_id or 0, bytes(r.payload)) for r in rows) == [
            ("resource", 0, b"abc"), ("response", 1, b"body"), ("response", 2, b"body"), ("response", 4, b"body"), ("warcinfo", 0, b"abc")]


def test_archives_lie_where_spark_looks_for_their_path(spark):
    assert warc.open_storage("/a/b", "mock://")[0].type_name == "mock"
    assert warc.open_storage("/a/b", warc.default_storage(spark)) == warc.open_storage("file:/a/b", "mock://")


def test_copies_refer_to_the_largest_page(spark):
    """Against a loop over the rows, with repeated and missing page numbers."""
    rows = [(i % 37 if i % 11 else None, "u", "x" * (990 + i % 23) if i % 5 else None) for i in range(200)]
    found = warc.with_references(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    largest = {}
    for page, _, text in rows:
        if text and len(text) >= 1000 and page is not None:
            largest[text] = max(page, largest.get(text, page))
    expected = [(page, len(text or ""), None if largest.get(text, page) == page else largest[text]) for page, _, text in rows]
    assert sorted(map(str, expected)) == sorted(str((r.page_id, r.payload_bytes, r.refers_to)) for r in found)
    assert all((r.payload is None) == (r.refers_to is not None) for r in found)


def test_mix_meets_targets_and_quotas_are_exact(spark):
    docs = table(spark, ["word " * (1 + i % 7) for i in range(600)] + [None])
    rows = mixing.draws(mixing.sized_documents(docs), 4).withColumn("taken", F.col("size") * F.size("shards"))
    for r in rows.groupBy("source", "target").agg(F.sum("taken").alias("taken"), F.max(F.size("shards")).alias("most")).collect():
        assert abs(r.taken - r.target) <= 7 and r.most <= 3
    table_ = mixing.split_quotas(np.array([7, 0, 100]), 5, np.random.default_rng(1))
    assert table_.sum(0).tolist() == [7, 0, 100] and np.ptp(table_.sum(1)) <= 1


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    x = np.round(rng.normal(size=(300, 8)), 1)
    x[50:120] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [float("nan")] * 8), (302, [None] * 8)]
    vectors = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted(map(tuple, nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors).collect()))
    whole = np.floor(x * 256)
    expected = []
    for q in range(0, 300, 50):
        order = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(order)]
    assert found == expected


def test_quality_and_language_on_held_out_labels(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 4 <> 0"))
    held = quality.scored(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    good = (held["quality"] == 1) & (held["toxic"] == 0)
    assert (held["quality_score"] >= 0.5)[good].mean() > 0.95 and (held["quality_score"] < 0.5)[held["quality"] == 0].mean() > 0.8
    assert quality.accepted(docs, labels.limit(0)).count() == docs.count()
    pages = docs.where("doc_id % 4 = 0 and length(text) > 200").select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "lang")
    found = language.identify(pages, *language.train(docs.where("doc_id % 4 <> 0"))).join(pages.select("page_id", "lang"), "page_id").toPandas()
    assert (found["language"] == found["lang"]).mean() > 0.95


def test_a_hundred_languages(spark):
    """Languages made up for the test, each with syllables of its own."""
    rng = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    syllables = [["".join(rng.choice(letters, 4)) for _ in range(12)] for _ in range(100)]
    text = lambda i: " ".join(rng.choice(syllables[i % 100], 60))
    docs = spark.createDataFrame([(i, text(i), f"l{i % 100:02}") for i in range(300)], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(i, f"http://host{i % 100}.test/", text(i)) for i in range(200)], "page_id long, url string, html string")
    found = language.identify(pages, *language.train(docs)).collect()
    assert len(found) == 200 and all(r.language == f"l{r.page_id % 100:02}" and r.confidence > 0.5 for r in found)


def test_metadata_tells_sources_apart():
    marks = [set(quality.metadata_view(source, lang, 100)[1].tolist()) for source, lang in (("web", "en"), ("books", "en"), (None, None))]
    assert len(marks[0]) == 4 and len(marks[0] & marks[1]) == 2 and len(marks[0] & marks[2]) == 1
