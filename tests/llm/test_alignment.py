"""Alignment of two tokenizers against a brute-force version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from calendula.llm import alignment

TEXTS = [None, "", " ", "a", "Hello world", "Hello world", "Hello, unbelievable  worlds!\r\n\tYes \n\n it's 12345.", "日本語 é 😀 ½ naïve", "a▁b",
         "<s> <|endoftext|> <0x41> </s>", "x" * 5000, " lead", "tail ", "nul \x00 here", "the the the theatre", *[f"Sentence {i} tells of thing {i * i}, antidisestablishmentarianism." for i in range(40)]]


def brute_force(texts):
    """Token by token: byte ranges of both tokenizers, compared with one another."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    files = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(files, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(files, "piece_bpe_32k.model"))
    byte_of = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    byte_of |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if chr(c) not in byte_of)}
    piece = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    found, held = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a, bytes_b = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a], [piece(b.id_to_piece(i)) for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            found.append(([], [], "", 0, Counter()))
            continue
        ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] for side in (bytes_a, bytes_b)] if len(text) < 900 else [list(_running(side)) for side in (bytes_a, bytes_b)]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_i, to_j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, ids_a[i:to_i])) + "|" + ",".join(map(str, ids_b[j:to_j])))
            i, j = to_i, to_j
        links = Counter((x, y) for x, end_x, size_x in zip(ids_a, ends[0], map(len, bytes_a)) for y, end_y, size_y in zip(ids_b, ends[1], map(len, bytes_b))
                        if end_x - size_x < end_y and end_y - size_y < end_x)
        held.update(links.keys())
        found.append((ids_a, ids_b, ";".join(groups), len(groups), links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    return [(i, len(ids_a), len(ids_b), n_groups, links.total(), sum(m for p, m in links.items() if held[p] == best[p[0]]), sum(m * held[p] for p, m in links.items()),
             groups and hashlib.sha256(groups.encode()).hexdigest()) for i, (ids_a, ids_b, groups, n_groups, links) in enumerate(found)]


def _running(side):
    total = 0
    for token in side:
        total += len(token)
        yield total


def test_equals_brute_force(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, n_a int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, alignment.aligned_documents(spark, str(tmp_path)).collect()))
    assert found == brute_force(TEXTS)


def test_forgetting_windows_changes_nothing():
    files = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(files, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(files, "piece_bpe_32k.model"), "rb") as second:
        aligner = alignment.Aligner(first.read(), second.read())
    texts = [t or "" for t in TEXTS]
    once = aligner.rows(texts)
    aligner.forget()
    assert [aligner.rows([t])[0] for t in texts] == once == aligner.rows(texts)


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    for name, rows in {"none": [], "odd": [(None, "one text"), (None, "one text"), (7, "one text"), (7, None)]}.items():
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = alignment.aligned_documents(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(rows) and {r.count_sum for r in found if r.n_a} <= {3 * r.n_links for r in found}
