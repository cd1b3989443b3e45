"""Alignment of two tokenizers' tokens of the same texts, and how usual each pair of tokens is.

A text is tokenised whole by a byte-level BPE (A) and by a sentence-piece model (B).  Where tokens of
both that carry a leading space begin at the same byte, the text is cut into windows.  Windows repeat
as words do, so each distinct pair of id sequences is aligned once and remembered.  A window's
tokens fall into groups at the bytes where tokens of both end, and tokens that share a byte are linked.

How many documents hold a linked pair is counted over all documents.  Documents are dealt to slices; a
slice sends each distinct pair once to the bucket of its A id, which answers with the totals.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.packing import from_planes, packed, planes, unpacked
from calendula.llm.shingles import mix
from calendula.llm.storage import stored

BATCH_CHARS = 1_000_000
REMEMBERED_LINKS = 1_500_000
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_WIDE = np.uint64(32)


def byte_level_ranks(definition: str) -> dict[bytes, int]:
    """Bytes and id of each token of a byte-level BPE file, special tokens left out.

    Printable characters stand for themselves there, and the other bytes for characters from 256 on.
    """
    spec = json.loads(definition)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if made != sorted(made):
        raise ValueError("token ids must rise in the order of the merges")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(m[1], 16)]) if model.is_byte(i) and (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


def alike(ids: list[np.ndarray], cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first of each kind of window, and the kind of every window.

    Windows are compared by a hash of their ids and places, then id by id; should different ones ever
    share a hash, each is a kind of its own.
    """
    lengths = [np.diff(c, append=len(side)) for side, c in zip(ids, cuts)]
    total = np.zeros(len(cuts[0]), np.uint64)
    for side, start, length in zip(ids, cuts, lengths):
        place = np.arange(len(side)) - np.repeat(start, length)
        total = mix(total) + np.add.reduceat(mix(side + (place.astype(np.uint64) << _WIDE) + np.uint64(1)), start)
    _, first, kind = np.unique(total, return_index=True, return_inverse=True)
    for side, start, length in zip(ids, cuts, lengths):
        like = first[kind]
        if (length[like] != length).any() or (side[np.arange(len(side)) + np.repeat(start[like] - start, length)] != side).any():
            return np.arange(len(total)), np.arange(len(total))
    return first, kind


class Aligner:
    """Tokenises texts with both models and aligns them window by window."""

    def __init__(self, definition: str, model: bytes):
        ranks = byte_level_ranks(definition)
        self.a = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = piece_bytes(self.b)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.length, self.marked = zip(*((np.array([len(t) for t in ts], np.int64), np.array([t[:1] == b" " for t in ts])) for ts in (tokens, self.bytes_b)))
        self.sizes = [length.tolist() for length in self.length]
        self.forget()

    def forget(self) -> None:
        """Windows by their ids; groups, number of groups, and end of the links of each in ``links``."""
        self.windows: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []
        self.n_groups, self.ends, self.links = array("q"), array("q", [0]), array("Q")

    def window(self, key: tuple[bytes, bytes]) -> int:
        """Align the tokens of a window that was not seen before; returns its number."""
        a, b = (memoryview(k).cast("I").tolist() for k in key)
        size_a, size_b = self.sizes
        groups, links, i, j, first_a, first_b = [], self.links, 0, 0, 0, 0
        ahead = size_a[a[0]] - size_b[b[0]]
        while True:
            links.append(a[i] << 32 | b[j])
            if ahead < 0:
                i += 1
                ahead += size_a[a[i]]
            elif ahead:
                j += 1
                ahead -= size_b[b[j]]
            else:
                i, j = i + 1, j + 1
                groups.append(f"{a[first_a]}|{b[first_b]}" if i - first_a == j - first_b == 1 else
                              ",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:j])))
                if i == len(a):
                    break
                first_a, first_b = i, j
                ahead = size_a[a[i]] - size_b[b[j]]
        self.groups.append(";".join(groups))
        self.n_groups.append(len(groups))
        self.ends.append(len(links))
        self.windows[key] = number = len(self.windows)
        return number

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Both id sequences of each text; None if it is empty or either's bytes are not those of the text."""
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            data = b" " + text.encode()
            if text and b"".join(map(self.bytes_b.__getitem__, b)) == data:
                a = self.a.encode_to_numpy(" " + text)
                if self.length[0][a].sum() == len(data):
                    found.append((a, np.frombuffer(array("I", b), np.uint32)))
                    continue
            found.append(None)
        return found

    def rows(self, texts: list[str]) -> list[tuple]:
        """n_a, n_b, n_groups, n_links, groups, distinct linked pairs and how often each occurs, of each text."""
        if len(self.links) > REMEMBERED_LINKS:
            self.forget()
        pairs = self.tokens(texts)
        known = [p for p in pairs if p]
        if not known:
            return [(0, 0, 0, 0, "", b"", b"")] * len(texts)
        ids = [np.concatenate(side) for side in zip(*known)]
        counts = [np.array([len(side) for side in sides]) for sides in zip(*known)]
        starts, spaced = [], []
        for side, length, marked in zip(ids, self.length, self.marked):
            sizes = length[side]
            starts.append(np.cumsum(sizes) - sizes)
            spaced.append(np.flatnonzero(marked[side]))
        shared = np.zeros(int(max(s[-1] for s in starts)) + 1, np.uint8)
        for start, at in zip(starts, spaced):
            shared[start[at]] += 1
        cuts = [at[shared[start[at]] == 2] for start, at in zip(starts, spaced)]
        once, which = alike(ids, cuts)
        data = [side.astype(np.uint32, copy=False).tobytes() for side in ids]
        edges = [4 * np.append(c, len(side)) for c, side in zip(cuts, ids)]
        numbers, get = [], self.windows.get
        for from_a, to_a, from_b, to_b in zip(*(e[once + k].tolist() for e in edges for k in (0, 1))):
            key = data[0][from_a:to_a], data[1][from_b:to_b]
            number = get(key)
            numbers.append(self.window(key) if number is None else number)
        # Every text begins with a space in both, so each begins a window.
        first = np.searchsorted(cuts[0], np.cumsum(counts[0]) - counts[0]).tolist() + [len(which)]
        return self.collected(pairs, counts, np.array(numbers)[which], first)

    def collected(self, pairs, counts, window: np.ndarray, first: list[int]) -> list[tuple]:
        """Rows of each text from the numbers of its windows."""
        ends = np.array(self.ends)
        used, place = np.unique(window, return_inverse=True)
        many = (ends[used + 1] - ends[used])
        held = np.array(self.links)[np.repeat(ends[used] - np.cumsum(many) + many, many) + np.arange(int(many.sum()))]
        codes, code = np.unique(held, return_inverse=True)
        sizes = many[place]
        text = np.repeat(np.repeat(np.arange(len(first) - 1), np.diff(first)), sizes)
        at = np.arange(int(sizes.sum())) + np.repeat((np.cumsum(many) - many)[place] - np.cumsum(sizes) + sizes, sizes)
        keys = np.sort(text.astype(np.uint64) << _WIDE | code[at].astype(np.uint64))
        new = np.flatnonzero(np.diff(keys, prepend=np.uint64(2 ** 64 - 1)))
        times = np.diff(new, append=len(keys)).astype(np.uint64)
        owner, linked = keys[new] >> _WIDE, codes[(keys[new] & np.uint64(2 ** 32 - 1)).astype(np.int64)]
        cut = np.searchsorted(owner, np.arange(len(first), dtype=np.uint64)).tolist()
        n_groups = np.add.reduceat(np.array(self.n_groups)[window], first[:-1]).tolist()
        rows, k, numbers = [], 0, window.tolist()
        for pair in pairs:
            if pair is None:
                rows.append((0, 0, 0, 0, "", b"", b""))
                continue
            span = slice(cut[k], cut[k + 1])
            rows.append((int(counts[0][k]), int(counts[1][k]), n_groups[k], int(times[span].sum()), ";".join([self.groups[w] for w in numbers[first[k]:first[k + 1]]]),
                         packed(linked[span]), planes(times[span])))
            k += 1
        return rows


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def aligned(docs: DataFrame, byte_level: str, pieces: str, kept_of_groups: Callable[[str], str] = str) -> DataFrame:
    """The alignment of each text: doc_id, n_a, n_b, n_groups, n_links, groups, pairs and times.

    ``byte_level`` and ``pieces`` are the files of tokenizers A and B.  A space is put before each
    text, as B does.  ``groups`` holds the ids of each group, A's before B's, as in
    ``12,7|9;5|3,4``, several times as long as the text; ``kept_of_groups`` makes what to keep of it,
    such as a digest.  ``pairs`` are the distinct linked pairs (A id times 2 ** 32 plus B id) and
    ``times`` how often each occurs, both packed.  A text that is null or empty, or that either
    tokenizer doesn't give back byte by byte, has no tokens: zeros and empty columns.  Special
    tokens' strings are plain text.  Every row gives one row; other columns are ignored.
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        models = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start = 0
            while start < len(texts):
                end, chars = start + 1, len(texts[start])
                while end < len(texts) and chars + len(texts[end]) <= BATCH_CHARS:
                    chars += len(texts[end])
                    end += 1
                rows = [(*row[:4], kept_of_groups(row[4]), *row[5:]) for row in aligner.rows(texts[start:end])]
                made = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *made], ["doc_id", *names])
                start = end

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def with_pair_counts(found: DataFrame) -> DataFrame:
    """``found`` (pairs and times as ``aligned`` gives them) with n_best and count_sum in their place.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up the counts of a row's
    links, and ``n_best`` are those links whose count no other pair with the same A id exceeds.
    """
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in found.columns if c not in ("pairs", "times")]
    rows = found.select(F.pmod(F.xxhash64(*kept), F.lit(2 * parts)).cast("int").alias("pair_slice"), F.struct(*kept).alias("row"), "pairs", "times")
    sliced = rows.groupBy("pair_slice")

    def distinct_pairs(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Where each pair stands among the distinct ones, how many a row has; distinct pairs by bucket, their rows, bucket starts and order."""
        each = [unpacked(p) for p in table["pairs"].to_pylist()]
        pairs, place, rows_with = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
        bucket = ((pairs >> _WIDE) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return place, np.array([len(p) for p in each]), pairs[order], rows_with[order], np.searchsorted(bucket[order], np.arange(parts + 1)), order

    def ask(table: pa.Table) -> pa.Table:
        _, _, pairs, rows_with, edges, _ = distinct_pairs(table)
        full = np.flatnonzero(np.diff(edges)).tolist()
        spans = [slice(edges[b], edges[b + 1]) for b in full]
        return pa.table({"bucket": pa.array(full, pa.int32()), "pair_slice": pa.array([table["pair_slice"][0].as_py()] * len(full), pa.int32()),
                         "pairs": pa.array([packed(pairs[s]) for s in spans], pa.binary()), "rows_with": pa.array([planes(rows_with[s]) for s in spans], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """The total of each pair that a slice asked for, and whether it is the highest of its A id."""
        sent = [unpacked(p) for p in table["pairs"].to_pylist()]
        pairs, place = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.zeros(len(pairs), np.int64)
        np.add.at(totals, place, np.concatenate([from_planes(r) for r in table["rows_with"].to_pylist()]).astype(np.int64))
        first = np.flatnonzero(np.diff(pairs >> _WIDE, prepend=np.uint64(2 ** 64 - 1)))
        best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(first, append=len(pairs)))
        told = (totals << 1 | best)[place].astype(np.uint64)
        cuts = np.cumsum([len(s) for s in sent])[:-1]
        return pa.table({"pair_slice": table["pair_slice"], "bucket": table["bucket"], "totals": pa.array([planes(t) for t in np.split(told, cuts)], pa.binary())})

    def add(table: pa.Table, answers: pa.Table) -> pa.Table:
        place, many, pairs, _, edges, order = distinct_pairs(table)
        told = np.zeros(len(pairs), np.int64)
        for bucket, totals in zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist()):
            told[order[edges[bucket]:edges[bucket + 1]]] = from_planes(totals).astype(np.int64)
        told = told[place]
        times = np.concatenate([from_planes(t) for t in table["times"].to_pylist()]).astype(np.int64)
        ends = np.cumsum(many)
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * (told & 1), times * (told >> 1))]
        return pa.table({"row": table["row"], **{name: pa.array(s[ends] - s[ends - many]) for name, s in zip(("n_best", "count_sum"), sums)}})

    answers = (sliced.applyInArrow(ask, "bucket int, pair_slice int, pairs binary, rows_with binary")
                     .groupBy("bucket").applyInArrow(answer, "pair_slice int, bucket int, totals binary"))
    schema = rows.select("row", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return sliced.cogroup(answers.groupBy("pair_slice")).applyInArrow(add, schema).select("row.*", "n_best", "count_sum")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups.

    ``tokenizers`` is the folder of tokenizer files, by default that in ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest = lambda groups: groups and hashlib.sha256(groups.encode()).hexdigest()
    found = aligned(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"), digest)
    return with_pair_counts(stored(found, "token-alignments")).withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
