"""Removal of word sequences that an earlier document has, however they are cut or placed.

Every run of ``width`` consecutive words of a document is a window with a Rabin-Karp hash.
Documents are dealt to slices of ascending doc_id.  A slice sends each distinct hash once to the
bucket of its value, packed with its neighbours, and the bucket tells which of them an earlier slice
sent too.  What repeats within a slice is found there.  So a window that a third of all documents
share costs one hash a slice, and no key gathers documents.  Windows that repeat merge into the
longest intervals of words to remove.

Hashes have 80 bits: among 10 ** 10 windows, two different ones share a hash with a chance of 1 in 20,000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.packing import packed, unpacked
from calendula.llm.shingles import exact_word_hashes, mix

WIDTH = 50
_BASES = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_LAST = 2 ** 63 - 1


def rolled(words: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """The hash of every window: its words as digits of a number in ``base``, modulo 2 ** 64.

    Runs of 1, 2, 4 and more words are joined until they make up the width.
    """
    part, size, found, have = words, 1, None, 0
    while True:
        if width & size:
            found = part if found is None else found[:len(words) - have - size + 1] * base + part[have:]
            have += size
        if have == width:
            return mix(found)
        part, size, base = part[:len(part) - size] * base + part[size:], 2 * size, base * base


class SliceWindows:
    """The windows of the texts of one slice, with the distinct hashes in ascending order."""

    def __init__(self, texts: list[bytes | None], width: int):
        self.joined = [b" ".join((t or b"").split()) for t in texts]
        self.counts = np.array([j.count(b" ") + 1 if j else 0 for j in self.joined], np.int64)
        words = exact_word_hashes(b" ".join(filter(None, self.joined)))
        many = np.maximum(self.counts - width + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), many)
        self.start = np.arange(len(self.text)) + np.repeat(np.cumsum(self.counts) - self.counts - np.cumsum(many) + many, many)
        if len(self.text):
            main = rolled(words, width, _BASES[0])[self.start]
            check = (rolled(words, width, _BASES[1])[self.start] >> np.uint64(48)).astype(np.uint16)
        else:
            main, check = np.empty(0, np.uint64), np.empty(0, np.uint16)
        self.order = np.argsort(main, kind="stable")
        main, check = main[self.order], check[self.order]
        self.new = _differs(main, check)
        self.main, self.check = main[self.new], check[self.new]

    def buckets(self, count: int) -> np.ndarray:
        """Where each of ``count`` equal ranges of hash values begins among the distinct ones, and the end."""
        edges = np.array([(b << 64) // count for b in range(1, count)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.main, edges), [len(self.main)]])


def _differs(main: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Whether each hash differs from the one before."""
    new = np.ones(len(main), bool)
    new[1:] = (main[1:] != main[:-1]) | (check[1:] != check[:-1])
    return new


def slice_of(ids: Column, cuts: list[int]) -> Column:
    """The number of ``cuts`` (ascending) up to each id, by binary search."""
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    edges = F.lit(cuts + [_LAST] * (2 * steps[0] - len(cuts))) if cuts else None
    if edges is None:
        return F.lit(0)
    last = len(cuts)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when((at + step <= last) & (F.get(edges, at + step - 1) <= ids), at + step).otherwise(at))


def in_slices(docs: DataFrame, slices: int) -> DataFrame:
    """``docs`` with ``_place`` (the doc_id; a null one comes last) and ``_slice``, about as many documents in each."""
    rows = docs.withColumn("_place", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)))
    parts = [i / slices for i in range(1, slices)] or [0.5]
    cuts = rows.agg(F.percentile_approx("_place", parts, 10 * slices)).first()[0] or []
    return rows.withColumn("_slice", slice_of(F.col("_place"), sorted(set(cuts))))


def without_repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What is left of each text without the windows that also start in a document of smaller doc_id.

    Returns one row per row of ``docs``: doc_id, n_words, the removed intervals of words (first and
    last, from 0) and the kept words joined by one space.  Words are runs of anything but space and
    tab to carriage return, and compare exactly.  Windows are judged on the given texts, not on what
    is left of them.  A null text has no words; a text shorter than ``width`` stays whole.  Rows that
    share a doc_id remove nothing from one another.  A null doc_id comes after all others.  Other
    columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = in_slices(docs.select("doc_id", "text"), 2 * parts).groupBy("_slice")

    def texts_in_order(table: pa.Table) -> tuple[pa.Table, SliceWindows]:
        table = table.take(pa.array(np.argsort(table["_place"].to_numpy(), kind="stable")))
        return table, SliceWindows(table["text"].cast(pa.large_binary()).to_pylist(), width)

    def ask(table: pa.Table) -> pa.Table:
        found = texts_in_order(table)[1]
        edges = found.buckets(parts)
        full = np.flatnonzero(np.diff(edges))
        spans = [slice(edges[b], edges[b + 1]) for b in full]
        return pa.table({"bucket": pa.array(full, pa.int32()), "slice": pa.array(np.full(len(full), table["_slice"][0].as_py()), pa.int32()),
                         "hashes": pa.array([packed(found.main[s]) for s in spans], pa.binary()),
                         "checks": pa.array([found.check[s].tobytes() for s in spans], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """For each slice's hashes, one bit each: whether an earlier slice has the hash."""
        table = table.sort_by("slice")
        sent = [unpacked(h) for h in table["hashes"].to_pylist()]
        main, check = np.concatenate(sent), np.frombuffer(b"".join(table["checks"].to_pylist()), np.uint16)
        order = np.argsort(main, kind="stable")
        earlier = np.empty(len(main), bool)
        earlier[order] = ~_differs(main[order], check[order])
        ends = np.cumsum([len(h) for h in sent])
        bits = [np.packbits(part).tobytes() for part in np.split(earlier, ends[:-1])]
        return pa.table({"slice": table["slice"], "bucket": table["bucket"], "earlier": pa.array(bits, pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, found = texts_in_order(table)
        edges = found.buckets(parts)
        earlier = np.zeros(len(found.main), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["earlier"].to_pylist()):
            span = slice(edges[bucket], edges[bucket + 1])
            earlier[span] = np.unpackbits(np.frombuffer(bits, np.uint8), count=span.stop - span.start)
        group = np.cumsum(found.new) - 1
        place = table["_place"].to_numpy()[found.text[found.order]]
        gone = found.start[found.order[earlier[group] | (place[np.flatnonzero(found.new)][group] < place)]]
        ends = np.cumsum(found.counts)
        cover = np.zeros(int(ends[-1]) + 1, np.int32)
        cover[gone] += 1
        cover[gone + width] -= 1
        removed = np.cumsum(cover[:-1]) > 0
        intervals, kept = [], found.joined
        touched = set(np.searchsorted(ends, gone, "right").tolist())
        for i, (end, count) in enumerate(zip(ends.tolist(), found.counts.tolist())):
            spans = []
            if i in touched:
                mask = removed[end - count:end]
                steps = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
                spans = [{"first": a, "last": b - 1} for a, b in zip(steps[::2], steps[1::2])]
                words = kept[i].split(b" ")
                kept[i] = b" ".join([words[j] for j in np.flatnonzero(~mask).tolist()])
            intervals.append(spans)
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(found.counts),
                         "removed": pa.array(intervals, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                         "kept": pa.array(kept, pa.binary()).view(pa.string())})

    answers = (sliced.applyInArrow(ask, "bucket int, slice int, hashes binary, checks binary")
                     .groupBy("bucket").applyInArrow(answer, "slice int, bucket int, earlier binary"))
    return sliced.cogroup(answers.groupBy("slice")).applyInArrow(
        remove, "doc_id long, n_words long, removed array<struct<first: int, last: int>>, kept string")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words, of removed words, and a digest of the kept ones, for every document."""
    docs = without_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0), lambda n, span: n + span["last"] - span["first"] + 1)
    return docs.select("doc_id", "n_words", removed.cast("long").alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
