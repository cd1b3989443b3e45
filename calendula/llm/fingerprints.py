"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint keeps the ``size`` smallest distinct 48-bit shingle hashes of a text, written as
eight base64 characters each.  Fingerprints of parts merge into the fingerprint of the whole,
and two of them estimate resemblance, containment and the number of distinct shingles.  Texts
with at most ``size`` shingles are represented exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.shingles import distinct, shingle_hashes

SIZE = 128
_SPACE = 2.0 ** 48


def sketch(text: str | None, size: int = SIZE, width: int = 5) -> np.ndarray:
    """The ``size`` smallest distinct shingle hashes of a text; none for a text without words."""
    return distinct((shingle_hashes(text, width) >> np.uint64(16))[:2 * size])[:size]


def to_text(hashes: np.ndarray) -> str:
    raw = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:]
    return base64.b64encode(raw.tobytes()).decode("ascii")


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def merge(sketches: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The sketch of the union of the sketched sets."""
    return distinct(np.concatenate(sketches))[:size] if sketches else np.empty(0, np.uint64)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated Jaccard similarity; 1 for two empty sets."""
    union = merge([a, b], size)
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).sum()) / len(union)


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles, exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / _SPACE)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge([a, b], size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def merged_fingerprints(prints: DataFrame, key: str, size: int = SIZE) -> DataFrame:
    """One fingerprint per value of ``key`` from the rows' ``fingerprint`` column.

    Tasks merge their own rows first, so a key brings one row per task to the final merge, however
    many documents it has.  Null fingerprints count as empty; null keys form a group.
    """
    rows = prints.select(F.col(key).alias("merge_key"), "fingerprint")

    def combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for frame in frames:
            for k, group in frame.groupby("merge_key", dropna=False)["fingerprint"]:
                k = None if pd.isna(k) else k
                new = [from_text(x) for x in group if x]
                state[k] = merge([*new, *([state[k]] if k in state else [])], size)
        if state:
            yield pd.DataFrame({"merge_key": list(state), "fingerprint": [to_text(v) for v in state.values()]})

    def last(frame: pd.DataFrame) -> pd.DataFrame:
        return next(combined(iter([frame])))

    return (rows.mapInPandas(combined, rows.schema)
                .groupBy("merge_key").applyInPandas(last, rows.schema)
                .withColumnRenamed("merge_key", key))


def in_order_with_next(docs: DataFrame, per_partition, schema: str) -> DataFrame:
    """Run ``per_partition`` over documents in ascending ``doc_id`` order, each with its successor.

    Documents move once, to ranges of ids cut at ids that occur; the first document of a range
    also goes, as a guest, to the range before it (that of the first range to the last one), so
    each task has every successor it needs.  A null id sorts first; rows that share an id are
    ordered by text.  ``per_partition`` gets an iterator of (doc_id, text, next text).
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2 ** 63))).alias("place"))
    found = keyed.agg(F.min("place"), F.percentile_approx("place", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()
    cuts = np.array(sorted({found[0], *(found[1] or [])}) if found[0] is not None else [0], np.int64)

    @F.pandas_udf("array<int>")
    def ranges(place: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, place.to_numpy(), "right") - 1
        first = cuts[own] == place.to_numpy()
        return pd.Series([[o, (o - 1) % len(cuts)] if f else [o] for o, f in zip(own, first)])

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def with_next():
            held = None
            for guest, doc_id, text in rows(batches):
                if held:
                    yield (*held, text or "")
                if guest:
                    return
                held = (doc_id, text or "")
        yield from per_partition(with_next())

    dealt = (keyed.select("*", F.posexplode(ranges("place")).alias("guest", "range"))
                  .repartitionById(len(cuts), F.col("range"))
                  .sortWithinPartitions("guest", "place", "text"))
    return dealt.select("guest", "doc_id", "text").mapInArrow(run, schema)


def edited_fingerprints(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprints of every text and of an edit of it that borrows from the next document.

    The edit replaces the last half of a text's code points by as many from the start of the
    next document's text.  A null text counts as empty; an empty set resembles only another
    empty set.  Other columns of ``docs`` are ignored, and no row is dropped.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next", "distinct_shingles"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(),
             pa.float64(), pa.float64(), pa.float64()]

    def per_partition(rows):
        out, held, text_of_held = [], None, None
        for doc_id, text, following in rows:
            own = held if text_of_held == text else sketch(text, size)
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            held, text_of_held = sketch(following, size), following
            changed = sketch(edited, size)
            out.append((doc_id, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(),
                        to_text(own), to_text(changed), resemblance(own, changed, size),
                        resemblance(own, held, size), distinct_shingles(own, size)))
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return in_order_with_next(docs, per_partition, "doc_id long, n_chars long, edited_sha256 string, "
                              "fingerprint string, edited_fingerprint string, near_edited double, "
                              "near_next double, distinct_shingles double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edit and to the next document."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
