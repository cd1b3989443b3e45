"""Quality classifier by co-training of two views.

One classifier sees a text's content (character and word statistics, hashed words), the other the
page's metadata (source, language, length).  Both start from labelled documents; in each round they
score all unlabelled documents and teach the other some of those they are sure of.  A logistic combination, calibrated on
labelled documents that neither was trained on, then scores every document.  A document is
acceptable when it is labelled as of good quality and not as toxic.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.shingles import word_hashes
from calendula.llm.storage import stored

WORD_BITS = 18
META_BITS = 12
LABELLED = 10_000
POOL = 3_000
SURE = 4.0
_NO_MARKS = str.maketrans({c: " " for c in string.punctuation})


def content_view(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of a text and its distinct hashed words; zeros and none for an empty text."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    words = word_hashes(text.translate(_NO_MARKS))
    distinct = np.unique(words)
    size, letters = max(1, int(raw.sum())), max(1, int(raw[65:91].sum() + raw[97:123].sum()))
    marks = raw[33:48].sum() + raw[58:65].sum() + raw[91:97].sum() + raw[123:127].sum()
    numbers = [raw[65:91].sum() / letters, marks / size, (marks - raw[44] - raw[46]) / size, raw[48:58].sum() / size,
               raw[124] / size, raw[33] / size, raw[10] / size, len(distinct) / max(1, len(words)),
               len(words) / size, np.log1p(len(words)) / 10]
    return np.sqrt(np.array(numbers)), np.unique(distinct & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)


@lru_cache(maxsize=100_000)
def _metadata_marks(source: str | None, lang: str | None, length: int) -> np.ndarray:
    fields = [f"source {source}", f"lang {lang}", f"both {source} {lang}", f"length {length}"]
    return np.unique([int(word_hashes(f.replace(" ", "\u00a0"))[0]) & ((1 << META_BITS) - 1) for f in fields])


def metadata_view(source: str | None, lang: str | None, chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed source, language and length class; a null source or language is a value of its own."""
    return np.array([np.log1p(chars) / 10]), _metadata_marks(source, lang, int(np.log2(chars + 1)))


@dataclass
class View:
    """Logistic regression over a few numbers and many hashed marks."""

    bits: int
    numbers: np.ndarray | None = None
    marks: np.ndarray | None = None
    base: float = 0.0
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def fit(self, rows: list, target: np.ndarray, steps: int = 300, most: int = 600, least: float = 4.0) -> None:
        """Full-batch steps with a rate of its own for each weight.

        Only the ``most`` marks whose share differs most between the classes, by ``least``
        standard errors or more, get a weight.
        """
        x = np.stack([r[0] for r in rows])
        self.centre, self.spread = x.mean(0), x.std(0) + 1e-3
        x = (x - self.centre) / self.spread
        at = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
        mark = np.concatenate([r[1] for r in rows])
        seen = np.bincount(mark, minlength=1 << self.bits)
        good, share = np.bincount(mark, target[at], 1 << self.bits), target.mean()
        apart = np.abs(good - seen * share) / np.sqrt(np.maximum(seen, 5) * max(share * (1 - share), 1e-9))
        chosen = np.argsort(-apart)[:most]
        kept = np.zeros(1 << self.bits, bool)
        kept[chosen[apart[chosen] >= least]] = True
        at, mark = at[kept[mark]], mark[kept[mark]]
        used, mark = np.unique(mark, return_inverse=True)
        weights, pace = np.zeros(x.shape[1] + 1 + len(used)), np.full(x.shape[1] + 1 + len(used), 1e-8)
        balance = np.where(target > 0, 0.5 / max(1e-9, target.mean()), 0.5 / max(1e-9, 1 - target.mean()))
        for _ in range(steps):
            z = x @ weights[1:x.shape[1] + 1] + weights[0] + np.bincount(at, weights[x.shape[1] + 1:][mark], len(rows))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) * balance / len(rows)
            step = np.concatenate([[error.sum()], x.T @ error, np.bincount(mark, error[at], len(used))]) + 1e-6 * weights
            pace += step ** 2
            weights -= 0.3 * step / np.sqrt(pace)
        self.base, self.numbers = float(weights[0]), weights[1:x.shape[1] + 1]
        self.marks = np.zeros(1 << self.bits, np.float32)
        self.marks[used] = weights[x.shape[1] + 1:]

    def score(self, row: tuple[np.ndarray, np.ndarray]) -> float:
        return self.base + float((row[0] - self.centre) / self.spread @ self.numbers) + float(self.marks[row[1]].sum())


@dataclass
class Model:
    """Both views and the calibrated weights that combine them; without views a constant."""

    content: View | None
    metadata: View | None
    weights: tuple[float, float, float]

    def probability(self, text: str | None, source: str | None, lang: str | None) -> float:
        if self.content is None:
            return self.weights[0]
        a = self.content.score(content_view(text))
        b = self.metadata.score(metadata_view(source, lang, len(text or "")))
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * a + self.weights[2] * b, -30, 30))))


def _calibrated(a: np.ndarray, b: np.ndarray, target: np.ndarray) -> tuple[float, float, float]:
    x, w = np.stack([np.ones(len(a)), a, b], 1), np.array([0.0, 0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3) * 0.5
        w = w - np.linalg.solve(curve, x.T @ (p - target) + 0.5 * (w - [0, 0.5, 0]))
    return tuple(map(float, w))


def _views(frame: pd.DataFrame) -> tuple[list, list]:
    """Both views of rows with text, source and lang."""
    plain = lambda v: v if isinstance(v, str) else None
    return ([content_view(t) for t in frame["text"]],
            [metadata_view(plain(s), plain(l), len(t or "")) for s, l, t in zip(frame["source"], frame["lang"], frame["text"])])


_VIEWS = "target int, numbers array<double>, marks array<int>, meta_numbers array<double>, meta_marks array<int>"


def _as_columns(content: list, metadata: list) -> dict:
    return {"numbers": [v[0] for v in content], "marks": [v[1].astype(np.int32) for v in content],
            "meta_numbers": [v[0] for v in metadata], "meta_marks": [v[1].astype(np.int32) for v in metadata]}


def _from_columns(rows: pd.DataFrame) -> tuple[list, list]:
    pairs = lambda n, m: [(np.asarray(x), np.asarray(y, np.int64)) for x, y in zip(rows[n], rows[m])]
    return pairs("numbers", "marks"), pairs("meta_numbers", "meta_marks")


def surest(docs: DataFrame, known: DataFrame, both: tuple[View, View], most: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Unlabelled documents on which each view is sure, ``most`` of lowest hash for each.

    Both views score every document of the table.  A task hands on at most a quarter of ``most`` rows
    a view, those of lowest hash.
    """
    quota = max(1, most // 4)
    held = docs.sparkSession.sparkContext.broadcast(both)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [None, None]
        for frame in frames:
            made = _views(frame)
            for k, (view, rows) in enumerate(zip(held.value, made)):
                score = np.array([view.score(r) for r in rows])
                sure = np.flatnonzero(np.abs(score) > SURE)
                sure = sure[np.argsort(frame["place"].to_numpy()[sure])[:quota]]
                if len(sure):
                    part = frame.iloc[sure][["doc_id", "place"]].assign(
                        view=k, target=(score[sure] > 0).astype(int), **_as_columns(*([side[i] for i in sure] for side in made)))
                    kept[k] = pd.concat([kept[k], part] if kept[k] is not None else [part]).nsmallest(quota, "place")
        yield from (part for part in kept if part is not None)

    rows = docs.where("doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("place"), "text", "source", "lang").mapInPandas(
        run, f"doc_id long, place long, view int, {_VIEWS}")
    stored_rows = stored(rows, "sure-documents")
    chosen = [stored_rows.where(F.col("view") == k).select("doc_id", "place").join(known, "doc_id", "left_anti").orderBy("place", "doc_id").limit(most) for k in (0, 1)]
    # At most ``most`` ids each, so their broadcast has a fixed bound.
    return tuple(stored_rows.where(F.col("view") == k).join(F.broadcast(ids.select("doc_id").distinct()), "doc_id").drop("place", "view")
                 .toPandas().sort_values("doc_id").drop_duplicates("doc_id") for k, ids in enumerate(chosen))


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, pool: int = POOL, rounds: int = 3) -> Model:
    """Co-train on at most ``labelled`` labelled documents, those of lowest hash.

    After each round but the last, both views score all other documents, and each learns from
    ``pool`` of those on which the other is sure.  A document with several labels counts as acceptable
    only if all say so.  With fewer than 20 labelled documents, or only one class, the model accepts
    everything.
    """
    good = F.min(((F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int"))
    known = labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id").agg(good.alias("target"))
    chosen = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)

    def views(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc_id", "target"]].assign(**_as_columns(*_views(frame)))

    # The chosen ids are at most ``labelled`` rows, so their broadcast has a fixed bound.
    rows = (docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
                .mapInPandas(views, f"doc_id long, {_VIEWS}").toPandas().sort_values("doc_id").reset_index(drop=True))
    target = rows["target"].to_numpy(float)
    if len(rows) < 20 or len(np.unique(target)) < 2:
        return Model(None, None, (1.0, 0.0, 0.0))
    labelled_views, held = _from_columns(rows), np.arange(len(rows)) % 5 == 0
    use, both = np.flatnonzero(~held), (View(WORD_BITS), View(META_BITS))
    lessons = [([], np.empty(0)), ([], np.empty(0))]
    for turn in range(rounds):
        for view, data, (more, told) in zip(both, labelled_views, lessons):
            view.fit([*(data[i] for i in use), *more], np.concatenate([target[use], told]))
        if turn + 1 < rounds:
            by_content, by_metadata = surest(docs, known, both, pool)
            lessons = [(_from_columns(by_metadata)[0], by_metadata["target"].to_numpy(float)), (_from_columns(by_content)[1], by_content["target"].to_numpy(float))]
    test = np.flatnonzero(held)
    scores = [np.array([v.score(d[i]) for i in test]) for v, d in zip(both, labelled_views)]
    return Model(*both, _calibrated(*scores, target[test]))


def scored(docs: DataFrame, model: Model, name: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of being acceptable; all rows and columns are kept.

    An existing column ``name`` is replaced.  Null and empty texts are scored like others.
    """
    docs = docs.drop(name)
    at = [docs.columns.index(c) for c in ("text", "source", "lang")]
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [held.value.probability(*row) for row in zip(*(batch.column(i).to_pylist() for i in at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).cast("double").alias(name)).schema)


def accepted(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score is ``least`` or more, with their columns unchanged."""
    return scored(docs, train(docs, labels), "co_training_score").where(F.col("co_training_score") >= least).drop("co_training_score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document and whether the classifier keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(docs.select("doc_id", "text", "source", "lang"), model).select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))
