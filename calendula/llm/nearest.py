"""Exact top-k search by inner product, with a pivot table to pass over candidates.

Vectors are compared as integers.  Every vector's distances to many pivots are computed once.  For
a query, the largest difference between its and a candidate's distance to a pivot bounds their
distance from below, hence their inner product from above.  Candidates are evaluated in order of
that bound until the next one lies below the k-th best score found, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendula.llm.storage import stored

PIVOTS = 24
PIVOT_SAMPLE = 2000
FIRST = 64


def integer_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and each component as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: F.coalesce(odd(x), F.lit(True)))).select("vec_id", vector.alias("vector"))


def choose_pivots(vectors: DataFrame, count: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> np.ndarray:
    """Pivots far from one another among the ``sample`` vectors of lowest hash.

    The choice affects speed only, never the result.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["vector"]
    if not len(rows):
        return np.zeros((0, 0))
    width = rows.map(len).mode()[0]
    points = np.unique(np.stack([np.asarray(v, np.float64) for v in rows if len(v) == width]), axis=0)
    chosen, nearest = [0], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with their distances to the pivots; none if their length differs from the pivots'."""

    @F.pandas_udf("array<double>")
    def distances(column: pd.Series) -> pd.Series:
        if not len(pivots):
            return pd.Series([[]] * len(column))
        fits = (column.map(len) == pivots.shape[1]).to_numpy()
        x = np.stack([v if f else pivots[0] for v, f in zip(column, fits)]).astype(np.float64)
        squares = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
        return pd.Series([d if f else [] for d, f in zip(np.sqrt(np.maximum(squares, 0)), fits)])

    return vectors.select("vec_id", "vector", distances("vector").alias("distances"))


def _best(query: int, q: np.ndarray, to_q: np.ndarray, ids: np.ndarray, x: np.ndarray, squares: np.ndarray, table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, scores) for a query among the rows of one block."""
    far = np.abs(table - to_q).max(1, initial=0.0) - 1e-6
    bound = (q @ q + squares - np.maximum(far, 0) ** 2) / 2
    bound[ids == query] = -np.inf
    at, step, found, scores = 0, max(FIRST, k), np.empty(0, np.int64), np.empty(0)
    order = np.argpartition(-bound, step)[:step] if len(bound) > step else np.arange(len(bound))
    rest = None
    while True:
        take = order[bound[order] > -np.inf]
        found, scores = np.concatenate([found, ids[take]]), np.concatenate([scores, x[take] @ q])
        keep = np.lexsort((found, -scores))[:k]
        found, scores = found[keep], scores[keep]
        if rest is None:
            rest = np.ones(len(bound), bool)
            rest[order] = False
            floor = scores[-1] if len(scores) == k else -np.inf
            rest = np.flatnonzero(rest & (bound >= floor))
            rest = rest[np.argsort(-bound[rest])]
        if at >= len(rest) or len(scores) == k and bound[rest[at]] < scores[-1]:
            return found, scores
        order, at, step = rest[at:at + step], at + step, step * 2


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best vectors, ties to smaller ids.

    A query is not compared with rows of its own vec_id, nor with vectors of another length; a
    repeated query row counts once.
    Queries go in blocks to every part of the vectors; each part keeps k rows a query, and these
    are ranked.  Without queries or candidates there are no rows.
    """
    spark = vectors.sparkSession
    points = choose_pivots(vectors, pivots)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = stored(with_distances(vectors, points), "pivot-table")
    asked = with_distances(queries.dropDuplicates(["vec_id", "vector"]), points).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = table.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int"))
    rows = dealt.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Candidates come first; queries are answered as they stream past them."""
        held: list[pd.DataFrame] = []
        blocks = None
        for frame in frames:
            held.append(frame[~frame["asks"]])
            ask = frame[frame["asks"]]
            if not len(ask):
                continue
            if blocks is None:
                blocks = {}
                for width, rows in (own := pd.concat(held)).groupby(own["vector"].map(len)):
                    x = np.stack(rows["vector"]).astype(np.float64).reshape(len(rows), width)
                    blocks[width] = rows["vec_id"].to_numpy(), x, (x ** 2).sum(1), np.stack(rows["distances"]).reshape(len(rows), -1)
            out = []
            for query, vector, to_q in zip(ask["vec_id"], ask["vector"], ask["distances"]):
                if len(vector) in blocks:
                    found, scores = _best(query, np.asarray(vector, np.float64), np.asarray(to_q, np.float64), *blocks[len(vector)], k)
                    out.append(pd.DataFrame({"query_id": query, "vec_id": found, "score": scores.astype(np.int64)}))
            if out:
                yield pd.concat(out)

    found = (rows.repartitionById(parts, F.col("part")).sortWithinPartitions("asks")
                 .select("vec_id", "vector", "distances", "asks")
                 .mapInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best vectors for every vector whose id is divisible by 50."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
