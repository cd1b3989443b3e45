"""Mixing sources to target weights by splitting exact block quotas over output shards.

Documents fall into a fixed number of blocks per source by a hash, whatever the size of the
source.  A source's target decides how many whole passes over its blocks the mix takes and how far
a last pass goes; the block where the target is reached is divided by document.  The draws of all
sources are then dealt to output shards by a splitting tree: each node halves its shards and gives
one half a multivariate-hypergeometric share of the quotas.  Shards take disjoint stretches of each
source's permuted draws and order their documents at random.  Everything follows from the seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from calendula.llm.storage import stored

BLOCKS = 1024
MOST_PASSES = 3
WEIGHTS = (5.0, 2.0, 1.0)


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Exact quotas by source (columns) of each shard (rows); shard totals differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    taken = total * left // shards
    part = rng.multivariate_hypergeometric(quotas, taken, method="marginals") if total else quotas
    return np.vstack([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """``sources`` (source, source_size) with the words each gives to the mix.

    Sources by code point, null last, take ``weights`` in turn and share the total size.  None
    gives more than ``most`` times its size; the excess goes to the others by weight.  In order of
    size over weight the bounded sources come first, which gives the shares in one pass.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sources.select("*", weight.alias("weight")).withColumn("most", F.col("source_size") * most)
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone, before = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    rows = rows.select("*", rate.alias("rate")).withColumn("free", F.col("most") > F.col("rate") * F.col("weight"))
    level = F.first(F.when(F.col("free"), F.col("rate")), ignorenulls=True).over(everyone)
    return rows.select("source", "source_size", F.when(F.col("free"), level * F.col("weight")).otherwise(F.col("most")).cast("double").alias("target"))


def draws(sized: DataFrame, shards: int, seed: int = 0, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sized`` (doc_id, text_hash, source, size) with source_size, target and shards.

    ``shards`` lists the output shard of every time the mix takes the document, and is empty for a
    document it leaves out.  A null source is a source of its own; documents without words belong
    to blocks like others and are taken with them.
    """
    spark = sized.sparkSession
    mark = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    keyed = sized.select("*", mark.alias("mark")).withColumn("block", F.pmod("mark", F.lit(BLOCKS)).cast("int"))
    blocks = keyed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    totals = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    plans = blocks.join(totals, blocks["source"].eqNullSafe(totals["source"])).drop(totals["source"])
    def turns(frame: pd.DataFrame) -> pd.DataFrame:
        """Whole passes, then blocks in permuted order as far as they fit in what is left.

        The smallest block beyond that is divided, so the source ends within half a document.
        """
        frame = frame.sort_values("block").sample(frac=1, random_state=seed).reset_index(drop=True)
        size, target = int(frame["source_size"][0]), float(frame["target"][0])
        passes = min(MOST_PASSES, int(target // size)) if size else 0
        left = target - passes * size if passes < MOST_PASSES else 0.0
        words, last = frame["words"].to_numpy(), np.zeros(len(frame))
        for i, n in enumerate(words):
            if 0 < n <= left:
                last[i], left = n, left - n
        # A small source has few documents to fill the rest with, so those that fit are taken again.
        again = np.zeros(len(frame), int)
        for _ in range(MOST_PASSES - 1 - passes):
            for i in np.argsort(-words, kind="stable"):
                if 0 < words[i] <= left and last[i]:
                    again[i], left = again[i] + 1, left - words[i]
        beyond = np.flatnonzero((words > left) & (last == 0))
        if left > 0 and len(beyond):
            last[beyond[words[beyond].argmin()]] = left
        return frame[["source", "block", "source_size", "target"]].assign(
            passes=passes, rest=last, part=(last > 0) & (last < words), draws=passes + (last > 0) + again, turn=range(len(frame)))

    plans = stored(plans.groupBy("source").applyInPandas(
        turns, "source string, block int, source_size long, target double, passes int, rest double, part boolean, draws int, turn int"), "mix-plan")
    counted = plans.groupBy("source").agg(F.sum("draws").alias("quota")).orderBy(F.col("source").asc_nulls_last()).toPandas()
    table = split_quotas(counted["quota"].to_numpy(np.int64), shards, np.random.default_rng(seed)) if len(counted) else np.zeros((shards, 0), np.int64)
    ends = [(None if s is None or s != s else s, np.cumsum(table[:, i]).tolist()) for i, s in enumerate(counted["source"])]
    quotas = spark.createDataFrame(ends, "s string, ends array<long>")
    return _dealt(keyed, plans, quotas, seed)


def _dealt(keyed: DataFrame, plans: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Give each draw of a block its shard, and decide the documents of divided blocks."""
    dealt = plans.join(quotas, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    first = F.sum("draws").over(Window.partitionBy("source").orderBy("turn")) - F.col("draws")
    shard = lambda i: F.size(F.filter("ends", lambda e: e <= F.col("first") + i))
    dealt = dealt.withColumn("first", first).withColumn(
        "shards", F.when(F.col("draws") > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.col("draws") - 1, F.lit(0))), shard)).otherwise(F.array().cast("array<int>")))
    dealt = dealt.select(F.col("source").alias("s"), F.col("block").alias("b"), "source_size", "target", "passes", "rest", "part", "shards")
    joined = keyed.join(dealt, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    columns = ["doc_id", "text_hash", "source", "size", "source_size", "target", "shards"]
    whole = joined.where("not part").select(*columns)
    before = F.sum("size").over(Window.partitionBy("source", "block").orderBy("mark", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1))
    split = joined.where("part").withColumn("before", F.coalesce(before, F.lit(0)))
    within = F.col("before") + F.col("size") / 2 <= F.col("rest")
    split = split.withColumn("shards", F.when(within, F.col("shards")).otherwise(F.slice("shards", 1, F.col("passes"))))
    return whole.unionByName(split.select(*columns))


@F.pandas_udf(LongType())
def word_count(text: pd.Series) -> pd.Series:
    """Runs of characters other than space and tab to carriage return; none in a null text."""
    return text.map(lambda t: len(t.encode("utf-8").split()) if t else 0).astype("int64")


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, source and number of words, counted once and stored."""
    return stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count("text").alias("size")), "mix-sizes")


def mixed(docs: DataFrame, shards: int, seed: int = 0, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out, shard by shard in random order.

    A null text or one without words is taken with its block; rows that repeat an id and its text are
    taken alike.  An empty table gives an empty mix.
    """
    chosen = draws(sized_documents(docs), shards, seed, weights).groupBy("doc_id", "text_hash").agg(F.max("shards").alias("mix_shards"))
    rows = docs.alias("d").join(chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash")))
    taken = rows.select(F.struct("d.*").alias("row"), F.posexplode("c.mix_shards").alias("mix_pass", "mix_shard"))
    return (taken.repartitionById(shards, F.col("mix_shard"))
                 .sortWithinPartitions(F.xxhash64(F.lit(seed), "row.doc_id", "mix_pass"))
                 .select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = draws(sized_documents(spark.read.parquet(f"{folder}/documents.parquet")), shards)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"))
