"""Exact similarity join of documents on word 5-grams, with the groups that its links form.

Two sets of shingles link when their Jaccard similarity reaches a threshold.  Linked sets of size n
share at least ceil(threshold * n) shingles, so in any common order of shingles they meet early:
within the first n - ceil(threshold * n) + k shingles they share k.  The join is size-aware:

* small sets enumerate all pairs of the shingles in that prefix (k = 2) as keys,
* large sets put the single shingles of theirs (k = 1) into inverted lists,
* the size that divides them is where the pairs begin to cost more than the lists.

Shingles that many documents share come last in the order, so lists are short and common passages
bring no candidates.  Sets that meet under a key form clusters, in which inverted lists are scanned
to count the exact overlaps; clusters over a fixed size are divided into blocks, each compared with
each.  Equal sets are joined once, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.shingles import distinct, mix, shingle_hashes
from calendula.llm.storage import stored

PERCENT = 80
FREQUENT = 16
MOST_FREQUENT = 2_000_000
COUNTED = 0.3
CLUSTER_SHINGLES = 2_000_000
_FLUSH = 2_000_000


def _needed(size: int | np.ndarray, percent: int):
    """The fewest shingles that a set of this size shares with one it links to."""
    return -(-size * percent // 100)


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _texts(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _packed(parts: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of numbers dealt by the first column: one row of packed arrays for each part."""
    part = (columns[0] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cuts))
    arrays = [pa.array(used, pa.int32())]
    for column in columns:
        column = column[order]
        arrays.append(pa.array([column[cuts[p]:cuts[p + 1]].tobytes() for p in used], pa.binary()))
    yield pa.RecordBatch.from_arrays(arrays, ["part", *"abc"[:len(columns)]])


def _unpacked(batches: Iterator[pa.RecordBatch], *kinds: type) -> list[np.ndarray]:
    held: list[list[bytes]] = [[] for _ in kinds]
    for batch in batches:
        for to, column in zip(held, batch.columns):
            to.extend(column.to_pylist())
    return [np.frombuffer(b"".join(h), k) for h, k in zip(held, kinds)]


def document_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, text_hash, n_shingles and set_id, which equal sets share; null for an empty set."""
    def run(batches):
        for batch in batches:
            sets = [shingle_hashes(t, width) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64())], ["doc_id", "text_hash", "n_shingles", "set_id"])
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_id long")


def frequent_shingles(docs: DataFrame, parts: int, width: int = 5, most: int = MOST_FREQUENT) -> list[np.ndarray]:
    """Shingles that many documents have, by class: each class is four times as frequent.

    They only order the shingles, so the result of the join does not depend on them.  That is why
    the later part of each set may go uncounted and at most the ``most`` most frequent are taken.
    """
    def count(batches):
        held, size = [], 0
        for (text,) in _texts(batches):
            hashes = shingle_hashes(text, width)
            held.append(hashes[:int(COUNTED * len(hashes)) + 8])
            size += len(held[-1])
            if size > _FLUSH:
                values, times = np.unique(np.concatenate(held), return_counts=True)
                yield from _packed(parts, values, times.astype(np.uint32))
                held, size = [], 0
        if size:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            yield from _packed(parts, values, times.astype(np.uint32))

    def add(batches):
        values, times = _unpacked(batches, np.uint64, np.uint32)
        order = np.argsort(values, kind="stable")
        values, times = values[order], times[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
        total = np.add.reduceat(times.astype(np.int64), first) if len(first) else first
        often = total >= FREQUENT
        yield pa.RecordBatch.from_arrays([pa.array(values[first][often].view(np.int64)), pa.array(total[often], pa.int64())], ["shingle", "documents"])

    counted = (docs.select("text").mapInArrow(count, "part int, a binary, b binary")
                   .repartitionById(parts, F.col("part")).select("a", "b").mapInArrow(add, "shingle long, documents long"))
    rows = counted.orderBy(F.desc("documents"), "shingle").limit(most).toPandas()
    level = np.floor(np.log2(np.maximum(rows["documents"].to_numpy(np.float64), 1) / FREQUENT) / 2).astype(int) if len(rows) else np.empty(0, int)
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    return [np.sort(shingles[level == i]) for i in range(int(level.max(initial=-1)) + 1)]


def _ordered(hashes: np.ndarray, frequent: list[np.ndarray], many: int) -> np.ndarray:
    """The first ``many`` shingles: rare ones first, then by frequency class, each by hash."""
    level = np.zeros(len(hashes), np.int8)
    for i, known in enumerate(frequent):
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            level[known[at] == hashes] = i + 1
    return hashes[np.argsort(level, kind="stable")[:many]]


def dividing_size(sizes: dict[int, int], listed: float, percent: int = PERCENT) -> int:
    """The largest size up to which pairs as keys cost less than inverted lists.

    ``sizes`` counts sets by size and ``listed`` is the mean length of a list: a key costs one row,
    a list entry a row and the scan of its list.
    """
    best, lead, least = 0, 0.0, 0.0
    for size in sorted(s for s in sizes if s > 1):
        rest = size - _needed(size, percent)
        lead += sizes[size] * ((rest + 2) * (rest + 1) / 2 - (rest + 1) * (1 + listed))
        if lead <= least:
            best, least = size, lead
    return best


def keys(hashes: np.ndarray, divide: int, frequent: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """The keys of one set.  Sets near the dividing size have both kinds, to meet either side."""
    size = len(hashes)
    rest, made = size - _needed(size, percent), []
    if size <= divide and size > 1:
        first = np.sort(_ordered(hashes, frequent, rest + 2))
        i, j = np.triu_indices(len(first), 1)
        made.append(mix(first[i] * np.uint64(3) + mix(first[j])))
    if size * 100 >= divide * percent:
        made.append(_ordered(hashes, frequent, rest + 1))
    return np.concatenate(made) if made else np.empty(0, np.uint64)


def clusters(docs: DataFrame, divide: int, frequent: list[np.ndarray], parts: int, width: int = 5, percent: int = PERCENT) -> DataFrame:
    """cluster and set_id: any two sets that link share a cluster, named by one of its sets.

    Under each key, sets in order of size are cut where the next is too large to link.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def emit(batches):
        held, ids, sizes, seen, count = [], [], [], set(), 0

        def flush():
            each = np.array([len(h) for h in held])
            yield from _packed(parts, np.concatenate(held), np.repeat(np.array(ids, np.int64), each), np.repeat(np.array(sizes, np.uint32), each))

        for (text,) in _texts(batches):
            hashes = shingle_hashes(text, width)
            own = _set_id(hashes)
            if own is None or own in seen:
                continue
            seen.add(own)
            held.append(keys(hashes, divide, shared.value, percent))
            ids.append(own)
            sizes.append(len(hashes))
            count += len(held[-1])
            if count > _FLUSH:
                yield from flush()
                held, ids, sizes, seen, count = [], [], [], set(), 0
        if count:
            yield from flush()

    def meet(batches):
        key, own, size = _unpacked(batches, np.uint64, np.int64, np.uint32)
        order = np.argsort(key, kind="stable")
        key = key[order]
        alone = np.r_[True, key[1:] != key[:-1]] & np.r_[key[1:] != key[:-1], True] if len(key) else np.empty(0, bool)
        order, key = order[~alone], key[~alone]
        order = order[np.lexsort((own[order], size[order], key))] if len(key) else order
        key, own, size = np.sort(key), own[order], size[order].astype(np.int64)
        if len(key):
            new = np.r_[True, (key[1:] != key[:-1]) | (size[:-1] * 100 < size[1:] * percent)]
            first = np.flatnonzero(new)
            count = np.diff(np.r_[first, len(key)])
            least = np.minimum.reduceat(own, first)
            several = np.repeat(np.maximum.reduceat(own, first) != least, count)
            pairs = np.stack([np.repeat(least, count)[several], own[several], size[several]], 1)
            pairs = np.unique(pairs, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, i]) for i in range(3)], ["cluster", "set_id", "size"])

    return (docs.select("text").mapInArrow(emit, "part int, a binary, b binary, c binary")
                .repartitionById(parts, F.col("part")).select("a", "b", "c")
                .mapInArrow(meet, "cluster long, set_id long, size long").distinct())


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the sets' similarities connect, by scanning inverted lists."""
    size = np.array([len(s) for s in sets])
    place = np.repeat(np.arange(len(sets)), size)
    shingle = np.concatenate(sets)
    order = np.argsort(shingle, kind="stable")
    shingle, place = shingle[order], place[order]
    group = np.arange(len(sets))
    for i, own in enumerate(sets[:-1]):
        start, end = np.searchsorted(shingle, own), np.searchsorted(shingle, own, "right")
        many = end - start
        scan = np.repeat(start - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
        common = np.bincount(place[scan], minlength=len(sets))
        near = np.flatnonzero(common * 100 >= percent * (size + size[i] - common))
        for other in np.unique(group[near]):
            if other != group[i]:
                yield int(ids[i]), int(ids[near[group[near] == other][0]])
                group[group == other] = group[i]


def set_links(docs: DataFrame, met: DataFrame, sets: DataFrame, width: int = 5, percent: int = PERCENT) -> DataFrame:
    """Links between the sets of each cluster.

    A cluster with more than CLUSTER_SHINGLES shingles is divided into blocks by hash, and each
    pair of blocks is compared by itself, so a task's memory is bounded and no pair is left out.
    """
    many = met.groupBy("cluster").agg(F.ceil(F.sum("size") / CLUSTER_SHINGLES).cast("int").alias("blocks"))
    rows = met.join(many, "cluster").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    places = rows.groupBy("set_id").agg(F.collect_list(F.struct("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))).alias("places"))
    holders = sets.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id")).alias("holder")).select("set_id", "holder.doc_id")
    wanted = places.join(holders, "set_id")

    def again(batches):
        """The sets of the documents that hold them, made anew; others of the same doc_id are passed over."""
        for batch in batches:
            made = [shingle_hashes(t, width) for t in batch.column(2).to_pylist()]
            same = pa.array([_set_id(s) == w for s, w in zip(made, batch.column(0).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([s.tobytes() for s in made], pa.binary())], ["set_id", "places", "shingles"]).filter(same)

    texts = docs.select(F.col("doc_id").alias("d"), "text").join(wanted, F.col("d").eqNullSafe(F.col("doc_id"))).select("set_id", "places", "text")
    held = texts.mapInArrow(again, texts.select("set_id", "places", F.lit(b"").alias("shingles")).schema)

    def compare(batches):
        for _, group in groupby(_texts(batches), key=lambda r: r[:3]):
            group = list(group)
            if len(group) > 1:
                found = list(_links(np.array([r[3] for r in group]), [np.frombuffer(r[4], np.uint64) for r in group], percent))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    keyed = held.select("set_id", "shingles", F.explode("places").alias("place")).select("place.*", "set_id", "shingles")
    return keyed.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of an undirected graph given by columns a and b.

    Every round points all neighbours of a node to the smallest of them, first for larger and then
    for smaller neighbours, until each component is a star.  Rounds grow with the logarithm of the
    graph's size, and only minima, never lists of neighbours, are gathered.
    """
    def starred(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        new = both.join(least, "a")
        if larger:
            return new.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = new.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return down.unionByName(least.where("a <> least").select("a", F.col("least").alias("b")))

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        edges = stored(starred(starred(edges, True).distinct(), False).distinct(), "components")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def joined(docs: DataFrame, width: int = 5, percent: int = PERCENT) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id, the smallest doc_id reachable by links, for each row.

    A null or blank text has no shingles and links with nothing; its component is itself.  A text
    with fewer than ``width`` words has one shingle.  Rows that share a doc_id are joined as
    documents of their own.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    sets = stored(document_sets(docs, width), "ngram-sets")
    frequent = frequent_shingles(docs, parts, width)
    classes = sets.where("n_shingles between 2 and 200").groupBy("n_shingles").count().toPandas()
    listed = 1.0 + sum(len(f) * FREQUENT * 4 ** i for i, f in enumerate(frequent)) / max(1, sets.agg(F.sum("n_shingles")).first()[0] or 1)
    divide = dividing_size(dict(zip(classes["n_shingles"], classes["count"])), listed, percent)
    met = stored(clusters(docs, divide, frequent, parts, width, percent), "ngram-clusters")
    groups = components(set_links(docs, met, sets, width, percent))
    labelled = sets.join(groups, sets["set_id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "set_id")).drop("node", "component")
    least = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (labelled.join(least, "group", "left")
                    .select("doc_id", "text_hash", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return joined(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
