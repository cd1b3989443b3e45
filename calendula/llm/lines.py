"""Removal of passages that repeat across documents, as chunks of lines whose ends the content sets.

A text is cut into lines, at line breaks and after sentences, and each line is hashed.  A hash over
these line hashes rolls along the text: from each line on, and back from each line, over the fewest
lines that reach a least length.  Such windows are counted over all documents.  A chunk begins and
ends where windows that other documents have do, so its boundaries move with the content, wherever a
passage stands.  Before a chunk goes, the text of its windows is compared byte by byte with that of
the other documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendula.llm.storage import stored

LEAST_CHARS = 60
LINE_END = r"(?<=\n)|(?<=[.!?] )"
_LAST = 2 ** 63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lines_of(text: str) -> list[str]:
    """The lines of a text at hand, which joined give the text again."""
    return re.split(LINE_END, text)


def bare_lines_of(text: Column) -> Column:
    """The lines of a column's texts without the blanks around them, which don't count."""
    return F.transform(F.split(text, r"\n| (?<=[.!?] )", -1), lambda line: F.trim(line))


def line_windows(rows: DataFrame, least: int) -> DataFrame:
    """The windows of each text: hash, first line and number of lines, beside the other columns.

    A text that is shorter than ``least`` is one window, so only a text equal to it has the same.
    """
    keys = [c for c in rows.columns if c != "text"]
    # At each line in turn: the least length and what is left of the line where it ends.
    window = F.lit(f"(?s)(?=(.{{{least}}}[^\n]*))[^\n]*\n?")
    counts = lambda text: F.transform(F.regexp_extract_all(text, window, 1), lambda found: F.size(F.split(found, "\n", -1)))

    def measured(lines: Column) -> Column:
        return let(F.array_join(lines, "\n"), lambda text: F.struct(
            F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"), counts(text).alias("onward"),
            counts(F.reverse(text)).alias("back"), text.rlike("[^\n]").alias("full")))

    texts = rows.where("text <> ''").select(*keys, F.inline(F.array(let(bare_lines_of(F.col("text")), measured))))
    whole = F.when(F.col("full"), F.array(F.size("hashes")))
    number, onward, count, first = F.col("number"), F.size("onward"), F.col("count"), F.col("first")
    found = texts.select(*keys, "hashes", "onward", F.posexplode(F.when(onward > 0, F.concat("onward", "back")).otherwise(whole)).alias("number", "count"))
    placed = found.withColumn("first", F.when((number < onward) | (onward == 0), number).otherwise(F.size("hashes") + onward - number - count))
    # A window that reaches back counts once, also if it is the shortest from its first line on.
    once = placed.where((number < onward) | ~F.get("onward", first).eqNullSafe(count))
    return once.select(*keys, F.when(count == 1, F.get("hashes", first)).otherwise(F.xxhash64(F.slice("hashes", first + 1, count))).alias("hash"), "first", "count")


def without_repeats(docs: DataFrame, least_chars: int = LEAST_CHARS, removed: str = "removed_chunks") -> DataFrame:
    """``docs`` without the lines of repeated passages, and the number of these lines in column ``removed``.

    Passages under ``least_chars`` characters stay, since they also recur by chance, unless they are
    all of a text.  Rows that share the smallest doc_id all keep the passage; a null doc_id never
    keeps one that another document has.  Null texts stay null; no row is dropped.  An existing
    column ``removed`` is replaced.
    """
    # Rows with one doc_id and one text lose the same lines, so these two tell rows apart.
    rows = docs.drop(removed).withColumn("_text_hash", F.xxhash64("text"))
    place, same = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), Window.partitionBy("hash")
    windows = line_windows(rows.select("doc_id", "_text_hash", "text"), least_chars).withColumns({"keeper": F.min(place).over(same), "last": F.max(place).over(same)})
    hit = F.struct("hash", "first", "count", (place > F.col("keeper")).alias("later"))
    hits = stored(windows.where("keeper < last").groupBy(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_of")).agg(
        F.collect_list(hit).alias("_hits")), "repeated-windows")
    found = rows.join(hits.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_of")), "left")

    # Windows with one hash but different text, next to none, stay where they are.
    content = lambda lines: F.transform("_hits", lambda w: F.struct(w["hash"].alias("hash"), F.array_join(F.slice(lines, w["first"] + 1, w["count"]), " ").alias("content")))
    contents = found.where("_hits is not null").select(F.inline(let(bare_lines_of(F.col("text")), content))).distinct()
    unlike = contents.groupBy("hash").count().where("count > 1").select(F.collect_list("hash")).scalar()

    def rest(lines: Column) -> Column:
        gone = F.flatten(F.transform("_gone", lambda w: F.sequence(w["first"], w["first"] + w["count"] - 1)))
        return let(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda kept: F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "").alias("text"), (F.size(lines) - F.size(kept)).alias("removed")))

    judged = found.withColumn("_unlike", unlike).withColumn("_gone", F.filter("_hits", lambda w: w["later"] & ~F.array_contains("_unlike", w["hash"])))
    whole = F.struct("text", F.lit(0).alias("removed"))
    left = judged.withColumn("_left", F.explode(F.array(F.when(F.size("_gone") > 0, let(F.split("text", LINE_END, -1), rest)).otherwise(whole))))
    return left.select(*[F.col("_left.text") if c == "text" else F.col(c) for c in docs.columns if c != removed], F.col("_left.removed").alias(removed))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with what remains of their text, and how many lines of repeated passages were removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(docs.select("doc_id", "text")).select("doc_id", "text", "removed_chunks")
