"""Distinct counts over any run of days, from one stored sketch per day.

Sketches merge without counting anything twice.  A run of days is covered by few blocks of 1, 2, 4 and
more days, so a year takes about a dozen merges instead of 365.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 14
LEVELS = 24


def _number(day: str) -> Column:
    return F.datediff(day, F.lit("0001-01-01").cast("date"))


def daily_sketches(rows: DataFrame, day: str, value: str, precision: int = PRECISION) -> DataFrame:
    """One sketch of the distinct values per day: columns day and sketch.

    The standard error is 1.04 / sqrt(2 ** precision), 0.8% by default; small days are nearly exact.
    """
    return rows.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, F.lit(precision)).alias("sketch"))


def distinct_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``first_day``, ``last_day`` and the estimated number of distinct values in each distinct period.

    Only the stored sketches are read.  A period without any has 0.
    """
    spans = periods.select("first_day", "last_day").distinct().withColumns({"_a": _number("first_day"), "_b": _number("last_day") + 1})
    pieces = []
    for level in range(LEVELS):
        size = 1 << level
        left, right = F.ceil(F.col("_a") / size), F.floor(F.col("_b") / size)
        block = lambda at: F.struct(F.lit(level).alias("level"), at.cast("long").alias("at"))
        pieces += [F.when((left < right) & (left % 2 == 1), block(left)), F.when((left < right) & (right % 2 == 1), block(right - 1))]
    covered = spans.select("first_day", "last_day", F.explode_outer(F.array_compact(F.array(*pieces))).alias("p")).select("first_day", "last_day", "p.level", "p.at")
    wanted = covered.where("level is not null").select("level", "at").distinct()
    leveled = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"), _number("day").alias("n"), "sketch")
    blocks = (leveled.withColumn("at", F.expr("shiftright(cast(n as bigint), level)")).join(wanted, ["level", "at"], "left_semi")
                     .groupBy("level", "at").agg(F.hll_union_agg("sketch").alias("sketch")))
    merged = covered.join(blocks, ["level", "at"], "left").groupBy("first_day", "last_day").agg(
        F.when(F.count("sketch") > 0, F.hll_sketch_estimate(F.hll_union_agg("sketch"))).otherwise(0).cast("double").alias("estimate"))
    return merged
