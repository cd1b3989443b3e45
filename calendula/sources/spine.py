"""Date spines: one row per calendar day, generated in parallel by ``spark.range``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date,
               name: str = "cal_date") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive.

    ``spark.range`` splits the ids over the default parallelism, so a long spine is
    built by many tasks instead of one exploded array.
    """
    if start is None or end is None:
        raise ValueError("start and end are required")
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def spine_between(lo: Column, hi: Column) -> Column:
    """Array of days lo..hi for a per-row span; empty when lo > hi or either is null."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def rolling_end(as_of: Column, years_ahead: Column) -> Column:
    """31 December of ``year(as_of) + years_ahead``."""
    return F.make_date(F.year(as_of) + years_ahead, F.lit(12), F.lit(31))


def spine_of(df: DataFrame, date_col: str, name: str = "cal_date") -> DataFrame:
    """Every day between the least and greatest non-null date of a column.

    The bounds come from one aggregate; the days are generated by ``spark.range`` so
    the spine is parallel however long it is.  A column without any date is an error.
    """
    d = F.to_date(F.col(date_col))
    lo, hi = df.select(F.min(d), F.max(d)).first()
    if lo is None:
        raise ValueError(f"{date_col} holds no date")
    return date_spine(df.sparkSession, lo, hi, name)
