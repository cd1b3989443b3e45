"""Business-day arithmetic on regional calendars.

The regional business-day calendar has one row per region and day, so its size is
bounded by regions x days of the range, independent of the fact tables.  It carries
a running ``business_day_index``; differences of that index count business days
between two dates, and an equi-join on (region, index) finds the n-th business day
after a date.  Facts therefore only ever take broadcast equi-joins, never range
joins, and windows run over calendar days, never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.operators.attach import broadcast_bounded
from calendula.functions.text import upper_code
from calendula.operators.holidays import regional_holiday_lookup, rule_regions
from calendula.sources.spine import date_spine

RANGE_START = dt.date(2015, 1, 1)
RANGE_END = dt.date(2030, 12, 31)


def count_calendar_regions(rules: DataFrame) -> int:
    """Regions of the rules plus the national calendar (one small aggregate)."""
    return rules.where(F.col("region_code").isNotNull()).select(
        F.countDistinct(upper_code(F.col("region_code")))).first()[0] + 1


def regional_business_days(rules: DataFrame, start: dt.date = RANGE_START,
                           end: dt.date = RANGE_END,
                           regions: list[str] | None = None) -> DataFrame:
    """One row per region (null = national only) and day of ``start..end``.

    Columns: region_code, cal_date, holiday_name, is_holiday, is_weekend,
    is_business_day, business_day_index (business days from ``start`` through the
    day).  The spine is built by ``spark.range`` and fanned out to regions by
    ``explode``; the running index is a window per region over its days.
    """
    spark = rules.sparkSession
    targets = F.concat(F.array(F.lit(None).cast("string")), rule_regions(rules, regions))
    days = date_spine(spark, start, end).withColumn("region_code", F.explode(targets))
    lookup = regional_holiday_lookup(rules, start.year, end.year, regions=regions).select(
        F.col("region_code").alias("__r"), F.col("cal_date").alias("__d"), "holiday_name")
    cal = days.join(lookup, F.col("region_code").eqNullSafe(F.col("__r"))
                    & (F.col("cal_date") == F.col("__d")), "left").drop("__r", "__d")
    d = F.col("cal_date")
    hol = D.is_holiday(d, F.col("holiday_name"))
    wkd = D.is_weekend(d)
    cal = cal.select("region_code", "cal_date", "holiday_name",
                     hol.alias("is_holiday"), wkd.alias("is_weekend"),
                     D.is_business_day(hol, wkd).alias("is_business_day"))
    w = Window.partitionBy("region_code").orderBy("cal_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return cal.withColumn("business_day_index",
                          F.sum("is_business_day").over(w).cast("int"))


def nth_business_day_of_month(bdays: DataFrame) -> DataFrame:
    """Business days numbered within their month, from the start and from the end."""
    month = D.year_month_key(F.col("cal_date"))
    b = bdays.where(F.col("is_business_day") == 1).withColumn("__m", month)
    w = Window.partitionBy("region_code", "__m")
    return b.select(
        "region_code", "cal_date",
        F.row_number().over(w.orderBy("cal_date")).cast("int").alias("bd_of_month"),
        F.row_number().over(w.orderBy(F.col("cal_date").desc())).cast("int").alias("bd_from_end"),
        F.count("*").over(w).cast("int").alias("n_bd_month"))


def day_relation(bdays: DataFrame, row_bound: int) -> DataFrame:
    """(region, day) -> is_business_day, business_day_index: the one relation every
    business-day join uses, so Spark reuses a single broadcast for all of them."""
    rel = bdays.select("region_code", "cal_date", "is_business_day", "business_day_index")
    return broadcast_bounded(rel, row_bound)


def _bring(facts: DataFrame, joined: DataFrame, alias: str, prefix: str,
           fields: dict[str, str]) -> DataFrame:
    return joined.select(*[facts[c] for c in facts.columns],
                         *[F.col(f"{alias}.{src}").alias(f"{prefix}{dst}")
                           for src, dst in fields.items()])


def join_day(facts: DataFrame, bdays: DataFrame, row_bound: int, region: Column,
             day: Column, prefix: str) -> DataFrame:
    """Left join of a fact date to its region's business-day row (count preserving).

    Adds ``{prefix}is_bd`` and ``{prefix}bdi``.
    """
    alias = f"__{prefix}bd"
    lk = day_relation(bdays, row_bound).alias(alias)
    on = (region.eqNullSafe(F.col(f"{alias}.region_code"))
          & (day == F.col(f"{alias}.cal_date")))
    return _bring(facts, facts.join(lk, on, "left"), alias, prefix,
                  {"is_business_day": "is_bd", "business_day_index": "bdi"})


def join_index(facts: DataFrame, bdays: DataFrame, row_bound: int, region: Column,
               index: Column, prefix: str) -> DataFrame:
    """Left join that finds the business day with a given index in a region.

    Adds ``{prefix}date``; the index of a business day is unique in its region.
    """
    alias = f"__{prefix}bd"
    lk = day_relation(bdays, row_bound).alias(alias)
    on = (region.eqNullSafe(F.col(f"{alias}.region_code"))
          & (index == F.col(f"{alias}.business_day_index"))
          & (F.col(f"{alias}.is_business_day") == 1))
    return _bring(facts, facts.join(lk, on, "left"), alias, prefix, {"cal_date": "date"})


def with_business_days_between(facts: DataFrame, bdays: DataFrame, row_bound: int,
                               region: Column, start: Column, end: Column, out: str,
                               prefix: str = "__bb") -> DataFrame:
    """Add ``out``: business days d of the region with start day < d <= end day.

    Both days come from one shared broadcast of the region's business-day index, so
    the count is a difference of two indices; it is null when either date is null
    or outside the calendar, and negative when ``end`` is before ``start``.
    """
    f = join_day(facts, bdays, row_bound, region, F.to_date(start), f"{prefix}s_")
    f = join_day(f, bdays, row_bound, region, F.to_date(end), f"{prefix}e_")
    return f.withColumn(out, (F.col(f"{prefix}e_bdi") - F.col(f"{prefix}s_bdi")).cast("int")).drop(
        f"{prefix}s_is_bd", f"{prefix}s_bdi", f"{prefix}e_is_bd", f"{prefix}e_bdi")
