"""Correcting stored facts when a holiday feed brings days off that the rules lack."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendula.functions.text import upper_code
from calendula.operators.feed import load_holiday_feed
from calendula.plans.partitioned import PartitionedTable


def feed_holidays(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per region (null: national) and date of ``start..end`` the delivered holidays.

    ``names`` holds one (code, name) pair for each name that differs by more than case.
    """
    rows = load_holiday_feed(feed).where(F.col("holiday_date").between(F.lit(start), F.lit(end)))
    named = rows.groupBy("region_code", "holiday_date", upper_code(F.col("holiday_name")).alias("code")).agg(
        F.min("holiday_name").alias("name"))
    return named.groupBy("region_code", "holiday_date").agg(F.collect_list(F.struct("code", "name")).alias("names"))


def with_new_holidays(facts: DataFrame, holidays: DataFrame, region: str, day: str) -> DataFrame:
    """Add ``new_holidays``: (code, name) of the national holidays of a row's day and of its region's.

    Codes are distinct and in order.  Facts are joined with one row per date, and per region and
    date, never with the feed's own rows, so they don't multiply.
    """
    national = holidays.where("region_code is null").select(F.col("holiday_date").alias("_nd"), F.col("names").alias("_nn"))
    regional = holidays.where("region_code is not null").select(F.col("region_code").alias("_r"), F.col("holiday_date").alias("_rd"), F.col("names").alias("_rn"))
    none = F.lit([]).cast("array<struct<code:string,name:string>>")
    both = F.array_sort(F.concat(F.coalesce("_nn", none), F.coalesce("_rn", none)))
    first = F.filter(both, lambda h, i: (i == 0) | (F.get(both, i - 1)["code"] != h["code"]))
    return (facts.join(national, F.col(day) == F.col("_nd"), "left")
                 .join(regional, (F.col(region) == F.col("_r")) & (F.col(day) == F.col("_rd")), "left")
                 .withColumn("new_holidays", first).drop("_nd", "_nn", "_r", "_rd", "_rn"))


def restate_for_feed(table: PartitionedTable, feed: DataFrame, affected_at: str, start: dt.date, end: dt.date) -> DataFrame:
    """Make delivered holidays count in a stored table of enriched postings; returns the rows corrected.

    The table is in parts by ``year_month_key`` and has region_code, posting_date, holiday_name,
    is_holiday and is_business_day.  A row changes if its day was no holiday and the feed brings one
    for its region or for all.  Only months with such rows are read and written again; their other
    rows stay as they are.  The corrected rows are kept in folder ``affected_at``, with their new
    holidays and whether the day was a business day.  Running it again changes nothing further.
    """
    spark = feed.sparkSession
    holidays = feed_holidays(feed, start, end)
    months = [r[0] for r in holidays.select((F.year("holiday_date") * 100 + F.month("holiday_date")).alias("m")).distinct().collect()]
    touched = sorted(table.paths().keys() & set(months))
    columns = ["posting_id", "ingested_at", "region", "posting_date", "new_holidays", "was_business_day", "year_month_key"]
    schema = "posting_id long, ingested_at timestamp_ntz, region string, posting_date date, new_holidays array<string>, was_business_day int, year_month_key int"
    if not touched:
        return spark.createDataFrame([], schema).drop("year_month_key")

    changes = (F.col("is_holiday") == 0) & (F.size("new_holidays") > 0)

    def checked(parts: list[int | None]) -> DataFrame:
        return with_new_holidays(table.read(parts).withColumn("region", upper_code(F.col("region_code"))), holidays, "region", "posting_date")

    found = checked(touched).where(changes).withColumns({
        "new_holidays": F.transform("new_holidays", lambda h: h["code"]), "was_business_day": F.col("is_business_day")})
    found.select(*columns).write.parquet(affected_at)
    affected = spark.read.schema(schema).parquet(affected_at)
    parts = [r[0] for r in affected.select("year_month_key").distinct().collect()]
    if parts:
        old = checked(parts)
        table.write(old.withColumns({
            "holiday_name": F.when(changes, F.array_join(F.transform("new_holidays", lambda h: h["name"]), " / ")).otherwise(F.col("holiday_name")),
            "is_holiday": F.when(changes, 1).otherwise(F.col("is_holiday")),
            "is_business_day": F.when(changes, 0).otherwise(F.col("is_business_day")),
        }).drop("region", "new_holidays"))
    return affected.drop("year_month_key")
