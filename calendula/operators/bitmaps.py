"""Business days of several regions at once, from one bitmap per region.

A region's calendar is a row of 64-bit words with one bit per day.  Days on which several regions
work are the AND of their words, and days between two dates are counted by the bits between them,
so neither the number of regions nor the length of the span multiplies the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NATIONAL = ""


def business_day_bitmaps(bdays: DataFrame, start: dt.date) -> Column:
    """Map from region (national: an empty text) to its words; bit 0 is ``start``.

    Its size is bounded by regions times days.
    """
    day = F.datediff("cal_date", F.lit(start))
    words = bdays.groupBy(F.coalesce("region_code", F.lit(NATIONAL)).alias("region"), F.floor(day / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(cast(is_business_day as bigint), cast(datediff(cal_date, DATE '%s') %% 64 as int))" % start)).alias("bits"))
    rows = words.groupBy("region").agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words"))
    return rows.select(F.map_from_entries(F.collect_list(F.struct("region", "words")))).scalar()


def with_shared_business_days(facts: DataFrame, bitmaps: Column, start: dt.date, end: dt.date, regions: str, first: str, last: str, out: str) -> DataFrame:
    """Add ``out``: days after ``first`` up to ``last`` on which all of a row's ``regions`` work.

    An empty list stands for the national calendar.  Null if a date is null or outside
    ``start..end``, or if ``last`` comes before ``first``.
    """
    begin = F.lit(start)
    facts = facts.withColumns({
        "_maps": bitmaps, "_from": F.datediff(first, begin) + 1, "_to": F.datediff(last, begin),
        "_keys": F.when(F.size(regions) > 0, F.col(regions)).otherwise(F.array(F.lit(NATIONAL)))})
    count = F.expr("""aggregate(sequence(_from div 64, _to div 64), 0, (n, w) -> n + bit_count(
        aggregate(_keys, -1L, (bits, r) -> bits & get(_maps[r], cast(w as int)))
        & if(w = _from div 64, shiftleft(-1L, _from % 64), -1L)
        & if(w = _to div 64, shiftrightunsigned(-1L, 63 - _to % 64), -1L)))""")
    known = F.col(first).between(begin, F.lit(end)) & F.col(last).between(begin, F.lit(end)) & (F.col(last) >= F.col(first))
    return facts.withColumn(out, F.when(known, F.when(F.col("_to") < F.col("_from"), 0).otherwise(count))).drop("_maps", "_from", "_to", "_keys")
