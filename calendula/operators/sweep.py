"""How many things are open at once, by a sweep over their openings and closings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_peaks(spans: DataFrame, group: str, opened: str, closed: str, first: dt.date, last: dt.date) -> DataFrame:
    """Greatest number open at one moment, and the earliest such moment, per group and month.

    Something is open from ``opened`` until just before ``closed``, or for good if that is null.
    Months run from that of ``first`` to that of ``last``; what was opened before counts too.  Months
    in which nothing is open have no row.

    Changes are added up per day first.  The sum over earlier days is then carried into each day, whose
    own moments are summed apart from all others, so a large group spreads over as many tasks as it has days.
    """
    months = F.expr(f"sequence(DATE '{first:%Y-%m-01}', DATE '{last:%Y-%m-01}', INTERVAL 1 MONTH)")
    until = F.add_months(F.lit(last.replace(day=1)), 1).cast("timestamp_ntz")
    used = spans.select(group, F.col(opened).alias("o"), F.col(closed).alias("c")).where("o is not null and (c is null or c > o)")
    steps = used.select(group, F.explode(F.array(F.struct(F.col("o").alias("at"), F.lit(1).alias("step")), F.struct(F.col("c").alias("at"), F.lit(-1).alias("step")))).alias("s")).select(
        group, "s.at", "s.step").where(F.col("at").isNotNull() & (F.col("at") < until))
    marks = used.select(group).distinct().select(group, F.explode(months.cast("array<timestamp_ntz>")).alias("at"), F.lit(0).alias("step"))
    moments = steps.unionByName(marks).groupBy(group, "at").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("at"))
    days = moments.groupBy(F.col(group).alias("_g"), F.col("day").alias("_d")).agg(F.sum("step").alias("step"))
    before = Window.partitionBy("_g").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_g", "_d", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(group, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_at = moments.withColumn("_sum", F.sum("step").over(within)).join(
        carried, F.col(group).eqNullSafe(F.col("_g")) & (F.col("day") == F.col("_d"))).withColumn("open", F.col("_sum") + F.col("_carried"))
    month = (F.year("day") * 100 + F.month("day")).alias("year_month_key")
    levels = open_at.where(F.col("day") >= F.lit(first.replace(day=1))).groupBy(group, month, "open").agg(F.min("at").alias("at"))
    return levels.groupBy(group, "year_month_key").agg(F.max("open").alias("peak_open"), F.max_by("at", "open").alias("peak_at")).where("peak_open > 0")
