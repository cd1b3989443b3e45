"""When entities and regions are active: distinct counts, rhythms, level shifts, and what was known on arrival."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.functions.text import strip
from calendula.jobs import sql_common as Q
from calendula.jobs.common import AS_OF, RegionalCalendar, current, posting_day, read, region_of
from calendula.operators.feed import usable_feed
from calendula.operators.sketches import daily_sketches, distinct_in_periods
from calendula.sources.tables import new_run_folder

# Functions of this module run inside Python workers; ship them by value so the
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def holidays_known_at_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Per posting the holiday that the feed had announced for its date by the time it arrived.

    The deliveries for a region and date are few; they are gathered into one row and looked through
    for the last one received in time, so postings take two equality joins and never multiply.
    """
    feed = usable_feed(read(spark, root, "holiday_feed")).dropDuplicates(["feed_row_id"])
    told = feed.groupBy("region_code", "holiday_date").agg(F.collect_list(
        F.struct("received_at", (-F.col("feed_row_id")).alias("order"), strip(F.col("holiday_name")).alias("name"))).alias("told"))
    national = told.where("region_code is null").select(F.col("holiday_date").alias("_nd"), F.col("told").alias("_nt"))
    regional = told.where("region_code is not null").select(F.col("region_code").alias("_r"), F.col("holiday_date").alias("_rd"), F.col("told").alias("_rt"))
    p = read(spark, root, "postings").select("posting_id", "ingested_at", region_of().alias("region"), posting_day().alias("posting_date"))
    p = p.join(national, F.col("posting_date") == F.col("_nd"), "left").join(
        regional, (F.col("region") == F.col("_r")) & (F.col("posting_date") == F.col("_rd")), "left")
    none = F.lit([]).cast(told.schema["told"].dataType)
    p = p.withColumn("_all", F.concat(F.coalesce("_nt", none), F.coalesce("_rt", none)))
    p = p.withColumn("_last", F.array_max(F.filter("_all", lambda h: h["received_at"] <= F.col("ingested_at"))))
    return p.select("posting_id", "ingested_at", "region", "posting_date", F.col("_last.name").alias("known_holiday"),
                    F.col("_last.received_at").alias("announced_at"), (F.col("_last").isNull() & (F.size("_all") > 0)).alias("learned_later"))


def trailing_periods(spark: SparkSession, first: dt.date, last: dt.date, lengths: tuple[int, ...]) -> DataFrame:
    """For every day of ``first..last`` the periods of these lengths that end with it."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("last_day"))
    return days.select("last_day", F.explode(F.lit(list(lengths))).alias("n")).select(F.date_sub("last_day", F.col("n") - 1).alias("first_day"), "last_day")


def active_entities_by_period(spark: SparkSession, root: str, periods: DataFrame | None = None, location: str | None = None) -> DataFrame:
    """How many entities were active in each period, from one stored sketch per day."""
    folder = location or f"{new_run_folder(spark, 'active_entities')}/days"
    active = current(spark, root, "posted_at", "entity_code").withColumn("day", posting_day())
    daily_sketches(active, "day", "entity_code").write.parquet(folder)
    if periods is None:
        periods = trailing_periods(spark, dt.date(2018, 1, 1), AS_OF, (7, 30, 365))
    return distinct_in_periods(spark.read.parquet(folder), periods).withColumnRenamed("estimate", "n_entities_est")


def rhythm(days: np.ndarray, counts: np.ndarray, most: int = 66) -> tuple[int, float | None, int | None]:
    """Length, greatest autocorrelation and its lag (from 2 to ``most``) of a series of daily counts."""
    n = int(days.max() - days.min()) + 1
    x = np.zeros(n)
    x[days - days.min()] = counts
    x -= x.mean()
    total = x @ x
    lags = range(2, min(most, n // 3) + 1)
    if not len(lags) or total <= 1e-12 * n:
        return n, None, None
    r = np.array([x[:-k] @ x[k:] for k in lags]) / total
    return n, float(r.max()), int(lags[int(np.argmax(r >= r.max() - 1e-9))])


def entity_posting_rhythm(spark: SparkSession, root: str, min_strength: float = 0.4) -> DataFrame:
    """The interval in business days at which each entity posts, if it does so regularly.

    Postings are counted per entity and business day first, so a task sees at most one row per day of
    the calendar for an entity, however many postings it has.
    """
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    days = cal.business_days().where("region_code is null and is_business_day = 1").select(F.col("cal_date").alias("day"), F.col("business_day_index").alias("n"))
    p = current(spark, root, "posted_at", "entity_code").select("entity_code", posting_day().alias("day"))
    counts = p.groupBy("entity_code", "day").agg(F.count("*").alias("count")).join(F.broadcast(days), "day").select("entity_code", "n", "count")

    def of(frame: pd.DataFrame) -> pd.DataFrame:
        n, strength, lag = rhythm(frame["n"].to_numpy(), frame["count"].to_numpy())
        regular = strength is not None and strength >= min_strength
        return pd.DataFrame({"entity_code": [frame["entity_code"].iloc[0]], "n_days": [n], "strength": pd.Series([strength], dtype="float64"),
                             "rhythm_days": pd.Series([lag if regular else None], dtype="Int32")})

    return counts.groupBy("entity_code").applyInPandas(of, "entity_code string, n_days int, strength double, rhythm_days int")


def levels(y: np.ndarray, least: int = 20, weight: float = 3.0) -> list[int]:
    """Where each run of a stable level begins, by the cheapest division into runs.

    A run costs the squared deviations from its mean, and each cut ``weight`` times the noise between
    neighbours times log(n).  Runs have ``least`` values or more; of equally cheap divisions the one
    with the fewest cuts is taken.
    """
    n = len(y)
    if n < 2 * least:
        return [0]
    price = weight * float(np.mean(np.diff(y) ** 2)) / 2 * np.log(n)
    sums, squares = np.concatenate([[0.0], np.cumsum(y)]), np.concatenate([[0.0], np.cumsum(y * y)])
    cost, cuts, came = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -price, -1
    for end in range(least, n + 1):
        begin = np.arange(0, end - least + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + np.maximum(spread, 0) + price
        near = np.flatnonzero(total <= total.min() + 1e-9)
        best = near[np.argmin(cuts[begin[near]])]
        cost[end], cuts[end], came[end] = total[best], cuts[begin[best]] + 1, begin[best]
    starts, at = [], n
    while at:
        at = int(came[at])
        starts.append(at)
    return starts[::-1]


def arrival_volume_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of business days on which a region's arriving postings kept to one level.

    Deliveries are counted per region and day first.  Counts are divided by their weekday's mean, so a
    quiet weekday isn't a shift.
    """
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    arrived = read(spark, root, "postings").select("posting_id", "ingested_at", region_of().alias("region")).dropDuplicates(["posting_id", "ingested_at"])
    counts = arrived.groupBy("region", F.to_date("ingested_at").alias("day")).agg(F.count("*").alias("n"))
    span = counts.agg(F.min("day"), F.max("day")).first()
    if span[0] is None:
        return spark.createDataFrame([], "region string, first_day date, last_day date, n_deliveries long, level double")
    days = cal.business_days().where((F.col("is_business_day") == 1) & F.col("cal_date").between(*map(F.lit, span))).select(
        F.col("region_code").alias("_c"), F.col("cal_date").alias("_d"))
    series = counts.select("region").distinct().withColumn("_r", cal.calendar_region(F.col("region"))).join(
        days, F.col("_r").eqNullSafe(F.col("_c"))).select(F.col("region").alias("_region"), "_d")
    series = series.join(counts, F.col("_region").eqNullSafe(F.col("region")) & (F.col("_d") == F.col("day")), "left").select(
        F.col("_region").alias("region"), F.col("_d").alias("day"), F.coalesce("n", F.lit(0)).alias("n"))

    def of(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day", ignore_index=True)
        mean = frame["n"].groupby(pd.to_datetime(frame["day"]).dt.weekday).transform("mean")
        y = (frame["n"] / mean.where(mean > 0, 1)).to_numpy()
        starts = levels(y)
        ends = [*starts[1:], len(y)]
        return pd.DataFrame({"region": frame["region"].iloc[0], "first_day": [frame["day"][a] for a in starts], "last_day": [frame["day"][b - 1] for b in ends],
                             "n_deliveries": [int(frame["n"][a:b].sum()) for a, b in zip(starts, ends)], "level": [float(y[a:b].mean()) for a, b in zip(starts, ends)]})

    return series.groupBy("region").applyInPandas(of, "region string, first_day date, last_day date, n_deliveries long, level double")


# --- reference SQL (DuckDB) ---------------------------------------------------

HOLIDAYS_KNOWN_AT_ARRIVAL_SQL = f"""
WITH f AS (SELECT DISTINCT feed_row_id, {Q.code('region_code')} AS region, CAST(holiday_ts AS DATE) AS d, {Q.strip('holiday_name')} AS name, received_at
           FROM holiday_feed WHERE holiday_ts IS NOT NULL AND {Q.strip('holiday_name')} <> ''),
p AS (SELECT row_number() OVER () AS k, posting_id, ingested_at, {Q.code('region_code')} AS region, CAST(posted_at AS DATE) AS posting_date FROM postings)
SELECT posting_id, ingested_at, p.region, posting_date,
       arg_max(f.name, (f.received_at, -feed_row_id)) FILTER (WHERE f.received_at <= ingested_at) AS known_holiday,
       max(f.received_at) FILTER (WHERE f.received_at <= ingested_at) AS announced_at,
       count(feed_row_id) > 0 AND count(feed_row_id) FILTER (WHERE f.received_at <= ingested_at) = 0 AS learned_later
FROM p LEFT JOIN f ON f.d = p.posting_date AND (f.region IS NULL OR f.region = p.region)
GROUP BY k, posting_id, ingested_at, p.region, posting_date"""

ACTIVE_ENTITIES_BY_PERIOD_SQL = "WITH " + Q.CURRENT.strip() + """,
e AS (SELECT DISTINCT entity_code, CAST(posted_at AS DATE) AS d FROM cur WHERE posted_at IS NOT NULL),
p AS (SELECT CAST(range - (n - 1) * INTERVAL 1 DAY AS DATE) AS first_day, CAST(range AS DATE) AS last_day
      FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 DAY), (VALUES (7), (30), (365)) AS l(n))
SELECT first_day, last_day, CAST(count(DISTINCT entity_code) AS DOUBLE) AS n_entities_est
FROM p LEFT JOIN e ON e.d BETWEEN first_day AND last_day GROUP BY ALL"""
