"""Ticket load: open tickets at peak moments, and days on which all regions of a case were at work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.jobs import sql_common as Q
from calendula.jobs.common import AS_OF, RegionalCalendar, current, read, region_of
from calendula.operators.bitmaps import business_day_bitmaps, with_shared_business_days
from calendula.operators.sweep import monthly_peaks


def peak_open_tickets(spark: SparkSession, root: str, first: dt.date = dt.date(2018, 1, 1), last: dt.date = AS_OF) -> DataFrame:
    """Per region and month the most tickets open at one moment, and when that was first so."""
    tickets = read(spark, root, "work_tickets").withColumn("region", region_of())
    return monthly_peaks(tickets, "region", "opened_at", "closed_at", first, last)


def shared_business_days_by_posting(spark: SparkSession, root: str) -> DataFrame:
    """Per posting with tickets, the business days that all regions involved shared while it was open."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    known = cal.calendar_region(region_of())
    cases = read(spark, root, "work_tickets").where("posting_id is not null").groupBy("posting_id").agg(
        F.count("*").alias("n_tickets"), F.collect_set(known).alias("_regions"), F.min(F.to_date("opened_at")).alias("first_opened"),
        F.when(F.count("closed_at") == F.count("*"), F.max(F.to_date("closed_at"))).alias("last_closed"))
    booked = current(spark, root, "region_code").select("posting_id", known.alias("_booked"))
    cases = cases.join(booked, "posting_id", "left").withColumn(
        "regions", F.array_sort(F.array_distinct(F.array_compact(F.concat("_regions", F.array("_booked"))))))
    return with_shared_business_days(cases, business_day_bitmaps(cal.business_days(), cal.start), cal.start, cal.end,
                                     "regions", "first_opened", "last_closed", "shared_business_days").select(
        "posting_id", "n_tickets", "regions", "first_opened", "last_closed", "shared_business_days")


# --- reference SQL (DuckDB) ---------------------------------------------------

PEAK_OPEN_TICKETS_SQL = f"""
WITH t AS (SELECT {Q.code('region_code')} AS region, opened_at AS o, closed_at AS c FROM work_tickets WHERE closed_at IS NULL OR closed_at > opened_at),
m AS (SELECT range AS start FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)),
e AS (SELECT region, o AS moment, 1 AS step FROM t UNION ALL SELECT region, c, -1 FROM t WHERE c IS NOT NULL
      UNION ALL SELECT region, start, 0 FROM m, (SELECT DISTINCT region FROM t)),
s AS (SELECT DISTINCT region, moment, sum(step) OVER (PARTITION BY region ORDER BY moment RANGE UNBOUNDED PRECEDING) AS n FROM e)
SELECT region, CAST(year(moment) * 100 + month(moment) AS INTEGER) AS year_month_key, CAST(max(n) AS BIGINT) AS peak_open, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM s WHERE moment >= TIMESTAMP '2018-01-01' AND moment < TIMESTAMP '2026-09-01' GROUP BY ALL HAVING max(n) > 0"""

SHARED_BUSINESS_DAYS_BY_POSTING_SQL = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes(), Q.CURRENT) + f"""
, t AS (SELECT posting_id, count(*) AS n_tickets, CAST(min(opened_at) AS DATE) AS first_opened,
               CASE WHEN count(closed_at) = count(*) THEN CAST(max(closed_at) AS DATE) END AS last_closed
        FROM work_tickets WHERE posting_id IS NOT NULL GROUP BY posting_id),
r AS (SELECT DISTINCT posting_id, {Q.code('region_code')} AS region FROM (
        SELECT posting_id, region_code FROM work_tickets UNION ALL SELECT posting_id, region_code FROM cur)
      WHERE {Q.code('region_code')} IN (SELECT region FROM regions)),
l AS (SELECT t.*, coalesce(x.regions, []) AS regions FROM t LEFT JOIN (
        SELECT posting_id, list_sort(list(region)) AS regions FROM r GROUP BY posting_id) x USING (posting_id)),
d AS (SELECT l.posting_id, b.cal_date FROM l JOIN bdays b ON b.cal_date > first_opened AND b.cal_date <= last_closed
        AND b.is_business_day = 1 AND CASE WHEN len(regions) = 0 THEN b.region_code IS NULL ELSE list_contains(regions, b.region_code) END
      GROUP BY l.posting_id, b.cal_date, regions HAVING count(*) = greatest(len(regions), 1)),
n AS (SELECT posting_id, count(*) AS n FROM d GROUP BY posting_id)
SELECT l.posting_id, n_tickets, regions, first_opened, last_closed,
       CASE WHEN last_closed >= first_opened AND first_opened >= DATE '2015-01-01' AND last_closed <= DATE '2030-12-31'
            THEN CAST(coalesce(n, 0) AS INTEGER) END AS shared_business_days
FROM l LEFT JOIN n USING (posting_id)"""
