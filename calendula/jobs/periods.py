"""Period comparisons of postings: booking delays, drill-down totals, restatements.

Facts are first reduced to days, entities or versions; calendars join as small bounded tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.functions.text import upper_code
from calendula.jobs import sql_common as Q
from calendula.jobs.common import (
    FISCAL_START, RegionalCalendar, current, in_report_range, posting_day, read,
)
from calendula.jobs.postings import CLOSE_DAYS_CTES, month_close_days
from calendula.operators.business_days import (
    nth_business_day_of_month, regional_business_days, with_business_days_between,
)
from calendula.operators.holidays import default_rules


def business_days_between(facts: DataFrame, rules: DataFrame, start_col: str, end_col: str,
                          region_col: str) -> DataFrame:
    """Add region, start_date, end_date and business_days (start < d <= end) to ``facts``.

    A region without rules, or null, has the national calendar.  The count is null when
    a date is null or outside the calendar, or when the end comes before the start.
    """
    cal = RegionalCalendar(rules)
    out = facts.withColumns({"region": upper_code(F.col(region_col)),
                             "start_date": D.calendar_date(F.col(start_col)),
                             "end_date": D.calendar_date(F.col(end_col))})
    out = out.withColumn("__reg", cal.calendar_region(F.col("region")))
    out = with_business_days_between(out, cal.business_days(), cal.row_bound, F.col("__reg"),
                                     F.col("start_date"), F.col("end_date"), "business_days")
    forward = F.col("end_date") >= F.col("start_date")
    return out.withColumn("business_days", F.when(forward, F.col("business_days"))).drop("__reg")


def booking_delay(spark: SparkSession, root: str) -> DataFrame:
    """Business days from each posting to its arrival, one row per delivered row."""
    postings = read(spark, root, "postings").select("posting_id", "ingested_at", "posted_at",
                                                    "region_code")
    out = business_days_between(postings, read(spark, root, "holiday_rules"), "posted_at",
                                "ingested_at", "region_code")
    return out.select("posting_id", "ingested_at", "region", "start_date", "end_date",
                      "business_days")


def calendar_drilldown_totals(spark: SparkSession, root: str) -> DataFrame:
    """Postings, active entities and BRL amount per year, quarter, month, day and in total.

    Postings are reduced to one row per entity and day before they fan out to the five
    levels, and to one row per entity and period before entities are counted.
    """
    p = current(spark, root, "posted_at", "entity_code", "currency", "amount")
    p = p.withColumn("day", posting_day()).where(in_report_range(F.col("day")))
    brl = F.when(upper_code(F.col("currency")) == "BRL", F.col("amount"))
    daily = p.groupBy("day", "entity_code").agg(F.count("*").alias("n"), F.sum(brl).alias("brl"))
    d = F.col("day")

    def level(name: str, start, label):
        return F.struct(F.lit(name).alias("level"), start.cast("date").alias("period_start"),
                        label.cast("string").alias("period_label"))

    levels = F.array(level("total", F.lit(None), F.lit(None)),
                     level("year", F.trunc(d, "year"), F.year(d)),
                     level("quarter", F.trunc(d, "quarter"), D.year_quarter_label(d)),
                     level("month", F.trunc(d, "month"), D.year_month_label(d)),
                     level("day", d, F.date_format(d, "yyyy-MM-dd")))
    keys = ["level", "period_start", "period_label"]
    rows = daily.select(F.inline(levels), "entity_code", "n", "brl")
    rows = rows.groupBy(*keys, "entity_code").agg(F.sum("n").alias("n"), F.sum("brl").alias("brl"))
    return rows.groupBy(*keys).agg(F.sum("n").alias("n_postings"),
                                   F.count("entity_code").alias("n_entities"),
                                   F.sum("brl").alias("amount_brl"))


def month_to_date_by_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Running month totals per currency beside the previous month's at the same business day.

    A posting counts from the first business day on or after it; those after the last
    business day of their month count on that day.  A shorter previous month stands at its end.
    """
    days = regional_business_days(read(spark, root, "holiday_rules"), regions=[]).where(
        "region_code is null")
    nth = nth_business_day_of_month(days).select(
        "cal_date", "bd_of_month", "n_bd_month",
        D.year_month_key(F.col("cal_date")).alias("year_month_key"))
    month = Window.partitionBy(F.trunc("cal_date", "month"))
    business = F.when(F.col("is_business_day") == 1, F.col("cal_date"))
    ahead = month.orderBy("cal_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counted_on = days.select(F.col("cal_date").alias("day"), F.coalesce(
        F.min(business).over(ahead), F.max(business).over(month)).alias("cal_date"))

    p = current(spark, root, "posted_at", "currency", "amount").where("amount is not null")
    p = p.select(posting_day().alias("day"), upper_code(F.col("currency")).alias("currency"),
                 "amount").where(in_report_range(F.col("day")))
    daily = p.groupBy("currency", "day").agg(F.count("*").alias("n"), F.sum("amount").alias("a"))
    daily = daily.join(F.broadcast(counted_on), "day")  # one row per day of the range
    # Every business day of a month with postings gets a row, with zeros where none count.
    grid = daily.select("currency", D.year_month_key(F.col("cal_date")).alias(
        "year_month_key")).distinct().join(nth, "year_month_key").select(
        "currency", "cal_date", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("a"))
    rows = daily.select("currency", "cal_date", "n", "a").unionByName(grid)
    rows = rows.groupBy("currency", "cal_date").agg(F.sum("n").alias("n"), F.sum("a").alias("a"))
    so_far = Window.partitionBy("currency", "year_month_key").orderBy("cal_date")
    rows = rows.join(nth, "cal_date").select(
        "currency", "year_month_key", "bd_of_month", "n_bd_month", "cal_date",
        F.sum("n").over(so_far).alias("n_mtd"), F.sum("a").over(so_far).alias("mtd_amount"))

    # Each row of a month serves the same business day of the next; its last also all later ones.
    last = F.col("bd_of_month") == F.col("n_bd_month")
    serves = F.sequence(F.col("bd_of_month"), F.when(last, F.lit(31)).otherwise(F.col("bd_of_month")))
    prior = rows.select(F.col("currency").alias("__c"),
                        D.year_month_key(F.add_months("cal_date", 1)).alias("__ym"),
                        F.explode(serves).alias("__bd"), F.col("mtd_amount").alias("prior_mtd_amount"))
    on = (F.col("currency").eqNullSafe(F.col("__c")) & (F.col("year_month_key") == F.col("__ym"))
          & (F.col("bd_of_month") == F.col("__bd")))
    return rows.join(prior, on, "left").select(
        "currency", "year_month_key", "bd_of_month", "cal_date", "n_mtd", "mtd_amount",
        "prior_mtd_amount")


def fiscal_month_restatements(spark: SparkSession, root: str, fs: int = FISCAL_START) -> DataFrame:
    """Each month's totals when its books closed beside today's, per currency.

    A version stands at the close of its month if it had arrived by then and the posting's
    next version had not; it stands today if there is no next version.  Of exact repeats only
    the last can stand, as each other one is followed at once.  A posting has one version at the
    close of a month, which is compared with the posting's last version; so versions are summed
    as they come, in one sort by posting.
    """
    day = posting_day()
    versions = read(spark, root, "postings").select(
        "posting_id", "ingested_at", day.alias("day"), D.year_month_key(day).alias("__ym"),
        upper_code(F.col("currency")).alias("currency"), "amount")
    arrivals = Window.partitionBy("posting_id").orderBy("ingested_at")
    whole = arrivals.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = versions.withColumns({
        "following": F.lead("ingested_at").over(arrivals),
        "last": F.last(F.struct("__ym", "currency", "amount")).over(whole)}).where(in_report_range(F.col("day")))
    close = F.broadcast(month_close_days(read(spark, root, "holiday_rules")))  # a row per month
    closed = F.col("close_date")
    v = versions.join(close, "__ym").withColumns({
        "then": (F.to_date("ingested_at") <= closed)
        & (F.col("following").isNull() | (F.to_date("following") > closed)),
        "now": F.col("following").isNull()}).where("then or now")
    both = F.col("then") & (F.col("last.__ym") == F.col("__ym")) & F.col("last.currency").eqNullSafe(F.col("currency"))
    changed = ~F.col("last.amount").eqNullSafe(F.col("amount"))
    out = v.groupBy("__ym", "close_date", "currency").agg(
        F.count_if("then").alias("n_at_close"), F.count_if("now").alias("n_now"),
        F.coalesce(F.sum(F.when(F.col("then"), F.col("amount"))), F.lit(0.0)).alias("amount_at_close"),
        F.coalesce(F.sum(F.when(F.col("now"), F.col("amount"))), F.lit(0.0)).alias("amount_now"),
        (F.count_if("now") - F.count_if(both)).alias("n_added"),
        F.count_if(both & changed).alias("n_changed"))
    first = F.to_date(F.concat(F.col("__ym").cast("string"), F.lit("01")), "yyyyMMdd")
    return out.select(
        F.col("__ym").cast("int").alias("year_month_key"),
        D.fiscal_year_label(first, fs).alias("fiscal_year_label"),
        D.fiscal_month_num(first, fs).alias("fiscal_month_num"), "currency", "close_date",
        "n_at_close", "n_now", "amount_at_close", "amount_now", "n_added", "n_changed")


def accrue_revenue_by_fiscal_month(spark: SparkSession, root: str, fs: int = FISCAL_START,
                                   start: dt.date = dt.date(1995, 1, 1),
                                   end: dt.date = dt.date(2003, 12, 31)) -> DataFrame:
    """Line item revenue earned evenly over the business days from order to shipment.

    Without such a day it is earned on the ship date; without an order, or with a date that
    is missing or outside the calendar, it is reported under null labels.  Lines are summed
    per pair of dates first, and a pair then gives each month its share of business days.
    """
    days = regional_business_days(default_rules(spark), start, end, regions=[]).where(
        "region_code is null").select("cal_date", F.col("business_day_index").alias("upto"), (
            F.col("business_day_index") - F.col("is_business_day")).alias("before"))
    months = days.groupBy(F.trunc("cal_date", "month").alias("month")).agg(
        F.min("before").alias("month_before"), F.max("upto").alias("month_upto"))
    orders = read(spark, root, "orders").select("o_orderkey", F.to_date("o_orderdate").alias("ordered"))
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    lines = read(spark, root, "lineitem").select(
        "l_orderkey", F.to_date("l_shipdate").alias("shipped"), revenue.alias("revenue")).where(
        "revenue is not null")
    pairs = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left").groupBy(
        "ordered", "shipped").agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))

    # The calendar has one row per day of the range, whatever the size of the facts.
    first = F.broadcast(days.select(F.col("cal_date").alias("ordered"), F.col("before").alias("lo")))
    last = F.broadcast(days.select(F.col("cal_date").alias("shipped"), F.col("upto").alias("hi")))
    pairs = pairs.join(first, "ordered", "left").join(last, "shipped", "left")
    known = F.col("lo").isNotNull() & F.col("hi").isNotNull()
    spread = known & (F.col("shipped") >= F.col("ordered")) & (F.col("hi") > F.col("lo"))
    ship_month = F.trunc("shipped", "month")
    from_month = F.when(spread, F.trunc("ordered", "month")).otherwise(ship_month)
    earned_in = F.when(known, F.sequence(from_month, ship_month, F.expr("interval 1 month")))
    rows = pairs.withColumn("spread", spread).withColumn("month", F.explode_outer(earned_in)).join(
        F.broadcast(months), "month", "left")
    in_month = F.least("hi", "month_upto") - F.greatest("lo", "month_before")
    share = F.when(F.col("spread"), in_month / (F.col("hi") - F.col("lo"))).otherwise(F.lit(1.0))
    rows = rows.withColumn("share", share).where("share > 0")
    m = F.col("month")
    return rows.groupBy(D.fiscal_year_label(m, fs).alias("fiscal_year_label"),
                        D.fiscal_month_num(m, fs).alias("fiscal_month_num")).agg(
        F.sum("n").alias("n_lines"), F.sum(F.col("revenue") * F.col("share")).alias("revenue"))


# --- reference SQL (DuckDB) ---------------------------------------------------

BOOKING_DELAY_SQL = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes()) + f"""
, p AS (SELECT posting_id, ingested_at, {Q.code('region_code')} AS region,
               CAST(posted_at AS DATE) AS s, CAST(ingested_at AS DATE) AS e FROM postings),
r AS (SELECT *, CASE WHEN region IN (SELECT region FROM regions) THEN region END AS cr FROM p)
SELECT posting_id, ingested_at, region, s AS start_date, e AS end_date,
       CASE WHEN e >= s THEN b.business_day_index - a.business_day_index END AS business_days
FROM r LEFT JOIN bdays a ON a.region_code IS NOT DISTINCT FROM cr AND a.cal_date = s
LEFT JOIN bdays b ON b.region_code IS NOT DISTINCT FROM cr AND b.cal_date = e"""

CALENDAR_DRILLDOWN_TOTALS_SQL = f"""
WITH {Q.CURRENT.strip()},
p AS (SELECT CAST(posted_at AS DATE) AS d, entity_code,
             CASE WHEN {Q.code('currency')} = 'BRL' THEN amount END AS brl FROM cur
      WHERE CAST(posted_at AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'),
l AS (SELECT 'total' AS level, CAST(NULL AS DATE) AS s, NULL AS label, * FROM p
      UNION ALL SELECT 'year', date_trunc('year', d), CAST(year(d) AS VARCHAR), * FROM p
      UNION ALL SELECT 'quarter', date_trunc('quarter', d), 'T' || quarter(d) || '-' || year(d), * FROM p
      UNION ALL SELECT 'month', date_trunc('month', d), {Q.ym_label('d')}, * FROM p
      UNION ALL SELECT 'day', d, strftime(d, '%Y-%m-%d'), * FROM p)
SELECT level, CAST(s AS DATE) AS period_start, label AS period_label, count(*) AS n_postings,
       count(DISTINCT entity_code) AS n_entities, sum(brl) AS amount_brl FROM l GROUP BY ALL"""

MONTH_TO_DATE_BY_BUSINESS_DAY_SQL = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes(), Q.CURRENT) + f"""
, p AS (SELECT CAST(posted_at AS DATE) AS d, {Q.code('currency')} AS currency, amount FROM cur
        WHERE amount IS NOT NULL
          AND CAST(posted_at AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'),
b AS (SELECT cal_date, date_trunc('month', cal_date) AS m,
             row_number() OVER (PARTITION BY date_trunc('month', cal_date) ORDER BY cal_date) AS k,
             count(*) OVER (PARTITION BY date_trunc('month', cal_date)) AS n
      FROM bdays WHERE region_code IS NULL AND is_business_day = 1),
t AS (SELECT c.currency, b.m, b.k, b.n, b.cal_date, count(p.d) AS n_mtd,
             coalesce(sum(p.amount), 0) AS amount
      FROM (SELECT DISTINCT currency, date_trunc('month', d) AS m FROM p) c JOIN b USING (m)
      LEFT JOIN p ON p.currency = c.currency AND date_trunc('month', p.d) = b.m
                 AND (p.d <= b.cal_date OR b.k = b.n) GROUP BY ALL)
SELECT t.currency, CAST(year(t.m) * 100 + month(t.m) AS INTEGER) AS year_month_key,
       CAST(t.k AS INTEGER) AS bd_of_month, t.cal_date, t.n_mtd, t.amount AS mtd_amount,
       o.amount AS prior_mtd_amount
FROM t LEFT JOIN t o ON o.currency = t.currency AND o.m + INTERVAL 1 MONTH = t.m
                    AND o.k = least(t.k, o.n)"""

FISCAL_MONTH_RESTATEMENTS_SQL = CLOSE_DAYS_CTES + f"""
, v AS (SELECT DISTINCT posting_id, ingested_at, CAST(posted_at AS DATE) AS d,
               {Q.code('currency')} AS currency, amount FROM postings),
then_v AS (SELECT c.ym, v.posting_id, arg_max(struct_pack(d := v.d, c := v.currency, a := v.amount),
                                              v.ingested_at) AS x
           FROM close c JOIN v ON CAST(v.ingested_at AS DATE) <= c.close_date GROUP BY ALL),
now_v AS (SELECT posting_id, arg_max(struct_pack(d := d, c := currency, a := amount), ingested_at) AS x
          FROM v GROUP BY ALL),
o AS (SELECT ym, posting_id, x.c AS currency, x.a AS amount FROM then_v
      WHERE year(x.d) * 100 + month(x.d) = ym),
n AS (SELECT year(x.d) * 100 + month(x.d) AS ym, posting_id, x.c AS currency, x.a AS amount FROM now_v
      WHERE x.d BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'),
j AS (SELECT coalesce(o.ym, n.ym) AS ym, coalesce(o.currency, n.currency) AS currency,
             o.posting_id AS oid, n.posting_id AS nid, o.amount AS oa, n.amount AS na
      FROM o FULL JOIN n ON o.ym = n.ym AND o.posting_id = n.posting_id AND o.currency = n.currency),
k AS (SELECT *, make_date(CAST(ym // 100 AS INTEGER), CAST(ym % 100 AS INTEGER), 1) AS f FROM j)
SELECT CAST(k.ym AS INTEGER) AS year_month_key, {Q.fiscal_label('f')} AS fiscal_year_label,
       {Q.fiscal_month('f')} AS fiscal_month_num, currency, close_date, count(oid) AS n_at_close,
       count(nid) AS n_now, coalesce(sum(oa), 0) AS amount_at_close, coalesce(sum(na), 0) AS amount_now,
       count(*) FILTER (WHERE oid IS NULL) AS n_added,
       count(*) FILTER (WHERE oid IS NOT NULL AND nid IS NOT NULL AND oa IS DISTINCT FROM na) AS n_changed
FROM k JOIN close c ON c.ym = k.ym GROUP BY ALL"""

ACCRUE_REVENUE_BY_FISCAL_MONTH_SQL = "WITH " + Q.default_lookup_ctes(
    "SELECT CAST(range AS INTEGER) AS y FROM range(1995, 2004)").strip() + f"""
, bd AS (SELECT CAST(range AS DATE) AS d
         FROM range(DATE '1995-01-01', DATE '2004-01-01', INTERVAL 1 DAY)
         WHERE isodow(range) < 6 AND CAST(range AS DATE) NOT IN (SELECT cal_date FROM dlookup)),
l AS MATERIALIZED (
  SELECT row_number() OVER () AS id, l_extendedprice * (1 - l_discount) AS r,
         CAST(o_orderdate AS DATE) AS o, CAST(l_shipdate AS DATE) AS s,
         coalesce(o BETWEEN DATE '1995-01-01' AND DATE '2003-12-31'
                  AND s BETWEEN DATE '1995-01-01' AND DATE '2003-12-31', false) AS known
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
  WHERE l_extendedprice * (1 - l_discount) IS NOT NULL),
span AS (SELECT o, s, count(*) AS n FROM (SELECT DISTINCT o, s FROM l WHERE known) JOIN bd
         ON d BETWEEN o AND s GROUP BY ALL),
e AS (SELECT id, date_trunc('month', d) AS d, r / n AS part
      FROM l JOIN span USING (o, s) JOIN bd ON d BETWEEN l.o AND l.s WHERE known
      UNION ALL SELECT id, date_trunc('month', s), r FROM l LEFT JOIN span USING (o, s)
                WHERE known AND n IS NULL
      UNION ALL SELECT id, NULL, r FROM l WHERE NOT known)
SELECT {Q.fiscal_label('d')} AS fiscal_year_label, {Q.fiscal_month('d')} AS fiscal_month_num,
       count(DISTINCT id) AS n_lines, sum(part) AS revenue FROM e GROUP BY ALL"""
