"""Business-day jobs: regional calendars, ticket ages, due dates, SLA and backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.functions.text import upper_code
from calendula.jobs import sql_common as Q
from calendula.jobs.common import AS_OF, FISCAL_START, RegionalCalendar, read, region_of
from calendula.operators.business_days import join_day, join_index, with_business_days_between
from calendula.operators.business_days import nth_business_day_of_month as number_in_month
from calendula.operators.business_days import regional_business_days as build_bdays


def _cal(spark: SparkSession, root: str) -> RegionalCalendar:
    return RegionalCalendar(read(spark, root, "holiday_rules"))


def regional_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day of 2015..2030 the flags and running business-day number."""
    return build_bdays(read(spark, root, "holiday_rules"))


def nth_business_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Business days numbered within each month from its start and end, per region."""
    return number_in_month(build_bdays(read(spark, root, "holiday_rules")))


def business_days_in_period(spark: SparkSession, root: str, fs: int = FISCAL_START
                            ) -> DataFrame:
    """Days, weekend days, holidays and business days per region and month."""
    bd = build_bdays(read(spark, root, "holiday_rules"))
    d = F.col("cal_date")
    g = bd.groupBy("region_code", D.year_month_key(d).alias("year_month_key")).agg(
        F.min(d).alias("__first"),
        F.count("*").cast("int").alias("n_days"),
        F.sum("is_weekend").cast("int").alias("n_weekend_days"),
        F.sum("is_holiday").cast("int").alias("n_holiday_days"),
        F.sum("is_business_day").cast("int").alias("n_business_days"))
    first = F.col("__first")
    return g.select("region_code", "year_month_key",
                    D.fiscal_year_label(first, fs).alias("fiscal_year_label"),
                    D.fiscal_month_num(first, fs).alias("fiscal_month_num"),
                    "n_days", "n_weekend_days", "n_holiday_days", "n_business_days")


def holiday_bridge_days(spark: SparkSession, root: str) -> DataFrame:
    """Single business days squeezed between non-business days, one side a holiday.

    These are the usual candidates for a collective day off ("bridge" days) in each
    region's calendar of 2015..2030.  A window over each region's days (bounded by
    the range) compares every day with its neighbours.
    """
    bd = build_bdays(read(spark, root, "holiday_rules"))
    w = Window.partitionBy("region_code").orderBy("cal_date")

    prev_h, prev_b = F.lag("holiday_name").over(w), F.lag("is_business_day").over(w)
    next_h, next_b = F.lead("holiday_name").over(w), F.lead("is_business_day").over(w)
    b = bd.select("region_code", "cal_date", "is_business_day",
                  prev_h.alias("__ph"), prev_b.alias("__pb"),
                  next_h.alias("__nh"), next_b.alias("__nb"))
    bridge = ((F.col("is_business_day") == 1) & (F.col("__pb") == 0) & (F.col("__nb") == 0)
              & (F.col("__ph").isNotNull() | F.col("__nh").isNotNull()))
    return b.where(bridge).select(
        "region_code", "cal_date", D.weekday_num(F.col("cal_date")).alias("weekday_num"),
        F.coalesce(F.col("__ph"), F.lit("weekend")).alias("day_before"),
        F.coalesce(F.col("__nh"), F.lit("weekend")).alias("day_after"))


def _tickets(spark: SparkSession, root: str, cal: RegionalCalendar) -> DataFrame:
    t = read(spark, root, "work_tickets").withColumn("region", region_of())
    return t.withColumn("__reg", cal.calendar_region(F.col("region")))


def ticket_business_days_elapsed(spark: SparkSession, root: str) -> DataFrame:
    """Business days from opening to closing and to first response, per ticket."""
    cal = _cal(spark, root)
    bd = cal.business_days()
    t = _tickets(spark, root, cal)
    reg = F.col("__reg")
    t = with_business_days_between(t, bd, cal.row_bound, reg, F.col("opened_at"),
                                   F.col("closed_at"), "__close", "__c")
    t = with_business_days_between(t, bd, cal.row_bound, reg, F.col("opened_at"),
                                   F.col("first_response_at"), "__resp", "__r")
    before = F.col("closed_at") < F.col("opened_at")
    to_close = F.when(~before, F.col("__close"))
    to_resp = F.when(F.col("first_response_at") >= F.col("opened_at"), F.col("__resp"))
    return t.select("ticket_id", "region", to_resp.cast("int").alias("days_to_response"),
                    to_close.cast("int").alias("days_to_close"),
                    before.alias("closed_before_open"))


def with_due_dates(t: DataFrame, cal: RegionalCalendar, as_of: dt.date = AS_OF) -> DataFrame:
    """Add opened_date, due_date (the n-th business day after opening) and is_late."""
    bd = cal.business_days()
    reg = F.col("__reg")
    t = t.withColumn("opened_date", F.to_date("opened_at"))
    t = join_day(t, bd, cal.row_bound, reg, F.col("opened_date"), "o_")
    sla = F.col("sla_business_days")
    target = F.when(sla >= 1, F.col("o_bdi") + sla)
    t = join_index(t, bd, cal.row_bound, reg, target, "due_")
    due = F.col("due_date")
    late = (F.when(due.isNull(), F.lit(None).cast("boolean"))
            .when(F.col("closed_at").isNotNull(), F.to_date("closed_at") > due)
            .otherwise(due < F.lit(as_of)))
    return t.withColumnRenamed("due_date", "due_date").withColumn("is_late", late)


def ticket_due_dates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each ticket's business-day due date and whether it was (or is) late."""
    cal = _cal(spark, root)
    t = with_due_dates(_tickets(spark, root, cal), cal, as_of)
    return t.select("ticket_id", "opened_date", "sla_business_days", "due_date", "is_late")


def sla_breach_by_fiscal_month(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                               fs: int = FISCAL_START) -> DataFrame:
    """Tickets opened, closed and late per fiscal month of opening and priority."""
    cal = _cal(spark, root)
    t = with_due_dates(_tickets(spark, root, cal), cal, as_of)
    d = F.col("opened_date")
    g = t.groupBy(D.fiscal_year_label(d, fs).alias("fiscal_year_label"),
                  D.fiscal_month_num(d, fs).alias("fiscal_month_num"),
                  upper_code(F.col("priority")).alias("priority")).agg(
        F.count("*").alias("n_tickets"),
        F.count("closed_at").alias("n_closed"),
        F.count(F.when(F.col("is_late"), 1)).alias("n_late"),
        F.count(F.when(F.col("is_late").isNull(), 1)).alias("n_unknown"))
    known = F.col("n_tickets") - F.col("n_unknown")
    return g.withColumn("late_rate", F.when(known > 0, F.col("n_late") / known))


def ticket_backlog_by_business_day(spark: SparkSession, root: str,
                                   start: dt.date = dt.date(2018, 1, 1),
                                   end: dt.date = AS_OF) -> DataFrame:
    """Tickets open at the end of each national business day, per priority.

    Each ticket becomes +1 at the first business day it is open at day end and -1
    after the last; the deltas are summed per (priority, business-day number) and
    a running sum over those few rows gives the backlog.  Spans between changes are
    filled by ``sequence``, so the work grows with days x priorities, not with the
    number of tickets times their age.
    """
    cal = _cal(spark, root)
    # One row per national calendar day of the range: bounded by the range, not data.
    cum = Window.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allday = (cal.business_days()
              .where(F.col("region_code").isNull()
                     & F.col("cal_date").between(F.lit(start), F.lit(end)))
              .withColumn("k", F.sum("is_business_day").over(cum))
              .withColumn("before", F.col("k") - F.col("is_business_day")))
    days = allday.where(F.col("is_business_day") == 1).select("cal_date", "k")
    n_days = days.select(F.max("k")).scalar()
    t = read(spark, root, "work_tickets").select(
        upper_code(F.col("priority")).alias("priority"), F.to_date("opened_at").alias("o"),
        F.to_date("closed_at").alias("c"), "opened_at", "closed_at")
    opened = t.groupBy("priority", F.col("o").alias("cal_date")).agg(
        F.count("*").alias("n_opened_today"))
    t = t.where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("opened_at")))
    # Business days before a date, looked up by equi-join on the date.
    lk_o = F.broadcast(allday.select(F.col("cal_date").alias("__od"), F.col("before").alias("__ob")))
    lk_c = F.broadcast(allday.select(F.col("cal_date").alias("__cd"), F.col("before").alias("__cb")))
    t = t.join(lk_o, F.col("o") == F.col("__od"), "left").join(
        lk_c, F.col("c") == F.col("__cd"), "left")
    first_k = (F.when(F.col("o") < F.lit(start), F.lit(1))
               .when(F.col("o") <= F.lit(end), F.col("__ob") + 1))
    last_k = (F.when(F.col("c").isNull() | (F.col("c") > F.lit(end)), n_days)
              .when(F.col("c") < F.lit(start), F.lit(0))
              .otherwise(F.col("__cb")))
    t = t.select("priority", first_k.alias("first_k"), last_k.alias("last_k")).where(
        F.col("first_k").isNotNull() & (F.col("first_k") <= F.col("last_k")))
    deltas = t.select("priority", F.explode(F.array(
        F.struct(F.col("first_k").alias("k"), F.lit(1).alias("d")),
        F.struct((F.col("last_k") + 1).alias("k"), F.lit(-1).alias("d")))).alias("e")).select(
        "priority", "e.k", "e.d")
    steps = deltas.groupBy("priority", "k").agg(F.sum("d").alias("d"))
    pw = Window.partitionBy("priority").orderBy("k")
    steps = steps.withColumns({
        "n_open": F.sum("d").over(pw.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "next_k": F.lead("k").over(pw)})
    spans = steps.where((F.col("n_open") > 0) & (F.col("k") <= n_days)).select(
        "priority", "n_open", F.explode(F.sequence(
            F.col("k"), F.least(F.coalesce(F.col("next_k") - 1, n_days), n_days))).alias("k"))
    out = spans.join(F.broadcast(days), "k").join(opened, ["priority", "cal_date"], "left")
    return out.select("cal_date", "priority", F.col("n_open").cast("bigint").alias("n_open"),
                      F.coalesce(F.col("n_opened_today"), F.lit(0)).alias("n_opened_today"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_BD = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes())

REGIONAL_BUSINESS_DAYS_SQL = _BD + """
SELECT region_code, cal_date, holiday_name, is_holiday, is_weekend, is_business_day,
       business_day_index FROM bdays"""

NTH_BUSINESS_DAY_OF_MONTH_SQL = _BD + """
SELECT region_code, cal_date,
       CAST(row_number() OVER (PARTITION BY region_code, year(cal_date), month(cal_date)
                               ORDER BY cal_date) AS INTEGER) AS bd_of_month,
       CAST(row_number() OVER (PARTITION BY region_code, year(cal_date), month(cal_date)
                               ORDER BY cal_date DESC) AS INTEGER) AS bd_from_end,
       CAST(count(*) OVER (PARTITION BY region_code, year(cal_date), month(cal_date)) AS INTEGER)
         AS n_bd_month
FROM bdays WHERE is_business_day = 1"""

BUSINESS_DAYS_IN_PERIOD_SQL = _BD + f"""
SELECT region_code, CAST(year(cal_date) * 100 + month(cal_date) AS INTEGER) AS year_month_key,
       {Q.fiscal_label('min(cal_date)')} AS fiscal_year_label,
       {Q.fiscal_month('min(cal_date)')} AS fiscal_month_num,
       CAST(count(*) AS INTEGER) AS n_days, CAST(sum(is_weekend) AS INTEGER) AS n_weekend_days,
       CAST(sum(is_holiday) AS INTEGER) AS n_holiday_days,
       CAST(sum(is_business_day) AS INTEGER) AS n_business_days
FROM bdays GROUP BY ALL"""

_T = f"""
t AS (SELECT *, {Q.code('region_code')} AS region,
             CASE WHEN {Q.code('region_code')} IN (SELECT region FROM regions)
                  THEN {Q.code('region_code')} END AS cr FROM work_tickets)"""

TICKET_BUSINESS_DAYS_ELAPSED_SQL = _BD + f""",
{_T.strip()}
SELECT t.ticket_id, t.region,
       CAST(CASE WHEN t.first_response_at >= t.opened_at
                 THEN r.business_day_index - o.business_day_index END AS INTEGER) AS days_to_response,
       CAST(CASE WHEN NOT (t.closed_at < t.opened_at)
                 THEN c.business_day_index - o.business_day_index END AS INTEGER) AS days_to_close,
       t.closed_at < t.opened_at AS closed_before_open
FROM t
LEFT JOIN bdays o ON o.region_code IS NOT DISTINCT FROM t.cr AND o.cal_date = CAST(t.opened_at AS DATE)
LEFT JOIN bdays c ON c.region_code IS NOT DISTINCT FROM t.cr AND c.cal_date = CAST(t.closed_at AS DATE)
LEFT JOIN bdays r ON r.region_code IS NOT DISTINCT FROM t.cr
                 AND r.cal_date = CAST(t.first_response_at AS DATE)"""

_DUE = _BD + f""",
{_T.strip()},
due AS (
  SELECT t.*, CAST(t.opened_at AS DATE) AS opened_date, x.cal_date AS due_date
  FROM t
  LEFT JOIN bdays o ON o.region_code IS NOT DISTINCT FROM t.cr AND o.cal_date = CAST(t.opened_at AS DATE)
  LEFT JOIN bdays x ON x.region_code IS NOT DISTINCT FROM t.cr AND x.is_business_day = 1
                   AND t.sla_business_days >= 1
                   AND x.business_day_index = o.business_day_index + t.sla_business_days),
late AS (
  SELECT *, CASE WHEN due_date IS NULL THEN NULL
                 WHEN closed_at IS NOT NULL THEN CAST(closed_at AS DATE) > due_date
                 ELSE due_date < DATE '2026-08-31' END AS is_late FROM due)"""

TICKET_DUE_DATES_SQL = _DUE + """
SELECT ticket_id, opened_date, sla_business_days, due_date, is_late FROM late"""

SLA_BREACH_BY_FISCAL_MONTH_SQL = _DUE + f"""
SELECT {Q.fiscal_label('opened_date')} AS fiscal_year_label,
       {Q.fiscal_month('opened_date')} AS fiscal_month_num, {Q.code('priority')} AS priority,
       count(*) AS n_tickets, count(closed_at) AS n_closed,
       count(*) FILTER (WHERE is_late) AS n_late, count(*) FILTER (WHERE is_late IS NULL) AS n_unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE is_late IS NULL) > 0
            THEN count(*) FILTER (WHERE is_late)
                 / (count(*) - count(*) FILTER (WHERE is_late IS NULL)) END AS late_rate
FROM late GROUP BY ALL"""

TICKET_BACKLOG_BY_BUSINESS_DAY_SQL = _BD + f"""
, days AS (SELECT cal_date FROM bdays WHERE region_code IS NULL AND is_business_day = 1
           AND cal_date BETWEEN DATE '2018-01-01' AND DATE '2026-08-31'),
t AS (SELECT {Q.code('priority')} AS priority, CAST(opened_at AS DATE) AS o,
             CAST(closed_at AS DATE) AS c, opened_at, closed_at FROM work_tickets),
open_ AS (SELECT d.cal_date, t.priority, count(*) AS n_open FROM days d JOIN t
            ON t.o <= d.cal_date AND (t.closed_at IS NULL OR t.c > d.cal_date)
           AND NOT coalesce(t.closed_at < t.opened_at, false)
          GROUP BY ALL),
opened AS (SELECT o AS cal_date, priority, count(*) AS n FROM t GROUP BY ALL)
SELECT x.cal_date, x.priority, x.n_open, coalesce(y.n, 0) AS n_opened_today
FROM open_ x LEFT JOIN opened y USING (cal_date, priority)"""

HOLIDAY_BRIDGE_DAYS_SQL = _BD + """
, n AS (SELECT region_code, cal_date, is_business_day,
               lag(holiday_name) OVER w AS ph, lag(is_business_day) OVER w AS pb,
               lead(holiday_name) OVER w AS nh, lead(is_business_day) OVER w AS nb
        FROM bdays WINDOW w AS (PARTITION BY region_code ORDER BY cal_date))
SELECT region_code, cal_date, CAST(isodow(cal_date) AS INTEGER) AS weekday_num,
       coalesce(ph, 'weekend') AS day_before, coalesce(nh, 'weekend') AS day_after
FROM n WHERE is_business_day = 1 AND pb = 0 AND nb = 0 AND (ph IS NOT NULL OR nh IS NOT NULL)"""
