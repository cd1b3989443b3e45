"""Calendar attributes attached to postings, line items, orders and events.

Each job reads its fact table and adds attributes as Column expressions of the
row's calendar day; holidays arrive by one broadcast left join of a lookup with one
row per (region,) date.  Fact rows are never shuffled or multiplied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.jobs import sql_common as Q
from calendula.jobs.common import (
    AS_OF, FISCAL_START, REPORT_SPEC, RegionalCalendar, posting_day, read, region_of,
)
from calendula.operators.attach import attach_calendar, in_range, with_holidays
from calendula.operators.holidays import default_holiday_lookup
from calendula.sources.tables import new_run_folder
from calendula.spec import CalendarSpec

# Default national calendars attached to the TPC-H style and event tables.
ORDERS_SPEC = CalendarSpec(start=dt.date(1995, 1, 1), end_date=dt.date(2001, 12, 31),
                           as_of=dt.date(1998, 6, 15), fiscal_start_month=4)
LINEITEM_SPEC = CalendarSpec(start=dt.date(1995, 1, 1), as_of=dt.date(1998, 6, 15),
                             years_ahead=5, fiscal_start_month=4)
EVENTS_SPEC = CalendarSpec(start=dt.date(2024, 1, 1), end_date=dt.date(2024, 12, 31),
                           as_of=dt.date(2024, 1, 15), fiscal_start_month=4)


def _postings_with_day(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "postings").withColumn("posting_date", posting_day())


def civil_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year, month, quarter and Portuguese labels of each posting's day."""
    p = _postings_with_day(spark, root)
    d = F.col("posting_date")
    return p.select(
        "posting_id", "ingested_at", "posting_date",
        D.year_num(d).alias("year_num"), D.day_of_month(d).alias("day_of_month"),
        D.month_num(d).alias("month_num"), D.month_name(d).alias("month_name"),
        D.month_abbr(d).alias("month_abbr"), D.year_month_label(d).alias("year_month_label"),
        D.year_month_key(d).alias("year_month_key"), D.quarter_num(d).alias("quarter_num"),
        D.year_quarter_key(d).alias("year_quarter_key"),
        D.year_quarter_label(d).alias("year_quarter_label"))


def iso_week_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Weekday (1 = Monday) and ISO 8601 week attributes of each posting's day."""
    p = _postings_with_day(spark, root)
    d = F.col("posting_date")
    return p.select(
        "posting_id", "ingested_at", "posting_date",
        D.weekday_num(d).alias("weekday_num"), D.weekday_name(d).alias("weekday_name"),
        D.weekday_abbr(d).alias("weekday_abbr"), D.iso_week(d).alias("iso_week"),
        D.iso_year(d).alias("iso_year"), D.iso_week_key(d).alias("iso_week_key"),
        D.iso_week_label(d).alias("iso_week_label"))


def with_workday_flags(postings: DataFrame, cal: RegionalCalendar) -> DataFrame:
    """Add region, holiday_name, is_holiday, is_weekend, is_business_day.

    ``postings`` must carry ``posting_date``.  Holidays come from the region's
    calendar (national when the region is null or unknown) for 2015..2030.
    """
    p = postings.withColumn("region", region_of()).withColumn(
        "__cal_region", cal.calendar_region(F.col("region")))
    p = with_holidays(p, "posting_date", cal.lookup(), cal.row_bound, "__cal_region")
    d = F.col("posting_date")
    hol = D.is_holiday(d, F.col("holiday_name"))
    wkd = D.is_weekend(d)
    return p.withColumns({"is_holiday": hol, "is_weekend": wkd,
                          "is_business_day": D.is_business_day(hol, wkd)}).drop("__cal_region")


def workday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Holiday, weekend and business-day flags of each posting in its region."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    p = with_workday_flags(_postings_with_day(spark, root), cal)
    return p.select("posting_id", "ingested_at", "posting_date", "region", "holiday_name",
                    "is_holiday", "is_weekend", "is_business_day")


def relative_period_labels(spark: SparkSession, root: str, as_of: dt.date = AS_OF
                           ) -> DataFrame:
    """Day, week, month, quarter and year of each posting, as current or by name."""
    p = _postings_with_day(spark, root)
    d = F.col("posting_date")
    return p.select(
        "posting_id", "ingested_at", "posting_date",
        D.rel_day(d, as_of).alias("rel_day"), D.rel_week(d, as_of).alias("rel_week"),
        D.rel_month(d, as_of).alias("rel_month"), D.rel_quarter(d, as_of).alias("rel_quarter"),
        D.rel_year(d, as_of).alias("rel_year"))


def fiscal_attributes(spark: SparkSession, root: str, fs: int = FISCAL_START) -> DataFrame:
    """Fiscal year label, month and quarter of each posting for fiscal start ``fs``."""
    if not isinstance(fs, int) or not 1 <= fs <= 12:
        raise ValueError(f"fiscal start month must be 1..12, got {fs!r}")
    p = _postings_with_day(spark, root)
    d = F.col("posting_date")
    return p.select(
        "posting_id", "ingested_at", "posting_date",
        D.fiscal_year_label(d, fs).alias("fiscal_year_label"),
        D.fiscal_month_num(d, fs).alias("fiscal_month_num"),
        D.month_name(d).alias("fiscal_month_name"), D.month_abbr(d).alias("fiscal_month_abbr"),
        D.fiscal_quarter_label(d, fs).alias("fiscal_quarter_label"))


def period_keys(spark: SparkSession, root: str) -> DataFrame:
    """The seven period keys of every distinct posting date."""
    days = (read(spark, root, "postings").select(posting_day().alias("posting_date"))
            .where(F.col("posting_date").isNotNull()).distinct())
    keys = D.period_keys(F.col("posting_date"))
    return days.select("posting_date", *[c.alias(n) for n, c in keys.items()])


ENRICH_COLUMNS = ("holiday_name", "is_holiday", "is_business_day", "year_month_key",
                  "year_quarter_key", "iso_week_key", "fiscal_year_label",
                  "fiscal_quarter_label", "rel_month")


def enrich(postings: DataFrame, cal: RegionalCalendar, spec: CalendarSpec = REPORT_SPEC,
           columns: tuple[str, ...] = ENRICH_COLUMNS) -> DataFrame:
    """Attach the regional dimension's columns to postings by posting date."""
    p = postings.withColumn("__cal_region", cal.calendar_region(region_of()))
    out = attach_calendar(p, "posted_at", spec, cal.lookup(), columns,
                          day_col="posting_date", region_col="__cal_region",
                          holiday_row_bound=cal.row_bound)
    return out.drop("__cal_region")


def enrich_postings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every posting with its regional calendar attributes, written as a table."""
    postings = read(spark, root, "postings")
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    enriched = enrich(postings, cal).select(*postings.columns, "posting_date", *ENRICH_COLUMNS)
    path = out or new_run_folder(spark, "enrich_postings")
    enriched.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _national(facts: DataFrame, date_col: str, spec: CalendarSpec, day_col: str,
              columns: tuple[str, ...]) -> DataFrame:
    lookup = default_holiday_lookup(facts.sparkSession, spec.start.year, spec.end.year)
    return attach_calendar(facts, date_col, spec, lookup, columns, day_col=day_col)


def enrich_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """Every line item with the default national calendar of its ship date."""
    cols = ("holiday_name", "is_business_day", "iso_week_key", "fiscal_year_label",
            "fiscal_quarter_label", "rel_quarter")
    li = read(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice",
                                              "l_shipdate")
    return _national(li, "l_shipdate", LINEITEM_SPEC, "ship_date", cols).select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "ship_date", *cols)


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event with weekday, business-day and relative-day labels of its day."""
    cols = ("weekday_name", "holiday_name", "is_business_day", "rel_day", "rel_week")
    ev = read(spark, root, "events").select("event_id", "ts")
    return _national(ev, "ts", EVENTS_SPEC, "event_date", cols).select(
        "event_id", "ts", "event_date", *cols)


def fiscal_quarter_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders, business-day orders and revenue per fiscal quarter (national calendar)."""
    cols = ("fiscal_year_label", "fiscal_quarter_label", "is_business_day")
    o = read(spark, root, "orders").select("o_orderdate", "o_totalprice")
    o = _national(o, "o_orderdate", ORDERS_SPEC, "order_date", cols)
    return o.groupBy("fiscal_year_label", "fiscal_quarter_label").agg(
        F.count("*").alias("n_orders"),
        F.count(F.when(F.col("is_business_day") == 1, 1)).alias("n_business_day_orders"),
        F.sum("o_totalprice").alias("revenue"))


def lineitem_business_day_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Line items, business-day shipments and net revenue per fiscal quarter."""
    cols = ("fiscal_year_label", "fiscal_quarter_label", "is_business_day")
    li = read(spark, root, "lineitem").select("l_shipdate", "l_extendedprice", "l_discount")
    li = _national(li, "l_shipdate", LINEITEM_SPEC, "ship_date", cols)
    return li.groupBy("fiscal_year_label", "fiscal_quarter_label").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(F.col("is_business_day") == 1, 1)).alias("n_business_day"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_revenue"))


__all__ = ["civil_attributes", "iso_week_attributes", "workday_flags",
           "relative_period_labels", "fiscal_attributes", "period_keys", "enrich_postings",
           "enrich_lineitem", "enrich_events", "fiscal_quarter_orders",
           "lineitem_business_day_shipments", "with_workday_flags", "enrich", "in_range"]


# --- reference SQL (DuckDB) over the input tables registered as views ----------

_PD = "CAST(posted_at AS DATE)"

CIVIL_ATTRIBUTES_SQL = f"""
SELECT posting_id, ingested_at, d AS posting_date, CAST(year(d) AS INTEGER) AS year_num,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month_num,
       {Q.MONTHS}[month(d)] AS month_name, {Q.month_abbr('d')} AS month_abbr,
       {Q.ym_label('d')} AS year_month_label, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key,
       CAST(quarter(d) AS INTEGER) AS quarter_num,
       CAST(year(d) * 100 + quarter(d) AS INTEGER) AS year_quarter_key,
       'T' || quarter(d) || '-' || year(d) AS year_quarter_label
FROM (SELECT posting_id, ingested_at, {_PD} AS d FROM postings)
"""

ISO_WEEK_ATTRIBUTES_SQL = f"""
SELECT posting_id, ingested_at, d AS posting_date, CAST(isodow(d) AS INTEGER) AS weekday_num,
       {Q.WEEKDAYS}[isodow(d)] AS weekday_name, substr({Q.WEEKDAYS}[isodow(d)], 1, 3) AS weekday_abbr,
       CAST(week(d) AS INTEGER) AS iso_week, CAST(isoyear(d) AS INTEGER) AS iso_year,
       CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS iso_week_key, {Q.iso_label('d')} AS iso_week_label
FROM (SELECT posting_id, ingested_at, {_PD} AS d FROM postings)
"""

RELATIVE_PERIOD_LABELS_SQL = f"""
SELECT posting_id, ingested_at, d AS posting_date,
       CASE WHEN d = DATE '2026-08-31' THEN 'Data atual' ELSE CAST(d AS VARCHAR) END AS rel_day,
       CASE WHEN isoyear(d) * 100 + week(d) = isoyear(DATE '2026-08-31') * 100 + week(DATE '2026-08-31')
            THEN 'Semana atual' ELSE {Q.iso_label('d')} END AS rel_week,
       CASE WHEN year(d) = 2026 AND month(d) = 8 THEN 'Mês atual' ELSE {Q.ym_label('d')} END AS rel_month,
       CASE WHEN year(d) = 2026 AND quarter(d) = 3 THEN 'Trimestre atual'
            ELSE 'T' || quarter(d) || '-' || year(d) END AS rel_quarter,
       CASE WHEN year(d) = 2026 THEN 'Ano atual' ELSE CAST(year(d) AS VARCHAR) END AS rel_year
FROM (SELECT posting_id, ingested_at, {_PD} AS d FROM postings)
"""

FISCAL_ATTRIBUTES_SQL = f"""
SELECT posting_id, ingested_at, d AS posting_date, {Q.fiscal_label('d')} AS fiscal_year_label,
       {Q.fiscal_month('d')} AS fiscal_month_num, {Q.MONTHS}[month(d)] AS fiscal_month_name,
       {Q.month_abbr('d')} AS fiscal_month_abbr, {Q.fiscal_quarter('d')} AS fiscal_quarter_label
FROM (SELECT posting_id, ingested_at, {_PD} AS d FROM postings)
"""

PERIOD_KEYS_SQL = f"""
SELECT d AS posting_date, CAST(month(d) AS INTEGER) AS month_num, CAST(year(d) AS INTEGER) AS year_num,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key,
       CAST(year(d) * 100 + quarter(d) AS INTEGER) AS year_quarter_key,
       CAST(week(d) AS INTEGER) AS iso_week, CAST(isoyear(d) AS INTEGER) AS iso_year,
       CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS iso_week_key
FROM (SELECT DISTINCT {_PD} AS d FROM postings WHERE posted_at IS NOT NULL)
"""

WORKDAY_FLAGS_SQL = Q.with_ctes(Q.rule_ctes()) + f"""
SELECT p.posting_id, p.ingested_at, p.d AS posting_date, p.region, l.holiday_name,
       CASE WHEN p.d IS NULL THEN NULL WHEN l.holiday_name IS NULL THEN 0 ELSE 1 END AS is_holiday,
       CASE WHEN p.d IS NULL THEN NULL WHEN isodow(p.d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN p.d IS NULL THEN NULL
            WHEN l.holiday_name IS NULL AND isodow(p.d) < 6 THEN 1 ELSE 0 END AS is_business_day
FROM (SELECT *, {_PD} AS d, {Q.code('region_code')} AS region FROM postings) p
LEFT JOIN lookup l
  ON l.cal_date = p.d
 AND l.region_code IS NOT DISTINCT FROM (CASE WHEN p.region IN (SELECT region FROM regions)
                                              THEN p.region END)
"""


def _national_orders_sql(fact: str, date_expr: str, first: int, last: int,
                         start: str, end: str) -> str:
    years = f"SELECT CAST(range AS INTEGER) AS y FROM range({first}, {last + 1})"
    return Q.with_ctes(Q.default_lookup_ctes(years)) + f"""
, f AS (SELECT *, {date_expr} AS d, d BETWEEN DATE '{start}' AND DATE '{end}' AS inr FROM {fact})
SELECT f.*, CASE WHEN inr THEN l.holiday_name END AS holiday_name,
       CASE WHEN inr THEN {Q.fiscal_label('f.d')} END AS fiscal_year_label,
       CASE WHEN inr THEN {Q.fiscal_quarter('f.d')} END AS fiscal_quarter_label,
       CASE WHEN inr THEN (CASE WHEN l.holiday_name IS NULL AND isodow(f.d) < 6 THEN 1 ELSE 0 END)
            END AS is_business_day,
       CASE WHEN inr THEN CAST(isoyear(f.d) * 100 + week(f.d) AS INTEGER) END AS iso_week_key
FROM f LEFT JOIN dlookup l ON l.cal_date = f.d"""


FISCAL_QUARTER_ORDERS_SQL = f"""
SELECT fiscal_year_label, fiscal_quarter_label, count(*) AS n_orders,
       count(*) FILTER (WHERE is_business_day = 1) AS n_business_day_orders,
       sum(o_totalprice) AS revenue
FROM ({_national_orders_sql('orders', 'CAST(o_orderdate AS DATE)', 1995, 2001,
                            '1995-01-01', '2001-12-31')})
GROUP BY ALL
"""

LINEITEM_BUSINESS_DAY_SHIPMENTS_SQL = f"""
SELECT fiscal_year_label, fiscal_quarter_label, count(*) AS n_lines,
       count(*) FILTER (WHERE is_business_day = 1) AS n_business_day,
       sum(l_extendedprice * (1 - l_discount)) AS net_revenue
FROM ({_national_orders_sql('lineitem', 'CAST(l_shipdate AS DATE)', 1995, 2003,
                            '1995-01-01', '2003-12-31')})
GROUP BY ALL
"""

ENRICH_LINEITEM_SQL = f"""
SELECT l_orderkey, l_linenumber, l_extendedprice, d AS ship_date, holiday_name, is_business_day,
       iso_week_key, fiscal_year_label, fiscal_quarter_label,
       CASE WHEN inr THEN (CASE WHEN year(d) = 1998 AND quarter(d) = 2 THEN 'Trimestre atual'
                                ELSE 'T' || quarter(d) || '-' || year(d) END) END AS rel_quarter
FROM ({_national_orders_sql('lineitem', 'CAST(l_shipdate AS DATE)', 1995, 2003,
                            '1995-01-01', '2003-12-31')})
"""


def _regional_enrich_sql(source: str) -> str:
    """Postings of ``source`` (a relation) with the regional calendar columns."""
    return Q.with_ctes(Q.rule_ctes()) + f"""
, p AS (SELECT *, {_PD} AS d, {_PD} BETWEEN DATE '2015-01-01' AND DATE '2030-12-31' AS inr,
               CASE WHEN {Q.code('region_code')} IN (SELECT region FROM regions)
                    THEN {Q.code('region_code')} END AS cr
        FROM {source})
SELECT p.* EXCLUDE (d, inr, cr), p.d AS posting_date,
       CASE WHEN inr THEN l.holiday_name END AS holiday_name,
       CASE WHEN inr THEN (CASE WHEN l.holiday_name IS NULL THEN 0 ELSE 1 END) END AS is_holiday,
       CASE WHEN inr THEN (CASE WHEN l.holiday_name IS NULL AND isodow(p.d) < 6 THEN 1 ELSE 0 END)
            END AS is_business_day,
       CASE WHEN inr THEN CAST(year(p.d) * 100 + month(p.d) AS INTEGER) END AS year_month_key,
       CASE WHEN inr THEN CAST(year(p.d) * 100 + quarter(p.d) AS INTEGER) END AS year_quarter_key,
       CASE WHEN inr THEN CAST(isoyear(p.d) * 100 + week(p.d) AS INTEGER) END AS iso_week_key,
       CASE WHEN inr THEN {Q.fiscal_label('p.d')} END AS fiscal_year_label,
       CASE WHEN inr THEN {Q.fiscal_quarter('p.d')} END AS fiscal_quarter_label,
       CASE WHEN inr THEN (CASE WHEN year(p.d) = 2026 AND month(p.d) = 8 THEN 'Mês atual'
                                ELSE {Q.ym_label('p.d')} END) END AS rel_month
FROM p LEFT JOIN lookup l ON l.region_code IS NOT DISTINCT FROM p.cr AND l.cal_date = p.d"""


ENRICH_POSTINGS_SQL = _regional_enrich_sql("postings")

ENRICH_EVENTS_SQL = Q.with_ctes(Q.default_lookup_ctes(
    "SELECT CAST(range AS INTEGER) AS y FROM range(2024, 2025)")) + f"""
, e AS (SELECT event_id, ts, CAST(ts AS DATE) AS d,
               CAST(ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AS inr FROM events)
SELECT event_id, ts, d AS event_date,
       CASE WHEN inr THEN {Q.WEEKDAYS}[isodow(d)] END AS weekday_name,
       CASE WHEN inr THEN l.holiday_name END AS holiday_name,
       CASE WHEN inr THEN (CASE WHEN l.holiday_name IS NULL AND isodow(d) < 6 THEN 1 ELSE 0 END)
            END AS is_business_day,
       CASE WHEN inr THEN (CASE WHEN d = DATE '2024-01-15' THEN 'Data atual' ELSE CAST(d AS VARCHAR) END)
            END AS rel_day,
       CASE WHEN inr THEN (CASE WHEN isoyear(d) = 2024 AND week(d) = 3 THEN 'Semana atual'
                                ELSE {Q.iso_label('d')} END) END AS rel_week
FROM e LEFT JOIN dlookup l ON l.cal_date = e.d"""
