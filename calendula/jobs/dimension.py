"""Date-dimension jobs: refresh, compat rebuild, requests, spines and metadata."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendula.functions import dates as D
from calendula.functions.text import strip, upper_code
from calendula.jobs import sql_common as Q
from calendula.jobs.common import RUN_DATE, read
from calendula.operators.attach import broadcast_bounded
from calendula.operators.business_days import count_calendar_regions
from calendula.operators.holidays import (
    default_holiday_lookup, known_region, list_regions, regional_holiday_lookup,
)
from calendula.plans import requests as R
from calendula.plans.dimension import (
    annotate, annotations_of, build_calendar, chronological, check_schema, with_position,
)
from calendula.sources.spine import date_spine as make_spine, spine_of
from calendula.sources.tables import (
    check_table_name, new_run_folder, read_table, register_table, table_path, write_table,
)
from calendula.spec import CalendarSpec


def request_spec(spark: SparkSession, root: str, request_id: int | None = None,
                 run_date: dt.date = RUN_DATE, compat: bool = False
                 ) -> tuple[CalendarSpec, str]:
    """Spec and target table of one request; the first buildable one by default.

    Fails (before anything is written) for an unknown request, an unparseable
    start, a missing target, a start after the end, a fiscal start outside 1..12 or
    a negative horizon.
    """
    params = R.refresh_parameters(read(spark, root, "calendar_requests"), run_date)
    if request_id is None:
        first = params.where("ok").select(F.min("request_id")).first()[0]
        if first is None:
            raise ValueError("no calendar request can be built")
        request_id = first
    rows = params.where(F.col("request_id") == request_id).take(2)
    if not rows:
        raise ValueError(f"unknown calendar request {request_id}")
    p = rows[0]
    if p.start is None:
        raise ValueError(f"request {request_id}: start date is not yyyy-MM-dd")
    if not p.target_table:
        raise ValueError(f"request {request_id}: no target table")
    spec = CalendarSpec(start=p.start, as_of=p.as_of, years_ahead=p.years_ahead,
                        fiscal_start_month=p.fiscal_start_month, compat=compat)
    spec.validate()
    return spec, p.target_table


def refresh_calendar_table(spark: SparkSession, root: str, request_id: int | None = None,
                           run_date: dt.date = RUN_DATE, compat: bool = False) -> DataFrame:
    """Build one request's 32-column dimension, overwrite its table, read it back."""
    spec, target = request_spec(spark, root, request_id, run_date, compat)
    cal = build_calendar(spark, spec)
    write_table(annotate(cal), target, new_run_folder(spark, "calendars"))
    return chronological(read_table(spark, target))


def refresh_calendar_compat(spark: SparkSession, root: str, request_id: int | None = None,
                            run_date: dt.date = RUN_DATE) -> DataFrame:
    """The same dimension with the legacy rules, faults included, to rebuild and compare
    an existing table."""
    return refresh_calendar_table(spark, root, request_id, run_date, compat=True)


def annotate_calendar_metadata(spark: SparkSession, root: str, request_id: int | None = None,
                               run_date: dt.date = RUN_DATE) -> DataFrame:
    """Publish a request's calendar with column annotations and report them."""
    stored = refresh_calendar_table(spark, root, request_id, run_date)
    return annotations_of(spark, stored)


def check_calendar_schema(spark: SparkSession, root: str, name: str | None = None
                          ) -> DataFrame:
    """Differences between a stored calendar's schema and the declared 32 columns."""
    stored = (read_table(spark, name) if name else
              spark.read.parquet(table_path(root, "legacy_calendar")))
    schema = T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_position", T.IntegerType()),
        T.StructField("actual_position", T.IntegerType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ])
    return spark.createDataFrame(check_schema(stored.schema), schema)


REQUEST_QUARANTINE_TABLE = "calendar_request_quarantine"


def validate_calendar_requests(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                               quarantine: str | None = None) -> DataFrame:
    """Per request whether it can be built and which issues prevent it.

    Invalid requests are written with their issues to a quarantine table.
    """
    v = R.validate_requests(read(spark, root, "calendar_requests"),
                            read(spark, root, "locale_labels"), run_date)
    out = v.select("request_id", F.col("start").alias("start_date_parsed"),
                   F.col("end").alias("end_date"), "issues", "is_valid")
    write_table(v.where(~F.col("is_valid")).drop("start", "as_of", "end", "is_valid"),
                quarantine or REQUEST_QUARANTINE_TABLE, new_run_folder(spark, "request_quarantine"))
    return out


def rolling_spine(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Per request one row per day from its start through its rolling horizon."""
    return R.rolling_spine(read(spark, root, "calendar_requests"), run_date)


def date_spine(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Every day between the first and last date of a stored date table."""
    stored = read_table(spark, name) if name else read(spark, root, "legacy_calendar")
    return spine_of(stored, "cal_date")


def read_calendar_sorted(spark: SparkSession, root: str, name: str | None = None
                         ) -> DataFrame:
    """A stored calendar's rows in chronological order, numbered by position."""
    stored = read_table(spark, name) if name else read(spark, root, "legacy_calendar")
    rows = stored.select("cal_date", "holiday_name", "is_business_day")
    # Rows equal in date and name may come in either order; the business-day flag
    # breaks such ties so that reruns number rows the same way.
    return with_position(rows, F.col("cal_date").asc_nulls_last(),
                         F.col("holiday_name").asc_nulls_first(),
                         F.col("is_business_day").asc_nulls_first()).select(
        "position", "cal_date", "holiday_name", "is_business_day")


def request_calendars(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(validated requests, valid requests, calendar rows of every valid request).

    Each valid request explodes into its own days; holidays of its region come by
    one broadcast join (bounded by regions x days of the requests' span) and month
    and weekday names of its locale by a join with the label table.
    """
    requests = read(spark, root, "calendar_requests")
    rules = read(spark, root, "holiday_rules")
    labels = R.clean_labels(read(spark, root, "locale_labels"))
    v = R.validate_requests(requests, read(spark, root, "locale_labels"), run_date)
    regions = list_regions(rules)
    valid = v.where("is_valid").select(
        "request_id", "start", "end", "as_of", "fiscal_start_month", "requested_at",
        strip(F.col("target_table")).alias("target_table"),
        strip(F.col("locale")).alias("locale"),
        known_region(upper_code(F.col("region_code")), rules, regions).alias("cal_region"))
    days = valid.withColumn("cal_date", F.explode(R.spine_between(F.col("start"), F.col("end"))))
    lo, hi = valid.select(F.min("start"), F.max("end")).first()
    if lo is None:
        raise ValueError("no valid calendar request")
    lookup = regional_holiday_lookup(rules, lo.year, hi.year, regions=regions).select(
        F.col("region_code").alias("__hr"), F.col("cal_date").alias("__hd"), "holiday_name")
    n_regions = len(regions) + 1 if regions is not None else count_calendar_regions(rules)
    bound = ((hi - lo).days + 1) * n_regions
    days = days.join(broadcast_bounded(lookup, bound),
                     F.col("cal_region").eqNullSafe(F.col("__hr"))
                     & (F.col("cal_date") == F.col("__hd")), "left")
    d = F.col("cal_date")
    days = R.join_labels(days, labels, F.col("locale"), d)
    hol = D.is_holiday(d, F.col("holiday_name"))
    wkd = D.is_weekend(d)
    fs = F.col("fiscal_start_month")
    month_abbr = F.substring("month_name", 1, 3)
    cal = days.select(
        "request_id", "cal_date", "holiday_name", hol.alias("is_holiday"), "month_name",
        month_abbr.alias("month_abbr"), D.weekday_num(d).alias("weekday_num"), "weekday_name",
        wkd.alias("is_weekend"), D.is_business_day(hol, wkd).alias("is_business_day"),
        D.iso_week_key(d).alias("iso_week_key"), D.iso_week_label(d).alias("iso_week_label"),
        D.fiscal_year_label(d, fs).alias("fiscal_year_label"),
        D.fiscal_month_num(d, fs).alias("fiscal_month_num"),
        D.fiscal_quarter_label(d, fs).alias("fiscal_quarter_label"),
        D.rel_day(d, F.col("as_of")).alias("rel_day"),
        D.rel_month(d, F.col("as_of")).alias("rel_month"))
    return v, valid, cal


def build_calendars_per_request(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                                location: str | None = None) -> DataFrame:
    """One dimension per valid request, with its region, locale and fiscal start.

    All calendars are computed by one job and written once, partitioned by
    request; each target table then points at its request's folder.  A rerun
    writes a fresh folder and repoints every target to equal content.
    """
    v, valid, cal = request_calendars(spark, root, run_date)
    folder = location or new_run_folder(spark, "request_calendars")
    v.where(~F.col("is_valid")).select("request_id", "issues").write.mode(
        "errorifexists").parquet(f"{folder}/quarantine")
    cal.write.mode("errorifexists").partitionBy("request_id").parquet(f"{folder}/calendars")
    # The latest request for a target wins; every target gets one folder.
    winners = (valid.groupBy("target_table")
               .agg(F.max_by("request_id", F.struct("requested_at", "request_id")).alias("rid"))
               .collect())
    for w in winners:  # all names first: one bad name must not leave half the targets changed
        check_table_name(w["target_table"])
    for w in winners:
        register_table(spark, w["target_table"], f"{folder}/calendars/request_id={w['rid']}")
    stored = spark.read.parquet(f"{folder}/calendars")
    return stored.withColumn("request_id", F.col("request_id").cast("bigint")).select(
        *cal.columns)


def fiscal_periods_by_request(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE
                              ) -> DataFrame:
    """The fiscal months each valid calendar request covers, with their span and
    business days in the request's region: one row per request and fiscal month."""
    _, _, cal = request_calendars(spark, root, run_date)
    return cal.groupBy("request_id", "fiscal_year_label", "fiscal_month_num").agg(
        F.min("cal_date").alias("first_day"), F.max("cal_date").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.sum("is_business_day").cast("int").alias("n_business_days"),
        F.sum("is_holiday").cast("int").alias("n_holidays"))


def localized_calendar_names(spark: SparkSession, root: str,
                             start: dt.date = dt.date(2024, 1, 1),
                             end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Month and weekday names of every date and locale in the label table."""
    labels = R.clean_labels(read(spark, root, "locale_labels"))
    locales = read(spark, root, "locale_labels").select("locale").distinct()
    days = make_spine(spark, start, end).withColumn("locale", F.explode(locales.select(
        F.array_sort(F.collect_set("locale"))).scalar()))
    out = R.join_labels(days, labels, F.col("locale"), F.col("cal_date"))
    return out.select("cal_date", "locale", "month_name",
                      F.substring("month_name", 1, 3).alias("month_abbr"), "weekday_name",
                      F.substring("weekday_name", 1, 3).alias("weekday_abbr"))


def yearly_calendar_totals(spark: SparkSession, root: str) -> DataFrame:
    """Days, holiday dates, holidays, weekend and business days per legacy year."""
    years = (read(spark, root, "legacy_calendar").select(F.col("year_num").alias("y"))
             .where(F.col("y").isNotNull() & (F.col("y") >= 1583)).distinct())
    lookup = default_holiday_lookup(spark, 0, 0, years=years).select(
        F.col("cal_date").alias("__hd"), "holiday_name", "n_holidays")
    days = years.select("y", F.explode(R.spine_between(
        F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31))))
        .alias("cal_date"))
    days = days.join(lookup, F.col("cal_date") == F.col("__hd"), "left")
    d = F.col("cal_date")
    hol = D.is_holiday(d, F.col("holiday_name"))
    wkd = D.is_weekend(d)
    return days.groupBy(F.col("y").cast("int").alias("year_num")).agg(
        F.count("*").cast("int").alias("n_days"),
        F.sum(hol).cast("int").alias("n_holiday_dates"),
        F.sum(F.coalesce(F.col("n_holidays"), F.lit(0))).cast("int").alias("n_holidays"),
        F.sum(wkd).cast("int").alias("n_weekend_days"),
        F.sum(D.is_business_day(hol, wkd)).cast("int").alias("n_business_days"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_REQ = f"""
req AS (
  SELECT *, CASE WHEN regexp_matches(start_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                 THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
         coalesce(as_of_date, DATE '2027-01-10') AS a,
         CASE WHEN years_ahead IS NOT NULL
              THEN make_date(CAST(year(coalesce(as_of_date, DATE '2027-01-10')) + years_ahead AS INTEGER), 12, 31)
              END AS e
  FROM calendar_requests)"""

VALIDATE_CALENDAR_REQUESTS_SQL = f"""
WITH {_REQ.strip()}
SELECT *, len(issues) = 0 AS is_valid FROM (
SELECT request_id, s AS start_date_parsed, e AS end_date,
       list_sort(list_filter([
         CASE WHEN s IS NULL THEN 'bad_start' END,
         CASE WHEN years_ahead IS NULL THEN 'no_years_ahead' END,
         CASE WHEN years_ahead < 0 THEN 'negative_years_ahead' END,
         CASE WHEN fiscal_start_month IS NULL OR fiscal_start_month NOT BETWEEN 1 AND 12
              THEN 'bad_fiscal_start' END,
         CASE WHEN s > e THEN 'start_after_end' END,
         CASE WHEN {Q.strip('locale')} NOT IN (SELECT locale FROM locale_labels)
              THEN 'unknown_locale' END,
         CASE WHEN target_table IS NULL OR {Q.strip('target_table')} = '' THEN 'no_target' END
       ], lambda x: x IS NOT NULL)) AS issues
FROM req)"""

ROLLING_SPINE_SQL = f"""
WITH {_REQ.strip()}
SELECT request_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS cal_date
FROM req WHERE s IS NOT NULL AND years_ahead >= 0 AND s <= e"""

DATE_SPINE_SQL = """
SELECT CAST(unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY)) AS DATE) AS cal_date
FROM legacy_calendar"""

READ_CALENDAR_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY cal_date ASC NULLS LAST, holiday_name ASC NULLS FIRST,
                          is_business_day ASC NULLS FIRST) AS position,
       cal_date, holiday_name, is_business_day
FROM legacy_calendar"""

LOCALIZED_CALENDAR_NAMES_SQL = f"""
WITH lab AS (
  SELECT locale, label_kind, num, min({Q.strip('label')}) AS label FROM locale_labels
  WHERE (label_kind = 'month' AND num BETWEEN 1 AND 12)
     OR (label_kind = 'weekday' AND num BETWEEN 1 AND 7)
  GROUP BY ALL),
days AS (SELECT CAST(range AS DATE) AS cal_date
         FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
loc AS (SELECT DISTINCT locale FROM locale_labels)
SELECT d.cal_date, loc.locale, m.label AS month_name, substr(m.label, 1, 3) AS month_abbr,
       w.label AS weekday_name, substr(w.label, 1, 3) AS weekday_abbr
FROM days d CROSS JOIN loc
LEFT JOIN lab m ON m.locale = loc.locale AND m.label_kind = 'month' AND m.num = month(d.cal_date)
LEFT JOIN lab w ON w.locale = loc.locale AND w.label_kind = 'weekday' AND w.num = isodow(d.cal_date)"""

YEARLY_CALENDAR_TOTALS_SQL = Q.with_ctes(Q.default_lookup_ctes(
    "SELECT DISTINCT CAST(year_num AS INTEGER) AS y FROM legacy_calendar WHERE year_num >= 1583")) + """
, days AS (SELECT y, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31),
                                               INTERVAL 1 DAY)) AS DATE) AS cal_date FROM dyrs)
SELECT y AS year_num, CAST(count(*) AS INTEGER) AS n_days,
       CAST(count(l.cal_date) AS INTEGER) AS n_holiday_dates,
       CAST(coalesce(sum(l.n_holidays), 0) AS INTEGER) AS n_holidays,
       CAST(count(*) FILTER (WHERE isodow(d.cal_date) >= 6) AS INTEGER) AS n_weekend_days,
       CAST(count(*) FILTER (WHERE isodow(d.cal_date) < 6 AND l.cal_date IS NULL) AS INTEGER)
         AS n_business_days
FROM days d LEFT JOIN dlookup l ON l.cal_date = d.cal_date GROUP BY y"""


_REFRESH_PARAMS = """
p AS (
  SELECT * FROM (
    SELECT request_id,
           CASE WHEN start_date IS NULL THEN DATE '2020-01-01'
                WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
           coalesce(as_of_date, DATE '2027-01-10') AS a,
           coalesce(years_ahead, 5) AS n, coalesce(fiscal_start_month, 4) AS fs,
           make_date(CAST(year(coalesce(as_of_date, DATE '2027-01-10')) + coalesce(years_ahead, 5)
                     AS INTEGER), 12, 31) AS e,
           target_table
    FROM calendar_requests)
  WHERE s IS NOT NULL AND target_table IS NOT NULL AND trim(target_table) <> '' AND n >= 0
    AND fs BETWEEN 1 AND 12 AND s <= e
  ORDER BY request_id LIMIT 1)"""

REFRESH_CALENDAR_TABLE_SQL = "WITH " + _REFRESH_PARAMS.strip() + "," + Q.default_lookup_ctes(
    "SELECT CAST(unnest(generate_series(year(s), year(e))) AS INTEGER) AS y FROM p") + f"""
, days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p)
SELECT d AS cal_date, l.holiday_name, CASE WHEN l.holiday_name IS NULL THEN 0 ELSE 1 END AS is_holiday,
       CAST(year(d) AS INTEGER) AS year_num, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(month(d) AS INTEGER) AS month_num, {Q.MONTHS}[month(d)] AS month_name,
       {Q.month_abbr('d')} AS month_abbr, {Q.ym_label('d')} AS year_month_label,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key,
       CAST(quarter(d) AS INTEGER) AS quarter_num, CAST(year(d) * 100 + quarter(d) AS INTEGER)
         AS year_quarter_key, 'T' || quarter(d) || '-' || year(d) AS year_quarter_label,
       CAST(isodow(d) AS INTEGER) AS weekday_num, {Q.WEEKDAYS}[isodow(d)] AS weekday_name,
       substr({Q.WEEKDAYS}[isodow(d)], 1, 3) AS weekday_abbr, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS iso_week_key,
       {Q.iso_label('d')} AS iso_week_label,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN l.holiday_name IS NULL AND isodow(d) < 6 THEN 1 ELSE 0 END AS is_business_day,
       CASE WHEN d = p.a THEN 'Data atual' ELSE CAST(d AS VARCHAR) END AS rel_day,
       CASE WHEN isoyear(d) * 100 + week(d) = isoyear(p.a) * 100 + week(p.a) THEN 'Semana atual'
            ELSE {Q.iso_label('d')} END AS rel_week,
       CASE WHEN year(d) = year(p.a) AND month(d) = month(p.a) THEN 'Mês atual'
            ELSE {Q.ym_label('d')} END AS rel_month,
       CASE WHEN year(d) = year(p.a) AND quarter(d) = quarter(p.a) THEN 'Trimestre atual'
            ELSE 'T' || quarter(d) || '-' || year(d) END AS rel_quarter,
       CASE WHEN year(d) = year(p.a) THEN 'Ano atual' ELSE CAST(year(d) AS VARCHAR) END AS rel_year,
       {Q.fiscal_label('d', 'p.fs')} AS fiscal_year_label, {Q.fiscal_month('d', 'p.fs')} AS fiscal_month_num,
       {Q.MONTHS}[month(d)] AS fiscal_month_name, {Q.month_abbr('d')} AS fiscal_month_abbr,
       {Q.fiscal_quarter('d', 'p.fs')} AS fiscal_quarter_label
FROM days CROSS JOIN p LEFT JOIN dlookup l ON l.cal_date = days.d"""

_COMPAT_HOLIDAYS = """
cyrs AS (SELECT CAST(unnest(generate_series(year(s), year(e))) AS INTEGER) AS y FROM p),
ceaster AS (
  SELECT y, CAST(DATE '1899-12-30' + CAST(7 * ceil(date_diff('day', DATE '1899-12-30', make_date(y, 4, 1))
         / 7.0 + 0.14 * (((19 * (y % 19) - 7) % 30 + 30) % 30)) - 6 AS INTEGER) AS DATE) AS e
  FROM cyrs),""" + Q.DEFAULT_RULES.strip() + """,
ch AS (
  SELECT make_date(y, month, day) AS cal_date, name FROM default_rules, cyrs WHERE month IS NOT NULL
  UNION ALL
  SELECT CAST(e + offset_days AS DATE), name FROM default_rules, ceaster WHERE offset_days IS NOT NULL)"""

REFRESH_CALENDAR_COMPAT_SQL = "WITH " + _REFRESH_PARAMS.strip() + "," + _COMPAT_HOLIDAYS + f"""
, days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p),
x AS (SELECT d, h.name AS holiday_name, CAST(dayofweek(d) + 1 AS INTEGER) AS wn FROM days
      LEFT JOIN ch h ON h.cal_date = days.d)
SELECT d AS cal_date, holiday_name, CASE WHEN holiday_name IS NULL THEN 0 ELSE 1 END AS is_holiday,
       CAST(year(d) AS INTEGER) AS year_num, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(month(d) AS INTEGER) AS month_num, {Q.MONTHS}[month(d)] AS month_name,
       {Q.month_abbr('d')} AS month_abbr, {Q.ym_label('d')} AS year_month_label,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key,
       CAST(quarter(d) AS INTEGER) AS quarter_num, CAST(year(d) * 100 + quarter(d) AS INTEGER)
         AS year_quarter_key, 'T' || quarter(d) || '-' || year(d) AS year_quarter_label,
       wn AS weekday_num, {Q.WEEKDAYS}[wn] AS weekday_name, substr({Q.WEEKDAYS}[wn], 1, 3) AS weekday_abbr,
       CAST(week(d) AS INTEGER) AS iso_week, CAST(isoyear(d) AS INTEGER) AS iso_year,
       CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS iso_week_key,
       'S' || lpad(CAST(week(d) AS VARCHAR), 2, '0') || '-' || CAST(year(d) AS VARCHAR) AS iso_week_label,
       CASE WHEN wn > 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN holiday_name IS NULL AND wn <= 5 THEN 1 ELSE 0 END AS is_business_day,
       CASE WHEN d = p.a THEN 'Data atual' ELSE CAST(d AS VARCHAR) END AS rel_day,
       CASE WHEN isoyear(d) * 100 + week(d) = isoyear(p.a) * 100 + week(p.a) THEN 'Semana atual'
            ELSE 'S' || lpad(CAST(week(d) AS VARCHAR), 2, '0') || '-' || CAST(year(d) AS VARCHAR)
            END AS rel_week,
       CASE WHEN year(d) = year(p.a) AND month(d) = month(p.a) THEN 'Mês atual'
            ELSE {Q.ym_label('d')} END AS rel_month,
       CASE WHEN year(d) = year(p.a) AND quarter(d) = quarter(p.a) THEN 'Trimestre atual'
            ELSE 'T' || quarter(d) || '-' || year(d) END AS rel_quarter,
       CASE WHEN year(d) = year(p.a) THEN 'Ano atual' ELSE CAST(year(d) AS VARCHAR) END AS rel_year,
       CASE WHEN month(d) >= p.fs THEN year(d) || '-' || (year(d) + 1)
            ELSE (year(d) - 1) || '/' || year(d) END AS fiscal_year_label,
       {Q.fiscal_month('d', 'p.fs')} AS fiscal_month_num,
       {Q.MONTHS}[month(d)] AS fiscal_month_name, {Q.month_abbr('d')} AS fiscal_month_abbr,
       {Q.fiscal_quarter('d', 'p.fs')} AS fiscal_quarter_label
FROM x CROSS JOIN p"""
