"""Checks of published date tables and of the fact dates attached to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.jobs import sql_common as Q
from calendula.jobs.common import RUN_DATE, read
from calendula.operators import checks as C
from calendula.operators.business_days import RANGE_END, RANGE_START
from calendula.operators.holidays import regional_holiday_lookup
from calendula.operators.postings import quarantine_reasons
from calendula.plans.dimension import build_calendar
from calendula.sources.tables import new_run_folder, register_table
from calendula.spec import CalendarSpec

# Label columns of a published table and the key each must sort by.
SORT_KEY_PAIRS = {"year_month_label": "year_month_key", "weekday_name": "weekday_num",
                  "iso_week_label": "iso_week_key"}

LEGACY_COMPARED = ["holiday_name", "is_holiday", "weekday_num", "weekday_name", "iso_week_key",
                   "iso_week_label", "is_business_day", "fiscal_year_label", "fiscal_month_num",
                   "year_month_key", "year_month_label"]


def check_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Null, repeated and missing dates of the published legacy calendar."""
    return C.check_date_key(read(spark, root, "legacy_calendar"), "cal_date")


def check_sort_keys(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the legacy calendar that map to more than one key value."""
    return C.check_sort_keys(read(spark, root, "legacy_calendar"), SORT_KEY_PAIRS)


def diff_legacy_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dates and columns where the legacy table differs from a fresh national build."""
    rules = read(spark, root, "holiday_rules")
    national = regional_holiday_lookup(rules, RANGE_START.year, RANGE_END.year).where(
        F.col("region_code").isNull()).select("cal_date", "holiday_name")
    spec = CalendarSpec(start=RANGE_START, end_date=RANGE_END, as_of=RUN_DATE,
                        fiscal_start_month=4)
    fresh = build_calendar(spark, spec, national)
    return C.diff_columns(read(spark, root, "legacy_calendar"), fresh, LEGACY_COMPARED)


def check_fact_date_coverage(spark: SparkSession, root: str, start: dt.date = RANGE_START,
                             end: dt.date = RANGE_END) -> DataFrame:
    """Nulls, out-of-range values and spans of the fact tables' date columns."""
    p = read(spark, root, "postings")
    t = read(spark, root, "work_tickets")
    parts = [C.date_coverage(p, "posted_at", "postings.posted_at", start, end),
             C.date_coverage(p, "value_date", "postings.value_date", start, end),
             C.date_coverage(t, "opened_at", "work_tickets.opened_at", start, end),
             C.date_coverage(t, "closed_at", "work_tickets.closed_at", start, end)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_postings(spark: SparkSession, root: str, out: str | None = None,
                        clean: str = "postings_clean", quarantine: str = "postings_quarantine"
                        ) -> DataFrame:
    """Reasons per posting row; clean and quarantined rows go to the tables so named."""
    checked = quarantine_reasons(read(spark, root, "postings"), RANGE_START, RANGE_END)
    folder = out or new_run_folder(spark, "posting_quarantine")
    # One write per table: a single write partitioned by is_quarantined would first sort
    # all rows, memos included, in the memory of its tasks.
    paths = {clean: f"{folder}/is_quarantined=false", quarantine: f"{folder}/is_quarantined=true"}
    rows = checked.drop("is_quarantined")
    checked.where("not is_quarantined").select(rows.columns).write.mode("errorifexists").parquet(paths[clean])
    checked.where("is_quarantined").select(rows.columns).write.mode("errorifexists").parquet(paths[quarantine])
    for name, path in paths.items():
        register_table(spark, name, path, schema=rows.schema)
    stored = spark.read.schema(checked.schema).option("basePath", folder).parquet(*paths.values())
    return stored.select("posting_id", "ingested_at", "currency_norm", "reasons",
                         F.col("is_quarantined").cast("boolean").alias("is_quarantined"))


# --- reference SQL (DuckDB) ---------------------------------------------------

CHECK_DATE_KEY_SQL = """
WITH c AS (SELECT cal_date, count(*) AS n FROM legacy_calendar GROUP BY cal_date),
span AS (SELECT CAST(unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY)) AS DATE)
           AS cal_date FROM legacy_calendar)
SELECT 'null' AS issue, cal_date, n FROM c WHERE cal_date IS NULL
UNION ALL SELECT 'duplicate', cal_date, n FROM c WHERE cal_date IS NOT NULL AND n > 1
UNION ALL SELECT 'missing', s.cal_date, 0 FROM span s
  WHERE s.cal_date NOT IN (SELECT cal_date FROM c WHERE cal_date IS NOT NULL)"""

CHECK_SORT_KEYS_SQL = """
WITH p AS (
  SELECT 'year_month_label' AS column_name, year_month_label AS label,
         CAST(year_month_key AS VARCHAR) AS k FROM legacy_calendar
  UNION ALL SELECT 'weekday_name', weekday_name, CAST(weekday_num AS VARCHAR) FROM legacy_calendar
  UNION ALL SELECT 'iso_week_label', iso_week_label, CAST(iso_week_key AS VARCHAR) FROM legacy_calendar)
SELECT column_name, label, count(DISTINCT k) AS n_keys FROM p WHERE label IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT k) > 1"""

CHECK_FACT_DATE_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE CAST({c} AS DATE) < DATE '2015-01-01') AS n_before,
       count(*) FILTER (WHERE CAST({c} AS DATE) > DATE '2030-12-31') AS n_after,
       min(CAST({c} AS DATE)) AS min_date, max(CAST({c} AS DATE)) AS max_date FROM {t}"""
    for t, c in (("postings", "posted_at"), ("postings", "value_date"),
                 ("work_tickets", "opened_at"), ("work_tickets", "closed_at")))

QUARANTINE_POSTINGS_SQL = f"""
SELECT *, len(reasons) > 0 AS is_quarantined FROM (
SELECT posting_id, ingested_at, {Q.code('currency')} AS currency_norm,
       list_sort(list_filter([
         CASE WHEN posted_at IS NULL THEN 'no_posted_at' END,
         CASE WHEN CAST(posted_at AS DATE) < DATE '2015-01-01'
                OR CAST(posted_at AS DATE) > DATE '2030-12-31' THEN 'date_out_of_range' END,
         CASE WHEN amount IS NULL THEN 'no_amount' END,
         CASE WHEN currency IS NULL OR {Q.code('currency')} NOT IN ('BRL', 'USD', 'EUR')
              THEN 'bad_currency' END,
         CASE WHEN value_date < CAST(posted_at AS DATE) THEN 'value_before_posting' END
       ], lambda x: x IS NOT NULL)) AS reasons
FROM postings)"""

_COMPARED = ["holiday_name", "is_holiday", "weekday_num", "weekday_name", "iso_week_key",
             "iso_week_label", "is_business_day", "fiscal_year_label", "fiscal_month_num",
             "year_month_key", "year_month_label"]

DIFF_LEGACY_CALENDAR_SQL = Q.with_ctes(Q.rule_ctes()) + f"""
, nat AS (SELECT cal_date, holiday_name FROM lookup WHERE region_code IS NULL),
fresh AS (
  SELECT s.cal_date, n.holiday_name,
         CASE WHEN n.holiday_name IS NULL THEN 0 ELSE 1 END AS is_holiday,
         CAST(isodow(s.cal_date) AS INTEGER) AS weekday_num,
         {Q.WEEKDAYS}[isodow(s.cal_date)] AS weekday_name,
         CAST(isoyear(s.cal_date) * 100 + week(s.cal_date) AS INTEGER) AS iso_week_key,
         {Q.iso_label('s.cal_date')} AS iso_week_label,
         CASE WHEN n.holiday_name IS NULL AND isodow(s.cal_date) < 6 THEN 1 ELSE 0 END AS is_business_day,
         {Q.fiscal_label('s.cal_date')} AS fiscal_year_label,
         {Q.fiscal_month('s.cal_date')} AS fiscal_month_num,
         CAST(year(s.cal_date) * 100 + month(s.cal_date) AS INTEGER) AS year_month_key,
         {Q.ym_label('s.cal_date')} AS year_month_label
  FROM (SELECT CAST(range AS DATE) AS cal_date
        FROM range(DATE '2015-01-01', DATE '2031-01-01', INTERVAL 1 DAY)) s
  LEFT JOIN nat n USING (cal_date)),
fl AS ({" UNION ALL ".join(
    f"SELECT cal_date, '{c}' AS column_name, coalesce(CAST({c} AS VARCHAR), 'NULL') AS new_value "
    f"FROM fresh" for c in _COMPARED)}),
lg AS (SELECT cal_date, column_name, list_sort(list(DISTINCT v)) AS legacy_values FROM ({" UNION ALL ".join(
    f"SELECT cal_date, '{c}' AS column_name, coalesce(CAST({c} AS VARCHAR), 'NULL') AS v "
    f"FROM legacy_calendar WHERE cal_date IS NOT NULL" for c in _COMPARED)}) GROUP BY ALL)
SELECT f.cal_date, f.column_name, l.legacy_values, f.new_value
FROM fl f JOIN lg l USING (cal_date, column_name) WHERE l.legacy_values <> [f.new_value]
UNION ALL
SELECT cal_date, 'row', CAST([] AS VARCHAR[]), 'present' FROM fresh
WHERE cal_date NOT IN (SELECT cal_date FROM legacy_calendar WHERE cal_date IS NOT NULL)"""
