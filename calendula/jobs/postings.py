"""Posting reports over current postings with their regional calendar.

Aggregates are partial in every task, so the hot entity (a tenth or more of all rows) is
combined before the shuffle.
Windows only run over already aggregated rows (days, months, weekdays).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.functions.text import upper_code
from calendula.jobs import sql_common as Q
from calendula.jobs.attributes import enrich, with_workday_flags
from calendula.jobs.common import (
    AS_OF, FISCAL_START, RegionalCalendar, current, in_report_range, posting_day, read,
    region_of,
)
from calendula.operators.business_days import (
    join_day, join_index, nth_business_day_of_month, regional_business_days,
)
from calendula.operators.postings import current_postings
from calendula.operators.postings import dedupe_postings as dedupe_rows
from calendula.plans.incremental import LatestTable, apply_in_batches
from calendula.sources.tables import SCHEMAS, new_run_folder, read_table, replace_managed_table
from calendula.spec import CURRENT_DAY, CURRENT_MONTH, CURRENT_QUARTER, CURRENT_WEEK, CURRENT_YEAR


def _current_in_range(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    p = current(spark, root, "posted_at", *columns).withColumn("posting_date", posting_day())
    return p.where(in_report_range(F.col("posting_date")))


def _cur(c: str = "currency"):
    return upper_code(F.col(c))


def dedupe_postings(spark: SparkSession, root: str) -> DataFrame:
    """One copy of every distinct posting row; corrections are kept."""
    return dedupe_rows(read(spark, root, "postings"))


def upsert_postings_latest(spark: SparkSession, root: str, location: str | None = None,
                           days_per_commit: int = 366) -> DataFrame:
    """Merge postings batch by batch (by days of arrival) into a keyed table and
    return its current rows: one per posting_id, the latest delivery."""
    table = LatestTable(spark, location or new_run_folder(spark, "postings_latest"))
    postings = read(spark, root, "postings")
    apply_in_batches(table, postings, days_per_commit=days_per_commit)
    return table.current(SCHEMAS["postings"])


def sort_labels_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Monthly posting counts with labels in key order (position 1..n)."""
    p = _current_in_range(spark, root)
    d = F.col("posting_date")
    months = p.groupBy(D.year_month_key(d).alias("year_month_key"),
                       D.year_month_label(d).alias("year_month_label")).agg(
        F.count("*").alias("n_postings"))
    # At most one row per month of the reporting range, so one ordered window is cheap.
    w = Window.orderBy("year_month_key")
    return months.select(F.row_number().over(w).cast("int").alias("position"),
                         "year_month_key", "year_month_label", "n_postings")


def store_current_postings(spark: SparkSession, root: str, name: str | None = None,
                           buckets: int | None = None) -> DataFrame:
    """Store the current postings as table ``name`` (by default a new one), bucketed and sorted by posting_id.

    Postings are dealt to the buckets once, and the latest version is found within each.  Reports
    read the table if the session setting ``calendula.current_postings`` names it, and then need no
    shuffle by posting_id; joins on that key move the other side only.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = current_postings(read(spark, root, "postings").repartition(n, "posting_id"))
    name = name or f"current_postings_{uuid.uuid4().hex[:12]}"
    replace_managed_table(latest, name, buckets=n, key="posting_id")
    return read_table(spark, name)


def business_day_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per region and month the postings on business days, weekends and holidays."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    p = with_workday_flags(_current_in_range(spark, root, "region_code"), cal)
    g = p.groupBy("region", D.year_month_key(F.col("posting_date")).alias("year_month_key")).agg(
        F.count("*").alias("n_postings"),
        F.sum("is_business_day").cast("bigint").alias("n_business_day"),
        F.sum("is_weekend").cast("bigint").alias("n_weekend"),
        F.sum("is_holiday").cast("bigint").alias("n_holiday"))
    return g.withColumn("business_day_share", F.col("n_business_day") / F.col("n_postings"))


def holiday_postings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current postings and active entities on each regional holiday."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    p = current(spark, root, "posted_at", "region_code", "entity_code", "currency",
                "amount").withColumn("posting_date", posting_day())
    p = with_workday_flags(p, cal).where(F.col("is_holiday") == 1)
    return p.groupBy("region", "posting_date", "holiday_name").agg(
        F.count("*").alias("n_postings"),
        F.count_distinct("entity_code").alias("n_entities"),
        F.sum(F.when(_cur() == "BRL", F.col("amount"))).alias("amount_brl"))


def weekday_profile_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each entity's current postings per weekday."""
    p = current(spark, root, "posted_at", "entity_code").where(F.col("posted_at").isNotNull())
    d = posting_day()
    g = p.groupBy("entity_code", D.weekday_num(d).alias("weekday_num")).agg(
        F.count("*").alias("n_postings"))
    total = F.sum("n_postings").over(Window.partitionBy("entity_code"))
    return g.select("entity_code", F.col("weekday_num").cast("int").alias("weekday_num"),
                    D.label_lookup(D.PT_BR_WEEKDAYS, F.col("weekday_num")).alias("weekday_name"),
                    "n_postings", (F.col("n_postings") / total).alias("share"))


def iso_week_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current postings and amounts per ISO week and currency."""
    p = _current_in_range(spark, root, "currency", "amount")
    d = F.col("posting_date")
    return p.groupBy(D.iso_week_key(d).alias("iso_week_key"),
                     D.iso_week_label(d).alias("iso_week_label"),
                     _cur().alias("currency")).agg(
        F.count("*").alias("n_postings"), F.sum("amount").alias("amount_total"),
        F.min(d).alias("first_day"), F.max(d).alias("last_day"))


def current_period_totals(spark: SparkSession, root: str, as_of: dt.date = AS_OF
                          ) -> DataFrame:
    """Each entity's totals for the current day, week, month, quarter and year."""
    p = current(spark, root, "posted_at", "entity_code", "amount", "currency").where(
        F.col("posted_at").isNotNull())
    d = posting_day()
    periods = F.array(
        F.when(D.rel_day(d, as_of) == CURRENT_DAY, F.lit("day")),
        F.when(D.rel_week(d, as_of) == CURRENT_WEEK, F.lit("week")),
        F.when(D.rel_month(d, as_of) == CURRENT_MONTH, F.lit("month")),
        F.when(D.rel_quarter(d, as_of) == CURRENT_QUARTER, F.lit("quarter")),
        F.when(D.rel_year(d, as_of) == CURRENT_YEAR, F.lit("year")))
    p = p.select("entity_code", "amount", _cur().alias("currency"),
                 F.explode(F.filter(periods, lambda x: x.isNotNull())).alias("period"))
    return p.groupBy("entity_code", "period", "currency").agg(
        F.count("*").alias("n_postings"), F.sum("amount").alias("amount_total"))


def month_vs_prior_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per currency against the same month a year earlier."""
    p = _current_in_range(spark, root, "amount", "currency").where(F.col("amount").isNotNull())
    m = p.groupBy(D.year_month_key(F.col("posting_date")).alias("year_month_key"),
                  _cur().alias("currency")).agg(
        F.count("*").alias("n_postings"), F.sum("amount").alias("amount_total"))
    prior = m.select((F.col("year_month_key") + 100).alias("year_month_key"), "currency",
                     F.col("amount_total").alias("prior_amount"))
    out = m.join(prior, ["year_month_key", "currency"], "left")
    ratio = F.when(F.col("prior_amount").isNotNull() & (F.col("prior_amount") != 0),
                   F.col("amount_total") / F.col("prior_amount") - 1)
    return out.select("year_month_key", "currency", "n_postings", "amount_total",
                      "prior_amount", ratio.alias("change_ratio"))


def fiscal_ytd_running_totals(spark: SparkSession, root: str, fs: int = FISCAL_START
                              ) -> DataFrame:
    """Fiscal year-to-date running totals per entity and currency."""
    p = _current_in_range(spark, root, "entity_code", "amount", "currency").where(
        F.col("amount").isNotNull())
    d = F.col("posting_date")
    m = p.groupBy("entity_code", _cur().alias("currency"),
                  D.fiscal_year_label(d, fs).alias("fiscal_year_label"),
                  D.fiscal_month_num(d, fs).alias("fiscal_month_num")).agg(
        F.sum("amount").alias("month_amount"))
    w = (Window.partitionBy("entity_code", "currency", "fiscal_year_label")
         .orderBy("fiscal_month_num").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.withColumn("ytd_amount", F.sum("month_amount").over(w))


def postings_by_fiscal_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Current postings per entity, fiscal quarter and currency, with business-day counts."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    p = current(spark, root, "posted_at", "region_code", "entity_code", "currency", "amount")
    p = enrich(p, cal, columns=("fiscal_year_label", "fiscal_quarter_label", "is_business_day"))
    p = p.where(in_report_range(F.col("posting_date")))
    return p.groupBy("entity_code", "fiscal_year_label", "fiscal_quarter_label",
                     _cur().alias("currency")).agg(
        F.count("*").alias("n_postings"),
        F.count(F.when(F.col("is_business_day") == 1, 1)).alias("n_business_day"),
        F.sum("amount").alias("amount_total"))


def month_close_days(rules: DataFrame, nth: int = 3) -> DataFrame:
    """Per calendar month of 2015..2030 the day its books close: the ``nth`` national
    business day of the following month (the calendar runs one month past 2030)."""
    bdays = regional_business_days(rules, dt.date(2015, 1, 1), dt.date(2031, 1, 31),
                                   regions=[]).where(
        F.col("region_code").isNull())
    n = nth_business_day_of_month(bdays).where(F.col("bd_of_month") == nth)
    prev_month = F.add_months(F.trunc("cal_date", "month"), -1)
    return n.select(D.year_month_key(prev_month).alias("__ym"), F.col("cal_date").alias(
        "close_date"))


def month_close_calendar(spark: SparkSession, root: str, fs: int = FISCAL_START) -> DataFrame:
    """The closing calendar of 2015..2030: per month its fiscal position, last day and
    the day its books close (third national business day of the next month)."""
    close = month_close_days(read(spark, root, "holiday_rules"))
    first = F.to_date(F.concat(F.col("__ym").cast("string"), F.lit("01")), "yyyyMMdd")
    return close.select(
        F.col("__ym").cast("int").alias("year_month_key"),
        D.fiscal_year_label(first, fs).alias("fiscal_year_label"),
        D.fiscal_month_num(first, fs).alias("fiscal_month_num"),
        F.last_day(first).alias("month_end"), "close_date",
        F.datediff("close_date", F.last_day(first)).cast("int").alias("days_to_close")).where(
        F.col("year_month_key").between(201501, 203012))


def with_close_day(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add posting_date, close_date and days_late (ingested day minus close day)."""
    close = F.broadcast(month_close_days(rules))  # one row per month of the range
    p = postings.withColumn("posting_date", posting_day()).where(
        in_report_range(F.col("posting_date")))
    p = p.join(close, D.year_month_key(F.col("posting_date")) == F.col("__ym"), "left").drop("__ym")
    return p.withColumn("days_late", F.datediff(F.to_date("ingested_at"), F.col("close_date")))


def late_postings_by_period(spark: SparkSession, root: str, fs: int = FISCAL_START
                            ) -> DataFrame:
    """Deliveries that arrived after their fiscal month had closed, per fiscal month."""
    rules = read(spark, root, "holiday_rules")
    # Deliveries equal in (posting_id, ingested_at) are copies of one row, so
    # distinct narrow rows are exactly the distinct deliveries; the wide memo column
    # never enters the shuffle.
    deliveries = dedupe_rows(read(spark, root, "postings").select(
        "posting_id", "ingested_at", "posted_at"))
    p = with_close_day(deliveries, rules)
    # First delivery per posting: a partial aggregate, joined back on the key (AQE
    # splits the join if one posting holds a large share of the deliveries).
    first = deliveries.groupBy("posting_id").agg(F.min("ingested_at").alias("__first"))
    p = p.join(first, "posting_id").withColumn("is_correction",
                                               F.col("ingested_at") > F.col("__first"))
    late = F.col("days_late") > 0
    d = F.col("posting_date")
    return p.groupBy(D.fiscal_year_label(d, fs).alias("fiscal_year_label"),
                     D.fiscal_month_num(d, fs).alias("fiscal_month_num")).agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(late & F.col("is_correction"), 1)).alias("n_late_corrections"),
        F.max(F.when(late, F.col("days_late"))).cast("int").alias("max_days_late"))


def next_business_day_roll(spark: SparkSession, root: str) -> DataFrame:
    """Value dates rolled forward to the region's next business day, with the lag."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    bd = cal.business_days()
    p = current(spark, root, "region_code", "posted_at", "value_date").select(
        "posting_id", "region_code", "posted_at", "value_date")
    p = p.withColumn("__reg", cal.calendar_region(region_of()))
    p = join_day(p, bd, cal.row_bound, F.col("__reg"), F.col("value_date"), "v_")
    p = join_day(p, bd, cal.row_bound, F.col("__reg"), posting_day(), "p_")
    target = F.when(F.col("v_is_bd") == 1, F.col("v_bdi")).otherwise(F.col("v_bdi") + 1)
    p = join_index(p, bd, cal.row_bound, F.col("__reg"), target, "s_")
    settle = F.col("s_date")
    return p.select("posting_id", "value_date", settle.alias("settlement_date"),
                    (settle != F.col("value_date")).alias("rolled"),
                    F.when(settle.isNotNull(), F.when(target < F.col("p_bdi"), 0).otherwise(
                        target - F.col("p_bdi"))).cast("int").alias(
                        "lag_business_days"))


def business_day_of_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Spread of current postings over the business days of the month, per region."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    nth = nth_business_day_of_month(cal.business_days()).select(
        F.col("region_code").alias("__r"), F.col("cal_date").alias("__d"), "bd_of_month",
        "bd_from_end")
    p = _current_in_range(spark, root, "region_code").withColumn("region", region_of())
    p = p.withColumn("__reg", cal.calendar_region(F.col("region")))
    nth = F.broadcast(nth) if cal.broadcastable else nth
    p = p.join(nth, F.col("__reg").eqNullSafe(F.col("__r"))
               & (F.col("posting_date") == F.col("__d")), "inner")
    return p.groupBy("region", "bd_of_month").agg(
        F.count("*").alias("n_postings"),
        F.count(F.when(F.col("bd_from_end") == 1, 1)).alias("n_month_end"),
        F.count_distinct(D.year_month_key(F.col("posting_date"))).alias("n_months"))


def idle_business_days_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Business days without postings inside each entity's active span."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    bd = cal.business_days()
    p = _current_in_range(spark, root, "region_code", "entity_code").withColumn(
        "region", region_of())
    # Entity region: its most frequent region, ties to the smallest code, null last.
    counts = p.groupBy("entity_code", "region").agg(F.count("*").alias("n"))
    order = F.struct(-F.col("n"), F.col("region").isNull(), F.col("region"))
    ent = counts.groupBy("entity_code").agg(F.min_by("region", order).alias("region"))
    days = p.select("entity_code", "posting_date").distinct()
    days = days.join(ent, "entity_code").withColumn("__reg", cal.calendar_region(F.col("region")))
    days = join_day(days, bd, cal.row_bound, F.col("__reg"), F.col("posting_date"), "d_")
    span = days.groupBy("entity_code", "region").agg(
        F.min_by(F.struct("d_bdi", "d_is_bd"), F.col("posting_date")).alias("first"),
        F.max_by("d_bdi", F.col("posting_date")).alias("hi"),
        F.count(F.when(F.col("d_is_bd") == 1, 1)).cast("int").alias("n_active_bd"))
    lo = F.col("first.d_bdi") + 1 - F.col("first.d_is_bd")
    span = span.select("entity_code", "region", "n_active_bd", lo.alias("lo"), "hi")
    active = days.where(F.col("d_is_bd") == 1).select("entity_code", F.col("d_bdi").alias("a"))
    w = Window.partitionBy("entity_code").orderBy("a")
    gaps = active.withColumn("gap", F.col("a") - F.lag("a").over(w) - 1).groupBy(
        "entity_code").agg(F.max("gap").alias("inner_gap"), F.min("a").alias("a1"),
                           F.max("a").alias("ak"))
    out = span.join(gaps, "entity_code", "left")
    n_span = F.greatest(F.col("hi") - F.col("lo") + 1, F.lit(0))
    longest = F.when(F.col("a1").isNull(), n_span).otherwise(F.greatest(
        F.coalesce(F.col("inner_gap"), F.lit(0)), F.col("a1") - F.col("lo"),
        F.col("hi") - F.col("ak")))
    return out.select("entity_code", "region", n_span.cast("int").alias("n_span_bd"),
                      "n_active_bd", (n_span - F.col("n_active_bd")).cast("int").alias("n_idle_bd"),
                      longest.cast("int").alias("longest_idle_run"))


def rolling_business_day_average(spark: SparkSession, root: str,
                                 start: dt.date = dt.date(2018, 1, 1), end: dt.date = AS_OF,
                                 window: int = 20) -> DataFrame:
    """Per region a moving average of daily posting counts over business days.

    A region that postings name but no rule does has the national business days.
    """
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    bd = cal.business_days().where((F.col("is_business_day") == 1)
                                   & F.col("cal_date").between(F.lit(start), F.lit(end)))
    p = current(spark, root, "posted_at", "region_code").withColumn("posting_date", posting_day()).where(
        F.col("posting_date").between(F.lit(start), F.lit(end)))
    daily = p.groupBy(region_of().alias("__r"), F.col("posting_date").alias("__d")).agg(
        F.count("*").alias("n_postings"))
    national = bd.where("region_code is null").select(F.array_sort(F.collect_list("cal_date"))).scalar()
    others = daily.select(F.col("__r").alias("region_code")).distinct().where(
        F.col("region_code").isNotNull() & cal.calendar_region(F.col("region_code")).isNull())
    bd = bd.select("region_code", "cal_date").unionByName(others.withColumn("cal_date", F.explode(national)))
    days = bd.select(F.col("region_code").alias("region"), "cal_date").join(
        daily, F.col("region").eqNullSafe(F.col("__r")) & (F.col("cal_date") == F.col("__d")),
        "left").select("region", "cal_date",
                       F.coalesce(F.col("n_postings"), F.lit(0)).alias("n_postings"))
    w = Window.partitionBy("region").orderBy("cal_date").rowsBetween(-(window - 1),
                                                                     Window.currentRow)
    return days.withColumn("avg_20", F.avg("n_postings").over(w))


# --- reference SQL (DuckDB) ---------------------------------------------------

_POSTING_COLS = ("posting_id, entity_code, region_code, posted_at, value_date, amount, currency, "
                 "doc_type, memo, ingested_at")
_CUR = Q.CURRENT.strip()
_CUR_RANGE = (_CUR + ",\ncr AS (SELECT *, CAST(posted_at AS DATE) AS d FROM cur "
              "WHERE CAST(posted_at AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31')")
_FLAGS = f"""
flags AS (
  SELECT p.*, {Q.code('p.region_code')} AS region, l.holiday_name,
         CASE WHEN l.holiday_name IS NULL THEN 0 ELSE 1 END AS is_holiday,
         CASE WHEN isodow(p.d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN l.holiday_name IS NULL AND isodow(p.d) < 6 THEN 1 ELSE 0 END AS is_business_day,
         CASE WHEN {Q.code('p.region_code')} IN (SELECT region FROM regions)
              THEN {Q.code('p.region_code')} END AS cal_region
  FROM cr p LEFT JOIN lookup l
    ON l.cal_date = p.d AND l.region_code IS NOT DISTINCT FROM
       (CASE WHEN {Q.code('p.region_code')} IN (SELECT region FROM regions)
             THEN {Q.code('p.region_code')} END))"""
_WITH_FLAGS = Q.with_ctes(Q.rule_ctes(), _CUR_RANGE, _FLAGS)

DEDUPE_POSTINGS_SQL = "SELECT DISTINCT * FROM postings"
UPSERT_POSTINGS_LATEST_SQL = f"WITH {_CUR}\nSELECT {_POSTING_COLS} FROM cur"

SORT_LABELS_BY_KEY_SQL = f"""WITH {_CUR_RANGE},
m AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key,
             {Q.ym_label('d')} AS year_month_label, count(*) AS n_postings FROM cr GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY year_month_key) AS INTEGER) AS position, * FROM m"""

BUSINESS_DAY_SHARE_BY_MONTH_SQL = _WITH_FLAGS + """
SELECT region, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key, count(*) AS n_postings,
       sum(is_business_day) AS n_business_day, sum(is_weekend) AS n_weekend,
       sum(is_holiday) AS n_holiday, sum(is_business_day) / count(*) AS business_day_share
FROM flags GROUP BY ALL"""

HOLIDAY_POSTINGS_SUMMARY_SQL = Q.with_ctes(
    Q.rule_ctes(), _CUR + ",\ncr AS (SELECT *, CAST(posted_at AS DATE) AS d FROM cur)", _FLAGS) + f"""
SELECT region, d AS posting_date, holiday_name, count(*) AS n_postings,
       count(DISTINCT entity_code) AS n_entities,
       sum(amount) FILTER (WHERE {Q.code('currency')} = 'BRL') AS amount_brl
FROM flags WHERE is_holiday = 1 GROUP BY ALL"""

WEEKDAY_PROFILE_BY_ENTITY_SQL = f"""WITH {_CUR},
g AS (SELECT entity_code, CAST(isodow(CAST(posted_at AS DATE)) AS INTEGER) AS weekday_num,
             count(*) AS n_postings FROM cur WHERE posted_at IS NOT NULL GROUP BY ALL)
SELECT entity_code, weekday_num, {Q.WEEKDAYS}[weekday_num] AS weekday_name, n_postings,
       n_postings / sum(n_postings) OVER (PARTITION BY entity_code) AS share FROM g"""

ISO_WEEK_TOTALS_SQL = f"""WITH {_CUR_RANGE}
SELECT CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS iso_week_key, {Q.iso_label('d')} AS iso_week_label,
       {Q.code('currency')} AS currency, count(*) AS n_postings, sum(amount) AS amount_total,
       min(d) AS first_day, max(d) AS last_day
FROM cr GROUP BY ALL"""

CURRENT_PERIOD_TOTALS_SQL = f"""WITH {_CUR},
c AS (SELECT entity_code, amount, {Q.code('currency')} AS currency, CAST(posted_at AS DATE) AS d
      FROM cur WHERE posted_at IS NOT NULL),
p AS (
  SELECT *, 'day' AS period FROM c WHERE d = DATE '2026-08-31'
  UNION ALL SELECT *, 'week' FROM c
    WHERE isoyear(d) = isoyear(DATE '2026-08-31') AND week(d) = week(DATE '2026-08-31')
  UNION ALL SELECT *, 'month' FROM c WHERE year(d) = 2026 AND month(d) = 8
  UNION ALL SELECT *, 'quarter' FROM c WHERE year(d) = 2026 AND quarter(d) = 3
  UNION ALL SELECT *, 'year' FROM c WHERE year(d) = 2026)
SELECT entity_code, period, currency, count(*) AS n_postings, sum(amount) AS amount_total
FROM p GROUP BY ALL"""

MONTH_VS_PRIOR_YEAR_SQL = f"""WITH {_CUR_RANGE},
m AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_key,
             {Q.code('currency')} AS currency, count(*) AS n_postings, sum(amount) AS amount_total
      FROM cr WHERE amount IS NOT NULL GROUP BY ALL)
SELECT m.*, p.amount_total AS prior_amount,
       CASE WHEN p.amount_total <> 0 THEN m.amount_total / p.amount_total - 1 END AS change_ratio
FROM m LEFT JOIN m p ON p.year_month_key = m.year_month_key - 100 AND p.currency = m.currency"""

FISCAL_YTD_RUNNING_TOTALS_SQL = f"""WITH {_CUR_RANGE},
m AS (SELECT entity_code, {Q.code('currency')} AS currency, {Q.fiscal_label('d')} AS fiscal_year_label,
             {Q.fiscal_month('d')} AS fiscal_month_num, sum(amount) AS month_amount
      FROM cr WHERE amount IS NOT NULL GROUP BY ALL)
SELECT *, sum(month_amount) OVER (PARTITION BY entity_code, currency, fiscal_year_label
                                  ORDER BY fiscal_month_num) AS ytd_amount FROM m"""

POSTINGS_BY_FISCAL_QUARTER_SQL = _WITH_FLAGS + f"""
SELECT entity_code, {Q.fiscal_label('d')} AS fiscal_year_label, {Q.fiscal_quarter('d')} AS fiscal_quarter_label,
       {Q.code('currency')} AS currency, count(*) AS n_postings,
       count(*) FILTER (WHERE is_business_day = 1) AS n_business_day, sum(amount) AS amount_total
FROM flags GROUP BY ALL"""

CLOSE_DAYS_CTES = Q.with_ctes(Q.rule_ctes(2015, 2031), Q.business_days_ctes("2015-01-01", "2031-01-31")) + """
, nb AS (SELECT cal_date, row_number() OVER (PARTITION BY year(cal_date), month(cal_date)
                                             ORDER BY cal_date) AS k
         FROM bdays WHERE region_code IS NULL AND is_business_day = 1),
close AS (SELECT CAST(year(cal_date - INTERVAL 1 MONTH) * 100 + month(cal_date - INTERVAL 1 MONTH)
                      AS INTEGER) AS ym, cal_date AS close_date FROM nb WHERE k = 3)"""

LATE_POSTINGS_BY_PERIOD_SQL = CLOSE_DAYS_CTES + f"""
, dd AS (SELECT DISTINCT * FROM postings),
fi AS (SELECT posting_id, min(ingested_at) AS first_in FROM dd GROUP BY posting_id),
r AS (SELECT dd.*, CAST(posted_at AS DATE) AS d, fi.first_in
      FROM dd JOIN fi USING (posting_id)
      WHERE CAST(posted_at AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'),
j AS (SELECT r.*, c.close_date, date_diff('day', c.close_date, CAST(ingested_at AS DATE)) AS late_days
      FROM r LEFT JOIN close c ON c.ym = year(r.d) * 100 + month(r.d))
SELECT {Q.fiscal_label('d')} AS fiscal_year_label, {Q.fiscal_month('d')} AS fiscal_month_num,
       count(*) AS n_rows, count(*) FILTER (WHERE late_days > 0) AS n_late,
       count(*) FILTER (WHERE late_days > 0 AND ingested_at > first_in) AS n_late_corrections,
       CAST(max(late_days) FILTER (WHERE late_days > 0) AS INTEGER) AS max_days_late
FROM j GROUP BY ALL"""

_BD = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes())

NEXT_BUSINESS_DAY_ROLL_SQL = _BD + f"""
, nxt AS (SELECT region_code, cal_date, business_day_index,
                 min(CASE WHEN is_business_day = 1 THEN cal_date END) OVER (
                   PARTITION BY region_code ORDER BY cal_date
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_bd FROM bdays),
{_CUR},
p AS (SELECT posting_id, value_date, CAST(posted_at AS DATE) AS d,
             CASE WHEN {Q.code('region_code')} IN (SELECT region FROM regions)
                  THEN {Q.code('region_code')} END AS cr FROM cur)
SELECT p.posting_id, p.value_date, v.next_bd AS settlement_date, v.next_bd <> p.value_date AS rolled,
       CAST(s.business_day_index - o.business_day_index AS INTEGER) AS lag_business_days
FROM p
LEFT JOIN nxt v ON v.region_code IS NOT DISTINCT FROM p.cr AND v.cal_date = p.value_date
LEFT JOIN bdays s ON s.region_code IS NOT DISTINCT FROM p.cr AND s.cal_date = v.next_bd
LEFT JOIN bdays o ON o.region_code IS NOT DISTINCT FROM p.cr AND o.cal_date = p.d"""

_NTH = """
nth AS (SELECT region_code, cal_date,
               CAST(row_number() OVER w AS INTEGER) AS bd_of_month,
               CAST(row_number() OVER (PARTITION BY region_code, year(cal_date), month(cal_date)
                                       ORDER BY cal_date DESC) AS INTEGER) AS bd_from_end,
               CAST(count(*) OVER (PARTITION BY region_code, year(cal_date), month(cal_date))
                    AS INTEGER) AS n_bd_month
        FROM bdays WHERE is_business_day = 1
        WINDOW w AS (PARTITION BY region_code, year(cal_date), month(cal_date) ORDER BY cal_date))"""

BUSINESS_DAY_OF_MONTH_PROFILE_SQL = Q.with_ctes(
    Q.rule_ctes(), Q.business_days_ctes(), _NTH, _CUR_RANGE, _FLAGS) + """
SELECT f.region, n.bd_of_month, count(*) AS n_postings,
       count(*) FILTER (WHERE n.bd_from_end = 1) AS n_month_end,
       count(DISTINCT year(f.d) * 100 + month(f.d)) AS n_months
FROM flags f JOIN nth n ON n.region_code IS NOT DISTINCT FROM f.cal_region AND n.cal_date = f.d
GROUP BY ALL"""

IDLE_BUSINESS_DAYS_BY_ENTITY_SQL = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes(), _CUR_RANGE) + f"""
, er AS (SELECT entity_code, {Q.code('region_code')} AS region, count(*) AS n FROM cr GROUP BY ALL),
ent AS (SELECT entity_code, region FROM (
          SELECT *, row_number() OVER (PARTITION BY entity_code
                                       ORDER BY n DESC, region ASC NULLS LAST) AS rn FROM er)
        WHERE rn = 1),
span AS (SELECT e.entity_code, e.region,
                CASE WHEN e.region IN (SELECT region FROM regions) THEN e.region END AS calr,
                min(c.d) AS lo, max(c.d) AS hi
         FROM cr c JOIN ent e USING (entity_code) GROUP BY ALL),
act AS (SELECT DISTINCT entity_code, d FROM cr),
days AS (SELECT s.entity_code, s.region, b.cal_date,
                CASE WHEN a.d IS NULL THEN 0 ELSE 1 END AS active
         FROM span s JOIN bdays b ON b.region_code IS NOT DISTINCT FROM s.calr
              AND b.cal_date BETWEEN s.lo AND s.hi AND b.is_business_day = 1
         LEFT JOIN act a ON a.entity_code = s.entity_code AND a.d = b.cal_date),
runs AS (SELECT entity_code, sum(active) OVER (PARTITION BY entity_code ORDER BY cal_date) AS g,
                active FROM days),
longest AS (SELECT entity_code, max(n) AS longest FROM (
              SELECT entity_code, g, count(*) FILTER (WHERE active = 0) AS n FROM runs GROUP BY ALL)
            GROUP BY ALL),
counts AS (SELECT entity_code, count(*) AS n_span_bd, sum(active) AS n_active_bd FROM days GROUP BY ALL)
SELECT s.entity_code, s.region, CAST(coalesce(c.n_span_bd, 0) AS INTEGER) AS n_span_bd,
       CAST(coalesce(c.n_active_bd, 0) AS INTEGER) AS n_active_bd,
       CAST(coalesce(c.n_span_bd, 0) - coalesce(c.n_active_bd, 0) AS INTEGER) AS n_idle_bd,
       CAST(coalesce(l.longest, 0) AS INTEGER) AS longest_idle_run
FROM span s LEFT JOIN counts c USING (entity_code) LEFT JOIN longest l USING (entity_code)"""

ROLLING_BUSINESS_DAY_AVERAGE_SQL = _BD + f"""
, {_CUR},
daily AS (SELECT {Q.code('region_code')} AS region, CAST(posted_at AS DATE) AS d, count(*) AS n
          FROM cur WHERE CAST(posted_at AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2026-08-31'
          GROUP BY ALL),
worked AS (SELECT region_code, cal_date, is_business_day FROM bdays UNION ALL
           SELECT o.region, b.cal_date, b.is_business_day FROM bdays b, (SELECT DISTINCT region FROM daily) o
           WHERE b.region_code IS NULL AND o.region NOT IN (SELECT region FROM regions)),
days AS (SELECT b.region_code AS region, b.cal_date, coalesce(d.n, 0) AS n_postings
         FROM worked b LEFT JOIN daily d ON d.region IS NOT DISTINCT FROM b.region_code AND d.d = b.cal_date
         WHERE b.is_business_day = 1 AND b.cal_date BETWEEN DATE '2018-01-01' AND DATE '2026-08-31')
SELECT region, cal_date, n_postings,
       avg(n_postings) OVER (PARTITION BY region ORDER BY cal_date
                             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_20
FROM days"""

MONTH_CLOSE_CALENDAR_SQL = CLOSE_DAYS_CTES + f"""
, m AS (SELECT ym, make_date(ym // 100, ym % 100, 1) AS first_day, close_date FROM close
        WHERE ym BETWEEN 201501 AND 203012)
SELECT ym AS year_month_key, {Q.fiscal_label('first_day')} AS fiscal_year_label,
       {Q.fiscal_month('first_day')} AS fiscal_month_num, last_day(first_day) AS month_end,
       close_date, CAST(date_diff('day', last_day(first_day), close_date) AS INTEGER) AS days_to_close
FROM m"""
