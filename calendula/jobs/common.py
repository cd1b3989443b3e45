"""Shared inputs and parameters of the jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.functions.dates import calendar_date
from calendula.functions.text import upper_code
from calendula.operators.attach import BROADCAST_ROW_LIMIT
from calendula.operators.business_days import (
    RANGE_END, RANGE_START, count_calendar_regions, regional_business_days,
)
from calendula.operators.holidays import known_region, list_regions, regional_holiday_lookup
from calendula.operators.postings import current_postings
from calendula.sources.tables import checkpointed, read_input, read_table
from calendula.spec import CalendarSpec

# Reporting parameters shared by the posting and ticket jobs.
AS_OF = dt.date(2026, 8, 31)
CURRENT_TABLE = "calendula.current_postings"
FISCAL_START = 4
RUN_DATE = dt.date(2027, 1, 10)
REPORT_SPEC = CalendarSpec(start=RANGE_START, end_date=RANGE_END, as_of=AS_OF,
                           fiscal_start_month=FISCAL_START)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_input(spark, root, name)


def current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current postings: the latest delivery of each posting_id.

    With ``columns`` only those (plus the key and arrival time) are carried through
    the aggregate; the winning delivery is the same, and wide columns such as the
    multi-kilobyte memo are not shuffled when a report does not use them.  If the session
    setting ``calendula.current_postings`` names a table that ``store_current_postings``
    made, its rows are read instead, and nothing is shuffled at all.
    """
    table = spark.conf.get(CURRENT_TABLE, None)
    if table:
        stored = read_table(spark, table)
        return stored.select("posting_id", "ingested_at", *[c for c in columns if c not in ("posting_id", "ingested_at")]) if columns else stored
    p = read(spark, root, "postings")
    if columns:
        keep = ["posting_id", "ingested_at"] + [c for c in columns
                                                if c not in ("posting_id", "ingested_at")]
        p = p.select(*keep)
    return current_postings(p)


def region_of(c: str = "region_code") -> Column:
    """Region as reported: trimmed and upper-cased, null stays null."""
    return upper_code(F.col(c))


def in_report_range(d: Column) -> Column:
    return d.between(F.lit(RANGE_START), F.lit(RANGE_END))


class RegionalCalendar:
    """The regional holiday lookup and business-day calendar of 2015..2030.

    The rules' region list is read once (one small aggregate of the rule table) and
    carried as literals, so plans hold no subqueries; the row bound (regions x days)
    decides whether fact joins broadcast the calendar.
    """

    def __init__(self, rules: DataFrame, start: dt.date = RANGE_START,
                 end: dt.date = RANGE_END):
        self.rules = rules
        self.start, self.end = start, end
        self.regions = list_regions(rules)
        self.n_regions = (len(self.regions) + 1 if self.regions is not None
                          else count_calendar_regions(rules))
        self.row_bound = self.n_regions * ((end - start).days + 1)
        self.broadcastable = self.row_bound <= BROADCAST_ROW_LIMIT

        self._lookup: DataFrame | None = None
        self._business_days: DataFrame | None = None

    def lookup(self) -> DataFrame:
        if self._lookup is not None:
            return self._lookup
        return regional_holiday_lookup(self.rules, self.start.year, self.end.year,
                                       regions=self.regions)

    def business_days(self) -> DataFrame:
        if self._business_days is not None:
            return self._business_days
        return regional_business_days(self.rules, self.start, self.end, self.regions)

    def materialized(self) -> "RegionalCalendar":
        """Compute the lookup and business days once and keep them in the shared
        checkpoint folder, for jobs that join them in many separate Spark jobs."""
        self._lookup = checkpointed(self.lookup())
        self._business_days = checkpointed(self.business_days())
        return self

    def calendar_region(self, region: Column) -> Column:
        """Region whose calendar applies: the region if rules name it, else national."""
        return known_region(region, self.rules, self.regions)


def posting_day(c: str = "posted_at") -> Column:
    return calendar_date(F.col(c))
