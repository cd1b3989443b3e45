"""Attach calendar attributes and holidays to rows of any table.

Only holidays need a join; every other attribute is a Column expression of the
row's own date.  The holiday side is a lookup with one row per (region, date),
bounded by regions x days of the calendar range, so it is broadcast when its
bound is below ``BROADCAST_ROW_LIMIT`` and left to the planner (AQE, sort-merge)
beyond that.  The fact side therefore never shuffles for enrichment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.spec import CALENDAR_COLUMNS, CalendarSpec

# Largest number of narrow lookup rows we broadcast.  A calendar row is well under
# 100 bytes here, so this keeps a broadcast below ~100 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_bounded(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT
                      ) -> DataFrame:
    """Broadcast hint only when ``row_bound`` (a proven upper bound) is small enough."""
    return F.broadcast(df) if row_bound <= limit else df


def calendar_attributes(d: Column, spec: CalendarSpec, holiday_name: Column
                        ) -> dict[str, Column]:
    """The 32 published attributes of date ``d``, in published order."""
    fs, as_of, compat = spec.fiscal_start_month, spec.as_of, spec.compat
    months, weekdays = spec.months, spec.weekdays
    hol = D.is_holiday(d, holiday_name)
    wkd = D.is_weekend(d, compat)
    cols = {
        "cal_date": d,
        "holiday_name": holiday_name,
        "is_holiday": hol,
        "year_num": D.year_num(d),
        "day_of_month": D.day_of_month(d),
        "month_num": D.month_num(d),
        "month_name": D.month_name(d, months),
        "month_abbr": D.month_abbr(d, months),
        "year_month_label": D.year_month_label(d, months),
        "year_month_key": D.year_month_key(d),
        "quarter_num": D.quarter_num(d),
        "year_quarter_key": D.year_quarter_key(d),
        "year_quarter_label": D.year_quarter_label(d),
        "weekday_num": D.weekday_num(d, compat),
        "weekday_name": D.weekday_name(d, weekdays, compat),
        "weekday_abbr": D.weekday_abbr(d, weekdays, compat),
        "iso_week": D.iso_week(d),
        "iso_year": D.iso_year(d),
        "iso_week_key": D.iso_week_key(d),
        "iso_week_label": D.iso_week_label(d, compat),
        "is_weekend": wkd,
        "is_business_day": D.is_business_day(hol, wkd),
        "rel_day": D.rel_day(d, as_of),
        "rel_week": D.rel_week(d, as_of, compat),
        "rel_month": D.rel_month(d, as_of, months),
        "rel_quarter": D.rel_quarter(d, as_of),
        "rel_year": D.rel_year(d, as_of),
        "fiscal_year_label": D.fiscal_year_label(d, fs, compat),
        "fiscal_month_num": D.fiscal_month_num(d, fs),
        "fiscal_month_name": D.month_name(d, months),
        "fiscal_month_abbr": D.month_abbr(d, months),
        "fiscal_quarter_label": D.fiscal_quarter_label(d, fs),
    }
    assert tuple(cols) == CALENDAR_COLUMNS
    return cols


def in_range(d: Column, start: dt.date, end: dt.date) -> Column:
    return d.between(F.lit(start), F.lit(end))


def with_holidays(facts: DataFrame, date_col: str, lookup: DataFrame, row_bound: int,
                  region_col: str | None = None, name_col: str = "holiday_name"
                  ) -> DataFrame:
    """Left join of a one-row-per-date (or per region and date) holiday lookup.

    ``lookup`` has ``cal_date`` and ``holiday_name`` (and ``region_code`` when
    ``region_col`` is given; null regions match the national rows null-safely).
    The fact row count never changes.
    """
    cols = ["cal_date", "holiday_name"] + (["region_code"] if region_col else [])
    lk = lookup.select(*cols).withColumnRenamed("holiday_name", "__hname")
    lk = broadcast_bounded(lk.withColumnRenamed("cal_date", "__hdate"), row_bound)
    cond = F.col(date_col) == F.col("__hdate")
    if region_col:
        lk = lk.withColumnRenamed("region_code", "__hregion")
        cond = cond & F.col(region_col).eqNullSafe(F.col("__hregion"))
    out = facts.join(lk, cond, "left").withColumnRenamed("__hname", name_col)
    return out.drop("__hdate", *(["__hregion"] if region_col else []))


def attach_calendar(facts: DataFrame, date_col: str, spec: CalendarSpec,
                    holidays: DataFrame, columns: list[str] | tuple[str, ...],
                    day_col: str = "cal_date", region_col: str | None = None,
                    holiday_row_bound: int | None = None, prefix: str = "") -> DataFrame:
    """Attach the named calendar columns to every fact row by the calendar day of
    ``date_col``; rows outside the calendar range or with a null date keep nulls.

    ``holidays`` is a lookup with one row per date (or region and date).  The
    published attributes are computed in place; only the holiday name is joined.
    """
    d = D.calendar_date(F.col(date_col))
    out = facts.withColumn(day_col, d)
    bound = holiday_row_bound if holiday_row_bound is not None else spec.n_days
    need_holidays = any(c in ("holiday_name", "is_holiday", "is_business_day") for c in columns)
    hcol = "__holiday"
    if need_holidays:
        out = with_holidays(out, day_col, holidays, bound, region_col, name_col=hcol)
    inr = in_range(F.col(day_col), spec.start, spec.end)
    attrs = calendar_attributes(F.col(day_col), spec,
                                F.col(hcol) if need_holidays else F.lit(None).cast("string"))
    new = {prefix + c: F.when(inr, attrs[c]) for c in columns if c != "cal_date"}
    out = out.withColumns(new)
    return out.drop(hcol) if need_holidays else out
