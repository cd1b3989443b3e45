"""Attribute families as DataFrame transforms: ``df.transform(with_fiscal, "d", spec)``.

Each adds one family of calendar columns for the calendar day of ``date_col`` in a
single ``withColumns`` projection.  ``with_workdays`` also needs a holiday lookup
(one row per date, or per region and date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.operators.attach import with_holidays
from calendula.spec import CalendarSpec


def _day(df: DataFrame, date_col: str) -> tuple[DataFrame, F.Column]:
    if dict(df.dtypes).get(date_col) == "date":
        return df, F.col(date_col)
    return df.withColumn("__day", D.calendar_date(F.col(date_col))), F.col("__day")


def with_civil(df: DataFrame, date_col: str, spec: CalendarSpec) -> DataFrame:
    """Year, day, month (number, name, abbreviation, labels, keys) and quarter."""
    df, d = _day(df, date_col)
    m = spec.months
    return df.withColumns({
        "year_num": D.year_num(d), "day_of_month": D.day_of_month(d), "month_num": D.month_num(d),
        "month_name": D.month_name(d, m), "month_abbr": D.month_abbr(d, m),
        "year_month_label": D.year_month_label(d, m), "year_month_key": D.year_month_key(d),
        "quarter_num": D.quarter_num(d), "year_quarter_key": D.year_quarter_key(d),
        "year_quarter_label": D.year_quarter_label(d),
    }).drop("__day")


def with_week(df: DataFrame, date_col: str, spec: CalendarSpec) -> DataFrame:
    """Weekday number, name and abbreviation and the ISO week attributes."""
    df, d = _day(df, date_col)
    w, c = spec.weekdays, spec.compat
    return df.withColumns({
        "weekday_num": D.weekday_num(d, c), "weekday_name": D.weekday_name(d, w, c),
        "weekday_abbr": D.weekday_abbr(d, w, c), "iso_week": D.iso_week(d),
        "iso_year": D.iso_year(d), "iso_week_key": D.iso_week_key(d),
        "iso_week_label": D.iso_week_label(d, c),
    }).drop("__day")


def with_workdays(df: DataFrame, date_col: str, spec: CalendarSpec, holidays: DataFrame,
                  row_bound: int, region_col: str | None = None) -> DataFrame:
    """Holiday name and the holiday, weekend and business-day flags."""
    df = df.withColumn("__wd", D.calendar_date(F.col(date_col)))
    df = with_holidays(df, "__wd", holidays, row_bound, region_col)
    d = F.col("__wd")
    hol = D.is_holiday(d, F.col("holiday_name"))
    wkd = D.is_weekend(d, spec.compat)
    return df.withColumns({"is_holiday": hol, "is_weekend": wkd,
                           "is_business_day": D.is_business_day(hol, wkd)}).drop("__wd")


def with_relative(df: DataFrame, date_col: str, spec: CalendarSpec) -> DataFrame:
    """Day, week, month, quarter and year labelled as current or by name."""
    df, d = _day(df, date_col)
    a = spec.as_of
    return df.withColumns({
        "rel_day": D.rel_day(d, a), "rel_week": D.rel_week(d, a, spec.compat),
        "rel_month": D.rel_month(d, a, spec.months), "rel_quarter": D.rel_quarter(d, a),
        "rel_year": D.rel_year(d, a),
    }).drop("__day")


def with_fiscal(df: DataFrame, date_col: str, spec: CalendarSpec) -> DataFrame:
    """Fiscal year label, month number, name and abbreviation, and quarter label."""
    df, d = _day(df, date_col)
    fs, m = spec.fiscal_start_month, spec.months
    return df.withColumns({
        "fiscal_year_label": D.fiscal_year_label(d, fs, spec.compat),
        "fiscal_month_num": D.fiscal_month_num(d, fs),
        "fiscal_month_name": D.month_name(d, m), "fiscal_month_abbr": D.month_abbr(d, m),
        "fiscal_quarter_label": D.fiscal_quarter_label(d, fs),
    }).drop("__day")
