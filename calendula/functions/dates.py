"""Calendar attributes as native Spark Column expressions.

Every function takes a date Column and returns a Column, so the same code builds
a date dimension and enriches a fact table of any size inside whole-stage codegen:
no Python worker, no join.  A null date gives null in every attribute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from calendula.spec import (
    CURRENT_DAY, CURRENT_MONTH, CURRENT_QUARTER, CURRENT_WEEK, CURRENT_YEAR,
    PT_BR_MONTHS, PT_BR_WEEKDAYS,
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: int) -> Column:
    """Floor division of an integer Column by a positive constant, as int.

    Exact for 32-bit operands: the double quotient of two such integers never
    rounds across an integer boundary.
    """
    return F.floor(a / F.lit(b)).cast("int")


def calendar_date(c: Column | str) -> Column:
    """Calendar day of a date or timestamp; the time of day is dropped."""
    return F.to_date(_c(c))


def label_lookup(names: tuple[str, ...] | list[str], index: Column) -> Column:
    """1-based lookup of a label in a literal array; null outside the array."""
    arr = F.array(*[F.lit(n) for n in names])
    return F.when((index >= 1) & (index <= len(names)), F.element_at(arr, index))


def abbr(label: Column) -> Column:
    """First three characters (code points), accents kept."""
    return F.substring(label, 1, 3)


# --- civil -----------------------------------------------------------------

def year_num(d: Column) -> Column:
    return F.year(d)


def day_of_month(d: Column) -> Column:
    return F.dayofmonth(d)


def month_num(d: Column) -> Column:
    return F.month(d)


def quarter_num(d: Column) -> Column:
    return F.quarter(d)


def month_name(d: Column, names: tuple[str, ...] = PT_BR_MONTHS) -> Column:
    return label_lookup(names, F.month(d))


def month_abbr(d: Column, names: tuple[str, ...] = PT_BR_MONTHS) -> Column:
    return abbr(month_name(d, names))


def year_month_label(d: Column, names: tuple[str, ...] = PT_BR_MONTHS) -> Column:
    return F.concat(month_abbr(d, names), F.lit("/"), F.date_format(d, "yy"))


def year_month_key(d: Column) -> Column:
    return F.year(d) * 100 + F.month(d)


def year_quarter_key(d: Column) -> Column:
    return F.year(d) * 100 + F.quarter(d)


def year_quarter_label(d: Column) -> Column:
    return F.concat(F.lit("T"), F.quarter(d).cast("string"), F.lit("-"),
                    F.year(d).cast("string"))


# --- weeks -----------------------------------------------------------------

def weekday_num(d: Column, compat: bool = False) -> Column:
    """1 = Monday .. 7 = Sunday; with ``compat`` 1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(d) if compat else F.weekday(d) + 1


def weekday_name(d: Column, names: tuple[str, ...] = PT_BR_WEEKDAYS,
                 compat: bool = False) -> Column:
    return label_lookup(names, weekday_num(d, compat))


def weekday_abbr(d: Column, names: tuple[str, ...] = PT_BR_WEEKDAYS,
                 compat: bool = False) -> Column:
    return abbr(weekday_name(d, names, compat))


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def iso_week_key(d: Column) -> Column:
    return iso_year(d) * 100 + iso_week(d)


def iso_week_label(d: Column, compat: bool = False) -> Column:
    """``S01-2025``; with ``compat`` the calendar year replaces the ISO year."""
    y = F.year(d) if compat else iso_year(d)
    return F.concat(F.lit("S"), F.lpad(iso_week(d).cast("string"), 2, "0"), F.lit("-"),
                    y.cast("string"))


def is_weekend(d: Column, compat: bool = False) -> Column:
    """1 on Saturday and Sunday (compat: weekday number above 5), else 0."""
    return (weekday_num(d, compat) > 5).cast("int")


# --- holidays and business days ---------------------------------------------

def is_holiday(d: Column, holiday_name: Column) -> Column:
    return F.when(d.isNotNull(), holiday_name.isNotNull().cast("int"))


def is_business_day(holiday_flag: Column, weekend_flag: Column) -> Column:
    return ((F.lit(1) - holiday_flag) * (F.lit(1) - weekend_flag)).cast("int")


# --- relative to an as-of date ----------------------------------------------

def _as_of_keys(as_of: dt.date) -> dict[str, int]:
    iso_y, iso_w, _ = as_of.isocalendar()
    return {
        "month": as_of.month,
        "year": as_of.year,
        "year_month": as_of.year * 100 + as_of.month,
        "year_quarter": as_of.year * 100 + (as_of.month - 1) // 3 + 1,
        "iso_week": iso_w,
        "iso_year": iso_y,
        "iso_week_key": iso_y * 100 + iso_w,
    }


def _lit(v: dt.date | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def rel_day(d: Column, as_of: dt.date | Column) -> Column:
    return F.when(d == _lit(as_of), F.lit(CURRENT_DAY)).otherwise(d.cast("string"))


def rel_week(d: Column, as_of: dt.date | Column, compat: bool = False) -> Column:
    key = (iso_week_key(as_of) if isinstance(as_of, Column)
           else F.lit(_as_of_keys(as_of)["iso_week_key"]))
    return F.when(iso_week_key(d) == key, F.lit(CURRENT_WEEK)).otherwise(
        iso_week_label(d, compat))


def rel_month(d: Column, as_of: dt.date | Column, names: tuple[str, ...] = PT_BR_MONTHS,
              label: Column | None = None) -> Column:
    """``Mês atual`` in the as-of month, else the month label (``label`` if given)."""
    key = (year_month_key(as_of) if isinstance(as_of, Column)
           else F.lit(_as_of_keys(as_of)["year_month"]))
    return F.when(year_month_key(d) == key, F.lit(CURRENT_MONTH)).otherwise(
        year_month_label(d, names) if label is None else label)


def rel_quarter(d: Column, as_of: dt.date | Column) -> Column:
    key = (year_quarter_key(as_of) if isinstance(as_of, Column)
           else F.lit(_as_of_keys(as_of)["year_quarter"]))
    return F.when(year_quarter_key(d) == key, F.lit(CURRENT_QUARTER)).otherwise(
        year_quarter_label(d))


def rel_year(d: Column, as_of: dt.date | Column) -> Column:
    y = F.year(as_of) if isinstance(as_of, Column) else F.lit(as_of.year)
    return F.when(F.year(d) == y, F.lit(CURRENT_YEAR)).otherwise(F.year(d).cast("string"))


# --- fiscal ----------------------------------------------------------------

def fiscal_year_label(d: Column, fs: int, compat: bool = False) -> Column:
    """``Y-(Y+1)`` from month ``fs`` on, ``(Y-1)-Y`` before (compat: ``(Y-1)/Y``)."""
    y, m = F.year(d), F.month(d)
    later = F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))
    sep = "/" if compat else "-"
    earlier = F.concat((y - 1).cast("string"), F.lit(sep), y.cast("string"))
    return F.when(m >= fs, later).when(m < fs, earlier)


def fiscal_month_num(d: Column, fs: int) -> Column:
    return (F.pmod(F.month(d) - fs, F.lit(12)) + 1).cast("int")


def fiscal_quarter_num(d: Column, fs: int) -> Column:
    return idiv(fiscal_month_num(d, fs) + 2, 3)


def fiscal_quarter_label(d: Column, fs: int) -> Column:
    return F.concat(F.lit("T"), fiscal_quarter_num(d, fs).cast("string"))


# --- Easter ----------------------------------------------------------------

def easter_sunday(y: Column) -> Column:
    """Gregorian Easter Sunday of year ``y`` (anonymous Gregorian computus).

    A single expression; :func:`with_easter` computes the same in named steps,
    which keeps plans short when applied to a DataFrame.
    """
    y = y.cast("int")
    a = F.pmod(y, F.lit(19))
    b = idiv(y, 100)
    c = F.pmod(y, F.lit(100))
    h = F.pmod(19 * a + b - idiv(b, 4) - idiv(b - idiv(b + 8, 25) + 1, 3) + 15, F.lit(30))
    l_ = F.pmod(32 + 2 * F.pmod(b, F.lit(4)) + 2 * idiv(c, 4) - h - F.pmod(c, F.lit(4)),
                F.lit(7))
    m = idiv(a + 11 * h + 22 * l_, 451)
    return F.date_add(F.make_date(y, F.lit(3), F.lit(22)), (h + l_ - 7 * m).cast("int"))


def with_easter(df, year_col: str, out: str = "easter_date"):
    """Add Gregorian Easter Sunday of ``year_col`` as ``out``, in named steps."""
    y = F.col(year_col).cast("int")
    steps = [
        ("__ea", F.pmod(y, F.lit(19))),
        ("__eb", idiv(y, 100)),
        ("__ec", F.pmod(y, F.lit(100))),
    ]
    df = df.withColumns(dict(steps))
    a, b, c = F.col("__ea"), F.col("__eb"), F.col("__ec")
    df = df.withColumn("__eh", F.pmod(19 * a + b - idiv(b, 4) - idiv(b - idiv(b + 8, 25) + 1, 3)
                                      + 15, F.lit(30)))
    h = F.col("__eh")
    df = df.withColumn("__el", F.pmod(32 + 2 * F.pmod(b, F.lit(4)) + 2 * idiv(c, 4) - h
                                      - F.pmod(c, F.lit(4)), F.lit(7)))
    l_ = F.col("__el")
    df = df.withColumn("__em", idiv(a + 11 * h + 22 * l_, 451))
    df = df.withColumn(out, F.date_add(F.make_date(y, F.lit(3), F.lit(22)),
                                       (h + l_ - 7 * F.col("__em")).cast("int")))
    return df.drop("__ea", "__eb", "__ec", "__eh", "__el", "__em")


_COMPAT_EPOCH = dt.date(1899, 12, 30)


def compat_easter_sunday(y: Column) -> Column:
    """Easter by the legacy rule: ``epoch + 7*ceil(s/7 + 0.14k) - 6``.

    ``s`` is the day number of 1 April counted from 1899-12-30 and
    ``k = (19 * (y mod 19) - 7) mod 30``.  The ceiling is done in integers:
    ``ceil((50s + 49k) / 350)``.
    """
    y = y.cast("int")
    epoch = F.lit(_COMPAT_EPOCH)
    s = F.datediff(F.make_date(y, F.lit(4), F.lit(1)), epoch)
    k = F.pmod(19 * F.pmod(y, F.lit(19)) - 7, F.lit(30))
    ceil_ = -idiv(-(50 * s + 49 * k), 350)
    return F.date_add(epoch, (7 * ceil_ - 6).cast("int"))


# --- period keys -----------------------------------------------------------

def period_keys(d: Column) -> dict[str, Column]:
    """The seven keys that identify the month, year, quarter and ISO week of ``d``."""
    return {
        "month_num": month_num(d),
        "year_num": year_num(d),
        "year_month_key": year_month_key(d),
        "year_quarter_key": year_quarter_key(d),
        "iso_week": iso_week(d),
        "iso_year": iso_year(d),
        "iso_week_key": iso_week_key(d),
    }
