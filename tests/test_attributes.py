"""Calendar attributes: golden rows, both modes, and exhaustive comparison with Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.plans.dimension import build_calendar
from calendula.spec import PT_BR_MONTHS, PT_BR_WEEKDAYS, CalendarSpec

GOLDEN_SPEC = CalendarSpec(start=dt.date(1995, 1, 1), end_date=dt.date(2032, 12, 31),
                           as_of=dt.date(2024, 3, 31), fiscal_start_month=4)

# (cal_date, holiday_name, weekday_num, weekday_name, iso_week_key, iso_week_label,
#  is_weekend, is_business_day, fiscal_year_label, fiscal_month_num, fiscal_quarter_label)
DEFAULT_GOLDEN = [
    ("2000-04-21", "Sexta-feira Santa / Tiradentes", 5, "Sexta-feira", 200016, "S16-2000", 0, 0,
     "2000-2001", 1, "T1"),
    ("2021-01-01", "Confraternização Universal", 5, "Sexta-feira", 202053, "S53-2020", 0, 0,
     "2020-2021", 10, "T4"),
    ("2024-01-05", None, 5, "Sexta-feira", 202401, "S01-2024", 0, 1, "2023-2024", 10, "T4"),
    ("2024-01-07", None, 7, "Domingo", 202401, "S01-2024", 1, 0, "2023-2024", 10, "T4"),
    ("2024-02-29", None, 4, "Quinta-feira", 202409, "S09-2024", 0, 1, "2023-2024", 11, "T4"),
    ("2024-03-31", "Páscoa", 7, "Domingo", 202413, "S13-2024", 1, 0, "2023-2024", 12, "T4"),
    ("2024-04-01", None, 1, "Segunda-feira", 202414, "S14-2024", 0, 1, "2024-2025", 1, "T1"),
    ("2024-12-30", None, 1, "Segunda-feira", 202501, "S01-2025", 0, 1, "2024-2025", 9, "T3"),
]

RELATIVE_GOLDEN = [
    ("2021-01-01", "2021-01-01", "S53-2020", "Jan/21", "T1-2021", "2021"),
    ("2024-02-29", "2024-02-29", "S09-2024", "Fev/24", "Trimestre atual", "Ano atual"),
    ("2024-03-25", "2024-03-25", "Semana atual", "Mês atual", "Trimestre atual", "Ano atual"),
    ("2024-03-31", "Data atual", "Semana atual", "Mês atual", "Trimestre atual", "Ano atual"),
    ("2024-04-01", "2024-04-01", "S14-2024", "Abr/24", "T2-2024", "Ano atual"),
]

# (cal_date, rows, weekday_num, weekday_name, iso_week_label, is_weekend, is_business_day,
#  fiscal_year_label) under compat
COMPAT_GOLDEN = [
    ("2000-04-21", 2, 6, "Sábado", "S16-2000", 1, 0, "2000-2001"),
    ("2021-01-01", 1, 6, "Sábado", "S53-2021", 1, 0, "2020/2021"),
    ("2024-01-05", 1, 6, "Sábado", "S01-2024", 1, 0, "2023/2024"),
    ("2024-01-07", 1, 1, "Segunda-feira", "S01-2024", 0, 1, "2023/2024"),
    ("2024-02-29", 1, 5, "Sexta-feira", "S09-2024", 0, 1, "2023/2024"),
    ("2024-03-31", 1, 1, "Segunda-feira", "S13-2024", 0, 0, "2023/2024"),
    ("2024-04-01", 1, 2, "Terça-feira", "S14-2024", 0, 1, "2024-2025"),
    ("2024-12-30", 1, 2, "Terça-feira", "S01-2024", 0, 1, "2024-2025"),
]


@pytest.fixture(scope="module")
def golden_calendar(spark):
    return build_calendar(spark, GOLDEN_SPEC).cache()


def test_default_golden_rows(golden_calendar):
    cols = ["cal_date", "holiday_name", "weekday_num", "weekday_name", "iso_week_key",
            "iso_week_label", "is_weekend", "is_business_day", "fiscal_year_label",
            "fiscal_month_num", "fiscal_quarter_label"]
    days = [dt.date.fromisoformat(g[0]) for g in DEFAULT_GOLDEN]
    got = {r.cal_date: tuple(r) for r in golden_calendar.where(F.col("cal_date").isin(days))
           .select(*cols).collect()}
    for g in DEFAULT_GOLDEN:
        d = dt.date.fromisoformat(g[0])
        assert got[d] == (d, *g[1:]), g[0]


def test_relative_golden_rows(golden_calendar):
    days = [dt.date.fromisoformat(g[0]) for g in RELATIVE_GOLDEN]
    got = {r.cal_date: tuple(r)[1:] for r in golden_calendar.where(F.col("cal_date").isin(days))
           .select("cal_date", "rel_day", "rel_week", "rel_month", "rel_quarter", "rel_year")
           .collect()}
    for g in RELATIVE_GOLDEN:
        assert got[dt.date.fromisoformat(g[0])] == g[1:], g[0]


def test_compat_golden_rows(spark):
    cal = build_calendar(spark, GOLDEN_SPEC.with_(compat=True))
    days = [dt.date.fromisoformat(g[0]) for g in COMPAT_GOLDEN]
    rows = cal.where(F.col("cal_date").isin(days)).collect()
    for g in COMPAT_GOLDEN:
        d = dt.date.fromisoformat(g[0])
        mine = [r for r in rows if r.cal_date == d]
        assert len(mine) == g[1], g[0]
        for r in mine:
            assert (r.weekday_num, r.weekday_name, r.iso_week_label, r.is_weekend,
                    r.is_business_day, r.fiscal_year_label) == g[2:], g[0]
    assert {r.holiday_name for r in rows if r.cal_date == dt.date(2000, 4, 21)} == {
        "Tiradentes", "Sexta-feira Santa"}


def test_one_row_per_day_and_one_current_day(golden_calendar):
    n = golden_calendar.count()
    assert n == GOLDEN_SPEC.n_days
    assert golden_calendar.select("cal_date").distinct().count() == n
    assert golden_calendar.where(F.col("rel_day") == "Data atual").count() == 1


def _python_attrs(d: dt.date, fs: int) -> tuple:
    iso_y, iso_w, iso_d = d.isocalendar()
    m, y = d.month, d.year
    fmn = (m - fs) % 12 + 1
    fy = f"{y}-{y + 1}" if m >= fs else f"{y - 1}-{y}"
    q = (m - 1) // 3 + 1
    return (y, d.day, m, PT_BR_MONTHS[m - 1], PT_BR_MONTHS[m - 1][:3],
            f"{PT_BR_MONTHS[m - 1][:3]}/{y % 100:02d}", y * 100 + m, q, y * 100 + q,
            f"T{q}-{y}", iso_d, PT_BR_WEEKDAYS[iso_d - 1], PT_BR_WEEKDAYS[iso_d - 1][:3], iso_w,
            iso_y, iso_y * 100 + iso_w, f"S{iso_w:02d}-{iso_y}", int(iso_d >= 6), fy, fmn,
            f"T{(fmn + 2) // 3}")


EXHAUSTIVE_COLS = ["year_num", "day_of_month", "month_num", "month_name", "month_abbr",
                   "year_month_label", "year_month_key", "quarter_num", "year_quarter_key",
                   "year_quarter_label", "weekday_num", "weekday_name", "weekday_abbr",
                   "iso_week", "iso_year", "iso_week_key", "iso_week_label", "is_weekend",
                   "fiscal_year_label", "fiscal_month_num", "fiscal_quarter_label"]


def test_every_day_1900_2100_matches_python(spark):
    spec = CalendarSpec(start=dt.date(1900, 1, 1), end_date=dt.date(2100, 12, 31),
                        as_of=dt.date(2024, 3, 31), fiscal_start_month=4)
    rows = build_calendar(spark, spec).select("cal_date", *EXHAUSTIVE_COLS).collect()
    assert len(rows) == spec.n_days
    bad = [r for r in rows if tuple(r)[1:] != _python_attrs(r.cal_date, 4)]
    assert not bad[:5]


@pytest.mark.parametrize("fs", range(1, 13))
def test_fiscal_columns_for_every_start_month(spark, fs):
    spec = CalendarSpec(start=dt.date(2019, 1, 1), end_date=dt.date(2026, 12, 31),
                        as_of=dt.date(2024, 3, 31), fiscal_start_month=fs)
    rows = build_calendar(spark, spec).select(
        "cal_date", "fiscal_year_label", "fiscal_month_num", "fiscal_quarter_label").collect()
    for r in rows:
        assert tuple(r)[1:] == _python_attrs(r.cal_date, fs)[-3:], (fs, r.cal_date)


def test_null_dates_give_null_attributes(spark):
    df = spark.createDataFrame([(None,), (dt.date(2024, 1, 7),)], "d date")
    d = F.col("d")
    out = df.select(D.is_weekend(d).alias("w"), D.is_holiday(d, F.lit(None)).alias("h"),
                    D.rel_day(d, dt.date(2024, 1, 7)).alias("r"),
                    D.fiscal_year_label(d, 4).alias("f"), D.iso_week_label(d).alias("l")
                    ).collect()
    assert tuple(out[0]) == (None, None, None, None, None)
    assert tuple(out[1]) == (1, 0, "Data atual", "2023-2024", "S01-2024")


def test_invalid_parameters_fail_before_building(spark):
    with pytest.raises(ValueError):
        build_calendar(spark, CalendarSpec(start=dt.date(2030, 1, 1), as_of=dt.date(2024, 1, 1),
                                           years_ahead=0))
    for fs in (0, 13):
        with pytest.raises(ValueError):
            build_calendar(spark, GOLDEN_SPEC.with_(fiscal_start_month=fs))


def test_start_equals_end_gives_one_row(spark):
    spec = CalendarSpec(start=dt.date(2024, 2, 29), end_date=dt.date(2024, 2, 29),
                        as_of=dt.date(2024, 2, 29))
    rows = build_calendar(spark, spec).collect()
    assert len(rows) == 1 and rows[0].rel_day == "Data atual"


def test_as_of_before_start_has_no_current_day(spark):
    spec = CalendarSpec(start=dt.date(2024, 1, 1), end_date=dt.date(2024, 12, 31),
                        as_of=dt.date(2023, 6, 1))
    assert build_calendar(spark, spec).where(F.col("rel_day") == "Data atual").count() == 0
