"""Holiday rules: Easter, rule expansion, regional collapsing and lookups."""

from __future__ import annotations

import datetime as dt

from dateutil.easter import easter as python_easter
from pyspark.sql import functions as F

from calendula.functions.dates import compat_easter_sunday, with_easter
from calendula.operators import holidays as H
from calendula.plans.dimension import build_calendar
from calendula.sources.tables import SCHEMAS
from calendula.spec import CalendarSpec

# Legacy-rule Easter dates worked out by hand from the formula.
COMPAT_EASTER = {1995: "04-23", 1996: "04-07", 1997: "03-30", 1998: "04-19", 1999: "04-04",
                 2000: "04-23", 2001: "04-15", 2020: "04-12", 2021: "04-04", 2022: "04-24",
                 2023: "04-09", 2024: "03-31", 2025: "04-20", 2026: "04-12", 2027: "03-28",
                 2028: "04-16", 2029: "04-08", 2030: "04-28", 2031: "04-13", 2032: "04-04"}


def test_easter_matches_dateutil_1583_4099(spark):
    years = spark.range(1583, 4100).select(F.col("id").cast("int").alias("y"))
    rows = with_easter(years, "y", "e").collect()
    assert len(rows) == 4099 - 1583 + 1
    assert all(r.e == python_easter(r.y) for r in rows)
    assert all(r.e.weekday() == 6 and dt.date(r.y, 3, 22) <= r.e <= dt.date(r.y, 4, 25)
               for r in rows)


def test_compat_easter_table(spark):
    years = spark.createDataFrame([(y,) for y in COMPAT_EASTER], "y int")
    got = {r.y: r.e for r in years.select("y", compat_easter_sunday(F.col("y")).alias("e"))
           .collect()}
    for y, md in COMPAT_EASTER.items():
        assert got[y] == dt.date.fromisoformat(f"{y}-{md}"), y


def _rules(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["holiday_rules"])


# Made-up rules for the test, with the odd rows the real table can hold.
ODD_RULES = [
    (1, None, "Ano Novo", "fixed", 1, 1, None, None, None),
    (2, "R01", "Dia Local", "fixed", 4, 21, None, None, None),
    (3, "r01 ", " dia local ", "FIXED", 4, 21, None, None, None),
    (4, "R02", "Dia Bissexto", "fixed", 2, 29, None, None, None),
    (5, "R02", "Dia Inválido", "fixed", 4, 31, None, None, None),
    (6, "R02", "Mês 13", "fixed", 13, 1, None, None, None),
    (7, "R03", "Sem Data", "fixed", None, None, None, None, None),
    (8, None, "Paixão", "Easter ", None, None, -2, None, None),
    (9, "R03", "Sem Deslocamento", "easter", None, None, None, None, None),
    (10, "R01", "Só 2023", "fixed", 7, 1, None, 2023, 2023),
    (11, None, "Tiradentes", "fixed", 4, 21, None, None, 2024),
]


def test_fixed_rules_skip_impossible_dates(spark):
    rows = H.fixed_holidays(_rules(spark, ODD_RULES), 2023, 2025).collect()
    by_rule = {}
    for r in rows:
        by_rule.setdefault(r.rule_id, []).append(r.cal_date)
    assert sorted(by_rule[4]) == [dt.date(2024, 2, 29)]
    assert 5 not in by_rule and 6 not in by_rule and 7 not in by_rule
    assert by_rule[10] == [dt.date(2023, 7, 1)]
    assert len(by_rule[11]) == 2
    assert {r.holiday_name for r in rows if r.rule_id == 3} == {"dia local"}


def test_moveable_rules_use_easter(spark):
    rows = H.moveable_holidays(_rules(spark, ODD_RULES), 2023, 2024).collect()
    assert {(r.rule_id, r.year, r.cal_date) for r in rows} == {
        (8, 2023, dt.date(2023, 4, 7)), (8, 2024, dt.date(2024, 3, 29))}


def test_regional_calendar_collapses_respellings(spark):
    regional = H.regional_holiday_calendar(_rules(spark, ODD_RULES), 2024, 2024)
    r01 = regional.where((F.col("region_code") == "R01")
                         & (F.col("cal_date") == dt.date(2024, 4, 21))).collect()
    names = sorted(r.holiday_name for r in r01)
    assert names == ["Dia Local", "Tiradentes"]
    assert [r.rule_ids for r in r01 if r.holiday_name == "Dia Local"] == [[2, 3]]
    # national rules reach every region and the national calendar itself
    new_year = regional.where(F.col("cal_date") == dt.date(2024, 1, 1)).select(
        "region_code").collect()
    assert {r.region_code for r in new_year} == {None, "R01", "R02", "R03"}


def test_lookup_has_one_row_per_region_and_date(spark):
    lk = H.regional_holiday_lookup(_rules(spark, ODD_RULES), 2024, 2024)
    assert lk.groupBy("region_code", "cal_date").count().where("count > 1").count() == 0
    row = lk.where((F.col("region_code") == "R01")
                   & (F.col("cal_date") == dt.date(2024, 4, 21))).first()
    assert row.holiday_name == "Dia Local / Tiradentes" and row.n_holidays == 2


def test_years_from_a_table_limit_the_expansion(spark):
    years = spark.createDataFrame([(1900,), (2024,), (2199,)], "y int")
    lk = H.regional_holiday_lookup(_rules(spark, ODD_RULES), years=years)
    assert {r[0] for r in lk.select(F.year("cal_date")).distinct().collect()} == {
        1900, 2024, 2199}


def test_default_totals_per_year(spark):
    spec = CalendarSpec(start=dt.date(1995, 1, 1), end_date=dt.date(2030, 12, 31),
                        as_of=dt.date(2024, 3, 31))
    cal = build_calendar(spark, spec)
    per_year = {r.y: r for r in cal.groupBy(F.col("year_num").alias("y")).agg(
        F.count("*").alias("days"), F.sum("is_holiday").alias("hol"),
        F.sum("is_weekend").alias("wkd"), F.sum("is_business_day").alias("bd")).collect()}
    expected = {1995: (365, 19, 105, 246), 1998: (365, 19, 104, 245),
                2000: (366, 18, 106, 247), 2024: (366, 19, 104, 248),
                2030: (365, 18, 104, 247)}
    for y, e in expected.items():
        r = per_year[y]
        assert (r.days, r.hol, r.wkd, r.bd) == e, y
    first = cal.where(F.col("year_num") <= 2001)
    assert first.count() == 2557 and first.where("is_holiday = 1").count() == 132


def test_empty_holiday_table_means_no_holidays(spark):
    spec = CalendarSpec(start=dt.date(2024, 1, 1), end_date=dt.date(2024, 12, 31),
                        as_of=dt.date(2024, 6, 1))
    empty = H.holiday_table(spark, [])
    cal = build_calendar(spark, spec, empty)
    assert cal.agg(F.max("is_holiday")).first()[0] == 0
