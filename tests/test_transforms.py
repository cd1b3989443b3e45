"""Attribute families as transforms, label ordering and the fact join's plan shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from calendula.operators.attach import attach_calendar
from calendula.operators.holidays import default_holiday_lookup, holiday_calendar
from calendula.operators.transforms import (
    with_civil, with_fiscal, with_relative, with_week, with_workdays,
)
from calendula.plans.dimension import annotate, build_calendar, order_by_label
from calendula.spec import CalendarSpec

SPEC = CalendarSpec(start=dt.date(2024, 1, 1), end_date=dt.date(2024, 12, 31),
                    as_of=dt.date(2024, 3, 31), fiscal_start_month=4)


def test_transforms_equal_the_built_dimension(spark):
    cal = build_calendar(spark, SPEC)
    ts = spark.createDataFrame([(dt.datetime(2024, m, d, 23, 59, 59),)
                                for m in range(1, 13) for d in (1, 15, 28)], "t timestamp_ntz")
    lookup = default_holiday_lookup(spark, 2024, 2024)
    out = (ts.transform(with_civil, "t", SPEC).transform(with_week, "t", SPEC)
             .transform(with_relative, "t", SPEC).transform(with_fiscal, "t", SPEC)
             .transform(with_workdays, "t", SPEC, lookup, SPEC.n_days)
             .withColumn("cal_date", F.to_date("t")))
    cols = [c for c in cal.columns if c != "cal_date"]
    joined = out.join(cal, "cal_date")
    for c in cols:
        assert joined.where(~out[c].eqNullSafe(cal[c])).count() == 0, c
    assert out.count() == 36


def test_holiday_calendar_has_19_default_holidays_a_year(spark):
    h = holiday_calendar(spark, 2023, 2025)
    assert h.count() == 57


def test_month_labels_sort_by_their_key(spark):
    cal = annotate(build_calendar(spark, SPEC)).select("month_name", "month_num").distinct()
    names = [r.month_name for r in order_by_label(cal, "month_name").collect()]
    assert names[:3] == ["Janeiro", "Fevereiro", "Março"]


def test_fact_join_is_a_broadcast_and_keeps_rows(spark):
    facts = spark.range(1000).select(
        F.date_add(F.lit(dt.date(2023, 12, 1)), (F.col("id") % 500).cast("int")).alias("d"))
    lookup = default_holiday_lookup(spark, 2024, 2024)
    out = attach_calendar(facts, "d", SPEC, lookup, ["holiday_name", "is_business_day"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BatchEvalPython" not in plan
    assert out.count() == 1000
    assert out.where(F.col("d") < dt.date(2024, 1, 1)).where(
        F.col("is_business_day").isNotNull()).count() == 0


def test_null_and_late_evening_facts(spark):
    rows = [(None,), (dt.datetime(2024, 3, 29, 23, 59, 59),), (dt.datetime(2024, 3, 30, 0, 0),)]
    facts = spark.createDataFrame(rows, "t timestamp_ntz")
    lookup = default_holiday_lookup(spark, 2024, 2024)
    out = attach_calendar(facts, "t", SPEC, lookup, ["holiday_name", "is_holiday",
                                                     "is_business_day", "rel_day"]).collect()
    by_t = {r.t: r for r in out}
    assert len(out) == 3
    assert (by_t[None].holiday_name, by_t[None].is_holiday, by_t[None].is_business_day) == (
        None, None, None)
    good_friday = by_t[dt.datetime(2024, 3, 29, 23, 59, 59)]
    assert good_friday.cal_date == dt.date(2024, 3, 29)
    assert good_friday.holiday_name == "Sexta-feira Santa" and good_friday.is_business_day == 0
    assert by_t[dt.datetime(2024, 3, 30, 0, 0)].holiday_name is None


def test_regional_lookup_matches_null_regions_to_national_rows(spark):
    from calendula.operators.attach import with_holidays
    lookup = spark.createDataFrame(
        [(None, dt.date(2024, 1, 1), "Nacional"), ("R01", dt.date(2024, 1, 1), "Regional")],
        "region_code string, cal_date date, holiday_name string")
    facts = spark.createDataFrame([(None, dt.date(2024, 1, 1)), ("R01", dt.date(2024, 1, 1)),
                                   ("R02", dt.date(2024, 1, 1))], "r string, d date")
    got = {r.r: r.holiday_name for r in with_holidays(facts, "d", lookup, 10, "r").collect()}
    assert got == {None: "Nacional", "R01": "Regional", "R02": None}
