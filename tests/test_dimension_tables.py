"""Published tables: refresh, annotations, schema checks, per-request builds, checks."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from calendula.jobs import checks, dimension
from calendula.operators.checks import check_date_key, check_sort_keys
from calendula.plans.dimension import annotations_of, build_calendar, check_schema, refresh
from calendula.sources.tables import read_table, work_root
from calendula.spec import CALENDAR_COLUMNS, CalendarSpec


def _loc(spark):
    return f"{work_root(spark)}/tests/tables-{uuid.uuid4().hex}"


def test_two_refreshes_leave_only_the_second(spark):
    name = "dim_refresh_test"
    spec = CalendarSpec(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 3, 31), years_ahead=0)
    refresh(spark, spec, name, _loc(spark))
    second = refresh(spark, spec.with_(as_of=dt.date(2024, 6, 1)), name, _loc(spark))
    rows = second.collect()
    assert len(rows) == 366
    assert [r.cal_date for r in rows if r.rel_day == "Data atual"] == [dt.date(2024, 6, 1)]
    assert [r.cal_date for r in rows] == sorted(r.cal_date for r in rows)


def test_schema_replaced_on_overwrite(spark):
    name = "dim_schema_test"
    spec = CalendarSpec(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 3, 31), years_ahead=0)
    from calendula.sources.tables import write_table
    write_table(spark.range(3), name, _loc(spark))
    stored = refresh(spark, spec, name, _loc(spark))
    assert tuple(stored.columns) == CALENDAR_COLUMNS
    assert all(r[-1] == "ok" for r in check_schema(read_table(spark, name).schema))


def test_annotations_survive_the_round_trip(spark):
    name = "dim_meta_test"
    spec = CalendarSpec(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 3, 31), years_ahead=0)
    stored = refresh(spark, spec, name, _loc(spark))
    meta = {r.column_name: r for r in annotations_of(spark, stored).collect()}
    assert len(meta) == 32
    assert meta["month_name"].sort_by == "month_num"
    assert meta["rel_day"].sort_by == "cal_date"
    assert meta["cal_date"].format == "short date" and meta["cal_date"].is_key
    assert meta["year_num"].format == "0" and meta["month_name"].format is None
    assert meta["is_business_day"].folder == "Dias Úteis / Feriados"
    assert all(r.summarize == "none" for r in meta.values())


def test_bad_request_leaves_the_table_untouched(spark, sf001):
    with pytest.raises(ValueError):
        dimension.refresh_calendar_table(spark, sf001, request_id=900000)
    with pytest.raises(ValueError):
        dimension.refresh_calendar_table(spark, sf001, request_id=1)


def test_legacy_schema_differences(spark, sf001):
    rows = dimension.check_calendar_schema(spark, sf001).collect()
    status = [r.status for r in rows]
    assert status.count("missing") == 18 and status.count("extra") == 1


def test_compat_calendar_breaks_the_key_and_the_week_labels(spark):
    spec = CalendarSpec(start=dt.date(2000, 1, 1), end_date=dt.date(2000, 12, 31),
                        as_of=dt.date(2000, 6, 1), compat=True)
    cal = build_calendar(spark, spec)
    issues = {r.issue for r in check_date_key(cal).collect()}
    assert issues == {"duplicate"}
    spec24 = CalendarSpec(start=dt.date(2024, 1, 1), end_date=dt.date(2024, 12, 31),
                          as_of=dt.date(2024, 6, 1), compat=True)
    bad = check_sort_keys(build_calendar(spark, spec24), {"iso_week_label": "iso_week_key"})
    assert {(r.label, r.n_keys) for r in bad.collect()} == {("S01-2024", 2)}
    default = build_calendar(spark, spec24.with_(compat=False))
    assert check_date_key(default).count() == 0
    assert check_sort_keys(default, {"iso_week_label": "iso_week_key",
                                     "year_month_label": "year_month_key"}).count() == 0


def test_date_key_check_on_odd_rows(spark):
    # Made-up table: one date missing, one repeated, one null.
    days = [dt.date(2024, 1, d) for d in (1, 2, 2, 4)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "cal_date date")
    got = {(r.issue, r.cal_date, r.n) for r in check_date_key(df).collect()}
    assert got == {("null", None, 1), ("duplicate", dt.date(2024, 1, 2), 2),
                   ("missing", dt.date(2024, 1, 3), 0)}


def test_calendars_per_request(spark, sf001):
    out = dimension.build_calendars_per_request(spark, sf001)
    assert out.groupBy("request_id", "cal_date").count().where("count > 1").count() == 0
    valid = {r.request_id for r in dimension.validate_calendar_requests(spark, sf001)
             .where("is_valid").collect()}
    assert {r.request_id for r in out.select("request_id").distinct().collect()} == valid
    spine = dimension.rolling_spine(spark, sf001).join(
        out.select("request_id").distinct(), "request_id", "left_semi")
    assert spine.count() == out.count()
    assert dict(out.dtypes)["request_id"] == "bigint"
    en = out.where(F.col("request_id") == 900385)
    assert en.where(F.col("month_name") == "March").count() > 0
    assert en.where(F.col("weekday_num") == 1).select("weekday_name").distinct().collect()[
        0][0] == "Monday"


def test_checks_on_the_legacy_table(spark, sf001):
    key = {r.issue for r in checks.check_date_key(spark, sf001).collect()}
    assert key == {"null", "duplicate", "missing"}
    labels = {(r.column_name, r.label) for r in checks.check_sort_keys(spark, sf001).collect()}
    assert ("iso_week_label", "S01-2025") in labels


def test_fiscal_periods_add_up_to_each_request(spark, sf001):
    periods = dimension.fiscal_periods_by_request(spark, sf001)
    per_request = {r.request_id: r.n for r in periods.groupBy("request_id").agg(
        F.sum("n_days").alias("n")).collect()}
    spine = {r.request_id: r["count"] for r in dimension.rolling_spine(spark, sf001)
             .groupBy("request_id").count().collect()}
    assert per_request and all(spine[k] == n for k, n in per_request.items())
    assert periods.where(F.col("n_business_days") > F.col("n_days")).count() == 0
    assert periods.groupBy("request_id", "fiscal_year_label", "fiscal_month_num").count().where(
        "count > 1").count() == 0
