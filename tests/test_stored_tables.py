"""Replacing catalog tables and correcting stored parts, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from calendula.operators.restate import restate_for_feed
from calendula.plans.dimension import build_calendar, migrate
from calendula.plans.partitioned import PartitionedTable
from calendula.sources import tables
from calendula.sources.tables import new_run_folder, read_table, register_table
from calendula.spec import CALENDAR_COLUMNS, CalendarSpec

AS_OF = dt.date(2024, 3, 31)


@pytest.fixture(params=["{}", "default.{}", "spark_catalog.default.{}"])
def published(request, spark):
    """A managed table with gaps, a repeated row and a null date."""
    name = request.param.format(f"old_calendar_{uuid.uuid4().hex[:8]}")
    rows = [(dt.date(2023, 12, 30), "x"), (dt.date(2024, 1, 5), "y"), (dt.date(2024, 1, 5), "y"), (None, "z")]
    spark.createDataFrame(rows, "cal_date date, note string").write.saveAsTable(name)
    return name


def test_migration_replaces_data_and_schema(spark, published):
    found = migrate(spark, published, AS_OF, 7, "orc")
    spec = CalendarSpec(start=dt.date(2023, 12, 30), end_date=dt.date(2024, 1, 5), as_of=AS_OF, fiscal_start_month=7)
    assert found.columns == list(CALENDAR_COLUMNS)
    assert found.collect() == sorted(build_calendar(spark, spec).collect(), key=lambda r: r.cal_date)
    assert spark.sql(f"DESCRIBE EXTENDED {published}").where("col_name = 'Provider'").first().data_type.lower() == "orc"


@pytest.mark.parametrize("failure", ["format", "fiscal start", "rename"])
def test_a_failed_migration_leaves_the_old_table(spark, published, failure, monkeypatch):
    if failure == "rename":
        rename, calls = tables.rename_table, []

        def fails_half_way(spark, old, new):
            calls.append(new)
            if len(calls) == 2:
                raise RuntimeError("stopped between the two names")
            rename(spark, old, new)

        monkeypatch.setattr(tables, "rename_table", fails_half_way)
    with pytest.raises(Exception):
        migrate(spark, published, AS_OF, 13 if failure == "fiscal start" else 4, "no-such-format" if failure == "format" else "parquet")
    assert read_table(spark, published).columns == ["cal_date", "note"] and read_table(spark, published).count() == 4


def test_a_table_without_dates_and_a_bad_name_fail(spark):
    name = f"dateless_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(None,)], "cal_date date").write.saveAsTable(name)
    with pytest.raises(ValueError):
        migrate(spark, name, AS_OF)
    with pytest.raises(ValueError):
        migrate(spark, "a.b.c.d", AS_OF)
    assert read_table(spark, name).count() == 1


def test_external_tables_are_repointed_and_keep_their_files(spark):
    name, folder = f"external_{uuid.uuid4().hex[:8]}", new_run_folder(spark, "external")
    for version in (1, 2):
        spark.range(version).write.parquet(f"{folder}/{version}")
        register_table(spark, name, f"{folder}/{version}")
    assert read_table(spark, name).count() == 2 and spark.read.parquet(f"{folder}/1").count() == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(f"{name}_")]


def test_only_months_with_new_holidays_are_written_again(spark):
    day = lambda m, d: dt.date(2024, m, d)
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "R01", day(1, 10), None, 0, 1), (2, " r01", day(1, 10), None, 0, 1), (3, "R02", day(1, 10), None, 0, 1), (4, None, day(2, 3), None, 0, 0),
            (5, "R01", day(2, 3), "Known", 1, 0), (6, "R01", day(3, 4), None, 0, 1), (7, "R01", None, None, None, None)]
    postings = spark.createDataFrame([(i, at, r, d, h, f, b, d and d.year * 100 + d.month) for i, r, d, h, f, b in rows],
                                     "posting_id long, ingested_at timestamp_ntz, region_code string, posting_date date, holiday_name string, is_holiday int, is_business_day int, year_month_key int")
    feed = spark.createDataFrame([(1, "r01 ", " City day", dt.datetime(2024, 1, 10), None, "a", at), (1, "r01 ", " City day", dt.datetime(2024, 1, 10), None, "a", at),
                                  (2, None, "Saturday off", dt.datetime(2024, 2, 3), None, "a", at), (3, "R01", "CITY DAY", dt.datetime(2024, 1, 10), None, "b", at),
                                  (4, None, None, dt.datetime(2024, 3, 4), None, "b", at), (5, "R09", "Elsewhere", dt.datetime(2024, 3, 4), None, "b", at)],
                                 "feed_row_id long, region_code string, holiday_name string, holiday_ts timestamp_ntz, rule_id long, source string, received_at timestamp_ntz")
    folder = new_run_folder(spark, "restate-test")
    table = PartitionedTable(spark, f"{folder}/t", "year_month_key")
    table.write(postings)
    before, first = table.paths(), {r.posting_id: r for r in table.read().collect()}
    span = dt.date(2015, 1, 1), dt.date(2030, 12, 31)
    found = {r.posting_id: (r.region, r.new_holidays, r.was_business_day) for r in restate_for_feed(table, feed, f"{folder}/1", *span).collect()}
    assert found == {1: ("R01", ["CITY DAY"], 1), 2: ("R01", ["CITY DAY"], 1), 4: (None, ["SATURDAY OFF"], 0)}
    after = table.paths()
    assert {m for m in after if after[m] != before[m]} == {202401, 202402}
    now = {r.posting_id: r for r in table.read().collect()}
    assert now[4].holiday_name == "Saturday off" and [(now[i].is_holiday, now[i].is_business_day) for i in (1, 2, 4)] == [(1, 0)] * 3
    assert all(now[i] == first[i] for i in (3, 5, 6, 7)) and len(now) == 7
    assert restate_for_feed(table, feed, f"{folder}/2", *span).count() == 0 and table.paths() == after
