"""Reports and tables whose values are known beforehand."""

from __future__ import annotations

import uuid

import pytest

from calendula.jobs import postings, stats
from calendula.plans.dimension import order_by_label
from calendula.sources.tables import read_table, work_root, write_table


def test_month_close_calendar_covers_192_months(spark, sf001):
    months = sorted(r.year_month_key for r in postings.month_close_calendar(spark, sf001).collect())
    assert (len(months), months[0], months[-1]) == (192, 201501, 203012)


def test_postings_without_region_have_a_forecast(spark, sf001):
    rows = stats.forecast_daily_postings(spark, sf001).where("region is null").collect()
    assert sum(r.predicted_postings for r in rows) > 0


def test_a_managed_table_is_replaced_and_its_rows_stay(spark):
    name = f"replaced_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.saveAsTable(name)
    write_table(spark.sql("SELECT 'a' AS label"), name, f"{work_root(spark)}/tests")
    assert [tuple(r) for r in read_table(spark, name).collect()] == [("a",)]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_replaced_")]
    assert len(kept) == 1 and spark.table(kept[0]).count() == 3


def test_labels_need_their_key(spark):
    with pytest.raises(ValueError, match="month_num"):
        order_by_label(spark.sql("SELECT 'Janeiro' AS month_name"), "month_name")
