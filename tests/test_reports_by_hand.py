"""Reports over small tables whose results were worked out by hand.

All rows are made up.  29 March 2024 (a Friday) is a national holiday, 4 March (a Monday)
one of region R01 alone.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter

from calendula.jobs import checks, periods, postings, tickets
from calendula.sources.tables import SCHEMAS, table_path

RULES = [
    {"rule_id": 1, "holiday_name": "Spring", "rule_kind": "fixed", "month": 3, "day": 29},
    {"rule_id": 2, "region_code": "R01", "holiday_name": "Fair", "rule_kind": "fixed", "month": 3, "day": 4},
]


def day(month: int, number: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, month, number, hour)


def posting(key: int, posted: dt.datetime, arrived: dt.datetime | None = None, **more) -> dict:
    return {"posting_id": key, "posted_at": posted, "ingested_at": arrived or posted,
            "entity_code": "E1", "currency": "BRL", "doc_type": "INV", "amount": 1.0} | more


@pytest.fixture
def folder(spark, tmp_path):
    def write(**tables) -> str:
        for name, rows in ({"holiday_rules": RULES} | tables).items():
            schema = SCHEMAS[name]
            values = [tuple(row.get(column) for column in schema.names) for row in rows]
            spark.createDataFrame(values, schema).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)
    return write


def rows_of(df, *order) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*order).collect()]


def test_value_dates_roll_over_weekends_and_regional_holidays(spark, folder):
    root = folder(postings=[
        posting(1, day(3, 1), value_date=dt.date(2024, 3, 2), region_code=" r01"),
        posting(2, day(3, 1), value_date=dt.date(2024, 3, 2)),
        posting(3, day(3, 6), value_date=dt.date(2024, 3, 4))])  # settled before it was posted
    rolled = postings.next_business_day_roll(spark, root).drop("value_date")
    assert rows_of(rolled, "posting_id") == [
        (1, dt.date(2024, 3, 5), True, 1), (2, dt.date(2024, 3, 4), True, 1),
        (3, dt.date(2024, 3, 4), False, 0)]


def test_idle_days_between_postings(spark, folder):
    root = folder(postings=[posting(1, day(3, 1)), posting(2, day(3, 6)), posting(3, day(3, 8))])
    assert rows_of(postings.idle_business_days_by_entity(spark, root), "entity_code") == [
        ("E1", None, 6, 3, 3, 2)]


def test_late_deliveries_and_restated_months(spark, folder):
    root = folder(postings=[
        posting(1, day(3, 8), amount=10.0), posting(1, day(3, 8), day(4, 5), amount=12.0),
        posting(2, day(3, 11), day(4, 3, 23), amount=6.0),  # on the closing day itself
        posting(3, day(3, 12), day(4, 4), amount=5.0),
        posting(4, day(3, 13), amount=7.0), posting(4, day(4, 9), day(4, 10), amount=7.0)])
    assert rows_of(postings.late_postings_by_period(spark, root), "fiscal_year_label") == [
        ("2023-2024", 12, 5, 2, 1, 2), ("2024-2025", 1, 1, 0, 0, None)]
    restated = periods.fiscal_month_restatements(spark, root).drop(
        "fiscal_year_label", "fiscal_month_num", "currency")
    assert rows_of(restated, "year_month_key") == [
        (202403, dt.date(2024, 4, 3), 3, 3, 23.0, 23.0, 1, 1),
        (202404, dt.date(2024, 5, 3), 1, 1, 7.0, 7.0, 0, 0)]


def test_restatements_hold_no_table_of_postings_in_memory(spark, folder):
    moved = posting(1, day(3, 8), day(4, 5), amount=10.0, currency="usd ")
    root = folder(postings=[posting(1, day(3, 8), amount=10.0), posting(1, day(3, 8), amount=10.0), moved, moved,
                            posting(2, day(3, 8), amount=None), posting(2, day(3, 8), day(4, 8), amount=2.0)])
    restated = periods.fiscal_month_restatements(spark, root)
    assert rows_of(restated.select("currency", "n_at_close", "n_now", "amount_at_close", "amount_now", "n_added", "n_changed"), "currency") == [
        ("BRL", 2, 1, 10.0, 2.0, 0, 1), ("USD", 0, 1, 0.0, 10.0, 1, 0)]
    plan = restated._jdf.queryExecution().executedPlan().toString()
    assert "posting_id" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*posting_id", plan)


def test_quarantine_writes_both_tables_without_a_sort(spark, folder, monkeypatch):
    def sorts(*_):
        raise AssertionError("a partitioned write sorts all rows of a task in memory")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    root = folder(postings=[posting(1, day(3, 1)), posting(1, day(3, 1)), posting(2, day(3, 1), amount=None, currency="GBP")])
    found = checks.quarantine_postings(spark, root, clean="by_hand_clean", quarantine="by_hand_quarantine")
    assert rows_of(found.select("posting_id", "reasons", "is_quarantined"), "posting_id") == [
        (1, [], False), (1, [], False), (2, ["bad_currency", "no_amount"], True)]
    assert rows_of(spark.table("by_hand_clean").select("posting_id", "reasons"), "posting_id") == [(1, []), (1, [])]
    assert rows_of(spark.table("by_hand_quarantine").select("posting_id", "reasons"), "posting_id") == [(2, ["bad_currency", "no_amount"])]


def test_months_compare_at_the_same_business_day(spark, folder):
    root = folder(postings=[
        posting(1, day(2, 29), amount=3.0), posting(2, day(3, 2), amount=5.0),
        posting(3, day(3, 30), amount=2.0),  # a Saturday after the month's last business day
        posting(4, day(4, 30), amount=1.0)])
    found = {(r.year_month_key, r.bd_of_month): (r.cal_date.day, r.n_mtd, r.mtd_amount, r.prior_mtd_amount)
             for r in periods.month_to_date_by_business_day(spark, root).collect()}
    assert len(found) == 21 + 20 + 22
    assert found[202402, 21] == (29, 1, 3.0, None)
    assert found[202403, 1] == (1, 0, 0.0, 0.0)
    assert found[202403, 2] == (4, 1, 5.0, 0.0)
    assert found[202403, 20] == (28, 2, 7.0, 0.0)
    assert found[202404, 19] == (25, 0, 0.0, 5.0)
    assert found[202404, 22] == (30, 1, 1.0, 7.0)


def test_business_days_between_needs_an_order(spark, folder):
    root = folder(postings=[
        posting(1, day(3, 1), day(3, 5), region_code="R01"), posting(2, day(3, 1), day(3, 5), region_code="R99"),
        posting(3, day(3, 1), day(3, 3)), posting(4, day(3, 5), day(3, 1)), posting(5, None, day(3, 1))])
    assert [r[-1] for r in rows_of(periods.booking_delay(spark, root), "posting_id")] == [1, 2, 0, None, None]


def test_due_dates_and_backlog(spark, folder):
    ticket = {"entity_code": "E1", "status": "closed"}
    root = folder(work_tickets=[
        ticket | {"ticket_id": 1, "priority": "P1", "sla_business_days": 1, "opened_at": day(3, 28), "closed_at": day(4, 1)},
        ticket | {"ticket_id": 2, "priority": "p2", "sla_business_days": 2, "opened_at": day(3, 2), "closed_at": day(3, 7),
                  "region_code": "R01"}])
    due = tickets.ticket_due_dates(spark, root).select("ticket_id", "due_date", "is_late")
    assert rows_of(due, "ticket_id") == [(1, dt.date(2024, 4, 1), False), (2, dt.date(2024, 3, 6), True)]
    assert rows_of(tickets.ticket_backlog_by_business_day(spark, root), "cal_date") == [
        (dt.date(2024, 3, 4), "P2", 1, 0), (dt.date(2024, 3, 5), "P2", 1, 0),
        (dt.date(2024, 3, 6), "P2", 1, 0), (dt.date(2024, 3, 28), "P1", 1, 1)]


def test_revenue_is_earned_from_order_to_shipment(spark, folder):
    date = dt.datetime
    root = folder(
        orders=[{"o_orderkey": 1, "o_orderdate": date(1998, 3, 30)},
                {"o_orderkey": 2, "o_orderdate": date(1998, 1, 31)}],  # a Saturday, shipped on Sunday
        lineitem=[{"l_orderkey": key, "l_extendedprice": price, "l_discount": 0.5, "l_shipdate": shipped}
                  for key, price, shipped in [(1, 160.0, date(1998, 4, 2)), (2, 20.0, date(1998, 2, 1)),
                                              (1, 40.0, date(1998, 3, 2)), (9, 6.0, date(1998, 4, 2))]])
    assert rows_of(periods.accrue_revenue_by_fiscal_month(spark, root), "fiscal_year_label", "fiscal_month_num") == [
        (None, None, 1, 3.0), ("1997-1998", 11, 1, 10.0), ("1997-1998", 12, 2, 60.0), ("1998-1999", 1, 1, 40.0)]
