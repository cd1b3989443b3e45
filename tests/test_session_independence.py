"""Results do not depend on the session time zone, ANSI mode or name case rules."""

from __future__ import annotations

import datetime as dt

import pytest

from calendula.jobs import attributes
from calendula.plans.dimension import build_calendar
from calendula.spec import CalendarSpec

SPEC = CalendarSpec(start=dt.date(2023, 12, 25), end_date=dt.date(2025, 1, 10),
                    as_of=dt.date(2024, 3, 31), fiscal_start_month=4)


@pytest.mark.parametrize("conf", [
    {"spark.sql.session.timeZone": "America/Sao_Paulo"},
    {"spark.sql.session.timeZone": "Asia/Tokyo"},
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.caseSensitive": "true"},
])
def test_same_output_under_other_settings(spark, sf001, conf):
    base_cal = sorted(tuple(r) for r in build_calendar(spark, SPEC).collect())
    base_ev = sorted(tuple(r) for r in attributes.enrich_events(spark, sf001).collect())
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        assert sorted(tuple(r) for r in build_calendar(spark, SPEC).collect()) == base_cal
        assert sorted(tuple(r) for r in attributes.enrich_events(spark, sf001).collect()) == base_ev
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
