"""Sketches, rhythms, level shifts and stored current postings, against counts worked out another way."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import numpy as np
import pytest

from calendula.jobs import activity, postings
from calendula.jobs.common import CURRENT_TABLE
from calendula.operators.sketches import daily_sketches, distinct_in_periods
from calendula.operators.sweep import monthly_peaks
from reference import duck


def test_distinct_entities_of_any_period(spark, sf01):
    found = {(r.first_day, r.last_day): r.n_entities_est for r in activity.active_entities_by_period(spark, sf01).collect()}
    true = duck(sf01).execute(activity.ACTIVE_ENTITIES_BY_PERIOD_SQL).fetchall()
    assert found.keys() == {(a, b) for a, b, _ in true} and len(true) == 3 * 3165
    assert max(abs(found[a, b] - n) / max(n, 1) for a, b, n in true) < 0.05


def test_blocks_cover_each_day_once(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = spark.createDataFrame([(day(n), n) for n in range(70)], "d date, v int")
    rng = random.Random(2)
    periods = [(day(a), day(a + rng.randrange(80))) for a in range(-9, 60)] + [(day(5), day(4)), (day(0), day(0)), (day(0), day(0))]
    found = distinct_in_periods(daily_sketches(rows, "d", "v"), spark.createDataFrame(periods, "first_day date, last_day date")).collect()
    assert len(found) == len(set(periods))
    assert all(r.estimate == sum(r.first_day <= day(n) <= r.last_day for n in range(70)) for r in found)


def test_planted_rhythms_are_found():
    weekly = np.arange(10) * 7
    assert activity.rhythm(weekly, np.ones(10))[2] == 7 and activity.rhythm(weekly, np.ones(10))[0] == 64
    assert activity.rhythm(np.arange(30), np.ones(30))[1:] == (None, None) and activity.rhythm(np.array([4]), np.ones(1)) == (1, None, None)
    rng = np.random.default_rng(0)
    assert activity.rhythm(np.sort(rng.choice(900, 120, False)), np.ones(120))[1] < 0.4


def test_planted_shifts_are_found():
    rng = np.random.default_rng(1)
    y = np.concatenate([rng.normal(m, 0.1, n) for m, n in ((1.0, 120), (0.5, 60), (1.1, 200))])
    starts = activity.levels(y)
    assert len(starts) == 3 and abs(starts[1] - 120) <= 2 and abs(starts[2] - 180) <= 2
    assert activity.levels(np.ones(300)) == [0] and activity.levels(rng.normal(1, 0.1, 39)) == [0]
    short = np.concatenate([rng.normal(m, 0.2, 25) for m in (1, 2)])
    price = 3 * np.mean(np.diff(short) ** 2) / 2 * np.log(50)
    spread = lambda x: ((x - x.mean()) ** 2).sum()
    best = min([(spread(short), [0])] + [(spread(short[:k]) + spread(short[k:]) + price, [0, k]) for k in range(20, 31)])
    assert activity.levels(short) == best[1]


def test_shifts_and_rhythms_of_the_tables(spark, sf001):
    runs = activity.arrival_volume_shifts(spark, sf001).toPandas()
    for _, part in runs.groupby("region", dropna=False):
        part = part.sort_values("first_day")
        assert (part["first_day"].iloc[1:].to_numpy() > part["last_day"].iloc[:-1].to_numpy()).all()
    found = activity.entity_posting_rhythm(spark, sf001).toPandas()
    assert found["entity_code"].is_unique and (found["strength"][found["rhythm_days"].notna()] >= 0.4).all()


def test_peaks_equal_a_count_at_every_moment(spark):
    rng = random.Random(3)
    at = lambda h: dt.datetime(2024, 1, 25) + dt.timedelta(hours=h)
    rows = [(rng.choice(["A", None]), at(a := rng.randrange(900)), rng.choice([None, at(a + rng.randrange(-9, 300))])) for _ in range(60)]
    first, last = dt.date(2024, 2, 1), dt.date(2024, 4, 1)
    found = {(r.g, r.year_month_key): (r.peak_open, r.peak_at) for r in monthly_peaks(
        spark.createDataFrame(rows, "g string, o timestamp_ntz, c timestamp_ntz"), "g", "o", "c", first, last).collect()}
    expected = {}
    for g in ("A", None):
        for month in (2, 3, 4):
            hours = [dt.datetime(2024, month, 1) + dt.timedelta(hours=h) for h in range(24 * 31) if (dt.datetime(2024, month, 1) + dt.timedelta(hours=h)).month == month]
            counts = [sum(r[0] == g and r[1] <= t and (r[2] is None or r[2] > t) for r in rows) for t in hours]
            expected[g, 202400 + month] = max(counts), hours[counts.index(max(counts))]
    assert found == expected


def test_reports_read_stored_postings_without_a_shuffle_by_posting(spark, sf001):
    name = f"stored_{uuid.uuid4().hex[:8]}"
    reports = [postings.postings_by_fiscal_quarter, postings.weekday_profile_by_entity]
    before = [sorted(map(str, report(spark, sf001).drop("amount_total", "share").collect())) for report in reports]
    postings.store_current_postings(spark, sf001, name, 4)
    spark.conf.set(CURRENT_TABLE, name)
    try:
        for report, rows in zip(reports, before):
            found = report(spark, sf001)
            assert sorted(map(str, found.drop("amount_total", "share").collect())) == rows
            assert "hashpartitioning(posting_id" not in found._jdf.queryExecution().executedPlan().toString()
        joined = spark.range(9).withColumnRenamed("id", "posting_id").hint("merge").join(spark.table(name), "posting_id")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(posting_id") <= 1
    finally:
        spark.conf.unset(CURRENT_TABLE)


@pytest.mark.parametrize("region", ["R99"])
def test_unknown_regions_average_over_national_business_days(spark, tmp_path, sf001, region):
    rules = spark.read.parquet(f"{sf001}/holiday_rules.parquet")
    rules.write.parquet(f"{tmp_path}/holiday_rules.parquet")
    p = spark.read.parquet(f"{sf001}/postings.parquet").limit(1)
    p.selectExpr("posting_id", "entity_code", f"'{region}' region_code", "timestamp_ntz'2024-01-03 10:00:00' posted_at", "value_date", "amount", "currency", "doc_type", "memo", "ingested_at").write.parquet(f"{tmp_path}/postings.parquet")
    rows = postings.rolling_business_day_average(spark, str(tmp_path)).where("region is null or region = 'R99'").collect()
    own = {r.cal_date: r.n_postings for r in rows if r.region == region}
    assert own.keys() == {r.cal_date for r in rows if r.region is None} and sum(own.values()) == own[dt.date(2024, 1, 3)] == 1
