"""Estimates, samples and models checked against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from calendula.jobs import stats
from calendula.jobs.common import current, in_report_range, posting_day, region_of
from calendula.jobs.stats import stratified_sample


def test_stratified_sample_takes_exact_counts(spark):
    # Made-up strata: one huge, one tiny, one of a single row.
    rows = [(i, "big") for i in range(5000)] + [(10_000 + i, "small") for i in range(150)] + [
        (20_000, "one")]
    df = spark.createDataFrame(rows, "id long, s string")
    got = stratified_sample(df, ["s"], "id", 0.01, seed=7, bits=4)
    counts = {r.s: r["count"] for r in got.groupBy("s").count().collect()}
    assert counts == {"big": 50, "small": 2, "one": 1}
    again = stratified_sample(df, ["s"], "id", 0.01, seed=7, bits=4)
    assert {r.id for r in got.collect()} == {r.id for r in again.collect()}
    other = stratified_sample(df, ["s"], "id", 0.01, seed=8, bits=4)
    assert {r.id for r in got.collect()} != {r.id for r in other.collect()}


def test_sample_counts_per_fiscal_month(spark, sf01):
    got = stats.sample_postings_by_fiscal_month(spark, sf01)
    p = current(spark, sf01).withColumn("d", posting_day()).where(in_report_range(F.col("d")))
    sizes = p.groupBy(F.year("d"), F.month("d")).count().collect()
    assert got.count() == sum(math.ceil(0.01 * r["count"]) for r in sizes)
    assert got.select("posting_id").distinct().count() == got.count()


def test_quantiles_are_within_rank_error(spark, sf01):
    got = {r.weekday_num: r for r in stats.approx_amount_quantiles_by_weekday(spark, sf01)
           .collect()}
    p = current(spark, sf01).where(F.col("amount").isNotNull() & F.col("posted_at").isNotNull()
                                   & (F.upper(F.trim("currency")) == "BRL"))
    rows = p.select(F.weekday(posting_day()).alias("w"), "amount").collect()
    by_day: dict[int, list[float]] = {}
    for r in rows:
        by_day.setdefault(r.w + 1, []).append(r.amount)
    for wd, amounts in by_day.items():
        amounts.sort()
        n = len(amounts)
        assert got[wd].n == n
        for q, value in ((0.5, got[wd].p50), (0.9, got[wd].p90), (0.99, got[wd].p99)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_estimates_within_five_percent(spark, sf01):
    got = stats.approx_distinct_entities_by_fiscal_month(spark, sf01)
    p = current(spark, sf01).withColumn("d", posting_day()).where(in_report_range(F.col("d")))
    from calendula.functions import dates as D
    exact = {(r.f, r.m, r.region): r.n for r in p.groupBy(
        D.fiscal_year_label(F.col("d"), 4).alias("f"), D.fiscal_month_num(F.col("d"), 4).alias("m"),
        region_of().alias("region")).agg(F.countDistinct("entity_code").alias("n")).collect()}
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = exact[(r.fiscal_year_label, r.fiscal_month_num, r.region)]
        assert abs(r.n_entities_est - n) <= 0.05 * n


def test_regression_matches_numpy_least_squares(spark, sf01):
    got = {r.term: r.coefficient for r in stats.daily_volume_calendar_regression(spark, sf01)
           .collect()}
    from calendula.jobs.common import RegionalCalendar, read
    import datetime as dt
    cal = RegionalCalendar(read(spark, sf01, "holiday_rules"))
    days = cal.business_days().where(F.col("region_code").isNull() & F.col("cal_date").between(
        F.lit(dt.date(2018, 1, 1)), F.lit(dt.date(2026, 8, 31)))).select(
        "cal_date", "is_holiday").collect()
    counts = {r.d: r.n for r in current(spark, sf01).groupBy(posting_day().alias("d")).agg(
        F.count("*").alias("n")).collect()}
    x = np.array([[1.0, r.is_holiday] + [1.0 if r.cal_date.isoweekday() == k else 0.0
                                         for k in range(2, 8)] for r in days])
    y = np.array([counts.get(r.cal_date, 0) for r in days], dtype=float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    terms = ["intercept", "is_holiday"] + [f"weekday_{k}" for k in range(2, 8)]
    for t, b in zip(terms, beta):
        assert abs(got[t] - b) < 1e-6


def test_forecast_covers_every_region_and_day(spark, sf01):
    f = stats.forecast_daily_postings(spark, sf01)
    n_days = (122)
    assert f.count() == 13 * n_days
    assert f.where(F.col("predicted_postings") < 0).count() == 0
