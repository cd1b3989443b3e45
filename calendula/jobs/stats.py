"""Estimates, samples and models over current postings and the calendar."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendula.functions import dates as D
from calendula.functions.text import upper_code
from calendula.jobs.common import (
    AS_OF, FISCAL_START, RegionalCalendar, current, in_report_range, posting_day, read,
    region_of,
)
from calendula.operators.business_days import nth_business_day_of_month


# The per-region solver runs inside Python workers; ship this module by value so
# the workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _current_in_range(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    p = current(spark, root, "posted_at", *columns).withColumn("posting_date", posting_day())
    return p.where(in_report_range(F.col("posting_date")))


def approx_distinct_entities_by_fiscal_month(spark: SparkSession, root: str,
                                             rsd: float | None = None) -> DataFrame:
    """Active entities per fiscal month and region.

    By default the count is exact: a two-level aggregate over distinct (group,
    entity) pairs, combined map-side, so its error is zero.  With ``rsd`` it is a
    HyperLogLog++ estimate instead; note that HLL++ keeps a per-group error only on
    average, and at rsd 1% single small groups were seen off by 10%.
    """
    p = _current_in_range(spark, root, "region_code", "entity_code")
    d = F.col("posting_date")
    n_entities = (F.count_distinct("entity_code") if rsd is None
                  else F.approx_count_distinct("entity_code", rsd))
    return p.groupBy(D.fiscal_year_label(d, FISCAL_START).alias("fiscal_year_label"),
                     D.fiscal_month_num(d, FISCAL_START).alias("fiscal_month_num"),
                     region_of().alias("region")).agg(
        F.count("*").alias("n_postings"),
        n_entities.cast("double").alias("n_entities_est"))


def approx_amount_quantiles_by_weekday(spark: SparkSession, root: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile BRL amounts per weekday (rank error <= n/accuracy)."""
    p = current(spark, root, "posted_at", "amount", "currency").where(
        F.col("amount").isNotNull() & F.col("posted_at").isNotNull()
        & (upper_code(F.col("currency")) == "BRL"))
    q = p.groupBy(D.weekday_num(posting_day()).alias("weekday_num")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(F.col("weekday_num").cast("int").alias("weekday_num"), "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def stratified_sample(df: DataFrame, strata: list[str], key: str, fraction: float, seed: int,
                      bits: int = 16) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of every stratum, uniformly at random.

    Rows are ranked by a seeded 64-bit hash of ``key``.  Instead of one window
    over each (possibly huge) stratum, hashes are bucketed by their top ``bits``
    bits: bucket counts (a partial aggregate) locate the bucket holding the k-th
    smallest hash, rows of lower buckets are taken whole, and only that boundary
    bucket (about n / 2**bits rows) is ranked by a window.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.withColumns({"__h": h, "__b": F.shiftright(h, 64 - bits)})
    sizes = rows.groupBy(*strata).agg(F.count("*").alias("__n")).withColumn(
        "__k", F.ceil(F.col("__n") * F.lit(fraction)).cast("long"))
    buckets = rows.groupBy(*strata, "__b").agg(F.count("*").alias("__c"))
    w = Window.partitionBy(*strata).orderBy("__b")
    buckets = buckets.withColumn("__cum", F.sum("__c").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = buckets.join(sizes, strata).withColumn("__before", F.col("__cum") - F.col("__c"))
    cut = buckets.where((F.col("__before") < F.col("__k")) & (F.col("__cum") >= F.col("__k")))
    cut = cut.select(*strata, F.col("__b").alias("__cut"),
                     (F.col("__k") - F.col("__before")).alias("__need"))
    rows = rows.join(cut, strata)
    whole = rows.where(F.col("__b") < F.col("__cut"))
    edge = rows.where(F.col("__b") == F.col("__cut"))
    rank = F.row_number().over(Window.partitionBy(*strata, "__b").orderBy("__h", key))
    edge = edge.withColumn("__r", rank).where(F.col("__r") <= F.col("__need")).drop("__r")
    return whole.unionByName(edge).drop("__h", "__b", "__cut", "__need")


def sample_postings_by_fiscal_month(spark: SparkSession, root: str, fraction: float = 0.01,
                                    seed: int = 20240101) -> DataFrame:
    """A seeded 1% sample of current postings in every fiscal month."""
    p = _current_in_range(spark, root)
    d = F.col("posting_date")
    p = p.select("posting_id",
                 D.fiscal_year_label(d, FISCAL_START).alias("fiscal_year_label"),
                 D.fiscal_month_num(d, FISCAL_START).alias("fiscal_month_num"))
    return stratified_sample(p, ["fiscal_year_label", "fiscal_month_num"], "posting_id",
                             fraction, seed).select("posting_id", "fiscal_year_label",
                                                    "fiscal_month_num")


def _design(d, holiday, extra: dict | None = None) -> dict:
    """Regressors of a day: intercept, holiday flag, weekday dummies (Monday base)."""
    wd = D.weekday_num(d)
    cols = {"intercept": F.lit(1.0), "is_holiday": holiday.cast("double")}
    for k in range(2, 8):
        cols[f"weekday_{k}"] = (wd == k).cast("double")
    cols.update(extra or {})
    return cols


def _normal_equations(df: DataFrame, terms: list[str], y: str, by: list[str]) -> DataFrame:
    """X'X and X'y as sums: one partial aggregate, however many days or rows."""
    aggs = [F.count("*").alias("__n")]
    for i, a in enumerate(terms):
        aggs.append(F.sum(F.col(a) * F.col(y)).alias(f"xy_{i}"))
        for j in range(i, len(terms)):
            aggs.append(F.sum(F.col(a) * F.col(terms[j])).alias(f"xx_{i}_{j}"))
    return df.groupBy(*by).agg(*aggs)


def _solve(row: dict, terms: list[str]) -> np.ndarray:
    k = len(terms)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def _daily_counts(spark: SparkSession, root: str, start: dt.date, end: dt.date,
                  by_region: bool) -> DataFrame:
    p = current(spark, root, "posted_at", "region_code").withColumn(
        "posting_date", posting_day()).where(F.col("posting_date").between(F.lit(start), F.lit(end)))
    keys = [region_of().alias("region")] if by_region else []
    return p.groupBy(*keys, F.col("posting_date").alias("cal_date")).agg(
        F.count("*").alias("y"))


def daily_volume_calendar_regression(spark: SparkSession, root: str,
                                     start: dt.date = dt.date(2018, 1, 1),
                                     end: dt.date = AS_OF) -> DataFrame:
    """OLS of daily national posting counts on holiday and weekday indicators."""
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    days = cal.business_days().where(F.col("region_code").isNull()
                                     & F.col("cal_date").between(F.lit(start), F.lit(end)))
    counts = _daily_counts(spark, root, start, end, by_region=False)
    days = days.join(counts, "cal_date", "left").withColumn(
        "y", F.coalesce(F.col("y"), F.lit(0)).cast("double"))
    x = _design(F.col("cal_date"), F.col("is_holiday"))
    terms = list(x)
    sums = _normal_equations(days.withColumns(x), terms, "y", []).first().asDict()
    beta = _solve(sums, terms)
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType()),
                           T.StructField("n_days", T.LongType())])
    return spark.createDataFrame([(t, float(b), int(sums["__n"])) for t, b in zip(terms, beta)],
                                 schema)


def forecast_daily_postings(spark: SparkSession, root: str,
                            history: tuple[dt.date, dt.date] = (dt.date(2018, 1, 1), AS_OF),
                            horizon: tuple[dt.date, dt.date] = (dt.date(2026, 9, 1),
                                                                dt.date(2026, 12, 31))
                            ) -> DataFrame:
    """Per-region daily posting forecast from calendar features.

    A linear model per region on intercept, holiday, weekday dummies and month
    start / month end business-day flags is fitted from grouped normal equations
    (one aggregate, solved per region by ``applyInPandas``) and applied to the
    region's future calendar days.  Forecasts are clipped at zero.
    """
    cal = RegionalCalendar(read(spark, root, "holiday_rules"))
    bd = cal.business_days()
    nth = nth_business_day_of_month(bd).select(
        F.col("region_code").alias("__r"), F.col("cal_date").alias("__d"), "bd_of_month",
        "bd_from_end")
    feats = bd.join(nth, F.col("region_code").eqNullSafe(F.col("__r"))
                    & (F.col("cal_date") == F.col("__d")), "left").drop("__r", "__d")
    extra = {"month_start": (F.col("bd_of_month") == 1).cast("double"),
             "month_end": (F.col("bd_from_end") == 1).cast("double")}
    x = _design(F.col("cal_date"), F.col("is_holiday"), extra)
    x = {k: F.coalesce(v, F.lit(0.0)) for k, v in x.items()}
    terms = list(x)
    feats = feats.withColumns(x).withColumnRenamed("region_code", "region")
    counts = _daily_counts(spark, root, history[0], history[1], by_region=True)
    train = feats.where(F.col("cal_date").between(F.lit(history[0]), F.lit(history[1]))).join(
        counts.select(F.col("region").alias("__r"), F.col("cal_date").alias("__d"), "y"),
        F.col("region").eqNullSafe(F.col("__r")) & (F.col("cal_date") == F.col("__d")),
        "left").drop("__r", "__d").withColumn(
        "y", F.coalesce(F.col("y"), F.lit(0)).cast("double"))
    sums = _normal_equations(train, terms, "y", ["region"])
    coef_schema = T.StructType([T.StructField("region", T.StringType())]
                               + [T.StructField(f"b_{t}", T.DoubleType()) for t in terms])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0].to_dict()
        beta = _solve(row, terms)
        return pd.DataFrame([[row["region"], *beta]], columns=coef_schema.fieldNames())

    coefs = sums.groupBy("region").applyInPandas(solve, coef_schema)
    future = feats.where(F.col("cal_date").between(F.lit(horizon[0]), F.lit(horizon[1])))
    future = future.join(F.broadcast(coefs), future["region"].eqNullSafe(coefs["region"])).drop(
        coefs["region"])
    pred = sum((F.col(t) * F.col(f"b_{t}") for t in terms), F.lit(0.0))
    return future.select("region", "cal_date", "is_business_day",
                         F.greatest(pred, F.lit(0.0)).alias("predicted_postings"))
