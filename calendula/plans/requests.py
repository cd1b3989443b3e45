"""Calendar build requests: validation, rolling spines and per-request calendars.

All requests are handled in one DataFrame: each valid request explodes into its
own days (``sequence`` per row, no join), holidays come by a broadcast join on
(region, date) and labels by a join on (locale, number).  Nothing loops over
requests on the driver except registering each finished target table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calendula.functions import dates as D
from calendula.functions.text import is_blank, strip
from calendula.sources.spine import rolling_end, spine_between
from calendula.spec import DEFAULT_FISCAL_START, DEFAULT_START, DEFAULT_YEARS_AHEAD

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day(c: Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse of a real date; anything else gives null."""
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def with_bounds(requests: DataFrame, run_date: dt.date) -> DataFrame:
    """Add start (parsed), as_of (or the run date) and end (31 Dec of as_of + N)."""
    as_of = F.coalesce(F.col("as_of_date"), F.lit(run_date))
    end = F.when(F.col("years_ahead").isNotNull(),
                 rolling_end(as_of, F.col("years_ahead")))
    return requests.withColumns({"start": parse_day(F.col("start_date")), "as_of": as_of,
                                 "end": end})


def validate_requests(requests: DataFrame, labels: DataFrame, run_date: dt.date
                      ) -> DataFrame:
    """Per request the sorted issue codes and whether it can be built."""
    locales = labels.select(F.collect_set("locale")).scalar()
    r = with_bounds(requests, run_date)
    fs = F.col("fiscal_start_month")
    checks = [
        (F.col("start").isNull(), "bad_start"),
        (F.col("years_ahead").isNull(), "no_years_ahead"),
        (F.col("years_ahead") < 0, "negative_years_ahead"),
        (fs.isNull() | (fs < 1) | (fs > 12), "bad_fiscal_start"),
        (F.col("start") > F.col("end"), "start_after_end"),
        (~F.coalesce(F.array_contains(locales, strip(F.col("locale"))), F.lit(False)),
         "unknown_locale"),
        (is_blank(F.col("target_table")), "no_target"),
    ]
    r = r.withColumns({f"__{code}": F.when(F.coalesce(cond, F.lit(False)), F.lit(code))
                       for cond, code in checks})
    issues = F.array_sort(F.filter(F.array(*[F.col(f"__{code}") for _, code in checks]),
                                   lambda x: x.isNotNull()))
    return r.withColumns({"issues": issues, "is_valid": F.size(issues) == 0}).drop(
        *[f"__{code}" for _, code in checks])


def rolling_spine(requests: DataFrame, run_date: dt.date) -> DataFrame:
    """Per buildable span (start known, N >= 0, start <= end) one row per day."""
    r = with_bounds(requests, run_date).where(
        F.col("start").isNotNull() & (F.col("years_ahead") >= 0)
        & (F.col("start") <= F.col("end")))
    return r.select("request_id", F.explode(spine_between(F.col("start"), F.col("end")))
                    .alias("cal_date"))


def refresh_parameters(requests: DataFrame, run_date: dt.date) -> DataFrame:
    """Parameters of a single-table refresh, with its defaults applied.

    A null start means 2020-01-01, null years 5 and null fiscal start 4; ``ok``
    tells whether the request can be built.
    """
    raw_start = F.col("start_date")
    start = F.when(raw_start.isNull(), F.lit(DEFAULT_START)).otherwise(parse_day(raw_start))
    as_of = F.coalesce(F.col("as_of_date"), F.lit(run_date))
    years = F.coalesce(F.col("years_ahead"), F.lit(DEFAULT_YEARS_AHEAD))
    fs = F.coalesce(F.col("fiscal_start_month"), F.lit(DEFAULT_FISCAL_START))
    end = rolling_end(as_of, years)
    ok = (start.isNotNull() & ~is_blank(F.col("target_table")) & (years >= 0)
          & fs.between(1, 12) & (start <= end))
    return requests.select("request_id", start.alias("start"), as_of.alias("as_of"),
                           years.alias("years_ahead"), fs.alias("fiscal_start_month"),
                           strip(F.col("target_table")).alias("target_table"),
                           end.alias("end"), F.coalesce(ok, F.lit(False)).alias("ok"),
                           "requested_at")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Month (1..12) and weekday (1..7) labels, trimmed, one per locale/kind/number.

    When spellings of one entry differ after trimming, the one that sorts first by
    code point is kept (a ``min`` aggregate, combined map-side).
    """
    kind = F.col("label_kind")
    ok = (((kind == "month") & F.col("num").between(1, 12))
          | ((kind == "weekday") & F.col("num").between(1, 7)))
    return (labels.where(ok)
            .groupBy("locale", "label_kind", "num")
            .agg(F.min(strip(F.col("label"))).alias("label")))


def join_labels(df: DataFrame, labels: DataFrame, locale: Column, d: Column,
                weekday: Column | None = None) -> DataFrame:
    """Add month_name and weekday_name from a cleaned label table.

    The label table holds at most 19 rows per locale, so the planner broadcasts it
    by its size estimate; no hint is forced.
    """
    weekday = D.weekday_num(d) if weekday is None else weekday
    m = labels.where(F.col("label_kind") == "month").select(
        F.col("locale").alias("__ml"), F.col("num").alias("__mn"),
        F.col("label").alias("month_name"))
    w = labels.where(F.col("label_kind") == "weekday").select(
        F.col("locale").alias("__wl"), F.col("num").alias("__wn"),
        F.col("label").alias("weekday_name"))
    out = df.join(m, (locale == F.col("__ml")) & (F.month(d) == F.col("__mn")), "left")
    out = out.join(w, (locale == F.col("__wl")) & (weekday == F.col("__wn")), "left")
    return out.drop("__ml", "__mn", "__wl", "__wn")
