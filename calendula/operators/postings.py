"""Ledger postings: exact-repeat removal, current versions and validation.

Both dedupe and "latest version per posting" aggregate partially in every task, so a
hot key is combined before the shuffle instead of being gathered in one task as a window
would.  The latest version is a struct, for which Spark sorts rows by key on both sides
of the shuffle; carry only the columns that a report needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendula.functions.dates import calendar_date
from calendula.functions.text import upper_code
from calendula.sources.tables import POSTING_COLUMNS

CURRENCIES = ("BRL", "USD", "EUR")


def dedupe_postings(postings: DataFrame) -> DataFrame:
    """One row per distinct posting row (all columns compared, null equals null)."""
    return postings.dropDuplicates()


def current_postings(postings: DataFrame, key: str = "posting_id",
                     order: str = "ingested_at") -> DataFrame:
    """The latest delivery (greatest ``ingested_at``) of every posting.

    ``max_by`` over a struct of all columns is a partial aggregate: each task keeps
    one candidate per key before the shuffle.  Exact repeats share ``ingested_at``
    and are identical, so whichever copy wins gives the same row.
    """
    cols = [c for c in postings.columns if c != key]
    latest = postings.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col(order)).alias("__v"))
    return latest.select(key, *[F.col(f"__v.{c}").alias(c) for c in cols]).select(
        *postings.columns)


def posting_date(postings: DataFrame) -> DataFrame:
    return postings.withColumn("posting_date", calendar_date(F.col("posted_at")))


def in_years(c, first: dt.date, last: dt.date):
    return c.between(F.lit(first), F.lit(last))


def quarantine_reasons(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Reason codes per posting row; a row is clean when it has none."""
    d = calendar_date(F.col("posted_at"))
    cur = upper_code(F.col("currency"))
    checks = [
        (F.col("posted_at").isNull(), "no_posted_at"),
        ((d < F.lit(start)) | (d > F.lit(end)), "date_out_of_range"),
        (F.col("amount").isNull(), "no_amount"),
        (cur.isNull() | ~cur.isin(*CURRENCIES), "bad_currency"),
        (F.col("value_date") < d, "value_before_posting"),
    ]
    codes = F.array_sort(F.filter(
        F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]),
        lambda x: x.isNotNull()))
    return postings.withColumns({
        "currency_norm": cur,
        "reasons": codes,
        "is_quarantined": F.size(codes) > 0,
    })


__all__ = ["dedupe_postings", "current_postings", "posting_date", "quarantine_reasons",
           "POSTING_COLUMNS", "CURRENCIES"]
