"""Merge-on-read keyed tables: batch splits, re-runs and restarts give one result."""

from __future__ import annotations

import datetime as dt
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from calendula.jobs import streams
from calendula.operators.postings import current_postings, dedupe_postings
from calendula.plans import incremental
from calendula.plans.incremental import LatestTable, apply_in_batches
from calendula.sources.tables import SCHEMAS, work_root

T0 = dt.datetime(2024, 1, 1, 9, 0)


def _folder(spark, name: str) -> str:
    return f"{work_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _postings(spark):
    # Made-up deliveries: a repeat, a correction, a null amount in the latest version.
    rows = [
        (1, "ENT-1", "R01", T0, dt.date(2024, 1, 1), 10.0, "BRL", "INV", "a", T0),
        (1, "ENT-1", "R01", T0, dt.date(2024, 1, 1), 10.0, "BRL", "INV", "a", T0),
        (1, "ENT-1", "R01", T0, dt.date(2024, 1, 1), 12.0, "BRL", "INV", "a",
         T0 + dt.timedelta(days=3)),
        (2, "ENT-2", None, T0, None, 5.0, " brl", "PAY", None, T0 + dt.timedelta(days=1)),
        (2, "ENT-2", None, T0, None, None, " brl", "PAY", None, T0 + dt.timedelta(days=2)),
        (3, "ENT-3", "r02 ", None, None, 1.0, "USD", "ADJ", "x" * 5000,
         T0 + dt.timedelta(days=1)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["postings"])


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_dedupe_keeps_corrections(spark):
    out = dedupe_postings(_postings(spark))
    assert out.count() == 5


def test_latest_version_per_posting(spark):
    cur = {r.posting_id: r for r in current_postings(_postings(spark)).collect()}
    assert cur[1].amount == 12.0 and cur[2].amount is None and len(cur) == 3


def test_any_split_into_batches_gives_the_same_table(spark):
    p = _postings(spark)
    expected = _as_set(current_postings(p))
    for days in (1, 2, 366):
        table = LatestTable(spark, _folder(spark, "split"))
        apply_in_batches(table, p, days_per_commit=days)
        assert _as_set(table.current(SCHEMAS["postings"])) == expected


def test_reapplying_a_batch_changes_nothing(spark):
    p = _postings(spark)
    table = LatestTable(spark, _folder(spark, "rerun"))
    apply_in_batches(table, p)
    before = _as_set(table.current())
    table.apply("2024-01-02", p.where(F.to_date("ingested_at") == dt.date(2024, 1, 2)))
    assert _as_set(table.current()) == before
    table.compact()
    assert _as_set(table.current()) == before


def test_rows_that_come_later_on_a_committed_day_are_kept(spark):
    p = _postings(spark)
    table = LatestTable(spark, _folder(spark, "same-day"))
    noon = T0 + dt.timedelta(days=3, hours=-1)
    apply_in_batches(table, p.where(F.col("ingested_at") < noon), days_per_commit=366)
    late = [(9, "ENT-9", "R01", T0, None, 7.0, "BRL", "INV", "b", T0 + dt.timedelta(days=2, hours=1))]
    more = p.unionByName(spark.createDataFrame(late, SCHEMAS["postings"]))
    apply_in_batches(table, more, days_per_commit=366)
    assert _as_set(table.current(SCHEMAS["postings"])) == _as_set(current_postings(more))


def test_attempts_of_one_batch_add_up_also_after_a_compaction(spark):
    p = _postings(spark)
    table = LatestTable(spark, _folder(spark, "attempts"))
    table.apply("2024-01-04", p.where("posting_id = 1"))
    table.compact()
    table.apply("2024-01-02", p.where("posting_id = 2"))
    table.apply("2024-01-02", p.where("posting_id = 3"))
    assert _as_set(table.current(SCHEMAS["postings"])) == _as_set(current_postings(p))


def test_a_clock_that_is_behind_loses_no_rows(spark, monkeypatch):
    behind = SimpleNamespace(datetime=SimpleNamespace(now=lambda: dt.datetime(2001, 1, 1)))
    p = _postings(spark)
    table = LatestTable(spark, _folder(spark, "clock"))
    table.apply("2024-01-04", p.where("posting_id = 1"))
    table.compact()
    monkeypatch.setattr(incremental, "dt", behind)
    table.apply("2024-01-05", p.where("posting_id > 1"))
    monkeypatch.undo()
    assert _as_set(table.current(SCHEMAS["postings"])) == _as_set(current_postings(p))
    table.compact()
    assert len(table._paths()) == 1 and table.last_batch() == "2024-01-05"
    assert _as_set(table.current(SCHEMAS["postings"])) == _as_set(current_postings(p))


def test_stop_and_resume_gives_one_uninterrupted_result(spark, sf001, monkeypatch):
    location, apply, made = _folder(spark, "resume"), LatestTable.apply, []

    def stops(self, *batch):
        if len(made) == 2:
            raise RuntimeError("stopped")
        made.append(apply(self, *batch))

    monkeypatch.setattr(LatestTable, "apply", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        streams.resume_posting_enrichment(spark, sf001, location, days_per_commit=400)
    monkeypatch.setattr(LatestTable, "apply", apply)
    resumed = streams.resume_posting_enrichment(spark, sf001, location, days_per_commit=400)
    whole = streams.resume_posting_enrichment(spark, sf001, _folder(spark, "whole"),
                                              days_per_commit=400)
    assert _as_set(resumed) == _as_set(whole)
    assert resumed.count() == resumed.select("posting_id").distinct().count()
