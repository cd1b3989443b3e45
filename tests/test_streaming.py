"""Streaming jobs over several micro-batches equal their batch definitions."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from calendula.jobs import postings, streams
from calendula.jobs.common import REPORT_SPEC, RegionalCalendar
from calendula.operators.business_days import RANGE_END, RANGE_START
from calendula.sources.tables import SCHEMAS, read_input, work_root
from calendula.streaming import postings as SP


@pytest.fixture(scope="module")
def split_postings(spark, sf001):
    """The postings split into one file per arrival month, to force many micro-batches."""
    folder = f"{work_root(spark)}/tests/split-{uuid.uuid4().hex}"
    p = read_input(spark, sf001, "postings")
    (p.withColumn("m", F.date_format("ingested_at", "yyyyMM")).repartition("m")
      .write.partitionBy("m").parquet(f"{folder}/by_month"))
    return folder


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMAS["postings"]).option("maxFilesPerTrigger", 4)
            .option("recursiveFileLookup", "true").parquet(f"{folder}/by_month"))


def test_running_totals_equal_batch_totals(spark, sf001, split_postings):
    out = f"{split_postings}/totals-{uuid.uuid4().hex}"
    deltas = SP.posting_deltas(_stream(spark, split_postings), RANGE_START, RANGE_END)
    q = (deltas.writeStream.format("parquet").option("checkpointLocation", f"{out}/_cp")
         .option("path", f"{out}/data").trigger(availableNow=True).start())
    SP.run_to_end(q)
    assert len(q.recentProgress) > 1
    got = SP.totals_from_deltas(spark.read.schema(SP.DELTA_SCHEMA).parquet(f"{out}/data"))
    cur = postings.current(spark, sf001).withColumn("d", F.to_date("posted_at")).where(
        F.col("d").between(F.lit(RANGE_START), F.lit(RANGE_END)))
    want = cur.groupBy(F.upper(F.trim("region_code")).alias("region"),
                       F.col("d").alias("posting_date")).agg(F.count("*").alias("n"))
    got_map = {(r.region, r.posting_date): r.n_postings for r in got.collect()}
    want_map = {(r.region, r.posting_date): r.n for r in want.collect()}
    assert got_map == want_map


def test_running_totals_share_states_among_postings(spark, tmp_path):
    """Made-up postings, then corrections after a restart: states don't grow in number with the postings."""
    n = 3 * SP.POSTING_GROUPS
    first = spark.range(n).selectExpr(
        "id as posting_id", "'r01 ' as region_code", "timestamp_ntz'2024-03-01 10:00:00' as posted_at", "2D as amount",
        "'brl' as currency", "timestamp_ntz'2024-03-02 10:00:00' as ingested_at")
    later = F.expr("timestamp_ntz'2024-03-09 10:00:00'")
    moved = first.where("posting_id < 10").withColumns({"ingested_at": later, "region_code": F.lit(None).cast("string")})
    gone = first.where("posting_id = 10").withColumns({"ingested_at": later, "posted_at": F.expr("timestamp_ntz'1999-01-01 00:00:00'")})
    foreign = first.where("posting_id = 11").withColumns({"ingested_at": later, "currency": F.lit("USD")})
    older = first.where("posting_id = 12").withColumns({"ingested_at": F.expr("timestamp_ntz'2024-03-01 11:00:00'"), "amount": F.lit(9.0)})
    repeated = first.where("posting_id between 13 and 20")
    for part in (first, moved.union(moved).union(gone).union(foreign).union(older).union(repeated)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        deltas = SP.posting_deltas(spark.readStream.schema(SCHEMAS["postings"]).parquet(f"{tmp_path}/in"), RANGE_START, RANGE_END)
        q = (deltas.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/cp")
             .option("path", f"{tmp_path}/out").trigger(availableNow=True).start())
        SP.run_to_end(q)
        assert 0 < q.lastProgress["stateOperators"][0]["numRowsTotal"] <= SP.POSTING_GROUPS
    totals = SP.totals_from_deltas(spark.read.schema(SP.DELTA_SCHEMA).parquet(f"{tmp_path}/out"))
    assert {(r.region, r.n_postings, r.amount_brl) for r in totals.collect()} == {
        ("R01", n - 11, 2.0 * (n - 12)), (None, 10, 20.0)}


def test_stream_enrichment_writes_each_row_once(spark, sf001, split_postings):
    out = f"{split_postings}/enrich-{uuid.uuid4().hex}"
    rules = read_input(spark, sf001, "holiday_rules")
    cal = RegionalCalendar(rules)
    enriched = SP.enrich_stream(_stream(spark, split_postings), rules, cal.lookup(),
                                cal.row_bound, REPORT_SPEC, streams.STREAM_COLUMNS)
    q = (enriched.select("posting_id", "ingested_at", "is_business_day").writeStream
         .format("parquet").option("checkpointLocation", f"{out}/_cp")
         .option("path", f"{out}/data").trigger(availableNow=True).start())
    SP.run_to_end(q)
    # a restart from the same checkpoint finds nothing new and writes nothing
    q2 = (enriched.select("posting_id", "ingested_at", "is_business_day").writeStream
          .format("parquet").option("checkpointLocation", f"{out}/_cp")
          .option("path", f"{out}/data").trigger(availableNow=True).start())
    SP.run_to_end(q2)
    n = spark.read.parquet(f"{out}/data").count()
    assert n == read_input(spark, sf001, "postings").count()


def test_late_alerts_newest_first_from_a_folder_of_part_files(spark, sf001):
    root = f"{work_root(spark)}/tests/parts-{uuid.uuid4().hex}"
    p = read_input(spark, sf001, "postings")
    cut = p.agg(F.percentile_approx(F.col("ingested_at").cast("timestamp"), [0.33, 0.66])).first()[0]
    at = F.col("ingested_at").cast("timestamp")
    for part in (p.where(at > cut[1]), p.where((at > cut[0]) & (at <= cut[1])).unionByName(
            p.where(at > cut[1]).limit(200)), p.where(at <= cut[0])):
        part.coalesce(1).write.mode("append").parquet(f"{root}/postings.parquet")
    read_input(spark, sf001, "holiday_rules").write.parquet(f"{root}/holiday_rules.parquet")
    whole = {tuple(r) for r in streams.stream_late_posting_alerts(spark, sf001).collect()}
    parts = streams.stream_late_posting_alerts(spark, root).collect()
    assert whole and {tuple(r) for r in parts} == whole and len(parts) == len(whole)
    assert streams.stream_enrich_postings(spark, root).count() == spark.read.parquet(
        f"{root}/postings.parquet").count()


def test_silences_are_told_once_for_any_split(spark, sf001, tmp_path):
    """The same postings in nine files, two per micro-batch, with a restart between the third and the rest."""
    import os
    import shutil

    from calendula.jobs.streams import STREAM_SILENT_ENTITY_ALERTS_SQL, stream_silent_entity_alerts
    from reference import assert_same_rows, duck

    root, parts = tmp_path / "tables", tmp_path / "parts"
    (root / "postings.parquet").mkdir(parents=True)
    shutil.copy(f"{sf001}/holiday_rules.parquet", root / "holiday_rules.parquet")
    spark.read.parquet(f"{sf001}/postings.parquet").repartitionByRange(9, "ingested_at").sortWithinPartitions("ingested_at").write.parquet(str(parts))
    files = sorted(parts.glob("*.parquet"))
    for i, part in enumerate(files):
        copy = shutil.copy(part, root / "postings.parquet" / part.name)
        os.utime(copy, (1e9 + i, 1e9 + i))  # files stream by age
        if i == 2 or i == len(files) - 1:
            found = stream_silent_entity_alerts(spark, str(root), str(tmp_path / "out"), files_per_trigger=2)
    assert_same_rows(found, duck(sf001), STREAM_SILENT_ENTITY_ALERTS_SQL)
