"""Structured Streaming jobs over arriving postings and holiday feed deliveries.

* enrichment is a stateless stream-static join with the bounded holiday lookup,
  written by the exactly-once file sink;
* daily totals keep the counted version of each posting, in one state per group of
  postings, with ``applyInPandasWithState`` and emit +/- deltas, so a correction replaces
  the earlier contribution; totals are the sum of deltas per (region, day);
* late alerts join the static month-close table and drop repeated deliveries;
* feed upserts run per micro-batch through ``foreachBatch`` and the batch merge.

Every query checkpoints to the shared folder, so a restart resumes from the last
committed micro-batch without loss or repeats.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from calendula.functions.text import upper_code
from calendula.operators.attach import attach_calendar, broadcast_bounded
from calendula.spec import CalendarSpec


# Functions of this module run inside Python workers; ship them by value so the
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_region(stream: DataFrame, rules: DataFrame, out: str = "__cal_region") -> DataFrame:
    """Calendar region of each streamed row by a stream-static join with the rules'
    region list (subqueries are not available in streaming plans)."""
    regions = F.broadcast(rules.where(F.col("region_code").isNotNull())
                          .select(upper_code(F.col("region_code")).alias(out)).distinct())
    return stream.withColumn("__region", upper_code(F.col("region_code"))).join(
        regions, F.col("__region") == F.col(out), "left").drop("__region")


def enrich_stream(stream: DataFrame, rules: DataFrame, lookup: DataFrame, row_bound: int,
                  spec: CalendarSpec, columns: tuple[str, ...]) -> DataFrame:
    """Stateless enrichment of a postings stream (stream-static broadcast join)."""
    s = stream_region(stream, rules)
    out = attach_calendar(s, "posted_at", spec, lookup, columns, day_col="posting_date",
                          region_col="__cal_region", holiday_row_bound=row_bound)
    return out.drop("__cal_region")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- running totals with per-posting state ----------------------------------

DELTA_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("posting_date", T.DateType()),
    T.StructField("d_postings", T.LongType()),
    T.StructField("d_amount_brl", T.DoubleType()),
    T.StructField("d_brl_rows", T.LongType()),
])

# Postings share one state and one Python call per group, as the cost of a call is far above that of a
# posting.  A micro-batch reads and writes the groups that its postings fall into.  The number belongs to a
# checkpoint: with another one, a restart wouldn't find the states.
POSTING_GROUPS = 4_096

# The counted version of a posting; ``day`` is null if its date is outside the range.
_VERSION = pa.schema([("posting_id", pa.int64()), ("ingested_at", pa.timestamp("us")), ("region", pa.string()),
                      ("day", pa.int32()), ("amount_brl", pa.float64())])


def _contribution_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                         ) -> Iterator[pd.DataFrame]:
    """Per posting of a group: replace the counted version by the latest delivery, as deltas."""
    names = _VERSION.names
    before = None
    if state.exists:
        before = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), _VERSION).to_pandas().assign(arrived=False)
    latest = before
    for part in batches:
        part = part[names].assign(arrived=True)
        # The sort is stable and the known version comes first, so a repeated delivery changes nothing.
        known = part if latest is None else pd.concat([latest, part], ignore_index=True)
        latest = known.sort_values("ingested_at", ascending=False, kind="stable").drop_duplicates("posting_id")
    added = latest[latest["arrived"]]
    if added.empty:
        return
    state.update((pa.RecordBatch.from_pandas(latest[names], _VERSION, preserve_index=False).serialize().to_pybytes(),))
    changes = [(added, 1)]
    if before is not None:
        changes.append((before[before["posting_id"].isin(added["posting_id"])], -1))
    for rows, sign in changes:
        rows = rows[rows["day"].notna()]
        if len(rows):
            yield pd.DataFrame({"region": rows["region"], "day": rows["day"], "d_postings": sign,
                                "d_amount_brl": sign * rows["amount_brl"],
                                "d_brl_rows": sign * rows["amount_brl"].notna().astype("int64")})


def posting_deltas(stream: DataFrame, start, end) -> DataFrame:
    """Stream of (region, day, +/-1, +/-amount) deltas, with the counted version of each posting as state."""
    d = F.to_date("posted_at")
    prepared = stream.select(
        F.pmod(F.xxhash64("posting_id"), F.lit(POSTING_GROUPS)).alias("group"),
        "posting_id", "ingested_at", upper_code(F.col("region_code")).alias("region"),
        F.when(d.between(F.lit(start), F.lit(end)), F.unix_date(d)).alias("day"),
        F.when(upper_code(F.col("currency")) == "BRL", F.col("amount")).alias("amount_brl"))
    deltas = prepared.groupBy("group").applyInPandasWithState(
        _contribution_deltas, "region string, day int, d_postings long, d_amount_brl double, d_brl_rows long",
        "versions binary", "append", GroupStateTimeout.NoTimeout)
    return deltas.select("region", F.date_from_unix_date("day").alias("posting_date"), "d_postings", "d_amount_brl",
                         "d_brl_rows")


def totals_from_deltas(deltas: DataFrame) -> DataFrame:
    """Current totals per (region, day): the sum of all deltas, empty keys removed."""
    g = deltas.groupBy("region", "posting_date").agg(
        F.sum("d_postings").alias("n_postings"), F.sum("d_amount_brl").alias("__amt"),
        F.sum("d_brl_rows").alias("__brl"))
    return g.where(F.col("n_postings") > 0).select(
        "region", "posting_date", "n_postings",
        F.when(F.col("__brl") > 0, F.col("__amt")).alias("amount_brl"))


def with_business_day(totals: DataFrame, bdays: DataFrame, rules: DataFrame, row_bound: int
                      ) -> DataFrame:
    regions = rules.where(F.col("region_code").isNotNull()).select(
        upper_code(F.col("region_code")).alias("__kr")).distinct()
    t = totals.join(F.broadcast(regions), F.col("region") == F.col("__kr"), "left")
    lk = broadcast_bounded(bdays.select(F.col("region_code").alias("__r"),
                                        F.col("cal_date").alias("__d"), "is_business_day"),
                           row_bound)
    t = t.join(lk, F.col("__kr").eqNullSafe(F.col("__r")) & (F.col("posting_date") == F.col("__d")),
               "left")
    return t.select("region", "posting_date", "is_business_day", "n_postings", "amount_brl")


# --- alerts on entities that fell silent --------------------------------------

_DAY_MS = 86_400_000


def silence_alerts(stream: DataFrame, business_days: list[int], n: int) -> DataFrame:
    """An alert for every entity that delivered nothing until the ``n``-th business day after a delivery.

    ``stream`` has entity_code and ``day``, the number of days from 1970-01-01, and comes in order of
    ``day``; ``business_days`` are such numbers in order.  State holds the last delivery day of each
    entity and whether its silence was told.  A timer stands at the end of the alert date, and the
    deliveries of all entities move the watermark that sets it off.  So an alert doesn't wait for the
    entity's next delivery, and comes once.
    """
    work = np.array(business_days)

    def due(day: int) -> int | None:
        at = int(np.searchsorted(work, day, "right")) + n - 1
        return int(work[at]) if at < len(work) else None

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, told = state.get if state.exists else (None, False)
        if state.hasTimedOut:
            silent, told = [last], True
        else:
            days = sorted({int(d) for frame in frames for d in frame["day"].unique()} | ({last} - {None}))
            silent = [a for a, b in zip(days, days[1:]) if due(a) is not None and due(a) < b and not (a == last and told)]
            last, told = days[-1], told and days[-1] == last
        if not told and due(last) is not None:
            end = (due(last) + 1) * _DAY_MS - 2
            if end > state.getCurrentWatermarkMs():
                state.setTimeoutTimestamp(end)
            else:  # the delivery came so late that its silence is over already
                silent, told = [*silent, last], True
        state.update((last, told))
        if silent:
            yield pd.DataFrame({"entity_code": key[0], "last": silent, "due": [due(a) for a in silent]})

    # The watermark stays a millisecond behind, or later rows of the newest day would count as late.
    timed = stream.withColumn("at", F.timestamp_seconds(F.col("day") * 86_400)).withWatermark("at", "1 millisecond")
    alerts = timed.groupBy("entity_code").applyInPandasWithState(
        watch, "entity_code string, last int, due int", "last int, told boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("entity_code", F.date_from_unix_date("last").alias("last_delivery_date"), F.date_from_unix_date("due").alias("alert_date"))


def stream_source(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table of ``folder``: a single file or a folder of part files."""
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return r.parquet(path.toString())
    return r.option("pathGlobFilter", table).parquet(folder)
