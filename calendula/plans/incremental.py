"""Keyed tables maintained batch by batch, restartable at any point.

A ``LatestTable`` is merge-on-read: each batch appends its rows to a new attempt
folder and is then recorded in a commit log next to the data.  Only committed
attempts are read, and the current table is the latest version (greatest order
column) of every key, a partial aggregate.  Consequences:

* a batch writes only its own rows (no rewrite of the table per batch);
* a stop before the commit leaves an orphan attempt that readers ignore, and a
  rerun of the batch writes a fresh attempt and commits it;
* re-applying a batch changes nothing, because its rows are the same versions;
* several attempts of one batch add up, so rows that arrive late on a day are kept;
* ``compact`` writes the current view as a new base and logs which attempts it covers.
  Clocks play no part in that, so those of several drivers may differ.

Nothing is ever deleted; covered attempts stay in place for audit.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendula.operators.postings import current_postings

_LOG_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("covers", T.ArrayType(T.StringType())),
])


class LatestTable:
    """Latest row per ``key`` (by ``order``) over batches applied in order."""

    def __init__(self, spark: SparkSession, location: str, key: str = "posting_id",
                 order: str = "ingested_at"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.key, self.order = key, order

    @property
    def _log(self) -> str:
        return f"{self.location}/_commits"

    def commits(self) -> DataFrame | None:
        """The commit log, or None before the first commit."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _commit(self, kind: str, batch: str, path: str, covers: list[str] | None = None) -> None:
        row = self.spark.createDataFrame([(kind, batch, path, dt.datetime.now(), covers)], _LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._log)

    def last_batch(self) -> str | None:
        """Greatest committed batch key (batch keys sort in application order)."""
        log = self.commits()
        if log is None:
            return None
        return log.select(F.max("batch")).first()[0]

    def apply(self, batch_key: str, rows: DataFrame) -> None:
        """Append one batch and commit it."""
        path = f"{self.location}/batch={batch_key}/attempt={uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        self._commit("batch", batch_key, path)

    def _paths(self) -> list[str]:
        """The base that covers most and every attempt it doesn't cover."""
        log = self.commits()
        if log is None:
            return []
        entries = log.collect()  # one row per commit: bounded by the number of batches
        base = max((e for e in entries if e.kind == "base"), key=lambda b: len(b.covers or []),
                   default=None)
        covered = set(base.covers or []) if base else set()
        attempts = [e.path for e in entries if e.kind == "batch" and e.path not in covered]
        return ([base.path] if base else []) + attempts

    def read_versions(self, schema: T.StructType | None = None) -> DataFrame | None:
        paths = self._paths()
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def current(self, schema: T.StructType | None = None) -> DataFrame | None:
        v = self.read_versions(schema)
        return None if v is None else current_postings(v, self.key, self.order)

    def compact(self) -> None:
        """Write the current view as a base covering every attempt committed so far.

        An attempt that is committed meanwhile isn't covered and still counts.
        """
        log = self.commits()
        if log is None:
            return
        entries = log.where("kind = 'batch'").select("batch", "path").collect()
        path = f"{self.location}/base/attempt={uuid.uuid4().hex}"
        self.current().write.mode("errorifexists").parquet(path)
        self._commit("base", max(e.batch for e in entries), path, [e.path for e in entries])


def arrival_days(rows: DataFrame, arrived: str) -> list[dt.date]:
    """Days on which rows arrived, in ascending order (one value per day, bounded)."""
    return [r[0] for r in rows.select(F.to_date(arrived).alias("d")).where("d is not null")
            .distinct().orderBy("d").collect()]


def apply_in_batches(table: LatestTable, rows: DataFrame, transform=None,
                     days_per_commit: int = 1) -> int:
    """Apply ``rows`` by day of arrival (the table's order column), oldest first.

    A run resumes with the last committed day, that day included, since more rows may
    have arrived on it since; rows applied twice are the same versions and change
    nothing.  Each commit reads its range of arrival times only, a filter that reaches
    the scan.  Returns the number of commits made by this call.
    """
    at = F.col(table.order)

    def start(day: dt.date):
        return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")

    done = table.last_batch()
    todo = rows if done is None else rows.where(at >= start(dt.date.fromisoformat(done)))
    days = arrival_days(todo, table.order)
    groups = [days[i:i + days_per_commit] for i in range(0, len(days), days_per_commit)]
    for group in groups:
        part = rows.where((at >= start(group[0])) & (at < start(group[-1] + dt.timedelta(days=1))))
        table.apply(group[-1].isoformat(), part if transform is None else transform(part))
    return len(groups)
