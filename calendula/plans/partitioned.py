"""A stored table in parts that can be corrected one by one.

Each write makes a new version folder with one folder per part, and then a manifest: a few rows
that name the current folder of every part.  Readers use the newest manifest, so a correction of
several parts appears at once or, if it fails, not at all.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "version long, part int, path string"


class PartitionedTable:
    """Rows under ``location`` in parts of equal ``part``, an int column with a bounded number of values.

    One job writes at a time; readers may read meanwhile.
    """

    def __init__(self, spark: SparkSession, location: str, part: str):
        self.spark, self.location, self.part = spark, location.rstrip("/"), part

    def _current(self) -> tuple[int, dict[int | None, str]]:
        """Number of the newest manifest and the folder of each part."""
        try:
            log = self.spark.read.schema(_MANIFEST).parquet(f"{self.location}/_manifests")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return 0, {}
            raise
        last = log.select(F.max("version")).first()[0]
        return last, {r.part: r.path for r in log.where(F.col("version") == last).collect()}

    def write(self, rows: DataFrame) -> list[int | None]:
        """Replace the parts that occur in ``rows`` by these rows; returns these parts.

        Other parts stay as they are, files included.  Without rows nothing changes.
        """
        folder = f"{self.location}/version={uuid.uuid4().hex}"
        # Rebalancing gathers small parts into one file each and splits large ones.
        rows.withColumn("_part", F.col(self.part)).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        stored = self.spark.read.schema("_part int").parquet(folder)
        parts = [r[0] for r in stored.distinct().collect()]
        if parts:
            version, paths = self._current()
            paths |= {p: f"{folder}/_part={'__HIVE_DEFAULT_PARTITION__' if p is None else p}" for p in parts}
            manifest = self.spark.createDataFrame([(version + 1, p, path) for p, path in paths.items()], _MANIFEST)
            manifest.coalesce(1).write.mode("append").parquet(f"{self.location}/_manifests")
        return parts

    def read(self, parts: list[int | None] | None = None) -> DataFrame:
        """All rows, or those of the given parts, from the current folders alone."""
        paths = self._current()[1]
        return self.spark.read.parquet(*[path for part, path in paths.items() if parts is None or part in parts])

    def paths(self) -> dict[int | None, str]:
        """The current folder of each part."""
        return self._current()[1]
