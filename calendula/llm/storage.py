"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calendula.sources.tables import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the session's shared checkpoint folder and read back.

    Later steps read the files, so neither a lost executor nor a second use computes it again.
    """
    path = f"{new_run_folder(df.sparkSession, job)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
