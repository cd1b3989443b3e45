"""Input tables with declared schemas, and the table sink.

Inputs are read with explicit schemas (no inference, no extra scan).  Outputs are
written under a shared work folder taken from the session's ``spark.checkpoint.dir``
so that every executor, and a restarted job, sees them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "holiday_rules": _schema(
        ("rule_id", L), ("region_code", S), ("holiday_name", S), ("rule_kind", S),
        ("month", I), ("day", I), ("offset_days", I), ("first_year", I), ("last_year", I)),
    "holiday_feed": _schema(
        ("feed_row_id", L), ("region_code", S), ("holiday_name", S), ("holiday_ts", TS),
        ("rule_id", L), ("source", S), ("received_at", TS)),
    "locale_labels": _schema(("locale", S), ("label_kind", S), ("num", I), ("label", S)),
    "calendar_requests": _schema(
        ("request_id", L), ("tenant_code", S), ("region_code", S), ("locale", S),
        ("start_date", S), ("as_of_date", DATE), ("years_ahead", I),
        ("fiscal_start_month", I), ("target_table", S), ("requested_at", TS)),
    "legacy_calendar": _schema(
        ("cal_date", DATE), ("holiday_name", S), ("is_holiday", I), ("year_num", I),
        ("month_num", I), ("year_month_key", I), ("year_month_label", S),
        ("weekday_num", I), ("weekday_name", S), ("iso_week_key", I), ("iso_week_label", S),
        ("is_business_day", I), ("fiscal_year_label", S), ("fiscal_month_num", I),
        ("loaded_at", TS)),
    "postings": _schema(
        ("posting_id", L), ("entity_code", S), ("region_code", S), ("posted_at", TS),
        ("value_date", DATE), ("amount", D), ("currency", S), ("doc_type", S), ("memo", S),
        ("ingested_at", TS)),
    "work_tickets": _schema(
        ("ticket_id", L), ("entity_code", S), ("region_code", S), ("posting_id", L),
        ("priority", S), ("sla_business_days", I), ("opened_at", TS),
        ("first_response_at", TS), ("closed_at", TS), ("status", S)),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
        ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS)),
    "events": _schema(
        ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D),
        ("props", S)),
}

POSTING_COLUMNS = tuple(f.name for f in SCHEMAS["postings"].fields)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and commit logs.

    Taken from ``spark.checkpoint.dir``; a job never invents a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    The folder is read from ``spark.checkpoint.dir``; when it was set on the session
    after the context started, the context is pointed at it first.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing that exists is reused."""
    return f"{work_root(spark)}/calendula/{job}/run-{uuid.uuid4().hex}"


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}$")


def check_table_name(name: str | None) -> str:
    if name is None or not name.strip():
        raise ValueError("a target table name is required")
    name = name.strip()
    if not _IDENT.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def _short(name: str) -> str:
    """A table name without its catalog, as the target of a rename."""
    return ".".join(name.split(".")[-2:])


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {_short(new)}")


def _take_over(spark: SparkSession, name: str, new: str) -> None:
    """Give the finished table ``new`` the name ``name``, whose table steps aside first.

    If the new table can't take the name, the old one gets it back.  No data is lost: an external
    table's files stay where they are, and a managed table stays as ``<name>_replaced_<id>``.
    """
    aside = None
    if spark.catalog.tableExists(name):
        aside = f"{name}_replaced_{uuid.uuid4().hex[:12]}"
        managed = spark.catalog.getTable(name).tableType == "MANAGED"
        rename_table(spark, name, aside)
    try:
        rename_table(spark, new, name)
    except Exception:
        if aside:
            rename_table(spark, aside, name)
        raise
    if aside and not managed:
        spark.sql(f"DROP TABLE {aside}")


def _new_name(name: str) -> str:
    return f"{name}_new_{uuid.uuid4().hex[:12]}"


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None) -> None:
    """Point catalog table ``name`` at existing files (an external table)."""
    name = check_table_name(name)
    new = _new_name(name)
    spark.catalog.createTable(new, path=path, source=fmt, schema=schema)
    _take_over(spark, name, new)


def replace_managed_table(df: DataFrame, name: str, fmt: str = "parquet", buckets: int = 0,
                          key: str | None = None) -> None:
    """Replace catalog table ``name``, data and schema, by a managed table in format ``fmt``.

    The rows are written under another name first, so ``df`` may read the old table, and a failure
    at any step leaves that table under its name.  With ``buckets`` the rows are bucketed and sorted
    by ``key``.
    """
    name = check_table_name(name)
    new = _new_name(name)
    writer = df.write.format(fmt)
    (writer.bucketBy(buckets, key).sortBy(key) if buckets else writer).saveAsTable(new)
    _take_over(df.sparkSession, name, new)


def write_table(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> None:
    """Replace catalog table ``name``, data and schema, with ``df``.

    Each write goes to a new version folder under ``location``; the catalog entry is
    then pointed at it.  Readers never see a half-written version and older versions
    are left in place.  ``fmt`` is any format the session can write, such as delta.
    """
    name = check_table_name(name)
    version = f"{location.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.format(fmt).save(version)
    register_table(df.sparkSession, name, version, fmt)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT *`` from a catalog table, fresh from storage."""
    name = check_table_name(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
