"""The published date dimension: build, annotate, refresh and read back.

A build is one lazy plan: a ``spark.range`` spine, a broadcast left join of the
holiday lookup (bounded by 19 rules x years), and one projection of the 32
attributes.  The "current period" labels use ``as_of`` as a literal, so no job runs
before the single write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendula.operators.attach import broadcast_bounded, calendar_attributes
from calendula.operators.holidays import (
    all_holidays, default_holiday_lookup, default_rules,
)
from calendula.sources.spine import date_spine
from calendula.sources.tables import (
    check_table_name, checkpointed, read_table, replace_managed_table, write_table,
)
from calendula.spec import CALENDAR_COLUMNS, CALENDAR_SCHEMA, FOLDERS, SORT_BY, CalendarSpec


def default_holidays(spark: SparkSession, spec: CalendarSpec) -> DataFrame:
    """Holidays for the years of ``spec``: one row per date (``compat``: per name)."""
    y0, y1 = spec.start.year, spec.end.year
    if spec.compat:
        return all_holidays(default_rules(spark), y0, y1, compat=True).select(
            "cal_date", "holiday_name")
    return default_holiday_lookup(spark, y0, y1).select("cal_date", "holiday_name")


def build_calendar(spark: SparkSession, spec: CalendarSpec,
                   holidays: DataFrame | None = None) -> DataFrame:
    """The 32-column daily dimension from ``spec.start`` to ``spec.end``.

    ``holidays`` is a (cal_date, holiday_name) table; by default the built-in
    national holidays.  Without ``compat`` it must hold one row per date (a
    lookup); under ``compat`` a date with two holidays yields two rows.
    """
    spec.validate()
    if holidays is None:
        holidays = default_holidays(spark, spec)
    spine = date_spine(spark, spec.start, spec.end, "__d")
    bound = spec.n_days * (2 if spec.compat else 1)
    h = broadcast_bounded(holidays.select(F.col("cal_date").alias("__hd"), "holiday_name"),
                          bound)
    joined = spine.join(h, F.col("__d") == F.col("__hd"), "left")
    attrs = calendar_attributes(F.col("__d"), spec, F.col("holiday_name"))
    return joined.select(*[attrs[c].cast(CALENDAR_SCHEMA[c].dataType).alias(c)
                           for c in CALENDAR_COLUMNS])


def column_annotations(name: str, dtype: T.DataType) -> dict:
    """Per-column metadata that travels with the stored table."""
    fmt = "short date" if name == "cal_date" else ("0" if isinstance(dtype, T.IntegerType)
                                                   else None)
    meta = {"sort_by": SORT_BY.get(name), "folder": FOLDERS.get(name), "summarize": "none",
            "format": fmt, "is_key": name == "cal_date"}
    if name == "cal_date":
        meta["data_category"] = "Time"
    return meta


def annotate(df: DataFrame) -> DataFrame:
    """Attach sort key, folder, format, no-summarising and key flag to each column."""
    return df.select(*[F.col(f.name).alias(f.name, metadata=column_annotations(f.name, f.dataType))
                       for f in df.schema.fields])


def annotations_of(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The stored annotations of a table's columns, one row per column."""
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("sort_by", T.StringType()),
        T.StructField("folder", T.StringType()), T.StructField("summarize", T.StringType()),
        T.StructField("format", T.StringType()), T.StructField("is_key", T.BooleanType()),
    ])
    rows = []
    for f in df.schema.fields:
        m = f.metadata or {}
        rows.append((f.name, m.get("sort_by"), m.get("folder"), m.get("summarize"),
                     m.get("format"), m.get("is_key")))
    return spark.createDataFrame(rows, schema)


def refresh(spark: SparkSession, spec: CalendarSpec, name: str, location: str,
            holidays: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Validate, build, annotate and overwrite table ``name``; return it sorted.

    Parameters are checked before anything is written, so a bad request leaves an
    existing table untouched.  Relative labels move with ``as_of``, so a refresh
    always replaces every row rather than appending.
    """
    spec.validate()
    check_table_name(name)
    write_table(annotate(build_calendar(spark, spec, holidays)), name, location, fmt)
    return chronological(read_table(spark, name))


def migrate(spark: SparkSession, name: str, as_of: dt.date, fiscal_start_month: int = 4,
            fmt: str = "parquet") -> DataFrame:
    """Replace a published date table by a fresh build over the same days, under the same name.

    Only the first and last date of the old table count; its gaps, repeated rows, other values and
    schema don't.  A table without dates, a bad parameter or a failed write leaves it as it was.  A
    managed table that was replaced stays in the catalog as ``<name>_replaced_<id>``.
    """
    span = read_table(spark, name).agg(F.min("cal_date"), F.max("cal_date")).first()
    if span[0] is None:
        raise ValueError(f"{name} has no date to build a calendar from")
    spec = CalendarSpec(start=span[0], end_date=span[1], as_of=as_of, fiscal_start_month=fiscal_start_month).validate()
    replace_managed_table(annotate(build_calendar(spark, spec)), name, fmt)
    return chronological(read_table(spark, name))


def chronological(df: DataFrame, date_col: str = "cal_date") -> DataFrame:
    """Ascending date order (null last); rows of one date ordered by holiday name."""
    keys = [F.col(date_col).asc_nulls_last()]
    if "holiday_name" in df.columns:
        keys.append(F.col("holiday_name").asc_nulls_first())
    return df.orderBy(*keys)


def order_by_label(df: DataFrame, *labels: str) -> DataFrame:
    """Order by label columns through the key each one is annotated to sort by.

    A label without a ``sort_by`` annotation (or not in the published schema)
    sorts by itself.  Month names thus come in calendar order, not alphabetically; a
    missing key column is an error.
    """
    keys = []
    for label in labels:
        meta = df.schema[label].metadata or {}
        key = meta.get("sort_by") or SORT_BY.get(label)
        if key and key not in df.columns:
            raise ValueError(f"{label} sorts by {key}, which the table lacks")
        keys.append(F.col(key or label))
    return df.orderBy(*keys)


def with_position(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """Number rows 1..n in the given order, without a single-partition window.

    The sort is range-partitioned by Spark and checkpointed, which pins both the
    order and ``monotonically_increasing_id`` (partition index in the high bits,
    row within partition in the low 33).  Each partition's offset is the running
    count of the partitions before it: a window over one row per partition.
    """
    ordered = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    ordered = checkpointed(ordered)
    part = F.shiftright(F.col("__mid"), 33)
    counts = ordered.groupBy(part.alias("__p")).agg(F.count("*").alias("__n"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    low = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    out = ordered.join(F.broadcast(offsets), part == F.col("__p"))
    return out.withColumn(name, F.col("__off") + low + 1).drop("__mid", "__p", "__off")


def check_schema(stored: T.StructType, expected: T.StructType = CALENDAR_SCHEMA
                 ) -> list[tuple]:
    """Differences between a stored schema and the declared one, one tuple per name."""
    exp = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(expected.fields)}
    act = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(stored.fields)}
    out = []
    for name in list(exp) + [n for n in act if n not in exp]:
        ep, et = exp.get(name, (None, None))
        ap, at = act.get(name, (None, None))
        if ap is None:
            status = "missing"
        elif ep is None:
            status = "extra"
        elif et != at:
            status = "type_mismatch"
        elif ep != ap:
            status = "moved"
        else:
            status = "ok"
        out.append((name, ep, ap, et, at, status))
    return out
