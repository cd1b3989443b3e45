"""Checks of a published date table: key, sort keys, coverage and diffs.

Each check is an aggregate or an anti join, so it runs distributed however large
the checked table is; findings come back as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendula.sources.spine import spine_of


def check_date_key(df: DataFrame, date_col: str = "cal_date") -> DataFrame:
    """Null, repeated and missing dates of a table that should be keyed by date."""
    d = F.col(date_col)
    counts = df.groupBy(d.alias("cal_date")).agg(F.count("*").alias("n"))
    nulls = counts.where(F.col("cal_date").isNull()).select(
        F.lit("null").alias("issue"), "cal_date", "n")
    dups = counts.where(F.col("cal_date").isNotNull() & (F.col("n") > 1)).select(
        F.lit("duplicate").alias("issue"), "cal_date", "n")
    out = nulls.unionByName(dups)
    present = counts.where(F.col("cal_date").isNotNull()).select("cal_date")
    if present.limit(1).count():
        spine = spine_of(df, date_col)
        missing = spine.join(present, "cal_date", "left_anti").select(
            F.lit("missing").alias("issue"), "cal_date", F.lit(0).cast("bigint").alias("n"))
        out = out.unionByName(missing)
    return out


def check_sort_keys(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Labels that map to more than one key value, per (label column, key column).

    The pairs are stacked into (column_name, label, key) rows with one ``explode``
    so a single aggregate covers all of them.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(lbl).alias("column_name"), F.col(lbl).cast("string").alias("label"),
                 F.col(key).cast("string").alias("key"))
        for lbl, key in pairs.items()])).alias("p")).select("p.*")
    return (stacked.where(F.col("label").isNotNull())
            .groupBy("column_name", "label")
            .agg(F.count_distinct("key").alias("n_keys"))
            .where(F.col("n_keys") > 1))


def date_coverage(df: DataFrame, column: str, source: str, start, end) -> DataFrame:
    """Nulls, dates before/after a range and the span of one date column."""
    d = F.to_date(F.col(column))
    return df.select(
        F.lit(source).alias("source_column"),
        F.count("*").alias("n_rows"),
        F.count(F.when(d.isNull(), 1)).alias("n_null"),
        F.count(F.when(d < F.lit(start), 1)).alias("n_before"),
        F.count(F.when(d > F.lit(end), 1)).alias("n_after"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"))


def diff_columns(old: DataFrame, new: DataFrame, columns: list[str],
                 date_col: str = "cal_date") -> DataFrame:
    """Per date and column, the distinct old values where they differ from the new one.

    ``old`` may hold several rows per date (they are aggregated to a sorted array of
    distinct text values, null written ``NULL``); ``new`` holds one row per date.
    Dates of ``new`` missing from ``old`` give a ``row`` finding.
    """
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))

    o = old.where(F.col(date_col).isNotNull()).select(
        date_col, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               txt(c).alias("v")) for c in columns])).alias("p"))
    o = o.groupBy(date_col, "p.column_name").agg(
        F.array_sort(F.collect_set("p.v")).alias("legacy_values"))
    n = new.select(date_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), txt(c).alias("new_value"))
        for c in columns])).alias("p")).select(date_col, "p.column_name", "p.new_value")
    both = n.join(o, [date_col, "column_name"], "inner")
    changed = both.where(F.col("legacy_values") != F.array(F.col("new_value"))).select(
        date_col, "column_name", "legacy_values", "new_value")
    old_dates = old.where(F.col(date_col).isNotNull()).select(date_col).distinct()
    missing = new.select(date_col).join(old_dates, date_col, "left_anti").select(
        date_col, F.lit("row").alias("column_name"),
        F.array().cast("array<string>").alias("legacy_values"),
        F.lit("present").alias("new_value"))
    return changed.unionByName(missing)
