"""Holiday calendars as Spark jobs: rules expanded over years, per region.

Rules are tiny; the expansion is a per-rule ``explode(sequence(...))`` over the
years it applies to, so there is no cross join and the output grows only with
rules x years.  Names are collapsed by a case- and space-insensitive key, and the
lookup keeps one row per region and date, so joining it never multiplies facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calendula.functions.dates import compat_easter_sunday, with_easter
from calendula.functions.text import name_key, strip, upper_code
from calendula.spec import DEFAULT_EASTER_HOLIDAYS, DEFAULT_FIXED_HOLIDAYS

DEFAULT_FIRST_YEAR = 2015
DEFAULT_LAST_YEAR = 2030
NAME_SEPARATOR = " / "

_RULE_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()), T.StructField("region_code", T.StringType()),
    T.StructField("holiday_name", T.StringType()), T.StructField("rule_kind", T.StringType()),
    T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType()),
    T.StructField("offset_days", T.IntegerType()), T.StructField("first_year", T.IntegerType()),
    T.StructField("last_year", T.IntegerType()),
])


def default_rules(spark: SparkSession) -> DataFrame:
    """The 19 built-in national rules (13 fixed dates, 6 offsets from Easter).

    Built as an inline table of literals, so it runs inside the JVM (no Python
    worker is started to read it).
    """
    rows = [(i + 1, None, name, "fixed", m, d, None, None, None)
            for i, (m, d, name) in enumerate(DEFAULT_FIXED_HOLIDAYS)]
    base = len(rows)
    rows += [(base + i + 1, None, name, "easter", None, None, off, None, None)
             for i, (off, name) in enumerate(DEFAULT_EASTER_HOLIDAYS)]
    def sql_value(v) -> str:
        if v is None:
            return "NULL"
        return "'" + v.replace("'", "''") + "'" if isinstance(v, str) else str(int(v))

    values = ", ".join("(" + ", ".join(sql_value(v) for v in row) + ")" for row in rows)
    names = ", ".join(f.name for f in _RULE_SCHEMA.fields)
    casts = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                      for f in _RULE_SCHEMA.fields)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({names})")


def holiday_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(cal_date, holiday_name) rows as a holiday table; any such DataFrame works too."""
    schema = T.StructType([T.StructField("cal_date", T.DateType()),
                           T.StructField("holiday_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def _kind(rules: DataFrame) -> Column:
    return F.lower(strip(F.col("rule_kind")))


def _with_years(rules: DataFrame, first_year: int | None, last_year: int | None,
                years: DataFrame | None) -> DataFrame:
    """One row per rule and year it applies to.

    With ``years`` (a DataFrame with int column ``y``) the rule years are limited to
    that set: each rule explodes over the span of those years, then a semi join
    keeps the years present.
    """
    if years is not None:
        years = years.select(F.col("y").cast("int").alias("y")).where(F.col("y").isNotNull())
        fy = years.select(F.min("y")).scalar()
        ly = years.select(F.max("y")).scalar()
    else:
        fy, ly = F.lit(first_year), F.lit(last_year)
    lo = F.greatest(F.coalesce(F.col("first_year"), fy), fy)
    hi = F.least(F.coalesce(F.col("last_year"), ly), ly)
    out = rules.withColumn(
        "y", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))))
    if years is not None:
        out = out.join(years.distinct(), "y", "left_semi")
    return out


def fixed_holidays(rules: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                   last_year: int = DEFAULT_LAST_YEAR, years: DataFrame | None = None
                   ) -> DataFrame:
    """Dates of the fixed-date rules; impossible dates (31 April, 29 February of a
    common year, month 13) give no row and no error."""
    r = rules.where((_kind(rules) == "fixed") & F.col("month").isNotNull()
                    & F.col("day").isNotNull()
                    & F.col("month").between(1, 12) & F.col("day").between(1, 31))
    r = _with_years(r, first_year, last_year, years)
    month_len = F.dayofmonth(F.last_day(F.make_date(F.col("y"), F.col("month"), F.lit(1))))
    valid = F.col("day") <= month_len
    return (r.where(valid)
             .select("rule_id", "region_code",
                     F.make_date("y", "month", "day").alias("cal_date"),
                     strip(F.col("holiday_name")).alias("holiday_name"),
                     F.col("y").alias("year")))


def moveable_holidays(rules: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                      last_year: int = DEFAULT_LAST_YEAR, years: DataFrame | None = None,
                      compat: bool = False) -> DataFrame:
    """Dates of the Easter-relative rules: Easter Sunday of the year plus the offset."""
    r = rules.where((_kind(rules) == "easter") & F.col("offset_days").isNotNull())
    r = _with_years(r, first_year, last_year, years).where(F.col("y") >= 1583)
    if compat:
        r = r.withColumn("__easter", compat_easter_sunday(F.col("y")))
    else:
        r = with_easter(r, "y", "__easter")
    easter = F.col("__easter")
    return r.select(
        "rule_id", F.col("y").alias("year"), "region_code",
        F.date_add(easter, F.col("offset_days")).alias("cal_date"),
        strip(F.col("holiday_name")).alias("holiday_name"))


def all_holidays(rules: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                 last_year: int = DEFAULT_LAST_YEAR, years: DataFrame | None = None,
                 compat: bool = False) -> DataFrame:
    """Fixed and moveable dates together, every occurrence kept."""
    cols = ["rule_id", "rule_kind", "region_code", "cal_date", "holiday_name", "year"]
    fixed = fixed_holidays(rules, first_year, last_year, years).withColumn(
        "rule_kind", F.lit("fixed"))
    moveable = moveable_holidays(rules, first_year, last_year, years, compat).withColumn(
        "rule_kind", F.lit("easter"))
    return fixed.select(*cols).unionByName(moveable.select(*cols))


# Largest region list carried as a literal; beyond it a scalar subquery is used.
MAX_LITERAL_REGIONS = 10_000


def list_regions(rules: DataFrame, limit: int = MAX_LITERAL_REGIONS) -> list[str] | None:
    """Sorted normalised region codes of the rules, or None when there are more
    than ``limit`` (one small aggregate over the rule table)."""
    codes = (rules.where(F.col("region_code").isNotNull())
             .select(upper_code(F.col("region_code")).alias("r")).distinct()
             .limit(limit + 1).collect())
    if len(codes) > limit:
        return None
    return sorted(r.r for r in codes)


def rule_regions(rules: DataFrame, regions: list[str] | None = None) -> Column:
    """Array of the rules' normalised region codes: a literal when the list is
    known, else a scalar subquery."""
    if regions is not None:
        return F.array(*[F.lit(r) for r in regions]).cast("array<string>")
    return rules.where(F.col("region_code").isNotNull()).select(
        F.array_sort(F.collect_set(upper_code(F.col("region_code"))))).scalar()


def known_region(region: Column, rules: DataFrame, regions: list[str] | None = None) -> Column:
    """The region when some rule names it, else null (national calendar)."""
    if regions is not None:
        return F.when(region.isin(*regions), region) if regions else F.lit(None).cast("string")
    return F.when(F.array_contains(rule_regions(rules), region), region)


def regional_holiday_calendar(rules: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                              last_year: int = DEFAULT_LAST_YEAR,
                              years: DataFrame | None = None,
                              regions: list[str] | None = None) -> DataFrame:
    """Per region (and null = national only) every holiday date and name.

    National rules are fanned out to every region by ``explode`` over the region
    list (a scalar subquery), not by a join.  Spellings equal after trimming and
    case folding collapse into one row named after the smallest rule_id.
    """
    targets = rule_regions(rules, regions)
    h = all_holidays(rules, first_year, last_year, years).withColumn(
        "region", upper_code(F.col("region_code")))
    national_targets = F.concat(F.array(F.lit(None).cast("string")), targets)
    h = h.withColumn("region_code", F.explode(
        F.when(F.col("region").isNull(), national_targets).otherwise(F.array(F.col("region")))))
    return (h.groupBy("region_code", "cal_date", name_key(F.col("holiday_name")).alias("k"))
             .agg(F.min_by("holiday_name", "rule_id").alias("holiday_name"),
                  F.array_sort(F.collect_list("rule_id")).alias("rule_ids"),
                  F.min("year").alias("year"))
             .drop("k"))


def holiday_lookup(holidays: DataFrame, keys: tuple[str, ...] = ("region_code", "cal_date")
                   ) -> DataFrame:
    """One row per key: distinct names joined with ' / ' in code-point order."""
    return (holidays.groupBy(*keys)
            .agg(F.array_sort(F.collect_set("holiday_name")).alias("names"),
                 F.min("year").alias("year"))
            .select(*keys,
                    F.array_join("names", NAME_SEPARATOR).alias("holiday_name"),
                    F.size("names").cast("int").alias("n_holidays"),
                    F.lit(1).alias("is_holiday"),
                    "year"))


def regional_holiday_lookup(rules: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                            last_year: int = DEFAULT_LAST_YEAR,
                            years: DataFrame | None = None,
                            regions: list[str] | None = None) -> DataFrame:
    return holiday_lookup(regional_holiday_calendar(rules, first_year, last_year, years,
                                                    regions))


def default_holiday_lookup(spark: SparkSession, first_year: int, last_year: int,
                           years: DataFrame | None = None) -> DataFrame:
    """Built-in national holidays, one row per date (cal_date, holiday_name, ...)."""
    h = all_holidays(default_rules(spark), first_year, last_year, years)
    return holiday_lookup(h, keys=("cal_date",))


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int,
                     rules: DataFrame | None = None) -> DataFrame:
    """Holidays of whole years ``first_year..last_year`` as (cal_date, holiday_name),
    one row per occurrence; the built-in national rules unless ``rules`` is given."""
    rules = default_rules(spark) if rules is None else rules
    return all_holidays(rules, first_year, last_year).select("cal_date", "holiday_name")


def holiday_collisions(regional: DataFrame) -> DataFrame:
    """Region and date pairs that carry two or more distinct holidays."""
    return (regional.groupBy("region_code", "cal_date")
            .agg(F.array_sort(F.collect_set("holiday_name")).alias("names"))
            .withColumn("n_holidays", F.size("names").cast("int"))
            .where(F.col("n_holidays") >= 2))
