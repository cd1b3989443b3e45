"""Streaming and restartable incremental jobs over postings and the holiday feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.jobs import sql_common as Q
from calendula.jobs.attributes import _regional_enrich_sql, enrich
from calendula.jobs.common import REPORT_SPEC, RegionalCalendar, read
from calendula.jobs.feed import CLEAN_TABLE, LOAD_HOLIDAY_FEED_SQL
from calendula.jobs.postings import CLOSE_DAYS_CTES, with_close_day
from calendula.operators import feed as FD
from calendula.operators.business_days import RANGE_END, RANGE_START
from calendula.plans.incremental import LatestTable, apply_in_batches
from calendula.sources.tables import SCHEMAS, new_run_folder, read_table, write_table
from calendula.streaming import postings as SP

STREAM_COLUMNS = ("holiday_name", "is_business_day", "fiscal_year_label", "fiscal_quarter_label")


def _postings_stream(spark: SparkSession, root: str) -> DataFrame:
    return SP.stream_source(spark, root, "postings.parquet", SCHEMAS["postings"])


def _sink(df: DataFrame, folder: str, mode: str = "append"):
    return (df.writeStream.format("parquet").outputMode(mode)
            .option("checkpointLocation", f"{folder}/_checkpoint")
            .option("path", f"{folder}/out")
            .trigger(availableNow=True).start())


def stream_enrich_postings(spark: SparkSession, root: str, folder: str | None = None
                           ) -> DataFrame:
    """Enrich arriving postings and append each row once to the output table."""
    folder = folder or new_run_folder(spark, "stream_enrich")
    rules = read(spark, root, "holiday_rules")
    cal = RegionalCalendar(rules)
    enriched = SP.enrich_stream(_postings_stream(spark, root), rules, cal.lookup(),
                                cal.row_bound, REPORT_SPEC, STREAM_COLUMNS)
    SP.run_to_end(_sink(enriched.select("posting_id", "ingested_at", "posting_date",
                                        *STREAM_COLUMNS), folder))
    return spark.read.parquet(f"{folder}/out")


def stream_daily_business_totals(spark: SparkSession, root: str, folder: str | None = None
                                 ) -> DataFrame:
    """Running per-region, per-day totals of current postings from the stream."""
    folder = folder or new_run_folder(spark, "stream_totals")
    deltas = SP.posting_deltas(_postings_stream(spark, root), RANGE_START, RANGE_END)
    SP.run_to_end(_sink(deltas, folder))
    rules = read(spark, root, "holiday_rules")
    cal = RegionalCalendar(rules)
    totals = SP.totals_from_deltas(spark.read.schema(SP.DELTA_SCHEMA).parquet(f"{folder}/out"))
    return SP.with_business_day(totals, cal.business_days(), rules, cal.row_bound)


def stream_late_posting_alerts(spark: SparkSession, root: str, folder: str | None = None
                               ) -> DataFrame:
    """One alert per posting delivery that arrives after its fiscal month closed.

    Repeated deliveries are dropped whenever they come, so there is no watermark; only
    late deliveries enter that state.
    """
    folder = folder or new_run_folder(spark, "stream_late")
    rules = read(spark, root, "holiday_rules")
    s = with_close_day(_postings_stream(spark, root), rules).where(F.col("days_late") > 0)
    alerts = (s.dropDuplicates(["posting_id", "ingested_at"])
              .select("posting_id", "ingested_at", "posting_date", "close_date",
                      F.col("days_late").cast("int").alias("days_late")))
    SP.run_to_end(_sink(alerts, folder))
    return spark.read.parquet(f"{folder}/out")


def stream_silent_entity_alerts(spark: SparkSession, root: str, folder: str | None = None, n: int = 10,
                                files_per_trigger: int | None = None) -> DataFrame:
    """One alert per silence: an entity delivered nothing up to the n-th business day after a delivery.

    ``postings`` comes in order of arrival; corrections and repeats count as deliveries too.
    """
    folder = folder or new_run_folder(spark, "stream_silence")
    day = F.to_date("ingested_at")
    source = SP.stream_source(spark, root, "postings.parquet", SCHEMAS["postings"], files_per_trigger)
    delivered = source.where(day.between(F.lit(RANGE_START), F.lit(RANGE_END))).select("entity_code", F.unix_date(day).alias("day"))
    work = RegionalCalendar(read(spark, root, "holiday_rules")).business_days().where("region_code is null and is_business_day = 1")
    days = [r[0] for r in work.select(F.unix_date("cal_date").alias("d")).orderBy("d").collect()]  # bounded by the calendar
    SP.run_to_end(_sink(SP.silence_alerts(delivered, days, n), folder))
    return spark.read.parquet(f"{folder}/out")


def stream_holiday_feed_upsert(spark: SparkSession, root: str, table: str = CLEAN_TABLE,
                               folder: str | None = None) -> DataFrame:
    """Apply feed deliveries per micro-batch to the clean holiday table.

    Each batch quarantines its unusable rows, appends its usable ones to the
    delivery log and rebuilds the (small, bounded) clean table from the log, so
    the result does not depend on how deliveries are split into batches and a
    replayed batch changes nothing.
    """
    folder = folder or new_run_folder(spark, "stream_feed")
    source = SP.stream_source(spark, root, "holiday_feed.parquet", SCHEMAS["holiday_feed"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        FD.feed_quarantine(batch).write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id}")
        FD.usable_feed(batch).drop("__key").write.mode("append").parquet(f"{folder}/deliveries")
        log = spark.read.parquet(f"{folder}/deliveries")
        clean = FD.collapse_feed(log.withColumn("__key", FD.name_key(F.col("holiday_name"))))
        write_table(clean, table, f"{folder}/tables")

    q = (source.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .trigger(availableNow=True).start())
    SP.run_to_end(q)
    return read_table(spark, table)


def resume_posting_enrichment(spark: SparkSession, root: str, location: str | None = None,
                              days_per_commit: int = 366) -> DataFrame:
    """Enrich postings batch by batch (days of arrival), resuming after a stop.

    Each group of ``days_per_commit`` arrival days is enriched, appended and
    committed together with its last day; a rerun continues with the last committed
    day, to which more rows may have come.
    """
    table = LatestTable(spark, location or new_run_folder(spark, "resume_enrich"))
    rules = read(spark, root, "holiday_rules")
    cal = RegionalCalendar(rules).materialized()
    cols = ("is_business_day", "holiday_name", "fiscal_year_label", "fiscal_quarter_label")

    def transform(batch: DataFrame) -> DataFrame:
        return enrich(batch, cal, columns=cols).select(
            "posting_id", "entity_code", "posted_at", "amount", "ingested_at",
            "posting_date", *cols)

    apply_in_batches(table, read(spark, root, "postings"), transform, days_per_commit)
    return table.current()


# --- reference SQL (DuckDB) ---------------------------------------------------

STREAM_ENRICH_POSTINGS_SQL = (
    "SELECT posting_id, ingested_at, posting_date, holiday_name, is_business_day, "
    f"fiscal_year_label, fiscal_quarter_label FROM ({_regional_enrich_sql('postings')})")

RESUME_POSTING_ENRICHMENT_SQL = (
    "SELECT posting_id, entity_code, posted_at, amount, ingested_at, posting_date, is_business_day, "
    "holiday_name, fiscal_year_label, fiscal_quarter_label FROM ("
    + _regional_enrich_sql("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
                           "PARTITION BY posting_id ORDER BY ingested_at DESC) AS rn FROM postings) "
                           "WHERE rn = 1)") + ")")

STREAM_DAILY_BUSINESS_TOTALS_SQL = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes(), Q.CURRENT) + f"""
, c AS (SELECT {Q.code('region_code')} AS region, CAST(posted_at AS DATE) AS posting_date, amount,
               {Q.code('currency')} AS currency FROM cur
        WHERE CAST(posted_at AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'),
g AS (SELECT region, posting_date, count(*) AS n_postings,
             sum(amount) FILTER (WHERE currency = 'BRL') AS amount_brl FROM c GROUP BY ALL)
SELECT g.region, g.posting_date, b.is_business_day, g.n_postings, g.amount_brl
FROM g LEFT JOIN bdays b
  ON b.region_code IS NOT DISTINCT FROM (CASE WHEN g.region IN (SELECT region FROM regions)
                                              THEN g.region END)
 AND b.cal_date = g.posting_date"""

STREAM_LATE_POSTING_ALERTS_SQL = CLOSE_DAYS_CTES + """
, r AS (SELECT DISTINCT posting_id, ingested_at, CAST(posted_at AS DATE) AS posting_date FROM postings
        WHERE CAST(posted_at AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31')
SELECT r.posting_id, r.ingested_at, r.posting_date, c.close_date,
       CAST(date_diff('day', c.close_date, CAST(r.ingested_at AS DATE)) AS INTEGER) AS days_late
FROM r JOIN close c ON c.ym = year(r.posting_date) * 100 + month(r.posting_date)
WHERE CAST(r.ingested_at AS DATE) > c.close_date"""

STREAM_SILENT_ENTITY_ALERTS_SQL = Q.with_ctes(Q.rule_ctes(), Q.business_days_ctes()) + """
, w AS (SELECT cal_date, business_day_index AS i, is_business_day AS b FROM bdays WHERE region_code IS NULL),
e AS (SELECT DISTINCT entity_code, CAST(ingested_at AS DATE) AS d FROM postings
      WHERE CAST(ingested_at AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'),
n AS (SELECT entity_code, d, lead(d) OVER (PARTITION BY entity_code ORDER BY d) AS next FROM e)
SELECT entity_code, d AS last_delivery_date, a.cal_date AS alert_date
FROM n JOIN w ON w.cal_date = n.d JOIN w a ON a.b = 1 AND a.i = w.i + 10
WHERE (next IS NULL OR next > a.cal_date) AND a.cal_date < (SELECT max(d) FROM e)"""

STREAM_HOLIDAY_FEED_UPSERT_SQL = LOAD_HOLIDAY_FEED_SQL
