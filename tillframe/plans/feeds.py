"""Daily loads of the paged sales feed.

``raw`` holds each day's pages as landed JSON (one line per page), in a
folder per day; ``stg`` holds the day's records converted to Avro or CSV.
Every day is replaced as a whole, so rerunning a day is safe.  A ledger table
records which days are loaded, so an interrupted backfill resumes where it
stopped.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.schemas import FEED_RECORD
from tillframe.sources import feed, files, writers
from tillframe.sources.tables import path_missing

LEDGER_SCHEMA = T.StructType([
    T.StructField("ds", T.DateType()),
    T.StructField("records", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def day_path(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/ds={day}"


def _days(start, end) -> list[str]:
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Days loaded so far; an empty table before the first load."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except Exception as exc:
        if path_missing(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def land_days(spark: SparkSession, days: list[str], fetch: feed.Fetch, raw_root: str) -> None:
    """Fetch the pages of ``days`` and replace those days' raw folders with them.

    The folders are replaced once every page has come, so a failed fetch
    keeps what was landed before.
    """
    pages = feed.fetch_pages(spark, days, fetch).select("body", "ds")
    # Only days with a row are replaced, and a day may have no page any more.
    empty = spark.createDataFrame([("[]", d) for d in days], "body string, ds string")
    writers.overwrite_partitions(pages.unionByName(empty), raw_root, "ds", fmt="text", spread=False)


def read_raw_day(spark: SparkSession, raw_root: str, day: str) -> DataFrame:
    """Records of one landed day; a malformed record fails the job."""
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in FEED_RECORD.fields])
    return (spark.read.schema(nullable).option("mode", "FAILFAST")
            .json(day_path(raw_root, day)))


def stage_day_avro(spark: SparkSession, day: str, raw_root: str, stg_root: str) -> int:
    """Convert one landed day to Avro, replacing the day's staged folder.

    The records are checked before writing, so a record breaking the schema
    fails the day and leaves its previous staged output in place.
    """
    records = read_raw_day(spark, raw_root, day)
    n = records.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(files.required_fields_missing(records)).alias("bad")).first()
    if n["bad"]:
        raise feed.FeedError(f"{day}: {n['bad']} records break the purchase schema")
    files.write_avro(records, day_path(stg_root, day))
    return n["n"]


def stage_day_csv(spark: SparkSession, day: str, raw_root: str, stg_root: str,
                  publish_root: str | None = None) -> int:
    """Convert one landed day to CSV and publish it under the same relative folder."""
    records = read_raw_day(spark, raw_root, day)
    n = records.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(files.required_fields_missing(records)).alias("bad")).first()
    if n["bad"]:
        raise feed.FeedError(f"{day}: {n['bad']} records break the purchase schema")
    files.write_csv(records, day_path(stg_root, day))
    if publish_root is not None:
        files.write_csv(records, day_path(publish_root, day))
    return n["n"]


def _record_days(spark: SparkSession, ledger: str, counts: list[tuple[str, int]], run_id: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(dt.date.fromisoformat(d), int(n), run_id, now) for d, n in counts]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(ledger)


def _stage_day(spark: SparkSession, day: str, raw_root: str, stg_root: str, stage: str, publish_root: str | None) -> int:
    if stage == "avro":
        return stage_day_avro(spark, day, raw_root, stg_root)
    return stage_day_csv(spark, day, raw_root, stg_root, publish_root)


def run_daily(spark: SparkSession, start, end, fetch: feed.Fetch, raw_root: str, stg_root: str,
              ledger: str, stage: str = "avro", publish_root: str | None = None) -> list[str]:
    """Load each day of ``[start, end]`` not in the ledger, one at a time in date order.

    Each day is fetched, landed as raw JSON, and staged as Avro or CSV, then
    recorded in the ledger.  A failing day stops the run with the earlier
    days recorded, so the next run catches up from the failed day.
    """
    done = {r.ds.isoformat() for r in read_ledger(spark, ledger).select("ds").distinct().collect()}
    run_id = uuid.uuid4().hex
    loaded = []
    for day in _days(start, end):
        if day in done:
            continue
        land_days(spark, [day], fetch, raw_root)
        _record_days(spark, ledger, [(day, _stage_day(spark, day, raw_root, stg_root, stage, publish_root))], run_id)
        loaded.append(day)
    return loaded


def reload_days(spark: SparkSession, days: list[str], fetch: feed.Fetch, raw_root: str, stg_root: str,
                ledger: str, stage: str = "avro", publish_root: str | None = None) -> dict[str, str]:
    """Load ``days`` again, whether loaded before or not; other days stay as they are.

    ``stage`` and ``publish_root`` are those of the daily load.
    A day that cannot be loaded keeps its staged records and does not stop the
    others.  Returns the failed days with their errors, and logs them.
    """
    run_id, failed = uuid.uuid4().hex, {}
    for day in days:
        try:
            land_days(spark, [day], fetch, raw_root)
            _record_days(spark, ledger, [(day, _stage_day(spark, day, raw_root, stg_root, stage, publish_root))], run_id)
        except (PySparkException, feed.FeedError) as exc:
            failed[day] = str(exc)
            logging.getLogger(__name__).warning("%s was not loaded again: %s", day, exc)
    return failed


def read_raw_days(spark: SparkSession, raw_root: str, days: list[str]) -> DataFrame:
    """Records landed under ``raw_root`` for ``days``, with their ``ds`` text.

    The ``ds`` filter prunes the scan to those days' folders.
    """
    fields = [T.StructField(f.name, f.dataType, True) for f in FEED_RECORD.fields]
    schema = T.StructType(fields + [T.StructField("ds", T.StringType())])
    return (spark.read.schema(schema).option("mode", "FAILFAST").json(raw_root)
            .filter(F.col("ds").isin(*days)))


def backfill(spark: SparkSession, start, end, fetch: feed.Fetch, raw_root: str, ledger: str) -> DataFrame:
    """Land every day of ``[start, end]`` missing from the ledger, in one parallel job.

    Days are fetched one task per day and landed with a dynamic partition
    overwrite, then counted from the landed files (the feed is never fetched
    twice) and recorded in the ledger, empty days with 0 records.  Returns
    ``ds, records`` of the days this run loaded; a second run loads nothing.
    """
    run_id = uuid.uuid4().hex
    loaded = {r.ds.isoformat() for r in read_ledger(spark, ledger).select("ds").distinct().collect()}
    missing = [d for d in _days(start, end) if d not in loaded]
    if missing:
        days = spark.createDataFrame([(d,) for d in missing], "ds string")
        land_days(spark, missing, fetch, raw_root)
        counts = read_raw_days(spark, raw_root, missing).groupBy("ds").agg(
            F.count(F.lit(1)).alias("records"))
        entries = (days.join(counts, "ds", "left")
                   .select(F.to_date("ds").alias("ds"),
                           F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                           F.lit(run_id).alias("run_id"), F.current_timestamp().alias("loaded_at")))
        entries.write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger).filter(F.col("run_id") == run_id).select("ds", "records")
