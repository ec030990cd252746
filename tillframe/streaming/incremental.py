"""Incremental pickup of newly landed raw sales files.

The file source remembers which files it has processed in its checkpoint,
and the Parquet file sink commits each batch exactly once through its own
metadata log.  A stopped run resumes after the last committed batch, files
landed late (for an older day) are still picked up, and a run with nothing
new adds nothing.  A file rewritten in place is not picked up again, so
landing areas whose folders are delivered again need
:mod:`tillframe.streaming.corrections`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillframe.plans.layers import silver_sales
from tillframe.schemas import RAW_SALES
from tillframe.sources.files import CSV_READ


def start_raw_sales_to_silver(spark: SparkSession, landing: str, silver: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              strict: bool = True) -> StreamingQuery:
    """Start converting CSV files landed under ``landing`` into the silver table.

    Rows are cleaned as in the batch silver job and appended to ``silver``,
    partitioned by purchase date.  With ``available_now`` the query processes
    everything landed so far, in batches, and stops.
    """
    reader = spark.readStream.schema(RAW_SALES).options(**CSV_READ).option(
        "recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = silver_sales(reader.csv(landing), strict)
    writer = (cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("purchase_date").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(silver)


def run_raw_sales_to_silver(spark: SparkSession, landing: str, silver: str, checkpoint: str,
                            **options) -> None:
    """Process every file landed so far, then stop."""
    query = start_raw_sales_to_silver(spark, landing, silver, checkpoint, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
