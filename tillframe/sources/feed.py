"""Reading a paged HTTP-style sales feed on the executors.

A feed answers ``fetch(day, page) -> (status, body)``: status 200 with a JSON
array of records, or 404 past the last page.  Each day is fetched by one
task, page after page, so many days load in parallel and no record passes
through the Spark driver.  The page bodies are kept as text; the JVM parses
them (``from_json``), not Python.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.schemas import FEED_RECORD

Fetch = Callable[[str, int], tuple[int, str]]

NOT_FOUND = 404
PAGE_SCHEMA = "ds string, page int, body string"
BATCH_PAGES = 50  # pages that a task hands to Spark at once


class FeedError(RuntimeError):
    """A page answered something other than a JSON array or 'not found'."""


def fetch_day(fetch: Fetch, day: str) -> Iterator[tuple[int, str]]:
    """Pages 1, 2, ... of one day until 'not found'; any other failure raises."""
    for page in itertools.count(1):
        status, body = fetch(day, page)
        if status == NOT_FOUND:
            return
        if status != 200:
            raise FeedError(f"{day} page {page}: status {status}")
        records = json.loads(body)
        if not isinstance(records, list):
            raise FeedError(f"{day} page {page}: body is not a JSON array")
        # One line per page: the array re-serialized without indentation.
        yield page, json.dumps(records, ensure_ascii=False, separators=(",", ":"))


def fetch_pages(spark: SparkSession, days: list[str], fetch: Fetch) -> DataFrame:
    """``ds, page, body`` for every page of every day in ``days``.

    The day list is a local relation, which Spark spreads one day per slice
    up to the number of cores, so days are fetched in parallel with no extra
    job to count or partition them.  A retried task fetches its days again;
    fetches only read, so that is safe.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day in batch["ds"]:
                for pages in itertools.batched(fetch_day(fetch, day), BATCH_PAGES):
                    yield pd.DataFrame([(day, *page) for page in pages], columns=["ds", "page", "body"])

    day_list = spark.createDataFrame([(d,) for d in days], "ds string")
    return day_list.mapInPandas(run, PAGE_SCHEMA)


def records_of(pages: DataFrame, schema: T.StructType = FEED_RECORD) -> DataFrame:
    """Explode page bodies into records, failing on text that is not valid JSON."""
    arr = F.from_json("body", T.ArrayType(schema), {"mode": "FAILFAST"})
    return pages.select("ds", "page", F.inline(arr))
