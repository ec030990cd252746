"""The paged sales feed as a Spark data source: ``spark.read.format("paged_sales_feed")``.

Options:

* ``start``, ``end`` - the inclusive day range, ``YYYY-MM-DD``;
* ``fetcher`` - ``package.module:name`` of the fetch callable (or of a class
  whose instances are callables), importable on the executors;
* ``fetcher_arg`` - optional text passed to that class when it is built;

Each day is one input partition, so days are fetched in parallel, page after
page within a day, on the executors.  Rows are ``ds, page, body`` with the
page's JSON array as text; :func:`tillframe.sources.feed.records_of` parses
them in the JVM.
"""

from __future__ import annotations

import datetime as dt
import importlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tillframe.sources.feed import PAGE_SCHEMA, fetch_day


def _days(start: str, end: str) -> list[str]:
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]


def resolve_fetcher(path: str, arg: str | None = None):
    """The fetch callable named ``package.module:name``, built with ``arg`` if given."""
    module_name, _, attr = path.partition(":")
    target = getattr(importlib.import_module(module_name), attr)
    if arg is not None:
        return target(arg)
    return target() if isinstance(target, type) else target


class DayPartition(InputPartition):
    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.days = _days(options["start"], options["end"])
        self.fetcher = options["fetcher"]
        self.fetcher_arg = options.get("fetcher_arg")

    def partitions(self):
        return [DayPartition(d) for d in self.days]

    def read(self, partition: DayPartition):
        fetch = resolve_fetcher(self.fetcher, self.fetcher_arg)
        for page, body in fetch_day(fetch, partition.day):
            yield partition.day, page, body


class PagedFeedDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_sales_feed"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(self.options)


def read_feed(spark: SparkSession, start: str, end: str, fetcher: str,
              fetcher_arg: str | None = None) -> DataFrame:
    """``ds, page, body`` of every page of every day from ``start`` to ``end``."""
    spark.dataSource.register(PagedFeedDataSource)
    reader = (spark.read.format(PagedFeedDataSource.name())
              .option("start", start).option("end", end).option("fetcher", fetcher))
    if fetcher_arg is not None:
        reader = reader.option("fetcher_arg", fetcher_arg)
    return reader.load()
