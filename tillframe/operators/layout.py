"""Labels for range- and list-partitioned tables, and reads that prune them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OTHER = "other"


def _month_start(d: dt.date, add: int = 0) -> dt.date:
    m = d.year * 12 + d.month - 1 + add
    return dt.date(m // 12, m % 12 + 1, 1)


def month_range_label(col: Column, first_month: str, last_month: str, strict: bool = False) -> Column:
    """``YYYY-MM`` of the half-open monthly range holding ``col``.

    Ranges run from ``first_month`` to ``last_month`` (``YYYY-MM``), each from
    its first day included to the next month's first day excluded.  A NULL
    date or one outside every range is ``other``, or fails the job when
    ``strict`` (a range-partitioned table without a default partition).
    """
    lo = _month_start(dt.date.fromisoformat(first_month + "-01"))
    hi = _month_start(dt.date.fromisoformat(last_month + "-01"), 1)
    inside = (col >= F.lit(lo)) & (col < F.lit(hi))
    outside = (F.raise_error(F.concat(F.lit("no partition for "), col.cast("string"))) if strict
               else F.lit(OTHER))
    return F.when(inside, F.date_format(col, "yyyy-MM")).otherwise(outside)


def list_label(col: Column, lists: dict[str, list[str]], strict: bool = False) -> Column:
    """Name of the list holding ``col`` exactly; ``other`` when none does."""
    out = None
    for name, values in lists.items():
        cond = col.isin(*values)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    fallback = (F.raise_error(F.concat(F.lit("no partition for "), F.coalesce(col, F.lit("NULL"))))
                if strict else F.lit(OTHER))
    return out.otherwise(fallback) if out is not None else fallback


def months_between_days(first_day: dt.date, last_day: dt.date) -> list[str]:
    """``YYYY-MM`` labels of every month touched by an inclusive day range."""
    labels, m = [], _month_start(first_day)
    while m <= last_day:
        labels.append(m.strftime("%Y-%m"))
        m = _month_start(m, 1)
    return labels


def read_month_range(df: DataFrame, date_col: str, part_col: str, first_day, last_day) -> DataFrame:
    """Rows of a month-partitioned table whose date lies in an inclusive range.

    The partition filter names only the months the range touches, so Spark
    lists and reads no other partition folder.
    """
    lo = dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day
    hi = dt.date.fromisoformat(last_day) if isinstance(last_day, str) else last_day
    return (df.filter(F.col(part_col).isin(*months_between_days(lo, hi)))
            .filter(F.col(date_col).between(F.lit(lo), F.lit(hi))))


def _in_order(df: DataFrame, col: str) -> Column:
    """A number for each value of a column that grows with the value; long texts with one beginning share it."""
    kind, value = df.schema[col].dataType, F.col(col)
    if isinstance(kind, T.StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.encode(value, "utf-8"), 1, 7)), 14, "0"), 16, 10).cast("double")
    return (F.unix_date(value) if isinstance(kind, T.DateType) else value).cast("double")


def _with_range(df: DataFrame, number: str, bounds: list[float] | None, bits: int, name: str) -> DataFrame:
    """Add ``name``: how many of the ``2 ** bits - 1`` sorted ``bounds`` are below ``number``, found by halving.

    Each step is a column of its own, so that a row's number is compared ``bits`` times and not with every bound.
    """
    df = df.withColumn(name, F.lit(0))
    if bounds is None:
        return df
    sorted_bounds = F.array(*[F.lit(b) for b in bounds])
    for half in (1 << bit for bit in reversed(range(bits))):
        below = F.get(sorted_bounds, F.col(name) + F.lit(half - 1)) < F.col(number)
        df = df.withColumn(name, F.col(name) + F.when(below, half).otherwise(0))
    return df


def cluster(df: DataFrame, cols: list[str], bits: int = 6) -> DataFrame:
    """Order rows so that a file covers a narrow range of every one of ``cols``, not only of the first.

    Each column is cut into ``2 ** bits`` ranges with about as many rows each,
    and the bits of a row's range numbers, taken from the columns in turn, give
    its place.  Parquet keeps the smallest and largest value of each file, so a
    later filter on any of the columns skips most files.  Values are texts,
    dates or numbers; rows without one count as the smallest.
    """
    names = {c: f"_number_{k}" for k, c in enumerate(cols)}
    cuts = [f"_cut_{k}" for k in range(len(cols))]
    numbered = df.withColumns({n: _in_order(df, c) for c, n in names.items()})
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    # One list of range bounds for each column passes through the Spark driver.
    bounds = numbered.agg(*[F.percentile_approx(n, steps).alias(n) for n in names.values()]).first()
    place = F.lit(0).cast("long")
    for k, (number, cut) in enumerate(zip(names.values(), cuts)):
        numbered = _with_range(numbered, number, bounds[number], bits, cut)
        for bit in range(bits):
            to = bit * len(cols) + len(cols) - 1 - k
            place = place + F.shiftleft(F.shiftright(cut, bit).bitwiseAND(F.lit(1)).cast("long"), to)
    # The columns themselves split a place that holds many rows.
    order = [F.col("_place"), *[F.col(c).asc_nulls_first() for c in cols]]
    placed = numbered.withColumn("_place", place).drop(*names.values(), *cuts)
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place")
