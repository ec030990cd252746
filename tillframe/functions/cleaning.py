"""Cleansing of dirty text fields from the raw retail feeds.

Every function takes ``strict``.  Strict (the default) makes the Spark job
fail on a value that has an accepted shape but no valid meaning, so bad input
never reaches a silver table silently.  Lenient mode gives NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted date shapes as one pattern: a 4-digit year, then
# "-Mon-", "-M-" or "/M/", then a 1-2 digit day.  \z anchors at the very end:
# Java's $ would also accept a trailing newline.
DATE_SHAPE = r"^[0-9]{4}(-[A-Za-z]{3}-|-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}\z"

# Parse patterns of the three shapes.  Spark reads month names in any case.
NAMED_MONTH_FORMAT = "yyyy-MMM-d"
DASHED_FORMAT = "yyyy-M-d"
SLASHED_FORMAT = "yyyy/M/d"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail_or_null(strict: bool, message: str, value: Column) -> Column:
    if strict:
        return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))
    return F.lit(None)


def parse_dirty_date(c: Column | str, strict: bool = True) -> Column:
    """Read a date written as ``yyyy-MMM-d``, ``yyyy-M-d`` or ``yyyy/M/d``.

    The month name may be in any case; days and months may be zero-padded.
    Any other text, including text with surrounding spaces, gives NULL.  Text
    of an accepted shape that is no real date (``2022-02-30``, ``2022-Foo-1``)
    fails the job when ``strict``.

    One regular expression checks the shape; two characters then pick the
    format, and the text is parsed once.
    """
    c = _as_col(c)
    slashed = F.substring(c, 5, 1) == F.lit("/")
    named = F.substring(c, 6, 1) > F.lit("9")
    parsed = (F.when(slashed, F.try_to_date(c, SLASHED_FORMAT))
              .when(named, F.try_to_date(c, NAMED_MONTH_FORMAT))
              .otherwise(F.try_to_date(c, DASHED_FORMAT)))
    checked = F.coalesce(parsed, _fail_or_null(strict, "not a valid date: ", c).cast("date"))
    return F.when(c.rlike(DATE_SHAPE), checked).otherwise(F.lit(None).cast("date"))


def clean_price(c: Column | str, strict: bool = True) -> Column:
    """Delete every character but digits and dots, then read a double.

    ``-3`` gives 3, ``12,50`` gives 1250 and ``$1,200.50`` gives 1200.5, as the
    feed's loaders always did.  Text that leaves no valid number fails the job
    when ``strict``.
    """
    c = _as_col(c)
    value = F.regexp_replace(c, r"[^0-9.]", "").try_cast("double")
    return F.when(c.isNotNull(), F.coalesce(
        value, _fail_or_null(strict, "not a valid price: ", c).cast("double")))


def strict_bigint(c: Column | str, strict: bool = True) -> Column:
    """Read integer text as a 64-bit integer; other text fails when ``strict``."""
    c = _as_col(c)
    return F.when(c.isNotNull(), F.coalesce(
        c.try_cast("bigint"), _fail_or_null(strict, "not an integer: ", c).cast("bigint")))


def split_full_name(c: Column | str, strict: bool = True) -> tuple[Column, Column]:
    """Split a full name at every single space into (first, last).

    The first and second pieces are returned, so ``A B C`` has last name ``B``
    and ``A  B`` (two spaces) an empty last name.  A name without a space fails
    the job when ``strict``.
    """
    c = _as_col(c)
    parts = F.split(c, " ", -1)
    one_word = F.size(parts) < 2
    first = (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(one_word, _fail_or_null(strict, "full name has no space: ", c))
             .otherwise(parts.getItem(0)))
    last = (F.when(c.isNull() | one_word, F.lit(None).cast("string"))
            .otherwise(parts.getItem(1)))
    return first, last
