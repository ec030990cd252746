"""CSV in the layout of a relational database's table export, and back.

The export writes a header line; NULL as an empty unquoted field and empty
text as ``""``; fields holding commas, quotes or line breaks quoted with
doubled quotes; decimals as plain numbers; arrays as ``{a,"b c"}``; and
timestamps as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` in UTC; bytes as ``\\x``
followed by lower-case hex.  Reading it back casts every field to the
declared type and fails on a value that does not fit; fixed-width text
columns, exported blank-padded, can be named to have the padding removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV = dict(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False)
# On read, an unquoted empty field is NULL and a quoted one is empty text: the
# parser's NULL marker is set to text that cannot occur in a field.
_READ_CSV = dict(_CSV, nullValue="\u0001NULL\u0001", emptyValue="", multiLine=True, mode="FAILFAST")


def _array_text(c: Column) -> Column:
    def element(x: Column) -> Column:
        needs_quotes = (x.rlike(r'[\s,"{}\\]') | (x == "") | (F.upper(x) == "NULL"))
        escaped = F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), '"', r'\\"')
        return (F.when(x.isNull(), F.lit("NULL"))
                .when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"')))
                .otherwise(x))
    return F.concat(F.lit("{"), F.array_join(F.transform(c, element), ","), F.lit("}"))


def _timestamp_text(c: Column) -> Column:
    # Counted from a zoneless epoch: a session zone with clock changes has no say.
    seconds = (F.unix_micros(c).cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.concat(wall.cast("string"), F.lit("+00"))


def to_export_text(df: DataFrame) -> DataFrame:
    """Every column rendered as the export's text; NULL stays NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            c = _array_text(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = _timestamp_text(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        elif isinstance(f.dataType, T.BinaryType):
            c = F.concat(F.lit("\\x"), F.lower(F.hex(c)))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as export-style CSV files under ``path``."""
    to_export_text(df).write.mode("overwrite").options(**_CSV).csv(path)


def _parse_array(c: Column) -> Column:
    body = F.regexp_replace(F.regexp_replace(c, r"^\{", ""), r"\}$", "")
    tokens = F.regexp_extract_all(body, F.lit(r'"(?:[^"\\]|\\.)*"|[^,]+'), 0)

    def element(t: Column) -> Column:
        quoted = t.startswith('"')
        inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), r"\\(.)", "$1")
        return (F.when(quoted, inner).when(t == "NULL", F.lit(None).cast("string")).otherwise(t))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.transform(tokens, element))


def _parse_timestamp(c: Column) -> Column:
    return F.regexp_replace(c, r"\+00$", "Z")


def _strict_cast(text: Column, value: Column, data_type: T.DataType, name: str) -> Column:
    """``value`` cast to ``data_type``; a non-NULL field that does not fit fails the job.

    ``try_cast`` plus an explicit error keeps this strict whatever the
    session's ANSI setting is.
    """
    cast = value.try_cast(data_type)
    failure = F.raise_error(F.concat(F.lit(f"{name}: value does not fit {data_type.simpleString()}: "),
                                     text)).cast(data_type)
    return F.when(text.isNull(), F.lit(None).cast(data_type)).otherwise(F.coalesce(cast, failure))


def read_export(spark: SparkSession, path: str, schema: T.StructType,
                padded: list[str] | None = None) -> DataFrame:
    """Load export-style CSV with ``schema``'s types, failing on a value that does not fit.

    ``padded`` names fixed-width text columns whose trailing blanks are padding.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(as_text).options(**_READ_CSV).csv(path)
    cols = []
    for f in schema.fields:
        text = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            value = _parse_array(text)
            cols.append(value.cast(f.dataType).alias(f.name))
            continue
        if isinstance(f.dataType, T.BinaryType):
            hex_digits = F.regexp_replace(text, r"^\\x", "")
            value = F.unhex(hex_digits)
            bad = text.isNotNull() & (~text.startswith("\\x") | value.isNull())
            cols.append(F.when(bad, F.raise_error(F.concat(F.lit(f"{f.name}: not hex bytes: "), text)))
                        .otherwise(value).cast("binary").alias(f.name))
            continue
        if f.name in (padded or []):
            text = F.rtrim(text)
        if isinstance(f.dataType, T.TimestampType):
            value = _parse_timestamp(text)
        elif isinstance(f.dataType, T.BooleanType):
            value = F.when(text == "t", F.lit("true")).when(text == "f", F.lit("false")).otherwise(text)
        else:
            value = text
        cols.append(_strict_cast(text, value, f.dataType, f.name).alias(f.name))
    return raw.select(*cols)
