"""Free-form JSON documents stored as queryable variant values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_documents(df: DataFrame, text_col: str, doc_col: str = "doc") -> tuple[DataFrame, DataFrame]:
    """Split rows into (parsed, rejected).

    ``parsed`` replaces ``text_col`` with ``doc_col``, a VARIANT value that
    ``variant_get`` and ``:`` paths can query; ``rejected`` keeps the rows
    whose text is not valid JSON, unchanged, for inspection.
    """
    doc = F.try_parse_json(F.col(text_col))
    valid = F.col(text_col).isNull() | doc.isNotNull()
    parsed = df.filter(valid).withColumn(doc_col, doc).drop(text_col)
    rejected = df.filter(~valid)
    return parsed, rejected
