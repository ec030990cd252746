"""Bringing records with equal keys together, many to a row.

Similarity joins look up tens of short records for each document.  Instead of
one Spark row for each, a task packs its records into one binary value for
each cell, a fixed share of all keys; Spark groups the values by cell, and a
task unpacks one cell at a time into numpy columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_TEXT_BYTES = 24 << 20  # text whose records one cell holds, on average
SCHEMA = "cell int, records binary"


def cell_count(docs: DataFrame, text_col: str) -> int:
    """Cells needed to keep each small, from the bytes of text in all documents."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, total // CELL_TEXT_BYTES)


def pack(columns: list[np.ndarray], cells: int) -> pa.RecordBatch:
    """Records given as 64-bit columns, of which the first is the key."""
    records = np.stack([c.astype(np.uint64, copy=False) for c in columns], axis=1)
    where = (records[:, 0] >> np.uint64(20)) % np.uint64(cells)
    order = np.argsort(where, kind="stable")
    records, where = records[order], where[order]
    kinds, first = np.unique(where, return_index=True)
    bounds = [*first.tolist(), len(records)]
    return pa.RecordBatch.from_arrays(
        [pa.array(kinds.astype(np.int32)), pa.array([records[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                                                    pa.binary())], ["cell", "records"])


def per_cell(packed: DataFrame, width: int, work: Callable[[np.ndarray], Iterator[pa.Table]], schema: str) -> DataFrame:
    """Apply ``work`` to the records of each cell: an array of ``width`` columns, ordered by key."""
    def run(cell: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(v.as_buffer() for v in cell["records"]), np.uint64).reshape(-1, width)
        return work(records[np.argsort(records[:, 0], kind="stable")])

    return packed.groupBy("cell").applyInArrow(run, schema)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)
    return edges[:-1], edges[1:]


def meet_in_blocks(rows: DataFrame, key: list[str], member: str, block_rows: int) -> DataFrame:
    """Add ``part, low, high``, by which the members of each key meet in blocks of bounded size.

    A key with more rows is dealt into parts by a hash of ``member``, and each two parts, as well as
    each part with itself, form the block ``low, high``.  Rows come back once for each of their blocks.
    """
    full = (rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("parts"))
            .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    return (rows.join(full, key, "left").withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))
