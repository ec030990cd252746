"""Removing lines that repeat, exactly or nearly, across a corpus.

A line within a few edits of another shares at least one of its segments
unchanged, when it is cut into one segment more than there are edits.  Every
line's segments are therefore looked up among the substrings of lines of
about its length, and only lines that meet there are compared, by banded
edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.cells import SCHEMA, cell_count, pack, per_cell
from tillframe.llm.edits import banded_distances
from tillframe.llm.text import Texts, mix, slices, span_hasher
from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

_NEWLINE = 10
_PROBE = np.uint64(1)  # set in a record that looks up, clear in one that is found
_PAIRS = 1 << 20  # pairs weighed at a time
# One of 32 bits for each byte value: a line's signature holds which of these occur an odd number of times.
_PARITY = np.uint32(1) << (np.arange(256) * 2654435761 % 2 ** 32 >> 27).astype(np.uint32)


def _lines(texts: Texts, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number within the text, start and end of each line that is long enough."""
    newlines = np.flatnonzero(texts.data == _NEWLINE)
    starts = np.sort(np.concatenate([newlines + 1, texts.offsets[:-1]]), kind="stable")
    ends = np.sort(np.concatenate([newlines, texts.offsets[1:]]), kind="stable")
    count = np.searchsorted(newlines, texts.offsets[1:]) - np.searchsorted(newlines, texts.offsets[:-1]) + 1
    owner = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    long = ends - starts >= min_bytes
    return owner[long], number[long], starts[long], ends[long]


def _identify(texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes) -> tuple[np.ndarray, np.ndarray]:
    """An id of each line, with its letter signature in the upper half, and a second hash to confirm it."""
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    parity = np.bitwise_xor.reduceat(_PARITY[texts.data], starts).astype(np.uint64)
    # reduceat runs on to the next start; the bytes between two lines must not count.
    after = np.append(starts[1:], len(texts.data))
    for i in np.flatnonzero(after != ends):
        parity[i] = np.bitwise_xor.reduce(_PARITY[texts.data[starts[i]:ends[i]]])
    full = hashes(starts, ends)
    return (parity << np.uint64(32)) | (full >> np.uint64(33) << np.uint64(1)), full


def _segments(length: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and size of each of the ``edits + 1`` near-equal segments of a line of each length."""
    short, longer = length // (edits + 1), length % (edits + 1)
    for i in range(edits + 1):
        extra = np.maximum(0, i - (edits + 1 - longer))
        yield short * i + extra, short + (i >= edits + 1 - longer)


def _records(edits: int, min_bytes: int, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                _, _, starts, ends = _lines(texts, min_bytes)
                hashes = span_hasher(texts.data)
                ids, _ = _identify(texts, starts, ends, hashes)
                _, first = np.unique(ids, return_index=True)
                ids, starts, length = ids[first], starts[first], (ends - starts)[first]
                keys, refs = [], []
                for less in range(edits + 1):  # look for lines shorter by this much
                    for i, (begin, size) in enumerate(_segments(length - less, edits)):
                        # Edits before the segment move it, and so do those after it.
                        low, high = max(-i, less - (edits - i)), min(i, less + edits - i)
                        for move in range(low, high + 1):
                            found = starts + begin + move
                            fits = (begin + move >= 0) & (begin + move + size <= length)
                            salt = ((length - less) * (edits + 1) + i).astype(np.uint64)
                            keys.append(mix(hashes(found[fits], (found + size)[fits]) + salt[fits]))
                            refs.append(ids[fits] | (_PROBE if less or move else np.uint64(0)))
                yield pack([np.concatenate(keys), np.concatenate(refs)], cells)
    return run


def _candidates(edits: int):
    """Pairs of lines that share a segment and whose letters differ by few enough edits."""
    def run(records: np.ndarray) -> pa.Table:
        keys, refs = records[:, 0], records[:, 1]
        end = np.searchsorted(keys, keys, "right")
        partners = end - np.arange(len(keys)) - 1
        done = np.concatenate([[0], np.cumsum(partners)])
        found, first = [np.zeros((0, 2), np.uint64)], 0
        while first < len(keys):
            last = max(first + 1, int(np.searchsorted(done, done[first] + _PAIRS, "right")) - 1)
            a = np.repeat(np.arange(first, last), partners[first:last])
            b = a + 1 + np.arange(len(a)) - (done[a] - done[first])
            x, y = refs[a], refs[b]
            apart = np.bitwise_count((x ^ y) >> np.uint64(32))
            x, y, probes = x & ~_PROBE, y & ~_PROBE, x & y & _PROBE
            good = (apart <= 2 * edits) & (x != y) & (probes == 0)
            x, y = x[good], y[good]
            found.append(np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)], 1), axis=0))
            first = last
        pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _occurrences(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                owner, number, starts, ends = _lines(texts, min_bytes)
                ids, full = _identify(texts, starts, ends, span_hasher(texts.data))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.view(np.int64)), pa.array(full.view(np.int64)),
                     batch.column("doc").take(pa.array(owner + texts.first)), pa.array(number.astype(np.int32))],
                    ["id", "full", "doc", "line"])
    return run


def _verify(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                x, y = (part.column(c).cast(pa.binary()).to_pylist() for c in ("x", "y"))
                yield part.select(["a", "b"]).filter(pa.array(banded_distances(x, y, edits) <= edits))
    return run


def _near_lines(docs: DataFrame, texts: DataFrame, first: DataFrame, edits: int, min_bytes: int) -> DataFrame:
    """Pairs ``a, b`` of different lines within ``edits`` edits.

    ``texts`` has the rows of ``docs`` by document; ``first`` tells where each line stands first.
    """
    cells = cell_count(docs, "text")
    packed = docs.select("text").mapInArrow(_records(edits, min_bytes, cells), SCHEMA)
    pairs = per_cell(packed, 2, _candidates(edits), "a long, b long").distinct().checkpoint()
    sides = pairs.withColumn("id", F.explode(F.array("a", "b")))
    wanted = (first.join(sides.select("id").distinct(), "id").select("at.doc", F.struct("at.line", "id").alias("line"))
              .groupBy("doc").agg(F.collect_list("line").alias("wanted")))
    lines = (texts.join(wanted, "doc").withColumn("lines", F.split("text", "\n", -1))
             .select(F.explode(F.transform("wanted", lambda w: F.struct(
                 w["id"].alias("id"), F.get("lines", w["line"]).alias("line")))).alias("l")).select("l.*"))
    both = sides.join(lines, "id").groupBy("a", "b").agg(
        F.min(F.struct("id", "line")).alias("x"), F.max(F.struct("id", "line")).alias("y"))
    return both.select("a", "b", F.col("x.line").alias("x"), F.col("y.line").alias("y")).mapInArrow(
        _verify(edits), "a long, b long")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        edits: int = 2, min_bytes: int = 20) -> DataFrame:
    """Keep each line's first occurrence: ``id_col, n_lines, n_removed, text``.

    A line goes where an earlier line is equal to it or within ``edits`` byte
    edits of it; earlier means in a document with a smaller id, or above in
    the same document.  Lines under ``min_bytes`` bytes always stay: short
    ones repeat by chance.  Lines end at ``\\n``.  A text that loses all its
    lines becomes empty, a null text stays null with no lines.  Ids are
    unique; rows without one are left out, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    lines = docs.mapInArrow(_occurrences(min_bytes), f"id long, full long, doc {kind}, line int").checkpoint()
    place = F.struct("doc", "line")
    first = lines.groupBy("id", "full").agg(F.min(place).alias("at"), F.count(F.lit(1)).alias("n"))
    # Both uses of the texts by document share one shuffle.
    texts = docs.repartition("doc")
    near = _near_lines(docs, texts, first, edits, min_bytes)
    earlier = (near.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                             F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("l"))
               .select("l.*").join(first.select(F.col("id").alias("other"), "at"), "other")
               .groupBy("id").agg(F.min("at").alias("near_at")))
    allowed = (first.join(earlier, "id", "left").where("n > 1 OR near_at < at")
               .select("id", "full", F.least("at", F.coalesce("near_at", "at")).alias("allowed")))
    gone = (lines.join(allowed, ["id", "full"]).where(place > F.col("allowed"))
            .groupBy("doc").agg(F.collect_set("line").alias("gone")))
    split = F.split("text", "\n", -1)
    left = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("gone", i)), "\n")
    return texts.join(gone, "doc", "left").select(
        F.col("doc").alias(id_col), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
