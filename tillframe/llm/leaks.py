"""Finding benchmark passages in a corpus, also slightly changed ones.

A passage copied with few edits keeps most of its character q-grams, at about
the same distance from its start.  Every position of a document is looked up
among the benchmark's q-grams; where one overlapping band of diagonals holds
at least as many matches as the edit budget must leave, a banded alignment
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.text import SLICE_BYTES, Texts, slices
from tillframe.sources.tables import read_table

GRAM = 8  # bytes of a q-gram, so that one fits a 64-bit number
BLOCK_BYTES = 1 << 20  # benchmark text looked for in one pass over the documents
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 21

# A-Z in lower case, and every white space as a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


class Passages(NamedTuple):
    """Benchmark passages and an index of their q-grams."""

    ids: list
    texts: list[np.ndarray]
    budgets: np.ndarray  # edits allowed
    needed: np.ndarray  # q-grams that so many edits leave in place
    grams: np.ndarray  # sorted, distinct
    first: np.ndarray  # gram g occurs in rows first[g] to first[g + 1] of the next two
    item: np.ndarray
    place: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.uint64)
    two = wide[:-1] | wide[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return four[:-4] | four[4:] << np.uint64(32)


def index_passages(items: list[tuple], max_edits: float) -> Passages:
    """Index ``(id, text)`` pairs, of which each has at least ``GRAM`` bytes."""
    texts = [_PLAIN[np.frombuffer(text.encode(), np.uint8)] for _, text in items]
    length = np.array([len(t) for t in texts], np.int64)
    # An edit spoils at most GRAM q-grams; at least one has to be left.
    budgets = np.minimum((length * max_edits).astype(np.int64), (length - GRAM) // GRAM)
    grams = np.concatenate([_grams(t) for t in texts])
    item = np.repeat(np.arange(len(texts)), length - GRAM + 1)
    place = np.concatenate([np.arange(n - GRAM + 1) for n in length])
    order = np.argsort(grams, kind="stable")
    kinds, first = np.unique(grams[order], return_index=True)
    return Passages([i for i, _ in items], texts, budgets, length - GRAM + 1 - GRAM * budgets, kinds,
                    np.append(first, len(grams)), item[order].astype(np.int32), place[order].astype(np.int32))


def best_ends(passages: list[np.ndarray], texts: list[np.ndarray], lows: np.ndarray,
              width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of its text, and where that part ends.

    The part starts anywhere, and only the ``width`` diagonals from ``low`` on
    are used.  All pairs advance together by one letter.
    """
    length = np.array([len(p) for p in passages])
    order = np.argsort(-length, kind="stable")
    pattern = np.full((len(order), length.max()), 257, np.int16)
    window = np.full((len(order), length.max() + width), 256, np.int16)  # what lies outside a text equals no letter
    for row, k in enumerate(order):
        pattern[row, :length[k]] = passages[k]
        low = int(lows[k])
        part = texts[k][max(0, low):max(0, low + length[k] + width)]
        window[row, max(0, -low):max(0, -low) + len(part)] = part
    cost, slope = np.zeros((len(order), width), np.int16), np.arange(width, dtype=np.int16)
    for i in range(length.max()):
        n = int(np.searchsorted(-length[order], -i, "left"))  # passages that still have letters
        step = cost[:n] + (window[:n, i:i + width] != pattern[:n, i:i + 1])
        np.minimum(step[:, :-1], cost[:n, 1:] + 1, out=step[:, :-1])
        cost[:n] = np.minimum.accumulate(step - slope, axis=1) + slope
    edits, ends = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    edits[order], ends[order] = cost.min(axis=1), cost.argmin(axis=1)
    return edits, ends + lows + length


def align(passages: list[np.ndarray], texts: list[np.ndarray], lows: np.ndarray, width: int,
          budgets: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Number, start, end and edits of the passages that match their text within the budget."""
    edits, ends = best_ends(passages, texts, lows, width)
    good = np.flatnonzero(edits <= budgets)
    if not len(good):
        return []
    ends = np.minimum(ends[good], [len(texts[k]) for k in good])
    # The same from the end backwards finds the start.
    parts = [texts[k][:end][::-1] for k, end in zip(good, ends)]
    most = int(edits[good].max())
    _, back = best_ends([passages[k][::-1] for k in good], parts, np.full(len(good), -most), 2 * most + 1)
    return [(int(k), max(0, int(end - size)), int(end), int(edits[k])) for k, end, size in zip(good, ends, back)]


def _matches(texts: Texts, index: Passages, known: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, passage, start, end and edits of every match."""
    data = _PLAIN[texts.data]
    if len(data) < GRAM:
        return
    grams = _grams(data)
    at = np.flatnonzero(known[(grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)])
    row = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    real = index.grams[row] == grams[at]
    at, row = at[real], row[real]
    owner = np.searchsorted(texts.offsets, at, "right") - 1
    whole = at + GRAM <= texts.offsets[owner + 1]
    at, row, owner = at[whole], row[whole], owner[whole]
    times = index.first[row + 1] - index.first[row]
    each = np.repeat(index.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, owner = index.item[each], np.repeat(owner, times)
    longest = max(len(t) for t in index.texts)
    diagonal = np.repeat(at, times) - index.place[each] - texts.offsets[owner] + longest
    width = 2 * index.budgets[item] + 1
    # All diagonals of a match lie in some two neighbouring cells of this width.
    key = (owner.astype(np.int64) * len(index.ids) + item) << 32 | diagonal // width
    cells, count = np.unique(key, return_counts=True)
    following = np.append(np.where(cells[1:] == cells[:-1] + 1, count[1:], 0), 0)
    cells = cells[count + following >= index.needed[(cells >> 32) % len(index.ids)]]
    # Common letters repeat: only different q-grams of the passage count.
    near = np.isin(key, np.concatenate([cells, cells + 1]))
    kinds = np.unique(np.stack([key[near], index.place[each][near]], 1), axis=0)[:, 0]
    count = np.searchsorted(kinds, cells + 2) - np.searchsorted(kinds, cells)
    cells = cells[count >= index.needed[(cells >> 32) % len(index.ids)]]
    if not len(cells):
        return
    doc, k = np.divmod(cells >> 32, len(index.ids))
    size = 2 * index.budgets[k] + 1
    bodies = [data[a:b] for a, b in zip(texts.offsets[doc], texts.offsets[doc + 1])]
    best: dict[tuple[int, int, int], tuple[int, int, int]] = {}
    for i, start, end, edits in align([index.texts[j] for j in k], bodies, (cells & 0xFFFFFFFF) * size - longest,
                                      2 * int(size.max()), index.budgets[k]):
        # Neighbouring bands find the same match again.
        place = int(doc[i]), int(k[i]), round(end / len(index.texts[k[i]]))
        if place not in best or edits < best[place][2]:
            best[place] = start, end, edits
    yield from ((d, j, *match) for (d, j, _), match in best.items())


def _search(index: Passages, doc_type: pa.DataType, item_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[(index.grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)] = True
        ids = pa.array(index.ids, item_type)
        for batch in batches:
            for texts in slices(batch.column("text"), SLICE_BYTES // 2):
                rows = np.array([*_matches(texts, index, known)], np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(rows[:, 0] + texts.first)), ids.take(pa.array(rows[:, 1])),
                     *(pa.array(rows[:, c]) for c in (2, 3, 4))], ["doc", "item", "start", "end", "edits"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.1) -> DataFrame:
    """Where documents hold benchmark passages: ``id_col, item_col, start, end, edits``.

    ``start`` and ``end`` count bytes of the document.  A passage matches with
    up to ``max_edits`` byte edits for each of its bytes; case (A-Z) and the
    kind of white space do not count.  Passages under 8 bytes and null ones
    are not looked for.  The benchmark is read in blocks of bounded size,
    each compared with all documents in one pass.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = (benchmark.select(F.col(item_col), F.trim(F.col(item_text_col)).alias("text"))
             .where(F.octet_length("text") >= GRAM))
    blocks, size = [[]], 0
    for item, text in items.toLocalIterator():
        if size + len(text.encode()) > BLOCK_BYTES and blocks[-1]:
            blocks.append([])
            size = 0
        blocks[-1].append((item, text))
        size += len(text.encode())
    doc_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"doc {doc_type.simpleString()}, item {item_type.simpleString()}, start long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in blocks:
        if block:
            index = index_passages(block, max_edits)
            found = found.unionByName(rows.mapInArrow(
                _search(index, to_arrow_type(doc_type), to_arrow_type(item_type)), schema))
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "start", "end", "edits")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
