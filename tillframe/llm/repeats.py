"""Removing every string of a given length that occurs twice in a corpus.

Each such string is filed under the smallest hash of its short pieces, so all
its occurrences meet in one shard, whatever documents they are in.  Stretches
of text that are equal as a whole need no more than counting.  The others are
sorted in a suffix array for each shard, by refining ranks over doubled
lengths, and neighbours in it that share a long enough prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.cells import SCHEMA, cell_count, pack, per_cell, runs
from tillframe.llm.text import Texts, slices, span_hasher
from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

PIECE = 32  # bytes hashed to file a string
LONGEST_STRETCH = 256  # string starts in one record
SHARD_STRETCHES = 4000  # sorted together, on average


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if width > span else values


def _stretches(texts: Texts, size: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one least hash: that hash, a hash of all their bytes, text, place, count,
    and whether the least hash occurs again in the run, which may then repeat itself."""
    none = (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 4
    if len(texts.data) < size:
        return none
    hashes = span_hasher(texts.data)
    at = np.arange(len(texts.data) - PIECE + 1)
    pieces = hashes(at, at + PIECE)
    least = _least(pieces, size - PIECE + 1)
    starts = np.maximum(np.diff(texts.offsets) - size + 1, 0)  # strings that begin in each text
    owner = np.repeat(np.arange(len(starts)), starts)
    if not len(owner):
        return none
    place = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = place + texts.offsets[owner]
    key = least[at]
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])
    # Long runs, as in periodic text, are cut; equal strings still share their key.
    length = np.diff(np.append(first, len(key)))
    parts = -(-length // LONGEST_STRETCH)
    first = np.repeat(first - (np.cumsum(parts) - parts) * LONGEST_STRETCH, parts) + np.arange(parts.sum()) * LONGEST_STRETCH
    count = np.diff(np.append(first, len(key)))
    whole = hashes(at[first], at[first] + count + size - 1)
    reach = count + size - PIECE
    begin = np.cumsum(reach) - reach
    again = pieces[np.repeat(at[first] - begin, reach) + np.arange(reach.sum())] == np.repeat(key[first], reach)
    return key[first], whole, owner[first], place[first], count, np.add.reduceat(again.astype(np.int64), begin) > 1


def _file(size: int, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for texts in slices(batch.column("text")):
                key, whole, owner, place, count, again = _stretches(texts, size)
                yield pack([key, whole, doc[owner + texts.first], place << 16 | again.astype(np.int64) << 15 | count],
                           cells)
    return run


def _shared(records: np.ndarray) -> pa.Table:
    """Stretches filed with others: ``copied`` if one is equal, ``compared`` if its text has to be looked at."""
    records = records[np.lexsort((records[:, 1], records[:, 0]))]
    starts, ends = runs(records[:, 0])
    again = records[:, 3] >> np.uint64(15) & np.uint64(1) > 0
    met = np.repeat(ends - starts > 1, ends - starts) | again
    records, again = records[met], again[met]
    key, whole = records[:, 0], records[:, 1]
    fresh = np.r_[True, (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])][:len(key)]
    group = np.cumsum(fresh) - 1
    copied = np.bincount(group)[group] > 1 if len(key) else fresh
    starts, ends = runs(key)
    kinds = np.add.reduceat(fresh.astype(np.int64), starts) if len(key) else ends
    # One of several equal stretches is enough to compare with the others.
    compared = fresh & (again | np.repeat(kinds > 1, ends - starts))
    used = copied | compared
    return pa.table({"doc": records[used, 2].view(np.int64), "place": (records[used, 3] >> np.uint64(16)).view(np.int64),
                     "count": (records[used, 3] & np.uint64(0x7FFF)).view(np.int64), "key": key[used].view(np.int64),
                     "copied": copied[used], "compared": compared[used]})


def suffix_ranks(data: np.ndarray, ends: np.ndarray, size: int) -> dict[int, np.ndarray]:
    """Ranks of all suffixes by their first 8, 16, 32, ... bytes, below ``size``.

    Only suffixes that still share their rank are sorted again, by the rank of
    what follows.  ``ends`` tells for each position where its text ends; a
    suffix that is shorter than compared gets a rank of its own.
    """
    n = len(data)
    wide = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    packed = np.zeros(n, np.uint64)
    for k in range(8):
        packed = packed << np.uint64(8) | wide[k:k + n]
    at = np.arange(n)
    _, rank = np.unique(packed, return_inverse=True)
    short = at + 8 > ends
    rank[short] = n + at[short]
    ranks, length = {8: rank}, 8
    while 2 * length <= size:
        count = np.bincount(rank, minlength=2 * n)
        rank = rank.copy()
        open_ = np.flatnonzero((count[rank] > 1) & (at + 2 * length <= ends))
        cut = np.flatnonzero((count[rank] > 1) & (at + 2 * length > ends))
        pair = rank[open_] * (2 * n) + rank[open_ + length]
        _, refined = np.unique(pair, return_inverse=True)
        # Ranks of finished suffixes stay apart from the new ones.
        out = 2 * n + at
        out[open_] = refined
        out[cut] = n + at[cut]
        settled = np.setdiff1d(at, open_, assume_unique=True)
        out[settled] = n + settled
        rank = out
        length *= 2
        ranks[length] = rank
    return ranks


def _compare(size: int):
    def run(shard: pa.Table) -> pa.Table:
        # Strings are compared only with those filed under the same hash, which equal ones always are.
        bodies = [v.as_buffer() for v in shard["body"]]
        data = np.frombuffer(b"".join(bodies), np.uint8)
        lengths = np.array([len(b) for b in bodies])
        begins = np.cumsum(lengths) - lengths
        ranks = suffix_ranks(data, np.repeat(begins + lengths, lengths), size)
        starts = lengths - size + 1
        owner = np.repeat(np.arange(len(starts)), starts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
        at, tail = begins[owner] + place, size
        # Equal prefixes of the whole size: equal ranks of parts that cover it.
        parts = []
        for length in sorted(ranks, reverse=True):
            while tail >= length:
                parts.append(ranks[length][at + size - tail])
                tail -= length
        if tail:
            parts.append(ranks[8][at + size - 8])
        order = np.lexsort(parts[::-1])
        same = np.ones(max(len(order) - 1, 0), bool)
        for part in parts:
            same &= part[order][1:] == part[order][:-1]
        repeated = np.zeros(len(order), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        hit = np.flatnonzero(repeated)
        first = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)][:len(hit)])
        last = np.append(first[1:], len(hit)) - 1
        docs, places = shard["doc"].to_numpy(), shard["place"].to_numpy()
        own = owner[hit[first]]
        return pa.table({"doc": docs[own], "start": places[own] + place[hit[first]],
                         "end": places[own] + place[hit[last]] + size})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, done, merged = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if start > done or not merged:
                    kept.append(data[done:start])
                    merged += 1
                done = max(done, end)
            kept = b"".join([*kept, data[done:]])
            rows.append((len(data), len(data) - len(kept), merged, kept))
        n, gone, spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, pa.int64()) for c in (n, gone, spans)),
                                          pa.array(kept, pa.binary())], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated strings out of all documents: ``id_col, n_bytes, n_removed, n_spans, kept``.

    A byte goes if it lies in a string of ``size`` bytes (at least 64) that also
    starts anywhere else in the input, in the same document or another;
    matches never cross documents.  ``n_spans`` counts the runs removed, and
    ``kept`` holds the other bytes.  Null texts are empty.  Ids are unique
    64-bit integers; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    packed = docs.mapInArrow(_file(size, cell_count(docs, "text")), SCHEMA)
    shared = per_cell(packed, 4, _shared, "doc long, place long, count long, key long, copied boolean, compared boolean"
                      ).checkpoint()
    compared = shared.where("compared")
    shards = compared.count() // SHARD_STRETCHES + 1
    # Both uses of the texts by document share one shuffle.
    texts = docs.repartition("doc")
    bodies = (texts.join(compared.groupBy("doc").agg(F.collect_list(F.struct("key", "place", "count")).alias("s")), "doc")
              .select("doc", "text", F.explode("s").alias("s"))
              .select("doc", "s.place", F.substring("text", F.col("s.place").cast("int") + 1, F.col("s.count").cast("int") + size - 1).alias("body"),
                      F.pmod(F.xxhash64("s.key"), F.lit(shards)).alias("shard")))
    found = bodies.groupBy("shard").applyInArrow(_compare(size), "doc long, start long, end long")
    whole = shared.where("copied").select("doc", F.col("place").alias("start"),
                                          (F.col("place") + F.col("count") + size - 1).alias("end"))
    spans = whole.unionByName(found).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(
        _cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("doc", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice, as a checksum."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
