"""Grouping documents that share most of their word n-grams, exactly.

Two sets that overlap enough have one of their first n-grams in common, in
any fixed order of all n-grams, so an index of these finds every similar pair.  A document with too
many n-grams that no other has cannot be similar to any, and is not indexed.
N-grams known to be common come last in that order, which keeps boilerplate
out of the index.
The index lists are ordered by set size and skipped where sizes lie too far
apart.  Sets that meet are compared in memory: overlaps with one set are
counted in full, and those of a set much like it are derived from them by the
few n-grams in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.cells import SCHEMA, cell_count, meet_in_blocks, pack, per_cell, runs
from tillframe.llm.components import connected_components, local_roots
from tillframe.llm.text import Texts, mix, shingles, slices, words
from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

BLOCK_SETS = 1000  # sets compared with each other in memory at a time
CELL_SETS = 2000  # sets that one task call handles
COMMON_SHARE = 10_000  # an n-gram is common if one in so many documents has it
_SEEN_TOGETHER = 2  # documents of a batch that must share an n-gram for it to be counted there


def _sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """The distinct word n-grams of each text, in ascending order."""
    grams, bounds = shingles(words(texts), size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = np.sort(grams[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own


def _set_id(grams: np.ndarray) -> int:
    """64 bits that equal sets share."""
    return int(mix(np.array([mix(grams.copy()).sum(), len(grams)], np.uint64)).sum())


def _describe(size: int):
    """A row for each document, and for each n-gram that some of a batch share one without document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "n", "id", "check"]
        for batch in batches:
            all_sets = [np.zeros(0, np.uint64)]
            for texts in slices(batch.column("text")):
                sets = [*_sets(texts, size)]
                columns = [[len(s) for s in sets], [_set_id(s) for s in sets],
                           [int(np.bitwise_xor.reduce(s)) for s in sets]]
                n, ids, checks = (pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns)
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(texts.first, len(sets)), n, ids, checks],
                                                 names)
                all_sets += sets
            grams = np.sort(np.concatenate(all_sets))
            starts, ends = runs(grams)
            often = ends - starts >= _SEEN_TOGETHER
            kinds, n = pa.array(grams[starts[often]].view(np.int64)), pa.array((ends - starts)[often])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.int64()), n, kinds, kinds], names)
    return run


def _offer(size: int, cells: int, common: np.ndarray):
    """For each cell, the n-grams that sets have there, but for common ones; every other n-gram is left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                # Which n-grams take part depends on their value alone, so that all sets offer the same ones.
                sets = {_set_id(s): s[:np.searchsorted(s, np.uint64(1 << 63))] for s in _sets(texts, size) if len(s)}
                if not sets:
                    continue
                ids, grams = np.array([*sets], np.uint64), np.concatenate([*sets.values()])
                owner = np.repeat(np.arange(len(ids)), [*map(len, sets.values())])
                rare = ~_among(grams, common)
                grams, owner = grams[rare], owner[rare]
                cell = (grams >> np.uint64(32)) % np.uint64(cells)
                order = np.argsort(cell, kind="stable")
                grams, owner, cell = grams[order].astype(np.uint32), owner[order], cell[order]
                starts, ends = runs(cell)
                columns = [[], [], []]
                for a, b in zip(starts, ends):
                    own, n = np.unique(owner[a:b], return_counts=True)
                    for column, values in zip(columns, (ids[own], n.astype(np.uint32), grams[a:b])):
                        column.append(values.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[starts].astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)],
                    ["cell", "ids", "n", "grams"])
    return run


def _count_lone(cells: int):
    """How many n-grams of a cell each set shares with no other set, at least."""
    def run(cell: pa.Table) -> pa.Table:
        ids, n, grams = (np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in cell[c]])
                         for c, kind in (("ids", np.uint64), ("n", np.uint32), ("grams", np.uint32)))
        ids, owner = np.unique(ids, return_inverse=True)
        held = np.unique(grams.astype(np.uint64) << np.uint64(32) | np.repeat(owner, n).astype(np.uint64))
        starts, ends = runs(held >> np.uint64(32))
        alone = held[starts[ends - starts == 1]] & np.uint64((1 << 32) - 1)
        lone = np.bincount(alone.astype(np.int64), minlength=len(ids))
        return pa.Table.from_batches([pack([ids[lone > 0], lone[lone > 0]], cells)])
    return run


def _add_up(records: np.ndarray) -> pa.Table:
    starts, _ = runs(records[:, 0])
    return pa.table({"id": records[starts, 0].view(np.int64),
                     "lone": np.add.reduceat(records[:, 1], starts).view(np.int64)})


def _among(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which n-grams are in the sorted list of common ones."""
    if not len(common):
        return np.zeros(len(grams), bool)
    return common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams


def _index(size: int, percent: int, cells: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint64((1 << 20) - 1)
        maybe = np.zeros(1 << 20, bool)
        maybe[common & low] = True
        for batch in batches:
            for texts in slices(batch.column("text")):
                first, ids, n = [np.zeros(0, np.uint64)], [], []
                for s in _sets(texts, size):
                    if len(s):
                        late = maybe[s & low]
                        late[late] = _among(s[late], common)
                        # A similar set lacks fewer of these than there are, so it has one of them.
                        first.append(np.concatenate([s[~late], s[late]])[:len(s) - -(-percent * len(s) // 100) + 1])
                        ids.append(_set_id(s)), n.append(len(s))
                times = [len(f) for f in first[1:]]
                yield pack([np.concatenate(first), np.repeat(np.array(ids, np.uint64), times),
                            np.repeat(np.array(n, np.uint64), times)], cells)
    return run


def _meetings(percent: int):
    """For each index list, its sets with the list's smallest id: they meet there."""
    def run(records: np.ndarray) -> pa.Table:
        order = np.lexsort((records[:, 2], records[:, 0]))
        keys, ids, n = records[order].T
        again = np.r_[False, (keys[1:] == keys[:-1]) & (ids[1:] == ids[:-1])]
        keys, ids, n = keys[~again], ids[~again], n[~again].astype(np.int64)
        # Sizes further apart than the threshold cannot be similar: the list goes on as another one.
        apart = np.r_[False, n[1:] * percent > n[:-1] * 100]
        starts, ends = runs(keys + np.cumsum(apart).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        shared = ends - starts > 1
        if not shared.any():
            return pa.table({"hub": pa.array([], pa.int64()), "id": pa.array([], pa.int64())})
        hubs = np.repeat(np.minimum.reduceat(ids, starts), ends - starts)
        keep = np.repeat(shared, ends - starts)
        pairs = np.unique(np.stack([hubs[keep], ids[keep]], 1), axis=0).view(np.int64)
        return pa.table({"hub": pairs[:, 0], "id": pairs[:, 1]})
    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    kinds, grams = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(grams, kind="stable")
    holders, bounds = owner[order], np.searchsorted(grams[order], np.arange(len(kinds) + 1))
    starts = np.cumsum(sizes) - sizes
    mine = [grams[a:a + n] for a, n in zip(starts, sizes)]

    def counts(some: np.ndarray) -> np.ndarray:
        """How many of these n-grams each set has."""
        length = bounds[some + 1] - bounds[some]
        at = np.repeat(bounds[some] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(holders[at], minlength=len(sets))

    left, right, known, overlaps = [], [], None, None
    for x in np.argsort(sizes, kind="stable"):
        if known is not None and sizes[x] + sizes[known] - 2 * overlaps[x] < sizes[x] // 2:
            added = np.setdiff1d(mine[x], mine[known], assume_unique=True)
            lost = np.setdiff1d(mine[known], mine[x], assume_unique=True)
            own = overlaps + counts(added) - counts(lost)
        else:
            own = overlaps = counts(mine[x])
            known = x
        near = np.flatnonzero(100 * own >= percent * (sizes[x] + sizes - own))
        near = near[near > x]
        left.append(np.full(len(near), x)), right.append(near)
    return np.concatenate(left), np.concatenate(right)


def _spell(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                packed = pa.array([s.tobytes() for s in _sets(texts, size)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(texts.first, len(packed)) for c in ("id", "blocks")), packed],
                    ["id", "blocks", "grams"])
    return run


def _link(percent: int):
    def run(cell: pa.Table) -> pa.Table:
        keys = np.stack([cell[c].to_numpy().astype(np.int64) for c in ("hub", "low", "high")])
        order = np.lexsort(keys[::-1])
        keys, ids, grams = keys[:, order], cell["id"].to_numpy()[order], cell["grams"]
        edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                sets = [np.frombuffer(grams[int(i)].as_buffer(), np.uint64) for i in order[start:end]]
                root = local_roots(end - start, *similar_pairs(sets, percent))
                linked = np.flatnonzero(root != np.arange(len(root)))
                a.append(ids[start:end][linked]), b.append(ids[start:end][root[linked]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents with similar word n-grams: ``id_col, n_shingles, component_id``.

    Words are runs without white space, with A-Z lower-cased.  A document's set
    holds its distinct runs of ``size`` words; one with fewer words has all of
    them as its only run, and one without words has none and links with
    nothing.  Two documents link when their sets' intersection is at least
    ``percent`` percent of the union; ``component_id`` is the smallest id
    reachable by links.  Every such link counts, none is estimated.  Null
    texts are empty.  Ids are unique 64-bit integers; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    rows = docs.mapInArrow(_describe(size), "doc long, n long, id long, check long").checkpoint()
    described = rows.where("doc IS NOT NULL")
    documents = described.count()
    # At most COMMON_SHARE times the mean size of a set.
    common = (rows.where("doc IS NULL").groupBy("id").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= max(10, documents // COMMON_SHARE)).select("id").toArrow())
    common = np.sort(common["id"].to_numpy().view(np.uint64))
    # Documents with equal sets go through the join once.
    classes = described.where("n > 0").groupBy("id", "check", "n").agg(F.min("doc").alias("doc"))
    cells = cell_count(docs, "text")
    offered = docs.select("text").mapInArrow(_offer(size, cells, common),
                                             "cell int, ids binary, n binary, grams binary")
    lone = per_cell(offered.groupBy("cell").applyInArrow(_count_lone(cells), SCHEMA), 2, _add_up, "id long, lone long")
    possible = classes.join(lone, "id", "left").where(
        (F.col("n") - F.coalesce("lone", F.lit(0))) * 100 >= F.col("n") * percent).select("doc")
    docs = docs.join(possible, "doc").checkpoint()
    packed = docs.select("text").mapInArrow(_index(size, percent, cell_count(docs, "text"), common), SCHEMA)
    met = per_cell(packed, 3, _meetings(percent), "hub long, id long").distinct().checkpoint()
    members = met.join(classes.select("id", "doc"), "id").select("hub", "doc")
    blocks = (meet_in_blocks(members, ["hub"], "doc", BLOCK_SETS).groupBy(F.col("doc").alias("id"))
              .agg(F.collect_list(F.struct("hub", "low", "high")).alias("blocks")))
    sets = (docs.withColumnRenamed("doc", "id").join(blocks, "id").select("id", "blocks", "text")
            .mapInArrow(_spell(size), "id long, blocks array<struct<hub:long,low:int,high:int>>, grams binary")
            .select("id", F.explode("blocks").alias("block"), "grams").select("id", "block.*", "grams"))
    cells = documents // CELL_SETS + 1
    links = (sets.withColumn("cell", F.pmod(F.xxhash64("hub", "low", "high"), F.lit(cells)))
             .groupBy("cell").applyInArrow(_link(percent), "a long, b long"))
    groups = classes.join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left").select(
        "id", "check", F.coalesce("component_id", "doc").alias("component_id"))
    return described.join(groups, ["id", "check"], "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their runs of four words."""
    return group_similar(read_table(spark, data_dir, "documents"), size=4, percent=85)
