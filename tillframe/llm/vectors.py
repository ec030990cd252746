"""Near-duplicate embeddings: hashing by random hyperplanes, exact cosines, connected components.

The signs of a vector's products with random directions form its bucket, in
several independent tables.  Vectors that share a bucket are compared exactly,
in blocks of bounded size, and each task returns only what a vector is linked
with in sum.  Pairs are never written out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.cells import meet_in_blocks
from tillframe.llm.components import connected_components, local_roots
from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

BUCKET_ROWS = 64  # unrelated vectors that share a bucket, on average
BLOCK_ROWS = 2000  # vectors compared with each other in memory at a time
CELL_ROWS = 20_000  # rows that one task call handles


def hash_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits and tables with which a pair at the threshold shares a bucket with probability ``recall``.

    Bits grow with the logarithm of the number of vectors, which keeps buckets small at any size.
    """
    bits = min(62, max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS + 1))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def _signatures(matrix: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket of each row in each table; the directions depend on nothing but the numbers given."""
    planes = np.random.default_rng([matrix.shape[1], bits, tables]).standard_normal((matrix.shape[1], bits * tables))
    signs = (matrix @ planes >= 0).reshape(len(matrix), tables, bits)
    return signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))


def _matrix(packed: list[bytes]) -> np.ndarray:
    """Unit vectors from their packed components, all of one length."""
    rows = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for vector, label in zip(batch.column("vector"), batch.column("label")):
            values = None if not vector.is_valid or not label.is_valid or vector.values.null_count \
                else np.asarray(vector.values, np.float64)
            usable = values is not None and len(values) and np.isfinite(values).all() and values.any()
            packed.append(values.tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"),
             pa.array([p and hashlib.blake2b(p, digest_size=16).digest() for p in packed], pa.binary()),
             pa.array(packed, pa.binary())], ["id", "label", "digest", "packed"])


def _bucket(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(p.as_buffer()) for p in batch.column("packed")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                found = _signatures(_matrix(part.column("packed").to_pylist()), bits, tables)
                rows = part.take(pa.array(np.repeat(np.arange(len(part)), tables)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.tile(np.arange(tables, dtype=np.int32), len(part))),
                     pa.array(found.reshape(-1))], [*rows.schema.names, "hash_table", "bucket"])
    return run


def _compare(threshold: float, bits: int, tables: int):
    """Links within each block of a cell; a pair counts in the first table where it shares a bucket."""
    def run(cell: pa.Table) -> pa.Table:
        keys = cell.select(["hash_table", "bucket", "label", "size", "low", "high"]).to_pandas()
        order = np.lexsort([keys[c] for c in keys.columns][::-1])
        keys = keys.iloc[order]
        edges = np.flatnonzero(np.r_[True, (keys.iloc[1:].to_numpy() != keys.iloc[:-1].to_numpy()).any(axis=1), True])
        ids, weights = cell["id"].to_numpy()[order], cell["copies"].to_numpy()[order]
        part, packed = cell["part"].to_numpy()[order], cell["packed"]
        table, low, high = (keys[c].to_numpy() for c in ("hash_table", "low", "high"))
        out = []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a < 2:
                continue
            rows = _matrix([packed[int(i)].as_py() for i in order[a:b]])
            seen = _signatures(rows, bits, tables)
            left = np.flatnonzero(part[a:b] == low[a])
            right = np.flatnonzero(part[a:b] == high[a])
            pairs = []
            for some in np.array_split(left, math.ceil(len(left) / 256) or 1):
                i, j = np.nonzero(rows[some] @ rows[right].T >= threshold)
                i, j = some[i], right[j]
                wanted = i < j if low[a] == high[a] else slice(None)
                i, j = i[wanted], j[wanted]
                first = np.argmax(seen[i] == seen[j], axis=1) == table[a]
                pairs.append((i[first], j[first]))
            i, j = (np.concatenate(x) for x in zip(*pairs))
            if len(i):
                own, w = ids[a:b], weights[a:b]
                links = np.bincount(i, w[j], b - a) + np.bincount(j, w[i], b - a)
                linked = np.flatnonzero(links)
                out.append((own[linked], own[local_roots(b - a, i, j)[linked]], links[linked].astype(np.int64)))
        a, b, n = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
        return pa.table({"a": a, "b": b, "n": n})
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.93, recall: float = 0.995) -> DataFrame:
    """Near-duplicate groups of vectors: ``id_col, n_links, component_id, kept``.

    Two vectors are linked when their labels are equal, their lengths are
    equal and their cosine reaches ``threshold``.  ``n_links`` counts the
    vectors a vector is linked with, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks that vector.  No link is below the
    threshold; a pair just at it is found with probability ``recall``, closer
    pairs more surely.  Vectors that are null, empty, all zeros or hold a null
    or non-finite component, and those without a label, have no links.  Ids
    are unique 64-bit integers; only the three named columns are read.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    packed = rows.mapInArrow(_pack, "id long, label string, digest binary, packed binary")
    # Equal vectors are compared once, and count as often as they occur.
    classes = packed.where("digest IS NOT NULL").groupBy("label", "digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("packed").alias("packed")).checkpoint()
    n = classes.count()
    bits, tables = hash_plan(n, threshold, recall)
    hashed = classes.select("id", "label", "copies", "packed").mapInArrow(
        _bucket(bits, tables),
        "id long, label string, copies long, packed binary, hash_table int, bucket long")
    hashed = hashed.withColumn("size", F.length("packed"))
    key = ["hash_table", "bucket", "label", "size"]
    split = meet_in_blocks(hashed, key, "id", BLOCK_ROWS)
    cells = max(1, n * tables // CELL_ROWS)
    links = (split.withColumn("cell", F.pmod(F.xxhash64(*key, "low", "high"), F.lit(cells)))
             .groupBy("cell").applyInArrow(_compare(threshold, bits, tables), "a long, b long, n long").checkpoint())
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    found = (classes.drop("packed").join(counts, "id", "left").join(groups, "id", "left")
             .select("label", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    out = packed.select("id", "label", "digest").join(found, ["label", "digest"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, within each label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
