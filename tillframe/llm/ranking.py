"""Ranking all documents for each of a set of search texts.

The search is turned around: the searches are known and the documents are
many, so an index of the search terms goes to every task, and each document's
term counts stream through it once.  A task keeps only the best documents of
each search; these short lists are merged at the end.

Scores are BM25 with k1 = 0.8 and b = 0.75 in whole numbers, so that they are
equal on every machine and in any order of adding up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

# Terms are runs of digits, ASCII letters and all non-ASCII characters; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
COUNTED_BYTES = 1 << 20  # text split at a time
INDEX_BYTES = 8 << 20  # search text whose index one task holds
PAIRS_AT_ONCE = 2_000_000  # scores computed at a time
LISTS_MERGED = 1000


class Postings(NamedTuple):
    """Which searches use each term: those of term t stand from ``first[t]`` to ``first[t + 1]``."""

    terms: dict[bytes, int]
    first: np.ndarray
    search: np.ndarray
    times: np.ndarray
    ids: list[int | None]


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in the whole text."""
    data = (text or "").encode("utf-8", "replace").translate(TERM_BYTES)
    counts, start = Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + COUNTED_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def build_postings(searches: list[tuple[int | None, str | None]]) -> Postings:
    """The index of some searches; texts with equal ids form one search."""
    wanted: dict[int | None, Counter[bytes]] = {}
    for key, text in searches:
        wanted.setdefault(key, Counter()).update(term_counts(text))
    terms: dict[bytes, int] = {}
    uses = sorted((terms.setdefault(term, len(terms)), number, times)
                  for number, counts in enumerate(wanted.values()) for term, times in counts.items())
    term, search, times = np.array(uses, np.int64).reshape(-1, 3).T
    return Postings(terms, np.searchsorted(term, np.arange(len(terms) + 1)), search, times, list(wanted))


def _find_terms(terms: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often = [], [], []
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                here = [(terms[t], n) for t, n in counts.items() if t in terms]
                sizes.append(counts.total())
                found.append([t for t, _ in here])
                often.append([n for _, n in here])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(often, pa.list_(pa.int64()))], ["id", "size", "terms", "times"])
    return run


class _Best:
    """The best documents of each search so far, at most ``top`` for each."""

    def __init__(self, searches: int, top: int):
        self.top, self.least = top, np.ones(searches, np.int64)
        self.search = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Offer documents; ``scores`` has a row for each and a column for each search."""
        row, search = np.nonzero(scores >= self.least)
        if not len(row):
            return
        search, doc, score = (np.concatenate(x) for x in (
            (self.search, search), (self.doc, docs[row]), (self.score, scores[row, search])))
        order = np.lexsort((doc, -score, search))
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.top
        self.search, self.doc, self.score = search[kept], doc[order][kept], score[order][kept]
        full = place[kept] == self.top - 1
        self.least[self.search[full]] = self.score[full]


def _rank(index: Postings, weights: np.ndarray, documents: int, all_terms: int, top: int):
    uses = np.diff(index.first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(index.ids), top)
        for batch in batches:
            docs = batch.column("id").to_numpy(zero_copy_only=False)
            length = np.array([25 + 75 * n * documents // all_terms for n in batch.column("size").to_pylist()], np.int64)
            hits = np.diff(batch.column("terms").offsets.to_numpy())
            term = batch.column("terms").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(docs)), hits)
            part = weights[term] * (10**9 * times // (1000 * times + 8 * length[row]))
            # Work on as many documents at a time as keep both the pairs and the table of scores small.
            cost = np.cumsum(np.bincount(row, uses[term], len(docs)) + len(index.ids))
            start = 0
            while start < len(docs):
                spent = cost[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(cost, spent + PAIRS_AT_ONCE, "right")))
                a, b = np.searchsorted(row, [start, end])
                n = uses[term[a:b]]
                pair = np.repeat(index.first[term[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                scores = np.zeros((end - start, len(index.ids)), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(row[a:b] - start, n) * len(index.ids) + index.search[pair],
                          np.repeat(part[a:b], n) * index.times[pair])
                best.add(scores, docs[start:end])
                start = end
        yield pa.RecordBatch.from_arrays(
            [pa.array([index.ids[s] for s in best.search.tolist()], pa.int64()), pa.array(best.doc),
             pa.array(best.score)], ["search", "doc", "score"])
    return run


def _merge(lists: DataFrame, top: int) -> DataFrame:
    """The best documents of each search from the lists of all tasks, of which a thousand meet at a time."""
    order = [F.desc("score"), F.asc("doc")]
    some = Window.partitionBy("search", "part").orderBy(*order)
    every = Window.partitionBy("search").orderBy(*order)
    return (lists.withColumn("part", F.floor(F.spark_partition_id() / LISTS_MERGED))
            .withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= top))


def rank_documents(docs: DataFrame, searches: DataFrame, top: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", search_id_col: str = "item_id", search_text_col: str = "text",
                   index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The ``top`` best documents of each search: ``search_id_col, rank, id_col, score``.

    Equal scores go by ascending document id.  Only documents with a score
    above 0 are listed, so a search without terms, or whose terms no document
    holds, has no rows; null texts have no terms.  Repeated search rows count
    once, and different texts with one id form one search.  Each document row
    counts, repeated ones too; rows without a document id are left out.  Other
    columns are ignored.

    Searches are answered in blocks of about ``index_bytes`` of text, with one
    pass over the documents for each, so the index sent to tasks stays small.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    asked = searches.select(F.col(search_id_col).cast("long").alias("id"), F.col(search_text_col).alias("text")).distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // index_bytes + 1
    answers = None
    for block in range(blocks):
        index = build_postings([tuple(r) for r in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()])
        hits = rows.mapInArrow(_find_terms(index.terms), "id long, size long, terms array<int>, times array<long>").checkpoint()
        documents, all_terms = hits.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        holding = np.zeros(len(index.terms), np.int64)
        for term, n in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        lists = hits.mapInArrow(_rank(index, weights, documents, max(all_terms, 1), top), "search long, doc long, score long")
        found = _merge(lists, top)
        answers = found if answers is None else answers.unionByName(found)
    return answers.select(F.col("search").alias(search_id_col), "rank", F.col("doc").alias(id_col), "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
