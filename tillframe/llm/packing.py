"""Packing tokenized documents into as few training sequences as possible.

Documents are cut only where they exceed a sequence.  How pieces share
sequences depends on nothing but how many pieces have each length, so the plan
is made on that histogram: a configuration linear program, whose columns are
the ways to fill one sequence, solved by multiplicative weights with a
knapsack as pricing step, then rounded.  The plan has a few thousand rows at
any corpus size, and pieces are placed by joining it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # a token of its own wherever it stands; its id follows the last rank
WORD_START = re.compile(r" (?=\S)")
CACHED_WORDS = 400_000
LEFTOVER_PIECES = 20_000  # few enough to place one by one
BLOCK_PIECES = 100_000
_caches: dict[bytes, "_Tokenizer"] = {}


class _Tokenizer(dict):
    """Token ids, as packed 32-bit integers, of words that follow a space.

    A space before anything but white space always begins a token, so a text's
    ids are those of its words in turn, and a repeated word is encoded once.
    """

    def __init__(self, ranks: bytes):
        import tiktoken
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.end_of_text = np.array([max(table.values()) + 1], "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.encode, text.split(END_OF_TEXT)))
        first, *rest = WORD_START.split(text)
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


def _cut(ranks: bytes, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()
    key = hashlib.blake2b(ranks).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _caches:
            _caches[key] = _Tokenizer(ranks)
        encode = _caches[key].encode
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                docs, pieces, starts, lengths, ids = [], [], [], [], []
                for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    packed = encode(text or "") + end
                    total = len(packed) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        docs.append(doc), pieces.append(k), starts.append(a), lengths.append(b - a)
                        ids.append(packed[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document, cut to pieces: ``id_col, piece, start, length, ids``.

    ``ids`` holds unsigned little-endian 32-bit ids; ``end_id`` closes each
    document.  A document over ``capacity`` is cut into pieces of that length,
    of which the first may be shorter.  A null text is an empty document.
    ``ranks_file`` lists byte-pair ranks in tiktoken's format; it is read once
    and sent to the tasks.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_cut(ranks, capacity, end_id),
                           "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def _fullest(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable way to fill one sequence, by dynamic programming: index of size -> how often."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = int(np.searchsorted(sizes, room, "right"))
        value[room] = value[room - 1]
        if fitting:
            gains = value[room - sizes[:fitting]] + worth[:fitting]
            best = int(gains.argmax())
            if gains[best] > value[room]:
                value[room], chosen[room] = gains[best], best
    taken: dict[int, int] = defaultdict(int)
    room = capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            taken[int(chosen[room])] += 1
            room -= int(sizes[chosen[room]])
    return taken


def fillings(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence and how often to use each, until few pieces are left.

    Each round prices the sizes and uses the most valuable filling as often as
    its scarcest size allows.  Prices start a little above a size's share of
    the sequence, more so for long pieces, which are harder to place later,
    and fall by a factor as a size gets covered.  ``left`` is reduced in place.
    """
    price = sizes / capacity * (1 + 0.3 * sizes / capacity)
    needed, used = left.astype(float), []
    while left.sum() > LEFTOVER_PIECES:
        live = np.flatnonzero(left)
        found = {int(live[k]): n for k, n in _fullest(sizes[live], price[live], capacity).items()}
        filling = {k: min(n, int(left[k])) for k, n in found.items()}
        times = min(int(left[k]) // n for k, n in filling.items())
        for k, n in filling.items():
            left[k] -= n * times
            price[k] *= np.exp(-0.05 * n * times / needed[k])
        used.append((filling, times))
    return used


def _best_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack single pieces, largest first, each into the fullest sequence with room."""
    by_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms: list[int] = []
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[k])):
            at = bisect_left(rooms, sizes[k])
            room = rooms[at] if at < len(rooms) else capacity
            sequence = by_room[room].pop() if at < len(rooms) else []
            if at < len(rooms) and not by_room[room]:
                rooms.pop(at)
            sequence.append(k)
            room -= int(sizes[k])
            if not by_room[room]:
                rooms.insert(bisect_left(rooms, room), room)
            by_room[room].append(sequence)
    return [s for some in by_room.values() for s in some]


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``length, first, last, sequence, sequences, offset``.

    Of the pieces of a length, those numbered ``first`` to ``last`` go to the
    ``sequences`` consecutive sequences from ``sequence`` on, one in each, at ``offset``.
    """
    sizes = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[s] for s in sizes.tolist()], np.int64)
    if not len(sizes):
        return []
    uses = [([k for k, n in filling.items() for _ in range(n)], times)
            for filling, times in fillings(sizes, left, capacity)]
    uses += [(sequence, 1) for sequence in _best_fit(sizes, left, capacity)]
    plan, sequence, placed = [], 0, np.zeros(len(sizes), np.int64)
    for filling, times in uses:
        offset = 0
        for k in filling:
            plan.append((int(sizes[k]), int(placed[k]), int(placed[k]) + times - 1, sequence, times, offset))
            placed[k] += times
            offset += int(sizes[k])
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Place pieces in sequences: all columns of ``pieces``, with ``sequence_id`` and ``offset``.

    ``pieces`` has ``id_col, piece, length``.  Pieces of a sequence follow each
    other without gaps from offset 0.  A piece whose length is null, not
    positive or over ``capacity`` fits nowhere, and both columns are null.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    fitting = pieces.where(F.col("length").between(1, capacity))
    # At most one row for each length up to the capacity.
    histogram = {r[0]: r[1] for r in fitting.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        packing_plan(histogram, capacity),
        "length long, first long, last long, sequence long, sequences long, at long")
    # Number the pieces of each length: within blocks of bounded size, then the blocks one after another.
    blocks = sum(histogram.values()) // BLOCK_PIECES + 1
    numbered = fitting.withColumn("block", F.pmod(F.xxhash64(id_col, "piece"), F.lit(blocks)))
    before = (numbered.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")))
    inside = F.row_number().over(Window.partitionBy("length", "block").orderBy(id_col, "piece")) - 1
    numbered = (numbered.withColumn("number", inside).join(before.drop("n"), ["length", "block"])
                .withColumn("number", F.col("number") + F.col("before")).drop("block", "before"))
    # The plan is bounded by the number of lengths and LEFTOVER_PIECES, whatever the corpus.
    single = plan.where("first = last").select("length", F.col("first").alias("number"),
                                               F.col("sequence").alias("one"), F.col("at").alias("one_at"))
    ranges = plan.where("first < last").withColumnRenamed("length", "size")
    placed = (numbered.join(F.broadcast(single), ["length", "number"], "left")
              .join(F.broadcast(ranges), (F.col("length") == F.col("size"))
                    & F.col("number").between(F.col("first"), F.col("last")), "left")
              .select(*pieces.columns,
                      F.coalesce("one", F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
                      F.coalesce("one_at", "at").alias("offset")))
    unfit = pieces.where(~F.coalesce(F.col("length").between(1, capacity), F.lit(False)))
    return placed.unionByName(unfit, allowMissingColumns=True)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence: ``sequence_id, ids``, from placed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (placed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate(F.col("parts.ids"), F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids")))


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids instead of the ids."""
    pieces = token_pieces(docs, ranks_file, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_ranks_file())
