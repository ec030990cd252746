"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into tokens.  Looking up, for each
token's start, the other side's token that covers it finds all tokens that
share bytes, if done in both directions.  Where tokens of both sides end at the
same byte, the text falls into groups: the smallest spans that hold whole tokens
on both sides.  The two tokens that close a group are linked, and counting
linked ids over a corpus tells which token of one vocabulary answers to which
of the other.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.packing import SPLIT_PATTERN, default_ranks_file
from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

CHARS_AT_ONCE = 300_000
ALIGNED = "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>, n_overlaps long"
_loaded: dict[bytes, "TwoTokenizers"] = {}


class TwoTokenizers:
    """Tokenizer A, byte-pair ranks in tiktoken's format, and B, a sentencepiece model, with the bytes of their tokens.

    B puts a space before each text, so A reads the text with one.
    """

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.a_bytes[rank] = token
        names = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in names]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; none for a text whose bytes the tokens of a side do not give back."""
        a_ids = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b_ids = self.b.encode([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            whole = (" " + (text or "")).encode()
            if not text or any(b"".join(map(side.__getitem__, ids)) != whole
                               for side, ids in ((self.a_bytes, a_ids[k]), (self.b_bytes, b_ids[k]))):
                a_ids[k], b_ids[k] = [], []
        return a_ids, b_ids


def _load(ranks: bytes, pieces: bytes) -> TwoTokenizers:
    key = hashlib.blake2b(ranks + pieces).digest()
    if key not in _loaded:
        _loaded[key] = TwoTokenizers(ranks, pieces)
    return _loaded[key]


def _spans(ids: list[list[int]], sizes: np.ndarray, side: str) -> pd.DataFrame:
    """One row for each token: its document, number within it, and first and last byte over all documents."""
    counts = [len(x) for x in ids]
    ends = np.cumsum(sizes[np.fromiter((i for some in ids for i in some), np.int64, sum(counts))])
    first = np.cumsum([0, *counts[:-1]])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), counts), "start": np.r_[0, ends[:-1]][:len(ends)],
                         f"{side}_end": ends, f"{side}_number": np.arange(len(ends)) - np.repeat(first, counts)})


def overlaps(a_ids: list[list[int]], b_ids: list[list[int]], a_sizes: np.ndarray, b_sizes: np.ndarray) -> pd.DataFrame:
    """All pairs of tokens that share bytes: ``doc, a_number, b_number, a_end, b_end``, in no order."""
    a, b = _spans(a_ids, a_sizes, "a"), _spans(b_ids, b_sizes, "b")
    covering_b = pd.merge_asof(a, b, on="start", by="doc")
    # Tokens that start together have been found already.
    later = b[~np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)]
    return pd.concat([covering_b, pd.merge_asof(later, a, on="start", by="doc")], ignore_index=True)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Batches in parts of bounded size; a text is never cut."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        upto, start = np.cumsum([len(t or "") for t in texts]), 0
        while start < len(texts):
            held = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, held + CHARS_AT_ONCE, "right")))
            yield batch.slice(start, end - start), texts[start:end]
            start = end


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values, pa.int32()))


def _align(ranks: bytes, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _load(ranks, pieces)
        for part, texts in _parts(batches):
            a_ids, b_ids = both.encode(texts)
            pairs = overlaps(a_ids, b_ids, both.a_sizes, both.b_sizes)
            closing = pairs[pairs["a_end"] == pairs["b_end"]].sort_values("a_end")
            groups = np.bincount(closing["doc"], minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(a_ids, pa.list_(pa.int32())), pa.array(b_ids, pa.list_(pa.int32())),
                 _lists(closing["a_number"].to_numpy() + 1, groups), _lists(closing["b_number"].to_numpy() + 1, groups),
                 pa.array(np.bincount(pairs["doc"], minlength=len(texts)), pa.int64())],
                ["id", "a_ids", "b_ids", "a_ends", "b_ends", "n_overlaps"])
    return run


def _read(ranks_file: str, pieces_file: str) -> tuple[bytes, bytes]:
    with open(ranks_file, "rb") as ranks, open(pieces_file, "rb") as pieces:
        return ranks.read(), pieces.read()


def align_texts(docs: DataFrame, ranks_file: str, pieces_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Both tokenizations of each text and its groups: ``id_col, a_ids, b_ids, a_ends, b_ends, n_overlaps``.

    Group ``g`` holds the tokens of A from number ``a_ends[g - 1]`` up to, not
    including, ``a_ends[g]``, and those of B likewise.  ``n_overlaps`` counts the pairs of
    tokens that share bytes.  Null and empty texts, and those that the tokens
    of a side do not give back byte by byte, have no tokens.  Special tokens in
    a text are plain text.  Other columns are ignored; repeated rows stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_align(*_read(ranks_file, pieces_file)),
                           f"id {rows.schema['id'].dataType.simpleString()}, {ALIGNED}").withColumnRenamed("id", id_col)


def possible_links(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
    """Every pair of ids that texts can link, as sorted ``a_id << 32 | b_id``.

    Linked tokens end at the same byte, so one is the end of the other.  That
    bounds the pairs by the vocabularies, whatever the corpus.
    """
    found = set()
    for longer, shorter, order in ((a_bytes, b_bytes, 1), (b_bytes, a_bytes, -1)):
        ids: dict[bytes, list[int]] = {}
        for number, token in enumerate(shorter):
            ids.setdefault(token, []).append(number)
        for number, token in enumerate(longer):
            found.update((number, other)[::order] for start in range(len(token)) for other in ids.get(token[start:], ()))
    a, b = np.array(sorted(found), np.int64).reshape(-1, 2).T
    return a << 32 | b


def _groups_text(names: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
    """Groups written as ``a1,a2|b1;a3|b2,b3``; ``names`` holds each id with each of the marks that can follow."""
    a_close, b_close = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_close[a_ends - 1] = b_close[b_ends - 1] = 1
    a_group, b_group = np.cumsum(a_close) - a_close, np.cumsum(b_close) - b_close
    written = np.empty(len(a_ids) + len(b_ids), object)
    written[np.arange(len(a_ids)) + np.r_[0, b_ends][a_group]] = names[a_close, a_ids]
    written[np.arange(len(b_ids)) + a_ends[b_group]] = names[2 * b_close, b_ids]
    return "".join(written.tolist())[:-1]


def _summarise(ranks: bytes, pieces: bytes):
    """Sizes and a digest of each document's groups, and its links as places in the list of possible ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _load(ranks, pieces)
        possible = possible_links(both.a_bytes, both.b_bytes)
        ids = range(max(len(both.a_bytes), len(both.b_bytes)))
        names = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)
        for batch in batches:
            lists = [batch.column(c) for c in ("a_ids", "b_ids", "a_ends", "b_ends")]
            flat = [x.flatten().to_numpy() for x in lists]
            bounds = [x.offsets.to_numpy() - x.offsets[0].as_py() for x in lists]
            digests, links = [], []
            for k in range(len(batch)):
                a_ids, b_ids, a_ends, b_ends = (f[b[k]:b[k + 1]] for f, b in zip(flat, bounds))
                digests.append(hashlib.sha256(_groups_text(names, a_ids, b_ids, a_ends, b_ends).encode()).hexdigest()
                               if len(a_ids) else "")
                links.append(a_ids[a_ends - 1].astype(np.int64) << 32 | b_ids[b_ends - 1])
            places = np.searchsorted(possible, np.concatenate(links)) if links else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(np.diff(b), pa.int64()) for b in bounds[:3]),
                 pa.array(digests, pa.string()), _lists(places, np.diff(bounds[2]))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
    return run


def _weigh(counts: np.ndarray, best: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            upto = links.offsets.to_numpy() - links.offsets[0].as_py()
            sums = [np.diff(np.r_[0, np.cumsum(worth[links.flatten().to_numpy()])][upto]) for worth in (best, counts)]
            kept = ["doc_id", "n_a", "n_b", "n_groups"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(np.diff(upto), pa.int64()), *(pa.array(s, pa.int64()) for s in sums),
                 batch.column("groups_sha256")], [*kept, "n_links", "n_best", "count_sum", "groups_sha256"])
    return run


def summarise_alignment(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """How each document's tokens align, and how usual its links are in the whole corpus.

    ``n_best`` counts the links that are the commonest of their B token, ties
    included; ``count_sum`` adds up how often each link's ids are linked.  Each
    row of ``docs`` (``doc_id, text``) counts, repeated ones too.
    """
    checkpoint_root(docs.sparkSession)
    files = _read(ranks_file, pieces_file)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = rows.mapInArrow(
        lambda batches: _summarise(*files)(_align(*files)(batches)),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>").checkpoint()
    both = _load(*files)
    possible = possible_links(both.a_bytes, both.b_bytes)
    counts = np.zeros(len(possible), np.int64)
    # At most one row for each possible link.
    for place, n in found.select(F.explode("links").alias("link")).groupBy("link").count().toLocalIterator():
        counts[place] = n
    b_id = possible & 0xFFFFFFFF
    highest = np.zeros(len(both.b_bytes), np.int64)
    np.maximum.at(highest, b_id, counts)
    return found.mapInArrow(
        _weigh(counts, (counts == highest[b_id]).astype(np.int64)),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer over all documents."""
    pieces_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return summarise_alignment(read_table(spark, data_dir, "documents"), default_ranks_file(), pieces_file)
