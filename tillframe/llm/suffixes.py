"""Scoring texts with a probabilistic suffix tree of words, whose unseen words are spelled out.

The tree predicts each word, and the end of the text, from the words before
it: from the longest of two, one or no preceding words that the training texts
hold, smoothed with the shorter ones.  Words that come earlier are told apart
less finely, by classes of their hash, so that the numbers of tokens after each
context fit in a small table at any corpus size.  What follows them is counted
for each word, in the one task that owns the word: documents send it the
contexts in which they use the word, and get back sums.

A word's letters decide where those counts have nothing to say.  They have a
suffix tree too, which keeps a longer context only where the next letters
differ enough from those after its shorter suffix.

All weights are fixed, so the probabilities of all texts add up to no more than 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.cells import cell_count
from tillframe.llm.spelling import distinct_words, word_grams
from tillframe.llm.text import Texts, slices, span_hasher, words
from tillframe.llm.toxicity import held_out
from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

DEPTH = 5  # letters of the longest context in a word
LEAST_SHARE = 2e-7  # of all letters, that a gram must make up; bounds the tree of letters, not that of words
LEAST_GAIN = 3.0  # nats by which a context must beat its suffix on the training texts
SMOOTHING = 2.0  # letters' worth of trust in the shorter context
BEFORE_BITS, EARLIER_BITS = 15, 5  # classes of the word before, and of the one before that
LETTERS, NO_WORD, ONE_WORD = 0.4, 0.6, 0.8  # trust in the letters, in no word before, and in one, against the next longer
SLICE = 4 << 20
CELLS = 4  # for each cell of other operators, as every token sends its context
_END = np.array([10], np.uint8)  # the token that closes a text; no word holds a line feed
_END_HASH = span_hasher(_END)(np.zeros(1, int), np.ones(1, int))[0]


class SuffixTree(NamedTuple):
    """For each context length: sorted contexts with their counts, and sorted grams with theirs."""

    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    grams: list[np.ndarray]
    counts: list[np.ndarray]


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and context of each token: the words of each text, then its end.

    A context holds the class of the token before in its higher bits.  A text begins after an end.
    """
    found = words(texts)
    n = len(texts.offsets) - 1
    size = np.diff(found.bounds)
    owner = np.repeat(np.arange(n), size + 1)
    hashes = np.full(len(owner), _END_HASH)
    hashes[np.arange(len(found.hashes)) + np.repeat(np.arange(n), size)] = found.hashes
    before = np.concatenate([[_END_HASH], hashes[:-1]])
    earlier = np.concatenate([[_END_HASH], before[:-1]])
    earlier[found.bounds[:-1] + np.arange(n)] = _END_HASH
    context = ((before & np.uint64((1 << BEFORE_BITS) - 1)) << np.uint64(EARLIER_BITS)
               | earlier >> np.uint64(BEFORE_BITS) & np.uint64((1 << EARLIER_BITS) - 1))
    return hashes, owner, context.astype(np.int64)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BEFORE_BITS + EARLIER_BITS, np.int64)
    for batch in batches:
        for texts in slices(batch.column("text"), SLICE):
            total += np.bincount(_tokens(texts)[2], minlength=len(total))
    parts = total.reshape(1 << EARLIER_BITS, -1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)),
                                      pa.array([part.tobytes() for part in parts], pa.binary())], ["part", "counts"])


def _add_counts(part: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(v.as_buffer(), np.int64) for v in part["counts"]], axis=0)
    return pa.table({"part": part["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def context_sizes(texts: DataFrame) -> np.ndarray:
    """Number of tokens after each context in the column ``text``; the table's size is fixed."""
    schema = "part int, counts binary"
    counted = texts.select("text").mapInArrow(_count_contexts, schema).groupBy("part").applyInArrow(_add_counts, schema)
    total = np.zeros((1 << EARLIER_BITS, 1 << BEFORE_BITS), np.int64)
    for part, counts in counted.collect():
        total[part] = np.frombuffer(counts, np.int64)
    return total.reshape(-1)


def _count(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def grow_tree(grams: np.ndarray, counts: np.ndarray) -> SuffixTree:
    """Build the tree from counted grams of up to ``DEPTH + 1`` letters."""
    tree = SuffixTree([], [], [], [])
    for depth in range(DEPTH + 1):
        reaching = grams >= np.uint64(1 << 8 * depth)  # others begin with their word
        kinds, where = np.unique(grams[reaching] & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        n = np.bincount(where, counts[reaching], len(kinds))
        contexts, owner = np.unique(kinds >> np.uint64(8), return_inverse=True)
        total = np.bincount(owner, n, len(contexts))
        if depth:
            shorter = np.uint64((1 << 8 * depth) - 1)
            parent = contexts & np.uint64((1 << 8 * (depth - 1)) - 1)
            above = _count(tree.contexts[-1], tree.totals[-1], parent)
            before = _count(tree.grams[-1], tree.counts[-1], kinds & shorter)
            known = (above[owner] > 0) & (before > 0)
            gain = np.zeros(len(kinds))
            gain[known] = n[known] * np.log(n[known] / total[owner][known] * above[owner][known] / before[known])
            keep = (np.bincount(owner, gain, len(contexts)) >= LEAST_GAIN) & (above > 0)
            kinds, n, contexts, total = kinds[keep[owner]], n[keep[owner]], contexts[keep], total[keep]
        tree.contexts.append(contexts), tree.totals.append(total), tree.grams.append(kinds), tree.counts.append(n)
    return tree


def word_scores(tree: SuffixTree, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """log10 probability of each word, from the longest context in the tree at each letter."""
    grams, owner = word_grams(letters, starts, ends, DEPTH + 1)
    chance = np.full(len(grams), 1 / 256)
    live = np.arange(len(grams))
    for depth in range(len(tree.contexts)):
        live = live[grams[live] >= np.uint64(1 << 8 * depth)]
        gram = grams[live] & np.uint64((1 << 8 * (depth + 1)) - 1)
        total = _count(tree.contexts[depth], tree.totals[depth], gram >> np.uint64(8))
        live, gram, total = live[total > 0], gram[total > 0], total[total > 0]
        seen = _count(tree.grams[depth], tree.counts[depth], gram)
        chance[live] = (seen + SMOOTHING * chance[live]) / (total + SMOOTHING)
    return np.bincount(owner, np.log10(chance), len(starts))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text"), SLICE):
            letters, starts, ends, inverse = distinct_words(texts, words(texts))
            grams, owner = word_grams(letters, starts, ends, DEPTH + 1)
            found, where = np.unique(grams, return_inverse=True)
            counts = np.bincount(where, np.bincount(inverse, minlength=len(starts))[owner], len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["gram", "n"])


def fit_letters(texts: DataFrame) -> SuffixTree:
    """Learn how words are spelled from every text of the column ``text``; null counts as empty."""
    counted = (texts.select("text").mapInArrow(_learn, "gram long, n long")
               .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    total = counted.agg(F.sum("n")).first()[0] or 0
    # At most 1 / LEAST_SHARE grams can have that share each.
    kept = counted.where(F.col("n") >= max(1.0, LEAST_SHARE * total)).toArrow()
    return grow_tree(kept["gram"].to_numpy().view(np.uint64), kept["n"].to_numpy().astype(float))


_SENT = {"docs": np.int64, "tokens": np.uint32, "learned": np.uint8, "sizes": np.uint32, "letters": np.uint8,
         "users": np.uint32, "user": np.uint16, "context": np.uint32}
_STEPS = 1 << 26  # of a sum that a cell returns, to one; whole steps pack into half the bytes
_WEIGHED = "slice long, docs binary, tokens binary, users binary, known binary, sums binary, kinds long"


def _packed(values: list[np.ndarray]) -> pa.Array:
    """Each array as one compressed value, the lowest bytes of its items first, which leaves long runs of zeros."""
    out = []
    for value in values:
        planes = np.ascontiguousarray(value).view(np.uint8).reshape(-1, value.itemsize).T.tobytes()
        out.append(len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True))
    return pa.array(out, pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    out = []
    for value in column:
        data = value.as_buffer()
        planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
        out.append(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0])
    return out


def _send(cells: int):
    """For each cell and slice of documents: the slice's words there, and each use of them with its context.

    Only a slice's first message names its documents and their numbers of tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text"), SLICE):
                for first in range(0, len(texts.offsets) - 1, 1 << 16):  # a use names its document in 16 bits
                    offsets = texts.offsets[first:first + (1 << 16) + 1]
                    part = Texts(texts.first + first, texts.data[offsets[0]:offsets[-1]], offsets - offsets[0])
                    yield from _messages(part, doc[part.first:][:len(offsets) - 1],
                                         learned[part.first:][:len(offsets) - 1], cells)
    return run


def _messages(texts: Texts, docs: np.ndarray, learned: np.ndarray, cells: int) -> Iterator[pa.RecordBatch]:
    letters, starts, ends, _ = distinct_words(texts, words(texts))
    hashes, owner, context = _tokens(texts)
    kinds, word = np.unique(hashes, return_inverse=True)
    end = np.searchsorted(kinds, _END_HASH)
    starts, ends = np.insert(starts, end, len(letters)), np.insert(ends, end, len(letters) + 1)
    letters = np.concatenate([letters, _END])
    cell = ((kinds >> np.uint64(20)) % np.uint64(cells)).astype(np.int64)
    by_cell = np.argsort(cell[word] * len(kinds) + word, kind="stable")
    word, owner, context = word[by_cell], owner[by_cell], context[by_cell]
    tokens = np.bincount(owner, minlength=len(docs))
    present, used = np.unique(cell[word], return_index=True)
    for c, a, b in zip(present.tolist(), used, [*used[1:], len(word)]):
        mine = np.flatnonzero(cell == c)
        size = (ends - starts)[mine]
        at = np.repeat(starts[mine] - np.cumsum(size) + size, size) + np.arange(size.sum())
        sent = (docs if not a else docs[:0], tokens if not a else tokens[:0], np.packbits(learned), size, letters[at],
                np.bincount(word[a:b], minlength=len(kinds))[mine], np.diff(owner[a:b], prepend=0), context[a:b])
        yield pa.RecordBatch.from_arrays(
            [pa.array([c], pa.int32()), pa.array([int(docs[0])], pa.int64()),
             *(_packed([x.astype(kind)]) for x, kind in zip(sent, _SENT.values()))],
            ["cell", "slice", *_SENT])


def _run_sums(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the values with an equal key; equal keys stand together."""
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return np.repeat(np.add.reduceat(values, begins), np.diff(begins, append=len(keys)))


def _use_scores(key: np.ndarray, learned: np.ndarray, spelled: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each use of a word: whether training texts hold the word, and log10 of its count and of its chance.

    A key is the word's number, then the context.  In order of keys, the uses of a word after one context
    stand together, within those after its suffix.
    """
    order = np.argsort(key)
    key, learned = key[order], learned[order].astype(np.int32)
    word = key >> BEFORE_BITS + EARLIER_BITS
    known = _run_sums(word, learned)
    chance = LETTERS * spelled[word]
    del word
    chance += (1 - LETTERS) / max(after.sum(), 1) * known
    back = np.empty((3, len(key)))
    back[0, order], back[1, order] = known > 0, np.log10(known + 1.0)
    del known
    shorter = after.reshape(-1, 1 << EARLIER_BITS).sum(axis=1)
    for drop, sizes, trust in ((EARLIER_BITS, shorter, NO_WORD), (0, after, ONE_WORD)):
        total = sizes[(key & (1 << BEFORE_BITS + EARLIER_BITS) - 1) >> drop]
        chance *= np.where(total > 0, trust, 1.0)
        chance += (1 - trust) * _run_sums(key >> drop, learned) / np.maximum(total, 1)
    back[2, order] = np.log10(chance)
    return back


def _weigh(tree: SuffixTree, after: np.ndarray):
    """Count what stands before each word of a cell, score each use, and sum up for each document."""
    def run(cell: pa.Table) -> pa.Table:
        sent = {name: _unpacked(cell[name], kind) for name, kind in _SENT.items() if name not in ("docs", "tokens")}
        sent["user"] = [np.cumsum(steps, dtype=np.uint16) for steps in sent["user"]]  # sent as differences, modulo 2 ** 16
        letters, ends = np.concatenate(sent["letters"]), np.cumsum(np.concatenate(sent["sizes"]), dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]])
        kinds, first, where = np.unique(span_hasher(letters)(starts, ends), return_index=True, return_inverse=True)
        spelled = word_scores(tree, letters, starts[first], ends[first])
        word = np.repeat(where, np.concatenate(sent["users"]))
        context = np.concatenate(sent.pop("context"))
        learned = np.concatenate([np.unpackbits(bits)[user] for bits, user in zip(sent["learned"], sent["user"])])
        taught = np.bincount(word, learned, len(kinds)) > 0
        # Letters alone decide on other words, and the chance of a long one is too small for a float.
        alone = np.where(taught, 0.0, spelled)
        key = word << BEFORE_BITS + EARLIER_BITS
        del word
        key |= context
        del context
        back = _use_scores(key, learned, 10 ** (spelled - alone), after)
        back[2] += alone[key >> BEFORE_BITS + EARLIER_BITS]
        del key, learned
        users, held, sums, a = [], [], [], 0
        for user in sent["user"]:
            b = a + len(user)
            own = np.unique(user)
            users.append(np.diff(own, prepend=own[:1] * 0))
            held.append(np.bincount(user, back[0, a:b])[own].astype(np.uint32))
            sums.append(np.rint(np.concatenate([np.bincount(user, x)[own] for x in back[1:, a:b]]) * _STEPS).astype(np.int64))
            a = b
        only = np.arange(len(sums)) == 0  # the cell's own total stands in its first row
        return pa.table({"slice": cell["slice"], "docs": cell["docs"], "tokens": cell["tokens"],
                         "users": _packed(users), "known": _packed(held), "sums": _packed(sums), "kinds": np.where(only, int(taught.sum()), 0)})
    return run


def _gather(part: pa.Table) -> pa.Table:
    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate(_unpacked(part[name], kind))

    docs = joined("docs", np.int64)
    users = np.concatenate([np.cumsum(steps, dtype=np.uint16) for steps in _unpacked(part["users"], np.uint16)])
    base, score = np.concatenate([x.reshape(2, -1) for x in _unpacked(part["sums"], np.int64)], axis=1) / _STEPS
    known = np.bincount(users, joined("known", np.uint32), len(docs))
    return pa.table({"doc": docs, "n_tokens": joined("tokens", np.uint32).astype(np.int64),
                     "n_known": np.rint(known).astype(np.int64),
                     "base": np.bincount(users, base, len(docs)), "score": np.bincount(users, score, len(docs)),
                     "kinds": np.where(np.arange(len(docs)) == 0, pc.sum(part["kinds"]).as_py(), 0)})


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score texts by what some of them teach: ``id_col, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are a text's words (runs without white space, A-Z lower-cased) and
    one end.  The model learns from the documents where ``learns`` holds.
    ``score`` is the model's log10 probability of the text, ``base_score``
    that of single token counts with one added, ``n_known`` the number of
    tokens that occur in the training texts and ``train_tokens`` their size.
    Null texts are empty.  Ids are unique 64-bit integers.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"),
                       F.coalesce(learns, F.lit(False)).alias("learned"))
    after = context_sizes(rows.where("learned"))
    cells = CELLS * cell_count(rows, "text")
    sent = rows.mapInArrow(_send(cells), "cell int, slice long, " + ", ".join(f"{c} binary" for c in _SENT))
    weighed = sent.groupBy("cell").applyInArrow(
        _weigh(fit_letters(rows.where("learned")), after), _WEIGHED)
    # Only the few numbers of each document are stored, not the sums that every cell returned for it.
    out = weighed.groupBy("slice").applyInArrow(
        _gather, "doc long, n_tokens long, n_known long, base double, score double, kinds long").checkpoint()
    tokens, kinds = int(after.sum()), out.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    return out.select(F.col("doc").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                      (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
                      "score")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out seventh."""
    held = held_out("doc_id", 7, 2)
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
