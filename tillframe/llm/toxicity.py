"""Scoring documents for toxicity with two class-conditional Kneser-Ney models.

One model learns which words toxic documents use and in which order, one what
ordinary documents do.  Rare words count by how they are spelled.  What follows
a word or letters backs off to the same distribution in both, estimated from all
labelled documents, so an expression too rare to tell the classes apart cancels
out.  A document is judged by how much
likelier its words are under the toxic model, for its length and in its most
toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.spelling import distinct_words, word_grams
from tillframe.llm.text import Words, mix, slices, words
from tillframe.sources.tables import read_table
from tillframe.storage import checkpoint_root

ORDER = 6  # letters of a gram: up to five before, and the one they predict
DISCOUNT = 0.75
RARE = 4  # words with fewer different words before them are spelled; pairs used less often count as unseen
TOP_WORDS = 4
FEATURES = 9


class WordRatios(NamedTuple):
    """What a word adds to a document's log-likelihood ratio; all keys are sorted."""

    words: np.ndarray
    ratios: np.ndarray  # for each word, whatever stands before it
    before: np.ndarray
    unseen: np.ndarray  # for words not seen after each of ``before``
    pairs: np.ndarray
    together: np.ndarray  # for the second word of each pair


class ToxicityModel(NamedTuple):
    """What a letter adds to a document's log-likelihood ratio, and how the result becomes a score."""

    grams: np.ndarray  # sorted
    ratios: np.ndarray  # for each gram
    contexts: np.ndarray  # sorted
    unseen: np.ndarray  # for letters not seen after a context
    known: WordRatios  # for words that need no spelling
    weights: np.ndarray | None  # of the features below, standardised; the last is the constant
    scale: np.ndarray
    share: float  # of toxic labels; every score where no weights could be fitted


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(np.asarray(default, float), wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _shared_backoff(grams: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each gram's last letter after its context without the first letter.

    Counts how many different letters stand before a shorter gram, in both
    classes together, and interpolates down to equal chances.
    """
    shown = np.full(len(grams), 1 / 256)
    for size in range(1, ORDER):
        short = grams & np.uint64((1 << 8 * size) - 1)
        kinds, where, before = np.unique(short, return_inverse=True, return_counts=True)
        _, context, follow = np.unique(kinds >> np.uint64(8), return_inverse=True, return_counts=True)
        total = np.bincount(context, before)
        seen = (before - DISCOUNT) / total[context]
        left = DISCOUNT * follow / total
        shown = seen[where] + left[context][where] * shown
    return shown


def likelihood_ratios(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-likelihood ratio of each gram, and of unseen letters after each context."""
    contexts, where = np.unique(grams >> np.uint64(8), return_inverse=True)
    shared, logs, unseen = _shared_backoff(grams), [], []
    for counts in (toxic, ordinary):
        total = np.bincount(where, counts, len(contexts))
        follow = np.bincount(where, counts > 0, len(contexts))
        left = np.where(total > 0, DISCOUNT * follow / np.maximum(total, 1), 1.0)
        seen = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[where], 1)
        logs.append(np.log(seen + left[where] * shared))
        unseen.append(np.log(left))
    return contexts, logs[0] - logs[1], unseen[0] - unseen[1]


def _words_before(found: Words) -> np.ndarray:
    """The hash of the word before each word, 0 for the first of a text."""
    before = np.zeros_like(found.hashes)
    before[1:] = found.hashes[:-1]
    before[found.bounds[:-1][np.diff(found.bounds) > 0]] = 0
    return before


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def word_ratios(kinds: tuple[np.ndarray, ...], all_kinds: tuple[int, int], firsts: tuple[np.ndarray, ...],
                pairs: tuple[np.ndarray, ...]) -> WordRatios:
    """Kneser-Ney models of the words of both classes, as log-likelihood ratios.

    ``kinds`` holds words and how many different words stand before each in toxic
    and in ordinary texts, ``all_kinds`` the sums over all words, ``firsts`` words and
    their uses before another, ``pairs`` both words of a pair and its uses.  What is
    not listed shares what the discounts leave.
    """
    order = np.argsort(kinds[0])
    alone = []
    for c in (0, 1):
        # What the discounts take goes to the listed words alike; rarer words keep their own share.
        seen = np.maximum(kinds[1 + c] - DISCOUNT, 0)
        alone.append(np.log((seen + (kinds[1 + c].sum() - seen.sum() + 1) / (len(seen) + 1)) / (all_kinds[c] + 1)))
    by_first = np.argsort(firsts[0])
    before = firsts[0][by_first]
    listed = np.isin(pairs[0], before)
    first = np.searchsorted(before, pairs[0][listed])
    uses, total = [p[listed] for p in pairs[2:]], [f[by_first] for f in firsts[1:]]
    shared = (uses[0] + uses[1]) / (total[0] + total[1])[first]
    left, together = [], []
    for n, size in zip(uses, total):
        seen = np.maximum(n - DISCOUNT, 0) / np.maximum(size, 1)[first]
        left.append(1 - np.bincount(first, seen, len(before)))
        together.append(np.log(seen + left[-1][first] * shared))
    rest, joint = np.log(left[0] / left[1]), together[0] - together[1]
    telling = np.abs(joint - rest[first]) > 0.02
    keys = _pair_keys(pairs[0][listed], pairs[1][listed])[telling]
    by_key = np.argsort(keys)
    return WordRatios(kinds[0][order], (alone[0] - alone[1])[order].astype(np.float32), before, rest.astype(np.float32),
                      keys[by_key], joint[telling][by_key].astype(np.float32))


def _features(texts, model: ToxicityModel) -> np.ndarray:
    """For each text: mean ratio, the highest, and that of the most toxic words, of each of three kinds.

    These are the known words, the spelling of the others, and words after the word before them.
    """
    found = words(texts)
    letters, starts, ends, inverse = distinct_words(texts, found)
    grams, owner = word_grams(letters, starts, ends, ORDER)
    rest = _find(model.contexts, model.unseen, grams >> np.uint64(8), 0.0)
    spelled = np.bincount(owner, _find(model.grams, model.ratios, grams, rest), len(starts))
    known = _find(model.known.words, model.known.ratios, np.unique(found.hashes), np.nan)
    rare, before = np.isnan(known), _words_before(found)
    after = _find(model.known.pairs, model.known.together, _pair_keys(before, found.hashes),
                  _find(model.known.before, model.known.unseen, before, 0.0))
    each = np.stack([np.where(rare, 0, known)[inverse], np.where(rare, spelled, 0)[inverse], after])
    out = np.zeros((len(texts.offsets) - 1, FEATURES))
    for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
        if b > a:
            own = each[:, a:b]
            top = np.partition(own, max(0, b - a - TOP_WORDS), axis=1)[:, -TOP_WORDS:]
            out[i] = np.concatenate([own.mean(axis=1), top.max(axis=1), top.sum(axis=1) / TOP_WORDS])
    return out


def _score(features: np.ndarray, model: ToxicityModel) -> np.ndarray:
    if model.weights is None:
        return np.full(len(features), model.share)
    x = np.c_[(features - model.scale[0]) / model.scale[1], np.ones(len(features))]
    return 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for texts in slices(batch.column("text")):
            found = words(texts)
            letters, starts, ends, inverse = distinct_words(texts, found)
            grams, owner = word_grams(letters, starts, ends, ORDER)
            kinds, where = np.unique(grams, return_inverse=True)
            label = np.repeat(toxic[texts.first:texts.first + len(texts.offsets) - 1], np.diff(found.bounds))
            counts = [np.bincount(where, np.bincount(inverse, label == c, len(starts))[owner], len(kinds))
                      for c in (1, 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)],
                ["gram", "toxic", "ordinary"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for texts in slices(batch.column("text")):
            found = words(texts)
            before = _words_before(found)
            _, first, where = np.unique(_pair_keys(before, found.hashes), return_index=True, return_inverse=True)
            label = np.repeat(toxic[texts.first:texts.first + len(texts.offsets) - 1], np.diff(found.bounds))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[first].view(np.int64)) for x in (before, found.hashes)),
                 *(pa.array(np.bincount(where, label == c, len(first)).astype(np.int64)) for c in (1, 0))],
                ["before", "word", "toxic", "ordinary"])


def _fit_words(texts: DataFrame) -> WordRatios:
    checkpoint_root(texts.sparkSession)
    pairs = (texts.mapInArrow(_count_pairs, "before long, word long, toxic long, ordinary long")
             .groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).checkpoint())
    kinds = [F.count_if(F.col(c) > 0).alias(c) for c in ("toxic", "ordinary")]
    uses = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]

    def columns(rows: DataFrame, keys: int) -> tuple[np.ndarray, ...]:
        found = [c.to_numpy() for c in rows.toArrow().columns]
        return *(c.view(np.uint64) for c in found[:keys]), *(c.astype(float) for c in found[keys:])

    # All bounded by the words of the labelled documents.
    return word_ratios(columns(pairs.groupBy("word").agg(*kinds).where(F.col("toxic") + F.col("ordinary") >= RARE), 1),
                       tuple(pairs.agg(*kinds).first()),
                       columns(pairs.groupBy("before").agg(*uses).where(F.col("toxic") + F.col("ordinary") >= RARE), 1),
                       columns(pairs.where(F.col("toxic") + F.col("ordinary") >= RARE), 2))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a ridge of one on all but the constant."""
    ridge = np.r_[np.ones(x.shape[1] - 1), 1e-2]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_labelled: int = 20_000) -> ToxicityModel:
    """Learn from documents whose ``labels`` row has ``toxic`` 0 or 1.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id.  Four fifths train the two models, the rest fit the score.
    Where either part lacks one of the classes, the model has no ``weights``
    and every score is the share of toxic labels, 0 without labels.
    """
    order = F.xxhash64(F.lit("toxicity"), F.col(id_col))
    chosen = (labels.where("toxic IN (0, 1)").groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(order, id_col).limit(max_labelled)
              .select(F.col(id_col).alias("id"), "toxic", (F.pmod(order, F.lit(5)) == 0).alias("fits_score")))
    # Bounded by max_labelled rows.
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select("text", "toxic", "fits_score"))
    counted = (texts.where("NOT fits_score").mapInArrow(_count_grams, "gram long, toxic long, ordinary long")
               .groupBy("gram").agg(F.sum("toxic"), F.sum("ordinary")).toArrow())
    grams, toxic, ordinary = (c.to_numpy() for c in counted.columns)
    order = np.argsort(grams.view(np.uint64))
    grams, toxic, ordinary = grams.view(np.uint64)[order], toxic[order].astype(float), ordinary[order].astype(float)
    contexts, ratios, unseen = likelihood_ratios(grams, toxic, ordinary)
    rest = unseen[np.searchsorted(contexts, grams >> np.uint64(8))]
    telling = np.abs(ratios - rest) > 0.02
    model = ToxicityModel(grams[telling], ratios[telling].astype(np.float32), contexts, unseen.astype(np.float32),
                          _fit_words(texts.where("NOT fits_score")), None, np.array([[0.0] * FEATURES, [1.0] * FEATURES]), 0.0)

    names = [f"x{i}" for i in range(FEATURES)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = _features(part, model)
                toxic = batch.column("toxic").slice(part.first, len(rows))
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows.T), toxic], [*names, "toxic"])

    measured = texts.where("fits_score").mapInArrow(measure, " double, ".join(names) + " double, toxic int").toArrow()
    x, y = np.stack([measured[c].to_numpy() for c in names], 1), measured["toxic"].to_numpy().astype(float)
    if not (toxic.any() and ordinary.any() and 0 < y.sum() < len(y)):
        return model._replace(share=texts.agg(F.avg("toxic")).first()[0] or 0.0)
    scale = np.array([x.mean(0), x.std(0) + 1e-9])
    model = model._replace(scale=scale)
    return model._replace(weights=_logistic(np.c_[(x - scale[0]) / scale[1], np.ones(len(x))], y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every document: from 0 to 1, higher for likelier toxic.

    A null text scores like an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = _score(_features(part, model), model)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(part.first, len(rows)), pa.array(rows)],
                                                 ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out("doc_id", 5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
