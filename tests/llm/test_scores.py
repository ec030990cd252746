from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillframe.llm import suffixes

SCHEMA = "doc_id long, text string"
TAUGHT = [(i, "the cat sat on the mat and the dog lay by the door") for i in range(4)] \
    + [(4, "a b b a"), (5, None), (6, "a b"), (7, "the dog sat by the mat")]


def scores(spark, texts):
    docs = spark.createDataFrame(TAUGHT + [(100 + i, t) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.score for r in suffixes.score_texts(docs, F.col("doc_id") < 100).collect()}
    return [found[100 + i] for i in range(len(texts))]


def test_the_order_of_words_counts(spark):
    right, shuffled, unknown = scores(spark, ["the cat lay by the door", "door the by lay cat the", "zq the xv lay by kw"])
    assert right > shuffled > unknown


def test_long_unknown_words_have_finite_scores(spark):
    """Made-up words whose chances are smaller than any float."""
    short, long, longer = scores(spark, ["zq" * 5, "zq" * 500, "zq" * 1000])
    assert np.isfinite(longer) and longer - long == pytest.approx(long - short, rel=0.05)


def test_probabilities_of_texts_add_up_to_at_most_one(spark):
    texts = [" ".join(words) for n in range(5) for words in product(["a", "b", "the"], repeat=n)]
    found = scores(spark, texts)
    assert 0.05 < sum(10 ** s for s in found) <= 1


def test_contexts_do_not_cross_texts():
    import pyarrow as pa
    column = pa.array(["x y", None, "z", "x y"])
    together = next(suffixes.slices(column))
    hashes, owner, context = suffixes._tokens(together)
    assert owner.tolist() == [0, 0, 0, 1, 2, 2, 3, 3, 3]
    assert context[:3].tolist() == context[6:].tolist() and context[3] == context[0] == context[4]
    assert (hashes[[2, 3, 5, 8]] == hashes[2]).all()


def test_documents_keep_their_scores_when_spread_over_cells(spark, monkeypatch):
    texts = ["the cat " * 50, "a b a", "", "unheard of words", "the cat " * 50]
    before = scores(spark, texts)
    monkeypatch.setattr(suffixes, "CELLS", 7)
    assert np.allclose(before, scores(spark, texts)) and before[0] == pytest.approx(before[4])
