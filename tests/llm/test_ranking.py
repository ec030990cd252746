"""Ranked search against a plain scoring of every document for every search."""

import math
import re
from collections import Counter

import pytest

from tillframe.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def expected(docs, searches, top):
    words = {d: Counter(terms(t)) for d, t in docs}
    n_docs = sum(1 for c in words.values() if c)
    total = sum(c.total() for c in words.values())
    found = []
    for item, text in searches:
        scores = []
        for d, counts in words.items():
            score = 0
            for term in terms(text):
                if counts[term]:
                    df = sum(1 for c in words.values() if c[term])
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    m = 25 + 75 * counts.total() * n_docs // total
                    score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, d))
        found += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(found)


# Made-up texts: ties, repeats, nothing but punctuation, other scripts, separators next to letters.
DOCS = [(1, "The cat sat on the mat"), (2, "the CAT"), (3, "The cat sat on the mat"), (4, None), (5, ""), (6, "?!"),
        (7, "Éclair éclair ÉCLAIR 12a\x7f12a"), (8, "dog_dog{dog}"), (9, "cat " * 3000 + "mat"), (10, "日本 mat")]
SEARCHES = [(1, "the cat, the dog"), (2, "éclair 12A"), (3, None), (4, "unseen"), (5, "mat mat 日本"), (6, "...")]


@pytest.mark.parametrize("top,index_bytes", [(2, 1 << 20), (10, 1 << 20), (3, 10)])
def test_ranks_like_scoring_every_pair(spark, monkeypatch, top, index_bytes):
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in DOCS], "doc_id long, text string, search string, rank int")
    searches = spark.createDataFrame(SEARCHES + SEARCHES[:1], "item_id int, text string")
    found = ranking.rank_documents(docs.repartition(3), searches, top, index_bytes=index_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(DOCS, SEARCHES, top)


def test_terms_of_long_texts_are_counted_whole(monkeypatch):
    monkeypatch.setattr(ranking, "COUNTED_BYTES", 7)
    text = "one two-three " * 50 + "x" * 100 + " one"
    assert ranking.term_counts(text) == Counter(t.encode() for t in terms(text))


def test_small_steps_give_the_same_lists():
    index = ranking.build_postings(SEARCHES)
    docs = ranking.np.arange(40)
    scores = ranking.np.random.default_rng(5).integers(0, 6, (40, len(index.ids)))
    whole, steps = ranking._Best(len(index.ids), 4), ranking._Best(len(index.ids), 4)
    whole.add(scores, docs)
    for k in range(0, 40, 3):
        steps.add(scores[k:k + 3], docs[k:k + 3])
    assert [x.tolist() for x in (whole.search, whole.doc, whole.score)] \
        == [x.tolist() for x in (steps.search, steps.doc, steps.score)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(SEARCHES, "item_id long, text string")
    assert ranking.rank_documents(none, items).count() == 0
    some = spark.createDataFrame(DOCS, "doc_id long, text string")
    assert ranking.rank_documents(some, items.limit(0)).count() == 0


def test_items_of_the_tables(spark, odd):
    import pandas as pd
    docs = pd.read_parquet(f"{odd}/documents.parquet")
    items = pd.read_parquet(f"{odd}/benchmark.parquet").head(3)
    wanted = expected(list(zip(docs.doc_id, docs.text)), list(zip(items.item_id, items.text)), 10)
    found = ranking.documents_for_items(spark, odd).where(ranking.F.col("item_id").isin(items.item_id.tolist()))
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == wanted
