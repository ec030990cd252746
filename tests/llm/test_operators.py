"""Operators on text corpora against brute force, on small tables made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tillframe.llm import chats, components, edits, jaccard, leaks, lines, packing, repeats, suffixes, toxicity, urls, vectors

ODD = [(900, None), (901, ""), (902, " \n\t\n"), (903, "x" * 5000), (904, "one"), (905, "one")]
SCHEMA = "doc_id long, text string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.fixture(scope="module")
def texts():
    """Invented texts that share passages, some with small changes."""
    pick = random.Random(4)
    base = [" ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(40)) for _ in range(12)]
    out = []
    for i in range(90):
        parts = []
        for _ in range(pick.randint(0, 4)):
            part = list(pick.choice(base))
            for _ in range(pick.choice([0, 0, 0, 1, 2, 5])):
                part[pick.randrange(len(part))] = pick.choice("zq ")
            parts.append("".join(part))
        out.append((i * 3, "\n".join(parts)))
    return out + ODD


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(urls.judge_pages, urls.JUDGE_PAGES_SQL), (chats.chat_texts, chats.CHAT_TEXTS_SQL)])
def test_native_queries_match_sql(spark, request, folder, job, sql):
    data, con = request.getfixturevalue(folder), request.getfixturevalue("duck_" + folder)
    for table in ("pages", "conversations"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{data}/{table}.parquet')")
    assert_same_rows(job(spark, data), con, sql)


def test_url_parts_and_rule_precedence(spark):
    pages = spark.createDataFrame(
        [(1, "http://WWW.Example.com/en/a?b"), (2, "http://x.example.com/en/"), (3, "http://example.com"), (4, None),
         (5, "no url"), (6, "ftp://shop.net/es/#x")], "page_id long, url string").withColumn("host", F.lit("clash"))
    rules = spark.createDataFrame(urls.PAGE_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages, rules).collect()}
    assert got == {1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
                   2: ("x.example.com", "/en/", "example.com/en/", "block"), 3: ("example.com", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("shop.net", "/es/", "net/es/", "block")}
    assert urls.filter_urls(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component_id for r in found} == {i: 0 if i < 100 else 100 for i in [*range(41), *range(100, 140)]}


def test_near_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 32))
    near = centres[rng.integers(0, 40, 400)] + 0.25 * rng.standard_normal((400, 32))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    rows += [(1000, None, 0), (1001, [0.0] * 32, 0), (1002, rows[0][1], None), (1003, [float("nan")] * 32, 1),
             (1004, rows[0][1], 0), (1005, [], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    unit, label = np.vstack([unit, unit[:1]]), np.r_[np.arange(400) % 2, 0]
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in [*range(400), 1004]])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in (1000, 1001, 1002, 1003, 1005))


def test_banded_distance_is_exact_within_its_limit():
    pick = random.Random(2)
    left = [bytes(pick.choices(b"abc", k=pick.randint(0, 12))) for _ in range(800)]
    right = [a[:pick.randint(0, 12)] + bytes(pick.choices(b"abc", k=pick.randint(0, 3))) for a in left]
    for limit in (0, 2, 5):
        want = [min(distance(a, b), limit + 1) for a, b in zip(left, right)]
        assert edits.banded_distances(left, right, limit).tolist() == want


def test_lines_within_two_edits_of_an_earlier_one_go(spark, texts):
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    seen = []
    for doc, text in texts:
        kept = []
        for line in (text or "").split("\n"):
            data = line.encode()
            if len(data) >= 20:
                again = any(abs(len(data) - len(s)) <= 2 and distance(data, s) <= 2 for s in seen)
                seen.append(data)
                if again:
                    continue
            kept.append(line)
        assert got[doc] == (None if text is None else "\n".join(kept))


def test_similar_documents_match_brute_force(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard.group_similar(spark.createDataFrame(texts, SCHEMA), size=4, percent=85).collect()}
    sets = {}
    for doc, text in texts:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    assert got == {d: (len(s), root[d]) for d, s in sets.items()}


def test_repeated_strings_go_byte_for_byte(spark, texts):
    size, first, gone = 100, {}, {d: set() for d, _ in texts}
    for doc, text in texts:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            other = first.setdefault(data[i:i + size], (doc, i))
            if other != (doc, i):
                gone[doc].update(range(i, i + size)), gone[other[0]].update(range(other[1], other[1] + size))
    for r in repeats.remove_repeats(spark.createDataFrame(texts, SCHEMA), size).collect():
        data = (dict(texts)[r.doc_id] or "").encode()
        assert r.kept == bytes(b for i, b in enumerate(data) if i not in gone[r.doc_id])
        assert (r.n_bytes, r.n_removed) == (len(data), len(gone[r.doc_id]))


def test_leaks_are_found_with_small_changes(spark):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards box."  # made up for the test
    docs = [(1, "before " * 9 + passage + " after"), (2, passage.upper().replace("LAZY", "LAZI")), (3, "fox and dog " * 20)]
    found = leaks.find_leaks(spark.createDataFrame(docs + ODD, SCHEMA),
                             spark.createDataFrame([(7, passage), (8, None), (9, "tiny")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start, r.edits) for r in found.collect()} == {(1, 7, 63, 0), (2, 7, 0, 1)}


def test_packing_round_trip(spark, texts):
    from tokenizers import Tokenizer
    json_file = packing.default_ranks_file().replace(".tiktoken", ".json")
    tokenizer = Tokenizer.from_file(json_file)
    pieces = packing.token_pieces(spark.createDataFrame(texts, SCHEMA), packing.default_ranks_file(), 64)
    placed = packing.pack_pieces(pieces, 64)
    rows = placed.orderBy("doc_id", "piece").collect()
    for doc, text in texts:
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == doc]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    sequences = {r.sequence_id: len(r.ids) // 4 for r in packing.packed_sequences(placed).collect()}
    assert max(sequences.values()) <= 64 and sum(sequences.values()) == sum(r.length for r in rows)
    assert len(sequences) <= 1.05 * sum(sequences.values()) / 64 + 1


def test_token_ids_with_any_white_space_and_end_marks(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_ranks_file().replace(".tiktoken", ".json"))
    pick = random.Random(5)
    parts = [" ", " ", "\u00a0", "\n", "\t", "\u3000", "\x1c", "\x85", "10", "euro", "é", "'s", "...", "<|endoftext|>"]
    # Texts made up for the test.
    texts = ["price \u00a0 \u00a0 10 euro", "one <|endoftext|> two", "<|endoftext|>"]
    texts += ["".join(pick.choices(parts, k=pick.randint(1, 20))) for _ in range(2000)]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), SCHEMA), packing.default_ranks_file())
    for r in pieces.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]


def test_toxicity_is_learned_and_survives_odd_rows(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(["calm", "day", "tree", "house"], k=30) + ["vile"] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000 + d, t) for d, t in ODD], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(7000, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows) and len(scores) == 406
    none = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0)))
    assert none.where("score BETWEEN 0 AND 1").count() == 406


def test_toxicity_knows_whole_words_and_their_order(spark):
    pick = random.Random(6)
    plain = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(300)]
    # Made up for the test: the bad words are spelled like all others; "cold" and "fish" are bad only in this order.
    bad, rows = plain[:5], []
    for i in range(1500):
        own = pick.choices(plain[5:], k=40)
        own[20:20] = (pick.sample(bad, 2) if i % 2 else ["cold", "fish"]) if i % 5 == 0 else ["fish", "cold"]
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    held = [(scores[i] >= 0.5, bool(y)) for i, _, y in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)


@pytest.mark.parametrize("toxic,share", [([], 0), ([0, 0, 0], 0), ([1, 1, 1], 1), ([0, 1, 0, 0], 0.25)])
def test_labels_that_teach_nothing_drop_no_document(spark, tmp_path, toxic, share):
    docs = spark.createDataFrame([(i, f"calm day {i}") for i in range(30)] + ODD, SCHEMA)
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    labels = spark.read.parquet(f"{tmp_path}/labels.parquet")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert {r.score for r in scores.collect()} == {share}
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_language_scores_count_exactly(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    got = {r.doc_id: r for r in suffixes.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = {d: (t or "").lower().split() + ["\n"] for d, t in texts}
    train = [w for d, ws in tokens.items() if d % 2 == 0 for w in ws]
    for doc, own in tokens.items():
        base = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in own)
        row = got[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in set(train) for w in own), len(train))
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_snapshots_of_a_conversation_collapse(spark):
    # Invented chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes <|im_end|>"), (4, 0, None, None), (None, 0, "user", "lost")]
    got = chats.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in got.collect()} == {(2, 2, 2), (4, 1, 1)}
    assert got.where("conv_id = 2").first().text.count("<|im_end|>") == 2


@pytest.mark.parametrize("work", [
    lines.drop_repeated_lines, jaccard.group_similar, repeats.remove_repeats,
    lambda d: suffixes.score_texts(d, F.lit(True)), lambda d: packing.pack_documents(d, packing.default_ranks_file())])
def test_empty_tables_give_empty_results(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
