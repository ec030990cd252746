"""Token ids and decoded texts against the tokenizers library."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillframe.llm import bpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts with odd white space, marks, cases, contractions, byte and end-of-text tokens.
TEXTS = ["", " ", "It's 42 cats' CATS!", "á ́b é\nÉtÉ ΣΑΣ İstanbul ǅ ß", "x\x1cy\x85z 　w­\x00\x7f",
         "a<|endoftext|>b <|startoftext|><|endoftext|> <|endoftext", "日本語 🙂🏽 नमस्ते", "aaaaaaaaaaaaaaaaaaa" * 40, "----====" * 99,
         "don''t 'S 'Ll", "\t\ttabs\r\nand  two  spaces ", "ÿĀ" + "é" * 50]


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    content = read(request.param)
    return bpe.BytePairs(content), Tokenizer.from_str(content.decode())


def same(pair, texts):
    ours, library = pair
    ids = [memoryview(x).cast("i").tolist() for x in ours.encode(texts)]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ours.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == library.decode_batch(ids, skip_special_tokens=False)


def test_odd_texts(pair):
    same(pair, TEXTS)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=60) | st.text("ab' \nÉéσΣ́<|>", max_size=60), max_size=5))
def test_any_text(pair, texts):
    same(pair, texts)


def test_documents(pair, odd):
    import pandas as pd
    same(pair, pd.read_parquet(f"{odd}/documents.parquet").text.fillna("").tolist())


def test_equal_merges_go_from_the_left():
    """Runs of one letter, where it matters which of two equal pairs merges first."""
    spec = json.loads(read("byte_bpe_50k.json"))
    letters = [t for t in spec["model"]["vocab"] if len(t) == 1]
    merges = [("a", "a"), ("b", "a"), ("aa", "a"), ("aa", "aa"), ("a", "b"), ("aaaa", "ab"), ("aaa", "ba")]
    spec["model"]["merges"] = [list(m) for m in merges]
    spec["model"]["vocab"] = {t: i for i, t in enumerate(letters + ["".join(m) for m in merges])}
    content = json.dumps(spec).encode()
    words = [f"{n:b}".replace("1", "a").replace("0", "b") for n in range(1, 1 << 11)]
    same((bpe.BytePairs(content), Tokenizer.from_str(content.decode())), words)


def test_memory_of_pieces_is_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHARS", 50)
    ours, library = bpe.BytePairs(read(FILES[0])), Tokenizer.from_str(read(FILES[0]).decode())
    for text in ["one two three"] * 3 + ["long words " * 5 + f"{n}n" * 9 for n in range(20)]:
        same((ours, library), [text, text])
        assert sum(map(len, ours.known)) < 300


def test_frames(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    rows = [(n % 9, t, "x") for n, t in enumerate([None, *TEXTS, TEXTS[2]])]
    encoded = bpe.encode_texts(spark.createDataFrame(rows, "doc_id int, text string, ids string"), file)
    library = Tokenizer.from_file(file)
    wanted = [(d, library.encode(t or "", add_special_tokens=False).ids) for d, t, _ in rows]
    assert sorted(map(tuple, encoded.collect())) == sorted(wanted)
    decoded = bpe.decode_ids(encoded.unionByName(spark.createDataFrame([(50, None), (51, [99999999])], encoded.schema)), file)
    assert sorted((r.doc_id, r.text) for r in decoded.where("doc_id < 50").collect()) \
        == sorted((d, library.decode(ids, skip_special_tokens=False)) for d, ids in wanted)
    assert {r.doc_id: r.text for r in decoded.where("doc_id >= 50").collect()} == {50: None, 51: ""}
    assert bpe.decode_ids(encoded.limit(0), file).count() == 0


def test_digests(spark, odd):
    import hashlib

    import pandas as pd
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    docs = pd.read_parquet(f"{odd}/documents.parquet")
    wanted = set()
    for doc, text in zip(docs.doc_id, docs.text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        wanted.add((doc, len(ids), *digests))
    assert set(map(tuple, bpe.encoded_documents(spark, odd).collect())) == wanted
