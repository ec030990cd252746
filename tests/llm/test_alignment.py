"""Token alignment against a plain comparison of all byte ranges."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillframe.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
# Made-up texts: odd white space, byte tokens, special tokens as text, a letter that B writes as a space.
TEXTS = [None, "", " ", "Hello, world!", "Hello, world!", "tokenization  of   spaces\n\n", "naïve café 日本語 🙂",
         "<|endoftext|><s></s><unk><0x41>", "one▁two", "\x00\t\x7f", "ab" * 2000, "the cat the cat the dog"]


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def tokens(libraries, text):
    """Both sides' tokens as (id, first byte, end byte)."""
    a, b = libraries
    from tillframe.llm.bpe import BYTE_LETTERS
    byte = {chr(c): n for n, c in BYTE_LETTERS.items()}
    sides = []
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    sides.append([(i, bytes(byte.get(c, ord(c) % 256) for c in a.id_to_token(i))) for i in ids_a])
    sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return [], []
    found = []
    for side in sides:
        at, spans = 0, []
        for i, t in side:
            spans.append((i, at, at + len(t)))
            at += len(t)
        found.append(spans)
    return found


def expected(libraries, rows):
    split = [(d, *tokens(libraries, t or "")) for d, t in rows]
    links = {k: [(i, j) for i, _, e in a for j, _, f in b if e == f] for k, (_, a, b) in enumerate(split)}
    counts = Counter(x for some in links.values() for x in some)
    best = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    result = []
    for k, (d, a, b) in enumerate(split):
        cuts = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        text = ";".join("|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b))
                        for lo, hi in zip(cuts, cuts[1:]))
        result.append((d, len(a), len(b), len(cuts) - 1, len(links[k]), sum(counts[x] == best[x[1]] for x in links[k]),
                       sum(counts[x] for x in links[k]), hashlib.sha256(text.encode()).hexdigest() if a else ""))
    return sorted(result)


def test_made_up_texts(spark, libraries, monkeypatch):
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", 40)
    rows = [(n, t) for n, t in enumerate(TEXTS)] + [(3, TEXTS[3])]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id int, text string, start int, links string")
    found = alignment.summarise_alignment(docs.repartition(3), RANKS, PIECES)
    assert sorted(map(tuple, found.collect())) == expected(libraries, rows)
    assert alignment.summarise_alignment(docs.limit(0), RANKS, PIECES).count() == 0


def test_documents(spark, libraries, odd):
    import pandas as pd
    docs = pd.read_parquet(f"{odd}/documents.parquet")
    docs = docs[docs.text.fillna("").str.len() < 1500].head(150)
    rows = [(d, t) for d, t in zip(docs.doc_id.tolist(), docs.text.tolist())]
    found = alignment.summarise_alignment(spark.createDataFrame(rows, "doc_id long, text string"), RANKS, PIECES)
    assert sorted(map(tuple, found.collect())) == expected(libraries, rows)


def test_overlaps_are_all_pairs_that_share_bytes(libraries):
    both = alignment.TwoTokenizers(*(open(f, "rb").read() for f in (RANKS, PIECES)))
    texts = [t for t in TEXTS if t and len(t) < 500] * 2
    pairs = alignment.overlaps(*both.encode(texts), both.a_sizes, both.b_sizes)
    found = sorted(zip(pairs.doc, pairs.a_number, pairs.b_number))
    wanted = []
    for d, text in enumerate(texts):
        a, b = tokens(libraries, text)
        wanted += [(d, i, j) for i, (_, s, e) in enumerate(a) for j, (_, t, f) in enumerate(b) if s < f and t < e]
    assert found == sorted(wanted)


def test_groups_of_one_text(spark):
    docs = spark.createDataFrame([(7, "Hello, world!")], "doc_id int, text string")
    row = alignment.align_texts(docs, RANKS, PIECES).first()
    assert row.doc_id == 7 and row.a_ends[-1] == len(row.a_ids) and row.b_ends[-1] == len(row.b_ids)
    assert len(row.a_ends) == len(row.b_ends) and row.n_overlaps >= max(len(row.a_ids), len(row.b_ids))
