"""Encoding and decoding texts with a byte-pair tokenizer file.

Merging pairs one by one starts anew for every word.  Here words share work:
the encoding of a prefix is fixed by its last token, because everything before
that token is the encoding of a shorter prefix.  So the distinct words of a
batch form a trie, a walk through it carries the last token of each prefix,
and a prefix that many words share is encoded once.

Which token ends a prefix follows from the merge list: of the tokens that the
prefix ends with, exactly one can follow the encoding before it without any
merge reaching over the border between the two.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.sources.tables import read_table

# Byte-level files write each byte as one visible letter: itself, or one of those after U+00FF in turn.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}
FIRST_MARK = "\u0300"  # letters before the combining marks are composed already and have one lower-case form
CACHED_CHARS = 3_000_000  # characters of pieces whose ids a worker remembers
KNOWN_PAIRS = 200_000  # neighbours it remembers
TEXTS_AT_ONCE = 500
_loaded: dict[bytes, "BytePairs"] = {}


class BytePairs:
    """A tokenizer file, read for encoding by last tokens.

    The file must merge in the order of training (a merge stands after those
    that make its parts) and cover all bytes.  Added tokens are found in texts
    wherever they stand.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer
        spec = json.loads(content)
        model, added = spec["model"], spec["added_tokens"]
        if any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")) \
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("only plain byte-level merges and added tokens are supported")
        self.library = Tokenizer.from_str(content.decode())
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(model["merges"])}
        self.parts = {left + right: (left, right) for left, right in self.ranks}
        if len(self.parts) < len(self.ranks) or any(
                self.ranks[self.parts[part]] > rank for pair, rank in self.ranks.items() for part in pair if part in self.parts):
            raise ValueError("merges are not in the order of training")
        self.follows = lru_cache(KNOWN_PAIRS)(lambda left, right: self._first_merge_across(left, right) == math.inf)
        symbols = [t for t in self.ids if len(t.removesuffix(self.word_end)) == 1 or len(t) == 1]
        self.usable = set(symbols)
        for pair, rank in self.ranks.items():  # parts come before what they form
            if self.usable.issuperset(pair) and self._first_merge_across(*pair) == rank:
                self.usable.add("".join(pair))
        self.longest = max(map(len, self.usable))
        self.added = {t["content"]: t["id"] for t in added}
        self.split_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        # Where white space always ends a word and is dropped, texts can be read in pieces that repeat.
        self.in_pieces = self._library_words("a b\nc") == ["a", "b", "c"]
        self.find_words = self._latin_words(spec) if self.in_pieces else None
        self.known: dict[str, bytes] = {}  # ids of pieces
        self.known_words: dict[str, bytes] = {}
        self.room = CACHED_CHARS

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """What stands at the left (0) or right (1) edge while a token is merged, and the merge that ends it."""
        gone = math.inf
        while True:
            yield token, gone
            if token not in self.parts:
                return
            gone, token = self.ranks[self.parts[token]], self.parts[token][side]

    def _first_merge_across(self, left: str, right: str) -> float:
        """Rank of the first merge over the border of two neighbouring tokens; infinite if they stay apart.

        Of equal merges the leftmost goes first.
        """
        rights = list(self._edge(right, 0))
        return min((rank for a, a_gone in self._edge(left, 1) for b, b_gone in rights
                    if (rank := self.ranks.get((a, b), math.inf)) < a_gone and rank <= b_gone), default=math.inf)

    @staticmethod
    def _latin_words(spec: dict):
        """How to find the words of Latin text without the library; None if the file has other steps."""
        steps = spec["pre_tokenizer"].get("pretokenizers", [])
        changes = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", []) if n["type"] != "Replace"]
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or changes != ["NFC", "Lowercase"] or steps[1]["use_regex"] \
                or steps[1]["add_prefix_space"] or not steps[0]["invert"] or steps[0]["behavior"] != "Removed":
            return None
        find = regex.compile(steps[0]["pattern"]["Regex"]).findall

        def words(piece: str) -> list[str]:
            found = find(piece.lower())
            return found if piece.isascii() and piece.isprintable() else [
                w.encode().decode("latin-1").translate(BYTE_LETTERS) for w in found]
        return words

    def words(self, piece: str) -> list[str]:
        """The words of a piece of text, in the file's byte letters."""
        if self.find_words and max(piece, default="") < FIRST_MARK:
            return self.find_words(piece)
        return self._library_words(piece)

    def _library_words(self, text: str) -> list[str]:
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of distinct words, as packed 32-bit integers.

        In sorted order the words are the leaves of their trie, depth first, so
        it is enough to keep the last tokens on the path to the current word.
        """
        usable, follows, longest, tail = self.usable, self.follows, self.longest, self.word_end
        found, path, last = {}, "", [""]  # last[n] ends the encoding of path[:n]

        def last_token(prefix: str, end: int) -> str:
            """The token ending a prefix of ``end`` letters, to which the mark of a word's end may be added."""
            for start in range(end - longest if end > longest else 0, end):
                token = prefix[start:]
                if token in usable and (not start or follows(last[start], token)):
                    return token
            raise ValueError(f"no token ends {prefix!r}")

        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(last), size) - 1
            if word[:most] == path[:most]:
                shared = most
            else:
                while word[shared] == path[shared]:
                    shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, size):
                last.append(last_token(word[:end], end))
            token = last_token(word + tail, size)
            ids, end = [self.ids[token]], size - len(token) + len(tail)
            while end:
                token = last[end]
                ids.append(self.ids[token])
                end -= len(token)
            found[word], path = array("i", ids[::-1]).tobytes(), word
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers."""
        if self.room < 0:
            self.known, self.known_words, self.room = {}, {}, CACHED_CHARS
        pieces = [self._pieces(t) for t in texts]
        new = set().union(*pieces).difference(self.known)
        self.room -= sum(map(len, new))
        in_words = {p: self.words(p) for p in new if p not in self.added}
        self.known_words |= self.encode_words(set().union(*in_words.values()).difference(self.known_words))
        self.known |= {t: array("i", [i]).tobytes() for t, i in self.added.items()}
        word_ids = self.known_words.__getitem__
        for piece, some in in_words.items():
            self.known[piece] = word_ids(some[0]) if len(some) == 1 else b"".join(map(word_ids, some))
        return [b"".join(map(self.known.__getitem__, some)) for some in pieces]

    def _pieces(self, text: str) -> list[str]:
        found, start = [], 0
        for special in self.split_added.finditer(text):
            found += [*self._plain_pieces(text[start:special.start()]), special[0]]
            start = special.end()
        return found + self._plain_pieces(text[start:])

    def _plain_pieces(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ") if self.in_pieces else [text]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; unknown ids are skipped."""
        names = {i: t for t, i in (self.ids | self.added).items()}
        if self.library.decoder is None:
            table = pa.array([names.get(i) for i in range(max(names) + 1)])
            if not ids.null_count and len(ids.flatten()) and 0 <= pc.min(ids.flatten()).as_py() \
                    and pc.max(ids.flatten()).as_py() < len(table) and not table.null_count:
                start = ids.offsets[0]
                return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, start), table.take(ids.flatten())), " ")
        join = self.library.decoder.decode if self.library.decoder else " ".join
        return pa.array([None if some is None else join([names[i] for i in some if i in names]) for some in ids.to_pylist()],
                        pa.string())


def _load(content: bytes) -> BytePairs:
    """The tokenizer of a file's content, kept for later tasks of the same worker."""
    key = hashlib.blake2b(content).digest()
    if key not in _loaded:
        _loaded[key] = BytePairs(content)
    return _loaded[key]


def _each_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE))


def _encode(content: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(content)
        for part in _each_part(batches):
            ids = tokenizer.encode([t or "" for t in part.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), "<i4"))],
                ["id", "ids"])
    return run


def _decode(content: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(content)
        for part in _each_part(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("ids"), tokenizer.decode(part.column("ids"))], ["id", "ids", "text"])
    return run


def _read(file: str) -> bytes:
    with open(file, "rb") as f:
        return f.read()


def _apply(run, df: DataFrame, id_col: str, column: str, name: str, result: str) -> DataFrame:
    rows = df.select(F.col(id_col).alias("id"), F.col(column).alias(name))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {result}").withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text: ``id_col, ids``.

    Ids are those of the ``tokenizers`` library for the same file, without
    tokens added around a text.  A null text is an empty one and has no ids.
    Each row is encoded, repeated ones too; other columns are ignored.  The
    file is read once and sent to the tasks.
    """
    return _apply(_encode(_read(tokenizer_file)), docs, id_col, text_col, "text", "ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text that each row's token ids stand for: ``id_col, ids, text``.

    Null ids give a null text; ids that the file lacks are skipped.
    """
    return _apply(_decode(_read(tokenizer_file)), encoded, id_col, ids_col, "ids", "ids array<int>, text string")


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text and what they stand for: :func:`encode_texts` and :func:`decode_ids` in one step."""
    content = _read(tokenizer_file)
    return _apply(lambda batches: _decode(content)(_encode(content)(batches)), docs, id_col, text_col, "text",
                  "ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests stand for the ids and the decoded text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = encode_and_decode(read_table(spark, data_dir, "documents"), file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
