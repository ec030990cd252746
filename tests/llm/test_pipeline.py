"""The corpus pipeline from documents to packed sequences, on documents made up for the test."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, benchmark):
    rows = [(d, t, "en", "made up", None if t is None else len(t)) for d, t in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_copies_and_leaks_go_and_clean_documents_stay(spark, tmp_path):
    pick = random.Random(8)

    def prose(words):
        return " ".join("".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(3, 8))) for _ in range(words))

    clean = [(n, prose(120)) for n in range(20)]
    passage = prose(40)
    near = clean[3][1].split(" ")
    near[60] = "changed"
    docs = [*clean, (100, clean[5][1]), (101, " ".join(near)), (102, f"{prose(50)} {passage} {prose(50)}"), (103, None), (104, "")]
    write(spark, str(tmp_path), docs, [(1, passage), (2, None)])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert kept >= set(range(20)) and not kept & {100, 101, 102}
    used = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024


def test_empty_tables(spark, tmp_path):
    write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
