"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept.  Stages are written as
Parquet and read again, so a lost executor costs at most part of one stage.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/tables")   # holds documents, labels and benchmark
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm import jaccard, leaks, lines, packing, toxicity
from tillframe.sources.tables import read_table
from tillframe.storage import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic; all, if the labels cannot teach one."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    if model.weights is None:
        return docs
    toxic = toxicity.score_toxicity(docs, model).where("score >= 0.5")
    return docs.join(toxic, "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; a document that only repeats others goes."""
    cleaned = lines.drop_repeated_lines(docs.select("doc_id", "text"))
    kept = cleaned.where("n_removed = 0 OR trim(BOTH '\\n' FROM text) != ''").select("doc_id", "text")
    rest = docs.drop("text", "n_chars").join(kept, "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group sharing four fifths of their runs of five words."""
    groups = jaccard.group_similar(docs, size=5, percent=80)
    return docs.join(groups.where("component_id != doc_id"), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each remaining document goes in sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.default_ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard", keep_one_of_similar),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
