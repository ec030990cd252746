"""Snapshots of logged conversations, with turns made up for the tests."""

import time

from pyspark.sql import functions as F

from tillframe.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string"


def kept(spark, turns):
    return {(r.conv_id, r.n_turns, r.n_copies) for r in chats.format_conversations(spark.createDataFrame(turns, SCHEMA)).collect()}


def test_only_equal_turns_count_as_equal(spark):
    """A line feed may stand in a role or a text; a missing role is a user's, an empty one isn't."""
    turns = [(1, 0, "user", "x\ny"), (2, 0, "user\nx", "y"), (3, 0, None, "z"), (4, 0, "user", "z"), (5, 0, "", "z"),
             (6, 0, "a:b", "c"), (7, 0, "a", "b:c"), (8, 0, "user", None), (9, 0, "user", "")]
    assert kept(spark, turns) == {(1, 1, 1), (2, 1, 1), (3, 1, 2), (5, 1, 1), (6, 1, 1), (7, 1, 1), (8, 1, 2)}


def test_turns_with_one_number_stand_in_one_order(spark):
    """Conversation 2 goes on from 1, whose two last turns carry the same number."""
    turns = [(c, n, role, text) for c in (1, 2) for n, role, text in
             [(None, "system", "s"), (1, "user", "b"), (1, "user", "a"), (1, "user", "a"), (1, None, "c")]] + [(2, 2, "user", "more")]
    assert kept(spark, turns) == {(2, 5, 1)}


def test_long_conversations_take_one_pass(spark):
    """50,000 turns, logged twice, the second time with one turn more."""
    turns = spark.range(50_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                       F.concat(F.lit("turn "), F.col("id")).alias("text"))
    longer = turns.withColumn("conv_id", F.lit(2).cast("long")).union(spark.createDataFrame([(2, 50_000, "user", "last")], SCHEMA))
    start = time.time()
    found = chats.format_conversations(turns.union(longer)).select("conv_id", "n_turns").collect()
    assert [tuple(r) for r in found] == [(2, 50_001)]
    assert time.time() - start < 60


def test_empty_table(spark):
    assert chats.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
