"""Logged conversations as chat-formatted training texts.

A chat service logs a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  Rolling hashes of each
conversation's turns find these snapshots without comparing conversations:
a log is a snapshot where the hash of all its turns is the hash of a longer
log's first turns.  Only logs that no other log continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillframe.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _role() -> Column:
    return F.coalesce("role", F.lit("user"))


def _turn_prefixes(turns: DataFrame) -> DataFrame:
    """For the first turn, the first two, and so on of each conversation: ``conv_id, n_turns, left, right, whole``.

    ``left`` and ``right`` hash these turns and ``whole`` tells that no turn
    follows.  They combine the hashes of single turns, each taken with its
    place, so a conversation of any length takes one pass.
    """
    in_order = Window.partitionBy("conv_id").orderBy(*[F.asc_nulls_first(c) for c in ("turn", "role", "text")])
    # The length tells where the role ends, whatever it holds.
    digest = F.sha2(F.concat_ws(":", "n_turns", F.length(_role()), _role(), F.coalesce("text", F.lit(""))), 256)
    placed = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
              .withColumn("n_turns", F.row_number().over(in_order)).select("conv_id", "n_turns", digest.alias("digest")))
    by_place = Window.partitionBy("conv_id").orderBy("n_turns")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = [F.bit_xor(F.conv(F.substr("digest", F.lit(start), F.lit(15)), 16, 10).cast("long")).over(so_far)
              for start in (1, 16)]
    return placed.select("conv_id", "n_turns", halves[0].alias("left"), halves[1].alias("right"),
                         F.lead("n_turns").over(by_place).isNull().alias("whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are no beginning of another: ``conv_id, n_turns, n_copies``.

    ``turns`` has ``conv_id, turn, role, text``.  Of conversations with the
    same turns, the smallest id stands for all, and ``n_copies`` counts them.
    """
    prefixes = _turn_prefixes(turns)
    whole = prefixes.where("whole").groupBy("n_turns", "left", "right").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    begun = prefixes.where("NOT whole").select("n_turns", "left", "right").distinct()
    return whole.join(begun, ["n_turns", "left", "right"], "left_anti").select("conv_id", "n_turns", "n_copies")


def _plain(text: Column) -> Column:
    """Text in which the turn markers are broken up, so that a turn cannot fake another."""
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", " | ")))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation: ``conv_id, n_turns, n_copies, text``.

    Turns stand in order of ``turn`` (null first), then role and text.  A
    repeated row counts once.  A null role is rendered as ``user``, a null
    text as an empty turn; rows without a ``conv_id`` are left out.  Turn
    markers inside a text are broken up.  Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns)
    rendered = F.transform("turns", lambda t: F.concat(
        F.lit(TURN_START), _plain(F.coalesce(t["role"], F.lit("user"))), F.lit("\n"),
        _plain(F.coalesce(t["text"], F.lit(""))), F.lit(TURN_END + "\n")))
    texts = (turns.join(kept, "conv_id", "left_semi").distinct()
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .select("conv_id", F.array_join(rendered, "").alias("text")))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", "text")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no other continues, as one chat-formatted text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


CHAT_TEXTS_SQL = """
WITH logs AS (
    SELECT conv_id,
           list(struct_pack(r := coalesce(role, 'user'), t := coalesce(text, ''))
                ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS turns,
           string_agg('<|im_start|>' || coalesce(role, 'user') || chr(10) || coalesce(text, '') || '<|im_end|>'
                      || chr(10), '' ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS text
    FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
    GROUP BY conv_id),
begun AS (
    SELECT DISTINCT turns[1:n] AS turns
    FROM logs, unnest(range(1, len(logs.turns))) AS u(n)),
whole AS (
    SELECT turns, min(conv_id) AS conv_id, count(*) AS n_copies FROM logs GROUP BY turns)
SELECT w.conv_id, len(w.turns) AS n_turns, w.n_copies, l.text
FROM whole w JOIN logs l USING (conv_id)
WHERE w.turns NOT IN (SELECT turns FROM begun)
"""
