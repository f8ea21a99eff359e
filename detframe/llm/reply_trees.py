"""Chat training examples from reply trees.

Messages point at the message they answer.  Iterative self-joins follow these
pointers, doubling the distance each time, so a thread of n messages takes about
log(n) joins.  The same joins sum the scores along each root-to-leaf path.  The
paths of a tree are ranked by mean score, and each chosen path is formatted as
one conversation.

The template writes a turn as ``<|role|>``, a new line, the text and
``<|end|>``.  Inside texts, strings that a model could take for control tokens
get a backslash after their first character, which reading back removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from detframe.session import checkpoint

# Starts and rests of the control strings <|, <s>, </s>, [INST], [/INST], with the backslashes already inside.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED_CONTROL = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED_CONTROL.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the spans ``(start, end)`` a model learns from: the assistant's texts.

    A null role or text is written as an empty one.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = (role or "").replace("\\", "\\\\").replace("|", "\\p")
        head, body = f"<|{name}|>\n", escape(text or "")
        parts += [head, body, "<|end|>\n"]
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += sum(map(len, parts[-3:]))
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [
        (re.sub(r"\\(.)", lambda found: "|" if found[1] == "p" else found[1], role), unescape(text))
        for role, text in TURN.findall(formatted)
    ]


def read_learned(formatted: str, spans: list[tuple[int, int]]) -> str:
    """The original text under the spans, with nothing between them."""
    return "".join(unescape(formatted[start:end]) for start, end in spans)


def turns_as_tree(turns: DataFrame, tree_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Messages ``(tree_id, message_id, parent_id, role, text)`` in which each turn answers the one before.

    Turns with the same number follow each other by role and text; null sorts first.
    """
    order = Window.partitionBy(tree_col).orderBy(order_col, "role", "text")
    return turns.select(
        F.col(tree_col).alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def _climbed(steps: DataFrame) -> DataFrame:
    """Every pointer moved to where its target points, with scores and distances added up."""
    above = steps.select(
        F.col("tree_id").alias("_tree"),
        F.col("message_id").alias("_message"),
        F.col("up").alias("_up"),
        F.col("score").alias("_score"),
        F.col("length").alias("_length"),
    )
    met = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("up") == F.col("_message"))
    return steps.join(above, met, "left").select(
        "tree_id",
        "message_id",
        F.col("_up").alias("up"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
        (F.col("length") + F.coalesce("_length", F.lit(0))).alias("length"),
    )


def reply_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, rank, score, position, message_id)``: the best root-to-leaf paths of each tree.

    ``messages`` has ``(tree_id, message_id, parent_id)`` and may have
    ``score``; a missing or null score is 0.  Ties go to the smaller leaf.  A
    message whose parent is null or missing is a root.  Messages that answer
    each other in a circle have no root and are left out, as are null message
    ids.  Repeated rows of a message count once.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in messages.columns else F.lit(0.0)
    known = (
        messages.where(F.col("message_id").isNotNull())
        .groupBy("tree_id", "message_id")
        .agg(F.min("parent_id").alias("up"), F.max(score).alias("score"))
    )
    nodes = checkpoint(known.withColumn("length", F.lit(1).cast("long")))
    ids = nodes.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_message"))
    met = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("up") == F.col("_message"))
    steps = checkpoint(
        nodes.join(ids, met, "left").select("tree_id", "message_id", F.col("_message").alias("up"), "score", "length")
    )
    levels = []
    largest = steps.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** len(levels) <= largest and not steps.where("up is not null").isEmpty():
        levels.append(steps)
        steps = checkpoint(_climbed(steps))

    answered = nodes.select(F.col("tree_id").alias("_tree"), F.col("up").alias("_message")).where("_message is not null")
    is_self = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_message"))
    leaves = steps.where("up is null").join(answered, is_self, "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    chosen = (
        leaves.withColumn("score", F.col("score") / F.col("length"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= paths_per_tree)
    )
    path = chosen.select(
        "tree_id", F.col("message_id").alias("leaf_id"), "rank", "score", F.col("length").alias("position"), "message_id"
    )
    for level, pointers in enumerate(levels):
        above = pointers.where("up is not null").select(
            F.col("tree_id").alias("_tree"), F.col("message_id").alias("_message"), "up"
        )
        further = path.join(above, is_self).select(
            "tree_id", "leaf_id", "rank", "score", (F.col("position") - 2**level).alias("position"), F.col("up").alias("message_id")
        )
        path = checkpoint(path.unionByName(further))
    return path


def _formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [format_turns([(turn["role"], turn["text"]) for turn in turns]) for turns in batch["turns"]]
        yield batch.drop(columns="turns").assign(
            formatted=[text for text, _ in found],
            learned=[[{"start": start, "end": end} for start, end in spans] for _, spans in found],
        )


def format_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, rank, score, formatted, learned)``: each chosen path as one conversation.

    ``messages`` also has ``role`` and ``text``; nulls are written as empty.
    ``learned`` lists the character spans of the assistant's texts in
    ``formatted``.  See :func:`reply_paths` for the paths and odd rows; an empty
    table gives an empty result.
    """
    path = reply_paths(messages, paths_per_tree)
    said = messages.groupBy(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_message")).agg(
        F.min(F.struct("role", "text")).alias("said")
    )
    met = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_message"))
    turns = (
        path.join(said, met)
        .groupBy("tree_id", "leaf_id", "rank", "score")
        .agg(F.array_sort(F.collect_list(F.struct("position", "said.role", "said.text"))).alias("turns"))
    )
    kinds = {field.name: field.dataType.simpleString() for field in turns.schema}
    return turns.mapInPandas(
        _formatted,
        f"tree_id {kinds['tree_id']}, leaf_id {kinds['leaf_id']}, rank int, score double, "
        "formatted string, learned array<struct<start: int, end: int>>",
    )
