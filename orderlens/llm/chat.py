"""Chat training text from reply trees.

Every message names the one it answers. Iterative self-joins double the distance that each
message sees towards its root, which gives the score of each branch from root to leaf in a few
rounds. The best branches are then walked back over the same links and written out, each as one
conversation.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.sources.store import new_table_path, write_parquet

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Turns of a conversation in one row; a longer one goes on in the next row.
TURNS_PER_PART = 1000
# What follows the bracket of a control string in this and other common chat templates. A
# backslash after the bracket keeps such a string in a text from being one.
_CONTROL = r"(?=\|[^|<>]*\||/?s>|</?SYS>>|/?INST\])"
_ESCAPE = r"([<\[])(\\*)" + _CONTROL
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escaped(text):
    """A column's text with the control strings in it made harmless."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def chains(turns: DataFrame) -> DataFrame:
    """Turns of linear conversations as messages that each answer the one before.

    Takes conv_id, turn, role and text. Rows with the same turn follow each other by role and
    text; a null conv_id is one conversation, and null roles and texts are empty.
    """
    rows = turns.select(
        F.col("conv_id").alias("tree"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("message", F.monotonically_increasing_id())
    rows = write_parquet(rows, new_table_path(turns.sparkSession, "chat"))
    order = Window.partitionBy("tree").orderBy("turn", "role", "text", "message")
    return rows.withColumn("answers", F.lag("message").over(order)).withColumn("score", F.lit(0.0)).drop("turn")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths from root to leaf of each tree.

    Takes tree, message (unique), answers (null for a root), role, text and score; a branch's
    score is the mean over its messages, null counting as 0, and ties go to the smaller leaf.
    Returns tree, leaf, rank (from 1), depth (from 1), role and text, a row per message. An
    empty table gives none.
    """
    spark = messages.sparkSession
    messages = write_parquet(messages.select("tree", "message", "answers", "role", "text", "score"), new_table_path(spark, "chat"))
    # steps[k]: the message 2^k replies up, and count and score of those passed.
    step = messages.select("message", F.col("answers").alias("up"), F.lit(1).cast("long").alias("n"), F.coalesce("score", F.lit(0.0)).alias("sum"))
    steps = [write_parquet(step, new_table_path(spark, "chat"))]
    while not steps[-1].where("up is not null").isEmpty():
        low = steps[-1]
        high = low.select(F.col("message").alias("up"), F.col("up").alias("up2"), F.col("n").alias("n2"), F.col("sum").alias("sum2"))
        joined = low.join(high, "up", "left").select(
            "message", F.col("up2").alias("up"), (F.col("n") + F.coalesce("n2", F.lit(0))).alias("n"), (F.col("sum") + F.coalesce("sum2", F.lit(0.0))).alias("sum")
        )
        steps.append(write_parquet(joined, new_table_path(spark, "chat")))
    leaves = messages.join(messages.select(F.col("answers").alias("message")), "message", "left_anti").select("tree", "message")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("sum") / F.col("n")), "message")
    chosen = (
        leaves.join(steps[-1], "message")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= branches)
        .select("tree", "rank", F.col("message").alias("leaf"), "message")
    )
    path = chosen
    for step in steps[:-1]:  # the messages at distance 0, then 0 to 1, 0 to 3, ...
        further = path.join(step.where("up is not null").select("message", "up"), "message").select("tree", "rank", "leaf", F.col("up").alias("message"))
        path = write_parquet(path.unionByName(further), new_table_path(spark, "chat"))
    return (
        path.join(steps[-1].select("message", F.col("n").alias("depth")), "message")
        .join(messages.select("message", "role", "text"), "message")
        .select("tree", "leaf", "rank", "depth", "role", "text")
    )


def format_branches(paths: DataFrame, learn: str = "assistant") -> DataFrame:
    """Each path as one conversation in the chat template.

    Returns tree, leaf, part, formatted and loss: the places (start, stop in characters) in
    ``formatted`` of the texts to learn from, those of the role ``learn``. A conversation has
    one part for every ``TURNS_PER_PART`` turns, which are put one after the other.
    """
    role = F.regexp_replace(escaped(F.col("role")), "\n", " ")
    turn = paths.select(
        "tree", "leaf", "depth", F.floor((F.col("depth") - 1) / TURNS_PER_PART).cast("int").alias("part"),
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body"), (F.col("role") == learn).alias("learned"),
    )
    before = Window.partitionBy("tree", "leaf", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.concat("head", "body", F.lit(CLOSE + "\n"))
    placed = turn.withColumn("whole", whole).withColumn("at", F.coalesce(F.sum(F.length("whole")).over(before), F.lit(0)) + F.length("head"))
    turns = F.sort_array(F.collect_list(F.struct("depth", "whole", "learned", "at", (F.col("at") + F.length("body")).alias("stop"))))
    return placed.groupBy("tree", "leaf", "part").agg(turns.alias("turns")).select(
        "tree", "leaf", "part",
        F.concat_ws("", F.col("turns.whole")).alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["at"].alias("start"), t["stop"].alias("stop"))).alias("loss"),
    )


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(CLOSE + "\n", line)
        turns.append((unescaped(formatted[at + len(OPEN) : line]), unescaped(formatted[line + 1 : end])))
        at = end + len(CLOSE) + 1
    return turns


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text, to compare with a source.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars, loss_sha256 (the learned texts) and formatted_chars. Parts stream through in
    order, so a long conversation is never held whole.
    """

    def work(frames):
        key = None
        for frame in frames:
            for tree, leaf, text, loss in zip(frame["tree"], frame["leaf"], frame["formatted"], frame["loss"]):
                if key != leaf:
                    if key is not None:
                        yield row()
                    key, conv, n, chars, size, turns, learned = leaf, tree, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, body in turns_of(text):
                    turns.update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                    n += 1
                for span in loss:
                    body = unescaped(text[span["start"] : span["stop"]])
                    chars += len(body)
                    learned.update(body.encode("utf-8", "surrogatepass"))
                size += len(text)

                def row(conv=conv, n=n, chars=chars, size=size, turns=turns, learned=learned):
                    return pd.DataFrame({"conv_id": pd.array([None if pd.isna(conv) else int(conv)], "Int64"), "n_turns": [n], "turns_sha256": [turns.hexdigest()], "loss_chars": [chars], "loss_sha256": [learned.hexdigest()], "formatted_chars": [size]})

        if key is not None:
            yield row()

    ordered = conversations.repartition("leaf").sortWithinPartitions("leaf", "part")
    return ordered.mapInPandas(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
