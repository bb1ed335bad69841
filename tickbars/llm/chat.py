"""Format reply trees as chat conversations.

In a reply tree every message answers one parent.  Each path from a root to a message without
answers is a branch: one possible conversation.  Branches are found by self-joins over the
message ids alone.  A first series of joins gives every message its ancestor 1, 2, 4, 8 and so
on steps up; a second one adds these ancestors to the branches, so that a long conversation
takes few joins.  Texts are read once, when the chosen branches are put together.

The template writes a turn as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``,
again with a line break.  Where a role or text holds such a mark itself, a backslash is put
behind its ``<``; marks that already have backslashes there get one more, so that reading the
conversation back gives the exact texts.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.session import checkpoint_root

_START, _END = "<|im_start|>", "<|im_end|>\n"
_MARK, _ESCAPED = re.compile(r"<(\\*\|im_(?:start|end)\|>)"), re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
#: Larger trees are put together by many tasks, at the price of moving their texts twice.
LARGE_TREE = 100_000
CONVERSATION = "struct<text:string,loss:array<struct<start:int,length:int>>>"


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation of (role, text) turns, and (start, length) of each text by the role to learn from."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        # A role ends at the line break, so its own line breaks are escaped too.
        head = f"{_START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escape(text)
        if role == learn:
            loss.append((at + len(head), len(body)))
        parts += [head, body, _END]
        at += len(head) + len(body) + len(_END)
    return "".join(parts), loss


def read_turns(conversation: str) -> list[tuple[str, str]]:
    """The (role, text) turns that :func:`format_turns` wrote."""
    turns = []
    for turn in conversation.split(_END)[:-1]:
        role, text = turn[len(_START):].split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def masked_texts(conversation: str, loss: list[dict[str, int]]) -> list[str]:
    """The texts under a loss mask as they were before formatting."""
    return [unescape(conversation[span["start"]:span["start"] + span["length"]]) for span in loss]


def branches(replies: DataFrame) -> DataFrame:
    """(tree, leaf, id, below): every message on the path from each leaf to its root, ``below`` steps above the leaf.

    ``replies`` has tree, id and parent.  A message whose parent is NULL or missing is a root.
    Repeated rows count once; of several parents the smallest is taken.  Messages that answer
    each other in a circle have no root; they and their answers are on no branch.
    """
    checkpoint_root(replies.sparkSession)
    nodes = replies.where("tree IS NOT NULL AND id IS NOT NULL").groupBy("tree", "id").agg(F.min("parent").alias("parent")).checkpoint()
    depth_limit = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jump = nodes.join(nodes.select("tree", F.col("id").alias("parent")), ["tree", "parent"], "left_semi").select("tree", "id", F.col("parent").alias("up"))
    parents, jumps = jump.select("tree", F.col("up").alias("id")).distinct(), []
    while True:
        jump = jump.checkpoint()
        if jump.isEmpty():
            break
        if 1 << len(jumps) >= depth_limit:
            # Nobody has that many ancestors, except in a circle.
            endless = jump.select("tree", "id")
            nodes, jumps = nodes.join(endless, ["tree", "id"], "left_anti"), [j.join(endless, ["tree", "id"], "left_anti") for j in jumps]
            break
        jumps.append(jump)
        jump = jump.join(jump.select("tree", F.col("id").alias("up"), F.col("up").alias("further")), ["tree", "up"]) \
            .select("tree", "id", F.col("further").alias("up"))
    here = F.struct("id", "below")
    paths = nodes.join(parents, ["tree", "id"], "left_anti").select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("below"))
    # The farthest ancestors first: short branches then stay one row until the last few joins.
    for power, jump in reversed([*enumerate(jumps)]):
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("below") + (1 << power)).alias("below")))
        paths = paths.join(jump, ["tree", "id"], "left") \
            .select("tree", "leaf", F.inline(F.array_compact(F.array(here, above))))
    return paths


def ranked_branches(paths: DataFrame, scores: DataFrame, best: int | None) -> DataFrame:
    """(tree, leaf, score, rank): branches by their mean score, the greatest first; ties to the longer one, then the lesser leaf."""
    judged = paths.join(scores.groupBy("tree", "id").agg(F.avg("score").alias("score")), ["tree", "id"], "left") \
        .groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("length"))
    order = Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), F.desc("length"), "leaf")
    ranked = judged.select("tree", "leaf", "score", F.row_number().over(order).alias("rank"))
    return ranked if best is None else ranked.where(F.col("rank") <= best)


def _format(turns: pa.Array) -> pa.Array:
    done = [format_turns([(t["role"] or "", t["text"] or "") for t in own.as_py()]) for own in turns]
    return pa.array([{"text": text, "loss": [{"start": s, "length": n} for s, n in loss]} for text, loss in done],
                    pa.struct([("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))]))


def format_reply_trees(messages: DataFrame, replies: DataFrame, *, best: int | None = None, large_tree: int = LARGE_TREE) -> DataFrame:
    """One conversation for each branch of each reply tree: (tree, leaf, score, rank, conversation).

    ``messages`` has tree, id, role, text and optionally score; ``replies`` has tree, id and
    parent.  ``best`` keeps that many branches of each tree by mean score; None keeps all.
    ``conversation`` is a struct of the formatted text and the loss mask: start and length, in
    code points, of every text by the assistant.

    Rows with the same tree and id are turns of one message, in order of role and text.  NULL
    roles and texts count as empty.  Messages without a tree, an id or a place in ``replies``
    belong to no branch.  Other columns are ignored.
    """
    paths = branches(replies).checkpoint()
    scores = messages if "score" in messages.columns else messages.select("tree", "id", F.lit(None).cast("double").alias("score"))
    chosen = ranked_branches(paths, scores, best)
    places = paths.join(chosen, ["tree", "leaf"]).checkpoint()
    # At most one tree for every ``large_tree`` messages.
    large = F.broadcast(paths.groupBy("tree").agg(F.count("*").alias("n")).where(F.col("n") > large_tree).select("tree"))

    def assemble(kind: str, *together: str) -> DataFrame:
        texts = messages.select("tree", "id", "role", "text").join(large, "tree", kind).repartition(*together)
        return texts.join(places.join(large, "tree", kind).repartition(*together), ["tree", "id"]) \
            .groupBy("tree", "leaf").agg(F.first("score").alias("score"), F.first("rank").alias("rank"),
                                         F.sort_array(F.collect_list(F.struct((-F.col("below")).alias("at"), "role", "text"))).alias("turns"))

    # Joins and aggregates by further keys then stay within the tasks that already hold whole trees.
    messages.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    whole = reduce(DataFrame.union, [assemble("left_anti", "tree"), assemble("left_semi", "tree", "id")])
    return whole.select("tree", "leaf", "score", "rank", F.arrow_udf(_format, CONVERSATION)("turns").alias("conversation"))
