"""Chat transcripts from trees of replies.

Every message names the message it answers, so a thread is a tree and each way
from its first message to a last one is a possible conversation. These ways are
listed by joining the table with itself; each join doubles the distance looked
back, so a thread of a thousand messages takes ten joins. The branches are ranked
by score, and each chosen one becomes one text.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Where a role or text
itself has ``<|``, a backslash is put between the two characters (``<\\|`` gets a
second one, and so on), so no text can forge a mark and reading gives back the
exact text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<(\\*)\|"), F.lit(r"<\\$1|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<\\(\\*)\|"), F.lit("<$1|"))


def thread_rows(turns: DataFrame) -> DataFrame:
    """Messages from a table of turns (conv_id, turn, role, text): each answers the one before.

    NULL roles and texts become empty, and NULL turns come first. Rows that share
    a turn follow each other by role and text; repeated rows are all kept.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return clean.select(
        F.col("conv_id").alias("tree"), number.alias("node"), F.when(number > 1, number - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """All ways from a root to a leaf, one row per message on them.

    Returns tree, leaf, node and distance (0 at the leaf). A message whose parent
    is missing is a root. Messages that answer each other in a circle have no root
    and are on no path. (tree, node) must be unique.
    """
    ids = messages.select("tree", "node", "parent")
    known = ids.select("tree", F.col("node").alias("parent"), F.lit(True).alias("_known"))
    ids = ids.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("_known"), F.col("parent")).alias("up"))
    answered = ids.where("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = ids.join(answered, ["tree", "node"], "left_anti")
    paths = stored(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance")), "reply-paths")
    # From each message to the one that lies so far above it; messages without one drop out.
    jumps = stored(ids.where("up is not null"), "reply-jumps")
    most = math.ceil(math.log2(jumps.count() + 1)) + 1  # no path is longer than the table
    for k in range(most):
        if jumps.isEmpty():
            break
        further = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("distance") + 2**k).alias("distance"))
        paths = stored(paths.unionByName(further), "reply-paths")
        twice = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("next"))
        jumps = stored(jumps.join(twice, ["tree", "up"]).select("tree", "node", F.col("next").alias("up")), "reply-jumps")
    endless = jumps.select("tree", F.col("node").alias("leaf"))
    return paths.join(endless, ["tree", "leaf"], "left_anti")


def format_threads(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path: tree, leaf, rank, formatted text and loss mask.

    A path's score is the mean of its messages' scores, NULL counting as 0. The
    best ``branches`` paths of each tree are kept, or all if None; ties go to the
    earlier leaf. Messages with a NULL tree form one tree. ``loss`` lists start and length, in code points, of each
    assistant text within ``formatted``. An empty table gives an empty result.
    """
    # A struct is never NULL, so messages without a tree find each other too.
    messages = messages.withColumn("tree", F.struct("tree"))
    rows = reply_paths(messages).join(
        messages.select("tree", "node", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"])
    scores = rows.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
    ranked = scores.select("tree", "leaf", F.row_number().over(order).alias("rank"))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    rows = rows.join(ranked, ["tree", "leaf"])
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    rows = rows.select("tree", "leaf", "rank", "distance", "role", head.alias("_head"), body.alias("_body"))
    piece = F.concat("_head", "_body", F.lit(END))
    path = Window.partitionBy("tree", "leaf").orderBy(F.col("distance").desc())
    before = F.coalesce(F.sum(F.length(piece)).over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.select(
        "tree", "leaf", "rank",
        F.struct((-F.col("distance")).alias("at"), piece.alias("piece"), (F.col("role") == "assistant").alias("learned"),
                 (before + F.length("_head")).alias("start"), F.length("_body").alias("length")).alias("turn"),
    )
    # One conversation is one text, so its turns have to meet in one row.
    whole = placed.groupBy("tree", "leaf").agg(F.first("rank").alias("rank"),
                                               F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "tree.tree", "leaf", "rank", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].cast("long").alias("start"), t["length"].cast("long").alias("length")))
        .alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda piece, i: i > 0)
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text"),
    ))


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask as an array, unescaped."""
    return F.transform(loss, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))
