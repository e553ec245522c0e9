"""Reply trees formatted as conversations for supervised fine-tuning.

Messages name the message they answer. Self-joins that double the distance in every step follow each
message up to its root, which gives every leaf its depth and the total score of its path; the best leaf
of a tree is chosen, and the messages on the way to it are written as one text with turn marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.sources.store import ensure_checkpoint_dir

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# What may follow "<" or "[" in the control strings of common chat templates.
_CONTROL_REST = r"\||/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    """``text`` with backslashes doubled and one put inside each control string after its first character."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={_CONTROL_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverses :func:`escape`: the only single backslashes are those it has put into control strings."""
    return F.replace(F.regexp_replace(text, rf"(?<=[<\[])\\(?={_CONTROL_REST})", ""), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def linear_replies(turns: DataFrame, tree: str = "conv_id", order: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Conversations without replies to several messages as reply trees: each row answers the one before.

    Returns ``tree, message, parent, role, text``. Rows are taken by ``order``, NULL last, then by role
    and text, so repeated and tied rows all stay, in a fixed order.
    """
    by = Window.partitionBy(tree).orderBy(F.col(order).asc_nulls_last(), F.col(role).asc_nulls_first(),
                                          F.col(text).asc_nulls_first())
    at = F.row_number().over(by).cast("long")
    rows = turns.select(F.col(tree).alias("tree"), at.alias("message"), F.col(role).alias("role"),
                        F.col(text).alias("text"))
    return rows.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text")


def _climb(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and path score of every message that reaches a root, and the jumps of each doubling.

    ``links``: ``tree, message, up, depth, total``; ``up`` is NULL at a root. After step ``k`` a row has
    jumped ``2**k`` messages up. A message in or below a ring of replies never reaches a root.
    """
    jumps = []
    largest = links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    for _ in range(int(largest).bit_length() + 1):
        jumps.append(links.select("tree", "message", "up").where("up is not null"))
        if jumps[-1].isEmpty():
            break
        over = links.select("tree", F.col("message").alias("up"), F.col("up").alias("_up"),
                            F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        links = links.join(over, on=["tree", "up"], how="left").select(
            "tree", "message", F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total")).checkpoint()
    return links.where("up is null"), jumps


def best_paths(messages: DataFrame) -> DataFrame:
    """The messages on the best root-to-leaf path of every tree: ``tree, message, depth, role, text``.

    ``messages``: ``tree, message, parent, role, text`` and optionally ``score``. A path's score is the
    sum over its messages, NULL counting as 0; without that column the longest path wins. Of equal paths
    the one with the least leaf is taken. A message whose parent is missing is a root. Messages in a ring
    of replies are left out, as are repeats of a message id within a tree (the least role and text stays).
    """
    ensure_checkpoint_dir(messages.sparkSession)
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in messages.columns else F.lit(1.0)
    nodes = (messages.where("tree is not null and message is not null")
             .groupBy("tree", "message").agg(F.min(F.struct(
                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                 "parent", score.alias("score"))).alias("m")).select("tree", "message", "m.*"))
    links = nodes.select("tree", "message", "parent", "score")
    there = links.select("tree", F.col("message").alias("parent"), F.lit(True).alias("_there"))
    links = links.join(there, on=["tree", "parent"], how="left").select(
        "tree", "message", F.when(F.col("_there"), F.col("parent")).alias("up"),
        F.col("score").alias("total"))
    links = links.withColumn("depth", F.when(F.col("up").isNull(), 0).otherwise(1)).checkpoint()
    reached, jumps = _climb(links)
    answered = links.select("tree", F.col("up").alias("message")).where("message is not null")
    path = (reached.join(answered, on=["tree", "message"], how="left_anti")
            .groupBy("tree").agg(F.min(F.struct(-F.col("total"), "message"))["message"].alias("message")))
    for jump in reversed(jumps):
        above = path.join(jump, on=["tree", "message"]).select("tree", F.col("up").alias("message"))
        path = path.union(above).distinct().checkpoint()
    return (path.join(reached.select("tree", "message", "depth"), on=["tree", "message"])
            .join(nodes.select("tree", "message", "role", "text"), on=["tree", "message"]))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One text per tree: ``tree, formatted, loss``, the best path with its turns marked.

    ``loss`` lists the spans (``start`` from 0, ``length``, in characters) that training learns from: the
    texts of the role ``learn_from``, without their marks. Control strings inside roles and texts are
    broken up by :func:`escape`, so only the template's own marks read as such. Conversations become one
    row each and so have to fit a row. See :func:`best_paths` for the input and odd cases.
    """
    role, text = _escape_role(F.col("role")), escape(F.col("text"))
    turns = best_paths(messages).select(
        "tree", "depth", F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"), text.alias("body"),
        (F.col("role") == learn_from).alias("learn"))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(TURN_END + "\n")))
    before = Window.partitionBy("tree").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("span", F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    rows = turns.groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("depth", "piece", "learn", "span"))).alias("t"))
    return rows.select("tree", F.array_join("t.piece", "").alias("formatted"),
                       F.transform(F.filter("t", lambda x: x["learn"]), lambda x: x["span"]).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0)))
    inner = lambda turn: F.substring(turn, len(TURN_START) + 1, 1 << 30)
    return F.transform(turns, lambda turn: F.struct(
        _unescape_role(F.substring_index(inner(turn), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(inner(turn), r"^[^\n]*\n", "")).alias("text")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda span: unescape(
        F.substring(formatted, span["start"] + 1, span["length"]))), "")
