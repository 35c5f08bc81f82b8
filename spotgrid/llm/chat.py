"""Turn reply trees into training conversations.

Messages name the message they reply to.  Self-joins that double their reach each time
find every message's ancestors; the leaves of a tree are ranked by the total score of
their branch, and each chosen branch, root to leaf, becomes one formatted text with a loss
mask over what the assistant says.  Everything is DataFrame code.

The template wraps each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control strings
inside roles and texts get a backslash after their first character (one more if
they have some already), so they are plain text to a tokenizer and can be read back.

Defined results: null roles and texts count as empty, null scores as 0.  A message whose
parent is null or missing starts a tree of its own.  Of messages equal in tree and id
one counts.  Replies that go round in a circle have no root and are left out.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotgrid import session

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that common chat models read as control tokens.
CONTROLS = [START, SEPARATOR, END, "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
OPENING, CLOSING = r"([<\[])", "(" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"(\\*)" + CLOSING, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + CLOSING, "$1$2$3")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best ``per_tree`` branches of each tree, one row per message of a branch.

    ``messages(tree, id, parent, role, text, score)``.  Columns ``tree, leaf, rank, branch_score, up, role,
    text``; ``up`` counts the replies from the message down to its leaf.
    """
    folder = session.new_work_dir(messages.sparkSession, "reply-trees")
    one = F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce("score", F.lit(0)).cast("double").alias("score"))).alias("m")
    nodes = session.materialize(
        messages.groupBy("tree", "id").agg(one).select(
            F.struct("tree", "id").alias("node"), F.when(F.col("m.parent").isNotNull(), F.struct(
                "tree", F.col("m.parent").alias("id"))).alias("parent"), "m.role", "m.text", "m.score"), f"{folder}/messages")
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    step = session.materialize(
        nodes.select("node", "parent", "score").join(known, "parent", "left")
        .select("node", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("score").alias("gain")),
        f"{folder}/step-0")
    steps, size = [step], nodes.count()
    while not step.where("up is not null").isEmpty() and 2 ** len(steps) <= 2 * size:
        above = step.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("gain").alias("more"))
        step = session.materialize(
            step.join(above, "up", "left").select("node", F.col("further").alias("up"),
                                                  (F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("gain")),
            f"{folder}/step-{len(steps)}")
        steps.append(step)
    leaves = step.where("up is null").join(steps[0].select(F.col("up").alias("node")).distinct(), "node", "left_anti")
    rank = F.row_number().over(Window.partitionBy("node.tree").orderBy(F.desc("gain"), "node.id"))
    path = (leaves.withColumn("rank", rank).where(F.col("rank") <= per_tree)
            .select(F.col("node").alias("leaf"), "rank", F.col("gain").alias("branch_score"), "node", F.lit(0).alias("up")))
    for k in range(len(steps) - 2, -1, -1):
        jump = steps[k].where("up is not null").select("node", F.col("up").alias("ancestor"))
        reached = F.array(F.struct("node", "up"), F.struct(F.col("ancestor").alias("node"), (F.col("up") + 2 ** k).alias("up")))
        path = (path.join(jump, "node", "left").select("leaf", "rank", "branch_score", F.inline(reached))
                .where("node is not null"))
    return path.join(nodes.select("node", "role", "text"), "node").select(
        "leaf.tree", F.col("leaf.id").alias("leaf"), "rank", "branch_score", "up", "role", "text")


def formatted(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One conversation per chosen branch: ``tree, rank, branch_score, formatted, loss_spans``.

    ``loss_spans`` are the assistant's texts in ``formatted``: starts and exclusive ends in code points.
    """
    turn = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR), escaped(F.col("text")), F.lit(END))
    branch = ["tree", "leaf", "rank", "branch_score"]
    end = F.sum(F.length("turn")).over(Window.partitionBy(*branch).orderBy(F.desc("up")))
    text_end = F.col("end") - len(END)
    span = F.when(F.col("role") == "assistant", F.struct(
        (text_end - F.length(escaped(F.col("text")))).alias("start"), text_end.alias("end")))
    turns = F.sort_array(F.collect_list(F.struct("end", "turn", "span")))
    return (branches(messages, per_tree).withColumn("turn", turn).withColumn("end", end).withColumn("span", span)
            .groupBy(*branch).agg(turns.alias("turns"))
            .select("tree", "rank", "branch_score", F.array_join("turns.turn", "").alias("formatted"),
                    F.array_compact("turns.span").alias("loss_spans")))


def turns_of(formatted_text: Column) -> Column:
    """array<struct<role, text>> read back from a formatted conversation."""
    pieces = F.slice(F.split(formatted_text, re.escape(START)), 2, 1 << 30)
    body = F.transform(pieces, lambda p: F.substring_index(p, END, 1))
    return F.transform(body, lambda b: F.struct(unescaped(F.substring_index(b, SEPARATOR, 1)).alias("role"),
                                                unescaped(F.substring_index(b, SEPARATOR, -1)).alias("text")))


def masked_text(formatted_text: Column, loss_spans: Column) -> Column:
    """What the loss mask covers, control strings restored, joined without a gap."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substr(formatted_text, (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format ``rows(conv_id, turn, role, text)``, read the result back and describe it.

    A conversation is a tree in which each turn replies to the one before.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    chain = rows.withColumn("place", place).select(
        F.col("conv_id").alias("tree"), F.col("place").alias("id"),
        F.when(F.col("place") > 1, F.col("place") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
    read = formatted(chain).select("tree", "formatted", turns_of(F.col("formatted")).alias("turns"),
                                   masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
