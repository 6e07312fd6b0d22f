"""Turn reply trees into conversations in one text format, with the loss mask for training.

Replies point at the message they answer. Every path from a tree's root to a leaf is one
possible conversation. Self-joins of the replies, each twice as far-reaching as the last, lead
from every leaf to all messages above it; the best scored paths of each tree are formatted.

A turn is ``### role: text`` and a closing line ``</turn>``. Control strings inside texts get
a backslash, one more than they have already, so the format reads back exactly. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm.columns import let
from revlens.session import fresh_work_path

OPEN, CLOSE = "### ", "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)(###|</turn>)", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)(###|</turn>)", "$1$2")


def turns_as_replies(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Number plain conversations so that every turn answers the one before it.

    Turns are ordered by number, then role and text; a null number comes first. Repeated rows
    are turns of their own. Returns ``tree``, ``message``, ``parent``, ``role``, ``text``, ``score``.
    """
    order = Window.partitionBy(conv_col).orderBy(turn_col, "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select(F.col(conv_col).alias("tree"), number.alias("message"), "role", "text").select(
        "tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths, a row for each message on them: ``tree``, ``leaf``, ``message``, ``place``.

    ``place`` is 0 for the leaf, -1 for the message that it answers, and so on to the root.

    ``messages`` has ``tree`` (never null), ``message`` and ``parent`` (null for a root), one row
    for each message. A parent that is missing makes its replies roots. Replies that lead into a
    circle have no root and give no path.
    """
    spark = messages.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = fresh_work_path(spark, "llm", "reply-paths")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    nodes = stored(messages.select("tree", "message", "parent"))
    largest = nodes.groupBy("tree").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    # jumps[k] leads from a message to the one 2**k steps above it, where there is one.
    jump = stored(nodes.join(nodes.select("tree", F.col("message").alias("parent")), ["tree", "parent"])
                  .select("tree", "message", F.col("parent").alias("above")))
    answered, jumps = jump.select("tree", F.col("above").alias("message")), []
    while not jump.isEmpty() and 1 << len(jumps) < largest:
        jumps.append(jump)
        jump = stored(jump.join(jump.select("tree", F.col("message").alias("above"), F.col("above").alias("next")), ["tree", "above"])
                      .select("tree", "message", F.col("next").alias("above")))
    # Who can still jump as far as the largest tree has messages runs in a circle.
    leaves = (nodes.join(answered, ["tree", "message"], "left_anti").join(jump, ["tree", "message"], "left_anti")
              .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("place")))
    # From the widest jump to the narrowest, every message above a leaf is met exactly once.
    paths = stored(leaves)
    for k in reversed(range(len(jumps))):
        paths = paths.unionByName(stored(paths.join(jumps[k], ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("place") - (1 << k)).alias("place"))))
    return paths


def format_best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Format the ``per_tree`` best paths of every tree, by mean ``score``; ties go to the lower leaf.

    Returns ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss_mask``: the spans (``start``,
    ``size``, in code points) of the assistant's texts. Null texts and roles count as empty;
    colons and line feeds in roles are dropped. Null scores count as 0. Extra columns are ignored.
    Messages without a tree form one tree; rows without a message number are left out, and of
    rows that repeat a number the least counts.
    """
    # Inside a struct a null tree equals itself in joins.
    messages = (messages.where("message is not null").groupBy(F.struct("tree").alias("tree"), "message")
                .agg(F.min(F.struct("parent", "role", "text", "score")).alias("row")).select("tree", "message", "row.*"))
    role = F.translate(F.coalesce("role", F.lit("")), ":\n", "")
    head = F.concat(F.lit(OPEN), role, F.lit(": "))
    text = escape(F.coalesce("text", F.lit("")))
    turns = reply_paths(messages).join(messages, ["tree", "message"]).select("tree", "leaf", F.coalesce("score", F.lit(0.0)).alias("score"), F.struct(
        "place", F.concat(head, text, F.lit(CLOSE)).alias("shown"), (role == "assistant").alias("learn"),
        F.length(head).alias("head"), F.length(text).alias("size")).alias("turn"))
    paths = turns.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.sort_array(F.collect_list("turn")).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,size:int>>").alias("spans"))
    mask = F.aggregate("turns", start, lambda a, t: F.struct(
        (a.at + t.head + t.size + len(CLOSE)).alias("at"),
        F.when(t.learn, F.concat(a.spans, F.array(F.struct((a.at + t.head).alias("start"), t.size.alias("size")))))
        .otherwise(a.spans).alias("spans")), lambda a: a.spans)
    return paths.withColumn("rank", rank).where(F.col("rank") <= per_tree).select(
        "tree.tree", "leaf", "rank", F.array_join(F.transform("turns", lambda t: t.shown), "").alias("formatted"), mask.alias("loss_mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Read turns and learned texts from formatted conversations: adds ``turns`` and ``learned``."""
    parts = F.split("formatted", r"(?<=\n)</turn>\n", -1)
    turn = lambda p: let(F.instr(p, ": "), lambda colon: F.struct(
        F.substring(p, F.lit(len(OPEN) + 1), colon - len(OPEN) - 1).alias("role"),
        unescape(F.substring(p, colon + 2, F.length(p) - colon - 2)).alias("text")))
    turns = let(parts, lambda p: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), turn))
    learned = F.transform("loss_mask", lambda s: unescape(F.substring(F.col("formatted"), s.start + 1, s.size)))
    return formatted.withColumns({"turns": turns, "learned": F.array_join(learned, "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the result, one row for each."""
    out = read_back(format_best_paths(turns_as_replies(turns)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return out.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
