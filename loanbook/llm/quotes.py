"""Build conversations from messages that quote each other.

A line's leading ``>`` marks tell how deeply it is quoted.  Runs of lines at one level
are passages; without case and spacing, a quoted passage has the same hash as the
passage of the message where it was first written.  A quote that leaves lines out links
by the longest line that is left.  A message replies to the author of
its least nested quotes.  Replies hang together as trees, whose roots are found by
following each message to its parent's parent until nothing moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

MARKS = r"^(?:[ \t]*>)+"
#: Words that a line must have to link a shortened quote by itself.
LINE_WORDS = 5


def passage_hash(text: Column) -> Column:
    """A hash that ignores case and the amount of white space."""
    return F.md5(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def passages(messages: DataFrame) -> DataFrame:
    """(id, scope, at, level, first, passage) of messages (id, scope, at, text): runs of non-blank lines at one quote level.

    A line that introduces a quote by ``wrote:`` belongs to no passage.
    """
    lines = messages.select("id", "scope", "at", F.posexplode(F.split("text", r"\r\n|\n|\r")).alias("line", "raw"))
    marks = F.regexp_extract("raw", MARKS, 0)
    lines = lines.withColumns(
        {"level": F.length(F.regexp_replace(marks, "[^>]", "")), "own": F.regexp_replace("raw", MARKS + " ?", "")}
    )
    order = Window.partitionBy("id").orderBy("line")
    blank = F.trim("own") == ""
    introduces = F.col("own").rlike(r"wrote:\s*$") & (F.lead("level").over(order) > F.col("level"))
    starts = blank | (F.lag("level", 1, -1).over(order) != F.col("level")) | F.lag(blank, 1, True).over(order)
    runs = lines.withColumns({"first": F.sum(starts.cast("int")).over(order), "skip": blank | F.coalesce(introduces, F.lit(False))})
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line", "own"))), lambda x: x["own"]), "\n")
    return runs.where(~F.col("skip")).groupBy("id", "scope", "at", "level", "first").agg(text.alias("passage"))


def first_written(texts: DataFrame) -> DataFrame:
    """(scope, hash, original) of texts (id, scope, at, hash): the earliest message that has each.

    Stored, so that a text quoted by very many can be split in a join.
    """
    return stored(texts.groupBy("scope", "hash").agg(F.min(F.struct("at", "id")).alias("original")))


def long_lines(found: DataFrame) -> DataFrame:
    """(id, scope, at, first, size, hash) of every line of passages that has enough words to be told from others."""
    lines = found.select("id", "scope", "at", "first", F.explode(F.split("passage", "\n")).alias("line"))
    lines = lines.where(F.regexp_count("line", F.lit(r"\S+")) >= LINE_WORDS)
    return lines.select("id", "scope", "at", "first", F.length("line").alias("size"), passage_hash(F.col("line")).alias("hash"))


def linked(quotes: DataFrame, own: DataFrame) -> DataFrame:
    """``quotes`` with ``original``, the (at, id) of the earlier message that each was taken from, or null."""
    before = F.when(F.struct("at", "id") > F.col("original"), F.col("original")).alias("original")
    columns = ["id", "scope", "at", "level", "first", "passage"]
    whole = stored(quotes.join(first_written(own), ["scope", "hash"], "left").select(*columns, before))
    lines = long_lines(whole.where("original IS NULL")).join(first_written(long_lines(own)), ["scope", "hash"])
    lines = lines.select("id", "first", "size", before).where("original IS NOT NULL")
    longest = lines.groupBy("id", "first").agg(F.max(F.struct("size", "original"))["original"].alias("shortened"))
    return whole.join(longest, ["id", "first"], "left").withColumn("original", F.coalesce("original", "shortened"))


def roots(replies: DataFrame) -> DataFrame:
    """(id, root, depth) of every message of (id, parent); a message without a parent is its own root at depth 0."""
    steps = stored(replies.select("id", F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("long").alias("depth")))
    found, moving = steps.where("depth = 0"), steps.where("depth > 0")
    while not moving.isEmpty():
        # Each message takes over how far the one it points at has come; it is done once that one is a root.
        up = found.union(moving).select(F.col("id").alias("root"), F.col("root").alias("above"), F.col("depth").alias("more"))
        further = stored(
            moving.join(up, "root").select("id", F.col("above").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more")
        )
        found = found.union(further.where("more = 0").drop("more"))
        moving = further.where("more > 0").drop("more")
    return found


def conversations(
    messages: DataFrame,
    id_col: str = "id",
    order_col: str = "sent_at",
    text_col: str = "text",
    scope_col: str | None = None,
) -> DataFrame:
    """(id, at, conversation, parent, depth, n_quotes, n_linked, text) of every message.

    Sorted by ``conversation`` and ``at``, every reply comes after what it answers.
    ``conversation`` is the id of the first message, ``parent`` that of the message
    answered, ``text`` the message without quotes.  A quote links to the earliest message in
    which someone wrote the passage, or else its longest line of five words or more, within the
    same scope if there is one, and only if that came before.  Of several answered messages the latest one quoted least deeply is the
    parent.  Null texts count as empty.  Rows that share an id count as one message, that of
    the smallest order and text; rows without an id are left out, as nothing can refer to
    them.  An empty table gives an empty one.
    """
    scope = F.col(f"`{scope_col}`") if scope_col else F.lit("")
    content = F.struct(
        F.col(f"`{order_col}`").alias("at"), F.coalesce(scope.cast("string"), F.lit("")).alias("scope"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )
    named = messages.select(F.col(f"`{id_col}`").alias("id"), content.alias("m")).where("id IS NOT NULL")
    rows = named.groupBy("id").agg(F.min("m").alias("m")).select("id", "m.*")
    found = stored(passages(rows).withColumn("hash", passage_hash(F.col("passage"))))
    links = linked(found.where("level > 0"), found.where("level = 0")).groupBy("id").agg(
        F.count("*").alias("n_quotes"),
        F.count("original").alias("n_linked"),
        F.max(F.when(F.col("original").isNotNull(), F.struct((-F.col("level")).alias("near"), "original"))).alias("answered"),
    )
    own = found.where("level = 0").groupBy("id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("first", "passage"))), lambda x: x["passage"]), "\n\n").alias("text")
    )
    replies = stored(
        rows.select("id", "at").join(links, "id", "left").join(own, "id", "left").select(
            "id", "at", F.col("answered.original.id").alias("parent"), F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"),
            F.coalesce("n_linked", F.lit(0)).alias("n_linked"), F.coalesce("text", F.lit("")).alias("text"),
        )
    )
    trees = roots(replies.select("id", "parent"))
    return replies.join(trees, "id").select(
        "id", "at", F.col("root").alias("conversation"), "parent", "depth", "n_quotes", "n_linked", "text"
    )
