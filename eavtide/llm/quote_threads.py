"""Conversations from messages that quote each other.

Lines that begin with ``>`` are quotations, and more marks mean older ones.
What a message says at each level is read as a whole, by paragraph and by
line, with line breaks folded to spaces, so that text wrapped anew stays the
same. Each of these passages is looked up in the latest earlier message of the
channel that wrote it itself.

The nearest quoted level that is found decides. If a message wrote all of it,
that one is replied to. Otherwise the messages found for its parts are
compared by how much of the level each of them wrote. Replies form
conversations, which are returned in order and without their quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.llm.storage import stored
from eavtide.operators.chunks import consecutive_positions
from eavtide.operators.components import connected_components

_MARKS = "^(?:[ \\t]*>)+"
_ATTRIBUTION = "^[ \\t>]*On .{1,200} wrote:[ \\t\\r]*$"


def _normalised(line: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(line, "\\s+", " ")))


def _lines(text: Column) -> Column:
    """The lines of a text as (level, line), without the marks and without lines that only name whom is quoted."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.rlike(_ATTRIBUTION))
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
    return F.transform(lines, lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("line")))


def _passages(messages: DataFrame) -> DataFrame:
    """``message_id, channel, sent, level, place, weight, passage``: hashes of what each message says at each level.

    Place 0 is the whole level; its paragraphs and lines follow, equal texts once.
    """
    keys = ["message_id", "channel", "sent", "level"]
    levels = messages.select("*", F.explode(F.array_distinct("lines.level")).alias("level"))
    said = F.transform("lines", lambda part: F.when(part["level"] == F.col("level"), _normalised(part["line"])).otherwise(""))
    whole = F.array_join(F.filter("said", lambda line: line != ""), " ")
    paragraphs = F.transform(F.split(F.array_join("said", "\n"), "\n\n+"), lambda text: F.btrim(F.translate(text, "\n", " ")))
    texts = F.filter(F.array_distinct(F.concat(F.array(whole), paragraphs, "said")), lambda text: text != "")
    found = levels.select(*keys, said.alias("said")).select(*keys, F.posexplode(texts).alias("place", "text"))
    return found.select(*keys, "place", F.length("text").alias("weight"), F.md5("text").alias("passage"))


def _most_held(parts: DataFrame, messages: DataFrame) -> DataFrame:
    """``message_id, reply_to``: of the originals found for a message's ``parts``, the one that wrote most of them."""
    originals = parts.select("message_id", "original").distinct()
    writers = originals.select(F.col("original.message_id").alias("message_id")).distinct()
    written = _passages(messages.join(writers, "message_id", "left_semi")).where(F.col("level") == 0)
    held = (
        originals.join(parts.select("message_id", "passage", "weight"), "message_id")
        .withColumn("writer", F.col("original.message_id"))
        .join(written.select(F.col("message_id").alias("writer"), "passage").distinct(), ["writer", "passage"])
    )
    votes = held.groupBy("message_id", "original").agg(F.sum("weight").alias("weight"))
    best = votes.groupBy("message_id").agg(F.max(F.struct("weight", "original")).alias("best"))
    return best.select("message_id", F.col("best.original.message_id").alias("reply_to"))


def _replies(messages: DataFrame) -> DataFrame:
    """``message_id, reply_to``: the message that each quotes, for those that quote a known earlier one."""
    own = F.col("level") == 0
    # At equal times quotations come first, so they see only what is strictly earlier.
    earlier = Window.partitionBy("channel", "passage").orderBy("sent", own, "message_id").rowsBetween(Window.unboundedPreceding, 0)
    writer = F.when(own & F.col("sent").isNotNull() & F.col("message_id").isNotNull(), F.struct("sent", "message_id"))
    quoted = _passages(messages).withColumn("original", F.last(writer, ignorenulls=True).over(earlier)).where(~own)
    nearest = (
        quoted.where(F.col("original").isNotNull())
        .groupBy("message_id")
        .agg(
            F.min(F.struct("level", "place", "original")).alias("first"),
            F.collect_set(F.struct("level", "passage", "weight", "original")).alias("parts"),
        )
        .withColumn("parts", F.filter("parts", lambda part: part["level"] == F.col("first.level")))
    )
    settled = (F.col("first.place") == 0) | (F.size(F.array_distinct("parts.original")) == 1)
    found = stored(
        nearest.select(
            "message_id", F.when(settled, F.col("first.original.message_id")).alias("reply_to"), F.when(~settled, F.col("parts")).alias("parts")
        ),
        "quotations",
    )
    replies = found.where(F.col("parts").isNull()).select("message_id", "reply_to")
    parts = found.select("message_id", F.explode("parts").alias("part")).select("message_id", "part.*")
    return replies if parts.isEmpty() else stored(replies.union(_most_held(parts, messages)), "replies")


def reply_conversations(messages: DataFrame) -> DataFrame:
    """One row per row of ``messages`` (``message_id``, ``channel``, ``sent``, ``author``, ``text``).

    Returns ``conversation_id`` (its smallest message id), ``position`` (from
    0, by time, so a reply follows what it answers), ``message_id``,
    ``reply_to``, ``author`` and ``text`` without quotations. A message that
    quotes nothing known begins a conversation; if several wrote the quoted
    passage, the latest before the reply counts. An excerpt is found by its
    paragraphs and lines; if later messages wrote each of them again, one of
    these counts.

    A null text is empty; a null channel is one channel; messages without a
    time are never linked as replies and come first. Rows without an id form
    one conversation without an id. Repeated rows each get a position. An
    empty table gives no rows.
    """
    read = messages.select("message_id", "channel", "sent", "author", _lines(F.col("text")).alias("lines"))
    replies = _replies(read.select("message_id", "channel", "sent", "lines"))
    groups = connected_components(replies, "message_id", "reply_to").toDF("message_id", "component")
    own = F.filter("lines", lambda part: part["level"] == 0)
    clean = F.btrim(F.array_join(F.transform(own, lambda part: part["line"]), "\n"), F.lit(" \t\r\n"))
    rows = (
        read.select("message_id", "sent", "author", clean.alias("text"))
        .join(groups, "message_id", "left")
        .join(replies, "message_id", "left")
        .withColumn("conversation_id", F.coalesce("component", "message_id"))
    )
    placed = consecutive_positions(rows, ["conversation_id", "sent", "message_id"], "place")
    starts = placed.groupBy("conversation_id").agg(F.min("place").alias("start")).withColumnRenamed("conversation_id", "_id")
    return placed.join(starts, F.col("conversation_id").eqNullSafe(F.col("_id"))).select(
        "conversation_id", (F.col("place") - F.col("start")).alias("position"), "message_id", "reply_to", "author", "text"
    )
