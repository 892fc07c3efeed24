"""Conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, and what that message answered behind
two.  Each message is parsed into passages with their quote level.  Hashes of all quoted passages are
joined to the messages that first said them.  The rarest gives every reply its original, and
following the originals gives the conversation.  The quotes themselves are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.llm.common import stored

MARKS = r"^((?:[ \t]*>)+)[ \t]?"
# A line such as "On Monday, Ann wrote:" that only announces a quote.
ANNOUNCES = r"(?i)^(?:on|am|le|el)\b.*\b(?:wrote|schrieb|écrit|escribió)\s?:\s*$"
# The same within a text, where a quote follows.
ANNOUNCED = r"(?im)^(?:on|am|le|el)\b.*\b(?:wrote|schrieb|écrit|escribió)\s?:[ \t]*\r?\n(?=\s*>)"


def passages(text: Column) -> Column:
    """Lines with words as ``level`` (number of quote marks) and ``words``.

    The words ignore case, punctuation and white space, which mail programs change.
    """
    def parse(line: Column) -> Column:
        bare = F.regexp_replace(line, MARKS, "")
        words = F.trim(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}]+", " "))
        return F.struct(F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"),
                        F.when(~bare.rlike(ANNOUNCES), words).otherwise("").alias("words"))

    return F.filter(F.transform(F.split(text, r"\r?\n"), parse), lambda p: p["words"] != "")


def _keys(parsed: Column, level: int) -> Column:
    """``level``, ``hash`` and ``size`` of each passage of a level, and of all of them as one.

    The whole is found again where a mail program wrapped its lines anew.
    """
    words = F.transform(F.filter(parsed, lambda p: p["level"] == level), lambda p: p["words"])
    keys = F.filter(F.array_distinct(F.concat(words, F.array(F.array_join(words, " ")))), lambda w: w != "")
    return F.transform(keys, lambda w: F.struct(F.lit(level).alias("level"), F.xxhash64(w).alias("hash"), F.length(w).alias("size")))


def own_text(text: Column) -> Column:
    """All lines that are no quote and do not announce one."""
    lines = F.split(F.regexp_replace(text, ANNOUNCED, ""), r"\r?\n")
    return F.array_join(F.filter(lines, lambda line: ~line.rlike(MARKS)), "\n")


def link_replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """The message that each message answers, and its own words.

    Returns one row per message: ``message_id``, ``parent_id`` and ``text`` without quotes.  Of all quoted
    passages, the one that the fewest messages said names the original, so a signature or a
    disclaimer decides only where nothing else is known.  Where several messages said it, the one that
    answered the same as the original did comes first, then the one with the smallest id.  Messages
    with the same words in the same place can't be told apart, so replies to any of them
    go to the first.  Only smaller ids can be originals.  Rows without an id are dropped, and so
    are rows that repeat one, but for one.  Null texts are empty.
    """
    parsed = F.col("parsed")
    ids = messages.select(messages[id_col].alias("message_id"), F.coalesce(messages[text_col], F.lit("")).alias("text"))
    ids = ids.where("message_id is not null").groupBy("message_id").agg(F.max("text").alias("text"))
    read = stored(ids.select("message_id", "text", passages(F.col("text")).alias("parsed")).select(
        "message_id", own_text(F.col("text")).alias("text"), _keys(parsed, 0)["hash"].alias("said"),
        F.concat(_keys(parsed, 1), _keys(parsed, 2)).alias("quoted")), "messages")
    # One row per passage, however many messages share it.
    said = (read.select("message_id", F.explode("said").alias("hash"))
            .groupBy("hash").agg(F.min("message_id").alias("first"), F.count("*").alias("sayers")))
    known = read.select("message_id", F.inline("quoted")).join(said, "hash").where("first < message_id")
    rarest = F.struct("sayers", -F.col("size"), "hash", "first")
    found = stored(known.groupBy("message_id").agg(*(F.min(F.when(F.col("level") == level, rarest)).alias(name)
                                                     for level, name in ((1, "answered"), (2, "before")))), "originals")
    found = found.where("answered is not null").select(
        "message_id", F.col("answered.hash").alias("hash"), F.col("answered.first").alias("first"), F.col("before.first").alias("before"))
    # One row per passage and message that it answers.
    placed = (read.join(found.select("message_id", F.col("first").alias("before")), "message_id")
              .select("message_id", "before", F.explode("said").alias("hash"))
              .groupBy("hash", "before").agg(F.min("message_id").alias("placed")))
    parents = found.join(placed, ["hash", "before"], "left").select(
        "message_id", F.when(F.col("placed") < F.col("message_id"), F.col("placed")).otherwise(F.col("first")).alias("parent_id"))
    return read.select("message_id", "text").join(parents, "message_id", "left").select("message_id", "parent_id", "text")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Messages in reply order, without quotes, ready for chat training.

    Returns ``conversation_id`` (the id of its first message), ``turn`` (answers before it; sorting a
    conversation by it puts every reply below what it answers), ``role`` (``user`` for even turns,
    ``assistant`` for odd ones), ``message_id``, ``parent_id`` and ``text``.  See :func:`link_replies` for nulls and
    repeated rows.
    """
    linked = stored(link_replies(messages, id_col, text_col), "replies")
    # Each round doubles how far up a message has looked, so there are as many rounds as the
    # longest chain has binary digits.  Only messages that haven't reached the first one go on.
    done = linked.where("parent_id is null").select("message_id", F.col("message_id").alias("conversation_id"), F.lit(0).alias("turn"))
    climbing = linked.where("parent_id is not null").select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("steps"))
    done, climbing = stored(done, "placed"), stored(climbing, "climbing")
    while not climbing.isEmpty():
        above = done.select(F.col("message_id").alias("top"), "conversation_id", F.col("turn").alias("more"), F.lit(None).cast(
            linked.schema["message_id"].dataType).alias("next")).unionByName(
                climbing.select(F.col("message_id").alias("top"), F.lit(None).cast(linked.schema["message_id"].dataType).alias("conversation_id"),
                                F.col("steps").alias("more"), F.col("top").alias("next")))
        moved = stored(climbing.join(above, "top").select("message_id", "conversation_id", "next", (F.col("steps") + F.col("more")).alias("steps")), "climbed")
        done = done.unionByName(moved.where("next is null").select("message_id", "conversation_id", F.col("steps").alias("turn")))
        climbing = moved.where("next is not null").select("message_id", F.col("next").alias("top"), "steps")
    return linked.join(done, "message_id").select(
        "conversation_id", "turn", F.when(F.col("turn") % 2 == 0, "user").otherwise("assistant").alias("role"),
        "message_id", "parent_id", "text")
