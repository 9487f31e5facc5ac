"""Conversations from messages that quote each other.

Quoted lines (``>``, nested by repetition) are parsed off each message, normalised and hashed.
A message replies to the one that first wrote most of the lines it quotes at its first
level whose author is found: where a message keeps only the deeper quotes, or its nearest ones
come from elsewhere, those still lead to their originals.  Following the replies up gives each message its thread and depth.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import settle

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)(.*)", re.S)
_INTRODUCTION = re.compile(r"[^\n]{0,200}:[ \t]*")


def line_hash(line: str) -> int | None:
    """A signed 64-bit hash of a line without case, punctuation and spacing; None if nothing is left."""
    words = re.findall(r"\w+", line.lower())
    h = xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "replace"))
    return (h - (1 << 64) if h >> 63 else h) if words else None


def parse(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """A message's own text, and the (level, hash) of each quoted line.  A line ending in a colon right before a quote introduces it and goes too."""
    own: list[str] = []
    quoted: list[tuple[int, int]] = []
    inside = False
    for line in (text or "").split("\n"):
        if m := _QUOTE.fullmatch(line):
            if not inside and own and _INTRODUCTION.fullmatch(own[-1]):
                own.pop()
            inside = True
            if (h := line_hash(m[2])) is not None:
                quoted.append((m[1].count(">"), h))
        else:
            inside = False
            own.append(line)
    return "\n".join(own).strip(), quoted


def _parsed(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        own, quoted = parse(text)
        out.append((own, [h for h in map(line_hash, own.split("\n")) if h is not None],
                    [{"level": level, "line": h} for level, h in quoted]))
    return pd.DataFrame(out, columns=["text", "lines", "quoted"])


def link_quotes(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, reply_to, thread, depth): each message without its quotes, and its place.

    ``reply_to`` is the turn it answers, ``thread`` the turn its thread began with and ``depth`` its distance
    from there; ordered by (thread, depth, turn) a conversation reads in the order of its replies.  A message
    without a quote that an earlier one of its conversation wrote begins a thread.  Repeated rows get
    the same place; rows with a NULL conversation or turn begin threads of their own.
    """
    parsed_text = F.pandas_udf(_parsed, "text string, lines array<long>, quoted array<struct<level:int, line:long>>")
    parsed = settle(messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", parsed_text("text").alias("m")).select("conv_id", "turn", "role", "m.*"))
    # One row per line of a conversation: its first author.  So a very common line joins to one message.
    authors = parsed.select("conv_id", "turn", F.explode("lines").alias("line")).groupBy("conv_id", "line").agg(F.min("turn").alias("author"))
    quotes = parsed.select("conv_id", "turn", F.inline("quoted")).distinct()
    votes = quotes.join(authors, ["conv_id", "line"]).where("author < turn").groupBy("conv_id", "turn", "level", "author").count()
    replies = settle(votes.groupBy("conv_id", "turn").agg(F.max_by("author", F.struct(-F.col("level"), "count", "author")).alias("reply_to")))
    # Each step doubles the distance looked up the thread, for the messages that have not reached its start.
    answers = replies.select("conv_id", F.col("turn").alias("reply_to"), F.lit(False).alias("top_is_first"))
    up = settle(replies.join(answers, ["conv_id", "reply_to"], "left").select(
        "conv_id", "turn", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth"), F.coalesce("top_is_first", F.lit(True)).alias("found")))
    while not (looking := up.where("not found")).isEmpty():
        above = up.select("conv_id", F.col("turn").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("found").alias("ends"))
        up = settle(up.where("found").unionByName(looking.join(above, ["conv_id", "top"]).select(
            "conv_id", "turn", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("found"))))
    place = settle(up.drop("found").join(replies, ["conv_id", "turn"]))
    return parsed.join(place, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", "reply_to", F.coalesce("top", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
