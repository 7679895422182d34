"""Link quotations to the messages they come from, with DataFrame functions only.

Lines that begin with ``>`` are quoted; the number of these signs is the level.
Adjacent quoted lines of the first level are one passage, so it doesn't matter
how a mail program wrapped them.  Each passage's word shingles are hashed and
looked up among those of earlier messages, and the message that most of them
lead to is the one replied to.  Deeper levels were quoted by that message
already, so they add no link of their own unless the first level has none.

A shingle leads to the last earlier message of its conversation that has it.
When less than half of a quotation is found there, each of its shingles leads to
the first message of all earlier conversations that has it; at least half of
them must agree, as phrases of a few words recur anywhere.  Conversations are
in the order of their ids.  Passages shorter than a shingle are looked up whole,
in their own conversation only, and rather lead to a line that equals them.

Odd input: null and empty texts are messages without lines; messages without a
conversation or turn are left out; repeated rows count once, with the smallest
text; an unmatched quotation leaves its message at the start of a thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.llm.components import connected_components
from arrivalcep.llm.documents import let

SHINGLE_WORDS = 5
#: So many shingles are sent to all tasks rather than shuffling every message's shingles to them.
SENT_SHINGLES = 500_000
MARKS = r"^[ \t]*(>[> \t]*)?"


def parsed_lines(text: Column) -> Column:
    """``array<struct<level, line>>`` of a text; quotation marks are taken off."""

    def parts(line: Column) -> Column:
        return F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[ \t]", "")).alias("level"),
            F.when(F.regexp_like(line, F.lit(r"^[ \t]*>")), F.regexp_replace(line, MARKS, "")).otherwise(line).alias("line"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parts)


def _words(line: Column) -> Column:
    """The words of a line in lower case; scripts without blanks count each character."""
    apart = F.regexp_replace(F.lower(line), r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])", " $1 ")
    return F.trim(F.regexp_replace(apart, r"[\s\p{Punct}\p{IsPunctuation}]+", " "))


def _hashed(passages: Column) -> Column:
    """``array<array<bigint>>``: the word hashes of each passage that has words."""
    words = F.transform(passages, lambda p: F.transform(F.filter(F.split(p, " "), lambda w: w != ""), lambda w: F.xxhash64(w)))
    return F.filter(words, lambda w: F.size(w) > 0)


def _passages(lines: Column, level: Column) -> Column:
    """Word hashes of each stretch of adjacent lines of a level."""
    marked = F.transform(lines, lambda x: F.when(x["level"] == level, _words(x["line"])).otherwise(F.lit("\n")))
    return _hashed(F.split(F.array_join(marked, " "), "\n"))


def _shingles(words: Column, length: Column) -> Column:
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))


def _whole(words: Column) -> Column:
    """Two hashes of a short line as a whole, so that an equal line outweighs one that only contains it."""
    return F.array(F.xxhash64(words, F.lit(1)), F.xxhash64(words, F.lit(2)))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Messages without quotations, in the order of replies.

    Takes ``conv_id, turn, role, text``.  Returns ``conv_id, thread, position,
    turn, reply_to, role, text, thread_conv, reply_conv``: a thread is named by
    its first turn and that turn's conversation, and within it each message
    stands behind the one it replies to, turn ``reply_to`` of ``reply_conv``.
    """
    own = messages.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn").agg(
        F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role")).alias("m")
    )
    parsed = own.select("conv_id", "turn", "m.role", parsed_lines(F.col("m.text")).alias("lines"))
    parsed = parsed.repartition("conv_id").checkpoint()
    replies = _replies(parsed).checkpoint()

    node = lambda conv, turn: F.struct(F.col(conv).alias("conv_id"), F.col(turn).alias("turn"))
    threads = connected_components(replies.select(node("conv_id", "turn").alias("a"), node("reply_conv", "reply_to").alias("b")))
    threads = threads.select("id.conv_id", "id.turn", F.col("component.conv_id").alias("thread_conv"), F.col("component.turn").alias("thread"))
    text = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n"))
    out = parsed.select("conv_id", "turn", "role", text.alias("text"))
    out = out.join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
    out = out.withColumn("thread", F.coalesce("thread", "turn")).withColumn("thread_conv", F.coalesce("thread_conv", "conv_id"))
    position = F.row_number().over(Window.partitionBy("thread_conv", "thread").orderBy("conv_id", "turn"))
    return out.select(
        "conv_id", "thread", position.alias("position"), "turn", "reply_to", "role", "text", "thread_conv", "reply_conv"
    )


def _replies(parsed: DataFrame) -> DataFrame:
    """``(conv_id, turn, reply_conv, reply_to)`` of each message whose quotation is found."""
    first_level = F.array_min(F.transform(F.filter("lines", lambda x: x["level"] > 0), lambda x: x["level"]))
    is_short = lambda words: F.size(words) < SHINGLE_WORDS
    quotes = parsed.select("conv_id", "turn", "lines", _passages(F.col("lines"), F.coalesce(first_level, F.lit(-1))).alias("quotes"))
    short = F.transform(F.filter("quotes", is_short), F.size)
    lengths = F.array_distinct(F.flatten(F.collect_set(short).over(Window.partitionBy("conv_id"))))
    quoted = F.array_distinct(F.flatten(F.transform("quotes", lambda q: F.concat(
        _shingles(q, F.least(F.size(q), F.lit(SHINGLE_WORDS))), F.when(is_short(q), _whole(q)).otherwise(F.array().cast("array<bigint>"))
    ))))
    said = _passages(F.col("lines"), F.lit(0))
    long_shingles = F.flatten(F.transform(said, lambda p: _shingles(p, F.lit(SHINGLE_WORDS))))
    of_any_length = let(said, lambda passages: F.flatten(F.transform(
        F.array_union(F.array(F.lit(SHINGLE_WORDS)), "lengths"),
        lambda n: F.flatten(F.transform(passages, lambda p: _shingles(p, n))),
    )))
    said_lines = _hashed(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: _words(x["line"])))
    whole_lines = F.when(F.size("lengths") > 0, F.flatten(F.transform(F.filter(said_lines, is_short), _whole)))
    said_all = F.concat(of_any_length, F.coalesce(whole_lines, F.array().cast("array<bigint>")))
    row = lambda is_quoted: lambda h: F.struct(h.alias("hash"), F.lit(is_quoted).alias("quoted"))
    shingles = quotes.select("conv_id", "turn", "lines", quoted.alias("quoted"), lengths.alias("lengths")).select(
        "conv_id", "turn", F.inline(F.concat(F.transform(said_all, row(False)), F.transform("quoted", row(True))))
    )
    same = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = shingles.withColumn("reply_to", F.max(F.when(~F.col("quoted"), F.col("turn"))).over(same)).where("quoted")
    votes = found.groupBy("conv_id", "turn", "reply_to").agg(F.count("*").alias("n"))
    near = votes.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("reply_to").isNotNull(), F.struct("n", "reply_to"))).alias("most"), F.sum("n").alias("total")
    ).checkpoint()

    unclear = near.where("most is null or 2 * most.n < total").select("conv_id", "turn", "total")
    wanted = quotes.join(unclear, ["conv_id", "turn"]).select("conv_id", "turn", "total", F.explode(quoted).alias("hash")).checkpoint()
    hashes = wanted.select("hash").distinct()
    if wanted.count() <= SENT_SHINGLES:
        hashes = F.broadcast(hashes)
    sources = parsed.select("conv_id", "turn", F.explode(long_shingles).alias("hash")).join(hashes, "hash", "left_semi")
    firsts = sources.groupBy("hash").agg(F.min(F.struct("conv_id", "turn")).alias("source"))
    far = wanted.join(firsts, "hash").where("source.conv_id < conv_id").groupBy("conv_id", "turn", "total", "source").agg(F.count("*").alias("n"))
    far = far.where("2 * n >= total").groupBy("conv_id", "turn").agg(F.max(F.struct("n", "source")).alias("far"))
    return near.join(far, ["conv_id", "turn"], "left").where("most is not null or far is not null").select(
        "conv_id", "turn", F.coalesce("far.source.conv_id", "conv_id").alias("reply_conv"),
        F.coalesce("far.source.turn", "most.reply_to").alias("reply_to"),
    )
