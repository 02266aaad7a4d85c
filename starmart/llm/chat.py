"""Chat training text rebuilt from an event log.

A chat service logs what happened, not what was said in the end: answers arrive as
streamed deltas, users edit messages, answers are generated anew. ``fold`` replays each
conversation's log into its final messages, ``render`` writes them in a turn template
together with a loss mask, and ``read_back`` recovers the messages from the template.

An event has ``conv_id``, ``seq`` (its place in the conversation's log), ``turn`` (the message it
belongs to), ``role``, ``op`` and ``text``. ``delta`` adds text to the message, ``edit``
replaces it, ``regenerate`` drops it and starts anew with its own text.

Nulls: a null text or role is empty; a null ``op`` is a delta; null conversation ids form a
conversation of their own. Events logged twice count once. Empty logs give empty results.
Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of this template and of other common ones, after their first character.
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    Strings that already have backslashes there get one more, so ``unescape`` is exact.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def fold(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``turn``, ``role``, ``text``.

    The events are grouped by message, not by conversation, so a very long
    conversation is folded by many tasks.
    """
    event = F.struct("seq", F.coalesce("op", F.lit("delta")).alias("op"),
                     F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "turn").agg(F.collect_list(event).alias("log"))
    log = log.withColumn("log", F.array_sort(F.array_distinct("log")))
    restart = F.expr("array_max(transform(log, (e, i) -> if(e.op = 'delta', 0, i)))")
    log = log.withColumn("log", F.slice("log", restart + 1, F.size("log")))
    return log.select("conv_id", "turn", F.element_at("log", 1)["role"].alias("role"),
                      F.array_join(F.transform("log", lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, train_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text, and ``turns`` with each turn's part of it.

    ``loss_start`` and ``loss_end`` of a turn (code points within its part, end exclusive) mark
    what the loss covers: the text of ``train_role`` messages, without control strings.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    body = escape(F.col("text"))
    start = F.length(head)
    turn = F.struct("turn", F.concat(head, body, F.lit(END)).alias("part"), start.alias("loss_start"),
                    F.when(F.col("role") == train_role, start + F.length(body)).otherwise(start).alias("loss_end"))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["part"]), "")))


def read_back(rendered: DataFrame) -> DataFrame:
    """Messages parsed from ``formatted`` and the unmasked text: adds ``messages`` and ``loss_text``."""
    parts = F.split("formatted", F.lit(r"<\|im_end\|>"), -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def message(part: Column) -> Column:
        body = F.substring(part, len(START) + 1, 2**31 - 1)
        at = F.split(body, F.lit(r"<\|im_sep\|>"), 2)
        return F.struct(unescape(at[0]).alias("role"), unescape(at[1]).alias("text"))

    covered = F.transform("turns", lambda t: unescape(
        t["part"].substr(t["loss_start"] + 1, t["loss_end"] - t["loss_start"])))
    return rendered.withColumns({"messages": F.transform(parts, message),
                                 "loss_text": F.array_join(covered, "")})
