"""Chat formatting: final messages from a conversation log, rendered for training.

The log holds events: pieces of streamed answers, edits and regenerations.
Events of a message are folded in order into its final text, messages are
rendered with marks around them, and a mask says which characters a model
learns from.  Everything is built-in Spark functions; a conversation's messages
are combined before they are shuffled together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# beginnings of control strings of common chat templates; escaping puts one backslash more after their first character
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Make control strings harmless; ``unescape`` gives the text back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into one row per message: ``conv_id``, ``place``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message`` (which message of the conversation
    an event is about), ``seq`` (order in the log), ``kind``, ``role`` and
    ``text``.  A ``delta`` adds its text to the message, an ``edit`` replaces
    what was there, and a ``regenerate`` discards it and begins again with its
    own text.  Null text is empty, other kinds count as ``delta``.  The role is
    the last one that is not null.  ``place`` is the first ``seq`` of the
    message.  Events with equal ``seq`` follow each other by kind, role and text.
    """
    replaces = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    event = F.struct("seq", replaces.alias("replaces"), "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("place"),
        F.array_sort(F.collect_list(event)).alias("events"),
    )
    last = F.array_max(F.transform("events", lambda e, i: F.when(e["replaces"], i).otherwise(0)))
    live = F.slice("events", last + 1, F.size("events"))
    roles = F.filter(F.col("events")["role"], lambda r: r.isNotNull())
    return folded.select(
        "conv_id",
        "place",
        F.get(roles, F.size(roles) - 1).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    Messages follow each other by ``place`` (null first), then role and text.
    ``loss_mask``
    has one range per turn, in characters from the beginning of the turn, the
    end exclusive; it covers an assistant's text and is empty for other roles.
    A null conversation id is a conversation of its own.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(BEGIN), role, F.lit(MIDDLE))
    start = F.length(head)
    end = F.when(F.col("role") == LEARNED_ROLE, start + F.length(text)).otherwise(start)
    turn = F.struct(
        "place", "role", "text", F.concat(head, text, F.lit(END)).alias("piece"), F.struct(start.alias("start"), end.alias("end")).alias("mask")
    )
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id", F.array_join(F.col("turns")["piece"], "").alias("formatted"), F.col("turns")["mask"].alias("loss_mask")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover ``turns`` (role and text) and ``learned`` (texts under the mask) from rendered conversations."""
    pieces = F.split("formatted", r"<\|im_end\|>", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(BEGIN) + 1)), r"<\|im_sep\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    def under_mask(piece: Column, mask: Column) -> Column:
        return unescape(F.substr(piece, mask["start"] + 1, mask["end"] - mask["start"]))

    return formatted.select(
        "*", F.transform(pieces, turn).alias("turns"), F.zip_with(pieces, "loss_mask", under_mask).alias("learned")
    )
