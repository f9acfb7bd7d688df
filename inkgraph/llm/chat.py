"""Conversations as training text: one string per conversation, with a mask over what the assistant said.

Template, with ``<|next|>`` between texts of one speaker in a row:

    <|role|>user<|text|>Hello.<|end|>
    <|role|>assistant<|text|>Hello!<|next|>How can I help?<|end|>

Every control string starts with ``<|``. Inside roles and texts, ``<`` and
``|`` with only backslashes between them get one more backslash, so no control
string can appear there, and taking one backslash away restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _merge(blocks: Column, turn: Column) -> Column:
    """Append a turn to the blocks: to the last one if its role is the same, else as a new one."""
    last = F.element_at(blocks, -1)
    alone = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    joined = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    same = (F.size(blocks) > 0) & F.coalesce(F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"], F.lit(False))
    return F.when(same, F.concat(F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0))), F.array(joined))) \
        .otherwise(F.concat(blocks, F.array(alone)))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans``, an array of ``(start, length)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns are
    sorted by ``turn``, then role and text, nulls first; repeated rows stay. Null roles and texts become
    empty. Spans count code points from 1 and cover each text of ``trained_role``, without its markers.
    """
    order = F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    convs = turns.groupBy("conv_id").agg(order.alias("turns"))
    escaped = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    blocks = convs.select("conv_id", F.aggregate(escaped, none, _merge).alias("blocks"))
    # every piece of the output, with whether the loss covers it
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(block: Column) -> Column:
        trained = block["role"] == escape(F.lit(trained_role))
        texts = F.flatten(F.transform(block["texts"], lambda t, i: F.array(
            piece(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), F.lit(False)), piece(t, trained))))
        head = piece(F.concat(F.lit(ROLE), block["role"], F.lit(TEXT)), F.lit(False))
        return F.concat(F.array(head), texts, F.array(piece(F.lit(END), F.lit(False))))

    parts = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    start = F.struct(F.lit(1).cast("bigint").alias("at"),
                     F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def measure(state: Column, p: Column) -> Column:
        n = F.char_length(p["text"]).cast("bigint")
        span = F.array(F.struct(state["at"].alias("start"), n.alias("length")))
        return F.struct((state["at"] + n).alias("at"),
                        F.when(p["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.aggregate("pieces", start, measure, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns, as an array of ``(role, text)``, read back from a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len(ROLE) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return F.transform(F.split(halves[1], r"<\|next\|>"), lambda t: F.struct(
            unescape(halves[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, read back from a formatted conversation."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what is read back from the output.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of each turn),
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, and ``formatted_chars``.
    """
    out = format_conversations(turns)
    back = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                      read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
