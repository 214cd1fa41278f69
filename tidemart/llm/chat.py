r"""Formatting conversations as training text, and reading it back.

A conversation is one string. Turns are sorted, adjacent turns of one role share
a header, and every turn has its own text mark, so merging loses nothing::

    <|role|>user<|text|>Hi<|text|>Are you there?<|end|><|role|>assistant<|text|>Yes<|end|>

A mark starts with ``<|``. Inside texts and roles a backslash is put between these
two characters (one more where some are already there), so no text can fake a
mark, and reading takes it out again. A loss mask names the stretches of the string
that a model learns to write. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.arrays import computed_once, cut, running_sum

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row ``conv_id, formatted, loss_mask`` per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``loss_mask`` has the ``start`` and ``end`` (code points, end exclusive) in
    ``formatted`` of every assistant text, in order; marks and headers are outside.

    Turns are sorted by number, null first, then role and text; repeated rows stay.
    Null texts and roles count as empty. Rows without ``conv_id`` form one
    conversation. A conversation, being one string, is put together by one task.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opens = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(ROLE), escape(t["role"]))
        header = F.when((i > 0) & (before == t["role"]), F.lit("")).otherwise(opens)
        return F.struct(
            F.concat(header, F.lit(TEXT)).alias("header"),
            escape(t["text"]).alias("text"),
            (t["role"] == LEARNED_ROLE).alias("learned"),
        )

    def assembled(pieces: Column) -> Column:
        ends = running_sum(F.transform(pieces, lambda p: F.length(p["header"]) + F.length(p["text"])))
        texts = F.zip_with(
            pieces,
            ends,
            lambda p, end: F.struct(
                (end - F.length(p["text"])).alias("start"), end.alias("end"), p["learned"].alias("learned")
            ),
        )
        learned = F.transform(F.filter(texts, lambda t: t["learned"]), lambda t: F.struct(t["start"], t["end"]))
        formatted = F.array_join(F.transform(pieces, lambda p: F.concat(p["header"], p["text"])), "")
        return F.struct(F.concat(formatted, F.lit(END)).alias("formatted"), learned.alias("loss_mask"))

    result = computed_once(F.transform("turns", piece), assembled).alias("result")
    return sorted_turns.select("conv_id", result).select("conv_id", "result.formatted", "result.loss_mask")


def loss_text(formatted: Column, loss_mask: Column) -> Column:
    """The text under the mask, as it was before formatting."""
    return F.array_join(F.transform(cut(formatted, loss_mask), unescape), "")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The rows of ``formatted`` with a column ``turns`` of the turns (``role, text``) that each text holds."""
    blocks = F.split(F.expr(f"substr(formatted, {len(ROLE) + 1})"), r"<\|end\|>(<\|role\|>|$)", -1)

    def turns_of(parts: Column) -> Column:
        texts = F.slice(parts, 2, F.size(parts))
        return computed_once(
            unescape(F.get(parts, F.lit(0))),
            lambda role: F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))),
        )

    def turns_in(blocks: Column) -> Column:
        whole = F.slice(blocks, 1, F.size(blocks) - 1)
        return F.flatten(F.transform(whole, lambda b: computed_once(F.split(b, r"<\|text\|>", -1), turns_of)))

    return formatted.withColumn("turns", computed_once(blocks, turns_in))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe each by counts and digests.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the text
    under the loss mask.
    """
    back = read_conversations(format_conversations(turns))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    back = back.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_mask")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
