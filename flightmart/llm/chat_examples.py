r"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it as
context, and its text as the only part to train on.  Turns after the last
assistant turn (or a conversation without one) make a last example with nothing
to train on, so the examples hold every turn.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
roles and texts, those of other common templates too, get a backslash after
their first character; one that already has backslashes there gets one more, so
``unescape`` restores every text.

Odd input: a NULL role or text is empty; turns with equal numbers follow in the
order of role and text, and repeated rows stay; a NULL turn number comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: What may follow < or [ in a control string.
_REST = r"(\||/?s>|/?INST\]|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def expand_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per example: conv_id, example (from 0), text, and the trained
    stretch of the text as loss_start and loss_end (code points, end exclusive;
    equal when nothing is trained)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    written = F.transform(ordered, lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"), F.length(escape(t["text"])).alias("length"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(CLOSE)).alias("text")))
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last),
                    lambda i: F.get("turns", i)["trained"] | (i == last))
    target = F.get("turns", F.col("end"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") + 1), lambda t: t["text"]), "")
    stop = F.length("text") - len(CLOSE)
    return (turns.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(written.alias("turns"))
            .select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
            .select("conv_id", "example", context.alias("text"), target["trained"].alias("trained"),
                    target["length"].alias("length"))
            .select("conv_id", "example", "text",
                    F.when(F.col("trained"), stop - F.col("length")).otherwise(stop).alias("loss_start"),
                    stop.alias("loss_end")))


def read_back(examples: DataFrame) -> DataFrame:
    """What a trainer sees of each conversation: its turns, from the longest
    example, and all trained texts in order."""
    turns = F.transform(
        F.filter(F.split(F.max_by("text", "example"), r"<\|end\|>", -1), lambda t: t != ""),
        lambda t: F.struct(unescape(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
                           unescape(F.substring_index(t, TEXT, -1)).alias("text")))
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    losses = F.transform(F.array_sort(F.collect_list(F.struct("example", loss.alias("text")))), lambda x: x["text"])
    return examples.groupBy("conv_id").agg(turns.alias("turns"), F.array_join(losses, "").alias("loss"),
                                           F.sum(F.length("text")).alias("formatted_chars"))
