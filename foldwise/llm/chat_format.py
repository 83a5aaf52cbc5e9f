"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are context, and only
that reply is trained on. A turn is written as

    <|start|>role<|says|>text<|end|>

A backslash goes into any control string inside a role or text (after its first character), also into those
of other common templates, so a text can't open or close a turn. Removing one backslash restores the text exactly.

Examples of one conversation share their context. They are kept as positions in one array of turns, which
grows with the conversation and not with its square, until `training_examples` writes them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"
CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_conversations(
    df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", target: str = "assistant"
) -> DataFrame:
    """One row per conversation: conv_col, turns (each with `open`, the escaped role in its markers, and `body`, the
    escaped text) and targets (positions from 1 of the turns to train on, one example each).

    Rows stand by turn, null first; ties by role, then text. Repeated rows are turns of their own. A null role or text
    is written as empty. Rows without a conversation id form one conversation. An empty table gives an empty result.
    """
    rows = df.select(
        F.col(conv_col).alias("conv"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("said"),
    )
    said = F.array_sort(F.collect_list("said"))
    whole = rows.groupBy("conv").agg(said.alias("said"))
    written = F.transform(
        "said", lambda t: F.struct(F.concat(F.lit(START), escape(t.role), F.lit(SAYS)).alias("open"), escape(t.text).alias("body"))
    )
    chosen = F.filter(F.transform("said", lambda t, i: F.when(t.role == target, i + 1)), lambda i: i.isNotNull())
    return whole.select(F.col("conv").alias(conv_col), written.alias("turns"), chosen.alias("targets"))


def written_out(turns: Column) -> Column:
    """The text of consecutive turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t.open, t.body, F.lit(END))), "")


def expanded(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per example: conv_col, target (its turn), context, reply, and whole (no turn of the conversation follows).

    Turns after the last target have a row too, with all turns as context and neither target nor reply.
    """
    last = F.size("turns")
    rest = F.when(F.coalesce(F.array_max("targets"), F.lit(0)) < last, F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>"))
    rows = formatted.select(conv_col, "turns", F.explode(F.concat("targets", rest)).alias("target"))
    reply = F.when(F.col("target").isNotNull(), F.element_at("turns", F.col("target")))
    before = F.coalesce(F.col("target") - 1, last)
    context = F.concat(written_out(F.slice("turns", F.lit(1), before)), F.coalesce(reply.open, F.lit("")))
    whole = F.coalesce("target", last) == last
    return rows.select(conv_col, "target", context.alias("context"), reply.body.alias("reply"), whole.alias("whole"))


def training_examples(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per example: conv_col, target (its turn), context and reply. Only the reply is trained on."""
    return expanded(formatted, conv_col).where("target is not null").drop("whole")


def read_back(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a reader of the expanded examples gets for each conversation: conv_col, n_turns, turns_sha256 (role and text of each
    turn, a line feed after each), loss_chars and loss_sha256 (all text that is trained on) and formatted_chars (of all examples).
    """
    text = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    rows = expanded(formatted, conv_col).select(conv_col, "target", "reply", "whole", text.alias("written"))
    turns = F.regexp_replace(F.regexp_replace("written", r"<\|start\|>", ""), r"<\|(says|end)\|>", "\n")
    rows = rows.select(
        conv_col,
        F.length("written").cast("long").alias("chars"),
        F.when(F.col("whole"), F.regexp_count("written", F.lit(r"<\|end\|>")).cast("long")).alias("n_turns"),
        F.when(F.col("whole"), F.sha2(unescape(turns), 256)).alias("turns_sha256"),
        F.when(F.col("target").isNotNull(), F.struct("target", unescape(F.col("reply")).alias("reply"))).alias("trained"),
    )
    trained = F.array_join(F.array_sort(F.collect_list("trained")).reply, "")
    read = rows.groupBy(conv_col).agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), trained.alias("trained"), F.sum("chars").alias("formatted_chars")
    )
    return read.select(
        conv_col,
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
