"""Training examples from conversations: one for each assistant turn, with all turns before it.

Turns are marked by control strings. Where a text itself contains a control string, one backslash
is put after its first character (or one more, if there are some), so that no text can open or close
a turn, and taking one away restores the text. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of strings that mark turns in this and in other common templates.
CONTROL = r"\|(?:im_start|im_sep|im_end|endoftext|system|user|assistant)\|>|/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def expand_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One example for each turn of ``trained_role``, with all turns before it as context.

    Returns ``conv_col``, ``example`` (from 0), ``n_turns``, ``formatted`` (the template's text),
    ``loss_start`` and ``loss_chars``: the code points of ``formatted``, from 0, that are trained on,
    which are the last turn's text. Turns after the last trained one form a closing example without
    trained text (``loss_chars`` null), so the examples hold every turn; drop it for training.

    A null role or text counts as empty. Turns of equal number are ordered by role and text, and
    repeated rows are turns of their own. Other columns are dropped.
    """
    blank = F.lit("")
    turns = conversations.select(
        F.col(conv_col).alias("_conv"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), blank).alias("role"),
                 F.coalesce(F.col(text_col), blank).alias("text")).alias("turn"))
    listed = turns.groupBy("_conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    marked = listed.select("_conv", F.transform("turns", lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"),
        F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    each = marked.select("_conv", "turns", F.posexplode("turns").alias("position", "last"))
    wanted = each.where(F.col("last.trained") | (F.col("position") == F.size("turns") - 1))
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("position")),
                                      lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    built = wanted.select("_conv", "position", "last", F.concat(before, "last.head").alias("context"),
                          F.size(F.filter(F.slice("turns", 1, F.col("position")), lambda t: t["trained"])).alias("example"))
    trained = F.col("last.trained")
    return built.select(
        F.col("_conv").alias(conv_col), "example", (F.col("position") + 1).alias("n_turns"),
        F.concat("context", "last.body", F.lit(END)).alias("formatted"),
        F.when(trained, F.length("context")).alias("loss_start"),
        F.when(trained, F.length("last.body")).alias("loss_chars"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    marked = F.slice(F.split(formatted, r"<\|im_end\|>", -1), 1, F.size(F.split(formatted, r"<\|im_end\|>", -1)) - 1)

    def turn(one: Column) -> Column:
        at = F.instr(one, F.lit(SEPARATOR))
        return F.struct(unescape(F.substring(one, F.lit(len(START) + 1), at - len(START) - 1)).alias("role"),
                        unescape(F.substring(one, at + len(SEPARATOR), F.length(one))).alias("text"))

    return F.transform(marked, turn)


def trained_text(formatted: Column, start: Column, chars: Column) -> Column:
    """The text under the loss mask, without escapes."""
    return unescape(F.substring(formatted, start + 1, chars))


def read_back(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digests per conversation of what formatted examples hold, for checks that nothing was lost.

    Returns ``conv_col``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break for
    each turn, read from the longest example), ``loss_chars`` and ``loss_sha256`` (of all trained
    texts in order) and ``formatted_chars`` (of all examples together).
    """
    pieces = examples.select(
        F.col(conv_col).alias("_conv"), F.length("formatted").alias("chars"), "n_turns", "formatted",
        F.when(F.col("loss_chars").isNotNull(), F.struct(
            "example", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("text"))).alias("reply"))
    by_conv = pieces.groupBy("_conv").agg(
        F.max_by("formatted", "n_turns").alias("whole"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("reply")).alias("replies"))
    read = by_conv.select("_conv", "formatted_chars", parse_turns(F.col("whole")).alias("turns"),
                          F.array_join(F.col("replies.text"), "").alias("trained"))
    return read.select(
        F.col("_conv").alias(conv_col), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
