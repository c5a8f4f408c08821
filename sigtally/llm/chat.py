"""Conversations as training windows of bounded length, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make control strings harmless: every ``<|`` gets a backslash between its
    characters, and a run of backslashes that already stands there one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def token_count(text: Column) -> Column:
    """Estimated tokens: words and numbers in runs of up to four characters, and marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\p{L}\p{N}\s]")).cast("long") + 4


def training_windows(turns: DataFrame, budget: int = 2048) -> DataFrame:
    """Cut conversations (conv_id, turn, role, text) into windows of whole turns.

    A running sum of tokens places each turn: a window takes the turns that
    begin in its step of ``budget / 4`` tokens.  It opens with the
    conversation's system turn, and repeats the turns that begin in the last
    ``budget / 8`` tokens before its step.  A window is thus within the budget
    unless a single turn is longer than a quarter of it; turns are never cut.

    Returns one row per window: conv_id, window, n_turns, n_repeated (leading
    turns that an earlier window also holds), formatted and loss, an array of
    (start, length) in characters, which covers exactly the assistant texts
    that are new in this window.  Null roles and texts count as empty; turns
    with equal or null numbers are ordered by role and text; repeated rows are
    turns of their own; rows with a null conv_id form one conversation.  A role
    ends at its first line break when read back.  Other columns are ignored."""
    step, history = budget // 4, budget // 8
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), escape(text).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    tokens = token_count(F.col("text"))
    rows = rows.withColumns({"n": F.row_number().over(order), "end": F.sum(tokens).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    begin = F.col("end") - tokens
    window = F.floor(begin / step)
    rows = rows.withColumns({"window": window, "late": begin >= (window + 1) * step - history})
    again = rows.where("late").withColumns({"window": F.col("window") + 1, "repeated": F.lit(True)})
    placed = rows.withColumn("repeated", F.lit(False)).unionByName(again)
    turn = F.struct("n", "role", "text", "repeated")
    cut = placed.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    cut = cut.where(F.exists("turns", lambda t: ~t["repeated"]))
    system = rows.where("n = 1 AND role = 'system'").select(
        F.col("conv_id").alias("_conv"), F.array(F.struct("n", "role", "text", F.lit(True).alias("repeated"))).alias("system")
    )
    cut = cut.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    missing = F.col("system").isNotNull() & (F.get("turns", F.lit(0))["n"] > 1)
    cut = cut.withColumn("turns", F.when(missing, F.concat("system", "turns")).otherwise(F.col("turns")))
    return cut.select(
        "conv_id",
        "window",
        F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("turns", _marked), "").alias("formatted"),
        loss_spans(F.col("turns")).alias("loss"),
    )


def _marked(turn: Column) -> Column:
    return F.concat(F.lit(START), escape(turn["role"]), F.lit("\n"), turn["text"], F.lit(END + "\n"))


def loss_spans(turns: Column) -> Column:
    """Where the new assistant texts stand in the formatted window."""
    none = F.array().cast("array<struct<start:int,length:int>>")
    head = lambda t: len(START) + F.length(escape(t["role"])) + 1
    span = lambda a, t: F.struct((a["at"] + head(t)).alias("start"), F.length(t["text"]).alias("length"))
    step = lambda a, t: F.struct(
        (a["at"] + head(t) + F.length(t["text"]) + len(END) + 1).alias("at"),
        F.when((t["role"] == "assistant") & ~t["repeated"], F.concat(a["spans"], F.array(span(a, t)))).otherwise(a["spans"]).alias("spans"),
    )
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda a: a["spans"])


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from formatted windows.

    Returns per window its new turns (role, text) and the texts under the loss
    mask, both unescaped."""
    body = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda x: x != "")
    body = F.slice(body, F.col("n_repeated") + 1, F.size(body))
    parse = lambda x: F.struct(
        unescape(F.substring_index(x, "\n", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "\n") + 1, F.length(x) - F.instr(x, "\n") - len(END) - 1)).alias("text"),
    )
    lost = F.transform("loss", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", F.transform(body, parse).alias("turns"), lost.alias("loss_texts"), F.length("formatted").alias("n_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its windows hold."""
    parts = F.struct("window", "turns", "loss_texts")
    whole = read_windows(windows).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(parts)).alias("parts"), F.sum("n_chars").alias("formatted_chars")
    )
    turns = F.flatten(F.transform("parts", lambda p: p["turns"]))
    lost = F.array_join(F.flatten(F.transform("parts", lambda p: p["loss_texts"])), "")
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return whole.select("conv_id", turns.alias("turns"), lost.alias("lost"), "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("lost").cast("long").alias("loss_chars"),
        F.sha2(F.col("lost").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
