"""Format conversations into training windows of bounded length.

Running sums of turn lengths cut each conversation into spans that begin and end
with a turn, each as long as fits. Lengths are counted in bytes: no tokenizer
gives more tokens than bytes, so no language overruns a window. A window holds the system turn, a limited number of earlier turns
for context, and the span's own turns. Only the span's own assistant turns are
under the loss mask, so that each is learnt once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Most tokens of new turns and of repeated turns in a window; the system turn comes on top.
SPAN_TOKENS = 6_144
HISTORY_TOKENS = 2_048
_END = "<|end|>\n"
#: Text that could pass for a control string, and what stands for it. The first comes first when escaping.
_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"), ("\n", "&#10;")]


def escape(text: Column, newlines: bool = False) -> Column:
    """Make control strings impossible in ``text``; ``unescape`` gives it back."""
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), _ESCAPES if newlines else _ESCAPES[:-1], text)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(_ESCAPES), text)


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|"), escape(role, newlines=True), F.lit("|>\n"))


def format_windows(conversations: DataFrame, span_tokens: int = SPAN_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """(conv_id, window, text, n_repeated, loss) from rows (conv_id, turn, role, text).

    A turn reads ``<|role|>``, a line break, its text and ``<|end|>``. The first
    ``n_repeated`` turns of a window were in an earlier one. ``loss`` lists the
    (start, end) code points of the span's own assistant texts. Every turn counts
    with all its bytes, marks included; only a turn longer than a span overruns
    it, in a window of its own. Turns are ordered by turn, role and text,
    nulls first, so repeated rows stay as turns. Null roles and texts count as
    empty. Rows without a conv_id are one conversation.
    """
    turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("cost", F.octet_length(F.concat(_head(F.col("role")), escape(F.col("text")), F.lit(_END))).cast("long"))
             .withColumn("start", F.sum("cost").over(so_far) - F.col("cost"))
             .withColumn("system", F.first(F.when(F.col("role") == "system", F.struct("start", "role", "text"))).over(so_far)))

    def cut(state: Column, t: Column) -> Column:
        full = t["start"] + t["cost"] - state["from"] > span_tokens
        return F.when(full & (t["start"] > state["from"]), F.struct(
            t["start"].alias("from"), F.concat(state["cuts"], F.array(t["start"])).alias("cuts"))).otherwise(state)

    # Only lengths are gathered per conversation, to find the turns that open a span.
    first = F.struct(F.lit(0).cast("long").alias("from"), F.array().cast("array<bigint>").alias("cuts"))
    cuts = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "cost"))).alias("turns")).select(
        F.col("conv_id").alias("cut_conv"), F.explode(F.aggregate("turns", first, cut)["cuts"]).alias("cut"))
    place = Window.partitionBy("conv_id").orderBy("start")
    turns = (turns.join(cuts, F.col("conv_id").eqNullSafe(F.col("cut_conv")) & (F.col("start") == F.col("cut")), "left")
             .withColumn("window", F.count("cut").over(place)))
    opens = F.col("cut").isNotNull()
    earlier = F.collect_list(F.struct("start", "role", "text")).over(place.rangeBetween(-history_tokens, -1))
    windows = turns.withColumn("history", F.when(opens, earlier)).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("start", "role", "text"))).alias("own"),
        F.first("history", ignorenulls=True).alias("history"), F.first("system").alias("system"))
    no_turns = F.array().cast("array<struct<start:bigint,role:string,text:string>>")
    history = F.filter(F.coalesce("history", no_turns), lambda t: F.col("system").isNull() | (t["start"] > 0))
    system = F.when(F.col("system").isNull() | (F.get("own", F.lit(0))["start"] == 0), no_turns).otherwise(F.array("system"))
    windows = windows.select("conv_id", "window", "own", F.concat(system, history).alias("repeated"))

    def add(state: Column, t: Column) -> Column:
        head = _head(t["role"])
        body = escape(t["text"])
        begin = state["at"] + F.length(head)
        end = begin + F.length(body)
        target = (t["role"] == "assistant") & (t["start"] >= F.get("own", F.lit(0))["start"])
        return F.struct(
            (end + len(_END)).alias("at"), F.concat(state["parts"], F.array(F.concat(head, body, F.lit(_END)))).alias("parts"),
            F.when(target, F.concat(state["loss"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(state["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    made = F.aggregate(F.concat("repeated", "own"), nothing, add, lambda s: F.struct(F.array_join(s["parts"], "").alias("text"), s["loss"].alias("loss")))
    return windows.select("conv_id", "window", F.size("repeated").alias("n_repeated"), F.inline(F.array(made))).select(
        "conv_id", "window", "text", "n_repeated", "loss")


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows say about each conversation, read from their text and masks alone.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars, loss_sha256 (of all text under the mask,
    unescaped) and formatted_chars.
    """
    own = F.slice(F.split("text", r"<\|end\|>\n", -1), F.col("n_repeated") + 1,
                  F.size(F.split("text", r"<\|end\|>\n", -1)) - 1 - F.col("n_repeated"))

    def plain(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.concat(unescape(F.substring(head, F.lit(3), F.length(head) - 4)), F.lit("\n"),
                        unescape(F.substring(part, F.length(head) + 2, F.length(part))), F.lit("\n"))

    targets = F.array_join(F.transform("loss", lambda m: unescape(F.substring(F.col("text"), m["start"] + 1, m["end"] - m["start"]))), "")
    read = windows.select("conv_id", "window", F.length("text").alias("chars"), F.size(own).alias("n"),
                          F.array_join(F.transform(own, plain), "").alias("turns"), targets.alias("targets"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"))
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                        F.length(F.array_join("w.targets", "")).cast("long").alias("loss_chars"),
                        F.sha2(F.array_join("w.targets", ""), 256).alias("loss_sha256"), "formatted_chars")
