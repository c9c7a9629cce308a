"""Chat conversations as training windows of a token budget.

Every turn is marked by control strings. Prefix sums of turn tokens cut a conversation
between turns; each window after the first repeats the system turn and the latest history
that fits. Only assistant text that appears for the first time is a training target. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escaped(text: Column) -> Column:
    """No `<|` is left: a backslash more goes between `<` and `|` where there are only backslashes."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 128, chars_per_token: int = 4) -> DataFrame:
    """Windows of conversations: conv_id, window, text, repeated (leading turns shown before) and loss.

    `turns` needs conv_id, turn, role and text. A turn has a token per `chars_per_token` characters,
    template included. New turns fill half the budget, so a window exceeds it only by a very long
    turn; turns are never cut. `history` tokens at most are repeated besides the system turn, which
    is a leading turn of that role. `loss` lists the code points (from 0, end exclusive) of new
    assistant texts. NULL text or role is empty; rows with a NULL conv_id are one conversation;
    turns that repeat a number follow by role and text. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), escaped(text).alias("body"))
    size = F.ceil((F.length("head") + F.length("body") + len(END)) / chars_per_token)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    rows = rows.withColumns({"place": F.row_number().over(order), "tokens": size})
    rows = rows.withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
    rows = rows.withColumn("window", F.floor(F.col("before") / (budget // 2)))
    rows = rows.withColumn("opens", F.coalesce(F.lag("window").over(order) != F.col("window"), F.lit(True)))

    # From the end of a conversation backwards, the last window opened is the one after this turn's.
    backwards = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    opened = F.when(F.col("opens"), F.struct("window", "before"))
    rows = rows.withColumn("later", F.last(opened, True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("next", F.when(F.col("opens") | (F.col("later.window") != F.col("window")), F.col("later")))
    system = F.when((F.col("place") == 1) & (F.col("role") == "system"), F.struct("head", "body"))
    rows = rows.withColumn("system", F.when(F.col("opens") & (F.col("place") > 1), F.first(system).over(order)))

    def shown(window: Column, part: int, head: Column, body: Column, target: Column) -> Column:
        return F.struct(window.alias("window"), F.lit(part).alias("part"), F.col("place"), head.alias("head"),
                        body.alias("body"), target.alias("target"))

    own = shown(F.col("window"), 2, F.col("head"), F.col("body"), F.col("role") == "assistant")
    repeats = (F.col("next.before") - F.col("before") <= history) & ~((F.col("place") == 1) & (F.col("role") == "system"))
    again = F.when(repeats, shown(F.col("next.window"), 1, F.col("head"), F.col("body"), F.lit(False)))
    kept = F.when(F.col("system").isNotNull(), shown(F.col("window"), 0, F.col("system.head"), F.col("system.body"), F.lit(False)))
    parts = rows.select("conv_id", F.explode(F.array_compact(F.array(own, again, kept))).alias("shown"))
    windows = parts.groupBy("conv_id", F.col("shown.window").alias("window")).agg(
        F.array_sort(F.collect_list(F.struct("shown.part", "shown.place", "shown.head", "shown.body", "shown.target"))).alias("turns"))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("spans")),
        lambda seen, t: F.struct(
            (seen["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.when(t["target"], F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(t["head"])).alias("first"),
                (seen["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"))))).otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    return windows.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["part"] < 2)).alias("repeated"), spans.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Each conversation as its windows tell it: n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.

    turns_sha256 is over role, line feed, text, line feed of every turn; loss_sha256 over the
    masked-in text. Both are unescaped.
    """
    turns = F.split("text", r"<\|im_end\|>\n", -1)
    new = F.slice(turns, F.col("repeated") + 1, F.size(turns) - 1 - F.col("repeated"))

    def told(turn: Column) -> Column:
        role = F.replace(F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1), F.lit(LINE), F.lit("\n"))
        return F.concat(unescaped(role), F.lit("\n"), unescaped(F.substr(turn, F.locate("\n", turn) + 1)), F.lit("\n"))

    masked = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["first"] + 1, s["end"] - s["first"])))
    parts = windows.select("conv_id", F.length("text").alias("chars"), F.size(new).alias("n"), F.struct(
        "window", F.array_join(F.transform(new, told), "").alias("told"), F.array_join(masked, "").alias("loss")).alias("part"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    told_text, loss = F.array_join("parts.told", ""), F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(told_text, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(turns: DataFrame, folder: str) -> DataFrame:
    """Write the windows of all conversations under `folder` and read the conversations back."""
    return read_windows(stored(chat_windows(turns), f"{folder}/windows"))
