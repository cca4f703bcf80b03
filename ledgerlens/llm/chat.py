"""Conversations as training windows of a bounded length, with DataFrame
functions only.

Running sums of turn lengths place whole turns in windows, each as full as it
can be.  Each window repeats the system turn and the last turns before it, a
question always with its answer where both fit; the loss mask covers every
assistant turn once, where it stands first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_counts import estimated_tokens

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows "<" or "[" in the control strings of this and other templates.
_CONTROL = r"(\||/?s>|/?SYS>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with an exclamation mark inside every control string (one more
    where there are some already), so that none is left."""
    return F.regexp_replace(text, r"([<\[])(!*)" + _CONTROL, "$1!$2$3")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<\[])!(!*)" + _CONTROL, "$1$2$3")


def turn_tokens(text: Column) -> Column:
    """About how many tokens a turn with this text has, its marks included."""
    return estimated_tokens(text) + 4


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of about ``budget`` tokens at most: ``conv_id``, ``window`` (from
    1), ``formatted``, ``repeated`` (turns at its start that stand in an earlier
    window too) and ``loss`` (start and length of the characters to learn).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A system turn
    that opens a conversation opens all its windows; up to ``history`` tokens of
    the turns before a window are repeated after it, and the turn before an
    answer whatever its length, as far as they fit.  Turns are never cut, so a
    turn that does not fit stands in a longer window with only what it repeats;
    a system turn leaves at least a quarter of ``budget``.  Turns are ordered
    by ``turn`` (nulls first), then role and text, and repeated rows are turns
    of their own.  Null roles and texts are empty; a null ``conv_id`` is a
    conversation like any other; an empty table gives no rows; other columns
    are ignored.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    placed = (filled.withColumn("tokens", turn_tokens(escaped(F.col("text"))))
              .withColumn("position", F.row_number().over(ordered))
              .withColumn("end", F.sum("tokens").over(so_far))
              .withColumn("opens", (F.col("position") == 1) & (F.col("role") == "system"))
              .withColumn("system", F.first(F.when(F.col("opens"), F.col("tokens")).otherwise(0)).over(so_far)))
    start, end, system = F.col("start"), F.col("end"), F.col("system")
    room = F.greatest(F.lit(budget) - system, F.lit(budget // 4))
    placed = placed.withColumn("start", end - F.col("tokens"))
    # Where a window would start whose first new turn is this one.
    nearby = conversation.orderBy("start").rangeBetween(-max(history, 1), -1)
    placed = placed.withColumn("nearby", F.collect_list("start").over(nearby)).withColumn("previous", F.lag("start").over(ordered))
    spare = F.when(F.col("tokens") <= room, F.least(F.lit(history), room - F.col("tokens"))).otherwise(history)
    recent = F.array_min(F.filter("nearby", lambda s: (s >= system) & (start - s <= spare)))
    question = F.when((F.col("role") == "assistant") & (F.col("previous") >= system) & (end - F.col("previous") <= room),
                      F.col("previous"))
    placed = placed.withColumn("since", F.least(start, recent, question)).drop("nearby", "previous")

    def fill(window: Column, turn: Column) -> Column:
        since = F.greatest(window["since"], turn["since"])
        cut = F.struct(turn["start"].alias("start"), since.alias("since"))
        begins = (turn["end"] - window["since"] > room) & (turn["start"] > system)
        return F.when(begins, F.struct(since.alias("since"), F.concat(window["cuts"], F.array(cut)).alias("cuts"))).otherwise(window)

    empty = F.struct(system.alias("since"), F.array().cast("array<struct<start:bigint,since:bigint>>").alias("cuts"))
    cuts = (placed.groupBy("conv_id").agg(F.max("system").alias("system"), F.sort_array(F.collect_list(F.struct("start", "end", "since"))).alias("turns"))
            .select("conv_id", F.explode(F.aggregate("turns", empty, fill)["cuts"]).alias("cut")))
    marks = F.array(F.struct(F.col("cut.start").alias("start"), F.lit(1).alias("begins"), F.lit(0).alias("reaches")),
                    F.struct(F.col("cut.since").alias("start"), F.lit(0).alias("begins"), F.lit(1).alias("reaches")))
    # A turn is new in the window that began last and repeated in those that reach back to it.
    passed = conversation.orderBy("start", "position").rowsBetween(Window.unboundedPreceding, 0)
    placed = (placed.unionByName(cuts.select("conv_id", F.inline(marks)), allowMissingColumns=True)
              .withColumns({c: (F.coalesce(F.sum(m).over(passed), F.lit(0)) + 1).cast("int") for c, m in (("own", "begins"), ("until", "reaches"))})
              .where("position is not null").withColumn("last", F.max("own").over(conversation)))
    windows = F.sequence(F.when(F.col("opens"), 1).otherwise(F.col("own")), F.when(F.col("opens"), F.col("last")).otherwise(F.col("until")))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    body = escaped(F.col("text"))
    spread = placed.select("conv_id", "position", "own", "role", head.alias("head"), body.alias("body"),
                           F.explode(windows).alias("window"))
    before = Window.partitionBy("conv_id", "window").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    piece = F.concat("head", "body", F.lit(END))
    offset = F.sum(F.length(piece)).over(before) - F.length("body") - len(END)
    learned = (F.col("role") == "assistant") & (F.col("own") == F.col("window"))
    pieces = spread.select(
        "conv_id", "window", (F.col("own") != F.col("window")).cast("int").alias("again"),
        F.struct("position", piece.alias("piece"),
                 F.when(learned, F.struct(offset.alias("start"), F.length("body").alias("length"))).alias("loss")).alias("p"))
    return (pieces.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("p")).alias("p"), F.sum("again").alias("repeated"))
            .select("conv_id", "window", F.array_join(F.col("p.piece"), "").alias("formatted"), "repeated",
                    F.array_compact(F.col("p.loss")).alias("loss")))


def read_windows(windows: DataFrame) -> DataFrame:
    """What training sees in each window, read from its text and mask alone:
    ``turns`` (role and text of the turns that are not repeated) and ``learned``
    (the unescaped texts under the loss mask)."""
    pieces = F.split("formatted", r"<\|end\|>")
    own = F.slice(pieces, F.col("repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("repeated").cast("int"))

    def parsed(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(TURN) + 1, 1 << 30), r"<\|text\|>")
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    learned = F.transform("loss", lambda m: unescaped(F.substring(F.col("formatted"), m["start"] + 1, m["length"])))
    return windows.withColumn("turns", F.transform(own, parsed)).withColumn("learned", learned)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: ``n_turns``,
    ``turns_sha256`` (role and text of every turn, each followed by a line
    break), ``loss_chars`` and ``loss_sha256`` (all text under the loss mask)
    and ``formatted_chars``."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    texts = read_windows(windows).select(
        "conv_id", F.size("turns").alias("n"), F.length("formatted").alias("chars"),
        F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("w"))
    whole = texts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.sort_array(F.collect_list("w")).alias("w"))
    learned = F.array_join("w.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")
