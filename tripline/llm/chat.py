"""Conversations as training texts: budgeted windows of whole turns with a loss mask.

Prefix sums of turn lengths decide where a conversation is divided. Each window opens with the
conversation's system turn, repeats some of the turns before it as context, and goes on with new
turns. Only new assistant texts are targets, so every target is learned once.

A turn is written ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Texts can't forge
these marks: a backslash goes into every ``<|`` they hold, and comes out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"

# Sizes in tokens, estimated from the text: up to eight letters of an alphabet, three digits or sixteen blanks
# make a token, and any other sign is one, as are those of scripts without spaces. The marks of a turn count as four.
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
_TOKEN = r"[\p{IsLatin}\p{IsGreek}\p{IsCyrillic}]{1,8}|\p{N}{1,3}|\s{2,16}|\S"
_MARK_TOKENS = 4


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _unescaped_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def _window_starts(turns: Column, budget: Column) -> Column:
    """Indexes of the turns that begin a window: a turn that would exceed the budget begins the next.

    ``before`` is the sum of all earlier turns, so a window's size is a difference of two sums.
    """
    start = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).cast("long").alias("base"))

    def step(state: Column, turn: Column) -> Column:
        opens = (turn["upto"] - state["base"] > budget) & (turn["before"] > state["base"])
        return F.struct(
            F.when(opens, F.array_append(state["starts"], turn["place"])).otherwise(state["starts"])
            .alias("starts"), F.when(opens, turn["before"]).otherwise(state["base"]).alias("base"))

    return F.aggregate(turns, start, step, lambda state: state["starts"])


def _targets(turns: Column) -> Column:
    """Start (from 0) and length of each new assistant text within the formatted window."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        text_at = state["at"] + len(TURN_START) + F.length(turn["role"]) + 1
        span = F.struct(text_at.alias("start"), F.length(turn["text"]).alias("length"))
        return F.struct(
            (text_at + F.length(turn["text"]) + len(TURN_END)).alias("at"),
            F.when(turn["target"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def conversation_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS,
                         history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``formatted``, ``repeated`` and ``targets``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by
    number, NULL first, then by role and text; repeated rows stay separate turns. A NULL role or text
    is empty, and rows with a NULL ``conv_id`` form one conversation. ``repeated`` counts the leading
    turns that an earlier window already had: the system turn, if the conversation opens with one, and
    up to ``history_tokens`` of whole turns. A turn that alone exceeds the budget has its own window.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    tokens = (F.regexp_count(text, F.lit(_TOKEN)) + _MARK_TOKENS).cast("long")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role_name", "plain")
    rows = (turns.select("conv_id", "turn", role.alias("role_name"), text.alias("plain"), tokens.alias("tokens"))
            .select("conv_id", F.row_number().over(in_order).alias("number"), "role_name", "plain", "tokens",
                    F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto")))
    turn = F.struct((F.col("number") - 1).alias("place"), _escaped_role(F.col("role_name")).alias("role"),
                    escaped(F.col("plain")).alias("text"), (F.col("upto") - F.col("tokens")).alias("before"),
                    "upto", (F.col("role_name") == TARGET_ROLE).alias("target"),
                    (F.col("role_name") == SYSTEM_ROLE).alias("system"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    lead = F.when(F.col("turns")[0]["system"], 1).otherwise(0)
    lead_tokens = F.when(F.col("turns")[0]["system"], F.col("turns")[0]["upto"]).otherwise(0)
    budget = F.greatest(F.lit(window_tokens - history_tokens) - lead_tokens, F.lit(1))
    # A turn has its marks at least, so only so many turns fit into the history.
    most_repeated = history_tokens // _MARK_TOKENS

    def window(first: Column, number: Column) -> Column:
        """The turns that a window repeats, then those it adds."""
        oldest = F.greatest(F.col("lead"), first - most_repeated)
        base = F.get("turns", first)["before"]
        recent = F.filter(F.slice("turns", oldest + 1, F.greatest(first - oldest, F.lit(0))),
                          lambda turn: base - turn["before"] <= history_tokens)
        earlier = F.when(number > 0, F.concat(F.slice("turns", 1, F.col("lead")), recent)).otherwise(
            F.slice("turns", 1, 0))
        end = F.coalesce(F.get("starts", number + 1), F.size("turns"))
        return F.struct(F.transform(earlier, lambda turn: turn.withField("target", F.lit(False))).alias("earlier"),
                        F.slice("turns", first + 1, end - first).alias("fresh"))

    # Windows are cut out before they become rows, so that no row carries more than its own turns.
    chosen = (whole.withColumn("lead", lead).withColumn("starts", _window_starts(F.col("turns"), budget))
              .select("conv_id", F.posexplode(F.transform("starts", window)).alias("window", "cut"))
              .select("conv_id", "window", F.size("cut.earlier").alias("repeated"),
                      F.concat("cut.earlier", "cut.fresh").alias("shown")))
    written = F.array_join(F.transform("shown", lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END))), "")
    return chosen.select("conv_id", "window", written.alias("formatted"), "repeated",
                         _targets(F.col("shown")).alias("targets"))


def new_turns(formatted: Column, repeated: Column) -> Column:
    """Role and text of the turns that a window adds, read from its formatted text."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    added = F.slice(pieces, repeated + 1, F.size(pieces) - 1 - repeated)
    return F.transform(added, lambda piece: F.struct(
        _unescaped_role(F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text")))


def target_texts(formatted: Column, targets: Column) -> Column:
    """The texts under a window's loss mask."""
    return F.transform(targets, lambda span: unescaped(
        F.substr(formatted, span["start"] + 1, span["length"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up what can be read back from the windows of each.

    ``turns_sha256`` covers each turn's role and text, ``loss_sha256`` all texts under the loss mask,
    and ``formatted_chars`` counts the characters of all windows.
    """
    windows = conversation_windows(turns).select(
        "conv_id", "window", F.length("formatted").alias("chars"),
        new_turns(F.col("formatted"), F.col("repeated")).alias("turns"),
        F.array_join(target_texts(F.col("formatted"), F.col("targets")), "").alias("loss"))
    whole = windows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("windows"),
        F.sum("chars").alias("formatted_chars"))
    read = whole.select("conv_id", "formatted_chars", F.flatten("windows.turns").alias("turns"),
                        F.array_join("windows.loss", "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss"), 256).alias("loss_sha256"), "formatted_chars")
