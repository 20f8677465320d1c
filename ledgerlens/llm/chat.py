"""Chat training examples: conversations formatted in windows of a token budget.

Prefix sums of the turns' tokens lay a conversation on a line, which is cut into cells of half the room that the
budget leaves beside the system turn. The turns that start in one cell are a window's new turns. A window
repeats the system turn and, as far as the budget and ``history`` allow, the turns before its new ones. Only
new assistant turns are targets, so each is learnt once, with what was said before it in view.

A turn's window follows from its own prefix sum, so no task goes through a whole conversation. The turns that a
window repeats lie in at most two cells before it, where an equality join finds them.

Windows are written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` for each turn. A text can't
end its turn or start another: ``<|`` gets a backslash in between, and ``<\\|`` one more, which reading takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.turns import before_piece, joined_digests, ordered_turns
from ledgerlens.session import checkpointed_job

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that a turn's marks and role take.
MARKS = 5
#: About what subword vocabularies make one token: up to five letters, up to three digits, or a sign.
TOKEN = r"\p{L}\p{M}*(?:\p{L}\p{M}*){0,4}|\p{N}{1,3}|[^\s\p{L}\p{N}\p{M}]"


def escaped(text: Column) -> Column:
    """The text without control strings; :func:`unescaped` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN))


def turn_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """From rows (conv, place, piece, role, tokens) to (conv, window, place, repeated): the turns of each window.

    Windows are numbered upwards with gaps. A turn longer than a cell has a window of its own.
    """
    here = Window.partitionBy("conv", "piece").orderBy("place")
    pieces = turns.groupBy("conv", "piece").agg(F.sum("tokens").alias("tokens"), F.min_by(F.struct("place", "role", "tokens"), "place").alias("top")).checkpoint()
    opening = pieces.groupBy("conv").agg(F.min("top").alias("top"))
    system = opening.where("top.role = 'system'").select("conv", F.col("top.place").alias("system"), F.col("top.tokens").alias("held"))
    room = F.greatest(F.lit(budget) - F.coalesce("held", F.lit(0)), F.lit(budget // 4))
    laid = (
        turns.withColumn("upto", F.sum("tokens").over(here)).join(before_piece(pieces, "tokens", "earlier"), ["conv", "piece"])
        .join(system, "conv", "left").where("system is null or place > system")
        .withColumns({"begins": F.col("earlier") + F.col("upto") - F.col("tokens") - F.coalesce("held", F.lit(0)), "stride": F.floor(room / 2), "room": room})
        .withColumn("cell", F.expr("begins div stride"))
        .withColumn("window", F.col("cell") * 2 + (F.col("tokens") > F.col("stride")).cast("long"))
        .select("conv", "place", "tokens", "begins", "cell", "window", "stride", "room").checkpoint()
    )
    windows = laid.groupBy("conv", "window").agg(
        F.min("begins").alias("begin"), F.sum("tokens").alias("new"), F.first("stride").alias("stride"), F.first("room").alias("room")
    ).withColumn("reach", F.greatest(F.least(F.lit(history), F.col("stride"), F.col("room") - F.col("new")), F.lit(0)))
    behind = windows.where("begin > 0 and reach > 0").withColumn("start", F.greatest(F.col("begin") - F.col("reach"), F.lit(0)))
    cells = F.expr("sequence(start div stride, (begin - 1) div stride)")
    repeated = (
        behind.select("conv", "window", "start", "begin", F.explode(cells).alias("cell"))
        .join(laid.select("conv", "cell", "place", "begins"), ["conv", "cell"]).where("begins >= start and begins < begin")
    )
    # A conversation of only a system turn has one window with nothing else.
    retained = system.join(windows, "conv", "left").select(
        "conv", F.coalesce("window", F.lit(0)).alias("window"), F.col("system").alias("place"), F.coalesce(F.col("begin") > 0, F.lit(False)).alias("repeated")
    )
    own = laid.select("conv", "window", "place", F.lit(False).alias("repeated"))
    return own.unionByName(repeated.select("conv", "window", "place", F.lit(True).alias("repeated"))).unionByName(retained)


@checkpointed_job
def chat_windows(turns: DataFrame, *, budget: int = 2048, history: int = 512, tokens=estimated_tokens) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text).

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``text``, ``targets`` (start, from 0, and length in characters of
    every stretch to learn), ``repeated`` (how many turns at its start stand in an earlier window) and ``tokens``.
    ``tokens`` is also the function that counts a text's tokens, by default an estimate; roles and marks count as 5.

    A window has at most ``budget`` tokens unless one turn has more than half of it or the system turn more than three
    quarters; no text is cut. Null roles and texts count as empty. Null turns come first; turns of equal number are ordered by
    role and text, and repeated rows stay. Rows without a conversation id form one conversation. Other columns are ignored.
    """
    rows = ordered_turns(turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")}))
    counted = rows.select("conv", "place", "piece", "role", (tokens(F.col("text")) + MARKS).cast("long").alias("tokens")).checkpoint()
    members = turn_windows(counted, budget, history)
    body = escaped(F.col("text"))
    # Line breaks and marks in a role are percent-encoded.
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    turn = F.struct(
        "place", head.alias("head"), body.alias("body"), "repeated", (~F.col("repeated") & (F.col("role") == "assistant")).alias("target"), "tokens",
    )
    joined = members.join(rows.select("place", "role", "text"), "place").join(counted.select("place", "tokens"), "place")
    # A window's turns are bounded by its budget, however long the conversation is.
    windows = joined.groupBy("conv", "window").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    state = "struct<at:int, targets:array<struct<start:int, length:int>>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().alias("targets")).cast(state)

    def place(done: Column, t: Column) -> Column:
        start, length = done["at"] + F.length(t["head"]), F.length(t["body"])
        found = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"), F.when(t["target"], F.concat(done["targets"], found)).otherwise(done["targets"]).alias("targets")
        ).cast(state)

    return windows.select(
        F.col("conv.id").alias("conv_id"), "window",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.aggregate("t", begin, place)["targets"].alias("targets"),
        F.size(F.filter("t", lambda t: t["repeated"])).alias("repeated"),
        F.aggregate("t", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("tokens"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns of formatted windows, each once: (conv_id, window, step, role, text)."""
    parts = F.slice(F.split("text", r"<\|im_start\|>", -1), F.col("repeated") + 2, F.lit((1 << 31) - 1))
    role = F.substring_index("part", "\n", 1)
    text = F.substring("part", F.length(role) + 2, F.length("part") - F.length(role) - 1 - len(END))
    return windows.select("conv_id", "window", F.posexplode(parts).alias("step", "part")).select(
        "conv_id", "window", "step", F.url_decode(role).alias("role"), unescaped(text).alias("text")
    )


def read_targets(windows: DataFrame) -> DataFrame:
    """The texts to learn: (conv_id, window, step, text)."""
    return windows.select("conv_id", "window", "text", F.posexplode("targets").alias("step", "s")).select(
        "conv_id", "window", "step", unescaped(F.substring("text", F.col("s.start") + 1, F.col("s.length"))).alias("text")
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows hold when they are read back.

    ``n_turns``; ``turns_sha256`` of role, line break, text and line break of every turn; ``loss_chars`` and
    ``loss_sha256`` of the texts to learn put together; ``formatted_chars`` of all windows.
    """
    windows = chat_windows(turns).checkpoint()
    read = read_turns(windows).select(
        "conv_id", "window", "step", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turns_sha256"), F.lit("").alias("loss_sha256"), F.lit(1).alias("turn")
    )
    learnt = read_targets(windows).select("conv_id", "window", "step", F.lit("").alias("turns_sha256"), F.col("text").alias("loss_sha256"), F.lit(0).alias("turn"))
    parts = read.unionByName(learnt)
    counts = parts.groupBy("conv_id").agg(F.sum("turn").alias("n_turns"), F.sum(F.length("loss_sha256")).cast("long").alias("loss_chars"))
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    digests = joined_digests(parts, "conv_id", ["window", "step"], ["turns_sha256", "loss_sha256"])
    same = lambda right: F.col("d.conv_id").eqNullSafe(F.col(f"{right}.conv_id"))
    return digests.alias("d").join(counts.alias("c"), same("c")).join(sizes.alias("s"), same("s")).select(
        "d.conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    )
