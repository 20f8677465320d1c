"""Repair the structure of conversations at least cost, by depth-first branch and bound.

A repaired conversation is empty or has an optional system turn and then user and assistant turns in
turn, ending with an assistant. Every turn is kept, given another role or deleted, and turns without text may be
inserted. Of the cheapest ways the one whose audit, the edits' initials in order, comes first in ASCII is taken.

A search node is a number of turns dealt with and the last role put out. Open nodes lie on a stack. A
branch ends when its cost and the least that the remaining turns must cost exceed the best whole answer so
far, or when a cheaper or earlier way to the same node is known; what is left at the end is proved the best.

Long conversations are searched in pieces of bounded length, for every role a piece can start and end with. The
pieces' answers are then chained, which gives the same result as one search: two ways to a node never have equal
cost while one audit begins with the other, so the better way to a node stays better whatever follows.
"""

from __future__ import annotations

from functools import cache, lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.turns import ordered_turns
from ledgerlens.session import checkpointed_job

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
EDITS = "struct<cost:bigint, pieces:array<struct<piece:bigint, audit:string>>>"

#: The last role put out: none yet, system, user, assistant. A conversation may end with none or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}


@cache
def _choices(turn: str, last: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (edit, cost, last role afterwards).

    A turn is its role's initial, in upper case if its text is cut off, or ``-`` if it must go.
    """
    out = [("D", DELETE, last)]
    if turn != "-":
        cut = TRUNCATED * turn.isupper()
        out += [("R", REROLE + cut, _given(last))]
        kept = NEXT.get(turn.lower(), {}).get(last)
        out += [("K", cut, kept)] if kept is not None else []
    return out


def _given(last: int) -> int:
    """The role that a turn with a free role gets after ``last``."""
    return NEXT["a" if last == USER else "u"][last]


def suffix_bounds(turns: str, ends: tuple[int, ...], final: bool) -> list[list[float]]:
    """For every place and last role, a cost below which the turns from there on can't be repaired."""
    bounds = [[0.0 if last in ends else inf for last in range(4)]]
    for turn in [*reversed(turns), None][: len(turns) + 1]:
        here = bounds[-1]
        if final or len(bounds) > 1:
            for _ in range(2):  # no way inserts more than two turns in a row
                here[:] = [min(here[last], INSERT + here[_given(last)]) for last in range(4)]
        if turn is not None:
            bounds.append([min(cost + here[then] for _, cost, then in _choices(turn, last)) for last in range(4)])
    return bounds[::-1]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int, ends: tuple[int, ...], final: bool) -> tuple[int, str] | None:
    """The least cost and its first audit that lead from one last role to one of ``ends``, or None.

    Turns are inserted before other turns, and after the last one only if the conversation ends here (``final``).
    """
    bounds = suffix_bounds(turns, ends, final)
    best: tuple[int, str] | None = None
    known: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")] if bounds[0][start] < inf else []
    while stack:
        at, last, cost, audit = stack.pop()
        if best and (cost + bounds[at][last], audit) > best:
            continue
        if (at, last) in known and known[at, last] <= (cost, audit):
            continue
        known[at, last] = cost, audit
        if at == len(turns) and last in ends:
            best = cost, audit  # no worse than the one before, which would have ended this branch
        branches = [(at + 1, then, cost + c, audit + edit) for edit, c, then in _choices(turns[at], last)] if at < len(turns) else []
        if at < len(turns) or final:
            branches.append((at, _given(last), cost + INSERT, audit + "I"))
        # The most promising branch is looked at first.
        stack += sorted((b for b in branches if bounds[b[0]][b[1]] < inf), key=lambda b: (b[2] + bounds[b[0]][b[1]], b[3]), reverse=True)
    return best


def _piece_answers(turns: str, first: bool, final: bool) -> list[dict]:
    starts = (NONE,) if first else range(4)
    ends = [(NONE, ASSISTANT)] if final else [(k,) for k in range(4)]
    found = [(s, e[-1], cheapest_edits(turns, s, e, final)) for s in starts for e in ends]
    return [{"start": s, "end": e, "cost": a[0], "audit": a[1]} for s, e, a in found if a]


def _answers():
    """Column function: (turns, first, final) of a piece to its cheapest edits for each start and end."""

    @F.arrow_udf("array<struct<start:int, end:int, cost:bigint, audit:string>>")
    def of(turns: pa.Array, first: pa.Array, final: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        return pa.array([_piece_answers(*x) for x in zip(turns.to_pylist(), first.to_pylist(), final.to_pylist(), strict=True)], kind)

    return of


def chained(pieces: list[list[dict]]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of the best way through all pieces, and the start and audit that it takes in each."""
    ways = {NONE: (0, 0, None)}  # by last role: cost, place among the ways by audit, and the way itself
    for answers in pieces:
        options = [
            (ways[a["start"]][0] + a["cost"], ways[a["start"]][1], a["audit"], a["end"], (ways[a["start"]][2], a["start"], a["audit"]))
            for a in answers if a["start"] in ways
        ]
        reached: dict[int, tuple] = {}
        for option in sorted(options, key=lambda o: o[:3]):
            reached.setdefault(option[3], option)
        in_order = sorted(reached.values(), key=lambda o: o[1:3])
        ways = {o[3]: (o[0], k, o[4]) for k, o in enumerate(in_order)}
    (cost, _, way), = ways.values()
    taken = []
    while way:
        way, start, audit = way
        taken.append((start, audit))
    return cost, taken[::-1]


def with_roles(turns: str, start: int, audit: str) -> str:
    """The audit with ``R`` and ``I`` in lower case where they give the assistant's role."""
    out, last, at = "", start, 0
    for edit in audit:
        if edit == "K":
            last = NEXT[turns[at].lower()][last]
        elif edit != "D":
            last = _given(last)
        out += edit.lower() if edit in "RI" and last == ASSISTANT else edit
        at += edit != "I"
    return out


def _chain():
    """Column function: a conversation's pieces in order, with their answers, to its cost and the edits of each piece."""

    @F.arrow_udf(EDITS)
    def of(conversations: pa.Array) -> pa.Array:
        out = []
        for pieces in conversations.to_pylist():
            cost, taken = chained([p["answers"] for p in pieces])
            edits = [{"piece": p["piece"], "audit": with_roles(p["turns"], *way)} for p, way in zip(pieces, taken, strict=True)]
            out.append({"cost": cost, "pieces": edits})
        return pa.array(out, pa.struct([("cost", pa.int64()), ("pieces", pa.list_(pa.struct([("piece", pa.int64()), ("audit", pa.string())])))]))

    return of


def with_faults(rows: DataFrame) -> DataFrame:
    """Of ordered turns all but the texts, with ``initial`` of the role, ``fault`` (or null) and ``mark`` for the search.

    The first that applies counts: ``blank`` without a visible character, ``duplicate`` of an earlier turn's role and
    text, ``truncated`` if the last visible character is none of ``.!?``.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    small = rows.select("conv", "turn", "place", "piece", "role", F.md5("text").alias("digest"), last.alias("last"))
    # Only turns that repeat take part in the join, whose sides can be split where one turn repeats very often.
    same = ["conv", "role", "digest"]
    repeated = small.groupBy(same).agg(F.min("place").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("original"), "duplicate")
        .when(~F.col("last").isin(*".!?"), "truncated")
    )
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
    known = F.when(initial.isin(*"sua"), initial).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return (
        small.join(repeated, same, "left").withColumn("fault", fault)
        .select("conv", "turn", "place", "piece", initial.alias("initial"), "fault", mark.alias("mark"))
    )


def _joined(rows: Column, field: str) -> Column:
    return F.array_join(F.transform(rows, lambda x: x[field]), "")


@checkpointed_job
def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows (conv_id, turn, role, text).

    The first result has a row per conversation: ``conv_id``, ``gaps`` (numbers missing between its first and last turn),
    how many turns are ``blank``, ``duplicate`` or ``truncated``, ``illegal`` (neighbouring roles that may not follow
    each other), the repair's ``cost`` and its ``audit`` (K kept, R other role, D deleted, I inserted). The second has the
    repaired turns: ``conv_id``, ``place`` and ``step`` (which order them), ``role``, ``text`` and ``edit``.

    Keeping a turn costs nothing, another role 1, deleting 2, inserting 5; a truncated turn that stays costs 5 more.
    Blank and repeated turns must go. A null role or text counts as one space, null turns come first, turns of equal
    number are ordered by role and text, and rows without a conversation id form one conversation. Roles are told by their first letter.
    A conversation that loses all its turns has no repaired turns. Other columns are ignored, and no input gives two empty results.
    """
    filled = turns.withColumns({c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")})
    rows = ordered_turns(filled)
    marked = with_faults(rows).checkpoint()

    listed = F.array_sort(F.collect_list(F.struct("place", "initial", "mark")))
    whole = Window.partitionBy("conv")
    pieces = marked.groupBy("conv", "piece").agg(listed.alias("rows")).select(
        "conv", "piece", F.col("rows.place").alias("places"), _joined(F.col("rows"), "mark").alias("turns"), _joined(F.col("rows"), "initial").alias("initials"),
        (F.col("piece") == F.min("piece").over(whole)).alias("first"), (F.col("piece") == F.max("piece").over(whole)).alias("final"),
        F.lag(F.right(_joined(F.col("rows"), "initial"), F.lit(1)), 1, "").over(whole.orderBy("piece")).alias("before"),
    )
    solved = pieces.withColumn("answers", _answers()("turns", "first", "final")).checkpoint()
    conversations = solved.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("piece", "turns", "answers"))).alias("pieces"))
    edits = conversations.select("conv", _chain()("pieces").alias("e")).select("conv", "e.*").checkpoint()

    roles = F.concat("before", "initials")
    pairs = F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    illegal = solved.groupBy("conv").agg(F.sum(pairs).alias("illegal"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    audit = F.upper(_joined(F.col("pieces"), "audit"))
    summary = (
        marked.groupBy("conv").agg(gaps, count("blank"), count("duplicate"), count("truncated"))
        .join(illegal, "conv").join(edits, "conv")
        .select(F.col("conv.id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"))
    )

    # Each turn's edits: what is inserted before it, its own, and after the last turn what is inserted there.
    own = F.regexp_extract_all("audit", F.lit("[Ii]*[DKRr](?:[Ii]+$)?"), F.lit(0))
    steps = (
        edits.select("conv", F.inline("pieces")).join(solved.select("conv", "piece", "places"), ["conv", "piece"])
        .select(F.inline(F.arrays_zip(F.col("places").alias("place"), own.alias("edits"))))
        .select("place", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit not in ('', 'D')")
    )
    edit = F.col("edit")
    role = F.when(edit == "K", F.col("role")).when(edit == F.upper(edit), "user").otherwise("assistant")
    repaired = rows.join(steps, "place").select(
        F.col("conv.id").alias("conv_id"), "place", "step", role.alias("role"),
        F.when(F.upper(edit) == "I", "").otherwise(F.col("text")).alias("text"), F.upper(edit).alias("edit"),
    )
    return summary, repaired
