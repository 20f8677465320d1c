"""Conversation repair, against a search through all ways and on rows with nulls and ties."""

from __future__ import annotations

import itertools
import random
import re
import time

import pytest

from ledgerlens.llm.repair import ASSISTANT, NONE, _piece_answers, chained, cheapest_edits, repair_conversations, with_roles

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_repair(turns: str) -> tuple[int, str]:
    """The least (cost, audit), one turn after another, over all role sequences that can still be completed."""
    legal_start = re.compile(r"(s?(ua)*u?)?")
    ways = {"": (0, "")}
    state = lambda roles: roles if roles in ("", "s") else roles[-1]

    def put(into, roles, cost, audit):
        if legal_start.fullmatch(roles) and (state(roles) not in into or (cost, audit) < into[state(roles)][:2]):
            into[state(roles)] = (cost, audit)
            return True

    def inserted(ways):
        for _ in range(3):
            for last, (cost, audit) in list(ways.items()):
                for new in "ua":
                    before = {"u": "u", "a": "ua"}.get(last, last)
                    put(ways, before + new, cost + 5, audit + "I")
        return ways

    for t in turns:
        after: dict = {}
        for last, (cost, audit) in inserted(ways).items():
            before = {"u": "u", "a": "ua"}.get(last, last)
            put(after, before, cost + 2, audit + "D")
            if t != "-":
                cut = 5 * t.isupper()
                put(after, before + t.lower(), cost + cut, audit + "K")
                for new in "ua":
                    put(after, before + new, cost + cut + 1, audit + "R")
        ways = after
    return min(v for k, v in inserted(ways).items() if k in ("", "a"))


def test_search_finds_the_cheapest_repair():
    some = ["".join(t) for n in range(5) for t in itertools.product("suaxUA-", repeat=n)]
    rng = random.Random(1)
    some += ["".join(rng.choice("suaUA-x") for _ in range(rng.randrange(5, 60))) for _ in range(300)]
    for turns in some:
        assert cheapest_edits(turns, NONE, (NONE, ASSISTANT), True) == plain_repair(turns), turns


def test_pieces_chain_to_the_same_repair():
    rng = random.Random(2)
    for _ in range(300):
        turns = "".join(rng.choice("suaUA-x") for _ in range(rng.randrange(2, 40)))
        cuts = [0, *sorted(rng.sample(range(1, len(turns)), min(3, len(turns) - 1))), len(turns)]
        parts = [turns[a:b] for a, b in itertools.pairwise(cuts)]
        cost, taken = chained([_piece_answers(p, k == 0, k == len(parts) - 1) for k, p in enumerate(parts)])
        assert (cost, "".join(audit for _, audit in taken)) == plain_repair(turns), turns


@pytest.mark.parametrize("kinds", ["ua", "u", "suaxUA-", "UA", "xX-", "aU"])
def test_a_full_piece_is_searched_in_short_time(kinds):
    rng = random.Random(3)
    turns = "".join(rng.choice(kinds) for _ in range(1024))
    began = time.process_time()
    _piece_answers(turns, False, False)
    assert time.process_time() - began < 10


def test_roles_of_given_and_inserted_turns():
    assert with_roles("uu", NONE, "KIKI") == "KiKi" and with_roles("xsx", NONE, "RDR") == "RDr"


def conversation(rows) -> str:
    return "\n".join(f"{r.role}:{r.text}" for r in sorted(rows, key=lambda r: (r.place, r.step)))


def test_odd_rows(spark):
    # Made-up turns.
    rows = [
        (1, 2, "assistant", "Yes.", "x"), (1, 1, "user", "Is it?", "x"), (1, 5, "user", "Sure? \n", None), (1, 5, "user", "Sure? \n", None),
        (2, None, "user", None, None), (2, 0, None, "Who?", None), (2, 1, "assistant", "no end", None),
        (None, 0, "system", "Be kind.", ""), (None, 1, "user", "Hi.", ""), (None, 2, "assistant", "Hello!", ""),
        (3, 0, "user", "", ""), (3, None, "user", "\t", ""),
    ]
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: tuple(r)[1:] for r in summary.collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 4, "KKDD"), 2: (0, 1, 0, 1, 2, 6, "DDD"), None: (0, 0, 0, 0, 0, 0, "KKK"), 3: (0, 2, 0, 0, 1, 4, "DD"),
    }
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r.conv_id, []).append(r)
    assert {k: conversation(v) for k, v in texts.items()} == {
        1: "user:Is it?\nassistant:Yes.", None: "system:Be kind.\nuser:Hi.\nassistant:Hello!",
    }
    assert [x.count() for x in repair_conversations(spark.createDataFrame([], SCHEMA))] == [0, 0]


def test_a_long_conversation_is_repaired_in_pieces(spark):
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant", "system", "tool"]) for _ in range(3000)]
    rows = [(7, k, role, f"text {k}{rng.choice(['.', '.', ''])}", None) for k, role in enumerate(roles)]
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    marks = "".join({"tool": "x"}.get(r[2], r[2][0]) if r[3][-1] == "." else {"tool": "X"}.get(r[2], r[2][0].upper()) for r in rows)
    (found,) = summary.collect()
    assert (found.cost, found.audit) == plain_repair(marks)
    out = sorted(repaired.collect(), key=lambda r: (r.place, r.step))
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in out))
    assert [r.text for r in out if r.edit != "I"] == [r[3] for r, e in zip(rows, found.audit.replace("I", ""), strict=True) if e != "D"]
