"""Conversation repair against a plain search over edits. All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random

from plateflow.llm.conversations import CheapestEdits, conversation_digests, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"
_FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}


def _search(letters: str) -> tuple[int, str]:
    """Cheapest ``(cost, edits)`` by comparing whole edit lists, with up to two added turns in a row."""
    known: dict[tuple, tuple] = {}

    def best(i: int, state: str, added: int) -> tuple[float, str]:
        if (i, state, added) not in known:
            options = []
            if i == len(letters):
                if state in ("", "a"):
                    options.append((0, ""))
            else:
                letter = letters[i]
                options.append((2, "D", i + 1, state, 0))
                if letter != "x":
                    fine = 5 * letter.isupper()
                    options += [(fine, "K", i + 1, r, 0) for r in _FOLLOWING[state] if r == letter.lower()]
                    options += [(fine + 1, "R", i + 1, r, 0) for r in _FOLLOWING[state] if r != "s"]
            if added < 2:
                options += [(5, "I", i, r, added + 1) for r in _FOLLOWING[state] if r != "s"]
            totals = [(float("inf"), "")]
            for option in options:
                if len(option) == 2:
                    totals.append(option)
                else:
                    cost, edits = best(*option[2:])
                    totals.append((option[0] + cost, option[1] + edits))
            known[i, state, added] = min(totals)
        return known[i, state, added]
    return best(0, "", 0)


def test_edits_equal_a_search_over_all_short_words():
    edits_of = CheapestEdits()
    for n in range(5):
        for word in sorted("".join(w) for w in itertools.product("xsuaoSUAO", repeat=n)):
            assert edits_of(word) == _search(word[::-1]), word[::-1]
    rng = random.Random(1)
    for _ in range(300):
        word = "".join(rng.choice("xsuauauaoUA") for _ in range(rng.randint(5, 40)))
        assert edits_of(word) == _search(word[::-1])


def _plain(rows: list[tuple]) -> tuple:
    """Report of one conversation's ``(turn, role, text)`` rows, row by row."""
    space = " \t\n\v\f\r"
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, letters, faults = set(), "", [0, 0, 0]
    for _, role, text in rows:
        known = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not text.strip(space):
            faults[0] += 1
            known = "x"
        elif (role, text) in seen:
            faults[1] += 1
            known = "x"
        elif text.rstrip(space)[-1] not in ".!?":
            faults[2] += 1
            known = known.upper()
        letters += known
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = _search(letters)
    lines, state, left = [], "", list(rows)
    for edit in audit:
        _, role, text = left.pop(0) if edit != "I" else (None, "", "")
        if edit == "D":
            continue
        role = role if edit == "K" else {"u": "user", "a": "assistant"}[_FOLLOWING[state][-1]]
        state = role[0]
        lines.append(f"{role}:{text}")
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, illegal, cost, audit, "\n".join(lines))


def test_repairs_equal_a_plain_version(spark):
    rng = random.Random(5)
    texts = ["Hello.", "Where is it?", "cut off", "", " \n", None, "Fine! ", "çé…", "Done.\r\n", "x" * 70_000 + "."]
    conversations = {i: [(rng.choice([None, *range(8)]) if rng.random() < .2 else t,
                          rng.choice(["user", "assistant", "system", None, "tool", ""]) if rng.random() < .3
                          else ("user", "assistant")[t % 2], rng.choice(texts)) for t in range(rng.randint(1, 12))]
                     for i in range(200)}
    conversations[None] = [(0, "user", "Hi."), (1, "assistant", "Yes.")]
    long = {900: [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(9001)]}  # more than one block
    rows = [(i, *row, "k", 1) for i, turns in (conversations | long).items() for row in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = plan_repairs(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, repairs)).collect()}
    found = {r.conv_id: r for r in repairs.collect()}
    assert set(found) == {*conversations, *long}
    assert tuple(found.pop(900))[1:] == (0, 0, 0, 0, 0, 2, "K" * 9000 + "D")
    for i, plain in ((i, _plain(t)) for i, t in conversations.items()):
        assert tuple(found[i])[1:] == plain[:-1]
        assert digests.get(i) == (hashlib.sha256(plain[-1].encode()).hexdigest() if plain[-1] else None)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    repairs = plan_repairs(nothing)
    assert repairs.count() == 0 and repaired_turns(nothing, repairs).count() == 0
    assert conversation_digests(repaired_turns(nothing, repairs)).count() == 0
