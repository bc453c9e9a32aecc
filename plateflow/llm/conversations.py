"""Repair of the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then one or more user/assistant
pairs, with no blank, repeated or cut-off turn. Each turn becomes one letter for its role and fault,
so a conversation is a short word. All words are read from their ends as one automaton: words that
end alike share their nodes, and nodes from which every repair costs the same are one node. The
cost to go and the best next edit are worked out once per node and grammar state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.scratch import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5

#: Letter of a turn that has to go; other turns have their role's initial, a capital if cut off.
UNUSABLE = "x"
#: Grammar states are the initials of the last role, "" at the start: which role may follow.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES, ENDS = tuple(FOLLOWING), ("", "a")
ROLES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 60
_SPACE = " \t\n\v\f\r"
_BLOCK = 4096


def _next_role(state: str) -> str:
    """The role that a new or changed turn gets after ``state``."""
    return FOLLOWING[state][-1]


def _with_inserts(best: dict[str, tuple[int, str, str]]) -> dict[str, tuple[int, str, str]]:
    """Let every state also add a turn and go on from the state it leads to."""
    for _ in STATES:
        best = {s: min(best[s], (INSERT_COST + best[_next_role(s)][0], INSERT, _next_role(s))) for s in STATES}
    return best


@lru_cache(maxsize=1 << 16)
def _node(letter: str, ahead: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[str, str], ...]]:
    """The node that reads ``letter`` and goes on to a node with costs ``ahead``, one per state.

    Returns the least cost, each state's cost above it, and each state's ``(edit, next state)``.
    As only differences between costs matter, few nodes exist however many conversations there are.
    """
    ahead_of = dict(zip(STATES, ahead))
    role, cut_off = letter.lower(), CUT_OFF_COST * letter.isupper()
    best = {}
    for state in STATES:
        edits = [(DELETE_COST + ahead_of[state], DELETE, state)]
        if letter != UNUSABLE:
            if role in FOLLOWING[state]:
                edits.append((cut_off + ahead_of[role], KEEP, role))
            new = _next_role(state)
            edits.append((cut_off + REROLE_COST + ahead_of[new], REROLE, new))
        best[state] = min(edits)  # equal costs: the edit whose letter comes first
    best = _with_inserts(best)
    least = min(cost for cost, _, _ in best.values())
    return (least, tuple(best[s][0] - least for s in STATES), tuple(best[s][1:] for s in STATES))


def _end_node() -> tuple[int, tuple[int, ...], tuple[tuple[str, str], ...]]:
    best = _with_inserts({s: (0 if s in ENDS else _NEVER, "", s) for s in STATES})
    return 0, tuple(best[s][0] for s in STATES), tuple(best[s][1:] for s in STATES)


class CheapestEdits:
    """Cost and edits of conversations given as words spelt backwards, best in sorted order.

    Only the nodes of the current word are kept; the next word goes on from the part they share.
    """

    def __init__(self) -> None:
        self.word, self.nodes, self.costs = "", [_end_node()], [0]
        self.found = self._read()

    def __call__(self, word: str) -> tuple[int, str]:
        """``(cost, edits)``, one letter per turn and per added turn.

        Among equally cheap edits those first in the alphabet are taken. A state and an edit's letter fix
        the next state, so taking the first letter at each step is enough.
        """
        if word != self.word:
            shared = len(commonprefix([word, self.word]))
            del self.nodes[shared + 1:], self.costs[shared + 1:]
            for letter in word[shared:]:
                self.nodes.append(_node(letter, self.nodes[-1][1]))
                self.costs.append(self.costs[-1] + self.nodes[-1][0])
            self.word, self.found = word, self._read()
        return self.found

    def _read(self) -> tuple[int, str]:
        at, state, edits = len(self.nodes) - 1, "", []
        while True:
            edit, state = self.nodes[at][2][STATES.index(state)]
            if not edit:
                return self.costs[-1] + self.nodes[-1][1][0], "".join(edits)
            edits.append(edit)
            at -= edit != INSERT


def _add_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits_of = CheapestEdits()
    for batch in batches:
        found = [edits_of(word) for word in batch.column("backwards").to_pylist()]
        kept = batch.drop_columns(["backwards"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([cost for cost, _ in found], pa.int64()),
                                          pa.array([edits for _, edits in found], pa.string())],
                                         [*kept.schema.names, "cost", "audit"])


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns that repairs need; turns are in order by ``turn, role, digest``."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and its repair.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. ``gaps`` counts
    numbers missing between the first and last turn; each turn counts for the first fault it has:
    no text, role and text of an earlier turn, no ``.``, ``!`` or ``?`` at the end. ``illegal`` counts
    neighbours whose roles may not follow each other. ``audit`` has the cheapest edits in order: K keeps
    a turn, R gives it the other role, D deletes it, I inserts an empty one.

    Turns without number come first; those with the same number are ordered by role, then by a digest
    of their text, and repeated rows are repeated turns. Null roles and texts count as one space. A null
    ``conv_id`` is a conversation of its own. An empty table gives an empty result.
    """
    trimmed = F.rtrim("text", F.lit(_SPACE))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest", "copy")
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE)
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    # only digests and flags are moved here, not texts
    rows = (_ordered(turns).select("conv_id", "turn", "role", "digest", F.right(trimmed, F.lit(1)).alias("ending"))
            .repartition("conv_id").withColumn("copy", F.row_number().over(seen))
            .select("*", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"),
                    F.row_number().over(order).alias("place"),
                    F.lag(F.left("role", F.lit(1))).over(order).alias("before"), F.lag("turn").over(order).alias("turn_before"))
            .withColumn("letter", letter))
    count = lambda condition: F.count(F.when(condition, 1))
    faults = [count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    illegal = count(~F.concat("before", "initial").isin("su", "ua", "au"))
    turns_seen = count(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
    # letters are joined in blocks first, so a long conversation never lies in memory turn by turn
    blocks = (rows.groupBy("conv_id", F.expr(f"place div {_BLOCK}").alias("block"))
              .agg(F.expr("listagg(letter, '') within group (order by place desc)").alias("part"),
                   F.min("turn").alias("first"), F.max("turn").alias("last"), turns_seen.alias("turns"),
                   illegal.alias("illegal"), *faults))
    words = (blocks.groupBy("conv_id")
             .agg(F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
                  *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
                  F.expr("listagg(part, '') within group (order by block desc)").alias("backwards")))
    words = saved(words, "conversation-words")
    # sorted by their ends, words that end alike follow each other; conv_id splits very common words
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema if f.name != "backwards")
    return (words.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards", "conv_id")
            .mapInArrow(_add_edits, f"{fields}, cost long, audit string"))


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, state, place = "", 0, "", 0
    for batch in batches:
        taken, texts, roles, places, edits = [], [], [], [], []

        def put(row: int, text: int | None, role: str, edit: str) -> None:
            nonlocal state, place
            state, place = role[:1], place + 1
            for values, value in zip((taken, texts, roles, places, edits), (row, text, role, place, edit)):
                values.append(value)

        for row, (new_audit, role) in enumerate(zip(batch.column("audit").to_pylist(), batch.column("role").to_pylist())):
            if new_audit is not None:
                audit, at, state, place = new_audit, 0, "", 0
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    put(row, row, role if edit == KEEP else ROLES[_next_role(state)], edit)
            while audit[at:at + 1] == INSERT:
                put(row, None, ROLES[_next_role(state)], INSERT)
                at += 1
        text = batch.column("text").take(pa.array(texts, pa.int64())).fill_null("")
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(taken, pa.int64())), pa.array(places, pa.int64()),
             pa.array(edits, pa.string()), pa.array(roles, pa.string()), text],
            ["conv_id", "place", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns left and added when ``repairs``, as :func:`plan_repairs` gives them, are carried out.

    Returns ``conv_id, place, edit, role, text``. Each conversation lies in one partition, in order, and is
    read as a stream behind its list of edits; no task holds a whole conversation's texts.
    """
    kind = repairs.schema["conv_id"].dataType.simpleString()
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    both = repairs.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_apply_edits, f"conv_id {kind}, place long, edit string, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running, owner = None, None

    def out(ids: list, sums: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(sums, pa.string())], ["conv_id", "sha256"])

    for batch in batches:
        ids, sums = [], []
        places, roles, texts = (batch.column(c).to_pylist() for c in ("place", "role", "text"))
        for row, (place, role, text) in enumerate(zip(places, roles, texts)):
            if place == 1:
                if running is not None:
                    ids.append(owner)
                    sums.append(running.hexdigest())
                running, owner = hashlib.sha256(), batch.column("conv_id").slice(row, 1)
            running.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        if ids:
            yield out(ids, sums)
    if running is not None:
        yield out([owner], [running.hexdigest()])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, straight from :func:`repaired_turns`.

    Conversations of which no turn is left have no row.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")
