"""Repairing the roles of chat turns at least cost, and rendering the result.

A conversation may open with a system turn and then alternates between user and assistant, ending with the assistant.
Dynamic programming over the states of that rule chooses, turn by turn, between keeping or changing a role, merging
the turn into the one before, and inserting an empty turn. Conversations may span any number of partitions: each part
is first reduced to the costs between its possible first and last states, and the cheapest way through all parts fixes
the states at their borders.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.rows import checkpointed

START, SYSTEM, USER, ASSISTANT = "start", "system", "user", "assistant"
STATES = (START, SYSTEM, USER, ASSISTANT)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
# Costs of one repair each. A turn without a known role takes any role at the cost of naming it.
NAME, MERGE, INSERT, RELABEL = 1, 2, 3, 5
TURN, END = "<|{}|>\n", "<|end|>\n"
FAR = 10**12


def _steps() -> dict[str | None, dict[tuple[str, str], tuple[int, str, str | None]]]:
    """By role and (state before, state after): cost, action and the role of an empty turn put in before."""
    steps: dict = {}
    for role in (SYSTEM, USER, ASSISTANT, None):
        best: dict = {}
        for before in STATES:
            for after in STATES[1:]:
                change = 0 if role == after else NAME if role is None else RELABEL
                kind = "keep" if role == after else "relabel"
                ways = [(change, kind, None)] if after in NEXT[before] else []
                ways += [(INSERT + change, kind, empty) for empty in NEXT[before] if after in NEXT[empty]]
                ways += [(MERGE + change, "merge", None)] if before == after else []
                if ways:
                    best[before, after] = min(ways, key=lambda way: way[0])
        steps[role] = best
    return steps


STEPS = _steps()
# Empty turns that end a conversation properly.
CLOSING = {START: (), ASSISTANT: (), USER: (ASSISTANT,), SYSTEM: (USER, ASSISTANT)}


def cheapest(roles: list[str | None], first: str) -> list[dict[str, tuple[int, str]]]:
    """For each turn the least cost of every state after it, and the state before that leads there."""
    costs, table = {first: 0}, []
    for role in roles:
        reached: dict[str, tuple[int, str]] = {}
        for (before, after), (cost, _, _) in STEPS[role].items():
            total = costs.get(before, FAR) + cost
            if total < reached.get(after, (FAR, ""))[0]:
                reached[after] = (total, before)
        table.append(reached)
        costs = {state: cost for state, (cost, _) in reached.items()}
    return table


def states_between(roles: list[str | None], first: str, last: str | None) -> list[str]:
    """The states after each turn on the cheapest way from ``first`` to ``last`` (null: to a proper end)."""
    table = cheapest(roles, first)
    if last is None:
        last = min(table[-1], key=lambda state: table[-1][state][0] + INSERT * len(CLOSING[state]))
    states = [last]
    for reached in reversed(table[1:]):
        states.append(reached[states[-1]][1])
    return states[::-1]


def borders(parts: list[dict[str, dict[str, int]]]) -> list[str]:
    """The states after each but the last part on the cheapest way through a conversation cut into ``parts``."""
    ways = {START: (0, [])}
    for part in parts:
        reached: dict[str, tuple[int, list[str]]] = {}
        for before, (cost, path) in ways.items():
            for after, more in part[before].items():
                if cost + more < reached.get(after, (FAR,))[0]:
                    reached[after] = (cost + more, [*path, after])
        ways = reached
    return min(ways.items(), key=lambda way: way[1][0] + INSERT * len(CLOSING[way[0]]))[1][1][:-1]


def conversation_parts(keys: list) -> list[tuple[int, int]]:
    """[start, end) of each run of equal keys."""
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
    return [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def whole_conversations(batches):
    """The rows, in lists of batches that end where a conversation does; only the last conversation is held back."""
    held, key = [], None
    for batch in (batch for batch in batches if batch.num_rows):
        keys = batch["key"].to_pylist()
        last, _ = conversation_parts(keys)[-1]
        if held and (last or keys[0] != key):
            yield [*held, batch.slice(0, last)]
            held = []
        elif last:
            yield [batch.slice(0, last)]
        held.append(batch.slice(last))
        key = keys[-1]
    if held:
        yield held


def repair_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``turns`` with ``repaired_role``, ``action`` (keep, relabel or merge), ``rendered`` and ``piece``.

    The ``rendered`` texts of a conversation, joined in the order of ``piece``, are the repaired chat with inserted
    empty turns and end marks. Turns are ordered by ``turn`` (nulls last), then role and text. Roles are compared in
    lower case without outer blanks; unknown and null roles fit any turn. Null texts are empty, turns without a
    conversation id are one conversation, and repeated turns are merged like any others. Existing columns of the four
    names are replaced.
    """
    spark = turns.sparkSession
    known = F.lower(F.trim(F.col(role)))
    rows = turns.drop("repaired_role", "action", "rendered", "piece").select(
        F.struct("*").alias("row"), F.col(conversation).cast("string").alias("key"),
        F.when(known.isin(SYSTEM, USER, ASSISTANT), known).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
        F.col(turn).isNull().alias("last"), F.col(turn).alias("turn"), F.xxhash64(text).alias("hash"),
        F.monotonically_increasing_id().alias("id"),
    )
    order = ["key", "last", "turn", "role", "hash", "id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("last", "turn", "hash", "id")
    # The borders between partitions must stay where they are for the second pass.
    ordered = checkpointed(ordered.withColumn("piece", F.monotonically_increasing_id()))

    def reduce(batches):
        keys, roles, first = [], [], None
        for batch in batches:
            keys += batch["key"].to_pylist()
            roles += batch["role"].to_pylist()
            first = batch["piece"][0].as_py() if first is None and batch.num_rows else first
        parts = conversation_parts(keys)
        for a, b in dict.fromkeys([*parts[:1], *parts[-1:]]):
            costs = [(s, after, cost) for s in STATES for after, (cost, _) in cheapest(roles[a:b], s)[-1].items()]
            before, after, cost = zip(*costs, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + a] * len(cost)), pa.array([keys[a]] * len(cost), pa.string()), pa.array(before), pa.array(after), pa.array(cost, pa.int64())],
                names=["piece", "key", "before", "after", "cost"],
            )

    # At most two parts per partition come to the driver.
    costs: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
    thin = ordered.select("key", "role", "piece")
    for row in thin.mapInArrow(reduce, "piece long, key string, before string, after string, cost long").collect():
        costs[row.key][row.piece][row.before][row.after] = row.cost
    fixed = {}
    for parts in (sorted(p.items()) for p in costs.values() if len(p) > 1):
        states = [START, *borders([part for _, part in parts]), None]
        fixed |= {piece: (states[i], states[i + 1]) for i, (piece, _) in enumerate(parts)}
    shared = spark.sparkContext.broadcast(fixed)

    def render(batches):
        for table in whole_conversations(batches):
            yield from rendered(table)

    def rendered(table):
        keys = [key for batch in table for key in batch["key"].to_pylist()]
        roles = [r for batch in table for r in batch["role"].to_pylist()]
        pieces = [p for batch in table for p in batch["piece"].to_pylist()]
        new_roles, actions, heads, tails = [], [], [], []
        for a, b in conversation_parts(keys):
            state, last = shared.value.get(pieces[a], (START, None))
            for at, after in enumerate(states_between(roles[a:b], state, last), a):
                _, action, empty = STEPS[roles[at]][state, after]
                head = "\n" if action == "merge" else ("" if state == START else END)
                head += TURN.format(empty) + END if empty else ""
                heads.append(head + (TURN.format(after) if action != "merge" else ""))
                new_roles.append(after), actions.append(action), tails.append("")
                state = after
            if last is None:
                tails[-1] = END + "".join(TURN.format(empty) + END for empty in CLOSING[state])
        at = 0
        for batch in table:
            some = slice(at, at + batch.num_rows)
            at = some.stop
            chat = [h + t + e for h, t, e in zip(heads[some], batch["text"].to_pylist(), tails[some], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(new_roles[some], pa.string()), pa.array(actions[some], pa.string()), pa.array(chat, pa.string()), batch["piece"]],
                names=["row", "repaired_role", "action", "rendered", "piece"],
            )

    row_type = ordered.schema["row"].dataType.simpleString()
    repaired = ordered.mapInArrow(render, f"row {row_type}, repaired_role string, action string, rendered string, piece long")
    return repaired.select("row.*", "repaired_role", "action", "rendered", "piece")
