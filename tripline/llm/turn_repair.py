"""Repair conversations with as few edits as possible, so that user and assistant take turns.

Turns are kept, given another role, deleted or inserted. A repaired conversation is empty, or an optional
system turn and then pairs of a user and an assistant turn, so four states describe any point in it. What a
stretch of turns costs between two states is a small table, and tables of neighbouring stretches add up.

A conversation is repaired by divide and conquer: costs from its start and costs to its end meet in the
middle, the cheapest state there is fixed, and both halves are repaired on their own. That needs no
table of all turns. Turns are spread over tasks by range, so a very long conversation lies in several;
the same tables, two a task at most, tell where its stretches meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.lineage import materialized

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FINAL = (START, ASSISTANT)
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}

# Cheapest way between two states: its cost and its edits.
Way = tuple[int, str]
END_OF_CONVERSATION = "end"


def _insertions(state: int) -> Iterator[tuple[int, Way]]:
    """States that can be reached by inserting turns; more than two never pay."""
    for inserted in range(3):
        yield state, (INSERT_COST * inserted, INSERT * inserted)
        state = AFTER[NEXT_ROLE[state]]


@lru_cache(maxsize=None)
def ways_over(initial: str, fault: str | None) -> dict[int, dict[int, Way]]:
    """The best way over one turn between all states, insertions before it included."""
    ways: dict[int, dict[int, Way]] = {}
    for start in STATES:
        found: dict[int, Way] = {}
        for state, (cost, edits) in _insertions(start):
            if initial == END_OF_CONVERSATION:
                options = [(state, 0, "")] if state in FINAL else []
            else:
                options = [(state, DELETE_COST, DELETE)]
                if fault not in (BLANK, DUPLICATE):
                    stays = TRUNCATED_COST if fault == TRUNCATED else 0
                    expected = NEXT_ROLE[state]
                    options.append((AFTER[expected], stays + REROLE_COST, REROLE))
                    if initial == expected[0]:
                        options.append((AFTER[expected], stays, KEEP))
                    if initial == "s" and state == START:
                        options.append((SYSTEM, stays, KEEP))
            for end, more, edit in options:
                way = cost + more, edits + edit
                found[end] = min(found.get(end, way), way)
        ways[start] = found
    return ways


Turn = tuple[str, str | None]
Ranked = dict[int, tuple[int, int]]


def forward(turns: list[Turn], start: Ranked, first: int, last: int) -> Ranked:
    """Cost of reaching every state after ``turns[first:last]``, and its rank among them by edits.

    The edits themselves aren't kept: of two ways, the one whose edits sort first is known from the
    ranks before the turn and the edits at it.
    """
    costs = start
    for turn in turns[first:last]:
        found: dict[int, tuple[int, int, str]] = {}
        ways = ways_over(*turn)
        for state, (cost, rank) in costs.items():
            for end, (more, edits) in ways[state].items():
                way = cost + more, rank, edits
                found[end] = min(found.get(end, way), way)
        order = sorted({way[1:] for way in found.values()})
        costs = {end: (way[0], order.index(way[1:])) for end, way in found.items()}
    return costs


def backward(turns: list[Turn], end: int, first: int, last: int) -> dict[int, int]:
    """Cost of reaching ``end`` from every state over ``turns[first:last]``."""
    costs = {end: 0}
    for turn in reversed(turns[first:last]):
        ways = ways_over(*turn)
        costs = {state: min(sums) for state in STATES
                 if (sums := [more + costs[after] for after, (more, _) in ways[state].items() if after in costs])}
    return costs


def best_crossing(before: Ranked, after: dict[int, int]) -> int:
    """The state in the middle of the cheapest way; of equally cheap ones, that whose edits sort first."""
    return min((before[state][0] + after[state], before[state][1], state) for state in before.keys() & after.keys())[2]


def edits_between(turns: list[Turn], start: int, end: int) -> Iterator[tuple[int, str]]:
    """State before every turn and the edits at it, on the cheapest way from ``start`` to ``end``."""
    open_parts = [(0, len(turns), start, end)]
    while open_parts:
        first, last, start, end = open_parts.pop()
        if last - first == 1:
            yield start, ways_over(*turns[first])[start][end][1]
        elif last > first:
            middle = (first + last) // 2
            crossing = best_crossing(forward(turns, {start: (0, 0)}, first, middle), backward(turns, end, middle, last))
            open_parts += (middle, last, crossing, end), (first, middle, start, crossing)


@lru_cache(maxsize=None)
def closing(state: int) -> Way:
    """The best way to end a conversation in ``state``: at most some insertions."""
    return min(ways_over(END_OF_CONVERSATION, None)[state].values())


def meeting_states(stretches: list[dict[int, Ranked]]) -> list[int]:
    """The states before, between and after the stretches of one conversation.

    A stretch has the ranked costs of all states after it, for every state before it.
    """
    to_end = [{state: closing(state)[0] for state in STATES}]
    for stretch in reversed(stretches[1:]):
        to_end.insert(0, {start: min(cost + to_end[0][end] for end, (cost, _) in costs.items())
                          for start, costs in stretch.items()})
    states = [START]
    for stretch, after in zip(stretches, to_end):
        states.append(best_crossing(stretch[states[-1]], after))
    return states


def _ordered(conversations: DataFrame) -> DataFrame:
    """Turns with their faults, each task holding a range of them in order; ``task`` numbers the ranges."""
    turns = conversations.select("conv_id", "turn", *[F.coalesce(column, F.lit(" ")).alias(column) for column in ("role", "text")])
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    faults = turns.withColumn("fault", F.when(written == "", BLANK).when(earlier > 1, DUPLICATE)
                              .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return materialized(faults.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
                        .sortWithinPartitions("conv_id", "turn", "role", "text")
                        .withColumn("task", F.spark_partition_id()))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Table]]:
    """The conversations of a task, one after another."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        first = 0
        for row, conv_id in enumerate(ids):
            before = ids[row - 1] if row else waiting[-1]["conv_id"][-1].as_py() if waiting else conv_id
            if conv_id != before:
                waiting.append(batch.slice(first, row - first))
                yield before, pa.Table.from_batches(waiting)
                waiting, first = [], row
        if first < len(ids):
            waiting.append(batch.slice(first))
    if waiting:
        yield waiting[-1]["conv_id"][-1].as_py(), pa.Table.from_batches(waiting)


def _turns(rows: pa.Table) -> list[Turn]:
    return [(role[:1], fault) for role, fault in zip(rows["role"].to_pylist(), rows["fault"].to_pylist())]


def _split_conversations(ordered: DataFrame) -> dict[tuple[object, int], tuple[int, int, bool]]:
    """For conversations in several tasks: the states around each task's stretch, and whether it is the last.

    Only the first and the last conversation of a task can go on in another, so the driver gets two
    small tables a task.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for place, (_, rows) in enumerate(_conversations(batches)):
            found = rows
            if not place:
                yield stretch(rows)
        if found is not None and place:
            yield stretch(found)

    def stretch(rows: pa.Table) -> pa.RecordBatch:
        turns = _turns(rows)
        costs = [[forward(turns, {start: (0, 0)}, 0, len(turns)).get(end) for end in STATES] for start in STATES]
        flat = [[number for way in row for number in way or (-1, -1)] for row in costs]
        return pa.RecordBatch.from_arrays(
            [rows["conv_id"][:1].combine_chunks(), rows["task"][:1].combine_chunks(), pa.array([flat], pa.list_(pa.list_(pa.int64())))],
            ["conv_id", "task", "costs"])

    kind = ordered.schema["conv_id"].dataType.simpleString()
    rows = (ordered.select("conv_id", "task", "role", "fault")
            .mapInArrow(edges, f"conv_id {kind}, task int, costs array<array<long>>").collect())
    conversations: dict[object, list] = {}
    for row in sorted(rows, key=lambda row: row["task"]):
        conversations.setdefault(row["conv_id"], []).append(row)
    states = {}
    for conv_id, parts in conversations.items():
        if len(parts) > 1:
            tables = [{start: {end: (costs[2 * end], costs[2 * end + 1]) for end in STATES if costs[2 * end] >= 0}
                       for start, costs in enumerate(part["costs"])} for part in parts]
            met = meeting_states(tables)
            for part, start, end in zip(parts, met, met[1:]):
                states[conv_id, part["task"]] = start, end, part is parts[-1]
    return states


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, one row each; of equal ones the first by letter.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with
    ``edit`` K, R or I are the repaired conversation, in the order of ``place``; D marks deleted turns.
    ``role`` and ``text`` are the repaired ones (``role`` NULL where deleted), ``old_role``, ``turn`` and
    ``fault`` those found, and ``cost`` what the edit costs.

    Blank turns and repeats of an earlier turn must go; turns that end without a full stop, question or
    exclamation mark may stay at a cost. Turns are taken by ``turn``, NULL first, then by role and text.
    A NULL role or text counts as one space. An empty table gives no rows.
    """
    ordered = _ordered(conversations)
    split = _split_conversations(ordered)
    kind = {field.name: field.dataType.simpleString() for field in ordered.schema}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for conv_id, rows in _conversations(batches):
            turns, task = _turns(rows), rows["task"][0].as_py()
            state, end, is_last = split.get((conv_id, task), (START, None, True))
            if end is None:
                end = meeting_states([{START: forward(turns, {START: (0, 0)}, 0, len(turns))}])[-1]
            edits = []
            for row, (state, ways) in enumerate(edits_between(turns, state, end)):
                for edit in ways:
                    role = None if edit == DELETE else NEXT_ROLE[state]
                    if edit == KEEP and turns[row][0] == "s":
                        role, state = "system", SYSTEM
                    elif role:
                        state = AFTER[role]
                    edits.append((edit, role, None if edit == INSERT else row))
            for edit in closing(end)[1] if is_last else "":
                edits.append((edit, NEXT_ROLE[end], None))
                end = AFTER[NEXT_ROLE[end]]
            letters, roles, found = (list(column) for column in zip(*edits))
            taken = rows.take(pa.array(found, pa.int64()))
            old_roles = taken["role"].to_pylist()
            costs = [{KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
                     + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                     for edit, fault in zip(letters, taken["fault"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id] * len(edits), rows["conv_id"].type),
                 pa.array([(task << 33) + place + i for i in range(len(edits))], pa.int64()), pa.array(letters),
                 pa.array([old if edit == KEEP else new for edit, old, new in zip(letters, old_roles, roles)], pa.string()),
                 taken["text"].combine_chunks().fill_null(""), taken["turn"].combine_chunks(),
                 taken["role"].combine_chunks(), taken["fault"].combine_chunks(), pa.array(costs, pa.int64())],
                ["conv_id", "place", "edit", "role", "text", "turn", "old_role", "fault", "cost"])
            place += len(edits)

    return ordered.mapInArrow(repair, f"conv_id {kind['conv_id']}, place long, edit string, role string, text string, "
                                      f"turn {kind['turn']}, old_role string, fault string, cost long")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``conv_ids``, its edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles can't follow each other.
    A conversation without turns has zeros and empty texts.
    """
    edits = repaired_turns(conversations)
    in_order = F.sort_array(F.collect_list(F.struct("place", "edit", "role", "text", F.substring("old_role", 1, 1).alias("initial"))))
    reports = edits.groupBy("conv_id").agg(
        in_order.alias("edits"), F.sum("cost").alias("cost"),
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)])
    found = (reports.withColumn("initials", F.expr("transform(filter(edits, e -> e.initial is not null), e -> e.initial)"))
             .withColumn("pairs", F.expr("transform(slice(initials, 2, size(initials)), (next, i) -> concat(initials[i], next))")))
    repaired = F.expr("transform(filter(edits, e -> e.role is not null), e -> concat(e.role, ':', e.text))")
    counts = [F.coalesce(found[name].cast("long"), F.lit(0)).alias(name) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED)]
    illegal = F.size(F.filter("pairs", lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")
    ids = conv_ids.select("conv_id").distinct()
    return ids.join(found, ids["conv_id"].eqNullSafe(found["conv_id"]), "left").select(
        ids["conv_id"], *counts, F.coalesce(illegal, F.lit(0)).alias("illegal"),
        F.coalesce(found["cost"], F.lit(0)).alias("cost"),
        F.coalesce(F.array_join(F.col("edits.edit"), ""), F.lit("")).alias("audit"),
        F.sha2(F.coalesce(F.array_join(repaired, "\n"), F.lit("")), 256).alias("repaired_sha256"))
