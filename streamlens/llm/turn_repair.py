"""Repairing the order of speakers in conversations at the lowest cost.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Turns may be kept, given another role or deleted,
and empty turns inserted. Costs are summed from the end of a conversation backwards; the
edits that reach the lowest sum form a graph. Of all cheapest ways through it, the one whose
list of edits (the audit) comes first in the alphabet is taken: nodes are ranked by the first
1, 2, 4 ... edits of their best way on, each time by joining two ranks of half that length,
and the chosen way is read off pointers that double their reach in the same manner.

Conversations of any length pass: turns are streamed in order, never gathered.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Where a repaired conversation can stand: before its first turn, or after a turn of each role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
# The turn that may follow when it is chosen freely.
FOLLOWING = (USER, USER, ASSISTANT, USER)

# One letter for each turn: the initial of its role if a repaired conversation has that role, else FOREIGN;
# in upper case if the turn is cut off. FAULTY turns must go.
FAULTY, FOREIGN = "x", "o"

# Turns of equal number go by role, then by the digest of their text; of equal turns the later ones are repeats.
TURN_ORDER = ["turn", "role", "digest", "repeat"]
VISIBLE = r"[^ \t-\r]"

FOUND = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                   ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                      ("edit", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)


def cheapest_arcs(codes: str) -> tuple[int, list[list[tuple[str, int]]]]:
    """The lowest cost of a repair, and the edits (letter, next node) that keep to it from every node.

    Node ``4 * i + state`` stands before turn ``i``. The last node, after all of them, is the end.
    """
    count = len(codes)
    end = 4 * count + 4
    arcs: list[list[tuple[str, int]]] = [[] for _ in range(end + 1)]
    after = [0, float("inf"), float("inf"), 0]
    for i in range(count, -1, -1):
        options: list[list[tuple[float, str, int]]] = [[] for _ in range(4)]
        for state in range(4):
            if i == count:
                if state in (START, ASSISTANT):
                    options[state].append((0, "", end))
                continue
            options[state].append((DELETE_COST + after[state], DELETE, 4 * i + 4 + state))
            if codes[i] != FAULTY:
                cut = TRUNCATED_COST if codes[i].isupper() else 0
                role = " sua".find(codes[i].lower())
                if role == FOLLOWING[state] or (role == SYSTEM and state == START):
                    options[state].append((cut + after[role], KEEP, 4 * i + 4 + role))
                role = FOLLOWING[state]
                options[state].append((REROLE_COST + cut + after[role], REROLE, 4 * i + 4 + role))
        costs = [min((o[0] for o in each), default=float("inf")) for each in options]
        costs = [min(costs[state], INSERT_COST + min(costs[FOLLOWING[state]], INSERT_COST + costs[FOLLOWING[FOLLOWING[state]]]))
                 for state in range(4)]
        for state in range(4):
            options[state].append((INSERT_COST + costs[FOLLOWING[state]], INSERT, 4 * i + FOLLOWING[state]))
            arcs[4 * i + state] = [(edit, node) for cost, edit, node in options[state] if cost == costs[state]]
        after = costs
    return int(after[START]), arcs


def least_way(arcs: list[list[tuple[str, int]]]) -> str:
    """The edits from the first node to the last one, first in the alphabet among all ways.

    From a node, each edit leads to one node only, so its first arc in the alphabet starts its least way.
    """
    end = len(arcs) - 1
    first = [min(each, default=("", end)) for each in arcs]
    letters = np.array([ord(edit) if edit else 0 for edit, _ in first])
    rank = np.unique(letters, return_inverse=True)[1]
    pointers = [np.array([node for _, node in first])]
    while (pointers[-1] != end).any():
        ahead = pointers[-1]
        rank = np.unique(rank * len(arcs) + rank[ahead], return_inverse=True)[1]
        pointers.append(ahead[ahead])
    # Whole ways are ranked now, so the least arc of a node can be taken by letter and rank.
    chosen = np.array([min(((edit, rank[node], node) for edit, node in each), default=("", 0, end))[2] for each in arcs])
    pointers[0] = chosen
    way = np.zeros(1, np.int64)
    for level in range(len(pointers)):
        if level:
            pointers[level] = pointers[level - 1][pointers[level - 1]]
        way = np.concatenate([way, pointers[level][way]])
    return bytes(letters[way[way != end]].astype(np.uint8)).decode().rstrip("\0")


def repair(codes: str) -> tuple[int, str]:
    """The lowest cost of repairing turns given by their letters, and the edits in order."""
    cost, arcs = cheapest_arcs(codes)
    return cost, least_way(arcs)


short_repair = lru_cache(1 << 16)(repair)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with a ``digest`` of the text and the first ``fault`` of each turn.

    A turn is blank, a duplicate (its conversation has the same role and text before), truncated (it does not
    end in ``.``, ``!`` or ``?``) or sound (null). Null roles and texts count as one space.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    turns = turns.withColumn("repeat", earlier)
    return turns.withColumn("fault", F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("repeat"), "duplicate")
                            .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated"))


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, in turn order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *TURN_ORDER)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order; keeps one letter for each turn of the open conversation."""
    current, faults, initials, codes, numbers = None, Counter(), [], [], (0, -1, 0)

    def closed() -> tuple:
        letters, spoken = "".join(codes), "".join(initials)
        cost, audit = short_repair(letters) if len(letters) <= 64 else repair(letters)
        legal = spoken.count("su") + spoken.count("ua") + spoken.count("au")
        low, high, distinct = numbers
        return (*current, high - low + 1 - distinct, faults["blank"], faults["duplicate"], faults["truncated"],
                len(spoken) - 1 - legal, cost, audit)

    for batch in batches:
        rows = []
        for conv_id, turn, role, fault in columns(batch, "conv_id", "turn", "role", "fault"):
            if current != (conv_id,):
                if current:
                    rows.append(closed())
                current, faults, initials, codes, numbers = (conv_id,), Counter(), [], [], (0, -1, 0)
            initial = role[:1] if role[:1] in ("s", "u", "a") else FOREIGN
            initials.append(initial)
            faults[fault] += 1
            codes.append(FAULTY if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
            if turn is not None:
                low, last, distinct = numbers if numbers[2] else (turn, None, 0)
                numbers = (low, turn, distinct + (turn != last))
        yield as_batch(rows, FOUND)
    if current:
        yield as_batch([closed()], FOUND)


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that mend it.

    ``turns`` has ``conv_id`` and ``turn`` (long), ``role`` and ``text``. Returned are ``conv_id``; ``gaps``, the turn
    numbers missing between the first and the last; the turns that are ``blank``, ``duplicate`` or ``truncated``;
    ``illegal``, neighbouring turns that may not follow each other; ``cost``; and ``audit``, one letter per edit.
    Turns without a conversation form one of their own. No turns give no rows.
    """
    faults = with_faults(turns).drop("text")
    return in_order(faults).mapInArrow(
        _repairs, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of repaired conversations from turns in order, where each conversation begins with its audit."""
    audit, at, place, state, conv_id = "", 0, 0, START, None

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, state
        while audit[at:at + 1] == INSERT:
            state, at, place = FOLLOWING[state], at + 1, place + 1
            yield conv_id, place, ROLES[state], "", INSERT

    for batch in batches:
        rows = []
        for number, edits, role, text in columns(batch, "conv_id", "audit", "role", "text"):
            if edits is not None:
                audit, at, place, state, conv_id = edits, 0, 0, START, number
                rows += inserted()
                continue
            edit, at = audit[at], at + 1
            if edit != DELETE:
                state = SYSTEM if edit == KEEP and role[0] == "s" else FOLLOWING[state]
                place += 1
                rows.append((conv_id, place, role if edit == KEEP else ROLES[state], text, edit))
            rows += inserted()
        yield as_batch(rows, REPAIRED)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 1, ``role``, ``text`` and ``edit``.

    ``found`` holds the :func:`repairs` of the same turns. Each conversation is in one partition, in order.
    """
    texts = with_faults(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *TURN_ORDER, "text")
    heads = found.select("conv_id", "audit", *[F.lit(None).cast(texts.schema[c].dataType).alias(c)
                                               for c in [*TURN_ORDER, "text"]])
    rows = texts.unionByName(heads).withColumn("later", F.col("audit").isNull())
    return in_order(rows, "later").mapInArrow(_edited, "conv_id long, place long, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, hashlib.sha256()
    for batch in batches:
        rows = []
        for conv_id, place, role, text in columns(batch, "conv_id", "place", "role", "text"):
            if place == 1:
                if current:
                    rows.append((*current, digest.hexdigest()))
                current, digest = (conv_id,), hashlib.sha256()
            digest.update((f"{role}:{text}" if place == 1 else f"\n{role}:{text}").encode())
        yield as_batch(rows, DIGESTS)
    if current:
        yield as_batch([(*current, digest.hexdigest())], DIGESTS)


def repair_digests(turns: DataFrame, found: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) of each repaired conversation, one ``role:text`` line per turn.

    A conversation of which no turn is left has no row.
    """
    return repaired_turns(turns, found).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
