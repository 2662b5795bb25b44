"""Repair of conversations: the cheapest edits that make user and assistant take turns.

A repaired conversation is empty or an optional system turn and then pairs of a user and an
assistant turn. Blank and repeated turns must go. Which other edits are cheapest depends on
all turns up to the end, so the costs to the end are found from back to front (the Viterbi
algorithm), and the edits are then read off from front to back.

A conversation may be too long for one task. Turns are sorted over all partitions, and each
partition's piece is a chunk of its own. A chunk can't know the costs after it, so it starts
from a guess: that the conversation ends there. If the next chunk then reports other costs,
the chunk is worked on again. Only differences between costs decide on edits, and they soon
forget where they started; so a chunk is settled once the reported costs differ from those
it used by a constant at most, which nearly always takes one more pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# What a conversation ended with so far: nothing, a system, a user or an assistant turn. The
# next turn must be a user's or an assistant's, which leads to the state after it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "?sua"  # by state; the first stands for all other roles
# Costs of ending in each state.
AT_END = (0, 2 * INSERT, INSERT, 0)

FINE, TRUNCATED, UNWANTED = 0, 4, 8  # added to the state that a turn's role leads to

_NO_ID = -(1 << 63)
_SORTED = ["conv", "at", "a", "b"]
_EDGE = "part int, conv long, last int, codes binary"
_EDITS = "conv long, at long, a long, b long, edits string, role string, before string, after string, illegal long, cost long"


@cache
def step(costs: tuple[int, ...], code: int) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """Costs before a turn from those after it, less their minimum, and the edits from each state.

    Edits are their initials, the state after them and their cost. Of equally cheap edits the
    first in the alphabet is taken.
    """
    kind, role = code & ~3, code & 3
    extra = CUT_OFF if kind == TRUNCATED else 0

    def options(state: int) -> list[tuple[int, str, int, int]]:
        found = [(DELETE + costs[state], "D", state, DELETE)]
        if kind != UNWANTED:
            if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
                found.append((KEEP + extra + costs[role], "K", role, KEEP + extra))
            found.append((REROLE + extra + costs[NEXT[state]], "R", NEXT[state], REROLE + extra))
        return found

    direct = [min(options(s))[0] for s in range(4)]
    best = [min(direct[s], INSERT + direct[NEXT[s]], 2 * INSERT + direct[NEXT[NEXT[s]]]) for s in range(4)]

    def cheapest(state: int) -> tuple[str, int, int]:
        inserted = (INSERT + best[NEXT[state]], "I", NEXT[state], INSERT)
        _, edit, after, cost = min((o for o in [*options(state), inserted] if o[0] == best[state]), key=lambda o: o[1])
        if edit != "I":
            return edit, after, cost
        more, after, rest = cheapest(after)
        return edit + more, after, cost + rest

    return tuple(b - min(best) for b in best), tuple(cheapest(s) for s in range(4))


def costs_within(codes: bytes, costs: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before each turn and at the end, each less a constant."""
    out = [costs]
    for code in reversed(codes):
        out.append(step(out[-1], code)[0])
    return out[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each conversation of sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        conv = batch.column("conv").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(conv)) + 1).tolist(), len(conv)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column("conv")[0].as_py() != conv[a]:
                yield held[0].column("conv")[0].as_py(), pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield held[0].column("conv")[0].as_py(), pa.Table.from_batches(held)


def _codes(rows: pa.Table) -> bytes:
    return rows.column("code").to_numpy().astype(np.uint8).tobytes()


def _edges(turns: DataFrame) -> DataFrame:
    """The first and the last chunk of each partition, which may go on in the next one."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv: int, rows: pa.Table) -> pa.RecordBatch:
            codes = _codes(rows)
            return pa.RecordBatch.from_arrays(
                [rows.column("part")[:1].combine_chunks(), pa.array([conv], pa.int64()),
                 pa.array([codes[-1] & 3], pa.int32()), pa.array([codes], pa.binary())], ["part", "conv", "last", "codes"])

        last, n = None, 0
        for last in _conversations(batches):
            n += 1
            if n == 1:
                first = last
        if n:
            yield row(*first)
        if n > 1:
            yield row(*last)

    return turns.withColumn("part", F.spark_partition_id()).mapInArrow(find, _EDGE)


def _settle(edges: DataFrame) -> tuple[dict, dict, dict]:
    """Costs after, state before and role before the chunks of conversations in several partitions.

    There are two chunks at most for each partition, and the driver holds a few numbers for each.
    """
    last_role = {(r["part"], r["conv"]): r["last"] for r in edges.select("part", "conv", "last").collect()}
    order = sorted(last_role)  # chunks of one conversation follow each other by partition
    following = {}
    by_conv: dict[int, tuple[int, int]] = {}
    for key in order:
        if key[1] in by_conv:
            following[by_conv[key[1]]] = key
        by_conv[key[1]] = key
    linked = set(following) | set(following.values())

    costs = {key: AT_END for key in linked}
    stale, before, leads = set(linked), {}, {}
    while stale:
        used = {key: costs[key] for key in stale}

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in batch.to_pylist():
                    end = used.get((r["part"], r["conv"]))
                    if end is None:
                        continue
                    steps = costs_within(r["codes"], end)
                    states = list(range(4))
                    for code, after in zip(r["codes"], steps[1:]):
                        edits = step(after, code)[1]
                        states = [edits[s][1] for s in states]
                    yield pa.RecordBatch.from_pylist(
                        [{"part": r["part"], "conv": r["conv"], "costs": list(steps[0]), "states": states}])

        done = edges.select("part", "conv", "codes").mapInArrow(
            work, "part long, conv long, costs array<long>, states array<long>").collect()
        for r in done:
            before[r["part"], r["conv"]], leads[r["part"], r["conv"]] = tuple(r["costs"]), r["states"]
        stale = {key for key, after in following.items() if before[after] != costs[key]}
        costs.update({key: before[following[key]] for key in stale})

    states, roles = {}, {}
    for key in order:
        if key in following:
            states[following[key]] = leads[key][states.get(key, NOTHING)]
            roles[following[key]] = last_role[key]
    return {key: costs[key] for key in following}, states, roles


def _edit(turns: DataFrame, costs: dict, states: dict, roles: dict) -> DataFrame:
    """Read off the edits of all turns."""
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in _conversations(batches):
            chunk = rows.column("part")[0].as_py(), conv
            codes, copies = _codes(rows), rows.column("copies").to_pylist()
            ends = chunk not in costs
            steps = costs_within(codes, AT_END if ends else costs[chunk])
            state, last = states.get(chunk, NOTHING), roles.get(chunk)
            out = {name: [] for name in ("edits", "role", "before", "after", "illegal", "cost")}
            for code, n, after in zip(codes, copies, steps[1:]):
                edits, following, cost = step(after, code)[1][state]
                inserted, at = "", state
                for _ in edits[:-1]:
                    at = NEXT[at]
                    inserted += INITIALS[at]
                role = code & 3
                out["edits"].append(edits + "D" * (n - 1))
                out["role"].append(ROLES[following] if edits[-1] == "R" else None)
                out["before"].append(inserted)
                out["after"].append("")
                out["illegal"].append(n - 1 + (last is not None and (last, role) not in {
                    (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}))
                out["cost"].append(cost + DELETE * (n - 1))
                state, last = following, role
            if ends:
                missing = {NOTHING: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}[state]
                out["after"][-1] = missing
                out["edits"][-1] += "I" * len(missing)
                out["cost"][-1] += INSERT * len(missing)
            table = rows.select(_SORTED)
            for name, values in out.items():
                table = table.append_column(name, pa.array(values, pa.int64() if name in ("illegal", "cost") else pa.string()))
            yield from table.combine_chunks().to_batches()

    return turns.withColumn("part", F.spark_partition_id()).mapInArrow(edit, _EDITS)


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with an order inside their conversation (``at``) and two hashes of role and text."""
    rows = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.select(
        "turn", "role", "text", F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_NO_ID)).alias("at"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(7), "role", "text").alias("b"))


def _turns(keyed: DataFrame) -> DataFrame:
    """One row without its text for each different turn: its faults, its copies and its code."""
    inked = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    turns = (keyed.select(*_SORTED, "turn", F.substring("role", 1, 1).alias("initial"),
                          F.when(inked == "", UNWANTED).when(~inked.isin(".", "!", "?"), TRUNCATED).otherwise(FINE).alias("kind"))
             .groupBy(*_SORTED, "turn", "initial", "kind").agg(F.count(F.lit(1)).alias("copies")))
    firsts = turns.groupBy("conv", "a", "b").agg(F.min("at").alias("first_at"))
    turns = turns.join(firsts, ["conv", "a", "b"])
    blank, again = F.col("kind") == UNWANTED, F.col("at") > F.col("first_at")
    number = lambda condition, n: F.when(condition, n).otherwise(0).cast("long")
    role = F.greatest(F.instr(F.lit(INITIALS[1:]), F.col("initial")), F.lit(0))
    return turns.select(
        *_SORTED, "turn", "copies", number(blank, F.col("copies")).alias("blank"),
        number(~blank, F.col("copies") - F.when(again, 0).otherwise(1)).alias("duplicate"),
        number((F.col("kind") == TRUNCATED) & ~again, F.lit(1)).alias("truncated"),
        (F.when(F.col("initial") == "", 0).otherwise(role) + F.when(again, UNWANTED).otherwise(F.col("kind")))
        .cast("int").alias("code"))


def _digests(lines: DataFrame) -> DataFrame:
    """Edits and SHA-256 of each conversation, whose lines pass by one at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv: int, audit: list[str], sha) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv": conv, "audit": "".join(audit), "sha": sha.hexdigest()}])

        current, audit, sha, started = None, [], hashlib.sha256(), False
        for batch in batches:
            for conv, edits, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "edits", "lines"))):
                if conv != current:
                    if current is not None:
                        yield row(current, audit, sha)
                    current, audit, sha, started = conv, [], hashlib.sha256(), False
                audit.append(edits)
                if text is not None:
                    sha.update(("\n" if started else "").encode() + text.encode())
                    started = True
        if current is not None:
            yield row(current, audit, sha)

    lines = lines.repartition("conv").sortWithinPartitions(*_SORTED).select("conv", "edits", "lines")
    return lines.mapInArrow(digest, "conv long, audit string, sha string")


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Each different turn with its edits and, as ``turns``, what the repaired conversation has in its place.

    ``turns`` is an array of (role, text): inserted turns, the turn itself unless it is deleted,
    and what is missing at the end. Order by ``at``, ``a`` and ``b`` inside ``conv``.
    """
    texts = _keyed(rows).groupBy(*_SORTED).agg(F.min("role").alias("old_role"), F.min("text").alias("text"))
    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    inserted = lambda c: F.transform(F.filter(F.split(c, ""), lambda i: i != ""), lambda i: turn(
        F.when(i == "u", ROLES[USER]).otherwise(ROLES[ASSISTANT]), F.lit("")))
    own = F.array(turn(F.coalesce("role", "old_role"), F.col("text")))
    none = F.array().cast("array<struct<role:string,text:string>>")
    return edits.join(texts, _SORTED).select(*_SORTED, "edits", F.concat(
        inserted("before"), F.when(F.col("edits").rlike("[KR]"), own).otherwise(none), inserted("after")).alias("turns"))


def repair(rows: DataFrame) -> DataFrame:
    """Repair conversations given as rows (conv_id, turn, role, text) and report on each.

    Returns ``conv_id``; ``gaps``, the missing turn numbers; the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, each turn counted for its first fault; ``illegal``,
    the neighbours whose roles don't follow each other; the ``cost`` of the repair; ``audit``,
    the initials of all edits (Keep, Rerole, Delete, Insert) in order; and the SHA-256 of the
    repaired ``role:text`` lines.

    A NULL role or text counts as one space, which makes the text blank. Rows without a turn
    number come first. Rows of one number that differ are taken in the order of their hashes,
    and rows without a ``conv_id`` are one conversation. Other columns are left out.
    """
    shared_dir(rows.sparkSession)  # names the folder for checkpoints
    turns = _turns(_keyed(rows)).orderBy(*_SORTED).checkpoint()
    edits = _edit(turns, *_settle(_edges(turns).checkpoint())).checkpoint()
    lines = repaired_turns(rows, edits).withColumn("lines", F.when(F.size("turns") > 0, F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")))
    counts = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    costs = edits.groupBy("conv").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    return counts.join(costs, "conv").join(_digests(lines), "conv").select(
        F.nullif(F.col("conv"), F.lit(_NO_ID)).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal",
        "cost", "audit", F.col("sha").alias("repaired_sha256"))
