"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A training conversation is an optional system turn followed by user and assistant
turns in alternation. The cheapest edits that restore this form are found by dynamic
programming over the four places a conversation can be in (``PLACES``).

Turns of a conversation meet in one task, sorted, and are streamed through it twice:
backwards, to write beside every turn the best edit for each place (one byte), then
forwards, to follow those edits. Between the passes the turns lie in Spark's sort,
which spills to disk, so a conversation of any length needs no more memory than one
batch of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Before the first turn, after a system turn, after a user turn, after an assistant turn.
PLACES = START, SYSTEM, USER, ASSISTANT = range(4)
#: Where the next user or assistant turn leads to, and which role it has there.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Where a turn that keeps its role leads to, by the first letter of that role.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Missing turns that an end at each place leaves open.
OPEN = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5

WHITE_SPACE = " \t\n\v\f\r"


@cache
def _best_edits(initial: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from each place on, before this turn, and its best edits, two bits per place.

    ``after`` holds the costs behind this turn. Of equally cheap edits the first in the
    alphabet is taken. Costs count from the smallest one, so there are few different
    calls. Two inserted turns in a row never pay, as a turn can be deleted for less.
    """
    stays = TRUNCATED_COST if fault == "truncated" else 0

    def options(place: int) -> dict[str, int]:
        found = {DELETE: COST[DELETE] + after[place]}
        if fault not in ("blank", "duplicate"):
            found[REROLE] = COST[REROLE] + stays + after[NEXT[place]]
            if (initial, place) in KEPT:
                found[KEEP] = COST[KEEP] + stays + after[KEPT[initial, place]]
        return found
    direct = [options(place) for place in PLACES]
    costs, moves = [], 0
    for place in PLACES:
        found = direct[place] | {INSERT: COST[INSERT] + min(direct[NEXT[place]].values())}
        edit = min(found, key=lambda e: (found[e], e))
        costs.append(found[edit])
        moves |= EDITS.index(edit) << 2 * place
    return tuple(c - min(costs) for c in costs), moves


def _backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``moves``, ``from_end`` and ``illegal`` (the next turn may not follow) to turns that come last one first."""
    end = tuple(COST[INSERT] * OPEN[place] for place in PLACES)
    conversation, costs, from_end, following = None, end, 0, None
    for batch in batches:
        moves, places, illegal = [], [], []
        for conv_id, initial, fault in zip(batch.conv_id, batch.initial, batch.fault):
            if conv_id != conversation:
                conversation, costs, from_end, following = conv_id, end, 0, None
            costs, best = _best_edits(initial, fault, costs)
            moves.append(best)
            places.append(from_end)
            illegal.append(following is not None and initial + following not in ("su", "ua", "au"))
            from_end, following = from_end + 1, initial
        yield batch.drop(columns="initial").assign(moves=moves, from_end=np.array(places, np.int64), illegal=illegal)


def _forwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the stored edits of turns that come in order; inserted turns get rows of their own."""
    conversation, place, number = None, START, 0
    for batch in batches:
        rows, edits, roles, numbers = [], [], [], []

        def add(row: int, edit: str, role: str | None) -> None:
            nonlocal number
            rows.append(row)
            edits.append(edit)
            roles.append(role)
            numbers.append(number)
            number += 1
        for row, (conv_id, role, moves, from_end) in enumerate(zip(batch.conv_id, batch.role, batch.moves, batch.from_end)):
            if conv_id != conversation:
                conversation, place, number = conv_id, START, 0
            edit = EDITS[moves >> 2 * place & 3]
            if edit == INSERT:
                place = NEXT[place]
                add(row, INSERT, ROLES[place])
                edit = EDITS[moves >> 2 * place & 3]
            if edit == REROLE:
                place = NEXT[place]
                role = ROLES[place]
            elif edit == KEEP:
                place = KEPT[role[0], place]
            add(row, edit, role)
            for _ in range(OPEN[place] if from_end == 0 else 0):
                place = NEXT[place]
                add(row, INSERT, ROLES[place])
        out = batch.take(rows).assign(edit=edits, role=roles, number=np.array(numbers, np.int64))
        inserted = (out.edit == INSERT).to_numpy()
        out["text"] = out.text.mask(inserted, "")
        out["turn"] = out.turn.mask(inserted, None)
        out["fault"] = out.fault.mask(inserted, "")
        out["illegal"] = out.illegal & ~inserted
        yield out[["conv_id", "number", "turn", "role", "text", "edit", "fault", "illegal"]]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn, ``number`` giving the order: ``edit`` is ``K`` for a turn
    kept as it is (no cost), ``R`` for one under a new ``role`` (1), ``D`` for one to
    leave out (2) and ``I`` for an inserted turn without text or ``turn`` (5). ``fault``
    is ``blank``, ``duplicate`` (its role and text occurred earlier), ``truncated`` (no
    end of sentence) or empty, the first that fits. Blank and duplicate turns are always
    left out; a truncated turn that stays costs 5 more. ``illegal`` marks a turn whose
    role the next one may not follow. Of equally cheap repairs the one whose edits come
    first in the alphabet is taken.

    Turns without a number come first; turns with the same number are ordered by role and
    text. A null text is blank, a null or unknown role is never kept. Rows without
    ``conv_id`` are left out, and other columns are not read. An empty table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    same = Window.partitionBy("conv_id", "digest", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(ending == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated").otherwise(""))
    # Rows of a conversation stay in their partition from here on: both sorts work inside it.
    judged = (turns.where("conv_id IS NOT NULL")
              .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text"))
              .repartition("conv_id").withColumn("digest", F.xxhash64("role", "text")).withColumn("nth", F.row_number().over(same))
              .withColumn("fault", fault).withColumn("initial", F.left("role", F.lit(1)))
              .sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("nth"))
              .select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", "fault", "initial"))
    conv_id = StructField("conv_id", id_type)
    plain = "turn string, role string, text string, fault string"
    backwards = StructType([conv_id, *StructType.fromDDL(f"{plain}, moves int, from_end long, illegal boolean").fields])
    forwards = StructType([conv_id, *StructType.fromDDL(
        "number long, turn string, role string, text string, edit string, fault string, illegal boolean").fields])
    return (judged.mapInPandas(_backwards, backwards).sortWithinPartitions("conv_id", F.desc("from_end"))
            .mapInPandas(_forwards, forwards).withColumn("turn", F.col("turn").cast("long")))


class _Summary:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.content, self.edits = conv_id, hashlib.sha256(), bytearray()
        self.first = self.last = None
        self.turns = self.cost = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.between = b""

    def add(self, turn: str | None, role: str, text: str, edit: str, fault: str, illegal: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = self.first or turn, turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += illegal
        self.cost += COST[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        self.edits += edit.encode()
        if edit != DELETE:
            self.content.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.content.hexdigest())


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation that ``repair_conversations`` returned turns of.

    ``gaps`` counts missing turn numbers between the first and the last; ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` count turns as they came; ``cost`` and
    ``audit`` are the cost and the letters of all edits, and ``repaired_sha256`` is the
    hash of the repaired turns, written as ``role:text`` and joined by line breaks.
    """
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string").fields])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            columns = (batch[c] for c in ("turn", "role", "text", "edit", "fault", "illegal"))
            for conv_id, *turn in zip(batch.conv_id, *columns):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Summary(conv_id)
                current.add(*turn)
            yield pd.DataFrame(done, columns=schema.names)
        if current:
            yield pd.DataFrame([current.row()], columns=schema.names)
    return (repaired.select("conv_id", "number", F.col("turn").cast("string").alias("turn"), "role", "text", "edit", "fault", "illegal")
            .repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInPandas(summarise, schema))
