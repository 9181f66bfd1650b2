"""Repair of conversations whose turns are lost, empty, repeated or mislabelled.

A repaired conversation may open with the system and then alternates between user and
assistant. Its turns are kept (no cost), given to another speaker (3) or deleted (4), and
empty ones are put in (3); blank and repeated turns must go, and keeping one that breaks off
costs 3. The cheapest edits depend only on a conversation's signature: the speaker and fault
of each turn. Signatures are sorted by their ends, so that those with a common ending
meet, and every ending is solved once for all conversations that have it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.tables import partitions, ranked, stored

KEEP, RELABEL, DELETE, INSERT = "KRDI"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

WHITE = " \t\n\x0b\f\r"
TURNS_TOGETHER = 10_000  # turn numbers sorted in one task, and marks gathered at first

# One mark a turn: its speaker (system, user, assistant, other) and its first fault.
WHOLE, TRUNCATED, BLANK, DUPLICATE = "suax", "SUAX", "0123", "4567"
MARKS = WHOLE + TRUNCATED + BLANK + DUPLICATE
_SPEAKER = {mark: "suax"[place % 4] for place, mark in enumerate(MARKS)}
_FOLLOWS = {"su", "ua", "au"}

# States of a repaired conversation: nothing yet, after the system, the user, the assistant.
# Each has the speaker to come next; it may end in the first and the last.
_STEP = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_NEXT = ["u", "u", "a", "u"]
_ENDS = (0, 3)
_ROLE = {"u": "user", "a": "assistant"}


class Ending(NamedTuple):
    """The cheapest edits from one turn on: per state their cost and the first of them. At
    equal cost the letters' order decides; with the next turn's ending they give the rest."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _with_inserts(choices: list[dict[str, int]]) -> Ending:
    costs = [min(c.values(), default=1 << 60) for c in choices]
    for _ in _NEXT:
        costs = [min(cost, INSERT_COST + costs[_STEP[state][_NEXT[state]]]) for state, cost in enumerate(costs)]
    for state, choice in enumerate(choices):
        choice[INSERT] = INSERT_COST + costs[_STEP[state][_NEXT[state]]]
    return Ending(tuple(costs), tuple(
        min(edit for edit, cost in choice.items() if cost == least) for choice, least in zip(choices, costs)))


LAST = _with_inserts([{"": 0} if state in _ENDS else {} for state in range(4)])


def ending(mark: str, after: Ending) -> Ending:
    """The ending that begins with a turn, from that of the turns after it."""
    choices = []
    for state in range(4):
        choice = {DELETE: DELETE_COST + after.costs[state]}
        if mark in WHOLE + TRUNCATED:
            extra = TRUNCATED_COST * (mark in TRUNCATED)
            choice[RELABEL] = RELABEL_COST + extra + after.costs[_STEP[state][_NEXT[state]]]
            if _SPEAKER[mark] in _STEP[state]:
                choice[KEEP] = extra + after.costs[_STEP[state][_SPEAKER[mark]]]
        choices.append(choice)
    return _with_inserts(choices)


class Endings:
    """Solves signatures one after the other. Those that come sorted by their ends solve no
    ending twice, and no more are held than the longest signature has."""

    def __init__(self) -> None:
        self._marks: list[str] = []  # from the last turn to the first
        self._solved = [LAST]

    def audit(self, signature: str) -> tuple[int, str]:
        """The cost and letters of the cheapest edits, the least letters among equals."""
        marks, same = signature[::-1], 0
        for old, new in zip(self._marks, marks):
            if old != new:
                break
            same += 1
        del self._marks[same:], self._solved[same + 1:]
        for mark in marks[same:]:
            self._marks.append(mark)
            self._solved.append(ending(mark, self._solved[-1]))
        at, state, edits = len(marks), 0, []
        while edit := self._solved[at].edits[state]:
            edits.append(edit)
            if edit != DELETE:
                state = _STEP[state][_SPEAKER[self._marks[at - 1]] if edit == KEEP else _NEXT[state]]
            at -= edit != INSERT
        return self._solved[-1].costs[0], "".join(edits)


def _marked(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in order, each with its ``place`` and mark."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({
        "content": F.unhex(F.sha2("text", 256)),
        "block": F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-(1 << 62)))})
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("content")]
    rows = stored(ranked(rows, ["conv_id"], "block", order, "place"), "turns")
    firsts = rows.groupBy("conv_id", "role", "content").agg(F.min("place").alias("place"))
    rows = rows.join(firsts.withColumn("first", F.lit(True)), ["conv_id", "role", "content", "place"], "left")
    trimmed = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(trimmed == "", 2).when(F.col("first").isNull(), 3)
             .when(F.right(trimmed, F.lit(1)).isin(*".!?"), 0).otherwise(1))
    speaker = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    speaker = F.when((speaker == 0) | (F.col("role") == ""), 3).otherwise(speaker - 1)
    return stored(rows.select("conv_id", "place", "turn", "role", "text",
                              F.substring(F.lit(MARKS), fault * 4 + speaker + 1, F.lit(1)).alias("mark")), "turns")


def _joined_marks(rows: DataFrame) -> DataFrame:
    """A signature for every conversation, put together in two steps."""
    def joined(part: str, order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, part))), lambda s: s[part]), "")

    block = F.floor(F.col("place") / TURNS_TOGETHER).alias("block")
    blocks = rows.groupBy("conv_id", block).agg(joined("mark", "place").alias("marks"))
    return blocks.groupBy("conv_id").agg(joined("marks", "block").alias("signature"))


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings, last, found = Endings(), None, ()
    for batch in batches:
        rows = []
        for conv_id, signature in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "signature"))):
            if signature != last:
                speakers = "".join(map(_SPEAKER.get, signature))
                illegal = sum(a + b not in _FOLLOWS for a, b in zip(speakers, speakers[1:]))
                counts = [sum(map(signature.count, marks)) for marks in (BLANK, DUPLICATE, TRUNCATED)]
                last, found = signature, (signature, *counts, illegal, *endings.audit(signature))
            rows.append((conv_id, *found))
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                              [pa.array([], k) for k in kinds], AUDIT.replace(",", "").split()[::2])


AUDIT = ("conv_id long, signature string, blank long, duplicate long, truncated long, illegal long, "
         "cost long, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each repaired conversation: their step, their old place (none if put
    in) and their new role (none if kept)."""
    def steps() -> Iterator[tuple]:
        for batch in batches:
            for conv_id, signature, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "signature", "audit"))):
                place = state = 0
                for step, edit in enumerate(audit):
                    if edit != DELETE:
                        speaker = _SPEAKER[signature[place]] if edit == KEEP else _NEXT[state]
                        state = _STEP[state][speaker]
                        yield (conv_id, step, None if edit == INSERT else place, None if edit == KEEP else _ROLE[speaker])
                    place += edit != INSERT

    kinds, rows = [pa.int64(), pa.int64(), pa.int64(), pa.string()], []
    for row in steps():
        rows.append(row)
        if len(rows) == 10_000:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "step", "place", "new_role"])
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "step", "place", "new_role"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as turns with conv_id, turn, role and text.

    Turns are taken in the order of ``turn``, nulls first; equal ones by role and text. A null
    role or text is one space. A turn's first fault counts: blank, a duplicate of an earlier
    turn's role and text, or truncated (no ``.``, ``!`` or ``?`` at its end). Rows without
    conv_id belong to no conversation and are left out.

    Returns the findings (conv_id, gaps in the turn numbers, blank, duplicate, truncated,
    illegal changes of speaker, cost, and audit: the letters of the edits in order), and the
    repaired turns (conv_id, step, role, text), in the order of ``step``. Conversations may be
    of any length: only their marks and letters are ever gathered, a byte a turn."""
    rows = _marked(turns)
    spark = turns.sparkSession
    signatures = stored(_joined_marks(rows), "signatures").withColumn("ending", F.reverse("signature"))
    audits = stored(signatures.repartitionByRange(partitions(spark), "ending", "conv_id")
                    .sortWithinPartitions("ending", "conv_id").mapInArrow(_audited, AUDIT), "audits")
    numbers = rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    findings = audits.drop("signature").join(numbers, "conv_id").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edits = audits.select("conv_id", "signature", "audit").mapInArrow(
        _edited, "conv_id long, step long, place long, new_role string")
    kept = edits.where("place is not null").join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"])
    put_in = edits.where("place is null").select("conv_id", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return findings, kept.select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text").union(put_in)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, hashlib.sha256()
    for batch in batches:
        ids, hashes = [], []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if conv_id == current:
                state.update(b"\n")
            else:
                if current is not None:
                    ids.append(current)
                    hashes.append(state.hexdigest())
                current, state = conv_id, hashlib.sha256()
            state.update(line)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
    if current is not None:
        yield pa.record_batch([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])


def checksums(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of every repaired conversation's lines of ``role:text``. A conversation
    passes through one task in order, as the hash demands, and is never held there."""
    lines = repaired.select("conv_id", "step", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    return (lines.repartition(partitions(repaired.sparkSession), "conv_id").sortWithinPartitions("conv_id", "step")
            .mapInArrow(_hashed, "conv_id long, sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Findings and checksum for every conv_id of ``conversations``; those of which no turn is
    left have zeros, no edits and the checksum of nothing."""
    findings, repaired = repair(turns)
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    report = every.join(findings, "conv_id", "left").join(checksums(repaired), "conv_id", "left")
    return report.fillna(0).fillna({"audit": ""}).select(
        *findings.columns, F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
