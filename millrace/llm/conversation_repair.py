"""Repair of chat transcripts whose turns are missing, repeated, blank, cut off or mislabelled.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. The cheapest edits towards it are found while each conversation's rows
stream past in order of turn: of every state of the pattern just the cheapest way there is
carried from one Arrow batch to the next, with a running digest of the text repaired so far.
One byte per state and row remembers the way back; long conversations keep these on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
"""Costs of the edits, and of every truncated turn that stays."""

FAULTS = ("blank", "duplicate", "truncated")
SPILL_BYTES = 1 << 20

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
WHITE_SPACE = " \t\n\v\f\r"


class Move(NamedTuple):
    """A way from one state to another over one row: its cost, letters and the states passed."""

    cost: int
    letters: str
    source: int
    passed: tuple[int, ...]


def _insertions(state: int) -> list[tuple[int, ...]]:
    """States passed by inserting no turn, one or two; more would only lead round in a circle."""
    ways = [()]
    for _ in range(2):
        at = ways[-1][-1] if ways[-1] else state
        ways.append((*ways[-1], ASSISTANT if at == USER else USER))
    return ways


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str) -> list[list[Move]]:
    """For each state, the best move there from every other state over a row of this kind."""
    found: dict[tuple[int, int], Move] = {}
    for source in range(4):
        for passed in _insertions(source):
            at = passed[-1] if passed else source
            ends = [(DELETE, "D", at)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                if (at, initial) in NEXT:
                    ends.append((extra, "K", NEXT[at, initial]))
                ends.append((REROLE + extra, "R", ASSISTANT if at == USER else USER))
            for cost, letter, end in ends:
                move = Move(cost + INSERT * len(passed), "I" * len(passed) + letter, source, passed)
                found[source, end] = min(move, found.get((source, end), move))
    return [[move for (_, end), move in found.items() if end == state] for state in range(4)]


_LETTERS = [f"{'I' * n}{x}" for n in range(3) for x in "DKR"]


class _Repair:
    """The cheapest repairs of one conversation's rows so far, one for each state of the pattern.

    Ways that cost the same are told apart by their letters. After each row every way ends with
    that row's letter, so none is the beginning of another, and their order after the next row
    follows from their order now; no letters need to be kept for that.
    """

    def __init__(self) -> None:
        self.cost: list[float] = [0, float("inf"), float("inf"), float("inf")]
        self.rank = [0, 1, 2, 3]
        self.digest = [sha256(), None, None, None]
        self.back = SpooledTemporaryFile(max_size=SPILL_BYTES)
        self.rows = 0

    def _extended(self, move: Move, end: int, role: str, text: str):
        digest, at = self.digest[move.source], move.source
        lines = [(state, f"{ROLES[state]}:") for state in move.passed]
        if move.letters[-1] != "D":
            lines.append((end, f"{role if move.letters[-1] == 'K' else ROLES[end]}:{text}"))
        if lines:
            digest = digest.copy()
            for state, line in lines:
                digest.update((line if at == START else f"\n{line}").encode())
                at = state
        return digest

    def add(self, role: str, text: str, fault: str) -> None:
        best = []
        for moves in _moves(role[:1] if role[:1] in ("s", "u", "a") else "", fault):
            best.append(min((self.cost[m.source] + m.cost, self.rank[m.source], m.letters, m) for m in moves))
        self.digest = [self._extended(way[3], end, role, text) if way[0] < float("inf") else None
                       for end, way in enumerate(best)]
        self.back.write(bytes(4 * _LETTERS.index(way[2]) + way[3].source for way in best))
        order = sorted(range(4), key=lambda state: best[state][1:3])
        self.cost = [way[0] for way in best]
        self.rank = [order.index(state) for state in range(4)]
        self.rows += 1

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters of all edits in order, and digest of the repaired conversation."""
        ways = []
        for state in range(4):
            for passed in _insertions(state):
                if (passed[-1] if passed else state) in COMPLETE:
                    ways.append((self.cost[state] + INSERT * len(passed), self.rank[state], "I" * len(passed), state, passed))
        cost, _, letters, state, passed = min(ways)
        digest = self._extended(Move(0, letters + "D", state, passed), state, "", "")
        parts = [letters]
        block = SPILL_BYTES // 4
        for start in range((self.rows - 1) // block * block, -1, -block):
            self.back.seek(4 * start)
            pointers = self.back.read(4 * min(block, self.rows - start))
            for at in range(len(pointers) - 4, -1, -4):
                letter, state = divmod(pointers[at + state], 4)
                parts.append(_LETTERS[letter])
        self.back.close()
        return int(cost), "".join(reversed(parts)), digest.hexdigest()


class _Conversation:
    """Counts and repairs of the conversation whose rows are streaming past."""

    def __init__(self, key: str | None) -> None:
        self.key = key
        self.turns: list[int] = []
        self.distinct = self.illegal = 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.initial: str | None = None
        self.repair = _Repair()

    def add(self, turn: int, has_turn: bool, role: str, text: str, fault: str) -> None:
        if has_turn:
            self.distinct += not self.turns or turn != self.turns[1]
            self.turns = [self.turns[0] if self.turns else turn, turn]
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self.repair.add(role, text, fault)

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, *self.repair.finish())


RESULT = ("id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in RESULT.split(", ")]
    current = None
    for frame in frames:
        done = []
        for key, *row in zip(*(frame[c].tolist() for c in ("id", "turn", "has_turn", "role", "text", "fault"))):
            if current is None or key != current.key:
                if current:
                    done.append(current.row())
                current = _Conversation(key)
            current.add(*row)
        if done:
            yield pd.DataFrame(done, columns=names)
    if current:
        yield pd.DataFrame([current.row()], columns=names)


def _fault(copies: WindowSpec) -> Column:
    kept = F.rtrim("text", F.lit(WHITE_SPACE))
    return (F.when(F.length(kept) == 0, "blank").when(F.row_number().over(copies) > 1, "duplicate")
            .when(~F.substring(kept, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, and what was wrong with it.

    Rows are taken by `turn`, null turns first; rows that share a turn by role and text. A null
    role or text counts as one space. Each row has at most one fault: `blank`, `duplicate` (role
    and text stood in an earlier row) or `truncated` (does not end with `.`, `!` or `?`). Blank
    and duplicate rows must go.

    Returns one row per conversation: `key`, `gaps` (missing turn numbers), counts of the three
    faults, `illegal` (neighbours whose roles cannot follow each other), `cost`, `audit` (K keep,
    R change the role, D delete, I insert an empty turn; of equally cheap repairs the first in
    ASCII order) and `repaired_sha256` of the lines `role:text`. Rows with a null key form one
    conversation. An empty table gives no rows. Other columns are ignored.

    Rows are shuffled once, by conversation. Memory does not grow with a conversation's length
    but for its audit: copies are found by a sort, the way back is spilled.
    """
    rows = turns.select(F.col(key).cast("string").alias("id"), F.coalesce(turn, F.lit(0)).cast("long").alias("turn"),
                        F.col(turn).isNotNull().alias("has_turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text")).repartition("id")
    copies = Window.partitionBy("id", "role", "text").orderBy("has_turn", "turn")
    repaired = (rows.withColumn("fault", _fault(copies))
                .sortWithinPartitions("id", "has_turn", "turn", "role", "text").mapInPandas(_stream, RESULT))
    return repaired.withColumn("id", F.col("id").cast(turns.schema[key].dataType)).withColumnRenamed("id", key)
