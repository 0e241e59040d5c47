"""Mend conversations whose turns got lost, doubled, cut off or mislabelled, at the least cost.

A good conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant.  Edits that lead there are found by divide and
conquer: costs of reaching each of four states from the front, and of finishing from
them at the back, meet in the middle, which fixes the state there and leaves two
halves.  So a conversation needs a byte for each of its turns, not a table of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# States: nothing yet, after the system's turn, after a user's, after an assistant's.  A turn's kind is
# numbered alike, by its role's initial; 0 is any other.
FOLLOWS, NAMES = (2, 2, 3, 2), (None, None, "user", "assistant")
KEPT = ((None, 1, 2, None), (None, None, 2, None), (None, None, None, 3), (None, None, 2, None))
FINE, UNWANTED, CUT_OFF = 0, 4, 8
DELETE, INSERT, REROLE, OPEN_END = 2, 5, 1, 5
NEVER = float("inf")
# What is left to pay after the last turn: a missing answer, or both turns after a lone system turn.
FINISH = (0, 2 * INSERT, INSERT, 0)
BLANKS = " \t\n\x0b\x0c\r"


def choices(turn: int, state: int) -> list[tuple[str, float, int]]:
    """Edits of a turn in a state, least letter first: letter, cost, next state."""
    found = [("D", DELETE, state)]
    if not turn & UNWANTED:
        extra = OPEN_END if turn & CUT_OFF else 0
        if KEPT[state][turn & 3] is not None:
            found.append(("K", extra, KEPT[state][turn & 3]))
        found.append(("R", REROLE + extra, FOLLOWS[state]))
    return found


CHOICES = [[choices(turn, state) for state in range(4)] for turn in range(12)]


def step_back(turn: int, finish: tuple) -> tuple:
    """The cost of finishing from each state before ``turn``, given the costs after it."""
    cost = [min(price + finish[then] for _, price, then in CHOICES[turn][state]) for state in range(4)]
    cost[2], cost[3] = min(cost[2], INSERT + cost[3]), min(cost[3], INSERT + cost[2])
    return min(cost[0], INSERT + cost[2]), min(cost[1], INSERT + cost[2]), cost[2], cost[3]


def first_edit(turn: int, state: int, cost: tuple, finish: tuple) -> tuple[str, int]:
    """The least letter that starts a cheapest way on from ``state``, and the state it leads to."""
    options = [(letter, then) for letter, price, then in CHOICES[turn][state] if price + finish[then] == cost[state]]
    if INSERT + cost[FOLLOWS[state]] == cost[state]:
        options.append(("I", FOLLOWS[state]))
    return min(options)


def backward(turns: bytes, finish: tuple) -> tuple[tuple, list[int]]:
    """Costs of finishing from each state, and the state after ``turns`` on the cheapest way of least letters."""
    ends = [0, 1, 2, 3]
    for turn in reversed(turns):
        cost, before = step_back(turn, finish), []
        for state in range(4):
            letter, then = ("", state) if cost[state] == NEVER else first_edit(turn, state, cost, finish)
            while letter == "I":
                letter, then = first_edit(turn, then, cost, finish)
            before.append(ends[then])
        finish, ends = cost, before
    return finish, ends


def forward(turns: bytes, start: int) -> list[float]:
    """Costs of standing in each state after ``turns``."""
    cost = [0 if state == start else NEVER for state in range(4)]
    for turn in turns:
        cost[2], cost[3] = min(cost[2], INSERT + min(cost[0], cost[1], cost[3])), min(cost[3], INSERT + cost[2], 2 * INSERT + min(cost[:2]))
        after = [NEVER] * 4
        for state in range(4):
            for _, price, then in CHOICES[turn][state]:
                after[then] = min(after[then], cost[state] + price)
        cost = after
    return cost


def edits(turns: bytes, start: int = 0, finish: tuple = FINISH) -> str:
    """The cheapest edits of ``turns``, of those the first in ASCII order; inserts stand before the turn they precede."""
    if len(turns) < 2:
        out, state, cost = "", start, step_back(turns[0], finish) if turns else finish
        while turns and not out.endswith(("D", "K", "R")):
            letter, state = first_edit(turns[0], state, cost, finish)
            out += letter
        return out
    half = len(turns) // 2
    (back, _), front = backward(turns[half:], finish), forward(turns[:half], start)
    least = min(a + b for a, b in zip(front, back))
    crossings = [state for state in range(4) if front[state] + back[state] == least]
    crossing = crossings[0] if len(crossings) == 1 else backward(turns[:half], back)[1][start]
    return edits(turns[:half], start, tuple(0 if s == crossing else NEVER for s in range(4))) + edits(turns[half:], crossing, finish)


class Conversation:
    """One conversation as its rows pass by: first what each turn is, then their texts."""

    def __init__(self, name):
        self.name, self.turns, self.faults = name, bytearray(), [0, 0, 0]
        self.low = self.high = None
        self.distinct, self.audit, self.at, self.state = 0, None, 0, 0
        self.place, self.digest = 0, hashlib.sha256()

    def add(self, number: int | None, kind: int, fault: int) -> None:
        self.turns.append(kind + (FINE, UNWANTED, UNWANTED, CUT_OFF)[fault])
        if fault:
            self.faults[fault - 1] += 1
        if number is not None and number != self.high:
            self.low, self.high, self.distinct = number if self.low is None else self.low, number, self.distinct + 1

    def solve(self) -> None:
        if self.audit is None:
            turns = bytes(self.turns)
            self.cost = min(a + b for a, b in zip(forward(turns, 0), FINISH))
            self.audit = edits(turns)

    def insert(self, last: bool = False) -> Iterator[tuple]:
        """The turns to insert before the next one, or at the end."""
        while self.state in (1, 2) if last else self.audit[self.at] == "I":
            self.state = FOLLOWS[self.state]
            self.audit += "I" if last else ""
            self.at += 1
            yield self.turn("I", NAMES[self.state], "")

    def turn(self, letter: str, role: str, text: str) -> tuple:
        self.digest.update((("\n" if self.place else "") + f"{role}:{text}").encode())
        self.place += 1
        return self.name, self.place - 1, letter, role, text

    def pass_on(self, kind: int, role: str, text: str) -> Iterator[tuple]:
        self.solve()
        yield from self.insert()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter != "D":
            self.state = KEPT[self.state][kind] if letter == "K" else FOLLOWS[self.state]
            yield self.turn(letter, role if letter == "K" else NAMES[self.state], text)

    def close(self) -> Iterator[tuple]:
        self.solve()
        yield from self.insert(last=True)
        kinds = [turn & 3 for turn in self.turns]
        illegal = sum(pair not in ((1, 2), (2, 3), (3, 2)) for pair in zip(kinds, kinds[1:]))
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        yield self.name, None, None, None, None, gaps, *self.faults, illegal, self.cost, self.audit, self.digest.hexdigest()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _repaired(rows: DataFrame, names: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str,
              with_turns: bool) -> DataFrame:
    """Repaired turns (``place`` is not null), if wanted, and each conversation's report."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    lines = rows.select(F.col(conv_col).alias("name"), F.col(turn_col).cast("long").alias("number"), text(role_col).alias("role"), text(text_col).alias("text"))
    name_type = dict(lines.dtypes)["name"]
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(trimmed == "", 1).when(F.col("copy") > 1, 2).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))
    kind = F.when(F.col("role").startswith("s"), 1).when(F.col("role").startswith("u"), 2).when(F.col("role").startswith("a"), 3).otherwise(0)
    # Conversations are also listed by name, so those without rows get a report; such a row has neither role nor text.
    if names is not None:
        lines = lines.union(names.select(F.col(conv_col), F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("string")).distinct())
    # Rows are dealt by a hash made after the union: a union of parts that are each dealt by name counts as dealt by name
    # and isn't dealt again, although the parts may have been merged into fewer tasks in different ways.
    # A conversation's rows pass twice, first without their texts: so none of its texts is held until its edits are known.
    known = (lines.withColumn("deal", F.xxhash64("name")).repartition("deal")
             .withColumn("place", F.row_number().over(Window.partitionBy("deal", "name").orderBy("number", "role", "text")))
             .withColumn("copy", F.row_number().over(Window.partitionBy("deal", "name", "role", "text").orderBy("place")))
             .withColumn("pass", F.explode(F.when(F.col("role").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))))
             .select("name", "pass", "place", "number", kind.alias("kind"), fault.alias("fault"),
                     F.when(F.col("pass") == 2, F.col("role")).alias("role"), F.when(F.col("pass") == 2, F.col("text")).alias("text")))

    kinds = [("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
             *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("sha256", pa.string())]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def told(found: list[tuple], names: pa.DataType) -> pa.RecordBatch:
            found = [r + (None,) * (13 - len(r)) for r in found if with_turns or r[1] is None]
            columns = list(zip(*found)) if found else [()] * 13
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [names, *(k for _, k in kinds)])],
                                              ["name", *(n for n, _ in kinds)])

        for batch in batches:
            found, names = [], batch.schema.field(0).type
            for name, turn_pass, _, number, kind, fault, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or name != current.name:
                    found += current.close() if current else ()
                    current = Conversation(name)
                if turn_pass == 1:
                    current.add(number, kind, fault)
                elif turn_pass == 2:
                    found += current.pass_on(kind, role, text)
            yield told(found, names)
        if current:
            yield told(list(current.close()), names)

    columns = ", ".join(f"{n} {'long' if k == pa.int64() else 'string'}" for n, k in kinds)
    return known.sortWithinPartitions("name", "pass", "place").mapInArrow(replay, f"name {name_type}, {columns}")


def repair_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """The repaired conversations, one row per turn: id, ``place`` from 0, ``edit``, ``role``, ``text``.

    ``edit`` is K (kept), R (given the role that is due) or I (inserted without text); deleted turns are gone.
    See :func:`repair_report` for what is mended and how nulls, ties and repeated rows count.
    """
    found = _repaired(rows, None, conv_col, turn_col, role_col, text_col, True)
    return found.where("place is not null").select(F.col("name").alias(conv_col), "place", "edit", "role", "text")


def repair_report(rows: DataFrame, names: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id, its faults' counts, the edits that mend it and a digest of the result.

    Turns go by number (nulls first), then role and text.  ``gaps`` counts numbers missing between the
    first and the last.  A turn is ``blank``, else ``duplicate`` (same role and text as an earlier one), else
    ``truncated`` (no full stop, question or exclamation mark at its end); ``illegal`` counts neighbours
    whose roles can't follow each other.  ``audit`` names the cheapest edits in order: D deletes (2), I inserts
    an empty turn (5), K keeps, R gives the role that is due (1); a truncated turn that stays costs 5 more, blank and
    duplicate ones must go.  ``repaired_sha256`` is taken of the repaired ``role:text`` lines.

    A null role or text counts as empty, a null id as a conversation of its own, and repeated rows as
    duplicates.  Conversations of ``names`` without rows have zeros and an empty audit; empty tables give no rows.
    """
    found = _repaired(rows, names, conv_col, turn_col, role_col, text_col, False)
    return found.select(F.col("name").alias(conv_col), *COUNTS, "audit", F.col("sha256").alias("repaired_sha256"))
