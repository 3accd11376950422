"""Repair of conversations whose turns are missing, repeated, cut off or under a wrong role."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import SPACE

#: What edits cost. A turn that stays although it is cut off adds one.
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: One row in so many of an alignment is stored; those between are made again on the way back.
STEP = 256
#: Rows of an Arrow batch that a worker returns, at most.
BATCH = 2000

_FAR = 1 << 40
_FAULTS = ("blank", "duplicate", "truncated")


class Alignment:
    """Least costs of turning the last turns of a conversation into the last roles of `uaua...`.

    `turns` has a letter per turn: the first of its role, `-` if the turn must go, upper
    case if it is cut off. Row i holds the costs of the turns from i on by the number of
    roles left. Each insertion or deletion costs 2 or more, so only places within half the
    incumbent cost of the diagonal are filled (Ukkonen's band).
    """

    def __init__(self, turns: str, incumbent: int):
        self.turns, self.wide = turns, incumbent // 2 + 1
        self.places = np.arange(2 * self.wide + 1)
        roles = self._roles(len(turns))
        row = np.where(roles >= 0, INSERT * roles, _FAR)
        self.saved, self.block = {len(turns): row}, {}
        for i in range(len(turns) - 1, -1, -1):
            row = self._before(i, row)
            if i % STEP == 0:
                self.saved[i] = row

    def _roles(self, i: int) -> np.ndarray:
        """Number of roles left at each place of row i."""
        return len(self.turns) - i - self.wide + self.places

    def _before(self, i: int, row: np.ndarray) -> np.ndarray:
        """Row i from row i + 1."""
        turn, roles = self.turns[i], self._roles(i)
        best = np.append(row[1:], _FAR) + DELETE
        if turn != "-":
            # `uaua...` ends with an `a`, so an even number of roles left begins with a `u`
            right = roles % 2 == {"u": 0, "a": 1}.get(turn.lower(), 2)
            stays = row + np.where(right, KEEP, REROLE) + turn.isupper()
            best = np.minimum(best, np.where(roles > 0, stays, _FAR))
        best[roles < 0] = _FAR
        return np.minimum.accumulate(best - INSERT * self.places) + INSERT * self.places

    def cost(self, i: int, roles: int) -> int:
        """Cost of the turns from i on against the last `roles` roles; huge outside the band."""
        at = roles - (len(self.turns) - i - self.wide)
        if not 0 <= at < len(self.places):
            return _FAR
        row = self.saved.get(i, self.block.get(i))
        if row is None:
            start, self.block = i - i % STEP, {}
            end = min(start + STEP, len(self.turns))
            row = self.saved[end]
            for k in range(end - 1, start, -1):
                row = self.block[k] = self._before(k, row)
            row = self.block[i]
        return int(row[at])

    def audit(self, i: int, lengths: list[int]) -> str:
        """The initials of the cheapest edits from turn i on; of several, the least string.

        `lengths` are equally cheap numbers of roles. Their audits are traced side by side, and
        one is left behind as soon as another has a lesser initial.
        """
        edits = []
        while i < len(self.turns) or 0 not in lengths:
            steps = [self._step(i, roles) for roles in lengths]
            edit = min(steps)
            lengths = [roles - (edit != "D") for roles, step in zip(lengths, steps) if step == edit]
            i += edit != "I"
            edits.append(edit)
        return "".join(edits)

    def _step(self, i: int, roles: int) -> str:
        """The least initial with which the cheapest edits from here can begin."""
        left = self.cost(i, roles)
        if i < len(self.turns) and left == DELETE + self.cost(i + 1, roles):
            return "D"
        if roles and left == INSERT + self.cost(i, roles - 1):
            return "I"
        return "K" if self.turns[i].lower() == "ua"[roles % 2] else "R"


def _incumbent(turns: str) -> int:
    """Cost of a repair made from left to right: a missing role is inserted, an unknown one replaced."""
    stay = [turn for turn in turns if turn != "-"]
    total = DELETE * (len(turns) - len(stay)) + sum(turn.isupper() for turn in stay)
    roles = [turn.lower() for turn in stay]
    due = 0
    if roles[:1] == ["s"]:
        del roles[0]
        total += 0 if roles else 2 * INSERT
    for role in roles:
        if role == "ua"[due]:
            due = 1 - due
        elif role in "ua":
            total += INSERT
        else:
            total += REROLE
            due = 1 - due
    return min(total + INSERT * due, DELETE * len(turns))


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that leave `ua` once or more, after an `s` or not, or nothing.

    The turns are aligned with the roles of every length that can be as cheap as the
    incumbent, and the audits of the cheapest are compared; the least string wins. Time grows
    with the number of turns times the cost.
    """
    incumbent = _incumbent(turns)
    costs = Alignment(turns, incumbent)
    # a system turn can only be kept, so whatever stands before it goes
    starts = [(0, "", 0, 0)]
    for i, turn in enumerate(turns[: incumbent // DELETE + 1]):
        if turn in "sS":
            starts.append((i + 1, "D" * i + "K", DELETE * i + turn.isupper(), 2))
    found = []
    for i, done, paid, least in starts:
        low, high = max(least, len(turns) - i - costs.wide), len(turns) - i + costs.wide
        by_cost: dict[int, list[int]] = {}
        for roles in range(low + low % 2, high + 1, 2):
            by_cost.setdefault(paid + costs.cost(i, roles), []).append(roles)
        found += [(cost, i, done, lengths) for cost, lengths in by_cost.items()]
    least = min(found)[0]
    return least, min(done + costs.audit(i, lengths) for cost, i, done, lengths in found if cost == least)


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Each conversation in one partition, its turns in order; nothing else is held together."""
    return rows.repartition("id").sortWithinPartitions("id", *first, *_order())


def _order() -> list[Column]:
    """By number, nulls first; turns of one number by role, start of text and checksum."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("sum")]


def _turns(turns: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """id, turn, role and text, where a missing role or text is one space, and keys of the text."""
    number, role, text = F.col(names[1]).cast("long"), *[F.coalesce(F.col(n).cast("string"), F.lit(" ")) for n in names[2:]]
    rows = turns.select(F.col(names[0]).cast("long").alias("id"), number.alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({"start": F.left("text", F.lit(40)), "sum": F.md5("text")})


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _written(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def audit_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Returns one row per id: `gaps` (numbers missing between the first and last turn), turns
    that are `blank`, `duplicate` (role and text stood before) or `truncated` (no `.`, `!` or
    `?` at the end), each turn by its first fault, `illegal` neighbours (roles other than
    system-user, user-assistant and assistant-user), and the `cost` and `audit` of the repair:
    K keeps a turn, R gives it the role user or assistant, D deletes it, as blank and repeated
    turns must be, and I inserts an empty one. What is left alternates between user and assistant,
    ends with assistant and may begin with a system turn.

    A missing role or text counts as one space. Turns of one number stand in the order of role
    and text. Other columns are ignored; an empty table has no conversations. Only keys of the
    texts are shuffled. A conversation is aligned by one task, with a letter per turn in memory.
    """
    rows = _turns(turns, (id_col, turn_col, role_col, text_col))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(rf"[.!?]({SPACE})?\z")
    first = F.left("role", F.lit(1))
    rows = rows.select("id", "turn", "role", "start", "sum", blank.alias("blank"), ended.alias("ended"))
    copy = F.row_number().over(Window.partitionBy("id", "role", "sum").orderBy(*_order())) > 1
    fault = F.when(F.col("blank"), 0).when(copy, 1).when(~F.col("ended"), 2).otherwise(3)
    rows = _in_order(rows.repartition("id").withColumn("fault", fault)).select("id", "turn", first.alias("role"), "fault")
    numbers = ["gaps", *_FAULTS, "illegal", "cost"]
    schema = pa.schema([("id", pa.int64()), *[(n, pa.int64()) for n in numbers], ("audit", pa.string())])

    def audit(key: int | None, some: Iterable[tuple]) -> tuple:
        letters, faults, illegal = [], Counter(), 0
        low = high = before = None
        distinct = 0
        for _, turn, role, kind in some:
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
            faults[kind] += 1
            known = role if role in ("s", "u", "a") else "x"
            letters.append("-" if kind < 2 else known.upper() if kind == 2 else known)
        gaps = high - low + 1 - distinct if distinct else 0
        return (key, gaps, faults[0], faults[1], faults[2], illegal, *cheapest_edits("".join(letters)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _written((audit(key, some) for key, some in groupby(_read(batches), itemgetter(0))), schema)

    found = rows.mapInArrow(run, f"id long, {', '.join(f'{n} long' for n in numbers)}, audit string")
    return found.withColumnRenamed("id", id_col)


def repair_conversations(
    turns: DataFrame,
    audits: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Carry out the edits that `audit_conversations` found for the same turns.

    Returns id, place (from 0), role and text of all turns that are left, each conversation
    in one partition and in order. Inserted turns have an empty text. Each conversation's
    audit travels ahead of its turns, so a long one is never held whole.
    """
    rows = _turns(turns, (id_col, turn_col, role_col, text_col)).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select(F.col(id_col).cast("long").alias("id"), "audit")
    both = _in_order(rows.unionByName(edits, allowMissingColumns=True), F.col("audit").asc_nulls_last())
    schema = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repaired(some: Iterator[tuple]) -> Iterator[tuple]:
        key, *_, audit = next(some)
        size = len(audit) - audit.count("D")
        place = 0
        for edit in audit:
            if edit != "I":
                _, role, text, _ = next(some)
            if edit == "D":
                continue
            if edit != "K":
                role = ("assistant", "user")[(size - place) % 2 == 0]
            yield key, place, role, "" if edit == "I" else text
            place += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_read(batches), itemgetter(0))
        yield from _written((row for _, some in groups for row in repaired(some)), schema)

    done = both.select("id", "role", "text", "audit").mapInArrow(run, "id long, place long, role string, text string")
    return done.toDF(id_col, "place", role_col, text_col)


def conversation_checksums(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines `role:text` of every conversation, as `repair_conversations` returns them.

    Conversations with equal checksums say the same. Those without turns have no row.
    """
    id_col, _, role_col, text_col = repaired.columns
    schema = pa.schema([("id", pa.int64()), ("sha256", pa.string())])

    def checksum(some: Iterable[tuple]) -> str:
        made = hashlib.sha256()
        for i, (_, role, text) in enumerate(some):
            made.update(f"{'\n' if i else ''}{role}:{text}".encode())
        return made.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _written(((key, checksum(some)) for key, some in groupby(_read(batches), itemgetter(0))), schema)

    found = repaired.select(id_col, role_col, text_col).mapInArrow(run, "id long, sha256 string")
    return found.withColumnRenamed("id", id_col)
