"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation is an optional system turn and then user and assistant turns
in pairs.  Per conversation the cheapest edits are found that make it sound, turn
by turn: for each role that the last turn may have, the best edits so far.  These
lists share their beginnings as linked nodes.  Of equally cheap lists the first in
alphabetical order wins; two of them are compared by a search for their longest
common beginning, over ancestors at distances of powers of two and rolling hashes.

What all remaining lists share is decided and leaves the task at once, so a very
long conversation is neither held in memory nor grouped into one value.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Edits and what they cost: keep a turn, change its role, delete it, insert an empty one.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for a turn cut short that stays

# The initials of the roles that may follow the last one; nothing stands before the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

SPACES = " \t\n\x0b\f\r"
# Edits held before those that are decided are looked for, and rows written out at once.
OPEN_EDITS, BATCH_ROWS, BATCH_CHARS = 256, 4096, 1 << 22
_PRIME, _BASE = (1 << 61) - 1, 0x1B873593CC9E2D51


class Edits:
    """The last edit of a list; lists with equal beginnings share nodes.

    ``above[k]`` is the node ``2 ** k`` edits before and ``code`` the rolling
    hash of the whole list.
    """

    __slots__ = ("edit", "length", "code", "above")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit, self.length, self.code, self.above = edit, 0, 0, []
        if before is not None:
            self.length = before.length + 1
            self.code = (before.code * _BASE + ord(edit)) % _PRIME
            self.above.append(before)
            while len(self.above[-1].above) >= len(self.above):
                self.above.append(self.above[-1].above[len(self.above) - 1])

    def cut(self, length: int) -> Edits:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.above[(node.length - length).bit_length() - 1]
        return node

    def text(self, start: Edits | None = None) -> str:
        """The edits after ``start``."""
        node, found = self, []
        while node is not start and node.above:
            found.append(node.edit)
            node = node.above[0]
        return "".join(reversed(found))


def fork(a: Edits, b: Edits, same) -> tuple[Edits, Edits]:
    """The first nodes at which two lists of one length differ; ``a`` and ``b`` must differ by ``same``."""
    for k in reversed(range(len(a.above))):
        if k < len(a.above) and not same(a.above[k], b.above[k]):
            a, b = a.above[k], b.above[k]
    return a, b


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the edits of ``a`` stand before those of ``b`` in alphabetical order."""
    length = min(a.length, b.length)
    x, y = a.cut(length), b.cut(length)
    if x.code != y.code:
        x, y = fork(x, y, lambda m, n: m.code == n.code)
        m, n = x.above[0], y.above[0]
        while m is not n and m.edit == n.edit:  # equal hashes are checked edit by edit
            m, n = m.above[0], n.above[0]
        if m is n:
            return x.edit < y.edit
    return a.text() < b.text()


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self):
        self.start = Edits()
        self.best = {"": (0, self.start)}
        self.insert_turns()
        self.waiting: deque = deque()  # turns whose edit is not decided
        self.last = ""  # initial of the last decided role

    @staticmethod
    def offer(best: dict, last: str, cost: int, before: Edits, edit: str) -> None:
        known = best.get(last)
        if known is None or cost < known[0]:
            best[last] = cost, Edits(before, edit)
        elif cost == known[0] and comes_first(mine := Edits(before, edit), known[1]):
            best[last] = cost, mine

    def insert_turns(self) -> None:
        """Allow an inserted turn after each list, and drop lists that can no longer win."""
        for last in ("", "s", "a"):
            if last in self.best:
                cost, edits = self.best[last]
                self.offer(self.best, "u", cost + COSTS[INSERT], edits, INSERT)
        cost, edits = self.best["u"]
        self.offer(self.best, "a", cost + COSTS[INSERT], edits, INSERT)
        # After an assistant turn all can follow that can follow the start, but for a
        # system turn, which may be deleted; what follows a system turn can follow too.
        for last, lead in (("", COSTS[DELETE]), ("s", 0)):
            if last in self.best and self.best[last][0] > self.best["a"][0] + lead:
                del self.best[last]

    def add(self, turn: tuple, initial: str, must_go: bool, truncated: bool) -> Iterator[tuple]:
        """Take in the next turn; gives the edits that are decided, as ``decided`` does."""
        self.waiting.append(turn)
        best, extra = {}, TRUNCATED_COST * truncated
        for last, (cost, edits) in self.best.items():
            self.offer(best, last, cost + COSTS[DELETE], edits, DELETE)
            if not must_go:
                if initial and initial in FOLLOWS[last]:
                    self.offer(best, initial, cost + COSTS[KEEP] + extra, edits, KEEP)
                self.offer(best, FOLLOWS[last][-1], cost + COSTS[REROLE] + extra, edits, REROLE)
        self.best = best
        self.insert_turns()
        if len(self.waiting) % OPEN_EDITS == 0:
            yield from self.settle()

    def settle(self) -> Iterator[tuple]:
        """Give out what all lists share and build the rest anew, so that the nodes before are freed."""
        lists = [edits for _, edits in self.best.values()]
        length = min(e.length for e in lists)
        shared = lists[0].cut(length)
        for other in (e.cut(length) for e in lists[1:]):
            other = other.cut(shared.length)
            if shared is not other:
                shared = fork(shared, other, lambda m, n: m is n)[0].above[0]
        if shared is self.start:
            return
        yield from self.decided(shared.text(self.start))
        start, built = Edits(), {}
        for last, (cost, edits) in self.best.items():
            node, text = start, edits.text(shared)
            for i, edit in enumerate(text):
                node = built.setdefault(text[: i + 1], None) or Edits(node, edit)
                built[text[: i + 1]] = node
            self.best[last] = cost, node
        self.start = start

    def finish(self) -> Iterator[tuple]:
        """The edits still open, once all turns are in."""
        ends = [self.best[last] for last in ("", "a") if last in self.best]
        best = ends[0]
        for cost, edits in ends[1:]:
            if cost < best[0] or cost == best[0] and comes_first(edits, best[1]):
                best = cost, edits
        yield from self.decided(best[1].text(self.start))

    def decided(self, edits: str) -> Iterator[tuple]:
        """Each edit with its turn (None if inserted) and its new role (None if the turn keeps its own)."""
        for edit in edits:
            turn = None if edit == INSERT else self.waiting.popleft()
            role = None
            if edit in (INSERT, REROLE):
                self.last = FOLLOWS[self.last][-1]
                role = ROLES[self.last]
            elif edit == KEEP:
                self.last = turn[1][:1]
            yield edit, turn, role


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, ``copy`` and ``fault``, the first that holds of a turn.

    ``blank``: no visible character; ``duplicate``: role and text stand in an
    earlier turn; ``truncated``: the last visible character does not end a
    sentence.  NULL roles and texts count as empty.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.withColumn("copy", F.row_number().over(equal)).withColumn("fault", fault)


def _log_batch(rows: list[tuple], conv_type: pa.DataType, turn_type: pa.DataType) -> pa.RecordBatch:
    kinds = {
        "conv_id": conv_type, "step": pa.int64(), "edit": pa.string(), "cost": pa.int32(), "turn": turn_type,
        "role": pa.string(), "text": pa.string(), "fault": pa.string(), "illegal": pa.bool_(),
    }
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, one row per edit.

    Columns: ``conv_id``; ``step``, from 0; ``edit``: K keeps a turn, R changes
    its role, D deletes it, I inserts an empty one; ``cost``; ``turn``, ``role``
    and ``text``, after the edit; ``fault`` of the turn; ``illegal``, whether its
    role could not follow that of the turn before it.  The repaired conversation
    is the rows without D.  All rows of a conversation come together, in order.

    Turns are taken by ``turn``, NULL first; equal ones by role and text.  Roles
    are told by their first letter; turns of unknown roles are changed or
    deleted.  Turns without ``conv_id`` form one conversation, other columns are
    not read, and an empty table has no edits.
    """
    rows = find_faults(turns)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    rows = rows.repartition("conv_id").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, repair, current, step, before = [], 0, None, None, 0, None
        kinds = None

        def log(edits):
            nonlocal step, size
            for edit, turn, role in edits:
                number, own_role, text, fault, illegal = turn or (None, None, "", None, None)
                cost = COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                out.append((current, step, edit, cost, number, role or own_role, text, fault, illegal))
                step, size = step + 1, size + len(text)

        for batch in batches:
            kinds = batch.schema.field("conv_id").type, batch.schema.field("turn").type
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
            for conv_id, number, role, text, fault in zip(*columns):
                if repair is None or conv_id != current:
                    if repair:
                        log(repair.finish())
                    repair, current, step, before = Repair(), conv_id, 0, None
                initial = role[:1]
                illegal = before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                turn = number, role, text, fault, illegal
                log(repair.add(turn, initial, fault in ("blank", "duplicate"), fault == "truncated"))
                if len(out) >= BATCH_ROWS or size >= BATCH_CHARS:
                    yield _log_batch(out, *kinds)
                    out, size = [], 0
        if repair:
            log(repair.finish())
        if out:
            yield _log_batch(out, *kinds)

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = (
        f"conv_id {kind['conv_id']}, step bigint, edit string, cost int, turn {kind['turn']}, "
        "role string, text string, fault string, illegal boolean"
    )
    return rows.mapInArrow(run, schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, its edits and a checksum of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` the turns with that
    fault; ``cost`` and ``audit`` are the summed costs and the letters of the
    edits; ``repaired_sha256`` is taken over ``role:text`` of the repaired
    turns, one per line.
    """
    edits = repair_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["step"] == 0:
                    if summary:
                        found.append(summary.row(current))
                    current, summary = row["conv_id"], _Summary()
                summary.add(row)
            if found:
                yield _summary_batch(found, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if summary:
            yield _summary_batch([summary.row(current)], kind)

    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    return edits.mapInArrow(run, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summary_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    kinds = [conv_type, *[pa.int64()] * len(_COUNTS), pa.string(), pa.string()]
    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


class _Summary:
    """Counts, edits and checksum of one conversation, row by row."""

    def __init__(self):
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.last_turn = None
        self.letters, self.digest, self.lines = bytearray(), hashlib.sha256(), 0

    def add(self, row: dict) -> None:
        self.letters += row["edit"].encode()
        self.counts["cost"] += row["cost"]
        self.counts["illegal"] += bool(row["illegal"])
        if row["fault"]:
            self.counts[row["fault"]] += 1
        if row["turn"] is not None:
            if self.last_turn is not None:
                self.counts["gaps"] += max(0, row["turn"] - self.last_turn - 1)
            self.last_turn = row["turn"]
        if row["edit"] != DELETE:
            self.digest.update(f"{chr(10) * (self.lines > 0)}{row['role']}:{row['text']}".encode())
            self.lines += 1

    def row(self, conv_id) -> tuple:
        return conv_id, *self.counts.values(), self.letters.decode(), self.digest.hexdigest()
