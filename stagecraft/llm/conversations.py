"""Repair of conversations whose turns don't alternate between user and assistant.

A sound conversation has an optional system turn first and then pairs of a user and an assistant
turn: its roles' first letters read ``(s?(ua)+)?``. Each turn is kept (cost 0), given the other role
(2) or deleted (3), and empty turns may be inserted (2). Blank and duplicate turns must go; keeping a
truncated one costs 1. Of the cheapest repairs, the one whose edits' letters (D, I, K, R) sort first
is made.

The turns are aligned with the grammar's string of every feasible length by Wagner and Fischer's
tables. All lengths share their ends, so one table filled from the back holds them all. An alignment
that is easy to find bounds the cost, and with it how far turns and string may drift apart (Ukkonen's
band). Conversations of more than ``BLOCK`` turns are aligned block by block, each for all ways in
which the rest may begin, which gives the same repair in bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.tables import written

BLOCK = 1024
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = r"\x20\x09-\x0D"

# A turn's code: 0 to 3 for its role's letter (another, s, u, a), plus these.
_SYSTEM, _FORCED, _CUT = 1, 4, 8
_NEVER = 1 << 40
# What may follow: anything; the rest after an assistant turn; a pair at least; an assistant turn.
_START, _PAIRS, _PAIR, _ANSWER = range(4)
_LAST = {_START: (0, ""), _PAIRS: (0, ""), _PAIR: (4, "ua"), _ANSWER: (2, "a")}


class _Table:
    """Costs of aligning each tail of a block's turns with each tail of the alternating string.

    ``after`` holds the cost of what follows the block for each way in which it may begin. Row 0 of
    ``costs[i]`` is for strings that end in an assistant turn, row 1 for those that end in a user turn.
    """

    def __init__(self, codes: np.ndarray, after: list[int]):
        self.codes, self.after, n = codes.tolist(), after, len(codes)
        free = codes & _FORCED == 0
        self.left = np.concatenate((np.cumsum(free[::-1])[::-1], [0])).tolist()  # turns from each on that may stay
        self.band = self._drift(codes[free] & 3) // 2 + 2
        width = np.arange(2 * self.band + 1)
        odd = (width + np.array([[0], [1]])) % 2
        change = {(c, b): np.where((odd + b) % 2 == 1, 2 * (c != 3), 2 * (c != 2)) for c in range(4) for b in (0, 1)}
        row = np.full((2, len(width)), _NEVER)
        row[:, self.band] = after[_PAIRS], after[_ANSWER]
        self.costs = [row]
        for i in range(n - 1, -1, -1):
            code = self.codes[i]
            if code & _FORCED:
                row = row + 3
            else:
                kept = row + change[code & 3, (self.left[i] - self.band) % 2] + (code & _CUT > 0)
                kept[:, :-1] = np.minimum(kept[:, :-1], row[:, 1:] + 3)
                row = kept
            row = np.minimum.accumulate(row - 2 * width, axis=1) + 2 * width
            self.costs.append(row)
        self.costs.reverse()

    def _drift(self, letters: np.ndarray) -> int:
        """How much more than the turns' own faults an alignment without insertions costs at most."""
        turn, worst = np.arange(len(letters)) % 2, 0
        for first in (2, 3):
            wrong = int(np.count_nonzero(letters != np.where(turn == 0, first, 5 - first)))
            worst = max(worst, 2 * wrong)
        ends = self.after[_PAIRS], self.after[_ANSWER]
        return worst + max(ends) - min(ends)

    def cost(self, i: int, p: int, k: int) -> int:
        at = k - self.left[i] + self.band
        return int(self.costs[i][p, at]) if k >= 0 and 0 <= at <= 2 * self.band else _NEVER

    def ways(self, i: int, state: int) -> list[tuple[int, int, int]]:
        """Cost, row and length of each string that may stand for the turns from ``i`` on."""
        first = self.left[i] - self.band
        starts_with_answer = state == _ANSWER
        out = []
        for p in (0, 1):
            begin = (p + starts_with_answer) % 2
            if p == 0 and state in (_START, _PAIR):
                begin = 2  # no turns at all is another matter for these
            begin = max(begin, first + (begin - first) % 2)
            values = self.costs[i][p, begin - first :: 2].tolist()
            out += [(v, p, k) for v, k in zip(values, range(begin, first + 2 * self.band + 1, 2)) if v < _NEVER // 2]
        if state in (_START, _PAIR):
            out.append((3 * (len(self.codes) - i) + self.after[state], -1, 0))
        return out

    def systems(self) -> list[int]:
        """The turns that may stay as the system turn."""
        return [i for i, c in enumerate(self.codes) if c & (3 | _FORCED) == _SYSTEM]

    def least(self, state: int) -> int:
        best = min(self.ways(0, state))[0]
        if state == _START:
            for i in self.systems():
                if 3 * i < best:
                    best = min(best, 3 * i + (self.codes[i] & _CUT > 0) + min(self.ways(i + 1, _PAIR))[0])
        return best

    def edits(self, i: int, p: int, k: int) -> tuple[str, str]:
        """The first in order of the cheapest edits for one string, and the letters that they leave."""
        edits, letters, n = [], [], len(self.codes)
        if p < 0:
            return "D" * (n - i), "-" * (n - i)
        now = self.cost(i, p, k)
        while i < n:
            letter = "ua"[(k + p) % 2]
            if self.cost(i + 1, p, k) + 3 == now:
                edit, i = "D", i + 1
            elif self.cost(i, p, k - 1) + 2 == now:
                edit, k = "I", k - 1
            else:
                edit, i, k = "K" if "-sua"[self.codes[i] & 3] == letter else "R", i + 1, k - 1
            edits.append(edit)
            letters.append("-" if edit == "D" else letter)
            now = self.cost(i, p, k)
        return "".join(edits), "".join(letters)

    def first(self, state: int) -> tuple[str, str, int]:
        """Of the cheapest edits from ``state`` the first in order, their letters, and the state they lead to."""
        best, found = self.least(state), []
        leads = lambda p, k: state if p < 0 else _ANSWER if p else _PAIRS
        for cost, p, k in self.ways(0, state):
            if cost == best:
                found.append((*self.edits(0, p, k), leads(p, k)))
        for i in self.systems() if state == _START else []:
            ahead = 3 * i + (self.codes[i] & _CUT > 0)
            for cost, p, k in self.ways(i + 1, _PAIR) if ahead <= best else []:
                if cost + ahead == best:
                    edits, letters = self.edits(i + 1, p, k)
                    found.append(("D" * i + "K" + edits, "-" * i + "s" + letters, _PAIR if p < 0 else leads(p, k)))
        return min(found)


def alignment(codes: bytes, block: int = BLOCK) -> tuple[str, str]:
    """The edits for turns with these codes, and the role letter that each leaves (``-`` for none)."""
    turns = np.frombuffer(codes, dtype=np.uint8).astype(np.int64)
    starts = range(0, len(turns), block)
    after = [[_LAST[s][0] for s in range(4)]]
    table = None
    for at in reversed(starts):
        table = _Table(turns[at : at + block], after[-1])
        if at:
            after.append([table.least(s) for s in range(4)])
    state, edits, letters = _START, [], []
    for at, rest in zip(starts, reversed(after)):
        if at:
            table = _Table(turns[at : at + block], rest)
        e, l, state = table.first(state)
        edits.append(e)
        letters.append(l)
    last = _LAST[state][1]
    return "".join(edits) + "I" * len(last), "".join(letters) + last


@lru_cache(maxsize=1 << 14)
def _short_alignment(codes: bytes) -> tuple[str, str]:
    return alignment(codes)


def _by_turn(codes: bytes) -> tuple[list[str], list[str]]:
    """The alignment cut into one piece for each turn: insertions before it, then its own edit."""
    edits, letters = _short_alignment(codes) if len(codes) <= 32 else alignment(codes)
    ends = [i + 1 for i, e in enumerate(edits) if e != "I"]
    ends[-1] = len(edits)
    cuts = list(zip([0, *ends], ends))
    return [edits[a:b] for a, b in cuts], [letters[a:b] for a, b in cuts]


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits for each turn; the turns come in order, conversation by conversation."""

    def done(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        codes = rows["code"].to_numpy().astype(np.uint8).tobytes()
        starts = np.flatnonzero(rows["place"].to_numpy() == 1).tolist()
        edits, letters = [], []
        for a, b in zip(starts, [*starts[1:], len(codes)]):
            e, l = _by_turn(codes[a:b])
            edits += e
            letters += l
        made = {"edits": pa.array(edits, pa.string()), "letters": pa.array(letters, pa.string())}
        return pa.record_batch({"conv_id": rows["conv_id"], "place": rows["place"]} | made)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column("place").to_numpy() == 1)
        if len(starts):  # all before the last start is complete
            last = int(starts[-1])
            held.append(batch.slice(0, last))
            if sum(b.num_rows for b in held):
                yield done(held)
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if sum(b.num_rows for b in held):
        yield done(held)


def repairs(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row for each, in the order of ``place`` and ``step``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A conversation's turns are
    taken by ``turn``, nulls first, then by role and text. A null role or text counts as one space, and
    a null ``conv_id`` is a conversation like any other. Columns: ``conv_id, place, step, edit, turn,
    role, text, fault, new_role, new_text``. ``place`` numbers the turns from 1, ``step`` the edits at
    one turn. A turn's own edit is ``K``, ``R`` or ``D``; ``I`` inserts an empty turn. ``fault`` is
    ``blank`` (white space only), ``duplicate`` (role and text seen earlier), ``truncated`` (ends
    without ``.``, ``!`` or ``?``) or null. What an edit leaves is in the last two columns, null after
    ``D``; a turn that is kept keeps its role as written.

    Texts stay out of the alignment: it sees a number for each turn. However long a conversation is, no
    task holds more of it than that.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = written(rows.withColumn("place", F.row_number().over(order).cast("long")), "turns")

    end = F.regexp_extract("text", f"([^{_SPACE}])[{_SPACE}]*\\z", 1)
    same = F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))
    facts = rows.select("conv_id", "place", F.substring("role", 1, 1).alias("letter"), end.alias("end"), same.alias("same"))
    again = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("place")) > 1
    fault = F.when(F.col("end") == "", BLANK).when(again, DUPLICATE).when(~F.col("end").isin(".", "!", "?"), TRUNCATED)
    letter = F.when(F.col("letter") == "", 0).otherwise(F.instr(F.lit("sua"), F.col("letter")))
    faults = written(facts.select("conv_id", "place", letter.alias("code"), fault.alias("fault")), "faults")

    forced = F.coalesce(F.col("fault").isin(BLANK, DUPLICATE), F.lit(False))
    cut = F.coalesce(F.col("fault") == TRUNCATED, F.lit(False))
    code = F.col("code") + F.when(forced, _FORCED).when(cut, _CUT).otherwise(0)
    coded = faults.select("conv_id", "place", code.cast("int").alias("code"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    aligned = (
        coded.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        .mapInArrow(_aligned, f"conv_id {kind}, place long, edits string, letters string")
    )

    def same_turn(left: DataFrame, right: DataFrame) -> F.Column:
        return left["conv_id"].eqNullSafe(right["conv_id"]) & (left["place"] == right["place"])

    joined = rows.join(faults, same_turn(rows, faults)).drop(faults["conv_id"], faults["place"])
    joined = joined.join(aligned, same_turn(rows, aligned)).drop(aligned["conv_id"], aligned["place"])
    steps = joined.select(
        "conv_id", "place", "turn", "role", "text", "fault", "letters",
        F.posexplode(F.split("edits", "")).alias("step", "edit"),
    )
    own, left = F.col("edit") != "I", F.col("edit") != "D"
    role = F.when(F.substring(F.col("letters"), F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    return steps.select(
        "conv_id", "place", "step", "edit",
        *[F.when(own, F.col(c)).alias(c) for c in ("turn", "role", "text", "fault")],
        F.when(F.col("edit") == "K", F.col("role")).when(left, role).alias("new_role"),
        F.when(own & left, F.col("text")).when(left, F.lit("")).alias("new_text"),
    )


class _Summary:
    """What is known of one conversation while its edits pass by."""

    def __init__(self, conv_id: object):
        self.conv_id, self.counts, self.audit, self.cost = conv_id, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], 0
        self.turns, self.first, self.last, self.illegal, self.before = 0, None, None, 0, None
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: str, turn: int | None, role: str | None, fault: str | None, new_role: str | None, new_text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == TRUNCATED and edit != "D")
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{new_role}:{new_text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation in what :func:`repairs` returns.

    ``conv_id``; ``gaps``, the numbers missing between its first and last ``turn``; how many turns are
    ``blank``, ``duplicate`` and ``truncated``; ``illegal``, neighbouring turns whose roles may not
    follow each other; ``cost`` and ``audit``, the edits' cost and letters; ``repaired_sha256`` of the
    repaired turns as ``role:text`` lines. The turns pass by one at a time, so a conversation's length
    doesn't matter.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    schema = f"conv_id {kind}, " + ", ".join(f"{c} long" for c in names[1:7]) + ", audit string, repaired_sha256 string"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
            types = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        now, key = None, None
        for batch in batches:
            rows, key = [], batch.schema.field("conv_id").type
            for conv_id, begins, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if begins:
                    rows += [now.row()] if now else []
                    now = _Summary(conv_id)
                now.add(*edit)
            if rows:
                yield out(rows, key)
        if now:
            yield out([now.row()], key)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    begins = (F.col("place") == 1) & (F.col("step") == 0)
    return ordered.select("conv_id", begins, "edit", F.col("turn").cast("long"), "role", "fault", "new_role", "new_text").mapInArrow(work, schema)
