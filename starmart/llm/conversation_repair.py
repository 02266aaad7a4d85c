"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system message, then pairs of a user and an assistant
message, told apart by the first letters of their roles. ``KEEP``, ``REROLE`` (to user or assistant),
``DELETE`` and ``INSERT`` (an empty user or assistant message) turn any conversation into a sound one.
Blank and repeated messages must go; keeping a message that breaks off costs extra. The cheapest
edits win, and of several the ones whose letters come first in ASCII order.

The costs are those of a Viterbi search over four states. Rows are sorted over all tasks, so a very long
conversation lies in many of them. Every task computes the costs from its last row backwards. Where
a conversation goes on in the next task, the costs at its end are guessed first, and
computed again while they differ by more than a constant from those the next task found; after a
few messages, different guesses nearly always lead to the same differences. The edits are then
read forwards from these costs. Only the costs at the ends of tasks go through the driver.

A null role or text is empty, and messages without a turn come first. Messages of one turn stand in an order that depends on
their content only, so repeated rows lie together. Conversations without an id form one. Empty tables give empty results.
Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import save

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: States: nothing yet, after the system message, after a user message, after an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
ALTERNATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Messages and characters that one row of the sorted table holds.
MESSAGES, CHARACTERS = 4096, 1 << 20

SPACES = " \t\n\v\f\r"
PIECES = ("conv_id long, part int, no int, turns array<long>, roles array<string>, texts array<string>, "
          "hashes array<long>, codes string")
EDGES = "part int, first long, last long, single boolean, start array<double>, leads array<int>"
Vector = tuple[int, ...]


def fault(role: str, text: str) -> str:
    """A message as one letter: ``b`` if blank, else the role's first letter (``o`` for others), large if the text breaks off."""
    last = text.rstrip(SPACES)[-1:]
    if not last:
        return "b"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial if last in ".!?" else initial.upper()


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted messages as rows of up to ``MESSAGES`` of one conversation; ``part`` and ``no`` give their order."""
    part, no, held, out = TaskContext.get().partitionId(), 0, [], []
    current, seen, size, total = None, set(), 0, 0
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("no", pa.int32()), ("turns", pa.list_(pa.int64())),
                        ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
                        ("hashes", pa.list_(pa.int64())), ("codes", pa.string())])

    def close() -> None:
        turns, roles, texts, hashes, codes = zip(*held)
        out.append({"conv_id": current, "part": part, "no": no, "turns": turns, "roles": roles, "texts": texts,
                    "hashes": hashes, "codes": "".join(codes)})

    for batch in batches:
        for conv, turn, role, text, key in zip(*(c.to_pylist() for c in batch.columns)):
            if held and (conv != current or len(held) == MESSAGES or size > CHARACTERS):
                close()
                no, held, size = no + 1, [], 0
                if total > 8 * CHARACTERS or len(out) > 1000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, total = [], 0
            if conv != current:
                current, seen = conv, set()
            code = fault(role, text)
            held.append((turn, role, text, key, "d" if code != "b" and key in seen else code))
            seen.add(key)
            size, total = size + len(text), total + len(text)
    if held:
        close()
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def closed(costs: list[float]) -> list[float]:
    """Costs when messages may be inserted too."""
    for _ in range(2):
        costs = [min(c, INSERT_COST + costs[ALTERNATE[s]]) for s, c in enumerate(costs)]
    return costs


#: What is still to pay in each state when no message follows.
FINAL: Vector = tuple(closed([0, float("inf"), float("inf"), 0]))


def choices(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that take in a message: letter, cost and next state."""
    out = [(DELETE, DELETE_COST, state)]
    if code not in "bd":
        extra = TRUNCATED_COST if code.isupper() else 0
        if (state, code.lower()) in KEPT:
            out.append((KEEP, extra, KEPT[state, code.lower()]))
        out.append((REROLE, REROLE_COST + extra, ALTERNATE[state]))
    return out


@lru_cache(1 << 16)
def before(code: str, after: Vector) -> tuple[Vector, float]:
    """Costs before a message from those after it: their differences, and the least of them."""
    costs = closed([min(cost + after[to] for _, cost, to in choices(code, s)) for s in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(1 << 16)
def edits(code: str, after: Vector, state: int) -> tuple[str, int]:
    """The first letters among the cheapest edits that take in a message, and the state they lead to."""
    costs, least = before(code, after)
    letters = ""
    while True:
        options = [(letter, cost + after[to], to) for letter, cost, to in choices(code, state)]
        options.append((INSERT, INSERT_COST + costs[ALTERNATE[state]] + least, ALTERNATE[state]))
        letter, _, to = min(o for o in options if o[1] == costs[state] + least)
        letters, state = letters + letter, to
        if letter != INSERT:
            return letters, state


def backwards(codes: str, after: Vector) -> list[Vector]:
    """Costs after each message, and before the first one as the last entry of the reversed list."""
    out = [after]
    for code in reversed(codes):
        out.append(before(code, out[-1])[0])
    return out


def conversations(table: pa.Table) -> list[tuple[int | None, list[tuple[int, str]]]]:
    """The conversations of one part in order, each with its pieces."""
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("no", "conv_id", "codes"))), key=lambda r: r[0])
    return [(conv, [(no, codes) for no, _, codes in group]) for conv, group in groupby(rows, key=lambda r: r[1])]


def edge_costs(table: pa.Table, ends: dict[int, Vector]) -> pa.Table:
    """Costs before the first message of a part, and the state after its last one for each state before it."""
    part = table.column("part")[0].as_py()
    found = conversations(table)
    (first, head), (last, tail) = found[0], found[-1]
    head, tail = ("".join(codes for _, codes in p) for p in (head, tail))
    end = ends.get(part, FINAL)
    start = backwards(head, end if len(found) == 1 else FINAL)[-1]
    costs, leads = backwards(tail, end), []
    for state in range(4) if len(found) == 1 else [START]:
        for code, after in zip(tail, costs[-2::-1]):
            state = edits(code, after, state)[1]
        leads.append(state)
    return pa.table({"part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()), "last": pa.array([last], pa.int64()),
                     "single": [len(found) == 1], "start": pa.array([[float(c) for c in start]], pa.list_(pa.float64())),
                     "leads": pa.array([leads], pa.list_(pa.int32()))})


def stitched(codes: DataFrame) -> tuple[dict[int, Vector], dict[int, int], set[int]]:
    """For each part: costs at its end, the state it begins in, and which parts' last conversation goes on.

    Parts are computed again until no costs at an end differ from those that the next part begins with.
    """
    ends: dict[int, Vector] = {}

    def edges(parts: DataFrame) -> dict[int, dict]:
        found = parts.groupBy("part").applyInArrow(lambda table: edge_costs(table, ends), EDGES)
        return {r["part"]: r for r in found.collect()}  # one row a part

    rows = edges(codes)
    order = sorted(rows)
    goes_on = {p for p, q in zip(order, order[1:]) if rows[p]["last"] == rows[q]["first"]}
    while True:
        true = {p: tuple(rows[q]["start"]) for p, q in zip(order, order[1:]) if p in goes_on}
        again = [p for p in true if true[p] != ends.get(p, FINAL)]
        if not again:
            break
        ends = true
        rows.update(edges(codes.where(F.col("part").isin(again))))
    states, state = {}, START
    for part in order:
        states[part] = state
        row = rows[part]
        state = (row["leads"][state] if row["single"] else row["leads"][0]) if part in goes_on else START
    return ends, states, goes_on


def traced(codes: DataFrame) -> DataFrame:
    """The edits of every piece (``audit``), with its codes and the state before it."""
    ends, states, goes_on = stitched(codes)

    def trace(table: pa.Table) -> pa.Table:
        part, found, rows = table.column("part")[0].as_py(), conversations(table), []
        for i, (conv, parts) in enumerate(found):
            state = states[part] if i == 0 else START
            open_ = i == len(found) - 1 and part in goes_on
            costs = backwards("".join(codes for _, codes in parts), ends[part] if open_ else FINAL)
            costs.pop()
            for no, codes in parts:
                begin, audit = state, []
                for code in codes:
                    letters, state = edits(code, costs.pop(), state)
                    audit.append(letters)
                if no == parts[-1][0] and not open_:
                    audit.append(INSERT * (FINAL[state] // INSERT_COST))
                rows.append((conv, part, no, begin, codes, "".join(audit)))
        columns = list(zip(*rows))
        return pa.table([pa.array(columns[0], pa.int64()), *[pa.array(c, pa.int32()) for c in columns[1:4]],
                         *map(pa.array, columns[4:])], names=["conv_id", "part", "no", "state", "codes", "audit"])

    return codes.groupBy("part").applyInArrow(trace, "conv_id long, part int, no int, state int, codes string, audit string")


def with_earlier_repeats(table: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``no`` and ``codes``, where messages that an earlier part holds count as repeated."""
    held = table.select("conv_id", "part").distinct().groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("long_id"))
    long_ = table.join(held, F.col("conv_id").eqNullSafe(F.col("long_id"))).select("conv_id", "part", F.explode("hashes").alias("hash")).distinct()
    first = long_.groupBy("conv_id", "hash").agg(F.min("part").alias("part"), F.max("part").alias("to")).where("part < to")
    known = first.select(F.col("conv_id").alias("c"), F.col("hash").alias("h"), F.col("part").alias("since"))
    later = long_.join(known, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("hash") == F.col("h")) & (F.col("part") > F.col("since")))
    later = later.groupBy("part").agg(F.collect_set("hash").alias("earlier"))  # only a part's first conversation has earlier parts

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for text, hashes, first, earlier in zip(*(batch.column(c).to_pylist() for c in ("codes", "hashes", "first", "earlier"))):
                if earlier and first:
                    earlier = set(earlier)
                    text = "".join("d" if c != "b" and h in earlier else c for c, h in zip(text, hashes))
                codes.append(text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(codes, pa.string())], ["conv_id", "part", "no", "codes"])

    begin = table.groupBy("part").agg(F.min_by(F.struct("conv_id"), "no").alias("begin"))
    parts = begin.join(later, "part").select("part", "begin", "earlier")
    marked = table.select("conv_id", "part", "no", "codes", "hashes").join(parts, "part", "left")
    first = F.col("begin").isNotNull() & F.col("conv_id").eqNullSafe(F.col("begin.conv_id"))
    return marked.select("conv_id", "part", "no", "codes", F.when(first, F.col("hashes")).alias("hashes"), first.alias("first"),
                         F.when(first, F.col("earlier")).alias("earlier")).mapInArrow(mark, "conv_id long, part int, no int, codes string")


def repairs(messages: DataFrame) -> DataFrame:
    """Pieces of conversations with their ``codes``, ``audit`` and repaired ``new_roles`` and ``new_texts``.

    The pieces of a conversation lie in one partition, in order.
    """
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("role", "text")).withColumn("salt", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "key", "salt"]
    table = save(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("salt").mapInArrow(pieces, PIECES), "conversation-pieces")
    codes = save(with_earlier_repeats(table), "conversation-codes")
    edits_ = traced(codes).withColumn("kind", F.lit(0))
    texts = table.select(F.lit(1).alias("kind"), "conv_id", "part", "no", "turns", "roles", "texts")
    both = edits_.unionByName(texts, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "no", "kind")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["kind"] == 0:
                    plan = row
                    continue
                state, old, roles, texts = plan["state"], iter(zip(row["roles"], row["texts"], plan["codes"])), [], []
                for letter in plan["audit"]:
                    role, text, code = ("", "", "") if letter == INSERT else next(old)
                    if letter == DELETE:
                        continue
                    state = KEPT[state, code.lower()] if letter == KEEP else ALTERNATE[state]
                    roles.append(role if letter == KEEP else NAMES[state])
                    texts.append(text)
                out.append((row["conv_id"], row["part"], row["no"], row["turns"], plan["codes"],
                            "".join(r[:1] if r[:1] in ("s", "u", "a") else "o" for r in row["roles"]), plan["audit"], roles, texts))
            if out:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.string(), pa.string(), pa.string(),
                         pa.list_(pa.string()), pa.list_(pa.string())]
                names = ["conv_id", "part", "no", "turns", "codes", "initials", "audit", "new_roles", "new_texts"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return both.mapInArrow(apply, "conv_id long, part int, no int, turns array<long>, codes string, initials string, "
                                  "audit string, new_roles array<string>, new_texts array<string>")


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``role`` and ``text``, ordered by ``part``, ``no`` and ``at``."""
    return (repairs(messages).select("conv_id", "part", "no", F.posexplode(F.arrays_zip("new_roles", "new_texts")).alias("at", "m"))
            .select("conv_id", "part", "no", "at", F.col("m.new_roles").alias("role"), F.col("m.new_texts").alias("text")))


class Report:
    """Figures of one conversation, added up piece by piece."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.low, self.high, self.turns = conv_id, None, None, 0
        self.faults = dict.fromkeys(["b", "d", "truncated", "illegal"], 0)
        self.initial, self.cost, self.audit, self.digest, self.begun = "", 0, [], hashlib.sha256(), False

    def add(self, row: dict) -> None:
        for turn in row["turns"]:
            if turn is not None and turn != self.high:
                self.low = turn if self.low is None else self.low
                self.high, self.turns = turn, self.turns + 1
        for pair in zip(self.initial + row["initials"], (self.initial + row["initials"])[1:]):
            self.faults["illegal"] += "".join(pair) not in ("su", "ua", "au")
        self.initial = row["initials"][-1:]
        self.faults["b"] += row["codes"].count("b")
        self.faults["d"] += row["codes"].count("d")
        self.faults["truncated"] += sum(c.isupper() for c in row["codes"])
        price = {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}
        self.cost += sum(price[letter] for letter in row["audit"])
        taken = [letter for letter in row["audit"] if letter != INSERT]
        self.cost += TRUNCATED_COST * sum(c.isupper() and letter != DELETE for c, letter in zip(row["codes"], taken))
        self.audit.append(row["audit"])
        for role, text in zip(row["new_roles"], row["new_texts"]):
            self.digest.update((("\n" if self.begun else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.cost, "".join(self.audit), self.digest.hexdigest())


def reports(messages: DataFrame) -> DataFrame:
    """One row per conversation: missing turns, faults, the cost of the edits, their letters and a digest of the result."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        report = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n in names[-2:] else pa.int64()) for n, c in zip(names, zip(*rows))], names)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if report is None or row["conv_id"] != report.conv_id:
                    done += [report.row()] if report else []
                    report = Report(row["conv_id"])
                report.add(row)
            if done:
                yield batch_of(done)
        if report:
            yield batch_of([report.row()])

    return repairs(messages).mapInArrow(fold, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                              "cost long, audit string, repaired_sha256 string")
