"""Repairs against a search through all edits, over made-up chats with every kind of fault."""

import hashlib
import heapq
import random
import re

import pytest

from starmart.llm import conversation_repair

LETTERS = re.compile(r"(s?(ua)+)?\Z")


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """Cost, letters and result of the cheapest edits, found by trying all of them in order of cost."""
    marks = faults(rows)
    heap = [(0, "", 0, ())]
    done = set()
    while heap:
        cost, audit, at, result = heapq.heappop(heap)
        initials = "".join(r[:1] or "-" for r, _ in result)
        if (at, initials[-1:], initials == "s") in done:
            continue
        if at == len(rows) and LETTERS.match(initials):
            return cost, audit, result
        if at == len(rows) or marks[at] not in ("blank", "duplicate"):
            done.add((at, initials[-1:], initials == "s"))
        options = [(3, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            options.append((4, "D", at + 1, None))
            if marks[at] not in ("blank", "duplicate"):
                extra = 3 * (marks[at] == "truncated")
                options.append((extra, "K", at + 1, (rows[at][1], rows[at][2])))
                options += [(3 + extra, "R", at + 1, (role, rows[at][2])) for role in ("user", "assistant")]
        for price, letter, to, message in options:
            new = result + ((message,) if message else ())
            if re.match(r"(s?(ua)*u?)?\Z", "".join(r[:1] or "-" for r, _ in new)):
                heapq.heappush(heap, (cost + price, audit + letter, to, new))
    raise AssertionError


def plain_report(conv, rows):
    marks = faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [(a[1][:1] + b[1][:1]) for a, b in zip(rows, rows[1:])]
    cost, audit, result = plain_repair(rows)
    return (conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(marks.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest())


@pytest.mark.parametrize("pieces", [4096, 2])
def test_repairs_match_a_search_through_all_edits(spark, monkeypatch, pieces):
    monkeypatch.setattr(conversation_repair, "MESSAGES", pieces)
    g = random.Random(7)
    chats = {}
    for conv in range(150):
        turns = sorted(g.sample(range(12), g.randint(1, 7)))
        chats[conv] = [(t, g.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                        g.choice(["Yes.", "No", " \n", f"Text {t}.", f"Line {t}!\n", "é"])) for t in turns]
    chats[500] = [(t, g.choice(["user", "assistant", "system", "tool"]), g.choice([f"Text {t % 700}.", f"Part {t}", ""])) for t in range(3000)]
    rows = [(c, *m, "x") for c, chat in chats.items() for m in chat]
    g.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(5)
    want = [plain_report(c, chat) for c, chat in chats.items() if c != 500]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # small sorted parts stay apart, so conversations go on from one task to the next
    got = {r[0]: tuple(r) for r in conversation_repair.reports(table).collect()}
    spark.conf.set(merge, "true")
    assert got.keys() == chats.keys()
    assert [got[c] for c, *_ in want] == want
    # The long conversation spans several tasks; one task that holds all of it must find the same.
    monkeypatch.setattr(conversation_repair, "MESSAGES", 4096)
    alone = conversation_repair.reports(table.where("conv_id = 500").coalesce(1).repartition(1)).collect()
    assert got[500] == tuple(alone[0])
    codes = "".join(conversation_repair.fault(r, t) for _, r, t in chats[500])
    assert got[500][2] == codes.count("b")


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (1, None, "user", "Hi."), (1, None, "user", "Hi."), (2, 5, None, "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.audit) for r in conversation_repair.reports(table).collect()}
    assert got == {None: (0, 1, 0, 0, "DKI"), 1: (0, 0, 1, 0, "KDI"), 2: (0, 0, 0, 1, "D")}
    assert conversation_repair.reports(table.limit(0)).count() == 0
    assert conversation_repair.repaired_messages(table).where("conv_id = 2").count() == 0
