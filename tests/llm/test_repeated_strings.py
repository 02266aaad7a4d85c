"""Repeated strings against a plain search through all of them, in made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import repeated_strings as rs


def plain_repeats(docs):
    """Kept bytes and removed runs for texts in order, each string of 100 bytes looked up in all earlier ones."""
    seen, out = set(), []
    for _, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            string = data[i:i + 100]
            if string in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(string)
        runs = [i for i, c in enumerate(covered) if c and (i == 0 or not covered[i - 1])]
        out.append((len(data), sum(covered), len(runs), bytes(b for b, c in zip(data, covered) if not c)))
    return out


def removed(frame):
    return [(r.n_bytes, sum(b - a for a, b in zip(r.begins or [], r.ends or [])), len(r.begins or []), bytes(r.kept))
            for r in frame.orderBy("doc_id").collect()]


def test_cover_has_every_difference():
    assert {(a - b) % rs.PERIOD for a in rs.COVER for b in rs.COVER} == set(range(rs.PERIOD))


@pytest.mark.parametrize("buckets,slice_bytes", [(16, 4 << 20), (3, 2000)])
def test_removals_match_a_plain_search(spark, monkeypatch, buckets, slice_bytes):
    monkeypatch.setattr(rs, "LEAST_BUCKETS", buckets)
    monkeypatch.setattr(rs.wordhash, "SLICE_BYTES", slice_bytes)
    g = random.Random(3)
    line = lambda n: "".join(g.choices("abcdefghé \n", k=n))
    passages = [line(n) for n in (99, 100, 101, 150, 400, 900)]
    docs = []
    for i in range(90):
        parts = [line(g.randint(0, 300)) for _ in range(3)]
        for _ in range(g.randint(0, 3)):
            p = g.choice(passages)
            a = g.randint(0, len(p) // 2)
            parts.insert(g.randint(0, len(parts)), g.choice([p, p[a:], p[:len(p) - a]]))
        docs.append("".join(parts))
    docs += [docs[3], docs[5][:50] + "x" + docs[5][50:], "", None, "a" * 1000, "a" * 99, "a" * 100, "ab" * 300, " " + docs[7] * 2]
    ids = g.sample(range(-50, 1000), len(docs))
    rows = list(zip(ids, docs))
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key long").repartition(4)
    assert removed(rs.without_repeats(table)) == plain_repeats(rows)


def test_repeated_rows_shared_ids_and_empty_tables(spark):
    a, b = "first made-up text " * 3 + "0123456789" * 9, "second text " * 3 + "abcdefghij" * 12
    table = spark.createDataFrame([(None, a), (1, a), (1, b), (1, b), (2, "z" * 50)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in rs.without_repeats(table).collect())
    kept = plain_repeats([(0, a), (1, a), (2, b)])
    assert got == sorted([(0, len(a), len(kept[0][3])), (1, len(a), 0), (1, len(b), len(kept[2][3])), (1, len(b), len(kept[2][3])), (2, 50, 50)])
    assert rs.without_repeats(table.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(rs, "repeated_spans", lambda rows: rows.select("key", *[F.array(F.lit(1)).alias(c) for c in ("begins", "ends")]).distinct())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rs.without_repeats(spark.createDataFrame([(i, "made-up text " * i) for i in range(40)], "doc_id long, text string"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" in plan and "Exchange" not in plan
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("texts_by_key")]
