"""Ranked search against a plain loop over made-up documents."""

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import lexical_search


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_rankings(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = {}
        for term in terms(text):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
            for i, c in counts.items():
                if term in c:
                    m = 100 - 25 + (25 * sum(c.values()) * n_docs) // total
                    scores[i] = scores.get(i, 0) + w * (10**9 * c[term] // (1000 * c[term] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return rows


@pytest.mark.parametrize("documents_per_row,queries_per_pass", [(4096, 1024), (3, 4)])
def test_rankings_match_a_plain_loop(spark, monkeypatch, documents_per_row, queries_per_pass):
    monkeypatch.setattr(lexical_search, "DOCUMENTS", documents_per_row)
    monkeypatch.setattr(lexical_search, "QUERIES", queries_per_pass)
    monkeypatch.setattr(lexical_search, "PAIRS", 7)
    g = random.Random(5)
    words = [f"{c}{i}" for i in range(12) for c in "aBé"]
    text = lambda n: " ".join(g.choices(words, weights=range(1, len(words) + 1), k=n))
    docs = [(i, text(g.choice([1, 2, 5, 5, 5, 40]))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " ,;\n"), (203, docs[0][1]), (204, "rare " * 300), (205, "A0-a0_A0")]
    items = [(i, text(6)) for i in range(9)] + [(20, "rare a0 unknown"), (21, None), (22, "??"), (23, "unknown")]
    index, n = lexical_search.build_index(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string"))
    found = lexical_search.search(index, n, spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_rankings(docs, items, 20))


def test_missing_ids_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "x y"), (3, "x y"), (3, "x y"), (4, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "x"), (1, "x")], "item_id long, text string")
    index, n = lexical_search.build_index(docs)
    found = [(r.item_id, r.rank, r.doc_id) for r in lexical_search.search(index, n, items).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 3), (1, 2, 3), (1, 3, None)] * 2, key=str)
    assert lexical_search.search(index, n, items.limit(0)).count() == 0
    index, n = lexical_search.build_index(docs.limit(0))
    assert lexical_search.search(index, n, items).count() == 0
