"""Stages that keep or drop whole rows, on made-up tables with clashing columns, shared ids and repeated rows."""

import random

import pytest

from starmart.llm import decontamination, quality_rules

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id long, id long, hash long, row string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", None, 1, 2, 3, "x") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    g = random.Random(9)
    return [" ".join(str(g.random())[2:8] for _ in range(60)) for _ in range(3)]


def test_contaminated_rows_go_by_id_and_text(spark, texts):
    a, b, _ = texts
    items = spark.createDataFrame([(1, a[:200])], "item_id long, text string")
    docs = table(spark, [(1, a), (1, b), (None, a), (2, None), (3, b), (3, b)])
    kept = decontamination.accept(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(1, b), (2, ""), (3, b), (3, b)])
    assert decontamination.accept(docs, items.limit(0)).count() == 6
    assert decontamination.accept(docs.limit(0), items).count() == 0


def test_quality_rules_keep_clashing_columns(spark, texts):
    docs = table(spark, [(1, texts[0]), (2, None), (2, "short")])
    kept = quality_rules.accept(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
