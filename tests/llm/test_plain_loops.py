"""Shards and chat logs against plain loops, and all pipeline stages in a row, over made-up rows with odd ones among them."""

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import chat, sharding


def test_shards_match_a_walk_row_by_row(spark):
    # A third of the rows share one id, and so one cell of the ring.
    docs = spark.createDataFrame([(i if i % 3 else 7,) for i in range(600)] + [(None,)] * 5, "doc_id long")
    shards = 7
    bits, home = sharding.ring(shards)
    cells = {r.doc_id: r.h >> (64 - bits) & ((1 << bits) - 1)
             for r in docs.distinct().select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    room = [605 // shards + (s < 605 % shards) for s in range(shards)]
    want, over = Counter(), []
    for cell in sorted(cells[r.doc_id] for r in docs.collect()):
        if room[home[cell]]:
            room[home[cell]] -= 1
            want[cell, home[cell]] += 1
        else:
            over.append(cell)
    for cell in over:
        at = cell
        while not room[home[at]]:
            at = (at + 1) % len(home)
        room[home[at]] -= 1
        want[cell, home[at]] += 1
    assert Counter((cells[r.doc_id], r.shard) for r in sharding.assign(docs, shards).collect()) == want


def test_chat_logs_match_a_replay_event_by_event(spark):
    g = random.Random(8)
    pieces = ["<|im_start|>", "<|im_end|>", "<\\|im_sep|>", "[INST]", "[/INST]", "</s>", "<", "|", "\\", "\n", "é", " ok", "", None]
    log = [(c, seq, g.randrange(4), g.choice(["user", "assistant"]), g.choice(["delta", "delta", "delta", None, "edit", "regenerate"]),
            g.choice(pieces)) for c in (1, 2, None) for seq in range(60)]
    messages = defaultdict(dict)
    for conv, _, turn, role, op, text in log:
        if op in ("edit", "regenerate") or turn not in messages[conv]:
            messages[conv][turn] = [role, ""]
        messages[conv][turn][1] += text or ""
    events = spark.createDataFrame(g.sample(log * 2, 2 * len(log)), "conv_id long, seq long, turn long, role string, op string, text string")
    back = chat.read_back(chat.render(chat.fold(events))).collect()
    assert len(back) == 3
    for row in back:
        told = [tuple(messages[row.conv_id][turn]) for turn in sorted(messages[row.conv_id])]
        assert [tuple(m) for m in row.messages] == told
        assert row.loss_text == "".join(text for role, text in told if role == "assistant")


def test_the_pipeline_packs_each_distinct_clean_document_once(spark, tmp_path):
    g = random.Random(5)
    text = lambda: " ".join(str(g.random())[2:8] for _ in range(80)) + "."
    shared, clean = text(), [text() for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(clean)] + [
        (20, clean[0]), (21, clean[1] + " more"), (21, clean[1] + " more"), (22, "short"), (23, ""), (24, None), (None, None), (25, shared)]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    items = spark.createDataFrame([(1, shared), (None, None)], "item_id long, text string")
    for name, folder in (("full", docs), ("empty", docs.limit(0))):
        folder.write.parquet(str(tmp_path / name / "documents.parquet"))
        items.write.parquet(str(tmp_path / name / "benchmark.parquet"))
    assert "TOKENIZER_DIR" in os.environ
    packed = corpus_pipeline.run(spark, str(tmp_path / "full"))
    assert sorted(r.doc_id for r in packed.collect()) == list(range(6))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
