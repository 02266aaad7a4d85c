"""Learnt models by held-out accuracy, and token files by an exact round trip."""

import os
import random
import sys
import zlib

import numpy as np

from starmart.llm import language, quality_model, token_files, tokens


def test_languages_of_unseen_and_mixed_texts(spark):
    g = random.Random(3)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["tsch", "ung", "kei"]}  # two made-up languages
    text = lambda lang, n: " ".join("".join(g.choice(sounds[lang]) for _ in range(3)) for _ in range(n))
    known = spark.createDataFrame([(text(x, 40), x) for x in sounds for _ in range(20)], "text string, lang string")
    asked = [text("aa", 8), text("bb", 8), text("aa", 30) + " " + text("bb", 10), None, "12 !?", ""]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict(docs, *language.learn(known)).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert [found[i].n_langs for i in range(3)] == [1, 1, 2] and abs(found[2].score - 0.75) < 0.05
    assert {r.lang_pred for r in language.predict(docs, *language.learn(known.limit(0))).collect()} == {"und"}


def test_quality_scores_of_unseen_texts(spark):
    g = random.Random(4)
    plain = lambda: " ".join(str(g.random())[2:8] for _ in range(50))
    texts = [plain() if i % 3 else plain().replace(" ", "$$ ") for i in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(200, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_model.score_all(docs, labels).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)]) > 0.95
    assert {r.score for r in quality_model.score_all(docs, labels.limit(0)).collect()} == {0.5}


def test_a_worker_keeps_a_small_store_of_words(monkeypatch):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(encoder, "learn_each", lambda words: encoder.add(words, np.ones(len(words), int), np.zeros(len(words), np.uint32)))
    largest = 0
    for at in range(0, 1_000_000, 100_000):
        encoder.learn([str(i) for i in range(at, at + 100_000)])
        largest = max(largest, sys.getsizeof(encoder.numbers) + sum(map(sys.getsizeof, encoder.numbers)))
    assert largest < 50 << 20


def test_token_files_give_back_the_tokenizers_ids(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, world! don't", None, "a\tb c  1234,5", "<|endoftext|> X", "İstanbul é é", "", "word " * 3000]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write(docs, f"{scratch}/token-files", path)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in token_files.read_index(spark, f"{scratch}/token-files").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[9 - row.doc_id] or "", add_special_tokens=False).ids + [token_files.END]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
