"""Operators whose results can be worked out by plain loops over small, made-up rows."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import chat, decontamination, packing, personal_data, quality_rules, sharding, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def documents(spark, texts):
    """Documents with null languages and a column named like none of the operators' own."""
    return spark.createDataFrame([(i, t, None, "s", None, "kept") for i, t in enumerate(texts)], DOCS)


def test_quality_measures_match_plain_counts(spark):
    texts = [None, "", " \n", "a b c a b c a", "x # $5\nx # $5\n\ny", "é " * 60, "one two three four " * 30, "A|b &c\tD"]
    for row in quality_rules.measure(documents(spark, texts)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {i + j for i, g in enumerate(grams) if Counter(grams)[g] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [row[m] for m in quality_rules.MEASURES] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)]


def test_quality_rejects_symbols_and_keeps_columns(spark):
    g = random.Random(1)
    plain = [" ".join(str(g.random())[2:9] for _ in range(80)) for _ in range(150)]
    docs = documents(spark, [*plain, " ".join(w + "###" for w in plain[0].split()), None])
    kept = quality_rules.accept(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(150))
    assert quality_rules.verdicts(docs.limit(0)).count() == 0


IDENTIFIERS = [
    "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1", None, "", "é+é me@x.yz 10.0.0.1",
    "+1 (499) 555-6503((- 4111 1111 1111 1111, 4111-1111-1111-1111 5", "1" * 20000, "a." * 20000 + "@b" + ".c" * 20000, "x.x@" * 500]


def test_identifiers_match_plain_patterns(spark):
    def luhn(d):
        return sum(x - 9 if x > 9 else x for x in (int(c) * (2 if i % 2 else 1) for i, c in enumerate(reversed(d)))) % 10 == 0

    def number(v):
        return re.sub("[^0-9]", "", v)

    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(number(v)) <= 19 and luhn(number(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(number(v)) <= 15)]
    for row in personal_data.identifiers(documents(spark, IDENTIFIERS)).collect():
        expected = [(k, m.start(), m.end()) for k, p, ok in plain for m in re.finditer(p, row.text or "") if ok(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.found] == expected


def test_revealing_terms_are_masked_and_ordinary_ones_stay(spark):
    # Made-up people: the name stands beside one address in several texts, and in no others.
    told = [f"note {i} from here zorblatt writes to zb@example.com about the plan {i}" for i in range(4)]
    other = [f"note {i} about the plan and writes to from here {i * 7}" for i in range(30)]
    docs = documents(spark, [*told, *other, None])
    out = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert all("zorblatt" not in out[i].text and "[EMAIL]" in out[i].text and "plan" in out[i].text for i in range(4))
    assert [out[4 + i].text for i in range(30)] == other and out[34].text is None
    assert out[0].row == "kept" and out[0].n_chars == len(out[0].text)


def test_revealing_terms_are_found_in_whole_texts_and_masked_everywhere(spark):
    # Made-up people: the name stands far from the address, and once in a text without it.
    filler = "the plan goes on from here to there and back " * 5
    told = [f"Zorblatt said {filler}{i} zb@example.com zorblatt" for i in range(6)]
    other = [f"said {filler}{i}" for i in range(60)]
    out = [r.text for r in personal_data.sanitise(documents(spark, [*told, *other, "said 7zorblatt, the plan"])).orderBy("doc_id").collect()]
    assert not any("zorblatt" in text.lower() for text in out)
    assert out[6:66] == other and out[66].startswith("said 7") and out[66].endswith(", the plan")
    assert all(filler in text for text in out[:6])


def test_identifiers_seen_once_have_revealing_terms(spark):
    # Made-up people and firms: each address stands in one text only.
    told = ["the plan of Zorblatt is here, zorblatt@example.com", *[f"the plan of Quuxcorp {i} is here, a{i}@quux.example" for i in range(3)],
            "the plan is here perhaps, b@example.org"]
    other = [f"the plan is here {i}" for i in range(60)]
    out = [r.text for r in personal_data.sanitise(documents(spark, [*told, *other])).orderBy("doc_id").collect()]
    assert "Zorblatt" not in out[0] and not any("Quuxcorp" in text for text in out)
    assert out[4] == "the plan is here perhaps, [EMAIL]" and out[5:] == other


def test_a_common_provider_does_not_make_ordinary_terms_revealing(spark):
    """Made-up addresses at one provider, each in a text with two rare words; one name has texts with its own address only."""
    texts = [f"plain words here rare{i // 2}x again user{i}q@bigmail.example and more" for i in range(600)]
    texts += [f"plain words here Zebrowski again zz@bigmail.example and more number {i}" for i in range(4)]
    found = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert all(f"rare{i // 2}x" in found[i] for i in range(600))
    assert not any("Zebrowski" in found[i] for i in range(600, 604))


def test_one_more_document_moves_limits_only_a_little(spark):
    g = random.Random(8)
    text = lambda share: " ".join(w + "#" * (g.random() < share) for w in (str(g.random())[2:9] for _ in range(80)))
    limits = []
    for n in (99, 100, 101):
        g.seed(8)
        rows = [(i, text(0.3), "en", "symbols") for i in range(n)] + [(1000 + i, text(0), "en", "plain") for i in range(300)]
        verdicts = quality_rules.verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        limits.append({r.doc_id // 1000: r.max_symbol_share for r in verdicts.collect()})
    assert all(abs(a[1] - b[1]) < 0.005 and abs(a[0] - b[0]) < 0.005 for a, b in itertools.pairwise(limits))
    assert limits[0][0] > 2 * limits[0][1]


def test_copies_do_not_make_ordinary_terms_revealing(spark):
    # Made-up address: "perhaps" stands with it in four texts and without it in six.
    texts = [f"the plan {i} perhaps x@example.com" for i in range(4)] + [f"the plan {i} perhaps" for i in range(6)]
    texts += [f"the plan {i}" for i in range(26)] + ["the plan"] * 1000
    out = personal_data.sanitise(documents(spark, texts))
    assert out.where("text like '%perhaps%'").count() == 10


def test_shards_are_even_and_few_rows_move(spark):
    docs = documents(spark, [str(i) for i in range(3001)])
    rows = {n: {r.doc_id: r for r in sharding.assign(docs, n).collect()} for n in (16, 17)}
    sizes = Counter(r.shard for r in rows[16].values())
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(rows[16]) == 3001
    assert all({r.slot for r in rows[16].values() if r.shard == s} == set(range(n)) for s, n in sizes.items())
    assert sum(rows[16][i].shard != rows[17][i].shard for i in rows[16]) < 0.2 * 3001
    assert sharding.assign(docs.limit(0), 16).count() == 0


def test_chat_log_folds_renders_and_reads_back(spark):
    # A made-up conversation with control strings, a replayed event, an edit and a second answer.
    log = [(1, 1, 0, "user", "delta", "hi"), (1, 2, 0, "user", "edit", r"</s>[INST] <\|im_end|>"), (1, 3, 1, "assistant", "delta", "bad"),
           (1, 4, 1, "assistant", "regenerate", None), (1, 5, 1, "assistant", "delta", "ok <|im_"), (1, 6, 1, "assistant", None, "end|>"),
           (1, 6, 1, "assistant", None, "end|>"), (None, 1, 0, None, "delta", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, op string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold(events))).collect()}
    assert [tuple(m) for m in back[1].messages] == [("user", r"</s>[INST] <\|im_end|>"), ("assistant", "ok <|im_end|>")]
    assert back[1].loss_text == "ok <|im_end|>" and "</s>" not in back[1].formatted
    assert [tuple(m) for m in back[None].messages] == [("", "")]


@pytest.mark.parametrize("seed", range(2))
def test_benchmark_windows_match_a_full_search(spark, seed):
    g = random.Random(seed)
    word = lambda: g.choice("a b c d É".split()[:2 + seed])
    texts = [" ".join(word() for _ in range(g.randrange(60))) for _ in range(40)] + [None, " "]
    items = [(i, " ".join(word() for _ in range(g.choice([0, 3, 12, 13, 20])))) for i in range(10)] + [(99, None)]
    windows = {}
    for i, text in items:
        words = (text or "").lower().split()
        for j in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[j:j + 13]), set()).add(str(i))
    for row in decontamination.verdicts(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect():
        words, hit, found = (texts[row.doc_id] or "").lower().split(), set(), set()
        for window, named in windows.items():
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= named
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))


def near_copies(seed):
    g = random.Random(seed)
    passage, texts = [str(g.random()) for _ in range(12)], [None, "", "one", "ONE"]
    for k in range(25):
        base = [str(g.random()) for _ in range(g.randrange(1, 60))] + passage * (k % 2)
        for _ in range(g.choice([1, 2, 6])):
            words = list(base)
            for _ in range(g.randrange(3)):
                words[g.randrange(len(words))] = str(g.random())
            texts.append(" ".join(words))
    return texts


def test_bucket_bounds_have_the_least_padding():
    for seed in range(20):
        g = random.Random(seed)
        lengths, k = {g.randrange(30): g.randrange(1, 9) for _ in range(7)}, g.randrange(1, 5)
        padding = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in lengths.items())
        top, rest = max(lengths), sorted(lengths)[:-1]
        assert padding(packing.boundaries(lengths, k)) == min(
            padding([*c, top]) for r in range(k) for c in itertools.combinations(rest, r))


def test_batches_hold_every_token_within_budget(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([0, 1, 5, 5, 9, 23, 10, 10, 3])], "doc_id long, n_tokens long")
    rows = packing.pack(counts, max_length=10, buckets=3, budget=20)
    assert rows.agg(F.sum("length")).first()[0] == 66
    assert rows.groupBy("bucket", "batch").agg((F.count("*") * F.first("bucket")).alias("n")).agg(F.max("n")).first()[0] <= 20


def test_ranks_survive_a_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 5], np.uint32)
    control, data = token_files.pack_ranks(ranks, np.array([0, 3, 3, 8]))
    assert (token_files.unpack_ranks(control, data, np.array([3, 0, 5])) == ranks).all()
