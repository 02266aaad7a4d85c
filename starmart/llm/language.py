"""Which languages a text is written in, and how much of it in each.

A text is a mixture: every word comes from one language, with the likelihood of its letter
trigrams there. Expectation-maximisation estimates the share of each language. More languages
always fit a little better, so a larger set is only taken if its likelihood gains more
than a penalty (the Bayesian information criterion).

Trigrams are counted over all texts whose language is known. A text that is null or has no letter is
``und`` with score 0, as is every text when no language is known. Empty tables give empty results.
Repeated rows are judged one by one. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import wordhash
from starmart.llm.tables import read

#: Bits of a trigram's hash.
BITS = 16
#: Added to every trigram's count.
SMOOTHING = 0.5
STEPS = 8

#: Letters only: everything below a-z is a separator, the text is in lower case already.
TABLE = wordhash.byte_table([*range(97), *range(123, 128)], lower=False)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the trigrams around every letter; where each word's begin; the first word of each text.

    Every text ends in a separator, so that a trigram never reaches into the next word.
    """
    codes = np.r_[0, TABLE[data], 0].astype(np.uint32)
    at = np.flatnonzero(codes)
    grams = (codes[at - 1] << 16 | codes[at] << 8 | codes[at + 1]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    begins = np.flatnonzero(codes[at - 1] == 0)
    return grams, begins, np.searchsorted(at[begins] - 1, offsets)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of one task: ``lang``, ``gram``, ``n``."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        langs, numbers = coded.dictionary.to_pylist(), np.asarray(coded.indices)
        for at, to, data, offsets in wordhash.slices(batch.column("text")):
            grams, begins, first = trigrams(data, offsets)
            own = np.repeat(numbers[at:to], np.diff(np.r_[begins, len(grams)][first]))
            found = np.bincount(own << BITS | grams, minlength=len(langs) << BITS).reshape(len(langs), -1)
            for lang, row in zip(langs, found):
                totals[lang] = totals.get(lang, 0) + row
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                          pa.array(total[used])], ["lang", "gram", "n"])


def padded_text() -> Column:
    return F.concat(F.lower(F.coalesce("text", F.lit(""))), F.lit(" ")).alias("text")


def learn(known: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``known`` (text, lang), and the log-likelihood of each trigram in each."""
    counts = (known.select("lang", padded_text()).mapInArrow(count_trigrams, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect())  # languages x trigram hashes at most
    langs = sorted({r.lang for r in counts})
    table = np.full((len(langs), 1 << BITS), SMOOTHING)
    for r in counts:
        table[langs.index(r.lang), r.gram] += r.n
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(fit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each text, and its log-likelihood. ``fit``: word x language."""
    counts = np.diff(first)
    shares = np.full((len(counts), fit.shape[1]), 1 / fit.shape[1], np.float32)
    for step in range(STEPS + 1):
        parts = fit * np.repeat(shares, counts, axis=0)
        whole = parts.sum(axis=1)
        if step < STEPS:
            shares = np.add.reduceat(parts / whole[:, None], first[:-1], axis=0) / counts[:, None]
    return shares, np.add.reduceat(np.log(whole.astype(np.float64)), first[:-1])


def select_languages(fit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its main language, that one's share, and the number of languages.

    Sets grow by the next most common language for as long as the penalised likelihood rises.
    """
    counts = np.diff(first)
    order = np.argsort(-mixture(fit, first)[0], axis=1, kind="stable")
    main, share, size = order[:, 0].copy(), np.ones(len(counts)), np.ones(len(counts), np.int64)
    best = np.add.reduceat(np.log(fit[np.arange(len(fit)), np.repeat(main, counts)].astype(np.float64)), first[:-1])
    open_ = np.arange(len(counts))
    for n in range(2, fit.shape[1] + 1):
        inside = np.zeros(len(counts), bool)
        inside[open_] = True
        words = np.flatnonzero(np.repeat(inside, counts))
        starts = np.r_[0, np.cumsum(counts[open_])]
        chosen = np.repeat(order[open_, :n], counts[open_], axis=0)
        shares, likely = mixture(fit[words[:, None], chosen], starts)
        better = likely - 0.5 * (n - 1) * np.log(counts[open_] + 1) > best[open_]
        open_, shares, likely = open_[better], shares[better], likely[better]
        if not len(open_):
            break
        best[open_] = likely - 0.5 * (n - 1) * np.log(counts[open_] + 1)
        top = shares.argmax(axis=1)
        main[open_], share[open_], size[open_] = order[open_, top], shares.max(axis=1), n
    return main, share, size


def predict(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred``, its share as ``score``, and ``n_langs`` of every document."""
    names = np.array([*langs, "und"], object)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for at, to, data, offsets in wordhash.slices(batch.column("text")):
                pred, score, size = np.full(to - at, len(langs)), np.zeros(to - at), np.zeros(to - at, np.int64)
                grams, begins, first = trigrams(data, offsets)
                some = np.flatnonzero((np.diff(first) > 0) & np.asarray(batch.column("letters").slice(at, to - at)))
                if len(some) and len(langs):
                    fit = np.stack([np.add.reduceat(row[grams], begins) for row in table], axis=1)
                    fit = np.maximum(np.exp(fit - fit.max(axis=1, keepdims=True)), np.float32(1e-30))
                    counts = np.diff(first)
                    used = np.zeros(to - at, bool)
                    used[some] = True
                    fit = fit[np.repeat(used, counts)]
                    pred[some], score[some], size[some] = select_languages(fit, np.r_[0, np.cumsum(counts[some])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, to - at), pa.array(names[pred], pa.string()),
                     pa.array(np.clip(score, 0, 1)), pa.array(size)], ["doc_id", "lang_pred", "score", "n_langs"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", letters, padded_text()).mapInArrow(
        judge, "doc_id long, lang_pred string, score double, n_langs long")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: its id's checksum decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of those whose language is known."""
    docs = read(spark, folder, "documents")
    known = docs.where(F.col("lang").isNotNull() & ~held_out(4, 2))
    found = predict(docs, *learn(known))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "n_langs")
