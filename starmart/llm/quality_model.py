"""A quality score learnt from labelled documents.

Statistics of the text are mapped to random Fourier features, whose products approximate a
Gaussian kernel. Ridge regression on them needs sums of products only, which every task forms
over its rows and Spark adds up, so all labelled rows count. Isotonic regression then
turns the raw scores into probabilities; it is fitted on scores that each half of the
labelled rows gets from the other half's model.

Null and empty texts are scored like any other. Without labels, every score is 0.5; if all labels are
equal, every score is that label. Null labels are ignored. Empty tables give empty results. Rows that share a
``doc_id`` each use all labels of it. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import wordhash
from starmart.llm.language import held_out
from starmart.llm.tables import read, save

STATISTICS = ["log_bytes", "log_words", "word_length", "upper", "digits", "symbols", "marks", "distinct_words", "distinct_runs"]
FEATURES, RIDGE, SEED = 128, 1e-3, 7
#: Raw scores from -0.5 to 1.5 are calibrated in this many steps.
STEPS = 1000
TABLE = wordhash.byte_table(wordhash.SPACES)


def chosen(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


UPPER, DIGITS = chosen(bytes(range(65, 91))), chosen(b"0123456789")
SYMBOLS, MARKS = chosen(b"#*$%&|<>"), chosen(b"!?.,;:")


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and the statistics of each whole text, as shares between 0 and 1 or logarithms."""
    for batch in batches:
        for at, to, data, offsets in wordhash.slices(batch.column("text")):
            def count(table: np.ndarray) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(table[data])][offsets])

            def distinct(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
                keys = wordhash.mixed(hashes + text_of.astype(np.uint64) * wordhash.BASE)
                return np.bincount(text_of[np.unique(keys, return_index=True)[1]], minlength=to - at)

            words = wordhash.hash_words(data, offsets, TABLE)
            text_of, (runs, whole) = words.text_of(), words.runs(3)
            n, size = np.maximum(words.counts, 1), np.maximum(count(TABLE > 0), 1)
            values = [np.log1p(np.diff(offsets)), np.log1p(words.counts), size / n,
                      *[count(t) / size for t in (UPPER, DIGITS, SYMBOLS, MARKS)],
                      distinct(words.hashes, text_of) / n,
                      distinct(runs[whole], text_of[whole]) / np.maximum(words.counts - 2, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, to - at), *[pa.array(v, pa.float64()) for v in values]],
                ["doc_id", *STATISTICS])


def fourier(batch: pa.RecordBatch, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random features of the rows' statistics, and a constant."""
    rows = np.stack([np.asarray(batch.column(s)) for s in STATISTICS], axis=1)
    rows = np.clip((rows - mean) / scale, -4, 4)
    rng = np.random.default_rng(SEED)
    waves = rng.normal(size=(len(STATISTICS), FEATURES)) / np.sqrt(len(STATISTICS))
    features = np.cos(rows @ waves + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.c_[features, np.ones(len(rows))]


def isotonic(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Rising means: neighbours that fall are merged."""
    blocks: list[list[float]] = []
    for w, s in zip(weights, sums):
        blocks.append([w, s, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(n), s / w) for w, s, n in blocks])


def score_all(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of all documents; ``labels`` has ``doc_id`` and ``label`` (0 or 1)."""
    rows = save(docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)),
                "statistics")
    usual = rows.select(*[f(s) for f in (F.mean, F.stddev_pop) for s in STATISTICS]).first()
    mean, scale = np.array([x or 0.0 for x in usual], float).reshape(2, -1)
    scale = np.where(scale > 1e-9, scale, 1.0)
    half = (F.xxhash64("doc_id") % 2 == 0).cast("int").alias("half")
    known = rows.join(labels.where("label is not null").select("doc_id", "label"), "doc_id").select(half, "label", *STATISTICS)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            z, halves = np.c_[fourier(batch, mean, scale), np.asarray(batch.column("label"))], np.asarray(batch.column("half"))
            for h in (0, 1):
                sums[h] += z[halves == h].T @ z[halves == h]
        h, i, j = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32()) for x in (h, i, j)] + [pa.array(sums[h, i, j])],
                                         ["half", "i", "j", "value"])

    products = np.zeros((2, FEATURES + 2, FEATURES + 2))
    for r in known.mapInArrow(multiply, "half int, i int, j int, value double").groupBy("half", "i", "j").agg(
            F.sum("value").alias("value")).collect():  # a matrix of fixed size
        products[r.half, r.i, r.j] = r.value

    def solve(m: np.ndarray) -> np.ndarray:
        n = max(m[-2, -2], 1.0)
        return np.linalg.solve(m[:-1, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1), m[:-1, -1])

    models = [solve(products[1]), solve(products[0]), solve(products.sum(axis=0))]  # for half 0, half 1, new rows

    def raw(batch: pa.RecordBatch, model: np.ndarray) -> np.ndarray:
        return np.clip(fourier(batch, mean, scale) @ model, -0.5, 1.5)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.asarray(batch.column("half"))
            raws = np.where(halves == 0, raw(batch, models[0]), raw(batch, models[1]))
            yield pa.RecordBatch.from_arrays([pa.array(np.rint((raws + 0.5) / 2 * STEPS), pa.int32()), batch.column("label")],
                                             ["bin", "label"])

    found = (known.mapInArrow(bins, "bin int, label int").groupBy("bin")
             .agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("bin").collect())  # STEPS + 1 at most
    at = np.array([r.bin / STEPS * 2 - 0.5 for r in found] or [0.0])
    risen = isotonic(np.array([r.n for r in found], float), np.array([r.good for r in found], float)) if found else np.array([0.5])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = raw(batch, models[2])
            # A little of the raw score keeps order among texts of equal probability.
            mixed = 0.98 * np.interp(raws, at, risen) + 0.02 * (raws + 0.5) / 2 if len(np.unique(risen)) > 1 else np.full(len(raws), risen[0])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(mixed)], ["doc_id", "score"])

    return rows.mapInArrow(judge, "doc_id long, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from two thirds of the labelled ones."""
    labels = read(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    found = score_all(read(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
