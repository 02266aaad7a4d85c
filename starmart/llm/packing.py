"""Pack documents into training batches with little padding.

Texts are cut into sequences of at most ``max_length`` tokens. Sequences of similar length
share a bucket and are padded to its boundary. Dynamic programming over the histogram of
all lengths finds the boundaries with the least padding in total. Within each
bucket, sequences in mixed order fill batches up to a budget of padded tokens.

Null and empty texts give one sequence without tokens. An empty table gives an empty result.
Repeated rows are packed one by one. Extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import numbered, read, save
from starmart.llm.tokens import encoded

MAX_LENGTH, BUCKETS, BUDGET = 2048, 16, 65_536
#: Sequences numbered by one task.
ROWS_PER_TASK = 100_000


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, offsets in encoded(batches, tokenizer):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets), pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise padding; the last is the greatest length."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    below = np.r_[0, np.cumsum([histogram[x] for x in lengths])]  # sequences among the first i lengths
    n = len(lengths)
    best = np.r_[0, np.full(n, np.iinfo(np.int64).max // 2)]  # padded tokens of the first i lengths
    choices = []
    for _ in range(min(buckets, n)):
        padded = np.empty((n + 1,), np.int64)
        choice = np.zeros(n + 1, np.int64)
        padded[0] = 0
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (below[j] - below[:j])
            choice[j] = cost.argmin()
            padded[j] = cost[choice[j]]
        best = padded
        choices.append(choice)
    out, j = [], n
    for choice in reversed(choices):
        if j:
            out.append(int(lengths[j - 1]))
            j = choice[j]
    return out[::-1]


def pack(counts: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """Sequences of ``counts`` (doc_id, n_tokens) with their batch.

    Columns: ``doc_id``, ``start`` and ``length`` of the sequence in tokens, ``bucket`` (the length it
    is padded to), ``batch`` (from 0 in each bucket). Only the histogram, of at most
    ``max_length`` + 1 rows, reaches the driver.
    """
    pieces = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("n_tokens") / max_length) - 1, F.lit(0)).cast("int"))
    rows = counts.select("doc_id", "n_tokens", F.explode(pieces).alias("_piece"))
    rows = rows.select("doc_id", (F.col("_piece") * F.lit(max_length).cast("long")).alias("start"), "n_tokens")
    rows = rows.select("doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(max_length)).cast("int").alias("length"))
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    bounds = boundaries(histogram, buckets) or [max_length]
    bucket = F.lit(bounds[-1])
    for b in reversed(bounds[:-1]):
        bucket = F.when(F.col("length") <= b, b).otherwise(bucket)
    parts = -(-max(sum(histogram.values()), 1) // ROWS_PER_TASK)
    rows = numbered(rows.withColumn("bucket", bucket), "bucket", F.xxhash64("doc_id", "start"), ["doc_id", "start"], parts, "_n")
    size = F.greatest(F.floor(F.lit(budget) / F.greatest("bucket", F.lit(1))), F.lit(1))
    return rows.select("doc_id", "start", "length", "bucket", F.floor(F.col("_n") / size).cast("long").alias("batch"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    return pack(save(token_counts(docs, tokenizer), "token-counts"))


def document_batches(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Batches for all documents; ``tokenizer`` defaults to a file in the folder ``TOKENIZER_DIR``."""
    return pack_documents(read(spark, folder, "documents"),
                          tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
