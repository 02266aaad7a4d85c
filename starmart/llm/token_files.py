"""Token ids in compact files.

Ids are replaced by their rank of frequency, so that common tokens get small numbers. A rank takes
one to four bytes, low byte first. How many is kept apart, two bits per token, in control bytes;
a reader looks up all lengths in a table and gathers the bytes without a loop.

The files are a Parquet table in ascending order of ``doc_id``, one row per document: ``part`` and
``part_start`` (the file, and ids of the documents before it in the file), ``n_tokens``, ``control`` and
``data``. The folder ``ranks`` beside it lists the token of each rank. Spark commits files
as a whole, so a lost executor leaves no partial ones.

A null text has the end token only. Empty tables give files without rows. Documents with equal or
null ids are all kept. Extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read, save
from starmart.llm.tokens import encoded
from starmart.session import checkpoint_root, new_run_id

END = 2
#: Bytes of four tokens, for every control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings that lie in a row in ``data``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each value starts."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pack_ranks(ranks: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of several documents; ``offsets`` says where each one's ranks start."""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    ends = np.cumsum(lengths)
    data = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for i in range(4):
        some = lengths > i
        data[(ends - lengths)[some] + i] = ranks[some] >> (8 * i) & 0xFF
    counts = np.diff(offsets)
    controls = np.r_[0, np.cumsum(-(-counts // 4))]  # each document starts a control byte
    places = np.arange(len(ranks)) + np.repeat(4 * controls[:-1] - offsets[:-1], counts)
    codes = np.zeros(4 * int(controls[-1]), np.uint8)
    codes[places] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return binaries(control, controls), binaries(data, np.r_[0, ends][offsets])


def unpack_ranks(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The ranks of several documents in a row."""
    (codes, controls), (data, _) = flat(control), flat(data)
    offsets = np.cumsum(counts) - counts
    places = np.arange(int(counts.sum())) + np.repeat(4 * controls[:-1] - offsets, counts)
    lengths = LENGTHS[codes].ravel()[places]
    starts = np.cumsum(lengths) - lengths
    ranks = data[starts].astype(np.uint32)
    for i in range(1, 4):
        some = np.flatnonzero(lengths > i)
        ranks[some] |= data[starts[some] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def write(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text, append the end token, and write the files under ``path``."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, offsets in encoded(batches, tokenizer):
            ids = np.insert(ids, offsets[1:], END).astype("<u2" if len(ids) and ids.max() < 1 << 16 else "<u4")
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(offsets), pa.int64()), binaries(ids.view(np.uint8), offsets * ids.itemsize)],
                ["doc_id", "n_tokens", "ids"])

    def widened(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of rows whose ids are equally wide."""
        counts = np.asarray(batch.column("n_tokens"))
        data, offsets = flat(batch.column("ids"))
        width = np.diff(offsets) // counts
        cuts = np.r_[0, np.flatnonzero(np.diff(width)) + 1, len(batch)] if len(batch) else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield a, b, np.frombuffer(data[offsets[a]:offsets[b]].tobytes(), f"<u{width[a]}"), counts[a:b]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, ids, _ in widened(batch):
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
        tokens = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], ["token", "n"])

    ids = save(docs.select("doc_id", "text").mapInArrow(tokenise, "doc_id long, n_tokens long, ids binary"), "ids")
    found = ids.select("n_tokens", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    common = found.orderBy(F.desc("n"), "token").collect()  # at most the tokenizer's vocabulary
    rank_of = np.zeros(max((r.token for r in common), default=0) + 1, np.uint32)
    rank_of[[r.token for r in common]] = np.arange(len(common))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for a, b, tokens, counts in widened(batch):
                offsets = np.r_[0, np.cumsum(counts)]
                control, data = pack_ranks(rank_of[tokens], offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("part").slice(a, b - a),
                     pa.array(before + offsets[:-1]), pa.array(counts), control, data],
                    ["doc_id", "part", "part_start", "n_tokens", "control", "data"])
                before += int(offsets[-1])

    ordered = (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
               .withColumn("part", F.spark_partition_id()))
    files = ordered.mapInArrow(compress, "doc_id long, part int, part_start long, n_tokens long, control binary, data binary")
    files.write.option("compression", "zstd").parquet(f"{path}/documents")
    ranks = docs.sparkSession.createDataFrame([(i, r.token) for i, r in enumerate(common)], "rank long, token long")
    ranks.coalesce(1).write.parquet(f"{path}/ranks")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its decoded ids as 32-bit integers."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()  # at most the tokenizer's vocabulary
    token_of = np.array([r.token for r in ranks], "<u4")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.asarray(batch.column("n_tokens"))
            ids = token_of[unpack_ranks(batch.column("control"), batch.column("data"), counts)]
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())],
                                             [*batch.schema.names[:4], "ids_crc32"])

    files = spark.read.parquet(f"{path}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(  # one row per file
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = files.select("doc_id", "part", "part_start", "n_tokens", "control", "data").mapInArrow(
        check, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents in ``folder`` to new files and read them back.

    ``tokenizer`` defaults to a file in the folder ``TOKENIZER_DIR``.
    """
    path = f"{checkpoint_root(spark)}/llm/token-files-{new_run_id()}"
    write(read(spark, folder, "documents"), path,
          tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_index(spark, path)
