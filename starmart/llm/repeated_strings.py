"""Remove every string of ``LENGTH`` bytes that stands earlier in the corpus too.

Sorting all suffixes of a corpus is too much to shuffle, so only samples are sorted first. Their
places in a text, modulo ``PERIOD``, are a difference cover: wherever two equal strings begin, at least
one sampled place lies at the same distance in both, within their first ``PERIOD`` bytes.

1. Texts are cut into blocks where their bytes say so, hence copies are cut alike. A block seen before needs no
   closer look, as all its strings stand earlier too.
2. Sampled suffixes outside of such blocks are named by their first bytes, and the names are sorted. A string can
   only be repeated if it holds a sample whose name is.
3. The suffixes that remain are those near repeated samples. They are named by all their
   ``LENGTH`` bytes and sorted; of equal neighbours, all but the earliest are repeats.

Names are 64-bit hashes of the bytes; the order of hashes serves as well as that of letters, as only equal
neighbours matter. Each task first sorts its own names and sends one of each, so a
string that stands in every text doesn't gather in one place.

Earlier means a smaller ``doc_id``, or an earlier place in the same text; missing ids come first. Rows that share
an id are ordered by a hash of their texts. Rows that repeat both are one document and get one result.
Null texts are empty. Empty tables give empty results. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import wordhash
from starmart.llm.tables import read, save, save_buckets

LENGTH, PERIOD = 100, 57
#: Every remainder modulo ``PERIOD`` is a difference of two of these.
COVER = [0, 1, 3, 13, 32, 36, 43, 52]
PREFIX = LENGTH - PERIOD + 1
#: A text is cut where a hash of this many bytes ends in so many zero bits.
CUT_BYTES, CUT_BITS = 16, 6
#: Names that one task sorts, and the least number of such tasks.
BUCKET, LEAST_BUCKETS = 1 << 21, 16

SAMPLE, STRING, DECIDED = 0, 1, 2
NAMES = "bucket int, kind int, names binary, count int, keys binary, starts binary, sizes binary"
MARKS = "key long, kind int, starts array<int>, sizes array<int>"
SAMPLED = np.isin(np.arange(PERIOD), COVER)
BASE = wordhash.BASE
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTES = wordhash.mixed(np.arange(1, 257, dtype=np.uint64) * BASE)


class Strings:
    """Hashes of any strings within a run of bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), BASE)])
        self.sums = np.r_[np.uint64(0), np.cumsum(BYTES[data] * powers[:-1])]
        self.back = np.cumprod(np.r_[np.uint64(1), np.full(len(data), INVERSE)])

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        whole = (self.sums[end] - self.sums[start]) * self.back[start]
        return wordhash.mixed(wordhash.mixed(whole + (end - start).astype(np.uint64)))


def packed(values: np.ndarray) -> bytes:
    """Slowly rising numbers in few bytes."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def by_name(names: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by name and place, where a new name begins in it, and which entries repeat a name at another place."""
    order = np.lexsort((starts, keys)) if (np.diff(keys) < 0).any() else np.arange(len(keys))
    order = order[np.argsort(names[order], kind="stable")]
    n = names[order]
    new = np.r_[True, n[1:] != n[:-1]][:len(n)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(n)), 0))]
    return order, new, (keys[order] != keys[first]) | (starts[order] != starts[first])


def sent(kind: int, names: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Rows of one name each for the sort over all tasks, and what is known already.

    Samples are only asked whether they are repeated at all: five bytes of a name and its bucket do.
    """
    order, new, repeat = by_name(names, keys, starts)
    later = np.sort(order[repeat])
    if len(later):
        yield len(later), int(keys[0]) % buckets, kind + DECIDED, b"", packed(keys[later]), packed(starts[later]), packed(sizes[later])
    leaders = order[new]
    if kind == SAMPLE:  # a leader that others follow is repeated, whatever other tasks have
        followed = np.zeros(len(leaders), np.int64)
        np.add.at(followed, (np.cumsum(new) - 1)[repeat], 1)
        sizes = sizes.copy()
        sizes[leaders] = followed > 0
    leaders.sort()
    bucket = (names[leaders] >> np.uint64(40)) % np.uint64(buckets)
    places = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[places], np.arange(buckets + 1))
    width = 5 if kind == SAMPLE else 8
    for b in np.flatnonzero(np.diff(ends)):
        at = leaders[places[ends[b]:ends[b + 1]]]
        short = np.ascontiguousarray(names[at].view(np.uint8).reshape(-1, 8)[:, :width])
        yield len(at), int(b), kind, short.tobytes(), packed(keys[at]), packed(starts[at]), packed(sizes[at])


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    counts, bucket, kind, names, keys, starts, sizes = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), pa.array(names, pa.binary()), pa.array(counts, pa.int32()),
         *[pa.array(c, pa.binary()) for c in (keys, starts, sizes)]],
        ["bucket", "kind", "names", "count", "keys", "starts", "sizes"])


def block_names(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Names of the blocks of each text, with the strings on their last places."""
    for batch in batches:
        ids = np.asarray(batch.column("key"))
        for at, to, data, offsets in wordhash.slices(batch.column("text")):
            strings, owner = Strings(data), np.repeat(np.arange(to - at), np.diff(offsets))
            open_ = np.flatnonzero(offsets[owner + 1] - np.arange(len(data)) >= LENGTH)
            marks = strings.names(open_, open_ + CUT_BYTES) & np.uint64((1 << CUT_BITS) - 1)
            cuts = open_[(marks == 0) | (open_ == offsets[owner[open_]])]
            if len(cuts):
                owner = owner[cuts]
                stop = np.minimum(np.r_[cuts[1:], len(data)], offsets[owner + 1] - LENGTH + 1)  # first place after a block's strings
                yield as_batch(list(sent(STRING, strings.names(cuts, stop + LENGTH - 1), ids[at:to][owner], cuts - offsets[owner],
                                         stop - cuts, buckets)))


def sample_names(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Names of the sampled suffixes that lie in a string outside of the places from ``begins`` to ``ends``."""
    for batch in batches:
        ids = np.asarray(batch.column("key"))
        for at, to, data, offsets in wordhash.slices(batch.column("text")):
            begins, ends = (batch.column(c).slice(at, to - at) for c in ("begins", "ends"))
            first = np.repeat(offsets[:-1], np.asarray(begins.value_lengths()))
            seen = np.zeros(len(data) + 1, np.int32)
            np.add.at(seen, first + np.asarray(begins.flatten()), 1)
            np.add.at(seen, first + np.asarray(ends.flatten()), -1)
            owner, place = np.repeat(np.arange(to - at), np.diff(offsets)), np.arange(len(data))
            left = offsets[owner + 1] - place
            before = np.r_[0, np.cumsum((np.cumsum(seen)[:-1] == 0) & (left >= LENGTH))]  # open places before each byte
            samples = np.flatnonzero(SAMPLED[(place - offsets[owner]) % PERIOD] & (left >= PREFIX))
            owner = owner[samples]
            samples_ = before[samples + 1] > before[np.maximum(samples - PERIOD + 1, offsets[owner])]
            samples, owner = samples[samples_], owner[samples_]
            if len(samples):
                yield as_batch(list(sent(SAMPLE, Strings(data).names(samples, samples + PREFIX), ids[at:to][owner],
                                         samples - offsets[owner], np.zeros(len(samples), np.int64), buckets)))


def window_names(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Names of all strings of ``LENGTH`` bytes that begin in the places from ``begins`` to ``ends``."""
    for batch in batches:
        ids = np.asarray(batch.column("key"))
        for at, to, data, offsets in wordhash.slices(batch.column("text")):
            begins, ends = (batch.column(c).slice(at, to - at) for c in ("begins", "ends"))
            owner = np.repeat(np.arange(to - at), np.asarray(begins.value_lengths()))
            low = np.asarray(begins.flatten()).astype(np.int64)
            n = np.maximum(np.minimum(np.asarray(ends.flatten()), np.diff(offsets)[owner] - LENGTH + 1) - low, 0)
            starts = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = np.repeat(owner, n)
            if len(starts):
                where = offsets[owner] + starts
                yield as_batch(list(sent(STRING, Strings(data).names(where, where + LENGTH), ids[at:to][owner], starts,
                                         np.ones(len(starts), np.int64), buckets)))


def compared(table: pa.Table) -> pa.Table:
    """Samples whose names are repeated, and strings whose names stand earlier too, by document."""
    kind, counts = table.column("kind")[0].as_py(), table.column("count").to_pylist()
    keys, starts, sizes = (np.concatenate([unpacked(d, n) for d, n in zip(table.column(c).to_pylist(), counts)])
                           for c in ("keys", "starts", "sizes"))
    if kind < DECIDED:
        width = 5 if kind == SAMPLE else 8
        names = np.zeros((len(keys), 8), np.uint8)
        names[:, :width] = np.frombuffer(b"".join(table.column("names").to_pylist()), np.uint8).reshape(-1, width)
        order, new, repeat = by_name(names.view(np.uint64).ravel(), keys, starts)
        if kind == SAMPLE:
            group = np.cumsum(new) - 1
            some = np.zeros(group[-1] + 1, bool)
            some[group[repeat | (sizes[order] > 0)]] = True
            repeat = some[group]
        chosen = order[repeat]
        keys, starts, sizes = keys[chosen], starts[chosen], sizes[chosen]
    order = np.argsort(keys, kind="stable")
    keys, starts, sizes = keys[order], starts[order], sizes[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    ends = pa.array(np.r_[new, len(keys)], pa.int32())
    return pa.table([pa.array(keys[new]), pa.array(np.full(len(new), kind % DECIDED), pa.int32()),
                     *[pa.ListArray.from_arrays(ends, pa.array(c, pa.int32())) for c in (starts, sizes)]],
                    names=["key", "kind", "starts", "sizes"])


def joined(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges merged where they touch."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.r_[True, begins[1:] > ends[:-1]][:len(begins)]
    return begins[new], ends[np.r_[new[1:], True][:len(new)]]


def without(begins: np.ndarray, ends: np.ndarray, holes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The parts of merged ranges that lie in none of the merged ``holes``."""
    points = np.concatenate([begins, ends, *holes])
    n, h = len(begins), len(holes[0])
    inside = np.repeat([1, -1, 0, 0], [n, n, h, h])
    closed = np.repeat([0, 0, 1, -1], [n, n, h, h])
    order = np.argsort(points, kind="stable")
    points = points[order]
    good = (np.cumsum(inside[order]) > 0) & (np.cumsum(closed[order]) == 0)
    good = np.flatnonzero(good[:-1] & (points[1:] > points[:-1]))
    return points[good], points[good + 1]


def per_document(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and numbers that keep those of different rows far apart."""
    return np.asarray(lists.flatten()).astype(np.int64), np.repeat(np.arange(len(lists)) << 33, np.asarray(lists.value_lengths()))


def as_lists(n: int, begins: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    rows = pa.array(np.searchsorted(begins, np.arange(n + 1) << 33), pa.int32())
    return [pa.ListArray.from_arrays(rows, pa.array(c, pa.int32())) for c in (begins & (1 << 33) - 1, begins % (1 << 33) + ends - begins)]


def open_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where strings near repeated samples begin, other than in blocks seen before."""
    for batch in batches:
        samples, row = per_document(batch.column("samples"))
        near = joined(row + np.maximum(samples - PERIOD + 1, 0), row + samples + 1)
        begins, row = per_document(batch.column("begins"))
        seen = row + begins, row + per_document(batch.column("ends"))[0]
        yield pa.RecordBatch.from_arrays([batch.column("key"), *as_lists(len(batch), *without(*near, seen))], ["key", "begins", "ends"])


def merged(batches: Iterator[pa.RecordBatch], more: int = 0) -> Iterator[pa.RecordBatch]:
    """The ranges that ``sizes`` and ``more`` places from ``starts`` on cover."""
    for batch in batches:
        starts, row = per_document(batch.column("starts"))
        spans = joined(row + starts, row + starts + per_document(batch.column("sizes"))[0] + more)
        yield pa.RecordBatch.from_arrays([batch.column("key"), *as_lists(len(batch), *spans)], ["key", "begins", "ends"])


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``key`` that orders documents and tells them apart: the id, where that is enough."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if rows.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows.withColumn("key", F.col("doc_id"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    keys = rows.select(F.col("doc_id").alias("id"), F.col("hash").alias("h")).distinct().repartitionByRange("id", "h").sortWithinPartitions("id", "h")
    keys = save(keys.withColumn("key", F.monotonically_increasing_id()), "document-keys")
    return rows.join(keys, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("h"))).select("doc_id", "text", "key")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``key`` and the merged byte ranges (``begins``, ``ends``) of strings that stand earlier too."""
    places = "key long, begins array<int>, ends array<int>"
    listed = lambda marks: marks.groupBy("key").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "sizes")])
    none = F.array().cast("array<int>")

    def sort(texts: DataFrame, names: Callable, count: int) -> DataFrame:
        buckets = max(LEAST_BUCKETS, count // BUCKET)
        return texts.mapInArrow(lambda b: names(b, buckets), NAMES).groupBy("bucket", "kind").applyInArrow(compared, MARKS)

    texts = rows.select("key", "text").where(F.octet_length("text") >= LENGTH)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = save(sort(texts, block_names, size >> CUT_BITS), "repeated-blocks")
    seen = save(listed(blocks).mapInArrow(merged, places), "seen-places")
    outside = texts.join(seen, "key", "left").select("key", "text", *[F.coalesce(c, none).alias(c) for c in ("begins", "ends")])
    samples = sort(outside, sample_names, size * len(COVER) // PERIOD)
    near = samples.groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("samples")).join(seen, "key", "left")
    near = near.select("key", "samples", *[F.coalesce(c, none).alias(c) for c in ("begins", "ends")])
    open_ = save(near.mapInArrow(open_places, places).where(F.size("begins") > 0), "open-places")
    length = F.aggregate(F.arrays_zip("begins", "ends"), F.lit(0).cast("long"), lambda n, r: n + r["ends"] - r["begins"])
    count = open_.agg(F.coalesce(F.sum(length), F.lit(0))).first()[0]
    later = blocks.unionByName(sort(texts.join(open_, "key").select("key", "text", "begins", "ends"), window_names, count))
    return save(listed(later).mapInArrow(lambda b: merged(b, LENGTH - 1), places), "repeated-spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``begins`` and ``ends``, and the bytes that are left (``kept``).

    What is left is binary, as a repeated string may begin or end within a character.
    """
    rows = keyed(docs)
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    rows = save_buckets(rows, "texts_by_key", "key", size)  # three joins need all texts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begins", "ends"))):
                text = memoryview(text.as_buffer())
                edges = [0, *(x for pair in zip(begins.as_py() or [], ends.as_py() or []) for x in pair), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")], pa.int64()),
                                              batch.column("begins"), batch.column("ends"), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "begins", "ends", "kept"])

    spans = rows.join(repeated_spans(rows), "key", "left").select("doc_id", "text", "begins", "ends")
    return spans.mapInArrow(cut, "doc_id long, n_bytes long, begins array<int>, ends array<int>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document in ``folder``, and a digest of what is left."""
    found = without_repeats(read(spark, folder, "documents"))
    length = F.aggregate(F.arrays_zip("begins", "ends"), F.lit(0).cast("long"), lambda n, r: n + r["ends"] - r["begins"])
    return found.select("doc_id", "n_bytes", F.coalesce(length, F.lit(0)).cast("long").alias("n_removed"),
                        F.greatest(F.size(F.coalesce("begins", F.array().cast("array<int>"))), F.lit(0)).cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
