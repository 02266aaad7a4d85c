"""Find benchmark passages in training documents by winnowing.

Of the hashes of all k consecutive words, the smallest in each sliding window is kept as a
fingerprint. Two texts that share a passage as long as a window with its last run of words
keep the same fingerprint in it, so none of these passages is missed. Fingerprints of
documents are joined with those of the benchmark, and every hit is extended word by
word to see whether a whole benchmark window stands there.

A benchmark window is 13 consecutive words of an item; an item with fewer is one window.
A document is contaminated when at least a twentieth of its words lie in such windows.

Nulls and texts without words have no windows and are clean; null ids are allowed.
Empty tables give empty results, or clean documents if only the benchmark is empty.
Repeated rows are judged one by one. Extra columns are kept by ``accept`` and ignored
otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import wordhash
from starmart.llm.tables import read, save

WINDOW = 13
#: Words in a hashed run of a full window; a shorter item is hashed as a whole.
RUN = 5
#: Bits of a hash that say which cells of the benchmark's filter are in use.
FILTER_BITS = 22

MARKS = "array<struct<size:int,print:bigint,at:int,around:array<bigint>>>"
TABLE = wordhash.byte_table(wordhash.PUNCTUATION)


def extreme(values: np.ndarray, width: int, ufunc: np.ufunc) -> np.ndarray:
    """The smallest or largest of ``width`` values from each place on (fewer at the end)."""
    out, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        out[:len(out) - step] = ufunc(out[:len(out) - step], out[step:])
        covered += step
    return out


def fingerprints(words: wordhash.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes of the runs that are smallest in some window of ``size`` words."""
    k = min(size, RUN) if size == WINDOW else size
    runs, whole = words.runs(k)
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width, n = size - k + 1, len(runs)
    room = np.repeat(words.first[1:], words.counts) - np.arange(n) >= size
    smallest = np.where(room, extreme(runs, width, np.minimum), 0)  # of the window that starts here
    back = extreme(smallest[::-1], width, np.maximum)[::-1]  # over the windows that hold this run
    place = np.arange(n) - np.repeat(words.first[:-1], words.counts)
    if width > 1:  # near a text's start, only windows of this text count
        for p in range(width - 1):
            at = np.flatnonzero(place == p)
            back[at] = np.max([smallest[at - j] for j in range(p + 1)], axis=0)
    chosen = np.flatnonzero(whole & (back == runs))
    return chosen, runs[chosen]


def marked(batches: Iterator[pa.RecordBatch], sizes: list[int], cells: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by ``n_words`` and the fingerprints that fall in cells in use, with the words around."""
    outside = np.uint64(0 if cells is None else 1)
    for batch in batches:
        for at, to, data, offsets in wordhash.slices(batch.column("text")):
            words = wordhash.hash_words(data, offsets, TABLE)
            text_of, columns = words.text_of(), []
            for size in sizes:
                place, prints = fingerprints(words, size)
                if cells is not None:
                    used = cells[prints >> np.uint64(64 - FILTER_BITS)]
                    place, prints = place[used], prints[used]
                k = RUN if size == WINDOW else size
                near = place[:, None] + np.arange(k - size, size)
                owner = text_of[place]
                inside = (near >= words.first[owner][:, None]) & (near < words.first[owner + 1][:, None])
                around = np.where(inside, words.hashes[np.clip(near, 0, len(words.hashes) - 1)], outside) \
                    if len(place) else np.zeros((0, 2 * size - k), np.uint64)
                columns.append((owner, np.full(len(place), size), prints, place - words.first[owner], around))
            owner = np.concatenate([c[0] for c in columns]) if columns else np.zeros(0, np.int64)
            order = np.argsort(owner, kind="stable")
            flat = [np.concatenate([c[i] for c in columns])[order] if columns else np.zeros(0, np.int64) for i in (1, 2, 3)]
            widths = np.concatenate([np.full(len(c[0]), c[4].shape[1]) for c in columns]) if columns else np.zeros(0, np.int64)
            hashes = np.concatenate([c[4].ravel() for c in columns]) if columns else np.zeros(0, np.uint64)
            around = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(widths)], pa.int32()),
                                              pa.array(hashes.view(np.int64))).take(pa.array(order))
            marks = pa.StructArray.from_arrays(
                [pa.array(flat[0], pa.int32()), pa.array(flat[1].astype(np.uint64).view(np.int64)),
                 pa.array(flat[2], pa.int32()), around], ["size", "print", "at", "around"])
            ends = np.searchsorted(owner[order], np.arange(to - at + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).slice(at, to - at) for i in range(batch.num_columns - 1)]
                + [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), marks)],
                names=batch.schema.names[:-1] + ["n_words", "marks"])


def passages(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents as ``row``, ``doc_id``, ``text_hash``, ``n_words``; and where benchmark windows stand in them.

    The second table has ``row``, ``item_id`` and the words ``start`` to ``end`` (exclusive). The
    benchmark may be of any size: tasks get a filter of fixed size, and the exact join is Spark's.
    """
    items = benchmark.select("item_id", "text")
    count = items.mapInArrow(lambda b: marked(b, [], None), f"item_id long, n_words long, marks {MARKS}")
    sizes = sorted({min(r[0], WINDOW) for r in count.where("n_words > 0").select(
        F.least("n_words", F.lit(WINDOW))).distinct().collect()})  # 13 values at most
    known = items.mapInArrow(lambda b: marked(b, sizes, None), f"item_id long, n_words long, marks {MARKS}")
    known = save(known.select("item_id", "n_words", F.inline("marks"))
                 .where(F.col("size") == F.least("n_words", F.lit(WINDOW))), "benchmark-prints")
    cell = F.shiftrightunsigned("print", 64 - FILTER_BITS).cast("int").alias("cell")
    cells = np.zeros(1 << FILTER_BITS, bool)
    cells[[r.cell for r in known.select(cell).distinct().collect()]] = True  # bounded by the filter's size

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = save(rows.mapInArrow(lambda b: marked(b, sizes, cells),
                                f"row long, doc_id long, text_hash long, n_words long, marks {MARKS}"), "prints")
    hits = rows.where(F.size("marks") > 0).select("row", F.inline("marks"))
    hits = hits.join(known.select("item_id", "size", "print", F.col("around").alias("theirs")), ["size", "print"])
    same = hits.withColumn("same", F.zip_with("around", "theirs", lambda a, b: a == b))
    k = F.when(F.col("size") == WINDOW, RUN).otherwise(F.col("size"))
    side = F.col("size") - k
    reach = lambda flags: F.coalesce(F.nullif(F.array_position(flags, F.lit(False)), F.lit(0)) - 1, side)
    found = (same.where(F.forall(F.slice("same", side + 1, k), lambda x: x))
             .withColumn("left", reach(F.reverse(F.slice("same", 1, side))))
             .withColumn("right", reach(F.slice("same", side + k + 1, side)))
             .where(F.col("left") + k + F.col("right") >= F.col("size")))
    return rows.drop("marks"), found.select("row", "item_id", (F.col("at") - F.col("left")).alias("start"),
                                            (F.col("at") + k + F.col("right")).alias("end"))


def verdicts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, the items found (``items``) and ``contaminated``."""
    rows, found = passages(docs, benchmark)
    found = save(found.distinct(), "passages")
    hit = (found.select("row", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")).distinct()
           .groupBy("row").agg(F.count("*").alias("n_hit")))
    items = (found.select("row", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    out = rows.join(save(hit.join(items, "row"), "hits"), "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                      ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def accept(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    bad = save(verdicts(docs, benchmark).where("contaminated").select("doc_id", "text_hash").distinct(), "contaminated")
    boxed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return boxed.join(bad, same, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of ``folder``."""
    found = verdicts(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
