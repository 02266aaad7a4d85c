"""Ranked search for words, over an index in strata of equally long documents.

A document's score for a query adds, for each of the query's terms, the term's weight times
an impact that depends only on how often the term stands in the document and on the document's
length normaliser. The index groups documents by that normaliser; in such a stratum all postings of a
term with equal counts share one impact, so it is computed once for all of them. Postings of a term
lie by falling count, so its first one bounds what the term can add in the stratum. A search
visits strata by falling bounds and skips those that can't reach a query's best results any more.

Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. They are
compared by 64-bit hashes. Null texts and texts without terms match nothing. Documents without an id are found
too and come last among equals. Repeated rows of either table are separate documents or queries. Empty tables give
empty results. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import wordhash
from starmart.llm.tables import read, save

#: Postings and documents that one row of the index holds at most, unless a single document has more.
POSTINGS, DOCUMENTS = 1 << 20, 4096
#: Queries that one pass over the index answers, and posting-query pairs that are added up at a time.
QUERIES, PAIRS = 1024, 1 << 21
#: Stands for a missing id; the last one among equal scores.
NO_ID = np.iinfo(np.int64).max

TABLE = wordhash.byte_table(wordhash.PUNCTUATION)
INDEX = "m long, docs binary, terms binary, counts binary, ends binary, places binary"


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its number of terms and the distinct terms with their counts."""
    for batch in batches:
        for at, to, data, offsets in wordhash.slices(batch.column("text")):
            words = wordhash.hash_words(data, offsets, TABLE)
            text_of = words.text_of()
            order = np.lexsort((words.hashes, text_of))
            owner, terms = text_of[order], words.hashes[order]
            new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])][:len(terms)])
            counts = np.diff(np.r_[new, len(terms)])
            ends = pa.array(np.searchsorted(owner[new], np.arange(to - at + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, to - at), pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms[new].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["id", "n", "terms", "counts"])


def text_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have so many terms."""
    for batch in batches:
        for _, _, data, offsets in wordhash.slices(batch.column("text")):
            starts, _ = wordhash.word_bounds(TABLE[data], offsets)
            n, texts = np.unique(np.diff(np.searchsorted(starts, offsets)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64()), pa.array(texts, pa.int64())], ["n", "texts"])


def stratum(table: pa.Table) -> pa.Table:
    """One row of the index from documents of one normaliser: postings by term and falling count."""
    docs = np.asarray(table.column("id").combine_chunks().fill_null(NO_ID))
    lists = table.column("terms").combine_chunks()
    owner = np.repeat(np.arange(len(docs)), np.asarray(lists.value_lengths()))
    terms, counts = np.asarray(lists.flatten()), np.asarray(table.column("counts").combine_chunks().flatten())
    order = np.lexsort((owner, -counts, terms))
    owner, terms, counts = owner[order], terms[order], counts[order]
    last = np.flatnonzero(np.r_[(terms[1:] != terms[:-1]) | (counts[1:] != counts[:-1]), True])
    columns = [docs, terms[last], counts[last], (last + 1).astype(np.int32), owner.astype(np.int32)]
    return pa.table([pa.array([table.column("m")[0].as_py()], pa.int64())]
                    + [pa.array([c.tobytes()], pa.binary()) for c in columns],
                    names=["m", "docs", "terms", "counts", "ends", "places"])


def build_index(docs: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, int]:
    """The saved index of all ``docs``, and the number of documents with at least one term."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    lengths = save(texts.select("text").mapInArrow(text_lengths, "n long, texts long").where("n > 0")
                   .groupBy("n").agg(F.sum("texts").alias("texts")), "text-lengths")
    documents, terms = lengths.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("texts")), F.lit(1))).first()
    lengths = lengths.withColumn("m", F.expr(f"100 - 25 + (25 * n * {documents}L) div {terms}L"))
    strata = lengths.groupBy("m").agg(F.ceil(F.greatest(F.sum(F.col("n") * F.col("texts")) / POSTINGS,
                                                        F.sum("texts") / DOCUMENTS)).cast("long").alias("parts"))
    vectors = texts.mapInArrow(term_counts, "id long, n long, terms array<long>, counts array<int>")
    placed = (vectors.join(lengths.join(strata, "m").select("n", "m", "parts"), "n")
              .withColumn("part", F.pmod(F.monotonically_increasing_id(), "parts")))
    index = placed.select("m", "part", "id", "terms", "counts").groupBy("m", "part").applyInArrow(stratum, INDEX)
    return save(index, "search-index"), documents


def unpacked(batch: pa.RecordBatch, row: int, columns: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in columns.items()]


def document_frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted terms stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                terms, ends = unpacked(batch, row, {"terms": np.int64, "ends": np.int32})
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[at] == terms
                np.add.at(found, at[known], np.diff(ends, prepend=0)[known])
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["at", "df"])

    out = np.zeros(len(vocabulary), np.int64)
    for row in index.select("terms", "ends").mapInArrow(count, "at long, df long").groupBy("at").agg(F.sum("df")).collect():
        out[row[0]] = row[1]  # no more rows than query terms
    return out


class Queries:
    """A block of queries as weighted terms, sorted by term."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]]):
        terms = np.concatenate([q[0] for q in queries])
        self.vocabulary, term = np.unique(terms, return_inverse=True)
        order = np.argsort(term, kind="stable")
        self.term, self.count = term[order], len(queries)
        self.query = np.repeat(np.arange(self.count), [len(q[0]) for q in queries])[order]
        self.weight = np.concatenate([q[1] for q in queries]).astype(np.int64)[order]

    def weigh(self, frequencies: np.ndarray, documents: int) -> None:
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequencies]
        self.weight = self.weight * np.array(weights, np.int64)[self.term]


class Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)  # scores from which a document may still enter
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = (np.concatenate(x) for x in zip(self.found[query], (scores, docs)))
        top = np.lexsort((docs, -scores))[:self.k]
        self.found[query] = scores[top], docs[top]
        if len(top) == self.k:
            self.least[query] = scores[top[-1]]


class Stratum:
    """One row of the index, as far as the queries' terms occur in it."""

    def __init__(self, batch: pa.RecordBatch, row: int, queries: Queries):
        kinds = {"terms": np.int64, "counts": np.int32, "ends": np.int32}
        terms, counts, ends = unpacked(batch, row, kinds)
        self.batch, self.row = batch, row
        at = np.minimum(np.searchsorted(queries.vocabulary, terms), len(queries.vocabulary) - 1)
        known = np.flatnonzero(queries.vocabulary[at] == terms)
        at, tf, m = at[known], counts[known].astype(np.int64), batch.column("m")[row].as_py()
        self.impacts = 10**9 * tf // (1000 * tf + 12 * m)
        self.starts, self.ends = np.r_[0, ends][known], ends[known]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][:len(at)])
        size = len(queries.vocabulary)
        self.low, self.high, most = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.low[at[first]], self.high[at[first]] = first, np.r_[first[1:], len(at)]
        most[at[first]] = self.impacts[first]  # a term's first postings have its highest count
        self.bounds = np.zeros(queries.count, np.int64)
        np.add.at(self.bounds, queries.query, queries.weight * most[queries.term])

    def visit(self, queries: Queries, best: Best) -> None:
        open_ = self.bounds >= best.least
        if not open_.any():
            return
        docs, places = unpacked(self.batch, self.row, {"docs": np.int64, "places": np.int32})
        rank = np.cumsum(open_) - 1
        scores = np.zeros((int(open_.sum()), len(docs)), np.int64)
        use = np.flatnonzero(open_[queries.query] & (self.high > self.low)[queries.term])
        term = queries.term[use]
        begin, end = self.starts[self.low[term]], self.ends[self.high[term] - 1]  # a term's postings lie together
        sizes = self.ends - self.starts
        impacts, offset = np.repeat(self.impacts, sizes), np.r_[0, np.cumsum(sizes)][self.low[term]]
        n = end - begin
        cuts = np.r_[0, np.flatnonzero(np.diff(np.cumsum(n) // PAIRS)) + 1, len(use)] if len(use) else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            inner = np.arange(n[a:b].sum()) - np.repeat(np.cumsum(n[a:b]) - n[a:b], n[a:b])
            at = places[np.repeat(begin[a:b], n[a:b]) + inner]
            row = np.repeat(rank[queries.query[use[a:b]]], n[a:b])
            np.add.at(scores, (row, at), np.repeat(queries.weight[use[a:b]], n[a:b]) * impacts[np.repeat(offset[a:b], n[a:b]) + inner])
        good = scores >= best.least[open_][:, None]
        for row, query in enumerate(np.flatnonzero(open_)):
            if good[row].any():
                best.add(query, scores[row, good[row]], docs[good[row]])


def search_block(index: DataFrame, documents: int, asked: list, k: int) -> DataFrame:
    """The best documents of some queries: ``query``, ``doc_id``, ``score``; each task returns its own best ones."""
    queries = Queries([(np.array(r["terms"], np.int64), np.array(r["counts"], np.int64)) for r in asked])
    queries.weigh(document_frequencies(index, queries.vocabulary), documents)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.count, k)
        for batch in batches:
            strata = [Stratum(batch, row, queries) for row in range(len(batch))]
            for s in sorted(strata, key=lambda s: -int(s.bounds.max())):
                s.visit(queries, best)
        sizes = [len(scores) for scores, _ in best.found]
        scores, docs = (np.concatenate([f[i] for f in best.found]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(queries.count), sizes), pa.int64()),
                                          pa.array(docs), pa.array(scores)], ["at", "doc_id", "score"])

    names = index.sparkSession.createDataFrame([(i, r["query"], r["id"]) for i, r in enumerate(asked)], "at long, query long, item_id long")
    return index.mapInArrow(visit, "at long, doc_id long, score long").join(F.broadcast(names), "at").drop("at")


def search(index: DataFrame, documents: int, queries: DataFrame, k: int = 20, id_column: str = "item_id") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each row of ``queries``.

    Queries are answered in blocks of ``QUERIES``; only one block is held at a time.
    """
    asked = save(queries.select(F.col(id_column).cast("long").alias("id"), "text")
                 .mapInArrow(term_counts, "id long, n long, terms array<long>, counts array<int>").where("n > 0")
                 .withColumn("query", F.monotonically_increasing_id()), "queries")
    found = index.sparkSession.createDataFrame([], "doc_id long, score long, query long, item_id long")
    block: list = []
    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == QUERIES:
            found, block = found.unionByName(save(search_block(index, documents, block, k), "found")), []
    if block:
        found = found.unionByName(search_block(index, documents, block, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents of ``folder`` for each benchmark item."""
    index, documents = build_index(read(spark, folder, "documents"))
    return search(index, documents, read(spark, folder, "benchmark"))
