"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into cells. Every shard owns many cells at hashed places (its virtual
nodes), and a document belongs to the first virtual node clockwise of its cell. A shard
takes at most its even share of the rows; documents beyond that continue clockwise to
the next virtual node whose shard has room. Row counts of shards therefore
differ by one at most, while a change of the number of shards moves few documents.

Nulls: a null text has no bytes; null document ids share one cell. An empty table gives
an empty result. Repeated rows are placed one by one. Extra columns are ignored by
``assign`` unless named in ``carry``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import numbered, read

VIRTUAL_NODES = 128
#: Rows sorted by one task when documents are numbered within a cell.
ROWS_PER_TASK = 100_000


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[int, list[int]]:
    """Bits of a cell number, and for each cell the shard of the first virtual node clockwise.

    The place of a virtual node depends on its shard and number only, so that
    adding a shard leaves the others where they are. Where two fall in one cell, the lower shard has it.
    """
    bits = 15 if shards * virtual_nodes <= 8192 else (4 * shards * virtual_nodes - 1).bit_length()
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for v in range(virtual_nodes):
            place = hashlib.blake2b(f"{shard}/{v}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(place, "big") >> (64 - bits), shard)
    owner, out = nodes[min(nodes)], [0] * (1 << bits)
    for cell in range((1 << bits) - 1, -1, -1):
        owner = nodes.get(cell, owner)
        out[cell] = owner
    return bits, out


def plan(counts: dict[int, int], home: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of every cell: (cell, from number, to number, shard, first slot).

    Homes are filled first; what is over then walks clockwise. The plan has at most a few
    entries for each cell of the ring, however many documents there are.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out, over = [0] * shards, [], []

    def place(cell: int, start: int, stop: int, shard: int) -> int:
        n = min(stop - start, room[shard] - used[shard])
        if n:
            out.append((cell, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + n

    for cell in sorted(counts):
        if (at := place(cell, 0, counts[cell], home[cell])) < counts[cell]:
            over.append((cell, at))
    for cell, at in over:
        step = cell
        while at < counts[cell]:
            step = (step + 1) % len(home)
            at = place(cell, at, counts[cell], home[step])
    return out


def assign(docs: DataFrame, shards: int, key: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """Give every row a ``shard`` and a gapless ``slot`` within it; ``carry`` names columns to keep.

    Only the number of rows in each cell (a fixed number of cells) reaches the driver.
    """
    spark, (bits, home) = docs.sparkSession, ring(shards)
    mix = F.xxhash64(F.col(key))
    cell = F.shiftrightunsigned(mix, 64 - bits).cast("int")
    counts = {r["cell"]: r["n"] for r in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    places = F.broadcast(spark.createDataFrame(
        plan(counts, home, shards) or [(-1, 0, 0, 0, 0)],
        "_cell int, _from long, _to long, shard int, _slot long"))  # bounded by the cells of the ring
    carry = carry or []
    parts = -(-max(counts.values(), default=1) // ROWS_PER_TASK)
    rows = docs.select(key, *carry, cell.alias("_at"))
    rows = numbered(rows, "_at", F.xxhash64(F.col(key), F.lit(1)), [key, *carry], parts, "_number")
    inside = (F.col("_at") == F.col("_cell")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    return rows.join(places, inside).select(
        key, *carry, "shard", (F.col("_slot") + F.col("_number") - F.col("_from")).alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign(docs, shards, carry=["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
