"""Packing of token sequences by cutting-stock column generation."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.llm.scratch import stored
from vaultspark.llm.tokens import load_vocabulary

#: Lengths that one size class spans; the linear program has one row per class, whatever the corpus.
CLASS_TOKENS = 8
#: Pieces that one task ranks.
BLOCK_ROWS = 50_000


class Plan(NamedTuple):
    """Patterns, each with the pieces it takes of every size class, how often it is used, and where in a step it is due.

    The uses of each pattern are spread evenly over all sequences.  There are as many steps as sequences, and
    before step t a pattern with n uses has had (t * n + phase) // steps of them.
    """

    takes: np.ndarray
    uses: np.ndarray
    phases: np.ndarray

    def had(self, step: np.ndarray, own: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How often each pattern is used before each step."""
        return (step[:, None] * self.uses[own] + self.phases[own]) // self.uses.sum()

    def sequences(self, size: int, ranks: np.ndarray) -> np.ndarray:
        """The sequences that hold the pieces of a size class with these ranks; they rise with the rank."""
        own = np.flatnonzero(self.takes[:, size])
        takes = self.takes[own, size]
        step, beyond = np.zeros(len(ranks), np.int64), np.full(len(ranks), self.uses.sum())
        while (beyond - step > 1).any():  # the last step before which there are no more places than the rank
            middle = (step + beyond) // 2
            fits = self.had(middle, own) @ takes <= ranks
            step, beyond = np.where(fits, middle, step), np.where(fits, beyond, middle)
        had = self.had(step)
        now = self.had(step + 1) - had
        places = np.cumsum(now[:, own] * takes, axis=1)
        pattern = own[(places <= (ranks - had[:, own] @ takes)[:, None]).sum(axis=1)]
        before = np.cumsum(now, axis=1) - now
        return had.sum(axis=1) + before[np.arange(len(ranks)), pattern]


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1, 2, ... that fits the capacity, by knapsack dynamic programming."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        sizes = min(room, len(values))
        total = best[room - sizes: room][::-1] + values[:sizes]
        k = int(total.argmax())
        best[room], last[room] = (total[k], k + 1) if total[k] > best[room - 1] + 1e-12 else (best[room - 1], 0)
    counts, room = np.zeros(len(values)), capacity
    while room:
        if last[room]:
            counts[last[room] - 1] += 1
        room -= last[room] or 1
    return best[capacity], counts


def cutting_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each so that the fewest sequences hold ``demand[i]`` pieces of size i + 1.

    Column generation: the simplex method asks, at its current prices, for the
    most valuable pattern, until none is worth more than a sequence.  The result may be fractional.
    """
    capacity = len(demand)
    basis = np.diag(capacity // np.arange(1.0, capacity + 1))
    cost = np.ones(capacity)
    uses = demand / basis.diagonal()
    for _ in range(100 * capacity):
        prices = np.linalg.solve(basis.T, cost)
        if prices.min() < -1e-9:  # more pieces than there are cost less: leave such a place empty
            column, price = -np.eye(capacity)[prices.argmin()], 0.0
        else:
            value, column = best_pattern(prices, capacity)
            price = 1.0
            if value <= 1 + 1e-7:
                break
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * step, 0)
        basis[:, out], cost[out], uses[out] = column, price, ratio[out]
    real = cost > 0
    return basis[:, real], uses[real]


def plan_sequences(demand: np.ndarray) -> Plan:
    """Whole numbers of patterns that hold all pieces: the program's solution rounded down, the rest first-fit."""
    patterns, uses = cutting_patterns(demand.astype(float))
    whole = np.floor(uses + 1e-9).astype(np.int64)
    table = [(p.astype(np.int64), n) for p, n in zip(patterns.T, whole, strict=True) if n]
    left = demand - sum((p * n for p, n in table), np.zeros(len(demand), np.int64))
    rooms: list[tuple[int, int]] = []  # the roomiest of the last few sequences first
    extra: list[np.ndarray] = []
    for size in range(len(demand), 0, -1):
        for _ in range(max(0, int(left[size - 1]))):
            if not rooms or -rooms[0][0] < size:
                heapq.heappush(rooms, (-len(demand), len(extra)))
                extra.append(np.zeros(len(demand), np.int64))
            room, i = rooms[0]
            extra[i][size - 1] += 1
            heapq.heapreplace(rooms, (room + size, i))
    table += [(p, 1) for p in extra]
    uses = np.array([n for _, n in table], np.int64)
    phases = (np.arange(1, len(table) + 1) * 0.618034 % 1 * uses.sum()).astype(np.int64)  # so that rare patterns don't meet
    return Plan(np.array([p for p, _ in table], np.int64).reshape(-1, len(demand)), uses, phases)


def _pieces(vocabulary: str, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(vocabulary)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                rows += [(i, at, min(length, len(ids) - at), zlib.crc32(ids[at: at + length]), len(ids))
                         for at in range(0, len(ids), length)]
            owner, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(owner)) for c in ("id", "place")),
                                              *map(pa.array, columns)],
                                             ["id", "place", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 0, id_column: str = "doc_id",
                   text_column: str = "text", order_column: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    A document's ids end with ``end_id``; a null or empty text has that id alone.
    Documents are cut into full sequences and one rest.  Rests are combined
    by patterns from the cutting-stock program over their histogram of
    lengths, and ranked within their size class to take the patterns' places.

    order_column: the position of each document, as whole numbers from 0 on without large gaps.  The sequences
    then follow this order, as each size class does and the patterns are spread evenly.  Without it, the order is random.

    Returns one row per piece: id, start and length in the document's ids,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, and offset in the sequence.  Other columns are ignored.
    """
    if length % CLASS_TOKENS:
        raise ValueError(f"the sequence length must be a multiple of {CLASS_TOKENS}")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                       (F.col(order_column) if order_column else F.lit(0)).cast("long").alias("place"))
    pieces = stored(rows.mapInArrow(_pieces(vocabulary, length, end_id),
                                    "id long, place long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / CLASS_TOKENS).cast("int"))
    found = pieces.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.max("place").alias("last")).toPandas()
    demand = np.zeros(length // CLASS_TOKENS, np.int64)
    demand[found["size"] - 1] = found.n
    plan = plan_sequences(demand)

    blocks = int(demand.sum()) // BLOCK_ROWS + 1
    if order_column:
        block = F.floor(F.col("place") / (int(found["last"].max()) // blocks + 1 if len(found) else 1))
    else:
        block = F.pmod(F.xxhash64("id", "start"), F.lit(blocks))
    pieces = pieces.withColumn("block", block)
    before = (pieces.groupBy("size", "block").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("block")) - F.col("n")).drop("n"))
    ranked = (pieces.withColumn("rank", F.row_number().over(Window.partitionBy("size", "block").orderBy("place", "id", "start")))
              .join(before, ["size", "block"]).withColumn("rank", F.col("rank") - 1 + F.col("before")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch.column("size").to_numpy() - 1, batch.column("rank").to_numpy()
            sequence = np.zeros(len(batch), np.int64)
            for size in np.unique(sizes):
                own = sizes == size
                sequence[own] = plan.sequences(size, ranks[own])
            yield batch.append_column("sequence_id", pa.array(sequence))

    columns = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = ranked.select(*columns, "size", "rank").mapInArrow(
        place, ", ".join(f"{c} long" for c in columns) + ", size int, rank long, sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return placed.select(F.col("id").alias(id_column), *columns[1:], "sequence_id",
                         (F.sum("length").over(inside) - F.col("length")).alias("offset"))
