"""Mixing of sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Time slots in a period of the schedule; weights are whole numbers of slots.
PERIOD = 1000
#: Bytes of text in a block, the unit that is scheduled.
BLOCK_BYTES = 1 << 16
#: Documents that one task puts in order.
BUCKET_ROWS = 5_000
_POOL = object()


def whole_shares(weights: np.ndarray, period: int = PERIOD) -> np.ndarray:
    """Slots of each source in a period: at least one each, by largest remainder."""
    exact = weights / weights.sum() * (period - len(weights))
    out = np.floor(exact).astype(int)
    out[np.argsort(out - exact, kind="stable")[: period - len(weights) - out.sum()]] += 1
    return out + 1


def fair_period(shares: np.ndarray) -> list[np.ndarray]:
    """The slots of each source's blocks in one period, of as many slots as the shares add up to.

    Block k of a source with share a may not start before slot k * period / a,
    and must be done by slot (k + 1) * period / a.  Taking the released block with
    the earliest deadline in each slot meets all deadlines, so at any time each
    source is less than one block from its exact share.
    """
    period = int(shares.sum())
    releases = sorted((k * period // int(a), -((k + 1) * -period // int(a)), i) for i, a in enumerate(shares) for k in range(a))
    out: list[list[int]] = [[] for _ in shares]
    ready: list[tuple[int, int]] = []
    at = 0
    for slot in range(period):
        while at < period and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        out[heapq.heappop(ready)[1]].append(slot)
    return [np.array(slots) for slots in out]


def schedule(blocks: np.ndarray, weights: np.ndarray) -> list[list[tuple[int, int, np.ndarray]]]:
    """For each source, parts of the schedule: the first block, the first slot, and the slots of a period's blocks.

    A source that runs out leaves its slots of that period empty; the others then share the time by their weights.
    """
    period = max(PERIOD, 4 * len(blocks))
    left, done, slot = blocks.copy(), np.zeros(len(blocks), np.int64), 0
    out: list[list[tuple[int, int, np.ndarray]]] = [[] for _ in blocks]
    while len(active := np.flatnonzero(left)):
        shares = whole_shares(weights[active], period)
        rounds = max(1, int((left[active] // shares).min()))
        for i, slots in zip(active, fair_period(shares), strict=True):
            out[i].append((int(done[i]), slot, slots))
        taken = np.minimum(left[active], rounds * shares)
        left[active] -= taken
        done[active] += taken
        slot += rounds * period
    return out


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, temper: float = 0.7,
                source_column: str = "source", id_column: str = "doc_id", text_column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Put all documents in an order in which every stretch holds the sources by their target weights.

    Returns all rows and columns of ``docs`` with two more: mix_slot, the time
    slot of the document's block, and mix_start, the bytes of its source before
    it.  Sorted by both, the text taken from each source is less than one block
    (and one document) from its weight, as long as all sources last; the order
    within a source is random but repeatable.  No document is dropped or repeated.

    weights: target weight by source; those not named share the mean weight.
    Without weights, sources get their share of the text to the power
    ``temper``.  A null source is a source of its own.

    Sources with less than a thousandth of the text are pooled, if no weight
    names them.  The pool has the sum of their weights, and its text follows their weights
    in turn: a document comes when its source would reach it if all sources of the pool flowed at their rates.
    """
    source = F.col(source_column).cast("string")
    rows = docs.withColumn("mix_size", F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0)).cast("long") + 1)
    totals = rows.groupBy(source.alias("source")).agg(F.sum("mix_size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    every = totals.agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).first()
    large = totals.where((F.col("bytes") * PERIOD >= (every.bytes or 0)) | F.col("source").isin(list(weights or {})))
    found = large.toPandas()  # a thousand sources and the named ones at most
    names = [None if s is None or s != s else s for s in found.source]
    held = found.bytes.to_numpy(np.int64)
    mean = None if weights is None else float(np.mean(list(weights.values())))
    target = held.astype(float) ** temper if weights is None else np.array([weights.get(n, mean) for n in names], float)
    pooled = (every.bytes or 0) - held.sum()
    if pooled:
        # Sources of about the same size run dry at about the same time, so a row for each size is enough.
        share = F.pow("bytes", F.lit(temper)) if mean is None else F.lit(mean)
        small = totals.join(F.broadcast(large.select("source", F.lit(True).alias("large"))), totals.source.eqNullSafe(large.source), "left_anti")
        sizes = (small.groupBy(F.floor(F.log2("bytes") * 32).alias("size")).agg(F.sum("bytes").alias("bytes"), F.sum(share).alias("share"))
                 .orderBy("size").toPandas())
        dry = np.maximum.accumulate((sizes.bytes / sizes.share).to_numpy())
        flowed = np.cumsum(sizes.bytes.to_numpy()) + dry * (sizes.share.sum() - np.cumsum(sizes.share.to_numpy()))
        names, held, target = [*names, _POOL], np.append(held, pooled), np.append(target, sizes.share.sum())
    # A block may be begun by the document that ends the one before, so each source may have one more.
    parts = schedule(held // block_bytes + 1, target) if names else []
    number = F.create_map([F.lit(x) for i, n in enumerate(names) if n not in (None, _POOL) for x in (n, i)]
                          or [F.lit(""), F.lit(-1)])
    other = F.lit(names.index(_POOL) if _POOL in names else -1)
    number = F.coalesce(F.when(source.isNull(), names.index(None) if None in names else other)
                        .otherwise(F.try_element_at(number, source)), other)

    # Where each document starts in its source: sums over buckets of a random order, then within each bucket.
    buckets = (every.n or 0) // BUCKET_ROWS + 1
    draw = F.xxhash64(F.col(id_column).cast("string"), "mix_size")
    in_pool = number == other if pooled else F.lit(False)
    rows = rows.withColumns({"mix_source": number, "mix_draw": draw, "mix_bucket": F.when(in_pool, 0).otherwise(F.pmod(draw, F.lit(buckets))),
                             "mix_member": F.when(in_pool, F.coalesce(F.concat(F.lit("="), source), F.lit(""))).otherwise("")})
    keys = ["mix_source", "mix_member", "mix_bucket"]
    before = rows.groupBy(*keys).agg(F.sum("mix_size").alias("mix_held"))
    before = before.withColumn("mix_before", F.sum("mix_held").over(
        Window.partitionBy("mix_source", "mix_member").orderBy("mix_bucket")) - F.col("mix_held"))
    inside = (Window.partitionBy(*keys).orderBy("mix_draw", id_column)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (rows.withColumn("mix_start", F.sum("mix_size").over(inside) - F.col("mix_size")).join(before, keys)
            .withColumn("mix_start", F.col("mix_start") + F.col("mix_before")))

    @F.pandas_udf("long")
    def place_in_pool(starts: pd.Series, held: pd.Series) -> pd.Series:
        """What the pool has given by the time a source that holds so much gets to a document."""
        time = starts / (held.astype(float) ** temper if mean is None else mean)
        return pd.Series(np.interp(time, np.append(0, dry), np.append(0, flowed)).astype(np.int64))

    if pooled:
        # A random byte of the document sets its time; otherwise all sources would give their first ones at once.
        inside_document = F.col("mix_start") + F.pmod("mix_draw", "mix_size")
        rows = rows.withColumn("mix_start", F.when(F.col("mix_member") != "", place_in_pool(inside_document, "mix_held")).otherwise(F.col("mix_start")))

    @F.pandas_udf("long")
    def slot(sources: pd.Series, starts: pd.Series) -> pd.Series:
        out = np.zeros(len(sources), np.int64)
        for i in sources.unique():
            own = (sources == i).to_numpy()
            block = starts[own].to_numpy() // block_bytes
            firsts = np.array([first for first, _, _ in parts[i]])
            part = np.searchsorted(firsts, block, "right") - 1
            slots = np.zeros(len(block), np.int64)
            for k in np.unique(part):
                first, begin, period = parts[i][k]
                now = part == k
                turn, place = np.divmod(block[now] - first, len(period))
                slots[now] = begin + turn * length + period[place]
            out[own] = slots
        return pd.Series(out)

    length = max(PERIOD, 4 * len(names))
    return rows.withColumn("mix_slot", slot("mix_source", "mix_start")).select(*docs.columns, "mix_slot", "mix_start")
