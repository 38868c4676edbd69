"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.components import connected_components
from vaultspark.llm.scratch import stored
from vaultspark.llm.text import (Texts, chunks, distinct_by_text, lower_ascii, mix, shingles, span_hashes,
                                 split_words, sums_by_text, window_hashes)

#: Bands of a signature and slots per band.  Two sets of similarity 0.85 share
#: no band with a chance of 8 in a million, two of 0.8 with 4 in 10,000.
BANDS, BAND_SLOTS = 20, 5
#: Slots of a signature: a prime, so that start and step give each element its own order of slots.
SLOTS = 101
_RANK_BITS = 25
#: Classes of one bucket that meet in one block, and rows that a task handles at once.
BLOCK_ROWS, TASK_ROWS = 1000, 5000


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct lower-cased word shingles as sorted 48-bit codes, and their offsets."""
    texts = lower_ascii(texts)
    words = split_words(texts)
    return distinct_by_text(*shingles(span_hashes(texts.data, words.starts, words.ends), words.offsets))


def super_min_hash(codes: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of each set, one row of ``slots`` numbers; an empty set keeps the highest number.

    An element visits every slot once, in an order of its own, and offers its
    rank there plus a random fraction; a slot keeps the least offer.  As later
    ranks can't beat earlier ones, a set is done once all its slots hold an
    offer below the next rank, for most sets after the first or second.  With a
    prime number of slots, orders of the form start + rank * step put any two
    slots at any two ranks equally often, which is all the estimate's variance
    depends on.
    """
    n = len(offsets) - 1
    out = np.full(n * slots, np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    seed = mix(codes)
    size = np.uint64(slots)
    start, step = (seed >> np.uint64(32)) % size, np.uint64(1) + (seed & np.uint64(0xFFFFFFFF)) % (size - np.uint64(1))
    for rank in range(slots):
        if not len(owner):
            break
        offer = mix(seed + np.uint64(rank)) >> np.uint64(64 - _RANK_BITS) | np.uint64(rank << _RANK_BITS)
        slot = (start + np.uint64(rank) * step) % size
        np.minimum.at(out, owner * slots + slot.astype(np.int64), offer.astype(np.uint32))
        todo = (out.reshape(n, slots).max(axis=1) >= (rank + 1) << _RANK_BITS)[owner]
        if not todo.all():
            owner, seed, start, step = owner[todo], seed[todo], start[todo], step[todo]
    return out.reshape(n, slots)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in chunks(batches, "text"):
        codes, at = shingle_sets(texts)
        signature = super_min_hash(codes, at)[:, : BANDS * BAND_SLOTS].astype(np.uint64)
        bands = np.zeros((len(texts), BANDS), np.uint64)
        for band in range(BANDS):
            own = signature[:, band * BAND_SLOTS: (band + 1) * BAND_SLOTS]
            bands[:, band] = window_hashes(np.column_stack((own, np.full(len(own), band, np.uint64))).ravel(),
                                           BAND_SLOTS + 1)[:: BAND_SLOTS + 1] if len(own) else 0
        digests = [sums_by_text(mix(codes + np.uint64(k)), at).view(np.int64) for k in (1, 2)]
        keys = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(at)), *map(pa.array, digests), keys], ["id", "n", "d1", "d2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full set and signature of each text."""
    for batch, texts in chunks(batches, "text"):
        codes, at = shingle_sets(texts)
        slots = super_min_hash(codes, at)[:, : BANDS * BAND_SLOTS]
        sets = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(at * 8), pa.py_buffer(codes)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), sets.cast(pa.binary()), pa.array([row.tobytes() for row in slots], pa.binary())],
            ["class", "codes", "slots"])


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    both = np.concatenate((x, y))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _check_pairs(percent: int):
    """Keeps the pairs (a, b) whose sets x and y are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _check_blocks(percent: int):
    """Links between the two sides of each block of a bucket, for classes that are not in one group yet.

    Only pairs whose signatures agree nearly enough (by five standard
    deviations) have their full sets compared, in the first band that they share.
    """
    share = percent / 100
    least = BANDS * BAND_SLOTS * share - 5 * (BANDS * BAND_SLOTS * share * (1 - share)) ** 0.5

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        number, band, i, j, side, name, root = (
            rows.column(c).to_numpy() for c in ("number", "band", "i", "j", "side", "class", "root"))
        order = np.lexsort((name, side, j, i, band))
        cuts = np.flatnonzero((np.diff(band[order]) != 0) | (np.diff(i[order]) != 0) | (np.diff(j[order]) != 0)) + 1
        codes, slots = rows.column("codes").combine_chunks(), rows.column("slots").combine_chunks()
        found: list[tuple[int, int]] = []
        for own in np.split(order, cuts):
            left, right = own[side[own] == 0], own[side[own] == 1]
            if not len(left) or not len(right):
                continue
            signature = {k: np.frombuffer(slots[int(k)].as_buffer(), np.uint32) for k in own}
            others = np.stack([signature[k] for k in right])
            for x in left:
                same = others == signature[x]
                near = np.flatnonzero((same.sum(axis=1) >= least) & (root[right] != root[x]))
                earlier = same[near, : number[x] * BAND_SLOTS].reshape(len(near), number[x], BAND_SLOTS).all(axis=2).any(axis=1)
                mine = np.frombuffer(codes[int(x)].as_buffer(), np.uint64)
                found += [(name[x], name[y]) for y in right[near[~earlier]]
                          if _similar(mine, np.frombuffer(codes[int(y)].as_buffer(), np.uint64), percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
                    ) -> DataFrame:
    """Group documents whose sets of 5-word shingles share at least ``percent`` of their union.

    Returns one row per document: id, n_shingles, component_id (the smallest id
    reachable over links, the document's own included) and kept (it is that
    smallest id).  A document without words is linked with nothing; one with a
    null id too, and it is kept with a null component.  Other columns are ignored.

    Equal sets become one class first.  Classes that share a band form a
    bucket.  Each member of a bucket is compared with one hub, the member that
    meets most others, which joins a group of thousands of copies without all
    their pairs.  Members that stay outside the bucket's largest group are then
    compared with every member of another group, so no candidate pair between
    groups is left out.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures, "id long, n long, d1 long, d2 long, bands array<long>"), "signatures")
    classes = (signed.where("n > 0 and id is not null").groupBy("d1", "d2", "n")
               .agg(F.min("id").alias("class"), F.first("bands").alias("bands")))
    entries = classes.select("class", "n", F.posexplode("bands").alias("number", "band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    entries = stored(entries.join(shared, "band"), "buckets")
    # The classes to compare grow with the corpus, so their texts are found by a merge join at any size.
    met = entries.select(F.col("class").alias("id")).distinct().hint("merge")
    sets = stored(texts.join(met, "id", "left_semi").mapInArrow(_sets, "class long, codes binary, slots binary"), "sets")

    weight = entries.groupBy("class").agg(F.sum("size").alias("weight"))
    hubs = (entries.join(weight, "class").groupBy("band")
            .agg(F.max(F.struct("weight", (-F.col("class")).alias("minus"), "n")).alias("hub"))
            .select("band", (-F.col("hub.minus")).alias("a"), F.col("hub.n").alias("hub_n")))
    pairs = stored(entries.join(hubs, "band").withColumnRenamed("class", "b")
                   .where(f"a != b and 100 * least(n, hub_n) >= {percent} * greatest(n, hub_n)").select("a", "b").distinct(),
                   "pairs")
    pairs = (pairs.join(sets.select(F.col("class").alias("a"), F.col("codes").alias("x")), "a")
             .join(sets.select(F.col("class").alias("b"), F.col("codes").alias("y")), "b").select("a", "b", "x", "y"))
    links = stored(pairs.mapInArrow(_check_pairs(percent), "a long, b long"), "links")
    groups = connected_components(links, "a", "b")

    member = (entries.where("size > 2").join(groups.toDF("class", "root"), "class", "left")
              .select("number", "band", "class", F.coalesce("root", "class").alias("root")))
    main = (member.groupBy("band", "root").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("band").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"),
                                 F.count(F.lit(1)).alias("groups")).where("groups > 1")
            .select("band", F.col("main.root").alias("main"), F.ceil(F.col("size") / BLOCK_ROWS).alias("rights"),
                    F.ceil((F.col("size") - F.col("main.size")) / BLOCK_ROWS).alias("lefts")))
    member = stored(member.join(main, "band"), "members")
    draw = F.xxhash64("class")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    left = (member.where("root != main").withColumn("blocks", F.col("rights"))
            .select("number", "band", "class", "root", F.lit(0).alias("side"), F.pmod(draw, "lefts").alias("i"), F.explode(every).alias("j")))
    right = (member.withColumn("blocks", F.col("lefts"))
             .select("number", "band", "class", "root", F.lit(1).alias("side"), F.explode(every).alias("i"), F.pmod(draw, "rights").alias("j")))
    blocks = left.unionAll(right)
    tasks = blocks.count() // TASK_ROWS + 1
    more = (blocks.join(sets, "class").withColumn("task", F.pmod(F.xxhash64("band", "i", "j"), F.lit(tasks)))
            .groupBy("task").applyInArrow(_check_blocks(percent), "a long, b long"))
    groups = connected_components(links.unionAll(more), "a", "b")

    classes = (classes.select("d1", "d2", "n", "class").join(groups.toDF("class", "root"), "class", "left")
               .select("d1", "d2", "n", F.coalesce("root", "class").alias("component_id")))
    return (signed.select("id", "n", "d1", "d2").join(classes, ["d1", "d2", "n"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
