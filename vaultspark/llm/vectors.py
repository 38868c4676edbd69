"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.components import connected_components
from vaultspark.llm.scratch import stored
from vaultspark.llm.text import mix

#: Width of a projection's steps, for vectors of length 1.
STEP = 1.2
#: Chance to miss a pair that just reaches the wanted cosine, and unrelated vectors expected in a bucket.
MISS, STRANGERS = 1e-3, 32
#: Vectors of one bucket that a task compares at once; larger buckets are split into pairs of blocks.
BLOCK_ROWS = 1000
#: Rows that a task handles at once.
TASK_ROWS = 20_000


def _same_step(distance: float) -> float:
    """The chance that a random projection puts two points at this distance into the same step."""
    c = STEP / distance
    tail = math.erfc(c / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def table_sizes(n: int, cosine: float) -> tuple[int, int]:
    """Projections per table, so that few unrelated vectors meet among n, and tables, so that few pairs are missed."""
    near, far = _same_step(math.sqrt(2 - 2 * cosine)), _same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(n, 2) / STRANGERS) / -math.log(far)))
    return projections, math.ceil(math.log(MISS) / math.log1p(-near ** projections))


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a list column have a direction, and those at length 1, in double precision.

    Null, empty and zero vectors have none, nor have those with a null or non-finite component.
    """
    column = column.cast(pa.list_(pa.float64()))
    size = np.diff(column.offsets.to_numpy())
    flat = column.values.to_numpy(zero_copy_only=False)
    out = np.full((len(column), int(size.max(initial=0))), 0.0)
    place = np.arange(out.shape[1]) < size[:, None]
    out[place] = flat[column.offsets[0].as_py(): column.offsets[-1].as_py()]
    most = np.abs(out).max(axis=1, initial=0)
    good = np.isfinite(most) & (most > 0) & column.is_valid().to_numpy(zero_copy_only=False)
    out = out[good] / most[good, None]
    return good, out / np.linalg.norm(out, axis=1, keepdims=True)


def _keys(n: int, cosine: float, with_vectors: bool):
    """Rows (table, bucket) of each vector; with its copies, the buckets in all tables and itself if asked for."""
    projections, tables = table_sizes(n, cosine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                good, unit = unit_rows(batch.column("embedding"))
                draw = np.random.default_rng(11)
                turn = draw.normal(size=(tables * projections, unit.shape[1])) if unit.shape[1] else np.zeros((tables * projections, 0))
                steps = np.floor(unit @ turn.T / STEP + draw.random(tables * projections)).astype(np.int64).view(np.uint64)
                keys = np.zeros((len(unit), tables), np.uint64)
                for k in range(projections):
                    keys = mix(keys + steps.reshape(len(unit), tables, projections)[:, :, k])
                table = np.tile(np.arange(tables, dtype=np.int32), len(unit))
                columns = {"table": pa.array(table), "bucket": pa.array(keys.ravel().view(np.int64))}
                if with_vectors:
                    row = pa.array(np.repeat(np.arange(len(unit)), tables))
                    own = batch.filter(pa.array(good))
                    short = (keys >> np.uint64(32)).astype("<u4")
                    columns |= {"rep": own.column("rep").take(row), "copies": own.column("copies").take(row),
                                "keys": pa.array([x.tobytes() for x in short], pa.binary()).take(row),
                                "vector": pa.array([x.tobytes() for x in unit], pa.binary()).take(row)}
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each node of a link matrix, the first node that it can reach."""
    root = np.arange(len(linked))
    while True:
        after = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def _compare(cosine: float):
    """Links of one task's buckets: for each vector the copies of others linked to it, and one node of its group there.

    A pair that meets in several tables counts only in the first.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        table, rep, copies = (rows.column(c).to_numpy() for c in ("table", "rep", "copies"))
        left, right = rows.column("left").to_numpy(), rows.column("right").to_numpy()
        block = rows.column("block").to_numpy()
        order = np.lexsort((rep, right, left, rows.column("bucket").to_numpy(), table))
        bucket = np.column_stack([rows.column(c).to_numpy()[order] for c in ("table", "bucket", "left", "right")])
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]).any(axis=1)) + 1
        vectors, keys = rows.column("vector").combine_chunks(), rows.column("keys").combine_chunks()
        found: list[np.ndarray] = []
        for own in np.split(order, cuts):
            if len(own) < 2:
                continue
            x = np.frombuffer(b"".join(vectors[i].as_py() for i in own)).reshape(len(own), -1)
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            if left[own[0]] != right[own[0]]:  # two blocks: pairs inside one are compared elsewhere
                linked &= block[own][:, None] != block[own]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            k = np.frombuffer(b"".join(keys[i].as_py() for i in own), "<u4").reshape(len(own), -1)
            first = np.ones(len(a), bool)
            for t in range(table[own[0]]):
                first &= k[a, t] != k[b, t]
            count = np.bincount(a[first], copies[own][b[first]], len(own)).astype(np.int64)
            some = np.unique(a)
            found.append(np.array([rep[own][some], count[some], rep[own][_roots(linked)[some]]]))
        node, count, root = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table({"rep": node, "links": count, "root": root})
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns one row per vector: id; n_links, the other vectors linked with it;
    component_id, the smallest id reachable over links, its own included; and
    kept, whether it is that smallest id.  Vectors without a direction (null,
    empty, zero, or with a null or non-finite component) are linked with nothing.  Other columns are ignored.

    Equal vectors become one with a number of copies.  Each then falls into one
    bucket per table, by steps of random projections.  The number of
    projections and tables follows from the number of vectors, so that a pair
    at the limit is missed once in a thousand.  Within a bucket all pairs are
    compared as a matrix product, in blocks of bounded size, and only counts and one link per vector leave the task.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("embedding"))
    classes = stored(rows.groupBy("embedding").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "vectors")
    n = classes.count()
    projections, tables = table_sizes(n, cosine)

    sizes = (classes.mapInArrow(_keys(n, cosine, False), "table int, bucket long").groupBy("table", "bucket")
             .agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK_ROWS))
    entries = (classes.mapInArrow(_keys(n, cosine, True),
                                  "table int, bucket long, rep long, copies long, keys binary, vector binary")
               .join(sizes, ["table", "bucket"], "left")
               .withColumn("blocks", F.ceil(F.coalesce("size", F.lit(1)) / BLOCK_ROWS).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}))
    task = F.pmod(F.xxhash64("table", "bucket", "left", "right"), F.lit(n * tables // TASK_ROWS + 1))
    found = stored(entries.select("table", "bucket", "left", "right", "block", "rep", "copies", "keys", "vector", task.alias("task"))
                   .groupBy("task").applyInArrow(_compare(cosine), "rep long, links long, root long"), "found")
    groups = connected_components(found, "rep", "root")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "rep", "left").join(groups.toDF("rep", "root"), "rep", "left")
               .select("embedding", "copies", "links", F.coalesce("root", "rep").alias("root")))
    # A null or non-finite component makes the sum null, infinite or NaN.
    total = F.aggregate(rows.embedding, F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    sound = F.coalesce((total > 0) & (total < float("inf")), F.lit(False))
    return (rows.join(classes, rows.embedding.eqNullSafe(classes.embedding), "left")
            .select(F.col("id").alias(id_column),
                    F.when(sound, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
                    F.when(sound, F.col("root")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
