"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned so that the signs of the rotated vectors, their binary codes, lose as little as
possible. Each Hamming table looks at some bits of the codes; two vectors meet in a table if all of these
are equal, and enough tables are used for vectors at the threshold to meet in one of them nearly always. Where all
vectors share a common part, such pairs differ in more bits; how many is measured on a sample.

Only numbers and codes go to the tables. A second code, from another rotation, tells chance meetings apart: where
both codes of two vectors together differ in more bits than those of vectors at the threshold nearly ever do, the
pair is dropped. The original vectors are fetched only where pairs are left, and compared there by their cosine in
double precision, so no link is wrong.

Equal vectors are compared once and counted as often as they occur. A table's entry with very many
vectors is compared in blocks, two at a time. A pair counts only in the first table in which it meets;
counts and links that suffice for connection leave the task, never all pairs.

Vectors that are null, zero, of another length than most, or hold null or non-finite numbers link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import saved
from cardsentry.llm.components import components
from cardsentry.sources.tables import read_table

#: Vectors from which the rotation is learned, at most.
SAMPLE = 10_000
#: Codes that an entry of a table should hold on average (bringing a code there takes about as long as
#: comparing it with so many), and that one task compares with as many.
ENTRY, BLOCK = 500, 2000
#: Chance that a pair at the threshold meets in no table, and that its codes are too far apart.
MISSED = 0.02


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation whose signs fit the centred vectors best, found by turns: the codes that fit
    the rotation, and the rotation that fits the codes."""
    mean = vectors.mean(axis=0)
    x = vectors - mean
    x = x @ np.linalg.svd(x.T @ x)[0][:, :64]
    axes = np.linalg.svd((vectors - mean).T @ (vectors - mean))[0][:, :64]
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
        turn = u @ v
    return mean, axes @ turn


def binary_codes(centred: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    signs = centred @ rotation > 0
    return (signs * (np.uint64(1) << np.arange(signs.shape[1], dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


def threshold_differences(units: np.ndarray, mean: np.ndarray, rotation: np.ndarray, cosine: float) -> np.ndarray:
    """The bits in which the codes of two vectors differ whose cosine is just ``cosine``, for many such pairs.

    Each pair is a vector of the sample and another one turned towards it, around the mean, until they are that
    close. Pairs that are closer however they are turned are left out."""
    x = units - mean
    y = np.roll(x, 1, axis=0)
    a, b = (np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12) for v in (x, y))
    turned = (cosine - 1 + (a**2 + b**2) / 2) / (a * b)
    across = y - (y * x).sum(axis=1, keepdims=True) / a**2 * x
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    near = b * (turned * x / a + np.sqrt(np.maximum(1 - turned**2, 0)) * across)
    able = np.abs(turned[:, 0]) <= 1
    return binary_codes(x[able], rotation) ^ binary_codes(near[able], rotation)


def table_masks(bits: int, n: int, differences: np.ndarray) -> list[int]:
    """The bits of each table, from shuffled rounds over all bits: as many tables as let all but ``MISSED`` of
    the pairs with these ``differences`` meet.

    A table has at most about ``log2(n / ENTRY)`` bits, and fewer where that takes less work. Only if no two
    vectors can be as far apart as the threshold, which leaves no ``differences``, all of them meet."""

    def work(used: int) -> float:
        size = n / 2**used
        return ENTRY * np.ceil(size / BLOCK) + size

    best, least = [0], np.inf
    most = min(bits, max(8, int(np.ceil(np.log2(max(n, 1) / ENTRY))))) if len(differences) else 0
    for used in range(1, most + 1):
        rng, order, masks, apart = np.random.default_rng(1), [], [], differences
        while len(apart) > MISSED * len(differences) and (len(masks) + 1) * work(used) < least:
            order = order if len(order) >= used else [int(b) for b in rng.permutation(bits)]
            masks.append(sum(1 << b for b in order[:used]))
            order = order[used:]
            apart = apart[apart & np.uint64(masks[-1]) != 0]
        if len(apart) <= MISSED * len(differences):
            best, least = masks, len(masks) * work(used)
    return best


def another_rotation(rotation: np.ndarray) -> np.ndarray:
    """A rotation of the same space whose codes say something new about the vectors."""
    size = rotation.shape[1]
    return rotation @ np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0]


def _first_met(codes_a: np.ndarray, codes_b: np.ndarray, masks: list[int], table: int) -> np.ndarray:
    """Whether two codes meet in none of the tables before this one."""
    first = np.ones(len(codes_a), bool)
    for mask in masks[:table]:
        first &= ((codes_a ^ codes_b) & np.uint64(mask).astype(np.int64)) != 0
    return first


def _close_codes(masks: list[int], radius: int) -> Callable[[pa.Table], pa.Table]:
    def close(rows: pa.Table) -> pa.Table:
        """The rows of a block that have a partner there whose codes differ in at most ``radius`` bits."""
        codes, second, side = (rows.column(c).to_numpy() for c in ("code", "second", "side"))
        apart = np.bitwise_count(codes[:, None] ^ codes) + np.bitwise_count(second[:, None] ^ second)
        near = apart <= radius
        np.fill_diagonal(near, False)
        if side.any():
            near &= side[:, None] != side
        a, b = np.nonzero(near)
        return rows.take(np.unique(a[_first_met(codes[a], codes[b], masks, rows.column("table")[0].as_py())]))

    return close


def _units(column: pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(masks: list[int], cosine: float) -> Callable[[pa.Table], pa.Table]:
    def links(rows: pa.Table) -> pa.Table:
        """For each vector its links in this block, counted with copies, and its component's first vector."""
        ids, copies, codes, side = (rows.column(c).to_numpy() for c in ("id", "copies", "code", "side"))
        table = rows.column("table")[0].as_py()
        units = _units(rows.column("embedding"))
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
        if side.any():
            near &= side[:, None] != side
        a, b = np.nonzero(near)
        first = _first_met(codes[a], codes[b], masks, table)
        count = np.bincount(a[first], copies[b[first]], len(ids)).astype(np.int64)
        root = np.arange(len(ids))
        for x in np.unique(a):
            if root[x] == x:
                group = np.zeros(len(ids), bool)
                group[x], grown = True, True
                while grown:
                    more = near[group].any(axis=0) | group
                    grown, group = more.sum() > group.sum(), more
                root[group] = x
        has = np.flatnonzero((count > 0) | (root != np.arange(len(ids))))
        return pa.table({"id": ids[has], "n": count[has], "root": ids[root[has]]})

    return links


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding): n_links, component_id (its smallest vec_id), and kept,
    true for that vector."""
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    known = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding")).alias("embedding"))
    length = known.where("embedding is not null").groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if length is None:
        return known.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # equal vectors are found by two independent hashes of their numbers
    known = known.withColumn("embedding", F.when(F.size("embedding") == length["d"], F.col("embedding")))
    key = F.when(F.col("embedding").isNotNull(), F.struct(F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g")))
    known = known.withColumn("key", key)
    one = saved(
        known.where("key is not null").groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    sample = one.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    sample = np.stack(sample.to_numpy()).astype(np.float64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    mean, rotation = learn_rotation(sample)
    turned = another_rotation(rotation)
    differences = [threshold_differences(sample, mean, r, cosine) for r in (rotation, turned)]
    masks = table_masks(rotation.shape[1], one.count(), differences[0])
    apart = sum(np.bitwise_count(d).astype(int) for d in differences)
    radius = int(np.ceil(np.quantile(apart, 1 - MISSED))) if len(apart) else 128

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = _units(batch.column("embedding")) - mean
                both = [pa.array(binary_codes(centred, r).view(np.int64)) for r in (rotation, turned)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *both], ["id", "code", "second"])

    coded = saved(one.select("id", "embedding").mapInArrow(codes, "id long, code long, second long"))
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    tables = F.posexplode(F.transform(F.array(*map(F.lit, signed)), lambda m: F.col("code").bitwiseAND(m))).alias("table", "entry")
    entries = coded.select("id", "code", "second", tables)
    size = entries.groupBy("table", "entry").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("m"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pairs = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = (
        entries.join(size.where("m > 1"), ["table", "entry"])
        .select("id", "code", "second", "table", "entry", own.alias("own"), pairs.alias("other"))
        .select("id", "code", "second", "table", "entry", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    block = ["table", "entry", "x", "y"]
    close = saved(met.groupBy(*block).applyInArrow(_close_codes(masks, radius), met.schema))
    fetched = close.drop("second").join(one.select("id", "copies", "embedding"), "id")
    found = saved(fetched.groupBy(*block).applyInArrow(_compare(masks, cosine), "id long, n long, root long"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    each = (
        one.select("key", "id", "copies").join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    )
    out = known.drop("embedding").join(each, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings"))
