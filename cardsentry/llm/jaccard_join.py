"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

The core is a T-occurrence search: a document's partners are those found in at least T of the
inverted lists of its shingles. DivideSkip merges only the short lists and looks the few documents
found there up in the long ones by binary search.

Around it, Spark brings together every two documents that can be similar enough. If two sets are that
similar, then their first quarters, in any common order of all shingles, share one. Shingles that
many documents hold come last in that order, the most frequent ones at the end; of the others, long ones come
before short ones. Each shingle has a meeting place, named after one set that holds it, so near copies meet in few places. There, sizes and small bitmaps of the sets tell which
could be partners. What these links connect is a group; only then are texts moved, each once and to its
group, and those without a possible partner stay where they are. A place or group with very many
documents is dealt out in blocks. Equal sets count as one from the start.

Documents without words have an empty set and are linked with nothing. Null texts, repeated rows
and empty tables need no special care; further columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import documents, saved
from cardsentry.llm.components import components
from cardsentry.llm.shingles import set_key, shingle_set

#: Sets are linked from this similarity on, in hundredths.
PERCENT = 75
#: Shingles are counted in one of so many documents; those found in several there are the frequent ones. Their
#: number of documents is so about the same in every corpus, and what the others bring together grows with its size.
COUNTED_ONE_IN = 32
#: Frequent shingles that every task knows (24 bytes each). Of more, the most frequent ones; the rest
#: are treated like rare ones, which changes speed and no result.
FREQUENT_LIMIT = 1 << 19
#: Documents and shingles that one task compares at a time.
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 1 << 21
#: Rows of a few numbers that are sent to all tasks at most; of more, the texts move to them instead.
BROADCAST_ROWS = 500_000
#: Bits of a small set's parity bitmap; larger sets have one or two for each shingle.
BITMAP_BITS = 128
#: So many times larger are the bitmaps made where the texts are at hand. They leave few but true partners.
FINE_BITMAPS = 8


def least_overlap(size: int | np.ndarray) -> int | np.ndarray:
    """Shingles that a set of this size shares at least with any set similar enough."""
    return -(-PERCENT * size // 100)


# --- the search within one block ------------------------------------------------------------------


class OccurrenceSearch:
    """Inverted lists over some sets, and the search for those that share enough with one of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, where = np.unique(np.concatenate(sets), return_inverse=True)
        self.lists_of = np.split(where, np.cumsum(self.sizes)[:-1])
        #: All lists behind one another, as sorted numbers list * documents + document.
        self.postings = np.sort(where * len(sets) + owner)
        self.lengths = np.bincount(where)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.possible = BitmapSearch(self.sizes, [parity_bitmap(s, FINE_BITMAPS) for s in sets])

    def similar_to(self, query: int, wanted: np.ndarray) -> np.ndarray:
        """Which sets among ``wanted`` (a mask) are similar enough to that of ``query``.

        Lists are merged only for sets that sizes and bitmaps leave possible."""
        possible = self.possible.similar_to(query, wanted)
        if not len(possible):
            return possible
        wanted = np.zeros(len(wanted), bool)
        wanted[possible] = True
        n, lists = len(self.sizes), self.lists_of[query]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        least = least_overlap(len(lists))
        longest = self.lengths[lists[-1]]
        n_long = min(least - 1, int(least / (0.01 * np.log2(longest + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        owners = (self.postings[self.starts[i] : self.starts[i + 1]] - i * n for i in short)
        merged = heapq.merge(*[x[wanted[x]].tolist() for x in owners])
        found = np.bincount(np.fromiter(merged, np.int64), minlength=n)
        candidates = np.flatnonzero((found >= least - n_long) & wanted)
        if len(candidates) and n_long:
            for part in np.array_split(long, 1 + len(long) * len(candidates) // 1_000_000):
                probe = part[:, None] * n + candidates
                place = np.minimum(np.searchsorted(self.postings, probe), len(self.postings) - 1)
                found[candidates] += (self.postings[place] == probe).sum(axis=0)
        shared = found[candidates]
        return candidates[100 * shared >= PERCENT * (len(lists) + self.sizes[candidates] - shared)]


def parity_bitmap(shingles: np.ndarray, times: int = 1) -> bytes:
    """For each bit, whether an odd number of shingles fall on it. Two bitmaps differ in at most as many bits
    as shingles are in only one of the sets. Its size is a power of two, as ``times`` must be."""
    bits = max(BITMAP_BITS, 1 << len(shingles).bit_length()) * times
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _folded(bitmaps: np.ndarray, length: int) -> np.ndarray:
    """The bitmaps that the same sets have at a smaller length."""
    while bitmaps.shape[-1] > length:
        bitmaps = bitmaps[..., : bitmaps.shape[-1] // 2] ^ bitmaps[..., bitmaps.shape[-1] // 2 :]
    return bitmaps


class BitmapSearch:
    """Finds the sets that sizes and bitmaps leave possible partners of one of them."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[bytes]):
        self.sizes = sizes
        self.bitmaps = [np.frombuffer(b, np.uint8) for b in bitmaps]
        lengths = np.array([len(b) for b in bitmaps])
        self.alike = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths).tolist()}
        self.stacked = {n: np.stack([self.bitmaps[i] for i in rows]) for n, rows in self.alike.items()}

    def similar_to(self, query: int, wanted: np.ndarray) -> np.ndarray:
        """Which sets among ``wanted`` (a mask) are possible partners of that of ``query``."""
        own, size, found = self.bitmaps[query], self.sizes[query], []
        # sets of similar size have bitmaps of the same length or of neighbouring ones
        for length in (len(own) // 2, len(own), 2 * len(own)):
            if length in self.alike:
                rows, common = self.alike[length], min(length, len(own))
                differ = np.bitwise_count(_folded(self.stacked[length], common) ^ _folded(own, common)).sum(axis=1, dtype=np.int64)
                near = (100 + PERCENT) * differ <= (100 - PERCENT) * (self.sizes[rows] + size)
                near &= 100 * np.minimum(self.sizes[rows], size) >= PERCENT * np.maximum(self.sizes[rows], size)
                found.append(rows[near & wanted[rows]])
        return np.concatenate(found)


def linked(search: OccurrenceSearch | BitmapSearch, queries: np.ndarray | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all sets which the pairs found by ``search`` connect, and each set's component.

    Sets that are already connected are not compared again, so among near copies a few searches do.
    With ``queries`` (a mask), pairs of which neither is a query are left out."""
    root = np.arange(len(search.sizes))
    waiting = np.ones(len(root), bool) if queries is None else queries.copy()
    links = []
    while waiting.any():
        if queries is None:
            # sets of one component need no search among themselves; those outside the largest come first
            roots, count = np.unique(root[waiting], return_counts=True)
            if len(roots) == 1 and links:
                break
            query = np.flatnonzero(waiting & (root == roots[np.argmin(count)]))[0]
        else:
            query = np.flatnonzero(waiting)[0]
        waiting[query] = False
        for other in search.similar_to(query, root != root[query]):
            if root[other] != root[query]:
                links.append((query, other))
                root[root == root[other]] = root[query]
    return links, root


# --- bringing documents together ------------------------------------------------------------------


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its set's size, key and bitmap."""
    for batch in batches:
        own = [shingle_set(t) for t in batch.column("text").to_pylist()]
        columns = [pa.array([len(s) for s in own], pa.int64()), pa.array([*map(set_key, own)], pa.int64())]
        columns.append(pa.array([*map(parity_bitmap, own)], pa.binary()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "key", "bits"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shingle of each document, with the key of its set."""
    for batch in batches:
        for text in batch.column("text").to_pylist():
            s = shingle_set(text)
            yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64)), pa.array(np.full(len(s), set_key(s)))], ["token", "key"])


def frequent_shingles(docs: DataFrame) -> DataFrame:
    """(token, n, key) of the shingles that several different sets among the counted documents hold: in how many
    documents, and one of the sets. Which ones are found changes speed and no result."""
    counted = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED_ONE_IN)) == 0)
    found = counted.mapInArrow(_shingles, "token long, key long").groupBy("token")
    found = found.agg(F.count("*").alias("n"), F.min("key").alias("key"), F.max("key").alias("other"))
    return found.where("key <> other").drop("other").orderBy(F.desc("n"), "token").limit(FREQUENT_LIMIT)


def _prefixes(frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maps texts to the shingles by which their sets meet: (token, key), or (null, key, place) where
    the shingle is a frequent one, whose place every task knows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place, times = frequent.value
        for batch in batches:
            tokens, keys, sizes, met = [], [], [], []
            for text in batch.column("text").to_pylist():
                s = shingle_set(text)
                if not len(s):
                    continue
                at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                often = known[at] == s
                n_first = len(s) - least_overlap(len(s)) + 1
                first = s[~often][:n_first]
                rare = len(first)
                key = set_key(s)
                tokens.append(first)
                keys.append(key)
                sizes.append(rare)
                at = at[often]
                at = at[np.argsort(times[at], kind="stable")][: n_first - rare]
                met += [(key, p) for p in np.unique(place[at])]
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(tokens).view(np.int64)),
                        pa.array(np.repeat(np.array(keys, np.int64), sizes)),
                        pa.nulls(sum(sizes), pa.int64()),
                    ],
                    ["token", "key", "place"],
                )
            if met:
                key, places = map(np.array, zip(*met, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(met), pa.int64()), pa.array(key), pa.array(places)], ["token", "key", "place"]
                )

    return rows


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (token, key) sorted: for each token that several sets hold, these sets and the first of
    them as their meeting place."""
    last_token, place, told = None, None, False
    for batch in batches:
        token, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("token", "key"))
        if not len(token):
            continue
        new = np.concatenate([[token[0] != last_token], token[1:] != token[:-1]])
        run = np.cumsum(new)
        firsts = np.concatenate([[0 if place is None else place], key[new]])
        places = firsts[run]
        more = key != places
        shared = np.zeros(len(firsts), bool)
        shared[run[more]] = True
        out = np.unique(
            np.concatenate([np.stack([key, places])[:, more], np.stack([firsts, firsts])[:, shared]], axis=1), axis=1
        )
        yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], ["key", "place"])
        last_token, place = token[-1], places[-1]


def _links(table: pa.Table) -> pa.Table:
    """The links within one block, and which documents stay unconnected with the pivot's component. Documents
    come as texts or, to find possible partners, as bitmaps."""
    ids, role = (table.column(c).to_numpy() for c in ("doc_id", "role"))
    if "text" in table.column_names:
        search = OccurrenceSearch([shingle_set(t.as_py()) for t in table.column("text")])
    else:
        search = BitmapSearch(table.column("n").to_numpy(), table.column("bits").to_pylist())
    links, root = linked(search, role == 2 if (role == 2).any() else None)
    pivot = np.flatnonzero(role == 1)
    rest = ids[root != root[pivot[0]]] if len(pivot) else ids[:0]
    a = [ids[x] for x, _ in links]
    b = [ids[y] for _, y in links]
    none = [None] * len(rest)
    place = [table.column("place")[0].as_py()] * (len(a) + len(rest))
    return pa.table(
        [pa.array(x, pa.int64()) for x in ([*a, *rest], [*b, *none], place)], names=["a", "b", "place"]
    )


def similar_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text); a component's id is its
    smallest doc_id."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sets = saved(docs.mapInArrow(_sets, "doc_id long, n long, key long, bits binary"))
    top = frequent_shingles(docs).toPandas()
    # one entry that no set holds keeps the table from being empty
    token = np.append(top["token"].to_numpy(np.int64).view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(token)
    place, times = (np.append(top[c].to_numpy(np.int64), np.int64(0))[order] for c in ("key", "n"))
    frequent = spark.sparkContext.broadcast((token[order], place, times))
    prefixes = docs.mapInArrow(_prefixes(frequent), "token long, key long, place long")
    # both kinds of rows go through one exchange, so that texts are read once for them
    prefixes = saved(
        prefixes.repartition(F.coalesce("token", F.xxhash64("key", "place")))
        .sortWithinPartitions("token", "key").mapInArrow(_split_meetings, "key long, place long").distinct()
    )
    return _join_at_places(docs, sets, prefixes)


def _split_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that have their place already pass; the others, which follow sorted, get theirs."""

    def rare() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has = batch.filter(batch.column("token").is_null())
            if has.num_rows:
                ready.append(has.select(["key", "place"]))
            yield batch.filter(batch.column("token").is_valid())

    ready: list[pa.RecordBatch] = []
    for out in _meetings(rare()):
        yield from ready
        ready.clear()
        yield out
    yield from ready


def _join_at_places(docs: DataFrame, sets: DataFrame, meetings: DataFrame) -> DataFrame:
    one = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    possible = _connected(meetings.join(one.select("key", "doc_id", "n"), "key").drop("key"), one.select("doc_id", "n", "bits"))
    groups = saved(components(possible).select(F.col("root").alias("place"), F.col("node").alias("doc_id")))
    edges = _connected(groups.join(one.select("doc_id", "n"), "doc_id"), docs, groups.count() <= BROADCAST_ROWS)
    root = components(edges)
    rep = one.join(root, one["doc_id"] == root["node"], "left").select(
        "key", F.coalesce("root", "doc_id").alias("component_id")
    )
    return sets.join(rep, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _connected(members: DataFrame, values: DataFrame, few: bool = False) -> DataFrame:
    """Links (a, b) that connect, at every place, the documents which similar pairs there connect.

    ``members`` has place, doc_id and the set's size n; ``values`` the text or the bitmap of each doc_id. With
    ``few`` members, these are sent to the values."""
    size = members.groupBy("place").agg(F.count("*").alias("m"), F.sum("n").alias("s"), F.min("doc_id").alias("pivot"), F.min("n").alias("least"), F.max("n").alias("most"))
    # two sets that differ too much in size have nothing to compare
    size = size.where((F.col("m") > 2) | (F.col("m") == 2) & (100 * F.col("least") >= PERCENT * F.col("most")))
    blocks = F.greatest(F.ceil(F.col("m") / BLOCK_DOCS), F.ceil(F.col("s") / BLOCK_SHINGLES)).cast("int")
    members = saved(members.join(size.select("place", "pivot", blocks.alias("blocks")), "place").drop("n"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    is_pivot = (F.col("doc_id") == F.col("pivot")) & (F.col("blocks") > 1)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = members.select(
        "place", "doc_id", F.lit(0).alias("chunk"), is_pivot.cast("int").alias("role"),
        F.explode(F.when(is_pivot, every).otherwise(F.array(own))).alias("block"),
    )
    found = saved(_searched(values, dealt, few))
    edges = found.where("b is not null").select("a", "b")
    rest = found.where("b is null").select("place", F.col("a").alias("doc_id")).distinct()
    left = rest.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("chunks"))
    if not left.isEmpty():
        # what the pivot's component leaves over meets every block of its place
        chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), "chunks").cast("int")
        asking = rest.join(left, "place").join(members.select("place", "doc_id", "blocks"), ["place", "doc_id"])
        asking = asking.select("place", "doc_id", chunk.alias("chunk"), F.lit(2).alias("role"), F.explode(every).alias("block"))
        asked = members.join(left, "place").select(
            "place", "doc_id", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
            F.lit(0).alias("role"), own.alias("block"),
        )
        both = asked.union(asking).groupBy("place", "doc_id", "chunk", "block").agg(F.max("role").alias("role"))
        edges = edges.union(_searched(values, both).where("b is not null").select("a", "b"))
    return edges


def _searched(values: DataFrame, dealt: DataFrame, few: bool = False) -> DataFrame:
    dealt = F.broadcast(dealt) if few else dealt
    return values.join(dealt, "doc_id").groupBy("place", "block", "chunk").applyInArrow(_links, "a long, b long, place long")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_components(documents(spark, root))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; documents without words
    or without an id stay.

    Different texts that share an id are judged each for itself, and of two in one group one stays. Rows that
    repeat both id and text count once, whatever their other columns hold."""
    row = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    numbered = docs.withColumn("_row", row)
    known = numbered.where("_row is not null")
    groups = similar_components(known.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    groups = groups.groupBy("_row").agg(F.first("n_shingles").alias("n"), F.first("component_id").alias("group"))
    ids = known.groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("times"))
    placed = saved(ids.join(groups, "_row"))
    first = placed.where("n > 0").groupBy("group").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    copies = saved(placed.where("n > 0").join(first, "_row", "left_anti").select("_row"))
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    kept, repeated = numbered.join(copies, "_row", "left_anti"), placed.where("times > 1").select("_row")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(docs.columns)
