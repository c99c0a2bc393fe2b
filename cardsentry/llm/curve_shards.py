"""Sharding along a Hilbert curve, so that files can be skipped by several columns at once.

Each of several metadata columns is cut into 16 ranges holding about equally many rows. A row's ranges are
a cell of a grid, and the Hilbert curve visits all cells so that neighbours on it are neighbours in the
grid. Rows sorted by curve position are cut into runs of equal length, the shards; each then covers narrow
ranges of every column, and Parquet's column statistics let readers skip most shards.

Only ``doc_id``, the metadata, and size and checksum of the text are shuffled. A cell with very many rows
is ordered in parts by a hash of ``doc_id``. Null metadata falls into the first range. A null text has
the checksum of an empty one. Repeated rows each get a slot of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import computed, documents, let, saved

BITS = 4
#: Parts of one cell, so that no task orders a whole cell.
PARTS = 256


def as_number(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """For each column an order-preserving number. Of strings it has the six bytes after those that all
    values have in common."""
    strings = [c for c, kind in df.dtypes if c in columns and kind == "string"]
    ends = df.agg(F.count("*"), *[f(F.col(c).cast("binary")) for c in strings for f in (F.min, F.max)]).first()[1:]
    common = {}
    for c, low, high in zip(strings, ends[::2], ends[1::2], strict=True):
        low, high = bytes(low or b""), bytes(high or b"")
        common[c] = next((i for i, (x, y) in enumerate(zip(low, high)) if x != y), min(len(low), len(high)))
    head = lambda c: F.rpad(F.hex(F.substring(F.col(c).cast("binary"), common[c] + 1, 6)), 12, "0")
    return [F.conv(head(c), 16, 10).cast("double") if c in common else F.col(c).cast("double") for c in columns]


def hilbert_index(cell: Column, dims: int, bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a grid cell, given as an array of ``dims`` numbers of ``bits`` bits.

    From the highest bit down, every coordinate swaps or inverts the lower bits of the first one; the Gray
    code of what results, read bit by bit across the coordinates, is the position."""
    at = lambda x, i: F.get(x, i)

    def put(x: Column, i: int, value: Column, first: Column) -> Column:
        new = [first, *[value if k == i else at(x, k) for k in range(1, dims)]] if i else [first, *[at(x, k) for k in range(1, dims)]]
        return F.array(*new)

    x = cell
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(dims):

            def turn(x: Column, q: int = q, i: int = i) -> Column:
                inverted = put(x, 0, None, at(x, 0).bitwiseXOR(F.lit(q - 1)))
                if not i:
                    return F.when(at(x, 0).bitwiseAND(F.lit(q)) > 0, inverted).otherwise(x)
                swap = at(x, 0).bitwiseXOR(at(x, i)).bitwiseAND(F.lit(q - 1))
                swapped = put(x, i, at(x, i).bitwiseXOR(swap), at(x, 0).bitwiseXOR(swap))
                return F.when(at(x, i).bitwiseAND(F.lit(q)) > 0, inverted).otherwise(swapped)

            x = let(x, turn)
    # Gray code: each coordinate with all before it, then the parity of the last one's higher bits
    gray = lambda x: F.array(*[_xor([at(x, k) for k in range(i + 1)]) for i in range(dims)])
    x = let(x, gray)

    def read(x: Column) -> Column:
        last = at(x, dims - 1)
        flips = _xor([F.when(last.bitwiseAND(F.lit(1 << b)) > 0, (1 << b) - 1).otherwise(0) for b in range(bits - 1, 0, -1)])
        bit = lambda v, f, b: F.shiftright(v.bitwiseXOR(f), b).bitwiseAND(F.lit(1))
        return let(
            flips,
            lambda f: sum(
                (bit(at(x, i), f, b) * (1 << (b * dims + dims - 1 - i)) for b in range(bits) for i in range(dims)), F.lit(0)
            ),
        )

    return let(x, read).cast("int")


def _xor(columns: Sequence[Column]) -> Column:
    out = columns[0]
    for c in columns[1:]:
        out = out.bitwiseXOR(c)
    return out


def curve_shards(df: DataFrame, dimensions: Sequence[str], shards: int = 16, key: str = "doc_id") -> DataFrame:
    """``df`` with ``curve`` (curve position), ``shard`` from 0 and ``slot`` from 0 in each shard, the shards'
    row counts at most one apart. ``df`` should hold few bytes a row, as it is shuffled."""
    numbers = as_number(df, dimensions)
    cuts = df.agg(*[F.percentile_approx(n, [i / 2**BITS for i in range(1, 2**BITS)], 10_000) for n in numbers]).first()
    cell = F.array(
        *[
            sum((F.coalesce(n > F.lit(c), F.lit(False)).cast("int") for c in sorted(set(limits or []))), F.lit(0))
            for n, limits in zip(numbers, cuts, strict=True)
        ]
    )
    placed = computed(df, curve=hilbert_index(cell, len(dimensions)), _turn=F.xxhash64(key))
    placed = saved(placed.withColumn("_part", F.pmod("_turn", F.lit(PARTS)).cast("int")))

    # rows before each part of each cell: first within the cell, then over the cells, at most 2**(bits * dims)
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = placed.groupBy("curve", "_part").agg(F.count("*").alias("n"))
    cells = placed.groupBy("curve").agg(F.count("*").alias("n")).select("curve", before(Window.orderBy("curve")).alias("_cell"))
    parts = parts.select("curve", "_part", before(Window.partitionBy("curve").orderBy("_part")).alias("_first"))
    starts = parts.join(cells, "curve").select("curve", "_part", (F.col("_cell") + F.col("_first")).alias("_start"))
    total = placed.count()
    row = F.row_number().over(Window.partitionBy("curve", "_part").orderBy("_turn", key)) - 1
    at = placed.join(starts, ["curve", "_part"]).withColumn("_at", F.col("_start") + row)
    shard = F.expr(f"_at * {shards} div {max(total, 1)}")
    at = at.withColumn("shard", shard.cast("int"))
    slot = F.col("_at") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return at.withColumn("slot", slot).drop("_turn", "_part", "_start", "_at")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` in their shards, one folder each, rows in slot order. ``placed`` has key, shard and slot."""
    rows = docs.join(placed.select(key, "shard", "slot"), key).repartitionByRange("shard", "slot")
    rows.sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, by source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents(spark, root).select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = curve_shards(sized, ["source", "lang", "n_chars"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
