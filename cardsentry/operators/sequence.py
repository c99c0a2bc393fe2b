"""Per-card values carried along arrival order, safe for cards with very many rows.

Arrival order is ``(src_partition, src_offset)``. A plain window partitioned by
card would put every row of a busy card in one task; here a card with more than
``hot_card_rows`` rows is cut into arrival segments of ``segment_offsets``
consecutive offsets. Each value is computed inside a segment by an ordinary
window, and what a segment needs from the rows before it (the last value, the
largest value so far) comes from a per-segment summary table: one row per
segment, so its own window over a card's segments is small.

Ordinary cards keep a single segment, ``(0, 0)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ["src_partition", "src_offset"]


@dataclass(frozen=True)
class SegmentConfig:
    hot_card_rows: int = 2_000_000
    segment_offsets: int = 1_000_000


def with_arrival_segments(rows: DataFrame, key: str = "card_id", cfg: SegmentConfig | None = None) -> DataFrame:
    """Add ``_seg``: the arrival segment of the row within its key.

    The hot keys are found by one partially aggregated count; at most
    ``rows / hot_card_rows`` keys qualify, which bounds the broadcast list.
    """
    cfg = cfg or SegmentConfig()
    hot = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > F.lit(cfg.hot_card_rows))
        .select(key, F.lit(True).alias("_hot"))
    )
    seg = F.when(
        F.col("_hot"),
        F.struct(F.col("src_partition").alias("p"), F.floor(F.col("src_offset") / cfg.segment_offsets).alias("b")),
    ).otherwise(F.struct(F.lit(0).alias("p"), F.lit(0).cast("long").alias("b")))
    return rows.join(F.broadcast(hot), key, "left").withColumn("_seg", seg).drop("_hot")


def _in_segment(key: str) -> Window:
    return Window.partitionBy(key, "_seg").orderBy(*ARRIVAL)


def _segments(key: str) -> Window:
    return Window.partitionBy(key).orderBy("_seg")


def previous_value(segmented: DataFrame, value: str, out: str, key: str = "card_id") -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in arrival order (null for the first)."""
    position = F.struct(*[F.col(c) for c in ARRIVAL])
    last = segmented.groupBy(key, "_seg").agg(F.max_by(F.col(value), position).alias("_last"))
    before = last.select(key, "_seg", F.lag("_last").over(_segments(key)).alias("_from_before"))
    w = _in_segment(key)
    return (
        segmented.join(before, [key, "_seg"], "left")
        .withColumn(
            out,
            F.when(F.row_number().over(w) == 1, F.col("_from_before")).otherwise(F.lag(value).over(w)),
        )
        .drop("_from_before")
    )


def prior_max(segmented: DataFrame, value: Column, out: str, key: str = "card_id") -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's earlier-arrived rows."""
    staged = segmented.withColumn("_value", value)
    seg_max = staged.groupBy(key, "_seg").agg(F.max("_value").alias("_smax"))
    before = seg_max.select(
        key, "_seg", F.max("_smax").over(_segments(key).rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    within = F.max("_value").over(_in_segment(key).rowsBetween(Window.unboundedPreceding, -1))
    return (
        staged.join(before, [key, "_seg"], "left")
        .withColumn(out, F.greatest(within, F.col("_before")))
        .drop("_value", "_before")
    )
