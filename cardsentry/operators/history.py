"""Per-card history features computed in card order.

Card order: rows repeated whole (same ``src_partition`` and ``src_offset``) count
once; each card's rows are ordered by ``ts_ms`` (event time in epoch milliseconds,
floored), then ``src_offset`` (then ``src_partition``).

The features are the per-card state of the detector, expressed as window
functions over that order:

* ``n_prev``, ``mean_prev``, ``std_prev`` -- count, mean and population deviation
  of the previous ``history_rows`` amounts (current row excluded);
* ``count_60s`` -- rows at or before this one whose ``ts_ms`` lies in
  ``[ts_ms - window_ms, ts_ms]``, the row itself included;
* ``delta_ms``, ``km``, ``kmh`` -- time, distance and speed from the previous row;
* ``region``, ``first_visit``, ``visited_before`` -- region of the location, whether
  it is the card's first visit to a known region, and how many known regions came
  before it.

Scale: every feature is computed in one window pass partitioned by
``(card_id, seg)``. Ordinary cards have one segment. A card holding more than
``hot_card_rows`` rows (one card may hold a large share of a feed) is cut into
time segments of roughly ``segment_rows`` rows, never shorter than the count
window. Each segment receives read-only copies ("ghost" rows) of the rows before
it that its windows can see: the last ``history_rows`` rows and every row of the
preceding ``window_ms``. Both are suffixes of the card's earlier rows, so their
union is too, which keeps the row-based frames exact. Regions already visited in
earlier segments are carried by a per-segment table. Results are identical to a
single sort of the whole card.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import UNKNOWN_REGION, HistoryConfig
from cardsentry.functions.geo import Box, haversine_km, region_of

ORDER_KEY = ["ts_ms", "src_offset", "src_partition"]
ROW_KEY = ["src_partition", "src_offset"]

# Columns the windows read; ghost rows carry only these.
_GHOST_COLS = ["card_id", "seg", "ts_ms", "src_offset", "src_partition", "amount_pln", "lat", "lon", "region"]


DAY_MS = 86_400_000


def event_day(time: Column) -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(time) / DAY_MS).cast("int"))


def with_card_order_columns(tx: DataFrame, boxes: Sequence[Box] | None = None) -> DataFrame:
    """Add ``ts_ms``, flat ``lat``/``lon`` and ``region`` to a transaction table."""
    cols = tx.columns
    out = tx.withColumn("ts_ms", F.unix_millis(F.col("timestamp")))
    if "lat" not in cols:
        out = out.withColumn("lat", F.col("location.lat")).withColumn("lon", F.col("location.lon"))
    return out.withColumn("region", region_of(F.col("lat"), F.col("lon"), boxes))


def _hot_cards(base: DataFrame, cfg: HistoryConfig) -> DataFrame:
    """Cards with more than ``hot_card_rows`` rows and the segment width for each.

    At most ``rows / hot_card_rows`` cards qualify, which bounds the broadcast.
    """
    window_ms = max(cfg.rules.window_ms, 1)
    counts = base.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts_ms").alias("_t0"), F.max("ts_ms").alias("_t1")
    )
    return counts.filter(F.col("_n") > F.lit(cfg.hot_card_rows)).select(
        "card_id",
        F.greatest(
            F.lit(window_ms).cast("long"),
            F.ceil((F.col("_t1") - F.col("_t0") + 1) * F.lit(cfg.segment_rows) / F.col("_n")).cast("long"),
        ).alias("seg_ms"),
    )


def rows_before_segments(rows: DataFrame, cols: Sequence[str], rows_back: int) -> DataFrame:
    """For every ``(card_id, seg)`` of ``rows``, copies of the card's last ``rows_back``
    rows before that segment in card order, labelled with that segment.

    Each segment contributes its own last ``rows_back`` rows to one small array per
    segment; a segment then takes the arrays of the ``rows_back`` segments before it
    (each holds at least one row, so that many are enough) and keeps the newest
    ``rows_back`` rows. ``cols`` must include the card-order columns.
    """
    w_desc = Window.partitionBy("card_id", "seg").orderBy(*[F.col(c).desc() for c in ORDER_KEY])
    row = F.struct(*[F.col(c) for c in cols])
    segs = (
        rows.withColumn("_rn_desc", F.row_number().over(w_desc))
        .groupBy("card_id", "seg")
        .agg(F.collect_list(F.when(F.col("_rn_desc") <= rows_back, row)).alias("_tail"))
    )
    w_seg = Window.partitionBy("card_id").orderBy("seg")
    prior = segs.select(
        "card_id", "seg", F.flatten(F.collect_list("_tail").over(w_seg.rowsBetween(-max(rows_back, 1), -1))).alias("_p")
    )
    sort_key = F.struct(*[F.col(c) for c in ORDER_KEY])
    return (
        prior.select("card_id", "seg", F.explode("_p").alias("g"))
        .select("card_id", "seg", "g.*")
        .withColumn("_rk", F.row_number().over(Window.partitionBy("card_id", "seg").orderBy(sort_key.desc())))
        .filter(F.col("_rk") <= rows_back)
        .drop("_rk")
    )


def _ghost_rows(hot_rows: DataFrame, cfg: HistoryConfig) -> tuple[DataFrame, DataFrame]:
    """Look-back copies for each hot segment, and the regions of earlier segments."""
    rows_back = cfg.rules.history_rows
    window_ms = cfg.rules.window_ms
    rows = hot_rows.repartition("card_id", "seg").dropDuplicates(["card_id", "seg", *ROW_KEY])
    # regions seen before a segment = known regions first seen in an earlier segment; one row
    # per (segment, region the card knows), so linear in the segments of a card
    first_seen = (
        rows.filter(F.col("region") != UNKNOWN_REGION)
        .groupBy("card_id", "region")
        .agg(F.min("seg").alias("_first_seg"))
    )
    seg_info = (
        rows.select("card_id", "seg")
        .distinct()
        .join(first_seen, "card_id", "left")
        .groupBy("card_id", "seg")
        .agg(F.collect_set(F.when(F.col("_first_seg") < F.col("seg"), F.col("region"))).alias("prior_regions"))
    )
    # the last `rows_back` rows before the segment
    tail_ghosts = rows_before_segments(rows, [c for c in _GHOST_COLS if c not in ("card_id", "seg")], rows_back)
    # every row in the last window_ms before the next segment starts
    minute_ghosts = rows.filter(
        F.col("ts_ms") >= (F.col("seg") + 1) * F.col("seg_ms") - F.lit(window_ms)
    ).select(*[F.col(c) for c in _GHOST_COLS if c != "seg"], (F.col("seg") + 1).alias("seg"))
    ghosts = tail_ghosts.select(*_GHOST_COLS).unionByName(minute_ghosts.select(*_GHOST_COLS))
    return ghosts, seg_info


def _in_segments(base: DataFrame, cfg: HistoryConfig) -> DataFrame:
    """The rows with ``seg``, their segment, and ``prior_regions``, the regions of earlier segments; and
    look-back copies, marked by ``_ghost``."""
    hot = _hot_cards(base, cfg)
    base = base.join(F.broadcast(hot), "card_id", "left").withColumn(
        "seg",
        F.when(F.col("seg_ms").isNull(), F.lit(0).cast("long")).otherwise(
            F.floor(F.col("ts_ms") / F.col("seg_ms")).cast("long")
        ),
    )
    ghosts, seg_info = _ghost_rows(base.filter(F.col("seg_ms").isNotNull()), cfg)

    all_rows = base.drop("seg_ms").withColumn("_ghost", F.lit(False)).unionByName(
        ghosts.withColumn("_ghost", F.lit(True)), allowMissingColumns=True
    )
    return (
        all_rows.repartition("card_id", "seg")
        .dropDuplicates(["card_id", "seg", *ROW_KEY])
        .join(seg_info, ["card_id", "seg"], "left")
    )


def card_history(
    tx: DataFrame,
    boxes: Sequence[Box] | None = None,
    cfg: HistoryConfig | None = None,
    visited: DataFrame | None = None,
) -> DataFrame:
    """All history features of every distinct row of ``tx``, in card order.

    ``visited`` (card_id, visited) names the known regions that cards saw before these rows.

    ``tx`` needs ``card_id``, ``src_partition``, ``src_offset``, ``timestamp``,
    ``location`` (or ``lat``/``lon``) and ``amount_pln``; other columns pass through.
    """
    cfg = cfg or HistoryConfig()
    rules = cfg.rules
    base = with_card_order_columns(tx, boxes)
    if visited is None:
        base = base.withColumn("_visited", F.array().cast("array<string>"))
    else:
        base = base.join(visited.withColumnRenamed("visited", "_visited"), "card_id", "left")
    if cfg.hot_card_rows is None:
        whole = base.withColumn("seg", F.lit(0).cast("long")).withColumn("_ghost", F.lit(False))
        parts = whole.repartition("card_id").dropDuplicates(["card_id", *ROW_KEY]).withColumn("prior_regions", F.lit(None).cast("array<string>"))
    else:
        parts = _in_segments(base, cfg)

    w = Window.partitionBy("card_id", "seg").orderBy(*ORDER_KEY)
    prev = w.rowsBetween(-rules.history_rows, -1)
    w_ts = Window.partitionBy("card_id", "seg").orderBy("ts_ms")
    amount = F.col("amount_pln")
    known_region = F.when(F.col("region") != UNKNOWN_REGION, F.col("region"))
    seen_before = F.array_union(
        F.coalesce(F.col("prior_regions"), F.array().cast("array<string>")),
        F.collect_set(known_region).over(w.rowsBetween(Window.unboundedPreceding, -1)),
    )
    seen_before = F.array_union(F.coalesce(F.col("_visited"), F.array().cast("array<string>")), seen_before)
    prev_ts = F.lag("ts_ms").over(w)
    prev_lat = F.lag("lat").over(w)
    prev_lon = F.lag("lon").over(w)

    feats = parts.select(
        "*",
        F.count(F.lit(1)).over(prev).cast("int").alias("n_prev"),
        # a sliding frame re-sums its rows in order from 0.0, so this mean is exact
        F.avg(amount).over(prev).alias("_mean"),
        *[F.lag(amount, k).over(w).alias(f"_a{k}") for k in range(rules.history_rows, 0, -1)],
        F.count(F.lit(1)).over(w_ts.rangeBetween(-rules.window_ms, 0)).alias("_in_range"),
        F.count(F.lit(1)).over(w_ts.rangeBetween(Window.unboundedPreceding, 0)).alias("_le_ts"),
        F.row_number().over(w).alias("_rn"),
        prev_ts.alias("prev_ts_ms"),
        prev_lat.alias("_prev_lat"),
        prev_lon.alias("_prev_lon"),
        seen_before.alias("_seen"),
    )
    # the previous amounts, oldest first (null where the card has fewer rows before)
    previous = [F.col(f"_a{k}") for k in range(rules.history_rows, 0, -1)]
    delta = F.col("ts_ms") - F.col("prev_ts_ms")
    km = haversine_km(F.col("_prev_lat"), F.col("_prev_lon"), F.col("lat"), F.col("lon"))
    out = (
        feats.filter(~F.col("_ghost"))
        .withColumn("mean_prev", F.when(F.col("n_prev") > 0, F.col("_mean")))
        .withColumn("std_prev", deviation_of(previous, F.col("_mean")))
        .withColumn("count_60s", F.col("_in_range") - (F.col("_le_ts") - F.col("_rn")))
        .withColumn("delta_ms", delta)
        .withColumn("km", km)
        .withColumn("kmh", F.when(delta > 0, F.col("km") / (delta / F.lit(3600000.0))))
        .withColumn(
            "first_visit",
            (F.col("region") != UNKNOWN_REGION) & ~F.array_contains(F.col("_seen"), F.col("region")),
        )
        .withColumn("visited_before", F.size("_seen").cast("int"))
    )
    drop = [c for c in out.columns if c.startswith("_")] + ["prior_regions", "seg_ms"]
    return out.drop(*[c for c in drop if c in out.columns])


def deviation_of(values: Sequence[Column], mean: Column) -> Column:
    """Population deviation of the non-null amounts, two-pass: squared differences from
    their ``mean`` (a column, not an expression to repeat) summed in order. Exactly 0
    when all are equal; null when none.

    Summing in order from 0.0 gives the same bits as a plain loop over the amounts,
    where a one-pass running variance can land a rounding step away and flip a rule
    sitting exactly on its threshold. Written as column arithmetic over lagged
    amounts, it stays in generated code.
    """
    n = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in values), F.lit(0))
    squares = F.lit(0.0)
    for v in values:
        squares = squares + F.coalesce((v - mean) * (v - mean), F.lit(0.0))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(F.least(*values) == F.greatest(*values), F.lit(0.0))
        .otherwise(F.sqrt(squares / n))
    )


def card_rows(tx: DataFrame, boxes: Sequence[Box] | None = None) -> DataFrame:
    """Distinct rows of ``tx`` (whole-row repeats once) with ``ts_ms`` and ``region``."""
    return with_card_order_columns(tx.dropDuplicates(ROW_KEY), boxes)


def kmh_of(km: Column, delta_ms: Column) -> Column:
    return F.when(delta_ms > 0, km / (delta_ms / F.lit(3600000.0)))
