"""Planting labelled anomalies in an existing transaction table.

A backtest needs known cases: rows are chosen at a given rate, each is given one
of the six anomaly kinds and rewritten so that it shows that kind, and the kind
is written into ``injected_anomaly``. Every random draw is a hash of the seed, a
salt naming the draw and the row's ``(src_partition, src_offset)`` (plus the copy
number inside a burst), so the result depends on nothing but the seed and the
data: not on partitioning, task order or retries.

Each kind is a set of column expressions over a chosen row joined to its card's
profile (``_typical`` = typical amount, ``_visited`` = known regions the card has
visited). :func:`plant` applies the expressions of the row's kind in one
projection, so planting all six kinds is a single pass over the chosen rows.
A planted row changes only itself; later rows of the card are not rebalanced.

Columns of a planted table: those of the input plus ``copy`` (0, or the position
inside a burst) and ``_planted`` (the kind planted on the row, null for rows left
as they were).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import KIND_NAMES
from cardsentry.functions.geo import Box, box_of, region_of

# Largest burst; copies are numbered 0 .. MAX_BURST - 1.
MIN_BURST = 5
MAX_BURST = 15
# A burst spans less than this many milliseconds from its first to its last row.
BURST_SPAN_MS = 60000

# Fixed regions of the impossible-travel move: rows go to FAR_REGION, or to
# FAR_REGION_ALT when they already are in FAR_REGION.
FAR_REGION = "EAST_ASIA"
FAR_REGION_ALT = "NORTH_AMERICA"

# Points drawn per planted location before falling back to the box centre.
POINT_TRIES = 8

# Structuring thresholds a planted amount is put just under.
STRUCTURING_THRESHOLDS = (500.0, 1000.0, 5000.0)

POSITION = ("src_partition", "src_offset")


def draw(seed: int, salt: str | Column, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of the seed, a salt and keys."""
    h = F.xxhash64(F.lit(int(seed)), salt if isinstance(salt, Column) else F.lit(salt), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def row_draw(seed: int, salt: str | Column, *extra: Column) -> Column:
    """A uniform draw for the row at ``(src_partition, src_offset)``."""
    return draw(seed, salt, *[F.col(c) for c in POSITION], *extra)


def between(u: Column, lo, hi) -> Column:
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return lo_c + u * (hi_c - lo_c)


def pick_index(u: Column, n: Column | int) -> Column:
    """A 1-based index drawn uniformly among ``n`` items."""
    n_c = n if isinstance(n, Column) else F.lit(int(n))
    return F.least(F.floor(u * n_c), n_c - 1).cast("int") + 1


def round_cents(x: Column) -> Column:
    """Round to cents with halves away from zero (1.005 -> 1.01 is not promised:
    the binary value of 1.005 is below the half)."""
    return F.signum(x) * F.floor(F.abs(x) * 100.0 + 0.5) / 100.0


def choose(rows: DataFrame, rate: float, seed: int) -> DataFrame:
    """Add ``_kind``: the kind to plant on the row, or null when it is not chosen."""
    kinds = F.array(*[F.lit(k) for k in KIND_NAMES])
    kind = F.element_at(kinds, pick_index(row_draw(seed, "kind"), len(KIND_NAMES)))
    return rows.withColumn("_kind", F.when(row_draw(seed, "choose") < F.lit(float(rate)), kind))


def merchant_lists(merchants: DataFrame, max_rows: int = 10000) -> dict[str, list[str]]:
    """The merchant names of each region, sorted; the lookup table's size is checked."""
    rows = merchants.select("region", "merchant").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"merchant table has more than {max_rows} rows")
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.region, []).append(r.merchant)
    return {k: sorted(v) for k, v in out.items()}


def merchant_of(region: Column, u: Column, merchants: Mapping[str, Sequence[str]]) -> Column:
    """A merchant of ``region`` drawn with ``u``; null for a region with none."""
    expr = None
    for name, names in sorted(merchants.items()):
        if not names:
            continue
        pick = F.element_at(F.array(*[F.lit(m) for m in names]), pick_index(u, len(names)))
        cond = region == F.lit(name)
        expr = F.when(cond, pick) if expr is None else expr.when(cond, pick)
    return expr if expr is not None else F.lit(None).cast("string")


def point_in(region: Column, boxes: Sequence[Box], seed: int, salt: Column) -> Column:
    """A point (struct of lat, lon) drawn inside the named region's box and in no other.

    Boxes may overlap, so up to ``POINT_TRIES`` points are drawn uniformly in the box
    and the first one that no other box holds is kept; if there is none, the box
    centre is used when no other box holds it, else the first point.
    """
    lat_lo, lat_hi = box_of(region, boxes, 2), box_of(region, boxes, 3)
    lon_lo, lon_hi = box_of(region, boxes, 4), box_of(region, boxes, 5)
    tries = F.transform(
        F.sequence(F.lit(0), F.lit(POINT_TRIES - 1)),
        lambda i: F.struct(
            between(row_draw(seed, F.concat(salt, F.lit("_lat")), i), lat_lo, lat_hi).alias("lat"),
            between(row_draw(seed, F.concat(salt, F.lit("_lon")), i), lon_lo, lon_hi).alias("lon"),
        ),
    )
    centre = F.struct(((lat_lo + lat_hi) / 2).alias("lat"), ((lon_lo + lon_hi) / 2).alias("lon"))

    def alone(p: Column) -> Column:
        held = [p["lat"].between(b[2], b[3]) & p["lon"].between(b[4], b[5]) for b in boxes]
        return sum((h.cast("int") for h in held), F.lit(0)) == 1

    fits = F.filter(F.array_append(tries, centre), alone)
    return F.coalesce(F.try_element_at(fits, F.lit(1)), F.try_element_at(tries, F.lit(1)))


def _limit_before() -> Column:
    return F.col("amount_pln") + F.col("remaining_limit_pln")


def large_amount(seed: int) -> dict[str, Column]:
    """5 to 15 times the typical amount, capped at the limit before the row; a limit
    under three typical amounts is first reset to a draw in [10000, 20000]."""
    t = F.col("_typical")
    limit = _limit_before()
    limit = F.when(limit < 3 * t, round_cents(between(row_draw(seed, "la_limit"), 10000, 20000))).otherwise(limit)
    amount = F.least(round_cents(t * between(row_draw(seed, "la_amount"), 5, 15)), limit)
    return {
        "amount_pln": amount,
        "remaining_limit_pln": round_cents(limit - amount),
        "_planted": F.lit("large_amount"),
    }


def travel_target(boxes: Sequence[Box]) -> Column:
    """The far region a row is moved to: FAR_REGION, or FAR_REGION_ALT when the row
    already lies in FAR_REGION."""
    own = region_of(F.col("lat"), F.col("lon"), boxes)
    return F.when(own == F.lit(FAR_REGION), F.lit(FAR_REGION_ALT)).otherwise(F.lit(FAR_REGION))


def impossible_travel(seed: int, merchants: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """The staged point in the far region's box (``_target``, ``_point``) with a
    merchant of that region."""
    return {
        "lat": F.col("_point.lat"),
        "lon": F.col("_point.lon"),
        "merchant": merchant_of(F.col("_target"), row_draw(seed, "it_merchant"), merchants),
        "_planted": F.lit("impossible_travel"),
    }


def burst_size(seed: int) -> Column:
    return F.lit(MIN_BURST) + pick_index(row_draw(seed, "hf_size"), MAX_BURST - MIN_BURST + 1) - 1


def _burst_amount(seed: int, copy: Column) -> Column:
    return round_cents(F.col("_typical") * between(row_draw(seed, "hf_amount", copy), 0.5, 1.5))


def burst(seed: int) -> dict[str, Column]:
    """Copy ``copy`` of a burst: time offsets that never decrease and stay under a
    minute in total, amounts of 0.5 to 1.5 typical, the remaining limit falling by
    each amount in turn (never below 0)."""
    copy = F.col("copy")
    max_gap = (BURST_SPAN_MS - 1) // (MAX_BURST - 1)
    # running sums over the copies up to this one; the first copy has no gap before it
    copies = F.sequence(F.lit(0), copy)
    offset_ms = F.aggregate(
        copies,
        F.lit(0).cast("long"),
        lambda total, j: total + F.when(j > 0, F.floor(row_draw(seed, "hf_gap", j) * max_gap)).otherwise(0).cast("long"),
    )
    spent = F.aggregate(copies, F.lit(0.0), lambda total, j: total + _burst_amount(seed, j))
    derived_id = F.sha2(F.concat_ws("\u001f", F.lit("burst"), F.coalesce(F.col("transaction_id"), F.lit("")),
                                    *[F.col(c).cast("string") for c in POSITION], copy.cast("string")), 256)
    uuid = F.concat_ws(
        "-", F.substring(derived_id, 1, 8), F.substring(derived_id, 9, 4),
        F.concat(F.lit("4"), F.substring(derived_id, 14, 3)), F.concat(F.lit("a"), F.substring(derived_id, 18, 3)),
        F.substring(derived_id, 21, 12),
    )
    return {
        "transaction_id": F.when(copy == 0, F.col("transaction_id")).otherwise(uuid),
        "timestamp": F.timestamp_micros(F.unix_micros(F.col("timestamp")) + offset_ms * 1000),
        "amount_pln": _burst_amount(seed, copy),
        "remaining_limit_pln": round_cents(F.greatest(_limit_before() - spent, F.lit(0.0))),
        "_planted": F.lit("high_frequency"),
    }


def unvisited_target(seed: int, boxes: Sequence[Box]) -> Column:
    """A known region missing from the card's visited regions, drawn uniformly; null
    when the card has visited them all."""
    known = F.array(*[F.lit(b[1]) for b in sorted(boxes, key=lambda b: b[1])])
    unvisited = F.array_sort(F.array_except(known, F.coalesce(F.col("_visited"), F.array().cast("array<string>"))))
    n = F.size(unvisited)
    return F.when(n > 0, F.element_at(unvisited, pick_index(row_draw(seed, "ng_region"), n)))


def new_geography(seed: int, merchants: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """The staged point in an unvisited known region (``_target``, ``_point``) with a
    merchant of it. With every region visited the row stays as it was and is not
    planted."""
    moved = F.col("_target").isNotNull()
    return {
        "lat": F.when(moved, F.col("_point.lat")).otherwise(F.col("lat")),
        "lon": F.when(moved, F.col("_point.lon")).otherwise(F.col("lon")),
        "merchant": F.when(moved, merchant_of(F.col("_target"), row_draw(seed, "ng_merchant"), merchants)).otherwise(
            F.col("merchant")
        ),
        "_planted": F.when(moved, F.lit("new_geography")),
    }


def limit_exhaustion(seed: int) -> dict[str, Column]:
    """95 to 99 percent of the limit before the row; a limit under 50 is first reset
    to a draw in [1000, 20000]."""
    limit = _limit_before()
    limit = F.when(limit < 50, round_cents(between(row_draw(seed, "le_limit"), 1000, 20000))).otherwise(limit)
    amount = round_cents(limit * between(row_draw(seed, "le_ratio"), 0.95, 0.99))
    return {
        "amount_pln": amount,
        "remaining_limit_pln": round_cents(limit - amount),
        "_planted": F.lit("limit_exhaustion"),
    }


def structuring(seed: int) -> dict[str, Column]:
    """1 to 50 below a drawn threshold; a limit below the new amount plus 1 is raised
    to a draw in [max(1.5 x amount, 1000), 20000]."""
    thresholds = F.array(*[F.lit(t) for t in STRUCTURING_THRESHOLDS])
    threshold = F.element_at(thresholds, pick_index(row_draw(seed, "st_threshold"), len(STRUCTURING_THRESHOLDS)))
    amount = round_cents(threshold - between(row_draw(seed, "st_offset"), 1, 50))
    limit = _limit_before()
    raised = round_cents(between(row_draw(seed, "st_limit"), F.greatest(amount * 1.5, F.lit(1000.0)), F.lit(20000.0)))
    limit = F.when(limit < amount + 1, raised).otherwise(limit)
    return {
        "amount_pln": amount,
        "remaining_limit_pln": round_cents(limit - amount),
        "_planted": F.lit("structuring"),
    }


def kind_columns(seed: int, boxes: Sequence[Box], merchants: Mapping[str, Sequence[str]]) -> dict[str, dict[str, Column]]:
    """The column expressions of each kind."""
    return {
        "large_amount": large_amount(seed),
        "impossible_travel": impossible_travel(seed, merchants),
        "high_frequency": burst(seed),
        "new_geography": new_geography(seed, merchants),
        "limit_exhaustion": limit_exhaustion(seed),
        "structuring": structuring(seed),
    }


def plant(chosen: DataFrame, seed: int, boxes: Sequence[Box], merchants: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rewrite chosen rows (with ``_kind``, ``_typical`` and ``_visited``) as their kind.

    A burst row becomes its copies first; every other row keeps ``copy`` 0. The
    label is the planted kind, or the row's own label where nothing was planted.
    """
    kind = F.col("_kind")
    k = F.when(kind == "high_frequency", burst_size(seed)).otherwise(F.lit(1))
    rows = chosen.withColumn("copy", F.explode(F.sequence(F.lit(0), k - 1)))
    # the region and point of a move are computed once per row, then referenced
    rows = rows.withColumn(
        "_target",
        F.when(kind == "impossible_travel", travel_target(boxes)).when(
            kind == "new_geography", unvisited_target(seed, boxes)
        ),
    )
    salt = F.when(kind == "impossible_travel", F.lit("it")).otherwise(F.lit("ng"))
    rows = rows.withColumn("_point", F.when(F.col("_target").isNotNull(), point_in(F.col("_target"), boxes, seed, salt)))
    by_kind = kind_columns(seed, boxes, merchants)
    changed = sorted({c for cols in by_kind.values() for c in cols})
    exprs = {}
    for col in changed:
        expr = None
        for name, cols in by_kind.items():
            if col in cols:
                cond = kind == F.lit(name)
                expr = F.when(cond, cols[col]) if expr is None else expr.when(cond, cols[col])
        default = F.lit(None).cast("string") if col == "_planted" else F.col(col)
        exprs[col] = expr.otherwise(default)
    planted = rows.withColumns(exprs)
    # a chosen row that could not be planted loses its own label too, so labels say what was planted
    return planted.withColumn(
        "injected_anomaly", F.when(kind.isNotNull(), F.col("_planted")).otherwise(F.col("injected_anomaly"))
    ).drop("_typical", "_visited", "_target", "_point")
