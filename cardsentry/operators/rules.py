"""The six detection rules as column expressions over history features.

Each rule is a pair ``(hit, severity)`` of columns evaluated on a row that carries
the feature columns of :mod:`cardsentry.operators.history` (or the same columns
produced by the streaming detector), so batch and streaming share one definition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import DetectionConfig

RULE_ORDER = (
    "large_amount",
    "high_frequency",
    "limit_exhaustion",
    "structuring",
    "new_geography",
    "impossible_travel",
)


def _clamp01(x: Column) -> Column:
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x)


def z_score() -> Column:
    return F.try_divide(F.col("amount_pln") - F.col("mean_prev"), F.col("std_prev"))


def large_amount(cfg: DetectionConfig) -> tuple[Column, Column]:
    z = z_score()
    hit = (
        (F.col("n_prev") >= cfg.min_history)
        & (F.col("std_prev") > 0)
        & (z >= cfg.z_threshold)
        & (F.col("amount_pln") >= cfg.large_min_amount)
    )
    sev = F.least(F.lit(1.0), F.lit(0.3) + (z - F.lit(cfg.z_threshold)) / F.lit(40.0))
    return F.coalesce(hit, F.lit(False)), sev


def high_frequency(cfg: DetectionConfig) -> tuple[Column, Column]:
    c = F.col("count_60s")
    hit = c > cfg.max_count
    sev = F.least(F.lit(1.0), (c - F.lit(cfg.max_count)) / F.lit(float(cfg.max_count)))
    return F.coalesce(hit, F.lit(False)), sev


def limit_ratio() -> Column:
    total = F.col("amount_pln") + F.col("remaining_limit_pln")
    return F.when(total > 0, F.col("amount_pln") / total)


def limit_exhaustion(cfg: DetectionConfig) -> tuple[Column, Column]:
    ratio = limit_ratio()
    hit = (ratio >= cfg.limit_ratio) & (F.col("amount_pln") >= cfg.limit_min_amount)
    sev = _clamp01((ratio - F.lit(cfg.limit_ratio)) / F.lit(round(1.0 - cfg.limit_ratio, 12)))
    return F.coalesce(hit, F.lit(False)), sev


def structuring_threshold(cfg: DetectionConfig) -> Column:
    """First threshold with ``0 < threshold - amount <= margin``, else null."""
    expr = None
    for t in cfg.thresholds:
        diff = F.lit(float(t)) - F.col("amount_pln")
        cond = (diff > 0) & (diff <= cfg.margin)
        expr = F.when(cond, F.lit(float(t))) if expr is None else expr.when(cond, F.lit(float(t)))
    return expr


def structuring(cfg: DetectionConfig) -> tuple[Column, Column]:
    t = structuring_threshold(cfg)
    diff = t - F.col("amount_pln")
    sev = F.least(F.lit(1.0), F.lit(1.0) - diff / F.lit(cfg.margin))
    return t.isNotNull(), sev


def new_geography(cfg: DetectionConfig) -> tuple[Column, Column]:
    hit = F.col("first_visit") & (F.col("visited_before") >= 1)
    sev = F.least(F.lit(1.0), F.lit(0.3) + F.lit(0.2) * F.col("visited_before"))
    return F.coalesce(hit, F.lit(False)), sev


def impossible_travel(cfg: DetectionConfig) -> tuple[Column, Column]:
    ng, _ = new_geography(cfg)
    kmh = F.col("kmh")
    hit = (
        (F.col("delta_ms") >= cfg.min_ms)
        & (F.col("km") >= cfg.min_km)
        & ~F.isnan(F.col("km"))
        & (kmh > cfg.max_kmh)
        & ~F.isnan(kmh)
        & ~ng
    )
    span = math.log10(cfg.kmh_ceiling) - math.log10(cfg.max_kmh)
    sev = _clamp01((F.log10(kmh) - F.lit(math.log10(cfg.max_kmh))) / F.lit(span))
    return F.coalesce(hit, F.lit(False)), sev


RULES = {
    "large_amount": large_amount,
    "high_frequency": high_frequency,
    "limit_exhaustion": limit_exhaustion,
    "structuring": structuring,
    "new_geography": new_geography,
    "impossible_travel": impossible_travel,
}


def rule_hits(features: DataFrame, kind: str, cfg: DetectionConfig | None = None) -> DataFrame:
    """Rows of ``features`` on which one rule fires, with ``anomaly_kind`` and ``severity``."""
    cfg = cfg or DetectionConfig()
    hit, sev = RULES[kind](cfg)
    return features.filter(hit).withColumn("anomaly_kind", F.lit(kind)).withColumn("severity", sev)


def all_hits(features: DataFrame, cfg: DetectionConfig | None = None) -> DataFrame:
    """Every hit of every rule in one pass: one row per (row, kind).

    New geography suppresses impossible travel, so a row gives at most five hits.
    """
    cfg = cfg or DetectionConfig()
    cands = []
    for kind in RULE_ORDER:
        hit, sev = RULES[kind](cfg)
        cands.append(F.when(hit, F.struct(F.lit(kind).alias("anomaly_kind"), sev.alias("severity"))))
    # a filter on the hits would be pushed below the features and compute them again for every use
    return features.select("*", F.inline(F.array_compact(F.array(*cands))))


def outcomes(features: DataFrame, cfg: DetectionConfig | None = None) -> DataFrame:
    """One row per (row, kind) that a rule hits or the row's own label names: ``anomaly_kind``, ``hit``, ``labelled``."""
    cfg = cfg or DetectionConfig()
    label = F.col("injected_anomaly")
    each = [
        F.struct(
            F.lit(kind).alias("anomaly_kind"),
            RULES[kind](cfg)[0].alias("hit"),
            label.eqNullSafe(F.lit(kind)).alias("labelled"),
        )
        for kind in RULE_ORDER
    ]
    return features.select(F.inline(F.array(*each))).filter(F.col("hit") | F.col("labelled"))


def relative_frequency(features: DataFrame, cfg: DetectionConfig | None = None) -> DataFrame:
    """The documented frequency rule: the minute's count above ``factor`` times the
    card's usual count (mean ``count_60s`` of the previous rows, at least
    ``relative_min_rows`` of them). Needs ``baseline`` and ``n_baseline`` columns.

    Severity grows with ``count_60s / baseline``: 0 at the factor, 1 at twice it.
    """
    cfg = cfg or DetectionConfig()
    ratio = F.col("count_60s") / F.col("baseline")
    hit = (F.col("n_baseline") >= cfg.relative_min_rows) & (ratio > cfg.relative_factor)
    sev = _clamp01((ratio - F.lit(cfg.relative_factor)) / F.lit(cfg.relative_factor))
    return (
        features.filter(F.coalesce(hit, F.lit(False)))
        .withColumn("anomaly_kind", F.lit("high_frequency"))
        .withColumn("severity", sev)
    )
