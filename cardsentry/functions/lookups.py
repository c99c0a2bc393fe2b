"""Enum lookups and small scalar helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import BAND_HIGH, BAND_MEDIUM, KINDS


def _kind_map(index: int) -> Column:
    pairs = []
    for kind in KINDS:
        pairs += [F.lit(kind[0]), F.lit(kind[index])]
    return F.create_map(*pairs)


def kind_name(kind: Column) -> Column:
    """Display name of a kind, such as ``Large amount``; null for unknown text."""
    return F.try_element_at(_kind_map(1), kind)


def kind_code(kind: Column) -> Column:
    """Two-letter code of a kind, such as ``LA``."""
    return F.try_element_at(_kind_map(2), kind)


def kind_tier(kind: Column) -> Column:
    """Tier of a kind: high, medium or low."""
    return F.try_element_at(_kind_map(3), kind)


def kind_position(kind: Column) -> Column:
    """1-based report position of a kind."""
    pairs = []
    for i, k in enumerate(KINDS, start=1):
        pairs += [F.lit(k[0]), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), kind)


def is_known_kind(kind: Column) -> Column:
    return kind.isin([k[0] for k in KINDS])


def severity_band(severity: Column) -> Column:
    """high at >= 0.8, medium at >= 0.5, otherwise low."""
    return (
        F.when(severity >= BAND_HIGH, F.lit("high"))
        .when(severity >= BAND_MEDIUM, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def round_cents(x: Column) -> Column:
    """Round to cents with halves away from zero on the double value, as ``round(100x)/100``."""
    scaled = x * 100.0
    return F.when(scaled >= 0, F.floor(scaled + 0.5)).otherwise(-F.floor(-scaled + 0.5)) / 100.0


def display_time(ts: Column, zone: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format a timestamp in a time zone."""
    return F.date_format(F.from_utc_timestamp(ts, zone), pattern)


def ts_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    return F.unix_millis(ts)
