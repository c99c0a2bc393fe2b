"""Fixed vocabularies and rule thresholds.

Every threshold of the six detection rules lives in :class:`DetectionConfig`, so
batch and streaming detection share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six anomaly kinds in report order, with display name, short code and tier.
KINDS: tuple[tuple[str, str, str, str], ...] = (
    ("large_amount", "Large amount", "LA", "high"),
    ("impossible_travel", "Impossible travel", "IT", "high"),
    ("high_frequency", "High frequency", "HF", "medium"),
    ("new_geography", "New geography", "NG", "medium"),
    ("limit_exhaustion", "Limit exhaustion", "LE", "high"),
    ("structuring", "Structuring", "ST", "low"),
)
KIND_NAMES: tuple[str, ...] = tuple(k[0] for k in KINDS)

# Known regions as (priority, name, lat_min, lat_max, lon_min, lon_max); bounds are
# inclusive and the first matching box wins. Used when no region table is given.
DEFAULT_REGION_BOXES: tuple[tuple[int, str, float, float, float, float], ...] = (
    (1, "POLAND", 49.0, 54.9, 14.1, 24.1),
    (2, "WESTERN_EUROPE", 43.0, 53.0, -5.0, 15.0),
    (3, "NORTH_AMERICA", 25.0, 50.0, -125.0, -65.0),
    (4, "EAST_ASIA", 22.0, 45.0, 100.0, 145.0),
)
UNKNOWN_REGION = "UNKNOWN"

# Mean Earth radius in km for the haversine distance.
EARTH_RADIUS_KM = 6371.0

# Severity bands: high at >= 0.8, medium at >= 0.5, else low.
BAND_HIGH = 0.8
BAND_MEDIUM = 0.5
BANDS: tuple[str, ...] = ("high", "medium", "low")

# Archive severity buckets: half-open [lower, upper) with these edges.
BUCKET_EDGES: tuple[float, ...] = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0001)

# Preset minimum severities offered by the alert search.
SEVERITY_PRESETS: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75)

# Namespace used to derive deterministic UUID-shaped alert ids.
ALERT_ID_NAMESPACE = "cardsentry-alert"


@dataclass(frozen=True)
class DetectionConfig:
    """Thresholds of the six rules (and the documented relative-frequency form)."""

    # large amount: z-score over the previous `history_rows` amounts
    history_rows: int = 30
    z_threshold: float = 3.0
    min_history: int = 5
    large_min_amount: float = 100.0
    # high frequency: more than `max_count` rows in `window_ms`
    window_ms: int = 60000
    max_count: int = 10
    # limit exhaustion
    limit_ratio: float = 0.95
    limit_min_amount: float = 100.0
    # structuring: first threshold with 0 < threshold - amount <= margin
    thresholds: tuple[float, ...] = (500.0, 1000.0, 5000.0)
    margin: float = 50.0
    # impossible travel
    max_kmh: float = 900.0
    min_km: float = 300.0
    min_ms: int = 60000
    kmh_ceiling: float = 200000.0
    # relative frequency: count above factor x baseline of previous rows
    relative_factor: float = 5.0
    relative_min_rows: int = 5


@dataclass(frozen=True)
class HistoryConfig:
    """How per-card history is split for cards that hold very many rows.

    A card with more than ``hot_card_rows`` rows is cut into time segments of about
    ``segment_rows`` rows each (never shorter than the longest look-back window), so
    no single task has to sort a hot card on its own. With None no card is cut, which is
    faster where all are known to have few rows.
    """

    hot_card_rows: int | None = 2_000_000
    segment_rows: int = 1_000_000
    rules: DetectionConfig = field(default_factory=DetectionConfig)
