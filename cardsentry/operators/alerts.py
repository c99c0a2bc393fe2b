"""Alert records: a rule hit wrapped with an id, a description and the snapshot.

Alert ids are deterministic: a UUID-shaped hash of the card, the source position
of the transaction and the kind. Rerunning detection over the same input gives
the same ids, so a rerun can replace earlier output and replays can be removed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import ALERT_ID_NAMESPACE, DetectionConfig
from cardsentry.operators.rules import z_score

# Description templates of the six rules (printf style, as the alert text).
DESCRIPTIONS = {
    "large_amount": "Amount %.2f PLN is %.1f standard deviations above recent mean %.2f PLN.",
    "high_frequency": "%d transactions detected for this card in the last 60 seconds.",
    "limit_exhaustion": (
        "Single transaction spent %.1f%% of available card limit. "
        "Amount: %.2f PLN, remaining limit: %.2f PLN."
    ),
    "structuring": "Transaction amount %.2f PLN is just below %.0f PLN threshold.",
    "new_geography": "Card used for the first time in a new region (%s). Previously seen in %d region(s).",
    "impossible_travel": (
        "Card used %.0f km from previous location within %.1f minutes. Required travel speed: %.0f km/h."
    ),
}


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped (8-4-4-4-12 hex) deterministic hash of the given columns."""
    h = F.sha2(F.concat_ws("\u001f", F.lit(ALERT_ID_NAMESPACE), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def description(cfg: DetectionConfig | None = None) -> Column:
    """The alert sentence for the row's ``anomaly_kind``, from the feature columns."""
    cfg = cfg or DetectionConfig()
    amount = F.col("amount_pln")
    ratio = amount / (amount + F.col("remaining_limit_pln"))
    thresholds = cfg.thresholds
    t_expr = None
    for t in thresholds:
        diff = F.lit(float(t)) - amount
        cond = (diff > 0) & (diff <= cfg.margin)
        t_expr = F.when(cond, F.lit(float(t))) if t_expr is None else t_expr.when(cond, F.lit(float(t)))
    kind = F.col("anomaly_kind")
    return (
        F.when(
            kind == "large_amount",
            F.format_string(DESCRIPTIONS["large_amount"], amount, z_score(), F.col("mean_prev")),
        )
        .when(kind == "high_frequency", F.format_string(DESCRIPTIONS["high_frequency"], F.col("count_60s")))
        .when(
            kind == "limit_exhaustion",
            F.format_string(
                DESCRIPTIONS["limit_exhaustion"], ratio * 100.0, amount, F.col("remaining_limit_pln")
            ),
        )
        .when(kind == "structuring", F.format_string(DESCRIPTIONS["structuring"], amount, t_expr))
        .when(
            kind == "new_geography",
            F.format_string(DESCRIPTIONS["new_geography"], F.col("region"), F.col("visited_before")),
        )
        .when(
            kind == "impossible_travel",
            F.format_string(
                DESCRIPTIONS["impossible_travel"],
                F.col("km"),
                F.col("delta_ms") / F.lit(60000.0),
                F.col("kmh"),
            ),
        )
    )


def snapshot() -> Column:
    """The transaction as embedded in an alert."""
    return F.struct(
        F.col("transaction_id"),
        F.col("card_id"),
        F.col("user_id"),
        F.col("timestamp"),
        F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")).alias("location"),
        F.col("amount_pln"),
        F.col("remaining_limit_pln"),
        F.col("merchant"),
        F.col("injected_anomaly"),
    )


def alert_records(
    hits: DataFrame,
    raised_at: datetime | str | None = None,
    cfg: DetectionConfig | None = None,
    position: tuple[str, str] = ("src_partition", "src_offset"),
) -> DataFrame:
    """Wrap rule hits (feature rows plus ``anomaly_kind``/``severity``) as alerts.

    ``raised_at`` stands for the wall clock when the alert is raised; the default
    is the current time.
    """
    raised = F.current_timestamp() if raised_at is None else F.lit(raised_at).cast("timestamp")
    p, o = position
    return hits.select(
        uuid_from(F.col("card_id"), F.col(p), F.col(o), F.col("anomaly_kind")).alias("alert_id"),
        F.col(p),
        F.col(o),
        "transaction_id",
        "card_id",
        "user_id",
        raised.alias("timestamp"),
        "anomaly_kind",
        description(cfg).alias("description"),
        "severity",
        snapshot().alias("transaction"),
    )
