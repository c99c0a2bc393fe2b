"""Jobs over the alert archive (and the alert topic that feeds it)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import reports
from cardsentry.operators.checks import first_per_key, with_table_position
from cardsentry.session import new_run_path
from cardsentry.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-16 00:00:00"


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_archive")


def alert_kind_share(spark: SparkSession, root: str) -> DataFrame:
    """Total archived alerts, then count and percentage per kind (six rows)."""
    return reports.kind_share(_archive(spark, root))


def severity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Five severity bins, out-of-range values clamped into the end bins."""
    return reports.severity_histogram(_archive(spark, root))


def archive_totals(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Archive size and the alerts stored from one hour before ``as_of`` on."""
    return reports.archive_totals(_archive(spark, root), as_of)


def kind_severity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and max severity per kind present, largest count first."""
    return reports.kind_severity_stats(_archive(spark, root))


def severity_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Five half-open severity buckets; out-of-range values are left out."""
    return reports.severity_buckets(_archive(spark, root))


def top_alerted_cards(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` cards with the most archived alerts."""
    return reports.top_cards(_archive(spark, root), k)


def recent_alerts(spark: SparkSession, root: str, n: int = 200, text: str = "", kind: str | None = None,
                  min_severity: float | None = None) -> DataFrame:
    """The ``n`` most recently stored alerts, newest first, then the dashboard filter."""
    return reports.recent(_archive(spark, root), n, text, kind, min_severity)


def search_alerts(spark: SparkSession, root: str, text: str = "", kind: str | None = None,
                  min_severity: float = 0.0) -> DataFrame:
    """Archived alerts by minimum severity, kind and case-insensitive text."""
    a = _archive(spark, root)
    return a.filter(reports.search_filter(text, kind, min_severity)).select(
        "alert_id", "card_id", "anomaly_kind", "severity", F.col("transaction.merchant").alias("merchant"),
        "description", "stored_at",
    )


def alert_details(spark: SparkSession, root: str, alert_id: str | None = None, zone: str = "UTC") -> DataFrame:
    """Flattened alerts with display names, tier, band and local raise time."""
    a = _archive(spark, root)
    if alert_id is not None:
        a = a.filter(F.col("alert_id") == F.lit(alert_id))
    return reports.details(a, zone)


def alert_details_compact(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """The one-line alert list."""
    return reports.compact(_archive(spark, root), zone)


def scan_archive_since(spark: SparkSession, root: str, since: datetime | str | None = None) -> DataFrame:
    """Archive rows stored at or after ``since`` (all rows when none)."""
    a = _archive(spark, root)
    if since is not None:
        a = a.filter(F.col("stored_at") >= F.lit(since).cast("timestamp"))
    return a.select(
        "alert_id", "card_id", "anomaly_kind", "severity", "timestamp", "stored_at",
        F.col("transaction.amount_pln").alias("tx_amount_pln"), F.col("transaction.merchant").alias("tx_merchant"),
    )


def dedupe_archive_replays(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Each alert's first stored copy, written as a deduplicated archive table."""
    out_path = out_path or new_run_path(spark, "dedupe_archive_replays")
    reports.first_copies(_archive(spark, root)).write.parquet(out_path)
    return spark.read.parquet(out_path).select(
        "alert_id", "card_id", "anomaly_kind", "severity", "timestamp", "stored_at", "copies"
    )


def _unique(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_copies(_archive(spark, root))


def alerts_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Alert load per card owner across their cards, replays counted once."""
    return reports.per_user(_unique(spark, root))


def daily_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised per UTC day and kind, replays removed."""
    return reports.daily(_unique(spark, root))


def merchant_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, cards and most frequent kind per snapshot merchant."""
    return reports.merchants(_unique(spark, root))


def archive_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delay from raising to storing per kind, and the count over ten minutes."""
    return reports.latency(_unique(spark, root))


def orphan_alert_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Archived alerts whose transaction is not in the landed history."""
    return reports.orphans(_unique(spark, root), read_table(spark, root, "card_txns"))


def fleet_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first card_fleet row of each card id in table order."""
    return first_per_key(with_table_position(read_table(spark, root, "card_fleet")), "card_id")


def alerts_by_home_region(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per kind and declared home region (NOT_IN_FLEET when undeclared)."""
    return reports.by_home_region(_unique(spark, root), fleet_first_rows(spark, root))


def kind_by_severity_band(spark: SparkSession, root: str) -> DataFrame:
    """Kind against severity band, eighteen cells with zeros."""
    return reports.kind_by_band(_archive(spark, root))
