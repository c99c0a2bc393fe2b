"""Backtesting the detection rules on one's own history.

The injectors plant labelled anomalies in the landed ``card_txns`` (see
:mod:`cardsentry.operators.planting`); the backtest runs all six rules over the
planted table and reports per kind how many planted rows the rules found.

Scale: choosing rows is a projection. Only the chosen rows (``rate`` of the
table) are joined to the card profiles, so the unchosen bulk of the table passes
through without a shuffle besides the removal of whole-row repeats; AQE turns the
join into a broadcast when the profiles turn out small, and splits a hot card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import KIND_NAMES, DetectionConfig, HistoryConfig
from cardsentry.functions.geo import region_boxes
from cardsentry.functions.lookups import kind_position
from cardsentry.operators import planting, rules
from cardsentry.operators.alerts import alert_records
from cardsentry.operators.history import ROW_KEY, card_history
from cardsentry.plans.profiles import profiles_of
from cardsentry.session import new_run_path
from cardsentry.sources.tables import read_table

DEFAULT_RATE = 0.01
DEFAULT_SEED = 42

# Detection needs one key per row; a burst's copies share their source position,
# so the planted table is detected on src_offset * COPY_SLOTS + copy.
COPY_SLOTS = 16

PLANTED_COLUMNS = [
    "src_partition", "src_offset", "copy", "transaction_id", "card_id", "timestamp", "lat", "lon", "amount_pln",
    "remaining_limit_pln", "merchant", "injected_anomaly",
]


def _source_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tx = read_table(spark, root, "card_txns")
    rows = tx.dropDuplicates(ROW_KEY).select(
        "src_partition", "src_offset", "transaction_id", "card_id", "user_id", "timestamp",
        F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
        "amount_pln", "remaining_limit_pln", "merchant", "injected_anomaly",
    )
    return tx, rows


def _planted_parts(spark: SparkSession, root: str, rate: float, seed: int,
                   only_kind: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(unchosen rows as they are, chosen rows planted), both with ``copy`` and ``_planted``."""
    boxes = region_boxes(read_table(spark, root, "region_boxes"))
    merchants = planting.merchant_lists(read_table(spark, root, "region_merchants"))
    tx, rows = _source_rows(spark, root)
    marked = planting.choose(rows, rate, seed)
    if only_kind is not None:
        marked = marked.withColumn("_kind", F.when(F.col("_kind").isNotNull(), F.lit(only_kind)))
    profiles = profiles_of(tx, boxes).select(
        "card_id", F.col("typical_amount_pln").alias("_typical"), F.col("visited_regions").alias("_visited")
    )
    chosen = marked.filter(F.col("_kind").isNotNull()).join(profiles, "card_id", "left")
    planted = planting.plant(chosen, seed, boxes, merchants).drop("_kind")
    kept = (
        marked.filter(F.col("_kind").isNull())
        .drop("_kind")
        .withColumn("copy", F.lit(0))
        .withColumn("_planted", F.lit(None).cast("string"))
    )
    return kept, planted


def planted_table(spark: SparkSession, root: str, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """``card_txns`` (whole-row repeats once) with anomalies planted; keeps ``user_id``
    and ``_planted`` (the kind planted on the row in this run, else null)."""
    kept, planted = _planted_parts(spark, root, rate, seed)
    return kept.unionByName(planted)


def inject_anomalies(spark: SparkSession, root: str, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Anomalies of six kinds planted at ``rate``: every row, planted or copied as it was."""
    return planted_table(spark, root, rate, seed).select(*PLANTED_COLUMNS)


def _one_kind(spark: SparkSession, root: str, kind: str, rate: float, seed: int) -> DataFrame:
    _, planted = _planted_parts(spark, root, rate, seed, only_kind=kind)
    return planted


def inject_large_amount(spark: SparkSession, root: str, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Chosen rows turned into large amounts of 5 to 15 typical amounts."""
    return _one_kind(spark, root, "large_amount", rate, seed).select(
        "src_partition", "src_offset", "card_id", "amount_pln", "remaining_limit_pln", "injected_anomaly"
    )


def inject_impossible_travel(spark: SparkSession, root: str, rate: float = DEFAULT_RATE,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Chosen rows moved to a far region with a merchant of that region."""
    return _one_kind(spark, root, "impossible_travel", rate, seed).select(
        "src_partition", "src_offset", "card_id", "lat", "lon", "merchant", "injected_anomaly"
    )


def inject_burst(spark: SparkSession, root: str, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Chosen rows expanded into bursts of 5 to 15 rows within a minute."""
    return _one_kind(spark, root, "high_frequency", rate, seed).select(
        "src_partition", "src_offset", "copy", "transaction_id", "card_id", "timestamp", "amount_pln",
        "remaining_limit_pln", "injected_anomaly",
    )


def inject_new_geography(spark: SparkSession, root: str, rate: float = DEFAULT_RATE,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Chosen rows moved to a known region the card has not visited."""
    return _one_kind(spark, root, "new_geography", rate, seed).select(
        "src_partition", "src_offset", "card_id", "lat", "lon", "merchant", "injected_anomaly"
    )


def inject_limit_exhaustion(spark: SparkSession, root: str, rate: float = DEFAULT_RATE,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Chosen rows spending 95 to 99 percent of the limit available before them."""
    return _one_kind(spark, root, "limit_exhaustion", rate, seed).select(
        "src_partition", "src_offset", "card_id", "amount_pln", "remaining_limit_pln", "injected_anomaly"
    )


def inject_structuring(spark: SparkSession, root: str, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Chosen rows set just below a reporting threshold."""
    return _one_kind(spark, root, "structuring", rate, seed).select(
        "src_partition", "src_offset", "card_id", "amount_pln", "remaining_limit_pln", "injected_anomaly"
    )


def recall_by_kind(planted: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per kind: planted rows, those alerted under their own kind (recall) and those
    alerted only under other kinds. Rows are keyed by (src_partition, src_offset, copy)."""
    key = ["src_partition", "src_offset", "copy"]
    truth = planted.filter(F.col("_planted").isNotNull()).select(*key, F.col("_planted").alias("kind"))
    found = alerts.select(*key, "anomaly_kind").distinct()
    per_row = truth.join(found, key, "left").groupBy(*key, "kind").agg(
        F.max(F.coalesce(F.col("anomaly_kind") == F.col("kind"), F.lit(False))).alias("_own"),
        F.count("anomaly_kind").alias("_alerts"),
    )
    counts = per_row.groupBy(F.col("kind").alias("anomaly_kind")).agg(
        F.count(F.lit(1)).alias("planted"),
        F.count_if(F.col("_own")).alias("detected"),
        F.count_if(~F.col("_own") & (F.col("_alerts") > 0)).alias("other_kind"),
    )
    kinds = planted.sparkSession.createDataFrame([(k,) for k in KIND_NAMES], "anomaly_kind string")
    n = F.coalesce(F.col("planted"), F.lit(0)).cast("long")
    d = F.coalesce(F.col("detected"), F.lit(0)).cast("long")
    return kinds.join(counts, "anomaly_kind", "left").select(
        "anomaly_kind",
        n.alias("planted"),
        d.alias("detected"),
        F.when(n > 0, d / n).alias("recall"),
        F.coalesce(F.col("other_kind"), F.lit(0)).cast("long").alias("other_kind"),
    ).orderBy(kind_position(F.col("anomaly_kind")))


def backtest_detection(
    spark: SparkSession,
    root: str,
    rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    out_path: str | None = None,
    raised_at: str = "2026-03-16 00:00:00",
    cfg: DetectionConfig | None = None,
    history_cfg: HistoryConfig | None = None,
) -> DataFrame:
    """Plant anomalies, detect over the planted table, and report recall per kind.

    The planted table and its alerts are written under ``out_path`` (default: a
    fresh folder under the checkpoint root); only rows planted in this run count
    as truth, labels the history already had are ignored.
    """
    out_path = out_path or new_run_path(spark, "backtest_detection")
    planted_table(spark, root, rate, seed).write.parquet(f"{out_path}/planted")
    planted = spark.read.parquet(f"{out_path}/planted")

    boxes = region_boxes(read_table(spark, root, "region_boxes"))
    keyed = planted.withColumn("src_offset", F.col("src_offset") * COPY_SLOTS + F.col("copy"))
    hits = rules.all_hits(card_history(keyed, boxes, history_cfg), cfg)
    alerts = alert_records(hits, raised_at, cfg).withColumns(
        {
            "copy": F.pmod(F.col("src_offset"), F.lit(COPY_SLOTS)).cast("int"),
            "src_offset": F.floor(F.col("src_offset") / COPY_SLOTS).cast("long"),
        }
    )
    alerts.write.parquet(f"{out_path}/alerts")
    return recall_by_kind(planted, spark.read.parquet(f"{out_path}/alerts"))
