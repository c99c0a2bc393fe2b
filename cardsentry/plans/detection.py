"""Detection jobs over the landed transaction history.

Each function takes a session and a catalog folder (see
:mod:`cardsentry.sources.tables`) and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.config import KIND_NAMES, UNKNOWN_REGION, DetectionConfig, HistoryConfig
from cardsentry.functions.geo import region_boxes
from cardsentry.functions.lookups import kind_position
from cardsentry.operators import rules
from cardsentry.operators.alerts import alert_records
from cardsentry.operators.history import card_history, card_rows, rows_before_segments
from cardsentry.session import work_path
from cardsentry.sources.tables import read_table


def _boxes(spark: SparkSession, root: str):
    return region_boxes(read_table(spark, root, "region_boxes"))


def history(spark: SparkSession, root: str, history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Card history features of ``card_txns`` (see :mod:`cardsentry.operators.history`)."""
    return card_history(read_table(spark, root, "card_txns"), _boxes(spark, root), history_cfg)


def rolling_amount_stats(spark: SparkSession, root: str, history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Count, mean and population deviation of each card's previous thirty amounts."""
    h = history(spark, root, history_cfg)
    return h.select("src_partition", "src_offset", "card_id", "ts_ms", "amount_pln", "n_prev", "mean_prev", "std_prev")


def trailing_minute_count(spark: SparkSession, root: str, history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Rows of the card so far within the sixty seconds ending at each row."""
    h = history(spark, root, history_cfg)
    return h.select("src_partition", "src_offset", "card_id", "ts_ms", "count_60s")


def previous_hop(spark: SparkSession, root: str, history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Time, haversine distance and implied speed from each row's predecessor."""
    h = history(spark, root, history_cfg)
    return h.select("src_partition", "src_offset", "card_id", "delta_ms", "km", "kmh")


def region_history(spark: SparkSession, root: str, history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Region of each row, first visits and the number of known regions before."""
    h = history(spark, root, history_cfg)
    return h.select("src_partition", "src_offset", "card_id", "region", "first_visit", "visited_before")


_HIT_COLS = ["src_partition", "src_offset", "transaction_id", "card_id", "anomaly_kind"]


def large_amount_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                        history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Rows at least three deviations above the mean of the card's previous thirty amounts."""
    hits = rules.rule_hits(history(spark, root, history_cfg), "large_amount", cfg)
    return hits.select(*_HIT_COLS, rules.z_score().alias("z"), "severity")


def high_frequency_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                          history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Rows that make more than ten on the same card within sixty seconds."""
    hits = rules.rule_hits(history(spark, root, history_cfg), "high_frequency", cfg)
    return hits.select(*_HIT_COLS, "count_60s", "severity")


def impossible_travel_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                             history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Consecutive rows too far apart for the time between them (not new-region rows)."""
    hits = rules.rule_hits(history(spark, root, history_cfg), "impossible_travel", cfg)
    return hits.select(*_HIT_COLS, "km", "kmh", "severity")


def new_geography_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                         history_cfg: HistoryConfig | None = None) -> DataFrame:
    """A card's first row in a known region after it was seen in another known region."""
    hits = rules.rule_hits(history(spark, root, history_cfg), "new_geography", cfg)
    return hits.select(*_HIT_COLS, "region", "visited_before", "severity")


def _stateless(spark: SparkSession, root: str) -> DataFrame:
    return card_rows(read_table(spark, root, "card_txns"), _boxes(spark, root))


def limit_exhaustion_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None) -> DataFrame:
    """Single rows of at least 100 PLN using 95% or more of the limit available before them."""
    hits = rules.rule_hits(_stateless(spark, root), "limit_exhaustion", cfg)
    return hits.select(*_HIT_COLS, rules.limit_ratio().alias("ratio"), "severity")


def structuring_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None) -> DataFrame:
    """Rows just under a reporting threshold of 500, 1,000 or 5,000 PLN."""
    cfg = cfg or DetectionConfig()
    hits = rules.rule_hits(_stateless(spark, root), "structuring", cfg)
    return hits.select(*_HIT_COLS, rules.structuring_threshold(cfg).alias("threshold"), "severity")


def detect_all_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                      history_cfg: HistoryConfig | None = None) -> DataFrame:
    """All six rules in one pass over the history: one row per (row, kind)."""
    hits = rules.all_hits(history(spark, root, history_cfg), cfg)
    return hits.select(
        "src_partition", "src_offset", "transaction_id", "card_id", "user_id", "anomaly_kind", "severity"
    )


def relative_frequency_alerts(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                              history_cfg: HistoryConfig | None = None) -> DataFrame:
    """The minute's count above ``factor`` times the card's usual count.

    The usual count is the mean ``count_60s`` of the up to thirty rows before the row
    in card order.
    """
    cfg = cfg or DetectionConfig()
    h = history(spark, root, history_cfg).withColumn("_ghost", F.lit(False))
    # rows of a card cut into time segments see the rows before their segment as read-only copies
    cols = ["ts_ms", "src_offset", "src_partition", "count_60s"]
    before = rows_before_segments(h.filter(F.col("seg") != 0), cols, cfg.history_rows).withColumn(
        "_ghost", F.lit(True)
    )
    rows = h.unionByName(before, allowMissingColumns=True)
    w = Window.partitionBy("card_id", "seg").orderBy("ts_ms", "src_offset", "src_partition").rowsBetween(
        -cfg.history_rows, -1
    )
    feats = (
        rows.withColumn("baseline", F.avg("count_60s").over(w))
        .withColumn("n_baseline", F.count(F.lit(1)).over(w))
        .filter(~F.col("_ghost"))
    )
    hits = rules.relative_frequency(feats, cfg)
    return hits.select("src_partition", "src_offset", "card_id", "count_60s", "baseline", "severity")


def alert_table(spark: SparkSession, root: str, raised_at: datetime | str | None = None,
                cfg: DetectionConfig | None = None, history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Alert records (id, description, snapshot) of every rule hit over ``card_txns``."""
    hits = rules.all_hits(history(spark, root, history_cfg), cfg)
    return alert_records(hits, raised_at, cfg)


def detect_transactions_batch(
    spark: SparkSession,
    root: str,
    raised_at: datetime | str = "2026-03-16 00:00:00",
    out_path: str | None = None,
    cfg: DetectionConfig | None = None,
    history_cfg: HistoryConfig | None = None,
) -> DataFrame:
    """Batch detection from table to a written alert table.

    The alert table at ``out_path`` (default: under the checkpoint root) is replaced
    on every run; alert ids are deterministic, so a rerun writes the same ids.
    """
    out_path = out_path or work_path(spark, "detect_transactions_batch", "alerts")
    alerts = alert_table(spark, root, raised_at, cfg, history_cfg)
    alerts.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(
        "alert_id", "src_partition", "src_offset", "transaction_id", "card_id", "anomaly_kind",
        "description", "severity",
    )


def transaction_regions(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct cards per region (four boxes and UNKNOWN, zeros included)."""
    boxes = _boxes(spark, root)
    rows = _stateless(spark, root)
    names = [b[1] for b in boxes] + [UNKNOWN_REGION]
    regions = spark.createDataFrame([(n,) for n in names], "region string")
    counts = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_distinct("card_id").alias("n_cards")
    )
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return (
        regions.join(counts, "region", "left")
        .crossJoin(total)
        .select(
            "region",
            F.coalesce("n_tx", F.lit(0)).cast("long").alias("n_tx"),
            F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards"),
            F.when(F.col("total") > 0, F.coalesce("n_tx", F.lit(0)) / F.col("total")).otherwise(0.0).alias("share"),
        )
    )


def evaluate_detection(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                       history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Planted labels against detected kinds: tp, fp, fn, precision and recall per kind."""
    return confusion(rules.outcomes(history(spark, root, history_cfg), cfg))


def confusion(outcomes: DataFrame) -> DataFrame:
    """Per-kind confusion counts of ``rules.outcomes``, kinds without any included."""
    hit, labelled = F.col("hit"), F.col("labelled")
    counts = outcomes.groupBy("anomaly_kind").agg(
        F.count_if(hit & labelled).alias("tp"),
        F.count_if(hit & ~labelled).alias("fp"),
        F.count_if(~hit & labelled).alias("fn"),
    )
    kinds = outcomes.sparkSession.createDataFrame([(k,) for k in KIND_NAMES], "anomaly_kind string")
    out = kinds.join(counts, "anomaly_kind", "left")
    tp = F.coalesce("tp", F.lit(0)).cast("long")
    fpc = F.coalesce("fp", F.lit(0)).cast("long")
    fn = F.coalesce("fn", F.lit(0)).cast("long")
    return out.select(
        "anomaly_kind",
        tp.alias("tp"),
        fpc.alias("fp"),
        fn.alias("fn"),
        F.try_divide(tp.cast("double"), tp + fpc).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
    ).orderBy(kind_position(F.col("anomaly_kind")))


# Alternative thresholds the sweep tries for each rule parameter (the defaults included).
SWEEP = {
    ("large_amount", "z_threshold"): (2.0, 2.5, 3.0, 3.5, 4.0, 5.0),
    ("high_frequency", "max_count"): (5.0, 8.0, 10.0, 12.0, 15.0, 20.0),
    ("limit_exhaustion", "limit_ratio"): (0.8, 0.9, 0.95, 0.99),
    ("structuring", "margin"): (10.0, 25.0, 50.0, 100.0),
    ("impossible_travel", "max_kmh"): (500.0, 900.0, 1500.0, 3000.0),
}


def rule_threshold_sweep(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                         history_cfg: HistoryConfig | None = None) -> DataFrame:
    """How many rows each rule would flag at alternative values of its main threshold,
    and how many of them carry that rule's label, to tune thresholds on one's own data.

    Every other parameter keeps its configured value. All variants are conditional
    counts in one aggregation over the history features, so the sweep costs one
    detection pass however many values it tries.
    """
    base = cfg or DetectionConfig()
    h = history(spark, root, history_cfg)
    counts = []
    keys = []
    for (kind, param), values in SWEEP.items():
        for value in values:
            variant = replace(base, **{param: int(value) if param == "max_count" else value})
            hit, _ = rules.RULES[kind](variant)
            labelled = hit & (F.col("injected_anomaly") == F.lit(kind))
            i = len(keys)
            keys.append((kind, param, float(value)))
            counts += [F.count_if(hit).alias(f"_n{i}"), F.count_if(labelled).alias(f"_l{i}")]
    totals = h.agg(*counts, F.count_if(F.col("injected_anomaly").isNotNull()).alias("_labelled"))
    stack = ", ".join(f"'{k}', '{p}', cast({v!r} as double), _n{i}, _l{i}" for i, (k, p, v) in enumerate(keys))
    return totals.selectExpr(
        f"stack({len(keys)}, {stack}) as (anomaly_kind, parameter, value, alerts, labelled_alerts)"
    )
