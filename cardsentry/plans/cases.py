"""Jobs that prepare archived and detected alerts for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.config import DetectionConfig, HistoryConfig
from cardsentry.operators import reports, rules
from cardsentry.operators.history import ROW_KEY
from cardsentry.plans.detection import history
from cardsentry.sources.tables import read_table

HOUR_US = 3_600_000_000


def incidents(alerts: DataFrame, gap_ms: int = 3_600_000) -> DataFrame:
    """Join each card's alerts into incidents; one more than ``gap_ms`` after the card's last begins a new one.

    Time is cut into cells of one gap's length. Alerts in one cell always belong together, so only
    cells are put in order, and a card with very many alerts has no more of them than another."""
    length = 1000 * gap_ms
    time = F.unix_micros("timestamp")
    alerts = alerts.withColumn("_cell", F.floor(time / length))
    cells = alerts.groupBy("card_id", "_cell").agg(F.min(time).alias("_from"), F.max(time).alias("_to"))
    order = Window.partitionBy("card_id").orderBy("_cell")
    starts = F.coalesce(F.col("_from") - F.lag("_to").over(order) > length, F.lit(True))
    cells = cells.withColumn("_start", F.when(starts, F.col("_from")))
    cells = cells.select("card_id", "_cell", F.last("_start", ignorenulls=True).over(order).alias("_incident"))
    return (
        alerts.join(cells, ["card_id", "_cell"])
        .groupBy("card_id", "_incident")
        .agg(
            F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("n_alerts"),
            F.count_distinct("transaction_id").alias("n_transactions"),
            F.array_sort(F.collect_set("anomaly_kind")).alias("kinds"), F.max("severity").alias("max_severity"),
        )
        .drop("_incident")
    )


def alert_incidents(spark: SparkSession, root: str, gap_ms: int = 3_600_000) -> DataFrame:
    """Archived alerts that follow closely on one another as one incident, so that each is reviewed once."""
    return incidents(reports.first_copies(read_table(spark, root, "alert_archive")), gap_ms)


def alert_case_history(spark: SparkSession, root: str, rows: int = 30) -> DataFrame:
    """For every archived alert the card's last transactions before it, the latest at position 1.

    Each card's rows are numbered in card order, hour by hour, so that busy cards are spread out. An alert then
    asks for the numbers before its own time, which is a plain join."""
    alerts = reports.first_copies(read_table(spark, root, "alert_archive")).select(
        "card_id", F.unix_millis("transaction.timestamp").alias("ts_ms"), "alert_id", F.lit(0).alias("_is_tx")
    )
    shown = [*ROW_KEY, "timestamp", "amount_pln", "merchant", "location"]
    tx = read_table(spark, root, "card_txns").dropDuplicates(ROW_KEY)
    tx = tx.select("card_id", F.unix_millis("timestamp").alias("ts_ms"), F.lit(1).alias("_is_tx"), *shown)
    both = tx.unionByName(alerts.where("ts_ms is not null"), allowMissingColumns=True).withColumn("_hour", F.floor(F.col("ts_ms") / 3_600_000))
    # an alert comes before the rows of its own time
    order = Window.partitionBy("card_id", "_hour").orderBy("ts_ms", "_is_tx", "src_offset", "src_partition")
    before = Window.partitionBy("card_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("card_id", "_hour").agg(F.sum("_is_tx").alias("_n"))
    hours = hours.select("card_id", "_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.sum("_is_tx").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = both.withColumn("_within", within).join(hours, ["card_id", "_hour"]).withColumn("_at", F.col("_before") + F.col("_within"))
    asked = numbered.where("_is_tx = 0 and _at > 0").select(
        "card_id", "alert_id", "_at", F.explode(F.sequence(F.lit(1), F.least("_at", F.lit(rows)).cast("int"))).alias("position")
    )
    asked = asked.withColumn("_at", F.col("_at") - F.col("position") + 1)
    return asked.join(numbered.where("_is_tx = 1").select("card_id", "_at", *shown), ["card_id", "_at"]).select("alert_id", "position", *shown)


def _hour_of(time: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(time) / HOUR_US) * HOUR_US)


def alert_rate_by_card_hour(spark: SparkSession, root: str, cfg: DetectionConfig | None = None,
                            history_cfg: HistoryConfig | None = None) -> DataFrame:
    """Alerts of each card and UTC hour beside the card's alerts per hour until then, to spot jumps.

    Hours without transactions count as hours; the rate is null in a card's first hour."""
    cfg = cfg or DetectionConfig()
    hits = sum((rules.RULES[kind](cfg)[0].cast("int") for kind in rules.RULE_ORDER), F.lit(0))
    per_hour = history(spark, root, history_cfg).groupBy("card_id", _hour_of(F.col("timestamp")).alias("hour")).agg(
        F.sum(hits).alias("n_alerts"), F.count(F.lit(1)).alias("n_tx")
    )
    card = Window.partitionBy("card_id").orderBy("hour")
    hours = (F.unix_micros("hour") - F.unix_micros(F.first("hour").over(card))) / HOUR_US
    earlier = F.sum("n_alerts").over(card.rowsBetween(Window.unboundedPreceding, -1))
    rated = per_hour.withColumn("earlier_rate", F.try_divide(earlier.cast("double"), hours))
    return rated.where("n_alerts > 0").select("card_id", "hour", "n_alerts", "n_tx", "earlier_rate")
