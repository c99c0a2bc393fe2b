"""Detection day by day, for a history too large to read whole every day.

A day's run reads that day's rows and what earlier runs saved of each card, writes the day's alerts and saves
the history that the next day needs: the card's last thirty rows, all rows of the day's last minute, and the
known regions the card has visited. Alerts are the same as those of one run over everything.

Folders under the output path, all partitioned by ``run_date``:

* ``alerts`` -- one partition for each day that had rows;
* ``recent`` and ``visited`` -- the saved history. A day saves the cards it saw; every seventh saves all cards,
  so a run never reads more than seven days' worth.

A run over several days also leaves a copy of their rows under ``by_day``, which no later run reads.

Running a day again replaces its own partitions and reads what was saved before it. If its rows have changed,
later days take notice when they are run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.config import UNKNOWN_REGION, DetectionConfig, HistoryConfig
from cardsentry.functions.geo import region_boxes
from cardsentry.operators import rules
from cardsentry.operators.history import DAY_MS, ORDER_KEY, ROW_KEY, card_history, card_rows, event_day
from cardsentry.session import new_run_path
from cardsentry.sources.tables import complete_folders, read_table

#: Saved days after which one saves all cards.
FULL_EVERY = 7
ALERT_SCHEMA = (
    "run_date date, src_partition int, src_offset bigint, transaction_id string, card_id string, "
    "anomaly_kind string, severity double"
)
_RECENT = ["card_id", "timestamp", "location", "amount_pln", *ROW_KEY]
_RECENT_SCHEMA = (
    "card_id string, timestamp timestamp, location struct<lat: double, lon: double>, amount_pln double, "
    "src_partition int, src_offset bigint, run_date date"
)
_VISITED_SCHEMA = "card_id string, visited array<string>, run_date date"


def _saved_before(spark: SparkSession, path: str, schema: str, day: dt.date) -> tuple[DataFrame, int]:
    """Each card's newest saved rows from before ``day``, and how many days were saved since all cards were."""
    folders = {f.rsplit("=", 1)[1]: f for f in complete_folders(spark, f"{path}/full=*/run_date=*")}
    days = sorted(d for d in folders if d < day.isoformat())
    full = max((i for i, d in enumerate(days) if "/full=true/" in folders[d]), default=0)
    if not days:
        return spark.createDataFrame([], schema).drop("run_date"), 0
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[folders[d] for d in days[full:]])
    newest = rows.groupBy("card_id").agg(F.max("run_date").alias("run_date"))
    return rows.join(newest, ["card_id", "run_date"]).drop("run_date", "full"), len(days) - full


def last_rows(rows: DataFrame, cfg: HistoryConfig, end_ms: int) -> DataFrame:
    """For each card its last rows in card order, as many as the rules look back on, and all rows of the last
    minute before ``end_ms``. A busy card's rows are first thinned out in parts."""
    parts = Window.partitionBy("card_id", F.pmod(F.xxhash64("src_offset"), F.lit(64)))
    newest = [F.col(c).desc() for c in ORDER_KEY]
    for window in (parts, Window.partitionBy("card_id")):
        rows = rows.withColumn("_rank", F.row_number().over(window.orderBy(*newest)))
        rows = rows.where((F.col("_rank") <= cfg.rules.history_rows) | (F.col("ts_ms") >= end_ms - cfg.rules.window_ms))
    return rows.drop("_rank")


def detect_day(
    spark: SparkSession,
    transactions: DataFrame,
    day: dt.date,
    out_path: str,
    boxes: list | None = None,
    cfg: DetectionConfig | None = None,
    history_cfg: HistoryConfig | None = None,
) -> None:
    """Write the alerts of one day's ``transactions`` and the history that later days need."""
    history_cfg = history_cfg or HistoryConfig()
    end_ms = (day - dt.date(1970, 1, 1)).days * DAY_MS + DAY_MS
    recent, since_full = _saved_before(spark, f"{out_path}/recent", _RECENT_SCHEMA, day)
    visited, _ = _saved_before(spark, f"{out_path}/visited", _VISITED_SCHEMA, day)
    cards = transactions.select("card_id").distinct()
    own = recent.join(cards, "card_id", "left_semi").persist()

    busiest = transactions.groupBy("card_id").count().agg(F.max("count")).first()[0] or 0
    if history_cfg.hot_card_rows is not None and busiest <= history_cfg.hot_card_rows // 2:
        history_cfg = replace(history_cfg, hot_card_rows=None)
    features = card_history(transactions.unionByName(own, allowMissingColumns=True), boxes, history_cfg, visited)
    hits = rules.all_hits(features.where(F.col("ts_ms") >= end_ms - DAY_MS), cfg)
    hits = hits.select("src_partition", "src_offset", "transaction_id", "card_id", "anomaly_kind", "severity")
    hits.write.mode("overwrite").parquet(f"{out_path}/alerts/run_date={day}")

    save_all = since_full >= FULL_EVERY
    rows = card_rows(transactions.select(_RECENT).unionByName(recent if save_all else own), boxes)
    target = f"full={str(save_all).lower()}/run_date={day}"
    seen = visited if save_all else visited.join(cards, "card_id", "left_semi")
    region = F.when(F.col("region") != UNKNOWN_REGION, F.col("region")).alias("region")
    seen = seen.select("card_id", F.explode_outer("visited").alias("region")).union(rows.select("card_id", region))
    seen.groupBy("card_id").agg(F.collect_set("region").alias("visited")).write.mode("overwrite").parquet(f"{out_path}/visited/{target}")
    # written last: a day counts as saved by its recent rows
    last_rows(rows, history_cfg, end_ms).select(_RECENT).write.mode("overwrite").parquet(f"{out_path}/recent/{target}")
    own.unpersist()


def detect_daily_increment(
    spark: SparkSession,
    root: str,
    days: list[dt.date] | None = None,
    out_path: str | None = None,
    cfg: DetectionConfig | None = None,
    history_cfg: HistoryConfig | None = None,
) -> DataFrame:
    """Run detection for each of ``days`` (default: all days with rows), oldest first, and return all alerts
    under ``out_path`` with the day that raised them.

    For several days, the history is read once and dealt out by day below ``out_path/by_day``."""
    out_path = out_path or new_run_path(spark, "detect_daily_increment")
    boxes = region_boxes(read_table(spark, root, "region_boxes"))
    transactions = read_table(spark, root, "card_txns")
    if days is None:
        days = [r.day for r in transactions.select(event_day(F.col("timestamp")).alias("day")).distinct().collect()]
    if len(days) > 1:
        by_day = f"{out_path}/by_day/{uuid.uuid4().hex}"
        dated = transactions.withColumn("run_date", event_day(F.col("timestamp")))
        dated.where(F.col("run_date").isin(days)).write.partitionBy("run_date").parquet(by_day)
        dated = spark.read.schema(dated.schema).parquet(by_day)
    for day in sorted(days):
        if len(days) > 1:
            detect_day(spark, dated.where(F.col("run_date") == day).drop("run_date"), day, out_path, boxes, cfg, history_cfg)
            continue
        # a range of times, so that files and row groups of other days are skipped
        start = (day - dt.date(1970, 1, 1)).days * DAY_MS
        times = F.timestamp_millis(F.lit(start)), F.timestamp_millis(F.lit(start + DAY_MS))
        own = transactions.where((F.col("timestamp") >= times[0]) & (F.col("timestamp") < times[1]))
        detect_day(spark, own, day, out_path, boxes, cfg, history_cfg)
    if not complete_folders(spark, f"{out_path}/alerts/run_date=*"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{out_path}/alerts")
    return alerts.select([c.split()[0] for c in ALERT_SCHEMA.split(", ")])
