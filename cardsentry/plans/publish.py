"""Publishing transactions and alerts as topic messages keyed by card.

Messages are ``key`` (card id bytes) and ``value`` (UTF-8 JSON) columns, written
to Kafka when ``kafka_options`` are given, else to a Parquet folder with the same
columns, which the topic readers of :mod:`cardsentry.sources.topics` read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsentry.config import DetectionConfig, HistoryConfig
from cardsentry.plans.detection import alert_table
from cardsentry.session import new_run_path
from cardsentry.sources.tables import is_complete, read_table, read_written, stream_source_path
from cardsentry.sources.topics import encode_alerts, encode_transactions, topic_stream_writer, write_topic

DEFAULT_RAISED_AT = "2026-03-16 00:00:00"


def publish_transactions(
    spark: SparkSession,
    root: str,
    out_path: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Every stored transaction row as a message keyed by card; a null label is left out.

    Returns the written messages (the folder sink), or the encoded messages when
    they went to Kafka.
    """
    messages = encode_transactions(read_table(spark, root, "card_txns"))
    if kafka_options:
        write_topic(messages, kafka_options=kafka_options)
        return messages
    out_path = out_path or new_run_path(spark, "publish_transactions")
    write_topic(messages, f"{out_path}/messages")
    return spark.read.parquet(f"{out_path}/messages")


def publish_alerts(
    spark: SparkSession,
    root: str,
    raised_at: datetime | str = DEFAULT_RAISED_AT,
    out_path: str | None = None,
    trigger: str = "available",
    kafka_options: dict[str, str] | None = None,
    cfg: DetectionConfig | None = None,
    history_cfg: HistoryConfig | None = None,
) -> DataFrame:
    """Alert records of the landed history published as messages keyed by card.

    The alerts are first written to an outbox table; a checkpointed stream then
    publishes the outbox, so a publisher stopped halfway resumes where it stopped
    and loses no alert: a rerun with the same ``out_path`` keeps a complete outbox and
    writes an incomplete one again. Null fields are left out of the JSON.
    """
    from cardsentry.plans.streams import run_stream

    out_path = out_path or new_run_path(spark, "publish_alerts")
    outbox = f"{out_path}/outbox"
    if not is_complete(spark, outbox):
        alert_table(spark, root, raised_at, cfg, history_cfg).write.mode("overwrite").parquet(outbox)
    pending = spark.readStream.schema(spark.read.parquet(outbox).schema).parquet(stream_source_path(outbox))
    messages = encode_alerts(pending)
    writer = topic_stream_writer(messages, f"{out_path}/checkpoint", f"{out_path}/messages", kafka_options)

    def result() -> DataFrame:
        return encode_alerts(spark.read.parquet(outbox)) if kafka_options else read_written(spark, f"{out_path}/messages", messages.schema)

    return run_stream(writer, trigger, result)
