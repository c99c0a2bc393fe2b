"""Topic sources and sinks.

Messages have the Kafka column layout ``key binary, value binary, partition int,
offset long, timestamp timestamp``. A live cluster reads them with the Kafka
source (``format("kafka")``); dumps of a topic are Parquet folders with the same
columns and are read with the file source, batch or streaming.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# ISO-8601 UTC text with microseconds, as written on the wire.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

#: Files, or messages of a live topic, that one micro-batch reads at most unless told otherwise,
#: so that a backlog is worked off in steps.
FILES_PER_BATCH, MESSAGES_PER_BATCH = 100, 5_000_000


def from_offsets(messages: DataFrame, start: dict[int, int] | None = None) -> DataFrame:
    """Messages at or after each partition's start offset (earliest when not given)."""
    if not start:
        return messages.select("key", "value", "partition", "offset", "timestamp")
    cond = None
    for p, o in start.items():
        c = (F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(o)))
        cond = c if cond is None else cond | c
    others = ~F.col("partition").isin([int(p) for p in start])
    return messages.filter(cond | others).select("key", "value", "partition", "offset", "timestamp")


def read_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic messages.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets`` ...) the Kafka source is used; otherwise ``path`` is a folder
    (or glob) of Parquet dumps with the message columns.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka")
        for k, v in {"maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH), **kafka_options}.items():
            reader = reader.option(k, v)
        return reader.load().select("key", "value", "partition", "offset", "timestamp")
    limit = int(max_files_per_trigger or FILES_PER_BATCH)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", limit)
    stream = reader.parquet(path)
    # a dump held in fewer files than cores would decode in that many tasks per micro-batch
    cores = spark.sparkContext.defaultParallelism
    try:
        files = len(spark.read.schema(MESSAGE_SCHEMA).parquet(path).inputFiles())
    except AnalysisException:
        files = 0
    return stream.repartition(cores) if 0 < files < cores else stream


def wire_time(ts: Column) -> Column:
    """The time as UTC text, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), WIRE_TIME_FORMAT)


def encode_transactions(tx: DataFrame) -> DataFrame:
    """Transactions as messages keyed by card; a null label is left out.

    Null ids or merchant are written as JSON null; strings are written as they are.
    """
    loc = F.col("location") if "location" in tx.columns else F.struct("lat", "lon")
    base = F.struct(
        F.col("transaction_id"),
        F.col("card_id"),
        F.col("user_id"),
        wire_time(F.col("timestamp")).alias("timestamp"),
        loc.alias("location"),
        F.col("amount_pln"),
        F.col("remaining_limit_pln"),
        F.col("merchant"),
    )
    with_label = F.struct(*[base[f] for f in base_fields()], F.col("injected_anomaly"))
    value = F.when(
        F.col("injected_anomaly").isNull(), F.to_json(base, {"ignoreNullFields": "false"})
    ).otherwise(F.to_json(with_label, {"ignoreNullFields": "false"}))
    return tx.select(
        F.encode(F.col("card_id"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def base_fields() -> list[str]:
    return [
        "transaction_id", "card_id", "user_id", "timestamp", "location", "amount_pln",
        "remaining_limit_pln", "merchant",
    ]


def alert_message(alerts: DataFrame) -> tuple[Column, Column]:
    """(key, value) columns of alert records: card id bytes and the JSON alert with
    every null field left out."""
    snap = F.col("transaction")
    snapshot = F.struct(
        snap["transaction_id"].alias("transaction_id"),
        snap["card_id"].alias("card_id"),
        snap["user_id"].alias("user_id"),
        wire_time(snap["timestamp"]).alias("timestamp"),
        snap["location"].alias("location"),
        snap["amount_pln"].alias("amount_pln"),
        snap["remaining_limit_pln"].alias("remaining_limit_pln"),
        snap["merchant"].alias("merchant"),
        snap["injected_anomaly"].alias("injected_anomaly"),
    )
    body = F.struct(
        F.col("alert_id"), F.col("transaction_id"), F.col("card_id"), F.col("user_id"),
        wire_time(F.col("timestamp")).alias("timestamp"),
        F.col("anomaly_kind"), F.col("description"), F.col("severity"), snapshot.alias("transaction"),
    )
    key = F.encode(F.col("card_id"), "UTF-8")
    value = F.encode(F.to_json(body, {"ignoreNullFields": "true"}), "UTF-8")
    return key, value


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alert records as messages keyed by card, with every null field left out."""
    key, value = alert_message(alerts)
    return alerts.select(key.alias("key"), value.alias("value"))


def write_topic(messages: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Write key/value messages once: to Kafka (``kafka.bootstrap.servers``, ``topic``)
    when ``kafka_options`` are given, else as a new Parquet folder at ``path``."""
    if kafka_options:
        writer = messages.select("key", "value").write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if not path:
        raise ValueError("a folder path or kafka_options is needed")
    messages.select("key", "value").write.mode("errorifexists").parquet(path)


def topic_stream_writer(messages: DataFrame, checkpoint: str, path: str | None = None,
                        kafka_options: dict[str, str] | None = None):
    """A checkpointed stream writer of key/value messages to Kafka or a Parquet folder.

    The checkpoint records which input was published, so a restarted query goes on
    from there: exactly once into the folder sink, at least once into Kafka.
    """
    out = messages.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    if kafka_options:
        out = out.format("kafka")
        for k, v in kafka_options.items():
            out = out.option(k, v)
        return out
    if not path:
        raise ValueError("a folder path or kafka_options is needed")
    return out.format("parquet").option("path", path)


def spread(messages: DataFrame) -> DataFrame:
    """Messages spread over every core when they arrive in fewer input splits than
    cores (a topic dump in a few large files), so that decoding, which costs far
    more per row than reading, runs on all of them. Input already split at least
    that finely (any large topic) is left as it is, with no shuffle."""
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def read_topic_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A topic dump stored as a catalog table, spread for decoding (see :func:`spread`)."""
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))
