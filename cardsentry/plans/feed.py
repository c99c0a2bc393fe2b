"""Feed jobs: reading, decoding, checking and summarising the transaction and
alert topics, and delivery reports over the landed history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.operators import checks, contract, ingest, sequence
from cardsentry.operators.history import ROW_KEY
from cardsentry.session import new_run_path
from cardsentry.sources.tables import complete_folders, read_table
from cardsentry.sources.topics import from_offsets, read_topic_table, spread


def read_transaction_feed(spark: SparkSession, root: str, start: dict[int, int] | None = None) -> DataFrame:
    """The raw transaction topic from the earliest offset, or from ``start`` per partition."""
    return from_offsets(read_table(spark, root, "tx_messages"), start)


def ingest_transactions_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Transaction messages decoded the detector's lenient way."""
    return ingest.lenient_transactions(read_topic_table(spark, root, "tx_messages"))


def triage_transaction_payloads(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Every transaction message with its strict status; rejects are quarantined.

    The quarantine table (partition, offset, status, preview of non-ok messages)
    is written to ``quarantine_path`` (default: a fresh folder under the checkpoint
    root).
    """
    triaged = ingest.triage_transactions(read_topic_table(spark, root, "tx_messages"))
    quarantine_path = quarantine_path or new_run_path(spark, "quarantine")
    triaged.filter(F.col("status") != "ok").select("partition", "offset", "status", "preview").write.parquet(
        quarantine_path
    )
    return triaged


def ingest_alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Alert messages decoded strictly with their snapshot; the rest are dropped."""
    return ingest.strict_alerts(read_topic_table(spark, root, "alert_messages"))


def check_transaction_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field-level failure of each landed transaction, in check order."""
    tx = read_table(spark, root, "card_txns")
    issues = checks.txn_issues(tx)
    return tx.select(
        "src_partition", "src_offset", "transaction_id", "card_id", issues.alias("issues"),
        F.size(issues).cast("int").alias("n_issues"),
    )


def check_transaction_fields_basic(spark: SparkSession, root: str) -> DataFrame:
    """The short checks (amount, limit, coordinates, empty card); failing rows only."""
    tx = read_table(spark, root, "card_txns")
    return tx.select("src_partition", "src_offset", "card_id", checks.txn_issues(tx, basic=True).alias("issues")).filter(
        F.size("issues") > 0
    )


def tag_transactions(spark: SparkSession, root: str, verbose: bool = False) -> DataFrame:
    """ANOMALY:<kind>, INVALID or OK per landed row; OK rows only when ``verbose``."""
    tx = read_table(spark, root, "card_txns")
    out = tx.select(
        "src_partition", "src_offset", "transaction_id", "card_id",
        checks.tag(F.col("injected_anomaly"), checks.txn_issues(tx)).alias("tag"),
    )
    return out if verbose else out.filter(F.col("tag") != "OK")


def filter_feed_by_card(spark: SparkSession, root: str, text: str = "CARD-99", exact: bool = False) -> DataFrame:
    """Landed rows of the cards whose id contains ``text`` (or equals it when ``exact``)."""
    tx = read_table(spark, root, "card_txns")
    return tx.filter(checks.card_filter(F.col("card_id"), text, exact)).select(
        "transaction_id", "card_id", "timestamp", "amount_pln", "merchant", "src_partition", "src_offset"
    )


def audit_transaction_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each violation of the published transaction contract, per message."""
    return contract.audit_transactions(read_topic_table(spark, root, "tx_messages"))


def audit_alert_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each violation of the published alert contract, per message."""
    return contract.audit_alerts(read_topic_table(spark, root, "alert_messages"))


def _triaged_with_issues(spark: SparkSession, root: str) -> DataFrame:
    t = ingest.triage_transactions(read_topic_table(spark, root, "tx_messages"))
    return t.withColumn("issues", checks.txn_issues(t))


def summary_columns(card: str | None = None, exact: bool = False) -> list[Column]:
    """Counts received / valid / invalid / bad_fields / anomalous over triaged messages with issues."""
    ok = F.col("status") == "ok"
    valid = ok & checks.card_filter(F.col("card_id"), card, exact)
    return [
        F.count(F.lit(1)).alias("received"),
        F.count_if(valid).alias("valid"),
        F.count_if(~ok).alias("invalid"),
        F.count_if(valid & (F.size("issues") > 0)).alias("bad_fields"),
        F.count_if(valid & F.col("injected_anomaly").isNotNull()).alias("anomalous"),
    ]


def ingest_summary(spark: SparkSession, root: str, card: str | None = None) -> DataFrame:
    """Received, valid, invalid, bad-field and labelled message counts."""
    return _triaged_with_issues(spark, root).agg(*summary_columns(card))


def amount_summary(spark: SparkSession, root: str) -> DataFrame:
    """n, min, max and mean amount over strictly decoded messages (0.0 when none)."""
    t = ingest.triage_transactions(read_topic_table(spark, root, "tx_messages")).filter(F.col("status") == "ok")
    return t.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.min("amount_pln"), F.lit(0.0)).alias("amount_min"),
        F.coalesce(F.max("amount_pln"), F.lit(0.0)).alias("amount_max"),
        F.coalesce(F.avg("amount_pln"), F.lit(0.0)).alias("amount_mean"),
    )


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages per non-null label, largest first, with rank."""
    t = ingest.triage_transactions(read_topic_table(spark, root, "tx_messages"))
    counts = (
        t.filter((F.col("status") == "ok") & F.col("injected_anomaly").isNotNull())
        .groupBy(F.col("injected_anomaly").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.orderBy(F.col("n").desc(), F.col("label"))
    return counts.select("label", "n", F.row_number().over(w).cast("int").alias("rank"))


def feed_rate(spark: SparkSession, root: str, segments: sequence.SegmentConfig | None = None) -> DataFrame:
    """Messages per second, errors and labelled share over the topic's time span.

    ``draws`` counts a burst once: an ok message labelled ``high_frequency`` whose
    previous ok message of the same card (by partition, then offset) carries the
    same label is a continuation, not a new draw.
    """
    t = ingest.triage_transactions(read_topic_table(spark, root, "tx_messages"), with_arrival=True)
    ok = t.filter(F.col("status") == "ok").select(
        "card_id", "injected_anomaly", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")
    )
    ok = sequence.previous_value(sequence.with_arrival_segments(ok, cfg=segments), "injected_anomaly", "_prev_label")
    cont = ok.agg(
        F.count_if((F.col("injected_anomaly") == "high_frequency") & (F.col("_prev_label") == "high_frequency"))
        .alias("continuations")
    )
    totals = t.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") != "ok").alias("errors"),
        ((F.unix_micros(F.max("arrived_at")) - F.unix_micros(F.min("arrived_at"))) / 1e6).alias("span_s"),
        F.count_if(F.col("status") == "ok").alias("_ok"),
        F.count_if((F.col("status") == "ok") & F.col("injected_anomaly").isNotNull()).alias("_lab"),
    )
    out = totals.crossJoin(cont)
    span = F.col("span_s")
    return out.select(
        "messages",
        "errors",
        span.alias("span_s"),
        F.when(span > 0, F.col("messages") / span).alias("rate"),
        F.when(F.col("_ok") > 0, F.col("_lab") / F.col("_ok")).otherwise(0.0).alias("labelled_share"),
        (F.col("messages") - F.col("continuations")).alias("draws"),
        F.when(span > 0, (F.col("messages") - F.col("continuations")) / span).alias("draw_rate"),
    )


def feed_quality_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Triage outcome counts and shares per topic partition and UTC day."""
    t = ingest.triage_transactions(read_topic_table(spark, root, "tx_messages"), with_arrival=True)
    counts = t.groupBy("partition", F.to_date("arrived_at").alias("day"), "status").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("partition", "day")
    return counts.select(
        "partition", "day", "status", "count", (100.0 * F.col("count") / F.sum("count").over(w)).alias("pct")
    )


def shown_messages(triaged: DataFrame, card: str | None = None, exact: bool = False, verbose: bool = False) -> DataFrame:
    """What the inspector shows: rejects, and with a tag the messages of the chosen card that are not plainly
    OK (with ``verbose`` those, too)."""
    ok = F.col("status") == "ok"
    passed = ok & checks.card_filter(F.col("card_id"), card, exact)
    shown = triaged.filter(passed | ~ok).select(
        "partition",
        "offset",
        "card_id",
        F.when(ok, checks.tag(F.col("injected_anomaly"), F.col("issues")))
        .otherwise(F.concat(F.lit("REJECT:"), F.col("status")))
        .alias("tag"),
        F.when(ok, F.col("issues")).otherwise(F.array().cast("array<string>")).alias("issues"),
        "preview",
    )
    return shown if verbose else shown.filter(F.col("tag") != "OK")


RUN_SCHEMA = (
    "run int, partition int, first_offset bigint, last_offset bigint, received bigint, invalid bigint, valid bigint, "
    "bad_fields bigint, anomalous bigint"
)


def inspect_new_messages(
    messages: DataFrame, out_path: str, card: str | None = None, exact: bool = False, verbose: bool = False
) -> DataFrame:
    """Inspect the messages of a topic that earlier runs with the same ``out_path`` have not.

    Returns one line for each partition with new messages. The messages shown are written to ``messages``
    under ``out_path``, the lines to ``runs``; both are partitioned by run. The lines are written last and
    hold the offsets up to which the run got, so they are its commit: a run stopped before that is repeated
    from the same offsets, and replaces what it had written. Without new messages nothing is written.
    """
    spark = messages.sparkSession
    done = complete_folders(spark, f"{out_path}/runs/run=*")
    committed = spark.read.schema(RUN_SCHEMA).parquet(f"{out_path}/runs") if done else spark.createDataFrame([], RUN_SCHEMA)
    # one row for each topic partition; messages that arrive from now on are left to the next run
    start = {r.partition: r.last_offset + 1 for r in committed.groupBy("partition").agg(F.max("last_offset").alias("last_offset")).collect()}
    new = from_offsets(messages, start)
    end = {r.partition: r.last for r in new.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    if not end:
        return spark.createDataFrame([], RUN_SCHEMA)
    run = len(done) + 1
    last = F.coalesce(*[F.when(F.col("partition") == p, F.lit(o)) for p, o in end.items()])
    triaged = ingest.triage_transactions(spread(new.where(F.col("offset") <= last)))
    triaged = triaged.withColumn("issues", checks.txn_issues(triaged))
    shown_messages(triaged, card, exact, verbose).write.mode("overwrite").parquet(f"{out_path}/messages/run={run}")
    offsets = [F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")]
    lines = triaged.groupBy("partition").agg(*offsets, *summary_columns(card, exact))
    lines.write.mode("overwrite").parquet(f"{out_path}/runs/run={run}")
    columns = [c.split()[0] for c in RUN_SCHEMA.split(", ")]
    return spark.read.schema(RUN_SCHEMA).parquet(f"{out_path}/runs").where(F.col("run") == run).select(columns)


def inspect_transaction_feed(
    spark: SparkSession,
    root: str,
    card: str | None = None,
    exact: bool = False,
    verbose: bool = False,
    out_path: str | None = None,
) -> DataFrame:
    """The feed inspector: triage, optional card filter, checks and tags per message.

    Writes the shown rows, the ingest summary beside them, and then the committed
    offsets (the highest processed offset per partition) under ``out_path``; the
    commit is written last. A rerun with the same ``out_path`` replaces all three.
    """
    out_path = out_path or new_run_path(spark, "inspect_transaction_feed")
    t = _triaged_with_issues(spark, root)
    shown = shown_messages(t, card, exact, verbose)
    shown.write.mode("overwrite").parquet(f"{out_path}/messages")
    t.agg(*summary_columns(card, exact)).write.mode("overwrite").parquet(f"{out_path}/summary")
    t.groupBy("partition").agg(F.max("offset").alias("committed_offset")).write.mode("overwrite").parquet(f"{out_path}/commits")
    return spark.read.parquet(f"{out_path}/messages")


def late_arrival_report(spark: SparkSession, root: str, segments: sequence.SegmentConfig | None = None) -> DataFrame:
    """Cards with rows that arrived after a newer row of the same card, and by how much."""
    tx = read_table(spark, root, "card_txns").dropDuplicates(ROW_KEY).select(
        "card_id", "src_partition", "src_offset", F.unix_millis("timestamp").alias("ts_ms")
    )
    marked = sequence.prior_max(sequence.with_arrival_segments(tx, cfg=segments), F.col("ts_ms"), "_prior_max")
    lateness = F.when(F.col("ts_ms") < F.col("_prior_max"), F.col("_prior_max") - F.col("ts_ms"))
    per_card = marked.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(lateness).alias("n_late"),
        F.max(lateness).alias("max_lateness_ms"),
    )
    return per_card.filter(F.col("n_late") > 0).select(
        "card_id", "n_rows", "n_late", "max_lateness_ms", (F.col("n_late") / F.col("n_rows")).alias("late_share")
    )


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered at two or more positions, with their arrival spread."""
    tx = read_table(spark, root, "card_txns").dropDuplicates(ROW_KEY).filter(F.col("transaction_id").isNotNull())
    content = F.xxhash64(
        F.col("card_id"), F.col("timestamp"), F.col("location.lat"), F.col("location.lon"),
        F.col("amount_pln"), F.col("remaining_limit_pln"), F.col("merchant"),
    )
    content_struct = F.struct("card_id", "timestamp", "location", "amount_pln", "remaining_limit_pln", "merchant")
    per_id = tx.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(content).alias("_h0"),
        F.max(content).alias("_h1"),
        F.min(content_struct).alias("_c0"),
        F.max(content_struct).alias("_c1"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return per_id.filter(F.col("deliveries") >= 2).select(
        "transaction_id",
        "deliveries",
        ((F.col("_h0") == F.col("_h1")) & F.col("_c0").eqNullSafe(F.col("_c1"))).alias("same_content"),
        "first_ingested",
        "last_ingested",
    )
