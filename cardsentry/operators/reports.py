"""Reports over stored alerts.

Every report is a grouping with partial (map-side) aggregation, so a card, kind or
group of replayed copies holding a large share of the archive never lands whole in
one task. Fixed dimensions (the six kinds, the bands, the bins) come from small
literal tables left-joined to the counts, so empty cells appear with zero counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.config import BANDS, BUCKET_EDGES, KINDS
from cardsentry.functions.lookups import display_time, kind_code, kind_name, kind_position, kind_tier, severity_band


def _kinds(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, k[0]) for i, k in enumerate(KINDS, start=1)], "position int, anomaly_kind string")


def first_copies(archive: DataFrame) -> DataFrame:
    """Each alert once: its earliest stored copy (ties broken on the stored fields),
    with the number of stored copies."""
    fields = [c for c in archive.columns if c not in ("alert_id", "stored_at")]
    order = F.struct(F.col("stored_at"), *[F.col(c) for c in fields])
    return archive.groupBy("alert_id").agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("copies")).select(
        "alert_id", "_first.*", "copies"
    )


def kind_share(archive: DataFrame) -> DataFrame:
    spark = archive.sparkSession
    counts = archive.groupBy("anomaly_kind").agg(F.count(F.lit(1)).alias("count"))
    total = archive.agg(F.count(F.lit(1)).alias("total"))
    out = _kinds(spark).join(counts, "anomaly_kind", "left").crossJoin(total)
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        "position", "anomaly_kind", count.alias("count"), F.col("total").cast("long").alias("total"),
        F.when(F.col("total") > 0, 100.0 * count / F.col("total")).otherwise(0.0).alias("pct"),
    ).orderBy("position")


def severity_bin(severity: Column) -> Column:
    """``floor(5 * severity)`` clamped to 0..4."""
    return F.greatest(F.lit(0), F.least(F.lit(4), F.floor(severity * 5).cast("int")))


def severity_histogram(archive: DataFrame) -> DataFrame:
    spark = archive.sparkSession
    bins = spark.createDataFrame([(b,) for b in range(5)], "bin int")
    counts = archive.groupBy(severity_bin(F.col("severity")).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    total = archive.agg(F.count(F.lit(1)).alias("_total"))
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return bins.join(counts, "bin", "left").crossJoin(total).select(
        "bin", (F.col("bin") / 5.0).alias("lower"), count.alias("count"),
        F.when(F.col("_total") > 0, 100.0 * count / F.col("_total")).otherwise(0.0).alias("pct"),
    ).orderBy("bin")


def archive_totals(archive: DataFrame, as_of: datetime | str) -> DataFrame:
    since = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 1 HOUR")
    return archive.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("stored_at") >= since).alias("last_hour")
    )


def kind_severity_stats(archive: DataFrame) -> DataFrame:
    stats = archive.groupBy("anomaly_kind").agg(
        F.count(F.lit(1)).alias("count"), F.avg("severity").alias("mean_severity"), F.max("severity").alias("max_severity")
    )
    w = Window.orderBy(F.col("count").desc(), F.col("anomaly_kind"))
    return stats.select("*", F.row_number().over(w).cast("int").alias("rank"))


def severity_bucket(severity: Column) -> Column:
    """Index of the half-open bucket holding the severity, else null."""
    expr = None
    for i in range(len(BUCKET_EDGES) - 1):
        cond = (severity >= BUCKET_EDGES[i]) & (severity < BUCKET_EDGES[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def severity_buckets(archive: DataFrame) -> DataFrame:
    spark = archive.sparkSession
    edges = spark.createDataFrame(
        [(i, BUCKET_EDGES[i], BUCKET_EDGES[i + 1]) for i in range(len(BUCKET_EDGES) - 1)],
        "bucket int, lower double, upper double",
    )
    counts = (
        archive.select(severity_bucket(F.col("severity")).alias("bucket"))
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return edges.join(counts, "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    ).orderBy("bucket")


def top_cards(archive: DataFrame, k: int = 5) -> DataFrame:
    counts = archive.groupBy("card_id").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("card_id")).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("card_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "card_id", "count")


def search_filter(text: str = "", kind: str | None = None, min_severity: float | None = 0.0) -> Column:
    """Severity at least ``min_severity``, the kind when given, and ``text`` as a
    literal case-insensitive substring of the card, the snapshot merchant or the
    description."""
    cond = F.lit(True) if min_severity is None else F.col("severity") >= F.lit(float(min_severity))
    if kind is not None:
        cond = cond & (F.col("anomaly_kind") == F.lit(kind))
    if text:
        needle = F.lower(F.lit(text))
        found = F.lit(False)
        for hay in (F.col("card_id"), F.col("transaction.merchant"), F.col("description")):
            found = found | F.coalesce(F.lower(hay).contains(needle), F.lit(False))
        cond = cond & found
    return F.coalesce(cond, F.lit(False))


def recent(archive: DataFrame, n: int = 200, text: str = "", kind: str | None = None,
           min_severity: float | None = None) -> DataFrame:
    """The ``n`` latest stored alerts, newest first, then the search filter."""
    top = archive.orderBy(F.col("stored_at").desc(), F.col("alert_id")).limit(n)
    w = Window.orderBy(F.col("stored_at").desc(), F.col("alert_id"))
    ranked = top.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(search_filter(text, kind, min_severity)).select(
        "position", "alert_id", "card_id", "anomaly_kind", "severity", "stored_at"
    )


def details(archive: DataFrame, zone: str = "UTC") -> DataFrame:
    k = F.col("anomaly_kind")
    return archive.select(
        "alert_id", "card_id",
        kind_name(k).alias("kind_name"), kind_code(k).alias("kind_code"), kind_tier(k).alias("tier"),
        "severity", severity_band(F.col("severity")).alias("band"),
        display_time(F.col("timestamp"), zone).alias("raised_local"),
        F.coalesce(F.col("transaction.injected_anomaly"), F.lit("none (organic)")).alias("label"),
        F.col("transaction.amount_pln").alias("amount_pln"),
        F.col("transaction.remaining_limit_pln").alias("remaining_limit_pln"),
        F.col("transaction.merchant").alias("merchant"),
        F.col("transaction.location.lat").alias("lat"),
        F.col("transaction.location.lon").alias("lon"),
        "stored_at",
    )


def compact(archive: DataFrame, zone: str = "UTC") -> DataFrame:
    return archive.select(
        "alert_id",
        display_time(F.col("timestamp"), zone, "HH:mm:ss").alias("time_local"),
        F.substring("card_id", 1, 12).alias("card_short"),
        kind_code(F.col("anomaly_kind")).alias("kind_code"),
        "severity",
        F.substring("description", 1, 50).alias("description_short"),
    )


def kind_by_band(archive: DataFrame) -> DataFrame:
    spark = archive.sparkSession
    cells = _kinds(spark).crossJoin(spark.createDataFrame([(b,) for b in BANDS], "band string"))
    counts = archive.groupBy("anomaly_kind", severity_band(F.col("severity")).alias("band")).agg(
        F.count(F.lit(1)).alias("count")
    )
    out = cells.join(counts, ["anomaly_kind", "band"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long")
    )
    per_kind = F.sum("count").over(Window.partitionBy("anomaly_kind"))
    return out.select(
        "anomaly_kind", "band", "count",
        F.when(per_kind > 0, 100.0 * F.col("count") / per_kind).otherwise(0.0).alias("pct_of_kind"),
    )


def per_user(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_distinct("card_id").alias("n_cards"),
        F.count_distinct("anomaly_kind").alias("n_kinds"),
        F.max("severity").alias("max_severity"),
        F.max("timestamp").alias("last_raised"),
    )


def daily(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(F.to_date("timestamp").alias("day"), "anomaly_kind").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("card_id").alias("n_cards"),
        F.avg("severity").alias("mean_severity"),
    )


def merchants(alerts: DataFrame) -> DataFrame:
    m = F.col("transaction.merchant").alias("merchant")
    by_kind = alerts.groupBy(m, "anomaly_kind").agg(F.count(F.lit(1)).alias("_n"))
    top = by_kind.groupBy("merchant").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("anomaly_kind").alias("kind"))).alias("_top")
    )
    totals = alerts.groupBy(m).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("card_id").alias("n_cards")
    )
    return totals.join(top, totals["merchant"].eqNullSafe(top["merchant"])).select(
        totals["merchant"], "n_alerts", "n_cards", F.col("_top.kind").alias("top_kind")
    )


def latency(alerts: DataFrame, backlog_s: float = 600.0) -> DataFrame:
    delay = (F.unix_micros("stored_at") - F.unix_micros("timestamp")) / 1e6
    return alerts.select("anomaly_kind", delay.alias("delay_s")).groupBy("anomaly_kind").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay_s").alias("mean_delay_s"), F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > backlog_s).alias("backlog"),
    )


def orphans(alerts: DataFrame, history: DataFrame) -> DataFrame:
    known = history.filter(F.col("transaction_id").isNotNull()).select("transaction_id", "card_id").distinct()
    return alerts.join(known, ["transaction_id", "card_id"], "left_anti").select(
        "alert_id", "transaction_id", "card_id", "anomaly_kind"
    )


def by_home_region(alerts: DataFrame, fleet_first: DataFrame) -> DataFrame:
    homes = fleet_first.select("card_id", "home_region")
    joined = alerts.join(homes, "card_id", "left").withColumn(
        "home_region", F.coalesce(F.col("home_region"), F.lit("NOT_IN_FLEET"))
    )
    return joined.groupBy("home_region", "anomaly_kind").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("card_id").alias("n_cards"),
        F.avg("severity").alias("mean_severity"),
    )


def kind_order(df: DataFrame) -> DataFrame:
    return df.orderBy(kind_position(F.col("anomaly_kind")))


# Names of the five half-open severity buckets, in bucket order.
BUCKET_NAMES: tuple[str, ...] = ("0-0.2", "0.2-0.4", "0.4-0.6", "0.6-0.8", "0.8-1.0")
REPORT_LINE_SCHEMA = "report string, name string, value bigint, mean_severity double, max_severity double"


def report_keys(archive: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """Each stored alert as the report lines it counts towards: ``(report, name, severity, stored_at)``.

    An alert counts once for the archive total, once for the last hour when stored
    from an hour before ``as_of`` on, once for its kind, once for its severity
    bucket when in range and once for its card. One grouping over these keys gives
    all four archive reports at once, which a streaming query can keep as state.
    """
    since = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 1 HOUR")
    bucket = severity_bucket(F.col("severity"))
    bucket_name = F.element_at(F.array(*[F.lit(n) for n in BUCKET_NAMES]), bucket + 1)

    def line(report: str, name: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), name.cast("string").alias("name"))

    keys = F.array_compact(
        F.array(
            line("totals", F.lit("total")),
            F.when(F.col("stored_at") >= since, line("totals", F.lit("last_hour"))),
            line("kind", F.col("anomaly_kind")),
            F.when(bucket.isNotNull(), line("bucket", bucket_name)),
            line("top_card", F.col("card_id")),
        )
    )
    return archive.select(F.explode(keys).alias("_k"), "severity", "stored_at").select("_k.report", "_k.name", "severity", "stored_at")


def report_counts(keys: DataFrame) -> DataFrame:
    """Count, severity sum and maximum, and newest ``stored_at``, per report line (map-side combined)."""
    return keys.groupBy("report", "name").agg(
        F.count(F.lit(1)).alias("value"), F.sum("severity").alias("sev_sum"), F.max("severity").alias("max_severity"),
        F.max("stored_at").alias("newest"),
    )


def report_lines(counts: DataFrame, k: int = 5) -> DataFrame:
    """The archive report lines from :func:`report_counts`: totals (total,
    last_hour), kinds present with mean and max severity, the five buckets with
    zeros, and the ``k`` cards with most alerts (ties by card id)."""
    spark = counts.sparkSession
    null_d = F.lit(None).cast("double")
    fixed = spark.createDataFrame(
        [("totals", "total"), ("totals", "last_hour")] + [("bucket", n) for n in BUCKET_NAMES],
        "report string, name string",
    )
    filled = fixed.join(counts, ["report", "name"], "left").select(
        "report", "name", F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value"),
        null_d.alias("mean_severity"), null_d.alias("max_severity"),
    )
    kinds = counts.filter(F.col("report") == "kind").select(
        "report", "name", F.col("value").cast("long").alias("value"),
        (F.col("sev_sum") / F.col("value")).alias("mean_severity"), "max_severity",
    )
    top = (
        counts.filter(F.col("report") == "top_card")
        .orderBy(F.col("value").desc(), F.col("name"))
        .limit(k)
        .select("report", "name", F.col("value").cast("long").alias("value"), null_d.alias("mean_severity"),
                null_d.alias("max_severity"))
    )
    return filled.unionByName(kinds).unionByName(top)


def archive_report_lines(archive: DataFrame, as_of: datetime | str, k: int = 5) -> DataFrame:
    """All four archive reports over a (batch) archive as report lines."""
    return report_lines(report_counts(report_keys(archive, as_of)), k)
