"""Physical plans: work stays in the JVM, scans read only what a job needs, and a
payload is parsed once however its decoded rows are filtered later."""

from pyspark.sql import functions as F

from cardsentry.operators import ingest
from cardsentry.plans import archive, detection
from cardsentry.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_batch_detection_has_no_python_and_prunes_columns(spark, sf0001):
    plan = _executed(detection.detect_all_alerts(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "card_txns" in line]
    assert scans
    for line in scans:
        assert "ingested_at" not in line and "injected_anomaly" not in line


def test_archive_scan_pushes_the_bound_to_parquet(spark, sf0001):
    plan = _executed(archive.scan_archive_since(spark, sf0001, "2026-03-10 00:00:00"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(stored_at" in scan
    assert "description" not in scan.split("ReadSchema:")[1]


def test_decoders_parse_each_payload_once(spark, sf0001):
    raw = read_table(spark, sf0001, "tx_messages")
    alerts = read_table(spark, sf0001, "alert_messages")
    for df in (
        ingest.lenient_transactions(raw).filter(F.col("card_id") == "CARD-000001"),
        ingest.triage_transactions(raw).filter(F.col("status") != "ok"),
        ingest.strict_alerts(alerts).filter(F.col("severity") > 0.5),
    ):
        plan = _optimized(df)
        filters = [line for line in plan.splitlines() if line.lstrip(" +-:").startswith("Filter")]
        assert all("parseJson" not in line for line in filters)
        assert "Exchange" not in _executed(df)


def test_spread_only_reshuffles_input_with_fewer_splits_than_cores(spark):
    from cardsentry.sources.topics import spread

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(1000).coalesce(1)
    many = spark.range(0, 1000, 1, cores * 2)
    assert spread(few).rdd.getNumPartitions() == cores
    assert "Exchange" in _executed(spread(few))
    assert spread(many) is many
