"""Review jobs against their reference SQL, and incidents at the very limit of the gap."""

import os

import pytest
from pyspark.sql import functions as F

from cardsentry.plans import cases, detection
from cardsentry.plans.sql import sql_text

from helpers import duck, same_rows


@pytest.mark.parametrize("name", ["alert_incidents", "alert_case_history", "alert_rate_by_card_hour"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = duck(root).execute(sql_text(name)).df()
    assert len(expected) > 0
    same_rows(getattr(cases, name)(spark, root), expected)


def test_a_gap_of_exactly_the_limit_joins(spark):
    """Made-up alerts: one exactly an hour after another, and one a microsecond later than that."""
    times = ["2026-03-04 23:30:00", "2026-03-05 00:30:00", "2026-03-05 01:30:00.000001", "2026-03-05 01:30:00.000001"]
    rows = [("CARD-000001", t, f"t{min(i, 2)}", "structuring", 0.1 * i) for i, t in enumerate(times)]
    alerts = spark.createDataFrame(rows, "card_id string, t string, transaction_id string, anomaly_kind string, severity double")
    got = cases.incidents(alerts.withColumn("timestamp", F.col("t").cast("timestamp"))).orderBy("started").collect()
    assert [(r.n_alerts, r.n_transactions) for r in got] == [(2, 2), (2, 1)]


def test_hourly_alerts_add_up(spark, sf0001):
    got = cases.alert_rate_by_card_hour(spark, sf0001).agg(F.sum("n_alerts")).first()[0]
    assert got == detection.detect_all_alerts(spark, sf0001).count()
