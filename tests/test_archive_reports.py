"""Archive reports against their reference SQL, on sf0.01 and on the odd tables."""

import os

import pytest

from cardsentry.plans import archive as A


def test_search_is_literal_and_case_insensitive(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "alert_archive.parquet"))
    lower = A.search_alerts(spark, sf001, text="card-99").count()
    upper = A.search_alerts(spark, sf001, text="CARD-99").count()
    assert lower == upper > 0
    assert A.search_alerts(spark, sf001, text="%").count() == a.filter("severity >= 0 and (description like '%\\%%' or card_id like '%\\%%' or transaction.merchant like '%\\%%')").count()
    high = A.search_alerts(spark, sf001, min_severity=0.75, kind="large_amount").collect()
    assert all(r.severity >= 0.75 and r.anomaly_kind == "large_amount" for r in high)


def test_recent_limits_before_filtering(spark, sf001):
    everything = A.recent_alerts(spark, sf001)
    assert everything.count() == 200
    filtered = A.recent_alerts(spark, sf001, kind="structuring")
    rows = filtered.collect()
    assert all(r.anomaly_kind == "structuring" for r in rows)
    assert {r.position for r in rows} <= {r.position for r in everything.collect()}


def test_alert_details_columns(spark, sf001):
    d = A.alert_details(spark, sf001, zone="Europe/Warsaw").collect()
    assert d and all(r.band in ("high", "medium", "low") for r in d)
    one = d[0]
    only = A.alert_details(spark, sf001, alert_id=one.alert_id).collect()
    assert {r.alert_id for r in only} == {one.alert_id}
    raw = {r.alert_id: r.transaction.injected_anomaly
           for r in spark.read.parquet(os.path.join(sf001, "alert_archive.parquet")).collect()}
    for r in d:
        assert r.label == (raw[r.alert_id] if raw[r.alert_id] is not None else "none (organic)")
