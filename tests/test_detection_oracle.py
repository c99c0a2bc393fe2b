"""Detection jobs against their reference SQL, on the whole sf0.01 tables."""

import pytest

from cardsentry.config import HistoryConfig
from cardsentry.plans import detection as D
from cardsentry.plans.sql import sql_text

from helpers import duck, same_rows

JOBS = {
    "rolling_amount_stats": D.rolling_amount_stats,
    "trailing_minute_count": D.trailing_minute_count,
    "previous_hop": D.previous_hop,
    "region_history": D.region_history,
    "large_amount_alerts": D.large_amount_alerts,
    "high_frequency_alerts": D.high_frequency_alerts,
    "limit_exhaustion_alerts": D.limit_exhaustion_alerts,
    "structuring_alerts": D.structuring_alerts,
    "new_geography_alerts": D.new_geography_alerts,
    "impossible_travel_alerts": D.impossible_travel_alerts,
    "detect_all_alerts": D.detect_all_alerts,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, con, name):
    expected = con.execute(sql_text(name)).df()
    assert len(expected) > 0
    same_rows(JOBS[name](spark, sf001), expected)


@pytest.mark.parametrize("name", ["rolling_amount_stats", "trailing_minute_count", "region_history", "detect_all_alerts"])
def test_hot_card_segments_match(spark, sf001, con, name):
    """Cutting busy cards into segments must not change any result."""
    expected = con.execute(sql_text(name)).df()
    split = HistoryConfig(hot_card_rows=50, segment_rows=20)
    same_rows(JOBS[name](spark, sf001, history_cfg=split), expected)


def test_evaluation_counts_hits_against_labels(spark, sf001, con):
    hits = set(con.execute(f"SELECT src_partition, src_offset, anomaly_kind FROM ({sql_text('detect_all_alerts')})").fetchall())
    labels = set(con.execute("SELECT DISTINCT src_partition, src_offset, injected_anomaly FROM card_txns").fetchall())
    for r in D.evaluate_detection(spark, sf001).collect():
        hit, labelled = ({x[:2] for x in rows if x[2] == r.anomaly_kind} for rows in (hits, labels))
        tp, fp, fn = len(hit & labelled), len(hit - labelled), len(labelled - hit)
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn), r.anomaly_kind
        assert r.precision == (tp / (tp + fp) if hit else None) and r.recall == (tp / (tp + fn) if labelled else None)


def test_threshold_sweep_agrees_with_the_rules(spark, sf001):
    from cardsentry.plans import detection

    sweep = {(r.anomaly_kind, r.value): r for r in detection.rule_threshold_sweep(spark, sf001).collect()}
    defaults = {
        "large_amount": (3.0, detection.large_amount_alerts),
        "high_frequency": (10.0, detection.high_frequency_alerts),
        "limit_exhaustion": (0.95, detection.limit_exhaustion_alerts),
        "structuring": (50.0, detection.structuring_alerts),
        "impossible_travel": (900.0, detection.impossible_travel_alerts),
    }
    for kind, (value, job) in defaults.items():
        assert sweep[(kind, value)].alerts == job(spark, sf001).count(), kind
    for kind in defaults:
        counts = [r.alerts for (k, v), r in sorted(sweep.items()) if k == kind]
        # a wider structuring margin flags more rows; every other sweep tightens its rule
        assert counts == (sorted(counts) if kind == "structuring" else sorted(counts, reverse=True)), kind
        assert all(r.labelled_alerts <= r.alerts for (k, _), r in sweep.items() if k == kind)
