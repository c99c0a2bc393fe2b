"""Anomaly planting and the backtest: the laws each injector promises, determinism,
independence from partitioning, and recall counting on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardsentry.config import KIND_NAMES
from cardsentry.operators import planting
from cardsentry.plans import backtest
from cardsentry.plans.profiles import card_profiles
from cardsentry.sources.tables import read_table

RATE = 0.2
SEED = 7


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return {r.card_id: r for r in card_profiles(spark, sf001).collect()}


@pytest.fixture(scope="module")
def source(spark, sf001):
    rows = read_table(spark, sf001, "card_txns").dropDuplicates(["src_partition", "src_offset"])
    return {(r.src_partition, r.src_offset): r for r in rows.collect()}


@pytest.fixture(scope="module")
def boxes(spark, sf001):
    return {r.region: r for r in read_table(spark, sf001, "region_boxes").collect()}


def _in_box(lat, lon, b):
    return b.lat_min <= lat <= b.lat_max and b.lon_min <= lon <= b.lon_max


def _region(lat, lon, boxes):
    for b in sorted(boxes.values(), key=lambda b: b.priority):
        if _in_box(lat, lon, b):
            return b.region
    return "UNKNOWN"


def _km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_large_amount_law(spark, sf001, profiles, source):
    rows = backtest.inject_large_amount(spark, sf001, RATE, SEED).collect()
    assert len(rows) > 100
    for r in rows:
        t = profiles[r.card_id].typical_amount_pln
        assert r.injected_anomaly == "large_amount"
        assert r.amount_pln >= 4.9 * t - 1e-9 or r.remaining_limit_pln == 0.0
        assert r.remaining_limit_pln >= 0.0


def test_impossible_travel_law(spark, sf001, source, boxes, profiles):
    rows = backtest.inject_impossible_travel(spark, sf001, RATE, SEED).collect()
    merchants = {}
    for m in read_table(spark, sf001, "region_merchants").collect():
        merchants.setdefault(m.region, set()).add(m.merchant)
    far = 0
    for r in rows:
        old = source[(r.src_partition, r.src_offset)]
        own = _region(old.location.lat, old.location.lon, boxes)
        target = "NORTH_AMERICA" if own == "EAST_ASIA" else "EAST_ASIA"
        assert _region(r.lat, r.lon, boxes) == target
        assert r.merchant in merchants[target]
        assert r.injected_anomaly == "impossible_travel"
        if any(_in_box(old.location.lat, old.location.lon, b) for b in boxes.values()):
            far += 1
            assert _km(old.location.lat, old.location.lon, r.lat, r.lon) > 5000
    assert far > 100


def test_burst_law(spark, sf001, profiles, source):
    rows = backtest.inject_burst(spark, sf001, RATE, SEED).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.src_partition, r.src_offset), []).append(r)
    assert len(groups) > 100
    for key, copies in groups.items():
        copies.sort(key=lambda r: r.copy)
        assert 5 <= len(copies) <= 15
        assert [c.copy for c in copies] == list(range(len(copies)))
        src = source[key]
        t = profiles[src.card_id].typical_amount_pln
        times = [c.timestamp for c in copies]
        assert times == sorted(times) and times[0] == src.timestamp
        assert (times[-1] - times[0]).total_seconds() < 60
        assert len({c.transaction_id for c in copies}) == len(copies)
        remaining = src.amount_pln + src.remaining_limit_pln
        for c in copies:
            assert c.card_id == src.card_id and c.injected_anomaly == "high_frequency"
            assert c.amount_pln <= 1.6 * t + 1e-9
            remaining = max(remaining - c.amount_pln, 0.0)
            assert c.remaining_limit_pln == pytest.approx(remaining, abs=0.011 * (c.copy + 1))


def test_new_geography_law(spark, sf001, profiles, boxes):
    rows = backtest.inject_new_geography(spark, sf001, RATE, SEED).collect()
    planted = [r for r in rows if r.injected_anomaly == "new_geography"]
    assert len(planted) > 50
    for r in planted:
        p = profiles[r.card_id]
        region = _region(r.lat, r.lon, boxes)
        # boxes overlap, and a planted point lies in one of them only
        assert [b.region for b in boxes.values() if b.lat_min <= r.lat <= b.lat_max and b.lon_min <= r.lon <= b.lon_max] == [region]
        assert region not in p.visited_regions
        assert region != p.home_region
    for r in rows:
        if r.injected_anomaly != "new_geography":
            assert set(profiles[r.card_id].visited_regions) == set(boxes)


def test_limit_exhaustion_law(spark, sf001):
    rows = backtest.inject_limit_exhaustion(spark, sf001, RATE, SEED).collect()
    assert len(rows) > 100
    for r in rows:
        assert r.amount_pln / (r.amount_pln + r.remaining_limit_pln) >= 0.94
        assert r.injected_anomaly == "limit_exhaustion"


def test_structuring_law(spark, sf001):
    rows = backtest.inject_structuring(spark, sf001, RATE, SEED).collect()
    assert len(rows) > 100
    for r in rows:
        assert any(t - 50 <= r.amount_pln < t for t in (500.0, 1000.0, 5000.0))
        assert r.remaining_limit_pln >= 0.0


def test_inject_anomalies_laws(spark, sf001, source):
    rate = 0.1
    a = backtest.inject_anomalies(spark, sf001, rate, SEED)
    b = backtest.inject_anomalies(spark, sf001, rate, SEED)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.columns == backtest.PLANTED_COLUMNS
    rows = backtest.planted_table(spark, sf001, rate, SEED).collect()
    for r in rows:
        if r._planted is None:
            s = source[(r.src_partition, r.src_offset)]
            assert r.copy == 0
            assert (r.transaction_id, r.timestamp, r.lat, r.lon, r.amount_pln, r.remaining_limit_pln, r.merchant,
                    r.injected_anomaly) == (s.transaction_id, s.timestamp, s.location.lat, s.location.lon,
                                            s.amount_pln, s.remaining_limit_pln, s.merchant, s.injected_anomaly)
        else:
            assert r.injected_anomaly == r._planted
    n = len(source)
    assert len(rows) >= n
    keys = read_table(spark, sf001, "card_txns").select("src_partition", "src_offset").distinct()
    kinds = [r._kind for r in planting.choose(keys, rate, SEED).filter(F.col("_kind").isNotNull()).collect()]
    assert abs(len(kinds) - rate * n) <= 4 * math.sqrt(n * rate * (1 - rate))
    starts = {(r.src_partition, r.src_offset): r._planted for r in rows if r._planted is not None}
    assert len(starts) <= len(kinds)
    # rows chosen for new geography on cards that visited every region stay as they were
    assert len(kinds) - len(starts) <= kinds.count("new_geography")
    if len(kinds) >= 600:
        shares = {k: kinds.count(k) / len(kinds) for k in KIND_NAMES}
        assert all(0.12 <= v <= 0.22 for v in shares.values()), shares


def test_choice_ignores_partitioning(spark, sf001):
    rows = read_table(spark, sf001, "card_txns").select("src_partition", "src_offset")
    one = planting.choose(rows.coalesce(1), 0.3, SEED)
    many = planting.choose(rows.repartition(7, "src_offset"), 0.3, SEED)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_recall_counting_on_made_up_rows(spark):
    # made-up planted rows and alerts for the test: a hit, a miss under another kind, a burst
    # with one alerted copy, an unalerted case and an alert on an unplanted row
    planted = spark.createDataFrame(
        [
            (0, 1, 0, "large_amount"),
            (0, 2, 0, "large_amount"),
            (0, 3, 0, "high_frequency"),
            (0, 3, 1, "high_frequency"),
            (0, 4, 0, "structuring"),
            (0, 5, 0, None),
        ],
        "src_partition int, src_offset long, copy int, _planted string",
    )
    alerts = spark.createDataFrame(
        [
            (0, 1, 0, "large_amount"),
            (0, 1, 0, "structuring"),
            (0, 2, 0, "structuring"),
            (0, 3, 1, "high_frequency"),
            (0, 3, 1, "high_frequency"),
            (0, 5, 0, "structuring"),
        ],
        "src_partition int, src_offset long, copy int, anomaly_kind string",
    )
    got = {r.anomaly_kind: r for r in backtest.recall_by_kind(planted, alerts).collect()}
    assert len(got) == 6
    assert (got["large_amount"].planted, got["large_amount"].detected, got["large_amount"].other_kind) == (2, 1, 1)
    assert (got["high_frequency"].planted, got["high_frequency"].detected) == (2, 1)
    assert got["high_frequency"].recall == 0.5
    assert (got["structuring"].planted, got["structuring"].detected, got["structuring"].other_kind) == (1, 0, 0)
    assert got["new_geography"].planted == 0 and got["new_geography"].recall is None


def test_backtest_detection(spark, sf001, scratch):
    a = backtest.backtest_detection(spark, sf001, 0.05, SEED, out_path=f"{scratch}/a").collect()
    b = backtest.backtest_detection(spark, sf001, 0.05, SEED, out_path=f"{scratch}/b").collect()
    assert a == b
    assert [r.anomaly_kind for r in a] == list(KIND_NAMES)
    for r in a:
        assert r.detected <= r.planted
        assert r.detected + r.other_kind <= r.planted
    by_kind = {r.anomaly_kind: r for r in a}
    assert by_kind["limit_exhaustion"].recall > 0.9
    assert by_kind["structuring"].recall > 0.9
    planted = spark.read.parquet(f"{scratch}/a/planted")
    assert planted.filter(F.col("_planted").isNotNull()).count() == sum(r.planted for r in a)
    assert spark.read.parquet(f"{scratch}/a/alerts").count() > 0
