"""Streaming jobs: the detector against a row-by-row replay, restarts, monitors,
the archive stream, the report refresher and the publishers."""

from __future__ import annotations

import math
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsentry.config import KIND_NAMES, UNKNOWN_REGION
from cardsentry.operators import ingest
from cardsentry.plans import archive, publish
from cardsentry.sources.tables import read_table, table_path

AS_OF = "2026-03-16 00:00:00"
UUID = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _region(lat, lon, boxes):
    for _, name, lat_min, lat_max, lon_min, lon_max in sorted(boxes):
        if lat_min <= lat <= lat_max and lon_min <= lon <= lon_max:
            return name
    return UNKNOWN_REGION


def _km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def replay_alerts(rows, boxes):
    """Row-by-row detector over decoded rows taken per card in arrival order."""
    out = []
    cards = {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        st = cards.setdefault(r["card_id"], {"amounts": [], "times": [], "regions": [], "last": None})
        amount, t = r["amount_pln"], r["ts_ms"]
        hist = st["amounts"][-30:]
        n = len(hist)
        mean = sum(hist) / n if n else None
        std = None
        if n:
            std = 0.0 if min(hist) == max(hist) else math.sqrt(sum((a - mean) ** 2 for a in hist) / n)
        st["times"].append(t)
        while st["times"][0] < t - 60000:
            st["times"].pop(0)
        count = len(st["times"])
        region = _region(r["lat"], r["lon"], boxes)
        before = len(st["regions"])
        first = region != UNKNOWN_REGION and region not in st["regions"]
        if first:
            st["regions"].append(region)
        hits = []
        if n >= 5 and std > 0 and amount >= 100:
            z = (amount - mean) / std
            if z >= 3:
                hits.append(("large_amount", min(1.0, 0.3 + (z - 3) / 40)))
        if count > 10:
            hits.append(("high_frequency", min(1.0, (count - 10) / 10)))
        total = amount + r["remaining_limit_pln"]
        if total > 0 and amount / total >= 0.95 and amount >= 100:
            hits.append(("limit_exhaustion", min(1.0, max(0.0, (amount / total - 0.95) / 0.05))))
        for thr in (500.0, 1000.0, 5000.0):
            diff = thr - amount
            if 0 < diff <= 50:
                hits.append(("structuring", min(1.0, 1 - diff / 50)))
                break
        new_geo = first and before >= 1
        if new_geo:
            hits.append(("new_geography", min(1.0, 0.3 + 0.2 * before)))
        if st["last"] is not None and not new_geo:
            lt, llat, llon = st["last"]
            delta = t - lt
            km = _km(llat, llon, r["lat"], r["lon"])
            if delta >= 60000 and km >= 300:
                kmh = km / (delta / 3600000.0)
                if kmh > 900:
                    sev = (math.log10(kmh) - math.log10(900)) / (math.log10(200000) - math.log10(900))
                    hits.append(("impossible_travel", min(1.0, max(0.0, sev))))
        for kind, sev in hits:
            out.append((r["partition"], r["offset"], kind, sev))
        st["amounts"].append(amount)
        st["last"] = (t, r["lat"], r["lon"])
    return out


def _alert_keys(df):
    return sorted((r.partition, r.offset, r.anomaly_kind, round(r.severity, 9)) for r in df.collect())


def _split_catalog(spark, src, dst, name, fraction_first=0.5):
    """A catalog folder holding the first part of a topic dump; returns the second part."""
    os.makedirs(f"{dst}/{name}.parquet")
    for t in ("region_boxes", "region_merchants"):
        s = table_path(src, t)
        (shutil.copytree if os.path.isdir(s) else shutil.copy)(s, table_path(dst, t))
    table = pq.read_table(table_path(src, name))
    offsets = table.column("offset").to_pylist()
    cut = sorted(offsets)[int(len(offsets) * fraction_first)]
    first = table.filter([o < cut for o in offsets])
    rest = table.filter([o >= cut for o in offsets])
    pq.write_table(first, f"{dst}/{name}.parquet/part-0.parquet")
    return rest


def test_published_transactions_decode_back(spark, sf0001, scratch):
    msgs = publish.publish_transactions(spark, sf0001, out_path=f"{scratch}/p")
    txns = read_table(spark, sf0001, "card_txns")
    assert msgs.count() == txns.count()
    raw = msgs.select(
        "key", "value", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    decoded = ingest.lenient_transactions(raw)
    assert decoded.count() == txns.count()
    back = decoded.select(
        "transaction_id", "card_id", "user_id", "ts", "lat", "lon", "amount_pln", "remaining_limit_pln",
        "merchant", "injected_anomaly",
    )
    want = txns.select(
        "transaction_id", "card_id", "user_id", F.col("timestamp").alias("ts"), "location.lat", "location.lon",
        "amount_pln", "remaining_limit_pln", "merchant", "injected_anomaly",
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    labelled = msgs.filter(F.col("value").cast("string").contains('"injected_anomaly"')).count()
    assert labelled == txns.filter(F.col("injected_anomaly").isNotNull()).count()


def test_published_alerts_decode_back(spark, sf0001, scratch):
    msgs = publish.publish_alerts(spark, sf0001, out_path=f"{scratch}/p")
    outbox = spark.read.parquet(f"{scratch}/p/outbox")
    assert msgs.count() == outbox.count() > 0
    raw = msgs.select(
        "key", "value", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    decoded = ingest.strict_alerts(raw).select("alert_id", "anomaly_kind", "severity", "tx_amount_pln")
    # alerts whose snapshot passes the strict decoder: UUID id, owner and merchant present, known label
    complete = outbox.filter(
        F.col("transaction.transaction_id").rlike(UUID)
        & F.col("user_id").isNotNull()
        & F.col("transaction.merchant").isNotNull()
        & (F.col("transaction.injected_anomaly").isNull() | F.col("transaction.injected_anomaly").isin(*KIND_NAMES))
    )
    want = complete.select("alert_id", "anomaly_kind", "severity", F.col("transaction.amount_pln").alias("tx_amount_pln"))
    assert want.count() > 0
    assert want.exceptAll(decoded).count() == 0


def _message(card, ts, lat, lon, tx_id):
    # made-up transaction payload for the test
    return (
        '{"transaction_id":"%s","card_id":"%s","user_id":"USER-000001","timestamp":"%s",'
        '"location":{"lat":%s,"lon":%s},"amount_pln":12.5,"remaining_limit_pln":900.0,"merchant":"Shop"}'
        % (tx_id, card, ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), lat, lon)
    )


def test_publishing_again_keeps_the_outbox(spark, sf0001, scratch):
    first = publish.publish_alerts(spark, sf0001, out_path=f"{scratch}/p").count()
    assert publish.publish_alerts(spark, sf0001, out_path=f"{scratch}/p").count() == first


def _topic_in_files(source, target, name, parts):
    """Copy a topic's dump into a catalog in several files."""
    folder = table_path(target, name)
    os.makedirs(folder, exist_ok=True)
    topic = pq.read_table(table_path(source, name))
    for i in range(parts):
        pq.write_table(topic.slice(i * len(topic) // parts, len(topic) // parts + parts * (i == parts - 1)), f"{folder}/part-{i}.parquet")
