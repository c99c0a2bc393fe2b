"""Detection day by day against one run over the whole history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.config import HistoryConfig
from cardsentry.plans import daily, detection
from cardsentry.sources.tables import table_path

KEY = ["src_partition", "src_offset", "transaction_id", "card_id", "anomaly_kind", "severity"]


def rows(df):
    return sorted(map(tuple, df.select(KEY).collect()), key=str)


@pytest.fixture(scope="module")
def catalog(spark, sf0001, tmp_path_factory):
    """Every eighth card and the busy one, over five days of which one has no rows."""
    root = str(tmp_path_factory.mktemp("days"))
    tx = spark.read.parquet(table_path(sf0001, "card_txns"))
    some = (F.crc32(F.col("card_id").cast("binary")) % 8 == 0) | (F.col("card_id") == "CARD-990001")
    day = F.dayofmonth("timestamp")
    tx.where(some & day.between(4, 8) & (day != 6)).write.parquet(table_path(root, "card_txns"))
    spark.read.parquet(table_path(sf0001, "region_boxes")).write.parquet(table_path(root, "region_boxes"))
    return root


@pytest.mark.parametrize("full_every, split", [(1, None), (7, HistoryConfig(hot_card_rows=20, segment_rows=10))])
def test_all_days_equal_one_run(spark, catalog, scratch, monkeypatch, full_every, split):
    monkeypatch.setattr(daily, "FULL_EVERY", full_every)
    got = daily.detect_daily_increment(spark, catalog, out_path=scratch, history_cfg=split)
    wanted = detection.detect_all_alerts(spark, catalog)
    assert rows(got) == rows(wanted)
    assert {"new_geography", "large_amount", "high_frequency"} <= {r.anomaly_kind for r in got.collect()}


def test_running_a_day_again_changes_that_day_only(spark, catalog, scratch):
    first = daily.detect_daily_increment(spark, catalog, out_path=scratch)
    before = sorted(map(tuple, first.collect()), key=str)
    files = {p: p.stat().st_mtime_ns for p in _files(scratch)}
    again = daily.detect_daily_increment(spark, catalog, days=[dt.date(2026, 3, 5)], out_path=scratch)
    assert sorted(map(tuple, again.collect()), key=str) == before
    changed = {p for p in _files(scratch) if files.get(p) != p.stat().st_mtime_ns}
    assert changed and all("run_date=2026-03-05" in str(p) for p in changed)


def _files(path):
    from pathlib import Path

    return [p for p in Path(path).rglob("*.parquet") if p.is_file()]


def test_days_without_rows_keep_the_history(spark, catalog, scratch):
    days = [dt.date(2026, 3, d) for d in range(4, 9)]
    got = daily.detect_daily_increment(spark, catalog, days=days, out_path=scratch)
    assert rows(got) == rows(detection.detect_all_alerts(spark, catalog))
    assert got.where(F.col("run_date") == "2026-03-06").isEmpty()


def test_history_reaches_over_midnight_and_many_days(spark, scratch, sf0001):
    """Made-up rows: twelve around one midnight, and a new region long after the card's only other row."""
    near = [("CARD-000001", f"2026-03-0{4 + (s >= 0)} {'00:00:%02d' % s if s >= 0 else '23:59:%02d' % (60 + s)}", 52.2, 21.0) for s in range(-6, 6)]
    far = [("CARD-000002", "2026-03-01 10:00:00", 52.2, 21.0), ("CARD-000002", "2026-03-12 10:00:00", 35.7, 139.7)]
    data = [(f"t{i}", c, t, (lat, lon), 12.5, 900.0, 0, i) for i, (c, t, lat, lon) in enumerate([*near, *far])]
    schema = (
        "transaction_id string, card_id string, t string, location struct<lat: double, lon: double>, amount_pln double, "
        "remaining_limit_pln double, src_partition int, src_offset bigint"
    )
    tx = spark.createDataFrame(data, schema).withColumn("timestamp", F.col("t").cast("timestamp")).withColumn("user_id", F.lit("u"))
    tx.drop("t").write.parquet(table_path(scratch, "card_txns"))
    spark.read.parquet(table_path(sf0001, "region_boxes")).write.parquet(table_path(scratch, "region_boxes"))
    got = daily.detect_daily_increment(spark, scratch, out_path=f"{scratch}/out")
    assert sorted((r.src_offset, r.anomaly_kind) for r in got.collect()) == [(10, "high_frequency"), (11, "high_frequency"), (13, "new_geography")]


def test_an_empty_history_gives_no_alerts(spark, catalog, scratch):
    spark.read.parquet(table_path(catalog, "card_txns")).limit(0).write.parquet(table_path(scratch, "card_txns"))
    spark.read.parquet(table_path(catalog, "region_boxes")).write.parquet(table_path(scratch, "region_boxes"))
    assert daily.detect_daily_increment(spark, scratch, out_path=f"{scratch}/out").collect() == []


def test_several_days_read_the_history_once(spark, catalog, scratch, monkeypatch):
    read = []
    files = lambda tx: {r[0] for r in tx.select(F.input_file_name()).distinct().collect()}
    monkeypatch.setattr(daily, "detect_day", lambda spark, tx, *rest: read.append(files(tx)))
    daily.detect_daily_increment(spark, catalog, out_path=scratch)
    assert len(read) == 4 and all(read)
    assert len(set.union(*read)) == sum(map(len, read)), "no file holds rows of two days"
