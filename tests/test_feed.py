"""Feed jobs: reference SQL for the landed-history reports, and the Python
decoder for the triage-based summaries."""

import os

import pyarrow.parquet as pq
import pytest

from cardsentry.plans import feed
from cardsentry.plans.sql import sql_text

from helpers import duck, same_rows
from test_ingest import triage_status

SQL_JOBS = {
    "check_transaction_fields": feed.check_transaction_fields,
    "check_transaction_fields_basic": feed.check_transaction_fields_basic,
    "tag_transactions": feed.tag_transactions,
    "filter_feed_by_card": feed.filter_feed_by_card,
    "late_arrival_report": feed.late_arrival_report,
    "redelivery_report": feed.redelivery_report,
}


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = duck(root).execute(sql_text(name)).df()
    same_rows(SQL_JOBS[name](spark, root), expected)


def _python_triage(root):
    out = []
    for r in pq.read_table(os.path.join(root, "tx_messages.parquet")).to_pylist():
        status, o = triage_status(r["value"])
        out.append((r, status, o if status == "ok" else None))
    return out


def test_summaries_match_python(spark, sf001):
    rows = _python_triage(sf001)
    ok = [o for _, s, o in rows if s == "ok"]
    s = feed.ingest_summary(spark, sf001).collect()[0]
    assert s.received == len(rows)
    assert s.valid == len(ok)
    assert s.invalid == len(rows) - len(ok)
    assert s.anomalous == sum(1 for o in ok if o.get("injected_anomaly") is not None)
    a = feed.amount_summary(spark, sf001).collect()[0]
    amounts = [float(o["amount_pln"]) for o in ok]
    assert a.n == len(amounts) and a.amount_min == min(amounts) and a.amount_max == max(amounts)
    assert abs(a.amount_mean - sum(amounts) / len(amounts)) < 1e-9
    labels = {}
    for o in ok:
        if o.get("injected_anomaly") is not None:
            labels[o["injected_anomaly"]] = labels.get(o["injected_anomaly"], 0) + 1
    got = {r.label: (r.n, r.rank) for r in feed.label_counts(spark, sf001).collect()}
    order = sorted(labels.items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == {k: (n, i + 1) for i, (k, n) in enumerate(order)}


def test_card_filter_counts_only_as_received(spark, sf001):
    rows = _python_triage(sf001)
    s = feed.ingest_summary(spark, sf001, card="CARD-99").collect()[0]
    assert s.received == len(rows)
    assert s.valid == sum(1 for _, st, o in rows if st == "ok" and "CARD-99" in o["card_id"])
    assert s.valid <= feed.ingest_summary(spark, sf001).collect()[0].valid


def test_feed_rate_counts_bursts_once(spark, sf001):
    rows = _python_triage(sf001)
    r = feed.feed_rate(spark, sf001).collect()[0]
    assert r.messages == len(rows)
    ok = sorted([(m["partition"], m["offset"], o) for m, s, o in rows if s == "ok"], key=lambda x: (x[0], x[1]))
    prev, cont = {}, 0
    for _, _, o in ok:
        lab = o.get("injected_anomaly")
        if lab == "high_frequency" and prev.get(o["card_id"]) == "high_frequency":
            cont += 1
        prev[o["card_id"]] = lab
    assert r.draws == len(rows) - cont
    ts = [m["timestamp"] for m, _, _ in rows]
    assert abs(r.span_s - (max(ts) - min(ts)).total_seconds()) < 1e-6


def test_triage_keeps_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "q")
    t = feed.triage_transaction_payloads(spark, sf001, quarantine_path=out)
    rejected = t.filter("status <> 'ok'").count()
    assert spark.read.parquet(out).count() == rejected > 0


def test_inspector_hides_ok_and_shows_rejects(spark, sf001, tmp_path):
    shown = feed.inspect_transaction_feed(spark, sf001, out_path=str(tmp_path / "i"))
    tags = {r.tag for r in shown.select("tag").distinct().collect()}
    assert "OK" not in tags
    assert any(t.startswith("REJECT:") for t in tags)
    verbose = feed.inspect_transaction_feed(spark, sf001, verbose=True, out_path=str(tmp_path / "v"))
    assert verbose.count() == len(_python_triage(sf001))
    commits = spark.read.parquet(str(tmp_path / "v" / "commits")).count()
    assert commits == 6


def test_read_feed_from_offsets(spark, sf001):
    whole = feed.read_transaction_feed(spark, sf001)
    assert whole.count() == pq.read_metadata(os.path.join(sf001, "tx_messages.parquet")).num_rows
    part = feed.read_transaction_feed(spark, sf001, start={0: 10, 1: 5})
    assert part.filter("partition = 0 and offset < 10").count() == 0
    assert part.filter("partition = 2").count() == whole.filter("partition = 2").count()
