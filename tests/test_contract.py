"""The contract audits on invented messages, each with known violations."""

import datetime as dt
import json

from cardsentry.operators import contract
from cardsentry.sources.topics import MESSAGE_SCHEMA

UUID = "0b0e6f0a-1111-4222-8333-444455556666"
TRANSACTION = {
    "transaction_id": UUID, "card_id": "CARD-000001", "user_id": "USER-000001", "timestamp": "2026-03-02T10:00:00Z",
    "location": {"lat": 52.0, "lon": 21.0}, "amount_pln": 10.5, "remaining_limit_pln": 0, "merchant": "Shop",
}
ALERT = {
    "alert_id": UUID, "transaction_id": UUID, "card_id": "CARD-000001", "user_id": "USER-000001",
    "timestamp": "2026-03-02T10:00:00Z", "anomaly_kind": "structuring", "description": "d", "severity": 1,
    "transaction": TRANSACTION,
}


def _violations(spark, audit, payloads):
    values = [p if p is None or isinstance(p, bytes) else json.dumps(p).encode() for p in payloads]
    at = dt.datetime(2026, 3, 2)
    rows = [{"partition": 0, "offset": i, "key": None, "value": v, "timestamp": at} for i, v in enumerate(values)]
    found = [set() for _ in payloads]
    for r in audit(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect():
        assert (r.rule, r.field) not in found[r.offset]
        found[r.offset].add((r.rule, r.field))
    return found


def _without(message, *names):
    return {k: v for k, v in message.items() if k not in names}


def test_transaction_audit(spark):
    cases = [
        (TRANSACTION, set()),
        (TRANSACTION | {"injected_anomaly": "structuring"}, set()),
        (TRANSACTION | {"injected_anomaly": None}, {("type", "injected_anomaly")}),
        (None, {("not_json", None)}),
        (b"\xff{}", {("not_json", None)}),
        (b"[1]", {("not_json", None)}),
        (_without(TRANSACTION, "merchant", "location"), {("required", "merchant"), ("required", "location")}),
        (TRANSACTION | {"note": 1, "injected_anomaly": "other"}, {("extra_key", "note"), ("enum", "injected_anomaly")}),
        (TRANSACTION | {"amount_pln": "10", "user_id": None}, {("type", "amount_pln"), ("type", "user_id")}),
        (TRANSACTION | {"card_id": "CARD-1", "transaction_id": "x", "user_id": "USER-0000012", "merchant": "", "timestamp": "2026-03-02"},
         {("pattern", f) for f in ("card_id", "transaction_id", "user_id", "merchant", "timestamp")}),
        (TRANSACTION | {"amount_pln": 0, "remaining_limit_pln": -0.01}, {("range", "amount_pln"), ("range", "remaining_limit_pln")}),
    ]
    assert _violations(spark, contract.audit_transactions, [c for c, _ in cases]) == [e for _, e in cases]


def test_places_outside_the_globe_are_listed(spark):
    places = [{"lat": 90, "lon": -180}, {"lat": 90.1, "lon": 21}, {"lat": 1, "lon": -181, "alt": 3}]
    found = _violations(spark, contract.audit_transactions, [TRANSACTION | {"location": p} for p in places])
    assert [{rule for rule, _ in f} for f in found] == [set(), {"range"}, {"range", "extra_key"}]


def test_alert_audit(spark):
    cases = [
        (ALERT, set()),
        (b"", {("not_json", None)}),
        (_without(ALERT, "severity"), {("required", "severity")}),
        (ALERT | {"severity": 1.01, "anomaly_kind": "other", "note": 1},
         {("range", "severity"), ("enum", "anomaly_kind"), ("extra_key", "note")}),
        (ALERT | {"description": "", "alert_id": 5}, {("pattern", "description"), ("type", "alert_id")}),
        (ALERT | {"transaction": _without(TRANSACTION, "card_id")}, {("required", "transaction.card_id")}),
        (ALERT | {"transaction": TRANSACTION | {"card_id": "any", "more": 1}}, set()),
    ]
    assert _violations(spark, contract.audit_alerts, [c for c, _ in cases]) == [e for _, e in cases]
