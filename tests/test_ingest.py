"""Message decoders against a plain-Python decoder, over whole topic tables."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from cardsentry.operators.ingest import lenient_transactions, strict_alerts, triage_transactions

KINDS = {"large_amount", "impossible_travel", "high_frequency", "new_geography", "limit_exhaustion", "structuring"}
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def _no_constants(name):
    raise ValueError(name)


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def loads(text):
    return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_pairs)


def first_value(text):
    dec = json.JSONDecoder(parse_constant=_no_constants, object_pairs_hook=_pairs)
    obj, _ = dec.raw_decode(text.lstrip(" \t\r\n"))
    return obj


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    s = text.replace("Z", "+00:00")
    m = re.match(r"^(.*?)(\.\d+)?([+-]\d\d:\d\d)$", s)
    frac = (m.group(2) or ".0")[1:]
    try:
        base = dt.datetime.fromisoformat(m.group(1) + m.group(3))
    except ValueError:
        return None
    micros = int((frac + "000000")[:6])
    return (base + dt.timedelta(microseconds=micros)).astimezone(dt.timezone.utc).replace(tzinfo=None)


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def lenient_row(value):
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    try:
        o = first_value(text)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None

    def text_field(k):
        x = o.get(k)
        if x is None:
            return True, None
        if isinstance(x, bool):
            return True, "true" if x else "false"
        if isinstance(x, (str, int, float)):
            return True, x if isinstance(x, str) else None
        return False, None

    def num_field(d, k):
        x = d.get(k)
        if x is None:
            return True, 0.0
        if is_num(x):
            return True, float(x)
        if isinstance(x, str):
            try:
                return True, float(x)
            except ValueError:
                return False, None
        return False, None

    out = {}
    for k in ("transaction_id", "user_id", "merchant", "card_id", "injected_anomaly"):
        ok, val = text_field(k)
        if not ok:
            return None
        out[k] = val
    if o.get("card_id") is None:
        return None
    ts = instant(o.get("timestamp")) if isinstance(o.get("timestamp"), str) else None
    if ts is None:
        return None
    loc = o.get("location")
    if not isinstance(loc, dict) or set(loc) - {"lat", "lon"}:
        return None
    for k, d, kk in (("lat", loc, "lat"), ("lon", loc, "lon"), ("amount_pln", o, "amount_pln"),
                     ("remaining_limit_pln", o, "remaining_limit_pln")):
        ok, val = num_field(d, kk)
        if not ok:
            return None
        out[k] = val
    out["ts"] = ts
    return out


def strict_tx_ok(o):
    if not isinstance(o, dict):
        return False
    for k in ("transaction_id", "card_id", "user_id", "merchant", "timestamp"):
        if not isinstance(o.get(k), str):
            return False
    if instant(o["timestamp"]) is None or not UUID.match(o["transaction_id"]):
        return False
    loc = o.get("location")
    if not isinstance(loc, dict) or not is_num(loc.get("lat")) or not is_num(loc.get("lon")):
        return False
    if not is_num(o.get("amount_pln")) or not is_num(o.get("remaining_limit_pln")):
        return False
    lab = o.get("injected_anomaly")
    return lab is None or (isinstance(lab, str) and lab in KINDS)


def triage_status(value):
    if value is None:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        o = loads(text)
    except ValueError:
        return "parse_error", text
    return ("ok", o) if strict_tx_ok(o) else ("parse_error", text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tx_root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_lenient_matches_python_decoder(spark, tx_root):
    t = pq.read_table(os.path.join(tx_root, "tx_messages.parquet")).to_pylist()
    got = lenient_transactions(spark.read.parquet(os.path.join(tx_root, "tx_messages.parquet")))
    got = {(r.partition, r.offset): r for r in got.collect()}
    want = {}
    for r in t:
        d = lenient_row(r["value"])
        if d is not None:
            want[(r["partition"], r["offset"])] = d
    assert set(got) == set(want)
    assert len(want) > 0
    for key, d in want.items():
        g = got[key]
        assert g.card_id is not None
        for k in ("lat", "lon", "amount_pln", "remaining_limit_pln"):
            a, b = getattr(g, k), d[k]
            assert (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12), (key, k, a, b)
        assert g.ts.replace(tzinfo=None) == d["ts"], key
        epoch_us = (d["ts"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert g.ts_ms == epoch_us // 1000, key
        for k in ("transaction_id", "user_id", "merchant", "card_id", "injected_anomaly"):
            if d[k] is not None:
                assert getattr(g, k) == d[k], (key, k)


def test_triage_matches_python_decoder(spark, tx_root):
    t = pq.read_table(os.path.join(tx_root, "tx_messages.parquet")).to_pylist()
    got = triage_transactions(spark.read.parquet(os.path.join(tx_root, "tx_messages.parquet")))
    got = {(r.partition, r.offset): r for r in got.collect()}
    assert len(got) == len(t)
    statuses = set()
    for r in t:
        status, o = triage_status(r["value"])
        g = got[(r["partition"], r["offset"])]
        statuses.add(status)
        assert g.status == status, (r["partition"], r["offset"], r["value"][:120], g.status, status)
        if status == "ok":
            assert g.card_id == o["card_id"] and g.amount_pln == float(o["amount_pln"])
            assert g.ts.replace(tzinfo=None) == instant(o["timestamp"])
            assert g.preview is None
        elif status == "parse_error":
            assert g.preview == o[:200]
            assert g.card_id is None
    assert {"ok", "parse_error"} <= statuses


def test_strict_alerts_match_python_decoder(spark, tx_root):
    path = os.path.join(tx_root, "alert_messages.parquet")
    t = pq.read_table(path).to_pylist()
    got = {(r.partition, r.offset): r for r in strict_alerts(spark.read.parquet(path)).collect()}
    want = {}
    for r in t:
        v = r["value"]
        if v is None:
            continue
        try:
            o = loads(v.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(o, dict):
            continue
        if not all(isinstance(o.get(k), str) for k in ("alert_id", "transaction_id", "card_id", "user_id", "description", "timestamp", "anomaly_kind")):
            continue
        if instant(o["timestamp"]) is None or o["anomaly_kind"] not in KINDS or not is_num(o.get("severity")):
            continue
        if not strict_tx_ok(o.get("transaction")):
            continue
        want[(r["partition"], r["offset"])] = o
    assert set(got) == set(want)
    assert len(want) > 0
    for key, o in want.items():
        g = got[key]
        assert g.alert_id == o["alert_id"] and g.severity == float(o["severity"])
        assert g.tx_merchant == o["transaction"]["merchant"]


def test_trailing_text_and_wrappers(spark):
    # made-up payloads for the test, each probing one way text can follow an object
    good = '{"transaction_id":"6c8fd4ef-7613-445d-9965-245ef57a326d","card_id":"CARD-000017","user_id":"USER-000011","timestamp":"2026-03-02T00:13:25.226000+00:00","location":{"lat":41.7,"lon":-87.6},"amount_pln":11.57,"remaining_limit_pln":988.43,"merchant":"Northgate Fuel"}'
    cases = [good, good + "  \n", good + "]", good + "}", good + ",", good + " {}", good + ",0]", " " + good]
    raw = spark.createDataFrame(
        [(bytearray(c.encode()), 0, i) for i, c in enumerate(cases)], "value binary, partition int, offset long"
    )
    got = {r.offset: r.status for r in triage_transactions(raw).collect()}
    assert got == {0: "ok", 1: "ok", 2: "parse_error", 3: "parse_error", 4: "parse_error", 5: "parse_error",
                   6: "parse_error", 7: "ok"}
    lenient = {r.offset for r in lenient_transactions(raw).collect()}
    assert lenient == set(range(len(cases)))
