"""The six rules on both sides of each threshold, on made-up cards (one card per case).

Rows are one hour apart at Warsaw unless a case says otherwise; each case states
the result of the named rule only.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from cardsentry.config import DetectionConfig
from cardsentry.operators import rules
from cardsentry.operators.history import card_history

WARSAW = (52.237049, 21.017532)
TOKYO = (35.6762, 139.6503)
PARIS = (48.85, 2.35)
CHICAGO = (41.88, -87.63)
SAO_PAULO = (-23.55, -46.63)
T0 = dt.datetime(2026, 3, 3, 0, 0, 0)
HOUR = 3_600_000


def _amounts(values, gap_ms=HOUR):
    return [dict(ms=i * gap_ms, amount=v) for i, v in enumerate(values)]


def _places(points, gap_ms=HOUR):
    return [dict(ms=i * gap_ms, at=p) for i, p in enumerate(points)]


# (name, rule, rows, expected [(row index, severity)]) -- made-up cards for the test
CASES = [
    ("z_at_three", "large_amount", _amounts([90, 110, 90, 110, 90, 110, 130]), [(6, 0.3)]),
    ("z_just_under", "large_amount", _amounts([90, 110, 90, 110, 90, 110, 129.99]), []),
    ("z_far_over", "large_amount", _amounts([90, 110, 90, 110, 90, 110, 530]), [(6, 1.0)]),
    ("short_history", "large_amount", _amounts([90, 110, 90, 110, 9000]), []),
    ("under_min_amount", "large_amount", _amounts([9, 11, 9, 11, 9, 11, 99.99]), []),
    ("at_min_amount", "large_amount", _amounts([9, 11, 9, 11, 9, 11, 100]), [(6, 1.0)]),
    ("zero_deviation", "large_amount", _amounts([100] * 5 + [9000]), []),
    ("old_spike_left", "large_amount", _amounts([9000] + [90, 110] * 15 + [130]), [(31, 0.3)]),
    ("eleven_in_a_minute", "high_frequency", _amounts([10] * 11, gap_ms=6000), [(10, 0.1)]),
    ("eleven_spread_out", "high_frequency", _amounts([10] * 11, gap_ms=6001), []),
    ("twelve_at_once", "high_frequency", _amounts([10] * 12, gap_ms=0), [(10, 0.1), (11, 0.2)]),
    ("ratio_at_edge", "limit_exhaustion", [dict(ms=0, amount=950, remaining=50)], [(0, 0.0)]),
    ("ratio_full", "limit_exhaustion", [dict(ms=0, amount=100, remaining=0)], [(0, 1.0)]),
    ("ratio_under", "limit_exhaustion", [dict(ms=0, amount=949.99, remaining=50.01)], []),
    ("full_but_small", "limit_exhaustion", [dict(ms=0, amount=99.99, remaining=0)], []),
    ("nothing_spent", "limit_exhaustion", [dict(ms=0, amount=0, remaining=0)], []),
    ("under_thresholds", "structuring", _amounts([450, 975, 4999]), [(0, 0.0), (1, 0.5), (2, 0.98)]),
    ("outside_margins", "structuring", _amounts([449.99, 500, 1000, 5000]), []),
    ("four_regions", "new_geography", _places([WARSAW, PARIS, CHICAGO, TOKYO, WARSAW]),
     [(1, 0.5), (2, 0.7), (3, 0.9)]),
    ("unknown_first", "new_geography", _places([SAO_PAULO, WARSAW]), []),
    ("box_overlap", "new_geography", _places([WARSAW, (50.0, 14.5)]), []),
    ("there_and_back", "impossible_travel", _places([WARSAW, TOKYO, WARSAW]), [(2, None)]),
    ("into_unknown", "impossible_travel", _places([WARSAW, SAO_PAULO]), [(1, None)]),
    ("fast_hop", "impossible_travel", [dict(ms=0, at=(50.0, 20.0)), dict(ms=60000, at=(53.0, 20.0))],
     [(1, 0.5740)]),
    ("hop_too_soon", "impossible_travel", [dict(ms=0, at=(50.0, 20.0)), dict(ms=59999, at=(53.0, 20.0))], []),
    ("hop_same_time", "impossible_travel", [dict(ms=0, at=(50.0, 20.0)), dict(ms=0, at=(53.0, 20.0))], []),
    ("hop_too_short", "impossible_travel", [dict(ms=0, at=(50.0, 20.0)), dict(ms=60000, at=(52.0, 20.0))], []),
]


def _rows():
    out = []
    for case_no, (name, _, rows, _) in enumerate(CASES):
        for i, r in enumerate(rows):
            lat, lon = r.get("at", WARSAW)
            out.append(
                (
                    f"tx-{name}-{i}", f"CARD-{case_no:06d}", "USER-000001", T0 + dt.timedelta(milliseconds=r["ms"]),
                    (float(lat), float(lon)), float(r.get("amount", 20.0)), float(r.get("remaining", 10000.0)),
                    "Shop", None, 0, case_no * 1000 + i,
                )
            )
    return out


@pytest.fixture(scope="module")
def hits(spark):
    df = spark.createDataFrame(
        _rows(),
        "transaction_id string, card_id string, user_id string, timestamp timestamp, "
        "location struct<lat:double,lon:double>, amount_pln double, remaining_limit_pln double, "
        "merchant string, injected_anomaly string, src_partition int, src_offset long",
    )
    found = rules.all_hits(card_history(df), DetectionConfig()).collect()
    return {(r.card_id, r.anomaly_kind, r.src_offset % 1000): r.severity for r in found}


@pytest.mark.parametrize("case_no", range(len(CASES)), ids=[c[0] for c in CASES])
def test_boundary(hits, case_no):
    _, rule, _, expected = CASES[case_no]
    card = f"CARD-{case_no:06d}"
    got = sorted((i, sev) for (c, kind, i), sev in hits.items() if c == card and kind == rule)
    assert [i for i, _ in got] == [i for i, _ in expected]
    for (_, sev), (_, want) in zip(got, expected):
        assert 0.0 <= sev <= 1.0
        if want is not None:
            assert sev == pytest.approx(want, abs=5e-5)


class _State:
    """A stand-in for the per-card state handle of a streaming group."""

    hasTimedOut = False

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value
