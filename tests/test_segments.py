"""Jobs that carry values along a card's whole history give the same result when
busy cards are cut into segments as when every card is one piece."""

from cardsentry.config import DetectionConfig, HistoryConfig
from cardsentry.operators.sequence import SegmentConfig
from cardsentry.plans import detection, feed

TINY = SegmentConfig(hot_card_rows=20, segment_offsets=7)
SPLIT = HistoryConfig(hot_card_rows=50, segment_rows=20)


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_late_arrivals_across_segments(spark, sf001):
    whole = feed.late_arrival_report(spark, sf001)
    split = feed.late_arrival_report(spark, sf001, segments=TINY)
    assert whole.count() > 0
    assert _rows(split) == _rows(whole)


def test_feed_rate_across_segments(spark, sf001):
    assert _rows(feed.feed_rate(spark, sf001, segments=TINY)) == _rows(feed.feed_rate(spark, sf001))


def test_relative_frequency_across_segments(spark, sf001):
    low = DetectionConfig(relative_factor=1.0)
    whole = detection.relative_frequency_alerts(spark, sf001, cfg=low)
    split = detection.relative_frequency_alerts(spark, sf001, cfg=low, history_cfg=SPLIT)
    assert whole.count() > 100
    assert _rows(split) == _rows(whole)
