"""Verdicts on web addresses: rules against a plain search, trees by their accuracy on addresses held out."""

import random

import pytest

from cardsentry.llm import url_trees
from cardsentry.llm.url_trees import UrlModel, fit_url_model, judge_urls, labelled_urls

ODD = [
    None, "", "no address", "http://", "https://EXAMPLE.org/en/17?x=/es/", "http://a.example.org/es/", "http://notexample.org/es/",
    "http://x.com/fr/1", "http://x.com/de/1", "http://x.com/en/1", "http://x.com?/de/", "http://com/de/a://b.org/", "ftp://x.org",
    "http://x.org/#top", "http://é.net/ü", "http://x.net/" + "a" * 100_000, "http://example.org/en/2", "http://.org/", "://org/",
]


def plain(url):
    """Host, path and rule, found by cutting the text."""
    _, sep, rest = (url or "").partition("://")
    if not sep:
        return "", "", None
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [h + p for _, h, p in url_trees.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def made_up_urls(n, seed):
    """Bad addresses are long, deep and full of digits; the hosts of both kinds are new ones each."""
    rng = random.Random(seed)
    word = lambda chars, k: "".join(rng.choices(chars, k=k))
    good = [(f"https://{word('abcde', 6)}.net/{word('abcdefgh', 5)}", 0) for _ in range(n)]
    return good + [(f"https://{word('x0123456789', 16)}.net/{word('0123', 4)}/{word('0123', 9)}?a={i}&b=2", 1) for i in range(n)]


def test_rules_equal_a_plain_search(spark):
    urls = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(ODD)], "page_id int, url string, more string, host string")
    got = judge_urls(urls, UrlModel(None)).orderBy("page_id").collect()
    verdicts = {h + p: v for v, h, p in url_trees.RULES} | {None: "allow"}
    assert [(r.host, r.path, r.rule, r.verdict, r.more) for r in got] == [(*plain(u), verdicts[plain(u)[2]], "kept") for u in ODD]


def test_trees_tell_held_out_addresses_apart(spark):
    model = fit_url_model(spark.createDataFrame([*made_up_urls(300, 1), (None, 1), ("http://x.net/", None)], "url string, bad int"))
    got = judge_urls(spark.createDataFrame([*made_up_urls(300, 2), (None, 0), ("", 0)], "url string, bad int"), model).collect()
    assert len(got) == 602
    right = sum((r.verdict == "block") == bool(r.bad) for r in got)
    assert right >= 0.97 * len(got)


def test_hosts_often_labelled_bad_are_blocked(spark):
    # alike in shape, so only the rates of their endings tell them apart
    rows = [(f"http://h{k}.example.net/en/{100 + i}", int(k >= 5)) for k in range(10) for i in range(40)]
    model = fit_url_model(spark.createDataFrame(rows, "url string, bad int"))
    new = spark.createDataFrame([(k, f"http://h{k}.example.net/en/{900 + k}") for k in range(10)], "k int, url string")
    assert all((r.verdict == "block") == (r.k >= 5) for r in judge_urls(new, model).collect())


@pytest.mark.parametrize("labels", [[], [("http://x.net/", 1)], [("http://x.net/", 0), ("http://y.net/", 0)]])
def test_without_two_kinds_of_labels_all_is_allowed(spark, labels):
    model = fit_url_model(spark.createDataFrame(labels, "url string, bad int"))
    assert [r.verdict for r in judge_urls(spark.createDataFrame([("http://x.net/",)], "url string"), model).collect()] == ["allow"]


def test_labels_come_from_texts_and_hosts(spark):
    pages = spark.createDataFrame([("http://a.net/en/1",), ("http://a.net/en/2",), ("http://www.best-casino.net/en/9",), ("http://a.net/en/9",), (None,)], "url string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    assert sorted((str(r.url), r.bad) for r in labelled_urls(pages, labels).collect() if r.bad is not None) == [
        ("http://a.net/en/1", 1), ("http://a.net/en/2", 0), ("http://www.best-casino.net/en/9", 1),
    ]
