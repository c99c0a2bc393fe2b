"""Landing the topic, and inspecting it run by run."""

import shutil

import pytest
from pyspark.sql import functions as F
from cardsentry.plans import feed
from cardsentry.sources.tables import read_table, table_path


def keys(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def catalog(spark, sf0001, tmp_path_factory):
    """The topic in three files."""
    root = str(tmp_path_factory.mktemp("topic"))
    read_table(spark, sf0001, "tx_messages").repartition(3).write.parquet(table_path(root, "tx_messages"))
    return root


def test_runs_of_the_inspector_go_on_from_the_last_commit(spark, catalog, scratch, monkeypatch):
    messages = read_table(spark, catalog, "tx_messages")
    first = feed.inspect_new_messages(messages.where("offset < 20"), scratch).collect()
    assert {r.run for r in first} == {1}
    # stopped before its commit: what it has shown is there, but the next run repeats it
    with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
        m.setattr(feed, "summary_columns", lambda *_: 1 / 0)
        feed.inspect_new_messages(messages, scratch)
    second = feed.inspect_new_messages(messages, scratch, verbose=True).collect()
    assert {r.run for r in second} == {2}
    ends = {r.partition: r.last_offset for r in first}
    assert all(r.first_offset > ends.get(r.partition, -1) for r in second)
    total = feed.ingest_summary(spark, catalog).first()
    for name in ("received", "valid", "invalid", "bad_fields", "anomalous"):
        assert sum(r[name] for r in first + second) == total[name], name
    shown = spark.read.parquet(f"{scratch}/messages").where(F.col("run") == 2)
    assert shown.count() == sum(r.received for r in second)
    assert feed.inspect_new_messages(messages, scratch).collect() == []
    assert feed.inspect_new_messages(messages.limit(0), f"{scratch}/none").collect() == []
