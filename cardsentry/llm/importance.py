"""Importance resampling: choose the documents whose text is most like trusted text.

Two models count hashed words, word pairs and beginnings of words: one over texts that labels call good,
one over all documents. A document's log weight is the sum, over these parts, of the log ratio of their
frequencies under the two models; a part that few documents have says little, so its ratio stays near 1. Adding Gumbel noise to the log weights and taking the k largest
draws k documents without replacement in proportion to their weights.

The good texts are a bounded sample of the labelled rows; everything else covers all documents. The
noise follows from ``doc_id``, so reruns draw the same documents. Null and empty texts have weight 1 (log
weight 0), repeated rows are judged alike, and without labels all weights are 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import documents, saved
from cardsentry.llm.shingles import mix, word_hashes
from cardsentry.sources.tables import read_table

BUCKETS = 1 << 18
#: Good documents from which the target model is fitted, at most.
TARGET_DOCS = 20_000
#: Bytes that a beginning of a word has. Inflected and compound words share theirs.
BEGINNINGS = (4, 6, 8)
#: Occurrences, spread as in all documents, that the target model starts from.
PRIOR = 30.0
#: Rows around the last one drawn that are put in order, about.
BAND_ROWS = 100_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """The buckets of a text's words, pairs of neighbours and beginnings of words."""
    text = text or ""
    words = word_hashes(text)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    return (np.concatenate([word_hashes(text, BEGINNINGS), pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, good_ids: np.ndarray) -> np.ndarray:
    """For each bucket, log of its frequency in the good documents over that in all documents."""
    good = docs.sparkSession.sparkContext.broadcast(np.sort(good_ids))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            known = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), good.value)
            each = [ngram_buckets(t) for t in batch.column("text").to_pylist()]
            for i, some in enumerate(([x for x, k in zip(each, known, strict=True) if k], each)):
                if some:
                    counts[i] += np.bincount(np.concatenate(some), minlength=BUCKETS)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["bucket", "good", "every"])

    total = np.zeros((2, BUCKETS))
    parts = docs.select("doc_id", "text").mapInArrow(count, "bucket long, good long, every long")
    sums = parts.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("every").alias("every")).toPandas()
    total[:, sums["bucket"]] += sums[["good", "every"]].to_numpy().T
    if not total[0].any():
        return np.zeros(BUCKETS)
    good_share = total[0].sum() / total[1].sum()
    return np.log((total[0] + PRIOR * good_share) / ((total[1] + PRIOR) * good_share))


def importance_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight) of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(shared.value[ngram_buckets(t)].sum()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, log_weight double")


def gumbel_top_k(weighted: DataFrame, share: float) -> DataFrame:
    """``weighted`` with ``kept``, true for the given share of the rows, drawn by weight."""
    u = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) + 0.5) / F.lit(2.0**53)
    keyed = saved(weighted.withColumn("_key", F.col("log_weight") - F.log(-F.log(u))))
    n = keyed.count()
    k = round(share * n)
    if k in (0, n):
        return keyed.drop("_key").withColumn("kept", F.lit(k > 0))
    # all above a band around the k-th key are in; the band is narrowed until few rows are left to be put in order
    band, size, before, above = keyed, n, 2 * n + 1, 0
    while size > BAND_ROWS and size <= before / 2:
        at = 1 - (k - above) / size
        low, high = band.agg(F.percentile_approx("_key", [max(0.0, at - 1e-3), min(1.0, at + 1e-3)], 10_000)).first()[0]
        inside = F.col("_key").between(low, high)
        before, (size, above) = size, keyed.agg(F.count_if(inside), F.count_if(F.col("_key") > high)).first()
        band = keyed.where(inside)
    # repeated rows share their place, so many of them are one row here
    places = band.groupBy("_key", "doc_id").agg(F.count("*").alias("_rows"))
    reached = F.sum("_rows").over(Window.orderBy(F.desc("_key"), "doc_id"))
    last = places.withColumn("_rank", reached).where(F.col("_rank") >= k - above).orderBy("_rank").first()
    kept = (F.col("_key") > last["_key"]) | ((F.col("_key") == last["_key"]) & (F.col("doc_id") <= last["doc_id"]))
    return keyed.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_key")


def resample(docs: DataFrame, labels: DataFrame, target_docs: int = TARGET_DOCS) -> DataFrame:
    """(doc_id, log_weight, kept) of each document. As large a share is kept as the labels call good."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("double"))).first()[0]
    ids = labels.where(good).orderBy(F.xxhash64("doc_id")).limit(target_docs).select("doc_id").toPandas()["doc_id"]
    ratios = log_ratios(docs, ids.to_numpy(np.int64))
    return gumbel_top_k(importance_weights(docs, ratios), 1.0 if share is None else share)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log weight of every document, and whether the resampled corpus keeps it."""
    return resample(documents(spark, root), read_table(spark, root, "labels"))
