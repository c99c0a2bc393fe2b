"""Rule-based quality filtering as a short-circuit cascade.

Every rule rejects a document by a test on its text. What a rule costs and how many documents it
rejects differ widely, so both are measured on a bounded sample, and the rules then run in the
order of most rejections per second: a document that a cheap, selective rule rejects never reaches
the dear ones. The order changes the running time only; a document is kept exactly if no rule
rejects it. All tests are built-in column functions over the whole text.

A null text counts as empty. No rule divides by zero: an empty text passes the ratio rules and is
rejected by the base rule on word count. Rows that repeat are judged alike; further columns pass
through untouched.

Insults differ between languages, so beside a short English list there is a learned one: beginnings of words
that labelled toxic documents have and others do not. Without labels this rule rejects nothing.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import SPACE_CHARS, computed, documents, let, words
from cardsentry.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
#: Common insults, everyday words among them; a text with several different ones is rejected if they
#: are at least one in ``INSULTS_ONE_IN`` of its words.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "dickhead", "disgusting", "dumb", "fool", "garbage",
    "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
)
INSULTS_ONE_IN = 200


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a boolean column over a table with a ``text`` column."""

    name: str
    rejects: Column


def count_of(text: Column, char_class: str) -> Column:
    return F.regexp_count(text, F.lit(char_class))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE_CHARS))) > 0)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines_with_words(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def windows(hashes: Column, width: int = 5) -> Column:
    """A hash of every run of ``width`` words, from the words' hashes."""
    each = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])
    )
    return F.when(F.size(hashes) < width, F.array().cast("array<bigint>")).otherwise(each)


def words_in_repeats(hashes: Column, width: int = 5) -> Column:
    """Words inside windows that occur twice or more, from the hashes that ``windows`` gives.

    Only if some window repeats are the hashes sorted with their positions; equal neighbours are
    then the repeated windows, and the words they cover follow from the gaps between them."""
    placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    repeated = let(
        placed,
        lambda s: F.filter(
            s,
            lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"]),
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(width), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)


def beginnings(word: Column) -> list[Column]:
    """The first characters of a word, which its inflections and compounds share."""
    return [F.substring(word, 1, n) for n in (4, 6, 8)]


def toxic_beginnings(docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, max_terms: int = 1000) -> list[str]:
    """Beginnings of words that are typical of toxic documents: in at least four of them and one in 200, and at
    least 20 times as frequent among them as among the others.

    They are learned from at most ``max_docs`` labelled documents; the ``max_terms`` most frequent ones count."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    n_toxic, n_other = some.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    split = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("toxic", words(F.lower("text")).alias("w"))
    found = F.array_distinct(F.flatten(F.transform("w", lambda w: F.array(*beginnings(w)))))
    counts = split.select("toxic", F.explode(found).alias("term")).groupBy("term").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("other")
    )
    often = F.col("toxic") >= max(4.0, n_toxic / 200)
    typical = F.col("toxic") * n_other > 20 * (F.col("other") + 0.5) * n_toxic
    return [r.term for r in counts.where(often & typical).orderBy(F.desc("toxic"), "term").limit(max_terms).collect()]


def toxic_words(terms: Sequence[str]) -> Rule:
    """Rejects texts in which one word in a hundred begins with one of ``terms``."""
    hits = F.filter(words(F.lower("text")), lambda w: reduce(or_, [b.isin(list(terms)) for b in beginnings(w)]))
    return Rule("toxic words", 100 * F.size(hits) >= F.greatest(F.col("n_words"), F.lit(1)))


def default_rules() -> list[Rule]:
    """Rules in the manner of published web-corpus filters, over a table that ``base_counts`` made."""
    text, n_words, word_chars = F.col("text"), F.col("n_words"), F.col("word_chars")
    insults = F.regexp_extract_all(F.lower(text), F.lit(r"\b(" + "|".join(INSULTS) + r")\b"))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n_words),
        Rule("exclamations", count_of(text, "!") > 0.2 * n_words),
        Rule("capitals", count_of(text, r"\p{Lu}") > 0.5 * word_chars),
        Rule("duplicate lines", F.col("n_dup_lines") > 0.3 * F.size(lines_with_words(text))),
        Rule("word length", (word_chars < 2 * n_words) | (word_chars > 20 * n_words)),
        Rule("insults", let(insults, lambda i: (F.size(F.array_distinct(i)) >= 2) & (INSULTS_ONE_IN * F.size(i) >= n_words))),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejections per second, most first, as measured on about ``sample_rows`` rows.

    Rows are drawn where they are, and only those drawn are moved and counted. The sample stays in memory while
    each rule runs over it twice; the faster run counts."""
    drawn = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    sample = base_counts(drawn.repartition(docs.sparkSession.sparkContext.defaultParallelism)).cache()
    sample.count()
    gain = {}
    for rule in rules:
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            seconds.append(time.perf_counter() - began)
        gain[rule.name] = (rejected + 1) / min(seconds)
    sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def rejected_by(rules: Sequence[Rule]) -> Column:
    """The first rule in the given order that rejects the row, or null. A rule is only computed
    for rows that all rules before it let pass."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs``, null texts made empty, with the counts that the base rules use, and their verdict
    ``base_failed``: fewer than ten words, or over a fifth of them in repeated five-word windows.
    Columns of ``docs`` that have the names of these counts are replaced.

    Words, their hashes and the window hashes are each computed once per row."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [c for c in docs.columns if c not in [*names, "text", "base_failed", "kept"]]
    text = F.coalesce(F.col("text"), F.lit(""))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    split = computed(docs.select(*rest, text.alias("text")), _words=words(F.col("text")))
    hashed = computed(
        split,
        _hashes=F.transform("_words", lambda w: F.xxhash64(w)),
        n_words=F.size("_words").cast("long"),
        word_chars=F.length(F.array_join("_words", "")).cast("long"),
    ).drop("_words")
    placed = computed(hashed, _windows=windows(F.col("_hashes"))).drop("_hashes")
    counted = computed(
        placed,
        n_symbols=count_of(F.col("text"), SYMBOLS).cast("long"),
        n_dup_lines=duplicate_lines(F.col("text")).cast("long"),
        n_repeat_words=words_in_repeats(F.col("_windows")).cast("long"),
    )
    return counted.select(*rest, "text", *names, failed.alias("base_failed"))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """``base_counts`` of ``docs`` and ``kept``: false if a base rule or any other rule rejects the row."""
    counted = base_counts(docs)
    ordered = order_rules(docs, rules or default_rules(), sample_rows)
    return counted.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(rejected_by(ordered).isNull()))


def all_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """The default rules and the one on toxic words that ``labels`` teach."""
    terms = toxic_beginnings(docs, labels)
    return default_rules() + ([toxic_words(terms)] if terms else [])


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and verdict of every document."""
    docs = documents(spark, root).select("doc_id", "text")
    return judge_quality(docs, all_rules(docs, read_table(spark, root, "labels"))).drop("text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that no quality rule rejects, with all their columns."""
    rules = all_rules(docs, read_table(spark, root, "labels"))
    judged = judge_quality(docs.select(F.struct("*").alias("doc"), "text"), rules)
    return judged.where("kept").select("doc.*")
