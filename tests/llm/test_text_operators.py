"""Operators on texts against brute force, on small invented rows with odd ones among them."""

import hashlib
import random
import re
import textwrap
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsentry.llm import importance, jaccard_join, licences, personal_data, quality_rules
from cardsentry.llm.importance import resample
from cardsentry.llm.source_mix import fair_mix, mix_documents, shares

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ra se ti no pu".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies of one text, exact copies, a long one, and empty, blank and null ones."""
    rng = random.Random(5)
    base = sentence(rng, 120).split()
    texts = [None, "", "  \n\t", "one", "One", "a b c", sentence(rng, 4000), "x" * 50_000, "same words " * 30]
    for _ in range(40):
        words = list(base)
        words[rng.randrange(120)] = "changed" + rng.choice("abcdef")
        texts.append(" ".join(words))
    texts += [sentence(rng, 60)] * 5 + [sentence(rng, rng.randrange(3, 90)) for _ in range(40)]
    return [(i, t, None, rng.choice(["a", "b", "c", None]), None) for i, t in enumerate(texts)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return {(i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [2000, 7])
def test_jaccard_components_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    got = jaccard_join.similar_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == components(rows)


def test_texts_with_one_common_phrase_do_not_meet(spark, monkeypatch):
    """Made-up texts of which one in 300 holds a long phrase: a share too small to see in a few thousand of them."""
    monkeypatch.setattr(jaccard_join, "_join_at_places", lambda docs, sets, meetings: meetings)
    own = F.concat_ws(" ", *[F.concat(F.lit(f"w{k}"), "doc_id") for k in range(12)])
    phrase = F.when(F.col("doc_id") % 300 == 0, F.lit(" considerably longer words everybody repeats"))
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn("text", F.concat(own, F.coalesce(phrase, F.lit(""))))
    assert jaccard_join.similar_components(docs).count() == 0


def test_lists_are_merged_for_possible_partners_only(monkeypatch):
    merged = []
    monkeypatch.setattr(jaccard_join.heapq, "merge", lambda *lists: merged.extend(sum(lists, [])) or sorted(sum(lists, [])))
    hashes = jaccard_join.np.random.default_rng(3).integers(0, 2**63, (21, 100), "uint64")
    # all sets share half of their shingles; only the last two are similar
    sets = [jaccard_join.np.unique([*hashes[20, :50], *own[:50]]) for own in hashes[:20]]
    sets.append(jaccard_join.np.unique([*sets[19][:95], *hashes[20, 90:95]]))
    links, _ = jaccard_join.linked(jaccard_join.OccurrenceSearch(sets))
    assert [{*map(int, link)} for link in links] == [{19, 20}]
    assert set(merged) == {19} or set(merged) == {20}


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in jaccard_join.keep_first_of_group(spark, docs, "").collect()}
    assert kept == {i for i, _, root in components(rows) if i == root}


def test_rows_that_share_an_id_are_judged_each_for_itself(spark):
    rng = random.Random(7)
    a, b, c = (sentence(rng, 50) for _ in range(3))
    # two texts share id 5, and one of them is a copy; ids 7 and 8 repeat whole rows; id 9 has two near copies
    data = [(2, a), (5, a), (5, b), (7, c), (7, c), (8, ""), (8, ""), (9, "x " + (d := sentence(rng, 60))), (9, d), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in data], SCHEMA)
    kept = Counter((r.doc_id, r.text) for r in jaccard_join.keep_first_of_group(spark, docs, "").collect())
    near = [n for (i, _), n in kept.items() if i == 9]
    assert near == [1]
    assert {k: n for k, n in kept.items() if k[0] != 9} == {(2, a): 1, (5, b): 1, (7, c): 1, (8, ""): 1, (None, a): 2}


def test_quality_counts_equal_brute_force(spark, rows):
    def expected(text):
        text = text or ""
        w = words(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    odd = [(900, "a|b\na|b\n \n \na|b#", None, None, None), (901, "p q r s t p q r s t p q r s t", None, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    for r in quality_rules.base_counts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)


def test_order_of_rules_does_not_change_the_verdict(spark, rows):
    counted = quality_rules.base_counts(spark.createDataFrame(rows, SCHEMA))
    rules = quality_rules.default_rules()
    kept = [
        {r.doc_id for r in counted.where(quality_rules.rejected_by(some).isNull()).collect()} for some in (rules, rules[::-1])
    ]
    assert kept[0] == kept[1]


def test_a_few_insults_reject_short_texts_only(spark):
    rng = random.Random(4)
    # made up: the same few everyday insults in a short text and in one as long as a book
    few = " garbage dumb fool "
    data = [(1, sentence(rng, 100) + few), (2, sentence(rng, 20_000) + few + sentence(rng, 20_000)), (3, sentence(rng, 100))]
    judged = quality_rules.judge_quality(spark.createDataFrame(data, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {1: False, 2: True, 3: True}


@pytest.mark.parametrize(
    "text, found",
    [
        # made-up addresses and numbers
        ("a.b@c.example.org_x@y.z", ["email", "email"]),
        ("256.1.1.1 and 1.2.3.4.5", ["ip"]),
        ("4111 1111-1111 1111", ["card"]),
        ("+1 (555) 010-9999", ["phone"]),
        ("joe (at) mail [dot] example [dot] com", ["email"]),
        ("plus four nine one two three four five six seven eight", ["phone"]),
        ("jое@example.com", ["email"]),
        ("meet at noon dot", []),
        ("write to john at example.com", ["email"]),
        ("one phone, and write to john at example.com", ["email"]),
        ("jane.doe at example.com wrote this", ["email"]),
        ("one may look at example.com for more", []),
        ("read the article at example.com, one of many", []),
        ("in 2020 at example.com", []),
        ("+1 five five five 867 five three zero nine", ["phone"]),
        ("call plus 49 one seven zero 555 01 two three", ["phone"]),
        ("4111 1111 one one one one 1111", ["card"]),
        ("one or two of the 3 four-room flats, plus one at no 7", []),
        ("", []),
    ],
)
def test_personal_data_kinds(text, found):
    spans = personal_data.all_spans(text)[1]
    assert [k for _, _, k in spans] == found
    assert all(text[a:b].strip() for a, b, _ in spans)


def test_disguises_are_found_whatever_else_the_text_says():
    rng = random.Random(6)
    # made-up stretches of disguised addresses and numbers
    parts = "write to joe at example.com dot one two 7 seven plus + 49 (at) . - 555 123456 phone".split(" ")
    for _ in range(20_000):
        text = " ".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        alone = personal_data.all_spans(text)
        assert personal_data.all_spans(text + "\n; one dot two") == alone, text


def test_open_finds_equal_the_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a.@1+- 2(_9-.") for _ in range(rng.randint(1, 30)))
        expected = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(a, b) for a, b, k in personal_data.plain_spans(text) if k == "email"] == expected


def test_redaction_keeps_nulls_and_updates_lengths(spark):
    docs = spark.createDataFrame([(1, "to x@y.example now", "en", "s", 18), (2, None, None, None, None)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_chars) for r in personal_data.redact_documents(spark, docs, "").collect()}
    assert got == {1: ("to [EMAIL] now", 14), 2: (None, None)}


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(1)
    data = [(i, sentence(rng, rng.randrange(0, 40)), None, "abcd"[i % 4] if i % 9 else None, None) for i in range(3000)]
    docs = spark.createDataFrame(data, SCHEMA)
    first, again = fair_mix(docs).toPandas(), fair_mix(docs.repartition(5)).toPandas()
    assert first.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (first.taken <= 2 * first["size"]).all()
    for (target, _), taken in first.groupby(["target", "source_size"]).taken.sum().items():
        assert abs(taken - target) <= 100
    mixed = mix_documents(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() == first.copies.sum()


def test_shares_reshare_the_excess():
    assert shares([10, 100, 100], [5, 2, 1], 150) == [20.0, 2 * 130 / 3, 130 / 3]
    assert shares([0, 0], [1, 1], 0) == [0.0, 0.0]


def test_licence_texts_match_in_any_layout(spark):
    mine = "MIT Licence\n\nCopyright (c) 2020 Someone\n\n" + licences.MIT.upper().replace(",", " ,")
    data = [(1, mine), (2, "text\nlicensed under CC BY-NC 4.0"), (3, licences.MIT[:200]), (4, None)]
    got = licences.find_licences(spark.createDataFrame(data, "doc_id long, text string"), licences.known_digests(spark))
    assert {r.doc_id: (r.licence, r.stated) for r in got.collect()} == {
        1: ("MIT", []), 2: (None, ["CC-BY-NC-4.0"]), 3: (None, []), 4: (None, []),
    }


def licences_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.find_licences(docs, licences.known_digests(spark)).collect()
    return [r.licence for r in sorted(found, key=lambda r: r.doc_id)]


@pytest.mark.parametrize("notice", ["Copyright (c) 2020 Jane Doe", "Copyright Jane Doe", "(c) 2019-2021 Jane Doe. All rights reserved."])
def test_short_licences_match_with_any_line_breaks(spark, notice):
    texts = [f"{name} License\n\n{notice}\n\n{text}" for name, text in (("MIT", licences.MIT), ("ISC", licences.ISC))]
    layouts = [textwrap.fill(" ".join(t.split()), width) for t in texts for width in (*range(60, 82), 100_000)]
    usual = [t.replace("\n", " ").replace("AUTHORS OR COPYRIGHT", "AUTHORS OR\nCOPYRIGHT").replace("above copyright", "above\ncopyright") for t in texts]
    assert licences_of(spark, usual) == ["MIT", "ISC"]
    assert licences_of(spark, layouts) == ["MIT"] * 23 + ["ISC"] * 23


def test_long_licences_match_with_any_line_breaks(spark):
    known = [(r.licence, r.text) for r in licences.known_licences(spark).collect() if len(r.text) > 600]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= {n for n, _ in known}
    for width in (66, 79, 10_000_000):
        got = licences_of(spark, [textwrap.fill(" ".join(text.split()), width, break_on_hyphens=False) for _, text in known])
        assert [(n, g) for (n, _), g in zip(known, got, strict=True) if n != g] == []


def test_licences_can_come_from_a_table(spark):
    own = spark.createDataFrame([("House-1", "Use it, but be kind.")], "licence string, text string")
    docs = spark.createDataFrame([(1, "Copyright 2021 Us\nUse it,\nbut be kind")], "doc_id long, text string")
    assert licences.find_licences(docs, licences.known_digests(spark, own)).first().licence == "House-1"


def test_resampling_prefers_text_like_the_good_one(spark):
    rng = random.Random(2)
    data = [(i, " ".join(rng.choice(WORDS[:25] if i % 4 else WORDS[25:]) for _ in range(50))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(200)], "doc_id long, quality int, toxic int")
    got = resample(spark.createDataFrame(data, "doc_id long, text string"), labels).where("doc_id >= 200").toPandas()
    assert got[got.doc_id % 4 > 0].kept.mean() > 0.95 > 0.05 > got[got.doc_id % 4 == 0].kept.mean()


def test_toxic_words_are_learned_from_labels(spark):
    rng = random.Random(3)
    # made up: every fourth text has compounds of an invented insult, in forms that rarely repeat
    data = [
        (i, sentence(rng, 60) + (f" Grumblo{rng.choice(WORDS)}, grumblo{rng.choice(WORDS)}" if i % 4 == 0 else " grum"))
        for i in range(200)
    ]
    docs = spark.createDataFrame([*data, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(900, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    rules = quality_rules.all_rules(docs, labels)
    assert rules[-1].name == "toxic words"
    kept = quality_rules.judge_quality(docs, rules).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == {i for i in range(200) if i % 4}
    assert len(quality_rules.all_rules(docs, labels.limit(0))) == len(quality_rules.default_rules())


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert jaccard_join.similar_components(docs).count() == 0
    assert quality_rules.keep_good_documents(spark, docs, scratch).count() == 0
    assert mix_documents(spark, docs, "").count() == 0
    assert personal_data.personal_data_report(docs).count() == 0


def test_digest_of_no_finds_is_that_of_an_empty_text(spark):
    row = personal_data.personal_data_report(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest() and row.spans == ""


@pytest.mark.parametrize("terms", ["Commercial use is prohibited.", "You may not use it in weapons, nor sell it."])
def test_added_terms_make_another_licence(spark, terms):
    # made-up restrictions behind a copyright notice
    texts = [f"Copyright (c) 2020 Acme. {terms}\n{licences.MIT}", f"Copyright (c) 2020 Acme. {terms} {licences.MIT}", f"Copyright (c) 2020 Acme.\n{licences.MIT}"]
    assert licences_of(spark, texts) == [None, None, "MIT"]


def _digits_found(text, pattern, fits):
    """Leftmost matches of a plain pattern, of which those that fit count."""
    return [(m.start(), m.end()) for m in re.finditer(pattern, text) if fits(m[0], re.sub("[^0-9]", "", m[0]))]


def test_numbers_against_plain_patterns():
    """Invented strings of digits and separators, many of them almost an address or a number."""
    rng = random.Random(4)

    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
        return total % 10 == 0

    patterns = {
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    }
    found = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(["0", "1", "25", "4", "9", ".", " ", "-", "+", "(", "a"], [9, 9, 5, 9, 9, 4, 2, 2, 2, 1, 1], k=45))
        spans = personal_data.plain_spans(text)
        for kind, (pattern, fits) in patterns.items():
            expected = _digits_found(text, pattern, fits)
            assert [(a, b) for a, b, k in spans if k == kind] == expected, (text, kind)
            found[kind] += len(expected)
    assert min(found[k] for k in patterns) > 20
    assert personal_data.plain_spans("0" * 5000 + ".1.1.1") == [(0, 5006, "ip")]


def test_personal_data_in_very_long_texts_takes_linear_time():
    # made-up addresses
    began = time.perf_counter()
    assert personal_data.all_spans("one two" + " " * 1_000_000 + "x") == ([], [])
    open_ones, every = personal_data.all_spans("ann@example.org, bob (at) example (dot) org; " * 50_000)
    assert len(open_ones) == 50_000 and len(every) == 100_000
    assert all(a[1] <= b[0] for a, b in zip(every, every[1:]))
    assert time.perf_counter() - began < 30


@pytest.mark.parametrize("band_rows", [10, 100_000])
def test_rows_are_drawn_by_weight_and_noise(spark, monkeypatch, band_rows):
    monkeypatch.setattr(importance, "BAND_ROWS", band_rows)
    ids = F.when(F.col("id") < 9000, F.col("id")).otherwise(F.col("id") % 7)  # the last rows repeat a few ids
    rows = spark.range(10_000).select(ids.alias("doc_id")).withColumn("log_weight", F.col("doc_id") % 5 / 2)
    got = importance.gumbel_top_k(rows, 0.3)
    u = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) + 0.5) / F.lit(2.0**53)
    keyed = got.withColumn("key", F.col("log_weight") - F.log(-F.log(u))).toPandas()
    last = keyed["key"].sort_values(ascending=False).iloc[2999]
    assert (keyed.kept == (keyed["key"] >= last)).all() and 3000 <= keyed.kept.sum() < 3200
