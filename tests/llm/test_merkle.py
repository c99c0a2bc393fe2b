"""Merkle manifests against a plain computation, on small invented rows."""

import hashlib
import zlib

import pytest

from cardsentry.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climbed(digests, place):
    """Top of a tree and the siblings of one leaf, level by level."""
    siblings = []
    while len(digests) > 1:
        run = place // 8 * 8
        siblings.append(("".join(digests[run:place]), "".join(digests[place + 1 : run + 8])))
        digests, place = [h(*digests[i : i + 8]) for i in range(0, len(digests), 8)], place // 8
    return digests[0], siblings


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = [climbed([leaf(r, r[1]) for r in trees[x]], 0)[0] for x in langs]
    out = []
    for i, lang in enumerate(langs):
        root, above = climbed(tops, i)
        for place, row in enumerate(trees[lang]):
            subroot, siblings = climbed([leaf(r, r[1]) for r in trees[lang]], place)
            text, node = row[1], leaf(row, row[1])
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                node = leaf(row, "".join(c.lower() if c.isascii() else c for c in text))
            for before, after in siblings + above:
                node = h(before, node, after)
            proof = h(*[b + a for b, a in siblings + above])
            out.append((row[0], leaf(row, row[1]), subroot, root, proof, node, node == root))
    return out


def some_rows(n):
    rows = [(i, f"Text É {i}" if i % 4 else "plain", "en" if i % 9 else "de", "s", i, 1, "x") for i in range(n)]
    odd = [(None, None, None, None, None, None, None), (3, "Twice", "fr", "s", 5, 1, "x"), (3, "Twice", "fr", "s", 5, 1, "x"), (3, "Other", "fr", None, 5, 1, "x")]
    return rows + odd + [(10_000 + i, "A" * 50_000, f"lang {i}", "", 0, 1, "x") for i in range(9)]


@pytest.mark.parametrize("rows", [some_rows(600), [(5, "One", "en", "s", 3, 1, "x")], [(5, "One", "en", "s", 3, 1, "x"), (6, None, "en", "s", 3, 1, "x")], []])
def test_proofs_equal_a_plain_computation(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = merkle.document_manifest(spark, scratch)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows), key=str)
