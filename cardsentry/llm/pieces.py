"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces of a vocabulary so that the sum of their log scores is the highest
(Viterbi). Pieces come from a SentencePiece model file. They are looked up in a double-array trie over
UTF-8 bytes, in which a space stands for the white-space marker of the pieces. Characters
without a piece become byte pieces, and so does the marker's own character where a text holds it,
so decoding gives back every text exactly.

No piece has a space after another character. Each run of spaces with the characters up to the next
space can therefore be encoded alone, and a batch of texts encodes its distinct runs only once,
all at the same time on arrays.

A null text has null tokens, an empty one none. Other columns pass through.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from cardsentry.llm.common import documents

MARKER = "▁"
#: What a character without a piece scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Bytes of distinct runs that are encoded at a time.
BATCH_BYTES = 1 << 18
_RUN = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` as bytes with spaces for markers, by id (empty for control pieces), their log scores, the
    ids of the 256 byte pieces, and the trie: from state s, byte c leads to base[s] + c if that
    entry's ``owner`` is s; ``ends`` has the id of the piece that ends there, or -1."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    ends: np.ndarray


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``owner`` and ``ends`` of a trie that maps keys to numbers."""
    tree: dict = {}
    for key, number in keys.items():
        node = tree
        for c in key:
            node = node.setdefault(c, {})
        node[-1] = number
    base, owner, ends = (np.full(1 << 12, x, np.int32) for x in (0, -1, -1))
    owner[0], free, waiting = 0, 256, [(0, tree)]
    for state, node in waiting:
        ends[state] = node.pop(-1, -1)
        if not node:
            continue
        codes = np.array(sorted(node))
        # the first place where all children fall on free entries, looked for in windows; a nearly full
        # window is never looked at again
        while (owner[free : free + 256] < 0).sum() < 32:
            free += 256
        look, at = free, None
        while at is None:
            if look + 1024 > len(owner):
                base, owner, ends = (np.append(x, np.full(len(x), v, np.int32)) for x, v in ((base, 0), (owner, -1), (ends, -1)))
            places = look + np.flatnonzero(owner[look : look + 256] < 0) - codes[0]
            fits = (owner[places[:, None] + codes] < 0).all(axis=1)
            at, look = (places[fits.argmax()] if fits.any() else None), look + 256
        base[state] = at
        owner[at + codes] = state
        waiting += [(at + c, child) for c, child in node.items()]
    return base, owner, ends


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model file. Byte-pair models number their pieces by rank and have no
    probabilities; their scores follow from the rank by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
    texts = [b"" if special[i] else model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores[np.array(special) == 0] == np.round(scores[np.array(special) == 0])).all():
        scores = -np.log1p(np.maximum(-scores, 0)) - np.log(np.log(len(scores)))
    by_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    return vocabulary(texts, scores, [by_byte[b] for b in range(256)])


def vocabulary(pieces: list[bytes], scores: np.ndarray, byte_ids: list[int]) -> Vocabulary:
    pieces = list(pieces)
    for i, p in enumerate(pieces):
        if b" " in p.lstrip(b" "):
            raise ValueError(f"piece {i} has a space after another character")
    trie = double_array({p: i for i, p in enumerate(pieces) if p})
    for b, i in enumerate(byte_ids):
        pieces[i] = bytes([b])
    return Vocabulary(pieces, np.asarray(scores, float), np.array(byte_ids), *trie)


def best_pieces(runs: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For byte strings, each of whole characters: the ids of their best pieces behind one another, and how
    many each has."""
    size = np.array([len(r) for r in runs])
    data = np.frombuffer(b"".join(runs), np.uint8).astype(np.int32)
    run_end = np.repeat(np.cumsum(size), size)
    run_start = run_end - np.repeat(size, size)
    begins = (data & 0xC0) != 0x80  # a character's first byte
    width = np.diff(np.append(np.flatnonzero(begins), len(data)))
    # walk the trie from all characters at once
    start = np.flatnonzero(begins)
    state, at = np.zeros(len(start), np.int32), start.copy()
    alone = np.zeros(len(data), bool)
    char_end = np.zeros(len(data), np.int64)
    char_end[start] = start + width
    found = []
    while len(start):
        step = v.base[state] + data[at]
        ok = (v.owner[step] == state) & (step > 0)
        start, state, at = start[ok], step[ok], at[ok] + 1
        hit = v.ends[state] >= 0
        found.append((start[hit], at[hit], v.ends[state[hit]]))
        alone[start[hit][at[hit] == char_end[start[hit]]]] = True
        more = at < run_end[start]
        start, state, at = start[more], state[more], at[more]
    unknown = np.flatnonzero(begins & ~alone)
    found.append((unknown, char_end[unknown], np.full(len(unknown), -1, np.int32)))
    a, b, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    score = np.where(piece >= 0, v.scores[piece], v.scores.min() - UNKNOWN_PENALTY)
    # best way to each place, for all runs at once, by distance from the run's start
    distance = b - run_start[a]
    order = np.lexsort((b, distance))
    a, b, piece, score, distance = (x[order] for x in (a, b, piece, score, distance))
    best = np.zeros(len(data) + 1)
    come = np.zeros(len(data) + 1, np.int64)
    best_at_end = np.zeros(len(data) + 1)
    cuts = np.flatnonzero(np.diff(distance, prepend=-1))
    for lo, hi in zip(cuts, np.append(cuts[1:], len(distance)), strict=True):
        # a run's start has the place number of the end before it, but always the sum 0
        before = np.where(a[lo:hi] == run_start[a[lo:hi]], 0.0, best_at_end[a[lo:hi]])
        total = before + score[lo:hi]
        first = np.flatnonzero(np.diff(b[lo:hi], prepend=-1))
        top = np.maximum.reduceat(total, first)
        is_top = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, hi - lo))))
        place, one = np.unique(b[lo:hi][is_top], return_index=True)
        best_at_end[place], come[place] = top, lo + is_top[one]
    # and back, all runs at once
    run = np.arange(len(runs))
    at = np.cumsum(size)
    run, at = run[size > 0], at[size > 0]
    used = []
    begin = np.cumsum(size) - size
    while len(run):
        way = come[at]
        used.append((run, way))
        at = a[way]
        more = at > begin[run]
        run, at = run[more], at[more]
    run, way = (np.concatenate(x) for x in zip(*used, strict=True))
    order = np.lexsort((a[way], run))
    run, way = run[order], way[order]
    # a character without a piece is as many byte pieces as it has bytes
    many = np.where(piece[way] >= 0, 1, b[way] - a[way])
    out = np.repeat(piece[way], many)
    place = np.repeat(a[way], many) + np.arange(len(out)) - np.repeat(np.cumsum(many) - many, many)
    out = np.where(out >= 0, out, v.byte_ids[data[np.minimum(place, len(data) - 1)]])
    return out.astype(np.int32), np.bincount(run, many, len(runs)).astype(np.int64)


def encode(texts: list[str | None], v: Vocabulary) -> pa.Array:
    """The piece ids of each text, as an Arrow list array. As usual for these models, a text is read
    with a space before it."""
    number: dict[str, int] = {}
    cut = [[number.setdefault(r, len(number)) for r in _RUN.findall(f" {t}")] if t else [] for t in texts]
    runs = [r.encode("utf-8", "replace") for r in number]
    ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    limits = np.flatnonzero(np.diff(np.cumsum([0, *map(len, runs)]) // BATCH_BYTES, prepend=-1))
    for lo, hi in zip(limits, np.append(limits[1:], len(runs)), strict=True):
        if lo < hi:
            i, c = best_pieces(runs[lo:hi], v)
            ids.append(i)
            counts.append(c)
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    starts = np.cumsum(counts) - counts
    offsets, values = [0], []
    for t, c in zip(texts, cut, strict=True):
        c = np.array(c, np.int64)
        n = counts[c]
        values.append(ids[np.arange(n.sum()) + np.repeat(starts[c] - (np.cumsum(n) - n), n)])
        offsets.append(offsets[-1] + len(values[-1]))
    offsets = pa.array(offsets, pa.int32(), mask=np.array([*(t is None for t in texts), False]))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *values])))


def decode(ids: list[int] | None, v: Vocabulary) -> str | None:
    """The text whose pieces these are; byte pieces that form no character become U+FFFD."""
    if ids is None:
        return None
    return b"".join([v.pieces[i] for i in ids])[1:].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, v: Vocabulary, checked: bool = False) -> DataFrame:
    """``docs`` with ``tokens``; if ``checked``, also whether decoding them gives the text back, ``restored``."""
    shared = docs.sparkSession.sparkContext.broadcast(v)
    fields = [f for f in docs.schema.fields if f.name not in ("tokens", "restored")]
    schema = StructType([*fields]).add("tokens", ArrayType(IntegerType()))
    schema = schema.add("restored", "boolean") if checked else schema
    kept = [f.name for f in fields]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = part.column("text").to_pylist()
                tokens = encode(texts, shared.value)
                columns = [*part.select(kept).columns, tokens]
                if checked:
                    columns.append(pa.array([decode(i.as_py(), shared.value) == t for i, t in zip(tokens, texts, strict=True)]))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(rows, schema)


def decode_tokens(encoded: DataFrame, v: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the texts of its ``tokens``."""
    shared = encoded.sparkSession.sparkContext.broadcast(v)
    return encoded.withColumn("decoded", F.udf(lambda ids: decode(ids, shared.value), StringType(), useArrow=True)("tokens"))


def model_file(folder: str | None = None) -> str:
    """The model in a folder of tokenizers, by default that which ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every document, their number, and whether they decode to its text."""
    docs = documents(spark, root).select("doc_id", "text")
    encoded = encode_texts(docs, load_vocabulary(model_file()), checked=True)
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "restored", "tokens")


def tokenize_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their tokens."""
    return encode_texts(docs, load_vocabulary(model_file()))
