"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also disguised ones.

Plain patterns find what is written openly. For the rest, a transducer rewrites the text and notes
where each rewritten stretch came from: look-alike letters and full-width forms become ASCII, spelled
digits become digits, and "(at)" or "name at host dot com" become an address. The same patterns
run over the rewritten text, and what they find is mapped back to positions in the source. Open
finds stay as they are; disguised ones are added where they overlap none.

Positions count code points, ends exclusive. A null text counts as empty and has no finds. Columns
other than ``doc_id`` and ``text`` are ignored by the report and pass through the redaction.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardsentry.llm.common import documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]  # start, end, kind

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match never begins inside a run of digits, so looking back saves trying each digit of long runs.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each @, so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, "email"
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """What is written openly, by start, then in the order of ``KINDS``."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                spans.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), m.end(), "card"))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                    spans.append((m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# --- disguised forms ------------------------------------------------------------------------------

#: Cyrillic and Greek letters that look like the Latin ones below them; full-width forms follow a rule.
_LOOKALIKES = str.maketrans(
    "аеорсухіѕјԁһкмтвАЕОРСУХІЅЈКМТВНαοΟΑΕΡΤΧΒΗΚΜΝΙ",
    "aeopcyxisjdhkmtbAEOPCYXISJKMTBHaoOAEPTXBHKMNI",
) | {0xFF01 + i: 0x21 + i for i in range(94)}
_FOREIGN = re.compile("[Α-ϿЀ-ԯ！-～]")

DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True)) | {"oh": "0"}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"\bplus[ -]+(?=[0-9]|{_WORD}\b)|\b{_WORD}\b", re.I)
_HOST = r"[A-Za-z0-9-]+(?:(?: dot |\.)[A-Za-z0-9-]+)*(?: dot |\.)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|pl)\b"
_AT_DOT = re.compile(
    rf"[(\[{{<]\s*(?P<at>at|@)\s*[)\]}}>]\s*|[(\[{{<]\s*(?:dot|\.)\s*[)\]}}>]\s*"
    rf"|(?<=[A-Za-z0-9]) (?P<bare>at) (?={_HOST})|(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9])",
    re.I,
)
#: Every text that has a disguise matches this. A spelled digit alone is none: no number has a single digit.
_CUE = re.compile(
    rf"[(\[{{<]\s*(?:at|@|dot|\.)\s*[)\]}}>]| dot | at (?={_HOST})"
    rf"|{_WORD}[ ().-]+(?:[0-9]|{_WORD})|[0-9][ ().-]+{_WORD}|plus[ -]+[0-9]",
    re.I,
)

_HERE = re.compile(_HOST, re.I)
_NAME = re.compile(r"[A-Za-z0-9_%+-]+(?:(?:\.| dot )[A-Za-z0-9_%+-]+)*$", re.I)
_JOINED = re.compile(r"[A-Za-z](?:\.| dot |[_+])[A-Za-z]", re.I)
_LETTERS = re.compile(r"[^\W\d_]+")
#: Words that announce an address.
_CONTACT = frozenset("address ask cc contact email forward mail message reach reply send write".split())
#: Words that stand before "at" in ordinary sentences and name nobody.
_NO_NAMES = frozenset(
    "a about again all also and anything are article articles available back be been blog book buy check click code contact "
    "data details docs documentation download downloads email everything feedback file files find form forum found free "
    "here him home hosted info information is it join list listed live located look looked looking looks mail me meet more "
    "news now office online or order out page pages people photos posted posts published questions read register report "
    "reports see shop site slides sold something start stay store story support team text that the them there this today up "
    "us version video videos visit was website were work worked working works write you".split()
)


def _stands_for_at_sign(text: str, start: int, host: re.Match) -> bool:
    """Whether the bare "at" from ``start`` to the host belongs to an address, by the words around it.

    It never does after a number or a word that names nobody. Else it does if the host has spelled dots or the
    name has joined parts, and with a plain word and host if they fill a line or follow a word like "write"."""
    before = text[max(0, start - 100) : start]
    name = _NAME.search(before)
    if not name or name[0].lower() in _NO_NAMES or not _LETTERS.search(name[0]):
        return False
    if " dot " in host[0].lower() or _JOINED.search(name[0]):
        return True
    sentence = re.split(r"[.!?\n]", before[: name.start()])[-1]
    alone = before[: name.start()].rstrip(" \t")[-1:] in ("", "\n", "<") and text[host.end() : host.end() + 1] in ("", "\n", ">")
    return alone or not _CONTACT.isdisjoint(_LETTERS.findall(sentence.lower())[-4:])


def _rewrites(text: str) -> Iterator[tuple[int, int, str]]:
    done = 0
    for m in _AT_DOT.finditer(text):
        start = m.start()
        if text[start] != " ":  # white space before a bracket belongs to it; looked at from here, each run is read once
            while start > done and text[start - 1].isspace():
                start -= 1
        done = m.end()
        if not m["bare"] or _stands_for_at_sign(text, start, _HERE.match(text, done)):
            yield start, done, "@" if m["at"] or m["bare"] else "."
    for m in _SPELLED.finditer(text):
        yield m.start(), m.end(), DIGIT_WORDS.get(m[0].lower(), "+")


def disguised_spans(text: str) -> list[Span]:
    """What the patterns find only after rewriting, at its place in the source."""
    foreign = bool(_FOREIGN.search(text))
    if not foreign and not _CUE.search(text):
        return []
    plain = text.translate(_LOOKALIKES) if foreign else text
    # stretches of the rewritten text: where each begins there, and what it stands for in the source
    out, places, sources, size, done = [], [], [], 0, 0
    for start, end, new in sorted(_rewrites(plain)):
        if start < done:
            continue
        for piece, a, b in ((plain[done:start], done, start), (new, start, end)):
            if piece:
                out.append(piece)
                places.append(size)
                sources.append((a, b, len(piece) == b - a))
                size += len(piece)
        done = end
    if not out and not foreign:
        return []
    out.append(plain[done:])
    places.append(size)
    sources.append((done, len(plain), True))

    def source(at: int, last: bool) -> int:
        i = bisect_right(places, at) - 1
        a, b, same = sources[i]
        return a + at - places[i] + last if same else (b if last else a)

    return [(source(a, False), source(b - 1, True), kind) for a, b, kind in plain_spans("".join(out))]


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The open finds, and these with the disguised ones that overlap none of them."""
    plain = plain_spans(text)
    spans = list(plain)
    starts, ends = [s[0] for s in plain], list(accumulate((s[1] for s in plain), max))
    taken = 0
    for start, end, kind in disguised_spans(text):
        before = bisect_left(starts, end)  # the open finds that begin before this one ends
        if start >= taken and (not before or ends[before - 1] <= start):
            spans.append((start, end, kind))
            taken = end
    return plain, sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            plain, spans = all_spans(text or "")
            row = {"doc_id": doc_id} | {f"n_{k}": sum(s[2] == k for s in plain) for k in KINDS}
            rows.append(row | {"base_sha256": hashlib.sha256(_written(plain).encode()).hexdigest(), "spans": _written(spans)})
        yield pa.RecordBatch.from_pylist(rows, schema=_REPORT)


_REPORT = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", *(f"n_{k}" for k in KINDS))] + [("base_sha256", pa.string()), ("spans", pa.string())]
)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """For each document the number of open finds of each kind, a digest of them, and all finds as
    ``kind:start:end``, joined by commas."""
    kinds = "".join(f"n_{k} long, " for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_report, f"doc_id long, {kinds}base_sha256 string, spans string")


def redact(text: str | None) -> str | None:
    """The text with each find replaced by its kind in brackets, such as ``[EMAIL]``."""
    if not text:
        return text
    out, done = [], 0
    for start, end, kind in all_spans(text)[1]:
        if end > done:
            out += [text[done : max(start, done)], f"[{kind.upper()}]"]
            done = end
    return "".join([*out, text[done:]])


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(documents(spark, root))


def redact_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with personal data replaced; ``n_chars`` follows the new text where it is a column."""
    hidden = F.udf(redact, StringType(), useArrow=True)
    out = docs.withColumn("text", hidden("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
