"""Personal data in whole texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Plainly written identifiers are found in the text as it stands. Disguised ones
are found in a normalised copy: transducers (rewrite rules that each read a
piece of the text and write its plain form) undo look-alike letters, spelled
digits and "at"/"dot" spellings. The normaliser records where every rewritten
piece began and ended, so a span found in the copy maps back to the characters
of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns

KINDS = ("email", "ip", "card", "phone")
SPANS = "spans array<struct<kind:string,start:int,end:int,plain:boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[0-9][0-9.\x20-]{6,}")  # every address or card number lies within one such stretch
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, and the Latin letters they stand for.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαοενιρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTYXIJSaoevipABEZHIKMNOPTYX"))
# Full-width forms of the printable ASCII characters.
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
# Mathematical letters and digits, which are styled forms of plain ones.
MATHEMATICAL = range(0x1D400, 0x1D800)
LOOK_ALIKES |= {chr(c): unicodedata.normalize("NFKC", chr(c)) for c in MATHEMATICAL}
_LETTERS = re.escape("".join(c for c in LOOK_ALIKES if ord(c) not in MATHEMATICAL)) + f"{chr(MATHEMATICAL[0])}-{chr(MATHEMATICAL[-1])}"
INVISIBLE = "­​‌‍⁠﻿"

# The digits 0 to 9 in the languages of the corpus.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_LABEL = r"[A-Za-z0-9-]+"

DISGUISES = re.compile(
    rf"""
    (?P<letter>[{_LETTERS}])
    | (?P<nothing>[{INVISIBLE}]+)
    | (?P<at>\x20?(?:\(at\)|\[at\]|\{{at\}}|<at>)\x20?|\x20at\x20(?={_LABEL}(?:\x20dot\x20{_LABEL})+\b))
    | (?P<dot>\x20?(?:\(dot\)|\[dot\]|\{{dot\}}|<dot>|\[\.\]|\(\.\))\x20?|(?<=[A-Za-z0-9])\x20dot\x20(?=[A-Za-z0-9]))
    | (?P<plus>\bplus\x20(?={_DIGIT}\b|[0-9]))
    | (?P<digits>\b{_DIGIT}(?:[\x20-]{_DIGIT})*\b)
    """,
    re.IGNORECASE | re.VERBOSE,
)
# Any disguise needs one of these characters or words, which are quick to look for.
ODD_CHARACTER = re.compile(f"[{_LETTERS}{INVISIBLE}]")
MARKS = ("(at)", "[at]", "{at}", "<at>", "dot)", "dot]", "dot}", "dot>", "[.]", "(.)", " dot ", "plus ")
# A spelled digit matters next to another digit, spelled or not, and in the domain of an e-mail address.
SPELLED = re.compile(rf"\b{_DIGIT}\b[\x20().-]+(?:[0-9]|{_DIGIT}\b)|[0-9][\x20().-]+{_DIGIT}\b|@[a-z0-9.-]*\b{_DIGIT}\b")
# An accented digit word cuts off a plain address that follows it.
ACCENTED = re.compile(rf"\b(?:{'|'.join(w for w in DIGIT_WORDS if not w.isascii())})\b[a-z0-9._%+-]*@")
_PLAIN = {"nothing": "", "at": "@", "dot": ".", "plus": "+"}


def passes_luhn(digits: str) -> bool:
    """True when the digits carry a valid Luhn check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses: from each ``@`` to the left as far as the local part goes, then its domain."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every plainly written identifier."""
    found = [(a, 0, b) for a, b in emails(text)]
    for stretch in NUMERIC.finditer(text):
        within = stretch.span()
        for m in IP.finditer(text, *within):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split("."))):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text, *within):
            if m.end() - m.start() >= 12:
                digits = m.group().replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return found


class Normalised:
    """A text with its disguises undone, and the way back to source positions."""

    def __init__(self, source: str):
        parts, copied, length = [], 0, 0
        self.at, self.source_start, self.source_end = [], [], []  # of each rewritten piece: where it lies in the copy and in the source
        self.ends = []
        for m in DISGUISES.finditer(source):
            piece = m.group()
            if m.lastgroup == "letter":
                plain = LOOK_ALIKES.get(piece, piece)
            elif m.lastgroup == "digits":
                plain = "".join(DIGIT_WORDS[w] for w in re.split(r"[\x20-]", piece.lower()))
            else:
                plain = _PLAIN[m.lastgroup]
            parts += [source[copied : m.start()], plain]
            length += m.start() - copied
            self.at.append(length)
            length += len(plain)
            self.ends.append(length)
            self.source_start.append(m.start())
            self.source_end.append(m.end())
            copied = m.end()
        self.text = "".join([*parts, source[copied:]])

    def source_span(self, start: int, end: int) -> tuple[int, int] | None:
        """The source characters behind ``text[start:end]``; None where no rewritten piece takes part."""
        first, last = bisect_right(self.ends, start), bisect_right(self.at, end - 1) - 1
        if first > last:
            return None
        a = self.source_start[first] if self.at[first] <= start else self.source_start[first] - (self.at[first] - start)
        b = self.source_end[last] if self.ends[last] >= end else self.source_end[last] + (end - self.ends[last])
        return a, b


def may_hide_something(text: str) -> bool:
    """False when no disguised identifier can occur in the text: the usual case, found out at little cost."""
    lower = text.lower()
    if not text.isascii() and (ODD_CHARACTER.search(text) or ACCENTED.search(lower)):
        return True
    if any(mark in lower for mark in MARKS):
        return True
    return SPELLED.search(lower) is not None


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """``(start, kind number, end, plainly written)`` of all identifiers, by start and kind.

    A disguised identifier is added only where no plain one of its kind lies,
    but for an e-mail address of which the plain one is just a part.
    """
    plain = identifiers(text)
    found = [(*span, True) for span in plain]
    if may_hide_something(text):
        copy = Normalised(text)
        for start, kind, end in identifiers(copy.text):
            span = copy.source_span(start, end)
            if span is None:
                continue
            over = [(a, b) for a, k, b in plain if k == kind and a < span[1] and span[0] < b]
            if not over or (kind == 0 and span not in over and all(span[0] <= a and b <= span[1] for a, b in over)):
                found.append((span[0], kind, span[1], False))
    return sorted(found)


def personal_data_spans(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``spans``: kind, start and end (code points, end exclusive) of every identifier in the whole text.

    ``plain`` tells identifiers written plainly from disguised ones. A null or
    empty text has no spans. An existing column ``spans`` is replaced.
    """
    names = pa.array(KINDS)
    kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

    def compute(texts):
        rows = [[{"kind": names[k].as_py(), "start": a, "end": b, "plain": p} for a, k, b, p in find_spans(t)] if t else [] for t in texts.to_pylist()]
        return [pa.array(rows, type=pa.list_(kind_type))]

    return add_columns(df, df.columns if keep is None else keep, [text], SPANS, compute)


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: identifiers of each kind, the list of their spans and a digest of the plainly written ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = personal_data_spans(docs, keep=["doc_id"])

    def is_kind(kind: str):
        return lambda k: k == kind

    return found.select(
        "doc_id",
        *[F.size(F.filter(F.col("spans")["kind"], is_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_joined(F.filter("spans", lambda s: s["plain"])), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
