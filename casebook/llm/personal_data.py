"""Personal data in texts, plain or disguised: e-mail and IP addresses, card and phone numbers.

Plain finds are what the four patterns match.  For disguised ones the text passes through a
transducer that undoes look-alike letters, invisible characters, spelled digits and written
``at`` and ``dot``, and remembers where each piece came from.  The same patterns run on the
result, and what they find is mapped back to the characters of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
RESULT = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

# The patterns never start inside a run of digits or give digits back, which changes no match
# but keeps the time linear for texts that are mostly digits.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν", "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXoav"))
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DASHES = "\u2010\u2011\u2012\u2013\u2014\u2212"
# Digits from zero to nine as words.
DIGITS = {
    "en": "zero one two three four five six seven eight nine", "es": "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf", "de": "null eins zwei drei vier fünf sechs sieben acht neun"}
SPELLED = {word: str(n) for words in DIGITS.values() for n, word in enumerate(words.split())}

_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = rf"(?:\s+dot\s+|{_OPEN}(?:dot|\.){_CLOSE})"
_WORDS = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=\w)\s+at\s+(?=[\w-]+{_DOT}[\w-]))|(?P<dot>(?<=\w){_DOT}(?=\w))"
    rf"|(?P<plus>\bplus\s+(?=\w))|\b(?P<digit>{'|'.join(SPELLED)})\b", re.IGNORECASE)
# A disguised text holds one of these words or brackets, or a character beyond Latin letters.
# "Un" and "uno" are articles unless they stand beside another digit.
_SIGNS = {"dot", "plus", *SPELLED} - {"un", "uno"}
_ONES = re.compile(r"[0-9+][ ().-]*uno?\b|\buno?[ ().-]+(?:[0-9]|uno?\b)", re.IGNORECASE)
_BRACKETS = re.compile(r"[\[({<]\s*(?:at|@|\.)\s*[\])}>]", re.IGNORECASE)
_WORD = re.compile(r"\w+")
_FOREIGN = re.compile("[^\\x00-\u00ac\u00ae-\u024f]")


def _plain_character(c: str) -> str:
    if c in INVISIBLE:
        return ""
    if c in DASHES:
        return "-"
    plain = LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", c)
    return plain if len(plain) == 1 and plain.isascii() else c


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_finds(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything the patterns match, kinds numbered as in ``KINDS``."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Undisguised:
    """A text with its disguises undone, and the way back to its original positions."""

    def __init__(self, text: str):
        self.pieces, self.starts, self.sources, self.length = [], [], [], 0
        at = 0
        for m in _WORDS.finditer(text):
            self._copy(text, at, m.start())
            kind = m.lastgroup
            self._add({"at": "@", "dot": ".", "plus": "+"}.get(kind) or SPELLED[m[0].lower()], m.start(), m.end(), True)
            at = m.end()
        self._copy(text, at, len(text))
        self.text = "".join(self.pieces)

    def _add(self, piece: str, start: int, end: int, changed: bool) -> None:
        if piece:
            self.pieces.append(piece)
            self.starts.append(self.length)
            self.sources.append((start, end, changed))
            self.length += len(piece)

    def _copy(self, text: str, start: int, end: int) -> None:
        for m in _FOREIGN.finditer(text, start, end):
            if (plain := _plain_character(m[0])) != m[0]:
                self._add(text[start:m.start()], start, m.start(), False)
                self._add(plain, m.start(), m.end(), True)
                start = m.end()
        if start < end:
            self._add(text[start:end], start, end, False)

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Original span of a span of the result, and whether a disguise lies within."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (a, _, first_changed), (b, b_end, last_changed) = self.sources[first], self.sources[last]
        return (a if first_changed else a + start - self.starts[first], b_end if last_changed else b + end - self.starts[last],
                last > first or first_changed)


def _may_be_disguised(text: str) -> bool:
    if not _SIGNS.isdisjoint(_WORD.findall(text.lower())) or _BRACKETS.search(text) or _ONES.search(text):
        return True
    try:
        text.encode("latin-1")  # much faster than a search, and enough for most texts
    except UnicodeEncodeError:
        return _FOREIGN.search(text) is not None
    return INVISIBLE[0] in text


def find_personal_data(text: str | None) -> list[dict]:
    """All finds of a text by position.  A disguised one that overlaps a plain one of its kind is
    the same data and left out, unless it is the whole of an address of which the other is a part."""
    text = text or ""
    plain = plain_finds(text)
    found = [(*find, False) for find in plain]
    if _may_be_disguised(text):
        undone = Undisguised(text)
        for start, kind, end in plain_finds(undone.text):
            a, b, changed = undone.source(start, end)
            if changed and not any(k == kind and a < e and s < b and (kind or s <= a and b <= e) for s, k, e in plain):
                found.append((a, kind, b, True))
    return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in sorted(found)]


def personal_data(text: Column) -> Column:
    """Array of finds of a text column: ``kind``, ``start``, ``end`` (in characters, end exclusive) and
    ``disguised``.  NULL and empty texts have none."""

    @F.pandas_udf(RESULT)
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_personal_data(t) for t in texts])

    return of_batches(text)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of plain finds by kind, their checksum, and all spans."""
    written = lambda finds: F.array_join(F.transform(finds, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    found = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", personal_data(F.col("text")).alias("finds"))
    plain = F.filter("finds", lambda x: ~x.disguised)
    number = lambda kind: F.size(F.filter(plain, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("finds")).alias("spans"))
