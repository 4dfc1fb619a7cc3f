"""Personal data in texts, disguised forms included, at exact source offsets.

Plain e-mail addresses, IP addresses, card and phone numbers are matched in the text as it stands.
Transducers then rewrite a copy of the text: look-alike characters become ASCII, spelled digits
become digits, "at" and "dot" disguises become "@" and ".", and invisible characters go. Matches in
that copy are mapped back, piece by piece, to the source characters they stand for.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED_DIGITS = re.compile(r"[0-9][0-9]*+(?:\.[0-9]++)*+")
_DIGIT_PART = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and Turkish letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o",
    "р": "p", "ѕ": "s", "у": "y", "х": "x", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H",
    "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X",
    "ı": "i", "İ": "I", "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
SPELLED_DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}

# Soft hyphen, zero-width space, non-joiner and joiner, word joiner, byte-order mark.
_INVISIBLE = "".join(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))
_DIGIT_WORD = "(?:" + "|".join(SPELLED_DIGITS) + ")"
_DISGUISES = re.compile(
    r"(?P<at>[ ]{0,2}[\[({<][ ]{0,2}at[ ]{0,2}[\])}>][ ]{0,2}"
    r"|(?<=[a-z0-9])[ ]{1,2}at[ ]{1,2}(?=[a-z0-9-]{1,63}[ ]{0,2}[\[({<]?[ ]{0,2}\bdot\b))"
    r"|(?P<dot>[ ]{0,2}[\[({<][ ]{0,2}dot[ ]{0,2}[\])}>][ ]{0,2}"
    r"|(?<=[a-z0-9])[ ]{1,2}dot[ ]{1,2}(?=[a-z0-9]))"
    rf"|\b(?P<digit>{_DIGIT_WORD})\b(?:[ -]{{1,2}}(?={_DIGIT_WORD}\b))?"
    rf"|(?P<plus>\bplus[ ]{{1,2}}(?=[0-9]|{_DIGIT_WORD}\b))"
    rf"|(?P<nothing>[{_INVISIBLE}]+)", re.IGNORECASE)


_DOT_WORD = re.compile(r"dot(?<![a-z0-9]dot)(?![a-z0-9])")
_BRACKETED_AT = re.compile(r"at[ ]{0,2}[\])}>]")
# A spelled digit matters only next to another digit, at most a number's own separators away.
_SPELLED_IN_NUMBER = re.compile(rf"{_DIGIT_WORD}[ ().-]+(?:[0-9]|{_DIGIT_WORD})|[0-9][ ().-]+{_DIGIT_WORD}"
                                rf"|plus[ ]{{1,2}}(?:[0-9]|{_DIGIT_WORD})")
# The one look-alike among the characters of Western European texts.
_HARD_SPACE = chr(0xA0)


def _emails(text: str) -> Iterator[Span]:
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        taken = domain.end() if domain else at + 1
        if domain:
            yield start, taken
        at = text.find("@", taken)


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED_DIGITS.finditer(text):
        if run.group().count(".") < 3:
            continue
        parts = [part.span() for part in _DIGIT_PART.finditer(text, *run.span())]
        for first in range(0, len(parts) - 3, 4):
            values = [text[a:b].lstrip("0") for a, b in parts[first:first + 4]]
            if all(len(value) <= 3 and int(value or 0) <= 255 for value in values):
                yield parts[first][0], parts[first + 3][1]


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = found.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, found.group())) <= 15:
            yield found.span()


_MATCHERS: dict[str, Callable[[str], Iterator[Span]]] = dict(
    zip(KINDS, (_emails, _ips, _cards, _phones)))


@lru_cache(maxsize=1)
def _look_alike_table() -> dict[int, str]:
    """One ASCII character for each character that stands for it: foreign digits, full-width and
    mathematical forms, odd spaces and dashes, look-alike letters."""
    table = {ord(source): target for source, target in LOOK_ALIKES.items()}
    for code in range(0x80, 0x20000):
        character = chr(code)
        digit = unicodedata.decimal(character, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", character)
        if unicodedata.category(character) == "Pd":
            plain = "-"
        # Superscripts and letters with a function of their own in running text stay.
        if len(plain) == 1 and plain.isascii() and character not in "ªº¹²³":
            table[code] = plain
    return table


def _without_look_alikes(text: str) -> str:
    """``text`` in the same length, or ``text`` itself where nothing looks like something else."""
    if text.isascii():
        return text
    table = _look_alike_table()
    try:
        text.encode("latin-1")
        found = _HARD_SPACE in text
    except UnicodeEncodeError:
        found = not table.keys().isdisjoint(map(ord, text))
    return text.translate(table) if found else text


class _Rewritten:
    """A text after the transducers, with the way back to the source."""

    def __init__(self, text: str):
        pieces, self.starts, self.edits, done, length = [], [], [], 0, 0
        for found in _DISGUISES.finditer(text):
            kind = found.lastgroup
            new = (SPELLED_DIGITS[found["digit"].lower()] if kind == "digit"
                   else {"at": "@", "dot": ".", "plus": "+", "nothing": ""}[kind])
            pieces += text[done:found.start()], new
            length += found.start() - done
            self.starts.append(length)
            self.edits.append((length + len(new), found.start(), found.end()))
            length += len(new)
            done = found.end()
        self.text = "".join([*pieces, text[done:]])

    def source(self, start: int, end: int) -> Span:
        return self._character(start)[0], self._character(end - 1)[1]

    def _character(self, at: int) -> Span:
        edit = bisect_right(self.starts, at) - 1
        if edit < 0:
            return at, at + 1
        new_end, source_start, source_end = self.edits[edit]
        if at < new_end:
            return source_start, source_end
        return source_end + at - new_end, source_end + at - new_end + 1


def _may_be_disguised(text: str) -> bool:
    """Whether the transducers could uncover anything; cheap, as few texts hold disguises."""
    lower = text.lower()
    return bool(_DOT_WORD.search(lower) or _BRACKETED_AT.search(lower)
                or _SPELLED_IN_NUMBER.search(lower)
                or any(hidden in lower for hidden in _INVISIBLE))


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all personal data, by kind as in ``KINDS``, then start.

    Offsets count code points and ends are exclusive. Plain finds are the same whether or not disguises
    are looked for. A disguised find that meets plain ones of its kind counts only if it holds them and
    more, as the whole of a half-disguised address does. A disguised address must end in a word, as
    "at 5 dot 30" is a time.
    """
    plain = {kind: list(matcher(text)) for kind, matcher in _MATCHERS.items()}
    added: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    source = _without_look_alikes(text)
    if source is not text or _may_be_disguised(text):
        rewritten = _Rewritten(source)
        for kind, matcher in _MATCHERS.items():
            for found in matcher(rewritten.text):
                if kind == "email" and not rewritten.text[found[0]:found[1]].rpartition(".")[2].isalpha():
                    continue
                start, end = rewritten.source(*found)
                met = [(a, b) for a, b in plain[kind][max(0, bisect_right(plain[kind], (start, 0)) - 1):
                                                      bisect_right(plain[kind], (end, 0))] if start < b]
                if all(start <= a and b <= end and (a, b) != (start, end) for a, b in met):
                    added[kind].append((start, end))
    return [(kind, start, end, disguised) for kind in KINDS
            for (start, end), disguised in sorted([(span, False) for span in plain[kind]]
                                                  + [(span, True) for span in added[kind]])]


def redacted(text: str) -> str:
    """``text`` with every find replaced by its kind in angle brackets; overlapping finds are
    replaced as one, named for the first."""
    pieces, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in personal_spans(text)):
        if start >= done:
            pieces += text[done:start], f"<{kind}>"
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def _spans_of(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "disguised")
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("disguised", pa.bool_())])
    return pa.array([[dict(zip(names, found)) for found in personal_spans(text.as_py() or "")]
                     for text in texts], pa.list_(span))


def _redacted_texts(texts: pa.Array) -> pa.Array:
    return pa.array([None if text.as_py() is None else redacted(text.as_py()) for text in texts],
                    pa.string())


def find_personal_data(text: Column | str) -> Column:
    """Array of (kind, start, end, disguised) found in a text column; empty for NULL and empty texts."""
    found = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return F.arrow_udf(_spans_of, found)(text)


def redact_personal_data(text: Column | str) -> Column:
    """The text column with personal data replaced by its kind; NULL stays NULL."""
    return F.arrow_udf(_redacted_texts, "string")(text)


def _joined(spans: Column | str) -> Column:
    return F.array_join(F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans as ``kind:start:end`` text.

    ``base_sha256`` is the digest of the plain finds alone, so that it can be compared with a run
    that knows no disguises. Documents without finds have zero counts and empty texts.
    """
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", find_personal_data("text").alias("found"))
    kinds = F.transform("found", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    plain = F.filter("found", lambda s: ~s["disguised"])
    return found.select("doc_id", *counts, F.sha2(_joined(plain), 256).alias("base_sha256"),
                        _joined("found").alias("spans"))
