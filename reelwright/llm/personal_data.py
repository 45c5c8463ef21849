"""Detect PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is scanned as is, and again after a chain of transducers has normalised homoglyphs,
HTML character references, invisible characters, spelled-out digits and "at"/"dot" obfuscation.
Each transducer logs its edits so that matches can be mapped back to offsets in the original text.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelwright.llm.runtime import map_text_batches

PII_KINDS = ["email", "ip", "card", "phone"]
SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, is_disguised: BOOLEAN>>"
)

# Anchor matches to the start of a character run or the search position, so long runs are scanned only once.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, dashes and dots, keyed by the ASCII character they resemble.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТΤ",
    "v": "ν",
    "x": "хХΧ",
    "y": "уУΥ",
    "z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。｡",
}
# Soft hyphen, zero-width characters and directional marks.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# Marks that modify the preceding character: diacritics, variation selectors and the enclosing keycap.
COMBINING_MARKS = "\u0300-\u036f\ufe00-\ufe0f\u20e3"
# The digits from 0 to 9 in English, German, Spanish and French.
DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
]
DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Common words that are treated as digits only when they follow a spelled-out digit.
AMBIGUOUS_DIGITS = {"un": "1", "oh": "0"}
REPEAT_WORDS = {"double": 2, "triple": 3}

_DIGIT_NAME_PATTERN = "|".join(
    name for name in DIGIT_BY_NAME if name not in AMBIGUOUS_DIGITS
)
_AMBIGUOUS_DIGIT_PATTERN = "|".join(AMBIGUOUS_DIGITS)
_DOT_PATTERN = (
    r"(?: ?[\[({<] ?(?:dot|punkt|punto|point|\.) ?[\])}>] ?| dot | [_-]dot[_-] "
    # A dot between spaces also ends sentences in tokenized text, so match it only between digits or before a TLD.
    r"| \. (?:(?<=[0-9]...)(?=[0-9])|(?=(?:com|edu|gov|net|org)\b)))"
)
_AT_PATTERN = r"(?: ?[\[({<] ?(?:at|arroba|arobase|@) ?[\])}>] ?| @ | [_-]at[_-] |%40)"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}+"


class Span(NamedTuple):
    """A PII match covering the code point range from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    is_disguised: bool = False


class Edit(NamedTuple):
    """A replacement that maps the output range ``start:end`` to the input range ``source_start:source_end``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = [Edit(0, 0, 0, 0)]

        def replace_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


TRANSDUCERS = [
    Transducer(
        re.compile("&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|[a-z]{2,8});"),
        lambda match: html.unescape(match[0]).translate(_ascii_folding_table()),
    ),
    Transducer(re.compile(f"[{INVISIBLE_CHARS}{COMBINING_MARKS}]+"), lambda match: ""),
    Transducer(
        re.compile(
            rf"({'|'.join(REPEAT_WORDS)})[ -]({_DIGIT_NAME_PATTERN}|{_AMBIGUOUS_DIGIT_PATTERN})\b"
        ),
        lambda match: " ".join([match[2]] * REPEAT_WORDS[match[1]]),
    ),
    # Drop separators between spelled-out digits, so that "one nine two" becomes a single IP octet.
    Transducer(
        re.compile(
            rf"\b({_DIGIT_NAME_PATTERN})\b(?:[ ,-]{{1,2}}(?=(?:{_DIGIT_NAME_PATTERN}|{_AMBIGUOUS_DIGIT_PATTERN})\b))?"
        ),
        lambda match: DIGIT_BY_NAME[match[1]],
    ),
    Transducer(
        re.compile(
            rf"(?:{_AMBIGUOUS_DIGIT_PATTERN})(?<=[0-9]..)(?:[ -](?:{_AMBIGUOUS_DIGIT_PATTERN}))*\b(?: (?=[0-9]))?"
        ),
        lambda match: "".join(
            AMBIGUOUS_DIGITS[name]
            for name in re.findall(_AMBIGUOUS_DIGIT_PATTERN, match[0])
        ),
    ),
    Transducer(re.compile(r"plus(?<!\wplus) ?(?=[0-9])"), lambda match: "+"),
    # A bare "at" is common in English, so replace it only if a domain with an obfuscated dot follows and ends the address.
    Transducer(
        re.compile(
            rf"{_AT_PATTERN}| at (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}{_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}[a-z])"
            rf"(?!(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_DOT_PATTERN})){{1,8}}{_DOMAIN_LABEL_PATTERN}(?:@|{_AT_PATTERN}| at {_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}))"
        ),
        lambda match: "@",
    ),
    Transducer(re.compile(_DOT_PATTERN), lambda match: "."),
]


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return doc_id and PII ``spans`` for each (doc_id, text) row, with spans sorted by start, then ``PII_KINDS`` order.

    Plain spans are the leftmost non-overlapping matches of each kind and are always reported. A match that
    fails validation (IP: octets up to 255; card: 12 to 19 digits and the Luhn checksum; phone: 9 to 15 digits)
    is dropped, not retried. Spans found only after normalisation are added and flagged with ``is_disguised``.

    If ``redact`` is set, a ``text`` column is added with spans replaced by placeholders such as ``[EMAIL]``.
    Null texts are treated as empty. Rows are processed independently, so ids may be null or duplicated.
    Texts are read in full regardless of length, other columns are ignored, and empty input yields empty output.
    """

    def scan_batch(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            spans = find_spans(text)
            yield spans, _redact_spans(text, spans) if redact else None

    result_col = map_text_batches(
        docs.sparkSession, scan_batch, f"spans {SPANS_SCHEMA}, text STRING"
    )
    return docs.select("doc_id", result_col.alias("found")).select(
        "doc_id", "found.*" if redact else "found.spans"
    )


def find_spans(text: str) -> list[Span]:
    """Return the plain PII spans in a text, plus any additional spans found after normalisation."""
    spans = set(_match_identifiers(text))
    normalised = text.translate(_ascii_folding_table())
    edit_logs = []
    for transducer in TRANSDUCERS:
        normalised, edits = transducer.apply(normalised)
        edit_logs.append(edits)
    for kind, start, end, _ in _match_identifiers(normalised):
        for edits in reversed(edit_logs):
            start = _map_to_source_range(start, edits)[0]
            end = _map_to_source_range(end - 1, edits)[1]
        if Span(kind, start, end) not in spans:
            spans.add(Span(kind, start, end, is_disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _match_identifiers(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from (Span("email", *match.span()) for match in EMAIL.finditer(text))
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in (
            ("ip", IP, _is_ip),
            ("card", CARD, _is_card),
            ("phone", PHONE, _is_phone),
        ):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _map_to_source_range(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Map a character position in a transducer's output to the input range that produced it."""
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


@cache
def _ascii_folding_table() -> str:
    """Build a table mapping each code point to its lowercase ASCII equivalent, or to itself. Offsets are preserved."""
    ascii_by_homoglyph = {
        glyph: ascii_char
        for ascii_char, glyphs in HOMOGLYPHS.items()
        for glyph in glyphs
    }

    def fold_char(char: str) -> str:
        if char.isdecimal():
            return str(unicodedata.decimal(char))
        normalised = ascii_by_homoglyph.get(char) or unicodedata.normalize("NFKC", char)
        return (
            normalised.lower()
            if len(normalised) == 1 and normalised.isascii()
            else char
        )

    return "".join(fold_char(chr(code_point)) for code_point in range(0x20000))


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and labelled with the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
