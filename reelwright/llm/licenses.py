"""Detect short license notices with fuzzy matching, tolerating misspelled or corrupted text.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every occurrence
contains at least one seed exactly. A single Aho-Corasick pass finds the seeds of all notices, and only
a small window around each seed is verified with the ``regex`` library's fuzzy matching.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from reelwright.llm.runtime import map_text_batches

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_WORD_TRANSLATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

SCAN_RESULT_SCHEMA = (
    "n_words BIGINT, notices ARRAY<STRUCT<first_word: BIGINT, last_word: BIGINT, start: INT, end: INT,"
    " label: STRING, is_name: BOOLEAN, edits: INT, similarity: DOUBLE>>"
)


class Notice(NamedTuple):
    """A phrase that identifies a license. The ``intact`` substring must match exactly, to rule out similar phrases."""

    label: str
    text: str
    max_edits: int = 0
    intact: str = ""
    is_name: bool = False


# Creative Commons license codes and the full spellings of their terms.
CREATIVE_COMMONS_CODES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CREATIVE_COMMONS_TERMS = {
    "by": ["Attribution"],
    "nc": ["NonCommercial"],
    "nd": ["NoDerivs", "NoDerivatives"],
    "sa": ["ShareAlike"],
}
# The other labels that are prefixes of SPDX license identifiers.
SPDX_LABELS = (
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "epl",
    "gfdl",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)


def _creative_commons_notices(code: str) -> Iterator[Notice]:
    label = f"cc-{code}"
    yield Notice(label, f"under {label}", 1, label)
    yield Notice(label, f"SPDX-License-Identifier: {label}")
    # "cc by" also occurs in ordinary English, so require a version number.
    yield (
        Notice(label, f"{label} 4.0", 1, label)
        if code == "by"
        else Notice(label, label)
    )
    for terms in product(*map(CREATIVE_COMMONS_TERMS.get, code.split("-"))):
        yield Notice(label, f"Creative Commons {'-'.join(terms)}", 1 + len(terms))


# License names, followed by the standard wording of their notices.
NOTICES = (
    Notice("mit", "MIT License", is_name=True),
    Notice("apache", "Apache License", is_name=True),
    Notice("gpl", "General Public License", is_name=True),
    Notice("mit", "under the MIT License", 1, "MIT"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person", 4),
    Notice("apache", "under the Apache License", 2),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("gpl", "GNU General Public License", 2),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "under the BSD License", 1, "BSD"),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice(
        "isc", "Permission to use, copy, modify, and/or distribute this software", 4
    ),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    Notice("cc0", "CC0 1.0 Universal", 1, "CC0"),
    Notice("busl", "Business Source License", 2),
    Notice("proprietary", "All rights reserved", 2, "rights"),
    *(Notice(label, f"SPDX-License-Identifier: {label}") for label in SPDX_LABELS),
    *(
        notice
        for code in CREATIVE_COMMONS_CODES
        for notice in _creative_commons_notices(code)
    ),
)


class _NoticeMatch(NamedTuple):
    """A matched notice and its span in the normalised text, from the preceding space to the following space."""

    start: int
    end: int
    edits: int
    notice: Notice


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each (doc_id, text) row, returning doc_id, n_words and the matched ``notices`` in text order.

    Matching ignores ASCII case, punctuation and whitespace, and matches start and end on word boundaries.
    Each match has zero-based word indices, code point offsets (end exclusive), a label, an edit count
    and a similarity from 0 to 1. Every occurrence of a license name is reported. When other notices
    overlap, the one with the most unedited characters is kept; ties are broken by position, then label.

    Null text is treated as empty. Rows are scanned independently, so ids may be null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    normalised = tuple(
        notice._replace(text=_plain(notice.text), intact=_plain(notice.intact))
        for notice in notices
    )
    if not normalised or any(
        len(notice.text) <= notice.max_edits for notice in normalised
    ):
        raise ValueError(
            "Give at least one notice, each with more characters than edits."
        )
    result = map_text_batches(
        docs.sparkSession,
        lambda texts: [_scan(text, normalised) for text in texts.to_pylist()],
        SCAN_RESULT_SCHEMA,
    )
    return docs.select("doc_id", result.alias("found")).select("doc_id", "found.*")


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


def _plain(text: str) -> str:
    return b" ".join(_tokenize(text)).decode()


def _scan(text: str, notices: tuple[Notice, ...]) -> tuple[int, list[tuple]]:
    words = _tokenize(text)
    matches = _remove_overlaps(
        set(_find_matches(f" {b' '.join(words).decode()} ", notices))
    )
    if not matches:
        return len(words), []
    spans = [word.span() for word in WORD.finditer(text)]
    space_offsets = list(
        accumulate((end - start + 1 for start, end in spans), initial=0)
    )
    results = []
    for start, end, edits, notice in matches:
        first_word = bisect_left(space_offsets, start)
        last_word = bisect_left(space_offsets, end) - 1
        match_fields = notice.label, notice.is_name, edits, 1 - edits / len(notice.text)
        results.append(
            (
                first_word,
                last_word,
                spans[first_word][0],
                spans[last_word][1],
                *match_fields,
            )
        )
    return len(words), sorted(results)


def _find_matches(text: str, notices: tuple[Notice, ...]) -> Iterator[_NoticeMatch]:
    """Verify the candidate position from each seed hit, yielding the match with the fewest edits."""
    candidates = {
        (notice, end - seed_end)
        for end, seeds in _build_seed_automaton(notices).iter(text)
        for notice, seed_end in seeds
    }
    for notice, start in candidates:
        margin = notice.max_edits + 1
        offset = max(start - margin, 0)
        window = text[offset : start + len(notice.text) + margin]
        for edits in range(notice.max_edits + 1):
            match = _compile_fuzzy_pattern(notice.text, edits).search(window)
            if match and notice.intact in match.group():
                yield _NoticeMatch(
                    offset + match.start(), offset + match.end() - 1, edits, notice
                )
                break


def _remove_overlaps(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    selected, covered_offsets = [], set()
    for match in sorted(
        matches, key=lambda match: (match.edits - len(match.notice.text), match)
    ):
        if match.notice.is_name:
            selected.append(match)
        elif covered_offsets.isdisjoint(range(match.start, match.end)):
            selected.append(match)
            covered_offsets.update(range(match.start, match.end))
    return selected


@lru_cache(maxsize=4)
def _build_seed_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to the notices containing it and the offset of its last character in each."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        n_seeds = notice.max_edits + 1
        for start, end in pairwise(
            len(notice.text) * i // n_seeds for i in range(n_seeds + 1)
        ):
            seed = notice.text[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end - 1)])
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=4096)
def _compile_fuzzy_pattern(words: str, edits: int) -> regex.Pattern:
    return regex.compile(
        f" (?:{regex.escape(words)}){{e<={edits}}} "
        if edits
        else regex.escape(f" {words} ")
    )
