"""Detect licence notices and SPDX tags with a single Aho-Corasick automaton and evaluate their licence terms."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.llm.batches import map_slices, cache_per_worker
from feedwright.llm.columns import long_id, text_or_empty
from feedwright.llm.license_expressions import (
    PRECEDENCE,
    RESTRICTION_SCORES,
    UNKNOWN,
    MalformedExpression,
    LicenseTerms,
    evaluate,
    family,
)

# Maps each normalized (lower-case, space-separated) notice phrase to its licence family.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"

_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<phrase string, label string, word long>>, "
    "expressions array<string>, labels array<string>, score double"
)
# Translation table: lower-cases A-Z, preserves a-z, digits and non-ASCII bytes, and maps all other bytes to a space.
_TO_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TAG_VALUE = re.compile(rb"[:= \t\"']*([A-Za-z0-9.+() \t-]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
# Words ignored between notices in the same sentence, as in "the MIT License or, at your option, the GNU ...".
_STOP_WORDS = frozenset(
    b"a at either gnu later of option terms the under v version your".split()
)


class Notice(NamedTuple):
    """A phrase match spanning word indices ``word`` (inclusive) to ``end`` (exclusive)."""

    phrase: str
    label: str
    word: int
    end: int


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect the licences in each row's text and score how restrictive they are, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so phrases match across
    punctuation and line breaks. The output columns are ``doc_id``; ``n_words``; ``notices``, every phrase match
    (including overlaps) with its label and first word index; ``expressions``, extracted from SPDX tags and notices;
    their sorted ``labels``; and ``score``, the restriction score of the strictest expression, from 0 to 1.

    Null or empty texts and texts without a notice get empty lists and score 0. Long texts are not truncated. A
    malformed tag counts as an unknown licence in addition to those it names. Duplicate rows and rows with a null or
    duplicate ``doc_id`` each produce an output row. Other columns are ignored; empty input gives empty output.
    """
    get_automaton = cache_per_worker(docs.sparkSession, _build_automaton, dict(notices))

    def scan_batch(batch: pa.RecordBatch) -> list:
        results = [
            _scan_text(get_automaton(), text)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return [batch["doc_id"], *map(list, zip(*results))]

    return map_slices(docs.select(long_id(), text_or_empty()), scan_batch, _SCHEMA)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORD_BYTES).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad the words with spaces so only whole words match. Latin-1 decoding gives one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        words = _split_words(phrase.encode())
        automaton.add_word(_join_padded_words(words), (phrase, label, len(words)))
    automaton.make_automaton()
    return automaton


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = _split_words(text)
    padded_text = _join_padded_words(words)
    matches = []
    words_seen = 0
    position = 0
    for match_end, (phrase, label, word_count) in automaton.iter(padded_text):
        words_seen += padded_text.count(" ", position, match_end)
        position = match_end
        matches.append(Notice(phrase, label, words_seen - word_count, words_seen))
    notices = sorted(
        (match for match in matches if match.phrase != SPDX_TAG),
        key=lambda match: (match.word, -match.end),
    )
    tags = [match for match in matches if match.phrase == SPDX_TAG]

    expressions = list(
        dict.fromkeys(
            [
                *_extract_tag_expressions(text, tags),
                *_extract_notice_expressions(words, notices),
            ]
        )
    )
    license_terms = [_evaluate_with_fallback(tokens) for tokens in expressions]
    labels = sorted(set().union(*(terms.labels for terms in license_terms)))
    score = max((terms.restriction for terms in license_terms), default=0.0)
    return (
        len(words),
        [notice[:3] for notice in notices],
        list(map(" ".join, expressions)),
        labels,
        score,
    )


def _extract_tag_expressions(
    text: bytes, tags: list[Notice]
) -> Iterator[tuple[str, ...]]:
    """Tokenize the raw text after each SPDX tag, stopping at the first token that cannot continue the expression."""
    if not tags:
        return
    in_word = np.frombuffer(text.translate(_TO_WORD_BYTES), np.uint8) != ord(" ")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    for tag, limit in zip(
        tags, [*(word_starts[tag.word] for tag in tags[1:]), len(text)]
    ):
        tokens = []
        for token in _TOKEN.findall(
            _TAG_VALUE.match(text, word_ends[tag.end - 1], limit)[1].decode().lower()
        ):
            follows_operand = tokens and tokens[-1] not in (*PRECEDENCE, "(")
            if follows_operand and token not in (*PRECEDENCE, ")"):
                break
            tokens.append(token.rstrip(".-"))
        yield tuple(tokens)


def _extract_notice_expressions(
    words: list[bytes], notices: list[Notice]
) -> Iterator[tuple[str, ...]]:
    """Group notices joined only by "and" or "or" into expressions, skipping matches nested in a longer match."""
    tokens, prev_end = [], 0
    for notice in notices:
        if notice.end <= prev_end:
            continue
        gap_words = {
            word
            for word in words[prev_end : notice.word]
            if word not in _STOP_WORDS and not word.isdigit()
        }
        if tokens and gap_words and gap_words <= {b"and", b"or"}:
            tokens.append("or" if b"or" in gap_words else "and")
        elif tokens:
            yield tuple(tokens)
            tokens = []
        tokens.append(notice.label)
        prev_end = notice.end
    if tokens:
        yield tuple(tokens)


def _evaluate_with_fallback(tokens: tuple[str, ...]) -> LicenseTerms:
    try:
        return evaluate(tokens)
    except MalformedExpression:
        labels = frozenset([UNKNOWN, *map(family, tokens)])
        return LicenseTerms(labels, max(map(RESTRICTION_SCORES.get, labels)))
