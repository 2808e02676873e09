"""Credential detection in text, using known formats and estimated guess cost.

Format patterns miss short passwords, passwords with special characters, and those in URLs,
commands, headers and prose. These contexts are matched broadly. The minimum-cost segmentation of
each value then separates credentials from placeholders and ordinary words, and classifies them as
weak or strong.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowguard.llm.arrays import map_slices, search_texts
from rowguard.llm.guess_cost import (
    COMMON_PASSWORDS,
    LONGEST_WORD,
    SHORTEST_WORD,
    GuessEstimator,
    Segment,
    total_cost,
)
from rowguard.llm.word_counts import get_most_frequent_words

# Findings detected by format: kind -> (regex, capture group to check, minimum group length).
_FORMAT_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
FORMAT_KINDS = tuple(_FORMAT_PATTERNS)
KINDS = (*FORMAT_KINDS, "weak", "strong")

# Minimum log10 guess count for a value to withstand a slow offline attack.
MIN_STRONG_LOG10_GUESSES = 10.0

_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.)]))"""
_ASSIGNMENT_PATTERN = r"""["']?\x20*(?::=|=>|[:=])\x20*"""
_PASSWORD_KEYWORD_PATTERN = (
    r"(?:pass(?:word|wd|phrase|code|wort)|(?<![a-z])(?:pwd|pass|pin))"
)

# Contexts in which credentials appear. A password can be any value, but an ordinary word after
# "token:" is not a key, and the text after "the password is" usually just continues the sentence.
_CONTEXT_PATTERNS = (
    (
        "password",
        rf"(?ai){_PASSWORD_KEYWORD_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    ("password", rf"(?ai)--{_PASSWORD_KEYWORD_PATTERN}\x20+(?!-){_VALUE_PATTERN}"),
    ("password", r"://[^\s/:@]*:([^\s/@]+)@"),
    (
        "key",
        rf"(?ai)(?:secret|token|(?:api|access|secret|private)[_-]?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    ("key", r"(?ai)authorization:\x20*(?:bearer|basic)\x20+([\w+/.=~-]+)"),
    (
        "prose",
        rf"(?ai){_PASSWORD_KEYWORD_PATTERN}\x20(?:is|was):?\x20+{_VALUE_PATTERN}",
    ),
)
_PREFILTER_PATTERN = (
    r"(?i:pass|pwd|pin|secret|token|key|authorization)|AKIA|://|[0-9a-f]{32}"
)

# Credential placeholders: variables, template fields, function calls, constants and masked values.
_PLACEHOLDER_PATTERN = r"(?ai)\$[{(].*|\$[a-z_]+|[<{\[%].*[>}\]%]|[\w.]+[(\[].*|null|none|nil|true|false|[*x.#•]+"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log10_guesses": pa.float64(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A detected span in code points. Context matches include guess cost and segment patterns."""

    kind: str
    start: int
    end: int
    log10_guesses: float | None = None
    patterns: list[str] | None = None


def _is_ordinary_word(value: str, segments: list[Segment]) -> bool:
    """Check for one normally cased word (known, or short if unknown) that is not a common password."""
    is_plain = value.isalpha() and (value[1:].islower() or value == value.upper())
    if not is_plain or len(segments) > 1 or value.lower() in COMMON_PASSWORDS:
        return False
    return (
        segments[0].pattern in ("word", "brute")
        and segments[0].cost < MIN_STRONG_LOG10_GUESSES
    )


def _is_credential(context: str, value: str, segments: list[Segment]) -> bool:
    if context == "key":
        return not _is_ordinary_word(value, segments)
    if context == "prose" and value.isalpha() and value[1:].islower():
        is_single_pattern = len(segments) == 1 and segments[0].pattern not in (
            "word",
            "brute",
        )
        return is_single_pattern or value.lower() in COMMON_PASSWORDS
    return True


def _find_secrets_by_context(text: str, estimator: GuessEstimator) -> Iterator[Finding]:
    seen_spans = set()
    for context, pattern in _CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text):
            value = match[match.lastindex]
            span = match.span(match.lastindex)
            if (
                span in seen_spans
                or len(value) < 4
                or re.fullmatch(_PLACEHOLDER_PATTERN, value)
            ):
                continue
            seen_spans.add(span)
            segments = estimator.cheapest(value)
            if _is_credential(context, value, segments):
                cost = total_cost(segments)
                patterns = [segment.pattern for segment in segments]
                yield Finding(
                    "weak" if cost < MIN_STRONG_LOG10_GUESSES else "strong",
                    *span,
                    cost,
                    patterns,
                )


def findings_in(text: str, estimator: GuessEstimator) -> list[Finding]:
    """Return all findings in `text`, sorted by start, then `KINDS` order. Findings may overlap."""
    format_findings = [
        Finding(kind, *match.span())
        for kind, (pattern, group, min_length) in _FORMAT_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    findings = [*format_findings, *_find_secrets_by_context(text, estimator)]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def build_guess_estimator(
    docs: DataFrame, vocabulary_size: int = 30_000
) -> GuessEstimator:
    """Build an estimator whose attack dictionary includes the most frequent words in `docs`."""
    return GuessEstimator(
        get_most_frequent_words(docs, vocabulary_size, SHORTEST_WORD, LONGEST_WORD)
    )


def scan_secrets(docs: DataFrame, estimator: GuessEstimator) -> DataFrame:
    """Add `secrets`, the findings in each full `text`, omitting their values. Requires no shuffle.

    Each finding has a `kind`, a zero-based `start` and an exclusive `end`, in code points. The kinds
    `assign`, `access` and `hex` cover full matches of known formats. The kinds `weak` and `strong`
    cover values found in a credential context, and include `log10_guesses` and segment `patterns`.

    Null and empty texts have no findings, and duplicate rows get identical findings. An existing
    `secrets` column is replaced, other columns are ignored, and empty input returns no rows.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            search_texts(
                texts, _PREFILTER_PATTERN, partial(findings_in, estimator=estimator)
            ),
            _FINDINGS_TYPE,
        )

    secrets = F.arrow_udf(
        lambda texts: map_slices(texts, scan), from_arrow_type(_FINDINGS_TYPE)
    )("text")
    return docs.withColumn("secrets", secrets)
