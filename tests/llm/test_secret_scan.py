"""Tests for password guess-cost estimation and secret scanning. All credentials are fake."""

from __future__ import annotations

from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowguard.llm.guess_cost import (
    SEGMENT_JOIN_COST,
    GuessEstimator,
    brute_force_cost,
    total_cost,
)
from rowguard.llm.secret_scan import build_guess_estimator, findings_in, scan_secrets
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

ESTIMATOR = GuessEstimator(["horse", "battery"])
PASSWORD_FRAGMENTS = [
    "horse",
    "P@ss",
    "word",
    "1987",
    "03",
    "qwer",
    "asd",
    "aa",
    "ab",
    "x",
    "!",
    "7",
    "é",
]


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from(PASSWORD_FRAGMENTS), min_size=1, max_size=6).map("".join)
)
def test_segmentation_has_minimum_cost(password):
    @cache
    def min_suffix_cost(start):
        if start == len(password):
            return -SEGMENT_JOIN_COST
        ends = range(start + 1, len(password) + 1)
        candidates = [
            (end, sum(map(brute_force_cost, password[start:end]))) for end in ends
        ]
        candidates += [
            (match.end, match.cost) for match in ESTIMATOR.matches(password, start)
        ]
        return min(
            cost + SEGMENT_JOIN_COST + min_suffix_cost(end) for end, cost in candidates
        )

    segments = ESTIMATOR.cheapest(password)
    assert (
        "".join(password[segment.start : segment.end] for segment in segments)
        == password
    )
    assert total_cost(segments) == pytest.approx(min_suffix_cost(0))


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("HorseBattery24.12.1987", ["word", "word", "date"]),
        ("zxcvbnm,", ["walk"]),
        ("k9k9k9k9k9", ["repeat"]),
        ("lmnopqrs2019", ["sequence", "date"]),
        ("Xq7#dragonv9Tz", ["brute", "word", "brute"]),
    ],
)
def test_each_pattern_is_recognised(value, patterns):
    assert [segment.pattern for segment in ESTIMATOR.cheapest(value)] == patterns


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "é API_key': 'abcdefgh'",
            [("assign", "API_key': 'abcdefgh"), ("weak", "abcdefgh")],
        ),
        ("token=short secret = 1234567 paſſword=abcdefghij", [("weak", "1234567")]),
        (f"AKIA{'A' * 11} xAKIA{'B' * 12}c", [("access", f"AKIA{'B' * 12}")]),
        (f"{'a' * 31} g{'0f' * 16}F", [("hex", "0f" * 16)]),
        ("pwd: Summer2019!", [("weak", "Summer2019!")]),
        ("db://ann:k#9Vz$q2Lx8w@host", [("strong", "k#9Vz$q2Lx8w")]),
        ('login --password "horse battery"', [("weak", "horse battery")]),
        ("The password is letmein. The password is required.", [("weak", "letmein")]),
        (
            "pwd = ${DB_PASSWORD} pass: <yours> pin=**** pwd = read_it() compass: north",
            [],
        ),
        ("Authorization: Bearer Zk3vQ9xLw7Tp2Rb8", [("strong", "Zk3vQ9xLw7Tp2Rb8")]),
        ("passwd=qwerty123", [("assign", "passwd=qwerty123"), ("weak", "qwerty123")]),
    ],
)
def test_findings(text, expected):
    assert [
        (f.kind, text[f.start : f.end]) for f in findings_in(text, ESTIMATOR)
    ] == expected


@pytest.mark.parametrize("name", ["secret", "token", "api_key"])
@pytest.mark.parametrize(
    "value",
    [
        "P@ssw0rd123",
        "hunter2",
        "letmein",
        "horsebattery",
        "h0rse",
        "24.12.1987",
        "zxcvbn",
    ],
)
def test_flags_guessable_key_as_weak(name, value):
    text = f'{name}: "{value}"'
    findings = findings_in(text, ESTIMATOR)
    assert [text[f.start : f.end] for f in findings if f.kind == "weak"] == [value]


@pytest.mark.parametrize(
    "value", ["horse", "Battery", "TODO", "${API_KEY}", "<yours>", "none"]
)
def test_ignores_dictionary_words_and_placeholders(value):
    assert findings_in(f"token: {value}", ESTIMATOR) == []


def test_detects_random_alphabetic_key():
    assert [f.kind for f in findings_in("token=xkqzvmwhtb", ESTIMATOR)] == [
        "assign",
        "strong",
    ]


def test_password_built_from_corpus_words_is_weak(spark):
    docs = documents(
        spark,
        [
            (1, "Vorthumbrel, vorthumbrel and zanquipor."),
            (2, "pwd=zanquiporvorthumbrel7"),
        ],
    )
    kinds = [
        scan_secrets(docs, estimator).filter("doc_id = 2").first().secrets[0].kind
        for estimator in (
            GuessEstimator(),
            build_guess_estimator(docs.filter("doc_id = 1")),
        )
    ]
    assert kinds == ["strong", "weak"]


def test_handles_null_empty_duplicate_and_long_documents(spark):
    rng = Random(1)
    long_text = prose(rng, 200_000, "east")
    hex_blob = rng.randbytes(20_000).hex()
    rows = [
        (1, None),
        (2, ""),
        *[(None, f"{long_text} pin: 1987")] * 2,
        (3, f"pwd={hex_blob}"),
        (4, "pwd=" + "z" * 30_000),
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows)), ESTIMATOR
    )
    findings_df = scanned_df.selectExpr(
        "doc_id", "transform(secrets, f -> struct(f.kind, f.start, f.end))"
    )
    assert to_multiset(findings_df) == {
        (1, ()): 1,
        (2, ()): 1,
        (None, (("weak", len(long_text) + 6, len(long_text) + 10),)): 2,
        (3, (("hex", 4, 40_004), ("strong", 4, 40_004))): 1,
        (4, (("weak", 4, 30_004),)): 1,
    }
    assert preserves_other_columns(scanned_df, "secrets")
