"""PII detection: find mentions in text and normalize each to a canonical value."""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): """
        alice amanda anna barbara camille carmen charlotte claire elena elizabeth emily emma fatima
        giulia hannah helga isabel jane jennifer jessica julia karen laura linda lisa lucia margaret
        maria marie mary monika nancy olivia patricia priya rebecca sarah sofia sophie susan ursula
    """,
    ("latin", "male"): """
        ahmed andrew anthony antonio carlos charles christopher daniel david edward francisco george
        giovanni hans henry jacques james javier john jose joseph juan kevin klaus luis matthew
        michael miguel paul peter pierre rahul richard robert stefan steven thomas william wolfgang
    """,
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай сергей",
    ("greek", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία",
    ("greek", "male"): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
}
_ALL_GIVEN_NAMES = frozenset(
    name for names in GIVEN_NAMES.values() for name in names.split()
)

# English, German, French and Spanish honorifics. Any name that follows one is detected.
_TITLES = frozenset(
    "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra".split()
)

# Gendered suffixes of Slavic and Greek family names. They are excluded from the mention's span.
_GENDERED_ENDING = (
    r"(?i)(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va?|sk[iay]|ο[ςυ]|[αη]ς?)$"
)

_NAME_PART = r"\p{Lu}[\p{L}\p{M}]*(?:[-'’]\p{Lu}[\p{L}\p{M}]*)*"
_CAPITALISED = regex.compile(rf"(?<![\w@]){_NAME_PART}(?![\w@])")

_NO_NUMBER_BEFORE = r"(?<!\w)(?<!\d[.,-])"
_NO_NUMBER_AFTER = r"(?!\w|[.-]\d)"

# Identifier patterns in priority order. The capture group is the part that gets replaced.
_PATTERNS = (
    ("email", r"(?<![\w.%+-])([\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("ipv6", r"(?<![\w:])((?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ("ipv4", r"(?<!\w)(?<!\d\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.\d)"),
    (
        "phone",
        r"(?<!\w)(?:\+?1[ .-]?)?((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4})"
        + _NO_NUMBER_AFTER,
    ),
    ("ssn", _NO_NUMBER_BEFORE + r"(\d{3}-\d{2}-\d{4})" + _NO_NUMBER_AFTER),
    ("card", _NO_NUMBER_BEFORE + r"(?<!\+)(\d{13,19})" + _NO_NUMBER_AFTER),
    (
        "card",
        _NO_NUMBER_BEFORE
        + r"(\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))"
        + _NO_NUMBER_AFTER,
    ),
    (
        "phone",
        r"(?<![\w+])\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d{1,4}\)?(?:[ .-]?\d){6,10})(?!\w)",
    ),
)

# Entity kinds in which whitespace and punctuation are only formatting.
NUMBER_KINDS = ("card", "iban", "phone", "ssn")

# RE2 prefilter that matches every text containing a mention.
PREFILTER_PATTERN = (
    r"@|\p{Nd}[ .()-]*\p{Nd}[ .()-]*\p{Nd}|[A-Z]{2}[0-9]{2}|:[0-9A-Fa-f]{1,4}:"
    rf"|(?:^|\PL)(?i:{'|'.join(sorted(_ALL_GIVEN_NAMES | _TITLES))})\.? \p{{Lu}}"
)


class Mention(NamedTuple):
    """A PII span in code point offsets, with its entity `kind` and normalized `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the check digit is valid."""
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(number // 10 + number % 10 for number in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind in NUMBER_KINDS:
        return "".join(
            str(unicodedata.digit(c, c)) for c in raw_value.lower() if c.isalnum()
        )
    return raw_value.lower()


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "card":
        # Accept any 16 digits to allow for typos. Other lengths are more often timestamps or codes.
        return len(value) == 16 or value[0] in "3456" and luhn_remainder(value) == 0
    if kind == "ipv4":
        return max(map(int, value.split("."))) <= 255
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return kind != "iban" or iban_remainder(value) == 1


def _find_names(text: str) -> Iterator[Mention]:
    """Detect names after a title or known given name, then yield all occurrences of their parts."""
    words = list(_CAPITALISED.finditer(text))
    name_parts = set()
    remaining_parts = 0
    for word, next_word in zip(words, words[1:]):
        token = word[0].lower()
        separator = text[word.end() : next_word.start()]
        is_initial = len(token) == 1
        # Allow up to two unknown names after a title, one after a given name; initials don't count.
        remaining_parts = (
            2
            if token in _TITLES
            else 1 if token in _ALL_GIVEN_NAMES else remaining_parts - (not is_initial)
        )
        if separator != " " and not (
            separator == ". " and (is_initial or token in _TITLES)
        ):
            remaining_parts = 0
        if (
            remaining_parts > 0
            and next_word[0].lower() != token
            and len(next_word[0]) > 1
        ):
            name_parts.add(next_word[0].lower())
    for word in words if name_parts - _TITLES else ():
        token = word[0].lower()
        if token in _ALL_GIVEN_NAMES:
            yield Mention(*word.span(), "given_name", token)
        elif token in name_parts and token not in _TITLES:
            stem = re.sub(_GENDERED_ENDING, "", word[0])
            yield Mention(
                word.start(), word.start() + len(stem), "family_name", stem.lower()
            )


def mentions_in(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in `text`, sorted by position."""
    mentions = []
    for kind, pattern in _PATTERNS:

        def record_and_mask(match: re.Match, kind: str = kind) -> str:
            if not _is_plausible(kind, value := _normalize_value(kind, match[1])):
                return match[0]
            mentions.append(Mention(*match.span(1), kind, value))
            return "\0" * len(match[0])

        text = re.sub(pattern, record_and_mask, text)
    return sorted([*mentions, *_find_names(text)])
