"""Keyed surrogate values for PII that preserve its type, gender, script and format."""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, count, repeat

from rowguard.errors import InvalidSettingError
from rowguard.llm.entities import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    iban_remainder,
    luhn_remainder,
)

# Digits, then Latin, Cyrillic and Greek vowels and consonants. Characters are substituted within
# their class so that generated names stay pronounceable.
_CHARACTER_CLASSES = (
    "0123456789",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}

# After this many consecutive collisions, treat the format as exhausted and allow longer surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def _get_character_class(character: str) -> str:
    """Return a character's substitutes, using similar ones in its Unicode block for other scripts."""
    base = unicodedata.normalize("NFD", character)[0]
    if known_class := next(
        (chars for chars in _CHARACTER_CLASSES if base in chars), None
    ):
        return known_class
    if not character.isalnum():
        return character

    def get_script_and_category(char: str) -> tuple[str, str]:
        return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)

    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        c
        for c in block
        if get_script_and_category(c) == get_script_and_category(character)
    )


def _substitute_characters(value: str, rng: Iterator[int]) -> str:
    return "".join(
        chars[next(rng) % len(chars)] for chars in map(_get_character_class, value)
    )


def match_format(mention: str, kind: str, surrogate: str) -> str:
    """Format `surrogate` to match the layout, digit script and case of the original `mention`."""
    if kind in NUMBER_KINDS:
        surrogate_chars = iter(surrogate.upper())

        def replace_char(match: re.Match) -> str:
            char = next(surrogate_chars)
            return (
                chr(ord(match[0]) - int(match[0]) + int(char))
                if match[0].isdigit()
                else char
            )

        return re.sub(r"\w", replace_char, mention) + "".join(surrogate_chars)
    if mention.isupper():
        return surrogate.upper()
    case_mask = chain(map(str.isupper, mention), repeat(False))
    return "".join(
        char.upper() if is_upper else char
        for char, is_upper in zip(surrogate, case_mask)
    )


class SurrogateGenerator:
    """Generates HMAC-SHA256 surrogates that are deterministic per `key` and opaque without it."""

    def __init__(self, key: str | bytes) -> None:
        if not key:
            raise InvalidSettingError("surrogates need a key")
        self._key = key.encode() if isinstance(key, str) else key
        # Map each name pool through a keyed cyclic permutation, so surrogates cannot collide.
        self._given_names = {}
        for pool in GIVEN_NAMES.values():
            shuffled = sorted(
                pool.split(), key=lambda name: next(self._draws("given_name", name))
            )
            self._given_names.update(zip(shuffled, [*shuffled[1:], shuffled[0]]))

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """Generate an unformatted surrogate of the same kind. Vary `attempt` to draw another."""
        if kind == "given_name":
            return self._given_names[value]
        rng = self._draws(kind, attempt, value)
        extra_length = max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
        if kind == "email":
            return self._email(value, attempt, rng)
        if kind == "ipv4":
            full_range = range(256 << extra_length // _MAX_FORMAT_PRESERVING_ATTEMPTS)
            choices = (
                full_range if extra_length else _OCTETS_BY_WIDTH[len(n)]
                for n in value.split(".")
            )
            return ".".join(str(octets[next(rng) % len(octets)]) for octets in choices)
        if kind == "ipv6":
            return re.sub(r"\w", lambda _: f"{next(rng) % 16:x}", value)
        surrogate = _substitute_characters(value + value[-1] * extra_length, rng)
        if kind == "card":
            payload = value[0] + surrogate[1:-1]
            return payload + str(
                (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
            )
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{surrogate[4:]}'):02}{surrogate[4:]}"
        if kind in ("phone", "ssn"):
            # Area codes cannot start with 0 or 1, and SSNs cannot start with 666 or 9.
            return "234578"[next(rng) % 6] + surrogate[1:]
        return surrogate

    def _email(self, address: str, attempt: int, rng: Iterator[int]) -> str:
        """Generate an email surrogate, replacing names as in prose and domains consistently."""

        def replace_token(match: re.Match) -> str:
            if not match[0].isalpha():
                return _substitute_characters(match[0], rng)
            return self._given_names.get(match[0]) or self.draw(
                "family_name", match[0], attempt
            )

        local_part, host, tld = re.fullmatch(r"(.*)@(.*)\.(.*)", address).groups()
        host = _substitute_characters(
            host + host[-1] * (attempt // _MAX_FORMAT_PRESERVING_ATTEMPTS),
            self._draws(attempt, host),
        )
        return re.sub(r"[^\W\d_]+|\d+", replace_token, local_part) + f"@{host}.{tld}"

    def _draws(self, *seed_parts: object) -> Iterator[int]:
        seed = hmac.digest(
            self._key, "\0".join(map(str, seed_parts)).encode(), "sha256"
        )
        for counter in count():
            block = hmac.digest(seed, counter.to_bytes(8, "big"), "sha256")
            yield from (
                int.from_bytes(block[i : i + 4], "big") for i in range(0, 32, 4)
            )
