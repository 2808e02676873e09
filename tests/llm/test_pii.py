"""Test PII replacement with surrogate values. All names, addresses and numbers are fictional."""

from __future__ import annotations

import re
import unicodedata
from random import Random

import pytest

from rowguard.errors import InvalidSettingError
from rowguard.llm.entities import (
    GIVEN_NAMES,
    iban_remainder,
    luhn_remainder,
    mentions_in,
)
from rowguard.llm.pii import replace_personal_data
from rowguard.llm.surrogates import SurrogateGenerator
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    prose,
    with_conflicting_columns,
)

TEST_KEY = "made-up key"

PII_TYPE_BY_IDENTIFIER = {
    "quill.42@mail.example.com": "email",
    "+1 (415) 555-0134": "phone",
    "+44 20 7946 0958": "phone",
    "٤١٥-٥٥٥-٠١٩٩": "phone",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "2001:db8:85a3::8a2e:370:7334": "ipv6",
    "GB82 WEST 1234 5698 7654 32": "iban",
}
TEXTS_WITH_NAMES = [
    "Mary Quill met Dr. Zorn. Later QUILL wrote to John and Mary from mary.quill@example.com.",
    "Mrs. Quill has 415.555.0134 and 4111-1111-1111-1111.",
    "Анна Петрова и Иван Петров",
]
TEXTS_WITHOUT_PII = [
    None,
    "",
    "Apache License, Version 2.0. On 2024-01-02 at 12:30:45:10.",
    "1,234,567.89 of 999.1.1.1 in 1700000000000.",
    "Mary Mary Mary token 1234567890123456abcdef a@b",
]


@pytest.fixture(scope="module")
def replaced(spark):
    long_text = f"{prose(Random(1), 200_000)} 192.0.2.17"
    texts = [*PII_TYPE_BY_IDENTIFIER, *TEXTS_WITH_NAMES, *TEXTS_WITHOUT_PII, long_text]
    rows = [(None, text, text) for text in texts] * 2
    result_df = replace_personal_data(
        with_conflicting_columns(documents(spark, rows)), TEST_KEY
    )
    assert preserves_other_columns(result_df, "replaced")
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and len(
        {(row.lang, row.text) for row in result_rows}
    ) == len(texts)
    return {"long" if row.lang == long_text else row.lang: row for row in result_rows}


def stand_ins(row):
    return [row.text[span.start : span.end] for span in row.replaced]


@pytest.mark.parametrize(("text", "kind"), PII_TYPE_BY_IDENTIFIER.items())
def test_surrogate_changes_value_but_preserves_type_and_format(replaced, text, kind):
    row = replaced[text]
    assert row.text != text and re.sub(r"\w", "x", row.text) == re.sub(r"\w", "x", text)
    assert (
        [span.kind for span in row.replaced]
        == [m.kind for m in mentions_in(row.text)]
        == [kind]
    )


def test_surrogates_preserve_checksum_validity_and_digit_script(replaced):
    assert luhn_remainder(replaced["378282246310005"].text) == 0
    assert (
        iban_remainder(replaced["GB82 WEST 1234 5698 7654 32"].text.replace(" ", ""))
        == 1
    )
    assert re.fullmatch("[٠-٩-]+", replaced["٤١٥-٥٥٥-٠١٩٩"].text)


def test_surrogates_are_consistent_across_spellings_and_documents(replaced):
    (
        given_name,
        family_name,
        other_family_name,
        uppercase_name,
        male_name,
        repeated_name,
        email,
    ) = stand_ins(replaced[TEXTS_WITH_NAMES[0]])
    assert (uppercase_name, repeated_name) == (family_name.upper(), given_name)
    assert email.startswith(f"{given_name}.{family_name}@".lower())
    assert (
        len(
            {
                given_name,
                family_name,
                other_family_name,
                male_name,
                "Mary",
                "Quill",
                "Zorn",
                "John",
            }
        )
        == 8
    )
    name, phone, card = stand_ins(replaced[TEXTS_WITH_NAMES[1]])
    assert (
        name == family_name
        and card.replace("-", " ") == replaced["4111 1111 1111 1111"].text
    )
    assert (
        "+1 ({}) {}-{}".format(*phone.split(".")) == replaced["+1 (415) 555-0134"].text
    )
    assert stand_ins(replaced["long"]) == [replaced["192.0.2.17"].text]


def test_surrogate_names_preserve_gender_and_script(replaced):
    female_given_name, female_family_name, _, male_given_name, male_family_name = (
        replaced[TEXTS_WITH_NAMES[2]].text.split()
    )
    assert female_given_name.lower() in GIVEN_NAMES["cyrillic", "female"].split()
    assert male_given_name.lower() in GIVEN_NAMES["cyrillic", "male"].split()
    assert (
        female_family_name == male_family_name + "а"
        and male_family_name.endswith("ов")
        and male_family_name != "Петров"
    )
    assert all(
        unicodedata.name(letter).startswith("CYRILLIC") for letter in male_family_name
    )


def test_given_names_are_permuted_within_their_pool():
    for pool in map(str.split, GIVEN_NAMES.values()):
        surrogates = [
            SurrogateGenerator(TEST_KEY).draw("given_name", name) for name in pool
        ]
        assert sorted(surrogates) == sorted(pool) and all(
            map(str.__ne__, surrogates, pool)
        )


@pytest.mark.parametrize("text", TEXTS_WITHOUT_PII)
def test_texts_without_pii_are_unchanged(replaced, text):
    assert (replaced[text].text, replaced[text].n_replaced) == (text, 0)


def test_surrogates_do_not_collide_with_each_other_or_input_values(spark):
    """The input covers a quarter of the addresses in this format, so many first attempts collide."""
    addresses = [".".join(str(n)) for n in range(1111, 3333) if "0" not in str(n)]
    rows = [
        (n, f"{address} and {addresses[n - 1]}") for n, address in enumerate(addresses)
    ]
    result_rows = (
        replace_personal_data(documents(spark, rows), TEST_KEY)
        .orderBy("doc_id")
        .collect()
    )
    surrogates, previous_surrogates = zip(*map(stand_ins, result_rows))
    assert len(set(surrogates)) == len(addresses) and set(surrogates).isdisjoint(
        addresses
    )
    assert previous_surrogates[1:] == surrogates[:-1]


def test_surrogate_length_grows_after_repeated_attempts():
    lengths = [
        len(SurrogateGenerator(TEST_KEY).draw("family_name", "li", attempt))
        for attempt in (0, 7, 8, 9)
    ]
    assert lengths == [2, 2, 3, 4]


def test_key_determines_surrogate_and_is_required():
    assert (
        len(
            {
                SurrogateGenerator(key).draw("ssn", "078051120")
                for key in (TEST_KEY, TEST_KEY, "another")
            }
        )
        == 2
    )
    with pytest.raises(InvalidSettingError):
        SurrogateGenerator("")
