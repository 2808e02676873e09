"""Small synthetic tables in which nearly every row is an edge case. All data is fictional.

Values are sampled from small pools so that duplicates, conflicts, ties and cycles are common.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from rowguard import schemas
from rowguard.schemas import Table
from tests.support import append_table_file

BLANK_VALUES = [None, "", "  "]
PATIENT_IDS = [
    *(f"P{n:04}" for n in range(1, 25)),
    "p0003",
    " P0007",
    "P0002\t",
    "\U0001f600",
    "～",
]
READER_EMAIL = "staff2@example.test"
EMAILS = [
    *(f"staff{n}@example.test" for n in range(1, 8)),
    READER_EMAIL,
    READER_EMAIL,
    READER_EMAIL.upper(),
    "*",
]
FLAGS = [
    "1",
    "1",
    "0",
    "0",
    "0",
    "01",
    "+1",
    " 1 ",
    "\t1\n",
    "\v1",
    "-0",
    "2",
    "-1",
    "40000",
]
INVALID_FLAGS = ["1.0", "true", "+", "1 1", "١", "1\xa0", "4294967297", *BLANK_VALUES]
DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-09",
    "2024-03-16",
    "2024-03-18",
]
EDGE_CASE_DATES = ["0001-01-01", "1582-10-10", "9999-12-31", "2024-08-01"]
INVALID_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-3-9",
    "2024-03-09\n",
    " 2024-03-09",
    *BLANK_VALUES,
]
AMOUNTS = ["12.5", "12.50", "0", "-0.00", "-7.25", "007", "100", "9999999999.99"]
INVALID_AMOUNTS = [
    "12,50",
    "1e3",
    "+5",
    "5.",
    ".5",
    "1.005",
    "5\n",
    " 5",
    "10000000000",
    *BLANK_VALUES,
]
TEXTS = [
    "Alder",
    "alder",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "霧",
    *BLANK_VALUES,
]
STATUSES = ["paid", "paid", "denied", "adjusted", "pending", "PAID", *BLANK_VALUES]
GROUPS = ["account users", "research_team", "ward", "night shift", "Ward"]
TAG_KEYS = [
    "abac",
    " abac\t",
    "abac_pii_types",
    "abac_pii_types",
    "second",
    "ABAC",
    "a-b",
    *BLANK_VALUES,
]
TAG_VALUES = ["true", " TRUE\n", "False", "ssn", " ssn ", "SSN", "other", *BLANK_VALUES]
POLICY_NAMES = ["patient_row_filter", "attached_row_filter", "other_filter"]
CLINIC_TABLE_COLUMNS = {
    f"clinic.{t.name}": t.columns for t in (*schemas.PATIENT_TABLES, schemas.CROSSWALK)
}
MART_TABLE_COLUMNS = {f"mart{n % 3}.t{n}": ["a", "b", "b", "c"] for n in range(20)}

# Shortly before daylight saving time starts in New York. Offsets from it hit every time limit.
BASE_TIMESTAMP = datetime(2024, 3, 9, 23, 40)


def _random_timestamp(random: Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        days=random.choice([0, 0, 0, 0, 1, 1, -29, -30]),
        minutes=10 * random.randrange(20),
        microseconds=random.choice([0, 0, 0, 1, -1]),
    )


def _with_duplicates(random: Random, rows: list) -> list:
    rows_with_duplicates = rows + random.sample(rows, len(rows) // 5)
    random.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _sample_from_pools(random: Random, *pools: list) -> list:
    return [random.choice(pool) for pool in pools]


def _random_claim(random: Random) -> list:
    claim_ids = [f"C{n}" for n in range(150)] + BLANK_VALUES * 3
    dates = DATES * 4 + EDGE_CASE_DATES + INVALID_DATES
    amounts = AMOUNTS * 6 + INVALID_AMOUNTS
    patient_ids = PATIENT_IDS + BLANK_VALUES
    return _sample_from_pools(
        random,
        claim_ids,
        patient_ids,
        dates,
        TEXTS,
        TEXTS,
        amounts,
        amounts,
        TEXTS,
        STATUSES,
    )


def _random_demographics_row(random: Random) -> list:
    member_ids = [f"M{n}" for n in range(30)] + BLANK_VALUES * 4
    identity_fields = _sample_from_pools(
        random,
        PATIENT_IDS[2:] + BLANK_VALUES,
        TEXTS[:2] + BLANK_VALUES,
        TEXTS,
        DATES[:2] + BLANK_VALUES,
    )
    return identity_fields + _sample_from_pools(random, *[TEXTS] * 5, member_ids)


def _random_crosswalk_row(random: Random) -> list:
    staff_ids = (
        [f"S{n}" for n in range(900)]
        + [" s003 ", "S003", "S003\t"] * 15
        + BLANK_VALUES * 30
    )
    return _sample_from_pools(
        random,
        staff_ids,
        PATIENT_IDS + BLANK_VALUES,
        FLAGS * 8 + INVALID_FLAGS,
        EMAILS + BLANK_VALUES,
    )


def _random_csv_text(random: Random) -> str:
    columns = schemas.CLAIMS.columns
    header = random.sample(columns, random.choice([9, 9, 8])) + random.choice(
        [[], ["x"], ["payer"]]
    )
    buffer = io.StringIO()
    line_terminator = random.choice(["\n", "\r\n"])
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(header)
    for _ in range(random.randrange(8)):
        claim = dict(zip(columns, _random_claim(random)))
        fields = [claim.get(name) for name in header] + ["extra"]
        writer.writerow(
            fields[: random.choice([len(header)] * 5 + [0, 1, 4, len(fields)])]
        )
    return random.choice(
        [buffer.getvalue(), buffer.getvalue().removesuffix(line_terminator)]
    )


def _random_claim_files(random: Random) -> list:
    csv_texts = _with_duplicates(
        random, [_random_csv_text(random) for _ in range(30)] + ["", "\n\r\n"]
    )
    timestamps = (
        BASE_TIMESTAMP + timedelta(days=random.randrange(3)) for _ in csv_texts
    )
    return [
        [n, "claims.csv", ts, text]
        for n, (ts, text) in enumerate(zip(timestamps, csv_texts))
    ]


def _random_encounter(random: Random, encounter_id: int) -> list:
    person_fields = _sample_from_pools(
        random, PATIENT_IDS + BLANK_VALUES, PATIENT_IDS + BLANK_VALUES * 5, TEXTS
    )
    codes = [None, [], ["B", None, "B"]]
    vitals = [None, {"pulse": None, "temperature_c": 36.6}]
    details = _sample_from_pools(
        random, [_random_timestamp(random)] * 9 + [None], codes, vitals, TEXTS
    )
    return [encounter_id, *person_fields, *details]


def _random_edit(random: Random, change_id: int) -> list:
    operations = ["upsert", "upsert", "delete"]
    patient_ids = [*PATIENT_IDS[:7], ""]
    details = _sample_from_pools(
        random,
        operations,
        TEXTS,
        patient_ids,
        FLAGS * 3 + INVALID_FLAGS,
        [*EMAILS[:3], ""],
    )
    return [change_id, _random_timestamp(random), _random_timestamp(random), *details]


def _random_access_request(random: Random, request_id: int) -> list:
    users = EMAILS[:3] * 4 + EMAILS + BLANK_VALUES
    tables = [*CLINIC_TABLE_COLUMNS, *MART_TABLE_COLUMNS, "mart1", "mart1.a.b"]
    outcomes = ["proper", "improper", None]
    details = _sample_from_pools(
        random, users, tables, PATIENT_IDS[:7] * 2 + BLANK_VALUES, TEXTS, outcomes
    )
    return [request_id, _random_timestamp(random), _random_timestamp(random), *details]


def _random_memberships(random: Random) -> list:
    user_memberships = [
        [random.choice(GROUPS[1:]), "user", random.choice(EMAILS[:-1])]
        for _ in range(12)
    ]
    nested_memberships = [
        _sample_from_pools(random, GROUPS, ["group"] * 5 + ["role"], [*GROUPS, "gone"])
        for _ in range(8)
    ]
    return [["account users", "user", "*"], *user_memberships, *nested_memberships]


def _catalog(random: Random) -> list:
    sources = [*CLINIC_TABLE_COLUMNS, *MART_TABLE_COLUMNS, "gone.t", None]
    return [
        [
            name,
            name.split(".")[0],
            columns,
            random.choices(sources, k=random.randrange(4)) or None,
        ]
        for name, columns in {**CLINIC_TABLE_COLUMNS, **MART_TABLE_COLUMNS}.items()
    ]


def _random_tag_requests(random: Random) -> list:
    columns_by_table = {**CLINIC_TABLE_COLUMNS, **MART_TABLE_COLUMNS, "gone.t": ["a"]}
    requests = []
    for table, columns in columns_by_table.items():
        subject_column = next(
            c for c in columns if c in ("patient_id", "subject_ref", "a")
        )
        if table in CLINIC_TABLE_COLUMNS or random.random() < 0.4:
            requests += [
                [table, None, "abac", "true"],
                [table, subject_column, "abac_pii_types", "ssn"],
            ]
        for _ in range(5):
            requests.append(
                [
                    table,
                    *_sample_from_pools(
                        random, [*columns[:3], None, "z"], TAG_KEYS, TAG_VALUES
                    ),
                ]
            )
    return [
        [n, *request] for n, request in enumerate(_with_duplicates(random, requests))
    ]


def _policies(random: Random) -> list:
    targets = [*MART_TABLE_COLUMNS, "mart1", "clinic", "gone", *CLINIC_TABLE_COLUMNS]
    extra_policy_keys = random.sample(
        [[t, name] for t in targets for name in POLICY_NAMES[1:]], 25
    )
    tag_keys, tag_values = (
        [text for text in pool if text is not None] for pool in (TAG_KEYS, TAG_VALUES)
    )
    default_policy = [POLICY_NAMES[0], "account users", "abac_pii_types", "ssn"]
    policies = [
        [target, *default_policy]
        for target in [
            *CLINIC_TABLE_COLUMNS,
            *random.sample(list(MART_TABLE_COLUMNS), 5),
        ]
    ]
    policies += [
        key
        + _sample_from_pools(random, [*GROUPS, "gone", "gone"], tag_keys, tag_values)
        for key in extra_policy_keys
    ]
    return [[n, *policy] for n, policy in enumerate(policies)]


def _random_statement(random: Random, statement_id: int) -> list:
    policy_fields = _sample_from_pools(
        random,
        ["create", "create", "drop", "DROP"],
        [*CLINIC_TABLE_COLUMNS, *MART_TABLE_COLUMNS],
        POLICY_NAMES,
    )
    candidate_groups = random.choices(
        [*GROUPS, "gone", " ward", None], k=random.randrange(4)
    )
    return [
        statement_id,
        *policy_fields,
        *_sample_from_pools(
            random, [candidate_groups] * 9 + [None], TAG_KEYS, TAG_VALUES
        ),
    ]


def generate_edge_case_tables(seed: int) -> list[tuple[Table, list]]:
    random = Random(seed)
    return [
        (
            schemas.DEMOGRAPHICS,
            _with_duplicates(
                random, [_random_demographics_row(random) for _ in range(45)]
            ),
        ),
        (
            schemas.CLAIMS,
            _with_duplicates(random, [_random_claim(random) for _ in range(200)]),
        ),
        (
            schemas.CROSSWALK,
            _with_duplicates(
                random, [_random_crosswalk_row(random) for _ in range(220)]
            ),
        ),
        (schemas.ENCOUNTERS, [_random_encounter(random, n) for n in range(100)]),
        (schemas.CLAIM_FILES, _random_claim_files(random)),
        (
            schemas.CROSSWALK_CHANGES,
            _with_duplicates(random, [_random_edit(random, n) for n in range(200)]),
        ),
        (
            schemas.ACCESS_REQUESTS,
            _with_duplicates(
                random, [_random_access_request(random, n) for n in range(700)]
            ),
        ),
        (schemas.GROUP_MEMBERS, _with_duplicates(random, _random_memberships(random))),
        (schemas.CATALOG_TABLES, _catalog(random)),
        (schemas.TAG_ASSIGNMENTS, _random_tag_requests(random)),
        (schemas.ROW_POLICIES, _policies(random)),
        (schemas.POLICY_CHANGES, [_random_statement(random, n) for n in range(150)]),
    ]


def write_edge_case_tables(output_dir: Path, seed: int, empty: bool = False) -> str:
    for table, rows in generate_edge_case_tables(seed):
        append_table_file(output_dir, table, [] if empty else rows)
    return str(output_dir)
