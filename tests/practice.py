"""Synthetic CSV test data for a medical practice with 10 patients, 100 claims and 3 staff."""

from __future__ import annotations

import csv
from pathlib import Path

from rowguard.schemas import CLAIMS, CROSSWALK, DEMOGRAPHICS

CLAIMS_PER_PATIENT = {f"P{n:04}": 10 for n in range(1, 11)} | {
    "P0001": 11,
    "P0003": 6,
    "P0007": 13,
}

NURSE = "nurse@example.test"
CLERK = "clerk@example.test"
LOADER = "loader@example.test"


def write_small_practice(output_dir: Path) -> str:
    claim_patient_ids = [
        patient_id
        for patient_id, count in CLAIMS_PER_PATIENT.items()
        for _ in range(count)
    ]
    demographics = [
        (patient_id, "Ash", "Example", "1980-01-01")
        for patient_id in CLAIMS_PER_PATIENT
    ]
    claims = [
        (f"C{n}", patient_id, "2024-01-01")
        for n, patient_id in enumerate(claim_patient_ids)
    ]
    crosswalk = [
        ("S001", "P0001", 0, NURSE),
        ("S002", "P0003", 1, CLERK),
        ("S003", "P0007", 1, ""),
    ]
    output_dir.mkdir()
    for table, rows in (
        (DEMOGRAPHICS, demographics),
        (CLAIMS, claims),
        (CROSSWALK, crosswalk),
    ):
        with open(output_dir / f"{table.name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, table.columns)
            writer.writeheader()
            writer.writerows(dict(zip(table.columns, row)) for row in rows)
    return str(output_dir)
