"""DuckDB SQL fragments shared by the plans' reference queries."""

from __future__ import annotations

from rowguard.plans.defaults import DEFAULT_LOADER, DEFAULT_READER
from rowguard.schemas import CLAIMS

CLAIM_COLUMNS = ", ".join(CLAIMS.columns)


def non_blank_sql(*exprs: str) -> str:
    return (
        "("
        + " AND ".join(f"coalesce(trim({expr}, ' '), '') <> ''" for expr in exprs)
        + ")"
    )


def parse_flag_sql(expr: str = "is_excluded", data_type: str = "INTEGER") -> str:
    return rf"try_cast(regexp_extract({expr}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS {data_type})"


def is_excluded_sql(expr: str = "is_excluded") -> str:
    return f"coalesce({parse_flag_sql(expr)} = 1, false)"


def parse_amount_sql(expr: str) -> str:
    pattern = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DECIMAL(12, 2)), NULL)"


def day(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    is_date = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"if({is_date}, try_cast({expr} AS DATE), NULL)"


def total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(22, 2)"


def hidden(
    patient_expr: str,
    user_expr: str = f"'{DEFAULT_READER}'",
    crosswalk: str = "staff_patient_crosswalk",
) -> str:
    return (
        f"EXISTS (SELECT 1 FROM {crosswalk} rule WHERE rule.staff_email = {user_expr} "
        f"AND rule.patient_id = {patient_expr} AND {is_excluded_sql('rule.is_excluded')})"
    )


def strip_whitespace_sql(expr: str) -> str:
    whitespace_pattern = r"[\s\v\x1c-\x1f\x85\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def tag_value(expr: str) -> str:
    trimmed = strip_whitespace_sql(f"coalesce({expr}, '')")
    return f"if(lower({trimmed}) IN ('true', 'false'), lower({trimmed}), {trimmed})"


def is_valid_key_sql(expr: str) -> str:
    return f"regexp_full_match({strip_whitespace_sql(expr)}, '[A-Za-z_][A-Za-z0-9_]*')"


def column_names_sql(table: str) -> str:
    return f"(SELECT column_name FROM (DESCRIBE {table}))"


def column_value_sql(table_alias: str, name_expr: str, columns: list[str]) -> str:
    """Build SQL that reads the `table_alias` column named by `name_expr` as a string."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {table_alias}.{name}::VARCHAR" for name in columns
    )
    return f"(CASE {name_expr} {when_clauses} END)"


VISIBLE_CLAIMS = f"(SELECT * FROM patient_claims c WHERE NOT {hidden('c.patient_id')})"

EXCLUSIONS = f"""(
    SELECT DISTINCT staff_email, patient_id FROM staff_patient_crosswalk
    WHERE {is_excluded_sql()} AND staff_email IS NOT NULL AND patient_id IS NOT NULL
)"""

STAFF = f"(SELECT DISTINCT staff_email FROM staff_patient_crosswalk WHERE {non_blank_sql('staff_email')})"

DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM access_requests)"

BOUND_CROSSWALK = f"""(
    SELECT staff_id, patient_id, is_excluded,
           if(upper(trim(staff_id, ' ')) = 'S003', '{DEFAULT_LOADER}', staff_email) AS staff_email
    FROM staff_patient_crosswalk
)"""

LATEST_EDITS = """(
    SELECT * FROM crosswalk_changes
    QUALIFY row_number() OVER (
        PARTITION BY staff_email, patient_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

EDITED_CROSSWALK = f"""(
    SELECT staff_id, patient_id, is_excluded, staff_email
    FROM staff_patient_crosswalk ANTI JOIN crosswalk_changes USING (staff_email, patient_id)
    UNION ALL
    SELECT staff_id, patient_id, is_excluded, staff_email
    FROM {LATEST_EDITS} WHERE change_kind <> 'delete'
)"""

EFFECTIVE_TAGS = f"""(
    SELECT table_name, column_name, {strip_whitespace_sql('a.tag_key')} AS tag_key,
           arg_min({tag_value('a.tag_value')}, a.assignment_id) AS tag_value,
           min(a.assignment_id) AS assignment_id, count(*) - 1 AS ignored_requests
    FROM tag_assignments a GROUP BY 1, 2, 3
)"""

TAGGED_TABLES = f"""(
    SELECT table_name FROM {EFFECTIVE_TAGS}
    WHERE column_name IS NULL AND tag_key = 'abac' AND tag_value = 'true'
)"""

CSV_LINES = r"""(
    SELECT file_id, sent_at, csv_text, [
        [
            if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_extract_all(csv_text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1)
        IF line <> ''
    ] AS lines
    FROM claim_files
)"""

_NAMED_FIELDS = ", ".join(
    f"lines[n + 1][len(lines[1]) + 1 - list_position(list_reverse(lines[1]), '{name}')] AS {name}"
    for name in CLAIMS.columns
)

CLAIM_RECORDS = f"""(
    SELECT file_id, sent_at, n AS record_no, {_NAMED_FIELDS}
    FROM (SELECT file_id, sent_at, lines, unnest(range(1, len(lines))) AS n FROM {CSV_LINES})
)"""

CLAIM_VERSIONS = f"""(
    SELECT * FROM {CLAIM_RECORDS} WHERE {non_blank_sql('claim_id')}
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY sent_at DESC, file_id DESC, record_no DESC) = 1
)"""
