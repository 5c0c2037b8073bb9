"""Row-level cleaning of staging rows: trimming, match keys and blank handling.

All of these are narrow projections and filters; Catalyst pushes the filters
and the column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import has_text, is_blank, is_clean_state, null_if_empty, trim_spaces
from rolodex.model import STAGING_COLUMNS

ROW_ID = ["load_id", "line_no"]


def _passthrough(rows: DataFrame) -> list[str]:
    return [c for c in ROW_ID if c in rows.columns]


def clean_fields(rows: DataFrame) -> DataFrame:
    """Trim all eleven staging columns and upper-case the state; email keeps its case."""
    cols = [
        F.upper(trim_spaces(c)).alias(c) if c == "state" else trim_spaces(c).alias(c)
        for c in STAGING_COLUMNS
    ]
    return rows.select(*_passthrough(rows), *cols)


def with_match_keys(cleaned: DataFrame) -> DataFrame:
    """Add case-insensitive keys to already trimmed rows."""
    return cleaned.withColumns({
        "email_key": F.lower("email"),
        "dept_key": F.lower("department"),
    })


def match_keys(rows: DataFrame) -> DataFrame:
    """Trimmed email and department with their lower-cased match keys."""
    trimmed = rows.select(
        *_passthrough(rows),
        trim_spaces("email").alias("email"),
        trim_spaces("department").alias("department"),
    )
    return with_match_keys(trimmed)


def drop_blank_emails(rows: DataFrame) -> DataFrame:
    """Rows whose email is neither NULL nor only spaces, unchanged."""
    return rows.filter(~is_blank("email")).select(*_passthrough(rows), *STAGING_COLUMNS)


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Trimmed department, address and zip, with '' turned into NULL."""
    return rows.select(
        *_passthrough(rows),
        *[null_if_empty(trim_spaces(c)).alias(c) for c in ("department", "address", "zip")],
    )


def state_code_filter(rows: DataFrame) -> DataFrame:
    """Rows whose cleaned state is exactly two capitals A-Z, with that state."""
    state = F.upper(trim_spaces("state"))
    return rows.select(*_passthrough(rows), state.alias("state")).filter(is_clean_state("state"))


def distinct_departments(rows: DataFrame, *by: str) -> DataFrame:
    """Distinct trimmed, non-blank departments of every row, survivor or not; of each load, if `by` names its column."""
    name = trim_spaces("department")
    return rows.select(*by, name.alias("name")).filter(has_text("name")).distinct()


def distinct_memberships(rows: DataFrame, *by: str) -> DataFrame:
    """Distinct (lower-cased email, trimmed department) pairs, both non-blank; of each load, if `by` names its column."""
    pairs = rows.select(
        *by,
        F.lower(trim_spaces("email")).alias("email_key"),
        trim_spaces("department").alias("department"),
    )
    return pairs.filter(has_text("email_key") & has_text("department")).distinct()


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

CLEAN_FIELDS_SQL = """
SELECT load_id, line_no,
       trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(company_name, ' ') AS company_name, trim(address, ' ') AS address,
       trim(city, ' ') AS city, upper(trim(state, ' ')) AS state, trim(zip, ' ') AS zip,
       trim(phone1, ' ') AS phone1, trim(phone2, ' ') AS phone2,
       trim(email, ' ') AS email, trim(department, ' ') AS department
FROM contact_rows
"""

MATCH_KEYS_SQL = """
SELECT load_id, line_no, trim(email, ' ') AS email, trim(department, ' ') AS department,
       lower(trim(email, ' ')) AS email_key, lower(trim(department, ' ')) AS dept_key
FROM contact_rows
"""

DROP_BLANK_EMAILS_SQL = """
SELECT load_id, line_no, first_name, last_name, company_name, address, city, state, zip,
       phone1, phone2, email, department
FROM contact_rows
WHERE email IS NOT NULL AND trim(email, ' ') <> ''
"""

BLANK_TO_NULL_SQL = """
SELECT load_id, line_no,
       nullif(trim(department, ' '), '') AS department,
       nullif(trim(address, ' '), '') AS address,
       nullif(trim(zip, ' '), '') AS zip
FROM contact_rows
"""

STATE_CODE_FILTER_SQL = """
SELECT load_id, line_no, upper(trim(state, ' ')) AS state
FROM contact_rows
WHERE regexp_full_match(upper(trim(state, ' ')), '[A-Z]{2}')
"""

DISTINCT_DEPARTMENTS_SQL = """
SELECT DISTINCT trim(department, ' ') AS name
FROM contact_rows
WHERE department IS NOT NULL AND trim(department, ' ') <> ''
"""

DISTINCT_MEMBERSHIPS_SQL = """
SELECT DISTINCT lower(trim(email, ' ')) AS email_key, trim(department, ' ') AS department
FROM contact_rows
WHERE email IS NOT NULL AND trim(email, ' ') <> ''
  AND department IS NOT NULL AND trim(department, ' ') <> ''
"""
