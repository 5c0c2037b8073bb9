"""Profiles of staging loads and of the stored directory.

Everything here is a grouped aggregation, so Spark combines map-side before
shuffling and a hot email or a very large load never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolodex.functions.text import is_blank, is_clean_state, trim_spaces
from rolodex.operators.keys import rank_rows

CONTACT_COUNT_LABEL = "contactos="
TOP_DUPLICATES = 5
# Relative standard deviation asked of the distinct-email sketch; well inside a 5% error bound.
EMAIL_SKETCH_RSD = 0.01


def staging_count(rows: DataFrame, *by: str) -> DataFrame:
    """Number of raw rows, repeats and NULL fields included; of each load, if `by` names its column."""
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("staging_rows"))


def duplicate_emails(rows: DataFrame, *by: str) -> DataFrame:
    """The five most repeated raw emails (no trim, case kept, NULL is a group); of each load, if `by` names its column."""
    groups = rows.groupBy(*by, "email").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 1)
    order = [F.col("c").desc(), F.col("email").asc_nulls_last()]
    if by:  # Spark takes the first rows of each load in every task before it brings them together
        ranked = groups.withColumn("position", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        return ranked.where(F.col("position") <= TOP_DUPLICATES).select(*by, "position", "email", "c")
    return rank_rows(groups.orderBy(*order).limit(TOP_DUPLICATES), order, "position").select(
        F.col("position").cast("int").alias("position"), "email", "c"
    )


def contact_count_line(contacts: DataFrame) -> DataFrame:
    """'contactos=N' for the number of stored contacts."""
    return contacts.agg(
        F.concat(F.lit(CONTACT_COUNT_LABEL), F.count(F.lit(1)).cast("string")).alias("report")
    )


def _lines(contact_rows: DataFrame) -> DataFrame:
    """One row per (load_id, line_no) with the number of copies delivered."""
    return contact_rows.groupBy("load_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("file_name", "received_at", "email", "state", "department")],
    )


def redelivered_loads(contact_rows: DataFrame) -> DataFrame:
    """Loads in which some line arrived more than once."""
    per_load = _lines(contact_rows).groupBy("load_id").agg(
        F.first("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("lines"),
        F.max("copies").alias("deliveries"),
    )
    return per_load.filter(F.col("deliveries") > 1).select("load_id", "file_name", "lines", "deliveries")


def approx_distinct_email_keys(contact_rows: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct case-folded emails per load.

    Duplicate deliveries repeat the same keys, which a distinct-count sketch
    ignores by construction, so no deduplication pass is needed.
    """
    key = F.when(~is_blank("email"), F.lower(trim_spaces("email")))
    return contact_rows.groupBy("load_id").agg(
        F.approx_count_distinct(key, EMAIL_SKETCH_RSD).cast("double").alias("email_keys")
    )


def load_quality_report(contact_rows: DataFrame) -> DataFrame:
    """Per-load profile of lines, deliveries, emails, bad states and missing departments."""
    lines = _lines(contact_rows).withColumns({
        "email_key": F.when(~is_blank("email"), F.lower(trim_spaces("email"))),
        "clean_state": F.upper(trim_spaces("state")),
    })
    keys = (
        lines.filter(F.col("email_key").isNotNull())
        .groupBy("load_id", "email_key").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("load_id").agg(
            F.count(F.lit(1)).alias("email_keys"),
            F.count_if(F.col("n") >= 2).alias("repeated_keys"),
        )
    )
    bad_state = (
        F.col("clean_state").isNotNull() & (F.col("clean_state") != "") & ~is_clean_state("clean_state")
    )
    per_load = lines.groupBy("load_id").agg(
        F.first("file_name").alias("file_name"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.max("copies").alias("deliveries"),
        F.count_if(F.col("email_key").isNotNull()).alias("with_email"),
        F.count_if(bad_state).alias("bad_states"),
        F.count_if(is_blank("department")).alias("no_department"),
    )
    return per_load.join(keys, "load_id", "left").select(
        "load_id", "file_name", "received_at", "lines", "deliveries", "with_email",
        F.coalesce("email_keys", F.lit(0)).cast("long").alias("email_keys"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        "bad_states", "no_department",
    )


# Reference SQL (DuckDB, tables as views under their names).

STAGING_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS staging_rows FROM contact_rows"

DUPLICATE_EMAILS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c DESC, email ASC NULLS LAST) AS INTEGER) AS position, email, c
FROM (SELECT email, count(*) AS c FROM contact_rows GROUP BY email HAVING count(*) > 1)
ORDER BY c DESC, email ASC NULLS LAST
LIMIT 5
"""

CONTACT_COUNT_SQL = "SELECT 'contactos=' || CAST(count(*) AS VARCHAR) AS report FROM dir_contacts"

REDELIVERED_LOADS_SQL = """
WITH l AS (
  SELECT load_id, line_no, count(*) AS copies, min(file_name) AS file_name
  FROM contact_rows GROUP BY load_id, line_no
)
SELECT load_id, min(file_name) AS file_name, count(*) AS lines, max(copies) AS deliveries
FROM l GROUP BY load_id HAVING max(copies) > 1
"""

LOAD_QUALITY_REPORT_SQL = """
WITH l AS (
  SELECT load_id, line_no, count(*) AS copies, min(file_name) AS file_name,
         min(received_at) AS received_at, min(email) AS email, min(state) AS state,
         min(department) AS department
  FROM contact_rows GROUP BY load_id, line_no
), k AS (
  SELECT load_id, line_no, copies, file_name, received_at,
         CASE WHEN email IS NOT NULL AND trim(email, ' ') <> '' THEN lower(trim(email, ' ')) END AS email_key,
         upper(trim(state, ' ')) AS s, department
  FROM l
), keys AS (
  SELECT load_id, count(*) AS email_keys, count(*) FILTER (WHERE n >= 2) AS repeated_keys
  FROM (SELECT load_id, email_key, count(*) AS n FROM k WHERE email_key IS NOT NULL GROUP BY 1, 2)
  GROUP BY load_id
)
SELECT k.load_id, min(file_name) AS file_name, min(received_at) AS received_at,
       count(*) AS lines, max(copies) AS deliveries,
       count(*) FILTER (WHERE email_key IS NOT NULL) AS with_email,
       CAST(coalesce(min(keys.email_keys), 0) AS BIGINT) AS email_keys,
       CAST(coalesce(min(keys.repeated_keys), 0) AS BIGINT) AS repeated_keys,
       count(*) FILTER (WHERE s IS NOT NULL AND s <> '' AND NOT regexp_full_match(s, '[A-Z]{2}')) AS bad_states,
       count(*) FILTER (WHERE department IS NULL OR trim(department, ' ') = '') AS no_department
FROM k LEFT JOIN keys ON keys.load_id = k.load_id
GROUP BY k.load_id
"""
