"""Department votes and the choice of one surviving row per email.

The survivor of an email is the first of its cleaned rows in this order:
department present; more rows sharing its (case-folded) department; department
name; company present; address present; then the cleaned columns themselves,
NULLs last, as a total tie-break.

Instead of a window over each email (which would pull a shared mailbox that
holds a large share of all rows into one task), the choice is two partial
aggregations: the best row of each (email, department) group together with
the group's size, then the best group per email. Both reduce map-side, so a
hot email is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import has_text, is_blank
from rolodex.model import STAGING_COLUMNS
from rolodex.operators.cleanse import CLEAN_FIELDS_SQL, clean_fields, with_match_keys

TIE_BREAK = [
    "email", "first_name", "last_name", "company_name", "address",
    "city", "state", "zip", "phone1", "phone2",
]


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Cleaned rows with an email, plus their email and department keys."""
    kept = rows.filter(~is_blank("email"))
    return with_match_keys(clean_fields(kept))


def department_frequency(rows: DataFrame) -> DataFrame:
    """Rows per (email_key, dept_key); NULL and '' departments are separate groups."""
    return keyed_rows(rows).groupBy("email_key", "dept_key").agg(F.count(F.lit(1)).alias("dept_count"))


def _nulls_last(c: str) -> Column:
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def _in_group() -> Column:
    """Rank inside an (email_key, dept_key) group: rules 3 to 6.

    Rule 3 only decides between present departments, so blank ones share one value.
    """
    return F.struct(
        F.when(has_text("department"), F.col("department")).otherwise(F.lit("")).alias("r3"),
        (~has_text("company_name")).alias("r4"),
        (~has_text("address")).alias("r5"),
        F.struct(*[_nulls_last(c).alias(c) for c in TIE_BREAK]).alias("r6"),
    )


def _row_of(best: str) -> list[Column]:
    """The ranking struct carries every column but the department, whose output form (blank as NULL) is rule 3's value."""
    return [*[F.col(f"{best}.r6.{c}.v").alias(c) for c in TIE_BREAK], F.nullif(F.col(f"{best}.r3"), F.lit("")).alias("department")]


def survivors(rows: DataFrame, per_load: bool = False) -> DataFrame:
    """One whole cleaned row per email_key; department '' is returned as NULL.

    With `per_load`, each load_id has survivors of its own, chosen among its rows.
    """
    load = ["load_id"] if per_load else []
    keyed = keyed_rows(rows)
    groups = keyed.groupBy(*load, "email_key", "dept_key").agg(
        F.count(F.lit(1)).alias("dept_count"),
        F.min(_in_group()).alias("best"),
    )
    # Rules 1 and 2 are constant inside a group, so the overall first row is
    # the minimum over groups of (rule 1, rule 2, the group's best row).
    overall = F.struct(
        (F.col("dept_key").isNull() | (F.col("dept_key") == "")).alias("r1"),
        (-F.col("dept_count")).alias("r2"),
        F.col("best").alias("best"),
    )
    winners = groups.groupBy(*load, "email_key").agg(F.min(overall).alias("w"))
    return winners.select(*load, "email_key", *_row_of("w.best")).select(*load, "email_key", *STAGING_COLUMNS)


def survivors_of_loads(contact_rows: DataFrame) -> DataFrame:
    """What `survivors` chooses for each load_id, with copies of a line counted once.

    Rows equal in (load_id, line_no) must be copies. The department that wins an
    email is found on the few columns that decide it, so that whole rows, with their
    long addresses, move between tasks only once.
    """
    keyed = keyed_rows(contact_rows).withColumn("dept", F.coalesce("dept_key", F.lit("")))
    lines = keyed.select("load_id", "line_no", "email_key", "dept", F.col("dept_key").isNull().alias("missing"), _in_group()["r3"].alias("name"))
    counts = lines.dropDuplicates(["load_id", "line_no"]).groupBy("load_id", "email_key", "dept", "missing").agg(
        F.count(F.lit(1)).alias("n"), F.min("name").alias("name"),
    )
    first = F.min(F.struct((F.col("dept") == "").alias("blank"), (-F.col("n")).alias("n"), "name", "dept"))
    # NULL and '' departments are separate groups; if both are as large, the better of their rows is taken.
    blank = lambda missing: F.max(F.when((F.col("dept") == "") & (F.col("missing") == missing), F.col("n")))
    won = counts.groupBy("load_id", "email_key").agg(first.alias("w"), blank(True).alias("n_null"), blank(False).alias("n_empty")).select(
        "load_id", "email_key", "w.dept", (F.col("w.blank") & F.coalesce(F.col("n_null") == -F.col("w.n"), F.lit(False))).alias("null_won"),
        (~F.col("w.blank") | F.coalesce(F.col("n_empty") == -F.col("w.n"), F.lit(False))).alias("text_won"),
    )
    best = keyed.groupBy("load_id", "email_key", "dept").agg(
        F.min(F.when(F.col("dept_key").isNull(), _in_group())).alias("of_null"), F.min(F.when(F.col("dept_key").isNotNull(), _in_group())).alias("of_text"),
    )
    row = F.least(F.when(F.col("null_won"), F.col("of_null")), F.when(F.col("text_won"), F.col("of_text")))
    chosen = best.join(won, ["load_id", "email_key", "dept"]).select("load_id", "email_key", row.alias("best"))
    return chosen.select("load_id", "email_key", *_row_of("best")).select("load_id", "email_key", *STAGING_COLUMNS)


# Reference SQL (DuckDB): the first row of each email_key in the order above.

SURVIVORS_SQL = f"""
WITH cleaned AS (
  SELECT *, lower(email) AS email_key, lower(department) AS dept_key FROM ({CLEAN_FIELDS_SQL}) WHERE email <> ''
), votes AS (
  SELECT email_key, dept_key, count(*) AS dept_count FROM cleaned GROUP BY ALL
), best AS (
  SELECT c.email_key, first(c ORDER BY
    coalesce(c.department, '') = '', v.dept_count DESC, coalesce(c.department, ''),
    coalesce(c.company_name, '') = '', coalesce(c.address, '') = '',
    {", ".join(f"c.{name} NULLS LAST" for name in TIE_BREAK)}) AS row
  FROM cleaned c JOIN votes v ON v.email_key = c.email_key AND v.dept_key IS NOT DISTINCT FROM c.dept_key
  GROUP BY c.email_key
)
SELECT email_key, {", ".join(f"row.{name} AS {name}" for name in STAGING_COLUMNS[:-1])}, nullif(row.department, '') AS department
FROM best
"""

DEPARTMENT_FREQUENCY_SQL = """
SELECT lower(trim(email, ' ')) AS email_key, lower(trim(department, ' ')) AS dept_key,
       count(*) AS dept_count
FROM contact_rows
WHERE email IS NOT NULL AND trim(email, ' ') <> ''
GROUP BY 1, 2
"""
