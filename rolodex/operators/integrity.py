"""Integrity checks that a database would enforce, run as table-level jobs.

Parquet tables accept no NOT NULL, UNIQUE, REFERENCES or CHECK constraint,
so each constraint of the model becomes a query that returns its violations.
Callers run them as their own action before writing, so nothing can prune
them away.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import is_state_code
from rolodex.model import FOREIGN_KEYS, REQUIRED_COLUMNS, TABLES, UNIQUE_KEYS, Directory


def _union(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), dfs)


def check_not_null(d: Directory) -> DataFrame:
    """NULL count of every required column, zeros included (one row per column)."""
    parts = []
    for table in TABLES:
        cols = REQUIRED_COLUMNS[table]
        counts = d.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in cols
        ])).alias("s"))
        parts.append(stacked.select(
            F.lit(f"dir_{table}").alias("table_name"), "s.column_name", "s.nulls"
        ))
    return _union(parts)


def check_unique(d: Directory) -> DataFrame:
    """Every primary or natural key value held by two or more rows."""
    parts = []
    for table in TABLES:
        for key in UNIQUE_KEYS[table]:
            df = d.table(table).select(*key)
            not_null = functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
            dup = df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
            parts.append(dup.select(
                F.lit(f"dir_{table}").alias("table_name"),
                F.lit(",".join(key)).alias("key_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                "copies",
            ))
    return _union(parts)


def check_foreign_keys(d: Directory) -> DataFrame:
    """Non-NULL references with no parent row, with the number of child rows holding each."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        refs = (
            d.table(child).filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = d.table(parent).select(F.col(pcol).alias("missing_id"))
        parts.append(refs.join(parents, "missing_id", "left_anti").select(
            F.lit(f"dir_{child}").alias("child_table"), F.lit(col).alias("fk_column"),
            F.col("missing_id").cast("long").alias("missing_id"), F.col("rows").cast("long").alias("rows"),
        ))
    return _union(parts)


def check_state_code(d: Directory) -> DataFrame:
    """States whose code is not two ASCII letters (lower case passes)."""
    return d.states.filter(~is_state_code("code")).select("state_id", "code")


def audit_directory(d: Directory) -> DataFrame:
    """One row per constraint (44 in all) with its number of violations, zeros included."""
    not_null = check_not_null(d).select(
        F.lit("not_null").alias("rule"), "table_name", F.col("column_name").alias("constraint_name"),
        F.col("nulls").alias("violations"),
    )
    dup = check_unique(d).groupBy("table_name", "key_name").agg(F.sum(F.col("copies") - 1).alias("v"))
    key_rows = [(f"dir_{t}", ",".join(k)) for t in TABLES for k in UNIQUE_KEYS[t]]
    spark = d.states.sparkSession
    all_keys = spark.createDataFrame(key_rows, "table_name string, key_name string")
    unique = all_keys.join(dup, ["table_name", "key_name"], "left").select(
        F.lit("unique").alias("rule"), "table_name", F.col("key_name").alias("constraint_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
    )
    fk = check_foreign_keys(d).groupBy("child_table", "fk_column").agg(F.sum("rows").alias("v"))
    fk_rows = [(f"dir_{c}", col) for c, col, _, _ in FOREIGN_KEYS]
    all_fks = spark.createDataFrame(fk_rows, "child_table string, fk_column string")
    foreign = all_fks.join(fk, ["child_table", "fk_column"], "left").select(
        F.lit("foreign_key").alias("rule"), F.col("child_table").alias("table_name"),
        F.col("fk_column").alias("constraint_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
    )
    state = d.states.agg(F.count_if(~is_state_code("code")).cast("long").alias("violations")).select(
        F.lit("state_code").alias("rule"), F.lit("dir_states").alias("table_name"),
        F.lit("code").alias("constraint_name"), "violations",
    )
    return _union([not_null, unique, foreign, state])


def integrity_violations(d: Directory) -> DataFrame:
    """The constraints of audit_directory that have at least one violation."""
    return audit_directory(d).filter(F.col("violations") > 0)


def violations_over_time(versions: dict[str, DataFrame], first: int, last: int) -> DataFrame:
    """(step, rule, table_name, constraint_name, violations): what `integrity_violations` finds in the directory after each load.

    `versions` has every version of each table's rows, with the loads `since` which and
    `until` which it holds. Rows stay once they are there, so only versions that break a
    rule at some time are followed over the loads `first` to `last`.
    """
    def after_loads(df: DataFrame, *columns: str) -> DataFrame:
        begin, end = F.greatest("since", F.lit(first)), F.least(F.col("until") - 1, F.lit(last))
        return df.where(begin <= end).select(*columns, F.explode(F.sequence(begin, end)).alias("step"))

    def found(rule: str, table: str, name: str, steps: DataFrame, n=F.count(F.lit(1))) -> DataFrame:
        labels = [F.lit(v).alias(c) for v, c in ((rule, "rule"), (f"dir_{table}", "table_name"), (name, "constraint_name"))]
        return steps.groupBy("step").agg(n.alias("violations")).select("step", *labels, "violations")

    parts = [found("state_code", "states", "code", after_loads(versions["states"].where(~is_state_code("code"))))]
    for table in TABLES:
        rows = versions[table]
        # One scan a table: planning one for each column takes longer than reading them all.
        absent = F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in REQUIRED_COLUMNS[table]]))
        nulls = after_loads(rows.select(F.explode(absent).alias("constraint_name"), "since", "until"), "constraint_name")
        nulls = nulls.groupBy("step", "constraint_name").agg(F.count(F.lit(1)).alias("violations"))
        parts.append(nulls.withColumns({"rule": F.lit("not_null"), "table_name": F.lit(f"dir_{table}")}))
        for key in UNIQUE_KEYS[table]:
            held = rows.select(*key, "since", F.least("until", F.lit(last + 1)).alias("until")).dropna(subset=key)
            # The versions of one row follow each other without a gap; those of several rows overlap.
            shared = held.groupBy(*key).agg(
                F.sum(F.col("until") - F.col("since")).alias("held"), (F.max("until") - F.min("since")).alias("span"),
            ).where("held > span").select(*key)
            copies = after_loads(held.join(shared, key, "left_semi"), *key).groupBy(*key, "step").agg(F.count(F.lit(1)).alias("copies"))
            parts.append(found("unique", table, ",".join(key), copies.where("copies > 1"), F.sum(F.col("copies") - 1)))
    for child, col, parent, pcol in FOREIGN_KEYS:
        refs = versions[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("id"), "since", "until").agg(F.count(F.lit(1)).alias("n"))
        born = versions[parent].groupBy(F.col(pcol).alias("id")).agg(F.min("since").alias("born"))
        lacking = refs.join(born, "id", "left").withColumn("until", F.least("until", "born")).where("since < until")
        parts.append(found("foreign_key", child, col, after_loads(lacking, "n"), F.sum("n")))
    return _union(parts)


# Reference SQL (DuckDB, snapshot tables as views named dir_<table>), built from the
# same key declarations as the checks.

def _not_null_sql() -> str:
    parts = [
        f"SELECT 'dir_{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM dir_{t}"
        for t in TABLES for c in REQUIRED_COLUMNS[t]
    ]
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for t in TABLES:
        for key in UNIQUE_KEYS[t]:
            cols = ", ".join(key)
            value = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
            not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
            parts.append(
                f"SELECT 'dir_{t}' AS table_name, '{','.join(key)}' AS key_name, {value} AS key_value, "
                f"count(*) AS copies FROM dir_{t} WHERE {not_null} GROUP BY {cols} HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = [
        f"SELECT 'dir_{child}' AS child_table, '{col}' AS fk_column, c.{col} AS missing_id, count(*) AS rows "
        f"FROM dir_{child} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM dir_{parent} p WHERE p.{pcol} = c.{col}) GROUP BY c.{col}"
        for child, col, parent, pcol in FOREIGN_KEYS
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
CHECK_STATE_CODE_SQL = """
SELECT state_id, code FROM dir_states
WHERE code IS NULL OR NOT regexp_full_match(code, '[A-Za-z]{2}')
"""
