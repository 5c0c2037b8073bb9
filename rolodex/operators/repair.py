"""Make a directory satisfy its own constraints: required columns, state codes, references and keys.

Tables are repaired parents first. Each one passes on where its ids went, so that
references move to the row that was kept of several with one key.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import is_state_code
from rolodex.model import FOREIGN_KEYS, ID_COLUMNS, REQUIRED_COLUMNS, TABLE_SCHEMAS, TABLES, UNIQUE_KEYS, Directory, conform
from rolodex.operators.keys import join_known
from rolodex.runtime import stored

#: References that are cleared when their row is gone. A row with any other lost reference goes too.
CLEARED = {("contacts", "company_id"), ("contacts", "department_id"), ("addresses", "city_id")}


def _repaired(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
    """The repaired table with `_start`, each row's first column as it was, and the rows set aside."""
    columns = TABLE_SCHEMAS[name].fieldNames()
    aside = []

    def split(rows: DataFrame, rule: str, broken) -> DataFrame:
        row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        aside.append(rows.where(broken).select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), row.alias("row")))
        return rows.where(~broken)

    rows = rows.withColumns({"_start": F.col(columns[0]), "_row": F.monotonically_increasing_id()})
    rows = split(rows, "not_null", functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[name]]))
    if name == "states":
        rows = split(rows, "state_code", ~is_state_code("code"))
    for child, column, parent, _ in FOREIGN_KEYS:
        if child != name:
            continue
        rows = join_known(rows, parents[parent].withColumnRenamed("id", column), column, "_row")
        if (name, column) not in CLEARED:
            rows = split(rows, "foreign_key", F.col("kept").isNull())
        rows = rows.withColumn(column, F.col("kept")).drop("kept")
    for key in UNIQUE_KEYS[name]:
        # Stored, so that each reader sees the same row numbers.
        rows = stored(rows, "repair")
        order = [c for c in ("_start", "number", "_row") if c in rows.columns]
        first = rows.groupBy(*key).agg(F.min(F.struct(*order)).alias("_first"))
        rows = rows.join(first, key)
        if name in ID_COLUMNS and key != [ID_COLUMNS[name]]:
            parents[name] = stored(rows.select(F.col("_start").alias("id"), F.col("_first._start").alias("kept")), "moved")
        rows = split(rows, "unique", F.col("_row") != F.col("_first._row")).drop("_first")
    return stored(conform(rows, name), name), aside


def repair_directory(d: Directory) -> tuple[Directory, DataFrame]:
    """The directory without broken constraints, and the rows set aside as (table_name, rule, row).

    In each table, rows without a required value or with a bad state code go first.
    References then follow their row to the one it was merged with; lost ones are
    cleared where the model allows it, and take their row with them elsewhere. Of
    rows with one key the smallest id stays, unchanged; of addresses and phones that
    of the contact with the smallest id, then the smallest number. Text compares
    exactly. A directory without broken constraints stays as it is.
    """
    parents: dict[str, DataFrame] = {}
    tables, aside = {}, []
    for name in TABLES:
        tables[name], more = _repaired(name, d.table(name), parents)
        aside += more
    return Directory(**tables), functools.reduce(DataFrame.unionByName, aside)
