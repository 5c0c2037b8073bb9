"""The directory model: eight typed tables, their keys and their foreign keys.

Keys and references are declared once here, as data, so that merges, id
assignment and integrity checks can be written against them generically.
"""

from __future__ import annotations

import dataclasses
import functools
import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from rolodex.runtime import at_once

STAGING_COLUMNS = [
    "first_name", "last_name", "company_name", "address", "city", "state",
    "zip", "phone1", "phone2", "email", "department",
]



def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ(), True) for name, typ in cols])


TABLE_SCHEMAS: dict[str, StructType] = {
    "states": _schema(("state_id", LongType), ("code", StringType), ("name", StringType)),
    "cities": _schema(("city_id", LongType), ("name", StringType), ("state_id", LongType)),
    "companies": _schema(("company_id", LongType), ("name", StringType)),
    "departments": _schema(("department_id", LongType), ("name", StringType)),
    "contacts": _schema(
        ("contact_id", LongType), ("first_name", StringType), ("last_name", StringType),
        ("email", StringType), ("company_id", LongType), ("department_id", LongType),
        ("created_at", TimestampType), ("updated_at", TimestampType),
    ),
    "addresses": _schema(
        ("contact_id", LongType), ("city_id", LongType), ("address", StringType), ("zip", StringType),
    ),
    "phones": _schema(("contact_id", LongType), ("kind", StringType), ("number", StringType)),
    "memberships": _schema(("contact_id", LongType), ("department_id", LongType)),
}

TABLES = list(TABLE_SCHEMAS)

# Columns that must never be NULL, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "states": ["state_id", "code", "name"],
    "cities": ["city_id", "name", "state_id"],
    "companies": ["company_id", "name"],
    "departments": ["department_id", "name"],
    "contacts": ["contact_id", "first_name", "last_name", "email", "created_at", "updated_at"],
    "addresses": ["contact_id"],
    "phones": ["contact_id", "kind", "number"],
    "memberships": ["contact_id", "department_id"],
}

# Primary and natural keys, per table, in the order they are reported.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "states": [["state_id"], ["code"]],
    "cities": [["city_id"], ["name", "state_id"]],
    "companies": [["company_id"], ["name"]],
    "departments": [["department_id"], ["name"]],
    "contacts": [["contact_id"], ["email"]],
    "addresses": [["contact_id"]],
    "phones": [["contact_id", "kind"]],
    "memberships": [["contact_id", "department_id"]],
}

# (child table, column, parent table, parent id column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("cities", "state_id", "states", "state_id"),
    ("contacts", "company_id", "companies", "company_id"),
    ("contacts", "department_id", "departments", "department_id"),
    ("addresses", "contact_id", "contacts", "contact_id"),
    ("addresses", "city_id", "cities", "city_id"),
    ("phones", "contact_id", "contacts", "contact_id"),
    ("memberships", "contact_id", "contacts", "contact_id"),
    ("memberships", "department_id", "departments", "department_id"),
]

# The id column that new rows of a table receive.
ID_COLUMNS = {
    "states": "state_id",
    "cities": "city_id",
    "companies": "company_id",
    "departments": "department_id",
    "contacts": "contact_id",
}


@dataclass(frozen=True)
class Directory:
    """The eight directory tables, each a DataFrame in the model's schema."""

    states: DataFrame
    cities: DataFrame
    companies: DataFrame
    departments: DataFrame
    contacts: DataFrame
    addresses: DataFrame
    phones: DataFrame
    memberships: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Directory":
        return dataclasses.replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    @staticmethod
    def empty(spark: SparkSession) -> "Directory":
        return Directory(**{n: spark.createDataFrame([], s) for n, s in TABLE_SCHEMAS.items()})

    @staticmethod
    def from_tables(tables: dict[str, DataFrame]) -> "Directory":
        return Directory(**{n: conform(tables[n], n) for n in TABLES})

    @staticmethod
    def read(spark: SparkSession, folder: str, prefix: str = "") -> "Directory":
        """Read the eight tables from `folder/{prefix}{table}.parquet` with fixed schemas.

        `folder@v12` is the directory after load 12, from tables that keep every version of their rows.
        """
        if state := re.fullmatch(r"(.+)@v(\d+)", folder):
            return directory_after(read_versions(spark, state[1]), int(state[2]))
        return Directory(**{
            n: conform(spark.read.parquet(os.path.join(folder, f"{prefix}{n}.parquet")), n)
            for n in TABLES
        })

    def write(self, folder: str) -> None:
        """Write all eight tables under a new folder; the folder is complete once all return."""
        at_once(*[
            functools.partial(self.table(name).write.mode("errorifexists").parquet, os.path.join(folder, f"{name}.parquet"))
            for name in TABLES
        ])

    def persist(self) -> "Directory":
        return Directory(**{n: df.persist() for n, df in self.tables().items()})

    def unpersist(self) -> None:
        for df in self.tables().values():
            df.unpersist()


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's columns to the model schema, in schema order."""
    schema = TABLE_SCHEMAS[table]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_versions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Tables that keep every version of their rows, with the loads `since` which and `until` which it holds.

    Contacts also have `born`, the load that created them.
    """
    held = _schema(("since", LongType), ("until", LongType))
    schemas = {n: StructType([*s, *held]) for n, s in TABLE_SCHEMAS.items()}
    schemas["contacts"] = StructType([*schemas["contacts"], StructField("born", LongType())])
    return {n: spark.read.schema(s).parquet(os.path.join(folder, f"{n}.parquet")) for n, s in schemas.items()}


def directory_after(versions: dict[str, DataFrame], step: int) -> Directory:
    """The directory as it was after a load."""
    return Directory.from_tables({name: df.where((F.col("since") <= step) & (F.col("until") > step)) for name, df in versions.items()})


def read_snapshot(spark: SparkSession, data_dir: str) -> Directory:
    """The exported directory snapshot, stored as `dir_<table>.parquet` files."""
    return Directory.read(spark, data_dir, prefix="dir_")
