"""JSON Lines export of the flat directory, NULL fields written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodex.model import Directory
from rolodex.operators.lookups import FLAT_COLUMNS, contacts_flat

JSON_OPTIONS = {"ignoreNullFields": "false"}


def export_json(d: Directory) -> DataFrame:
    """contact_id and the contact's flat row as one JSON object (all ten keys always present)."""
    flat = contacts_flat(d)
    return flat.select("contact_id", F.to_json(F.struct(*FLAT_COLUMNS), JSON_OPTIONS).alias("json"))


def write_json_lines(d: Directory, folder: str) -> None:
    """Write one UTF-8 JSON object per contact and line into a new folder."""
    export_json(d).select(F.col("json").alias("value")).write.mode("errorifexists").text(folder)
