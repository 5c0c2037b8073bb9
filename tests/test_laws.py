"""Laws of the load and profile jobs on the small tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rolodex.functions.text import is_blank
from rolodex.model import TABLES, Directory
from rolodex.operators.load import apply_batch
from rolodex.operators.profile import approx_distinct_email_keys
from rolodex.operators.survivorship import survivors

TS1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
TS2 = dt.datetime(2027, 2, 1, tzinfo=dt.timezone.utc)


def _rows(data_root):
    return os.path.join(data_root, "sf0.001", "contact_rows.parquet")


def test_email_estimate_within_five_percent(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "contact_rows.parquet"))
    exact = {
        r["load_id"]: r["n"]
        for r in rows.filter(~is_blank("email"))
        .groupBy("load_id").agg(F.count_distinct(F.lower(F.trim("email"))).alias("n")).collect()
    }
    for r in approx_distinct_email_keys(rows).collect():
        want = exact.get(r["load_id"], 0)
        assert abs(r["email_keys"] - want) <= 0.05 * want


def test_applying_a_load_again_changes_only_updated_at(spark, data_root):
    rows = spark.read.parquet(_rows(data_root))
    surv = survivors(rows).persist()
    once = apply_batch(Directory.empty(spark), rows, surv, TS1)
    once = Directory(**{n: once.table(n).persist() for n in TABLES})
    twice = apply_batch(once, rows, surv, TS2)
    for name in TABLES:
        a, b = once.table(name), twice.table(name)
        if name == "contacts":
            assert b.filter(F.col("updated_at") != F.lit(TS2)).count() == 0
            a, b = a.drop("updated_at"), b.drop("updated_at")
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr), name
