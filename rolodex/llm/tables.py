"""Spark helpers shared by the corpus operators: stored intermediates, running totals, components."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolodex.operators.links import components
from rolodex.runtime import stored

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """`df.mapInArrow(run, schema)`, with workers that import this package from where the driver did."""
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return df.mapInArrow(run, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """Add `name`: a number for each row that no other row has, in the order of doc_id, null first.

    Unique doc_ids are the numbers themselves. If any repeats or is null, all rows
    are numbered and stored, so that every reader sees the same numbers.
    """
    keyed = docs.withColumn(name, F.col("doc_id").cast("long"))
    if keyed.groupBy(name).agg(F.count(F.lit(1)).alias("_n")).where(F.col(name).isNull() | (F.col("_n") > 1)).isEmpty():
        return keyed
    # The first number splits rows of one doc_id over several ranges.
    spread = docs.withColumn(name, F.monotonically_increasing_id()).repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id", name)
    return stored(spread.sortWithinPartitions("doc_id", name).withColumn(name, F.monotonically_increasing_id()), "rows")


def running_start(df: DataFrame, order: list[str], value: str, start: str) -> DataFrame:
    """Add `start`: the sum of `value` over all rows before this one in `order`.

    The rows are range-partitioned in order and stored, each partition sums its
    own rows, and the totals of the partitions before it (one row a partition)
    are added. No task sees more than its range.
    """
    spark = df.sparkSession
    ranged = stored(
        df.repartitionByRange(shuffle_partitions(spark), *order)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn(start, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, "_range")
        .withColumn(start, F.col(start) + F.col("_offset"))
        .drop("_range", "_offset")
    )


def numbered_within(df: DataFrame, group: str, key: Column, number: str) -> DataFrame:
    """Add `number`: a gapless position from 0 of each row within its `group`, in no stated order.

    `key` must spread the rows evenly, like a hash of their id. A group is
    numbered in as many parts as there are shuffle partitions, so one that holds
    most rows still runs in many tasks.
    """
    parts = shuffle_partitions(df.sparkSession)
    df = df.withColumn("_part", F.pmod(key, F.lit(parts)))
    sizes = df.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_part").orderBy(key)
    return (
        df.withColumn(number, F.row_number().over(inside).cast("long") - 1)
        .join(offsets, [group, "_part"])
        .withColumn(number, F.col(number) + F.col("_offset"))
        .drop("_part", "_offset")
    )
