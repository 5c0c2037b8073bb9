"""Stable ids and global ranks.

New rows get `largest existing id + rank of their natural key`, ranked in
code-point order, so ids never depend on partitioning or file order. For a
global rank the rows are range-partitioned in order and stored (so the sampled
boundaries cannot change if a task is retried), numbered inside each partition
and shifted by the sizes of the partitions before them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolodex.runtime import stored

_LOCAL_BITS = 33


def join_known(df: DataFrame, other: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join on `key`, in which rows without a key are spread over all tasks by `row_id`.

    They match nothing, and a plain join would send every one of them to the same task.
    """
    spread = F.coalesce(F.col(key), F.xxhash64(row_id).cast(df.schema[key].dataType))
    other = other.withColumnRenamed(key, "_key")
    return df.join(other, (spread == F.col("_key")) & (F.col(key) == F.col("_key")), "left").drop("_key")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in the table, 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def rank_rows(df: DataFrame, order: list[str | Column], rank_col: str, base: int = 0) -> DataFrame:
    """Add `rank_col` = base + 1-based position of each row in `order`.

    `order` should be a total order on the rows; rows that tie on it get
    distinct ranks in an unspecified order.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ranges",
    )
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, whatever the number of rows.
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_offset") + local + F.lit(1 + base))
        .drop("_mid", "_pid", "_offset")
    )


def assign_ids(new_rows: DataFrame, key: list[str], id_col: str, base: int) -> DataFrame:
    """Give rows unique ids `base + 1, base + 2, ...` in code-point order of `key`."""
    return rank_rows(new_rows, [F.col(k).asc_nulls_last() for k in key], id_col, base)


def rank_within(df: DataFrame, group: list[str], order: list[str | Column], rank_col: str) -> DataFrame:
    """1-based rank of each row inside its group, without gathering a group in one task.

    The global rank over (group, order) minus the group's smallest global rank
    gives the position inside the group; the per-group minimum is a partial
    aggregation, so a group holding most rows is still split across tasks.
    """
    g_order = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranked = rank_rows(df, g_order, "_grank")
    first = ranked.groupBy(*group).agg(F.min("_grank").alias("_gfirst"))
    return (
        ranked.join(first, [ranked[g].eqNullSafe(first[g]) for g in group], "inner")
        .select(ranked["*"], first["_gfirst"])
        .withColumn(rank_col, (F.col("_grank") - F.col("_gfirst") + 1).cast("int"))
        .drop("_grank", "_gfirst")
    )


def running_totals(df: DataFrame, group: list[str], order: str, value: str, total: str, fold: Callable = F.sum) -> DataFrame:
    """Add `total`: the sum (or maximum, with F.max as `fold`) of `value` over the rows of the same group up to this one in `order`.

    The rows are range-partitioned by group and order and stored, and each
    partition adds up its own. Only groups that lie in several partitions, fewer
    than there are partitions, need the sums of earlier ones, so one group may
    hold most rows. The group columns must not be NULL.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(parts, *group, order).withColumn("_pid", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_pid", *group).agg(fold(value).alias("_sum"))
    earlier = fold("_sum").over(Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    carried = sums.withColumn("_carried", earlier).where(F.col("_carried").isNotNull()).drop("_sum")
    inside = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn(total, fold(value).over(inside))
        .join(F.broadcast(carried), ["_pid", *group], "left")
        .withColumn(total, F.greatest(total, "_carried") if fold is F.max else F.col(total) + F.coalesce("_carried", F.lit(0)))
        .drop("_pid", "_carried")
    )


def highest_ids(tables: dict[str, DataFrame], id_columns: list[str]) -> dict[str, int]:
    """The largest value of each id column in any table that has it, references without a row included; 0 if there is none."""
    found = [
        t.agg(F.max(c).alias("id")).select(F.lit(c).alias("column"), "id")
        for t in tables.values() for c in id_columns if c in t.columns
    ]
    rows = functools.reduce(DataFrame.unionByName, found).groupBy("column").agg(F.max("id").alias("id")).collect()
    return {r["column"]: r["id"] or 0 for r in rows}
