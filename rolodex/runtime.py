"""Session-level helpers: the shared work folder and scoped caching."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_scopes: list[list[DataFrame]] = []


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by `spark.checkpoint.dir`."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; use a fresh scratch folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run's outputs."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the cluster's shared folder and read back.

    Cuts the lineage: whatever reads the result survives lost executors without
    computing it again, and every reader sees the same rows.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def write_parts(df: DataFrame, column: str, folder: str) -> None:
    """Write `df` partitioned by `column`, the rows of one value in few files: a large value is split, small ones share a task."""
    df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(folder)


def at_once(*jobs: Callable[[], object]) -> list:
    """The results of independent `jobs`, whose Spark jobs share the cluster instead of waiting for each other."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def remember(df: DataFrame) -> DataFrame:
    """Persist `df` until the innermost open cache scope closes."""
    df = df.persist()
    if _scopes:
        _scopes[-1].append(df)
    return df


@contextlib.contextmanager
def cache_scope() -> Iterator[None]:
    """Unpersist every DataFrame remembered inside the block when it ends."""
    _scopes.append([])
    try:
        yield
    finally:
        for df in _scopes.pop():
            df.unpersist()
