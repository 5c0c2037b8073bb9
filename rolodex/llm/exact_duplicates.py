"""Exact duplicates by Grace hash partitioning, comparing complete texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.llm.tables import map_batches, read_table
from rolodex.runtime import stored

#: Text that one table in memory may hold. Records that do not fit go to the next level's files.
TABLE_BYTES = 64 << 20


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows and name, for each, the first row of this task with the same text; only that one keeps it."""
    row, seen, held = TaskContext.get().partitionId() << 40, {}, 0
    for batch in batches:
        rows, firsts, texts = [], [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            text = text or b""
            first = seen.setdefault(text, row)
            rows.append(row)
            firsts.append(first)
            texts.append(text if first == row else None)
            if first == row:
                held += len(text)
                if held > TABLE_BYTES:
                    seen, held = {}, 0
            row += 1
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(rows, pa.int64()), pa.array(firsts, pa.int64()), pa.array(texts, pa.binary())],
            ["doc_id", "row", "first", "text"],
        )


def _grouped(table_bytes: int):
    """Look every text up in a table of complete texts; once the table is full, pass on those that it lacks.

    Python's dict is the table: open addressing, and equal only if all bytes are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            groups, digests, left = [], [], []
            for first, text in zip(batch["first"].to_pylist(), batch["text"].to_pylist()):
                entry = table.get(text)
                if entry is None and (not table or held + len(text) <= table_bytes):
                    entry = table[text] = (first, hashlib.sha256(text).hexdigest())
                    held += len(text)
                groups.append(entry and entry[0])
                digests.append(entry and entry[1])
                left.append(None if entry else text)
            yield pa.RecordBatch.from_arrays(
                [batch["first"], pa.array(groups, pa.int64()), pa.array(digests, pa.string()), pa.array(left, pa.binary())],
                ["first", "group", "text_sha256", "text"],
            )

    return run


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group rows of `docs` whose texts are identical; null counts as empty.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one for each row.
    The row with the largest doc_id stays; of rows that repeat it, just one. A
    null doc_id counts as smallest. Other columns are ignored.

    Each task first collapses the copies that it reads, so a text that fills a
    third of the table reaches its bucket once a task. Buckets are filled by hash
    of the text. What exceeds a bucket's table is written out and partitioned
    again by another hash, until all is placed.
    """
    members = stored(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _combined, "doc_id long, row long, first long, text binary"), "texts")
    placed, level = [], 0
    pending = members.where("text is not null").select("first", "text")
    while size := pending.agg(F.sum(F.length("text") + 1)).first()[0]:
        buckets = 1 + 2 * size // table_bytes
        spread = pending.repartition(buckets, F.xxhash64("text", F.lit(level)))
        level_out = stored(map_batches(spread, _grouped(table_bytes), "first long, group long, text_sha256 string, text binary"), "buckets")
        placed.append(level_out.where("group is not null").drop("text"))
        pending = level_out.where("group is null").select("first", "text")
        level += 1
    if not placed:
        return docs.sparkSession.createDataFrame([], "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string")
    groups = placed[0]
    for more in placed[1:]:
        groups = groups.unionByName(more)

    local = members.groupBy("first").agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count(F.lit(1)).alias("n"))
    local = local.join(groups, "first")
    whole = local.groupBy("group").agg(F.max("top").alias("top"), F.sum("n").alias("group_size"))
    answers = local.select("first", "group", "text_sha256").join(whole, "group")
    return members.select("doc_id", "row", "first").join(answers, "first").select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"), "text_sha256"
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts in the `documents` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
