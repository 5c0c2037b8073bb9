"""Totals of documents and tokens that follow inserts, deletes and revised counts."""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.llm.tables import map_batches
from rolodex.llm.tokens import encoded

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"


@functools.cache
def tokenizer_version(path: str) -> str:
    """Name and content hash of a tokenizer file, so that counts of another version of it are kept apart."""
    with open(path, "rb") as file:
        return f"{os.path.basename(path)}@{hashlib.file_digest(file, 'sha256').hexdigest()[:12]}"


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for each row, counted over the whole text.

    A null or empty text has no tokens, and null keys stay null. `tokenizer` is the version of the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = tokenizer_version(tokenizer)
        for batch in batches:
            sizes = [len(ids) for start in range(0, batch.num_rows, 1000) for ids in encoded(batch["text"].slice(start, 1000), tokenizer)]
            columns = [batch["doc_id"], batch["source"], batch["lang"], pa.array([name] * len(sizes), pa.string()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *KEYS, "tokens"])

    columns = F.col("doc_id").cast("long"), "source", "lang", "text"
    return map_batches(docs.select(*columns), run, "doc_id long, source string, lang string, tokenizer string, tokens long")


def signed(changes: DataFrame) -> DataFrame:
    """Changes of the totals by source, language and tokenizer.

    `changes` has `before` and `after`, each a struct of KEYS and tokens or null:
    an insert has no `before`, a delete no `after`, a revised count has both, and
    so has a document that moves to another source. Null keys are a key of their
    own; null tokens count as 0.
    """
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))
    rows = changes.select(F.explode(sides).alias("side")).where("side.row is not null").select("side.sign", "side.row.*")
    sums = F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens")
    return rows.groupBy(*KEYS).agg(*sums)


class TokenRollup:
    """Additive totals in a folder. A batch counts once, however often it is delivered.

    Each attempt appends its summed changes under a name of its own, and then one
    line that names the batch and the attempt. Attempts without that line, left
    by a run that stopped, do not count; of two that finish, one does.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.deltas, self.commits = os.path.join(folder, "deltas"), os.path.join(folder, "commits")

    def _read(self, folder: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _committed(self) -> DataFrame:
        return self._read(self.commits, "batch string, attempt string")

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add the changes of `batch`; False if it was applied before."""
        if not self._committed().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        signed(changes).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self.deltas)
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all committed batches, without empty groups."""
        counted = self._committed().groupBy("batch").agg(F.min("attempt").alias("attempt")).select("attempt")
        rows = self._read(self.deltas, _DELTAS).join(counted, "attempt")
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
