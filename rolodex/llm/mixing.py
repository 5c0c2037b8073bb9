"""Mix sources to target weights, cutting each at its exact budget of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolodex.llm.tables import WORD_PATTERN, read_table, with_row_key
from rolodex.runtime import stored

#: Ranges of the random key in each source; a running sum works on one range at a time.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: float) -> DataFrame:
    """Add `target` to `sizes` (source, source_size), which has a row for each source.

    Sources in code-point order, null last, take the weights in turn. Together
    they get `share` times all words. A target stops at `epochs` times its
    source's size, and what it leaves goes to the others by weight. In order of
    size against weight, the sources that reach their limit come first, so one
    running sum finds the level of the rest.
    """
    ranked = sizes.withColumn("i", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("i") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", epochs * F.col("source_size"))
    every = Window.orderBy(F.col("most") / F.col("weight"), "i")
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(every.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(whole) - full) / open_weight
    levelled = ranked.withColumn("level", F.when(level * F.col("weight") < F.col("most"), level))
    target = F.least("most", F.coalesce(F.max("level").over(whole) * F.col("weight"), F.col("most")))
    return levelled.select("source", "source_size", target.alias("target"))


def mixture(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """How many words of each document a mixture takes, repeats counted.

    Returns (doc_id, source, size, source_size, target, taken) for each row. A
    size is the number of words; null texts have 0. Each source is read in the
    order of a hash of doc_id and `seed`, as often as its target asks, and cut at
    the exact word; so `taken` sums to the rounded target. The result depends
    only on the rows. Rows with equal doc_ids follow each other.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(
        docs.select("doc_id", "source", size.alias("size"), key.alias("key"), F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("range")),
        "sizes",
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, epochs)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    plan = ranges.join(targets, ranges["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(plan, placed["source"].eqNullSafe(plan["source"]) & (placed["range"] == plan["range"])).drop(plan["source"])
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(budget / F.col("source_size")), F.lit(0)).cast("long")
    rest = budget - passes * F.col("source_size") - F.col("before") - F.col("inside")
    taken = passes * F.col("size") + F.greatest(F.lit(0).cast("long"), F.least("size", rest))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mixture, each as often as it is taken, with the columns of `docs`.

    Documents stay whole: the one in which a source's budget ends is in if at
    least half of its words are. Rows with a null or repeated doc_id are
    documents of their own.
    """
    keyed = with_row_key(docs, "_row")
    times = mixture(keyed.withColumn("doc_id", F.col("_row")), **options).where("taken > 0")
    times = times.select(F.col("doc_id").alias("_row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    copies = F.explode(F.sequence(F.lit(1), "_times"))
    return keyed.join(times.where("_times > 0"), "_row").withColumn("_copy", copies).select(docs.columns)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each row of the `documents` table by the standard mixture."""
    return mixture(read_table(spark, folder, "documents"))
