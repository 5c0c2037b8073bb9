"""Put documents into shards of equal size, linked ones together, by balanced label propagation."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolodex.llm.tables import numbered_within, read_table, running_start
from rolodex.operators.keys import join_known
from rolodex.runtime import stored

#: A link is large if it holds at least one in so many documents. There are at most as many large links.
LARGE = 1000


def _chosen(table: dict[int, float], column: str) -> Column:
    """The value of `table` for a shard. There is one for each shard, so they travel in the plan."""
    return F.element_at(F.array(*[F.lit(float(table.get(i, 0))) for i in range(max(table, default=0) + 1)]), F.col(column) + 1)


def _bytes_by(docs: DataFrame, column: str, shards: int) -> dict[int, float]:
    found = {r[0]: float(r[1]) for r in docs.groupBy(column).agg(F.sum("size")).collect() if r[0] is not None}
    return {i: found.get(i, 0.0) for i in range(shards)}


def _pairs_together(docs: DataFrame) -> int:
    """How many ordered pairs of neighbours, each document with itself included, are in one shard."""
    n = F.count(F.lit(1)).cast("decimal(12,0)")
    held = docs.where("link is not null").groupBy("link", "shard").agg((n * n).alias("pairs"))
    return int(held.agg(F.sum("pairs")).first()[0] or 0)


def _homes(docs: DataFrame, capacity: float, full: list[int]) -> DataFrame:
    """(link, all, homes): its documents, and the shards where most of a link's documents are, as many as they need room in.

    A link too large for one shard gets one more than it would fill, as others live there too. One that fits one shard and is spread over several avoids the `full` ones.
    """
    votes = docs.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))
    link = Window.partitionBy("link")
    shares = F.ceil(F.sum("bytes").over(link) / capacity)
    votes = votes.withColumn("needed", F.when(shares > 1, shares + 1).otherwise(1)).withColumn("all", F.sum("n").over(link))
    avoided = F.col("shard").isin(full) & (F.col("needed") == 1) & (F.col("n") < F.col("all"))
    ranked = votes.withColumn("place", F.row_number().over(link.orderBy(avoided, F.desc("n"), F.xxhash64("link", "shard"))))
    return ranked.where("all > 1 and place <= needed").groupBy("link", "all").agg(F.sort_array(F.collect_list("shard")).alias("homes"))


def _with_homes(docs: DataFrame, homes: DataFrame, n_docs: int) -> DataFrame:
    """Add the `homes` of each document's link. Those of large links are sent to the documents, not these to one task."""
    large = F.col("all") * LARGE >= n_docs
    sent = homes.where(large).select("link", F.col("homes").alias("_sent"))
    docs = docs.join(F.broadcast(sent), "link", "left").withColumn("_link", F.when(F.col("_sent").isNull(), F.col("link")))
    others = homes.where(~large).select(F.col("link").alias("_link"), "homes")
    return join_known(docs, others, "_link", "doc_id").withColumn("homes", F.coalesce("_sent", "homes")).drop("_sent", "_link")


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign `docs` (doc_id, size, link, ...) to shards 0 to `shards` - 1 of nearly equal total size.

    Documents with equal `link` are neighbours; null links nothing. Sizes must be
    positive. Returns the rows with `shard`. Starting from a hash of doc_id, each
    round counts the neighbours of every link by shard, and documents move to the
    shard where most are, as far as it has room besides the documents that are
    with their neighbours already. A link too large for one shard gets as many as
    it needs. The rounds end when one brings no more neighbours together. At last, shards give what exceeds an equal share, small unlinked
    documents first, to those that have less; they then differ by less than the
    size of a few small documents, or of one where all are large.
    """
    total, n_docs = docs.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not total:
        return docs.withColumn("shard", F.lit(0))
    capacity = float(total) / shards
    placed = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    full: list[int] = []
    best = None
    for turn in itertools.count():
        placed = stored(placed, "shards")
        together = _pairs_together(placed)
        if best and together <= best[0]:
            break
        chosen = F.get("homes", F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.size("homes")).cast("int"))
        wishes = _with_homes(placed, _homes(placed.where("link is not null"), capacity, full), n_docs)
        at_home = F.coalesce(F.array_contains("homes", F.col("shard")), F.lit(False))
        wishes = stored(wishes.select(*placed.columns, at_home.alias("home"), F.when(~at_home, chosen).alias("wish")), "wishes")
        best = together, placed, wishes
        settled, wanted = _bytes_by(wishes.where("home"), "shard", shards), _bytes_by(wishes, "wish", shards)
        if not any(wanted.values()):
            break
        quota = {i: max(0.0, capacity - settled[i]) / max(wanted[i], 1.0) for i in range(shards)}
        full = [i for i, share in quota.items() if share < 1]
        draw = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        moves = F.col("wish").isNotNull() & (draw < _chosen(quota, "wish"))
        placed = wishes.select(*docs.columns, F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    _, placed, wishes = best

    order = wishes.drop("wish").withColumns({"_last": ~F.col("home"), "_less": -F.col("size"), "_tie": F.xxhash64("doc_id")})
    held = _bytes_by(placed, "shard", shards)
    before = {i: sum(held[j] for j in range(i)) for i in range(shards)}
    lined = running_start(order, ["shard", "_last", "_less", "_tie"], "size", "_at").drop("_last", "home")
    fits = F.col("_at") - _chosen(before, "shard") + F.col("size") <= capacity
    lined = stored(lined.withColumn("_fits", fits), "lined")
    stay, rest = lined.where("_fits"), lined.where("not _fits")
    kept = _bytes_by(stay, "shard", shards)
    ends = [sum(capacity - kept[j] for j in range(i + 1)) for i in range(shards)]
    middle = F.col("_to") + F.col("size") / 2
    target = F.least(F.lit(shards - 1), sum((F.when(middle > end, 1).otherwise(0) for end in ends[1:]), F.when(middle > ends[0], 1).otherwise(0)))
    moved = running_start(rest.drop("_at"), ["_less", "_tie"], "size", "_to").withColumn("shard", target)
    return stay.select(*docs.columns, "shard").unionByName(moved.select(*docs.columns, "shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the `documents` table in 16 shards of equal bytes, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")
    )
    placed = numbered_within(balanced_shards(stored(docs, "sizes")), "shard", F.xxhash64("doc_id"), "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
