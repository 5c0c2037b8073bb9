"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hashes are computed for each document, and every pair
of one entry of the first and one of the second forms a table key: `BANDS` ** 2
tables for 2 * BANDS * ROWS minimum hashes, where plain banding would need
BANDS ** 2 * 2 * ROWS. Documents that share a key are candidates. Links are
confirmed on the complete shingle sets.

Candidates are compared with a few hubs of their tables. What these leave in
several components is searched by rarest shingles: two similar sets must share
one of those, while the many unlike variants of one text share only common ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolodex.llm.hashing import mix, text_slices, word_hashes
from rolodex.llm.tables import components, map_batches, read_table
from rolodex.runtime import stored

#: Entries in each of the two collections, and minimum hashes in an entry. Two documents of
#: similarity s miss every table with a chance of about 2 * (1 - s**ROWS) ** BANDS: 0.15 % at 0.8.
BANDS, ROWS = 10, 3
#: Bits kept of each minimum hash in the sketches that rule out unlike candidates, and how many standard
#: deviations a pair of the least similarity may be off: fewer than one such pair in a million is ruled out.
SKETCH_BITS, DEVIATIONS = 4, 5.5
#: Counters by which shingles are ordered from rare to common. They are sent to every task: 4 MB at any corpus size.
COUNTERS = 1 << 20
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (2 * BANDS * ROWS, 2), np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles hashed at once, which bounds the memory that a very long document takes.
_BLOCK = 1 << 14


def _size_classes() -> np.ndarray:
    """The smallest set size of each class; sizes in a class differ by 2 % at most."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, low[-1] * 51 // 50))
    return np.array(low)


_CLASSES = _size_classes()


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, end in text_slices(texts):
        hashes, at = word_hashes(texts[start:end], lower=True)
        for i in range(end - start):
            own = hashes[at[i] : at[i + 1]]
            n = max(len(own) - words + 1, min(len(own), 1))
            width = min(words, len(own))
            shingle = np.zeros(n, np.uint64)
            for k in range(width):
                shingle = mix(shingle * np.uint64(31) + own[k : k + n] + np.uint64(width))
            yield np.unique(shingle)


def _smallest(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over the set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), _BLOCK):
        low = np.minimum(low, (shingles[i : i + _BLOCK, None] * _FACTORS[:, 0] + _FACTORS[:, 1]).min(0))
    return low


def _long(x) -> int:
    return int(np.uint64(x).astype(np.int64))


def _sketch(low: np.ndarray) -> list[int]:
    """Some bits of every minimum hash, each bit's in one integer."""
    mixed, place = mix(low), np.arange(len(low), dtype=np.uint64)
    return [_long(((mixed >> np.uint64(bit) & np.uint64(1)) << place).sum(dtype=np.uint64)) for bit in range(SKETCH_BITS)]


def features(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, collections, sketch): set size, set fingerprint, hash collections and sketch."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, collections array<long>, sketch array<long>"
    types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in _sets(batch["text"], words):
                low = _smallest(s)
                entry = np.zeros(2 * BANDS, np.uint64)
                for k in range(ROWS):
                    entry = mix(entry + low.reshape(2 * BANDS, ROWS)[:, k])
                hashes = (entry.view(np.int64), _sketch(low)) if len(s) else (None, None)
                rows.append((len(s), _long(s.sum(dtype=np.uint64)), _long(mix(s).sum(dtype=np.uint64)), *hashes))
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, types)],
                ["doc_id", "n_shingles", "set_a", "set_b", "collections", "sketch"],
            )

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose set sizes and sketches allow the wanted similarity."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.struct("n_shingles", "sketch").alias(f"of_{side}")), side)
    # A minimum hash that differs, as one does with a chance of `unlike`, differs in half of its bits.
    unlike, hashes, bits = 1 - percent / 100, len(_FACTORS), SKETCH_BITS
    spread = (hashes * (unlike * bits * (bits + 1) / 4 - (unlike * bits / 2) ** 2)) ** 0.5
    differing = sum(F.bit_count(F.col("of_a.sketch")[i].bitwiseXOR(F.col("of_b.sketch")[i])) for i in range(bits))
    sizes = F.col("of_a.n_shingles"), F.col("of_b.n_shingles")
    return (
        pairs.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .where(differing <= hashes * unlike * bits / 2 + DEVIATIONS * spread).select("a", "b").distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose complete sets share at least `percent` per cent of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(_sets(batch["of_a"], words), _sets(batch["of_b"], words)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"of_{side}")), side)
    return map_batches(pairs.select("a", "b", "of_a", "of_b"), run, "a long, b long")


def _several_components(tables: DataFrame, groups: DataFrame) -> DataFrame:
    """The tables whose documents are in several components; of those with the same documents, one."""
    tables = tables.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    documents = F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("documents")
    several = tables.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), documents).where("low < high")
    return tables.join(several.groupBy("documents").agg(F.min("key").alias("key")).select("key"), "key")


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many of the texts have a shingle that falls on each of COUNTERS counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for s in _sets(batch["text"], words):
                np.add.at(total, (s % np.uint64(COUNTERS)).astype(np.int64), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])

    found = map_batches(texts.select("text"), run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int32)
    counts[found["counter"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def _rare_shingles(s: np.ndarray, counts: np.ndarray, percent: int) -> Iterator[tuple[bool, np.ndarray]]:
    """Keys of the rarest shingles of a set: as the smaller of a pair, and as the larger for each class of smaller sets.

    Sets of x and y shingles that are similar enough share percent * (x + y) / (100 + percent)
    at least, so the first of the shared ones, from rare to common, is among the first
    x (or y) minus that, plus one, of either set.
    """
    n = len(s)
    s = s[np.lexsort((s, counts[(s % np.uint64(COUNTERS)).astype(np.int64)]))]
    least = -(-percent * n // 100)
    own, lowest = np.searchsorted(_CLASSES, [n, least], "right") - 1
    for place in range(lowest, own + 1):
        for smaller in (False, True)[: 1 + (place == own)]:
            other = n if smaller else max(least, int(_CLASSES[place]))
            yield smaller, mix(s[: n + percent * -(n + other) // (100 + percent) + 1] + np.uint64(place))


def _close_pairs(left: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of documents (id, component) in different components that share a rarest shingle."""
    texts = texts.join(left.withColumnRenamed("id", "doc_id"), "doc_id")
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, s in enumerate(_sets(batch["text"], words)):
                for smaller, keys in _rare_shingles(s, counts.value, percent):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), *(pa.repeat(batch[c][row], len(keys)) for c in ("doc_id", "component")), pa.repeat(smaller, len(keys))],
                        ["key", "id", "component", "smaller"],
                    )

    rare = stored(map_batches(texts.select("doc_id", "component", "text"), run, "key long, id long, component long, smaller boolean"), "rare")
    sizes = rare.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rare = rare.join(main.select("key", "main"), "key").withColumn("outside", F.col("component") != F.col("main"))
    small = rare.where("smaller").select("key", F.col("id").alias("a"), F.col("component").alias("of_a"), "outside")
    large = rare.where("not smaller").select("key", F.col("id").alias("b"), F.col("component").alias("of_b"), "outside")
    # One of the two is outside of the key's largest component, so that this is never joined with itself.
    met = small.where("outside").drop("outside").join(large.drop("outside"), "key").unionByName(
        small.where("not outside").drop("outside").join(large.where("outside").drop("outside"), "key")
    )
    return met.where("of_a != of_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components (node, component) after more links (a, b)."""
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def _linked(docs: DataFrame, nodes: DataFrame, tables: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all linked nodes, from the first hubs' `pairs` and the other rows (key, id) of their tables."""
    more = tables.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    searched = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(
        tables.join(more, "key", "left_semi").select(F.col("id").alias("doc_id"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(searched.distinct(), "doc_id", "left_semi")
    texts = stored(texts, "texts")
    links = stored(_confirmed(pairs, texts, words, percent), "links")
    groups = components(links)

    tables = stored(_several_components(tables, groups), "candidates")
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    most = F.struct(F.coalesce("links", F.lit(0)), -F.col("id"))
    hubs = tables.join(linked, "id", "left").groupBy("key").agg(F.max_by(F.struct("id", "component"), most).alias("hub"))
    met = tables.join(hubs, "key").where("component != hub.component")
    pairs = _likely(met.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct(), nodes, percent)
    groups = _joined(groups, stored(_confirmed(pairs, texts, words, percent), "links"))

    # Stored, since it is read twice: once to judge the tables and once for their rows.
    rest = stored(tables.join(hubs.select("key", "hub.id"), ["key", "id"], "left_anti").select("key", "id"), "candidates")
    left = stored(_several_components(rest, groups).select("id", "component").distinct(), "unconnected")
    if left.isEmpty():
        return groups
    pairs = _likely(_close_pairs(left, texts, words, percent), nodes, percent)
    return _joined(groups, stored(_confirmed(pairs, texts, words, percent), "links"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` % or more.

    Returns (doc_id, n_shingles, component_id, kept) for each row: the set size,
    the smallest doc_id reached over links, and whether that is this document.
    A-Z count as a-z. A text with fewer words has its whole word sequence as one
    shingle; a null text or one without words has none and is linked with
    nothing. Repeated doc_ids form one node; other columns are ignored.

    Equal sets are one node from the start. In each table the smallest candidate
    is compared with all others there, then the one with most links so far. Each
    pair that shares a key is then compared, already connected, or found by its
    rarest shingles, so mutual copies cost a few comparisons a document, not one a pair.
    """
    made = stored(features(docs, words), "minhash")
    identity = ["n_shingles", "set_a", "set_b"]
    nodes = stored(
        made.where("n_shingles > 0").groupBy(*identity)
        .agg(F.min("doc_id").alias("node"), F.min_by(F.struct("collections", "sketch"), "doc_id").alias("hashes"))
        .select(*identity, "node", "hashes.*"),
        "nodes",
    )
    first, second = F.slice("collections", 1, BANDS), F.slice("collections", BANDS + 1, BANDS)
    keys = F.flatten(F.transform(first, lambda a, i: F.transform(second, lambda b, j: F.xxhash64(a, b, i, j))))
    in_table = Window.partitionBy("key").orderBy("id")
    tables = stored(
        nodes.select(F.col("node").alias("id"), F.explode(keys).alias("key"))
        .withColumn("hub", F.first("id").over(in_table.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("id != hub"),
        "candidates",
    )
    pairs = stored(_likely(tables.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), nodes, percent), "pairs")
    tables = tables.drop("hub")
    of_set = nodes.select(*identity, "node")
    if not pairs.isEmpty():
        groups = _linked(docs, nodes, tables, pairs, words, percent)
        of_set = of_set.join(groups, "node", "left").withColumn("node", F.coalesce("component", "node")).drop("component")
    return (
        made.select("doc_id", *identity).join(of_set, identity, "left")
        .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table, on shingles of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2)
