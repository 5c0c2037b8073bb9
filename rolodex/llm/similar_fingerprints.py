"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits only.

The 64 bits are split into PIECES pieces. Fingerprints with at most `BITS`
differing bits agree on PIECES - BITS of them at least, so each choice of that many
pieces is a block to join on, and every close pair shares one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rolodex.llm.tables import components, map_batches, read_table
from rolodex.runtime import stored

#: Differing bits of linked fingerprints, pieces of a fingerprint, words in a shingle, and the hash seed.
BITS, PIECES, WORDS, SEED = 4, 7, 4, 42
#: Fingerprints of one block that are compared with each other. Those of larger blocks are found by their neighbours.
COMPARED = 4096
#: Shingles counted at once, which bounds the memory that a very long text takes.
_AT_ONCE = 1 << 16


def _masks() -> list[int]:
    """The bits of each block, as signed integers."""
    edges = [64 * i // PIECES for i in range(PIECES + 1)]
    pieces = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(pieces, PIECES - BITS)]


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed integer; 0 without words."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    letter = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after = np.append(False, letter[:-1]) & ~letter  # one space is kept behind each word
    joined = np.where(letter, data, 0x20)[letter | after].astype(np.uint8).tobytes().rstrip(b" ")
    if not joined:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    width = min(words, len(ends))
    starts, ends = starts[: len(ends) - width + 1], ends[width - 1 :]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        part = zip(starts[at : at + _AT_ONCE].tolist(), ends[at : at + _AT_ONCE].tolist())
        hashes = np.array([xxh64_intdigest(joined[low:high], SEED) for low, high in part], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array((fingerprint(text.as_py()) for text in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], made], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the close fingerprints of each block, one less than it connects."""
    for batch in batches:
        links = []
        for block in batch["members"]:
            left = block.values.to_numpy()
            while len(left):
                waiting, left = [left[0]], left[1:]
                while waiting and len(left):
                    x = waiting.pop()
                    near = np.bitwise_count((left ^ x).view(np.uint64)) <= BITS
                    found, left = left[near], left[~near]
                    links += [(x, y) for y in found]
                    waiting += list(found)
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with all values that differ from it in up to half of BITS bits."""
    flips = np.array([sum(1 << bit for bit in bits) for n in range(BITS // 2 + 1) for bits in combinations(range(64), n)], np.uint64).view(np.int64)
    for batch in batches:
        for x in batch["fingerprint"].to_numpy():
            yield pa.RecordBatch.from_arrays([pa.array(flips ^ x), pa.repeat(int(x), len(flips))], ["near", "fingerprint"])


def close_links(distinct: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Links (a, b) that connect each two of the distinct fingerprints with up to BITS differing bits, directly or by a chain.

    The members of a block are compared in one task, which returns fewer links
    than there are members. Members of blocks with more than `compared` are joined
    on all values within half of BITS bits instead: close fingerprints have one in
    common, and the rows grow with the members, not with their pairs.
    """
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(_masks())])
    size = F.count(F.lit(1)).over(Window.partitionBy("block", "bits"))
    shared = stored(distinct.select("fingerprint", F.inline(blocks)).withColumn("size", size).where("size > 1"), "blocks")
    members = shared.where(F.col("size") <= compared).groupBy("block", "bits").agg(F.collect_list("fingerprint").alias("members"))
    links = map_batches(members.select("members"), _linked, "a long, b long")
    crowded = shared.where(F.col("size") > compared).select("fingerprint").distinct()
    near = map_batches(crowded, _neighbours, "near long, fingerprint long")
    lowest = near.withColumn("a", F.min("fingerprint").over(Window.partitionBy("near")))
    return links.unionByName(lowest.where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))).distinct()


def similar_fingerprints(docs: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Group documents whose fingerprints differ in at most BITS bits, also through a chain of others.

    Returns (doc_id, fingerprint, component_id) for each row: the 64-bit SimHash of
    its shingles as a signed integer and the smallest doc_id of its group. A text
    with fewer words than a shingle is one shingle. A null text and one without words
    have fingerprint 0 and are linked like any other. Null doc_ids connect others but
    name no group; if a group has no other, its component_id is null.
    """
    made = stored(fingerprints(docs), "fingerprints")
    distinct = stored(made.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    groups = components(close_links(distinct.select("fingerprint"), compared)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return made.join(groups.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the `documents` table, with fingerprints as 16 hexadecimal digits."""
    return similar_fingerprints(read_table(spark, folder, "documents")).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
