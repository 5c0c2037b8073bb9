"""Remove long word sequences that occur more than once, by compacting a sampled de Bruijn graph.

Sampled short k-mers of words are the nodes, the stretch of text from one to the
next in a document is an edge. Where all occurrences of a node continue and
arrive by the same edge, the path does not branch: whatever lies inside it
repeats as a whole. Only windows at its ends and at branchings are compared one
by one, at their places in the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.llm.hashing import mix, range_hashes, text_slices, word_hashes
from rolodex.llm.tables import WORD_PATTERN, map_batches, read_table, with_row_key
from rolodex.runtime import stored

#: Words in a node.
NODE = 8
_WORDS = re.compile(WORD_PATTERN)


def _rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` words."""
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)]
    return mix(out)


def _nodes(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All k-mer hashes of a document, and for each of its windows the place of the smallest k-mer within."""
    kmers = _rolled(hashes, NODE)
    inside = window - NODE + 1
    return kmers, sliding_window_view(kmers, inside).argmin(1) + np.arange(len(kmers) - inside + 1)


def _sampled(window: int):
    """Rows (node, before, after, doc_id, at): each sampled k-mer with hashes of the edges that reach and leave it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            for start, end in text_slices(batch["text"]):
                hashes, begins = word_hashes(batch["text"][start:end])
                found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
                for i in range(end - start):
                    own = hashes[begins[i] : begins[i + 1]]
                    if len(own) < window:
                        continue
                    kmers, smallest = _nodes(own, window)
                    at = np.unique(smallest)
                    edge = (range_hashes(own, at[:-1], at[1:] + NODE) >> np.uint64(2)).astype(np.int64) + 1
                    for column, values in zip(found, (kmers[at].view(np.int64), np.append(0, edge), np.append(edge, 0), np.full(len(at), ids[start + i]), at)):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["node", "before", "after", "doc_id", "at"])

    return run


def _candidates(window: int):
    """Rows (doc_id, start, end, window): stretches that surely repeat, and single windows with a hash to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                hashes, begins = word_hashes(batch["text"][start:end])
                rows: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
                for i in range(end - start):
                    own = hashes[begins[i] : begins[i + 1]]
                    nodes = batch["nodes"][start + i].values
                    at, joined = (np.asarray(nodes.field(k)) for k in (0, 1))
                    order = np.argsort(at)
                    at, joined = at[order], joined[order].astype(bool)
                    # A path runs on while nodes are joined to the next one.
                    first = np.append(True, ~joined[:-1])
                    low, high = at[first], at[np.append(first[1:], True)] + NODE
                    long = high - low >= window
                    low, high = low[long], high[long]
                    smallest = _nodes(own, window)[1]
                    place = np.flatnonzero(np.isin(smallest, at))
                    if len(low):
                        path = np.searchsorted(low, place, "right") - 1
                        place = place[(path < 0) | (place + window > high[path])]
                    compared = _rolled(own, window)[place].view(np.int64) if len(place) else place
                    doc = batch["doc_id"][start + i].as_py()
                    rows[0].append(np.full(len(low) + len(place), doc))
                    rows[1].append(np.append(low, place))
                    rows[2].append(np.append(high, place + window))
                    rows[3].append(np.append(np.zeros(len(low), np.int64), compared | 1))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in rows], ["doc_id", "start", "end", "window"])

    return run


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, start, end): word ranges that are covered by windows of `window` words found at two places or more.

    Ranges of a document may overlap. doc_id must be unique and not null;
    documents with fewer words than the window have no ranges.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    places = stored(map_batches(docs, _sampled(window), "node long, before long, after long, doc_id long, at long"), "nodes")
    one_edge = lambda side: (F.min(side) == F.max(side)) & (F.min(side) != 0)
    nodes = places.groupBy("node").agg(F.count(F.lit(1)).alias("n"), one_edge("before").alias("arrives"), one_edge("after").alias("leaves"))
    repeated = places.select("node", "doc_id", "at").join(nodes.where("n > 1").drop("n"), "node")
    own = F.array_sort(F.collect_list(F.struct("at", "leaves", "arrives")))
    by_doc = repeated.groupBy("doc_id").agg(own.alias("nodes"))
    follows = lambda node, i: node["leaves"] & F.coalesce(F.get("nodes", i + 1)["arrives"], F.lit(False))
    by_doc = by_doc.withColumn("nodes", F.transform("nodes", lambda node, i: F.struct(node["at"].alias("at"), follows(node, i).alias("joined"))))
    found = stored(map_batches(docs.join(by_doc, "doc_id"), _candidates(window), "doc_id long, start long, end long, window long"), "spans")
    compared = found.where("window != 0")
    twice = compared.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return found.where("window = 0").unionByName(compared.join(twice, "window")).drop("window")


def _stripped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = _WORDS.findall(text.as_py() or "")
            steps = np.zeros(len(words) + 1, np.int64)
            if spans.is_valid:
                np.add.at(steps, np.asarray(spans.values.field(0)), 1)
                np.add.at(steps, np.asarray(spans.values.field(1)), -1)
            covered = np.cumsum(steps)[:-1] > 0
            kept = " ".join([word for word, gone in zip(words, covered.tolist()) if not gone]) if covered.any() else " ".join(words)
            rows.append((len(words), int(covered.sum()), kept))
        n, removed, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Take out every word covered by a window of `window` words that also starts anywhere else.

    Returns (doc_id, n_words, n_removed, kept_text) for each row, with the words
    left joined by single spaces. All copies go, in the same document too, and
    windows are judged on the texts as they come. Null and empty texts have no
    words. Rows with a null or repeated doc_id are documents of their own.
    """
    keyed = with_row_key(docs.select(F.col("doc_id").cast("long"), "text"), "row")
    spans = repeated_spans(keyed.select(F.col("row").alias("doc_id"), "text"), window)
    spans = spans.groupBy(F.col("doc_id").alias("row")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = keyed.join(spans, "row", "left").select("doc_id", "text", "spans")
    return map_batches(joined, _stripped, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of the `documents` table once repeated 35-word passages are gone."""
    left = without_repeats(read_table(spark, folder, "documents"), 35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
