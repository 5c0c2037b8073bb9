"""Phrases whose words occur together far more often than apart, by Rabin-Karp fingerprints.

Every run of words gets a fingerprint from prefix sums of a polynomial over its
words' hashes. Spark adds up the fingerprints, one length after the other: a longer
run can only be frequent if both runs that are one word shorter are, so most are
left out before the shuffle. Text is only made for frequent fingerprints, from a
pointer to one occurrence, and each other occurrence is compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rolodex.llm.hashing import range_hashes
from rolodex.llm.tables import map_batches, read_table
from rolodex.runtime import stored

#: Most words in a phrase, and how often it must occur.
WORDS, LEAST = 4, 30
#: A phrase inside a longer one goes if so many per cent of its occurrences are there.
INSIDE = 80
#: Phrases returned for each language.
BEST = 2000
#: Bits of the filter of frequent fingerprints that tasks receive: 4 MB at any corpus size.
FILTER_BITS = 1 << 25
#: Text bytes handled at once; a longer text is handled alone.
_SLICE = 1 << 22
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SPACE = np.isin(np.arange(256), [0x20, 0x09]) | _BREAK


@dataclass
class Words:
    """The words of some texts: the distinct ones, and for each occurrence which it is, its hash, piece and language."""

    distinct: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    lang: np.ndarray

    def runs(self, k: int) -> np.ndarray:
        """Where runs of `k` words within one piece begin."""
        at = np.arange(max(len(self.codes) - k + 1, 0))
        return at[self.piece[at] == self.piece[at + k - 1]]

    def fingerprints(self, at: np.ndarray, k: int) -> np.ndarray:
        """Fingerprints of the runs of `k` words at the places `at`, which depend on the language."""
        return range_hashes(self.hashes, at, at + k) ^ self.lang[at]

    def same(self, at: np.ndarray, other: np.ndarray, k: int) -> np.ndarray:
        """Whether the runs of `k` words at both places have the same words and language."""
        equal = self.lang[at] == self.lang[other]
        for i in range(k):
            equal &= self.codes[at + i] == self.codes[other + i]
        return equal


def _hashed(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, values.to_pylist()), np.uint64, len(values))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of a few texts at a time, and the language of each occurrence."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(batch["text"]), np.int64))
        row = 0
        while row < len(sizes):
            end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + _SLICE, "right")))
            part = batch.slice(row, end - row)
            texts = [text.encode().lower() for text in part["text"].to_pylist()]
            data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)  # a new text begins a new piece
            letter = ~_SPACE[data]
            first = np.flatnonzero(letter & np.append(True, ~letter[:-1]))
            last = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
            ends = np.append(0, np.cumsum(last - first)).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data[letter])]).dictionary_encode()
            codes = words.indices.to_numpy()
            langs = part["lang"].dictionary_encode()
            text_of = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), first, "right")
            lang = langs.indices.to_numpy()[text_of]
            yield Words(words.dictionary, codes, _hashed(words.dictionary)[codes], np.cumsum(_BREAK[data])[first], _hashed(langs.dictionary)[lang]), langs.dictionary.take(pa.array(lang))
            row = end


def _in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values % np.uint64(FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each frequent fingerprint. Others that share a bit pass too, and are left out by their counts."""
    place = F.col("fingerprint").bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.expr("shiftleft(1L, int(fingerprint & 63L))")
    found = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _frequent(docs: DataFrame, k: int, shorter: np.ndarray | None, least: int) -> DataFrame:
    """(fingerprint, f): runs of `k` words that occur `least` times, whose parts pass the filter of shorter ones."""
    sent = docs.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _words(batches):
            at = words.runs(k)
            if k > 1:
                known = _in_filter(sent.value, words.fingerprints(np.arange(max(len(words.codes) - k + 2, 0)), k - 1))
                at = at[known[at] & known[at + 1]]
            values, n = np.unique(words.fingerprints(at, k), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["fingerprint", "n"])

    counts = map_batches(docs, run, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("f"))
    return stored(counts.where(F.col("f") >= least), "fingerprints")


def _spelled(docs: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """(lang, k, phrase, f) of the runs of words that pass the filters, counted by their text, and all words of each language as k = 0."""
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang in _words(batches):
            total = pc.value_counts(lang)
            rows = [(total.field("values"), np.zeros(len(total), np.int32), pa.repeat("", len(total)), np.asarray(total.field("counts")))]
            for k, bits in enumerate(sent.value, 1):
                at = words.runs(k)
                values = words.fingerprints(at, k)
                at, values = at[keep := _in_filter(bits, values)], values[keep]
                _, pointer, which, n = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
                # An occurrence of other words with the fingerprint of the one pointed to counts for itself.
                other = at[~words.same(at, at[pointer][which], k)]
                n -= np.bincount(which[np.isin(at, other)], minlength=len(n))
                places, n = np.append(at[pointer], other), np.append(n, np.ones(len(other), n.dtype))
                spelled = [words.distinct.take(pa.array(words.codes[places + i])) for i in range(k)]
                phrase = pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
                rows.append((lang.take(pa.array(places)), np.full(len(n), k, np.int32), phrase, n))
            for lang_, k, phrase, n in rows:
                yield pa.RecordBatch.from_arrays([lang_, pa.array(k), phrase, pa.array(n, pa.int64())], ["lang", "k", "phrase", "n"])

    return map_batches(docs, run, "lang string, k int, phrase string, n long").groupBy("lang", "k", "phrase").agg(F.sum("n").alias("f"))


def phrase_counts(docs: DataFrame, words: int = WORDS, least: int = LEAST) -> DataFrame:
    """(lang, k, phrase, f): runs of one to `words` words that occur `least` times, and the number of words of each language as k = 0."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    filters: list[np.ndarray] = []
    for k in range(1, words + 1):
        filters.append(_filter(_frequent(docs, k, filters[-1] if filters else None, least)))
    return stored(_spelled(docs, filters).where((F.col("f") >= least) | (F.col("k") == 0)), "phrases")


def phrases(docs: DataFrame, best: int = BEST, words: int = WORDS, least: int = LEAST, inside: int = INSIDE) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Returns (lang, rank, phrase, a, l, r, n, score). A phrase has 2 to `words` words
    and occurs at least `least` times (a), never across a punctuation mark or a line
    end; A-Z count as a-z. Each cut in two gives 2,000,000 * a / (l + r), rounded
    down, from how often its parts occur (l, r); the worst cut is the score. A phrase
    goes if `inside` per cent of its occurrences lie in one longer phrase. n is the
    number of words of the language. A null lang is `und`, a null text is empty, and
    each row counts, also a repeated one.
    """
    counts = phrase_counts(docs, words, least)
    runs = counts.where("k > 0").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    long = runs.where("k > 1").select("lang", "k", "phrase", "words", F.col("f").alias("a"))
    cuts = long.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("k") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("k") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    # Decimals hold the product, which may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("k") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("k") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    within = long.where("k > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    left = left.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")

    # The best of many parts first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(256))], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    total = counts.where("k = 0").select("lang", F.col("f").alias("n"))
    return left.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of the `documents` table."""
    return phrases(read_table(spark, folder, "documents"))
