"""Pack documents into training sequences along a space-filling curve."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.llm.hashing import mix
from rolodex.llm.tables import map_batches, read_table, running_start
from rolodex.llm.tokens import encoded, forget_words
from rolodex.runtime import stored

#: Tokens in a sequence, and the id that ends a document.
SEQUENCE, END = 4096, 2
#: Token ids are hashed to so many counts, and these projected to so many axes of so many bits.
HASHED, AXES, BITS = 512, 4, 12
_PROJECTION = np.random.default_rng(11).normal(size=(HASHED, AXES))


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Position along the Hilbert curve of each point (rows of AXES integers of BITS bits).

    Follows the bits from the highest down: each level's cell turns and mirrors
    the axes of the levels below it, which are kept as swaps and flips of the
    point itself, and the Gray code of the cells is undone at the end.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(BITS - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(AXES):
            upper = (x[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, AXES):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(BITS - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(BITS - 1, -1, -1):
        for axis in range(AXES):
            key = key << 1 | (x[axis] >> level) & 1
    return key


def _curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Curve positions of documents by which tokens they use, whatever their length."""
    counts = np.stack([np.bincount(mix(ids.astype(np.uint64)) % np.uint64(HASHED), minlength=HASHED) for ids in documents])
    vectors = np.log1p(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    projected = np.tanh(vectors @ _PROJECTION) / 2 + 0.5
    return hilbert_keys(np.minimum(projected * (1 << BITS), (1 << BITS) - 1))


def _packed(ids: np.ndarray) -> bytes:
    """Token ids in two bytes each where all fit, else in four, which halves what is stored and shuffled."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _tokenized(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                documents = [np.append(ids, np.uint32(END)) for ids in encoded(part["text"], tokenizer)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(_curve_keys(documents), pa.int64()),
                        pa.array(map(len, documents), pa.int64()),
                        pa.array(map(_packed, documents), pa.binary()),
                    ],
                    ["doc_id", "curve", "doc_tokens", "ids"],
                )
        forget_words()

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each document where its tokens cross from one sequence into the next."""
    for batch in batches:
        rows = []
        for doc, at, size, packed in zip(*(batch[name].to_pylist() for name in ("doc_id", "at", "doc_tokens", "ids"))):
            ids, start = np.frombuffer(packed, f"<u{len(packed) // size}").astype("<u4").tobytes(), 0
            while start < size:
                sequence, offset = divmod(at + start, SEQUENCE)
                length = min(SEQUENCE - offset, size - start)
                rows.append((doc, start, length, size, sequence, offset, ids[4 * start : 4 * (start + length)]))
                start += length
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of documents, placed in sequences of SEQUENCE tokens.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, ids): `ids`
    holds the piece's token ids as little-endian unsigned 32-bit integers,
    `start` is its place in the document and `offset` that in the sequence. A
    document is its token ids and END; a null or empty text is END alone. Each
    row of `docs` is packed, also if it repeats.

    Documents follow each other along a Hilbert curve through the projected
    vectors of their tokens, so a sequence holds similar ones; ties follow a hash
    of the id. They are joined end to end and cut every SEQUENCE tokens, which
    leaves only the last sequence to be padded.
    """
    made = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _tokenized(tokenizer), "doc_id long, curve long, doc_tokens long, ids binary")
    tokens = stored(made.withColumn("row", F.monotonically_increasing_id()), "tokens")
    order = tokens.select("row", "curve", F.xxhash64("doc_id").alias("tie"), "doc_tokens")
    places = running_start(order, ["curve", "tie", "row"], "doc_tokens", "at").select("row", "at")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_batches(tokens.select("row", "doc_id", "doc_tokens", "ids").join(places, "row").select("doc_id", "at", "doc_tokens", "ids"), _cut, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): whole training sequences from `packed_pieces`; the last one may be short."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"])).alias("ids"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum in place of its ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the `documents` table in sequences, with the word tokenizer of TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return piece_digests(packed_pieces(read_table(spark, folder, "documents"), tokenizer))
