"""Quality rules, mixture, packing and shards: exact counts and the laws their results obey."""

from __future__ import annotations

import collections
import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rolodex.llm import mixing, packing, quality, sharding, tokens
from rolodex.runtime import stored

from tests.llm.samples import WORD, documents, texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_text_statistics(spark):
    rows = [*texts(), "a b c d e f g h a b c d e f g h", "x | y\nx | y\n\n \nx | y", "$& a\r\n$& a\n$& a"]
    got = {r["doc_id"]: r for r in quality.judged(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        want = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_symbol_junk_is_an_outlier(spark):
    clean = [text for text in texts(200) if text and len(text.split()) >= 30 and "\n" not in text]
    junk = [" ".join(word + "###" for word in text.split()) for text in clean[:5]]  # deliberately corrupted for the test
    got = {r["doc_id"]: r["kept"] for r in quality.judged(documents(spark, clean + junk)).where("not base_failed").collect()}
    assert [i for i, kept in got.items() if not kept] == list(range(len(clean), len(clean) + 5))


def test_small_sources_are_judged_with_their_whole_language(spark):
    clean = [text for text in texts(440) if text and len(text.split()) >= 30 and "\n" not in text]
    junk = [" ".join(word + "###" for word in text.split()) for text in clean[:31]]  # deliberately corrupted for the test
    # The small source is all junk, and so is the only document of another language.
    rows = [(i, text, "en", "large") for i, text in enumerate(clean)] + [(1000 + i, text, "en", "small") for i, text in enumerate(junk[:30])]
    docs = spark.createDataFrame([*rows, (2000, junk[30], "de", "large")], "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r["kept"] for r in quality.judged(docs).where("not base_failed").collect()}
    assert len(got) == len(clean) + 31 and all(kept == (i < 1000) for i, kept in got.items())


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 50), ("d", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    most = {"a": 20, "b": 200, "c": 2000, None: 100, "d": 0}
    assert abs(sum(got.values()) - 1.5 * 1160) < 1e-6
    level = max(got[s] / weights[s] for s in most if got[s] < most[s])
    assert all(abs(got[s] - min(most[s], level * weights[s])) < 1e-6 for s in most)


def test_mixture_cuts_at_the_budget(spark):
    docs = documents(spark)
    got = mixing.mixture(docs).collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text in enumerate(texts())}
    taken = collections.defaultdict(int)
    for r in got:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"], r["target"]] += r["taken"]
    assert len(got) == len(sizes) and all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixture(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_pieces_hold_every_token_once(spark):
    pieces = stored(packing.packed_pieces(documents(spark), TOKENIZER), "pieces")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    own = collections.defaultdict(dict)
    for r in pieces.collect():
        own[r["doc_id"]][r["start"]] = r
    for i, text in enumerate(texts()):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(own[i][start]["ids"] for start in sorted(own[i])) == want
        assert {r["doc_tokens"] for r in own[i].values()} == {len(want) // 4}
    lengths = [len(r["ids"]) // 4 for r in packing.sequences(pieces).orderBy("sequence_id").collect()]
    assert set(lengths[:-1]) == {packing.SEQUENCE} and sum(lengths) == pieces.agg({"length": "sum"}).first()[0]
    digest = packing.piece_digests(pieces).first()
    assert digest["ids_crc32"] == zlib.crc32(own[digest["doc_id"]][digest["start"]]["ids"])


def test_hilbert_neighbours_touch():
    packing_bits = packing.BITS
    packing.BITS = 2
    try:
        cells = np.stack(np.meshgrid(*[np.arange(4)] * packing.AXES), -1).reshape(-1, packing.AXES)
        keys = packing.hilbert_keys(cells)
    finally:
        packing.BITS = packing_bits
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, 100 + i % 50, i // 3 if i < 1500 else None) for i in range(4000)] + [(4000 + i, 100, -1) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, link long")
    got = sharding.balanced_shards(docs).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(6000))
    held, groups, large = collections.Counter(), collections.defaultdict(set), collections.Counter()
    for r in got:
        held[r["shard"]] += r["size"]
        groups[r["link"]].add(r["shard"])
        large[r["shard"]] += r["link"] == -1
    assert set(held) == set(range(16)) and max(held.values()) - min(held.values()) <= 300
    together = sum(len(shards) == 1 for link, shards in groups.items() if link not in (None, -1))
    assert together >= 0.9 * 500
    # The large group fills 4.6 shards. Few of its documents find no room in the six it gets.
    assert sum(n for _, n in large.most_common(6)) >= 0.95 * 2000


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert quality.judged(empty).count() == mixing.mixture(empty).count() == packing.packed_pieces(empty, TOKENIZER).count() == 0
    assert sharding.balanced_shards(empty.select("doc_id", "n", "row").toDF("doc_id", "size", "link")).count() == 0


def test_words_are_not_held_after_a_task():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some words of a text", None]})
    assert [b.column("doc_tokens").to_pylist()[1] for b in packing._tokenized(TOKENIZER)(iter([batch]))] == [1]
    assert not tokens.encoder(TOKENIZER).known and not tokens.encoder(TOKENIZER).parts
