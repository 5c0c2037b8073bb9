"""SimHash fingerprints and their groups against plain Python."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from rolodex.llm import similar_fingerprints
from tests.llm.samples import WORD, documents, texts


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values):
    root = {v: v for v in values}
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 4 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {v: low if r == high else r for v, r in root.items()}
    return root


def test_documents(spark):
    rows = texts()
    values = [_fingerprint(text) for text in rows]
    root = _groups(values)
    first = {}
    for i, v in enumerate(values):
        first.setdefault(root[v], i)
    got = similar_fingerprints.similar_fingerprints(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {i: (v, first[root[v]]) for i, v in enumerate(values)}


@pytest.mark.parametrize("compared", [similar_fingerprints.COMPARED, 3])
def test_links_connect_all_close_fingerprints(spark, compared):
    """Chains and crowds of close values; with few compared at once, most are found by their neighbours."""
    draw, values = random.Random(3), set()
    for _ in range(25):
        x = draw.getrandbits(64)
        for _ in range(12):
            values.add(x)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                x ^= 1 << bit
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = similar_fingerprints.close_links(spark.createDataFrame(signed, "fingerprint long"), compared).collect()
    root, want = {v: v for v in values}, _groups(values)
    for a, b in ((r["a"] % 2**64, r["b"] % 2**64) for r in links):
        assert (a ^ b).bit_count() <= 4
        low, high = sorted((root[a], root[b]))
        root = {v: low if r == high else r for v, r in root.items()}
    assert root == want


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (2, "A  b c"), (None, "x"), (5, None), (4, " ")], "doc_id long, text string")
    got = similar_fingerprints.similar_fingerprints(df).collect()
    assert sorted(((r["doc_id"] or 0, r["component_id"] or 0) for r in got)) == [(0, 0), (0, 2), (2, 2), (3, 2), (4, 4), (5, 4)]
    assert similar_fingerprints.similar_fingerprints(df.limit(0)).count() == 0
