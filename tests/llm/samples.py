"""Small documents made up for the tests, with odd rows, and plain-Python versions of basic notions."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row long, `first` string, n long, key string"
ODD = [None, "", " ", "\n\t ", "one", "One two", "one two", "same same same same same same", "İ ß Ω\u00a0x", "a\x1cb c", "<|endoftext|> end's"]


def texts(n: int = 60, seed: int = 5) -> list[str | None]:
    """Random texts with exact copies, near copies, shared passages, one very long text and odd ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgéß", k=draw.randint(1, 7))) for _ in range(400)]
    plain = [" ".join(draw.choices(vocabulary, k=draw.randint(30, 300))) for _ in range(n)]
    passage = " ".join(draw.choices(vocabulary, k=45))
    made = list(plain)
    for i in range(n // 3):
        words = plain[i].split()
        words[draw.randrange(len(words))] = "changed"
        made += [" ".join(words), plain[i % 4], f"{plain[-i]}\n{passage} {plain[i][:200]}"]
    return made + [" ".join(draw.choices(vocabulary, k=20_000))] + ODD


def documents(spark, rows=None):
    """The texts as a table, with extra columns named like those that operators use inside."""
    rows = texts() if rows is None else rows
    langs, sources = ["en", "de", None], ["b", "a", None, "B"]
    return spark.createDataFrame(
        [(i, text, langs[i % 3], sources[i % 7 % 4], 0, "x", 1, "k") for i, text in enumerate(rows)], SCHEMA
    )
