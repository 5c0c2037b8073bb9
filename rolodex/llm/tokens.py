"""Token ids of whole Arrow columns with a public tokenizer file, remembering words."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words, and parts of words, whose ids a worker remembers. The rest are encoded each time they occur.
REMEMBERED = 400_000
#: Words of characters that need no normalizing but lower case, without apostrophes, and the
#: pieces that the tokenizer splits them into: runs of letters, single digits, runs of signs.
_PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^0-9A-Za-zÀ-ÖØ-öø-ÿ]+")
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes text word by word, for a tokenizer that drops white space and splits at it.

    Such a tokenizer gives a text the ids of its words in turn, so frequent words
    are encoded once. Text with markup of special tokens is encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part if part.isascii() else _BYTES.pre_tokenize_str(part)[0][0]
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
            if len(self.parts) < REMEMBERED:
                self.parts[part] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            return b"".join(map(self._part, _PIECES.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        known, out = self.known, []
        for word in text.replace("\n", " ").split(" "):
            ids = known.get(word)
            if ids is None:
                ids = self._encode(word) if word else b""
                if len(known) < REMEMBERED:
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.uint32)


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def forget_words() -> None:
    """Free the words remembered so far: a worker lives on after its task, and would hold them through other steps."""
    for words in _ENCODERS.values():
        words.known.clear()
        words.parts.clear()


def encoded(texts: pa.Array, path: str) -> list[np.ndarray]:
    """Token ids of every text; null has none."""
    words = encoder(path)
    return [words.encode(text) if text else np.zeros(0, np.uint32) for text in texts.to_pylist()]
