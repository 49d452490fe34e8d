"""Token ids of whole texts, with the ids of repeated words looked up."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: First bytes of the combining marks that join an ASCII letter, and the start of a special token's name.
_UNSAFE = (b"\xcc", b"\xcd", b"<|")
#: Signs that often follow a word; an apostrophe may begin a token with letters.
_SIGNS = b".,:;!?$%&*#)|"


class _Words(dict):
    """Ids by word; words that are missing give None and are noted in ``new``."""

    def __init__(self) -> None:
        self.new: set[bytes] = set()

    def __missing__(self, word: bytes) -> None:
        self.new.add(word)


class WordTokenizer:
    """Encodes with a tokenizer that lower-cases, drops white space and marks the ends of words.

    Such a tokenizer gives a text the ids of its words in turn, so each word is encoded
    once and then looked up.  The few texts where case or neighbours could matter are
    encoded whole.  The table of words starts anew beyond ``max_words``.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.max_words = max_words
        self.known = _Words()

    def encode_batch(self, texts: Iterable[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts as little-endian unsigned 32-bit numbers, without special tokens added."""
        return [self.encode(text) for text in texts]

    def encode(self, text: bytes) -> bytes:
        if any(mark in text for mark in _UNSAFE):
            return self._encode([text])[0]
        words = text.lower().split()
        parts = list(map(self.known.__getitem__, words))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new.clear()
            at = -1
            for _ in range(parts.count(None)):
                at = parts.index(None, at + 1)
                parts[at] = self.known[words[at]]
            if len(self.known) > self.max_words:
                self.known.clear()
        return b"".join(parts)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        codes = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(code.ids, "<u4").tobytes() for code in codes]

    def _learn(self, words: set[bytes]) -> None:
        """Letters and the signs after them are tokens apart, so both are looked up and encoded apart."""
        stems, others = {}, []
        for word in words:
            stem = word.rstrip(_SIGNS)
            if stem.decode("utf-8", "replace").isalpha():
                stems[word] = stem
            else:
                others.append(word)
        new = [stem for stem in {*stems.values()} if stem not in self.known]
        ids = np.frombuffer(self._encode([b" ".join(new)])[0], "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        if len(ends) == len(new):
            self.known.update((stem, ids[i:j].tobytes()) for stem, i, j in zip(new, [0, *ends], ends, strict=False))
        else:
            others += new
        signs = {word[len(stem) :] for word, stem in stems.items() if word != stem}
        others += [sign for sign in signs if sign not in self.known]
        self.known.update(zip(others, self._encode(others), strict=True))
        for word, stem in stems.items():
            if word != stem:
                self.known[word] = self.known[stem] + self.known[word[len(stem) :]]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    return WordTokenizer(path)
