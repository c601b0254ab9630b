"""Ids of whole texts by a vocabulary file of the tokenizers library, remembered word by word."""

from __future__ import annotations

import os

import numpy as np

#: Words a worker may remember with their ids.
WORD_MEMORY = 700_000
STOPS = ".,"


class WordTokenizer:
    """Encodes texts run by run between blanks and line breaks, without special tokens.

    A byte-level vocabulary (``spaced``) keeps a blank with the word after it, and no match of its
    split pattern reaches from another character into a blank or line break, so each word is
    encoded alone with what stands before it. That fails where white space follows white space:
    such texts are encoded whole. A vocabulary that drops white space encodes every word alone.
    """

    def __init__(self, vocabulary: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.spaced = spaced
        self.memory: dict[str, bytes | None] = {"": None if spaced else b""}
        self.stops = dict(zip(STOPS, self.encode_directly([*STOPS])))

    def encode_directly(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def learn(self, new: set[str]) -> None:
        """Remember words; one that ends in a letter and a stop is the word without it, and the stop."""
        memory = self.memory
        stopped = [w for w in new if w[-1] in self.stops and w[-2:-1].isalpha()]
        plain = new.difference(stopped).union([w[:-1] for w in stopped]).difference(memory)
        if self.spaced:
            open_ended = [w for w in plain if w[-1].isspace()]
            memory.update(dict.fromkeys(open_ended))
            plain = plain.difference(open_ended)
        plain = list(plain)
        for at in range(0, len(plain), 10_000):
            part = plain[at:at + 10_000]
            memory.update(zip(part, self.encode_directly(
                [w if w[0] == "\n" else " " + w for w in part] if self.spaced else part)))
        memory.update((w, memory[w[:-1]] + self.stops[w[-1]]) for w in stopped)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        memory = self.memory
        split = [text.replace("\n", " \n" if self.spaced else " ").split(" ") for text in texts]
        firsts = self.encode_directly([words[0] for words in split]) if self.spaced else []
        known = len(memory)
        self.learn(set().union(*split).difference(memory))
        out = []
        for row, words in enumerate(split):
            ids = [*map(memory.__getitem__, words)]
            if self.spaced and words[0] and not words[0][-1].isspace():
                ids[0] = firsts[row]
            out.append(self.encode_directly([texts[row]])[0] if None in ids else b"".join(ids))
        while len(memory) > max(known, WORD_MEMORY):
            memory.popitem()
        return out


_TOKENIZERS: dict[tuple[int, bool], WordTokenizer] = {}


def worker_tokenizer(vocabulary: str, spaced: bool) -> WordTokenizer:
    """The worker's tokenizer, kept between its tasks with what it remembers."""
    key = (hash(vocabulary), spaced)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(vocabulary, spaced)
    return _TOKENIZERS[key]
