"""Encode many texts with a tokenizer file, one distinct word at a time.

A BPE tokenizer merges only inside the pieces that its pre-tokenizer cuts, and
both supported kinds cut where a space meets the next word.  So a text's ids are
its words' ids one after another, and a word that was seen before needs no
second encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words kept by each Python worker, about 200 bytes each; beyond that it starts anew.
MOST_WORDS = 600_000
#: A space belongs to the next word unless more white space follows it, which needs white space before it as well.
NEXT_WORD = re.compile(r" (?=\S)")
WIDE_SPACE = re.compile(r"\s ")
#: Marks that follow a word and are pieces of their own; an apostrophe may start a contraction.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Byte-level models write each byte as a visible character: itself, or one from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
SPACE = chr(BYTE_CHARS[32])


class WordEncoder(dict):
    """``encode(text)`` gives the ids that the tokenizer gives, as little-endian 32-bit integers.

    The mapping itself holds the ids of the words seen so far.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as file:
            # Such models drop white space and case, and mark the ends of words instead.
            self.drops_space = bool(json.load(file)["model"].get("end_of_word_suffix"))
        self.stems: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, stem: str) -> bytes:
        """A word of Latin letters is one piece, which needs no pre-tokenizer."""
        piece = stem.lower() if self.drops_space else stem
        if not stem.isascii():
            if max(stem) > "\u024f" or not piece.isalpha():
                return self._whole(stem if self.drops_space else f" {stem}")
            piece = piece.encode().decode("latin-1").translate(BYTE_CHARS)
        piece = piece if self.drops_space else SPACE + piece
        return array("I", [x.id for x in self.tokenizer.model.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if not stem.isalpha():
            ids = self._whole(word if self.drops_space else f" {word}")
        else:
            if (ids := self.stems.get(stem)) is None:
                if len(self.stems) >= MOST_WORDS:
                    self.stems.clear()
                ids = self.stems[stem] = self._stem(stem)
            if len(stem) < len(word):
                marks = "\n" + word[len(stem):]  # a key that no word has, as words hold no line end
                if marks not in self.stems:
                    self.stems[marks] = self._whole(word[len(stem):])
                ids += self.stems[marks]
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.drops_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        first, *words = NEXT_WORD.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker."""
    return WordEncoder(path)
