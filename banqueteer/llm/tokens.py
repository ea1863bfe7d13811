"""Token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from functools import cached_property, lru_cache

from tokenizers import Tokenizer

#: White space as the tokenizers library's patterns see it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Byte-level tokenizers never merge across these pieces, so each can be encoded alone.
#: The first kind, a Latin word, is a single unit to them; the others may hold several.
_PIECE = re.compile(
    rf" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]++(?!\w)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: A space inside a run of white space: there the text can't be cut at each space.
_SPACE_RUN = re.compile(rf"[{_SPACE}] (?![^{_SPACE}])")
#: Words remembered at most; each takes about 200 bytes.
_CACHED = 500_000


def _byte_symbols() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else the next from 256."""
    prints = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in prints)}
    return "".join(chr(others.get(b, b)) for b in range(256))


_SYMBOLS = _byte_symbols()


def tokenizer_json(path: str | None = None) -> str:
    """The text of a byte-level BPE tokenizer file; by default the 50k vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder(dict):
    """Encodes texts to unsigned 32-bit ids, as bytes; remembers the ids of words met after a space."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, unit: str) -> bytes:
        """The ids of letters, with or without a space before them: one unit to the tokenizer, so its patterns are skipped."""
        symbols, _ = charmap_decode(unit.encode(), "strict", _SYMBOLS)
        return array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece.isalpha():
            return self.unspaced(piece)
        return self._letters(piece) if piece[0] == " " and piece[1:].isalpha() else self.marks(piece)

    @cached_property
    def marks(self):
        return lru_cache(maxsize=10_000)(self._whole)

    @cached_property
    def unspaced(self):
        return lru_cache(maxsize=30_000)(self._letters)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self._letters(" " + word)
        elif (letters := word.rstrip(".,;:!?")).isalpha():
            ids = self[letters] + self.marks(word[len(letters):])
        else:
            first, *rest = _PIECE.findall(" " + word)
            ids = self._piece(first) if len(first) > len(word) else self[first[1:]]
            ids += b"".join(map(self._piece, rest))
            if len(word) > 12:  # such as two words around a line break, which seldom come again
                return ids
        if len(word) < 40 and len(self) < _CACHED:  # frequent words come early
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, the same as the library gives for the whole text at once; null is empty."""
        text = text or ""
        if any(s in text for s in self.specials):
            return self._whole(text)
        if _SPACE_RUN.search(text):
            return b"".join(map(self._piece, _PIECE.findall(text)))
        first, *rest = text.split(" ")
        return b"".join(map(self._piece, _PIECE.findall(first))) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each Python worker and tokenizer."""
    return Encoder(definition)
