"""Token ids of whole texts by a tokenizer file, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import re
from array import array

import numpy as np

#: Bytes of words and ids kept per worker, about; the cache starts anew beyond that.
CACHED_BYTES = 32 << 20
#: What Python adds to each entry.
ENTRY_BYTES = 200

#: Letters that normalisation leaves alone but for their case, with sentence marks around them.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps words to the bytes of their ids, for tokenizers that drop white space and never join words.

    ``tokenizer_json`` is the content of a ``tokenizers`` file.  Plain words go straight to its model, others
    through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = _byte_letters()
        self.held = 0
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain and plain[2]:
            found = self[plain[1]] + self[plain[2]]
        elif plain and not word.islower():
            found = self[word.lower()]
        elif plain:
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            found = array(self.code, [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        else:
            found = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        self.held += len(word) + len(found) + ENTRY_BYTES
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text, as the bytes of ``dtype`` values."""
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0
        return b"".join([self[w] for w in text.replace("\n", " ").split(" ")])


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for a tokenizer; it outlives single tasks."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]
