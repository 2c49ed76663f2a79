"""Token ids of texts under a ``tokenizers`` vocabulary that drops white space.

Such a vocabulary never joins two words, so a text's ids are the ids of its
white-space delimited words in order. Each worker keeps the words it has seen,
which makes a repeated word a dictionary look-up instead of an encoding.
"""

from __future__ import annotations

from functools import lru_cache

from tokenizers import Tokenizer

KEPT_WORDS = 500_000

# Byte-level vocabularies spell each byte as one printable character: printable
# Latin-1 characters stand for themselves, the other bytes for 256, 257, ... in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SPELLING = {b: chr(b) if b in _PRINTABLE else chr(256 + _OTHERS.index(b)) for b in range(256)}


def spelled_word(word: bytes) -> str | None:
    """The vocabulary's spelling of a word of Latin-1 letters, else None.

    For these letters lower-casing is one to one and nothing splits the word.
    """
    text = word.decode()
    if text.isalpha() and max(text) < "Ā":
        return text.lower().encode().decode("latin-1").translate(BYTE_SPELLING)
    return None


class WordIds(dict):
    """White-space delimited word (UTF-8) -> its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        spelled = spelled_word(word)
        if spelled is not None:
            ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        elif word[-1:] in (b".", b",") and spelled_word(word[:-1]) is not None:
            self[word] = found = self[word[:-1]] + self._encoded(word[-1:])
            return found
        else:
            self[word] = found = self._encoded(word)
            return found
        self[word] = found = b"".join(i.to_bytes(4, "little") for i in ids)
        return found

    def _encoded(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text; ``bytes.split`` cuts at ASCII white space."""
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """The worker's dictionary for a vocabulary file, kept from task to task."""
    return WordIds(tokenizer_file)
