"""Token ids of texts, for tokenizer files that split at white space and drop it.

Such a tokenizer treats every word on its own, so a word's ids are looked up
in a table that each Python worker fills as it meets new words.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words kept per worker; the table starts anew beyond it, which bounds its memory and changes no result.
MAX_WORDS = 1_000_000

# Lower-case letters that normalisation leaves as they are.
_plain = re.compile("[a-zß-öø-ÿ]+").fullmatch
# A word that ends in a letter or digit, followed by punctuation: the two parts are tokenized apart anyway.
_with_tail = re.compile("(.*[a-z0-9ß-öø-ÿ])([.,!?;:%&$#*]+)", re.S).fullmatch


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes in order for the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: b if b in printable else next(others) for b in range(256)}


class WordIds(dict):
    """UTF-8 word -> its token ids as packed unsigned 32-bit little-endian integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        low = text.lower()
        if _plain(low):
            spelled = low if low.isascii() else low.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        elif "<|" not in text and (parts := _with_tail(low)) and _plain(parts[1]):
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Packed ids of a whole UTF-8 text; NULL counts as empty."""
        if len(self) > MAX_WORDS:
            self.clear()
        text = text or b""
        if b"<|" in text:  # special tokens count only as they are written
            words = (word if b"<|" in word else word.lower() for word in text.split())
        else:
            words = text.lower().split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's table for the tokenizer file at ``path``, kept between tasks."""
    return WordIds(path)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
