"""Encoding texts with a tokenizer file, each distinct word once."""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

# White space in runs, and white space other than blanks and line ends by any library's definition.
_RUNS = ("  ", " \n", "\n ", "\n\n")
_OTHER_SPACE = re.compile(
    "[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f\u2060\u3000\ufeff]"
)
# About 170 bytes each, in every Python process.
_REMEMBERED = 1_000_000

_encoders: dict[str, Encoder] = {}


class _Words(dict):
    """Ids of words as bytes, each with the blank before it unless it begins with a line end."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._normalized = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._parted = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokens = tokenizer.model.tokenize
        self._endings: dict[str, bytes] = {}
        # how the tokenizer writes the blank before a word, and whether it lower-cases
        self._blank = self._parted(self._normalized(" a"))[0][0][:-1]
        self._lowers = self._normalized("A") == "a"

    def encoded(self, text: str) -> bytes:
        ids = [token.id for part, _ in self._parted(self._normalized(text)) for token in self._tokens(part)]
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if core and core != word and core[-1].isalnum():
            # stops after a letter or digit are always tokens of their own
            ending = word[len(core) :]
            if ending not in self._endings:
                self._endings[ending] = self.encoded(ending)
            ids = self[core] + self._endings[ending]
        elif word.isascii() and word.isalpha():
            # such a word is one part as it stands
            tokens = self._tokens(self._blank + (word.lower() if self._lowers else word))
            ids = np.array([token.id for token in tokens], "<u4").tobytes()
        else:
            ids = self.encoded(word if word.startswith("\n") else " " + word)
        if len(self) < _REMEMBERED:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of whole texts, exactly as the tokenizer gives them.

    Both kinds of tokenizer in use split a text before white space that follows something
    else and encode the words independently, so a word's ids can be remembered. Texts with
    runs of white space or unusual kinds of it are encoded whole, and so are those that hold the
    name of a special token, which stands for that token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = _Words(self._tokenizer)

    @classmethod
    def at(cls, path: str) -> Encoder:
        """The encoder for the file ``path``, loaded once per process."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def encode(self, text: str | None, end: int | None = None) -> bytes:
        """The ids of ``text`` (None: empty), then ``end``, as little-endian unsigned 32-bit integers."""
        last = b"" if end is None else end.to_bytes(4, "little")
        if not text:
            return last
        if any(x in text for x in (*_RUNS, *self._special)) or _OTHER_SPACE.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + last
        first, *words = text.replace("\n", " \n").split(" ")
        return b"".join((self._words.encoded(first), *map(self._words.__getitem__, words), last))


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
