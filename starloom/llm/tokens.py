"""Token ids of whole texts, encoding each distinct word once per worker process."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space beyond single spaces and line breaks, and marks that may be special tokens.
_UNUSUAL = ("  ", " \n", "\n ", "\n\n", "<|")
# Byte-level models see each byte as a letter: printable ones as they are, the others from U+0100 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_HIDDEN)}
MOST_WORDS = 400_000
_TRIAL = ("word", "Token", "UPPER", "Éclair", "straße")
_MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"


def _latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


class WordEncoder(dict):
    """Maps a word to the little-endian 32-bit ids of ``" " + word``, filled on demand.

    Byte-level and word-level BPE never merge across the start of a white-space
    run, so a text's ids are its words' ids in a row. Texts with unusual white
    space or with marks of special tokens are encoded as a whole. At most
    ``MOST_WORDS`` words are kept, which bounds a worker's memory: once half as
    many are new, those that were not met again since the last time are forgotten.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.marks: dict[str, bytes] = {}
        self.id_bytes = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        # How the tokenizer hands a plain word to its model (what precedes it, and in which case): found by trial,
        # else words take the long way.
        self.form = next((form for form in ((chr(_BYTE_LETTERS[32]), str), ("", str.lower)) if all(
            self._plain(w, form) == self.whole(" " + w) for w in _TRIAL)), None)
        # A word that opens a line has no space before it.
        line_break = self.whole("\n")
        self.line_break = line_break if self.form and all(
            line_break + self._plain(w, ("", self.form[1])) == self.whole("\n" + w) for w in _TRIAL) else None

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, word: str, form: tuple) -> bytes:
        """The ids of one word of Latin letters, straight from the model."""
        before, cased = form
        word = cased(word)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        id_bytes = self.id_bytes
        return b"".join([id_bytes[token.id] for token in self.model.tokenize(before + word)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS // 2:
            self.older = dict(self)
            self.clear()
            self.marks.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self._new(word)
        self[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        if self.form and _latin(word):
            return self._plain(word, self.form)
        if self.line_break is not None and word[:1] == "\n" and _latin(word[1:]):
            return self.line_break + self._plain(word[1:], ("", self.form[1]))
        if (stem := word.rstrip(_MARKS)) != word and stem[-1:].isalpha():
            # Marks after a letter are always tokens of their own.
            marks = word[len(stem):]
            return self[stem] + (self.marks.get(marks) or self.marks.setdefault(marks, self.whole(marks)))
        return self.whole(word if word[:1] == "\n" else " " + word)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not text or any(mark in text for mark in _UNUSUAL):
            return self.whole(text)
        words = text.replace("\n", " \n").split(" ")
        # Any other white space makes more words than there are pieces.
        if len(text.split()) + text[0].isspace() + text[-1].isspace() != len(words):
            return self.whole(text)
        return self.whole(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file; it outlives the task, so later tasks find its words."""
    return WordEncoder(path)
