"""Token ids of whole texts, encoded word by word where the tokenizer allows it."""

from __future__ import annotations

import functools
from array import array
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

# Texts that tell whether white space only separates words and ASCII case is ignored.
_SPACED = ["one  two\n\tthree.", " One two", "x ", "it's 12 o'clock"]


# Byte-level models see bytes as characters; those without a visible Latin-1 character stand from 256 on.
_HIDDEN = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class TextEncoder:
    """Encodes texts as unsigned integer arrays, without special tokens added.

    If white space only separates words for the tokenizer, each distinct word is encoded once
    and looked up afterwards, at most ``max_words`` at a time: when half of them are new, those not used since go.  Other tokenizers see whole texts.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.typecode = "H" if self.dtype.itemsize == 2 else "I"
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        whole = [self._whole(s) for s in _SPACED]
        self.by_word = whole == [[i for w in s.split() for i in self._whole(w)] for s in _SPACED]
        # Lower-case words need none of the tokenizer's clean-up and can go straight to its model.
        parts = [self._plain("élàße".encode()), self._whole(","), self._plain(b"internationally"), self._whole(".")]
        self.by_model = self._whole("élàße, internationally.") == sum(parts, [])
        self.any_case = whole == [self._whole(s.lower()) for s in _SPACED]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, word: bytes) -> list[int]:
        """Ids of a word of letters; the bytes of ASCII letters are their own characters."""
        seen = word.decode() if word.isascii() else word.decode("latin-1").translate(_HIDDEN)
        return [token.id for token in self.tokenizer.model.tokenize(seen)]

    @staticmethod
    def _is_plain(word: bytes) -> bool:
        """Whether a word is all small letters, each composed with its marks."""
        if word.isascii():
            return word.isalpha() and word.islower()
        text = word.decode()
        return text.isalpha() and text.islower() and is_normalized("NFC", text)

    def _learn(self, words: list[bytes]) -> None:
        others = []
        for word in words:
            # Letters and the full stop or comma after them are encoded apart.
            stem = word[:-1] if word[-1] in b".," else word
            if not (self.by_model and self._is_plain(stem)):
                others.append(word)
                continue
            if stem not in self.known:
                self.known[stem] = array(self.typecode, self._plain(stem)).tobytes()
            if stem is not word:
                self.known[word] = self.known[stem] + self._mark(word[-1:])
        if not others:
            return
        found = self.tokenizer.encode([w.decode() for w in others], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, self.dtype).tobytes()
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(others))) * self.dtype.itemsize
        start = 0
        for word, end in zip(others, ends.tolist()):
            self.known[word] = ids[start:end]
            start = end

    def _mark(self, mark: bytes) -> bytes:
        if mark not in self.known:
            self.known[mark] = np.array(self._whole(mark.decode()), self.dtype).tobytes()
        return self.known[mark]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text; a null text is an empty one."""
        if not text:
            return np.empty(0, self.dtype)
        if not self.by_word:
            return np.array(self._whole(text), self.dtype)
        raw = text.encode()
        # Special tokens are matched before case is folded, so texts that may hold one keep their case.
        fold = self.any_case and b"<" not in raw
        words = (raw.lower() if fold and raw.isascii() else raw).split()
        if fold and not raw.isascii():
            # Marks are composed with letters before case is folded, and some only with small letters.
            words = [w.lower() if w.isascii() else w for w in words]
        missing = list(set(words).difference(self.known))
        if missing and len(self.known) + len(missing) > self.max_words // 2:
            self.old, self.known, missing = self.known, {}, list(set(words))
        if missing:
            self.known.update((w, self.old[w]) for w in missing if w in self.old)
            self._learn([w for w in missing if w not in self.old])
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.dtype)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by each Python worker between tasks."""
    return TextEncoder(path)
