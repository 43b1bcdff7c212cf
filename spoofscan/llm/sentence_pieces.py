"""SentencePiece ids of whole texts, with each distinct word segmented once.

The model marks spaces with U+2581.  If none of its pieces goes on past a word into the next mark
or over a line break, words never influence each other.  The words of a text are then looked up in a table
of distinct ones and only new ones are segmented; their ids join back by position.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
# Text with double spaces, a ligature and a combining mark, which a normalising model would change.
_PLAIN = "a  b ﬁ é\tＡ\n "


class WordTable:
    """Ids of distinct words, at most ``most_words`` of up to ``longest`` characters at a time."""

    def __init__(self, path: str, most_words: int = 300_000, longest: int = 40):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.most_words, self.longest = most_words, longest
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in pieces)
        first = self.model.encode(_PLAIN, out_type=str)[0]
        self.by_word = not crossing and self.model.decode(self.model.encode(_PLAIN)) == _PLAIN and first.startswith(MARK)

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.most_words // 2:
            # Words that are still in use move on from the full table to the next one.
            self.old, self.known, new = self.known, {}, list(words)
        self.known.update((w, self.old[w]) for w in new if w in self.old)
        new = [w for w in new if w not in self.old]
        # The model puts a mark before each text.  Words get it from the space before them, line breaks have none.
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.known[word] = array("i", ids[1:] if word[0] == "\n" else ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text; a null text is an empty one."""
        if not text:
            return np.empty(0, np.int32)
        # Runs of spaces are pieces of their own kind, and the few texts with any go to the model whole.
        if not self.by_word or MARK in text or "  " in text or " \n" in text or text[0] in " \n" or text[-1] == " ":
            return np.array(self.model.encode(text), np.int32)
        words = text.replace("\n", " \n").split(" ")
        try:
            ids = b"".join(map(self.known.__getitem__, words))
        except KeyError:
            distinct = set(words)
            self._learn(distinct)
            ids = b"".join(map(self.known.__getitem__, words))
            for word in distinct:
                if len(word) > self.longest:
                    del self.known[word]
        return np.frombuffer(ids, np.int32)


@functools.lru_cache(maxsize=1)
def _table(path: str) -> WordTable:
    """The table of a model file, kept by each Python worker between batches."""
    return WordTable(path)


def encode(text: str, model_path: str) -> Column:
    """Ids of a text column as the model gives them, without begin or end ids.

    Null and empty texts give an empty array.  Texts of any length are encoded whole; repeated rows and
    texts get the same ids.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        found = [_table(model_path).encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return encoded(text)


def decode(ids: str, model_path: str) -> Column:
    """The text that the model gives for an array of ids; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        decode_ids = _table(model_path).model.decode
        return pa.array([decode_ids(r.values.to_numpy(zero_copy_only=False).tolist()) if r.is_valid else "" for r in rows], pa.string())

    return decoded(ids)
