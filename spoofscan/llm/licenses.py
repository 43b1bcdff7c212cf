"""Search for licence notices that tolerates a bounded number of edits.

A notice with at most k edits keeps one of any k + 1 pieces intact.  So each notice is
split into k + 1 pieces whose exact places give the candidates, and only around those
does bounded-error matching verify the edits and find the span.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits and all other bytes from 128 on form words.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A notice in lower-case words, its licence label and the edits it may hold."""

    words: str
    label: str
    edits: int = 0
    patterns: tuple = field(init=False, compare=False)
    pieces: tuple = field(init=False, compare=False)

    def __post_init__(self):
        cuts = [len(self.words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        object.__setattr__(self, "pieces", tuple((self.words[a:b], a) for a, b in zip(cuts, cuts[1:])))
        words = regex.escape(self.words, literal_spaces=True)
        object.__setattr__(self, "patterns", tuple(regex.compile(rf"(?<= )(?:{words}){{e<={n}}}(?= )") for n in range(1, self.edits + 1)))


# Short notices by licence.  The first four phrases are also counted exactly.
PHRASES = ["gnu general public license", "apache license", "cc by", "mit license"]
NOTICES = [
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", 1),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 6),
]


def _places(text: str, piece: str) -> list[int]:
    """All places of a piece, overlapping ones included."""
    found, at = [], text.find(piece)
    while at >= 0:
        found.append(at)
        at = text.find(piece, at + 1)
    return found


def _masked(text: str, places: list[int], size: int) -> str:
    """The text with ``size`` characters from each place on made unreadable."""
    parts, done = [], 0
    for at in places:
        parts += [text[done:at], "\0" * (at + size - max(at, done))]
        done = at + size
    return "".join([*parts, text[done:]])


def _edited(text: str, notice: Notice) -> list[tuple[int, int, int]]:
    """Spans (start, end, edits) of a notice in a text without exact places of it."""
    size, slack, spans, windows = len(notice.words), notice.edits, [], []
    for at in sorted({max(0, p - offset) for piece, offset in notice.pieces for p in _places(text, piece)}):
        begin, end = max(0, at - slack - 1), min(at + size + 2 * slack + 2, len(text))
        if windows and begin <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([begin, end])
    windows = [w for w in windows if notice.patterns[-1].search(text, *w)]
    # Fewest edits first: a worse match is searched for only in what the better ones leave over.
    for pattern in notice.patterns:
        left = []
        for begin, end in windows:
            for m in pattern.finditer(text, begin, end):
                spans.append((m.start(), m.end(), sum(m.fuzzy_counts)))
                left.append((begin, m.start()))
                begin = m.end()
            left.append((begin, end))
        windows = [(begin, end) for begin, end in left if end - begin > size - slack]
    return sorted(spans)


def scan(value: str | None, notices: list[Notice]) -> tuple[int, list[dict]]:
    """Number of words of a text and its matches."""
    words = (value or "").encode().lower().translate(_WORDS).split()
    text = f" {b' '.join(words).decode()} "
    matches, spaces = [], []
    for notice in notices:
        exact = [at + 1 for at in _places(text, f" {notice.words} ")]
        spans = [(at, at + len(notice.words), 0) for at in exact]
        if notice.edits:
            spans += _edited(_masked(text, exact, len(notice.words)), notice)
        spaces = spaces or (_places(text, " ") if spans else [])
        for start, end, edits in spans:
            first = bisect_left(spaces, start) - 1
            matches.append(
                {"label": notice.label, "notice": notice.words, "first_word": first, "n_words": bisect_left(spaces, end) - first,
                 "edits": edits, "similarity": 1 - edits / len(notice.words), "found": text[start:end]}
            )
    return len(words), matches


def license_notices(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence notices in whole texts: ``doc_id, n_words, matches`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII letters
    lower-cased.  A match has the notice and its ``label``, ``first_word`` (from 0)
    and ``n_words`` of its span, the words ``found``, the number of ``edits``
    (characters inserted, deleted or replaced) and ``similarity`` from 0 to 1.  Every exact place
    is reported, and every edited one that overlaps no place of the notice with fewer edits or,
    with as many, further left.  Null texts have no words, long texts are searched whole, repeated rows
    are each reported, and an empty table gives no rows.
    """
    match = "struct<label: string, notice: string, first_word: long, n_words: long, edits: int, similarity: double, found: string>"

    @F.pandas_udf(f"n_words long, matches array<{match}>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t, notices) for t in texts], columns=["n_words", "matches"])

    return docs.select("doc_id", scanned("text").alias("scan")).select("doc_id", "scan.*")
