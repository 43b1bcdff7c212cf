"""Fingerprints that name the paragraphs in which two versions of a text differ.

A fingerprint is an invertible Bloom lookup table: each paragraph digest is added to
three cells, which hold a count, the XOR of their digests and the XOR of their check
values.  Subtracting the cells of another version cancels shared paragraphs, and peeling
cells that hold a single digest recovers the rest.  If the table is too small for the
difference, larger ones are built until peeling succeeds.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

HASHES = 3
# Paragraphs of more words are cut, so that texts without line breaks compare by part.
PART_WORDS = 8
CELLS = 12
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def paragraph_digests(text: str | None) -> np.ndarray:
    """Distinct 64-bit digests of a text's paragraphs; a repeated paragraph gets one for each occurrence."""
    parts: Counter[str] = Counter()
    for line in text.split("\n") if text else ():
        words = line.split(" ")
        parts.update(" ".join(words[i : i + PART_WORDS]) for i in range(0, len(words), PART_WORDS))
    return np.array([xxh3_64_intdigest(p, i) for p, n in parts.items() for i in range(n)], np.uint64)


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    mixed = (keys ^ keys >> np.uint64(32)) * _MIX[salt]
    return mixed ^ mixed >> np.uint64(29)


class Sketches:
    """Lookup tables of ``cells`` cells each for several texts at once; cells of text i start at i * cells."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(texts * cells, np.int64)
        self.keys = np.zeros(texts * cells, np.uint64)
        self.checks = np.zeros(texts * cells, np.uint64)

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: int | np.ndarray) -> None:
        part, checks = self.cells // HASHES, _mixed(keys, 3)
        for i in range(HASHES):
            at = owner * self.cells + i * part + (_mixed(keys, i) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.keys, at, keys)
            np.bitwise_xor.at(self.checks, at, checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recover the digests left in the cells: (text, digest, sign).  Cells stay filled where that fails."""
        found = []
        while True:
            pure = np.flatnonzero((np.abs(self.count) == 1) & (_mixed(self.keys, 3) == self.checks))
            if not len(pure):
                break
            owner, keys, sign = pure // self.cells, self.keys[pure], self.count[pure]
            _, one = np.unique(keys ^ _mixed(owner.astype(np.uint64), 0), return_index=True)
            found.append((owner[one], keys[one], sign[one]))
            self.add(*found[-1][:2], -sign[one])
        empty = np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (empty, empty.astype(np.uint64), empty)


def _flat(digests: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
    return owner, np.concatenate([np.zeros(0, np.uint64), *digests])


def differences(ours: list[np.ndarray], theirs: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of texts, the digests that only the first and only the second has."""
    out: list = [None] * len(ours)
    todo, cells = np.arange(len(ours)), CELLS
    while len(todo):
        sketches = Sketches(len(todo), cells)
        sketches.add(*_flat([ours[i] for i in todo]), 1)
        sketches.add(*_flat([theirs[i] for i in todo]), -1)
        owner, keys, sign = sketches.peel()
        order = np.argsort(owner, kind="stable")
        keys, sign, ends = keys[order], sign[order], np.searchsorted(owner[order], np.arange(len(todo) + 1))
        failed = (sketches.count.reshape(-1, cells) != 0).any(1) | (sketches.keys.reshape(-1, cells) != 0).any(1)
        for k in np.flatnonzero(~failed):
            own, signs = keys[ends[k] : ends[k + 1]], sign[ends[k] : ends[k + 1]]
            out[todo[k]] = (own[signs > 0], own[signs < 0])
        todo, cells = todo[failed], cells * 4
    return out


def fingerprints(digests: list[np.ndarray]) -> list[str]:
    """Smallest tables of the texts in hexadecimal, led by the number of paragraphs."""
    sketches = Sketches(len(digests), CELLS)
    sketches.add(*_flat(digests), 1)
    rows = np.stack([sketches.count.astype(np.uint64), sketches.keys, sketches.checks], 1).astype(">u8").reshape(len(digests), -1)
    return [f"{len(d):x}-{r.tobytes().hex()}" for d, r in zip(digests, rows)]


def _in_steps(size: int, step: int = 500) -> list[slice]:
    return [slice(i, i + step) for i in range(0, size, step)]


def fingerprint(text: str) -> Column:
    """Fingerprint of a text column; null and empty texts have no paragraphs."""

    @F.pandas_udf("string")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([f for s in _in_steps(len(texts)) for f in fingerprints([paragraph_digests(t) for t in texts[s]])], dtype=object)

    return computed(text)


def compare_versions(text: str, *others: str) -> Column:
    """Compare a text column with other versions in other columns.

    The struct has ``fingerprint`` of the text and for each other column i (from 0)
    ``fingerprint_i``, ``near_i`` (likeness from 0 to 1), ``removed_i`` and ``added_i`` (the numbers of
    paragraphs that only the text and only the other version has).  Null texts
    are empty; two empty texts are alike.
    """
    fields = "".join(f", fingerprint_{i} string, near_{i} double, removed_{i} long, added_{i} long" for i in range(len(others)))

    @F.pandas_udf(f"fingerprint string{fields}")
    def compared(ours: pd.Series, *theirs: pd.Series) -> pd.DataFrame:
        out = []
        for step in _in_steps(len(ours)) or [slice(0, 0)]:
            own = [paragraph_digests(t) for t in ours[step]]
            part = {"fingerprint": fingerprints(own)}
            for i, column in enumerate(theirs):
                other = [paragraph_digests(t) for t in column[step]]
                changes = differences(own, other)
                either = [len(a) + len(added) for a, (_, added) in zip(own, changes)]
                part[f"fingerprint_{i}"] = fingerprints(other)
                part[f"near_{i}"] = [(len(a) - len(gone)) / n if n else 1.0 for a, (gone, _), n in zip(own, changes, either)]
                part[f"removed_{i}"] = [len(gone) for gone, _ in changes]
                part[f"added_{i}"] = [len(added) for _, added in changes]
            out.append(pd.DataFrame(part))
        return pd.concat(out, ignore_index=True)

    return compared(text, *others)
