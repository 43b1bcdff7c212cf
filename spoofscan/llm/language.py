"""Language identification with n-grams in bit-sliced Bloom filters.

Each slot of the filter is a mask with one bit per language, so the slots of an
n-gram, combined by AND, give all languages that know it in one look-up.  A text's
n-grams are counted per language, and the hits that a filter as full as that
language's gives by chance are taken off before the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscan.llm.tables import stored

UNKNOWN = "und"
# ASCII characters that are no letters separate words; other bytes are kept.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# The eight bits of every byte, most significant first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """All runs of four bytes of the lower-cased text, words set off by spaces."""
    raw = b" ".join([b"", b"", *(text or "").lower().encode().translate(_LETTERS).split(), b"", b""])
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24 if len(b) > 3 else b[:0]


@dataclass
class LanguageFilter:
    """``masks[slot, language // 8]`` holds a bit per language, most significant first."""

    languages: list[str]
    masks: np.ndarray

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        bits = np.uint64(64 - (len(self.masks) - 1).bit_length())
        return [(grams.astype(np.uint64) * m) >> bits for m in _MULTIPLIERS]

    @classmethod
    def build(cls, known: dict[str, np.ndarray], slot_bits: int) -> LanguageFilter:
        out = cls(sorted(known), np.zeros((1 << slot_bits, (len(known) + 7) // 8), np.uint8))
        for i, language in enumerate(out.languages):
            for slots in out.slots(known[language]):
                out.masks[slots, i // 8] |= np.uint8(128 >> i % 8)
        filled = np.unpackbits(out.masks, axis=1).mean(0)[: len(known)] if known else np.zeros(0)
        out.by_chance = filled ** len(_MULTIPLIERS)
        return out

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """Share of the n-grams that each language knows, corrected for false positives."""
        first, *others = self.slots(grams)
        found = self.masks[first]
        for slots in others:
            found &= self.masks[slots]
        # A histogram of mask bytes gives the hits of eight languages at once.
        hits = [np.bincount(column, minlength=256) @ _BITS for column in found.T]
        share = np.concatenate(hits)[: len(self.languages)] / len(grams)
        return np.clip((share - self.by_chance) / (1 - self.by_chance), 0, 1)


def _with_total(rows: DataFrame, total: Column) -> DataFrame:
    """Add ``total`` of each row's language."""
    return rows.join(rows.groupBy("lang").agg(total.alias("total")), "lang")


def learn_filter(labelled: DataFrame, texts_per_language: int = 20_000, least_share: float = 1e-5, slot_bits: int = 21) -> LanguageFilter:
    """Learn from the rows of ``labelled`` (``doc_id, text, lang``) that have a text and a language.

    Each language is fitted on about ``texts_per_language`` whole texts, chosen by a hash.
    Its filter holds the n-grams that make up at least ``least_share`` of the
    n-grams read, so no language can have more than ``1 / least_share`` of them.  The
    masks take ``2 ** slot_bits`` bytes for every eight languages.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("total")), "language-texts")
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) * F.col("total") < texts_per_language << 20

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([ngrams(t) for t in group]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    counts = rows.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    counts = stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngram-counts")
    common = _with_total(counts, F.sum("n")).where(F.col("n") >= F.col("total") * least_share)
    packed = common.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilter.build({r["lang"]: np.array(r["grams"], np.uint64) for r in packed}, slot_bits)


def identify(model: LanguageFilter, text: str = "text") -> Column:
    """``lang_pred`` and ``score`` (corrected share of known n-grams) of a text column.

    Null texts, texts without a letter and all texts of an empty model are ``und`` with
    score 0.  Equal shares go to the language first in alphabetical order.
    """

    def one(value: str | None) -> tuple[str, float]:
        grams = ngrams(value)
        if not model.languages or not len(grams) or not any(map(str.isalpha, value)):
            return UNKNOWN, 0.0
        shares = model.shares(grams)
        return model.languages[int(shares.argmax())], float(shares.max())

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
