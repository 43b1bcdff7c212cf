"""Hashed text features for linear models that are fitted on a bounded labelled sample."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD_BYTES = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_CAPITALS = bytes(range(65, 91))


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's distinct words and runs of symbols, and of its shares of capitals and repeated words."""
    raw = (text or "").encode()
    words = raw.lower().translate(_WORDS).split()
    found = set(words)
    capitals = 10 * (len(raw) - len(raw.translate(None, _CAPITALS))) // max(len(raw), 1)
    shape = {b"\0capitals%d" % capitals, b"\0distinct%d" % (10 * len(found) // max(len(words), 1))}
    shape.update(b"\0" + run[:8] for run in set(raw.translate(None, _WORD_BYTES).split()))
    return np.fromiter({crc32(w) % BUCKETS for w in found | shape}, np.int32)


class Sample:
    """Features and labels of sampled texts.  Buckets that fewer than ``least`` of them have are left out."""

    def __init__(self, rows: list[np.ndarray], labels: list, least: int = 5):
        self.labels = np.array(labels)
        owner, bucket = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([np.zeros(0, np.int32), *rows])
        used = np.bincount(bucket, minlength=BUCKETS)[bucket] >= least
        self.owner = owner[used]
        self.buckets, self.feature = np.unique(bucket[used], return_inverse=True)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of each text's weights; there is one for each entry of ``buckets``."""
        return np.bincount(self.owner, weights[self.feature], len(self.labels))

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, slopes[self.owner], len(self.buckets))

    def by_bucket(self, weights: np.ndarray) -> np.ndarray:
        """The fitted weights for all buckets, in single precision."""
        out = np.zeros((BUCKETS, *weights.shape[1:]), np.float32)
        out[self.buckets] = weights
        return out


def labelled_sample(docs: DataFrame, labelled: DataFrame, label: str, most: int) -> Sample:
    """Up to ``most`` labelled documents, chosen by a hash of their id, as features on the driver.

    Rows that share an id count one by one, in an order that follows from their values.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    chosen = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = chosen.orderBy(*order).limit(most)

    @F.pandas_udf("binary")
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(*order, F.xxhash64("text")).limit(most)
    rows = texts.select("label", buckets("text").alias("buckets")).collect()
    return Sample([np.frombuffer(r["buckets"], np.int32) for r in rows], [r["label"] for r in rows])


class Adam:
    """Steps of the Adam optimiser for one array of parameters."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.mean, self.square = rate, 0, 0.0, 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        return -self.rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)
