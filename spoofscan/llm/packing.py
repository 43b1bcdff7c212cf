"""Best-fit packing of tokenised documents into sequences under several capacities.

A document's pieces are vectors (tokens, one document, squared tokens as attention cost).
Equal lengths are interchangeable, so the bins are planned on the histogram of piece lengths,
which has at most ``capacity`` entries however large the corpus is.  Pieces then take
their places in parallel, each by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscan.llm.tables import stored
from spoofscan.llm.tokens import encoder

PLACE_COLUMNS = ["length", "rank", "sequence", "sequences", "per_sequence", "offset"]
# Documents whose pieces a task hands over together: token ids exist several times over while they leave Python.
AT_ONCE = 500
_PIECES = "part int, doc_id {id}, piece int, start long, length int, rank long, ids_crc32 long"


def in_parts(batches: Iterator[pd.DataFrame], most: int = AT_ONCE) -> Iterator[pd.DataFrame]:
    """The same rows in order, at most ``most`` at a time."""
    for batch in batches:
        for at in range(0, len(batch), most):
            yield batch[at : at + most]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Documents as token ids with ``end_id`` appended, cut into pieces only where longer than ``capacity``.

    ``rank`` numbers the pieces of one length within a task (``part``).  With ``with_ids`` each
    piece carries its ids.  A null text is empty and gives the end id alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text).astype("<u4"), np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    cut = ids[start : start + capacity]
                    row = (part, doc_id, piece, start, len(cut), seen[len(cut)], zlib.crc32(cut.tobytes()))
                    rows.append(row + (cut.astype(np.int32),) * with_ids)
                    seen[len(cut)] += 1
            names = ["part", "doc_id", "piece", "start", "length", "rank", "ids_crc32"] + ["ids"] * with_ids
            out = pd.DataFrame(rows, columns=names)
            if id_type in ("bigint", "int"):
                out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select("doc_id", "text").mapInPandas(pieces, _PIECES.format(id=id_type) + ", ids array<int>" * with_ids)


def plan_sequences(
    counts: dict[int, int], capacities: tuple[int, int, int], rule: str = "norm", weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
) -> np.ndarray:
    """Places for a histogram of piece lengths: rows of ``PLACE_COLUMNS``.

    Lengths are placed from the longest down.  Among the bins with room in every
    capacity a piece takes the one that leaves the smallest weighted residual
    (``norm``) or whose residual has the largest weighted dot product with it
    (``dot``); ties go to the older bin.  Bins with the same content are planned
    together, and a row places ``per_sequence`` pieces into each of ``sequences``
    consecutive bins.
    """
    full, weight = np.array(capacities, np.int64), np.array(weights) / np.array(capacities, float) ** 2
    room, first, number = np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    places, opened, shortest = [], 0, min(counts, default=0)
    for length in sorted(counts, reverse=True):
        item, left, rank = np.array([length, 1, length * length], np.int64), counts[length], 0
        if (item > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities {capacities}")
        open_bins = (room >= (shortest, 1, shortest * shortest)).all(1)
        room, first, number = room[open_bins], first[open_bins], number[open_bins]
        while left:
            fits = np.flatnonzero((room >= item).all(1))
            if not len(fits):
                each = int((full // item).min())
                bins = max(1, left // each)
                room, first, number = np.vstack([room, full]), np.append(first, opened), np.append(number, bins)
                opened += bins
                fits = np.array([len(room) - 1])
            score = ((room[fits] - item) ** 2) @ weight if rule == "norm" else -(room[fits] * item) @ weight
            k = fits[np.argmin(score)]
            each = min(int((room[k] // item).min()), left)
            bins = min(int(number[k]), left // each)
            places.append((length, rank, first[k], bins, each, full[0] - room[k, 0]))
            if bins < number[k]:
                room, first, number = np.vstack([room, room[k]]), np.append(first, first[k] + bins), np.append(number, number[k] - bins)
            room[k], number[k] = room[k] - each * item, bins
            left, rank = left - bins * each, rank + bins * each
    return np.array(places, np.int64).reshape(-1, len(PLACE_COLUMNS))


def _place(places: np.ndarray) -> Column:
    """Column of (sequence_id, offset) for a piece's length and its rank among that length."""
    order = np.lexsort((places[:, 1], places[:, 0]))
    length, rank, sequence, _, each, offset = places[order].T
    starts = (length << 44) + rank

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        k = np.searchsorted(starts, (lengths.to_numpy() << 44) + ranks.to_numpy(), side="right") - 1
        nth = ranks.to_numpy() - rank[k]
        return pd.DataFrame({"sequence_id": sequence[k] + nth // each[k], "offset": offset[k] + nth % each[k] * length[k]})

    return placed(F.col("length").cast("long"), "global_rank")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    max_tokens: int = 4096,
    max_documents: int = 4096,
    max_attention: int = 4096 * 4096,
    rule: str = "norm",
    with_ids: bool = False,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``max_tokens`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    and with ``with_ids`` its token ``ids``.  ``max_documents`` and ``max_attention`` (sum of squared
    piece lengths) bound a sequence too; by default only tokens bind.  Null texts are empty,
    repeated rows are packed as often as they occur, an empty table gives no rows, and other
    columns are ignored.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_path, end_id, max_tokens, with_ids), "token-pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # One count per possible length: the collected histogram has at most max_tokens rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = plan_sequences(counts, (max_tokens, max_documents, max_attention), rule)
    columns = ["doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "place.sequence_id", "place.offset"]
    return (
        pieces.join(bases, ["length", "part"])
        .withColumn("global_rank", F.col("rank") + F.col("base"))
        .withColumn("place", _place(places))
        .select(*columns, *["ids"] * with_ids)
    )
