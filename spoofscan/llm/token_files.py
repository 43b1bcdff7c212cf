"""Token ids in flat binary files with 64-bit document offsets.

A data set is a folder of shards.  Each shard has three flat little-endian files
in ascending document order:

* ``<shard>.tokens`` - the token ids, in the smallest unsigned type that holds the vocabulary;
* ``<shard>.offsets`` - unsigned 64-bit starts of its documents within the shard, and its end;
* ``<shard>.docs`` - signed 64-bit document ids, the smallest value standing for null.

``index`` lists the committed shards with the number of tokens before each, so
``base + offset`` is a document's place in the whole data set.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoofscan.llm.tokens import encoder

NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id`` long, ``text``) with ``end_id`` after each document and write the data set.

    ``path`` names a new folder that every executor reaches.  Null texts are
    empty, null ids come first, and rows with the same id stay side by side.
    Files are named for the attempt that wrote them and only those of successful
    tasks are indexed, so a repeated task does no harm.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, dtype = encoder(tokenizer_path).encode, encoder(tokenizer_path).dtype
        target, folder = arrow_fs.FileSystem.from_uri(path)
        name, tokens, count, last = uuid.uuid4().hex, None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            if tokens is None:
                target.create_dir(folder, recursive=True)
                tokens, offsets, ids = (target.open_output_stream(f"{folder}/{name}.{x}") for x in ("tokens", "offsets", "docs"))
                offsets.write(np.zeros(1, "<u8").tobytes())
            ends = []
            for text in batch["text"]:
                found = np.append(encode(text), dtype.type(end_id))
                tokens.write(found.tobytes())
                last += len(found)
                ends.append(last)
            offsets.write(np.array(ends, "<u8").tobytes())
            ids.write(batch["doc_id"].astype("Int64").fillna(NO_ID).to_numpy("<i8").tobytes())
            count += len(batch)
        if tokens is not None:
            for stream in (tokens, offsets, ids):
                stream.close()
            part = TaskContext.get().partitionId()
            yield pd.DataFrame({"part": [part], "shard": [name], "dtype": [dtype.str], "n_docs": [count], "n_tokens": [last]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInPandas(shards, "part int, shard string, dtype string, n_docs long, n_tokens long")
    written.write.parquet(f"{path}/shards")
    # One row per shard: the prefix sum over them gives each shard's first token.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = docs.sparkSession.read.parquet(f"{path}/shards")
    index.select("*", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base")).write.parquet(f"{path}/index")


def _flat(source: arrow_fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the file system is a mounted one."""
    if isinstance(source, arrow_fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with source.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a data set: ``doc_id, start, n_tokens, ids_crc32`` and with ``with_ids`` their ``ids``.

    ``start`` counts the tokens of all documents before; ``ids_crc32`` is the
    checksum of the ids as unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, folder = arrow_fs.FileSystem.from_uri(path)
        for shard in (row for batch in batches for row in batch.itertuples()):
            tokens = _flat(source, f"{folder}/{shard.shard}.tokens", shard.dtype)
            offsets = _flat(source, f"{folder}/{shard.shard}.offsets", "<u8").astype(np.int64)
            ids = _flat(source, f"{folder}/{shard.shard}.docs", "<i8")
            for at in range(0, len(ids), 2000):
                cuts = offsets[at : at + 2001]
                rows = [tokens[a:b] for a, b in zip(cuts, cuts[1:])]
                out = pd.DataFrame({"doc_id": pd.array(np.array(ids[at : at + 2000]), "Int64"), "start": shard.base + cuts[:-1], "n_tokens": np.diff(cuts)})
                out["doc_id"] = out["doc_id"].mask(out["doc_id"] == NO_ID)
                out["ids_crc32"] = [zlib.crc32(r.astype("<u4").tobytes()) for r in rows]
                if with_ids:
                    out["ids"] = [r.astype(np.int32) for r in rows]
                yield out

    index = spark.read.parquet(f"{path}/index")
    shards = max(1, index.count())
    return index.repartition(shards).mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
