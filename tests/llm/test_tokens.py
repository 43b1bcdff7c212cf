"""Encoding, packing and token files against the tokenizer applied to whole texts."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spoofscan.llm.packing import pack_documents, plan_sequences
from spoofscan.llm.token_files import read_token_files, write_token_files
from spoofscan.llm.tokens import TextEncoder

ODD_TEXTS = ["", " ", "A  b\tc\n\nd", "It's 1234 o'clock!!", "<|endoftext|> and <|ENDOFTEXT|>", "ΣΑΣ Çé é  x y", "\x00\x1c\x85z", "日本語 text", "a" * 500, "i̇İ ß", "élàße, ÉTÉ. été. e\u0301te\u0301, ªº ñí,", "H\u0331 J\u030c T\u0308 W\u030a Y\u030a h\u0331 AT\u0308a"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_text_encoding(texts, tokenizer_path, name):
    path = tokenizer_path.replace("word_bpe_49k.json", name)
    encoder, whole = TextEncoder(path, max_words=300), Tokenizer.from_file(path)
    for text in ODD_TEXTS + list(texts.values())[:40]:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(None)) == 0


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_piece_once_and_without_gaps(docs, texts, tokenizer_path):
    whole, expected = Tokenizer.from_file(tokenizer_path), Counter()
    for doc_id, text in texts.items():
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 700)):
            cut = ids[start : start + 700]
            expected[doc_id, piece, start, len(cut), _crc(cut)] += 1
    rows = pack_documents(docs, tokenizer_path, end_id=1, max_tokens=700, with_ids=True).collect()
    assert Counter(tuple(r)[:5] for r in rows) == expected
    assert all(_crc(r["ids"]) == r["ids_crc32"] for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [0, *itertools.accumulate(p[1] for p in places)][:-1]
        assert sum(p[1] for p in places) <= 700
    assert len(sequences) <= 1.03 * sum(r["length"] for r in rows) / 700 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_plan_respects_every_capacity(rule):
    rng = np.random.default_rng(7)
    counts = {int(n): int(rng.integers(1, 40)) for n in rng.choice(np.arange(1, 101), 30, replace=False)}
    capacities = (100, 4, 5200)
    bins, placed = defaultdict(list), Counter()
    for length, rank, first, number, each, offset in plan_sequences(counts, (100, 4, 10000), rule).tolist():
        assert rank == placed[length]
        placed[length] += number * each
        for b in range(first, first + number):
            assert sum(bins[b]) == offset
            bins[b] += [length] * each
    assert placed == counts
    assert all(sum(b) <= capacities[0] and len(b) <= capacities[1] for b in bins.values())
    tight = plan_sequences({40: 9, 30: 9}, (100, 9, 2600), rule)
    held = defaultdict(int)
    for length, _, first, number, each, _ in tight.tolist():
        for b in range(first, first + number):
            held[b] += each * length**2
    assert max(held.values()) <= 2600
    with pytest.raises(ValueError):
        plan_sequences({101: 1}, capacities, rule)


def test_token_files_round_trip(spark, docs, texts, tokenizer_path, tmp_path):
    odd = spark.createDataFrame([(None, "x y"), (10**6, None), (10**6, None)], "doc_id long, text string")
    path = f"file://{tmp_path}/tokens"
    write_token_files(docs.select("doc_id", "text").union(odd).repartition(5), path, tokenizer_path, end_id=2)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, *sorted(texts), 10**6, 10**6]
    whole, start = Tokenizer.from_file(tokenizer_path), 0
    for r in rows:
        text = "x y" if r["doc_id"] is None else texts.get(r["doc_id"]) or ""
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"], r["ids"], r["ids_crc32"]) == (start, len(ids), ids, _crc(ids))
        start += len(ids)
