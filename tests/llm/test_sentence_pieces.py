"""Word-wise SentencePiece ids equal those of the library for whole texts."""

import os

import pytest
import sentencepiece

from spoofscan.llm import sentence_pieces

# Made-up texts with marks, runs of spaces, bytes without a piece and a word longer than the table keeps.
ODD_TEXTS = ["", " ", "  ", "a ", " a", "a  b", "▁x", "x▁ y ▁", "\x00 a\tb\n\n c", "<s> x</s><unk>", "é́ ﬁ 🙂🙂  ", "z" * 500 + " " + "yz" * 300, "word " * 3000, "one\n two\n\nthree\n", "\none", "one \ntwo", "a\n▁b", "\n"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_whole_text_encoding(texts, model_path):
    table, model = sentence_pieces.WordTable(model_path, most_words=300), sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert table.by_word
    for text in [*texts.values(), *ODD_TEXTS]:
        assert table.encode(text).tolist() == model.encode(text or "")
    assert all(len(w) <= table.longest for w in table.known)


def test_columns_round_trip(spark, model_path):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, None, "a ", "a "])]
    df = spark.createDataFrame(rows, "doc_id long, text string").select("text", sentence_pieces.encode("text", model_path).alias("ids"))
    got = df.select("text", "ids", sentence_pieces.decode("ids", model_path).alias("decoded")).collect()
    assert len(got) == len(rows)
    assert all(r["decoded"] == (r["text"] or "").replace("▁", " ") for r in got)
    assert df.limit(0).select(sentence_pieces.decode("ids", model_path)).count() == 0
