"""SentencePiece ids and texts against the library's own, on made-up and given texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmart.llm import pieces

sentencepiece = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")

ODD = [
    "", None, " ", "  ", "a", " a", "  a  b ", "a\nb\r\n\tc", "▁x ▁", "ﬁ ①　é é", "<s>a</s><unk><0x41>", "\x00a\x7f", "\U0001F600\U0001FAE0",
    "x" * 3000, " " * 700 + "b", "中文没有空格" * 200, "abab" * 300, "\n" * 5, "the" * 67,
]


def drawn(n, letters, least, most):
    draw = random.Random(n)
    return ["".join(draw.choices(letters, k=draw.randint(least, most))) for _ in range(n)]


def same_as_library(texts):
    vocabulary, own = pieces.read_vocabulary(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = [own.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    ids = pieces.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == expected
    assert pieces.decode_ids(ids, vocabulary).to_pylist() == [own.decode(e) for e in expected]


def test_odd_texts():
    same_as_library(ODD)


def test_random_texts():
    same_as_library(drawn(3000, "abcdefghij the in ,.\n\té—中\U0001F600 ▁;\r{}()", 0, 60))
    same_as_library(drawn(100, "theinandgor", 150, 260))  # around the length from which words are joined with a heap


def test_slices_of_a_column():
    whole = pa.array(["one two", "three", None, "four five"])
    vocabulary = pieces.read_vocabulary(MODEL)
    assert pieces.encode_texts(whole[1:], vocabulary).to_pylist() == pieces.encode_texts(whole, vocabulary).to_pylist()[1:]


def test_bytes_that_make_no_character():
    vocabulary, own = pieces.read_vocabulary(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = [1, 264, 3 + 0xE2, 3 + 0x91, 264, 0, 3 + 0xFF, 2]
    assert pieces.decode_ids(pa.array([np.array(ids, "<u4").tobytes()]), vocabulary).to_pylist() == [own.decode(ids)]


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id int, text string, ids string")
    back = pieces.decode(pieces.encode(docs, MODEL), MODEL, into="back")
    assert back.columns == ["doc_id", "text", "ids", "back"]
    rows = back.where(~F.coalesce("text", F.lit("")).contains("▁")).collect()
    assert len(rows) == len(ODD) - 1 and all(r.back == (r.text or "") for r in rows)
    assert pieces.encode(docs.limit(0), MODEL).count() == 0
