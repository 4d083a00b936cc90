import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from eventide.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SAMPLES = ["", "a", " ", "  ", " a", "a ", "Hello  world\n\tfoo é 中 ", "   x", "a" * 300, "中文字符" * 40, "x  中", "é́",
           " " * 15 + "b" + " " * 33, "\U0001f600 smile", "▁ mark", "<s> </s> <0x41> <unk>", "12345.678,9",
           "supercalifragilisticexpialidocious" * 3, "\x00\x7f", "zzzzzz qqqq", "ΑΒΓ абв", "tttttt ooooo  nnnnn"]


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(MODEL)


def test_ids_equal_the_model_library(model):
    rng = random.Random(3)
    made_up = ["".join(rng.choices("abcdefghinorst eé\n.", k=rng.randint(1, 60))) for _ in range(3000)]
    library = SentencePieceProcessor(model_file=MODEL)
    texts = SAMPLES + made_up
    got = [np.frombuffer(i, "<i4").tolist() for i in model.encode(texts)]
    assert [t for t, g, w in zip(texts, got, library.encode(texts)) if g != w] == []


def test_decoding_gives_the_text_back(model):
    for text, ids in zip(SAMPLES, model.encode(SAMPLES)):
        assert model.decode(np.frombuffer(ids, "<i4")) == text.replace("▁", " ")


def test_columns_keep_null_and_empty(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "id int, text string")
    ids = pieces.encode_texts(rows, MODEL, "id")
    back = {r.doc_id: r for r in ids.withColumn("back", pieces.decoded(ids.piece_ids, MODEL)).collect()}
    assert (back[1].piece_ids, back[1].back) == (None, None) and (back[2].piece_ids, back[2].back) == ([], "")
    assert back[3].back == "two words" and all(r.round_trip for r in back.values())
    assert pieces.encode_texts(rows.limit(0), MODEL, "id").count() == 0
