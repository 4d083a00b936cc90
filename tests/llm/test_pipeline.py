"""The whole corpus pipeline over a small table of documents made up for the test."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus_operators import TOKENIZER


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    rng = random.Random(11)

    def text(mark="", words=120):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) + mark for _ in range(words))

    good = {i: text() for i in range(60)}
    near = text(words=3000)
    rows = {**good, 70: near, 71: near + " end", 72: good[5], 73: good[5], 80: text() + " mail ann@example.com now",
            **{100 + i: text("%%%") for i in range(15)}, 200: None, 201: "", 202: "short"}
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows.items()], "doc_id long, text string, row string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    made = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id").collect()

    # Of exact copies the largest id stays, of near copies the smallest.
    kept = [i for r in made for i in r.doc_ids]
    assert set(kept) == set(good) - {5} | {70, 73, 80}
    assert all(r.n_tokens == 1024 == len(r.ids) // 4 for r in made[:-1])
    ids = np.concatenate([np.frombuffer(r.ids, "<u4")[:r.n_tokens] for r in made])
    texts = [Tokenizer.from_file(TOKENIZER).decode(part.tolist()) for part in np.split(ids, np.flatnonzero(ids == 0) + 1) if len(part)]
    texts = sorted(t.removesuffix("!") for t in texts)
    private = next(t for t in texts if " mail " in t)
    assert "ann@example.com" not in private and private.split(" mail ")[0] == rows[80].split(" mail ")[0]
    assert [t for t in texts if t != private] == sorted(rows[i] for i in set(kept) - {80})
