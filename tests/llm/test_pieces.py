"""Round trips, and ids against those of the tokenizer's own library."""

import os
import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from stockflow.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  two  spaces ", "line\nend\n\n", "\n x", "tab\tand  ", "▁ sign ▁▁", "日本語 🙂 \x00", "é", "</s> <s> <0x41>", "a" * 500]


@pytest.fixture(scope="module")
def known():
    return pieces.Vocabulary(MODEL)


def test_ids_are_those_of_the_tokenizer(known, data_dir):
    """Except for the sign that stands for a space, which a text of its own keeps as bytes."""
    model = SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(8)
    texts = [t for t in ODD if pieces.SPACE not in t] + ["".join(rng.choices("abtheionré  .\n", k=60)) for _ in range(300)]
    texts += [t for t in pq.read_table(f"{data_dir}/sf0.001/documents.parquet")["text"].to_pylist() if t]
    assert [known.encode(t).tolist() for t in texts] == model.encode(texts)


def test_round_trip(spark, known):
    rows = [(i, t, 1) for i, t in enumerate([*ODD, None, ODD[3]])]
    encoded = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string, pieces int"), MODEL)
    assert {r.doc_id: (r.restored, r.n_pieces is None) for r in encoded.collect()} == {i: (None if t is None else True, t is None) for i, t, _ in rows}
    assert dict(map(tuple, pieces.decode(encoded, MODEL).collect())) == {i: t for i, t, _ in rows}
    assert known.encode("").tolist() == []
    assert pieces.encode(encoded.where("false").selectExpr("doc_id", "'' as text"), MODEL).count() == 0
