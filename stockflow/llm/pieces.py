"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

The vocabulary is one of merges: its tokenizer joins neighbouring characters and
pieces, best score first, until no two form a piece.  The same pieces are found in
one pass here.  An Aho-Corasick automaton over the pieces reads a text once, and
its output links give every piece that ends at a position.  The one that merging
would leave there is the one that it would not join, in part or whole, with the
piece before it.  Characters without a piece become bytes.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockflow.llm.text_blocks import blocks

SPACE = "▁"
#: Parts of texts, and pairs of pieces, that a task remembers.
REMEMBERED = 1 << 18


class Vocabulary(dict):
    """Pieces and scores of a model file; as a dict, the piece ids (int32 bytes) of parts of texts seen so far."""

    def __init__(self, model_file: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.text[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no piece for each byte, so texts can't be restored")
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.automaton = ahocorasick.Automaton()
        for i in usual:
            self.automaton.add_word(self.text[i], (i, len(self.text[i])))
        self.automaton.make_automaton()
        self.score = {self.text[i]: model.get_score(i) for i in usual}
        self.apart: dict[int, bool] = {}
        own_bytes = {i: bytes([b]) for b, i in self.bytes.items()}
        hidden = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        self.raw = [own_bytes.get(i, b"" if i in hidden else self.text[i].replace(SPACE, " ").encode()) for i in ids]
        # A text may be cut where no piece can reach across: before a space, and around a line end.
        across = any(re.search(f"[^{SPACE}]{SPACE}|\n", self.text[i]) for i in usual)
        self.part = re.compile("(?s).+" if across else " *[^ \n]+| +|\n")

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # The sign for a space may itself stand in a text; there it is spelled in bytes.
        sign = [self.bytes[b] for b in SPACE.encode()]
        found = []
        for k, plain in enumerate(part.split(SPACE)):
            found += (sign if k else []) + self.best_pieces(plain.replace(" ", SPACE))
        self[part] = ids = np.array(found, np.int32).tobytes()
        return ids

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces gives these two again."""
        signs, border = [*self.text[left], *self.text[right]], len(self.text[left])
        ends = list(range(1, len(signs) + 1))
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(signs, signs[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return True
            at = scores.index(best)
            if ends[at] == border:
                return False
            signs[at : at + 2] = [signs[at] + signs[at + 1]]
            del ends[at]

    def best_pieces(self, text: str) -> list[int]:
        """The pieces that merging leaves of a text without spaces."""
        # The last piece of each beginning of the text, and its length; -1 is a character without a piece.
        last = [(-1, 0)] + [(-1, 1)] * len(text)
        for end, (piece, length) in self.automaton.iter(text):
            if last[end + 1][0] < 0:
                before = last[end + 1 - length][0]
                if before >= 0:
                    pair = before << 32 | piece
                    apart = self.apart.get(pair)
                    if apart is None:
                        if len(self.apart) >= REMEMBERED:
                            self.apart.clear()
                        apart = self.apart[pair] = self.stays_apart(before, piece)
                    if not apart:
                        continue
                last[end + 1] = piece, length
        found, at = [], len(text)
        while at:
            piece, length = last[at]
            found += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[at - 1].encode("utf-8", "replace"))]
            at -= length
        return found[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, read with a leading space; none for an empty text."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.part.findall(" " + text) if text else [])), np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


_loaded: dict[str, Vocabulary] = {}


def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a file, loaded once in each process."""
    if model_file not in _loaded:
        _loaded[model_file] = Vocabulary(model_file)
    return _loaded[model_file]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``pieces`` (ids), ``n_pieces`` and ``restored``: whether decoding gives back the text.

    An empty text has no pieces; a null text has null in all three.  Rows keep
    their number.  ``model_file`` must be readable on every executor.
    """

    def run(batches):
        known = vocabulary(model_file)
        for batch in batches:
            for first, texts in blocks(batch.column(1).to_pylist()):
                ids = [known.encode(t) for t in texts]
                same = [known.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                null = batch.column(1).slice(first, len(texts)).is_null().to_numpy(zero_copy_only=False)
                ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)), mask=pa.array(null))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), lists, pa.array(np.diff(ends), mask=null), pa.array(same, mask=null)],
                    ["doc", "pieces", "n_pieces", "restored"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"doc {kind}, pieces array<int>, n_pieces int, restored boolean").withColumnRenamed("doc", doc_id)


def decode(encoded: DataFrame, model_file: str, doc_id: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """``doc_id`` and ``text`` restored from piece ids; null pieces give a null text."""

    def run(batches):
        known = vocabulary(model_file)
        for batch in batches:
            texts = [None if ids is None else known.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc", "text"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    source = encoded.select(F.col(doc_id).alias("doc"), F.col(pieces).alias("pieces"))
    return source.mapInArrow(run, f"doc {kind}, text string").withColumnRenamed("doc", doc_id)
