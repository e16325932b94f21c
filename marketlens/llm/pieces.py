"""SentencePiece encoding and decoding, with giant documents cut into chunks that are encoded apart.

A long text is cut every ``CHUNK`` characters, wherever that falls. The state of an encoding at
a cut is the piece that reaches up to or over it. A chunk is a max-plus transfer matrix between
the states at its two cuts: 0 where some pieces join the two up to a valid encoding, minus
infinity where none do. Products of these matrices, taken from both ends of the text, leave one
state at each cut, and every chunk then encodes its own pieces between its two states.

This holds for byte-pair models because a sequence of pieces is the model's encoding of a text
if and only if each two neighbours are the encoding of their joint characters. So the result
is exactly what the model gives for the whole text.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.columns import text_rows, text_slices
from marketlens.session import ScratchTables

CHUNK = 1 << 16
#: Characters of one step inside a stretch without word breaks.
STEP = 64
NEVER = -np.inf
Span = tuple[int, int]
PIECE_OF_TEXT = pa.schema([("text_key", pa.int64()), ("no", pa.int32()), ("text", pa.string()), ("begin", pa.int32()),
                           ("end", pa.int32())])
TRANSFER = pa.schema([("text_key", pa.int64()), ("no", pa.int32()), ("left", pa.int32()), ("matrix", pa.binary())])


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product with max for plus and plus for times."""
    return np.max(a[:, :, None] + b[None], axis=1, initial=NEVER)


class PieceModel:
    """A byte-pair SentencePiece model that can also encode parts of a text as they stand in it."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.whole = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.whole.serialized_model_proto())
        spec = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or spec.name != "identity"
                or spec.remove_extra_whitespaces):
            raise ValueError(f"{path}: needs a byte-pair model that takes texts as they are")
        self.lead = " " if spec.add_dummy_prefix else ""
        spec.add_dummy_prefix = False
        self.part = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [p.piece.replace("▁", " ") for p in proto.pieces if p.type == p.NORMAL]
        self.pieces = set(pieces)
        self.longest = max(map(len, pieces))
        self.words_apart = not any(" " in p.lstrip(" ") for p in pieces)

    def encode(self, text: str) -> list[int]:
        return self.whole.encode(text) if text else []

    def _is_break(self, text: str, at: int) -> bool:
        """Whether no piece can hold the characters on both sides of ``at``."""
        left, right = (" " if c == "▁" else c for c in text[at - 1:at + 1])
        return (self.words_apart and right == " " != left) or left not in self.pieces or right not in self.pieces

    def states(self, text: str, cut: int) -> list[Span]:
        """The pieces that could reach up to or over a cut; an end of the text has one empty state."""
        if cut in (0, len(text)):
            return [(cut, cut)]
        spans = [(a, b) for a in range(max(0, cut - self.longest), cut)
                 for b in range(cut, min(len(text), a + self.longest) + 1)]
        return [(a, b) for a, b in spans if b == a + 1
                or text[a:b].replace("▁", " ") in self.pieces and len(self.part.encode(text[a:b])) == 1]

    def joins(self, text: str, first: Span, last: Span) -> float:
        """0 if the encoding from the start of ``first`` to the end of ``last`` begins and ends with these pieces."""
        if first[1] > last[0] and first != last:
            return NEVER
        ids = self.part.encode(text[first[0]:last[1]])
        head, tail = (self.part.encode(text[a:b]) for a, b in (first, last))
        return 0.0 if ids[:len(head)] == head and ids[len(ids) - len(tail):] == tail else NEVER

    def transfer(self, text: str, begin: int, end: int) -> np.ndarray:
        """Transfer matrix from the states at ``begin`` to those at ``end``."""
        left, right = self.states(text, begin), self.states(text, end)
        first = next((i for i in range(begin + 1, end) if self._is_break(text, i)), None)
        if first is not None:  # what lies left of a break has no bearing on what lies right of it
            last = next(i for i in range(end - 1, begin, -1) if self._is_break(text, i))
            return np.add.outer([self.joins(text, s, (first, first)) for s in left],
                                [self.joins(text, (last, last), s) for s in right])
        if end - begin > 2 * STEP:
            cuts = [*range(begin, end - STEP // 2, STEP), end]
            return reduce(max_plus, (self.transfer(text, a, b) for a, b in zip(cuts, cuts[1:])))
        return np.array([[self.joins(text, a, b) for b in right] for a in left]).reshape(len(left), len(right))


def settle(matrices: list[np.ndarray]) -> list[int]:
    """The state at each inner cut that lies on the best path through all transfer matrices."""
    ahead = [np.zeros((1, 1))]
    for m in matrices[:-1]:
        ahead.append(max_plus(ahead[-1], m))
    back, out = np.zeros((1, 1)), []
    for m, f in zip(matrices[:0:-1], ahead[:0:-1]):
        back = max_plus(m, back)
        out.append(int(np.argmax(f[0] + back[:, 0])))
    return out[::-1]


def _model_path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encode_chunks(texts: DataFrame, model: str | None, chunk: int, scratch: ScratchTables) -> DataFrame:
    """``text_key`` and ``tokens`` of each distinct text of over ``chunk`` characters."""
    schema = "text_key long, no int, text string, begin int, end int"

    def cut(batches):
        m = PieceModel(_model_path(model))
        for batch in batches:
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                text = m.lead + text.as_py()
                cuts = [*range(0, len(text) - chunk // 2, chunk), len(text)]
                for no, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    lo, hi = max(0, a - m.longest), min(len(text), b + m.longest)
                    yield pa.RecordBatch.from_pylist([{"text_key": key, "no": no, "text": text[lo:hi], "begin": a - lo,
                                                       "end": b - lo}], PIECE_OF_TEXT)

    chunks = scratch.keep(texts.select("text_key", "text").dropDuplicates(["text_key"]).mapInArrow(cut, schema)
                          .repartition("text_key", "no"))

    def transfers(batches):
        m = PieceModel(_model_path(model))
        for batch in batches:
            for r in batch.to_pylist():
                matrix = m.transfer(r["text"], r["begin"], r["end"])
                yield pa.RecordBatch.from_pylist([{"text_key": r["text_key"], "no": r["no"], "left": matrix.shape[0],
                                                   "matrix": (matrix == 0).tobytes()}], TRANSFER)

    def combine(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["no"])
        matrices = [np.where(np.frombuffer(r["matrix"], bool).reshape(r["left"], -1), 0.0, NEVER) for r in rows]
        states = [0, *settle(matrices), 0]
        return pa.table({"text_key": pa.array([r["text_key"] for r in rows], pa.int64()),
                         "no": pa.array([r["no"] for r in rows], pa.int32()),
                         "enter": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})

    states = (chunks.mapInArrow(transfers, "text_key long, no int, left int, matrix binary")
              .groupBy("text_key").applyInArrow(combine, "text_key long, no int, enter int, leave int"))

    def encode(batches):
        m = PieceModel(_model_path(model))
        for batch in batches:
            for r in batch.to_pylist():
                a = m.states(r["text"], r["begin"])[r["enter"]][1]
                b = m.states(r["text"], r["end"])[r["leave"]][1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["text_key"]]), pa.array([r["no"]], pa.int32()),
                     pa.array([m.part.encode(r["text"][a:b]) if a < b else []], pa.list_(pa.int32()))],
                    names=["text_key", "no", "tokens"])

    done = chunks.join(states, ["text_key", "no"]).mapInArrow(encode, "text_key long, no int, tokens array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("no", "tokens")))
    return done.groupBy("text_key").agg(F.flatten(F.transform(ordered, lambda x: x["tokens"])).alias("tokens"))


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None,
                  chunk: int = CHUNK) -> DataFrame:
    """``id``, ``text_key`` and ``tokens`` (piece ids) of each row.

    Null texts have null tokens and empty ones none. Repeated rows each get a result row. Texts
    of up to ``chunk`` characters are one chunk. ``model`` is a SentencePiece file, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Other columns are ignored.
    """
    texts = text_rows(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, text_key long, tokens array<int>"

    def whole(batches):
        m = PieceModel(_model_path(model))
        for batch in batches:
            for first, _, off in text_slices(batch.column("text")):
                part = batch.slice(first, len(off) - 1)
                tokens = [None if t is None else m.encode(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_key"),
                                                  pa.array(tokens, pa.list_(pa.int32()))], names=["id", "text_key", "tokens"])

    giant = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    long = _encode_chunks(texts.where(giant), model, chunk, ScratchTables(docs.sparkSession))
    long = texts.where(giant).select("id", "text_key").join(long, "text_key").select("id", "text_key", "tokens")
    return texts.where(~giant).mapInArrow(whole, schema).union(long)


def decode_pieces(tokens, model: str | None = None):
    """Column: the text of a column of piece ids; null for null.

    Gives back the encoded text exactly, except that the model's space mark (U+2581) and the
    space are one to it.
    """
    held = []

    @F.pandas_udf(T.StringType())
    def decode(ids: pd.Series) -> pd.Series:
        if not held:
            held.append(PieceModel(_model_path(model)).whole)
        return pd.Series([None if x is None else held[0].decode(x.tolist()) for x in ids], dtype=object)

    return decode(tokens)
