"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The vocabulary compiles into a transducer that reads characters and writes piece ids: one path of arcs per piece,
shared beginnings merged, with the piece's negated score as weight, and one arc per unknown character that
writes its bytes. Composing it with a text gives a lattice over the text's positions; the encoding is the path
of least total weight (sums along a path, the minimum over paths).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from kestrel.llm.pieces import REMEMBERED, Vocabulary, share_model, shared_vocabulary
from kestrel.session import ship_package

#: States are remembered by the first characters that lead to them.
OPENING = 4
DEPTH = "depth"
#: Rows whose ids a worker holds before it hands them on.
ROWS_AT_ONCE = 256


class Transducer:
    """The compiled vocabulary.

    A state is a dict from character to state. At ``None`` it lists the pieces read on the way to it, longest first,
    as length and id, and at ``DEPTH`` the number of characters read.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.start: dict = {}
        for piece in vocabulary.ids:
            state = self.start
            for character in piece:
                state = state.setdefault(character, {})
        waiting = [("", self.start, ())]
        while waiting:
            read, state, arcs = waiting.pop()
            if read in vocabulary.ids:
                arcs = ((len(read), vocabulary.ids[read]), *arcs)
            waiting += [(read + character, further, arcs) for character, further in state.items()]
            state[None], state[DEPTH] = arcs, len(read)
        self._known: dict[str, list[int]] = {}
        self._openings: dict[str, dict] = {}

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the best path through the lattice of one segment; of equal paths the one found first."""
        vocabulary, start, n = self.vocabulary, self.start, len(text)
        totals: list = [None] * (n + 1)
        origins, lasts = [0] * (n + 1), [-1] * (n + 1)
        totals[0] = 0.0
        for begin in range(n):
            total, state = totals[begin], start
            for character in text[begin:begin + vocabulary.longest]:
                if character not in state:
                    break
                state = state[character]
            arcs = [(begin + length, piece, vocabulary.score[piece]) for length, piece in reversed(state[None])]
            if text[begin] not in vocabulary.ids:
                arcs.append((begin + 1, -1, vocabulary.unknown_score))
            for end, piece, score in arcs:
                if totals[end] is None or total + score > totals[end]:
                    totals[end], origins[end], lasts[end] = total + score, begin, piece
        path, end = [], n
        while end:
            path += [lasts[end]] if lasts[end] >= 0 else reversed(vocabulary.unknown_ids(text[end - 1]))
            end = origins[end]
        return path[::-1]

    @staticmethod
    def furthest(state: dict, text: str) -> dict:
        """The last state on the way along ``text``."""
        for character in text:
            further = state.get(character)
            if further is None:
                break
            state = further
        return state

    def only_path(self, text: str) -> list[int]:
        """Ids of one segment in a byte-pair model, where a single path keeps all borders and so is the shortest.

        It is found by taking the longest arc allowed and stepping back where none leads on. A position left that
        way is closed for good, so the work stays linear in the length of the text.
        """
        follows, may_follow, size = self.vocabulary.follows, self.vocabulary.may_follow, len(self.vocabulary.texts)
        start, openings, n, longest = self.start, self._openings, len(text), self.vocabulary.longest
        begin, before, unknown = 0, -1, False
        begins: list[int] = []
        path: list[int] = []
        closed: set[int] = set()
        while begin < n:
            opening = text[begin:begin + OPENING]
            state = openings.get(opening)
            if state is None:
                if len(openings) >= REMEMBERED:
                    openings.clear()
                state = openings[opening] = self.furthest(start, opening)
            if state[DEPTH] == OPENING:
                state = self.furthest(state, text[begin + OPENING:begin + longest])
            for length, piece in state[None]:
                if begin + length not in closed:
                    allowed = follows.get(before * size + piece)
                    if allowed or allowed is None and may_follow(before, piece):
                        break
            else:
                if text[begin] in self.vocabulary.ids or begin + 1 in closed:
                    closed.add(begin)
                    begin = begins.pop()
                    path.pop()
                    before = path[-1] if path else -1
                    continue
                length, piece, unknown = 1, -1, True
            begins.append(begin)
            path.append(piece)
            begin, before = begin + length, piece
        if unknown:
            return [i for at, p in zip(begins, path) for i in ([p] if p >= 0 else self.vocabulary.unknown_ids(text[at]))]
        return path

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text."""
        out: list[int] = []
        known, find = self._known, self.only_path if self.vocabulary.bpe else self.shortest_path
        for segment in self.vocabulary.segments(self.vocabulary.normalise(text)):
            ids = known.get(segment)
            if ids is None:
                ids = find(segment)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(segment) <= 64:
                    known[segment] = ids
            out += ids
        return np.array(out, dtype="int32")


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of piece ids: runs of byte pieces become characters, marks become spaces, the added one goes."""
    text = b"".join(map(vocabulary.written.__getitem__, ids.tolist())).decode(errors="replace")
    return text[1:] if vocabulary.add_space and text.startswith(" ") else text


@lru_cache(maxsize=4)
def _transducer(name: str) -> Transducer:
    return Transducer(shared_vocabulary(name))


def _encode(docs: DataFrame, model_path: str, id_col: str, text_col: str, decoded: bool) -> DataFrame:
    ship_package(docs.sparkSession)
    name = share_model(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(name)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                doc_ids, texts = batch.slice(at, ROWS_AT_ONCE).columns
                tokens = [transducer.encode(text.as_py() or "") for text in texts]
                columns = {"doc_id": doc_ids, "token_ids": pa.array(tokens, pa.list_(pa.int32()))}
                if decoded:
                    columns["text"] = pa.array([decode(transducer.vocabulary, ids) for ids in tokens], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType().add(rows.schema["doc_id"]).add("token_ids", ArrayType(IntegerType()))
    return rows.mapInArrow(encode, schema.add("text", StringType()) if decoded else schema)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` for every row of ``docs``; a NULL or empty text has no tokens."""
    return _encode(docs, model_path, id_col, text_col, decoded=False)


def round_trip(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_texts`` with the ``text`` decoded from the ids again, in one pass over the texts.

    ``decode_tokens`` after ``encode_texts`` gives the same, but Spark may then encode each text twice.
    """
    return _encode(docs, model_path, id_col, text_col, decoded=True)


def decode_tokens(tokens: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text``, decoded from ``token_ids``; NULL ids give NULL. White space marks in a text come back as spaces."""
    ship_package(tokens.sparkSession)
    name = share_model(tokens.sparkSession, model_path)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else decode(shared_vocabulary(name), i) for i in ids], dtype="object")

    return tokens.withColumn("text", text("token_ids"))
