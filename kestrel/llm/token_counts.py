"""Token counts without tokens.

An Aho-Corasick automaton finds every piece of the vocabulary in a text in one pass. Dynamic programming over the
positions keeps only the best score and its number of pieces, so neither ids nor a path back are stored.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.pieces import REMEMBERED, Vocabulary, share_model, shared_vocabulary
from kestrel.session import ship_package


class PieceCounter:
    """Counts the pieces into which a model would cut a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            self.pieces.add_word(piece, (i, len(piece), vocabulary.scores[piece]))
        self.pieces.make_automaton()
        self._known: dict[str, int] = {}

    def count_segment(self, text: str) -> int:
        """Pieces on the best path through one segment.

        Matches that end at a position come longest first, which is the order in which the tokenizer meets them, and
        only a higher score replaces an earlier one, so ties fall as they do there.
        """
        vocabulary, n = self.vocabulary, len(text)
        scores: list = [None] * (n + 1)
        counts = [0] * (n + 1)
        scores[0] = 0.0
        at = 0
        for end, match in chain(self.pieces.iter(text), [(n, None)]):
            while at < end:  # no further piece ends before ``end``
                if text[at] not in vocabulary.ids:
                    score = scores[at] + vocabulary.unknown_score
                    if scores[at + 1] is None or score > scores[at + 1]:
                        scores[at + 1], counts[at + 1] = score, counts[at] + len(vocabulary.unknown_ids(text[at]))
                at += 1
            if match is None:
                break
            _, length, score = match
            score += scores[end + 1 - length]
            if scores[end + 1] is None or score > scores[end + 1]:
                scores[end + 1], counts[end + 1] = score, counts[end + 1 - length] + 1
        return counts[n]

    def count_merged(self, text: str) -> int:
        """Pieces of one segment in a byte-pair model, where the first piece that may follow is the only one."""
        if not self.vocabulary.characters.issuperset(text):  # unknown characters stand alone
            total, known = 0, ""
            for character in text:
                if character in self.vocabulary.ids:
                    known += character
                else:
                    total += (self.count_merged(known) if known else 0) + len(self.vocabulary.unknown_ids(character))
                    known = ""
            return total + (self.count_merged(known) if known else 0)
        follows, may_follow, size = self.vocabulary.follows, self.vocabulary.may_follow, len(self.vocabulary.texts)
        counts, lasts = [0] * (len(text) + 1), [-1] * (len(text) + 1)
        for end, (piece, length, _) in self.pieces.iter(text):
            end += 1
            if not counts[end]:
                before = lasts[end - length]
                allowed = follows.get(before * size + piece)
                if allowed or allowed is None and may_follow(before, piece):
                    counts[end], lasts[end] = counts[end - length] + 1, piece
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces in a whole text."""
        total = 0
        for segment in self.vocabulary.segments(self.vocabulary.normalise(text)):
            n = self._known.get(segment)
            if n is None:
                n = self.count_merged(segment) if self.vocabulary.bpe else self.count_segment(segment)
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                if len(segment) <= 64:
                    self._known[segment] = n
            total += n
        return total


@lru_cache(maxsize=4)
def _counter(name: str) -> PieceCounter:
    return PieceCounter(shared_vocabulary(name))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``docs``; a NULL or empty text has 0."""
    ship_package(docs.sparkSession)
    name = share_model(docs.sparkSession, model_path)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(name)
        return pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), count(F.col(text_col)).alias("n_tokens"))
