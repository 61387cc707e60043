"""SentencePiece vocabularies: reading a model file and the rules by which its pieces may follow each other.

A unigram model takes the pieces with the best total score. A byte-pair model merges pairs instead; its result is
the one sequence in which the merges of no two neighbouring pieces would have crossed their border. So both are
shortest paths over the pieces found in a text: in the first every piece may follow every other, in the second
only those that keep the border.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import inf

from pyspark.sql import SparkSession

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2
#: What an unknown character costs beyond the lowest score of the vocabulary.
UNKNOWN_PENALTY = 10.0
#: Neighbours, and segments of texts, that a worker remembers; a full memory starts anew.
REMEMBERED = 200_000


class Vocabulary:
    """Pieces, scores and settings of one model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto.FromString(model)
        kind, spec = proto.trainer_spec.model_type, proto.normalizer_spec
        if kind not in (UNIGRAM, BPE) or spec.precompiled_charsmap or any(p.type == 4 for p in proto.pieces):
            raise ValueError("only unigram and byte-pair models without character map and user-defined pieces are read")
        self.bpe = kind == BPE
        self.add_space, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.texts = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.characters = frozenset(p for p in self.ids if len(p) == 1)
        self.unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.longest = max(map(len, self.ids))
        self.score = [p.score for p in proto.pieces]
        self.written = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode()
                        for p in proto.pieces]
        self.follows: dict[int, bool] = {}
        # Byte-pair texts fall apart where no piece crosses: before white space and around line ends.
        whole_words = not any(SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1 for p in self.ids)
        self._segment = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if self.bpe and whole_words else r"(?s).+")

    def normalise(self, text: str) -> str:
        """The text as the model sees it: white space marked, with a leading mark if the model adds one."""
        if self.trim:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.add_space and text else "") + text.replace(" ", SPACE)

    def segments(self, text: str) -> list[str]:
        """Normalised text cut where no piece can cross."""
        return self._segment.findall(text)

    def merged(self, text: str) -> list[str]:
        """A short text after all merges, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -inf:
                break
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
        return parts

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether one piece may stand after another in a byte-pair model.

        ``before`` is -1 at the start of a segment and after an unknown character, which no merge crosses.
        """
        key = before * len(self.texts) + piece
        allowed = self.follows.get(key)
        if allowed is None:
            parts = [self.texts[i] for i in (before, piece) if i >= 0]
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            allowed = self.follows[key] = self.merged("".join(parts)) == parts
        return allowed

    def unknown_ids(self, character: str) -> list[int]:
        """Byte pieces of a character outside the vocabulary, or the unknown piece in a model without them."""
        return [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown_id]


def share_model(spark: SparkSession, path: str) -> str:
    """Hands a model file to every executor; returns the name under which ``shared_vocabulary`` finds it."""
    spark.sparkContext.addFile(path)
    return re.split(r"[/\\]", path)[-1]


@lru_cache(maxsize=4)
def shared_vocabulary(name: str) -> Vocabulary:
    """The vocabulary of a shared model file, read once per worker."""
    from pyspark import SparkFiles

    with open(SparkFiles.get(name), "rb") as file:
        return Vocabulary(file.read())
