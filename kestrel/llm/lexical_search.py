"""Ranked search of whole documents with Block-Max MaxScore.

Each task searches its segments of the index for all queries of a batch and keeps the best documents found so far
for each query. The score of the last of them is the threshold that others must reach:

- Lists are read from the one that can add most to a score to the one that can add least. Once the remaining lists
  cannot lift a new document to the threshold together, only documents met so far stay in question.
- For those, the best posting of a block bounds what the next list can add. Documents that cannot reach the threshold with
  it are given up, and blocks without others are never unpacked.

The best documents of all tasks are then merged. Documents are given up only when they stay below the threshold, so
the result equals that of scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.lexical_index import BLOCK, NO_ID, terms_of, unpack
from kestrel.session import ship_package

#: Terms of the queries that are searched in one pass over the index; a single longer query has a pass of its own.
BATCH_TERMS = 200_000


@dataclass(frozen=True)
class Corpus:
    """Documents with at least one term, and the occurrences of all terms."""

    documents: int
    occurrences: int

    def weight(self, frequency: int) -> int:
        """Worth of a term that ``frequency`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * frequency + 1)))

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        """Length of documents in percent of the mean, a quarter of it fixed."""
        return 25 + 75 * terms * self.documents // max(self.occurrences, 1)

    def most_gain(self, occurrences: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """A bound on ``gain`` from the most occurrences and the least length for each occurrence."""
        relative = 24 / occurrences + 75 * ratios * self.documents / max(self.occurrences, 1)
        return np.ceil(1e9 / (1000 + 8 * relative)).astype(np.int64) + 1


def gain(occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What occurrences of a term are worth in documents of these relative lengths, in millionths of its weight."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * lengths)


class Segment:
    """One row of the index, with the lists unpacked so far."""

    def __init__(self, row: pa.RecordBatch, corpus: Corpus, vocabulary: pa.Array):
        array = lambda name: row.column(name).flatten()
        numbers = lambda name: array(name).to_numpy(zero_copy_only=False)
        self.ids = numbers("ids")
        self.lengths = corpus.lengths(numbers("lengths").astype(np.int64))
        self.frequencies = numbers("frequencies").astype(np.int64)
        self.last = numbers("last_documents")
        self.ends = np.concatenate(([0], numbers("ends")))
        self.postings = np.frombuffer(row.column("postings")[0].as_buffer(), np.uint8)
        self.first_block = np.concatenate(([0], np.cumsum(-(-self.frequencies // BLOCK))))
        self.most = corpus.most_gain(numbers("most_occurrences").astype(np.int64), numbers("least_ratios"))
        #: Where each term of the queries stands in this segment, -1 if no document here holds it.
        self.terms = pc.fill_null(pc.index_in(vocabulary, value_set=array("terms")), -1).to_numpy()
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> slice:
        return slice(self.first_block[term], self.first_block[term + 1])

    def unpacked(self, term: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and gains of a term, of the ``chosen`` blocks only if given."""
        if term in self.lists:
            return self.lists[term]
        blocks = self.blocks(term)
        picked = np.arange(blocks.start, blocks.stop) if chosen is None else chosen
        numbers = unpack(np.concatenate([self.postings[self.ends[b]:self.ends[b + 1]] for b in picked]) if chosen is not None
                         else self.postings[self.ends[blocks.start]:self.ends[blocks.stop]])
        gaps, occurrences = numbers[::2], numbers[1::2]
        # Gaps add up within a block, so the sum before each block is taken off again.
        sizes = np.where(picked == blocks.stop - 1, self.frequencies[term] - BLOCK * (blocks.stop - 1 - blocks.start), BLOCK)
        total = np.cumsum(gaps)
        before = np.concatenate(([0], total[np.cumsum(sizes)[:-1] - 1]))
        documents = total - np.repeat(before, sizes)
        found = documents, gain(occurrences, self.lengths[documents])
        if chosen is None:
            self.lists[term] = found
        return found

    def best(self, query: list[tuple[int, int]], k: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and identifiers of documents, among them all of the best ``k`` that reach the threshold.

        ``query`` has the position in the vocabulary and the weight of each term.
        """
        lists = [(weight * int(self.most[self.blocks(t)].max()), t, weight)
                 for t, weight in ((self.terms[v], weight) for v, weight in query) if t >= 0]
        lists.sort(reverse=True)
        rest = np.cumsum([0, *[bound for bound, _, _ in reversed(lists)]])[::-1]
        scores = np.zeros(len(self.ids), np.int64)

        def raised(found: np.ndarray) -> int:
            return max(threshold, int(np.partition(found, -k)[-k])) if len(found) >= k else threshold

        read = 0
        while read < len(lists) and rest[read] >= threshold:
            _, term, weight = lists[read]
            documents, gains = self.unpacked(term)
            scores[documents] += weight * gains
            threshold, read = raised(scores[documents]), read + 1
        open_ = np.flatnonzero((scores > 0) & (scores + rest[read] >= threshold))
        for k_list in range(read, len(lists)):
            _, term, weight = lists[k_list]
            blocks = self.blocks(term)
            block = blocks.start + np.searchsorted(self.last[blocks], open_)
            inside = block < blocks.stop
            most = np.where(inside, weight * self.most[np.minimum(block, blocks.stop - 1)], 0)
            hopeful = scores[open_] + most + rest[k_list + 1] >= threshold
            open_, wanted = open_[hopeful], np.unique(block[hopeful & inside])
            if len(wanted):
                documents, gains = self.unpacked(term, wanted)
                place = np.minimum(np.searchsorted(documents, open_), len(documents) - 1)
                held = documents[place] == open_
                scores[open_[held]] += weight * gains[place[held]]
                threshold = raised(scores[open_])
        open_ = open_[scores[open_] >= threshold]
        return scores[open_], self.ids[open_]


def search_segments(queries: list[list[tuple[int, int]]], vocabulary: pa.Array, corpus: Corpus, k: int):
    """A function from index rows to the best ``k`` documents of the whole task for each query."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for n in range(batch.num_rows):
                segment = Segment(batch.slice(n, 1), corpus, vocabulary)
                for q, query in enumerate(queries):
                    scores, ids = best[q]
                    found = segment.best(query, k, int(scores[k - 1]) if len(scores) == k else 1)
                    scores, ids = (np.concatenate(pair) for pair in zip(best[q], found))
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = scores[order], ids[order]
        ids = np.concatenate([ids for _, ids in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), [len(ids) for _, ids in best]), pa.int32()),
            pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([scores for scores, _ in best]))],
            names=["query", "doc_id", "score"])
    return searched


def batches_of(items: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, Counter]]]:
    """Identifiers and counted terms of the queries, in batches of about ``BATCH_TERMS`` terms."""
    batch, size = [], 0
    for item_id, text in items:
        terms = Counter(terms_of(pa.array([text], pa.string()))[0].to_pylist())
        if batch and size + len(terms) > BATCH_TERMS:
            yield batch
            batch, size = [], 0
        batch.append((item_id, terms))
        size += len(terms)
    if batch:
        yield batch


def search(index: DataFrame, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents of the index with the highest score above 0 for each query text in ``items``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by ``doc_id``, documents without one
    last. Repeated documents rank one after the other, repeated queries count once, and queries without a term find nothing.
    Queries stream through the driver in batches of bounded size, each of which reads the index once.
    """
    spark = index.sparkSession
    ship_package(spark)
    total = index.agg(F.sum("documents"), F.sum("occurrences")).first()
    corpus = Corpus(total[0] or 0, total[1] or 0)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for batch in batches_of(items.select(id_col, text_col).distinct().toLocalIterator()):
        terms = sorted(set().union(*[counts for _, counts in batch]))
        wanted = spark.createDataFrame([(t,) for t in terms], "term string")
        held = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).select("t.terms", "t.frequencies")
        frequency = dict(held.join(F.broadcast(wanted), F.col("terms") == F.col("term")).groupBy("term")
                         .agg(F.sum("frequencies")).collect())
        place = {t: n for n, t in enumerate(terms)}
        queries = [[(place[t], corpus.weight(frequency[t]) * n) for t, n in counts.items() if t in frequency]
                   for _, counts in batch]
        names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(batch)], "query int, item_id long")
        found = index.mapInArrow(search_segments(queries, pa.array(terms, pa.string()), corpus, k),
                                 "query int, doc_id long, score long")
        first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
        result = result.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result
