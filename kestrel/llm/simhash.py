"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a small bit distance are found by the general pigeonhole principle. The 64 bits are cut into
parts; a budget of differing bits is spread over the parts, unevenly, so that two fingerprints within the distance
must agree in some part but for that part's share of bits. Correlated bits go to the same part, since they tell
fingerprints apart less well, and the shares are chosen by dynamic programming on the number of rows and
candidate pairs each would cost. Each fingerprint is listed once for each way to leave out a share of bits of a part;
fingerprints that meet in a list are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.session import checkpoint_dir, ship_package

BITS = 64
SEED = 42
#: Fingerprints compared at once; larger lists are split into blocks that meet pairwise.
BLOCK = 1024
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), dtype="<u8")
    ones = sum(np.unpackbits(hashes[k:k + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the 64-bit fingerprint of each whole text as a signed long."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fp"))


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many have both set."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.fp.to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            both += bits.astype(np.float32).T @ bits.astype(np.float32)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": both.ravel().astype("int64")})

    cells = prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():  # 4,096 rows at any size
        both[row.cell] = row.n
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cuts the bits into parts of near equal size, each grown by the bit that is most correlated with it."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < (BITS + k) // parts:
            bit = max(left, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(bit)
            left.remove(bit)
        groups.append(sorted(group))
    return groups


def list_cost(group: list[int], share: int, n: int, differ: np.ndarray, pair_cost: float) -> float:
    """Estimated cost of listing ``n`` fingerprints by a part without ``share`` of its bits: rows and candidate pairs.

    ``differ`` is the chance that two fingerprints differ in a bit. A share of -1 leaves the part unused.
    """
    if share < 0:
        return 0.0
    chance = np.ones(1)  # of differing in 0, 1, ... bits of the part
    for bit in group:
        chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
    pairs = sum(chance[d] * comb(len(group) - d, share - d) for d in range(share + 1)) * n * (n - 1) / 2
    return n * comb(len(group), share) + pair_cost * pairs


def allot_shares(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest choice of one share for each part that sums to ``total``, by dynamic programming over the parts."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, shares) in best.items():
            for share, more in part.items():
                if used + share not in step or cost + more < step[used + share][0]:
                    step[used + share] = (cost + more, [*shares, share])
        best = step
    return best[total]


def plan_lists(n: int, both: np.ndarray, max_distance: int, pair_cost: float = 16.0) -> list[tuple[list[int], int]]:
    """The parts and their shares with the lowest estimated cost for ``n`` fingerprints.

    For ``m`` parts, shares that sum to ``max_distance - m + 1`` miss no pair: were every part to differ in more bits
    than its share, the pair would differ in more than ``max_distance``.
    """
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    plans = []
    n = max(n, 1)
    for m in range(min(2, max_distance + 1), max_distance + 2):  # one part alone would need tens of thousands of lists
        groups = group_bits(correlation, m)
        costs = [{share: list_cost(g, share, n, 2 * mean * (1 - mean), pair_cost) for share in range(-1, max_distance + 1)}
                 for g in groups]
        cost, shares = allot_shares(costs, max_distance - m + 1)
        plans.append((cost, m, [(g, s) for g, s in zip(groups, shares) if s >= 0]))
    return min(plans)[2]


def block_links(prints: list[int], max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links each fingerprint to the smallest one reachable within the block by steps of ``max_distance`` bits."""
    values = np.unique(np.asarray(prints, dtype="int64"))
    bits = values.view("uint64")
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_distance
    label = np.arange(len(values))
    while True:
        least = np.where(near, label[None, :], len(values)).min(axis=1)
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that join all of the distinct ``prints`` (``fp``) within ``max_distance`` bits of each other.

    Lists with one fingerprint go. A long list is dealt into blocks, every two of which meet in a group of bounded
    size, and a group gives at most one link for each of its fingerprints.
    """
    n, both = bit_moments(prints)
    masks = [(k, sum(1 << b for b in group if b not in out))
             for k, (group, share) in enumerate(plan_lists(n, both, max_distance)) for out in combinations(group, share)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    lists = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed(mask)).cast("long")))
                      for i, (_, mask) in enumerate(masks)])
    listed = prints.select("fp", F.explode(lists).alias("list"))
    sizes = listed.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    meetings = (listed.join(sizes, "list").withColumn("blocks", blocks).withColumn("own", own)
                .select("list", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                .groupBy("list", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
                .agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [block_links(fps, max_distance) for fps in batch.fps]
            yield pd.DataFrame({"a": np.concatenate([x[0] for x in found]), "b": np.concatenate([x[1] for x in found])})

    return meetings.select("fps").mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Fingerprints at ``max_distance`` or fewer differing bits are linked; a component is named by the smallest
    ``doc_id`` reachable over links. A-Z count as lower case. A text with fewer words than a shingle is one
    shingle; NULL, empty and blank texts have fingerprint 0 and are linked like any other. Repeated rows give
    repeated rows.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    firsts = rows.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    links = near_links(firsts.select("fp"), max_distance)
    by_id = (links.join(firsts.select(F.col("fp").alias("a"), F.col("first").alias("u")), "a")
             .join(firsts.select(F.col("fp").alias("b"), F.col("first").alias("v")), "b").select("u", "v"))
    groups = firsts.join(connected_components(by_id), F.col("first") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "first").alias("component_id"))
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
