"""Quality rules for documents: fixed base rules and a learned decision list.

The list is learned by sequential covering. A rule grows by adding, one at a time, the threshold that best
separates labelled low-quality documents from the rest, is pruned on labelled documents it has not seen, and
then hands the documents it does not cover to the next rule. The rules become one ordered conditional
expression. Every count comes from a Spark aggregation over all labelled documents; only bin counts, whose
number is fixed by the features and thresholds, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import let, words
from kestrel.session import checkpoint_dir

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

#: What the thresholds look at, from the counts of ``text_statistics``; 0 for a text without words.
FEATURES = {
    "mean_word_chars": "coalesce(try_divide(word_chars, n_words), 0)",
    "symbols_per_word": "coalesce(try_divide(n_symbols, n_words), 0)",
    "marks_per_word": "coalesce(try_divide(n_marks, n_words), 0)",
    "capitals_per_char": "coalesce(try_divide(n_capitals, word_chars), 0)",
    "repeat_share": "coalesce(try_divide(n_repeat_words, n_words), 0)",
    "dup_lines_per_word": "coalesce(try_divide(n_dup_lines, n_words), 0)",
    "n_words": "double(n_words)",
}
N_CUTS = 24


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are compared by 64-bit hash. Texts without a repeated window end after one pass; the others sort
    hash and position packed in one number, compare neighbours by full hash and measure what the repeated
    windows cover, so the work stays near linear in the length of the text.
    """
    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes).cast("long")))

        def by_position(width: Column) -> Column:
            packed = F.sort_array(F.transform(hashes, lambda h, i: width["high"].bitwiseAND(h).bitwiseOR(i)))
            full = lambda x: F.get(hashes, x.bitwiseAND(width["low"]).cast("int"))
            same = lambda x, y: F.coalesce(
                (width["high"].bitwiseAND(x.bitwiseXOR(y)) == 0) & (full(x) == full(y)), F.lit(False))
            repeated = let(packed, lambda s: F.filter(
                s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))
            return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(width["low"])))

        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        positions = let(F.struct(low.alias("low"), F.bitwise_not(low).alias("high")), by_position)
        return let(positions, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda a, b: a + b))

    hashes = let(tokens, lambda w: F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>")))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h)))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, one row per row of ``docs``; a NULL text has none of anything."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    tokens = words(text)
    in_words = let(tokens, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col(id_col), in_words.alias("w"), count(SYMBOLS).alias("n_symbols"), count("[!?]").alias("n_marks"),
        count("[A-Z]").alias("n_capitals"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    ).select(id_col, "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "n_marks", "n_capitals")


def quality_weight(text: Column) -> Column:
    """How likely a text should be drawn, above 0 and at most 1: words outside repeated windows to words and symbols."""
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS))
    return let(words(text), lambda w: (1 + F.size(w) - repeated_window_words(w)) / (1 + F.size(w) + symbols))


def base_failed() -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Threshold:
    """``feature > cut`` or ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"


Rule = tuple[Threshold, ...]


def covers(rule: Rule) -> Column:
    """Whether a document meets every threshold of the rule."""
    out = F.lit(True)
    for threshold in rule:
        out = out & threshold.holds()
    return out


def _best_threshold(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Threshold, int, int] | None:
    """The threshold with the highest information gain on ``rows``, with the low-quality and other rows it covers."""
    bins = F.array(*[F.struct(F.lit(name).alias("feature"), sum(
        (F.expr(FEATURES[name]) > c).cast("int") for c in cuts[name]).alias("bin")) for name in cuts])
    counted = (rows.select("low", F.explode(bins).alias("b")).groupBy("b.feature", "b.bin")
               .agg(F.sum("low").alias("low"), F.count("*").alias("n")).collect())
    table = {(r.feature, r.bin): (r.low, r.n - r.low) for r in counted}
    low, rest = (sum(v[k] for (f, _), v in table.items() if f == next(iter(cuts))) for k in (0, 1))
    if not low:
        return None
    base, best = math.log2(low / (low + rest)), None
    for name, values in cuts.items():
        for above in (True, False):
            gains = []
            for k in range(len(values)):
                inside = [v for (f, b), v in table.items() if f == name and (b > k) == above]
                p, n = sum(v[0] for v in inside), sum(v[1] for v in inside)
                gains.append((p * (math.log2(p / (p + n)) - base) if p else 0.0, p, n))
            top = max(gains, default=(0.0, 0, 0))
            if top[0] > 1e-9 and (best is None or top[0] > best[0]):
                # Where the same rows fall on either side of several cuts, the middle one leaves most room.
                equal = [values[k] for k, g in enumerate(gains) if g == top]
                best = (top[0], Threshold(name, above, equal[len(equal) // 2]), *top[1:])
    return best and best[1:]


def _prune(rule: Rule, held_out: DataFrame) -> tuple[Rule, float]:
    """The leading part of the rule that is best on unseen rows, and its precision there."""
    parts = [rule[:k] for k in range(1, len(rule) + 1)]
    row = held_out.agg(*[F.coalesce(F.sum(F.when(covers(part), value)), F.lit(0)).alias(f"{name}{k}")
                         for k, part in enumerate(parts) for name, value in (("low", F.col("low")), ("n", F.lit(1)))]).first()
    worth = lambda k: (row[f"low{k}"] - (row[f"n{k}"] - row[f"low{k}"])) / max(row[f"n{k}"], 1)
    best = max(range(len(parts)), key=lambda k: (worth(k), -k))
    return parts[best], row[f"low{best}"] / max(row[f"n{best}"], 1)


def learn_decision_list(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", quality_col: str = "quality",
                        max_rules: int = 8, max_thresholds: int = 3, min_precision: float = 0.7) -> list[Rule]:
    """Ordered rules, each covering documents of low quality (label 0), learned from all labelled documents.

    A third of the documents, chosen by a hash of their id, prunes the rules. Learning ends when a pruned rule
    is right on fewer than ``min_precision`` of the unseen documents it covers, or when none is left to cover.
    ``max_rules`` and ``max_thresholds`` keep the list short enough to read. Without labels of both kinds it is empty.
    """
    checkpoint_dir(statistics.sparkSession)
    known = labels.where(F.col(id_col).isNotNull() & F.col(quality_col).isNotNull()).groupBy(id_col).agg(
        F.min(quality_col).alias("quality"))
    rows = (statistics.where(~base_failed()).join(known, id_col)
            .withColumn("low", (F.col("quality") == 0).cast("int"))
            .withColumn("held_out", F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).checkpoint())
    points = [k / (N_CUTS + 1) for k in range(1, N_CUTS + 1)]
    found = rows.groupBy("low").agg(
        *[F.percentile_approx(F.expr(FEATURES[f]), points, 10000).alias(f) for f in FEATURES]).collect()
    # Thresholds lie between neighbouring quantiles of either kind of document.
    edges = {f: sorted({v for r in found for v in r[f]}) for f in FEATURES}
    cuts = {f: [(a + b) / 2 for a, b in zip(edges[f], edges[f][1:])] for f in FEATURES if len(edges[f]) > 1}

    rules: list[Rule] = []
    while cuts and len(rules) < max_rules:
        rule: Rule = ()
        growing = rows.where(~F.col("held_out"))
        while len(rule) < max_thresholds:
            best = _best_threshold(growing.where(covers(rule)), cuts)
            if best is None:
                break
            rule += (best[0],)
            if best[2] == 0:
                break
        if not rule:
            break
        rule, precision = _prune(rule, rows.where("held_out"))
        if precision < min_precision:
            break
        rules.append(rule)
        rows = rows.where(~covers(rule))
    return rules


def judge_quality(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with ``base_failed``, ``kept`` and ``rule``, the first rule that a dropped document meets."""
    fired = F.when(base_failed(), F.lit("base"))
    for rule in rules:
        fired = fired.when(covers(rule), F.lit(" and ".join(map(str, rule))))
    return statistics.withColumn("base_failed", base_failed()).withColumn("rule", fired).withColumn(
        "kept", F.col("rule").isNull())
