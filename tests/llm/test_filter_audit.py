"""The filter audit against applying the filters one after the other."""

import itertools
import random
import re

from pyspark.sql import functions as F

from kestrel.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, documents string"


def audit(docs, labels):
    cells = filter_audit.outcome_counts(docs, filter_audit.text_failures(F.col("text")), labels, F.coalesce("lang", F.lit("")))
    return filter_audit.audit_filters(cells, "ABCDE")


def plain_reading(rows, labels):
    """Every order applied to the documents, step by step."""
    known = {}
    for k, good, toxic in labels:
        old = known.get(k, (0, 0))
        known[k] = (max(old[0], good or 0), max(old[1], toxic or 0))
    last = 1 << 63
    docs = []
    for k, text, lang, _ in rows:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)),
                 "E": any((o[0] if o[0] is not None else last) < (k if k is not None else last) for o in rows if (o[1] or "") == t)}
        docs.append((lang or "", fails, *(known.get(k, (0, 0)) if k is not None else (0, 0))))
    out = {}
    for part in {d[0] for d in docs}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = gone = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, before = [d for d in left if d[1][f]], left
                left = [d for d in left if not d[1][f]]
                failing = [d for d in docs if d[0] == part and d[1][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(before) - len(left), len(failing) - len(gone), sum(sum(d[1].values()) == 1 for d in failing),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_every_order_equals_filtering_step_by_step(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "A" * 40, "# " * 300, "x " * 250, " ".join(map(str, range(240))), "ü" * 5000]
    texts += [" ".join(rng.choices([f"w{k}" for k in range(rng.choice([20, 900]))] + ["BIG"] * rng.choice([0, 90]) + ["a|b"] * rng.choice([0, 1]),
                                   k=rng.choice([150, 260]))) for _ in range(40)]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", "", None]), "clash") for k in range(160)]
    rows += rows[:5] * 3 + [(None, texts[5], "en", ""), (None, texts[5], "en", ""), (None, "only here", "de", "")]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 170, 2)] + [(2, 1, 0), (2, 0, 1), (None, 1, 1)]
    got = audit(spark.createDataFrame(rows, SCHEMA).repartition(4),
                spark.createDataFrame(labels, "doc_id long, good int, toxic int"))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == plain_reading(rows, labels)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, good int, toxic int")
    assert audit(docs, labels).count() == 0
    one = audit(spark.createDataFrame([(1, "a", "en", "")], SCHEMA), labels).collect()
    assert len(one) == 600 and {r.kept for r in one if r.step == 5} == {0} and {r.good_lost for r in one} == {0}
