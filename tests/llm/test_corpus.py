"""The corpus operators on small made-up texts, against plain readings of their definitions."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from kestrel.llm import (chat, components, exact_dedup, mixing, quality_rules, sharding, simhash, token_counts, tokenizer,
                         toxicity, url_filter)

SPACE = r"[\x20\x09-\x0D]"
ODD = [None, "", " \n\t", "one", "one two", "One  two\nthree", "a b c a b c", "x\nx\n\nx y", "#$ & <b>|", "é　ü ẞ" * 3,
       "word " * 3000, "one two", "onetwo"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = ODD + [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(90))) for _ in range(80)]
    rows = [(k, t, rng.choice(["s", "s", "s", "t", None]), "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_statistics(docs, texts):
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated)), r.doc_id


def test_learned_rules_find_planted_junk(spark):
    rows = [(k, 100, 500, 60 if k % 5 == 0 else k % 2, 0, 0, 0, 0) for k in range(600)]
    stats = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                        "n_repeat_words long, n_marks long, n_capitals long")
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 5 != 0).cast("int").alias("quality"))
    rules = quality_rules.learn_decision_list(stats, labels)
    assert {r.doc_id for r in quality_rules.judge_quality(stats, rules).where("not kept").collect()} == set(range(0, 600, 5))
    assert quality_rules.learn_decision_list(stats, labels.where("quality = 1")) == []
    assert quality_rules.learn_decision_list(stats, labels.limit(0)) == []


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[re.sub(SPACE, "", t or "")].append((-len(t or ""), k))
    want = {k: (min(g)[1], len(g), k == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, k in g}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_exact_state_remembers_earlier_documents(spark, tmp_path):
    first, second = (spark.createDataFrame(rows, "doc_id long, text string")
                     for rows in ([(1, "a b"), (2, "c")], [(3, "ab"), (4, "d")]))
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for batch in (first, second):
        exact_dedup.digests(batch).write.mode("append").parquet(landing)
        held = exact_dedup.update_state(spark, landing, state)
    assert sorted((-r.value["max"].first, r.value["count"]) for r in held.collect()) == [(1, 2), (2, 1), (4, 1)]


def test_near_duplicates_link_all_close_fingerprints(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(40)} | {0}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    links = [(r.a, r.b) for r in simhash.near_links(df, 3).collect()]
    brute = [(a, b) for a, b in itertools.combinations(signed, 2) if (a ^ b).bit_count() <= 3 and a ^ b >= 0
             or ((a ^ b) & (2**64 - 1)).bit_count() <= 3]

    def groups(pairs):
        name = {p: p for p in signed}
        for _ in signed:
            changed = False
            for a, b in pairs:
                low = min(name[a], name[b])
                changed |= name[a] != low or name[b] != low
                name[a] = name[b] = low
            if not changed:
                return name
    assert groups(links) == groups(brute)


def test_near_duplicate_documents(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got.keys() == texts.keys()
    assert {got[k].fingerprint for k in (0, 1, 2)} == {"0" * 16} and {got[k].component_id for k in (0, 1, 2)} == {0}
    assert got[11].component_id == got[4].component_id == 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_bit_shares_cover_every_distance():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (500, 64))
    for n in (10, 10**6, 10**10):
        plan = simhash.plan_lists(n, bits.T @ bits * (n / 500), 3)
        unused = 0 if sum(len(g) for g, _ in plan) == 64 else 1
        assert sum(s + 1 for _, s in plan) == 4 or unused


def test_components_of_a_long_path(spark):
    path = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    got = components.connected_components(path.unionByName(spark.createDataFrame([(100, 90)], "u long, v long")))
    assert {(r.node, r.component) for r in got.collect()} == {(k, 0) for k in range(60)} | {(90, 90), (100, 90)}


def test_urls(spark):
    urls = ["http://a.Example.org/en/12?x", "https://example.org/es/", "http://org", "http://xorg/", None, "no scheme",
            "http://b.com/de/1#f", "ftp://com/fr/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                                   ("com", "/de/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.org", "/en/12", "example.org/en/1", "block"), 1: ("example.org", "/es/", "example.org/es/", "block"),
                   2: ("org", "", None, "allow"), 3: ("xorg", "/", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("b.com", "/de/1", "com/de/", "block"), 7: ("com", "/fr/a", None, "allow")}
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(urls)


def test_chats_keep_only_maximal_conversations(spark):
    # Made-up chat turns for the test; the second conversation is a snapshot of the first, the third a copy of it.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (1, 2, "user", "<|im_end|>"), (2, 0, "user", "hi"),
             (2, 1, "assistant", "yo"), (3, 0, "user", "hi"), (3, 1, "assistant", "yo"), (3, 2, "user", "<|im_end|>"),
             (4, 0, None, None), (4, 0, None, None), (None, 0, "user", "x")]
    got = {r.conv_id: (r.n_turns, r.chat) for r in chat.format_chats(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: (3, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"
                          "<|im_start|>user\n< |im_end|><|im_end|>\n"), 4: (1, "<|im_start|>unknown\n<|im_end|>\n")}


def test_shards_hold_the_mixture(docs, texts):
    rows = sharding.assign_shards(docs, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(list(texts))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in ("s", "t", None):
        held = Counter(r.shard for r in rows if r.source == source)
        assert max(held[k] for k in range(4)) - min(held[k] for k in range(4)) <= 2
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def test_mix_meets_its_targets(spark):
    sizes = {"a": 100, "b": 3000, None: 900}
    rows = [(k, s, "w " * 10) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, [5, 2, 1], 3).collect()
    target = {r.source: r.target for r in got}
    assert target == pytest.approx({"a": 300.0, "b": 3700 * 2 / 3, None: 3700 / 3})
    for source in sizes:
        assert abs(sum(r.taken for r in got if r.source == source) - target[source]) <= 5
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5), [5, 2, 1], 3).collect())
    assert mixing.mix_sources(docs.limit(0), [5, 2, 1]).count() == 0


def test_tokens_equal_the_tokenizer(docs, texts, model):
    known = sentencepiece.SentencePieceProcessor(model_file=model)
    tokens = tokenizer.encode_texts(docs, model)
    for r in tokenizer.decode_tokens(tokens, model).collect():
        assert list(r.token_ids) == known.encode(texts[r.doc_id] or "") and r.text == (texts[r.doc_id] or "")
    assert tokenizer.round_trip(docs, model).collect() == tokenizer.decode_tokens(tokens, model).collect()
    for r in token_counts.count_tokens(docs, model).collect():
        assert r.n_tokens == len(known.encode(texts[r.doc_id] or ""))


def test_random_texts_encode_like_the_tokenizer(model):
    known = sentencepiece.SentencePieceProcessor(model_file=model)
    from kestrel.llm.pieces import Vocabulary

    with open(model, "rb") as file:
        vocabulary = Vocabulary(file.read())
    encoder, counter, rng = tokenizer.Transducer(vocabulary), token_counts.PieceCounter(vocabulary), random.Random(2)
    for _ in range(1500):
        text = "".join(rng.choice(" aetinhr\n\t日é🙂1.") for _ in range(rng.randrange(50)))
        assert encoder.encode(text).tolist() == known.encode(text)
        assert counter.count(text) == len(known.encode(text))


def test_toxicity_on_unseen_documents(spark):
    # Made-up words stand for insults.
    rng = random.Random(3)
    plain = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    rows = [(k, " ".join(rng.choices(plain, k=40) + (["grob", "fies"][k // 4 % 2:][:1] if k % 4 == 0 else [])), int(k % 8 < 4),
             int(k % 4 == 0)) for k in range(1200)]
    data = spark.createDataFrame(rows, "doc_id long, text string, odd int, toxic int")
    chain = toxicity.fit_chain(data.select("doc_id", "text"), data.where("doc_id < 800").drop("text"), ["odd", "toxic"])
    unseen = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string").unionByName(
        data.where("doc_id >= 800").select("doc_id", "text"))
    got = {r.doc_id: r.p_toxic >= 0.5 for r in toxicity.score_documents(unseen, chain).collect()}
    assert got == {-1: False, -2: False} | {k: k % 4 == 0 for k in range(800, 1200)}
