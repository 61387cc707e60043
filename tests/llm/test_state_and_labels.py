"""What operators keep between runs, write to files, or do without labels."""

from collections import Counter

from pyspark.sql import functions as F

from kestrel.llm import exact_dedup, mixing, queries, sharding

DOCS = "doc_id long, text string"


def test_a_second_run_compares_with_the_first(spark, tmp_path):
    state = str(tmp_path / "state")
    runs = [[(1, "a b"), (2, "c")], [(3, "ab"), (4, "d"), (4, "d")], [(5, "a  b"), (6, "c ")]]
    got = []
    for k, rows in enumerate(runs):
        path = str(tmp_path / f"docs {k}")
        spark.createDataFrame(rows, DOCS).write.parquet(path)
        got.append({r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(spark.read.parquet(path), state=state).collect()})
    assert got == [{1: (1, 1), 2: (2, 1)}, {3: (1, 2), 4: (4, 2)}, {5: (5, 3), 6: (6, 2)}]


def test_earlier_texts_are_read_on_a_hit(spark, tmp_path, monkeypatch):
    # Every text gets the same digest in the state, so only the full comparison can tell them apart.
    real = exact_dedup.digests
    monkeypatch.setattr(exact_dedup, "digests", lambda docs, *cols: real(docs, *cols).withColumn("text_sha256", F.sha2(F.lit("x"), 256)))
    seen = []
    monkeypatch.setattr(exact_dedup, "differing_digests", lambda texts, ids, *cols: seen.append(
        sorted(r.text for r in texts.collect())) or spark.createDataFrame([], "text_sha256 string"))
    for k, text in enumerate(["one", "two"]):
        spark.createDataFrame([(k, text)], DOCS).write.parquet(str(tmp_path / str(k)))
        exact_dedup.exact_duplicates(spark.read.parquet(str(tmp_path / str(k))), state=str(tmp_path / "state")).collect()
    assert seen == [["one"], ["one", "two"]]


def test_shards_are_written_row_by_row(spark, tmp_path):
    rows = [(1, "a", "s")] * 5 + [(None, "b", "t"), (None, None, None), (2, "c", "s"), (2, "other", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).cache()
    shards = sharding.assign_shards(docs, 3)
    sharding.write_shards(docs, shards, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(tuple(r.document) for r in written.collect()) == Counter(rows)
    assert Counter(r.shard for r in written.collect()) == Counter(r.shard for r in shards.collect())


def test_low_weights_do_not_crowd_one_bucket(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"), F.lit("s").alias("source"))
    for weight in (1.0, 1e-6):
        keys = docs.select(mixing.scale_buckets(mixing.draw(0, F.lit(weight), "doc_id", "text", "source")).alias("b"))
        assert keys.groupBy("b").count().agg(F.max("count")).first()[0] < 60


def test_no_labels_no_verdict(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert {(r.doc_id, r.p_toxic, r.toxic) for r in queries.document_toxicity(spark, str(tmp_path)).collect()} == {
        (1, None, None), (2, None, None)}
