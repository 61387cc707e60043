"""Corpus preparation: vocabulary, line encoding and language-model batches.

Documents are split into lines and lines into tokens on runs of white space
(Unicode white space, as Python's ``str.split`` sees it). Counts are partial
aggregates, numbering uses range partitions, and no document or vocabulary
passes through one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.ordering import global_prefix_sum, global_row_number

EOS = "<eos>"
UNK = "<unk>"
# Runs of white space, as Python's str.split() sees it: Unicode White_Space plus \x1c-\x1f.
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"


def lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, line_no, line)``: lines split on ``\\n``; a final newline ends the last line."""
    parts = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return docs.select(F.col(id_col).alias("doc_id"), F.posexplode(trimmed).alias("line_no", "line"))


def line_tokens(line: F.Column) -> F.Column:
    """Tokens of a line: split on white-space runs, empty pieces dropped."""
    return F.filter(F.split(line, WHITESPACE), lambda t: t != "")


def tokens(line_rows: DataFrame) -> DataFrame:
    """``(doc_id, line_no, pos, token)`` for every token."""
    return line_rows.select("doc_id", "line_no", F.posexplode(line_tokens(F.col("line"))).alias("pos", "token"))


def vocabulary(line_rows: DataFrame) -> DataFrame:
    """``(token, id, count)``: ``<eos>`` is 0 and counts once per line; the other tokens
    are numbered by count descending, ties by first appearance; ``<unk>`` is added last
    if the corpus lacks it."""
    toks = tokens(line_rows)
    stats = toks.groupBy("token").agg(F.count("*").alias("count"),
                                      F.min(F.struct("doc_id", "line_no", "pos")).alias("first"))
    # The end marker goes first, wherever it stands in the text.
    ranked = global_row_number(stats, [(F.col("token") == EOS).desc(), F.col("count").desc(), F.col("first").asc()], "id")
    written = ranked.where(F.col("token") == EOS).select("count").first()
    eos = line_rows.sparkSession.range(1).select(
        F.lit(EOS).alias("token"), "id", F.lit(line_rows.count() + (written["count"] if written else 0)).cast("long").alias("count"))
    body = ranked.where(F.col("token") != EOS).select("token", (F.col("id") - (1 if written else 0)).alias("id"), "count")
    size = body.agg(F.count("*").alias("n"), F.count_if(F.col("token") == UNK).alias("k"))
    unk = size.where(F.col("k") == 0).select(
        F.lit(UNK).alias("token"), (F.col("n") + 1).alias("id"), F.lit(0).cast("long").alias("count"))
    return eos.unionByName(body).unionByName(unk).select("token", F.col("id").cast("int"), "count")


#: Ids below which tokens of up to 64 bytes are looked up in every task: the most common ones.
LOOKUP_IDS = 500_000


def encode_lines(line_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc_id, line_no, ids)``: token ids in order, then the ``<eos>`` id; unknown tokens
    take the ``<unk>`` id.

    Common tokens (:data:`LOOKUP_IDS`) are looked up where the text is. Only the others are joined with the vocabulary.
    """
    common = (F.col("id") < LOOKUP_IDS) & (F.octet_length("token") <= 64)
    known = vocab.where(common | F.col("token").isin(EOS, UNK)).select("token", F.col("id").cast("int").alias("id")).toArrow().combine_chunks()
    marks = {t: known["id"][known["token"].index(t).as_py()].as_py() for t in (EOS, UNK)}
    bc = line_rows.sparkSession.sparkContext.broadcast(tuple(pa.array(known[c].to_pylist(), t) for c, t in (("token", pa.string()), ("id", pa.int32()))))
    rest = vocab.where(~common & ~F.col("token").isin(EOS, UNK)).select("token", F.col("id").alias("tid"))
    keys = ["doc_id", "line_no"]
    words = line_rows.select(*keys, F.coalesce(line_tokens(F.col("line")), F.array().cast("array<string>")).alias("tokens"))
    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.select(*keys).schema)

    def lists(values, sizes) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)

    def closed(ids: pa.Array, sizes: np.ndarray) -> pa.ListArray:
        ids = np.insert(ids.fill_null(marks[UNK]).to_numpy(zero_copy_only=False), np.cumsum(sizes), marks[EOS])
        return lists(pa.array(ids, pa.int32()), sizes + 1)

    def look_up(data: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray]:
        tokens, ids = bc.value
        words = pc.list_flatten(data.column("tokens")).cast(pa.string())
        return words, ids.take(pc.index_in(words, value_set=tokens)), pc.list_value_length(data.column("tokens")).to_numpy()

    def encode(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in frames:
            _, ids, sizes = look_up(data)
            yield pa.RecordBatch.from_arrays([*data.select(keys).columns, closed(ids, sizes)], [*keys, "ids"])

    if rest.isEmpty():
        return words.mapInArrow(encode, f"{key_types}, ids array<int>")

    def begin(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in frames:
            words, ids, sizes = look_up(data)
            line = np.repeat(np.arange(len(sizes)), sizes)[ids.is_null().to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*data.select([*keys, "text"]).columns, lists(ids, sizes), lists(
                words.filter(ids.is_null()), np.bincount(line, minlength=len(sizes)))], [*keys, "text", "ids", "rare"])

    def finish(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rare tokens come in the order of the gaps that they fill.
        for data in frames:
            ids = pc.list_flatten(data.column("ids"))
            ids = pc.replace_with_mask(ids, ids.is_null(), pc.list_flatten(data.column("found")))
            yield pa.RecordBatch.from_arrays([*data.select(keys).columns, closed(ids, pc.list_value_length(data.column("ids")).to_numpy())],
                                             [*keys, "ids"])

    # ``text`` tells lines apart whose keys are the same.
    begun = words.withColumn("text", F.xxhash64("tokens")).mapInArrow(begin, f"{key_types}, text long, ids array<int>, rare array<string>")
    places = begun.select(*[F.col(c).alias(f"_{c}") for c in (*keys, "text")], F.posexplode("rare").alias("pos", "token"))
    found = (places.join(rest, "token", "left").groupBy("_doc_id", "_line_no", "_text")
             .agg(F.array_sort(F.collect_set(F.struct("pos", F.coalesce("tid", F.lit(marks[UNK])).cast("int").alias("tid")))).alias("found")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*keys, "text")]
    return (begun.drop("rare").join(found, same, "left")
            .select(*keys, "ids", F.coalesce(F.col("found.tid"), F.array().cast("array<int>")).alias("found"))
            .mapInArrow(finish, f"{key_types}, ids array<int>"))


def token_batches(encoded: DataFrame, batch: int = 20, steps: int = 35) -> DataFrame:
    """``(batch_no, lane, inputs, labels)`` for a language model.

    All ids in (doc_id, line_no) order form one stream of ``N`` ids; ``nb =
    (N - 1) div (batch * steps)``; lane ``j`` holds ids ``j*L .. j*L + L - 1``
    with ``L = nb * steps`` and its labels are the ids one later. A lane is made of
    whole runs of ``steps`` ids, so the stream is cut into such runs, each with the id
    after it. Where a line stands comes from a prefix sum of line lengths: lines move
    in pieces, and the stream is never assembled in one place.
    """
    sized = encoded.withColumn("_len", F.size("ids"))
    offs = global_prefix_sum(sized, ["doc_id", "line_no"], "_len", "_off")
    total = offs.agg(F.sum("_len").alias("n")).first()["n"] or 0
    nb = (total - 1) // (batch * steps) if total > 0 else 0
    if nb == 0:
        return encoded.sparkSession.createDataFrame([], "batch_no int, lane int, inputs array<int>, labels array<int>")
    # A line gives ids to the runs that it meets, and its first id also to the run that ends before it.
    first, last = F.greatest(F.col("_off") - 1, F.lit(0)), F.col("_off") + F.col("_len") - 1
    runs = F.explode(F.sequence(F.floor(first / steps), F.floor(last / steps))).alias("run")
    met = offs.where((F.col("_len") > 0) & (F.col("_off") <= nb * batch * steps)).select("ids", "_off", "_len", runs)
    start = F.greatest(F.col("run") * steps - F.col("_off"), F.lit(0))
    end = F.least((F.col("run") + 1) * steps + 1 - F.col("_off"), F.col("_len"))
    pieces = met.where(F.col("run") < nb * batch).select(
        "run", (F.col("_off") + start).alias("at"), F.slice("ids", (start + 1).cast("int"), (end - start).cast("int")).alias("piece"))
    whole = pieces.groupBy("run").agg(F.flatten(F.sort_array(F.collect_list(F.struct("at", "piece")))["piece"]).alias("ids"))
    return whole.select((F.col("run") % nb).cast("int").alias("batch_no"), F.floor(F.col("run") / nb).cast("int").alias("lane"),
                        F.slice("ids", 1, steps).alias("inputs"), F.slice("ids", 2, steps).alias("labels"))
