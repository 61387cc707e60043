"""An inverted index of whole documents in compressed blocks.

Tasks turn runs of documents into segments, one row each. A segment lists its terms, and for each term the documents
that hold it, in blocks of ``BLOCK`` postings. Beside every block stand its last document, its highest term frequency and
its least document length for each occurrence, so a search can tell what a block is worth before it unpacks it.

A term is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path, ship_package

BLOCK = 128
#: Text in one segment, unless a single document has more.
SEGMENT_BYTES = 8 << 20
#: Stands for a missing identifier, which sorts last.
NO_ID = (1 << 63) - 1

FIELDS = [
    ("documents", pa.int64()),              # with at least one term
    ("occurrences", pa.int64()),            # of all terms
    ("ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())),      # terms of each document, repeats included
    ("terms", pa.list_(pa.string())),
    ("frequencies", pa.list_(pa.int32())),  # documents that hold each term
    ("last_documents", pa.list_(pa.int32())),
    ("most_occurrences", pa.list_(pa.int32())),
    ("least_ratios", pa.list_(pa.float64())),  # length of a document over occurrences in it
    ("ends", pa.list_(pa.int32())),         # of each block in ``postings``
    ("postings", pa.binary()),
]
SCHEMA = ("documents long, occurrences long, ids array<long>, lengths array<int>, terms array<string>, "
          "frequencies array<int>, last_documents array<int>, most_occurrences array<int>, least_ratios array<double>, "
          "ends array<int>, postings binary")

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the position of the text that each comes from."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    folded = data[int(places[0]):int(places[-1])].to_pybytes().translate(_FOLD) if places[-1] > places[0] else b""
    parts = pc.ascii_split_whitespace(pa.Array.from_buffers(
        pa.string(), len(texts), [None, pa.py_buffer(places - places[0]), pa.py_buffer(folded)]))
    terms, owners = parts.flatten(), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(terms), 0)
    return terms.filter(filled), owners.filter(filled).to_numpy().astype(np.int64)


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven bits a byte, the high bit set on all but a number's last byte; and where each ends."""
    size = 1 + sum((numbers >> (7 * k) > 0).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(size)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        long_enough = size > k
        out[ends[long_enough] - 1 - k] = (numbers[long_enough] >> (7 * k)) & 127 | (128 if k else 0)
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers of ``pack``."""
    last = np.flatnonzero(data < 128)
    if len(last) == len(data):
        return data.astype(np.int64)
    starts = np.concatenate(([0], last[:-1] + 1))
    shift = 7 * (np.repeat(last, last - starts + 1) - np.arange(len(data)))
    return np.add.reduceat((data & 127).astype(np.int64) << shift, starts)


def build_segment(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One segment of the documents, in the order given."""
    terms, owners = terms_of(texts)
    known = terms.dictionary_encode()
    lengths = np.bincount(owners, minlength=len(ids))
    pairs = np.sort(known.indices.to_numpy().astype(np.int64) * len(ids) + owners)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    occurrences = np.diff(first, append=len(pairs))
    term, document = np.divmod(pairs[first], max(len(ids), 1))
    frequencies = np.bincount(term, minlength=len(known.dictionary))
    place = np.arange(len(term)) - np.repeat(np.cumsum(frequencies) - frequencies, frequencies)
    opens = np.flatnonzero(place % BLOCK == 0)
    gaps = np.diff(document, prepend=0)
    gaps[opens] = document[opens]
    packed, ends = pack(np.stack([gaps, occurrences], axis=1).ravel())
    closes = np.append(opens[1:], len(term)) - 1 if len(term) else opens
    blocks = (lambda f, x: f.reduceat(x, opens)) if len(term) else (lambda f, x: x)
    values = [int((lengths > 0).sum()), len(pairs), pc.fill_null(ids, NO_ID), lengths, known.dictionary, frequencies,
              document[closes], blocks(np.maximum, occurrences), blocks(np.minimum, lengths[document] / occurrences),
              ends[2 * closes + 1] if len(term) else closes, packed.tobytes()]
    columns = []
    for (_, kind), value in zip(FIELDS, values):
        if pa.types.is_list(kind):
            value = value if isinstance(value, pa.Array) else pa.array(value, kind.value_type)
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value))
        else:
            columns.append(pa.array([value], kind))
    return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in FIELDS])


def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of about ``SEGMENT_BYTES`` of text from batches of identifiers and texts."""
    for batch in batches:
        ids, texts = batch.columns
        run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // SEGMENT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield build_segment(ids[start:end], texts[start:end])


def build_index(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Indexes every row of ``docs`` into the folder ``path``, by default a new scratch folder."""
    spark = docs.sparkSession
    ship_package(spark)
    path = path or scratch_path(spark, "lexical-index")
    # Parquet keeps a row group in memory, by default of 100 rows or more. Alone, a segment takes the same room however many follow.
    (docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(build_segments, SCHEMA)
     .write.option("parquet.block.row.count.limit", 1).parquet(path))
    return spark.read.schema(SCHEMA).parquet(path)
