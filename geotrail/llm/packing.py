"""Pack tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: each piece goes where the squared counts of open
sequences per remaining gap become smallest, so that gaps stay varied and
later pieces keep finding a close fit. Pieces are placed longest first, and a
new sequence is opened only if no open one has room.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .tokens import TokenEncoder

END_OF_DOCUMENT = 2
CAPACITY = 1024
GROUP_CHARS = 16_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, special: bool = True) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids``.

    A document is its text's tokens and ``end_id``; a null text counts as an
    empty one. Documents over ``capacity`` tokens are cut into pieces of that
    length, of which the first may be shorter. ``ids`` holds little-endian
    unsigned 32-bit numbers. With ``special``, names of special tokens in a text
    count as such. Repeated rows give repeated pieces; other columns
    of ``docs`` are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TokenEncoder(tokenizer_file, special), end_id.to_bytes(4, "little")
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out: list[tuple] = []
                for doc_id, text in zip(rows[0].to_pylist(), rows[1].to_pylist()):
                    ids = encoder.encode(text or "") + end
                    n = len(ids) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    out += ((doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:])))
                if out:
                    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taken in the given order."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones are not counted
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths):
        gaps = length + np.flatnonzero(count[length:])
        if len(gaps):
            # The sum of squares changes by twice this, plus a constant, when a sequence moves from one gap to another.
            change = count[gaps - length] - count[gaps]
            if gaps[0] == length:
                change[0] = -count[length] - 1
            gap = int(gaps[change.argmin()])
            number = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, number, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > length:
            count[gap - length] += 1
            open_at[gap - length].append(number)
    return sequence, offset


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``.

    Pieces are dealt evenly into ``groups`` by hash, and each group is packed
    on its own; a few sequences per group may stay partly empty. Lengths must
    lie between 1 and ``capacity``. Repeated rows are placed separately. All
    other columns are carried along; an empty input gives an empty result.
    """
    schema = pieces.schema.add("sequence_id", LongType()).add("offset", LongType())

    def packed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(["_group"])
        table = table.take(pc.sort_indices(table, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]))
        sequence, offset = place(table["length"].to_pylist(), capacity)
        return table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 40))).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(packed, schema)


def group_count(docs: DataFrame, group_chars: int = GROUP_CHARS) -> int:
    """Groups for :func:`pack`, so that each holds about ``group_chars`` characters."""
    return 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // group_chars


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, prepare: Callable[[DataFrame], DataFrame] = lambda p: p) -> DataFrame:
    """Tokenise and pack; ``prepare`` maps the pieces before they are shuffled."""
    return pack(prepare(tokenize(docs, tokenizer_file)), group_count(docs))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digest = lambda p: p.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed_documents(spark, docs, default_tokenizer(), digest)
