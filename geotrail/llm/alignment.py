"""Align the tokens of two tokenizers, and measure how usual each text's links are.

Equal texts are joined into one before anything is tokenised, by a shuffle on
the full text. Each distinct text is then tokenised and aligned once, and
counts for as many documents as have it. Pairs of linked tokens are added up
within blocks of texts before they are shuffled, and the totals go back to the
blocks that need them, so that no task ever holds the whole table of pairs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .tokens import TokenEncoder

# Characters of the texts whose pairs are added up together.
BLOCK_CHARS = 8_000_000
SIGNS = ("", ",", "|", ";")

ALIGNED = (
    "block bigint, text_key string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary, "
    "pairs array<struct<a:int,b:int,copies:bigint>>"
)


class Aligner:
    """Tokens of a byte-level BPE (A) and of a sentence-piece model (B), side by side."""

    def __init__(self, ranks_file: str, piece_model: str):
        self._a = TokenEncoder(ranks_file, special=False)
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = range(self._b.get_piece_size())
        byte = lambda i: bytes([int(self._b.id_to_piece(i)[3:5], 16)])
        bytes_b = [byte(i) if self._b.is_byte(i) else self._b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self._bytes = self._a.strings(), bytes_b
        self._sizes = [np.array(list(map(len, x))) for x in self._bytes]
        # Each id with the sign that follows it.
        self._written = [f"{i}{sign}" for i in range(max(map(len, self._bytes))) for sign in SIGNS]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Tokens of A and B, groups, the groups as text, and linked id pairs of each text.

        Both tokenizers read a space and the text. A text that either does not
        give back byte by byte has no tokens.
        """
        both = zip(texts, (np.frombuffer(self._a.encode(" " + t), "<u4") for t in texts), self._b.encode(texts, num_threads=1))
        ids: tuple[list, list] = [], []
        for text, *found in both:
            whole = (" " + text).encode()
            same = text and all(b"".join(map(of.__getitem__, x)) == whole for of, x in zip(self._bytes, (found[0].tolist(), found[1])))
            for side, x in zip(ids, found):
                side.append(np.asarray(x if same else [], np.int64))
        tokens = [np.concatenate(x) for x in ids]
        ends = [size[x].cumsum() for size, x in zip(self._sizes, tokens)]
        # All texts lie one behind the other; by byte, where tokens of either side end.
        stop = np.zeros((2, 1 + (int(ends[0][-1]) if len(ends[0]) else 0)), bool)
        stop[0, ends[0]] = stop[1, ends[1]] = True
        # Between two stops of any side lies the overlap of one token of A with one of B.
        at = np.flatnonzero(stop.any(0))
        pairs = (tokens[0][stop[0].cumsum()[at] - stop[0, at]] << 32) | tokens[1][stop[1].cumsum()[at] - stop[1, at]]
        group = stop.all(0).cumsum()
        groups = [group[e] - stop.all(0)[e] for e in ends]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        side = np.concatenate([2 * groups[0], 2 * groups[1] + 1])[order]
        sign = np.zeros(len(order), np.int64)
        step = np.diff(side)
        sign[:-1] = np.where(step == 0, 1, np.where(side[:-1] % 2 == 0, 2, 3))
        sizes = [np.array(list(map(len, x))) for x in ids]
        last = (sizes[0] + sizes[1]).cumsum()
        sign[last[sizes[0] > 0] - 1] = 0
        written = list(map(self._written.__getitem__, (np.concatenate(tokens)[order] * len(SIGNS) + sign).tolist()))
        byte_end = np.concatenate([[0], ends[0]])[sizes[0].cumsum()]
        link_end = np.searchsorted(at, byte_end, "right")
        begin = token = done = 0
        for n_a, n_b, link, end, upto in zip(sizes[0].tolist(), sizes[1].tolist(), link_end.tolist(), last.tolist(), group[byte_end].tolist()):
            yield n_a, n_b, upto - done, "".join(written[token:end]), pairs[begin:link]
            begin, token, done = link, end, upto


def packed(places: np.ndarray) -> bytes:
    """Sorted places as compressed steps from one to the next, a tenth of their size."""
    return pa.compress(np.diff(places, prepend=places.dtype.type(0)).tobytes(), codec="zstd", asbytes=True)


def unpacked(links: bytes, n: int) -> np.ndarray:
    """The places that :func:`packed` was given."""
    return np.frombuffer(pa.decompress(links, 4 * n, codec="zstd", asbytes=True), "<u4").cumsum()


def align(texts: DataFrame, ranks_file: str, piece_model: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The alignment of every row of ``text, text_key, copies``.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``, parted where tokens of both
    sides end together. Rows fall into blocks. ``links`` has the place of each
    linked pair in the block's ``pairs``, see :func:`unpacked`; ``pairs`` stands in one row
    of the block, with the copies of all its texts that hold the pair.
    """

    def block(number: int, keys: list[str], copies: list[int], found: list[tuple]) -> pa.RecordBatch:
        *counts, groups, links = zip(*found)
        sizes = np.array(list(map(len, links)))
        pairs, place = np.unique(np.concatenate(links), return_inverse=True)
        # A text counts once for a pair, however often it has it.
        places = [np.sort(p) for p in np.split(place.astype("<u4"), sizes.cumsum()[:-1])]
        weight = np.zeros(len(pairs), np.int64)
        for p, n in zip(places, copies):
            weight[p] += n
        fields = [pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(weight)]
        edges = pa.array([0, *[len(pairs)] * len(keys)], pa.int32())
        columns = [pa.array([number] * len(keys), pa.int64()), pa.array(keys, pa.string())]
        columns += [pa.array(c, pa.int64()) for c in (*counts, sizes)]
        columns += [pa.array(groups, pa.string()), pa.array(map(packed, places), pa.binary())]
        columns.append(pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(fields, ["a", "b", "copies"])))
        return pa.RecordBatch.from_arrays(columns, names=["block", "text_key", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks_file, piece_model)
        number = TaskContext.get().partitionId() << 32
        keys, copies, found, chars = [], [], [], 0
        for batch in batches:
            for rows in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                texts = rows[0].to_pylist()
                keys += rows[1].to_pylist()
                copies += rows[2].to_pylist()
                found += aligner.align(texts)
                chars += sum(map(len, texts))
                if chars >= block_chars:
                    yield block(number, keys, copies, found)
                    number, keys, copies, found, chars = number + 1, [], [], [], 0
        if keys:
            yield block(number, keys, copies, found)

    return texts.select("text", "text_key", "copies").mapInArrow(aligned, ALIGNED)


def measured(aligned: DataFrame) -> DataFrame:
    """Per row of a stored :func:`align`: how usual its links are among all documents.

    A pair's count is the number of documents that have it linked. ``count_sum``
    adds up the counts of a text's links, and ``n_best`` says how many of them
    have the highest count of their A token.
    """
    pairs = aligned.where(F.size("pairs") > 0).select("block", F.posexplode("pairs").alias("place", "p")).select("block", "place", "p.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("copies").alias("n"))
    # A token has no more partners than the other vocabulary has tokens.
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))
    needed = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "place", "n", "best")

    def scored(key: tuple[pa.Scalar, ...], rows: pa.Table, known: pa.Table) -> pa.Table:
        place = known["place"].to_numpy()
        n, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        n[place], best[place] = known["n"].to_numpy(), known["best"].to_numpy()
        links = list(map(unpacked, rows["links"].to_pylist(), rows["n_links"].to_pylist()))
        rows = rows.drop_columns(["links"])
        return rows.append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64())).append_column("count_sum", pa.array([int(n[x].sum()) for x in links], pa.int64()))

    rows = aligned.drop("pairs")
    schema = rows.drop("links").schema.add("n_best", "long").add("count_sum", "long")
    return rows.groupBy("block").cogroup(needed.groupBy("of_block")).applyInArrow(scored, schema).drop("block")


def align_documents(docs: DataFrame, ranks_file: str, piece_model: str, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``doc_id`` and the measures of its text's alignment, for every row of ``docs``.

    ``prepare`` maps the aligned texts before they are stored, for example to
    put a digest in place of ``groups``. Texts that are null or empty, or that a
    tokenizer does not give back byte by byte, have zeros and empty ``groups``.
    Repeated rows give repeated rows, and count as documents of their own;
    other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.col("text").cast("string")
    key = F.sha2(text, 256).alias("text_key")
    distinct = docs.where(text != "").groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    # Only one row of a block keeps the pairs.
    found = prepare(align(distinct.select("text", key, "copies"), ranks_file, piece_model)).checkpoint()
    measures = measured(found)
    joined = docs.select(F.col("doc_id").cast("bigint"), key).join(measures, "text_key", "left").drop("text_key")
    return joined.na.fill(0, [c for c in measures.columns if c != "text_key"]).na.fill("")


def default_tokenizers() -> tuple[str, str]:
    """A byte-level BPE and a sentence-piece model in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's alignment in numbers, with a digest of its groups."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digest = lambda rows: rows.withColumn("groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
    found = align_documents(docs, *default_tokenizers(), digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
