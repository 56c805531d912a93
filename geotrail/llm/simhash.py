"""Near-duplicate groups from SimHash fingerprints, by BK-trees.

Fingerprints within a few bits of each other are linked, and linked ones form
a group. To find the links, each fingerprint is dealt into one shard per block
of its bits: two that differ in at most ``r`` bits agree on one of ``r + 1``
blocks. Each shard is indexed as a BK-tree, whose children are keyed by their
Hamming distance to the parent, and searched along the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..operators.graphs import components
from ..workspace import checkpoint_dir

SHINGLE = 3
RADIUS = 3
BITS = 64
SHARD_SIZE = 8192
# Tree nodes compared at a time, which bounds the memory of a search.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority bits over the hashes of all word shingles; 0 without words.

    Words stand between ASCII white space, without regard to the case of A-Z.
    A text of fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    size = min(shingle, len(words))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :])], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65536):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and the fingerprint of each text as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch[1]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(hashed, docs.select("doc_id").schema.add("fp", LongType()))


class BKForest:
    """One BK-tree of unsigned values for each shard number, all built and searched at once."""

    def __init__(self, shard: np.ndarray, values: np.ndarray):
        self.values = values
        self.roots: dict[int, int] = {}
        n = len(values)
        # Children as parallel arrays, sorted by parent and then distance.
        parents, distances, children = [], [], []
        left = np.arange(n)
        _, first, group = np.unique(shard, return_index=True, return_inverse=True)
        self.roots = dict(zip(shard[first].tolist(), first.tolist()))
        node = first[group]
        while len(left := left[keep := left != node]):
            node = node[keep]
            key = node * (BITS + 1) + np.bitwise_count(values[left] ^ values[node])
            edge, first, group = np.unique(key, return_index=True, return_inverse=True)
            parents.append(edge // (BITS + 1))
            distances.append(edge % (BITS + 1))
            children.append(left[first])
            node = left[first][group]
        keys = np.concatenate(parents) * (BITS + 1) + np.concatenate(distances) if parents else np.zeros(0, np.int64)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], np.concatenate(children)[order] if children else np.zeros(0, np.int64)

    def search(self, shard: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query's index and a node's within ``radius``, in blocks."""
        todo = [(np.arange(len(values)), np.array([self.roots.get(s, -1) for s in shard.tolist()], np.int64))]
        while todo:
            query, node = todo.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            query, node = query[node >= 0], node[node >= 0]
            distance = np.bitwise_count(values[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            if near.any():
                yield query[near], node[near]
            # By the triangle inequality only these children's subtrees can hold a hit.
            low = np.searchsorted(self.keys, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            width = high - low
            if total := int(width.sum()):
                at = np.repeat(low - np.cumsum(width) + width, width) + np.arange(total)
                todo.append((np.repeat(query, width), self.children[at]))


def links(fps: DataFrame, radius: int = RADIUS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints within ``radius`` bits.

    ``fps`` has distinct values in ``fp``. Each shard returns only pairs that
    join groups which it has not joined yet, so at most one per fingerprint,
    however many lie close together. A shard of over ``shard_size`` is split
    into parts, and a tree of each part is searched with each other part.
    """
    width = -(-BITS // (radius + 1))
    blocks = [F.shiftrightunsigned("fp", i * width).bitwiseAND(F.lit((1 << min(width, BITS - i * width)) - 1)) for i in range(radius + 1)]
    dealt = fps.select("fp", F.posexplode(F.array(*blocks)).alias("block", "bits"))
    dealt = dealt.select("fp", F.xxhash64("block", "bits").alias("shard"))
    sizes = dealt.groupBy("shard").count().filter(F.col("count") > 1)
    parts = F.ceil(F.col("count") / shard_size).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    # A cell holds the trees of part i and the queries of part j; its own part meets every other one once.
    cells = (
        dealt.join(sizes.select("shard", parts.alias("parts")), "shard")
        .withColumn("part", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fp", F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), (F.col("part") <= F.col("other")).alias("tree"), (F.col("part") >= F.col("other")).alias("query"))
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        fp, cell, tree, query = (np.concatenate([b[k].to_numpy(zero_copy_only=False) for b in rows]) for k in range(4))
        trees, queries = np.flatnonzero(tree), np.flatnonzero(query)
        # Bits of signed numbers would be counted without the sign.
        bits = fp.view(np.uint64)
        forest = BKForest(cell[trees], bits[trees])
        parent = np.arange(len(fp))
        found: list[tuple[int, int]] = []
        for q, t in forest.search(cell[queries], bits[queries], radius):
            while True:  # the root of every row, by pointer jumping
                up = parent[parent]
                if (up == parent).all():
                    break
                parent = up
            a, b = parent[queries[q]], parent[trees[t]]
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
            for x, y in pairs.T.tolist():
                while parent[x] != x:
                    x = int(parent[x])
                while parent[y] != y:
                    y = int(parent[y])
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    found.append((x, y))
        if found:
            a, b = np.array(found).T
            yield pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[b])], names=["a", "b"])

    return cells.repartition("cell").mapInArrow(joined, "a bigint, b bigint").filter("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``radius`` differing bits, the row's own included. Texts without
    words, null ones too, share the fingerprint 0 and are linked like others.
    Null ids are never the smallest; a group of only such rows gets null.
    Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle).checkpoint()
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(links(distinct.select("fp"), radius)).withColumnRenamed("v", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "root").select("fp", "component_id")
    return found.join(named, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
