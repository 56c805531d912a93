"""Find and remove passages of test sets in training documents.

A broadcast hash set of the test items' word n-grams is held against every
word window of every document, and each hash hit is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
SET_CHARS = 20_000_000

# Words are runs of digits, letters and non-ASCII characters, without regard to the case of A-Z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 48 or 58 <= c <= 96 or 123 <= c <= 127 else c for c in range(256))
_WORD = re.compile(rb"[^ ]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WindowSet:
    """Word windows of test items: ``window`` words, or an item of at least ``shortest`` whole."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int, shortest: int = 1):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[bytes, set[str | None]] = {}
        hashes: dict[int, set[int]] = {}
        self.weights = np.random.default_rng(7).integers(1, 2**63, window, dtype=np.uint64) | np.uint64(1)
        for item, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], np.uint64)
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if len(ids) >= shortest else 0):
                part = ids[i : i + size]
                self.items.setdefault(part.tobytes(), set()).add(item)
                hashes.setdefault(size, set()).add(int((part * self.weights[:size]).sum()))
        self.hashes = {size: np.array(sorted(h), np.uint64) for size, h in hashes.items()}

    def find(self, found: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Which words lie inside an occurrence, and the items that occur."""
        hit, items = np.zeros(len(found), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.uint64, len(found))
        gaps = np.concatenate(([0], np.cumsum(ids == 0)))
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(gaps[size:] == gaps[:-size]) if len(ids) >= size else ()
            if not len(starts):
                continue
            value = sum(ids[starts + k] * self.weights[k] for k in range(size))
            at = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            for i in starts[hashes[at] == value]:
                if (known := self.items.get(ids[i : i + size].tobytes())) is not None:
                    hit[i : i + size] = True
                    items |= known
        return hit, items


def without(text: str, hit: np.ndarray) -> str:
    """The text without its hit words and what stands between them."""
    raw, out, at = text.encode("utf-8", "surrogatepass"), [], 0
    spans = [m.span() for m in _WORD.finditer(raw.translate(_FOLD))]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    for first, last in zip(edges[::2], edges[1::2]):
        out.append(raw[at : spans[first][0]])
        at = spans[last - 1][1]
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, set_chars: int = SET_CHARS, clean: bool = False, shortest: int = 1) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and the ``items`` found in each text.

    ``items`` has ``item_id, text``. A document word is hit if it lies inside
    an occurrence of ``window`` consecutive words of an item; an item of fewer
    words counts whole, one of fewer than ``shortest`` never. ``items`` are the ids, as strings in
    order; an item without an id still marks words. Null texts have no words,
    and repeated rows are judged one by one. ``text`` is left out of the
    result, unless ``clean`` asks for it without the hit words. Columns of
    ``docs`` that are named like the new ones are replaced.

    The broadcast set holds the windows of about ``set_chars`` characters of
    items. More items are dealt into several such sets, and the documents pass
    them one after another, so that no text is shuffled.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    sets = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // set_chars
    df = docs.drop("n_words", "n_hit", "items", "_hit")
    df = df.withColumns({"n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"), "items": F.array().cast("array<string>"), "_hit": F.lit(b"")})
    for k in range(sets):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == k).collect()
        shared = df.sparkSession.sparkContext.broadcast([tuple(r) for r in part])
        left_out = ({"_hit"} if clean else {"text", "_hit"}) if k == sets - 1 else set()
        out = [f for f in df.schema if f.name not in left_out]

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, cut=clean and k == sets - 1, names=[f.name for f in out]) -> Iterator[pa.RecordBatch]:
            known = WindowSet(shared.value, window, shortest)
            for batch in batches:
                new: dict[str, list] = {"n_words": [], "n_hit": [], "items": [], "_hit": [], "text": []}
                for text, before, old in zip(batch.column("text"), batch.column("items"), batch.column("_hit")):
                    found = words(text := text.as_py())
                    hit, ids = known.find(found)
                    if marks := old.as_py():
                        hit |= np.unpackbits(np.frombuffer(marks, np.uint8), count=len(hit)).astype(bool)
                    new["n_words"].append(len(found))
                    new["n_hit"].append(int(hit.sum()))
                    new["items"].append(sorted({*before.as_py(), *ids} - {None}))
                    new["_hit"].append(np.packbits(hit).tobytes() if new["n_hit"][-1] else b"")
                    new["text"].append(without(text, hit) if cut and new["n_hit"][-1] else text)
                if not cut:
                    del new["text"]
                columns = [pa.array(new[n], batch.schema.field(n).type) if n in new else batch.column(n) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names=names)

        df = df.mapInArrow(scan, type(df.schema)(out))
    return df.drop("_hit")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat test items, and which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
