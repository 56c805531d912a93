"""Encode texts by the merges of a BPE vocabulary, and decode their ids.

The symbols of a word form a doubly linked list. A priority queue holds the
merges that its neighbours allow, best rank first; entries whose symbols have
changed since are skipped when their turn comes. A word of ``n`` characters so
takes ``n log n`` steps, however long it is.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Unicode's white space. Python's own also holds four control characters.
CONTROLS = re.compile("[\x1c-\x1f]")
WORD = re.compile("[^\t-\r \x85\xa0  -     　]+")
# Up to twice so many words are kept with their ids; longer words are encoded anew each time.
CACHED_WORDS, CACHED_LENGTH = 1 << 19, 64
# Bits for a symbol's place in its word.
PLACE = 40


class Vocabulary:
    """A BPE vocabulary in a tokenizer's JSON file, whose pieces never span white space.

    The file's normaliser and splitter prepare each word; the merges are done
    here. Names of added tokens in a text stand for these tokens.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            stored = json.load(f)
        model = stored["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [self.ids[a + b] for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        names = sorted(map(re.escape, self.added), key=len, reverse=True)
        self._added = re.compile(f"({'|'.join(names)})") if names else None
        prepared = Tokenizer.from_file(tokenizer_file)
        self._normalizer, self._splitter = prepared.normalizer, prepared.pre_tokenizer
        # Words met lately, and those from before.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        everything = {**self.ids, **self.added}
        self.strings = [""] * (1 + max(everything.values()))
        for string, i in everything.items():
            self.strings[i] = string

    def merged(self, piece: str) -> list[int]:
        """Ids of one piece of a word, after all merges."""
        last = len(piece) - 1
        symbols = [self.ids[c] for c in piece[:last]]
        symbols.append(self.ids[piece[last] + self.suffix])
        before, after = list(range(-1, last)), [*range(1, last + 1), -1]
        rank_of, made = self.ranks.get, self.made
        # An entry of the queue is a rank and the place of its left symbol, in one number.
        queue = [rank << PLACE | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            left, new = entry & (1 << PLACE) - 1, made[entry >> PLACE]
            right = after[left]
            if right < 0 or (rank := rank_of((symbols[left], symbols[right]))) is None or made[rank] != new:
                continue  # one of its symbols has been merged since
            symbols[left], symbols[right] = new, -1
            after[left] = following = after[right]
            after[right] = -1
            if following >= 0:
                before[following] = left
                if (rank := rank_of((new, symbols[following]))) is not None:
                    heapq.heappush(queue, rank << PLACE | left)
            if (previous := before[left]) >= 0 and (rank := rank_of((symbols[previous], new))) is not None:
                heapq.heappush(queue, rank << PLACE | previous)
        return [s for s in symbols if s >= 0]

    def _word(self, word: str) -> bytes:
        if (known := self._known.get(word)) is not None:
            return known
        if (ids := self._older.get(word)) is None:
            text = self._normalizer.normalize_str(word) if self._normalizer else word
            pieces = self._splitter.pre_tokenize_str(text) if self._splitter else [(text, None)]
            ids = np.array([i for piece, _ in pieces for i in self.merged(piece)], "<u4").tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self._known) >= CACHED_WORDS:
                self._known, self._older = {}, self._known
            self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        parts = self._added.split(text) if self._added else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.added[part].to_bytes(4, "little"))
            else:
                out += map(self._word, WORD.findall(part) if CONTROLS.search(part) else part.split())
        return b"".join(out)

    def decode(self, ids: bytes, separator: str = " ") -> str:
        """The vocabulary's strings of some ids, joined."""
        return separator.join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(tokenizer_file: str) -> Vocabulary:
    """The vocabulary and its known words, kept by each Python worker between tasks."""
    return Vocabulary(tokenizer_file)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit numbers; a text that is null,
    empty or only white space has none. Repeated rows give repeated rows, and
    other columns of ``docs`` are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer_file)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [words.encode(t.as_py() or "") for t in rows[1]]
                yield pa.RecordBatch.from_arrays([rows[0], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str, separator: str = " ") -> DataFrame:
    """``doc_id, ids, text``: the vocabulary's strings of the ids, joined by ``separator``.

    A vocabulary that marks word ends and names no decoder is joined by spaces,
    which leaves the marks in the text. Null ids count as none.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer_file)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [words.decode(ids.as_py() or b"", separator) for ids in rows[1]]
                yield pa.RecordBatch.from_arrays([rows[0], rows[1], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids binary, text string")


def default_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and of what they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    both = decode(encode(docs, default_tokenizer()), default_tokenizer())
    n_tokens = (F.length("ids") / 4).cast("bigint")
    return both.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
