"""Stretches of a text in which the same words return at a fixed distance.

Words are appended one after another. Whenever a power of two of them is
complete, that block becomes a catcher: suffixes of the text as long as the
block are compared with it while they lie within its reach, and an equal one is
a square or its beginning. Squares of one distance that touch are one run, and
a run that reaches the end goes on growing with the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run holds its period this often at least, and has at least so many words.
TIMES, LEAST = 4, 6
# Words appended at a time, and texts searched as one stream.
SLICE, TEXTS = 1 << 18, 256

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ (both >> np.uint64(32))


class Catchers:
    """Finds the runs of a growing sequence of whole numbers.

    A run of period ``q`` and ``4 * q`` numbers or more has a complete block
    within its first ``3 * q``, the larger the longer ``q`` is, and the block
    comes again ``q`` later. So a block of ``m`` numbers only needs to be
    compared over distances from ``(2 * m - 1) / 3`` to ``(4 * m - 2) / 3``,
    and all blocks together over less than one distance per number and size.
    Suffixes are compared by hashes first, and equal ones number by number.
    With ``longest``, runs never have more numbers than that.
    """

    def __init__(self, longest: int | None = None):
        self.longest = longest
        self.values = np.zeros(0, np.int64)
        # By block size: the hashes of the latest windows of that size.
        self._hashes: dict[int, np.ndarray] = {}
        self._ends: dict[tuple[int, int], int] = {}  # of runs, by start and period

    def append(self, values: np.ndarray) -> None:
        old = len(self.values)
        self.values = np.concatenate([self.values, values])
        n = len(self.values)
        for (a, q), b in list(self._ends.items()):
            if b == old:
                self._keep(a, self._end(b - q, q), q)
        size, smaller = 1, None
        while size <= n and (self.longest is None or TIMES * (2 * size - 1) <= 3 * self.longest):
            first = max(old - size + 1, 0)
            if size == 1:
                new = _mixed(self.values[first:].view(np.uint64), np.uint64(1))
            else:
                half = size // 2
                at = first - (n - half + 1 - len(smaller))
                new = _mixed(smaller[at : at + n - size + 1 - first], smaller[at + half :])
            hashes = np.concatenate([self._hashes.get(size, new[:0]), new])
            if size > 1:
                self._catch(size, hashes, first)
            self._hashes[size] = hashes[-4 * size :].copy()
            size, smaller = 2 * size, hashes

    def _catch(self, size: int, hashes: np.ndarray, first: int) -> None:
        """Compare windows that begin at ``first`` or later with the blocks before them."""
        low, high = -(-(2 * size - 1) // 3), (4 * size - 2) // 3
        last = len(self.values) - size  # where the last window begins
        base = last + 1 - len(hashes)
        block = max(first - high, 0, base)
        block += -block % size
        if block + low > last:
            return
        reach = np.concatenate([hashes[block + low - base :], np.zeros(high - low, np.uint64)])
        blocks = hashes[block - base : last - low - base + 1 : size]
        which, distance = np.nonzero(sliding_window_view(reach, high - low + 1)[::size] == blocks[:, None])
        start, period = block + which * size, distance + low
        fresh = (start + period >= first) & (start + period <= last)
        start, period = start[fresh], period[fresh]
        known = sorted((a, b) for (a, q), b in self._ends.items() if q < low) if len(start) else []
        if known:
            # Within a run of a shorter period, only multiples of that period can return.
            starts, ends = np.array(known).T
            ends = np.concatenate([[0], np.maximum.accumulate(ends)])
            fresh = ends[np.searchsorted(starts, start, "right")] < start + period + size
            start, period = start[fresh], period[fresh]
        order = np.lexsort([start, period])
        start, period = start[order], period[order]
        # Neighbouring blocks that return at the same distance lie in one run.
        opens = np.ones(len(start), bool)
        opens[1:] = (np.diff(start) != size) | (np.diff(period) != 0)
        for a, q in zip(start[opens].tolist(), period[opens].tolist()):
            self._keep(self._start(a, q), self._end(a, q), q)

    def _keep(self, start: int, end: int, period: int) -> None:
        """Remember a run that is long enough, or may become so."""
        if end - start >= max(TIMES * period, LEAST) or end == len(self.values):
            self._ends[start, period] = end
        else:
            self._ends.pop((start, period), None)

    def _end(self, at: int, period: int) -> int:
        """End of the stretch from ``at`` in which numbers ``period`` apart are equal."""
        width = 64
        while at + period < len(self.values):
            later = self.values[at + period : at + period + width]
            differ = later != self.values[at : at + len(later)]
            if (k := int(differ.argmax())) or differ[0]:
                return at + k + period
            at, width = at + len(later), 2 * width
        return len(self.values)

    def _start(self, at: int, period: int) -> int:
        width = 64
        while at > 0:
            part = slice(max(at - width, 0), at)
            differ = (self.values[part] != self.values[part.start + period : at + period])[::-1]
            if (k := int(differ.argmax())) or differ[0]:
                return at - k
            at, width = part.start, 2 * width
        return 0

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run so far, in this order."""
        out = []
        around: dict[int, int] = {}  # latest end of the runs so far, by period
        for (a, q), b in sorted(self._ends.items(), key=lambda run: (run[0][0], -run[1], run[0][1])):
            # A stretch with a shorter period also repeats at that period's multiples.
            if b - a >= max(TIMES * q, LEAST) and not any(p < q and b <= end for p, end in around.items()):
                around = {p: end for p, end in around.items() if end > a} | {q: b}
                out.append((a, b - a, q))
        return sorted(out, key=lambda run: (run[0], run[2]))


def text_runs(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    number = defaultdict(count().__next__)
    stream = np.fromiter(chain.from_iterable(chain(map(number.__getitem__, words), [-1 - i]) for i, words in enumerate(texts)), np.int64)
    catchers = Catchers(max(map(len, texts), default=0))
    for at in range(0, len(stream), SLICE):
        catchers.append(stream[at : at + SLICE])
    runs = catchers.runs()
    at = first = 0
    for words in texts:
        end = at + len(words)
        last = first
        while last < len(runs) and runs[last][0] < end:
            last += 1
        yield [(a - at, length, period) for a, length, period in runs[first:last]]
        at, first = end + 1, last


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text``: repetitive stretches, and the text without them.

    Words stand between ASCII white space. A run is a longest stretch of at
    least six words with smallest period ``q`` and at least ``4 * q`` words.
    ``runs`` lists ``start, length, period`` by start, then period, counting
    words from 0. ``text`` keeps the first period of each run, and joins words by
    single spaces. Null texts and those without words have no runs and an empty
    ``text``. Repeated rows give repeated rows; other columns are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, TEXTS) for i in range(0, batch.num_rows, TEXTS)):
                texts = [(t.as_py() or b"").split() for t in rows[1]]
                runs = list(text_runs(texts))
                flat = [r for each in runs for r in each]
                parts = [pa.array([r[k] for r in flat], pa.int64()) for k in range(3)]
                ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows[0],
                        pa.array(map(len, texts), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(parts, ["start", "length", "period"])),
                        pa.array(map(collapsed, texts, runs), pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "text"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    return texts.mapInArrow(found, f"doc_id bigint, n_words bigint, runs {RUNS}, text string")


def digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`collapse`: its strongest run, and digests of all runs and of the text.

    The strongest run repeats its period most often; of equal ones, the first
    counts. A row without runs has nulls there.
    """
    stronger = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    rows = found.withColumn("best", F.aggregate("runs", none, stronger))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
