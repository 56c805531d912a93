"""Quality rules as a ledger: measure once, decide by policy.

Every rule is evaluated once per document. Its failure is one bit of
``fail_bits``, stored beside the measurements. A policy is a set of rules that
reject, so a new policy version, or the effect of leaving a rule out, is bit
arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
# Bytes that continue a UTF-8 character; without them a byte is a code point.
_INNER = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_top_word", "n_stutter", "n_upper", "n_lower"]


def rules() -> dict[str, Column]:
    """Conditions under which a document fails.

    A rule's place is its bit in stored ledgers, so new rules go to the end.
    """
    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "too_short": n < 20,
        "repeated_passages": 100 * F.col("n_repeat_words") > 30 * n,
        "symbols": 10 * F.col("n_symbols") > n,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "upper_case": F.col("n_upper") > F.col("n_lower"),
        "word_length": (chars < 2 * n) | (chars > 15 * n),
        "one_word": 10 * F.col("n_top_word") > 3 * n,
        "stutter": 5 * F.col("n_stutter") > n,
    }


BASE = ("too_short", "repeated_passages")
# Policies by version; a document is rejected if it fails any rule of its policy.
POLICIES = {
    "base": BASE,
    "1": (*BASE, "symbols", "repeated_lines", "upper_case", "word_length", "one_word", "stutter"),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur at least twice, first occurrences included."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    n = len(ids) - window + 1
    value = np.zeros(n, np.uint64)
    for k in range(window):
        value = value * np.uint64(0xBF58476D1CE4E5B9) + mixed[k : k + n]
    order = np.argsort(value)
    same = np.flatnonzero(value[order][1:] == value[order][:-1])
    if not len(same):
        return 0
    # Equal hashes are only candidates; the windows themselves decide.
    starts = np.union1d(order[same], order[same + 1])
    parts = [ids[i : i + window].tobytes() for i in starts]
    seen = Counter(parts)
    hit = np.zeros(len(ids) + 1, np.int64)
    for i, part in zip(starts, parts):
        if seen[part] > 1:
            hit[i] += 1
            hit[i + window] -= 1
    return int((np.cumsum(hit[:-1]) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text.translate(None, SPACES + _INNER)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        max(Counter(words).values(), default=0),
        sum(map(eq, words, words[1:])),
        len(text) - len(text.translate(None, _UPPER)),
        len(text) - len(text.translate(None, _LOWER)),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the measurements and ``fail_bits``.

    Words are runs between ASCII white space. A null text has no words and
    fails as too short. Rows are judged one by one, repeated ones too; columns
    of ``docs`` that are named like the new ones are replaced.
    """
    docs = docs.drop(*MEASURES, "fail_bits")
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept).schema
    for name in MEASURES:
        schema = schema.add(name, LongType())

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py() or b"") for text in batch.column("text")]
            new = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, new)], names=[*kept, *MEASURES])

    df = docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(measured, schema)
    bits = sum((F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(rules().values())), F.lit(0))
    return df.withColumn("fail_bits", bits.cast("bigint"))


def mask(names: tuple[str, ...]) -> int:
    order = list(rules())
    return sum(1 << order.index(n) for n in names)


def passes(policy: str) -> Column:
    """Whether a ledger row satisfies a policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that fail it alone.

    The latter are those that the policy would keep without the rule. The
    ledger is first counted by its distinct bit patterns.
    """
    patterns = rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(mask((n,))).alias("bit")) for n in POLICIES[policy]))).alias("r")
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return patterns.select("bits", "count", each).groupBy("r.rule").agg(
        F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict for every document, under the latest policy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("1").alias("kept"),
        "fail_bits",
    )
