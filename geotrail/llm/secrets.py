"""Find credentials in texts: known formats, and strings of high entropy.

Everything here is a column expression. Matches are located by splitting a
text at a pattern and adding up the lengths of what lies between; the entropy
scan slides a window over each candidate string and updates the counts of the
one character that leaves and the one that enters. Strings of letters alone are
told from words by how frequent their letters are in languages.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in their order, with pattern, the group that holds the secret, and its least length.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ENTROPY = "entropy"
KINDS = [*FORMATS, ENTROPY]

WINDOW = 20
# Long strings are scanned in pieces, as finding a place in a string takes longer the farther in it lies.
PIECE = 256
# An equals sign parts a name from its value, and belongs to a string only as padding at its end.
CANDIDATE = r"[A-Za-z0-9+/_-]{18,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
# Character classes, tried in order, and the bits per character from which a window is random.
LETTERS = r"^(?:[A-Z]?[a-z]+|[A-Z]+)$"
# Of random strings of 20 digits, over 90 % reach 2.7.
CLASSES = [
    ("digits", r"^[0-9]+$", 2.7),
    ("hex", r"^(?:[0-9a-f]+|[0-9A-F]+)$", 3.0),
    ("letters", LETTERS, 3.1),
    ("mixed", r"", 3.7),
]
# Letters a to z per mille of text, about the mean of English, German, French and Spanish.
FREQUENCIES = [84, 16, 32, 45, 140, 14, 19, 30, 68, 4, 6, 45, 28, 76, 61, 19, 6, 66, 74, 68, 40, 12, 11, 2, 8, 5]
# Mean bits per letter under these frequencies that random letters must reach, too. Of 20 random letters,
# 95 % reach it, and of 20 letters of joined words less than 1 %; their entropies hardly differ.
RARE = 4.8
# Harmless strings that look random: UUIDs, paths and names of several words, and documented placeholders.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?[A-Za-z]*+(?:[/_-]++[A-Za-z]*+)++$",
    r"(?i)example|placeholder|change_?me|x{6}|0{8}|abcdefgh|12345678",
]

SPAN = "struct<start:int,rank:int,stop:int>"


def located(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """Spans of leftmost matches, in code points, whose group is long enough."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("inner"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["before"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + m["size"]).alias("stop"))
        # What follows the last match has no size.
        return F.struct(
            (start + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(m["inner"] >= least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it stands in there."""
    return F.transform(F.array(value), use)[0]


def random_part(string: Column, threshold: Column, window: int = WINDOW) -> Column:
    """First and last start of a window whose entropy reaches ``threshold``.

    Each piece of the string is scanned behind the end of the one before it, so
    that every window lies in just one of them.
    """
    tail = lambda pieces, i: F.when(i > 0, F.right(F.get(pieces, i - 1), F.lit(window - 1))).otherwise("")
    joined = lambda pieces: F.transform(pieces, lambda p, i: F.concat(tail(pieces, i), p))

    def scanned(string: Column, i: Column) -> Column:
        at = F.when(i > 0, i * PIECE - (window - 1)).otherwise(0)
        return bound(_hot_windows(string, threshold, window), lambda hot: F.struct((at + hot["first"]).alias("first"), (at + hot["last"]).alias("last")))

    ends = lambda found: F.struct(F.array_min(found["first"]).alias("first"), F.array_max(found["last"]).alias("last"))
    pieces = F.regexp_extract_all(string, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return bound(F.transform(bound(pieces, joined), scanned), ends)


def _hot_windows(string: Column, threshold: Column, window: int) -> Column:
    """First and last start of a window with enough entropy in a short string.

    The entropy of a window of ``w`` characters is ``log2(w) - s / w``, where
    ``s`` sums ``c * log2(c)`` over the counts ``c`` of its characters.
    """
    worth = [c * log2(c) if c else 0.0 for c in range(window + 1)]
    # What one more character adds, by how many there are.
    more = F.array(*(F.lit(b - a) for a, b in zip(worth, worth[1:])))
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def moved(acc: Column, i: Column, part: Column) -> Column:
        """``part`` has the characters of both windows, the leaving and the entering one at its ends."""
        full = i > window
        stays = F.substring(part, F.when(full, 2).otherwise(1), F.length(part) - F.when(full, 2).otherwise(1))
        leaves = lambda rest: F.when(full, more[count(rest, F.left(part, F.lit(1)))]).otherwise(0.0)
        return acc["s"] + bound(stays, lambda rest: more[count(rest, F.right(part, F.lit(1)))] - leaves(rest))

    def step(acc: Column, i: Column) -> Column:
        part = F.substring(string, F.greatest(i - window, F.lit(1)), F.least(i, F.lit(window + 1)))

        def judged(s: Column) -> Column:
            start = F.when((i >= window) & (log2(window) - s / window >= threshold), i - window)
            return F.struct(s.alias("s"), F.coalesce(acc["first"], start).alias("first"), F.coalesce(start, acc["last"]).alias("last"))

        return bound(bound(part, lambda p: moved(acc, i, p)), judged)

    none = F.lit(None).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), F.struct(F.lit(0.0).alias("s"), none.alias("first"), none.alias("last")), step)


def letter_cost(string: Column) -> Column:
    """Mean bits per letter of a string of letters, under ``FREQUENCIES``."""
    costs = F.array(*(F.lit(log2(sum(FREQUENCIES) / n)) for n in FREQUENCIES))
    letters = F.split(F.lower(string), "(?<=.)(?=.)")
    return F.aggregate(letters, F.lit(0.0), lambda acc, c: acc + costs[F.ascii(c) - ord("a")]) / F.length(string)


def random_strings(text: Column, rank: int) -> Column:
    """Spans of the random parts of candidate strings that are not allowed."""
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    whole = F.arrays_zip(located(text, CANDIDATE, 0, 0, rank).alias("span"), strings.alias("string"))
    bare = lambda c: F.rtrim(c["string"], F.lit("="))
    words = lambda c: F.when(bare(c).rlike(LETTERS), letter_cost(bare(c)) < RARE).otherwise(False)
    wanted = F.filter(whole, lambda c: (F.length(c["string"]) >= WINDOW) & ~F.greatest(words(c), *(bare(c).rlike(p) for p in ALLOWED)))

    def part(c: Column) -> Column:
        threshold = F.coalesce(*(F.when(bare(c).rlike(p), F.lit(t)) for _, p, t in CLASSES))
        found = bound(threshold, lambda t: random_part(c["string"], t))
        return F.struct(c["span"]["start"].alias("start"), found.alias("part"))

    hot = F.filter(F.transform(wanted, part), lambda c: c["part"]["first"].isNotNull())
    spans = F.transform(
        hot,
        lambda c: F.struct((c["start"] + c["part"]["first"]).alias("start"), F.lit(rank).alias("rank"), (c["start"] + c["part"]["last"] + WINDOW).alias("stop")),
    )
    return F.when(text.rlike(CANDIDATE), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start, rank, stop`` in order.

    Positions count code points, and ``stop`` is exclusive. ``rank`` is the
    kind's place in ``KINDS``. Spans of different kinds may overlap. Null and
    empty texts have none. A column of ``docs`` named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    formats = [located(text, *rule, rank) for rank, rule in enumerate(FORMATS.values())]
    return docs.withColumn("secrets", F.array_sort(F.concat(*formats, random_strings(text, len(FORMATS)))))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch of overlapping spans replaced by ``mark``."""

    def step(acc: Column, s: Column) -> Column:
        new = s["start"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), F.when(new, F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"]).alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets, counted by format and listed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scan(docs).select("doc_id", "secrets")
    number = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id",
        *(number(rank).alias(f"n_{kind}") for rank, kind in enumerate(FORMATS)),
        F.sha2(span_list(F.filter("secrets", lambda s: s["rank"] < len(FORMATS))), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
